"""Build training batches from raw documents: filter, deduplicate, redact, mix and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py hdfs:///tables hdfs:///corpus

Each stage's output is written as Parquet and read back as the next stage's input. Rerunning with the output directory
of an interrupted run resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedscope.llm.mixing import mix_sources
from feedscope.llm.packing import assign_batches, build_token_sequences
from feedscope.llm.quality import filter_by_quality
from feedscope.llm.queries import SOURCE_WEIGHTS
from feedscope.llm.rows import read_table
from feedscope.llm.secret_scan import redact_secrets, train_default_classifier
from feedscope.llm.simhash import drop_near_duplicates
from feedscope.session import build_session, new_work_dir
from feedscope.sources import folders


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each group. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Null text and text without credentials are unchanged."""
    return redact_secrets(docs, train_default_classifier(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights.

    Null counts as its own source, and documents with no words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_copies=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its token ids, batch and slot. Each copy of a document gets its own slots."""
    return assign_batches(build_token_sequences(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Stage outputs are written to `output`, by default a new subdirectory of the shared work directory. Extra columns
    are passed through to the last stage regardless of their names. Empty input produces an empty result.
    """
    output = output or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_dir = f"{output}/{stage_name}"
        attempts = len(folders.list_dir(spark, stage_dir))
        if not folders.exists(spark, f"{stage_dir}/attempt-{attempts}/_SUCCESS"):
            attempts += 1
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/attempt-{attempts}")
        docs = spark.read.parquet(f"{stage_dir}/attempt-{attempts}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training batches."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
