"""Queries that run each operator with its production settings on the tables in a directory.

The queries return counts and digests. Call the operators directly for the underlying texts, spans and token IDs.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.embedding_dedup import cluster_embeddings
from feedscope.llm.lm_scoring import score_documents
from feedscope.llm.mixing import plan_mix
from feedscope.llm.packing import assign_batches, build_token_sequences
from feedscope.llm.quality import SIGNALS, evaluate_document_quality
from feedscope.llm.rows import read_table
from feedscope.llm.secret_scan import scan_secrets, train_default_classifier
from feedscope.llm.sharding import ShardTree, assign_shards
from feedscope.llm.simhash import cluster_by_simhash
from feedscope.llm.substring_dedup import remove_repeated_substrings
from feedscope.llm.url_filter import ALLOW, BLOCK, build_index, apply_url_rules
from feedscope.operators.reshape import create_small_df

# Mixing weights, cycled over the sources in alphabetical order.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
# (host, path, verdict)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# DuckDB SQL equivalents of two of the queries. They expect views with the same names as the tables.
URL_VERDICTS_SQL = (
    files(__package__).joinpath("url_verdicts.sql").read_text(encoding="utf-8")
)
QUALITY_VERDICTS_SQL = (
    files(__package__).joinpath("quality_verdicts.sql").read_text(encoding="utf-8")
)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster at a cosine similarity of at least 0.95."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"), min_cosine=0.95)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability, holding out 10% of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, sf_dir, "documents"), held_out)


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), min_length=400
    ).select(
        "doc_id",
        (F.length("kept_bytes") + _sum_span_lengths(F.col("removed"))).alias("n_bytes"),
        _sum_span_lengths(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens and return each sequence's bucket, batch and slot."""
    return assign_batches(
        build_token_sequences(read_table(spark, sf_dir, "documents")).drop("token_ids")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with at most three copies of each."""
    plan_df = plan_mix(
        read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot in two full regions, and its shard after adding a one-shard region."""
    tree = ShardTree.regular(SHARDS)
    text = F.coalesce("text", F.lit(""))
    sizes_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded_df = assign_shards(sizes_df.withColumn("law", F.lit("key")), tree)
    return sharded_df.withColumn(
        "grown_shard", tree.with_shard(region=2, rack=4).shard_of(F.col("doc_id"))
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched URLs are allowed."""
    rule_index = build_index(
        create_small_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    pages_df = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, rule_index, default=ALLOW).drop("url")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document and host checks."""
    evaluated_df = evaluate_document_quality(read_table(spark, sf_dir, "documents"))
    return evaluated_df.select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster at a Hamming distance of at most 4."""
    docs_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    clusters_df = cluster_by_simhash(docs_df, shingle_words=4, max_distance=4)
    return clusters_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans and a digest of its redacted text."""
    docs_df = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return scan_secrets(docs_df, train_default_classifier(docs_df)).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.col("n_secrets").cast("long"),
        F.filter("findings", lambda finding: finding["is_secret"]).alias("secrets"),
        F.sha2(F.coalesce("redacted_text", F.lit("")), 256).alias("redacted_sha256"),
    )


def _sum_span_lengths(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
