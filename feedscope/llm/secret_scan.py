"""Secret detection and redaction: a high-recall candidate search, with a random forest to filter false positives.

The forest is trained on labelled findings with Spark ML. Its trees are then serialized with the scan UDF, so each
document is searched, classified and redacted in a single pass without shuffling any text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.rows import pack_rows, unpack_rows, configure_arrow_batch_size
from feedscope.llm.secret_candidates import (
    CONTEXT_CHARS,
    CandidateFeatureExtractor,
    find_candidates,
)
from feedscope.llm.starter_findings import generate_synthetic_findings
from feedscope.llm.words import collect_most_frequent_words, word_counts
from feedscope.session import materialize, new_work_dir

REDACTED = "[REDACTED]"

_FINDING = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "is_secret": pa.bool_(),
    }
)
_CANDIDATES_PER_CHUNK = 4096


@dataclass(frozen=True)
class Forest:
    """A random forest stored as arrays indexed by tree id and node id. Leaf nodes have child ids of -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Forest:
        """Load a saved Spark ML random forest for binary classification."""
        nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        table = nodes.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "zeroifnull(get(split.leftCategoriesOrThreshold, 0))",
            "leftChild",
            "rightChild",
            "impurityStats[1] / (impurityStats[0] + impurityStats[1])",
        ).toArrow()
        tree_ids, node_ids, *columns = (column.to_numpy() for column in table.columns)
        row_indices = np.zeros((tree_ids.max() + 1, node_ids.max() + 1), int)
        row_indices[tree_ids, node_ids] = np.arange(len(tree_ids))
        return cls(*[column[row_indices] for column in columns])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's mean positive-class probability across trees, vectorized over both rows and trees."""
        rows, trees = np.indices((len(features), len(self.feature)))
        node = np.zeros_like(trees)
        while (is_internal := self.left[trees, node] >= 0).any():
            goes_left = (
                features[rows, self.feature[trees, node]] <= self.threshold[trees, node]
            )
            node = np.where(
                is_internal,
                np.where(goes_left, self.left[trees, node], self.right[trees, node]),
                node,
            )
        return self.positive_share[trees, node].mean(axis=1)


@dataclass(frozen=True)
class SecretClassifier:
    describer: CandidateFeatureExtractor
    forest: Forest

    def probabilities(
        self, candidates: Sequence[tuple[str, str, str, str]]
    ) -> list[float]:
        """Return the probability that each (value, before, after, path) candidate is a secret."""
        scores: list[float] = []
        for start in range(0, len(candidates), _CANDIDATES_PER_CHUNK):
            rows = [
                _build_feature_row(self.describer, *candidate)
                for candidate in candidates[start : start + _CANDIDATES_PER_CHUNK]
            ]
            scores += self.forest.probabilities(np.array(rows)).tolist()
        return scores


def build_corpus_dictionary(docs: DataFrame, size: int = 50_000) -> list[str]:
    """Return up to `size` of the most frequent alphabetic words in the corpus."""
    counts = materialize(word_counts(docs, "^[a-z]{3,16}$"))
    return collect_most_frequent_words(counts, size)["word"].to_pylist()


def train_secret_classifier(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 100_000,
    trees: int = 48,
    max_depth: int = 12,
    seed: int = 0,
) -> SecretClassifier:
    """Train a random forest on labelled findings (value, before, after, path, is_secret). Both classes are required.

    Up to `max_findings` rows are sampled by hash. Unlabelled rows are skipped, and null strings are treated as empty.
    """
    spark = findings.sparkSession
    extractor = CandidateFeatureExtractor(dictionary)

    @F.arrow_udf("array<double>")
    def extract_features(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_feature_row(extractor, *row)
                for row in zip(*[column.to_pylist() for column in columns])
            ]
        )

    text_columns = ["value", "before", "after", "path"]
    labelled = (
        findings.filter(F.isnotnull("is_secret"))
        .select(*text_columns, "is_secret")
        .fillna("")
    )
    sample = labelled.orderBy(F.xxhash64(F.lit(seed), *labelled.columns)).limit(
        max_findings
    )
    label = F.col("is_secret").cast("double").alias("label")
    examples = materialize(
        sample.select(
            array_to_vector(extract_features(*text_columns)).alias("features"), label
        )
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError("The findings must include both secrets and false positives.")
    estimator = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=seed
    )
    model_path = new_work_dir(spark, "secret-forest")
    estimator.fit(examples).save(model_path)
    return SecretClassifier(extractor, Forest.read(spark, model_path))


def train_default_classifier(
    docs: DataFrame, reviewed: DataFrame | None = None, seed: int = 0
) -> SecretClassifier:
    """Train a classifier using the corpus dictionary, synthetic findings and any `reviewed` findings."""
    dictionary = build_corpus_dictionary(docs)
    findings = generate_synthetic_findings(docs.sparkSession, dictionary, seed=seed)
    findings = (
        findings
        if reviewed is None
        else findings.unionByName(reviewed.select(*findings.columns))
    )
    return train_secret_classifier(findings, dictionary, seed=seed)


def scan_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each full text and add `findings` (start, end, probability, is_secret), `n_secrets` and `redacted_text`.

    Positions are zero-based code point offsets. Null text has no findings and stays null; a null path is treated as
    empty. Rows are scanned independently. Input columns are preserved unless they share a name with a new column.
    """

    @F.arrow_udf(
        "findings array<struct<start: int, end: int, probability: double, is_secret: boolean>>, text string"
    )
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return _scan_batch(
            texts.fill_null("").to_pylist(),
            paths.fill_null("").to_pylist(),
            classifier,
            threshold,
        )

    configure_arrow_batch_size(docs.sparkSession)
    path = F.make_valid_utf8(F.col(path_column).cast("string"))
    scanned = pack_rows(
        docs, text=F.col("text"), scan=scan(F.make_valid_utf8("text"), path)
    )
    new_columns = {
        "findings": F.col("scan.findings"),
        "n_secrets": F.size(
            F.filter("scan.findings", lambda finding: finding["is_secret"])
        ),
        "redacted_text": F.coalesce("scan.text", "text"),
    }
    return unpack_rows(scanned.withColumns(new_columns), *new_columns)


def redact_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace secrets in `text` with `REDACTED` and update `n_chars` if present, preserving all rows and columns."""
    scanned = scan_secrets(
        pack_rows(docs, text=F.col("text"), path=F.col(path_column)),
        classifier,
        "path",
        threshold,
    )
    row = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_secrets") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return unpack_rows(scanned.select(row.alias("row")))


def _build_feature_row(
    extractor: CandidateFeatureExtractor, value: str, before: str, after: str, path: str
) -> list[float]:
    return [
        float(feature)
        for feature in extractor.features(
            value, before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS], path
        ).values()
    ]


def _scan_batch(
    texts: list[str], paths: list[str], classifier: SecretClassifier, threshold: float
) -> pa.StructArray:
    """Return the findings and redacted text for each input. The text is null if nothing was redacted."""
    spans = [
        (row, start, end)
        for row, text in enumerate(texts)
        for start, end in find_candidates(text)
    ]
    candidates = [
        (*_extract_with_context(texts[row], start, end), paths[row])
        for row, start, end in spans
    ]
    findings: list[list[tuple]] = [[] for _ in texts]
    for (row, start, end), probability in zip(
        spans, classifier.probabilities(candidates)
    ):
        findings[row].append((start, end, probability, probability >= threshold))
    redacted = pa.array(map(_redact_text, texts, findings), pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(findings, pa.list_(_FINDING)), redacted], ["findings", "text"]
    )


def _extract_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[start:end],
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[end : end + CONTEXT_CHARS],
    )


def _redact_text(text: str, findings: list[tuple]) -> str | None:
    bounds = [
        0,
        *[
            offset
            for start, end, _, is_secret in findings
            if is_secret
            for offset in (start, end)
        ],
        len(text),
    ]
    return (
        REDACTED.join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        if len(bounds) > 2
        else None
    )
