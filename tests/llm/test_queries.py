"""Tests for the corpus queries against the sample tables."""

import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from feedscope.llm import queries
from tests.llm.corpora import words_in
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def tables(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
    ],
    ids=["url_verdicts", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    assert_same_rows(
        query(spark, tables).toArrow(), connection.sql(statement).to_arrow_table()
    )


def test_quality_verdicts_agree_with_labels(spark, tables):
    verdicts = collect_by_key(queries.quality_verdicts(spark, tables), "doc_id")
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (label["quality"], verdict.kept)
        for label in labels
        if (verdict := verdicts[label["doc_id"]]).n_words >= 50
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
    )


def test_secret_scan_finds_exactly_the_token_assignments(spark, tables, texts):
    rows = queries.secret_findings(spark, tables).collect()
    secret_spans = {
        (row.doc_id, secret.start, secret.end) for row in rows for secret in row.secrets
    }
    token_pattern = re.compile('token = "([0-9a-f]{40})"', re.IGNORECASE)
    assert secret_spans == {
        (doc_id, *match.span(1))
        for doc_id, text in texts.items()
        for match in token_pattern.finditer(text)
    }
    assert 0 < len(secret_spans) < sum(row.n_candidates for row in rows)


def test_source_mix_approximates_target_sizes(spark, tables, texts):
    rows = queries.source_mix(spark, tables).collect()
    sampled_sizes = defaultdict(int)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_in(text)) for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.taken <= 3 * row.size
        sampled_sizes[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert list(sampled_sizes.values()) == pytest.approx(
        [target for _, target in sampled_sizes], rel=0.12
    )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, tables):
    moved_rows = [
        row
        for row in queries.document_shards(spark, tables).collect()
        if row.grown_shard != row.shard
    ]
    assert {row.grown_shard for row in moved_rows} == {16} and 35 < len(moved_rows) < 85


def test_exact_duplicates_have_all_bytes_removed_and_share_cluster(
    spark, tables, texts
):
    text_counts = Counter(texts.values())
    removal_stats = collect_by_key(queries.repeated_substrings(spark, tables), "doc_id")
    clusters = collect_by_key(queries.simhash_near_duplicates(spark, tables), "doc_id")
    for doc_id, text in texts.items():
        assert removal_stats[doc_id].n_bytes == len(text.encode()) and re.fullmatch(
            "[0-9a-f]{16}", clusters[doc_id].fingerprint
        )
        if text_counts[text] > 1 and len(text) >= 400:
            assert (removal_stats[doc_id].n_removed, removal_stats[doc_id].n_spans) == (
                len(text.encode()),
                1,
            )
    assert len(
        {(text, clusters[doc_id].component_id) for doc_id, text in texts.items()}
    ) == len(text_counts)
