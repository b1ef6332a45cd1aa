"""Tests for secret scanning. All credentials are synthetic random strings and grant no access."""

import string
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from feedscope.llm.secret_candidates import CandidateFeatureExtractor, find_candidates
from feedscope.llm.secret_scan import (
    REDACTED,
    Forest,
    build_corpus_dictionary,
    redact_secrets,
    scan_secrets,
    train_default_classifier,
    train_secret_classifier,
)
from feedscope.llm.starter_findings import FINDINGS_SCHEMA, generate_synthetic_findings
from feedscope.operators.reshape import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_sorted_tuples

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def make_random_string(alphabet: str, length: int) -> str:
    return "".join(Random(length).choices(alphabet, k=length))


SECRETS = (
    ('token = "{}"', make_random_string(HEX, 40)),
    ('TOKEN = "{}"!!', make_random_string(HEX, 40).upper()),
    ("export SERVICE_API_KEY={}", make_random_string(BASE62, 32)),
    ("Authorization: Bearer {}", make_random_string(BASE62, 48)),
    ('{{"clientSecret": "{}"}}', make_random_string(BASE62, 24)),
    ("db_password: {}", "r7#Qm2!vXz9k"),
    ("postgres://admin:{}@db.invalid/shop", make_random_string(BASE62, 14)),
    ("I pasted {} by mistake", "ghp_" + make_random_string(BASE62, 36)),
    (
        "{}",
        f"\n{make_random_string(BASE62, 300)}\n".join(
            f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
        ),
    ),
)
NON_SECRETS = (
    ("fixed in commit {}", make_random_string(HEX, 40)),
    ('sha256 = "{}"', make_random_string(HEX, 64)),
    ("request_id: {}", "3f2b8c1e-9d4a-4e6b-a7c5-0b1d2e3f4a5b"),
    ('api_key = "{}"', "your_api_key_here"),
    ('password = "{}"', "xxxxxxxxxxxx"),
    ("token={}", "${DEPLOY_TOKEN}"),
    ("the order {} has shipped", "4820571936402857"),
    ("call {} first", "renderKalomiSabaderin"),
)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, generate_text(Random(n), 300)) for n in range(50)])


@pytest.fixture(scope="module")
def judge(corpus):
    return train_default_classifier(corpus)


def test_detects_all_candidates_and_redacts_only_secrets(spark, judge):
    cases = [
        (
            f"é {generate_text(Random(n), 20)}\n{line}\n{generate_text(Random(-n), 20)}",
            value,
        )
        for n, (line, value) in enumerate(SECRETS + NON_SECRETS)
    ]
    docs = documents(
        spark,
        [(n, template.format(value)) for n, (template, value) in enumerate(cases)],
    )
    for n, row in collect_by_key(scan_secrets(docs, judge), "doc_id").items():
        template, value = cases[n]
        assert [
            (row.text[finding.start : finding.end], finding.is_secret)
            for finding in row.findings
        ] == [(value, n < len(SECRETS))]
        assert row.redacted_text == template.format(
            REDACTED if n < len(SECRETS) else value
        )


def test_held_out_precision_and_recall(spark, corpus, judge):
    findings = generate_synthetic_findings(
        spark, build_corpus_dictionary(corpus), 3000, seed=99
    ).collect()
    predictions = np.array(judge.probabilities([row[:4] for row in findings])) >= 0.5
    labels = np.array([row.is_secret for row in findings])
    assert labels[predictions].mean() > 0.97 and predictions[labels].mean() > 0.97


def test_classifier_learns_path_context_from_labeled_findings(spark):
    rng = Random(1)
    rows = [
        (
            "".join(rng.choices(HEX, k=32)),
            "key = ",
            None,
            path,
            path == "deploy/prod.env",
        )
        for path in ["deploy/prod.env", "tests/data.py"] * 200
    ]
    classifier = train_secret_classifier(
        create_small_df(spark, [*rows, (None,) * 5], FINDINGS_SCHEMA),
        [],
        max_findings=300,
        trees=16,
    )
    config_probability, example_probability = classifier.probabilities(
        [
            (make_random_string(HEX, 32), "key = ", "", path)
            for path in ("config/app.yml", "docs/intro.md")
        ]
    )
    assert config_probability > 0.9 and example_probability < 0.1
    with pytest.raises(ValueError, match="both"):
        train_secret_classifier(create_small_df(spark, rows[:1], FINDINGS_SCHEMA), [])


def test_exported_forest_matches_spark_model_probabilities(spark, tmp_path):
    points = np.random.default_rng(2).integers(0, 6, (400, 3)).astype(float)
    rows = [
        (point.tolist(), float((point[0] > point[1]) != (n % 7 == 0)))
        for n, point in enumerate(points)
    ]
    training_df = create_small_df(
        spark, rows, "point array<double>, label double"
    ).withColumn("features", array_to_vector("point"))
    model = RandomForestClassifier(numTrees=7, maxDepth=5).fit(training_df)
    model.save(str(tmp_path / "forest"))
    predictions = model.transform(training_df).collect()
    actual = Forest.read(spark, str(tmp_path / "forest")).probabilities(
        np.array([row.point for row in predictions])
    )
    assert actual == pytest.approx([row.probability[1] for row in predictions])


def test_features_match_hand_computed_values():
    features = CandidateFeatureExtractor(["blue", "bird"]).features(
        "BlueBird42", 'my_secret = "', '" sample', "tests/login.py"
    )
    assert (
        features["length"],
        features["dictionary_coverage"],
        features["kind_transitions"],
    ) == (10, 0.8, 0.4)
    assert (
        features["secret_word_before"]
        == features["placeholder_word_after"]
        == features["example_path"]
        == 1
    )
    assert features["assigned"] and features["quoted"] and not features["config_path"]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "=",
        ":",
        "a=",
        '="',
        "://",
        "a.",
        "-----BEGIN A PRIVATE KEY-----",
        "=" * 50 + ":",
    ],
)
def test_candidate_search_runs_in_linear_time_on_adversarial_input(unit):
    assert len(list(find_candidates(unit * (300_000 // len(unit)) + ":"))) <= 300_000


def test_redaction_preserves_rows_and_schema(spark, judge):
    line, value = SECRETS[0]
    long_template = generate_text(Random(3), 150_000) + f"\n{line}\n" * 2
    rows = [
        *[(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
        *[(None, long_template.format(value, value))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "findings", "path", "scan")
    redacted_df = redact_secrets(docs, judge)
    expected_text = long_template.format(REDACTED, REDACTED)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(None, expected_text, len(expected_text))] * 2 + [
        (n, text, len(text or "")) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == expected


def test_empty_input(spark):
    docs = documents(spark, [])
    assert redact_secrets(docs, train_default_classifier(docs)).collect() == []
