import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from feedscope.llm.url_filter import build_index, apply_url_rules
from feedscope.operators.reshape import create_small_df
from tests.llm.corpora import ascii_lower, with_conflicting_columns
from tests.support import collect_sorted_tuples

RULES_SCHEMA = "host string, path string, verdict string"

# All URLs in these tests are fictitious.
EDGE_CASE_URLS = (
    None,
    "",
    "a.test/x",
    "://",
    "http://a.test",
    "http://A.Test?q=/x",
    "http://a.test#/x",
    "http://ba.test/x",
    "http://a.test:80/x",
    "http://user@a.test/x",
    "http://a.test./x",
    "http://.a.test/x\ny",
    "http://É.a.test/é?u=http://b.test/x",
    "http://" + "b." * 20_000 + "test/" + "x" * 100_000,
)


def reference_verdict(url: str | None, rules: dict[tuple[str, str], str]) -> tuple:
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path, host = re.split("[?#]", without_scheme[len(host) :])[0], ascii_lower(host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest_match = max(
        matching_rules,
        key=lambda rule: (len("".join(rule)), len(rule[0])),
        default=None,
    )
    return (
        url,
        host,
        path,
        longest_match and "".join(longest_match),
        rules.get(longest_match, "allow"),
    )


def make_pages_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string").repartition(3)


@pytest.mark.parametrize(
    "settings",
    [{}, {"bytes_per_file": 400}, {"digest": lambda rule: F.xxhash64(rule) % 3}],
    ids=["one file", "several files", "colliding digests"],
)
def test_verdicts_match_brute_force(spark, settings):
    rng = Random(1)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        labels = [
            *rng.choices(["a", "b", "ab"], k=rng.randint(0, max_depth)),
            rng.choice(["test", "invalid"]),
        ]
        return ".".join(labels), "/" + "".join(
            rng.choices("xé/", k=rng.randint(0, max_depth + 1))
        )

    rules = {
        generate_host_and_path(2): rng.choice(["allow", "block"]) for _ in range(70)
    } | {("a.test", ""): "block"}
    urls = [
        "https://" + "".join(generate_host_and_path(3)) for _ in range(1500)
    ] + list(EDGE_CASE_URLS)
    index = build_index(
        create_small_df(
            spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
        ),
        **settings,
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(make_pages_df(spark, urls), "host", "best"), index
    )
    assert Counter(
        collect_sorted_tuples(verdicts_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(reference_verdict(url, rules) for url in urls)


def test_large_index_is_globally_sorted_and_supports_zero_copy_mmap(spark):
    ids_df = spark.range(200_000)
    rules = ids_df.filter("id % 2 = 0").selectExpr(
        "concat('h', id, '.test') host", "'/' path", "'block' verdict"
    )
    index = build_index(rules, bytes_per_file=400_000)

    allocated_before = pa.total_allocated_bytes()
    partitions = [
        pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_all()
        for name in index.files
    ]
    digests = [
        digest for partition in partitions for digest in partition["digest"].to_numpy()
    ]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(digests) == 100_000 and digests == sorted(digests)
    assert max(partition.nbytes for partition in partitions) < 800_000

    verdicts_df = apply_url_rules(
        ids_df.selectExpr("id", "concat('https://www.h', id, '.test/page') url"), index
    )
    assert collect_sorted_tuples(
        verdicts_df.groupBy(F.col("id") % 2, "verdict").count()
    ) == [(0, "block", 100_000), (1, "allow", 100_000)]


def test_normalizes_rules_and_ignores_invalid_ones(spark):
    rules = [
        ("A.test", None, "block"),
        ("b.test", "x", "allow"),
        ("b.test", "/x", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "/", "block"),
        ("c.test", "/", None),
        ("c.test", "/", "maybe"),
    ]
    pages = make_pages_df(
        spark, ["http://a.test", "http://b.test/x", "http://c.test/", "http:///"]
    )
    assert collect_sorted_tuples(
        apply_url_rules(
            pages, build_index(create_small_df(spark, rules, RULES_SCHEMA))
        ),
        "host",
        "rule",
        "verdict",
    ) == [
        ("", None, "allow"),
        ("a.test", "a.test", "block"),
        ("b.test", "b.test/x", "block"),
        ("c.test", None, "allow"),
    ]


def test_empty_rules_empty_pages_and_index_size_limit(spark):
    empty_rules_df, single_rule_df = (
        create_small_df(spark, rules, RULES_SCHEMA)
        for rules in ([], [("test", "/", "allow")])
    )
    assert collect_sorted_tuples(
        apply_url_rules(
            make_pages_df(spark, ["http://a.test/"]),
            build_index(empty_rules_df),
            "block",
        ),
        "verdict",
    ) == [("block",)]
    assert (
        apply_url_rules(make_pages_df(spark, []), build_index(single_rule_df)).collect()
        == []
    )
    with pytest.raises(ValueError, match="max_bytes"):
        build_index(single_rule_df, max_bytes=10)
