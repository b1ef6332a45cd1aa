from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.llm.quality import (
    SIGNALS,
    extract_domain,
    fit_beta_prior,
    evaluate_host_quality,
    evaluate_document_quality,
    filter_by_quality,
)
from feedscope.operators.reshape import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import collect_by_key, collect_sorted_tuples


def reference_signals(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_signals_match_brute_force(spark):
    rng = Random(1)
    texts = [
        "".join(
            rng.choices(
                ["a", "b", "A", "#", " ", " ", "\n", "\r\n"], k=rng.randint(0, 250)
            )
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \n \nx\nx \n",
        generate_text(rng, 100_000),
        "go " * 100_000,
    ]
    quality_df = evaluate_document_quality(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), "host", "own", "n_words"
        )
    )
    assert collect_sorted_tuples(quality_df, "doc_id", *SIGNALS, "base_failed") == [
        (n, *reference_signals(text)) for n, text in enumerate(texts)
    ]


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 60, 20_000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        create_small_df(spark, host_stats, "documents long, failures long")
    ) == pytest.approx((2, 8), rel=0.08)


def test_failure_rate_shrinkage_matches_hand_computed_values(spark):
    # The rates 0.1, 0.3, 0.5 and 0.7 have mean 0.4 and variance 1/15, of which 0.024 is sampling variance. The prior
    # strength is therefore 0.216 / (1/15 - 0.024) - 1 = 4.0625 documents, 1.625 of them failures.
    rows = [
        (f"host{failures}", n < failures)
        for failures in (1, 3, 5, 7)
        for n in range(10)
    ]
    actual = collect_sorted_tuples(
        evaluate_host_quality(
            create_small_df(spark, rows, "host string, failed boolean")
        ),
        "host_failure_rate",
        "host_rejected",
    )
    assert actual == [
        (pytest.approx((failures + 1.625) / 14.0625), failures == 7)
        for failures in (1, 3, 5, 7)
    ]


def test_drops_spam_host_but_keeps_passing_pages_of_small_host(spark, either_size):
    rng = Random(3)
    page_counts = {f"site{n}.test": (18, 2) for n in range(30)}
    page_counts |= {"spam.test": (10, 290), "small.test": (1, 2), None: (2, 40)}
    pages = [
        (
            (
                generate_text(rng, 80)
                if n < num_passing
                else rng.choice(
                    [
                        "too short",
                        "buy it now " * 40,
                        generate_text(rng, 80).replace(" ", " | "),
                    ]
                )
            ),
            host,
        )
        for host, (num_passing, num_failing) in page_counts.items()
        for n in range(num_passing + num_failing)
    ]
    rows = [(n, *row) for n, row in enumerate(pages)] + [
        (0, *pages[0]),
        (None, *pages[1]),
        (1, None, "site0.test"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = {
        host: num_passing
        for host, (num_passing, _) in page_counts.items()
        if host != "spam.test"
    } | {"site0.test": 20}
    assert (
        Counter(source for (source,) in collect_sorted_tuples(filtered_df, "source"))
        == expected
    )


def test_keeps_host_without_failures_in_low_quality_corpus(spark):
    rows = [
        (n, "junk" if n % 10 else generate_text(Random(n), 80), f"host{n % 7}")
        for n in range(200)
    ]
    verdicts = collect_by_key(
        evaluate_document_quality(
            documents(spark, [*rows, (999, generate_text(Random(1), 80), "new")])
        ),
        "doc_id",
    )
    assert (
        verdicts[999].host_failure_rate > 0.5
        and verdicts[999].kept
        and not verdicts[10].kept
    )


def test_extract_domain_normalizes_urls_and_hostnames(spark):
    sources = ["a.test", "https://me@WWW.A.test:443/x?y", " a.test/path ", "", None]
    domains_df = create_small_df(
        spark, [(source,) for source in sources], "name string"
    ).select(extract_domain(F.col("name")))
    assert collect_sorted_tuples(domains_df) == [(None,)] * 2 + [("a.test",)] * 3


def test_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []
