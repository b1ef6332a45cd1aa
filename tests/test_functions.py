import math
import random
from datetime import date, datetime, timezone
from fractions import Fraction
from statistics import NormalDist

import pytest
import xxhash
from pyspark.sql import functions as F

from feedscope.functions import distributions, text
from feedscope.functions.hashing import hash_bucket
from feedscope.functions.times import (
    Period,
    last_complete_slot,
    timestamp_ntz_literal,
    slot_start,
)
from feedscope.operators.reshape import create_small_df
from tests.support import to_datetime


def evaluate(spark, schema: str, rows: list, build_expr) -> list:
    """Apply `build_expr` to the input columns and return its values in row order."""
    df = create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [
        value for (value,) in df.select(build_expr(*map(F.col, df.columns))).collect()
    ]


@pytest.mark.parametrize("buckets", [1, 7, 500, 2**31 - 1])
def test_hash_bucket_matches_unsigned_xxhash64(spark, buckets):
    rng = random.Random(1)
    ids = [
        0,
        1,
        2,
        3,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    expected = [
        xxhash.xxh64_intdigest(n.to_bytes(8, "little", signed=True)) % buckets
        for n in ids
    ]
    assert (
        evaluate(spark, "id bigint", ids, lambda column: hash_bucket(column, buckets))
        == expected
    )


def test_hash_bucket_does_not_widen_int_ids(spark):
    assert evaluate(
        spark, "id int", [1, 2, 3], lambda column: hash_bucket(column, 500)
    ) == [397, 162, 407]


def test_quotients_are_rounded_half_even_as_exact_fractions(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(0, 450, 3)
        for denominator in (1, 3, 8, 40, 200)
    ] + [(43, 200), (107, 40)]
    expected = [
        str(float(round(Fraction(*pair), 2))).replace(".", ",") for pair in pairs
    ]
    formatted = evaluate(
        spark,
        "a bigint, b bigint",
        [*pairs, (1, 0)],
        lambda a, b: text.format_quotient(a, b, 2),
    )
    assert formatted == [*expected, None]


def test_decimal_and_signed_percent_formatting(spark):
    assert evaluate(
        spark, "x double", [1234567.891, 0.5], lambda x: text.format_decimal(x, 2)
    ) == ["1234567,89", "0,50"]
    percents = evaluate(
        spark, "x double", [2.333, -0.909, 0.0, None], text.signed_percent_text
    )
    assert percents == ["+233%", "-91%", "+0%", None]


def test_t_p_value_matches_closed_forms(spark):
    statistics = [0.0, 1e-9, -0.3, 1.0, 2.5, -40.0]
    cases = {(t, 1.0): 1 - 2 * math.atan(abs(t)) / math.pi for t in statistics}
    cases |= {(t, 2.0): 1 - abs(t) / math.sqrt(2 + t * t) for t in statistics}
    p_values = evaluate(
        spark, "t double, df double", list(cases), distributions.t_two_sided
    )
    assert p_values == pytest.approx(list(cases.values()), rel=1e-10)


@pytest.mark.parametrize("df", [1e8, 5e9])
def test_t_p_value_converges_to_normal_for_large_degrees_of_freedom(spark, df):
    statistics = [1e-5, 0.5, 1.96, 6.0]
    p_values = evaluate(
        spark,
        "t double, df double",
        [(t, df) for t in statistics],
        distributions.t_two_sided,
    )
    assert p_values == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for t in statistics], rel=1e-5
    )


def test_normal_quantile_matches_inverse_cdf_including_extreme_tails(spark):
    probabilities = [
        0.5,
        0.075,
        0.925,
        0.3,
        0.01,
        0.999,
        1e-6,
        1e-11,
        1e-13,
        1e-40,
        1 - 1e-12,
    ]
    quantiles = evaluate(
        spark, "p double", probabilities, distributions.normal_quantile
    )
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-14, abs=0
    )


def test_kolmogorov_tail_matches_series_on_both_sides_of_branch_threshold(spark):
    points = [0.2, 0.7, 0.999, 1.0, 1.358, 5.0]
    expected = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 200))
        for x in points
    ]
    assert evaluate(
        spark, "x double", [0.0, *points], distributions.kolmogorov_tail
    ) == pytest.approx([1, *expected])


def test_p_values_are_null_for_null_input(spark):
    def coalesce_p_values(x):
        return F.coalesce(
            distributions.t_two_sided(x, F.lit(3)),
            distributions.normal_two_sided_p_value(x),
            distributions.chi_square_tail(x, 4),
            distributions.kolmogorov_tail(x),
        )

    assert evaluate(spark, "x double", [None], coalesce_p_values) == [None]


@pytest.mark.parametrize(
    ("now", "slot"),
    [
        ("2022-11-21 19:20", "2022-11-21 19:00"),
        ("2022-11-21 19:15", "2022-11-21 19:00"),
        ("2022-11-21 19:14:59.999999", "2022-11-21 18:45"),
        ("2022-11-11 00:05", "2022-11-10 23:45"),
    ],
)
def test_last_complete_slot(now, slot):
    assert last_complete_slot(to_datetime(now)) == to_datetime(slot)


def test_slot_start_ignores_dst_in_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_df = spark.range(1).select(
        timestamp_ntz_literal(to_datetime("2022-03-27 02:40")).alias("time")
    )
    assert dst_gap_df.select(slot_start()).first()[0] == to_datetime("2022-03-27 02:30")


def test_rejects_timezone_aware_datetimes_and_reversed_periods():
    with pytest.raises(ValueError, match="time zone"):
        timestamp_ntz_literal(datetime(2022, 1, 1, tzinfo=timezone.utc))
    with pytest.raises(ValueError, match="cannot start"):
        Period(date(2022, 1, 2), date(2022, 1, 1))


def test_period_bounds_are_inclusive():
    assert Period.before(date(2022, 3, 2), 2).dates() == [
        date(2022, 2, 28),
        date(2022, 3, 1),
    ]
    assert Period.ending(date(2022, 3, 8), 7).earlier(7) == Period(
        date(2022, 2, 23), date(2022, 3, 1)
    )
