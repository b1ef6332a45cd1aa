"""Number formatting for reports and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_MARK = ","


def format_quotient(
    numerator: Column,
    denominator: Column,
    places: int,
    decimal_mark: str = DECIMAL_MARK,
) -> Column:
    """Format the quotient of two counts, e.g. '0,21', '0,2' or '1,0'. Returns null if the denominator is 0.

    Rounds half-even using integer arithmetic, because a double cannot represent ties such as 0.215 exactly.
    """
    scale_factor = 10**places
    divisor = F.nullif(denominator, F.lit(0))
    scaled = numerator * scale_factor
    truncated = F.call_function("div", scaled, divisor)
    rounded = truncated + (scaled % divisor * 2 + truncated % 2 > divisor).cast("long")
    integer_part = F.call_function("div", rounded, F.lit(scale_factor)).cast("string")
    fractional_part = F.lpad((rounded % scale_factor).cast("string"), places, "0")
    return F.concat(
        integer_part, F.lit(decimal_mark), _strip_trailing_zeros(fractional_part)
    )


def format_decimal(
    value: Column, places: int, decimal_mark: str = DECIMAL_MARK
) -> Column:
    """Format a value with a fixed number of decimal places, e.g. '118,00'."""
    return F.translate(F.format_number(value, places), ".,", decimal_mark)


def format_ratio(
    value: Column, places: int, decimal_mark: str = DECIMAL_MARK
) -> Column:
    """Format a precomputed ratio like `format_quotient`. Rounding applies to its shortest decimal representation."""
    return _strip_trailing_zeros(
        format_decimal(F.bround(value, places), places, decimal_mark)
    )


def signed_percent_text(share: Column) -> Column:
    """Format a fraction as a signed integer percentage, e.g. '+12%'."""
    percent = F.bround(share * 100).cast("long")
    return F.when(percent.isNotNull(), F.format_string("%+d%%", percent))


def words(name: Column | str) -> Column:
    """Replace underscores with spaces in a metric name."""
    return F.translate(name, "_", " ")


def _strip_trailing_zeros(decimal_text: Column) -> Column:
    """Strip trailing zeros, keeping at least one decimal place."""
    return F.regexp_replace(decimal_text, r"(?<=\d)0+$", "")
