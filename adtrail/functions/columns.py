"""Column-level helpers built only from Spark's JVM-side functions.

They keep whole-stage code generation intact: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.config import MONTH_NAMES, WEEKDAY_NAMES


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no(passes: Column) -> Column:
    """'Yes' when the condition is true; 'No' when it is false or unknown (NULL)."""
    return F.when(passes, F.lit("Yes")).otherwise(F.lit("No"))


def no_when(fails: Column) -> Column:
    """'No' when the failure condition is true; 'Yes' when it is false or unknown."""
    return F.when(fails, F.lit("No")).otherwise(F.lit("Yes"))


def ok_when(passes: Column) -> Column:
    return F.when(passes, F.lit("OK")).otherwise(F.lit("Not OK"))


def is_true(c) -> Column:
    """True only for a true boolean; NULL counts as false."""
    return F.coalesce(col_(c), F.lit(False))


def equals_exactly(c, value) -> Column:
    """Null-safe equality to a literal: NULL never equals, and the result is never NULL."""
    return col_(c).eqNullSafe(F.lit(value))


def normalize_upper(c) -> Column:
    return F.upper(F.trim(col_(c)))


def normalize_lower(c) -> Column:
    return F.lower(F.trim(col_(c)))


def minutes_between(start, end) -> Column:
    """``end - start`` in signed, unrounded minutes, from whole microseconds.

    Works on wall-clock (NTZ) timestamps; NULL when either side is NULL.
    """
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)).cast("double") / F.lit(60_000_000.0)


def round_half_even(x, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even, the way NumPy does (scale, rint, unscale)."""
    scale = float(10 ** digits)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def round_half_away(x, digits: int = 0) -> Column:
    """Round with ties away from zero (SQL ``round``)."""
    return F.round(col_(x), digits)


def percent(numerator, denominator, digits: int | None = 1) -> Column:
    """100 x numerator / denominator, NULL for a zero or NULL denominator.

    Rounded half-to-even to ``digits`` decimals, or unrounded when ``digits`` is None.
    """
    ratio = F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double")) * F.lit(100.0)
    return ratio if digits is None else round_half_even(ratio, digits)


def ratio(numerator, denominator) -> Column:
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def exact_sum(c) -> Column:
    """Sum money exactly (as decimal) so the result cannot depend on partitioning or order.

    An empty or all-NULL sum is 0.0.
    """
    return F.coalesce(F.sum(col_(c).cast("decimal(38,6)")).cast("double"), F.lit(0.0))


def date_key(d) -> Column:
    """yyyymmdd integer key of a date."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_in_range(d, start: dt.date, end: dt.date) -> Column:
    """yyyymmdd key when the date lies in [start, end] (the calendar), else NULL.

    Equivalent to looking the date up in the calendar dimension, without a join.
    """
    d = col_(d)
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def date_from_key(k) -> Column:
    return F.to_date(col_(k).cast("string"), "yyyyMMdd")


def iso_weekday(d) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(col_(d)) + F.lit(1)).cast("int")


def month_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(col_(d)))


def weekday_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in WEEKDAY_NAMES]), iso_weekday(d))


def display_platform(p) -> Column:
    """Display platform for reports: 'ios' -> 'iOS', 'android' -> 'Android', anything else NULL."""
    p = col_(p)
    return F.when(p == F.lit("ios"), F.lit("iOS")).when(p == F.lit("android"), F.lit("Android"))


def concat_key(s, ts) -> Column:
    """Text key of an id followed by a timestamp's text ('YYYY-MM-DD HH:MM:SS[.fff]').

    The timestamp's text drops trailing fractional zeros; NULL if either part is NULL.
    """
    return F.concat(col_(s), col_(ts).cast("string"))
