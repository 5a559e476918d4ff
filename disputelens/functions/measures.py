"""Measures used by every summary.

All rates are percentages on a 0-100 scale with one decimal, computed in
double and rounded half up; a zero denominator gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` rounded half up to one decimal; null when ``d`` is 0 or null."""
    return F.round(F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator)), 1)


def money_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` of exact sums, rounded half up to one decimal.

    The division is done on whole numbers, so a value that lies exactly half-way
    is never rounded down; null when ``whole`` is not positive.
    """
    part, whole = part.cast("decimal(30,2)"), whole.cast("decimal(30,2)")
    tenths = F.call_function("div", F.lit(2000) * F.abs(part) + whole, F.lit(2) * whole)
    return F.when(whole > 0, F.when(part < 0, -tenths).otherwise(tenths) / F.lit(10.0))


def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))


def wins() -> Column:
    """Disputes the provider won."""
    return F.count_if(F.col("provider_won"))


def decided() -> Column:
    """Disputes with an outcome (``provider_won`` not null)."""
    return F.count("provider_won")


def batched() -> Column:
    """Disputes filed as part of a batch."""
    return F.count_if(F.col("is_batched"))


def win_rate() -> Column:
    """Provider wins over decided disputes."""
    return rate(wins(), decided())


def batch_rate() -> Column:
    """Batched disputes over all disputes."""
    return rate(batched(), rows())


def priced(offer: str) -> Column:
    """A row whose benchmark price is positive and whose offer is known."""
    return (F.col("qpa") > 0) & F.col(offer).isNotNull()


def offer_pct_of_qpa(offer: str) -> Column:
    """Offers as a percentage of the benchmark price, ratio of exact sums over priced rows."""
    ok = priced(offer)
    return money_pct(F.sum(F.when(ok, F.col(offer))), F.sum(F.when(ok, F.col("qpa"))))


def diff(a: Column | str, b: Column | str) -> Column:
    """``a - b`` rounded half up to one decimal; null when either is null."""
    return F.round(_col(a) - _col(b), 1)


def most_frequent(value: str, count: str = "n") -> Column:
    """Aggregate over pre-counted rows: the value with the highest count,
    ties to the lowest value in code-point order, nulls ignored.

    ``min`` over ``(-count, value)`` streams through the rows with constant
    memory per group, unlike a map of all distinct values.
    """
    ranked = F.when(F.col(value).isNotNull(), F.struct((-F.col(count)).alias("k"), F.col(value).alias("v")))
    return F.min(ranked).getField("v")
