"""Sums and ratios that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE_FACTOR = 10_000
RATE_SCALE_FACTOR = 10_000


def without_nan(number: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))


def money_sum(amount: Column) -> Column:
    """Sum monetary amounts to four decimal places, returning 0 if there are none.

    Amounts are scaled to integers and summed as decimals, so the total is exact until the final
    cast to double. Amounts that overflow bigint (above about 900 trillion) are summed as doubles.
    """
    scaled_amount = F.rint(amount * MONEY_SCALE_FACTOR).try_cast("bigint")
    exact_sum = sum_or_zero(scaled_amount.cast("decimal(20,0)")) / MONEY_SCALE_FACTOR
    return exact_sum.cast("double") + sum_or_zero(
        F.when(scaled_amount.isNull(), amount)
    )


def rate(part: Column, whole: Column) -> Column:
    """Return the ratio of two counts, rounded half up to four decimal places; null if `whole` is 0.

    Integer division avoids floating-point error, so ties such as 57/800 always round up.
    """
    part = part.cast("decimal(20,0)")
    whole = F.nullifzero(whole).cast("decimal(20,0)")
    return (
        F.call_function("div", part * (2 * RATE_SCALE_FACTOR) + whole, whole * 2)
        / RATE_SCALE_FACTOR
    )
