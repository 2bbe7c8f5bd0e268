"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of two longs.

    Dividing as decimal(20,0) keeps 18 decimal places, so a quotient just
    below an integer is never rounded up to it, as a double could be.
    """
    return F.floor(a.cast("decimal(20,0)") / b.cast("decimal(20,0)")).cast("long")


def mean_round_up(total: Column, count: Column) -> Column:
    """Mean ``total / count`` at two decimals, rounded away from zero.

    Computed on the exact integers: ``sign(s) * ceil(100 |s| / n) / 100``.
    Rounding a double quotient instead would turn 4/3 into 1.33, and
    ``ceil`` on the double quotient turns 11/10 into 1.11.
    """
    s = total.cast("long")
    n = count.cast("long")
    hundredths = floor_div(F.abs(s) * F.lit(100) + n - F.lit(1), n)
    magnitude = hundredths.cast("double") / F.lit(100.0)
    return (
        F.when(n.isNull() | (n == 0), F.lit(None).cast("double"))
        .when(s < 0, -magnitude)
        .otherwise(magnitude)
    )


def whole_minutes(start_ms: Column, end_ms: Column) -> Column:
    """Whole minutes from ``start_ms`` to ``end_ms``, rounded down."""
    return floor_div(end_ms - start_ms, F.lit(60000))


def tpm_tenths(minutes: Column) -> Column:
    """Predicted oil wear ``0.2 * minutes + 10`` in tenths, exactly: ``2 * (m + 50)``."""
    return (minutes + F.lit(50)) * F.lit(2)


def tenths_text(tenths: Column) -> Column:
    """Write a count of tenths with one decimal, e.g. 150 as '15.0' and -3 as '-0.3'."""
    t = tenths.cast("long")
    magnitude = F.abs(t)
    text = F.concat(
        floor_div(magnitude, F.lit(10)).cast("string"), F.lit("."), (magnitude % 10).cast("string")
    )
    return F.when(t < 0, F.concat(F.lit("-"), text)).otherwise(text)
