"""Rounding rules for stored monetary amounts, percent changes and mean changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlake.schemas import MONEY

PERCENT = "decimal(18,2)"


def cents(value: str) -> Column:
    """Round a double to cents: multiply by 100, round half to even, then divide by 100.

    Overflow fails the job. ``round`` and ``bround`` are not equivalent, because both operate on
    the decimal string representation.
    """
    return F.expr(f"CAST(rint(({value}) * 100) / 100 AS {MONEY})")


def try_cents(value: str) -> Column:
    """Round like ``cents``, but return null for NaN, infinity and overflow."""
    return F.expr(f"try_cast(rint(({value}) * 100) / 100 AS {MONEY})")


def percent_change(current: str, previous: str) -> Column:
    """Compute the percent change between two decimals, rounded half away from zero.

    Returns null if ``previous`` is zero.
    """
    change_sql = f"try_divide(({current} - {previous}) * 100, {previous})"
    return F.expr(f"CAST(round({change_sql}, 2) AS {PERCENT})")


def mean_change(change: str) -> Column:
    """Aggregate decimal changes into their mean, rounded half to even to two decimal places.

    ``avg`` would first round to six places, which can turn a near tie into a tie.
    """
    return F.expr(
        f"CAST(bround(try_divide(sum({change}), count({change})), 2) AS {PERCENT})"
    )
