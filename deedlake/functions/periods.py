"""Column expressions for calendar-month periods."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlake.market import Period


def period_columns(period: Period) -> dict[str, Column]:
    """Return ``period`` as literal ``annee`` and ``mois`` columns for ``withColumns``."""
    return {"annee": F.lit(period.year), "mois": F.lit(period.month)}


def in_periods(*periods: Period) -> Column:
    """Build a predicate that matches any of ``periods`` and allows partition pruning."""
    return F.expr(
        " OR ".join(f"(annee = {year} AND mois = {month})" for year, month in periods)
    )


def month_index(year: str = "annee", month: str = "mois") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.expr(f"{year} * 12L + {month} - 1")


def period_of_index(index: str) -> dict[str, Column]:
    """Convert a month index to ``annee`` and ``mois`` columns for ``withColumns``."""
    return {
        "annee": F.expr(f"CAST(floor(({index}) / 12) AS INT)"),
        "mois": F.expr(f"CAST(pmod({index}, 12) + 1 AS INT)"),
    }


def lag_if_consecutive(
    value: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    """Return ``value`` from the row in the window partition whose ``order_col`` is exactly one less.

    Unlike ``lag``, this returns null after a gap. Each partition has one row per period, so the
    number of periods bounds the window size.
    """
    return F.expr(
        f"first({value}) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
