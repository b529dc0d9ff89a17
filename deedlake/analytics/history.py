"""Historical analyses of the stored zone table across all periods.

The table has one row per postal code and month. Windows partitioned by postal code are therefore
bounded by the number of months, and those by department and period by 1,000 possible codes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.money import percent_change
from deedlake.functions.parsing import extract_department
from deedlake.functions.periods import month_index, lag_if_consecutive, period_of_index
from deedlake.operators.joins import lookup_join
from deedlake.operators.ordering import row_number_within
from deedlake.operators.sales import get_dated_sales
from deedlake.operators.trends import change_summary
from deedlake.schemas import PERIOD_COLUMNS
from deedlake.sources.scratch import checkpoint


def _with_month_index(zones: DataFrame) -> DataFrame:
    """Drop rows with an invalid month, including the default of 0, and add a ``month`` index."""
    return zones.filter("mois BETWEEN 1 AND 12").withColumn("month", month_index())


def like_for_like_trend(zones: DataFrame) -> DataFrame:
    """Compute the month-over-month change in each postal code's median where both months exist."""
    previous_median = lag_if_consecutive(
        "struct(prix_m2_median)", ["code_postal"], "month"
    )
    return (
        _with_month_index(zones)
        .withColumn("before", previous_median)
        .filter("before IS NOT NULL")
        .selectExpr(
            "code_postal",
            "arrondissement",
            *PERIOD_COLUMNS,
            "prix_m2_median AS prix_m2_median_courant",
            "before.prix_m2_median AS prix_m2_median_precedent",
        )
        .withColumn(
            "variation_pct",
            percent_change("prix_m2_median_courant", "prix_m2_median_precedent"),
        )
    )


def summarise_trends(zones: DataFrame) -> DataFrame:
    """Summarise like-for-like changes per department and month: largest rise and fall, and mean."""
    changes = (
        like_for_like_trend(zones)
        .filter("variation_pct IS NOT NULL")
        .withColumn("dept", extract_department("code_postal"))
    )
    return change_summary(
        changes, ["dept", *PERIOD_COLUMNS], "code_postal"
    ).withColumnsRenamed(
        {
            "n_changes": "n_zones",
            "highest": "code_plus_hausse",
            "lowest": "code_plus_baisse",
        }
    )


def department_rankings(zones: DataFrame, k: int = 20) -> DataFrame:
    """Rank the ``k`` most expensive postal codes per department and period.

    Each row also includes the postal code's rank in the previous month.
    """
    order_by = "prix_m2_median DESC NULLS FIRST, code_postal"
    return (
        _with_month_index(zones)
        .withColumn("dept", extract_department("code_postal"))
        .withColumn("position", row_number_within(["dept", "month"], order_by))
        .withColumn(
            "previous_position",
            lag_if_consecutive("position", ["code_postal"], "month"),
        )
        .filter(f"position <= {k}")
        .select(
            "dept",
            *PERIOD_COLUMNS,
            "position",
            "code_postal",
            "prix_m2_median",
            "nb_transactions",
            "previous_position",
        )
    )


def forward_fill_months(zones: DataFrame) -> DataFrame:
    """Build a continuous monthly series per postal code, forward-filling missing medians.

    Each stored row is exploded into the months up to the next row, which avoids a calendar join.
    Years outside 2000-2099 are dropped: they are defaults or typos, and would create gaps of
    thousands of months.
    """
    zone_window = "OVER (PARTITION BY code_postal ORDER BY month)"
    observation_expr = "IF(prix_m2_median IS NULL, NULL, struct(month, prix_m2_median))"
    return (
        _with_month_index(zones.filter("annee BETWEEN 2000 AND 2099"))
        .selectExpr(
            "code_postal",
            "month",
            f"last({observation_expr}) IGNORE NULLS {zone_window} AS known",
            f"coalesce(lead(month) {zone_window} - 1, month) AS last_month",
        )
        .withColumn("filled", F.expr("explode(sequence(month, last_month))"))
        .withColumns(period_of_index("filled"))
        .selectExpr(
            "code_postal",
            *PERIOD_COLUMNS,
            "filled = month AS is_stored",
            "known.prix_m2_median",
            "int(filled - known.month) AS months_stale",
        )
    )


def join_sales_to_snapshots(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each dated sale to its postal code's latest positive median before the sale month.

    The as-of lookup runs on distinct postal codes and months to avoid a window over all sales.
    """
    join_keys = ["code_postal", *PERIOD_COLUMNS]
    sales = checkpoint(get_dated_sales(lines).select("line_id", *join_keys, "prix_m2"))
    snapshots = zones.filter("prix_m2_median > 0").selectExpr(
        *join_keys, "struct(annee, mois, prix_m2_median AS median) AS snapshot"
    )
    # A sale month sorts before that month's snapshot, so only strictly earlier snapshots match.
    asof_window = "PARTITION BY code_postal ORDER BY annee, mois, snapshot IS NOT NULL"
    benchmarks = (
        sales.select(*join_keys)
        .distinct()
        .unionByName(snapshots, allowMissingColumns=True)
        .withColumn(
            "benchmark", F.expr(f"last(snapshot) IGNORE NULLS OVER ({asof_window})")
        )
        .filter("snapshot IS NULL")
        .drop("snapshot")
    )
    return lookup_join(sales, benchmarks, join_keys).selectExpr(
        "line_id",
        "code_postal",
        "prix_m2",
        "benchmark.annee AS ref_annee",
        "benchmark.mois AS ref_mois",
        "benchmark.median AS ref_median",
        "prix_m2 / benchmark.median AS ratio",
    )
