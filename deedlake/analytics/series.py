"""Price time series based on sale date rather than run date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.money import cents, percent_change
from deedlake.functions.parsing import extract_department
from deedlake.functions.periods import month_index, lag_if_consecutive, period_of_index
from deedlake.operators.figures import compute_zone_metrics
from deedlake.operators.quantiles import median, summarise
from deedlake.operators.sales import get_dated_sales
from deedlake.schemas import PERIOD_COLUMNS
from deedlake.sources.scratch import checkpoint_with_count

# Inclusive lower bounds, in square metres, of each area bucket after the first.
AREA_BUCKET_BOUNDS = (30, 60, 100)


def compute_monthly_zone_metrics(lines: DataFrame) -> DataFrame:
    """Compute metrics per postal code and sale month, with the median's month-over-month change."""
    return (
        compute_zone_metrics(get_dated_sales(lines), ["code_postal", *PERIOD_COLUMNS])
        .withColumn("month", month_index())
        .withColumn(
            "before", lag_if_consecutive("prix_m2_median", ["code_postal"], "month")
        )
        .withColumn("variation_pct", percent_change("prix_m2_median", "before"))
        .drop("month", "before")
    )


def year_over_year(lines: DataFrame) -> DataFrame:
    """Compare each postal code's quarterly count and median with the same quarter a year earlier."""
    group_keys = ["code_postal", "annee", "quarter"]
    series_keys = ["code_postal", "quarter"]
    quarterly_summary = summarise(
        get_dated_sales(lines).select(*group_keys, "prix_m2"),
        group_keys,
        {"n_sales": "count(*)", "prix_m2_median": median("prix_m2")},
    )
    prior_year_cols = {
        "n_sales_before": F.coalesce(
            lag_if_consecutive("n_sales", series_keys, "annee"), F.lit(0)
        ),
        "prix_m2_median_before": lag_if_consecutive(
            "prix_m2_median", series_keys, "annee"
        ),
    }
    return (
        quarterly_summary.withColumn("prix_m2_median", cents("prix_m2_median"))
        .withColumns(prior_year_cols)
        .withColumn(
            "variation_pct", percent_change("prix_m2_median", "prix_m2_median_before")
        )
    )


def rolling_median(lines: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute the exact median price over the trailing ``window_months`` months.

    Returns one row per postal code and month with at least one sale.
    """
    sales, n_sales = checkpoint_with_count(
        get_dated_sales(lines).select(
            "code_postal", month_index().alias("month"), "prix_m2"
        )
    )
    windowed_sales = sales.withColumn(
        "last", F.expr(f"explode(sequence(month, month + {window_months - 1}))")
    )
    metrics = {
        "n_sales": "count(*)",
        "median_prix_m2": median("prix_m2"),
        "newest": "max(month)",
    }
    return (
        summarise(windowed_sales, ["code_postal", "last"], metrics, size_bound=n_sales)
        .filter("newest = last")
        .withColumns(period_of_index("last"))
        .select("code_postal", *PERIOD_COLUMNS, "n_sales", "median_prix_m2")
    )


def mix_adjusted_index(lines: DataFrame, base_year: int = 2021) -> DataFrame:
    """Compute a quarterly price index per department using the base year's location and size mix.

    Each stratum is a postal code and area bucket, weighted by its sale count in ``base_year``.
    """
    area_bucket_expr = " + ".join(
        f"int(area >= {bound})" for bound in AREA_BUCKET_BOUNDS
    )
    sales, n_sales = checkpoint_with_count(
        get_dated_sales(lines).selectExpr(
            "code_postal",
            f"{area_bucket_expr} AS size_class",
            "annee",
            "quarter",
            "prix_m2",
        )
    )
    # Quarter 0 represents the whole base year.
    periods_expr = (
        f"explode(IF(annee = {base_year}, array(quarter, 0), array(quarter)))"
    )
    strata = summarise(
        sales.withColumn("quarter", F.expr(periods_expr)),
        ["code_postal", "size_class", "annee", "quarter"],
        {"weight": "count(*)", "median": median("prix_m2")},
        size_bound=n_sales,
    )
    base_expr = "max(IF(quarter = 0, struct(weight, median), NULL))"
    return (
        strata.withColumn(
            "base", F.expr(f"{base_expr} OVER (PARTITION BY code_postal, size_class)")
        )
        .filter("quarter > 0 AND base IS NOT NULL")
        .groupBy(extract_department("code_postal").alias("dept"), "annee", "quarter")
        .agg(
            F.expr("count(*) AS n_strata"),
            F.expr(
                "100 * sum(base.weight * median) / sum(base.weight * base.median) price_index"
            ),
        )
    )


def compute_late_arrival_revisions(
    lines: DataFrame, late_after_days: int = 90
) -> DataFrame:
    """Compute arrival delays and medians with and without late sales, per department and month."""
    keys = ["dept", *PERIOD_COLUMNS]
    sales, n_sales = checkpoint_with_count(
        get_dated_sales(lines.filter("created_at IS NOT NULL")).selectExpr(
            *keys, "prix_m2", "datediff(date(created_at), sale_date) AS delay"
        )
    )
    metrics = {
        "n_sales": "count(*)",
        "n_late": "count_if(on_time IS NULL)",
        "median_delay": median("delay"),
        "median_on_time": median("on_time"),
        "median_final": median("prix_m2"),
    }
    flagged = sales.withColumn(
        "on_time", F.expr(f"IF(delay <= {late_after_days}, prix_m2, NULL)")
    )
    return summarise(flagged, keys, metrics, size_bound=n_sales)
