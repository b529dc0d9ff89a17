"""Price metrics for postal codes and whole markets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.functions.money import cents
from deedlake.operators.joins import join_summary
from deedlake.operators.quantiles import Quantile, median, summarise
from deedlake.schemas import MARKET_FIGURES, MONEY, ZONE_FIGURES
from deedlake.sources.scratch import checkpoint_with_count

# Unrounded market-level metrics. The mean is an average of per-sale ratios.
MARKET_METRICS = {
    "n_sales": "count(*)",
    "median_prix_m2": median("prix_m2"),
    "mean_prix_m2": "avg(prix_m2)",
    "median_area": median("area"),
}


def compute_zone_metrics(
    sales: DataFrame,
    keys: Sequence[str] = ("code_postal", "arrondissement"),
    *,
    also: Mapping[str, Quantile | str] | None = None,
    size_bound: int | None = None,
) -> DataFrame:
    """Compute the six zone metrics for each group of sales, rounded to cents.

    ``also`` adds unrounded metrics. ``size_bound`` is passed to ``summarise``; set it if those
    metrics read columns other than the keys, ``area`` and ``prix_m2``.
    """
    metrics = {
        "prix_m2_moyen": "avg(prix_m2)",
        "prix_m2_median": median("prix_m2"),
        "prix_m2_min": "min(prix_m2)",
        "prix_m2_max": "max(prix_m2)",
        "nb_transactions": "count(*)",
        "surface_moyenne": "avg(area)",
        **(also or {}),
    }
    if size_bound is None:
        sales = sales.select(*keys, "area", "prix_m2")
    return round_metrics_to_cents(
        summarise(sales, keys, metrics, size_bound=size_bound)
    )


def round_metrics_to_cents(metrics: DataFrame) -> DataFrame:
    """Round the ``MONEY``-typed zone metrics to cents for storage."""
    return metrics.withColumns(
        {name: cents(name) for name, dtype in ZONE_FIGURES.items() if dtype == MONEY}
    )


def compute_mean_prices(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_sales`` and the unrounded ``mean_prix_m2`` for each group."""
    return sales.groupBy(*keys).agg(
        F.expr("count(*) AS n_sales"), F.expr("avg(prix_m2) AS mean_prix_m2")
    )


def arg_max(key: str, value: str) -> Column:
    """Aggregate to the key with the highest non-null value; ties go to the lowest key."""
    return F.expr(f"min_by({key}, IF({value} IS NULL, NULL, struct(-{value}, {key})))")


def arg_min(key: str, value: str) -> Column:
    """Aggregate to the key with the lowest non-null value; ties go to the lowest key."""
    return F.expr(f"min_by({key}, IF({value} IS NULL, NULL, struct({value}, {key})))")


def summarise_market(
    sales: DataFrame,
    keys: Sequence[str],
    location_col: str,
    *,
    size_bound: int | None = None,
) -> DataFrame:
    """Compute each group's ``MARKET_METRICS`` and its ``dearest`` and ``cheapest`` locations.

    Locations are ranked by mean price.
    """
    if size_bound is None:
        sales, size_bound = checkpoint_with_count(
            sales.select(*keys, location_col, "area", "prix_m2")
        )
    extremes = (
        compute_mean_prices(sales, [*keys, location_col])
        .groupBy(*keys)
        .agg(
            arg_max(location_col, "mean_prix_m2").alias("dearest"),
            arg_min(location_col, "mean_prix_m2").alias("cheapest"),
        )
    )
    overall = summarise(sales, keys, MARKET_METRICS, size_bound=size_bound)
    return join_summary(overall, extremes, keys)


def compute_market_metrics(
    sales: DataFrame, keys: Sequence[str] = (), *, size_bound: int | None = None
) -> DataFrame:
    """Compute the six stored market metrics. Without keys, return one row even for empty input."""
    output_columns = {
        "nb_transactions_total": F.expr("n_sales"),
        "prix_m2_median_paris": cents("median_prix_m2"),
        "prix_m2_moyen_paris": cents("mean_prix_m2"),
        "arrdt_plus_cher": F.expr("dearest"),
        "arrdt_moins_cher": F.expr("cheapest"),
        "surface_mediane": cents("median_area"),
    }
    summary = summarise_market(sales, keys, "arrondissement", size_bound=size_bound)
    return summary.withColumns(output_columns).select(*keys, *MARKET_FIGURES)


def compute_district_means(sales: DataFrame) -> DataFrame:
    """Compute each district's mean price and flag the single most and least expensive districts.

    District codes have two digits, so the unpartitioned windows process at most 100 rows.
    """
    return compute_mean_prices(sales, ["arrondissement"]).selectExpr(
        "*",
        "row_number() OVER (ORDER BY mean_prix_m2 DESC, arrondissement) = 1 AS is_dearest",
        "row_number() OVER (ORDER BY mean_prix_m2, arrondissement) = 1 AS is_cheapest",
    )
