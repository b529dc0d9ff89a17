"""Apartment valuation from location and size, at the price level of the latest sales.

The model is additive in ln(price per square metre): the postal code median, a size effect, the
recent market level, and postal code and street adjustments. The adjustments are shrunk towards zero
where sales are sparse, so an unseen location falls back to the next broader level.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.periods import month_index
from deedlake.functions.text import street
from deedlake.operators.joins import lookup_join, join_summary
from deedlake.operators.quantiles import median, summarise
from deedlake.operators.sales import POSTAL_CODES, get_dated_sales
from deedlake.schemas import TableSpec
from deedlake.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from deedlake.sources.stored import StoredTable

log = logging.getLogger(__name__)

# One row for the 'country', one per 'zone' and one per 'street'.
MODEL_TABLE = TableSpec(
    name="valuation_model",
    columns={
        "trained_before": "int",
        "scope": "string",
        "code_postal": "string",
        "street_id": "bigint",
        "median": "double",
        "adjustment": "double",
        "size_effect": "double",
    },
    keys=("trained_before", "scope", "code_postal", "street_id"),
    partition_by=("trained_before",),
)

# Sales beyond this log distance from their postal code median are mostly multi-lot deeds or typos.
_OUTLIER_THRESHOLD = 0.6
# Half-life of a sale's weight in the recent price level.
_HALF_LIFE_MONTHS = 4
# Shrinkage prior: each adjustment is fitted as if it had this many extra zero-residual sales.
_PRIOR_SALES = {"zone": 20, "street": 3}


@dataclass(frozen=True)
class Sales:
    """Checkpointed dated sales with the model's features, and their row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, lines: DataFrame) -> "Sales":
        features = {
            "street_id": F.xxhash64(street("adresse_nom_voie")),
            "month": month_index(),
        }
        columns = (
            "line_id",
            "annee",
            "code_postal",
            "price",
            "area",
            "prix_m2",
            *features,
        )
        return cls(
            *checkpoint_with_count(
                get_dated_sales(lines).withColumns(features).select(*columns)
            )
        )


def _fit_size_and_time_effects(inliers: DataFrame) -> tuple[float, DataFrame]:
    """Fit the within-month size effect and each month's price ``level`` and ``weight``."""
    monthly_stats, metrics = checkpoint_with_metrics(
        inliers.groupBy("month").agg(
            F.expr("count(*) AS n"),
            F.expr("avg(gap) AS mean_gap"),
            F.expr("avg(size) AS mean_size"),
            F.expr("regr_sxy(gap, size) AS covariation"),
            F.expr("regr_sxx(gap, size) AS variation"),
        ),
        size_effect="nvl(sum(covariation) / (sum(variation) + 1), 0)",
        last_month="nvl(max(month), 0)",
    )
    return metrics["size_effect"], monthly_stats.selectExpr(
        "month",
        f"mean_gap - {metrics['size_effect']}D * mean_size AS level",
        f"n * pow(0.5, ({metrics['last_month']} - month) / {_HALF_LIFE_MONTHS}) AS weight",
    )


def _fit_location_effects(
    inliers: DataFrame, residual_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Fit shrunk means of ``residual_expr`` per postal code, then of the remainder per street."""
    residual_sums = checkpoint(
        inliers.groupBy("code_postal", "street_id").agg(
            F.expr("count(*) AS n"), F.expr(f"sum({residual_expr}) AS total")
        )
    )
    zones = residual_sums.groupBy("code_postal").agg(
        F.expr(f"sum(total) / (sum(n) + {_PRIOR_SALES['zone']}) AS adjustment")
    )
    streets = lookup_join(
        residual_sums, zones, ["code_postal"], lookup_rows=POSTAL_CODES
    ).selectExpr(
        "code_postal",
        "street_id",
        f"(total - n * adjustment) / (n + {_PRIOR_SALES['street']}) AS adjustment",
    )
    return zones, streets


def train(sales: Sales, before_year: int) -> DataFrame:
    """Train on the sales dated before ``before_year`` and return the ``MODEL_TABLE`` rows."""
    training_sales = sales.rows.filter(f"annee < {before_year}")
    # The empty postal code represents the whole country.
    with_national = training_sales.selectExpr(
        "explode(array(code_postal, '')) AS code_postal", "prix_m2"
    )
    medians = checkpoint(
        summarise(
            with_national,
            ["code_postal"],
            {"median": median("prix_m2")},
            size_bound=sales.count,
        )
    )
    inliers = (
        lookup_join(
            training_sales, medians, ["code_postal"], lookup_rows=POSTAL_CODES + 1
        )
        .selectExpr("*", "ln(area) AS size", "ln(prix_m2 / median) AS gap")
        .filter(f"abs(gap) <= {_OUTLIER_THRESHOLD}")
    )
    size_effect, levels = _fit_size_and_time_effects(inliers)
    recent_level = levels.selectExpr(
        "nvl(sum(weight * level) / sum(weight), 0) AS adjustment"
    )
    zones, streets = _fit_location_effects(
        lookup_join(inliers, levels, ["month"]), f"gap - {size_effect}D * size - level"
    )

    country_rows = join_summary(
        medians.filter("code_postal = ''"), recent_level, []
    ).selectExpr(
        "'country' AS scope", "median", "adjustment", f"{size_effect}D AS size_effect"
    )
    zone_rows = (
        medians.filter("code_postal <> ''")
        .join(zones, "code_postal", "left")
        .selectExpr("'zone' AS scope", "*")
    )
    street_rows = streets.selectExpr("'street' AS scope", "*")
    return (
        country_rows.unionByName(zone_rows, allowMissingColumns=True)
        .unionByName(street_rows, allowMissingColumns=True)
        .withColumn("trained_before", F.lit(before_year))
    )


def estimate(model: DataFrame, apartments: DataFrame) -> DataFrame:
    """Add ``estimate`` and ``baseline`` (area times the postal code median).

    Return no rows if the model is empty.
    """
    country = model.filter("scope = 'country'").selectExpr(
        "median AS national_median", "adjustment AS recent_level", "size_effect"
    )
    zones = model.filter("scope = 'zone'").selectExpr(
        "code_postal", "median", "adjustment of_zone"
    )
    streets = model.filter("scope = 'street'").selectExpr(
        "code_postal", "street_id", "adjustment AS of_street"
    )
    enriched = lookup_join(apartments, streets, ["code_postal", "street_id"], "left")
    enriched = lookup_join(
        enriched, zones, ["code_postal"], "left", lookup_rows=POSTAL_CODES
    )
    effects = (
        "recent_level + size_effect * ln(area) + nvl(of_zone, 0) + nvl(of_street, 0)"
    )
    return (
        join_summary(enriched, country, [])
        .filter("national_median IS NOT NULL")
        .withColumn("baseline", F.expr("area * coalesce(median, national_median)"))
        .selectExpr(
            *apartments.columns, "baseline", f"baseline * exp({effects}) AS estimate"
        )
    )


def train_and_estimate(
    lines: DataFrame, model_table: StoredTable, from_year: int
) -> DataFrame:
    """Train on sales before ``from_year``, save the model and score the rest with the saved copy.

    Log the median relative errors of the model and the baseline.
    """
    sales = Sales.of(lines)
    model_table.replace_partitions(train(sales, from_year))
    model = model_table.read().filter(f"trained_before = {from_year}")
    predictions, n_predictions = checkpoint_with_count(
        estimate(model, sales.rows.filter(f"annee >= {from_year}")).selectExpr(
            "line_id",
            "price",
            "estimate",
            "abs(estimate - price) / price AS model_error",
            "abs(baseline - price) / price AS baseline_error",
        )
    )
    metrics = {name: median(name) for name in ("model_error", "baseline_error")}
    errors = summarise(predictions, [], metrics, size_bound=n_predictions).head()
    log.info(
        "Median valuation error on %d sales: model %s, baseline %s.",
        n_predictions,
        *errors,
    )
    return predictions.drop(*metrics)
