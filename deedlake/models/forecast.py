"""Forecast each postal code's median price for the four quarters of a year.

A single postal code's quarterly series is too noisy to extrapolate, but prices are correlated
across codes. The model pools all codes into a market index, extrapolates its latest level with a
damped trend, and preserves each code's offset from that index.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.operators.joins import join_summary
from deedlake.operators.quantiles import median, summarise
from deedlake.operators.sales import get_dated_sales
from deedlake.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

log = logging.getLogger(__name__)

# Observation weights halve with each quarter of age; the slope halves with each quarter ahead.
_DISCOUNT = 0.5
_DAMPING = 0.5
# Clip each postal code's quarterly log price ratio to this bound to limit its effect on the index.
_MAX_SHRINKAGE = 0.4
# Quarters with fewer sales are excluded from evaluation because their medians are too noisy.
_RELIABLE_SALES = 30


def _fit_recent_trend(index: DataFrame) -> DataFrame:
    """Fit the index's last-quarter ``level`` and ``slope`` by discounted least squares."""
    weighted = join_summary(
        index, index.selectExpr("max(step) AS last_step"), []
    ).selectExpr(
        "index",
        "step - last_step AS t",
        f"n * pow({_DISCOUNT}D, last_step - step) AS w",
    )
    moments = {"t": "t", "y": "index", "tt": "t * t", "ty": "t * index"}
    return (
        weighted.selectExpr(
            *(f"sum(w * {term}) / sum(w) AS {name}" for name, term in moments.items())
        )
        .selectExpr("*", "coalesce(try_divide(ty - t * y, tt - t * t), 0) AS slope")
        .selectExpr("y - slope * t AS level", "slope")
    )


def forecast_year(lines: DataFrame, year: int, min_sales: int = 20) -> DataFrame:
    """Forecast ``year`` from earlier sales and return the forecasts alongside the actuals.

    Logs the mean relative error of the forecast and of the baseline (the historical median).
    """
    # Steps are quarters: 1 to 4 in the forecast year, and 0 or less before it.
    sales, n_sales = checkpoint_with_count(
        get_dated_sales(lines)
        .filter(f"annee <= {year}")
        .selectExpr("code_postal", f"(annee - {year}) * 4 + quarter AS step", "prix_m2")
    )
    aggregations = {"n_sales": "count(*)", "median": median("prix_m2")}
    baselines = summarise(
        sales.filter("step <= 0"), ["code_postal"], aggregations, size_bound=n_sales
    )
    quarterly_stats = checkpoint(
        summarise(
            sales, ["code_postal", "step"], aggregations, size_bound=n_sales
        ).join(baselines.toDF("code_postal", "n_past", "baseline"), "code_postal")
    )

    history = quarterly_stats.filter("step <= 0")
    clipped_log_ratio = (
        f"least(greatest(ln(median / baseline), -{_MAX_SHRINKAGE}), {_MAX_SHRINKAGE})"
    )
    index = checkpoint(
        history.groupBy("step").agg(
            F.expr("sum(n_sales) AS n"),
            F.expr(f"sum(n_sales * {clipped_log_ratio}) / sum(n_sales) AS index"),
        )
    )
    # A postal code's historical median reflects the index level at the time of its sales.
    baseline_levels = (
        history.filter(f"n_past >= {min_sales}")
        .join(index, "step")
        .groupBy("code_postal", "baseline")
        .agg(F.expr("sum(n_sales * index) / sum(n_sales) AS index_then"))
    )
    damped_trend = (
        f"slope * {_DAMPING}D * (1 - pow({_DAMPING}D, step)) / (1 - {_DAMPING}D)"
    )
    forecasts = (
        join_summary(baseline_levels, _fit_recent_trend(index), [])
        .withColumn("step", F.expr("explode(sequence(1, 4))"))
        .join(
            quarterly_stats.drop("n_past", "baseline"), ["code_postal", "step"], "left"
        )
        .selectExpr(
            "code_postal",
            "step AS quarter",
            f"baseline * exp(level + {damped_trend} - index_then) AS forecast",
            "coalesce(n_sales, 0) AS n_sales",
            "median AS actual",
            "baseline",
        )
    )

    error_template = "avg(IF(n_sales >= {}, abs({} - actual) / actual, NULL))"
    forecasts, metrics = checkpoint_with_metrics(
        forecasts,
        of_forecast=error_template.format(_RELIABLE_SALES, "forecast"),
        of_baseline=error_template.format(_RELIABLE_SALES, "baseline"),
    )
    log.info(
        "Mean forecast error: model %(of_forecast)s, baseline %(of_baseline)s.", metrics
    )
    return forecasts.drop("baseline")
