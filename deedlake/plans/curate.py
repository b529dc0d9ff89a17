"""Jobs that clean source lines into sales and compute a run's metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedlake.functions.periods import period_columns
from deedlake.lake import Lake
from deedlake.market import DEFAULT_RUN_TIME, PARIS, Market, Period
from deedlake.operators import figures, quality
from deedlake.operators.columns import normalise_columns, require_columns
from deedlake.operators.ordering import row_number_within
from deedlake.operators.sales import (
    filter_analysed_department,
    checkpoint_sales_in_postal_codes,
    get_market_sales,
    filter_sales,
)
from deedlake.schemas import MARKET_FIGURES, PERIOD_COLUMNS, ZONE_FIGURES
from deedlake.session import run_concurrently
from deedlake.sources.inputs import read_lines, table_path


def load_validated_sales(
    spark: SparkSession, data_dir: str, market: Market = PARIS
) -> tuple[DataFrame, int]:
    """Normalise column names and return the market's checkpointed sales and their count.

    If required columns are missing, raises an error listing all of them.
    """
    raw_lines = spark.read.parquet(table_path(data_dir, "mutations"))
    lines = require_columns(normalise_columns(raw_lines))
    return checkpoint_sales_in_postal_codes(
        filter_analysed_department(lines, market), market
    )


def clean_sales(
    spark: SparkSession, data_dir: str, market: Market = PARIS
) -> DataFrame:
    """Parse and filter the source lines into the sales used for all of a market's metrics."""
    return get_market_sales(read_lines(spark, data_dir), market).selectExpr(
        "line_id",
        "code_postal",
        "arrondissement",
        "price AS valeur_fonciere",
        "area AS surface_reelle_bati",
        "prix_m2",
    )


def curate_zone_stats(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    market: Market = PARIS,
) -> DataFrame:
    """Compute price metrics per postal code, adding the run's period and a row number."""
    sales, n_sales = load_validated_sales(spark, data_dir, market)
    return (
        figures.compute_zone_metrics(sales, size_bound=n_sales)
        .withColumns(period_columns(Period.of(run_time)))
        .select("code_postal", "arrondissement", *PERIOD_COLUMNS, *ZONE_FIGURES)
        .withColumn(
            "position", row_number_within(PERIOD_COLUMNS, "arrondissement, code_postal")
        )
    )


def curate_market_stats(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    market: Market = PARIS,
) -> DataFrame:
    """Compute city-wide metrics, adding the run's period."""
    sales = get_market_sales(read_lines(spark, data_dir), market)
    metrics = figures.compute_market_metrics(sales).withColumns(
        period_columns(Period.of(run_time))
    )
    return metrics.select(*PERIOD_COLUMNS, *MARKET_FIGURES)


def district_means(
    spark: SparkSession, data_dir: str, market: Market = PARIS
) -> DataFrame:
    """Compute the mean price per district and flag the most and least expensive."""
    return figures.compute_district_means(
        get_market_sales(read_lines(spark, data_dir), market)
    )


def filter_funnel(
    spark: SparkSession, data_dir: str, market: Market = PARIS
) -> DataFrame:
    """Count the lines removed by each business filter."""
    return quality.compute_filter_funnel(read_lines(spark, data_dir), market)


def misfiled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales misrouted at landing because their department and postal code disagree."""
    return quality.misfiled_sales(read_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of the extract."""
    return quality.profile_columns(read_lines(spark, data_dir))


def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Split sale candidates into accepted and quarantined tables; return the rejection reasons.

    Writes ``audit/accepted_sales`` and ``audit/quarantine``; the latter keeps all source columns.
    """
    lake = Lake(spark, lake_dir)
    lines = read_lines(spark, data_dir)
    _, quarantine = run_concurrently(
        spark,
        lambda: lake.write_audit("accepted_sales", run_time, filter_sales(lines)),
        lambda: lake.write_audit(
            "quarantine", run_time, quality.get_quarantined_lines(lines)
        ),
    )
    return quarantine.select("line_id", "reason", "raw_value")
