"""Job entry points that run each model on the source lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.lake import Lake
from deedlake.models import (
    forecast,
    indices,
    property_type,
    segments,
    unusual,
    valuation,
)
from deedlake.sources.inputs import read_lines

# Predictive models are trained on sales before this year and evaluated on the rest.
TEST_YEAR = 2025


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index per department from resales of the same apartments."""
    return indices.fit_repeat_sales_index(read_lines(spark, data_dir))


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hedonic regression of price per square metre on area and time for each department."""
    return indices.fit_hedonic_model(read_lines(spark, data_dir))


def estimate_sale_prices(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Train and store a valuation model on past sales, and estimate the price of newer ones."""
    model_table = Lake(spark, lake_dir).table(valuation.MODEL_TABLE)
    return valuation.train_and_estimate(
        read_lines(spark, data_dir), model_table, test_year
    )


def infer_property_type(
    spark: SparkSession, data_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train a property type classifier and impute missing types."""
    return property_type.infer_types(read_lines(spark, data_dir), test_year)


def zone_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into four segments by median price and apartment size."""
    return segments.segment_zones(read_lines(spark, data_dir))


def forecast_zone_prices(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Forecast each postal code's median price for four quarters and compare with actuals."""
    return forecast.forecast_year(read_lines(spark, data_dir), year)


def unusual_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's anomaly score from its price, size, rooms, location and timing."""
    return unusual.score_sales(read_lines(spark, data_dir))
