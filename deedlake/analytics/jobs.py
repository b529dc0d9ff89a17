"""Job entry points that run each market analysis on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.analytics import (
    deeds,
    history,
    maps,
    markets,
    outliers,
    series,
    sketches,
    streets,
)
from deedlake.lake import Lake
from deedlake.sources.inputs import read_archives, read_catalogs, read_lines, read_table


def like_for_like_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal code's month-over-month change for every stored period."""
    return history.like_for_like_trend(read_table(spark, data_dir, "zone_snapshots"))


def trend_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly trend per department and stored period."""
    return history.summarise_trends(read_table(spark, data_dir, "zone_snapshots"))


def department_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 postal codes by price per department and period, with their previous rank."""
    return history.department_rankings(read_table(spark, data_dir, "zone_snapshots"))


def snapshot_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each postal code's stored medians into a continuous monthly series."""
    return history.forward_fill_months(read_table(spark, data_dir, "zone_snapshots"))


def sale_vs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale with the latest median stored for its postal code before the sale month."""
    zones = read_table(spark, data_dir, "zone_snapshots")
    return history.join_sales_to_snapshots(read_lines(spark, data_dir), zones)


def national_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per postal code and compare each median with the national median."""
    return markets.compute_national_zone_metrics(read_lines(spark, data_dir))


def department_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-level metrics per department and sale year."""
    return markets.compute_department_metrics(read_lines(spark, data_dir))


def watchlist_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-level metrics for each watchlist of postal codes."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return markets.compute_watchlist_metrics(read_lines(spark, data_dir), watchlists)


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sale counts, total value and price quartiles by postal code, department and country.

    Each level is reported by year and overall.
    """
    return markets.price_rollup(read_lines(spark, data_dir))


def room_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each postal code's median price by number of rooms."""
    return markets.room_price_table(read_lines(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram per department and year, in 500-euro bins."""
    return markets.price_histogram(read_lines(spark, data_dir))


def sale_month_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per postal code and sale month, with the month-over-month change."""
    return series.compute_monthly_zone_metrics(read_lines(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each postal code's quarterly metrics year over year to control for seasonality."""
    return series.year_over_year(read_lines(spark, data_dir))


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 12-month rolling median price per postal code."""
    return series.rolling_median(read_lines(spark, data_dir))


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index per department, adjusted for location and size mix."""
    return series.mix_adjusted_index(read_lines(spark, data_dir))


def late_line_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure publication delays and the effect of late-arriving sales on monthly medians."""
    return series.compute_late_arrival_revisions(read_lines(spark, data_dir))


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate lines on each postal code's sale count and median."""
    return deeds.repeated_line_impact(read_lines(spark, data_dir))


def multi_lot_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into deeds and divide each deed's price by its total apartment area."""
    return deeds.aggregate_deeds(read_lines(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apartment resales, with their holding period and price ratio."""
    return deeds.find_resales(read_lines(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines added and removed between the last two editions of each year's file."""
    catalogs = read_catalogs(spark, data_dir)
    return deeds.diff_releases(catalogs, read_archives(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per postal code and year using the interquartile range."""
    return outliers.find_iqr_outliers(read_lines(spark, data_dir))


def clipped_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal code's mean price after iterative sigma clipping."""
    return outliers.compute_sigma_clipped_means(read_lines(spark, data_dir))


def street_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most expensive streets in each postal code."""
    return streets.street_rankings(read_lines(spark, data_dir))


def street_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each street name under its most frequent spelling."""
    return streets.cluster_street_spellings(read_lines(spark, data_dir))


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices on spatial grids at three resolutions."""
    return maps.price_grid(read_lines(spark, data_dir))


def expensive_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells where most sales are above their postal code's median."""
    return maps.cluster_expensive_cells(read_lines(spark, data_dir))


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each sale against the five nearest sales of the preceding year."""
    return maps.find_comparable_sales(read_lines(spark, data_dir))


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from each line's address, street or postal code."""
    return maps.impute_coordinates(read_lines(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper price quantiles per postal code and nationally."""
    return sketches.estimate_price_quantiles(read_lines(spark, data_dir))


def mergeable_price_summaries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store compact price summaries per postal code and month, then estimate yearly medians."""
    table = Lake(spark, lake_dir).table(sketches.SUMMARY_TABLE)
    table.replace_partitions(
        sketches.build_price_summaries(read_lines(spark, data_dir))
    )
    return sketches.estimate_medians_from_summaries(table.read())


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many addresses had a transaction per department, by year and overall."""
    return sketches.estimate_distinct_addresses(read_lines(spark, data_dir))


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streets with the most transactions in the country."""
    return sketches.find_frequent_streets(read_lines(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of 20 sales per postal code for manual review."""
    return sketches.draw_stratified_sample(read_lines(spark, data_dir))
