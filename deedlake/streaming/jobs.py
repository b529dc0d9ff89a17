"""Streaming jobs that process all available input in a data directory and then stop.

When rerun with the same ``lake_dir``, a job resumes from its checkpoint and reads only new data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedlake.functions.periods import in_periods
from deedlake.lake import Lake
from deedlake.market import DEFAULT_RUN_TIME, Period
from deedlake.plans.load import seed_zone_table
from deedlake.session import run_concurrently
from deedlake.sources.inputs import read_table
from deedlake.streaming import landing, monitoring, zones
from deedlake.streaming.sinks import run_available_now
from deedlake.streaming.sources import read_archive_stream, read_table_stream


def _open_stream_and_seed_zones(lake: Lake, data_dir: str, name: str) -> DataFrame:
    stream, _ = run_concurrently(
        lake.spark,
        lambda: read_table_stream(lake, data_dir, name),
        lambda: seed_zone_table(lake, data_dir),
    )
    return stream


def stream_land_raw(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest source lines into the raw zone exactly once and return its contents."""
    lake = Lake(spark, lake_dir)
    lines = read_table_stream(lake, data_dir, "mutations")
    run_available_now(landing.land_lines(lines, lake, run_time.year))
    return landing.read_landed_lines(lake)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Extract incoming archives into the raw zone and return line and sale counts per archive."""
    lake = Lake(spark, lake_dir)
    run_available_now(
        landing.land_archives(read_archive_stream(lake, data_dir), lake, run_time.year)
    )
    return landing.count_landed_per_archive(lake)


def stream_zone_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally compute exact zone metrics for the run period and return that period's rows."""
    lake = Lake(spark, lake_dir)
    lines = _open_stream_and_seed_zones(lake, data_dir, "mutations")
    run_available_now(zones.refresh_zones(lines, lake, run_time))
    return lake.zones.read().filter(in_periods(Period.of(run_time))).drop("updated_at")


def stream_zone_upserts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert zone records, which may be duplicated or out of order, and return the zone table."""
    lake = Lake(spark, lake_dir)
    run_available_now(
        zones.apply_records(
            _open_stream_and_seed_zones(lake, data_dir, "zone_batches"), lake
        )
    )
    return lake.zones.read()


def stream_new_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate source lines across deliveries and return all distinct lines seen so far."""
    lake = Lake(spark, lake_dir)
    run_available_now(
        monitoring.deduplicate_lines(
            read_table_stream(lake, data_dir, "mutations"), lake
        )
    )
    return monitoring.new_lines_table(lake).read()


def stream_weekly_arrivals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return line count, sale count and mean price per department and arrival week."""
    lake = Lake(spark, lake_dir)
    run_available_now(
        monitoring.count_weekly_arrivals(
            read_table_stream(lake, data_dir, "mutations"), lake
        )
    )
    return monitoring.read_weekly_arrivals(lake)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag sales priced far from their postal code's latest median and return all alerts."""
    lake = Lake(spark, lake_dir)
    zone_snapshots = read_table(spark, data_dir, "zone_snapshots")
    lines = read_table_stream(lake, data_dir, "mutations")
    run_available_now(monitoring.raise_price_alerts(lines, zone_snapshots, lake))
    return monitoring.read_price_alerts(lake)
