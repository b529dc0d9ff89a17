"""Idempotent upserts and updates for the stored zone and market tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedlake.functions.literals import timestamp_ntz_literal
from deedlake.functions.periods import period_columns
from deedlake.lake import Lake
from deedlake.market import DEFAULT_RUN_TIME, PARIS, Market, Period
from deedlake.operators import zone_records
from deedlake.operators.figures import compute_market_metrics, compute_zone_metrics
from deedlake.operators.sales import get_market_sales
from deedlake.operators.trends import trend_columns, trend_pairs
from deedlake.schemas import PERIOD_COLUMNS, ZONE_FIGURES
from deedlake.session import run_concurrently
from deedlake.sources.inputs import read_lines, read_table
from deedlake.sources.scratch import checkpoint

# Columns that an upsert updates in an existing zone row. The district is left unchanged.
ZONE_UPDATE_COLUMNS = (*ZONE_FIGURES, "updated_at")

_MARKET_RUN_TIMES = (DEFAULT_RUN_TIME, datetime(2026, 2, 1, 6, 0))
_TREND_PERIODS = (Period(2025, 5), Period(2025, 8), Period(2026, 1))


def seed_zone_table(lake: Lake, data_dir: str) -> None:
    """Seed the lake's zone table from the snapshot in ``data_dir``."""
    lake.zones.adopt(read_table(lake.spark, data_dir, "zone_snapshots"))


def seed_market_table(lake: Lake, data_dir: str) -> None:
    """Seed the lake's market table from the snapshot in ``data_dir``."""
    lake.market.adopt(read_table(lake.spark, data_dir, "market_snapshots"))


def upsert_zone_figures(lake: Lake, metrics: DataFrame, run_time: datetime) -> int:
    """Upsert zone metrics for the run's period. Postal codes not in ``metrics`` are unchanged."""
    run_columns = {
        **period_columns(Period.of(run_time)),
        "updated_at": timestamp_ntz_literal(run_time),
    }
    return lake.zones.upsert(metrics.withColumns(run_columns), ZONE_UPDATE_COLUMNS)


def upsert_market_figures(lake: Lake, metrics: DataFrame, run_time: datetime) -> int:
    """Upsert market metrics for the run's period, leaving the trend columns unchanged."""
    run_columns = {
        **period_columns(Period.of(run_time)),
        "date_calcul": timestamp_ntz_literal(run_time),
    }
    return lake.market.upsert(metrics.withColumns(run_columns))


def update_trends(
    lake: Lake, periods: Sequence[Period], market: Market = PARIS
) -> None:
    """Set the trend columns of stored ``periods`` from the zone table, or reset them to null."""
    pairs = trend_pairs(lake.zones.read(), periods, market)
    lake.market.update(trend_columns(pairs, periods))


def quarantine_records(lake: Lake, records: DataFrame, run_id: datetime | str) -> None:
    """Write the deduplicated rejected records to ``audit/zone_records``."""
    lake.write_audit(
        "zone_records", run_id, zone_records.get_rejected_records(records).distinct()
    )


def upsert_zone_stats(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert a run's postal code metrics into the zone table and return the full table."""
    lake = Lake(spark, lake_dir)
    metrics, _ = run_concurrently(
        spark,
        lambda: compute_zone_metrics(get_market_sales(read_lines(spark, data_dir))),
        lambda: seed_zone_table(lake, data_dir),
    )
    upsert_zone_figures(lake, metrics, run_time)
    return lake.zones.read()


def upsert_market_stats(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_times: Sequence[datetime] = _MARKET_RUN_TIMES,
) -> DataFrame:
    """Upsert the citywide metrics into the market table once per run and return the table."""
    lake = Lake(spark, lake_dir)
    metrics, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            compute_market_metrics(get_market_sales(read_lines(spark, data_dir)))
        ),
        lambda: seed_market_table(lake, data_dir),
    )
    for run_time in run_times:
        upsert_market_figures(lake, metrics, run_time)
    return lake.market.read()


def store_trend_summary(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    periods: Sequence[Period] = _TREND_PERIODS,
) -> DataFrame:
    """Store each period's largest rise, largest drop and mean change; return the market table."""
    lake = Lake(spark, lake_dir)

    def prepare_market_table() -> None:
        seed_market_table(lake, data_dir)
        lake.market.migrate()

    run_concurrently(
        spark, prepare_market_table, lambda: seed_zone_table(lake, data_dir)
    )
    update_trends(lake, periods)
    return lake.market.read()


def conform_zone_records(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cast pending zone records to storage types, apply defaults and quarantine invalid records."""
    records = read_table(spark, data_dir, "zone_batches")
    quarantine_records(Lake(spark, lake_dir), records, run_time)
    columns = (
        "record_id",
        "code_postal",
        "arrondissement",
        *PERIOD_COLUMNS,
        *ZONE_FIGURES,
    )
    return zone_records.conform_records(records).select(*columns).distinct()


def check_batch_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pending batch against the zone table's constraints, without writing anything."""
    return zone_records.count_constraint_violations(
        read_table(spark, data_dir, "zone_batches")
    )


def apply_zone_batches(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load a backlog of zone records in one merge, equivalent to upserting them sequentially."""
    lake = Lake(spark, lake_dir)
    records = read_table(spark, data_dir, "zone_batches")

    def load_records() -> None:
        seed_zone_table(lake, data_dir)
        lake.zones.upsert(zone_records.collapse_upserts(records), ZONE_UPDATE_COLUMNS)

    run_concurrently(
        spark, load_records, lambda: quarantine_records(lake, records, run_time)
    )
    return lake.zones.read()


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected, inserted and updated row counts and table size for each pending load."""
    return zone_records.compute_load_stats(
        read_table(spark, data_dir, "zone_batches"),
        read_table(spark, data_dir, "zone_snapshots"),
    )
