"""Backfill historical snapshots and incrementally refresh metrics by sale month."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.functions.literals import timestamp_ntz_literal
from deedlake.lake import Lake
from deedlake.market import PARIS, Market
from deedlake.operators.figures import compute_zone_metrics
from deedlake.operators.joins import lookup_join
from deedlake.operators.sales import (
    filter_valid_dates,
    get_dated_sales,
    get_market_sales,
    filter_sales,
    with_postal_code,
)
from deedlake.schemas import BACKFILL_TABLE, PERIOD_COLUMNS, SALE_MONTH_TABLE
from deedlake.session import run_concurrently
from deedlake.sources.inputs import read_lines
from deedlake.sources.scratch import checkpoint, checkpoint_with_count


def month_end_snapshots(sales: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute each sale year's zone metrics from the data available as of each month end."""
    first_month = "greatest((year(created_at) - annee) * 12 + month(created_at), 1)"
    available_sales, n_sales = checkpoint_with_count(
        filter_valid_dates(sales)
        .filter(
            f"annee BETWEEN {first_year} AND {last_year} AND year(created_at) <= annee"
        )
        .selectExpr(
            "code_postal",
            "arrondissement",
            "annee",
            f"{first_month} AS since",
            "area",
            "prix_m2",
        )
    )
    snapshot_sales = available_sales.withColumn(
        "mois", F.expr("explode(sequence(since, 12))")
    )
    keys = ["code_postal", "arrondissement", *PERIOD_COLUMNS]
    return compute_zone_metrics(snapshot_sales, keys, size_bound=n_sales)


def get_affected_sales(existing_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the new dated sales plus the existing sales with the same postal code and month.

    Medians cannot be updated incrementally, so affected months need all their sales. Existing lines
    are joined on date and postal code only, so amounts are never parsed for unmatched lines.
    """
    keys = list(SALE_MONTH_TABLE.keys)
    new_sales, n_new = checkpoint_with_count(
        get_dated_sales(new_lines).select(*keys, "area", "prix_m2")
    )
    affected_keys = new_sales.select(*keys).distinct()
    existing_sales = filter_sales(
        lookup_join(
            filter_valid_dates(with_postal_code(existing_lines)),
            affected_keys,
            keys,
            lookup_rows=n_new,
        )
    )
    return new_sales.selectExpr("*", "true AS is_new").union(
        existing_sales.selectExpr(*new_sales.columns, "false")
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_year: int = 2021,
    last_year: int = 2025,
    market: Market = PARIS,
) -> DataFrame:
    """Backfill and return the monthly snapshots that the daily job would have produced."""
    table = Lake(spark, lake_dir).table(BACKFILL_TABLE)
    sales = get_market_sales(read_lines(spark, data_dir), market)
    table.replace_partitions(month_end_snapshots(sales, first_year, last_year))
    return table.read()


def incremental_month_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    since: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Upsert the sale-month metrics affected by lines that arrived at or after ``since``.

    An empty table is first initialised from the earlier lines. Returns the table, with each row's
    ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    table = Lake(spark, lake_dir).table(SALE_MONTH_TABLE)
    keys = list(SALE_MONTH_TABLE.keys)
    lines = read_lines(spark, data_dir)
    new_lines = lines.filter(lines.created_at >= timestamp_ntz_literal(since))
    existing_lines = lines.filter(
        lines.created_at.isNull() | (lines.created_at < timestamp_ntz_literal(since))
    )

    def initialise_if_empty() -> None:
        if not table.has_rows():
            table.replace_partitions(
                compute_zone_metrics(get_dated_sales(existing_lines), keys)
            )

    def recompute_affected_metrics() -> DataFrame:
        sales, n_sales = checkpoint_with_count(
            get_affected_sales(existing_lines, new_lines)
        )
        outcome_measure = {"outcome": "IF(bool_and(is_new), 'inserted', 'updated')"}
        return checkpoint(
            compute_zone_metrics(sales, keys, also=outcome_measure, size_bound=n_sales)
        )

    updates, _ = run_concurrently(
        spark, recompute_affected_metrics, initialise_if_empty
    )
    table.upsert(updates)
    outcomes = updates.select(*keys, "outcome")
    return table.read().join(outcomes, keys, "left").fillna({"outcome": "kept"})
