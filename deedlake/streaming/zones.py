"""Incremental updates to the zone table from streams of source lines or zone records."""

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deedlake.functions.literals import quoted
from deedlake.lake import Lake
from deedlake.market import PARIS, Market
from deedlake.operators import zone_records
from deedlake.operators.figures import round_metrics_to_cents
from deedlake.operators.quantiles import (
    HISTOGRAM_COLUMNS,
    build_histogram,
    median,
    quantile_from_histograms,
)
from deedlake.operators.sales import filter_sales_in_postal_codes
from deedlake.plans.load import quarantine_records, upsert_zone_figures
from deedlake.schemas import PERIOD_COLUMNS, ZONE_FIGURES, ZONE_TABLE, TableSpec
from deedlake.session import run_concurrently
from deedlake.sources.scratch import checkpoint, checkpoint_with_metrics
from deedlake.streaming.sinks import BatchLog, build_checkpointed_writer

_ZONE_COLUMNS = {"code_postal": "string", "arrondissement": "int"}
_PRICE_COLUMNS = {"code_postal": "string", "prix_m2": "double"}
_BIN_COLUMNS = {
    **_ZONE_COLUMNS,
    **HISTOGRAM_COLUMNS,
    "total_prix_m2": "double",
    "total_area": "double",
}

_ORDERING_FIELDS = "produced_at: timestamp_ntz, record_id: bigint"
_FIGURE_FIELDS = ", ".join(f"{name}: {dtype}" for name, dtype in ZONE_FIGURES.items())

# Per-key state: the earliest and latest records so far, and the district stored before any arrived.
_RECORD_STATE_TABLE = TableSpec(
    name="zone_record_standings",
    columns={
        **{key: ZONE_TABLE.columns[key] for key in ZONE_TABLE.keys},
        "earliest": f"struct<{_ORDERING_FIELDS}, arrondissement: int>",
        "latest": f"struct<{_ORDERING_FIELDS}, {_FIGURE_FIELDS}>",
        "original_district": "int",
    },
    keys=ZONE_TABLE.keys,
    partition_by=ZONE_TABLE.partition_by,
)


def _compute_cumulative_figures(prices: DataFrame, histograms: DataFrame) -> DataFrame:
    """Compute zone metrics from histograms, using individual prices only for the median's bin."""
    medians = quantile_from_histograms(
        prices, histograms, ["code_postal"], median("prix_m2"), "prix_m2_median"
    )
    metrics = histograms.groupBy(*_ZONE_COLUMNS).agg(
        F.expr("sum(total_prix_m2) / sum(n) AS prix_m2_moyen"),
        F.expr("min(least) AS prix_m2_min"),
        F.expr("max(most) AS prix_m2_max"),
        F.expr("sum(n) AS nb_transactions"),
        F.expr("sum(total_area) / sum(n) AS surface_moyenne"),
    )
    return round_metrics_to_cents(metrics.join(medians, "code_postal"))


def _merge_histograms(histograms: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n", "total_prix_m2", "total_area"))
    bounds = (F.min("least").alias("least"), F.max("most").alias("most"))
    return histograms.groupBy(*_ZONE_COLUMNS, "bin").agg(*sums, *bounds)


def refresh_zones(
    lines: DataFrame, lake: Lake, run_time: datetime, market: Market = PARIS
) -> DataStreamWriter:
    """Upsert the market's cumulative zone metrics under the run period after each micro-batch.

    Per-batch medians cannot be merged, so each batch writes its sorted prices and updates a running
    histogram. A refresh reads the histogram and only the prices near each median. Only the market's
    first department is used, with no fallback, since a stream cannot know that it will stay empty.
    """
    sales = filter_sales_in_postal_codes(
        lines.filter(f"code_departement = {quoted(market.departments[0])}"), market
    )
    price_log = BatchLog(lake, "streamed_prices", _PRICE_COLUMNS)
    histogram_log = BatchLog(lake, "streamed_price_bins", _BIN_COLUMNS)
    sum_exprs = ("sum(prix_m2) AS total_prix_m2", "sum(area) AS total_area")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        # Alternate between two partitions so a replay can still read the previous histogram.
        slot = batch_id % 2
        histograms = histogram_log.read(1 - slot).unionByName(
            build_histogram(batch_df, list(_ZONE_COLUMNS), "prix_m2", *sum_exprs)
        )
        run_concurrently(
            lake.spark,
            lambda: price_log.append(batch_df, batch_id, sort_by=list(_PRICE_COLUMNS)),
            lambda: histogram_log.append(_merge_histograms(histograms), slot),
        )
        upsert_zone_figures(
            lake,
            _compute_cumulative_figures(price_log.read(), histogram_log.read(slot)),
            run_time,
        )

    projected_sales = sales.select(*_ZONE_COLUMNS, "area", "prix_m2")
    return build_checkpointed_writer(
        projected_sales, lake, "refresh_zones"
    ).foreachBatch(process_batch)


def merge_record_state(records: DataFrame, lake: Lake) -> DataFrame:
    """Return the updated state for each key in ``records``, reading only the affected periods."""
    keys = list(ZONE_TABLE.keys)
    batch_state, observed_periods = checkpoint_with_metrics(
        zone_records.get_earliest_and_latest(records),
        annee="to_json(collect_set(annee))",
        mois="to_json(collect_set(mois))",
    )
    year_filter, month_filter = (
        F.col(name).isin(json.loads(observed_periods[name])) for name in PERIOD_COLUMNS
    )
    previous_state = (
        lake.table(_RECORD_STATE_TABLE).read().filter(year_filter & month_filter)
    )
    stored_districts = (
        lake.zones.read()
        .filter(year_filter & month_filter)
        .select(*keys, "arrondissement")
    )
    return (
        batch_state.join(
            previous_state.selectExpr(*keys, "struct(*) AS before"), keys, "left"
        )
        .join(stored_districts, keys, "left")
        .selectExpr(
            *keys,
            "least(earliest, before.earliest) AS earliest",
            "greatest(latest, before.latest) AS latest",
            "IF(before IS NULL, arrondissement, before.original_district) AS original_district",
        )
    )


def apply_records(records: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert zone records idempotently, with the same result in any arrival order.

    A state table tracks the earliest and latest record per key. Batches are merged into it with min
    and max, so a replay is a no-op. State is written first, while the zone table still shows which
    keys are new. Invalid records are quarantined in ``audit/zone_records``.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        merged_state = checkpoint(merge_record_state(batch_df, lake))
        lake.table(_RECORD_STATE_TABLE).upsert(merged_state)
        district_expr = "coalesce(original_district, earliest.arrondissement)"
        lake.zones.upsert(zone_records.to_zone_rows(merged_state, district_expr))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: upsert_batch(batch_df),
            lambda: quarantine_records(lake, batch_df, f"batch-{batch_id}"),
        )

    return build_checkpointed_writer(records, lake, "apply_records").foreachBatch(
        process_batch
    )
