"""Monitoring of incoming data: line deduplication, weekly volumes and price alerts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deedlake.functions.parsing import postal_code
from deedlake.lake import Lake
from deedlake.operators.sales import is_sale, filter_sales, with_amounts
from deedlake.schemas import MONEY, SOURCE_COLUMNS, TableSpec, to_ddl
from deedlake.sources.scratch import checkpoint
from deedlake.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    BatchLog,
    build_checkpointed_writer,
)

WEEKLY_TABLE = TableSpec(
    name="weekly_arrivals",
    columns={
        "week_start": "date",
        "code_departement": "string",
        "n_lines": "bigint",
        "n_sales": "bigint",
        "mean_prix_m2": "double",
        "annee": "int",
    },
    keys=("annee", "week_start", "code_departement"),
    partition_by=("annee",),
)

_ALERT_COLUMNS = {
    "line_id": "bigint",
    "code_postal": "string",
    "prix_m2": "double",
    "ref_median": MONEY,
    "side": "string",
}


def new_lines_table(lake: Lake) -> BatchLog:
    """Return the output table of ``deduplicate_lines``."""
    return BatchLog(lake, "new_lines", dict.fromkeys(SOURCE_COLUMNS, "string"))


def deduplicate_lines(lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append only the first occurrence of each distinct source line.

    The RocksDB state store holds every distinct line in full, so a batch costs one lookup per line.
    Lines are also deduplicated before the shuffle, so a hot key's copies do not skew one task.
    """
    lines = lines.select(*SOURCE_COLUMNS)
    distinct_lines = lines.mapInArrow(
        _deduplicate_batches, lines.schema
    ).dropDuplicates()
    writer = build_checkpointed_writer(
        distinct_lines, lake, "new_lines", ROCKSDB_STATE_SETTINGS
    )
    return writer.foreachBatch(new_lines_table(lake).append)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def count_weekly_arrivals(lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """Aggregate line count, sale count and mean price per department and arrival week.

    State has one row per week and department. Each batch upserts its changes into ``WEEKLY_TABLE``.
    """
    weekly_metrics = (
        with_amounts(
            lines.filter("created_at IS NOT NULL AND code_departement IS NOT NULL")
        )
        .selectExpr(
            "date_sub(date(created_at), weekday(date(created_at))) AS week_start",
            "code_departement",
            f"IF({is_sale()}, prix_m2, NULL) AS prix_m2",
        )
        .groupBy("week_start", "code_departement")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(prix_m2) AS n_sales"),
            F.expr("avg(prix_m2) AS mean_prix_m2"),
        )
        .withColumn("annee", F.year("week_start"))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        lake.table(WEEKLY_TABLE).upsert(batch_df)

    return (
        build_checkpointed_writer(weekly_metrics, lake, "weekly_arrivals")
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def read_weekly_arrivals(lake: Lake) -> DataFrame:
    """Read the weekly metrics written by ``count_weekly_arrivals``."""
    return lake.table(WEEKLY_TABLE).read().drop("annee")


def _alerts_path(lake: Lake) -> str:
    return (lake.root / "curated" / "price_alerts").path


def raise_price_alerts(
    lines: DataFrame, zones: DataFrame, lake: Lake, factor: float = 2
) -> DataStreamWriter:
    """Append sales priced over ``factor`` times above or below their postal code's latest median.

    The medians are fixed when the stream starts. Only five-digit codes can match a sale, so the
    broadcast table has at most 100,000 rows.
    """
    medians = checkpoint(
        zones.filter(postal_code("code_postal") == F.col("code_postal"))
        .filter("prix_m2_median > 0")
        .groupBy("code_postal")
        .agg(F.expr("max_by(prix_m2_median, struct(annee, mois)) AS ref_median"))
    )
    side_expr = f"""
        CASE WHEN prix_m2 > double(ref_median) * {factor} THEN 'high'
             WHEN prix_m2 < double(ref_median) / {factor} THEN 'low' END"""
    alerts = (
        filter_sales(lines)
        .join(F.broadcast(medians), "code_postal")
        .withColumn("side", F.expr(side_expr))
        .filter("side IS NOT NULL")
        .select(*_ALERT_COLUMNS)
    )
    writer = build_checkpointed_writer(alerts, lake, "price_alerts")
    return writer.format("parquet").option("path", _alerts_path(lake))


def read_price_alerts(lake: Lake) -> DataFrame:
    """Read all alerts written by ``raise_price_alerts``."""
    return lake.spark.read.schema(to_ddl(_ALERT_COLUMNS)).parquet(_alerts_path(lake))
