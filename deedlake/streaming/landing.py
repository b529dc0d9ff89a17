"""Streaming ingestion of source lines and archives into the raw zone.

Each stream takes ownership of its lake's raw zone and only appends to it. Batch ingestion
overwrites whole partitions, so it is rejected from then on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deedlake.lake import Lake
from deedlake.market import PARIS, Market
from deedlake.operators.sales import is_sale, with_amounts
from deedlake.schemas import SOURCE_COLUMNS
from deedlake.session import run_concurrently
from deedlake.sources.archives import AuditedArchives
from deedlake.sources.raw_zone import (
    PARTITION_COLUMNS,
    TEXT_FORMAT,
    prepare_for_landing,
)
from deedlake.sources.scratch import OwnFolder
from deedlake.sources.storage import Folder
from deedlake.streaming.sinks import build_checkpointed_writer

_LINE_COLUMNS = ("line_id", *SOURCE_COLUMNS)
_ARCHIVE_COLUMNS = ("url", *SOURCE_COLUMNS)


def land_lines(
    lines: DataFrame, lake: Lake, default_year: int, market: Market = PARIS
) -> DataStreamWriter:
    """Append lines for the market's departments by arrival year, or ``default_year`` if unknown.

    The file sink's metadata log provides exactly-once semantics.
    """
    lake.raw.claim("land_lines")
    year_expr = f"coalesce(year(created_at), {default_year})"
    raw_df = prepare_for_landing(lines, year_expr, market.departments).select(
        *_LINE_COLUMNS, *PARTITION_COLUMNS
    )
    writer = (
        build_checkpointed_writer(raw_df, lake, "land_lines")
        .format("csv")
        .partitionBy(*PARTITION_COLUMNS)
    )
    return writer.options(**TEXT_FORMAT, path=lake.raw.folder.path)


def read_landed_lines(lake: Lake) -> DataFrame:
    """Read all lines written by ``land_lines``."""
    lines = lake.raw.read(_LINE_COLUMNS)
    return lines.selectExpr(
        "bigint(line_id) AS line_id", *PARTITION_COLUMNS, *SOURCE_COLUMNS
    )


def land_archives(
    archives: DataFrame, lake: Lake, year: int, market: Market = PARIS
) -> DataStreamWriter:
    """Extract each archive and append its lines, tagged with its URL, to the year's partitions.

    File names are prefixed with the micro-batch ID. Bad archives are logged in ``audit/archives``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        audited = AuditedArchives(batch_df)
        lines = prepare_for_landing(
            audited.lines(audited.usable, keep=["url"]), str(year), market.departments
        )
        run_concurrently(
            lake.spark,
            lambda: _append_batch_idempotently(lake, lines, f"batch-{batch_id}"),
            lambda: lake.record_sources("archives", f"batch-{batch_id}", audited.audit),
        )

    lake.raw.claim("land_archives")
    return build_checkpointed_writer(archives, lake, "land_archives").foreachBatch(
        process_batch
    )


def _append_batch_idempotently(lake: Lake, lines: DataFrame, batch_name: str) -> None:
    """Stage a batch, write a commit marker, then move the staged files into the raw zone.

    If the marker exists, a replay skips the write and only moves the remaining staged files.
    """
    marker_dir = lake.root / "streams" / "staged_archives"
    created_dir = None
    if not marker_dir.exists(batch_name):
        created_dir = OwnFolder.new(marker_dir, "files")
        lines.write.partitionBy(*PARTITION_COLUMNS).options(**TEXT_FORMAT).csv(
            created_dir.path
        )
        marker_dir.write_note(batch_name, created_dir.path)
    staging_dir = Folder(lake.spark, marker_dir.read_note(batch_name))
    for year in (name for name in staging_dir.names() if name.startswith("annee=")):
        for department in (staging_dir / year).names():
            source = staging_dir / year / department
            target = lake.raw.folder / year / department
            target.create()
            for name in source.names():
                (source / name).rename_to(target / f"{batch_name}-{name}")
    if created_dir:
        created_dir.remove()


def count_landed_per_archive(lake: Lake, market: Market = PARIS) -> DataFrame:
    """Count the lines and sales written by ``land_archives``, per archive and department."""
    return (
        with_amounts(lake.raw.read(_ARCHIVE_COLUMNS))
        .groupBy("url", "dept")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr(f"count_if({is_sale(market.rules)}) AS n_sales"),
        )
    )
