"""Raw zone maintenance: partition inventory, header validation, compaction and yearly metrics."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.functions.literals import is_one_of, quoted
from deedlake.functions.parsing import district
from deedlake.lake import Lake
from deedlake.market import DEFAULT_RUN_TIME, PARIS, Market
from deedlake.operators.figures import compute_market_metrics
from deedlake.operators.ordering import top_k
from deedlake.operators.sales import SALE_FILTER_COLUMNS, is_sale, with_amounts
from deedlake.schemas import COMPACT_TABLE, TableSpec
from deedlake.session import run_concurrently
from deedlake.sources import raw_files
from deedlake.sources.inputs import read_raw_files
from deedlake.sources.raw_zone import PARTITION_COLUMNS
from deedlake.sources.scratch import checkpoint_with_metrics


def audit_raw_files(lake: Lake, data_files: DataFrame, run_time: datetime) -> None:
    """Record each file's header validation status and missing columns in ``audit/raw_files``."""
    status_expr = """
        CASE WHEN missing <> '' THEN 'missing_columns'
             WHEN has_collision THEN 'colliding_columns'
             ELSE 'ok' END AS status"""
    audit_rows = raw_files.read_headers(data_files).selectExpr(
        "file_path", status_expr, "missing"
    )
    lake.record_sources("raw_files", run_time, audit_rows)


def mirror_raw_files(
    lake: Lake,
    files: DataFrame,
    spec: TableSpec,
    run_time: datetime,
    transform: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Write the transformed lines of all valid data files to a table partitioned like the raw zone.

    Every partition with a data file in ``files`` is overwritten, even if it has no valid lines.
    """
    files, table = raw_files.filter_data_files(files), lake.table(spec)

    def overwrite_partitions() -> None:
        df = transform(raw_files.read_valid_lines(files))
        table.replace_partitions(
            df, rebalance=False, also=files.select(*PARTITION_COLUMNS)
        )

    run_concurrently(
        lake.spark, overwrite_partitions, lambda: audit_raw_files(lake, files, run_time)
    )
    return table.read()


def count_lines_by_partition(files: DataFrame) -> DataFrame:
    """Count the lines of valid data files per partition as ``n_lines``, omitting empty partitions."""
    lines = raw_files.read_valid_lines(raw_files.filter_data_files(files), columns=())
    return lines.groupBy(*PARTITION_COLUMNS).agg(F.expr("count(*) AS n_lines"))


def compute_yearly_figures(data_files: DataFrame, market: Market = PARIS) -> DataFrame:
    """Compute market metrics per raw zone year, using the market's first department with data."""
    files = data_files.filter(is_one_of("dept", market.departments))
    sale_filter = (
        f"{is_sale(market.rules)} AND {is_one_of('code_postal', market.postal_codes)}"
    )
    lines, observed = checkpoint_with_metrics(
        with_amounts(raw_files.read_valid_lines(files, SALE_FILTER_COLUMNS))
        .withColumn("arrondissement", district("code_postal"))
        .selectExpr(
            *PARTITION_COLUMNS,
            f"IF({sale_filter}, struct(arrondissement, area, prix_m2), NULL) AS sale",
        ),
        n_sales="count(sale)",
    )

    counts = lines.groupBy(*PARTITION_COLUMNS).agg(F.expr("count(*) AS rows_in"))
    dept_priority = (
        f"array_position(array({', '.join(map(quoted, market.departments))}), dept)"
    )
    selected = top_k(counts, ["annee"], dept_priority, 1).drop("position")
    sales = lines.filter("sale IS NOT NULL").select(*PARTITION_COLUMNS, "sale.*")
    metrics = compute_market_metrics(
        sales, PARTITION_COLUMNS, size_bound=observed["n_sales"]
    )
    return selected.join(metrics, list(PARTITION_COLUMNS), "left").fillna(
        {"nb_transactions_total": 0}
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw zone's partitions with their file counts and sizes."""
    return raw_files.summarise_partitions(read_raw_files(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's separator, column names and missing required columns."""
    return raw_files.read_headers(read_raw_files(spark, data_dir))


def compact_raw_files(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compact a directory or table of raw text files and return the stored table."""
    files = read_raw_files(spark, data_dir)
    return mirror_raw_files(Lake(spark, lake_dir), files, COMPACT_TABLE, run_time)


def curate_raw_partitions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compute citywide metrics for each year directly from the raw zone's files."""
    files = raw_files.filter_data_files(read_raw_files(spark, data_dir))
    metrics, _ = run_concurrently(
        spark,
        lambda: compute_yearly_figures(files),
        lambda: audit_raw_files(Lake(spark, lake_dir), files, run_time),
    )
    return metrics
