"""Read a raw zone written by many runs and tools, with inconsistent headers and non-data files."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.literals import quoted
from deedlake.operators.joins import lookup_join, lookup_size
from deedlake.schemas import SOURCE_COLUMNS
from deedlake.sources.delimited import (
    BLOCK_SCHEMA,
    RANGE_BYTES,
    Header,
    split_into_blocks,
    parse_blocks,
)
from deedlake.sources.files import Record, flat_map, open_file
from deedlake.sources.raw_zone import PARTITION_COLUMNS
from deedlake.sources.scratch import checkpoint, checkpoint_with_metrics

# Minimum and maximum target input size per task.
_TASK_BYTES = (2**19, 512 * 2**20)
# Estimated cost of opening a file, in bytes, so that many small files still produce many tasks.
_OPEN_COST = 2**14

_DATA_FILE_PATTERN = quoted(r"\Araw/annee=([0-9]{4})/dept=([^/]+)/[^/]+\.csv\z")
_HEADER_SCHEMA = (
    "file_path string, separator string, column_names string, missing string,"
    " has_collision boolean, is_sound boolean"
)


def filter_data_files(files_df: DataFrame) -> DataFrame:
    """Keep files matching ``raw/annee=YYYY/dept=D/NAME.csv``; add ``annee`` and string ``dept``."""
    return files_df.filter(f"file_path RLIKE {_DATA_FILE_PATTERN}").selectExpr(
        "*",
        f"try_cast(regexp_extract(file_path, {_DATA_FILE_PATTERN}, 1) AS INT) AS annee",
        f"regexp_extract(file_path, {_DATA_FILE_PATTERN}, 2) AS dept",
    )


def summarise_partitions(files_df: DataFrame) -> DataFrame:
    """Return data file counts and sizes for each partition."""
    return (
        filter_data_files(files_df)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("count_if(n_bytes = 0) AS n_empty"),
            F.expr("sum(n_bytes) AS n_bytes"),
            F.expr("max(n_bytes) AS max_bytes"),
        )
    )


def _describe_header(file: Record) -> Iterator[Record]:
    with open_file(file) as stream:
        header = Header.read(stream)
    yield {
        "file_path": file["file_path"],
        "separator": header.separator,
        "column_names": "|".join(header.names),
        "missing": ",".join(header.missing),
        "has_collision": header.has_collision,
        "is_sound": header.is_sound,
    }


def read_headers(files_df: DataFrame) -> DataFrame:
    """Parse each file's header for its separator, normalised names and missing required columns."""
    return flat_map(files_df, _describe_header, _HEADER_SCHEMA)


def _allocate_tasks(files_df: DataFrame, open_cost: int) -> tuple[DataFrame, int]:
    """Return the files with ``shares`` (their partition's task count), and the total task count."""
    costs_df = files_df.groupBy(*PARTITION_COLUMNS).agg(
        F.expr(f"sum(n_bytes + {open_cost}) + 1 AS cost")
    )
    costs_df, metrics = checkpoint_with_metrics(
        costs_df, size=lookup_size(costs_df), cost="nvl(sum(cost), 1)"
    )
    min_bytes, max_bytes = _TASK_BYTES
    target_tasks = 2 * files_df.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(
        max(math.ceil(metrics["cost"] / target_tasks), min_bytes), max_bytes
    )
    task_counts_df = costs_df.selectExpr(
        *PARTITION_COLUMNS, f"ceil(cost / {task_bytes}) AS shares"
    )
    allocated_df = lookup_join(
        files_df, task_counts_df, PARTITION_COLUMNS, lookup_rows=metrics["size"]
    )
    return allocated_df, math.ceil(metrics["cost"] / task_bytes)


def _distribute_splits(
    splits_df: DataFrame, n_tasks: int, offset_column: str
) -> DataFrame:
    """Distribute each partition's file splits across ``shares`` consecutive tasks."""
    salt = f"pmod(xxhash64(file_path, {offset_column}), shares)"
    task_id = F.expr(f"int(pmod(hash(annee, dept) + {salt}, {n_tasks}))")
    return splits_df.repartitionById(n_tasks, task_id)


def read_valid_lines(
    files_df: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read ``annee``, ``dept`` and ``columns`` from the data files that have a valid header.

    Expects the output of ``filter_data_files``. A small partition is parsed by a single task, while
    large partitions and files are split across many. The result can therefore be written by
    partition into few files without a shuffle.
    """

    def read_range(file: Record) -> Iterator[Record]:
        with open_file(file) as stream:
            header = Header.read(stream)
            if header.is_sound:
                for block in split_into_blocks(
                    stream, header, columns, file["start"], file["end"]
                ):
                    yield {**file, **block}

    schema = f"file_path string, annee int, dept string, shares bigint, {BLOCK_SCHEMA}"
    if "location" in files_df.columns:
        files_df, n_tasks = _allocate_tasks(checkpoint(files_df), _OPEN_COST)
        offsets_df = files_df.selectExpr(
            "*", f"explode(sequence(0L, n_bytes, {range_bytes}L)) AS start"
        )
        splits_df = offsets_df.selectExpr("*", f"start + {range_bytes} AS end")
        blocks_df = flat_map(
            _distribute_splits(splits_df, n_tasks, "start"), read_range, schema
        )
    else:
        # A file stored in a table cell is read whole by one task, so distribute its blocks instead.
        files_df, n_tasks = _allocate_tasks(files_df, open_cost=0)
        whole_files_df = files_df.selectExpr("*", "0L AS start", "n_bytes AS end")
        blocks_df = _distribute_splits(
            flat_map(whole_files_df, read_range, schema), n_tasks, "lines_before"
        )
    return parse_blocks(blocks_df, columns, PARTITION_COLUMNS)
