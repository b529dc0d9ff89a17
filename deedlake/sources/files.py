"""Represent files as DataFrame rows so Spark can filter, distribute and open them on executors.

A files DataFrame has ``file_path``, ``n_bytes`` and either ``content`` or ``location``. Folders
are listed and read through Arrow file systems because Spark's built-in file sources skip empty
files and cannot pass a text file's header to each of its splits.
"""

import io
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlake.functions.literals import quoted
from deedlake.sources.storage import Folder

Record = dict[str, Any]

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}
_LISTING_SCHEMA = "name string, n_bytes bigint, is_folder boolean"
_ROWS_PER_BATCH = 128


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows and emit the output in small Arrow batches.

    Intended for rows that represent whole files or blocks, not individual lines.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter(
            transform(row for batch in batches for row in batch.to_pylist())
        )
        while chunk := list(itertools.islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


def flat_map(
    df: DataFrame, transform: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each row and flatten the results. See ``map_rows``."""
    return map_rows(
        df, lambda rows: itertools.chain.from_iterable(map(transform, rows)), schema
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups("")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _FILESYSTEM_CACHE[root_uri]
    return filesystem, base_path.rstrip("/") + path


def open_file(file: Record) -> BinaryIO:
    """Open a seekable binary stream for one row of a files DataFrame."""
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = resolve_filesystem(file["location"])
    return io.BufferedReader(filesystem.open_input_file(path))


def _list_children(
    root_uri: str, relative_path: str, *, recursive: bool
) -> Iterator[Record]:
    filesystem, path = resolve_filesystem(root_uri)
    for info in filesystem.get_file_info(
        fs.FileSelector(path + relative_path, recursive=recursive)
    ):
        is_folder = info.type == fs.FileType.Directory
        yield {
            "name": info.path[len(path) :],
            "n_bytes": info.size,
            "is_folder": is_folder,
        }


def list_folder_files(folder: Folder) -> DataFrame:
    """List all files under ``folder``, including empty and hidden ones, without reading them.

    ``file_path`` starts with the folder's name. A single task lists the top two levels (years and
    departments in a raw zone); deeper levels are listed in parallel.
    """
    spark, root_uri = folder.spark, folder.qualified()

    def expand_entry(entry: Record, recursive: bool = True) -> Iterable[Record]:
        if entry["is_folder"]:
            return _list_children(root_uri, entry["name"], recursive=recursive)
        return [entry]

    def list_top_levels(_: Record) -> Iterator[Record]:
        for entry in _list_children(root_uri, "", recursive=False):
            yield from expand_entry(entry, recursive=False)

    top_levels_df = flat_map(
        spark.range(1, numPartitions=1), list_top_levels, _LISTING_SCHEMA
    )
    repartitioned_df = top_levels_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    return (
        flat_map(repartitioned_df, expand_entry, _LISTING_SCHEMA)
        .where("NOT is_folder")
        .selectExpr(
            f"concat({quoted(root_uri.rpartition('/')[2])}, name) AS file_path",
            "n_bytes",
            f"concat({quoted(root_uri)}, name) AS location",
        )
    )


def files_from_table(df: DataFrame) -> DataFrame:
    """Convert a table of ``file_path`` and text ``content`` to a files DataFrame."""
    return df.selectExpr(
        "file_path",
        "bigint(octet_length(content)) AS n_bytes",
        "binary(content) AS content",
    )
