"""Streaming sources for the input tables in a data directory."""

import hashlib
import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deedlake.lake import Lake
from deedlake.sources.archives import archives_from_binary_files
from deedlake.sources.inputs import find_input_folder, read_table, table_path
from deedlake.sources.scratch import (
    OwnFolder,
    checkpoint_with_count,
    short_lived_checkpoints,
)
from deedlake.sources.storage import Folder

# Target number of micro-batches for a backlog. More are used if the file limit would be exceeded.
NUM_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000
_MIN_ROWS_PER_TASK = 20_000
_DELIVERY_GLOB = "delivery-*"
# By default, Spark ignores new files modified more than a week before the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_table_stream(lake: Lake, data_dir: str, name: str) -> DataFrame:
    """Read an entire input table as a stream of several micro-batches.

    A directory is streamed in place, and files added later are picked up. Spark cannot stream part
    of a file, so a single-file table is first split into smaller files staged in the lake. If a
    later call finds a different or modified file, its new rows are staged as another delivery.
    """
    source = Folder(lake.spark, table_path(data_dir, name))
    source_df = read_table(lake.spark, data_dir, name)
    if source.is_file():
        source = _stage_deliveries(
            source, source_df, lake.root / "streams" / "inputs" / name
        )
    return _read_file_stream(source, "parquet", source_df.schema)


def read_archive_stream(lake: Lake, data_dir: str) -> DataFrame:
    """Stream ZIP files as they arrive in ``archives/``, falling back to the archives table."""
    if (
        folder := find_input_folder(lake.spark, data_dir, "archives", "archives")
    ) is None:
        return read_table_stream(lake, data_dir, "archives")
    schema = lake.spark.read.format("binaryFile").load(folder.path).schema
    return archives_from_binary_files(_read_file_stream(folder, "binaryFile", schema))


def _read_file_stream(
    folder: Folder, file_format: str, schema: StructType
) -> DataFrame:
    files_per_batch = min(
        max(math.ceil(folder.count("[^_.]*") / NUM_BATCHES), 1), _MAX_FILES_PER_BATCH
    )
    reader = folder.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.load(folder.path, file_format, schema)


def _stage_deliveries(
    source_file: Folder, source_df: DataFrame, staging_dir: Folder
) -> Folder:
    """Stage the new rows in this version of ``source_file`` and return a glob of all deliveries."""
    version = hashlib.sha256(
        repr((source_file.qualified(), source_file.status())).encode()
    ).hexdigest()
    delivery_dir = staging_dir / _DELIVERY_GLOB.replace("*", version)
    if not delivery_dir.exists():
        with short_lived_checkpoints():
            if staging_dir.holds(_DELIVERY_GLOB):
                staged_df = staging_dir.spark.read.schema(source_df.schema).parquet(
                    (staging_dir / _DELIVERY_GLOB).path
                )
                new_df, n_rows = checkpoint_with_count(source_df.exceptAll(staged_df))
            else:
                new_df, n_rows = source_df, source_df.count()
            rows_per_batch = math.ceil(n_rows / NUM_BATCHES)
            parallelism = staging_dir.spark.sparkContext.defaultParallelism
            rows_per_file = math.ceil(
                rows_per_batch
                / min(parallelism, 1 + rows_per_batch // _MIN_ROWS_PER_TASK)
            )
            temp_dir = OwnFolder.new(staging_dir, "draft")
            new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                temp_dir.path
            )
            temp_dir.rename_to(delivery_dir)
    return staging_dir / _DELIVERY_GLOB
