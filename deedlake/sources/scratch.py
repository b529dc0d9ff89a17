"""Store intermediate results in the cluster's shared checkpoint folder to survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deedlake.errors import DeedlakeError
from deedlake.session import using_settings
from deedlake.sources.storage import Folder

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MIN_TASK_BYTES = 4 << 20
_TEMP_FOLDERS: ContextVar[list["OwnFolder"] | None] = ContextVar(
    "short_lived", default=None
)


class OwnFolder(Folder):
    """A folder created by the current run. These are the only paths the library ever deletes."""

    @classmethod
    def new(cls, parent: Folder, prefix: str) -> "OwnFolder":
        return cls(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, name: str = "") -> None:
        filesystem, path = self._locate(name)
        filesystem.delete(path, True)

    def remove_on_exit(self) -> None:
        filesystem, path = self._locate()
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _default_checkpoint_folder(spark))
    return sc.getCheckpointDir()


def _default_checkpoint_folder(spark: SparkSession) -> str:
    """Create a folder on the session's default file system, which all executors must share."""
    parent = Folder(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if parent.qualified().startswith("file:") and not is_local_mode:
        raise DeedlakeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = OwnFolder.new(parent, "deedlake")
    folder.remove_on_exit()
    return folder.qualified()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a shared temporary folder that is deleted when the application exits."""
    folder = OwnFolder.new(Folder(spark, _checkpoint_folder(spark)), prefix)
    folder.remove_on_exit()
    return folder


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach ``metrics``, given as SQL aggregates, to be computed by the next action on ``df``."""
    observation = Observation()
    columns = [F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]
    return df.observe(observation, *columns), observation


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and clean up its shuffle files.

    A small result with many partitions, such as a few rows from a large scan, is coalesced.
    """
    spark = df.sparkSession
    _checkpoint_folder(spark)
    with using_settings(spark, _DROP_SHUFFLE_FILES):
        cleanup_enabled_df = df.select("*")
    checkpointed_df = cleanup_enabled_df.checkpoint()
    rdd = checkpointed_df._jdf.logicalPlan().rdd()
    folder = OwnFolder(spark, rdd.getCheckpointFile().get())
    if (temp_folders := _TEMP_FOLDERS.get()) is not None:
        temp_folders.append(folder)

    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = rdd.getNumPartitions()
    if n_partitions <= 2 * n_cores:
        return checkpointed_df
    n_tasks = max(n_cores, folder.total_bytes() // _MIN_TASK_BYTES)
    return (
        checkpointed_df.coalesce(n_tasks)
        if 2 * n_tasks < n_partitions
        else checkpointed_df
    )


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """Delete checkpoints created inside the block on exit, as required for micro-batches."""
    temp_folders: list[OwnFolder] = []
    token = _TEMP_FOLDERS.set(temp_folders)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in temp_folders:
            folder.remove()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute SQL aggregates over its rows in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return checkpoint(df), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
    return df, metrics["n_rows"]
