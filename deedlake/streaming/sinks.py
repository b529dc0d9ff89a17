"""Shared streaming sink utilities: checkpointed writers and idempotent appends."""

from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deedlake.lake import Lake
from deedlake.schemas import TableSpec
from deedlake.session import using_settings
from deedlake.sources.scratch import short_lived_checkpoints

# Keep unbounded state on executor disks, and upload each batch's changes as a changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _LakeWriter(DataStreamWriter):
    """A writer that applies per-query settings and cleans up each batch's DataFrame checkpoints."""

    def __init__(self, stream: DataFrame, settings: Mapping[str, str]):
        super().__init__(stream)
        self._session = stream.sparkSession
        self._settings = settings

    def foreachBatch(self, func: Callable[[DataFrame, int], None]) -> Self:
        return super().foreachBatch(short_lived_checkpoints()(func))

    def start(self, *args, **options) -> StreamingQuery:
        with using_settings(self._session, self._settings):
            return super().start(*args, **options)


def build_checkpointed_writer(
    stream: DataFrame, lake: Lake, name: str, settings: Mapping[str, str] | None = None
) -> DataStreamWriter:
    """Build a resumable writer that checkpoints its offsets and state to ``streams/NAME``."""
    writer = _LakeWriter(stream, settings or {})
    return writer.option("checkpointLocation", (lake.root / "streams" / name).path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in as many micro-batches as the source produces, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchLog:
    """A table with one partition per micro-batch. A replayed batch overwrites its own partition."""

    def __init__(self, lake: Lake, name: str, columns: Mapping[str, str]):
        self._table = lake.table(
            TableSpec(name, {**columns, "batch": "bigint"}, (), ("batch",))
        )

    def append(self, df: DataFrame, batch_id: int, sort_by: Sequence[str] = ()) -> None:
        """Write a batch, sorting each file by ``sort_by`` to enable data skipping."""
        batch_df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        sorted_df = batch_df.sortWithinPartitions("batch", *sort_by)
        self._table.replace_partitions(sorted_df, rebalance=False)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        df = self._table.read()
        return (df if batch_id is None else df.filter(f"batch = {batch_id}")).drop(
            "batch"
        )
