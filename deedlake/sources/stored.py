"""Partitioned Parquet tables with keyed, restartable writes.

Plain Parquet has no MERGE, so a merge rewrites the partitions affected by its batch. The new data
is fully staged in a pending folder before it overwrites the old data. A run that fails before
staging completes changes nothing; one that fails later leaves a pending change that is already
visible to readers and is completed by the next write. Assumes a single writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from deedlake.errors import ConstraintError
from deedlake.functions.literals import is_one_of
from deedlake.operators.columns import add_missing_columns
from deedlake.operators.joins import checkpoint_lookup, lookup_join
from deedlake.operators.merge import merge
from deedlake.schemas import TableSpec, to_ddl
from deedlake.sources.scratch import OwnFolder, checkpoint_with_metrics, observe_metrics
from deedlake.sources.storage import Folder

log = logging.getLogger(__name__)

_READY, _FINISHED = "_READY", "_FINISHED"
_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"


def partition_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a dynamic overwrite writer, which replaces only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return add_missing_columns(spark.range(0).select(), spec.columns).limit(0)


def _partition_name_sql(spec: TableSpec) -> str:
    """Build SQL for a row's partition name, e.g. 'annee=2026'. Values must not contain slashes."""
    format_level = (
        "concat('{0}=', nvl(string({0}), '__HIVE_DEFAULT_PARTITION__'))".format
    )
    return f"concat_ws('/', {', '.join(map(format_level, spec.partition_by))})"


def _collect_partition_names_sql(spec: TableSpec) -> str:
    """Build a SQL aggregate that collects the distinct partition names into a JSON array."""
    return f"to_json(collect_set({_partition_name_sql(spec)}))"


def validate_batch(
    batch_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, int, list[str]]:
    """Checkpoint a batch and fail on null or duplicate keys.

    Returns the batch, its row count and the names of the affected partitions.
    """
    value_columns = [name for name in spec.values if name in batch_df.columns]
    has_null = " OR ".join(
        f"{name} IS NULL" for name in spec.not_null if name in batch_df.columns
    )
    grouped_df = batch_df.groupBy(*spec.keys).agg(
        F.expr("count(*) AS _copies"),
        *(
            F.expr(f"first(CAST({name} AS {spec.columns[name]})) AS {name}")
            for name in value_columns
        ),
    )
    grouped_df, metrics = checkpoint_with_metrics(
        grouped_df,
        n_rows="count(*)",
        n_null=f"count_if({has_null})",
        n_repeated="count_if(_copies > 1)",
        touched=_collect_partition_names_sql(spec),
    )
    if metrics["n_null"] or metrics["n_repeated"]:
        raise ConstraintError(
            f"The batch for {spec.name} has {metrics['n_null']} null and"
            f" {metrics['n_repeated']} repeated key(s)."
        )
    return grouped_df.drop("_copies"), metrics["n_rows"], json.loads(metrics["touched"])


class StoredTable:
    """A table in ``parent``, laid out so that any Parquet reader can query it."""

    def __init__(self, parent: Folder, spec: TableSpec):
        self.spark = parent.spark
        self.spec = spec
        self.folder = parent / spec.name
        self._pending = self.folder / "_pending"

    def read(self) -> DataFrame:
        """Read the table with its declared schema. A missing table is read as empty.

        The DataFrame captures the current file listing; read again after a write.
        """
        if not self.folder.exists():
            return empty_table(self.spark, self.spec)
        df = self._scan(self.folder)
        for change in self._unfinished():
            is_replaced = is_one_of(
                _partition_name_sql(self.spec), json.loads(change.read_note(_READY))
            )
            df = self._scan(change).unionByName(df.filter(f"NOT ({is_replaced})"))
        return df

    def has_rows(self) -> bool:
        return self.folder.holds(f"{self.spec.partition_by[0]}=*") or bool(
            self._unfinished()
        )

    def replace_partitions(
        self, df: DataFrame, *, rebalance: bool = True, also: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from them.

        Partitions listed in ``also`` are truncated if they receive no rows. Disable ``rebalance``
        to avoid the shuffle when each task writes to only a few partitions.
        """
        self._finish_pending()
        if also is None or not self.has_rows():
            self._write(df, rebalance)
            return
        df, observation = observe_metrics(
            df, names=_collect_partition_names_sql(self.spec)
        )
        self._write(df, rebalance)
        self._empty(
            self._partitions_of(also) - set(json.loads(observation.get["names"]))
        )

    def replace_groups(
        self, df: DataFrame, groups_df: DataFrame, *, rebalance: bool = True
    ) -> None:
        """Delete the rows that match ``groups_df`` on all of its columns and insert ``df``.

        Matches may be in any partition, so rows can move between partitions. Only partitions with
        deletes or inserts are rewritten. See ``replace_partitions`` for ``rebalance``.
        """
        self._finish_pending()
        if not self.has_rows():
            self._write(df, rebalance)
            return
        df, metrics = checkpoint_with_metrics(
            self._typed(df), names=_collect_partition_names_sql(self.spec)
        )
        groups_df, groups_size = checkpoint_lookup(groups_df)
        target_df = self._scan(self.folder)
        join_keys = groups_df.columns
        matched_df = lookup_join(
            target_df, groups_df, join_keys, "left_semi", lookup_rows=groups_size
        )
        affected_partitions = self._partitions_of(matched_df) | set(
            json.loads(metrics["names"])
        )
        affected_df = target_df.filter(
            is_one_of(_partition_name_sql(self.spec), affected_partitions)
        )
        retained_df = lookup_join(
            affected_df, groups_df, join_keys, "left_anti", lookup_rows=groups_size
        )
        self._rewrite(
            retained_df.unionByName(df).hint("rebalance", *self.spec.partition_by),
            affected_partitions,
        )

    def adopt(self, df: DataFrame) -> None:
        """Import an exported copy of the table, leaving rows with existing keys unchanged."""
        if self.has_rows():
            self.upsert(df.join(self.read(), list(self.spec.keys), "left_anti"))
        else:
            self._write(df)

    def upsert(
        self, batch_df: DataFrame, update_columns: Collection[str] | None = None
    ) -> int:
        """Insert new keys and set ``update_columns`` (default: all in the batch) on existing ones.

        Creates the table if it does not exist. Returns the number of rows inserted or updated.
        """
        return self._merge(batch_df, update_columns, insert=True)

    def update(self, batch_df: DataFrame) -> None:
        """Update the batch's columns for existing keys without inserting new rows."""
        self._merge(batch_df, None, insert=False)

    def migrate(self) -> list[str]:
        """Add columns missing from the stored files as nulls and return their names."""
        self._finish_pending()
        if not self.has_rows():
            return []
        existing_columns = (
            self.spark.read.option("mergeSchema", "true")
            .parquet(self.folder.path)
            .columns
        )
        missing_columns = [
            name for name in self.spec.columns if name not in existing_columns
        ]
        if missing_columns:
            self._rewrite(self.read())
            log.info("Added to %s: %s.", self.spec.name, ", ".join(missing_columns))
        return missing_columns

    def _merge(
        self,
        batch_df: DataFrame,
        update_columns: Collection[str] | None,
        *,
        insert: bool,
    ) -> int:
        batch_df, n_rows, affected_partitions = validate_batch(batch_df, self.spec)
        self.folder.create()
        self._finish_pending()
        if any(map(self.folder.exists, affected_partitions)):
            if update_columns is None:
                update_columns = set(batch_df.columns) - set(self.spec.keys)
            target_df = self._scan(self.folder).filter(
                is_one_of(_partition_name_sql(self.spec), affected_partitions)
            )
            self._rewrite(
                merge(
                    target_df, batch_df, self.spec.keys, update_columns, insert=insert
                )
            )
        elif insert and n_rows:
            # No existing rows are overwritten, so staging is not needed.
            self._write(
                add_missing_columns(batch_df, self.spec.columns), rebalance=False
            )
        log.info("Merged %d row(s) into %s.", n_rows, self.spec.name)
        return n_rows

    def _scan(self, folder: Folder) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(folder.path)
        return df.selectExpr(*self.spec.columns)

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return set(
            json.loads(df.selectExpr(_collect_partition_names_sql(self.spec)).head()[0])
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
        )

    def _write(self, df: DataFrame, rebalance: bool = True) -> None:
        typed_df = self._typed(df)
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        output_df = (
            typed_df.hint("rebalance", *self.spec.partition_by)
            if rebalance
            else typed_df
        )
        partition_overwrite_writer(output_df, self.spec.partition_by).parquet(
            self.folder.path
        )

    def _empty(self, partitions: Iterable[str]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        for partition in partitions:
            to_partition_path = getattr(
                self.spark._jvm, _CATALOG_UTILS_CLASS
            ).getPartitionPathString
            levels = (
                to_partition_path(*level.split("=", 1))
                for level in partition.split("/")
            )
            if (folder := self.folder / "/".join(levels)).exists():
                empty_df = empty_table(self.spark, self.spec).drop(
                    *self.spec.partition_by
                )
                empty_df.write.mode("overwrite").parquet(folder.path)

    def _rewrite(self, df: DataFrame, also: Iterable[str] = ()) -> None:
        """Stage and apply a change. Its ready marker records whether each partition has rows."""
        change = OwnFolder.new(self._pending, "change")
        df, observation = observe_metrics(
            df, names=_collect_partition_names_sql(self.spec)
        )
        df.write.parquet(change.path)
        non_empty_partitions = dict.fromkeys(json.loads(observation.get["names"]), True)
        change.write_note(
            _READY, json.dumps(dict.fromkeys(also, False) | non_empty_partitions)
        )
        self._apply(change)
        # Delete the marker first so a partially deleted folder is never read as a pending change.
        change.remove(_READY)
        change.remove()

    def _apply(self, change: Folder) -> None:
        self._write(self._scan(change), rebalance=False)
        partitions = json.loads(change.read_note(_READY))
        self._empty(name for name, has_rows in partitions.items() if not has_rows)

    def _unfinished(self) -> list[Folder]:
        changes = (self._pending / name for name in self._pending.names())
        return [c for c in changes if c.exists(_READY) and not c.exists(_FINISHED)]

    def _finish_pending(self) -> None:
        for change in self._unfinished():
            log.warning("Finishing the interrupted write %s.", change.path)
            self._apply(change)
            change.write_note(_FINISHED)
