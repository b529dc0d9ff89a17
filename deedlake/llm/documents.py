"""Shared document helpers: reading tables, splitting words, and building and joining on keys."""

import itertools
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlake.session import max_broadcast_rows
from deedlake.sources.inputs import table_path
from deedlake.sources.scratch import checkpoint_with_metrics
from deedlake.sources.storage import Folder

MAX_ID = 2**63 - 1

_SMALL_FILE_BYTES = 64 << 20
# An annotation with its struct key uses as much memory as this many plain lookup rows.
_ROWS_PER_ANNOTATION = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, repartitioning a single small file to avoid running in one task."""
    path = Folder(spark, table_path(data_dir, name))
    df = spark.read.parquet(path.path)
    if path.is_file() and path.status()[0] < _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")


def has_word(text: Column) -> Column:
    return text.rlike(r"\S")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def id_or_max(col_name: str) -> Column:
    """Cast an id column to long, replacing nulls with ``MAX_ID`` so they join and sort normally."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(MAX_ID))


def document_key() -> Column:
    """Build the document join and sort key: the id, then a text hash to separate duplicate ids."""
    return F.struct(
        id_or_max("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")
    )


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_{prefix}{n}") not in existing
    )


def join_annotations(
    df: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    *,
    key: Column | None = None,
    size: str | None = "count(*)",
) -> tuple[DataFrame, str]:
    """Join a wide ``df`` to narrow ``annotations``, whose first column is the join key.

    ``key`` defaults to ``document_key``. Returns the joined DataFrame and the name of the added
    annotation struct column. The annotations are broadcast if the aggregate ``size`` is within the
    session's limit; pass None if nearly every row is annotated. Otherwise a shuffle hash join
    avoids sorting the rows, and adaptive query execution splits skewed partitions.
    """
    name = unused_column_name(df, "found")
    can_broadcast = False
    if size:
        annotations, metrics = checkpoint_with_metrics(
            annotations, size=f"coalesce({size}, 0)"
        )
        can_broadcast = _ROWS_PER_ANNOTATION * metrics["size"] <= max_broadcast_rows(
            df.sparkSession
        )
    struct_df = annotations.select(F.struct("*").alias(name))
    condition = (document_key() if key is None else key) == F.col(name)[
        annotations.columns[0]
    ]
    return (
        df.join(
            struct_df.hint("broadcast" if can_broadcast else "shuffle_hash"),
            condition,
            how,
        ),
        name,
    )
