"""Order-dependent operators that never sort a whole table, or a whole skewed group, in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.session import compute_task_count
from deedlake.sources.scratch import checkpoint, checkpoint_with_count

_MAX_RANGES = 10_000


def row_number_within(keys: Sequence[str], order_by: str) -> Column:
    """Return the 1-based row number within each group. Use only for groups of bounded size."""
    return F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )


def top_k(df: DataFrame, keys: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group by the SQL ``order_by``, numbered in ``position``.

    For ``k`` up to 1000 Spark also applies the limit before the shuffle, so each task shuffles only
    ``k`` rows of a skewed group.
    """
    return df.withColumn("position", row_number_within(keys, order_by)).filter(
        f"position <= {k}"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive running total of ``value``, ordered by ``order_by``."""
    return with_running_totals(df, order_by, {name: value})


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Add a running total for each entry in ``values`` (column name to SQL expression).

    The rows are range-partitioned by ``order_by``. Each partition sums its own rows and adds the
    total of the preceding partitions as an offset. There are at most ``_MAX_RANGES`` offset rows.
    """
    df, n_rows = checkpoint_with_count(df)
    n_partitions = min(compute_task_count(df.sparkSession, n_rows), _MAX_RANGES)
    # Range bounds are sampled; checkpoint so that both consumers below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(n_partitions, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_exprs = (
        f"sum({name}) OVER (ORDER BY _range) - {name} AS _before_{name}"
        for name in values
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.expr(f"sum({value}) AS {name}") for name, value in values.items()))
        .selectExpr("_range", *offset_exprs)
    )
    window = f"OVER (PARTITION BY _range ORDER BY {', '.join(order_by)})"
    total_exprs = (
        f"_before_{name} + sum({value}) {window} AS {name}"
        for name, value in values.items()
    )
    return partitioned.join(F.broadcast(offsets), "_range").selectExpr(
        *df.columns, *total_exprs
    )
