"""Skew-safe joins that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.session import max_broadcast_rows, max_group_rows
from deedlake.sources.scratch import checkpoint_with_count, checkpoint_with_metrics


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    size_bound: float = math.inf,
    aggregates: Sequence[str] = (),
    size: str = "count(*)",
) -> tuple[DataFrame, int]:
    """Return the groups that are too large for one task, and their count.

    Each row has the group's ``size`` in ``_group_rows`` plus any extra SQL ``aggregates``. The
    aggregation is skipped if ``size_bound``, an upper bound on group size, already rules out skew.
    """
    limit = max_group_rows(df.sparkSession)
    if size_bound <= limit:
        return df.selectExpr(*keys).limit(0), 0
    sizes = df.groupBy(*keys).agg(*map(F.expr, [f"{size} AS _group_rows", *aggregates]))
    return checkpoint_with_count(sizes.filter(f"_group_rows > {limit}"))


def lookup_size(lookup: DataFrame) -> str:
    """Build a SQL aggregate for table size: the row count plus one per 100 bytes of string data."""
    string_columns = "".join(
        f", {name}" for name, dtype in lookup.dtypes if dtype == "string"
    )
    return f"count(*) + coalesce(sum(octet_length(concat_ws(''{string_columns}))) DIV 100, 0)"


def checkpoint_lookup(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table and measure its size for ``lookup_join``."""
    lookup, metrics = checkpoint_with_metrics(lookup, size=lookup_size(lookup))
    return lookup, metrics["size"]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to ``lookup``, broadcasting it if small and salting otherwise.

    ``lookup`` is checkpointed and measured, unless ``lookup_rows`` already bounds its size.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if lookup_rows is None:
        lookup, lookup_rows = checkpoint_lookup(lookup)
    if lookup_rows <= max_broadcast_rows(facts.sparkSession):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``facts`` in proportion to its row count.

    Only the rows of ``other`` that match a hot key are replicated, once per salt value.
    """
    spark, keys = facts.sparkSession, list(keys)
    hot_keys, n_hot_keys = find_skewed_groups(facts, keys)
    if not n_hot_keys:
        # Spark's size estimates ignore generators, so prevent an automatic broadcast.
        return facts.join(other.hint("merge"), keys, how)

    if n_hot_keys > max_broadcast_rows(spark):
        # Any key beyond the hottest holds a negligible share of the rows and joins unsalted.
        hot_keys = hot_keys.orderBy(F.desc("_group_rows"), *keys).limit(
            max_broadcast_rows(spark)
        )
    # Compare keys as a struct so that null keys are salted too.
    key_expr = f"struct({', '.join(keys)}) AS _key"
    salt_count_expr = f"ceil(_group_rows / {max_group_rows(spark)}) AS _shares"
    salt_counts = F.broadcast(hot_keys.selectExpr(key_expr, salt_count_expr))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.selectExpr("*", key_expr).join(salt_counts, "_key", "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_key", "_shares")

    # The salt is independent of row order, so it is deterministic across task retries. The
    # partition id separates identical rows.
    hashed = facts.withColumn("_salt", F.expr("xxhash64(spark_partition_id(), *)"))
    salted = with_salt(hashed, "pmod(_salt, coalesce(_shares, 1))")
    replicated = with_salt(other, "explode(sequence(0L, coalesce(_shares, 1) - 1))")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_summary(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a summary with one row per key. Without keys, it must have at most one row."""
    if keys:
        return left.join(right, list(keys), "left")
    with_summary = left.withColumn("_right", right.selectExpr("struct(*)").scalar())
    return with_summary.select(*left.columns, "_right.*")
