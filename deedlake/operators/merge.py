"""Keyed upserts of a batch into a table, implemented as joins."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Collection[str],
    *,
    insert: bool = True,
) -> DataFrame:
    """Return ``target`` with ``batch`` upserted into it. Both must have one row per key.

    Matched rows take the batch's ``update_columns``, including nulls, and keep their other values.
    If ``insert`` is set, new keys are inserted with nulls for columns missing from the batch. Rows
    are never deleted.
    """
    value_columns = [
        name for name in batch.columns if name in target.columns and name not in keys
    ]
    joined = target.selectExpr("*", "true AS _stored").join(
        batch.selectExpr(*keys, f"struct({', '.join(value_columns)}) AS _new"),
        list(keys),
        "full" if insert else "left",
    )

    def build_merge_expr(name: str) -> str:
        if name in update_columns:
            return f"IF(_new IS NOT NULL, _new.{name}, {name}) AS {name}"
        if name in value_columns:
            return f"IF(_stored, {name}, _new.{name}) AS {name}"
        return name

    return joined.selectExpr(*map(build_merge_expr, target.columns))
