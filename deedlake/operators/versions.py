"""Build version history with validity ranges (SCD Type 2) from each key's successive states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.operators.joins import find_skewed_groups, lookup_join
from deedlake.operators.ordering import with_running_total
from deedlake.sources.scratch import checkpoint, checkpoint_with_count


def build_versions(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``states`` whose ``value`` struct changed since the key's previous ``turn``.

    Adds a 1-based ``version`` and ``next_turn``, the start of the next version, if any. The
    ordering column ``turn`` must be unique within a key.
    """
    states, n_states = checkpoint_with_count(states.select(*keys, "turn", "value"))
    hot_keys, n_hot = find_skewed_groups(states, keys, n_states)
    if not n_hot:
        return _build_versions_by_window(states, keys)
    regular_states, hot_states = (
        lookup_join(states, hot_keys, keys, how, lookup_rows=n_hot)
        for how in ("left_anti", "left_semi")
    )
    return _build_versions_by_window(regular_states, keys).unionByName(
        _build_versions_by_ranges(hot_states, keys, n_hot)
    )


def _build_versions_by_window(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY turn)"
    return (
        states.withColumn("_before", F.expr(f"lag(value) {window_clause}"))
        .filter("NOT value <=> _before")
        .selectExpr(
            *states.columns,
            f"row_number() {window_clause} AS version",
            f"lead(turn) {window_clause} AS next_turn",
        )
    )


def _build_versions_by_ranges(
    states: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Version hot keys by numbering rows across tasks and self-joining to emulate lag and lead."""

    def join_adjacent_row(df: DataFrame, offset: int, select_expr: str) -> DataFrame:
        numbered = checkpoint(with_running_total(df, [*keys, "turn"], "1", "_place"))
        shifted = numbered.selectExpr(
            *keys, f"_place - {offset} AS _place", select_expr
        )
        return numbered.join(shifted, [*keys, "_place"], "left")

    changes = join_adjacent_row(states, -1, "value AS _before").filter(
        "NOT value <=> _before"
    )
    versions = join_adjacent_row(changes.select(states.columns), 1, "turn AS next_turn")
    first_positions = versions.groupBy(*keys).agg(F.expr("min(_place) AS _first"))
    return lookup_join(versions, first_positions, keys, lookup_rows=n_keys).selectExpr(
        *states.columns, "int(_place - _first + 1) AS version", "next_turn"
    )
