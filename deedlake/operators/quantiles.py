"""Exact quantiles per group, without collecting a large group into a single task.

Spark's built-in ``percentile`` keeps all the values of a group in one aggregation buffer. Here only
groups within a size limit are collected and sorted. For a hot (skewed) group, histograms aggregated
map-side narrow a bracket around the target position until it contains few values. Only those are
collected, so the rows of a hot group are never shuffled. One histogram pass handles about ten
million prices, and each additional pass a thousand times more.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.literals import quoted
from deedlake.operators.joins import find_skewed_groups, lookup_join, join_summary
from deedlake.session import max_group_rows
from deedlake.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# The value range is unknown on the first pass, so it uses log-scale bins about 1% wide, which are
# robust to outliers. Later passes split the bracket into equal-width bins.
_LOG_BIN = "floor(signum(_value) * log1p(abs(_value)) * 100)"
_BIN = f"IF(_low = double('-inf'), {_LOG_BIN}, floor((_value - _low) / (_high - _low) * 1024))"
_BIN_AGGREGATES = ("count(*) AS n", "min(_value) AS least", "max(_value) AS most")

HISTOGRAM_COLUMNS = {
    "bin": "bigint",
    "n": "bigint",
    "least": "double",
    "most": "double",
}


class Quantile(NamedTuple):
    """The value at position ``p * (n - 1)`` of a column's sorted values, interpolated linearly."""

    column: str
    p: float


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def summarise(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Quantile | str],
    *,
    size_bound: int | None = None,
    histograms: DataFrame | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``: exact quantiles and ordinary SQL aggregates.

    Keys must not be null and values must be finite; null values are ignored. Without keys the
    result is a single row.

    The input is read several times, so it is checkpointed first: pass only the required columns.
    If it already derives from a checkpoint, skip this step by passing ``size_bound``, an upper
    bound on the row count of any group.

    If all quantiles are on the same column, passing its ``histograms`` saves two passes over the
    rows for hot groups. They may contain several partial rows per bin, and are evaluated only if a
    group could be hot. The other measures must then give the same result on the bins as on the
    rows, as sums do.
    """
    if size_bound is None:
        rows, size_bound = checkpoint_with_count(rows)
    quantiles = {name: m for name, m in measures.items() if isinstance(m, Quantile)}
    aggregates = [
        f"{m} AS {name}" for name, m in measures.items() if name not in quantiles
    ]

    if histograms is not None and size_bound > max_group_rows(rows.sparkSession):
        histograms = checkpoint(histograms)
        hot, n_hot = find_skewed_groups(
            histograms, keys, size_bound, aggregates, size="sum(n)"
        )
    else:
        hot, n_hot = find_skewed_groups(rows, keys, size_bound, aggregates)
    if not n_hot:
        return _summarise_by_sorting(rows, keys, quantiles, aggregates).selectExpr(
            *keys, *measures
        )

    summary = join_summary(
        hot,
        _compute_hot_group_quantiles(rows, keys, quantiles, hot, n_hot, histograms),
        keys,
    )
    if keys:
        regular_rows = lookup_join(
            rows, hot.select(*keys), keys, "left_anti", lookup_rows=n_hot
        )
        regular_summary = _summarise_by_sorting(
            regular_rows, keys, quantiles, aggregates
        )
        summary = summary.unionByName(regular_summary, allowMissingColumns=True)
    return summary.selectExpr(*keys, *measures)


def build_histogram(
    rows: DataFrame, keys: Sequence[str], column: str, *aggregates: str
) -> DataFrame:
    """Bin ``column`` per group and compute ``HISTOGRAM_COLUMNS`` plus any SQL ``aggregates``.

    Bin boundaries are fixed, so histograms from successive batches can be stored and merged.
    """
    return (
        rows.withColumn("_value", F.expr(f"double({column})"))
        .filter("_value IS NOT NULL")
        .groupBy(*keys, F.expr(f"{_LOG_BIN} AS bin"))
        .agg(*map(F.expr, [*_BIN_AGGREGATES, *aggregates]))
    )


def quantile_from_histograms(
    rows: DataFrame,
    histograms: DataFrame,
    keys: Sequence[str],
    quantile: Quantile,
    name: str,
) -> DataFrame:
    """Compute the exact ``quantile`` per group from histograms that count each row once.

    The histograms identify the bin containing each result. Those bins become a predicate that is
    pushed down to the scan, so most data is skipped if ``rows`` are stored sorted by the column.
    The predicate has one term per group, so the number of groups must be small.
    """
    bins = _merge_histograms(histograms, keys).selectExpr(
        "*", f"{quantile.p}D AS _p", "double(NULL) AS _position"
    )
    bracket_expr = (
        f"array({', '.join(f'string({field})' for field in ('_low', '_high', *keys))})"
    )
    searches, metrics = checkpoint_with_metrics(
        _narrow_brackets(bins, keys),
        n_searches="count(*)",
        n_wide=f"count_if({_needs_narrowing(rows)})",
        brackets=f"to_json(collect_list(IF(_answer IS NULL, {bracket_expr}, NULL)))",
    )
    predicates = [
        f"{quantile.column} >= {low}D AND {quantile.column} <= {high}D"
        + "".join(
            f" AND {key} = {quoted(value)}"
            for key, value in zip(keys, key_values, strict=True)
        )
        for low, high, *key_values in json.loads(metrics["brackets"])
    ]
    candidate_rows = rows.filter(" OR ".join(["false", *predicates]))
    values = candidate_rows.selectExpr(*keys, f"double({quantile.column}) AS _value")
    results = _resolve_searches(
        values, searches, keys, metrics["n_searches"], metrics["n_wide"]
    )
    return results.withColumnRenamed("_answer", name)


def quantile_of_sorted(array: str, p: float) -> str:
    """Return SQL for the quantile ``p`` of a sorted array; it evaluates to null if empty."""
    return _value_at(array, f"({p}D * (size({array}) - 1))")


def _value_at(array: str, position: str) -> str:
    lower, upper = (
        f"get({array}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return _interpolated(lower, upper, position)


def _interpolated(lower: str, upper: str, position: str) -> str:
    fraction = f"({position} - floor({position}))"
    return f"IF({lower} = {upper}, double({lower}), {lower} * (1 - {fraction}) + {upper} * {fraction})"


def _merge_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregates = ("sum(n) AS n", "min(least) AS least", "max(most) AS most")
    return histograms.groupBy(*keys, "bin").agg(*map(F.expr, aggregates))


def _summarise_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[str],
) -> DataFrame:
    """Summarise groups by sorting their values. Groups must not be hot, so each fits one task."""
    columns = dict.fromkeys(column for column, _ in quantiles.values())
    collect_exprs = [
        f"sort_array(collect_list({column})) AS _sorted_{column}" for column in columns
    ]
    quantile_exprs = [
        f"{quantile_of_sorted(f'_sorted_{column}', p)} AS {name}"
        for name, (column, p) in quantiles.items()
    ]
    return (
        rows.groupBy(*keys)
        .agg(*map(F.expr, [*aggregates, *collect_exprs]))
        .selectExpr("*", *quantile_exprs)
    )


def _compute_hot_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    hot: DataFrame,
    n_hot: int,
    histograms: DataFrame | None,
) -> DataFrame:
    """Compute the quantiles of the ``hot`` groups with one search each, indexed by ``_target``.

    Searches on the same ``_column`` share the initial histogram and each scan of the values.
    """

    def filter_hot_groups(df: DataFrame) -> DataFrame:
        if not keys:
            return df
        return lookup_join(df, hot.select(*keys), keys, "left_semi", lookup_rows=n_hot)

    columns = list(dict.fromkeys(column for column, _ in quantiles.values()))
    stack_args = ", ".join(f"{i}, double({column})" for i, column in enumerate(columns))
    values = rows.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS (_column, _value)"
    )
    if histograms is None:
        bins = build_histogram(filter_hot_groups(values), [*keys, "_column"], "_value")
    else:
        bins = _merge_histograms(filter_hot_groups(histograms), keys).withColumn(
            "_column", F.lit(0)
        )

    targets = [
        f"{i}, {columns.index(q.column)}, {q.p}D"
        for i, q in enumerate(quantiles.values())
    ]
    targets_expr = (
        f"stack({len(targets)}, {', '.join(targets)}) AS (_target, _wanted, _p)"
    )
    bins = bins.selectExpr("*", targets_expr, "double(NULL) AS _position").filter(
        "_wanted = _column"
    )
    search_keys = [*keys, "_column", "_target"]
    n_wide_expr = f"count_if({_needs_narrowing(rows)})"
    searches, metrics = checkpoint_with_metrics(
        _narrow_brackets(bins, search_keys), n_wide=n_wide_expr
    )
    results = _resolve_searches(
        values, searches, search_keys, n_hot * len(targets), metrics["n_wide"]
    )
    pivot_exprs = [
        f"max(IF(_target = {i}, _answer, NULL)) AS {name}"
        for i, name in enumerate(quantiles)
    ]
    return results.groupBy(*keys).agg(*map(F.expr, pivot_exprs))


def _needs_narrowing(rows: DataFrame) -> str:
    return f"_answer IS NULL AND _inside > {max_group_rows(rows.sparkSession)}"


def _resolve_searches(
    values: DataFrame,
    searches: DataFrame,
    keys: Sequence[str],
    n_searches: int,
    n_wide: int,
) -> DataFrame:
    """Narrow ``searches`` until each has its ``_answer`` or few enough values to sort.

    A search holds a bracket from ``_low`` to ``_high``, the number of values ``_inside`` it, and
    the target ``_position`` among them. Searches share their values if they differ only in
    ``keys`` that are not columns of ``values``.
    """
    join_keys = [key for key in keys if key in values.columns]

    def get_values_in_brackets(active_searches: DataFrame) -> DataFrame:
        joined = lookup_join(values, active_searches, join_keys, lookup_rows=n_searches)
        return joined.filter("_value >= _low AND _value <= _high")

    is_wide = _needs_narrowing(values)
    while n_wide:
        bins = (
            get_values_in_brackets(searches.filter(is_wide))
            .groupBy(*keys, "_p", "_position", F.expr(f"{_BIN} AS bin"))
            .agg(*map(F.expr, _BIN_AGGREGATES))
        )
        searches, metrics = checkpoint_with_metrics(
            _narrow_brackets(bins, keys).unionByName(
                searches.filter(f"NOT ({is_wide})")
            ),
            n_wide=f"count_if({is_wide})",
        )
        n_wide = metrics["n_wide"]

    return (
        get_values_in_brackets(searches.filter("_answer IS NULL"))
        .groupBy(*keys, "_position")
        .agg(F.expr("sort_array(collect_list(_value)) AS _sorted"))
        .selectExpr(*keys, f"{_value_at('_sorted', '_position')} AS _answer")
        .union(searches.filter("_answer IS NOT NULL").select(*keys, "_answer"))
    )


def _narrow_brackets(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each search to the bins containing the two ranks around its target position."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    position_expr = f"coalesce(_position, _p * (sum(n) OVER ({partition_clause}) - 1))"
    running_count_expr = f"sum(n) OVER ({partition_clause} ORDER BY bin)"
    # The quantile is already known if the ranks are the maximum of one bin and the minimum of the
    # next, or share a bin whose values are all equal.
    quantile_expr = _interpolated("min(most)", "max(least)", "min(_position)")
    return (
        bins.withColumns(
            {"_position": F.expr(position_expr), "_through": F.expr(running_count_expr)}
        )
        .filter("_through > floor(_position) AND _through - n <= ceil(_position)")
        .groupBy(*keys, "_p")
        .agg(
            F.expr("min(least) AS _low"),
            F.expr("max(most) AS _high"),
            F.expr("sum(n) AS _inside"),
            F.expr("max(_position - (_through - n)) AS _position"),
            F.expr(f"IF(min(most) <= max(least), {quantile_expr}, NULL) AS _answer"),
        )
    )
