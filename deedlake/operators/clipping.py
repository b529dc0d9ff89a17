"""Exact sigma clipping per group, in a few data passes regardless of the iteration count.

Clipping needs only the count, mean, variance, min and max of any set of values that it keeps or
drops as a whole. A skewed group is therefore aggregated into bins on the map side, and one task
runs every clipping iteration on those bins. If a threshold falls inside a bin, the result is only
an estimate: the group is rebinned, more finely near the estimated thresholds, until none does. Each
pass makes at least one more iteration exact. Groups within the size limit skip binning and treat
each value as its own bin.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.operators.joins import find_skewed_groups, lookup_join
from deedlake.schemas import to_ddl
from deedlake.sources.scratch import checkpoint_with_count, checkpoint_with_metrics

_RESULT_SCHEMA = {
    "n_values": "bigint",
    "n_kept": "bigint",
    "n_cuts": "bigint",
    "mean": "double",
    "least": "double",
    "most": "double",
}
_CLIPPED_BINS_SCHEMA = {
    **_RESULT_SCHEMA,
    "is_exact": "boolean",
    "cuts": "array<double>",
}
_BIN_COLUMNS = ("n", "mean", "squares", "least", "most")

# A value exactly on the threshold is kept; floating-point error must not push it over.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(rows: DataFrame, key: str, value: str, n_sigma: float) -> DataFrame:
    """Iteratively drop values more than ``n_sigma`` from the mean of their group's remaining values.

    ``n_sigma`` is in population standard deviations and must be at least 1. The result has
    ``n_values``, ``n_kept``, ``n_cuts`` (the number of iterations that dropped values), and the
    ``mean``, minimum (``least``) and maximum (``most``) of the retained values.
    """
    rows, n_rows = checkpoint_with_count(
        rows.selectExpr(key, f"double({value}) AS value")
    )
    schema = to_ddl({key: dict(rows.dtypes)[key], **_CLIPPED_BINS_SCHEMA})

    def clip_groups(bins: DataFrame) -> DataFrame:
        groups = bins.select(key, *_BIN_COLUMNS).groupBy(key)
        return groups.applyInArrow(
            lambda group: _clip_bins(group, n_sigma * _TOLERANCE_FACTOR), schema
        )

    hot_keys, n_pending = find_skewed_groups(rows, [key], n_rows)
    unskewed = (
        lookup_join(rows, hot_keys, [key], "left_anti", lookup_rows=n_pending)
        if n_pending
        else rows
    )
    singleton_bin_exprs = [
        "1L AS n",
        "0D AS squares",
        "value AS mean",
        "value AS least",
        "value AS most",
    ]
    results = [clip_groups(unskewed.selectExpr(key, *singleton_bin_exprs))]

    estimates = hot_keys.selectExpr(key, "array(0D) AS cuts", "0D AS mean")
    while n_pending:
        clipped, metrics = checkpoint_with_metrics(
            clip_groups(_bins(rows, estimates, n_pending, key)),
            n_open="count_if(NOT is_exact)",
        )
        results.append(clipped.filter("is_exact"))
        estimates = clipped.filter("NOT is_exact")
        n_pending = metrics["n_open"]
    return reduce(DataFrame.union, results).select(key, *_RESULT_SCHEMA)


def _bins(rows: DataFrame, forecasts: DataFrame, n_groups: int, key: str) -> DataFrame:
    """Build bins about 3% as wide as their distance from the nearest estimated threshold."""
    # Most values lie between the two innermost thresholds and can skip searching the others.
    inner_bounds = forecasts.selectExpr(
        key,
        "cuts",
        "coalesce(array_max(filter(cuts, cut -> cut <= mean)), double('-inf')) AS below",
        "coalesce(array_min(filter(cuts, cut -> cut > mean)), double('inf')) AS above",
    )
    nearest_threshold = """
        IF(value >= below AND value <= above,
           IF(value - below < above - value, below, above),
           reduce(cuts, cuts[0], (a, b) -> IF(abs(value - a) <= abs(value - b), a, b)))"""
    return (
        lookup_join(rows, inner_bounds, [key], lookup_rows=n_groups)
        .withColumn("cut", F.expr(nearest_threshold))
        .groupBy(
            key,
            "cut",
            F.expr("value > cut"),
            F.expr("floor(ln(abs(value - cut)) * 32)"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) * count(*) AS squares"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS most"),
        )
    )


def _clip_bins(group: pa.Table, n_sigma: float) -> pa.Table:
    """Clip one group's bins. A bin that straddles a threshold is kept if its mean is in range."""
    bins = np.array([group[name].to_numpy() for name in _BIN_COLUMNS])
    bins = bins[:, np.argsort(group["least"].to_numpy())]
    n_values, n_iterations, thresholds, is_exact = int(bins[0].sum()), 0, [], True
    while True:
        counts, means, sum_squares, mins, maxes = bins
        n_kept = int(counts.sum())
        mean = (counts * means).sum() / n_kept
        max_deviation = n_sigma * np.sqrt(
            (sum_squares + counts * (means - mean) ** 2).sum() / n_kept
        )
        inside = np.maximum(mean - mins, maxes - mean) <= max_deviation
        if inside.all() or mins[0] == maxes[-1]:
            break
        thresholds += [mean - max_deviation, mean + max_deviation]
        outside = np.maximum(mean - maxes, mins - mean) > max_deviation
        is_exact &= bool((inside | outside).all())
        keep_mask = inside | (~outside & (np.abs(means - mean) <= max_deviation))
        if keep_mask.all():
            break
        bins, n_iterations = bins.compress(keep_mask, axis=1), n_iterations + 1

    stats = (
        [x]
        for x in (n_values, n_kept, n_iterations, mean, mins[0], maxes[-1], is_exact)
    )
    columns = [group[0][:1], *stats, pa.array([thresholds], pa.list_(pa.float64()))]
    return pa.table(columns, names=[group.column_names[0], *_CLIPPED_BINS_SCHEMA])
