"""Exact geospatial k-nearest-neighbour search over earlier events, without a full range join.

Events are shuffled into tiles much wider than the search radius, so few are replicated across tile
boundaries and each query is resolved within its tile. Pairs are never shuffled, at any density:

* Colocated events (same location and day) have the same neighbours, so only the first is queried,
  and only the first ``k`` are candidates.
* A hot tile, too large for one task, is searched at a smaller radius, in smaller tiles. Only ``k``
  events of each large colocated group in it are shuffled, and all reuse the first one's result.
* Queries that find too few neighbours there are retried against only the nearby events. If a tile
  is still too large, it is split into blocks whose results are merged.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.operators.joins import find_skewed_groups, lookup_join
from deedlake.operators.ordering import row_number_within, top_k
from deedlake.session import max_group_rows, compute_task_count
from deedlake.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

EARTH_RADIUS_M = 6_371_000

_LOCATION_DAY_KEYS = ("lon", "lat", "day")
_QUERY_COLUMNS = (*_LOCATION_DAY_KEYS, "id", "leads")
_HAS_LOCATION_AND_DAY = " AND ".join(
    f"{name} IS NOT NULL AND NOT isnan({name})" for name in _LOCATION_DAY_KEYS
)
_UNIT_VECTOR_EXPRS = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}
_TILE_SCALE = 16
_TILE_SHRINK_FACTOR = 4
# Above this many candidates per query, it is cheaper to try a narrower search first.
_DENSITY_THRESHOLD = 100
# Above this many events at one location and day, pruning them from the search is worth a join.
_COLOCATED_THRESHOLD = 100
_PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class _SearchRange:
    """The radius and lookback window of a search."""

    radius_m: int
    days: int

    def narrower(self, factor: int) -> Self | None:
        """Return a smaller range, if any. Results with all ``k`` neighbours within it are final.

        At radius 0 only age affects the ranking, so the lookback window shrinks instead.
        """
        if self.radius_m > 0:
            return replace(self, radius_m=self.radius_m // factor)
        return (
            replace(self, days=math.ceil(self.days / factor**2))
            if self.days > 1
            else None
        )

    @property
    def angle(self) -> float:
        """The radius in radians, padded to include distances that round down to it."""
        return min((self.radius_m + 0.51) / EARTH_RADIUS_M, math.pi)


@dataclass(frozen=True)
class _TileGrid:
    """A grid of tiles spanning ``scale`` times the radius and lookback window of ``reach``.

    Each latitude band is split into a whole number of tiles, fewer towards the poles, so the grid
    wraps around the antimeridian.
    """

    reach: _SearchRange
    scale: int = _TILE_SCALE

    @property
    def _height(self) -> str:
        return f"{math.degrees(self.scale * self.reach.angle)}D"

    def _band(self, lat: str) -> str:
        return f"floor(({lat}) / {self._height})"

    def _span(self, day: str) -> str:
        return f"floor(({day}) / {self.scale * self.reach.days})"

    def _around(self, band: str) -> str:
        poleward_lat = f"least(greatest({band} + 1, -{band}) * {self._height}, 90)"
        return (
            f"greatest(floor(360 * cos(radians({poleward_lat})) / {self._height}), 1)"
        )

    @property
    def own(self) -> Column:
        """The id of the tile containing an event: a hash of its band, column and time span."""
        band = self._band("lat")
        column = f"pmod(floor(lon / 360 * {self._around(band)}), {self._around(band)})"
        return F.expr(f"xxhash64({band}, {column}, {self._span('day')})")

    def cover(self, events: DataFrame, search_range: _SearchRange) -> DataFrame:
        """Replicate each event to every ``tile`` that could match it within ``search_range``."""
        lat_delta = f"{math.degrees(search_range.angle)}D"
        cos_lat = f"cos(radians(least(abs(lat) + {lat_delta}, 90)))"
        lon_delta = f"degrees(2 * asin(least({math.sin(search_range.angle / 2)}D / {cos_lat}, 1)))"
        first, last = (f"floor((lon {sign} _east) / 360 * _around)" for sign in "-+")
        bands = f"sequence({self._band(f'lat - {lat_delta}')}, {self._band(f'lat + {lat_delta}')})"
        spans = (
            f"sequence({self._span('day')}, {self._span(f'day + {search_range.days}')})"
        )
        return (
            events.selectExpr("*", f"explode({bands}) AS _band")
            .selectExpr(
                "*", f"{self._around('_band')} AS _around", f"{lon_delta} AS _east"
            )
            .selectExpr(
                "*",
                f"explode(sequence({first}, least({last}, {first} + _around - 1))) _x",
            )
            .selectExpr("*", f"explode({spans}) AS _span")
            .selectExpr(
                *events.columns, "xxhash64(_band, pmod(_x, _around), _span) AS tile"
            )
        )


class _HotTiles(NamedTuple):
    """The tiles that have too many rows for one task."""

    tiles: DataFrame
    n_tiles: int

    @classmethod
    def of(cls, events: DataFrame, n_events: int, search_range: _SearchRange) -> Self:
        return cls(
            *find_skewed_groups(
                _TileGrid(search_range).cover(events, search_range), ["tile"], n_events
            )
        )

    def join(self, df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, self.tiles, ["tile"], how, lookup_rows=self.n_tiles)


def find_nearest_earlier(
    events: DataFrame, k: int, radius_m: int, days: int
) -> DataFrame:
    """For each event ``(id, lon, lat, day, value)``, find the ``k`` nearest in the prior ``days``.

    Distances are great-circle, in whole metres, and at most ``radius_m``. Ties go to the latest
    day, then the lowest id. The result has each event's ``id`` and its ``neighbours``, an array of
    ``(distance, age, id, value)`` with the nearest first.
    """
    events, n_events = checkpoint_with_count(
        events.select("id", *_LOCATION_DAY_KEYS, "value")
    )
    search_range = _SearchRange(radius_m, days)
    valid_events = events.filter(_HAS_LOCATION_AND_DAY)
    hot_tiles = _HotTiles.of(valid_events, n_events, search_range)
    candidates, colocated, n_groups = _prune_colocated_events(
        valid_events, hot_tiles, search_range, k
    )
    *complete, widened, direct = _search_neighbours(
        candidates, n_events, hot_tiles, search_range, k
    )

    group_results = direct.limit(0)
    if n_groups:
        # Pruned groups occur only in hot tiles, so the other tiles' search still has one consumer.
        widened = checkpoint(widened)
        group_results = reduce(DataFrame.union, [*complete, widened]).filter("leads")
    remaining_results = lookup_join(
        colocated.unionByName(events.filter(f"NOT ({_HAS_LOCATION_AND_DAY})")),
        group_results.select(*_LOCATION_DAY_KEYS, "neighbours"),
        _LOCATION_DAY_KEYS,
        "left",
        lookup_rows=n_groups * k,
    ).selectExpr("id", "coalesce(neighbours, array()) AS neighbours")
    individual_results = reduce(DataFrame.union, [*complete, widened, direct]).filter(
        "NOT leads"
    )
    return individual_results.select("id", "neighbours").union(remaining_results)


def _prune_colocated_events(
    events: DataFrame, hot_tiles: _HotTiles, search_range: _SearchRange, k: int
) -> tuple[DataFrame, DataFrame, int]:
    """Prune each large colocated group in ``hot_tiles`` to its first ``k`` events.

    Return the events to search, all events in those groups, and the group count. Every event is a
    query (``asks``), except in those groups, where the first (``leads``) represents the rest.
    """
    hot_events = hot_tiles.join(
        events.withColumn("tile", _TileGrid(search_range).own), "left_semi"
    )
    sizes = hot_events.groupBy(*_LOCATION_DAY_KEYS).count()
    groups, n_groups = checkpoint_with_count(
        sizes.filter(f"count > {_COLOCATED_THRESHOLD}").drop("count")
    )
    colocated = lookup_join(
        events, groups, _LOCATION_DAY_KEYS, "left_semi", lookup_rows=n_groups
    )
    ungrouped = lookup_join(
        events, groups, _LOCATION_DAY_KEYS, "left_anti", lookup_rows=n_groups
    )
    top_events = top_k(colocated, _LOCATION_DAY_KEYS, "id", k)
    candidates = ungrouped.selectExpr(
        *events.columns, "true AS asks", "false AS leads"
    ).union(
        top_events.selectExpr(
            *events.columns, "position = 1 AS asks", "position = 1 AS leads"
        )
    )
    return checkpoint(candidates) if n_groups else candidates, colocated, n_groups


def _search_neighbours(
    events: DataFrame,
    n_events: int,
    hot_tiles: _HotTiles,
    search_range: _SearchRange,
    k: int,
) -> list[DataFrame]:
    """Find the ``neighbours`` within ``search_range`` of each query event (``asks``).

    The last DataFrame covers the tiles not in ``hot_tiles``, and the one before it the queries that
    found too few neighbours in narrower searches. The others hold those searches' complete results,
    already checkpointed.
    """
    grid = _TileGrid(search_range)
    tiled = grid.cover(events, search_range).withColumns(
        {"asks": F.col("asks") & (F.col("tile") == grid.own), "offers": F.lit(True)}
    )
    direct = _find_neighbours_by_group(
        hot_tiles.join(tiled, "left_anti"), ["tile"], n_events, search_range, k
    )
    if not hot_tiles.n_tiles:
        return [direct.limit(0), direct]

    with_tile = events.withColumn("tile", grid.own)
    hot_events = hot_tiles.join(with_tile, "left_semi").drop("tile")
    complete, pending = [], hot_events.filter("asks")
    if narrower_range := search_range.narrower(_TILE_SHRINK_FACTOR):
        other_events = (
            hot_tiles.join(with_tile, "left_anti")
            .drop("tile")
            .withColumn("asks", F.lit(False))
        )
        replicas = hot_tiles.join(grid.cover(other_events, narrower_range), "left_semi")
        # The position distinguishes duplicate events from replicas of one event in several tiles.
        boundary = (
            top_k(replicas, ["tile", *_LOCATION_DAY_KEYS], "id, value, leads", k)
            .drop("tile")
            .distinct()
        )
        nearby, n_nearby = checkpoint_with_count(
            hot_events.unionByName(boundary.drop("position"))
        )
        hot_subtiles = _HotTiles.of(nearby, n_nearby, narrower_range)
        *complete, widened, results = _search_neighbours(
            nearby, n_nearby, hot_subtiles, narrower_range, k
        )
        results = checkpoint(results.union(widened))
        complete.append(results.filter(f"size(neighbours) = {k}"))
        pending = results.filter(f"size(neighbours) < {k}")
    pending, n_pending = checkpoint_with_count(pending.select(*_QUERY_COLUMNS))
    candidates = hot_tiles.join(tiled, "left_semi").drop("offers")
    widened = (
        _search_blocks(pending, candidates, search_range, k)
        if n_pending
        else direct.limit(0)
    )
    return [*complete, widened, direct]


def _find_candidate_events(
    queries: DataFrame, events: DataFrame, search_range: _SearchRange
) -> DataFrame:
    """Return the events that could match ``queries``: earlier ones in nearby small tiles."""
    grid = _TileGrid(search_range, scale=1)
    windows = queries.selectExpr(
        "lon", "lat", f"day - {search_range.days} AS day", "day AS until"
    )
    tiled_windows = grid.cover(windows, search_range).withColumnRenamed(
        "tile", "small_tile"
    )
    tile_cutoffs = tiled_windows.groupBy("small_tile").agg(
        F.max("until").alias("until")
    )
    nearby = lookup_join(
        events.withColumn("small_tile", grid.own), tile_cutoffs, ["small_tile"]
    )
    return nearby.filter("day < until").select(events.columns)


def _search_blocks(
    queries: DataFrame, tiled: DataFrame, search_range: _SearchRange, k: int
) -> DataFrame:
    """Search tiles of any size by pairing each block of queries with each block of candidates.

    The events in ``tiled`` must already be replicated to every ``tile`` that could match them.
    """
    grid = _TileGrid(search_range)
    limit = max_group_rows(tiled.sparkSession)
    query_rows = queries.withColumns({"tile": grid.own, "asks": F.lit(True)})
    candidate_rows = _find_candidate_events(queries, tiled, search_range).withColumn(
        "asks", F.lit(False)
    )
    df = checkpoint(candidate_rows.unionByName(query_rows, allowMissingColumns=True))

    sizes = df.groupBy("tile").agg(
        F.expr(f"ceil(2 * count_if(asks) / {limit}) AS n_asking"),
        F.expr(f"ceil(2 * count_if(NOT asks) / {limit}) AS n_offered"),
    )
    sizes, counts = checkpoint_with_metrics(
        sizes, tiles="count(*)", blocks="sum(n_asking * n_offered)"
    )
    df = lookup_join(df, sizes, ["tile"], lookup_rows=counts["tiles"]).filter(
        "n_asking > 0"
    )
    df = df.withColumn("offers", ~F.col("asks"))
    # Queries with no candidates still get a block, so they produce an empty neighbour list.
    for side, count in {"asks": "n_asking", "offers": "greatest(n_offered, 1)"}.items():
        own_block = f"array(pmod(xxhash64(lon, lat, day), {count}))"
        all_blocks = f"sequence(0L, {count} - 1)"
        df = df.withColumn(
            f"{side}_block", F.expr(f"explode(IF({side}, {own_block}, {all_blocks}))")
        )

    keys = ["tile", "asks_block", "offers_block"]
    merge_expr = (
        f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k}) AS neighbours"
    )
    partial_results = _find_neighbours_by_group(
        df, keys, counts["blocks"] * limit, search_range, k
    )
    return partial_results.groupBy(*_QUERY_COLUMNS, "position").agg(F.expr(merge_expr))


def _find_neighbours_by_group(
    df: DataFrame, keys: list[str], n_rows: int, search_range: _SearchRange, k: int
) -> DataFrame:
    """Find neighbours for each query row (``asks``) among its group's candidates (``offers``).

    A query's ``position`` among those at the same location and day distinguishes duplicate events.
    """
    dtypes = dict(df.dtypes)
    neighbour_fields = f"distance: int, age: {dtypes['day']}, id: {dtypes['id']}, value: {dtypes['value']}"
    query_fields = ", ".join(f"{name} {dtypes[name]}" for name in _QUERY_COLUMNS)
    schema = (
        f"{query_fields}, position int, neighbours array<struct<{neighbour_fields}>>"
    )
    return (
        df.select(*keys, *_LOCATION_DAY_KEYS, "id", "value", "leads", "asks", "offers")
        # The search costs far more than the data size suggests, so set the partition count explicitly.
        .repartition(compute_task_count(df.sparkSession, n_rows), *keys)
        .withColumn(
            "position", row_number_within([*keys, *_LOCATION_DAY_KEYS, "offers"], "id")
        )
        .withColumn("offers", F.expr(f"offers AND position <= {k}"))
        .filter("asks OR offers")
        .withColumns({axis: F.expr(expr) for axis, expr in _UNIT_VECTOR_EXPRS.items()})
        .groupBy(*keys)
        .applyInArrow(
            lambda group: _find_neighbours_in_group(group, search_range, k), schema
        )
    )


def _find_neighbours_in_group(
    group: pa.Table, search_range: _SearchRange, k: int
) -> pa.Table:
    """Find neighbours in one group, sorting candidates so that their index breaks distance ties."""
    tie_breakers = [("day", "descending"), ("id", "ascending")]
    query_rows = group.filter(group["asks"]).combine_chunks()
    candidate_rows = group.filter(group["offers"]).sort_by(
        tie_breakers, null_placement="at_start"
    )
    queries, candidates = (
        np.array([side[name].to_numpy() for name in (*_UNIT_VECTOR_EXPRS, "day")])
        for side in (query_rows, candidate_rows)
    )
    # Consecutive queries at the same location and day reuse the first one's result.
    is_first = np.diff(queries, prepend=np.inf).any(axis=0)
    nearest = _find_k_nearest(queries[:, is_first], candidates, search_range, k)
    candidate_idx, distances = nearest[:, is_first.cumsum() - 1]
    query_idx, rank = np.nonzero(candidate_idx >= 0)
    matches = candidate_rows.take(candidate_idx[query_idx, rank])
    fields = {
        "distance": distances[query_idx, rank],
        "age": query_rows["day"].to_numpy()[query_idx] - matches["day"].to_numpy(),
        "id": matches["id"].combine_chunks(),
        "value": matches["value"].combine_chunks(),
    }
    neighbours = pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(query_rows) + 1)),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
    return query_rows.select([*_QUERY_COLUMNS, "position"]).append_column(
        "neighbours", neighbours
    )


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, search_range: _SearchRange, k: int
) -> np.ndarray:
    """Return the indices and distances in metres of each query's ``k`` nearest candidates.

    Each input column is ``(x, y, z, day)``. Ties go to the lower index; results are padded with -1.
    """
    nearest = np.full((2, queries.shape[1], k), -1, np.int32)
    if not queries.size or not candidates.size:
        return nearest
    order, starts, lengths = _find_candidate_ranges(queries, candidates, search_range)
    candidate_counts = lengths.sum(axis=1)
    if narrower_range := search_range.narrower(2):
        is_dense = candidate_counts > _DENSITY_THRESHOLD
        nearest[:, is_dense] = _find_k_nearest(
            queries[:, is_dense], candidates, narrower_range, k
        )

    pending = np.flatnonzero(nearest[0, :, -1] < 0)
    split_points = (
        np.flatnonzero(np.diff(candidate_counts[pending].cumsum() // _PAIRS_PER_BATCH))
        + 1
    )
    shape = (queries.shape[1], int(search_range.radius_m) + 1, candidates.shape[1])
    for batch in np.split(pending, split_points):
        query_idx, run_lengths = (
            batch.repeat(candidate_counts[batch]),
            lengths[batch].ravel(),
        )
        offsets = starts[batch].ravel() - (run_lengths.cumsum() - run_lengths)
        candidate_idx = order[offsets.repeat(run_lengths) + np.arange(len(query_idx))]
        squared_chord = sum(
            (queries[i][query_idx] - candidates[i][candidate_idx]) ** 2
            for i in range(3)
        )
        distances = np.floor(
            2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(squared_chord) / 2) + 0.5
        )
        in_range = distances <= search_range.radius_m
        pairs = np.ravel_multi_index(
            (
                query_idx[in_range],
                distances[in_range].astype(np.int64),
                candidate_idx[in_range],
            ),
            shape,
        )
        query_idx, distances, candidate_idx = np.unravel_index(np.sort(pairs), shape)
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        in_top_k = rank < k
        nearest[:, query_idx[in_top_k], rank[in_top_k]] = (
            candidate_idx[in_top_k],
            distances[in_top_k],
        )
    return nearest


def _find_candidate_ranges(
    queries: np.ndarray, candidates: np.ndarray, search_range: _SearchRange
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates' sort order by cell and day, and four range starts and lengths per query.

    The ranges hold the candidates within the lookback window, in the cells covering the radius.
    """
    # Project out the axis closest to vertical; projection never increases a distance.
    plane = np.argsort(np.abs(queries[:3, 0]))[:2]

    def encode_keys(points: np.ndarray, shift: float) -> np.ndarray:
        cell_x, cell_y = np.floor(
            points[plane] / (2 * search_range.angle) - shift
        ).astype(np.int64)
        return (cell_x << 48) + (cell_y << 33) + points[3].astype(np.int64) + (1 << 32)

    # Keys can overflow. Colliding cells only add pairs that the distance filter removes.
    candidate_keys = encode_keys(candidates, 0)
    order = np.argsort(candidate_keys)
    query_keys = encode_keys(queries, 0.5)[:, None] + [
        0,
        1 << 33,
        1 << 48,
        (1 << 48) + (1 << 33),
    ]
    starts, ends = np.searchsorted(
        candidate_keys[order], [query_keys - search_range.days, query_keys]
    )
    return order, starts, ends - starts
