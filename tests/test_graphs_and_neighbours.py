import math
import random
import re

import pytest

from deedlake.operators.components import connected_components
from deedlake.operators.neighbours import find_nearest_earlier
from tests import brute_force
from tests.comparing import plan_of, count_shuffled_rows


@pytest.mark.parametrize("range_rows", [10_000, 60])
def test_connected_components_labels_chains_stars_and_cycles(spark, limits, range_rows):
    limits(range_rows)
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    labels_df, n_nodes = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )

    rows_by_component = brute_force.group_by(
        labels_df.collect(), lambda row: row.component
    )
    nodes_by_component = {
        label: sorted(row.node for row in rows)
        for label, rows in rows_by_component.items()
    }
    expected = [list(range(300)), list(range(1000, 1200)), [2000, 2001], [3000]]
    assert sorted(nodes_by_component.values()) == expected
    assert all(label in nodes for label, nodes in nodes_by_component.items())
    assert n_nodes == 503


def test_connected_components_returns_no_labels_for_empty_input(spark):
    labels_df, n_nodes = connected_components(
        spark.createDataFrame([], "a string, b string")
    )
    assert (labels_df.collect(), n_nodes) == ([], 0)


def haversine_metres(a, b) -> int:
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a[1:3]), map(
        math.radians, b[1:3]
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def make_scattered_events() -> list[tuple]:
    rng = random.Random(3)

    def generate_cluster(lon, lat, spread, count, days=900):
        for _ in range(count):
            lon_offset, lat_offset = (rng.uniform(-spread, spread) for _ in range(2))
            yield (lon + lon_offset + 180) % 360 - 180, min(
                lat + lat_offset, 90.0
            ), rng.randrange(days) - 400

    points = [
        *generate_cluster(2.3, 48.85, 0, 500, days=60),
        *generate_cluster(2.3, 48.85, 0.00002, 250),
        *generate_cluster(2.3, 48.85, 0.004, 250),
        *generate_cluster(5.0, 45.0, 0.0005, 200, days=2),
        *generate_cluster(5.0, 45.0, 0.0005, 9),
        *generate_cluster(180, -17, 0.002, 100),
        *generate_cluster(0, 0, 0.002, 100),
        *(
            (rng.uniform(-180, 180), 90 - rng.uniform(0, 0.003), rng.randrange(500))
            for _ in range(99)
        ),
        *[(30.0, 30.0, day) for day in (0, 0, 365, 366, 731)],
    ]
    return [(event_id, *point, rng.random()) for event_id, point in enumerate(points)]


@pytest.mark.parametrize("size_limit", [100_000, 100])
def test_neighbours_match_brute_force_search(spark, limits, size_limit):
    limits(size_limit, size_limit)
    events = make_scattered_events()
    events_df = spark.createDataFrame(
        events, "id long, lon double, lat double, day int, value double"
    )
    result_rows = find_nearest_earlier(events_df, k=5, radius_m=200, days=365).collect()

    assert sorted(row.id for row in result_rows) == list(range(len(events)))
    for row in result_rows:
        event = events[row.id]
        earlier_events = [other for other in events if 1 <= event[3] - other[3] <= 365]
        candidates = sorted(
            (haversine_metres(event, o), event[3] - o[3], o[0], o[4])
            for o in earlier_events
        )
        assert list(map(tuple, row.neighbours)) == [
            c for c in candidates[:5] if c[0] <= 200
        ]


def test_dense_area_shuffles_few_rows_per_event(spark, limits, monkeypatch):
    limits(100_000, 100)
    events_df = spark.range(10_000).selectExpr(
        "id",
        "2.3 + rand(1) / 100 AS lon",
        "48.85 + rand(2) / 100 AS lat",
        "19000 + int(rand(3) * 1500) AS day",
        "rand(4) AS value",
    )
    checkpointed_dfs = []
    original_checkpoint = type(events_df).checkpoint
    monkeypatch.setattr(
        type(events_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    neighbours_df = find_nearest_earlier(events_df, k=5, radius_m=200, days=365)
    assert len(neighbours_df.collect()) == 10_000

    plans = "".join(map(plan_of, [*checkpointed_dfs, neighbours_df]))
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plans)
    assert 10_000 <= sum(map(float, shuffle_row_counts)) <= 70_000


def test_oversized_smallest_tile_is_fully_searched_with_nulls_and_duplicates(
    spark, limits
):
    limits(40)
    rng = random.Random(4)
    events = [
        (n, 2.3 + rng.random() / 50_000, 48.85, n % 3, rng.random()) for n in range(200)
    ]
    events += [events[0], events[1], (None, *events[0][1:4], None)]
    invalid_events = [(900, None, 48.85, 2, 1.0), (901, 2.3, 48.85, None, 1.0)]
    schema = "id long, lon double, lat double, day int, value double"
    result_rows = find_nearest_earlier(
        spark.createDataFrame(events + invalid_events, schema), 5, 1, 2
    ).collect()

    expected = [(900, []), (901, [])]
    for event in events:
        candidates = [
            (haversine_metres(event, o), event[3] - o[3], o[0], o[4])
            for o in events
            if o[3] < event[3]
        ]
        candidates.sort(key=lambda c: (*c[:2], -1 if c[2] is None else c[2]))
        expected.append((event[0], [c for c in candidates[:5] if c[0] <= 1]))
    actual = [(row.id, list(map(tuple, row.neighbours))) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def make_uniform_events_df(spark, count: int):
    return spark.range(count).selectExpr(
        "id",
        "2.3 + rand(1) / 4 AS lon",
        "48.8 + rand(2) / 4 AS lat",
        "19000 + int(rand(3) * 1500) AS day",
        "rand(4) AS value",
    )


def test_events_are_shuffled_only_into_their_tiles(spark, limits, checkpointed):
    limits(1500, 100)
    neighbours_df = find_nearest_earlier(
        make_uniform_events_df(spark, 10_000), k=5, radius_m=200, days=365
    )

    assert sorted(row.id for row in neighbours_df.collect()) == list(range(10_000))
    assert 10_000 <= count_shuffled_rows([*checkpointed, neighbours_df]) <= 15_000


def test_hotspot_with_same_location_and_day_is_not_shuffled(
    spark, limits, checkpointed
):
    limits(1500, 100)
    hotspot_df = spark.range(1000, 51_000).selectExpr(
        "id", "2.4D", "48.9D", "19500", "rand(5)"
    )
    neighbours_df = find_nearest_earlier(
        make_uniform_events_df(spark, 1000).union(hotspot_df),
        k=5,
        radius_m=200,
        days=365,
    )

    assert sorted(row.id for row in neighbours_df.collect()) == list(range(51_000))
    assert 1000 <= count_shuffled_rows([*checkpointed, neighbours_df]) <= 5000


@pytest.mark.parametrize("size_limits", [(100_000, 1000), (300, 1000), (300, 1)])
def test_returns_neighbours_for_every_hotspot_and_duplicate_event(
    spark, limits, size_limits
):
    limits(*size_limits)
    rng = random.Random(5)
    # The equator is a tile boundary, so events south of it border the tile containing the hotspots.
    boundary_events = [
        (
            n,
            10 + rng.uniform(-0.002, 0.002),
            rng.uniform(-0.0005, 0.0005),
            n % 40,
            rng.random(),
        )
        for n in range(80)
    ]
    hotspot_events = [
        (100 + n, 10.0, 0.003, 20 + n % 2, rng.random()) for n in range(300)
    ]
    hotspot_events += [(500, 10.0005, 0.002, 30, 1.0)] * 3 + [
        (501, 10.0, 0.0021, 35, 2.0)
    ] * 120
    events = (
        boundary_events * 2
        + hotspot_events
        + [(None, *hotspot_events[0][1:4], None), (0, 10.001, 0.0001, 39, 3.0)]
    )
    invalid_events = [(900, None, 0.0, 2, 1.0)] * 2 + [(901, 10.0, math.nan, 2, 1.0)]
    schema = "id long, lon double, lat double, day int, value double"
    result_rows = find_nearest_earlier(
        spark.createDataFrame(events + invalid_events, schema), 5, 200, 365
    ).collect()

    expected = [(event[0], []) for event in invalid_events]
    for event in events:
        candidates = [
            (haversine_metres(event, o), event[3] - o[3], o[0], o[4])
            for o in events
            if o[3] < event[3]
        ]
        candidates.sort(key=lambda c: (*c[:2], -1 if c[2] is None else c[2]))
        expected.append((event[0], [c for c in candidates[:5] if c[0] <= 200]))
    actual = [(row.id, list(map(tuple, row.neighbours))) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_neighbour_search_returns_no_rows_for_empty_input(spark):
    events_df = spark.createDataFrame(
        [], "id long, lon double, lat double, day int, value double"
    )
    assert find_nearest_earlier(events_df, k=5, radius_m=200, days=365).collect() == []
