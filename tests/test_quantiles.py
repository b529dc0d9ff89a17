import random

import numpy as np
import pytest

from deedlake.operators import quantiles
from deedlake.operators.quantiles import (
    Quantile,
    build_histogram,
    median,
    quantile_from_histograms,
    summarise,
)
from tests.comparing import assert_rows

PROBABILITIES = (0, 0.25, 0.5, 0.9, 1)
MEASURES = {f"q{i}": Quantile("x", p) for i, p in enumerate(PROBABILITIES)}


def make_edge_case_groups() -> dict[str, list[float | None]]:
    rng = random.Random(1)
    return {
        "single": [3.5],
        "pair": [1.0, 2.0],
        "all null": [None] * 90,
        "all equal": [7.0] * 300,
        "two far values": [1.0] * 150 + [1e12] * 150,
        "a third tied": [rng.lognormvariate(9, 0.3) for _ in range(600)]
        + [8103.0] * 300,
        "nearly equal": [48.85 + rng.randrange(400) * 1e-14 for _ in range(801)]
        + [48.9, None],
        "around zero": [rng.gauss(0, 1e-6) for _ in range(500)] + [0.0, -0.0],
        "all magnitudes": [
            rng.choice([-1, 1]) * 10.0 ** rng.randint(-9, 300) for _ in range(400)
        ],
    }


def expected_quantiles(values) -> list:
    non_null = [value for value in values if value is not None]
    return [
        pytest.approx(np.quantile(non_null, p), rel=1e-15, abs=0) if non_null else None
        for p in PROBABILITIES
    ]


@pytest.fixture
def rows(spark):
    pairs = [
        (name, value)
        for name, values in make_edge_case_groups().items()
        for value in values
    ]
    return spark.createDataFrame(pairs, "name string, x double")


@pytest.mark.parametrize(
    ("group_rows", "broadcast_rows"),
    [(10_000, 1000), (25, 1000), (250, 2)],
    ids=["gathered", "bracketed", "bracketed and salted"],
)
def test_quantiles_are_exact_on_every_code_path(
    rows, limits, group_rows, broadcast_rows
):
    limits(group_rows, broadcast_rows)
    actual = summarise(rows, ["name"], {"n": "count(*)", **MEASURES}).collect()
    assert len(actual) == len(make_edge_case_groups())
    for name, n, *values in actual:
        assert n == len(make_edge_case_groups()[name])
        assert values == expected_quantiles(make_edge_case_groups()[name])


def test_skewed_group_collects_no_more_than_row_limit(rows, limits, monkeypatch):
    limits(25)
    # Patch the helpers so each quantile returns the number of values collected to compute it.
    monkeypatch.setattr(
        quantiles, "_value_at", lambda array, _: f"double(size({array}))"
    )
    monkeypatch.setattr(quantiles, "_interpolated", lambda *_: "0D")
    sizes_df = summarise(rows, ["name"], {"gathered": median("x")})
    assert 2 < sizes_df.selectExpr("max(gathered)").head()[0] <= 25


@pytest.mark.parametrize("group_rows", [10_000, 25])
def test_median_from_batch_histograms_is_exact(rows, limits, group_rows):
    limits(group_rows)
    batches = [rows.filter(f"pmod(hash(x), 2) = {bucket}") for bucket in (0, 1)]
    first_df, second_df = (
        build_histogram(batch_df, ["name"], "x") for batch_df in batches
    )
    actual_df = quantile_from_histograms(
        rows, first_df.union(second_df), ["name"], median("x"), "middle"
    )
    medians = {
        name: expected_quantiles(values)[PROBABILITIES.index(0.5)]
        for name, values in make_edge_case_groups().items()
    }
    assert {"all null": None, **dict(actual_df.collect())} == medians


@pytest.mark.parametrize(("group_rows", "broadcast_rows"), [(25, 1000), (250, 2)])
def test_finer_grained_histograms_roll_up_to_same_summary(
    rows, limits, group_rows, broadcast_rows
):
    limits(group_rows, broadcast_rows)
    rows = rows.dropna().selectExpr("*", "1 AS n", "pmod(hash(x), 3) AS part")
    histograms_df = build_histogram(rows, ["name", "part"], "x")
    actual = summarise(
        rows, ["name"], {"size": "sum(n)", **MEASURES}, histograms=histograms_df
    ).collect()
    assert len(actual) == len(make_edge_case_groups()) - 1
    for name, size, *values in actual:
        assert size == sum(value is not None for value in make_edge_case_groups()[name])
        assert values == expected_quantiles(make_edge_case_groups()[name])


def test_computes_medians_of_multiple_columns_in_skewed_group(spark, limits):
    limits(50)
    df = spark.range(1000).selectExpr(
        "int(id) AS a", "IF(id < 10, -id * 1.5D, NULL) AS b"
    )
    assert_rows(
        summarise(df, [], {"a": median("a"), "b": median("b")}), [(499.5, -6.75)]
    )


def test_empty_input_returns_one_row_only_for_global_aggregation(rows):
    empty_df = rows.filter("name = ''")
    assert_rows(
        summarise(empty_df, [], {"n": "count(*)", "m": median("x")}), [(0, None)]
    )
    assert_rows(summarise(empty_df, ["name"], {"m": median("x")}), [])
