import numpy as np
import pytest

from deedlake.operators import clipping
from tests.comparing import assert_rows


def brute_force_clip(values: np.ndarray) -> tuple:
    inliers, n_iterations = values, 0
    while not (inlier_mask := abs(inliers - inliers.mean()) <= 3 * inliers.std()).all():
        inliers = inliers[inlier_mask]
        n_iterations = n_iterations + 1
    return (
        len(values),
        len(inliers),
        n_iterations,
        inliers.mean(),
        inliers.min(),
        inliers.max(),
    )


@pytest.mark.parametrize("group_rows", [1_000_000, 1000], ids=["gathered", "binned"])
def test_sigma_clip_with_many_iterations_is_exact_in_few_passes(
    spark, limits, monkeypatch, group_rows
):
    limits(group_rows)
    rng = np.random.default_rng(4)
    groups = {
        "heavy tail": rng.pareto(1.2, 30_000),
        "both tails": rng.standard_t(2, 30_000),
        "tied": np.append(rng.lognormal(9, 0.6, 20_000).round(-2), 1e15),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    passes = []
    original_bins = clipping._bins
    monkeypatch.setattr(
        clipping, "_bins", lambda *args: passes.append(1) or original_bins(*args)
    )

    clipped_df = clipping.sigma_clip(
        spark.createDataFrame(rows, "name string, x double"), "name", "x", 3
    )
    expected = [(name, *brute_force_clip(values)) for name, values in groups.items()]
    assert_rows(clipped_df, expected)
    assert len(passes) * 3 <= max(
        n_iterations for _, _, _, n_iterations, *_ in expected
    )
