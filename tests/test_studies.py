"""Check analytics jobs that have no reference SQL against pure Python implementations."""

import math
import statistics
from collections import Counter

import pytest

from deedlake.analytics import jobs
from deedlake.analytics.outliers import compute_sigma_clipped_means
from deedlake.analytics.streets import cluster_street_spellings
from tests import brute_force
from tests.building import make_df, line, make_sale
from tests.comparing import assert_rows


@pytest.fixture(params=["sample", "messy", "messy with hot groups"])
def data_dir(request, sample_dir, messy_dir, limits) -> str:
    if "hot" in request.param:
        limits(group_rows=20, broadcast_rows=40)
    return sample_dir if request.param == "sample" else messy_dir


def test_sigma_clipped_means_match_reference(spark, data_dir):
    expected = []
    for code, sales in brute_force.group_by(
        brute_force.read_sales(data_dir), lambda s: s.code
    ).items():
        values, n_passes = [sale.prix_m2 for sale in sales], 0
        while True:
            mean, stddev = statistics.mean(values), statistics.pstdev(values)
            inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
            if len(inliers) == len(values):
                break
            values, n_passes = inliers, n_passes + 1
        expected.append(
            (code, len(sales), len(inliers), n_passes, mean, min(inliers), max(inliers))
        )
    assert_rows(jobs.clipped_zone_means(spark, data_dir), expected)


@pytest.mark.parametrize("group_rows", [100, 5])
def test_sigma_clipping_keeps_identical_and_boundary_values(spark, limits, group_rows):
    limits(group_rows)
    identical_sales = [make_sale("75001", "100000", "30")] * 11
    boundary_sales = [make_sale("75002", "100000", "30")] * 9 + [
        make_sale("75002", "700000", "30")
    ]
    clipped_df = compute_sigma_clipped_means(
        make_df(spark, "mutations", identical_sales + boundary_sales)
    )
    assert_rows(
        clipped_df.select("code_postal", "n_kept"), [("75001", 11), ("75002", 10)]
    )


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_street_spelling_groups_match_reference(spark, data_dir):
    lines_with_street = [
        line for line in brute_force.lines(data_dir) if line.code and line.street
    ]
    expected = []
    for code, lines in brute_force.group_by(
        lines_with_street, lambda line: line.code
    ).items():
        counts = Counter(line.street for line in lines)
        for group in brute_force.connected_components(counts, one_edit_apart):
            canonical = max(sorted(group), key=counts.get)
            expected += [
                (code, street, counts[street], canonical, len(group))
                for street in group
            ]
    assert max(row[-1] for row in expected) > 2
    assert_rows(jobs.street_spelling_groups(spark, data_dir), expected)


def test_long_street_names_are_compared_without_truncation(spark):
    base = "😀ab" * 3000
    streets = [
        base,
        base + "x",
        base[1:],
        base[:4500] + "x" + base[4501:],
        base + "xyz",
    ]
    clusters_df = cluster_street_spellings(
        make_df(spark, "mutations", [line(adresse_nom_voie=s) for s in streets])
    )
    assert_rows(
        clusters_df.select("street", "n_spellings"),
        zip(streets, [4, 4, 4, 4, 1], strict=True),
    )


def test_expensive_area_clusters_match_reference(spark, data_dir):
    sales = brute_force.read_sales(data_dir)
    sales_by_zone = brute_force.group_by(sales, lambda sale: sale.code)
    medians = {
        code: statistics.median(sale.prix_m2 for sale in sales_by_zone[code])
        for code in sales_by_zone
    }
    sales_by_cell = brute_force.group_by(
        [sale for sale in sales if sale.point],
        lambda sale: tuple(round(degrees * 1e6) // 2000 for degrees in sale.point),
    )
    expensive_cells = [
        cell
        for cell, cell_sales in sales_by_cell.items()
        if 2 * sum(sale.prix_m2 > medians[sale.code] for sale in cell_sales)
        > len(cell_sales)
    ]
    clusters = brute_force.connected_components(
        expensive_cells, lambda a, b: math.dist(a, b) < 1.5
    )
    expected = [
        (*c, len(sales_by_cell[c]), *min(group), len(group))
        for group in clusters
        for c in group
    ]
    assert_rows(jobs.expensive_area_clusters(spark, data_dir), expected)
