"""Check exact fits against NumPy and evaluate predictions on held-out data."""

import math
import statistics
from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedlake.errors import DeedlakeError
from deedlake.models import (
    forecast,
    indices,
    jobs,
    property_type,
    segments,
    unusual,
    valuation,
)
from deedlake.sources.inputs import read_lines
from tests import brute_force
from tests.building import make_df, line, with_line_ids, make_sale
from tests.comparing import assert_rows


def override_2025_values(lines_df, column: str, value: str):
    in_2025 = lines_df.date_mutation.endswith("2025") & lines_df[column].isNotNull()
    return lines_df.withColumn(
        column, F.when(in_2025, value).otherwise(lines_df[column])
    )


def median_prices(sales) -> dict[str, float]:
    sales_by_zone = brute_force.group_by(sales, lambda sale: sale.code)
    return {
        code: statistics.median(sale.prix_m2 for sale in sales_by_zone[code])
        for code in sales_by_zone
    }


def test_hedonic_model_matches_numpy_least_squares(spark, data_dir):
    expected = []
    sales_by_dept = brute_force.group_by(
        brute_force.read_dated_sales(data_dir), lambda s: s.code[:2]
    )
    for dept, sales in sales_by_dept.items():
        years = [(sale.day - date(2021, 1, 1)).days / 365.25 for sale in sales]
        x = np.column_stack(
            [np.ones(len(sales)), np.log([sale.area for sale in sales]), years]
        )
        y = np.log([sale.prix_m2 for sale in sales])
        coefs, _, rank, _ = np.linalg.lstsq(x, y)
        if len(sales) >= 30 and rank == 3:
            expected.append(
                (dept, len(sales), *coefs, math.sqrt(np.mean((y - x @ coefs) ** 2)))
            )
    assert_rows(jobs.hedonic_price_model(spark, data_dir), expected)


def test_hedonic_model_excludes_rank_deficient_departments(spark):
    dates = ["01/01/2022", "01/07/2023"]
    same_area = [
        make_sale("01000", f"{n}0000", "37", date_mutation=dates[n % 2])
        for n in range(2, 42)
    ]
    same_date = [make_sale("02000", f"{n}0000", f"{n + 10}") for n in range(2, 42)]
    collinear = [
        make_sale("03000", f"{n}0000", f"{31 + n % 2}", date_mutation=dates[n % 2])
        for n in range(2, 42)
    ]
    assert indices.fit_hedonic_model(
        make_df(spark, "mutations", same_area + same_date + collinear)
    ).isEmpty()


def resale_pairs(data_dir: str) -> list[tuple]:
    """Return (department, purchase quarter, sale quarter, log price ratio) per cross-quarter resale."""
    sales_with_address = [
        sale for sale in brute_force.read_dated_sales(data_dir) if sale.address
    ]
    pairs = []
    for sales in brute_force.group_by(
        sales_with_address, lambda sale: (sale.address, sale.area)
    ).values():
        sale_by_day = {
            sale.day: sale for sale in sorted(sales, key=lambda sale: -sale.line_id)
        }
        for purchase, resale in pairwise(
            sale_by_day[day] for day in sorted(sale_by_day)
        ):
            buy_quarter, sell_quarter = (
                (s.day.year, (s.day.month + 2) // 3) for s in (purchase, resale)
            )
            if buy_quarter != sell_quarter:
                pairs.append(
                    (
                        resale.code[:2],
                        buy_quarter,
                        sell_quarter,
                        math.log(resale.price / purchase.price),
                    )
                )
    return pairs


def test_repeat_sales_index_matches_numpy_least_squares(spark, data_dir):
    expected = []
    for dept, pairs in brute_force.group_by(
        resale_pairs(data_dir), lambda pair: pair[0]
    ).items():
        edges = {frozenset(pair[1:3]) for pair in pairs}
        components = brute_force.connected_components(
            set().union(*edges), lambda *nodes: frozenset(nodes) in edges
        )
        quarters = sorted(min(components, key=min))
        x = np.array(
            [[(q == pair[2]) - (q == pair[1]) for q in quarters] for pair in pairs]
        )
        log_index = [0, *np.linalg.lstsq(x[:, 1:], [pair[3] for pair in pairs])[0]]
        expected += [
            (dept, *quarter, int(n_pairs), 100 * math.exp(log_level))
            for quarter, n_pairs, log_level in zip(
                quarters, abs(x).sum(axis=0), log_index
            )
        ]
    assert_rows(jobs.repeat_sales_index(spark, data_dir), expected)


def test_valuation_outperforms_postal_code_median_baseline(spark, sample_dir):
    sales = brute_force.read_dated_sales(sample_dir)
    train_sales = [sale for sale in sales if sale.day.year < 2025]
    holdout_sales = [sale for sale in sales if sale.day.year >= 2025]
    medians = median_prices(train_sales)
    global_median = statistics.median(sale.prix_m2 for sale in train_sales)
    predictions = dict(
        jobs.estimate_sale_prices(spark, sample_dir).drop("price").collect()
    )

    assert predictions.keys() == {sale.line_id for sale in holdout_sales}
    model_error = statistics.median(
        abs(predictions[s.line_id] / s.price - 1) for s in holdout_sales
    )
    baseline_error = statistics.median(
        abs(medians.get(s.code, global_median) / s.prix_m2 - 1) for s in holdout_sales
    )
    assert model_error <= 0.97 * baseline_error


def test_valuation_has_no_target_leakage(spark, messy_dir, lake):
    lines_df = read_lines(spark, messy_dir)
    model_table = lake.table(valuation.MODEL_TABLE)
    original, perturbed = (
        dict(
            valuation.train_and_estimate(input_df, model_table, 2025)
            .drop("price")
            .collect()
        )
        for input_df in (
            lines_df,
            override_2025_values(lines_df, "valeur_fonciere", "77777"),
        )
    )
    assert all(0 < estimate < math.inf for estimate in original.values())
    assert {line_id: perturbed[line_id] for line_id in original} == pytest.approx(
        original
    )


def test_valuation_handles_unseen_location_and_empty_training_set(spark, lake):
    unseen_location = line(
        2, code_postal="13001", adresse_nom_voie=None, longitude=None
    )
    lines_df = make_df(
        spark, "mutations", [line(1, date_mutation="01/06/2024"), unseen_location]
    )
    model_table = lake.table(valuation.MODEL_TABLE)
    assert_rows(
        valuation.train_and_estimate(lines_df, model_table, 2025),
        [(2, 500_000.0, 500_000.0)],
    )
    assert_rows(valuation.train_and_estimate(lines_df, model_table, 2024), [])


def test_forecast_outperforms_historical_median_baseline(spark, large_sample_dir):
    sales = brute_force.read_dated_sales(large_sample_dir)
    train_sales = [sale for sale in sales if sale.day.year < 2025]
    baseline = median_prices(train_sales)
    train_counts = Counter(sale.code for sale in train_sales)
    holdout_by_zone_quarter = brute_force.group_by(
        (sale for sale in sales if sale.day.year == 2025),
        lambda sale: (sale.code, (sale.day.month + 2) // 3),
    )
    forecasts_df = jobs.forecast_zone_prices(spark, large_sample_dir)

    expected = [
        (code, quarter, len(quarter_sales), median_prices(quarter_sales).get(code))
        for code in train_counts
        for quarter in range(1, 5)
        for quarter_sales in [holdout_by_zone_quarter.get((code, quarter), [])]
        if train_counts[code] >= 20
    ]
    assert_rows(forecasts_df.drop("forecast"), expected)
    eval_rows = forecasts_df.filter("n_sales >= 30").collect()
    assert len(eval_rows) >= 100
    model_error = sum(abs(row.forecast / row.actual - 1) for row in eval_rows)
    assert model_error < sum(
        abs(baseline[row.code_postal] / row.actual - 1) for row in eval_rows
    )


def test_forecast_from_single_quarter_is_flat_regardless_of_actuals(spark):
    train_rows = [line(date_mutation="01/06/2019")] * 20
    lines_df = make_df(
        spark, "mutations", [*train_rows, make_sale("75001", "1e6", "10")]
    )
    forecasts_df = forecast.forecast_year(lines_df, 2025)
    assert_rows(
        forecasts_df.select("quarter", "forecast", "actual"),
        [(1, 1e4, 1e5), (2, 1e4, None), (3, 1e4, None), (4, 1e4, None)],
    )


def test_property_type_model_outperforms_majority_class_baseline(spark, sample_dir):
    lines_with_area = [
        line for line in brute_force.lines(sample_dir) if (line.area or 0) > 0
    ]
    labelled = [
        x
        for x in lines_with_area
        if x.type_local in property_type.PROPERTY_TYPES and x.day
    ]
    majority_class = statistics.mode(
        x.type_local for x in labelled if x.day.year < 2025
    )
    holdout = [x for x in labelled if x.day.year >= 2025]
    predictions_df = jobs.infer_property_type(spark, sample_dir)

    to_predict = holdout + [x for x in lines_with_area if x.type_local is None]
    assert_rows(
        predictions_df.select("line_id", "type_local"),
        [(x.line_id, x.type_local) for x in to_predict],
    )
    n_misclassified = predictions_df.filter("predicted_type <> type_local").count()
    assert n_misclassified <= 0.7 * sum(x.type_local != majority_class for x in holdout)


def test_inferred_types_are_independent_of_holdout_labels_and_partitioning(
    spark, messy_dir
):
    lines_df = read_lines(spark, messy_dir)
    original, perturbed = (
        dict(property_type.infer_types(input_df, 2025).drop("type_local").collect())
        for input_df in (
            lines_df,
            override_2025_values(lines_df, "type_local", "Maison").repartition(5),
        )
    )
    assert set(original.values()) <= set(property_type.PROPERTY_TYPES)
    assert original.items() <= perturbed.items()
    assert property_type.infer_types(lines_df, 1990).isEmpty()


def test_segments_are_converged_compact_and_ordered_by_price(spark, data_dir):
    sales_by_zone = brute_force.group_by(
        brute_force.read_sales(data_dir), lambda sale: sale.code
    )
    expected = [
        (
            code,
            median_prices(sales)[code],
            statistics.median(sale.area for sale in sales),
        )
        for code, sales in sales_by_zone.items()
        if len(sales) >= 5
    ]
    segments_df = jobs.zone_segments(spark, data_dir)
    assert_rows(segments_df.drop("segment"), expected)

    rows = segments_df.collect()
    features = np.array(
        [[math.log(row.median_prix_m2), row.median_area] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment - 1 for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (np.diff(centroids[:, 0]) >= 0).all()
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_segment_count_is_limited_by_distinct_zones(spark):
    prices = {"75001": "900000", "75002": "300000", "75003": "300000"}
    lines_df = make_df(
        spark, "mutations", [make_sale(code, p, "50") for code, p in prices.items()] * 5
    )
    segments_df = segments.segment_zones(lines_df).select("code_postal", "segment")
    assert_rows(segments_df, [("75001", 2), ("75002", 1), ("75003", 1)])


def test_segmentation_raises_when_max_spread_cannot_be_met(spark):
    lines = [make_sale(f"7500{n}", f"{n}00000", f"{20 + n * n}") for n in range(1, 8)]
    with pytest.raises(DeedlakeError, match="None of 2 starts"):
        segments.segment_zones(
            make_df(spark, "mutations", lines * 5), max_spread=0, starts=2
        )


def test_injected_anomalies_score_highest_with_expected_main_factor(spark):
    normal_sales = [
        make_sale("75001", f"{450_000 + n * 997}", f"{45 + n % 11}") for n in range(100)
    ]
    anomalies = {
        "price": make_sale("75001", "15000", "50"),
        "size": make_sale("75001", "4500000", "450", nombre_pieces_principales="18"),
        "rooms": line(nombre_pieces_principales="25"),
        "place": line(longitude="5.4", latitude="43.3"),
        "timing": line(created_at=datetime(2031, 1, 1)),
    }
    malformed_sale = line(
        code_postal="13001", date_mutation="?", longitude=None, created_at=None
    )
    lines_df = make_df(
        spark,
        "mutations",
        with_line_ids([*anomalies.values(), malformed_sale, *normal_sales]),
    )
    scored_rows = unusual.score_sales(lines_df).orderBy(F.desc("score")).collect()

    assert len(scored_rows) == 106
    assert all(0 <= row.score < math.inf for row in scored_rows)
    assert {row.line_id: row.main_factor for row in scored_rows[:5]} == dict(
        enumerate(anomalies, 1)
    )
