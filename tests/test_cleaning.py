import logging
from decimal import Decimal

import pytest

from deedlake.errors import HeaderError
from deedlake.market import Market, SaleRules
from deedlake.operators import figures, quality, sales
from deedlake.operators.columns import (
    add_missing_columns,
    normalise_columns,
    require_columns,
)
from deedlake.schemas import SOURCE_COLUMNS, TRANSACTION_TABLE
from tests.building import WORKED_EXAMPLE, make_df, line, make_sale
from tests.comparing import assert_rows


@pytest.fixture
def lines(spark):
    return make_df(spark, "mutations", WORKED_EXAMPLE)


def collect_as_strings(df) -> list[str]:
    return sorted(" ".join(map(str, row)) for row in df.collect())


def test_normalise_columns_rejects_name_collisions(spark):
    with pytest.raises(HeaderError, match="code_postal"):
        normalise_columns(spark.sql("SELECT 1 AS `Code postal`, 2 AS `CODE PÓSTAL `"))


def test_require_columns_reports_all_missing_columns(lines):
    with pytest.raises(HeaderError, match="date_mutation, type_local"):
        require_columns(lines.drop("type_local", "date_mutation"))


def test_add_missing_columns_preserves_existing_columns(spark):
    result_df = add_missing_columns(spark.range(1), {"id": "string", "extra": "int"})
    assert result_df.dtypes == [("id", "bigint"), ("extra", "int")]


def test_area_bounds_are_inclusive_and_price_floor_is_exclusive(lines):
    assert_rows(
        sales.get_market_sales(lines).select("line_id"), [(n,) for n in range(1, 8)]
    )


def test_logs_input_and_output_row_counts(lines, caplog):
    with caplog.at_level(logging.INFO, "deedlake"):
        sales.checkpoint_sales_in_postal_codes(sales.filter_analysed_department(lines))
    assert "Read 16 lines and kept 7 sales." in caplog.messages


def test_falls_back_to_second_department_only_when_first_is_absent(spark):
    suburb_row = line(1, code_departement="92")
    house_row = line(2, type_local="Maison")
    assert (
        sales.get_market_sales(make_df(spark, "mutations", [suburb_row])).count() == 1
    )
    assert (
        sales.get_market_sales(
            make_df(spark, "mutations", [suburb_row, house_row])
        ).count()
        == 0
    )


def test_market_sales_apply_custom_sale_rules(spark):
    rules = SaleRules(property_type="Maison d'hôte", min_area=0, price_floor=0)
    overrides = {"type_local": "Maison d'hôte", "code_departement": "01"}
    mutations_df = make_df(
        spark,
        "mutations",
        [make_sale("01000", "8", area, **overrides) for area in ("0", "2")],
    )
    sales_df = sales.get_market_sales(mutations_df, Market(("01",), ("01000",), rules))
    assert_rows(sales_df.select("code_postal", "prix_m2"), [("01000", 4.0)])


def test_zone_metrics_match_worked_example(lines):
    assert collect_as_strings(
        figures.compute_zone_metrics(sales.get_market_sales(lines))
    ) == [
        "75001 1 13000.00 12000.00 10000.00 17000.00 3 29.67",
        "75016 16 11000.00 11000.00 11000.00 11000.00 1 500.00",
        "75019 19 8000.12 8000.12 8000.00 8000.25 2 40.00",
        "75116 16 14000.00 14000.00 14000.00 14000.00 1 45.50",
    ]


def test_market_metrics_match_worked_example(lines):
    metrics_df = figures.compute_market_metrics(sales.get_market_sales(lines))
    assert collect_as_strings(metrics_df) == ["7 11000.00 11428.61 1 19 40.00"]


def test_market_metrics_return_one_row_without_sales(spark):
    empty_df = sales.get_market_sales(
        make_df(spark, "mutations", [line(type_local="Maison")])
    )
    assert_rows(
        figures.compute_market_metrics(empty_df), [(0, None, None, None, None, None)]
    )


def test_ties_are_broken_by_lowest_district_number(spark):
    mutations_df = make_df(
        spark, "mutations", [line(code_postal=code) for code in ("75012", "75003")]
    )
    tied_sales_df = sales.get_market_sales(mutations_df)
    metrics = figures.compute_market_metrics(tied_sales_df).head()
    assert (metrics.arrdt_plus_cher, metrics.arrdt_moins_cher) == (3, 3)
    assert_rows(
        figures.compute_district_means(tied_sales_df),
        [(3, 1, 1e4, True, True), (12, 1, 1e4, False, False)],
    )


def test_filter_funnel_matches_worked_example(lines):
    steps = quality.compute_filter_funnel(lines).orderBy("step_no").collect()
    assert [step.rows_left for step in steps] == [18, 16, 15, 14, 12, 9, 7]
    assert [step.rows_dropped for step in steps] == [0, 2, 1, 1, 2, 3, 2]


def test_each_candidate_is_either_a_sale_or_quarantined_unchanged(lines):
    quarantined_df = quality.get_quarantined_lines(lines)
    combined_ids_df = quarantined_df.select("line_id").union(
        sales.filter_sales(lines).select("line_id")
    )
    assert_rows(
        combined_ids_df, sales.filter_sale_candidates(lines).select("line_id").collect()
    )
    assert quarantined_df.drop("reason", "raw_value").exceptAll(lines).isEmpty()


def test_funnel_and_profile_report_zero_counts_for_empty_input(spark):
    empty_df = make_df(spark, "mutations", [])
    assert_rows(quality.compute_filter_funnel(empty_df).select("rows_left"), [(0,)] * 7)
    assert_rows(
        quality.profile_columns(empty_df), [(c, 0, 0, None, 0) for c in SOURCE_COLUMNS]
    )


def test_cast_to_transactions_fills_missing_columns(lines):
    transactions_df = sales.cast_to_transactions(
        lines.filter("line_id = 5").drop("longitude", "created_at")
    )
    assert transactions_df.dtypes == list(TRANSACTION_TABLE.columns.items())
    row = transactions_df.head()
    assert (row.code_postal, row.prix_m2, row.longitude) == (
        "75116",
        Decimal(14_000),
        None,
    )
