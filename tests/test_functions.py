from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException

from deedlake.functions import money, parsing
from deedlake.functions.literals import quoted
from deedlake.functions.periods import lag_if_consecutive
from deedlake.functions.text import normalise_name, street
from deedlake.market import Period
from tests import brute_force


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", function("x")).collect())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.number,
            {"1,5": 1.5, "1e3": 1000, " -2. ": -2, ",5": 0.5, "3.5e+05": 350_000},
        ),
        (
            parsing.number,
            dict.fromkeys(["1 000,5", "1.000,5", "12d", "nan", "inf", "1e999", ""]),
        ),
        (
            parsing.number,
            dict.fromkeys(["0x10", "1\n", "\t1", "٣", ".", "e5", "-1e999", None]),
        ),
        (
            parsing.whole_number,
            {"2": 2, "2.0": 2, "2,5": None, "T2": None, "1e10": None},
        ),
        (
            parsing.postal_code,
            {"75116.0": "75116", "750011": "75001", "F-01000": "01000"},
        ),
        (parsing.postal_code, dict.fromkeys(["7500", "75 001", "７５００１", None])),
        (parsing.district, {"75001": 1, "75016": 16, "75116": 16, "92100": 0}),
        (
            parsing.title_year,
            {"Ventes 2024": 2024, "2020-2023": 2023, "2025 S1": 251, "v12": 0},
        ),
        (
            parsing.exact_date,
            {"29/02/2024": date(2024, 2, 29), "01/01/0001": date(1, 1, 1)},
        ),
        (
            parsing.exact_date,
            dict.fromkeys(["29/02/2023", "1/2/2023", "2023-01-02", "01/01/0000"]),
        ),
        (street, {" ALLÉE  Fictive ": "allee fictive", "Alle\u0301e": "allee"}),
        (street, dict.fromkeys([" ", "\u0301", None])),
    ],
)
def test_text_is_parsed_as_documented(spark, function, cases):
    assert apply_to_values(spark, function, cases) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789,.eE+- df", max_size=7), min_size=100, max_size=100))
def test_number_parsing_matches_reference_implementation(spark, texts):
    assert apply_to_values(spark, parsing.number, texts) == {
        t: brute_force.parse_number(t) for t in texts
    }


def test_parse_decimal_avoids_floating_point_error(spark):
    cases = {
        "1,005": Decimal("1.01"),
        "-1,005": Decimal("-1.01"),
        " 3.5e+02 ": Decimal(350),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "99999999,995": None,
        "1e300": None,
        "12d": None,
    }
    assert (
        apply_to_values(
            spark, lambda column: parsing.parse_decimal(column, "decimal(10,2)"), cases
        )
        == cases
    )


def test_exact_date_accepts_and_validates_custom_patterns(spark):
    cases = {"2023-01-02": date(2023, 1, 2), "02/01/2023": None}
    assert (
        apply_to_values(
            spark, lambda column: parsing.exact_date(column, "yyyy-MM-dd"), cases
        )
        == cases
    )
    with pytest.raises(ValueError, match="once each"):
        parsing.exact_date("x", "d/M/yy")


def test_cents_rounds_scaled_double_half_to_even(spark):
    cases = {
        0.125: "0.12",
        2.665: "2.66",
        2.675: "2.68",
        8.345: "8.35",
        8000.125: "8000.12",
    }
    assert apply_to_values(spark, money.cents, cases, "double") == {
        x: Decimal(c) for x, c in cases.items()
    }


def test_overflow_raises_in_cents_and_returns_null_in_try_cents(spark):
    assert apply_to_values(spark, money.try_cents, [1e8], "double") == {1e8: None}
    with pytest.raises(ArithmeticException):
        apply_to_values(spark, money.cents, [1e8], "double")


def test_percent_change_rounds_half_away_from_zero(spark):
    pairs_df = spark.sql(
        "VALUES (200.01, 200.00), (199.99, 200), (1, 0), (NULL, 1) AS pairs(a, b)"
    )
    changes = [
        row[0] for row in pairs_df.select(money.percent_change("a", "b")).collect()
    ]
    assert changes == [Decimal("0.01"), Decimal("-0.01"), None, None]


def test_mean_change_rounds_half_to_even(spark):
    changes_df = spark.sql(
        "VALUES (1, 0.02), (1, 0.03), (2, 0.03), (2, 0.04), (3, NULL) AS c(g, v)"
    )
    means = dict(changes_df.groupBy("g").agg(money.mean_change("v")).collect())
    assert means == {1: Decimal("0.02"), 2: Decimal("0.04"), 3: None}


def test_lag_if_consecutive_returns_null_across_gaps(spark):
    series_df = spark.sql(
        "VALUES ('a', 1), ('a', 2), ('a', 4), ('b', 3) AS series(name, step)"
    )
    lagged_df = series_df.select("step", lag_if_consecutive("step", ["name"], "step"))
    assert dict(lagged_df.collect()) == {1: None, 2: 1, 3: None, 4: None}


def test_quoted_literal_round_trips_through_spark_sql(spark):
    text = 'Vente en l\'état \\ "futur"'
    assert spark.range(1).selectExpr(quoted(text)).head()[0] == text


def test_normalise_name_lowercases_and_strips_only_accents_and_outer_spaces():
    assert normalise_name(" Surface réelle BÂTI ") == "surface_reelle_bati"
    assert normalise_name("Réf.  d'acte") == "ref.__d'acte"


def test_previous_period_handles_year_and_month_boundaries():
    assert Period(2026, 1).previous == Period(2025, 12)
    assert str(Period.of(date(2026, 3, 31)).previous) == "2026-02"
