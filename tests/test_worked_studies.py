"""Test the analysis jobs on a small sales dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from deedlake.cli import discover_jobs
from tests.building import line, with_line_ids, write_tables, make_zone_row
from tests.comparing import assert_rows


def make_sale(
    prix_m2: int, sale_date: str = "10/01/2021", rooms: str = "1", **overrides
) -> dict:
    """Build a sale row for a 10-square-metre flat at the given price per square metre."""
    price_and_area = {"valeur_fonciere": str(10 * prix_m2), "surface_reelle_bati": "10"}
    return line(
        date_mutation=sale_date,
        nombre_pieces_principales=rooms,
        **price_and_area,
        **overrides,
    )


# Line 2 is a late-arriving duplicate of line 1, and line 3 is a repeat sale of the same flat.
# Line 4 is located 111 m north of that flat.
SALES = [
    make_sale(2000, created_at=datetime(2021, 1, 20)),
    make_sale(2000, created_at=datetime(2021, 5, 10)),
    make_sale(5000, "10/02/2021", "2", created_at=datetime(2021, 2, 10)),
    make_sale(
        3000, "10/01/2022", "7", adresse_numero="2", latitude="48.861", created_at=None
    ),
    make_sale(
        8000, rooms="0", code_postal="75002", code_departement="92", longitude=None
    )
    | {"created_at": datetime(2021, 1, 30)},
    make_sale(4000, "undated", adresse_numero="9", longitude=None),
]
ZONES = [
    make_zone_row("75001", 2020, 12, "1000"),
    make_zone_row("75001", 2021, 1, "1500"),
    make_zone_row("75001", 2021, 3, None),
    make_zone_row("75002", 2020, 12, "2000"),
    make_zone_row("75002", 2021, 1, "1000"),
]
WATCHLIST_ROWS = [
    ("centre", "75001"),
    ("centre", "75001"),
    ("centre", "75002"),
    ("void", None),
]

EXPECTED = {
    "department_market_stats": [
        ("75", 2021, 4, 3500.0, 4250.0, 10.0, "75002", "75001"),
        ("75", 2022, 1, 3000.0, 3000.0, 10.0, "75001", "75001"),
    ],
    "department_rankings": [
        ("75", 2020, 12, 1, "75002", 2000, None, None),
        ("75", 2020, 12, 2, "75001", 1000, None, None),
        ("75", 2021, 1, 1, "75001", 1500, None, 2),
        ("75", 2021, 1, 2, "75002", 1000, None, 1),
        ("75", 2021, 3, 1, "75001", None, None, None),
    ],
    "fill_coordinates": [(5, "none", None, None), (6, "street", 2.34, 48.86)],
    "late_line_revisions": [
        ("75", 2021, 1, 3, 1, 20.0, 5000.0, 2000.0),
        ("75", 2021, 2, 1, 0, 0.0, 5000.0, 5000.0),
    ],
    "like_for_like_trend": [
        ("75001", 1, 2021, 1, 1500, 1000, 50),
        ("75002", 2, 2021, 1, 1000, 2000, -50),
    ],
    "misfiled_sales": [("75002", "92", 1, 1.0)],
    "mix_adjusted_index": [("75", 2021, 1, 2, 100.0), ("75", 2022, 1, 1, 150.0)],
    "multi_lot_deeds": [
        (1, "75001", date(2021, 1, 10), 20_000.0, 1, 1, 10.0, 2000.0),
        (3, "75001", date(2021, 2, 10), 50_000.0, 1, 1, 10.0, 5000.0),
        (4, "75001", date(2022, 1, 10), 30_000.0, 1, 1, 10.0, 3000.0),
        (5, "75002", date(2021, 1, 10), 80_000.0, 1, 1, 10.0, 8000.0),
    ],
    "national_zone_stats": [
        ("75001", 3200, 3000, 2000, 5000, 5, 10, 3000 / 3500),
        ("75002", 8000, 8000, 8000, 8000, 1, 10, 8000 / 3500),
    ],
    "nearby_comparables": [
        (1, 0, None, None, None),
        (2, 0, None, None, None),
        (3, 2, 1, 0, 2000.0),
        (4, 3, 3, 111, 2000.0),
    ],
    "price_grid": [
        (2000, 1170, 24430, 4, 2500.0),
        (20_000, 117, 2443, 4, 2500.0),
        (200_000, 11, 244, 4, 2500.0),
    ],
    "price_histogram": [
        ("75", 2021, 2000, 2, 0.5, 0.5),
        ("75", 2021, 5000, 1, 0.25, 0.75),
        ("75", 2021, 8000, 1, 0.25, 1.0),
        ("75", 2022, 3000, 1, 1.0, 1.0),
    ],
    "price_rollup": [
        *(
            (*region, *metrics)
            for region in [("country", ""), ("dept", "75")]
            for metrics in [
                (0, 5, 200_000.0, 2000.0, 3000.0, 5000.0),
                (2021, 4, 170_000.0, 2000.0, 3500.0, 5750.0),
                (2022, 1, 30_000.0, 3000.0, 3000.0, 3000.0),
            ]
        ),
        ("zone", "75001", 0, 4, 120_000.0, 2000.0, 2500.0, 3500.0),
        ("zone", "75001", 2021, 3, 90_000.0, 2000.0, 2000.0, 3500.0),
        ("zone", "75001", 2022, 1, 30_000.0, 3000.0, 3000.0, 3000.0),
        *(
            ("zone", "75002", year, 1, 80_000.0, 8000.0, 8000.0, 8000.0)
            for year in (0, 2021)
        ),
    ],
    "repeat_sales": [(3, 1, "75001", date(2021, 2, 10), 31, 2.5)],
    "repeated_line_impact": [
        ("75001", 5, 4, 2, 3000.0, 3500.0),
        ("75002", 1, 1, 1, 8000.0, 8000.0),
    ],
    "rolling_median": [
        ("75001", 2021, 1, 2, 2000.0),
        ("75001", 2021, 2, 3, 2000.0),
        ("75001", 2022, 1, 2, 4000.0),
        ("75002", 2021, 1, 1, 8000.0),
    ],
    "room_price_table": [("75001", 5, 2000.0, 5000.0, None, None, 3000.0)],
    "sale_month_zone_stats": [
        ("75001", 2021, 1, *[2000] * 4, 2, 10, None),
        ("75001", 2021, 2, *[5000] * 4, 1, 10, 150),
        ("75001", 2022, 1, *[3000] * 4, 1, 10, None),
        ("75002", 2021, 1, *[8000] * 4, 1, 10, None),
    ],
    "sale_vs_snapshot": [
        (1, "75001", 2000.0, 2020, 12, 1000, 2.0),
        (2, "75001", 2000.0, 2020, 12, 1000, 2.0),
        (3, "75001", 5000.0, 2021, 1, 1500, 10 / 3),
        (4, "75001", 3000.0, 2021, 1, 1500, 2.0),
        (5, "75002", 8000.0, 2020, 12, 2000, 4.0),
    ],
    "snapshot_gap_fill": [
        ("75001", 2020, 12, True, 1000, 0),
        ("75001", 2021, 1, True, 1500, 0),
        ("75001", 2021, 2, False, 1500, 1),
        ("75001", 2021, 3, True, 1500, 2),
        ("75002", 2020, 12, True, 2000, 0),
        ("75002", 2021, 1, True, 1000, 0),
    ],
    "trend_summary_history": [("75", 2021, 1, 2, "75001", "75002", 50, -50, 0)],
    "watchlist_market_stats": [
        ("centre", 6, 2, 3500.0, 4000.0, 10.0),
        ("void", 0, 0, *[None] * 3),
    ],
    "year_over_year": [
        ("75001", 2021, 1, 3, 2000, 0, None, None),
        ("75001", 2022, 1, 1, 3000, 3, 2000, 50),
        ("75002", 2021, 1, 1, 8000, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    watchlists = [
        {"market": market, "code_postal": code} for market, code in WATCHLIST_ROWS
    ]
    tables = {
        "mutations": with_line_ids(SALES),
        "zone_snapshots": ZONES,
        "watchlists": watchlists,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, worked_dir, name):
    assert_rows(discover_jobs()[name](spark, worked_dir), EXPECTED[name])


def test_detects_outlier_and_ranks_two_streets_with_ten_sales(spark, tmp_path):
    street_prices = [("Rue A", 2000)] * 5 + [("RUE  É", 3000)] * 4 + [("rue e", 6001)]
    lines = with_line_ids(
        [
            make_sale(prix_m2, adresse_nom_voie=street)
            for street, prix_m2 in street_prices
        ]
    )
    data_dir = write_tables(tmp_path, mutations=lines)
    jobs = discover_jobs()
    expected_outlier = (10, "75001", 2021, 6001.0, 2000.0, 3000.0, "high")
    assert_rows(jobs["price_outliers"](spark, data_dir), [expected_outlier])
    expected_rankings = [("75001", 1, "rue e", 5, 3000), ("75001", 2, "rue a", 5, 2000)]
    assert_rows(jobs["street_rankings"](spark, data_dir), expected_rankings)
