"""Test coordinate imputation edge cases and shuffle volume. All addresses are synthetic."""

import pytest

from deedlake.analytics.maps import impute_coordinates
from tests.building import make_df, line
from tests.comparing import assert_rows, count_shuffled_bytes, count_shuffled_rows


def make_address_line(
    line_id, postal_code, street, house_number, lon=None, lat=None
) -> dict:
    address = {
        "code_postal": postal_code,
        "adresse_nom_voie": street,
        "adresse_numero": house_number,
    }
    return line(line_id, longitude=lon, latitude=lat, **address)


def fill_long_street_coordinates(spark, n_donors: int):
    """Impute and verify 20 rows matched by address to donors with unique house numbers."""
    donors = [
        make_address_line(n, "75001", "RUE A", str(n), "2", "48")
        for n in range(n_donors)
    ]
    rows_to_impute = [
        make_address_line(n_donors + n, "75001", "RUE A", str(n)) for n in range(20)
    ]
    imputed_df = impute_coordinates(
        make_df(spark, "mutations", donors + rows_to_impute)
    )
    assert_rows(
        imputed_df, [(row["line_id"], "address", 2.0, 48.0) for row in rows_to_impute]
    )
    return imputed_df


def test_street_donors_are_not_shuffled_when_all_addresses_match(spark, checkpointed):
    imputed_df = fill_long_street_coordinates(spark, 5000)
    assert 0 < count_shuffled_bytes([*checkpointed, imputed_df]) < 5000 * 8


def test_donors_are_not_shuffled_per_level_above_broadcast_limit(
    spark, limits, checkpointed
):
    limits(100_000, broadcast_rows=10)
    imputed_df = fill_long_street_coordinates(spark, 5000)
    assert 5000 <= count_shuffled_rows([*checkpointed, imputed_df]) < 3 * 5000


@pytest.mark.parametrize("size_limit", [1000, 2])
def test_imputation_handles_null_address_fields_and_duplicate_ids(
    spark, limits, size_limit
):
    limits(size_limit, size_limit)
    donors = [
        *[make_address_line(1, "75001", "RUE A", "1", "1", "41")] * 2,
        make_address_line(2, "75001", " rue  à", "1", "4", "44"),
        make_address_line(3, "75001", "RUE A", "", "5", "45"),
        make_address_line(4, "75001", "RUE A", None, "6", "46"),
        make_address_line(5, "75001", None, "1", "7", "47"),
        make_address_line(6, None, "RUE A", "1", "8", "48"),
    ]
    rows_to_impute = [
        *[make_address_line(10, "75001", "RUE A", "1")] * 2,
        make_address_line(11, "75001", "RUE A", "", "0", "0"),
        make_address_line(12, "75001", "RUE A", None, "3"),
        make_address_line(13, "75001", None, "1"),
        make_address_line(14, "75001", " ", "1"),
        make_address_line(15, None, "RUE A", "1"),
        make_address_line(16, "75002", "RUE A", "1"),
        # Rows are deduplicated by id, preferring the most precise level, then the lowest longitude.
        make_address_line(17, "75001", "RUE B", "1"),
        make_address_line(17, "75001", "RUE A", "9"),
        make_address_line(17, None, None, None),
        make_address_line(None, "75001", "RUE A", ""),
        make_address_line(None, "75001", "RUE A", "1"),
    ]
    expected = [
        (10, "address", 1.0, 41.0),
        (11, "address", 5.0, 45.0),
        (12, "street", 4.0, 44.0),
        (13, "postal_code", 4.5, 44.5),
        (14, "postal_code", 4.5, 44.5),
        (15, "none", None, None),
        (16, "none", None, None),
        (17, "street", 4.0, 44.0),
        (None, "address", 1.0, 41.0),
    ]
    assert_rows(
        impute_coordinates(make_df(spark, "mutations", donors + rows_to_impute)),
        expected,
    )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [([], []), ([line(1)], []), ([line(1, longitude=None)], [(1, "none", None, None)])],
)
def test_imputation_handles_no_missing_coordinates_or_no_donors(spark, lines, expected):
    assert_rows(impute_coordinates(make_df(spark, "mutations", lines)), expected)
