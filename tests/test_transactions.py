import statistics
from collections import defaultdict

import pytest

from deedlake.plans.transactions import load_typed_transactions, raw_zone_to_sql
from deedlake.schemas import TRANSACTION_TABLE
from deedlake.sources.stored import StoredTable
from tests import brute_force
from tests.building import make_delimited_text, line, write_tables
from tests.comparing import assert_rows


def test_incremental_loads_keep_one_row_per_line_id(spark, lake, tmp_path, monkeypatch):
    def load_batch(name: str, dates_by_id: dict[int, str]):
        lines = [
            line(line_id, date_mutation=day) for line_id, day in dates_by_id.items()
        ]
        data_dir = write_tables(tmp_path / name, mutations=lines)
        return load_typed_transactions(spark, data_dir, lake.root.path)

    def raise_interrupted(*_):
        raise InterruptedError

    load_batch("first", {1: "01/01/2024", 2: "01/01/2025", 3: "?", 4: "01/01/2021"})
    # A late-arriving row, an undated row, a duplicate, and a correction that empties the 2021 partition.
    second_batch = {5: "02/02/2024", 6: "?", 2: "01/01/2025", 4: "01/01/2022"}
    expected = [(1, 2024), (2, 2025), (3, None), (4, 2022), (5, 2024), (6, None)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_empty", raise_interrupted)
        load_batch("stopped", second_batch)
    table = lake.table(TRANSACTION_TABLE)
    assert_rows(table.read().select("line_id", "annee_mutation"), expected)
    assert_rows(
        load_batch("again", second_batch).select("line_id", "annee_mutation"), expected
    )
    assert spark.read.parquet(table.folder.path).count() == len(expected)


def test_commune_prices_match_reference(spark, data_dir):
    zone_medians = {
        (row["code_postal"], row["annee"], row["mois"]): row["prix_m2_median"]
        for row in brute_force.table(data_dir, "zone_snapshots")
    }
    city_medians = {
        (row["annee"], row["mois"]): row["prix_m2_median_paris"]
        for row in brute_force.table(data_dir, "market_snapshots")
    }
    line_counts = defaultdict(int)
    priced_rows = defaultdict(list)
    for rows in brute_force.read_raw_partitions(data_dir).values():
        for row in map(brute_force.parsed, rows):
            period = (row.day.year, row.day.month) if row.day else (None, None)
            key = (
                row.code or "",
                row.nom_commune or "",
                row.type_local or "",
                period[0] or 0,
            )
            line_counts[key] += 1
            if (
                row.price is not None
                and (row.area or 0) > 0
                and abs(row.price / row.area) < 1e8
            ):
                price_m2 = brute_force.round_to_cents(row.price / row.area)
                medians = (
                    zone_medians.get((row.code, *period)),
                    city_medians.get(period),
                )
                priced_rows[key].append(
                    (price_m2, *(m is not None and price_m2 > m for m in medians))
                )

    expected = []
    for key, count in line_counts.items():
        prices, above_zone, above_city = list(zip(*priced_rows[key], strict=True)) or [
            (),
            (),
            (),
        ]
        median = float(statistics.median(prices)) if prices else None
        expected.append(
            (*key, count, len(prices), median, sum(above_zone), sum(above_city))
        )
    assert_rows(raw_zone_to_sql(spark, data_dir), expected)


def test_reloading_raw_partition_overwrites_only_that_partition(spark, lake, tmp_path):
    def load_partitions(name: str, line_counts: dict[str, int]) -> None:
        files = [
            {
                "file_path": f"raw/annee=2026/dept={dept}/a.csv",
                "content": make_delimited_text([line()] * n),
            }
            for dept, n in line_counts.items()
        ]
        raw_zone_to_sql(
            spark, write_tables(tmp_path / name, raw_files=files), lake.root.path
        )

    load_partitions("first", {"75": 3, "01": 2, "odd:%": 1})
    load_partitions("second", {"75": 1, "odd:%": 0})
    counts_df = lake.sql(
        "SELECT raw_dept, count(*) FROM transactions GROUP BY raw_dept"
    )
    assert_rows(counts_df, [("75", 1), ("01", 2)])
