from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from deedlake.errors import ConstraintError
from deedlake.market import Period
from deedlake.plans.load import (
    ZONE_UPDATE_COLUMNS,
    upsert_market_figures,
    update_trends,
)
from deedlake.schemas import MARKET_TABLE, TREND_COLUMNS, ZONE_TABLE
from deedlake.sources.stored import StoredTable
from tests.building import RUN_TIME, make_df, make_zone_row
from tests.comparing import assert_rows, snapshot_files

INITIAL_ROWS = [("75001", 1, 2025, 1), ("75001", 1, 2026, 2), ("75002", 2, 2026, 3)]
UPDATED_ROWS = [
    ("75001", 1, 2025, 1),
    ("75001", 1, 2026, None),
    INITIAL_ROWS[2],
    ("75003", 3, 2026, 4),
]


@pytest.fixture
def zones(spark, lake) -> StoredTable:
    rows = [
        make_zone_row(code, year, 1, str(median))
        for code, _, year, median in INITIAL_ROWS
    ]
    lake.zones.adopt(make_df(spark, "zone_snapshots", rows))
    return lake.zones


@pytest.fixture
def batch(spark):
    rows = [
        make_zone_row("75001", 2026, 1, None, arrondissement=99),
        make_zone_row("75003", 2026, 1, "4"),
    ]
    return make_df(spark, "zone_snapshots", rows)


def assert_table_rows(df, expected) -> None:
    assert_rows(
        df.select("code_postal", "arrondissement", "annee", "prix_m2_median"), expected
    )


def test_missing_table_reads_as_empty_with_declared_schema(lake):
    assert lake.zones.read().dtypes == list(ZONE_TABLE.columns.items())
    assert lake.zones.read().isEmpty()


def test_upsert_inserts_overwrites_with_null_and_preserves_other_data(
    spark, zones, batch
):
    files_2025 = snapshot_files(Path(zones.folder.path, "annee=2025"))
    for _ in range(2):
        assert zones.upsert(batch, ZONE_UPDATE_COLUMNS) == 2
        assert_table_rows(zones.read(), UPDATED_ROWS)
    assert snapshot_files(Path(zones.folder.path, "annee=2025")) == files_2025
    assert_table_rows(spark.read.parquet(zones.folder.path), UPDATED_ROWS)


def test_adopt_does_not_overwrite_existing_rows(zones, batch):
    zones.adopt(batch)
    assert_table_rows(zones.read(), [*INITIAL_ROWS, UPDATED_ROWS[3]])


@pytest.mark.parametrize(
    "bad_row",
    [
        make_zone_row("75003", 2026, 1, "5"),
        make_zone_row("75004", 2026, None, "5"),
        make_zone_row("75004", 2026, 1, "5", arrondissement=None),
    ],
    ids=["repeated key", "null key", "null district"],
)
def test_upsert_rejects_constraint_violations_before_writing(
    spark, zones, batch, bad_row
):
    files_before = snapshot_files(Path(zones.folder.path))
    with pytest.raises(ConstraintError):
        zones.upsert(batch.union(make_df(spark, "zone_snapshots", [bad_row])))
    assert snapshot_files(Path(zones.folder.path)) == files_before


def test_batch_evaluation_failure_leaves_table_unchanged(zones, batch):
    with pytest.raises(PySparkException):
        zones.upsert(batch.withColumn("prix_m2_median", batch.annee * 10**6))
    assert_table_rows(zones.read(), INITIAL_ROWS)


def test_interrupted_write_recovers_without_data_loss(spark, zones, batch, monkeypatch):
    def delete_partition_and_interrupt(table, rows, rebalance):
        for file in Path(zones.folder.path, "annee=2026").iterdir():
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "_write", delete_partition_and_interrupt)
        zones.upsert(batch, ZONE_UPDATE_COLUMNS)
    assert_table_rows(zones.read(), UPDATED_ROWS)

    for median in ("8", "9"):
        zones.upsert(
            make_df(spark, "zone_snapshots", [make_zone_row("75003", 2026, 1, median)])
        )
    assert_table_rows(
        spark.read.parquet(zones.folder.path),
        [*UPDATED_ROWS[:3], ("75003", 3, 2026, 9)],
    )


def test_market_metrics_and_trend_columns_update_independently(spark, lake):
    existing_row = {
        "annee": 2026,
        "mois": 1,
        "arrdt_plus_hausse": 7,
        "date_calcul": datetime(2026, 1, 1),
    }
    lake.market.adopt(make_df(spark, "market_snapshots", [existing_row]))
    columns = ("mois", "nb_transactions_total", "arrdt_plus_hausse", "date_calcul")

    upsert_market_figures(
        lake, spark.sql("SELECT 5 AS nb_transactions_total"), RUN_TIME
    )
    assert_rows(lake.market.read().select(*columns), [(1, 5, 7, RUN_TIME)])

    update_trends(lake, [Period(2026, 1), Period(2026, 2)])
    assert_rows(lake.market.read().select(*columns), [(1, 5, None, RUN_TIME)])


def test_migration_adds_only_missing_columns_and_is_idempotent(spark, lake):
    old_columns = {
        c: dtype for c, dtype in MARKET_TABLE.columns.items() if c not in TREND_COLUMNS
    }
    row = {"annee": 2024, "mois": 3, "surface_mediane": Decimal("41.5")}
    df = make_df(spark, "market_snapshots", [row])
    lake.table(replace(MARKET_TABLE, columns=old_columns)).adopt(df)

    assert lake.market.migrate() == list(TREND_COLUMNS)
    migrated_files = snapshot_files(Path(lake.market.folder.path))
    assert lake.market.migrate() == []
    assert snapshot_files(Path(lake.market.folder.path)) == migrated_files
    assert_rows(
        spark.read.parquet(lake.market.folder.path).select(df.columns), df.collect()
    )
