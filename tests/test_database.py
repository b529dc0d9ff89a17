from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from deedlake.errors import ConstraintError
from deedlake.schemas import ZONE_TABLE
from deedlake.sources.database import Database
from tests.building import make_df, make_zone_row
from tests.comparing import assert_rows

INITIAL_ROWS = [
    make_zone_row(
        "01000", 2026, 1, "0.05", updated_at=datetime(2026, 3, 29, 2, 30, 0, 123456)
    ),
    make_zone_row("75001", 0, 0, "99999999.99"),
    make_zone_row("75001", 2026, 13, "2"),
]


@pytest.fixture
def database(spark) -> Database:
    database = Database.in_process(spark)
    assert (
        database.upsert(make_df(spark, "zone_snapshots", INITIAL_ROWS), ZONE_TABLE) == 3
    )
    return database


def assert_published(spark, database, expected_rows) -> None:
    assert_rows(
        database.read(spark, ZONE_TABLE),
        make_df(spark, "zone_snapshots", expected_rows).collect(),
    )


def test_upsert_replaces_by_key_when_rows_are_staged_twice(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: [original_jdbc(*args), original_jdbc(*args)],
    )
    upsert_rows = [
        make_zone_row("75001", 2026, 13, None),
        make_zone_row("75002", 2026, 1, "3"),
    ]
    database.upsert(make_df(spark, "zone_snapshots", upsert_rows), ZONE_TABLE)
    assert_published(spark, database, INITIAL_ROWS[:2] + upsert_rows)


def test_duplicate_keys_are_rejected_by_upsert_and_table_constraint(spark, database):
    with pytest.raises(ConstraintError):
        database.upsert(make_df(spark, "zone_snapshots", INITIAL_ROWS * 2), ZONE_TABLE)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        duplicate_df = make_df(spark, "zone_snapshots", INITIAL_ROWS[:1])
        duplicate_df.write.jdbc(database.url, ZONE_TABLE.name, "append")
    assert_published(spark, database, INITIAL_ROWS)


def test_text_column_width_is_configurable(spark):
    wide_text_db = replace(Database.in_process(spark), text_width=400)
    rows = [make_zone_row("7" * 300, 2026, 1, "1")]
    wide_text_db.upsert(make_df(spark, "zone_snapshots", rows), ZONE_TABLE)
    assert_published(spark, wide_text_db, rows)


def test_repr_omits_password():
    # The JDBC URL and password are dummy test values.
    assert "hunter2" not in repr(
        Database("jdbc:example:sales", {"password": "hunter2"})
    )
