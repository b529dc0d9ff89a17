from datetime import datetime

from deedlake.plans.history import update_zone_history, read_zones_as_of
from deedlake.schemas import ZONE_HISTORY_TABLE
from tests.building import make_df, make_zone_record, make_zone_row
from tests.comparing import assert_rows


def day(day_of_month: int) -> datetime:
    return datetime(2026, 1, day_of_month)


def test_late_arriving_record_splits_version_and_appears_in_as_of_reads(spark, lake):
    initial_snapshot_df = make_df(
        spark,
        "zone_snapshots",
        [make_zone_row("75001", 2026, 1, "5", nb_transactions=0)],
    )
    first_batch = [
        make_zone_record(1, 1, 5.0),
        make_zone_record(2, 2, 7.0),
        make_zone_record(5, 4, 7.001),
        make_zone_record(6, 9, None, mois=2),
    ]
    update_zone_history(
        lake, make_df(spark, "zone_batches", first_batch), initial_snapshot_df
    )
    late_batch = [
        make_zone_record(3, 3, 8.0),
        make_zone_record(4, 3, None),
        first_batch[1],
    ]
    update_zone_history(lake, make_df(spark, "zone_batches", late_batch))

    history_df = lake.table(ZONE_HISTORY_TABLE).read().filter("mois = 1")
    assert_rows(
        history_df.select(
            "version", "prix_m2_median", "record_id", "valid_from", "valid_to"
        ),
        [
            (1, 5, None, None, day(2)),
            (2, 7, 2, day(2), day(3)),
            (3, 8, 3, day(3), day(3)),
            (4, None, 4, day(3), day(4)),
            (5, 7, 5, day(4), None),
        ],
    )
    for day_of_month, expected_versions in {
        1: [(1, 1)],
        3: [(1, 4)],
        9: [(1, 5), (2, 1)],
    }.items():
        assert_rows(
            read_zones_as_of(lake, day(day_of_month)).select("mois", "version"),
            expected_versions,
        )
