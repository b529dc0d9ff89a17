"""Test streaming jobs with incremental input, query restarts, and a replayed micro-batch."""

import re
import statistics
from collections import Counter
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from deedlake.errors import DeedlakeError
from deedlake.lake import Lake
from deedlake.plans import upkeep
from deedlake.plans.load import seed_zone_table
from deedlake.schemas import to_ddl
from deedlake.session import run_concurrently
from deedlake.sources.inputs import INPUT_SCHEMAS, read_table
from deedlake.sources.scratch import checkpoint
from deedlake.sql import load_sql
from deedlake.streaming import jobs, landing, monitoring, zones
from deedlake.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    build_checkpointed_writer,
    run_available_now,
)
from deedlake.streaming.sources import NUM_BATCHES
from tests import brute_force
from tests.building import (
    RUN_TIME,
    make_arrow_table,
    make_delimited_text,
    make_df,
    line,
    write_tables,
    make_zip,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    snapshot_files,
    plan_of,
    run_sql,
)


@pytest.fixture
def feed(spark, messy_dir, lake, tmp_path):
    def run_stream(table_name: str, job) -> list[dict]:
        rows = brute_force.table(messy_dir, table_name)
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name])).option(
            "maxFilesPerTrigger", 1
        )

        def ingest_parts(*parts: int) -> None:
            for part in parts:
                pq.write_table(
                    make_arrow_table(table_name, rows[part::3]),
                    input_dir / f"{part}.parquet",
                )
            run_available_now(job(reader.parquet(str(input_dir))))

        ingest_parts(2, 0)
        # Delete the second micro-batch's commit file so it looks interrupted and is replayed.
        for commit_file in Path(lake.root.path).glob("streams/*/commits/*1*"):
            commit_file.unlink()
        ingest_parts(1)
        return rows

    return run_stream


def test_lines_land_exactly_once(feed, lake):
    rows = feed("mutations", lambda lines_df: landing.land_lines(lines_df, lake, 2026))
    expected = [
        (row["line_id"], (row["created_at"] or RUN_TIME).year, row["code_departement"])
        + tuple(value or None for value in brute_force.source_values(row))
        for row in rows
        if row["code_departement"] in ("75", "92")
    ]
    assert_rows(landing.read_landed_lines(lake), expected)


def expected_counts_per_archive(data_dir: str) -> list[tuple]:
    return [
        (url, dept, len(rows), sum(brute_force.parsed(row).is_sale for row in rows))
        for url, file in brute_force.read_extracts(data_dir).items()
        for dept in ("75", "92")
        if (rows := [row for row in file.rows if row.get("code_departement") == dept])
    ]


def test_single_file_table_is_ingested_once_in_multiple_batches(
    spark, sample_dir, lake
):
    for _ in range(2):
        landed_df = jobs.stream_archive_ingest(spark, sample_dir, lake.root.path)
        assert_rows(landed_df, expected_counts_per_archive(sample_dir))
    assert (
        len(list(Path(lake.root.path).glob("streams/*/commits/[0-9]*"))) == NUM_BATCHES
    )


def test_ingests_only_new_rows_from_new_and_appended_files(spark, lake, tmp_path):
    for dir_name, line_ids, n_expected in [
        ("a", [1, 2], 2),
        ("b", [3], 3),
        ("a", [1, 2, 3, 4], 4),
    ]:
        data_dir = write_tables(tmp_path / dir_name, mutations=map(line, line_ids))
        landed_df = jobs.stream_land_raw(spark, data_dir, lake.root.path)
        assert_rows(landed_df.select("line_id"), [(n + 1,) for n in range(n_expected)])


def test_batch_and_streaming_writers_cannot_share_raw_zone(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path / "in", mutations=[line(1)])
    lines_df = make_df(spark, "mutations", [line(2)])
    jobs.stream_land_raw(spark, data_dir, lake.root.path)
    streamed_files = snapshot_files(Path(lake.raw.folder.path))
    with pytest.raises(DeedlakeError, match="belongs to the stream"):
        lake.raw.land(lines_df, 2025, ["75"])
    assert snapshot_files(Path(lake.raw.folder.path)) == streamed_files

    batch_lake = Lake(spark, str(tmp_path / "landed"))
    batch_lake.raw.land(lines_df, 2025, ["75"])
    with pytest.raises(DeedlakeError, match="holds landed files"):
        jobs.stream_land_raw(spark, data_dir, batch_lake.root.path)


def test_rdd_checkpoints_are_cleaned_up_between_batches(spark, lake, tmp_path):
    checkpoint(spark.range(20)).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "in")
    )
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpoint_counts = []

    def process_batch(batch_df, _) -> None:
        run_concurrently(spark, lambda: checkpoint(batch_df))
        checkpoint_counts.append(
            len(set(checkpoint_dir.glob("rdd-*")) - initial_checkpoints)
        )

    stream_df = spark.readStream.load(
        str(tmp_path / "in"), schema="id long", maxFilesPerTrigger=1
    )
    run_available_now(
        build_checkpointed_writer(stream_df, lake, "work").foreachBatch(process_batch)
    )
    assert checkpoint_counts == [1] * 20


def test_state_merge_prunes_scans_to_batch_periods(spark, lake, messy_dir):
    jobs.stream_zone_upserts(spark, messy_dir, lake.root.path)
    batch_df = read_table(spark, messy_dir, "zone_batches").filter(
        "annee = 2025 AND mois = 7"
    )
    plan = plan_of(zones.merge_record_state(batch_df, lake))
    assert len(re.findall(r"PartitionFilters: .*annee#\d+ = 2025", plan)) == 2
    assert len(re.findall(r"PushedFilters: .*EqualTo\(mois,7\)", plan)) == 2


def test_ingests_new_files_from_table_directory(spark, lake, tmp_path):
    table_dir = tmp_path / "mutations.parquet"
    table_dir.mkdir()
    for line_id in (1, 2):
        pq.write_table(
            make_arrow_table("mutations", [line(line_id)]),
            table_dir / f"{line_id}.parquet",
        )
        landed_df = jobs.stream_land_raw(spark, str(tmp_path), lake.root.path)
    assert_rows(landed_df.select("line_id"), [(1,), (2,)])


def test_ingests_new_archives_from_download_directory(spark, lake, tmp_path):
    (tmp_path / "archives").mkdir()
    for name in ("a%2F1.zip", "b 2.zip"):
        (tmp_path / "archives" / name).write_bytes(
            make_zip({"a.txt": make_delimited_text([line()] * 12)})
        )
        landed_df = jobs.stream_archive_ingest(spark, str(tmp_path), lake.root.path)
    assert_rows(landed_df, [("a/1.zip", "75", 12, 12), ("b 2.zip", "75", 12, 12)])


def test_archives_land_exactly_once_and_invalid_archives_are_audited(
    spark, feed, lake, messy_dir
):
    feed("archives", lambda archives_df: landing.land_archives(archives_df, lake, 2026))
    assert_rows(
        landing.count_landed_per_archive(lake), expected_counts_per_archive(messy_dir)
    )
    audit_df = spark.read.parquet(f"{lake.root.path}/audit/archives").select(
        "url", "status"
    )
    assert_rows(
        audit_df,
        [(url, a.status) for url, a in brute_force.archives(messy_dir).items()],
    )

    inventory = upkeep.partition_inventory(spark, lake.root.path).collect()
    n_files = len(list(Path(lake.raw.folder.path).rglob("*.csv")))
    assert sum(partition.n_files for partition in inventory) == n_files
    n_lines = sum(n for _, _, n, _ in expected_counts_per_archive(messy_dir))
    assert upkeep.compact_raw_files(spark, lake.root.path).count() == n_lines


def test_streaming_zone_metrics_match_batch_result(feed, lake, messy_dir):
    seed_zone_table(lake, messy_dir)
    feed("mutations", lambda lines_df: zones.refresh_zones(lines_df, lake, RUN_TIME))
    reference_sql = load_sql("deedlake.plans", "upsert_zone_stats")
    assert_matches_sql(lake.zones.read(), reference_sql, messy_dir)


def test_out_of_order_records_match_in_order_result(spark, feed, lake, messy_dir):
    seed_zone_table(lake, messy_dir)
    feed("zone_batches", lambda records_df: zones.apply_records(records_df, lake))
    reference_sql = load_sql("deedlake.plans", "apply_zone_batches")
    assert_matches_sql(lake.zones.read(), reference_sql, messy_dir)

    validation_sql = load_sql("deedlake.operators", "checked_records")
    _, invalid_rows = run_sql(
        f"SELECT record_id FROM ({validation_sql}) WHERE NOT is_loadable", messy_dir
    )
    quarantined_df = spark.read.parquet(f"{lake.root.path}/audit/zone_records")
    assert_rows(quarantined_df.select("record_id").distinct(), invalid_rows)


def test_deduplicates_lines_across_batches(feed, lake):
    rows = feed(
        "mutations", lambda lines_df: monitoring.deduplicate_lines(lines_df, lake)
    )
    occurrences = Counter(map(brute_force.source_values, rows))
    assert max(occurrences.values()) > len(rows) / 4
    assert_rows(monitoring.new_lines_table(lake).read(), occurrences)
    assert any(Path(lake.root.path, "streams/new_lines/state").rglob("*.changelog"))
    assert not any(lake.spark.conf.get(name, None) for name in ROCKSDB_STATE_SETTINGS)


def test_late_lines_are_counted_in_event_time_week(feed, lake, messy_dir):
    feed("mutations", lambda lines_df: monitoring.count_weekly_arrivals(lines_df, lake))

    def get_week_and_department(line):
        day = line.created_at.date()
        return day - timedelta(day.weekday()), line.code_departement

    timestamped_lines = [
        line for line in brute_force.lines(messy_dir) if line.created_at
    ]
    valid_lines = [
        line for line in timestamped_lines if line.code_departement is not None
    ]
    expected = []
    for key, lines in brute_force.group_by(
        valid_lines, get_week_and_department
    ).items():
        prices = [line.prix_m2 for line in lines if line.is_sale]
        mean = statistics.fmean(prices) if prices else None
        expected.append((*key, len(lines), len(prices), mean))
    assert_rows(monitoring.read_weekly_arrivals(lake), expected)


def test_each_price_outlier_raises_one_alert(spark, feed, lake, messy_dir):
    snapshots_df = read_table(spark, messy_dir, "zone_snapshots")
    feed(
        "mutations",
        lambda lines_df: monitoring.raise_price_alerts(lines_df, snapshots_df, lake),
    )

    sorted_snapshots = (
        snapshots_df.filter("prix_m2_median > 0").orderBy("annee", "mois").collect()
    )
    latest_medians = {
        zone.code_postal: zone.prix_m2_median for zone in sorted_snapshots
    }
    expected = [
        (
            sale.line_id,
            sale.code,
            sale.prix_m2,
            median,
            "high" if sale.prix_m2 > median else "low",
        )
        for sale in brute_force.read_sales(messy_dir)
        if (median := latest_medians.get(sale.code))
        and not median / 2 <= sale.prix_m2 <= median * 2
    ]
    assert_rows(monitoring.read_price_alerts(lake), expected)
