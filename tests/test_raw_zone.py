import pytest
from py4j.protocol import Py4JJavaError
from deedlake.operators.sales import filter_sales
from deedlake.plans import upkeep
from deedlake.sources.inputs import read_raw_files
from deedlake.sources.raw_files import filter_data_files, read_valid_lines
from deedlake.sources.raw_zone import read_extract
from tests import brute_force
from tests.building import make_df, line
from tests.comparing import assert_rows


@pytest.fixture
def extract(spark, tmp_path):
    def write_and_read(text: str, **options):
        file = tmp_path / f"extract-{len(list(tmp_path.iterdir()))}.txt"
        file.write_bytes(text.encode())
        return read_extract(spark, str(file), **options)

    return write_and_read


@pytest.fixture(scope="module")
def folder_dir(messy_dir, tmp_path_factory) -> str:
    """Return a data directory with the messy `raw_files` table written out as files on disk."""
    root_dir = tmp_path_factory.mktemp("raw zone é")
    for row in brute_force.table(messy_dir, "raw_files"):
        file = root_dir / row["file_path"]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(row["content"].encode())
    return str(root_dir)


def test_embedded_newline_does_not_split_record(spark, lake):
    lines_df = make_df(spark, "mutations", [line(nom_commune="a\r\nb")])
    landed_df = lake.raw.read_landed(lake.raw.land(lines_df, 2026, ["75"]))
    assert_rows(landed_df.select("nom_commune"), [("a  b",)])


def test_ragged_rows_are_padded_or_truncated_unless_failfast(extract):
    assert_rows(extract("a|b\n1\n\n1|2|3\n"), [("1", None), ("1", "2")])
    with pytest.raises(Py4JJavaError):
        extract("a|b\n1\n", mode="FAILFAST").collect()


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "1.txt").write_text("a|b\n1|2\n")
    (tmp_path / "2.txt").write_text("b|a\n2|1\n")
    with pytest.raises(Py4JJavaError):
        read_extract(spark, str(tmp_path)).collect()


def test_header_check_matches_reference(spark, data_dir):
    expected = [
        (row["file_path"], f.separator, "|".join(f.names), ",".join(f.missing))
        + (f.collides, f.is_sound)
        for row in brute_force.table(data_dir, "raw_files")
        for f in [brute_force.parse_text_file(row["content"])]
    ]
    assert_rows(upkeep.header_check(spark, data_dir), expected)


def expected_raw_lines(data_dir: str) -> list[tuple]:
    partitions = brute_force.read_raw_partitions(data_dir)
    return [
        (*key, *brute_force.source_values(row))
        for key, rows in partitions.items()
        for row in rows
    ]


def test_compaction_matches_reference(spark, data_dir):
    assert_rows(upkeep.compact_raw_files(spark, data_dir), expected_raw_lines(data_dir))


def test_directory_compaction_is_idempotent(spark, messy_dir, folder_dir, lake):
    for _ in range(2):
        compacted_df = upkeep.compact_raw_files(spark, folder_dir, lake.root.path)
        assert_rows(compacted_df, expected_raw_lines(messy_dir))
    assert len(compacted_df.inputFiles()) == len(
        brute_force.read_raw_partitions(messy_dir)
    )
    audit_rows = spark.read.parquet(f"{lake.root.path}/audit/raw_files").collect()
    assert len({row.file_path for row in audit_rows}) == len(audit_rows)
    validation_results = {(row.status, row.missing) for row in audit_rows}
    assert ("missing_columns", "code_postal,type_local") in validation_results


def test_each_line_is_read_once_across_byte_range_splits(spark, messy_dir, folder_dir):
    files_df = filter_data_files(read_raw_files(spark, folder_dir))
    assert_rows(
        read_valid_lines(files_df, range_bytes=61), expected_raw_lines(messy_dir)
    )


@pytest.mark.parametrize("job", [upkeep.partition_inventory, upkeep.header_check])
def test_directory_input_matches_table_input(spark, messy_dir, folder_dir, job):
    assert_rows(job(spark, folder_dir), job(spark, messy_dir).collect())


def test_yearly_metrics_match_reference(spark, data_dir):
    partitions = brute_force.read_raw_partitions(data_dir)
    expected = [
        (
            year,
            dept,
            len(rows),
            *brute_force.market_figures(brute_force.paris_sales(rows)),
        )
        for (year, dept), rows in partitions.items()
        if dept == "75" or (dept == "92" and (year, "75") not in partitions)
    ]
    assert_rows(upkeep.curate_raw_partitions(spark, data_dir), expected)
