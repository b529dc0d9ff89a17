import statistics

from deedlake.cli import main
from deedlake.plans import editions
from tests import brute_force
from tests.building import (
    HEADER,
    make_archives_df,
    make_catalogs_df,
    make_delimited_text,
    line,
    make_zip,
)
from tests.comparing import assert_rows


def extract(n_lines: int, header=HEADER) -> bytes:
    return make_zip(
        {"a.txt": make_delimited_text([line()] * n_lines, header) + "\n" * 1000}
    )


def test_sync_from_downloads_stores_last_listed_editions(
    messy_dir, downloads_dir, lake
):
    assert main(["sync", "--lake", lake.root.path, "--published", downloads_dir]) == 0
    expected = []
    for row in brute_force.table(messy_dir, "catalogs"):
        for year, url in dict(brute_force.parse_candidates(row["payload"])).items():
            if (
                file := brute_force.read_extracts(messy_dir).get(url)
            ) and file.is_sound:
                prices = [
                    record.prix_m2
                    for record in map(brute_force.parsed, file.rows)
                    if record.is_sale
                ]
                median = statistics.median(prices) if prices else None
                expected.append(
                    (row["dataset"], year, url, len(file.rows), len(prices), median)
                )
    assert_rows(
        editions.with_stored_figures(lake, editions.read_stored_editions(lake)),
        expected,
    )
