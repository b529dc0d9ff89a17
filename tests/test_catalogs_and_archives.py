import zipfile
from collections import Counter
from pathlib import Path

import pytest

from deedlake.analytics import deeds
from deedlake.analytics.jobs import release_diff
from deedlake.schemas import REQUIRED_COLUMNS
from deedlake.sources.archives import AuditedArchives, audit_archives
from tests import brute_force
from tests.building import (
    make_archives_df,
    make_catalogs_df,
    make_delimited_text,
    line,
    make_catalog_payload,
    make_zip,
)
from tests.comparing import assert_rows

EXTRACT = make_delimited_text([line()] * 12)


def test_audit_reports_status_for_each_archive_defect(spark):
    # Synthetic archives; all but two are deliberately invalid.
    uncompressed_zip = make_zip({"a.txt": EXTRACT}, zipfile.ZIP_STORED)
    audit_df = audit_archives(
        make_archives_df(
            spark,
            null=None,
            bad_checksum=uncompressed_zip.replace(b"500000", b"600000", 1),
            no_text=make_zip({"a.csv": EXTRACT, "folder.txt/": ""}),
            bytes_999=make_zip({"a.txt": EXTRACT[:999]}),
            bytes_1000=make_zip({"a.txt": EXTRACT[:1000]}),
            accented=make_zip({"a.txt": EXTRACT.replace("departement", "département")}),
            several=make_zip({"notes.pdf": "-", "B.TXT": EXTRACT, "a.txt": "-"}),
        )
    )
    assert {row.url: (row.status, row.member) for row in audit_df.collect()} == {
        "null": ("unreadable", None),
        "bad_checksum": ("unreadable", None),
        "no_text": ("no_text", None),
        "bytes_999": ("too_small", "a.txt"),
        "bytes_1000": ("ok", "a.txt"),
        "accented": ("bad_header", "a.txt"),
        "several": ("ok", "B.TXT"),
    }


def expected_archive_lines(data_dir: str) -> list[tuple]:
    return [
        (url, line_no, *brute_force.source_values(row))
        for url, file in brute_force.read_extracts(data_dir).items()
        for line_no, row in enumerate(file.rows, 1)
    ]


def read_landed_texts(lake) -> list[str]:
    files = Path(lake.raw.folder.path, "annee=2026/dept=75").glob("*.csv")
    return sorted(file.read_bytes().decode() for file in files)


def test_release_diff_opens_archives_only_for_years_with_multiple_editions(
    spark, monkeypatch
):
    opened_urls = []

    def audit_spy(archives_df):
        opened_urls.extend(row.url for row in archives_df.collect())
        return AuditedArchives(archives_df)

    monkeypatch.setattr(deeds, "AuditedArchives", audit_spy)
    catalogs_df = make_catalogs_df(
        spark,
        d=make_catalog_payload(("2025", "old"), ("2025", "new"), ("2024", "alone")),
    )
    contents = dict.fromkeys(
        ["old", "new", "alone", "unlisted"], make_zip({"a.txt": EXTRACT})
    )
    assert (
        deeds.diff_releases(catalogs_df, make_archives_df(spark, **contents))
        .head()
        .n_kept
        == 12
    )
    assert sorted(opened_urls) == ["new", "old"]


def test_release_diff_matches_brute_force_counts(spark, data_dir):
    valid_extracts = {
        url: file
        for url, file in brute_force.read_extracts(data_dir).items()
        if file.is_sound
    }
    expected = []
    for row in brute_force.table(data_dir, "catalogs"):
        by_year = brute_force.group_by(
            brute_force.parse_candidates(row["payload"]), lambda c: c[0]
        )
        for year, candidates in by_year.items():
            urls_newest_first = list(
                dict.fromkeys(
                    url for _, url in reversed(candidates) if url in valid_extracts
                )
            )
            if len(urls_newest_first) >= 2:
                urls = urls_newest_first[1::-1]
                old, new = (
                    Counter(
                        tuple(map(r.get, REQUIRED_COLUMNS))
                        for r in valid_extracts[url].rows
                    )
                    for url in urls
                )
                counts = [(old & new).total(), (new - old).total(), (old - new).total()]
                expected.append((row["dataset"], year, *urls, *counts))
    assert expected
    assert_rows(release_diff(spark, data_dir), expected)
