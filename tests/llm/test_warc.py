"""All pages, URLs and corrupt archives are synthetic test data."""

import base64
import gzip
import hashlib
import random
from datetime import datetime

import pytest

from deedlake.llm import warc
from tests.comparing import assert_rows
from tests.llm import corpus

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 15)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resource(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n over\r\nContent-Length: %d"
    return header % len(block) + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture
def round_trip(spark, tmp_path):
    def run(rows: list[tuple], **options):
        pages = corpus.with_clashing_columns(
            corpus.table(spark, PAGES_SCHEMA, rows), "payload", "digest"
        )
        crawled_dir = str(tmp_path / "crawled")
        indexed_dir = str(tmp_path / "indexed")
        warc.write_pages(pages, crawled_dir, CAPTURED_AT, **options)
        warc.normalise_archives(spark, crawled_dir, indexed_dir)
        return warc.read_records(
            warc.read_index(spark, indexed_dir), indexed_dir, range_bytes=700
        )

    return run


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_duplicate_payloads_become_revisits_of_min_page_id(
    round_trip, limits, broadcast_rows
):
    limits(group_rows=1000, broadcast_rows=broadcast_rows)
    injected_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    htmls = [injected_header, None, "", injected_header, "x" * 5_000_000, *["hot"] * 30]
    rows = [
        (n, f"http://example.test/é {n}\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[0], (None, None, "hot"), (-5, "", "alone")]
    records = round_trip(rows[::-1])

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        min_id = min(
            n for n, _, other in rows if (other or "") == (html or "") and n is not None
        )
        record_fields = (
            ("response", None, payload)
            if page_id == min_id
            else ("revisit", min_id, None)
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields))
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert_rows(records.select("page_id", *columns), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(round_trip):
    records = round_trip(
        [(n, "u", "ab"[: 1 + n // 2]) for n in range(4)], min_revisit_bytes=2
    )
    assert_rows(
        records.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, None), (3, 2)],
    )


def test_empty_input(round_trip):
    assert round_trip([]).isEmpty()


def test_writes_one_gzip_member_per_record_and_reports_corrupt_archives(
    spark, tmp_path
):
    rng = random.Random(1)
    blocks = [rng.randbytes(n) for n in (0, 10, 3_000_000, 500)]
    stream = b"".join(map(resource, blocks))
    source, target = tmp_path / "in", tmp_path / "out"
    (source / "day 1").mkdir(parents=True)
    archives = {
        "_whole.warc.gz": gzip.compress(stream),
        "day 1/split.warc.gz": gzip.compress(stream[:99]) + gzip.compress(stream[99:]),
        "cut.warc.gz": gzip.compress(stream)[:-99],
        "short.warc.gz": gzip.compress(stream[:-99]),
        "other.warc.gz": gzip.compress(b"not an archive"),
    }
    for name, content in archives.items():
        (source / name).write_bytes(content)

    results = warc.normalise_archives(spark, str(source), str(target)).collect()
    assert sorted(row.file[:3] for row in results if row.error) == ["cut", "oth", "sho"]
    assert len(list(target.iterdir())) == 4
    index = warc.read_index(spark, str(target))
    for name in (row.file for row in results if not row.error):
        compressed = (target / name).read_bytes()
        entries = index.filter(index.file == name).orderBy("offset").collect()
        members = [
            gzip.decompress(compressed[e.offset : e.offset + e.length]) for e in entries
        ]
        assert (
            members == list(map(resource, blocks))
            and gzip.decompress(compressed) == stream
        )
    records = warc.read_records(
        index.filter("length BETWEEN 500 AND 9999"), str(target)
    )
    assert_rows(records.select("record_type", "payload"), [("resource", blocks[3])] * 2)
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))
