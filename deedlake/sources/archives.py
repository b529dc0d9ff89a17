"""Validate and read ZIP archives of published extracts, given as rows of ``url`` and ``content``.

An archive's *extract* is its first member whose name ends in '.txt'. Corruption may not be detected
until a member is fully read, so archives are audited first and only valid ones are parsed. Both
passes stream the member without holding it fully decompressed in memory.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from deedlake.operators.joins import lookup_join, lookup_size
from deedlake.schemas import DEPARTMENT_HEADER, SOURCE_COLUMNS
from deedlake.session import max_group_rows
from deedlake.sources import delimited
from deedlake.sources.files import Record, flat_map
from deedlake.sources.scratch import checkpoint_with_metrics

MIN_EXTRACT_BYTES = 1000

_AUDIT_SCHEMA = (
    "url string, status string, member string, n_bytes bigint, n_lines bigint,"
    " missing string, header_id binary"
)

# Exceptions the standard library raises for corrupt, encrypted or unsupported in-memory archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def archives_from_binary_files(files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to archive rows. Each file name is a percent-encoded URL."""
    file_name = "substring_index(path, '/', -1)"
    url = f"coalesce(try_url_decode(replace({file_name}, '+', '%2B')), {file_name})"
    return files.selectExpr(f"{url} AS url", "content")


def _find_extract(archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    return next(
        (m for m in archive.infolist() if m.filename.lower().endswith(".txt")), None
    )


@contextmanager
def opened_extract(content: bytes) -> Iterator[tuple[BinaryIO, delimited.Header]]:
    """Yield a valid archive's extract stream, positioned after the header, and the parsed header."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        with archive.open(_find_extract(archive)) as stream:
            yield stream, delimited.Header.read(stream, [delimited.PIPE])


def _inspect_archive(content: bytes, min_bytes: int) -> Record:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        member = _find_extract(archive)
        if member is None:
            return {"status": "no_text"}
        with archive.open(member) as stream:
            header = delimited.Header.read(stream, [delimited.PIPE])
            n_lines = sum(map(len, delimited.read_line_blocks(stream)))

    metadata = {"member": member.filename, "n_bytes": member.file_size}
    if member.file_size < min_bytes:
        return {**metadata, "status": "too_small"}
    if DEPARTMENT_HEADER not in header.spelt or header.has_collision:
        return {**metadata, "status": "bad_header"}
    return {
        **metadata,
        "status": "ok",
        "n_lines": n_lines,
        "missing": ",".join(header.missing),
        "header_id": hashlib.sha256(header.line.encode()).digest(),
    }


def _audit_archive(archive: Record, min_bytes: int) -> list[Record]:
    try:
        result = _inspect_archive(archive["content"] or b"", min_bytes)
    except _CORRUPT_ARCHIVE_ERRORS:
        result = {"status": "unreadable"}
    return [{"url": archive["url"], **result}]


def audit_archives(
    archives: DataFrame, min_bytes: int = MIN_EXTRACT_BYTES
) -> DataFrame:
    """Return one audit row per archive. An invalid archive never fails the job.

    ``status`` is 'unreadable', 'no_text', 'too_small', 'bad_header' or 'ok'. An 'ok' archive can
    be ingested; ``missing`` lists any absent columns that are required for analysis.
    """
    audit_fn = partial(_audit_archive, min_bytes=min_bytes)
    return flat_map(archives.select("url", "content"), audit_fn, _AUDIT_SCHEMA)


def _extract_blocks(archives: DataFrame, columns: Sequence[str]) -> DataFrame:
    def unzip(archive: Record) -> Iterator[Record]:
        with opened_extract(archive["content"]) as (stream, header):
            for block in delimited.split_into_blocks(stream, header, columns):
                yield {"url": archive["url"], **block}

    schema = f"url string, {delimited.BLOCK_SCHEMA}"
    return flat_map(archives.select("url", "content"), unzip, schema)


class AuditedArchives:
    """Archives together with their checkpointed ``audit``, ready to be read."""

    def __init__(self, archives: DataFrame, min_bytes: int = MIN_EXTRACT_BYTES):
        self._archives = archives
        audit = audit_archives(archives, min_bytes)
        self.audit, self._size = checkpoint_with_metrics(
            audit,
            as_lookup=lookup_size(audit),
            n_lines="coalesce(sum(n_lines), 0)",
            most_lines="coalesce(max(n_lines), 0)",
        )

    @property
    def usable(self) -> DataFrame:
        """The audit rows of archives that can be ingested."""
        return self.audit.filter("status = 'ok'")

    @property
    def sound(self) -> DataFrame:
        """The audit rows of usable archives that have all the columns required for analysis."""
        return self.usable.filter("missing = ''")

    def contents(self, audit_rows: DataFrame) -> DataFrame:
        """Join archive ``content`` to ``audit_rows``, a subset of the audit's rows and columns."""
        return lookup_join(
            self._archives, audit_rows, ["url"], lookup_rows=self._size["as_lookup"]
        )

    def lines(
        self,
        audit_rows: DataFrame,
        columns: Sequence[str] = SOURCE_COLUMNS,
        keep: Sequence[str] = ("url", "line_no"),
    ) -> DataFrame:
        """Parse the lines of the archives in ``audit_rows``, a subset of the usable audit rows.

        ZIP members are not splittable. To avoid a straggler task, the blocks of an oversized
        archive are rebalanced across tasks before parsing. Other archives need no shuffle.
        """
        spark = audit_rows.sparkSession
        archives = self.contents(audit_rows.select("url", "n_lines"))
        lines_per_task = self._size["n_lines"] // spark.sparkContext.defaultParallelism
        skew_threshold = max(lines_per_task, max_group_rows(spark))
        if self._size["most_lines"] <= skew_threshold:
            return delimited.parse_blocks(
                _extract_blocks(archives, columns), columns, keep
            )

        skewed_blocks = _extract_blocks(
            archives.filter(f"n_lines > {skew_threshold}"), columns
        )
        regular_blocks = _extract_blocks(
            archives.filter(f"n_lines <= {skew_threshold}"), columns
        )
        blocks = regular_blocks.union(
            skewed_blocks.hint("rebalance", "url", "lines_before")
        )
        return delimited.parse_blocks(blocks, columns, keep)
