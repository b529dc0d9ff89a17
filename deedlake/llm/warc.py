"""Write pages to WARC archives, normalise their gzip layout, and read records by index.

An archive compressed as a single gzip stream is not splittable. ``normalise_archives`` decompresses
it once and rewrites each record as a separate gzip member, with a sidecar index of offsets. This
gives random access to records, so many tasks can read one archive in parallel.

Tasks write to a hidden temporary file and rename it on success, so a retry overwrites its own
output and a failed task leaves no partial file visible to readers.
"""

import gzip
import io
import itertools
import json
import logging
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.llm import warc_records
from deedlake.llm.batches import iter_slices
from deedlake.llm.documents import join_annotations, id_or_max
from deedlake.llm.warc_records import BLANK_LINE, WarcError
from deedlake.sources.files import (
    Record,
    list_folder_files,
    flat_map,
    open_file,
    resolve_filesystem,
)
from deedlake.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from deedlake.sources.storage import Folder

log = logging.getLogger(__name__)

INDEX_SUFFIX = ".index.jsonl"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = f"""{_INDEX_SCHEMA}, page_id long, refers_to long, payload binary, payload_bytes long,
    payload_digest string"""


def write_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    level: int = 6,
) -> DataFrame:
    """Write one record per page and one gzip stream per task; return ``n_records`` per ``file``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: rows with the smallest id become response records
    and the rest become revisit records. Null ids sort last. Null html becomes an empty payload,
    and a null url becomes ``about:blank``. ``captured_at`` is in UTC.
    """
    root = _prepare_output_dir(pages.sparkSession, path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"))
    digest = F.unhex(F.sha2("payload", 256))
    originals = (
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy(digest.alias("digest"))
        .agg(
            F.min(F.struct(id_or_max("page_id").alias("id"), "page_id", "url")).alias(
                "page"
            ),
            F.count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
    )
    size_expr = "sum(1 + coalesce(length(page.url), 0) DIV 100)"
    records, annotation_col = join_annotations(
        records, originals, key=digest, size=size_expr
    )
    original = F.when(
        F.col(annotation_col).page.id < id_or_max("page_id"), F.col(annotation_col).page
    )
    write_partition = partial(
        _write_stream, root, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", level
    )
    records = records.select("page_id", "url", "payload", original.alias("original"))
    return checkpoint(
        records.mapInArrow(write_partition, "file string, n_records long")
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, *, level: int = 6
) -> DataFrame:
    """Rewrite and index each ``.warc.gz`` under ``source``, with one gzip member per record.

    Output goes to ``target``. Records are streamed in bounded chunks and keep their bytes and
    order, regardless of the input's gzip member boundaries. Returns ``n_records`` per ``file``.
    A corrupt archive produces no output file and is reported with an ``error`` instead.
    """
    root = _prepare_output_dir(spark, target)
    archives = list_folder_files(Folder(spark, source)).filter(
        "endswith(file_path, '.warc.gz')"
    )
    archives, n_archives = checkpoint_with_count(archives)
    results = flat_map(
        archives.repartitionByRange(max(n_archives, 1), "file_path"),
        partial(_normalise_file, root, level),
        "file string, n_records long, error string",
    )
    results, metrics = checkpoint_with_metrics(results, n_damaged="count(error)")
    if metrics["n_damaged"]:
        log.warning("%d of %d archives are damaged", metrics["n_damaged"], n_archives)
    return results


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of a normalised directory: each record's location, type, id and url."""
    return spark.read.json(
        path, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    index: DataFrame, path: str, *, range_bytes: int = 1 << 18
) -> DataFrame:
    """Read and decompress only the records listed in ``index``, which may be pre-filtered.

    Adds ``page_id``, ``refers_to``, ``payload``, ``payload_bytes`` and ``payload_digest``. The
    payload excludes any HTTP header. A revisit record has no payload, but reports the original's
    length and digest. Reads are batched per archive into ranges of ``range_bytes``.
    """
    root = Folder(index.sparkSession, path).qualified()
    entry = F.struct("offset", *(name for name in index.columns if name != "offset"))
    ranges = index.groupBy("file", F.expr(f"offset DIV {range_bytes} AS range_no")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sum("length").alias("n_bytes"),
    )
    # Spark would size partitions by the index rows, which are far smaller than the records.
    ranges, metrics = checkpoint_with_metrics(
        ranges, n_bytes="coalesce(sum(n_bytes), 0)"
    )
    n_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism, metrics["n_bytes"] >> 25
    )
    repartitioned = ranges.repartitionByRange(n_partitions, "file", "range_no")
    return flat_map(repartitioned, partial(_read_range, root), _RECORD_SCHEMA)


def _prepare_output_dir(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.holds("*.warc.gz"):
        raise FileExistsError(f"{path} holds archives already")
    folder.create()
    return folder.qualified()


@contextmanager
def _open_atomic_writer(root: str, name: str) -> Iterator[BinaryIO]:
    """Yield a stream to a temporary file that is renamed to ``name`` only on success."""
    fs, folder = resolve_filesystem(root)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder}/{name}")


def _write_stream(
    root: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_slices(batch)
        for page in chunk.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
    n_records = 0
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with _open_atomic_writer(root, name) as stream:
        for page in itertools.chain([first_page], pages):
            stream.write(
                compressor.compress(
                    warc_records.build_page_record(page, page["original"], date)
                )
            )
            n_records += 1
        stream.write(compressor.flush())
    yield pa.RecordBatch.from_pylist([{"file": name, "n_records": n_records}])


def _normalise_file(root: str, level: int, file: Record) -> list[Record]:
    name = quote(file["file_path"].partition("/")[2], safe="")
    # Escape a leading "." or "_", or Spark would skip the sidecar index as a hidden file.
    name = f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name
    n_records = 0
    try:
        with (
            open_file(file) as compressed,
            _open_atomic_writer(root, name + INDEX_SUFFIX) as index,
            _open_atomic_writer(root, name) as archive,
        ):
            for entry in _rewrite(gzip.GzipFile(fileobj=compressed), archive, level):
                index.write(json.dumps({"file": name, **entry}).encode() + b"\n")
                n_records += 1
    except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        return [{"file": name, "error": str(error)}]
    return [{"file": name, "n_records": n_records}]


def _rewrite(source: BinaryIO, archive: BinaryIO, level: int) -> Iterator[Record]:
    """Write each record as a separate gzip member and yield its index entry."""
    offset = 0
    for header, fields, block in warc_records.read_records(source):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        length = 0
        for chunk in itertools.chain([header], block, [BLANK_LINE]):
            length += archive.write(compressor.compress(chunk))
        length += archive.write(compressor.flush())
        yield {
            "offset": offset,
            "length": length,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }
        offset += length


def _read_range(root: str, wanted: Record) -> Iterator[Record]:
    with open_file({"location": f"{root}/{wanted['file']}"}) as archive:
        for group in _group_adjacent_entries(wanted["entries"]):
            archive.seek(group[0]["offset"])
            members = io.BytesIO(archive.read(sum(entry["length"] for entry in group)))
            for entry in group:
                yield entry | _extract_contents(
                    zlib.decompress(members.read(entry["length"]), _GZIP_WBITS)
                )


def _group_adjacent_entries(entries: list[Record]) -> list[list[Record]]:
    """Group contiguous entries so that each group can be read in a single request."""
    groups, prev_end = [], None
    for entry in entries:
        if entry["offset"] != prev_end:
            groups.append([])
        groups[-1].append(entry)
        prev_end = entry["offset"] + entry["length"]
    return groups


def _extract_contents(record: bytes) -> Record:
    _, fields, block = next(warc_records.read_records(io.BytesIO(record)))
    http_header, payload = b"", b"".join(block)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    ids = {
        "page_id": _parse_int(fields.get(warc_records.PAGE_ID.lower())),
        "refers_to": _parse_int(fields.get(warc_records.REFERS_TO_PAGE_ID.lower())),
    }
    if fields.get("warc-type") == "revisit":
        length = _parse_int(
            warc_records.parse_fields(http_header).get("content-length")
        )
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        return ids | {"payload_bytes": length, "payload_digest": digest}
    digest = warc_records.payload_digest(payload)
    return ids | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
