"""Land extracts verbatim: copy the selected lines byte for byte under their original header.

Archives differ in column order and extra columns, so no common schema is built. Each task writes
one file per header and department to a staging folder. Partitions are overwritten only after all
tasks succeed, first with a manifest of the new files and then with the files themselves.
Reads follow the manifest, so an interrupted landing causes an error rather than a partial result.
"""

import itertools
import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.literals import quoted
from deedlake.schemas import SOURCE_COLUMNS
from deedlake.sources import delimited
from deedlake.sources.archives import opened_extract
from deedlake.sources.files import (
    Record,
    flat_map,
    map_rows,
    open_file,
    resolve_filesystem,
)
from deedlake.sources.scratch import OwnFolder, checkpoint_with_metrics
from deedlake.sources.storage import Folder
from deedlake.sources.stored import partition_overwrite_writer

MANIFEST = "_manifest.json"

_FILES_SCHEMA = "annee int, dept string, name string, n_lines bigint, n_bytes bigint"
_LINES_PER_TASK = (20_000, 1_000_000)


def land_verbatim(
    zone: Folder, archives: DataFrame, year: int, departments: Sequence[str]
) -> dict[str, int]:
    """Overwrite partitions that have lines in ``archives`` and return line counts by department.

    ``archives`` must contain only valid archives, with the ``header_id`` from their audit.
    """
    staging = OwnFolder.new(zone, "_landing")
    try:
        stage_files = partial(
            _write_staging_files, staging.qualified(), year, departments
        )
        sorted_df = archives.select("header_id", "content").sortWithinPartitions(
            "header_id"
        )
        count_exprs = {
            f"n_{i}": f"coalesce(sum(IF(dept = {quoted(department)}, n_lines, 0)), 0)"
            for i, department in enumerate(departments)
        }
        files_df, metrics = checkpoint_with_metrics(
            map_rows(sorted_df, stage_files, _FILES_SCHEMA), **count_exprs
        )
        counts = dict(zip(departments, map(metrics.get, count_exprs), strict=True))

        partition_overwrite_writer(
            files_df.repartition("dept"), ["annee", "dept"]
        ).json(zone.path)
        for department in filter(counts.get, departments):
            partition = zone / f"annee={year}/dept={department}"
            (part_file,) = partition.names()
            (partition / part_file).rename_to(partition / MANIFEST)
        commit_file = partial(
            _commit_staged_file, staging.qualified(), zone.qualified()
        )
        flat_map(files_df, commit_file, "name string").write.format("noop").mode(
            "append"
        ).save()
        return counts
    finally:
        staging.remove()


def read_verbatim(
    zone: Folder, year: int, departments: Iterable[str], n_lines: int
) -> DataFrame:
    """Read ``annee``, ``dept`` and the source columns from the given partitions.

    ``n_lines`` is the number of lines landed there and determines the task count.
    """
    spark, root_uri = zone.spark, zone.qualified()

    def list_splits(partition: Record) -> Iterator[Record]:
        folder = f"{root_uri}/annee={year}/dept={partition['dept']}"
        with open_file({"location": f"{folder}/{MANIFEST}"}) as manifest:
            for file in map(json.loads, manifest):
                for start in range(0, file["n_bytes"], delimited.RANGE_BYTES):
                    yield {
                        **partition,
                        "location": f"{folder}/{file['name']}",
                        "start": start,
                    }

    def read_split(split: Record) -> Iterator[Record]:
        with open_file(split) as stream:
            header = delimited.Header.read(stream, [delimited.PIPE])
            byte_range = split["start"], split["start"] + delimited.RANGE_BYTES
            for block in delimited.split_into_blocks(
                stream, header, SOURCE_COLUMNS, *byte_range
            ):
                yield {"annee": year, "dept": split["dept"], **block}

    dept_column = F.explode(F.lit(list(departments))).alias("dept")
    partitions_df = spark.range(1, numPartitions=1).select(dept_column)
    splits_df = flat_map(
        partitions_df, list_splits, "dept string, location string, start bigint"
    )
    max_tasks, min_tasks = (math.ceil(n_lines / size) for size in _LINES_PER_TASK)
    n_tasks = max(min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))
    schema = f"annee int, dept string, {delimited.BLOCK_SCHEMA}"
    blocks_df = flat_map(splits_df.repartition(n_tasks), read_split, schema)
    return delimited.parse_blocks(blocks_df, SOURCE_COLUMNS, ["annee", "dept"])


def _write_staging_files(
    staging: str, year: int, departments: Sequence[str], archives: Iterator[Record]
) -> Iterator[Record]:
    """Write one staging file per header and department, and yield its metadata.

    File names are unique per task attempt, so a retry never overwrites another attempt's output.
    """
    filesystem, folder = resolve_filesystem(staging)
    filesystem.create_dir(folder)
    for _, header_group in itertools.groupby(
        archives, lambda archive: archive["header_id"]
    ):
        file_names = {
            department: f"part-{uuid.uuid4().hex}.csv" for department in departments
        }
        streams, line_counts = {}, Counter()
        with ExitStack() as stack:
            for header, department, lines in _read_department_lines(
                header_group, departments
            ):
                if department not in streams:
                    stream = filesystem.open_output_stream(
                        f"{folder}/{file_names[department]}"
                    )
                    streams[department] = stack.enter_context(stream)
                    stream.write(delimited.encode_lines([header.line]))
                streams[department].write(delimited.encode_lines(lines))
                line_counts[department] += len(lines)
            file_sizes = {
                department: stream.tell() for department, stream in streams.items()
            }
        for department, n_bytes in file_sizes.items():
            file = {
                "name": file_names[department],
                "n_lines": line_counts[department],
                "n_bytes": n_bytes,
            }
            yield {"annee": year, "dept": department, **file}


def _read_department_lines(
    archives: Iterable[Record], departments: Sequence[str]
) -> Iterator[tuple[delimited.Header, str, list[str]]]:
    for archive in archives:
        with opened_extract(archive["content"]) as (stream, header):
            for lines in delimited.read_line_blocks(stream):
                department_codes = header.column(lines, "code_departement")
                for department in set(department_codes).intersection(departments):
                    mask = map(department.__eq__, department_codes)
                    yield header, department, list(itertools.compress(lines, mask))


def _commit_staged_file(staging: str, zone: str, file: Record) -> list[Record]:
    """Move a staged file into its partition unless it is already there.

    File names are unique, so an existing target means an earlier task attempt already moved it.
    """
    filesystem, source = resolve_filesystem(f"{staging}/{file['name']}")
    _, target = resolve_filesystem(
        f"{zone}/annee={file['annee']}/dept={file['dept']}/{file['name']}"
    )
    if filesystem.get_file_info(target).type == fs.FileType.NotFound:
        filesystem.move(source, target)
    return [file]
