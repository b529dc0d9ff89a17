"""Land source lines in the raw zone as pipe-delimited text under ``annee=YYYY/dept=XX``."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deedlake.errors import DeedlakeError, EmptyDeliveryError
from deedlake.functions.literals import column, quoted
from deedlake.functions.text import normalise_name
from deedlake.operators.columns import normalise_columns, require_columns
from deedlake.sources.delimited import PIPE, SEPARATORS, Header
from deedlake.sources.scratch import observe_metrics
from deedlake.sources.storage import Folder
from deedlake.sources.stored import partition_overwrite_writer
from deedlake.sources.verbatim import land_verbatim, read_verbatim

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("annee", "dept")

# Spark's defaults would trim values, and treat backslashes and NUL characters as escapes.
TEXT_FORMAT = {
    "sep": PIPE,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_STREAM_MARKER = "_STREAM"


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_extract(
    spark: SparkSession,
    path: str,
    separators: Sequence[str] = SEPARATORS,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read an extract from one or more files as string columns named after the header.

    The separator is detected from the header, and a file with a different header fails the job. By
    default short lines are padded and long ones truncated; ``mode='FAILFAST'`` rejects them.
    """
    first_row = spark.read.text(path).filter("value <> ''").head()
    if first_row is None:
        raise EmptyDeliveryError(f"The extract {path} is empty.")
    header = Header.parse(first_row.value, separators)
    options = {
        **TEXT_FORMAT,
        "sep": header.separator,
        "enforceSchema": "false",
        "mode": mode,
    }
    return spark.read.schema(_text_schema(header.spelt)).options(**options).csv(path)


def replace_line_breaks(df: DataFrame) -> DataFrame:
    """Replace line breaks in string values with spaces so each record stays on one line."""

    def build_replace_sql(name: str, dtype: str) -> str:
        has_line_break = f"contains({name}, '\\n') OR contains({name}, '\\r')"
        replace_sql = f"IF({has_line_break}, translate({name}, '\\n\\r', '  '), {name})"
        return replace_sql if dtype == "string" else name

    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return positional_df.selectExpr(
        *(build_replace_sql(*field) for field in positional_df.dtypes)
    ).toDF(*df.columns)


def prepare_for_landing(
    lines_df: DataFrame, year_sql: str, departments: Sequence[str]
) -> DataFrame:
    """Filter lines to ``departments`` and add the partition columns.

    ``annee`` is computed from ``year_sql``. ``dept`` is a copy, so that the source column stays in
    the files. A source column that collides with either name is prefixed with 'source' until its
    name is unique.
    """
    normalised_names = require_columns(
        normalise_columns(lines_df), ["code_departement"]
    ).columns
    department = column(lines_df.columns[normalised_names.index("code_departement")])

    def make_unique(raw_name: str) -> str:
        return (
            make_unique(f"source {raw_name}")
            if normalise_name(raw_name) in normalised_names
            else raw_name
        )

    name_pairs = zip(normalised_names, lines_df.columns, strict=True)
    renamed_df = lines_df.toDF(
        *(
            make_unique(raw) if name in PARTITION_COLUMNS else raw
            for name, raw in name_pairs
        )
    )
    filtered_df = replace_line_breaks(renamed_df.filter(department.isin(*departments)))
    return filtered_df.withColumns({"annee": F.expr(year_sql), "dept": department})


@dataclass(frozen=True)
class LandingResult:
    """Summary of one landing. ``lines`` has line counts for non-empty departments, in target order.

    ``columns`` is the header shared by all files, or None if each file has its own.
    """

    year: int
    columns: Sequence[str] | None
    lines: dict[str, int]


class RawZone:
    """The raw zone in ``folder``. Landing scans, filters and writes lines without a shuffle.

    A zone is populated either by batch landings, which overwrite partitions, or by a single
    stream, which appends.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def land(
        self, lines_df: DataFrame, year: int, departments: Sequence[str]
    ) -> LandingResult:
        """Overwrite the year's partitions for the ``departments`` that have input lines.

        A department with no input keeps its existing files. If no department has input, the job
        fails without changing anything.
        """
        self._refuse_other_stream()
        count_exprs = {
            f"n_{i}": f"count_if(dept = {quoted(d)})" for i, d in enumerate(departments)
        }
        df, observation = observe_metrics(
            prepare_for_landing(lines_df, str(year), departments), **count_exprs
        )
        partition_overwrite_writer(df, PARTITION_COLUMNS).options(**TEXT_FORMAT).csv(
            self.folder.path
        )
        counts = dict(
            zip(departments, map(observation.get.get, count_exprs), strict=True)
        )
        return _report_landing(
            year, [name for name in df.columns if name not in PARTITION_COLUMNS], counts
        )

    def land_archives(
        self, archives: DataFrame, year: int, departments: Sequence[str]
    ) -> LandingResult:
        """Land valid archives as ``land`` does, keeping lines under their original headers."""
        self._refuse_other_stream()
        return _report_landing(
            year, None, land_verbatim(self.folder, archives, year, departments)
        )

    def claim(self, stream_name: str) -> None:
        """Reserve the zone for a stream. Raises if it has batch data or belongs to another stream."""
        self._refuse_other_stream(stream_name)
        if not self.folder.exists(_STREAM_MARKER):
            if self.folder.holds("annee=*"):
                raise DeedlakeError(
                    f"{self.folder.path} holds landed files; stream to a new lake."
                )
            self.folder.write_note(_STREAM_MARKER, stream_name)

    def read(
        self, columns: Sequence[str], partitions: Sequence[str] = ("",)
    ) -> DataFrame:
        """Read files this library wrote with ``columns`` from ``partitions`` (default: all)."""
        schema = _text_schema(columns).add("annee", "integer").add("dept", "string")
        return (
            self.folder.spark.read.schema(schema)
            .options(**TEXT_FORMAT, basePath=self.folder.path)
            .csv([(self.folder / partition).path for partition in partitions])
        )

    def read_landed(self, landing: LandingResult) -> DataFrame:
        """Read back all landed lines. Without a shared header, return only the source columns."""
        if landing.columns is None:
            n_lines = sum(landing.lines.values())
            return read_verbatim(self.folder, landing.year, landing.lines, n_lines)
        partitions = [
            f"annee={landing.year}/dept={department}" for department in landing.lines
        ]
        return self.read(landing.columns, partitions)

    def read_analysed(self, landing: LandingResult) -> DataFrame:
        """Read the first landed department, normalise column names and check required columns."""
        first_department = replace(
            landing, lines=dict([next(iter(landing.lines.items()))])
        )
        return require_columns(normalise_columns(self.read_landed(first_department)))

    def _refuse_other_stream(self, stream_name: str | None = None) -> None:
        owner = (
            self.folder.read_note(_STREAM_MARKER)
            if self.folder.exists(_STREAM_MARKER)
            else stream_name
        )
        if owner != stream_name:
            raise DeedlakeError(f"{self.folder.path} belongs to the stream {owner}.")


def _report_landing(
    year: int, columns: Sequence[str] | None, counts: dict[str, int]
) -> LandingResult:
    if not any(counts.values()):
        raise EmptyDeliveryError(f"No line is in department {' or '.join(counts)}.")
    for department, n_lines in counts.items():
        if n_lines:
            log.info("Landed %d lines in annee=%d/dept=%s.", n_lines, year, department)
        else:
            log.warning("No line for department %s; its partition is kept.", department)
    return LandingResult(
        year, columns, {department: n for department, n in counts.items() if n}
    )
