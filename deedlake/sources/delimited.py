"""Parse delimited text whose separator, column order and header names vary by file.

The format is UTF-8 with one record per line. Empty lines are skipped and the first record is the
header. Fields may be double-quoted, with embedded quotes escaped by doubling; whitespace is not
trimmed. Python only reads headers and splits files into blocks of lines. Field parsing and column
selection run in the JVM.
"""

import codecs
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import DataFrame

from deedlake.functions.literals import quoted
from deedlake.functions.text import normalise_name
from deedlake.schemas import REQUIRED_COLUMNS
from deedlake.sources.files import Record

PIPE = "|"
SEPARATORS = (PIPE, ",")

BLOCK_SCHEMA = (
    "separator string, positions array<int>, lines_before bigint, lines array<string>"
)
RANGE_BYTES = 32 * 2**20
_BLOCK_BYTES = 256 * 1024

# Matches a quoted or unquoted field and its trailing separator. SEP is the separator placeholder.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^SEP]*+)[SEP]'


@dataclass(frozen=True)
class Header:
    """The parsed header row of a delimited file."""

    line: str
    separator: str
    spelt: tuple[str, ...]
    names: tuple[str, ...]

    @classmethod
    def parse(cls, line: str, separators: Sequence[str] = SEPARATORS) -> "Header":
        """Split ``line`` on the first of ``separators`` that yields the most required columns."""
        candidates = (cls._split(line, separator) for separator in separators)
        return min(candidates, key=lambda header: len(header.missing))

    @classmethod
    def read(cls, stream: BinaryIO, separators: Sequence[str] = SEPARATORS) -> "Header":
        """Read the header from the start of a file, leaving the stream positioned after it."""
        line = stream.readline().removeprefix(codecs.BOM_UTF8)
        while line in (b"\n", b"\r\n"):
            line = stream.readline()
        return cls.parse("".join(_split_lines(line)), separators)

    @classmethod
    def _split(cls, line: str, separator: str) -> "Header":
        raw_names = tuple(_split_fields(line, separator)) if line else ()
        return cls(line, separator, raw_names, tuple(map(normalise_name, raw_names)))

    def column(self, lines: Sequence[str], name: str) -> list[str]:
        """Extract column ``name`` from each line, or an empty string if it has too few fields."""
        index = self.names.index(name)
        separator = self.separator
        rows = (
            (
                _split_fields(line, separator)
                if '"' in line
                else line.split(separator, index + 1)
            )
            for line in lines
        )
        return [fields[index] if index < len(fields) else "" for fields in rows]

    @property
    def missing(self) -> list[str]:
        """The missing required columns, in alphabetical order."""
        return sorted(set(REQUIRED_COLUMNS) - set(self.names))

    @property
    def has_collision(self) -> bool:
        return len(set(self.names)) < len(self.names)

    @property
    def is_sound(self) -> bool:
        return not self.missing and not self.has_collision


def _split_fields(line: str, separator: str) -> list[str]:
    return [
        (
            field[1:-1].replace('""', '"')
            if len(field) > 1 and field[0] == field[-1] == '"'
            else field
        )
        for field in re.findall(
            _FIELD_PATTERN.replace("SEP", separator), line + separator
        )
    ]


def encode_lines(lines: Sequence[str]) -> bytes:
    """Encode ``lines``, doubling a trailing carriage return so that it survives a round trip."""
    return "\n".join([*lines, ""]).replace("\r\n", "\r\r\n").encode()


def _split_lines(block: bytes) -> list[str]:
    return list(
        filter(None, block.decode(errors="replace").replace("\r\n", "\n").split("\n"))
    )


def read_line_blocks(stream: BinaryIO, end: float = math.inf) -> Iterator[list[str]]:
    """Yield blocks of non-empty lines that start between the current offset and byte ``end``."""
    while (remaining := end - stream.tell()) > 0 and (
        block := stream.read(min(_BLOCK_BYTES, remaining))
    ):
        yield _split_lines(
            block if block.endswith(b"\n") else block + stream.readline()
        )


def split_into_blocks(
    stream: BinaryIO,
    header: Header,
    columns: Sequence[str],
    start: int = 0,
    end: float = math.inf,
) -> Iterator[Record]:
    """Yield ``BLOCK_SCHEMA`` rows for the data lines that start in byte range ``[start, end)``.

    Each block includes the field positions of ``columns``, so any task can parse it.
    """
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    positions = [
        header.names.index(name) if name in header.names else None for name in columns
    ]
    line_offset = 0
    for lines in read_line_blocks(stream, end):
        yield {
            "separator": header.separator,
            "positions": positions,
            "lines_before": line_offset,
            "lines": lines,
        }
        line_offset += len(lines)


def parse_blocks(
    blocks: DataFrame, columns: Sequence[str], passthrough: Sequence[str]
) -> DataFrame:
    """Parse blocks into one row per line: the ``passthrough`` columns, then ``columns`` as strings.

    Empty fields, missing trailing fields and missing columns are null. ``passthrough`` may include
    ``line_no``, a 1-based line number relative to where ``split_into_blocks`` started.
    """
    simple_split = "split(_line, IF(separator = '|', r'\\|', separator), -1)"
    pattern = f"replace({quoted(_FIELD_PATTERN)}, 'SEP', separator)"
    quote_aware_split = f"regexp_extract_all(concat(_line, separator), {pattern}, 1)"
    fields = blocks.selectExpr("*", "posexplode(lines) AS (_place, _line)").selectExpr(
        "*",
        "lines_before + _place + 1 AS line_no",
        f"IF(contains(_line, '\"'), {quote_aware_split}, {simple_split}) AS _fields",
    )
    projected = fields.selectExpr(
        *passthrough,
        *(f"get(_fields, positions[{i}]) AS _{i}" for i in range(len(columns))),
    )
    value_exprs = (_unquote_sql(f"_{i}") for i in range(len(columns)))
    return projected.selectExpr(*passthrough, *value_exprs).toDF(*passthrough, *columns)


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') AND {field} LIKE '"%"' THEN {unquoted}
             ELSE {field} END"""
