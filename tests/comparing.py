"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import contextlib
import io
import math
import re
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# A mean on a half-cent boundary may round either way, depending on floating-point summation order.
_MEANS_IN_CENTS = {"prix_m2_moyen", "surface_moyenne", "prix_m2_moyen_paris"}


def _sort_key(row: Sequence) -> list:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [non_float_keys, [value for value in row if isinstance(value, float)]]


def _values_match(column: str, actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if (
        column in _MEANS_IN_CENTS
        and isinstance(actual, Decimal)
        and isinstance(expected, Decimal)
    ):
        return abs(actual - expected) <= Decimal("0.01")
    return actual == expected


def assert_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``frame`` contains exactly the ``expected`` rows, including duplicates."""
    columns = frame.columns
    actual = sorted(map(tuple, frame.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        cells = zip(columns, actual_row, expected_row, strict=True)
        assert actual_row == expected_row or all(
            _values_match(*cell) for cell in cells
        ), f"{actual_row} != {expected_row}"


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(frame: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = run_sql(query, data_dir)
    assert frame.columns == columns
    assert_rows(frame, rows)


def plan_of(frame: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(frames: Iterable[DataFrame]) -> float:
    """Count the rows shuffled while computing ``frames``, to three significant digits per stage."""
    plans = "".join(map(plan_of, frames))
    return sum(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plans))
    )


def count_shuffled_bytes(frames: Iterable[DataFrame]) -> float:
    """Count the uncompressed bytes shuffled while computing ``frames``."""
    plans = "".join(map(plan_of, frames))
    sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)", plans)
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


def snapshot_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of all files under ``folder``, to verify a job left them unchanged."""
    return {
        str(file): file.read_bytes() for file in folder.rglob("*") if file.is_file()
    }
