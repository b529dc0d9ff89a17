"""Column validation and normalisation helpers. None of them triggers a Spark job."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.errors import HeaderError
from deedlake.functions.text import normalise_name
from deedlake.schemas import REQUIRED_COLUMNS


def normalise_columns(df: DataFrame) -> DataFrame:
    """Normalise every column name, raising ``HeaderError`` if any of the new names collide."""
    names = [normalise_name(name) for name in df.columns]
    if duplicates := sorted(name for name, n in Counter(names).items() if n > 1):
        raise HeaderError(f"Columns share a normalised name: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, names: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df``, or raise ``HeaderError`` listing any missing ``names`` (matched exactly)."""
    if missing := sorted(set(names) - set(df.columns)):
        raise HeaderError(f"Missing columns: {', '.join(missing)}")
    return df


def add_missing_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any ``columns`` (name to type) missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    null_columns = {
        name: F.expr(f"CAST(NULL AS {dtype})")
        for name, dtype in columns.items()
        if name not in existing
    }
    return df.withColumns(null_columns) if null_columns else df


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Spark inlines an expression into every filter on its column, so a number tested twice and then
    selected is parsed three times. A generator blocks this predicate pushdown, and one that yields
    a single row costs far less than parsing. Filters on other columns are still pushed to the scan.
    """
    names = ", ".join(columns)
    generator_expr = f"inline(array(struct({names})))"
    return df.withColumns(columns).selectExpr(f"* EXCEPT ({names})", generator_expr)
