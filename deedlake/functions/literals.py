"""Helpers for quoting literals and identifiers in Spark SQL expressions."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Return a SQL string literal. Dollar signs are escaped because Spark expands ``${...}``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Return a column reference for an arbitrary name, escaping it with backticks.

    Never interpolate untrusted names into SQL text; see ``quoted``.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def is_one_of(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for ``column``, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(quoted, values))
    return f"{column} IN ({literals})" if literals else "false"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")
