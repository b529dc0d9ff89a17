"""Load the reference SQL queries used to validate job output with DuckDB.

Queries live in the ``sql`` folder next to each job's code and read the input tables by name.
``${name}`` includes another SQL file from the same folder or from a shared package.
"""

import re
from importlib.resources import files

_SHARED_PACKAGES = ("deedlake.operators", "deedlake.plans")


def load_sql(package: str, name: str) -> str:
    """Load ``sql/NAME.sql`` from ``package`` or a shared package, expanding includes recursively."""
    for search_package in (package, *_SHARED_PACKAGES):
        file = files(search_package) / "sql" / f"{name}.sql"
        if file.is_file():
            text = file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: load_sql(package, match[1]), text
            )
    raise FileNotFoundError(f"No {name}.sql in {package}")
