"""Parsers for the extract's string columns. Invalid input yields null, never an error or NaN."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlake.functions.literals import quoted

DATE_PATTERN = "dd/MM/yyyy"

# Sign, digits with a decimal comma or dot, exponent. A plain cast would also accept '12d' and 'nan'.
_NUMBER_PATTERN = quoted(
    r"\A *+[+-]?+(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def _parse_number_sql(text: str) -> str:
    value = f"CAST(IF({text} RLIKE {_NUMBER_PATTERN}, replace({text}, ',', '.'), NULL) AS DOUBLE)"
    # Infinity minus itself is NaN, which turns an overflow such as '1e999' into null without a
    # branch, so the text is parsed only once.
    return f"nanvl({value} + ({value} - {value}), NULL)"


def number(text: str) -> Column:
    """Parse a finite double with a decimal comma or dot and no thousands separator."""
    return F.expr(_parse_number_sql(text))


def parse_decimal(
    text: str, decimal_type: str, parsed_col: str | None = None
) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero.

    The string is cast directly rather than via a double, so '1,005' gives 1.01. Overflow gives null.
    ``parsed_col`` may name a column that already holds ``number(text)``, to avoid revalidating it.
    """
    value = parsed_col or _parse_number_sql(text)
    normalised = f"CASE WHEN {value} = 0 THEN '0' WHEN {value} <> 0 THEN replace({text}, ',', '.') END"
    return F.expr(f"try_cast({normalised} AS {decimal_type})")


def whole_number(text: str) -> Column:
    """Parse an integer within the INT range: '2.0' gives 2, while '2,5' and 'T2' give null."""
    value = _parse_number_sql(text)
    return F.expr(f"IF({value} = rint({value}), try_cast({value} AS INT), NULL)")


def postal_code(text: str) -> Column:
    """Extract the first five consecutive digits as a string: 'F-75001' and '75001.0' give '75001'."""
    return F.expr(f"regexp_substr({text}, '[0-9]{{5}}')")


def district(code: str) -> Column:
    """Extract the district (last two digits) from a postal code: 75016 and 75116 both give 16."""
    return F.expr(f"CAST(substring({code}, -2) AS INT)")


def extract_department(code: str) -> Column:
    """Extract the department (first two characters) from a postal code."""
    return F.expr(f"substring({code}, 1, 2)")


def exact_date(text: str, pattern: str = DATE_PATTERN) -> Column:
    """Parse a date that strictly matches ``pattern``, made up of dd, MM, yyyy and separators."""
    field_regexes = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
    if any(pattern.count(field) != 1 for field in field_regexes):
        raise ValueError(f"A date pattern needs dd, MM and yyyy once each: {pattern!r}")
    date_regex = re.sub(
        "|".join(field_regexes),
        lambda match: field_regexes[match[0]],
        re.escape(pattern),
    )
    anchored_regex = quoted(rf"\A{date_regex}\z")
    parts = ", ".join(
        f"substring({text}, {pattern.index(f) + 1}, {len(f)})" for f in field_regexes
    )
    return F.expr(
        f"IF({text} RLIKE {anchored_regex}, try_cast(concat_ws('-', {parts}) AS DATE), NULL)"
    )


def title_year(title: str) -> Column:
    """Extract the year from a title's last four digits: '2020-2023' gives 2023.

    Non-digits are ignored. Returns 0 if the title has fewer than four digits.
    """
    digits = f"regexp_replace({title}, '[^0-9]+', '')"
    return F.expr(f"IF(length({digits}) >= 4, CAST(substring({digits}, -4) AS INT), 0)")
