"""Parse and filter source lines into sales.

A *sale* is a line that passes the ``SaleRules`` and has a postal code. Sales have the double
columns ``price``, ``area`` and ``prix_m2`` and a cleaned ``code_postal``; other columns pass
through, and Spark prunes those a job does not use. Lines are not deduplicated.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions import parsing
from deedlake.functions.literals import is_one_of, quoted
from deedlake.functions.money import try_cents
from deedlake.functions.text import street
from deedlake.market import APARTMENT_SALES, PARIS, Market, SaleRules
from deedlake.operators.columns import add_missing_columns, compute_once
from deedlake.schemas import SOURCE_COLUMNS, TRANSACTION_TABLE
from deedlake.sources.scratch import checkpoint_with_count, observe_metrics

log = logging.getLogger(__name__)

# Whether ``lon`` and ``lat`` are valid coordinates; the source uses (0, 0) for an unknown location.
IS_LOCATED = (
    "coalesce(abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0), false)"
)

# Upper bound on the size of a table with one row per postal code: cleaned codes have five digits.
POSTAL_CODES = 10**5

ADDRESS_COLUMNS = ("code_postal", "street", "adresse_numero")

# The source columns that determine whether a line is a sale.
SALE_FILTER_COLUMNS = (
    "type_local",
    "nature_mutation",
    "surface_reelle_bati",
    "valeur_fonciere",
    "code_postal",
)


def build_sale_conditions(rules: SaleRules = APARTMENT_SALES) -> dict[str, str]:
    """Return the named SQL conditions that define a sale, over the output of ``with_amounts``."""
    return {
        "type": f"type_local = {quoted(rules.property_type)}",
        "nature": f"nature_mutation = {quoted(rules.nature)}",
        "area": f"area >= {rules.min_area} AND area <= {rules.max_area} AND area > 0",
        "price": f"price > {rules.price_floor}",
        "postal_code": "code_postal IS NOT NULL",
    }


def is_sale(rules: SaleRules = APARTMENT_SALES) -> str:
    """Combine all conditions from ``build_sale_conditions`` into one SQL predicate."""
    return " AND ".join(build_sale_conditions(rules).values())


def with_amounts(lines: DataFrame) -> DataFrame:
    """Parse ``price``, ``area`` and ``code_postal`` and derive ``prix_m2``, keeping all rows."""
    parsed = compute_once(
        lines,
        price=parsing.number("valeur_fonciere"),
        area=parsing.number("surface_reelle_bati"),
        code_postal=parsing.postal_code("code_postal"),
    )
    return parsed.withColumn("prix_m2", F.expr("IF(area > 0, price / area, NULL)"))


def filter_sale_candidates(
    lines: DataFrame, rules: SaleRules = APARTMENT_SALES
) -> DataFrame:
    """Keep the lines with the required property and transaction types, regardless of amounts."""
    conditions = build_sale_conditions(rules)
    return lines.filter(f"{conditions['type']} AND {conditions['nature']}")


def filter_sales(lines: DataFrame, rules: SaleRules = APARTMENT_SALES) -> DataFrame:
    """Parse ``lines`` and keep the sales, regardless of department."""
    return with_amounts(lines).filter(is_sale(rules))


def filter_analysed_department(lines: DataFrame, market: Market = PARIS) -> DataFrame:
    """Keep the lines of the market's first non-empty department.

    Each emptiness check stops at its first match, so it usually reads very little data.
    """
    *preferred, fallback = (
        lines.filter(f"code_departement = {quoted(code)}")
        for code in market.departments
    )
    return next((df for df in preferred if not df.isEmpty()), fallback)


def filter_sales_in_postal_codes(lines: DataFrame, market: Market = PARIS) -> DataFrame:
    """Keep the sales in the market's postal codes, adding their ``arrondissement``."""
    return (
        filter_sales(lines, market.rules)
        .filter(is_one_of("code_postal", market.postal_codes))
        .withColumn("arrondissement", parsing.district("code_postal"))
    )


def get_market_sales(lines: DataFrame, market: Market = PARIS) -> DataFrame:
    """Return the sales in the market's postal codes and analysed department, for its metrics."""
    return filter_sales_in_postal_codes(
        filter_analysed_department(lines, market), market
    )


def checkpoint_sales_in_postal_codes(
    lines: DataFrame, market: Market = PARIS
) -> tuple[DataFrame, int]:
    """Checkpoint the cleaned sales for reuse across aggregations; log input and output counts."""
    lines, observation = observe_metrics(
        lines.select(*SALE_FILTER_COLUMNS), n_lines="count(*)"
    )
    projected = filter_sales_in_postal_codes(lines, market).select(
        "code_postal", "arrondissement", "area", "prix_m2"
    )
    sales, n_sales = checkpoint_with_count(projected)
    log.info("Read %d lines and kept %d sales.", observation.get["n_lines"], n_sales)
    return sales, n_sales


def with_sale_date(df: DataFrame) -> DataFrame:
    """Add ``sale_date`` and its ``annee``, ``quarter`` and ``mois``; null if unparseable."""
    date_parts = {"annee": "year", "quarter": "quarter", "mois": "month"}
    return compute_once(df, sale_date=parsing.exact_date("date_mutation")).withColumns(
        {name: F.expr(f"{part}(sale_date)") for name, part in date_parts.items()}
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep the rows with a valid sale date, adding the columns of ``with_sale_date``."""
    return with_sale_date(df).filter("sale_date IS NOT NULL")


def get_dated_sales(lines: DataFrame, rules: SaleRules = APARTMENT_SALES) -> DataFrame:
    """Return the sales with a valid date, adding ``dept``, the department of their postal code."""
    return filter_valid_dates(filter_sales(lines, rules)).withColumn(
        "dept", parsing.extract_department("code_postal")
    )


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` as doubles. Use ``IS_LOCATED`` to validate them."""
    return compute_once(
        df, lon=parsing.number("longitude"), lat=parsing.number("latitude")
    )


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep the rows with valid coordinates, adding ``lon`` and ``lat``."""
    return with_coordinates(df).filter(IS_LOCATED)


def filter_valid_streets(df: DataFrame) -> DataFrame:
    """Keep the rows with a cleaned postal code and a street, adding the normalised ``street``."""
    candidates = df.filter("code_postal IS NOT NULL AND adresse_nom_voie IS NOT NULL")
    return compute_once(candidates, street=street("adresse_nom_voie")).filter(
        "street IS NOT NULL"
    )


def filter_full_addresses(df: DataFrame) -> DataFrame:
    """Keep the rows with a full address: ``code_postal``, ``street`` and ``adresse_numero``."""
    return filter_valid_streets(df.filter("adresse_numero IS NOT NULL"))


def with_postal_code(lines: DataFrame) -> DataFrame:
    """Clean only ``code_postal``, for jobs that process all lines rather than just sales."""
    return compute_once(lines, code_postal=parsing.postal_code("code_postal"))


def cast_to_transactions(
    lines: DataFrame, date_pattern: str = parsing.DATE_PATTERN, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast every line to the transaction table schema, appending the columns in ``keep``.

    Missing columns, unparseable values and values that overflow their type become null.
    """
    column_types = TRANSACTION_TABLE.columns
    padded = add_missing_columns(
        lines, {**column_types, **dict.fromkeys(SOURCE_COLUMNS, "string")}
    )
    double_columns = {
        "valeur_fonciere": "price",
        "surface_reelle_bati": "area",
        "longitude": "lon",
        "latitude": "lat",
    }
    typed = with_coordinates(with_amounts(padded)).withColumns(
        {
            "date_mutation": parsing.exact_date("date_mutation", date_pattern),
            "nombre_pieces_principales": parsing.whole_number(
                "nombre_pieces_principales"
            ),
            "prix_m2": try_cents("prix_m2"),
            **{
                name: parsing.parse_decimal(
                    name, column_types[name], double_columns[name]
                )
                for name in double_columns
            },
        }
    )
    return typed.withColumns(
        {
            "annee_mutation": F.year("date_mutation"),
            "mois_mutation": F.month("date_mutation"),
        }
    ).select(*column_types, *keep)
