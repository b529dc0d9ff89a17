"""Data quality reports on which lines the cleaning step removes, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions import parsing
from deedlake.functions.literals import is_one_of, quoted
from deedlake.market import APARTMENT_SALES, PARIS, Market, SaleRules
from deedlake.operators.joins import join_summary
from deedlake.operators.sales import (
    filter_sale_candidates,
    build_sale_conditions,
    filter_sales,
    with_amounts,
)
from deedlake.schemas import SOURCE_COLUMNS

# The parser for each source column that holds a typed value.
_COLUMN_PARSERS = {
    "date_mutation": parsing.exact_date,
    "valeur_fonciere": parsing.number,
    "code_postal": parsing.postal_code,
    "surface_reelle_bati": parsing.number,
    "nombre_pieces_principales": parsing.whole_number,
    "longitude": parsing.number,
    "latitude": parsing.number,
}


def compute_filter_funnel(lines: DataFrame, market: Market = PARIS) -> DataFrame:
    """Count the lines kept and dropped by each filter, from the extract to the market's sales.

    A single pass computes the funnel for every target department; the analysed one is selected
    afterwards. Lines from other departments are counted without reading any column.
    """
    conditions = {
        **build_sale_conditions(market.rules),
        "postal_code": is_one_of("code_postal", market.postal_codes),
    }
    failure_cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {n_passed}"
        for n_passed, condition in enumerate(conditions.values())
    )
    target_lines = lines.filter(is_one_of("code_departement", market.departments))
    evaluated_lines = with_amounts(target_lines).selectExpr(
        "code_departement", f"CASE {failure_cases} ELSE {len(conditions)} END AS passed"
    )

    def build_department_case(department: str) -> str:
        count_exprs = [
            f"count_if(code_departement = {quoted(department)} AND passed >= {n_passed})"
            for n_passed in range(len(conditions) + 1)
        ]
        return f"WHEN {count_exprs[0]} > 0 THEN array({', '.join(count_exprs)})"

    department_cases = " ".join(map(build_department_case, market.departments))
    zero_counts = f"array_repeat(0L, {len(conditions) + 1})"
    funnel_counts = evaluated_lines.selectExpr(
        f"CASE {department_cases} ELSE {zero_counts} END AS counts"
    )
    step_names = ", ".join(map(quoted, ["input", "department", *conditions]))
    return (
        join_summary(funnel_counts, lines.selectExpr("count(*) AS n_lines"), [])
        .selectExpr("array(n_lines) || counts AS counts")
        .selectExpr("counts", f"posexplode(array({step_names})) AS (step_no, step)")
        .selectExpr(
            "step_no",
            "step",
            "counts[step_no] AS rows_left",
            "counts[greatest(step_no - 1, 0)] - counts[step_no] AS rows_dropped",
        )
    )


def get_quarantined_lines(
    lines: DataFrame, rules: SaleRules = APARTMENT_SALES
) -> DataFrame:
    """Return the sale candidates that fail validation, with their source values unchanged.

    ``reason`` is the first failed check and ``raw_value`` is the offending value.
    """
    conditions = build_sale_conditions(rules)
    checks = [
        ("area_missing", "surface_reelle_bati IS NULL", "surface_reelle_bati"),
        ("area_unreadable", "area IS NULL", "surface_reelle_bati"),
        ("area_range", f"NOT ({conditions['area']})", "surface_reelle_bati"),
        ("price_missing", "valeur_fonciere IS NULL", "valeur_fonciere"),
        ("price_unreadable", "price IS NULL", "valeur_fonciere"),
        ("price_floor", f"NOT ({conditions['price']})", "valeur_fonciere"),
        ("postal_missing", "postal_text IS NULL", "postal_text"),
        ("postal_unreadable", "code_postal IS NULL", "postal_text"),
    ]
    failure_cases = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, {column} AS raw_value)"
        for reason, condition, column in checks
    )
    candidates = filter_sale_candidates(lines, rules).selectExpr(
        "*", "code_postal AS postal_text"
    )
    return (
        with_amounts(candidates)
        .selectExpr("*", f"CASE {failure_cases} END AS fault")
        .filter("fault IS NOT NULL")
        .withColumn("code_postal", F.expr("postal_text"))
        .select(*lines.columns, "fault.*")
    )


def misfiled_sales(lines: DataFrame, rules: SaleRules = APARTMENT_SALES) -> DataFrame:
    """Count, per postal code, the sales whose department does not match that code.

    Landing routes lines by the department column, so these sales are missing from their postal
    code's metrics. ``share`` is their fraction of that code's sales.
    """
    # Corsica's two departments share the prefix 20, and overseas departments have three digits.
    department_matches = """
        CASE WHEN code_postal LIKE '20%' THEN code_departement IN ('2A', '2B')
             ELSE code_departement = left(code_postal, IF(code_postal >= '97', 3, 2)) END"""
    return (
        filter_sales(lines, rules)
        .groupBy("code_postal", "code_departement")
        .agg(F.expr("count(*) AS n_sales"))
        .selectExpr(
            "*", "n_sales / sum(n_sales) OVER (PARTITION BY code_postal) AS share"
        )
        .filter(f"({department_matches}) IS NOT TRUE")
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute the null, distinct and unparseable counts and maximum length of each source column.

    Identical values are aggregated first, so each is shuffled and parsed only once.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in SOURCE_COLUMNS)
    value_counts = (
        lines.selectExpr(
            f"stack({len(SOURCE_COLUMNS)}, {stack_args}) AS (column_name, text)"
        )
        .groupBy("column_name", "text")
        .agg(F.expr("count(*) AS n"))
    )
    placeholder_rows = ", ".join(
        f"('{name}', string(NULL), 0L)" for name in SOURCE_COLUMNS
    )
    is_unparseable = F.coalesce(
        *(
            F.when(F.expr(f"column_name = '{name}'"), F.isnull(parser("text")))
            for name, parser in _COLUMN_PARSERS.items()
        )
    )
    return (
        value_counts.union(lines.sparkSession.sql(f"VALUES {placeholder_rows}"))
        .withColumn("unreadable", is_unparseable)
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(text IS NULL, n, 0)) AS n_null"),
            F.expr("count(text) AS n_distinct"),
            F.expr("max(length(text)) AS max_length"),
            F.expr("sum(IF(unreadable AND text IS NOT NULL, n, 0)) AS n_unreadable"),
        )
    )
