"""Compute anomaly scores for sales relative to typical sales in the same postal code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.parsing import whole_number
from deedlake.operators.joins import lookup_join, join_summary
from deedlake.operators.sales import (
    IS_LOCATED,
    POSTAL_CODES,
    filter_sales,
    with_coordinates,
    with_sale_date,
)
from deedlake.sources.scratch import checkpoint

# Feature name -> (SQL expression, minimum standard deviation). The minimum stops tiny differences
# from producing huge z-scores in postal codes with near-zero variance.
_FEATURES = {
    "price": ("ln(prix_m2)", 0.05),
    "size": ("ln(area)", 0.05),
    "rooms": ("IF(rooms >= 0, ln(area / greatest(rooms, 0.5)), NULL)", 0.1),
    "timing": ("signum(delay) * log1p(abs(delay) / 30)", 0.25),
    "east": (f"IF({IS_LOCATED}, lon, NULL)", 0.002),
    "north": (f"IF({IS_LOCATED}, lat, NULL)", 0.002),
}
_FACTORS = {
    "price": "abs(price)",
    "size": "abs(size)",
    "rooms": "abs(rooms)",
    "place": "hypot(east, north)",
    "timing": "abs(timing)",
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _compute_quartiles(sales: DataFrame) -> DataFrame:
    """Compute each feature's count and quartiles per postal code, and nationally under code ''.

    Quartiles come from histograms whose bin width is a tenth of the feature's minimum standard
    deviation. Histograms merge exactly, so the scores do not depend on partitioning.
    """
    stack_args = ", ".join(
        f"'{name}', {name}, {min_std / 10}D" for name, (_, min_std) in _FEATURES.items()
    )
    window = "PARTITION BY code_postal, trait"
    quartiles = ", ".join(
        f"min(IF(share >= {p}, value, NULL))" for p in (0.25, 0.5, 0.75)
    )
    return (
        sales.selectExpr(
            "code_postal",
            f"stack({len(_FEATURES)}, {stack_args}) AS (trait, value, step)",
        )
        .filter("value IS NOT NULL")
        .groupBy("code_postal", "trait", F.expr("rint(value / step) * step AS value"))
        .count()
        .withColumn("code_postal", F.expr("explode(array(code_postal, ''))"))
        .groupBy("code_postal", "trait", "value")
        .agg(F.expr("sum(count) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({window} ORDER BY value) / sum(n) OVER ({window}) AS share",
        )
        .groupBy("code_postal", "trait")
        .agg(F.expr("sum(n) AS n"), F.expr(f"array({quartiles}) AS quartiles"))
    )


def _compute_baselines(sales: DataFrame, min_sales: int) -> DataFrame:
    """Return feature quartiles per postal code, falling back to national ones for small samples."""
    baselines = checkpoint(
        _compute_quartiles(sales)
        .groupBy("code_postal")
        .pivot("trait", list(_FEATURES))
        .agg(F.expr(f"max(IF(n >= {min_sales} OR code_postal = '', quartiles, NULL))"))
    )
    national_baseline = baselines.filter("code_postal = ''").selectExpr(
        "struct(*) AS country"
    )
    return join_summary(
        baselines.filter("code_postal <> ''"), national_baseline, []
    ).selectExpr(
        "code_postal",
        *(
            f"coalesce({feature}, country.{feature}) AS usual_{feature}"
            for feature in _FEATURES
        ),
    )


def score_sales(lines: DataFrame, min_sales: int = 20) -> DataFrame:
    """Compute an anomaly score for each sale; higher scores are more anomalous.

    Each factor is a distance from the postal code's median in robust standard deviations: price
    per square metre, area, area per room, location, and delay between sale and publication. A
    factor with missing or invalid input is null and contributes nothing. ``score`` is the Euclidean
    norm of the five factors, around 2 for a typical sale, and ``main_factor`` names the largest.
    """
    sales = checkpoint(
        with_coordinates(with_sale_date(filter_sales(lines)))
        .withColumns(
            {
                "rooms": whole_number("nombre_pieces_principales"),
                "delay": F.expr("datediff(date(created_at), sale_date)"),
            }
        )
        .selectExpr(
            *("line_id", "code_postal", "prix_m2"),
            *(f"{expr} AS {feature}" for feature, (expr, _) in _FEATURES.items()),
        )
    )
    z_scores = [
        f"({feature} - usual_{feature}[1])"
        f" / greatest((usual_{feature}[2] - usual_{feature}[0]) / {_NORMAL_IQR}, {min_std}) AS {feature}"
        for feature, (_, min_std) in _FEATURES.items()
    ]
    sum_squares = " + ".join(
        f"coalesce({factor}_score * {factor}_score, 0)" for factor in _FACTORS
    )
    factor_structs = ", ".join(
        f"struct({factor}_score AS z, '{factor}' AS name)" for factor in _FACTORS
    )
    sale_cols = ("line_id", "code_postal", "prix_m2")
    return (
        lookup_join(
            sales,
            _compute_baselines(sales, min_sales),
            ["code_postal"],
            lookup_rows=POSTAL_CODES,
        )
        .selectExpr(*sale_cols, *z_scores)
        .selectExpr(
            *sale_cols,
            *(f"{expr} AS {factor}_score" for factor, expr in _FACTORS.items()),
        )
        .selectExpr(
            "*",
            f"sqrt({sum_squares}) AS score",
            f"greatest({factor_structs}).name AS main_factor",
        )
    )
