"""Price outlier detection and robust mean prices per postal code."""

from pyspark.sql import DataFrame

from deedlake.operators.clipping import sigma_clip
from deedlake.operators.joins import lookup_join
from deedlake.operators.quantiles import Quantile, summarise
from deedlake.operators.sales import get_dated_sales, filter_sales
from deedlake.sources.scratch import checkpoint_with_count


def find_iqr_outliers(
    lines: DataFrame, iqr_multiplier: float = 3, min_sales: int = 10
) -> DataFrame:
    """Find sales more than ``iqr_multiplier`` IQRs below Q1 or above Q3 per postal code and year."""
    keys = ["code_postal", "annee"]
    sales, n_sales = checkpoint_with_count(
        get_dated_sales(lines).select("line_id", *keys, "prix_m2")
    )
    metrics = {
        "n": "count(*)",
        "q1": Quantile("prix_m2", 0.25),
        "q3": Quantile("prix_m2", 0.75),
    }
    quartiles = summarise(sales, keys, metrics, size_bound=n_sales).filter(
        f"n >= {min_sales}"
    )
    side_expr = f"""
        CASE WHEN prix_m2 < q1 - {iqr_multiplier} * (q3 - q1) THEN 'low'
             WHEN prix_m2 > q3 + {iqr_multiplier} * (q3 - q1) THEN 'high' END AS side"""
    return (
        lookup_join(sales, quartiles, keys)
        .selectExpr("line_id", *keys, "prix_m2", "q1", "q3", side_expr)
        .filter("side IS NOT NULL")
    )


def compute_sigma_clipped_means(lines: DataFrame, n_sigma: float = 3) -> DataFrame:
    """Compute each postal code's sigma-clipped mean price.

    Sales more than ``n_sigma`` standard deviations from the mean are dropped iteratively.
    """
    return sigma_clip(
        filter_sales(lines), "code_postal", "prix_m2", n_sigma
    ).selectExpr(
        "code_postal",
        "n_values AS n_sales",
        "n_kept",
        "int(n_cuts) AS n_rounds",
        "mean AS clipped_mean",
        "least AS min_kept",
        "most AS max_kept",
    )
