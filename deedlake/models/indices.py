"""Least-squares price models, fitted from statistics that support map-side aggregation."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.analytics.deeds import find_resales
from deedlake.functions.parsing import extract_department
from deedlake.operators.sales import get_dated_sales

# Log area and time are treated as collinear when 1 - r^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_hedonic_model(
    lines: DataFrame, origin: str = "2021-01-01", min_sales: int = 30
) -> DataFrame:
    """Regress ln(price per square metre) on ln(area) and time in years, by OLS per department.

    With two regressors the normal equations have a closed-form solution in the covariances.
    Departments with too few sales or no unique solution are excluded.
    """
    moments = (
        get_dated_sales(lines)
        .selectExpr(
            "dept",
            "ln(prix_m2) AS y",
            "ln(area) AS a",
            f"datediff(sale_date, DATE '{origin}') / 365.25D AS t",
        )
        .groupBy("dept")
        .agg(
            F.expr("count(*) AS n_sales"),
            *(F.expr(f"avg({v}) AS mean_{v}") for v in "yat"),
            *(
                F.expr(f"covar_pop({u}, {v}) AS s_{u}{v}")
                for u, v in "aa at tt ay ty yy".split()
            ),
        )
        .withColumn("determinant", F.expr("s_aa * s_tt - s_at * s_at"))
        .where(
            f"n_sales >= {min_sales} AND determinant > {_COLLINEARITY_TOLERANCE} * s_aa * s_tt"
        )
    )
    return moments.selectExpr(
        "*",
        "(s_ay * s_tt - s_ty * s_at) / determinant AS area_effect",
        "(s_ty * s_aa - s_ay * s_at) / determinant AS yearly_trend",
    ).selectExpr(
        "dept",
        "n_sales",
        "mean_y - area_effect * mean_a - yearly_trend * mean_t AS intercept",
        "area_effect",
        "yearly_trend",
        "sqrt(greatest(s_yy - area_effect * s_ay - yearly_trend * s_ty, 0)) AS rmse",
    )


def _quarter_number(date_expr: str) -> str:
    return f"year({date_expr}) * 4 + quarter({date_expr}) - 1"


def _solve_index(links: pd.DataFrame) -> pd.DataFrame:
    """Solve one department's normal equations: the graph Laplacian of resale-linked quarters."""
    quarters, endpoints = np.unique(
        links[["bought", "sold"]].to_numpy().ravel(), return_inverse=True
    )
    buy_idx, sell_idx = endpoints.reshape(-1, 2).T
    weights = np.zeros((len(quarters), len(quarters)))
    weights[buy_idx, sell_idx] = weights[sell_idx, buy_idx] = links["n_pairs"]
    n_pairs = weights.sum(axis=1)
    net_log_growth = np.zeros(len(quarters))
    np.add.at(net_log_growth, sell_idx, links["log_growth"])
    np.subtract.at(net_log_growth, buy_idx, links["log_growth"])

    reachable = np.arange(len(quarters)) == 0
    while (frontier := weights[reachable].any(axis=0) & ~reachable).any():
        reachable |= frontier

    free_idx = np.flatnonzero(reachable)[1:]
    laplacian = np.diag(n_pairs) - weights
    log_index = np.zeros(len(quarters))
    log_index[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_log_growth[free_idx]
    )
    return pd.DataFrame(
        {
            "dept": links["dept"].iloc[0],
            "annee": quarters // 4,
            "quarter": quarters % 4 + 1,
            "n_pairs": n_pairs.astype(np.int64),
            "price_index": 100 * np.exp(log_index),
        }
    )[reachable]


def fit_repeat_sales_index(lines: DataFrame) -> DataFrame:
    """Fit a quarterly repeat-sales index per department, with base 100 in its first quarter.

    Uses the regression of Bailey, Muth and Nourse (1963). Resales are pre-aggregated by quarter
    pair, so each task's work is bounded by the number of quarters rather than the number of sales.
    """
    return (
        find_resales(lines)
        .withColumn("dept", extract_department("code_postal"))
        .selectExpr(
            "dept",
            f"{_quarter_number('date_sub(sale_date, days_held)')} AS bought",
            f"{_quarter_number('sale_date')} AS sold",
            "price_ratio",
        )
        .where("bought < sold")
        .groupBy("dept", "bought", "sold")
        .agg(
            F.expr("count(*) AS n_pairs"), F.expr("sum(ln(price_ratio)) AS log_growth")
        )
        .groupBy("dept")
        .applyInPandas(
            _solve_index,
            "dept string, annee int, quarter int, n_pairs bigint, price_index double",
        )
    )
