"""Nationwide price metrics by postal code, department, watchlist, room count and price band."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.parsing import extract_department, whole_number
from deedlake.operators.columns import compute_once
from deedlake.operators.figures import (
    MARKET_METRICS,
    summarise_market,
    compute_zone_metrics,
)
from deedlake.operators.joins import checkpoint_lookup, lookup_join, join_summary
from deedlake.operators.quantiles import Quantile, build_histogram, median, summarise
from deedlake.operators.sales import get_dated_sales, filter_sales
from deedlake.schemas import ZONE_FIGURES
from deedlake.sources.scratch import checkpoint_with_count


def compute_national_zone_metrics(lines: DataFrame) -> DataFrame:
    """Compute each postal code's metrics and the ratio of its median to the national median."""
    sales, n_sales = checkpoint_with_count(
        filter_sales(lines).select("code_postal", "area", "prix_m2")
    )
    unrounded_metrics = {"own": median("prix_m2")}
    zones = compute_zone_metrics(
        sales, ["code_postal"], also=unrounded_metrics, size_bound=n_sales
    )
    national_median = summarise(
        sales, [], {"national": median("prix_m2")}, size_bound=n_sales
    )
    return join_summary(zones, national_median, []).selectExpr(
        "code_postal", *ZONE_FIGURES, "own / national AS ratio_to_nation"
    )


def compute_department_metrics(lines: DataFrame) -> DataFrame:
    """Compute market-level metrics per department and sale year.

    Includes the most and least expensive postal codes.
    """
    summary = summarise_market(get_dated_sales(lines), ["dept", "annee"], "code_postal")
    return summary.withColumnsRenamed(
        {"dearest": "code_plus_cher", "cheapest": "code_moins_cher"}
    )


def compute_watchlist_metrics(lines: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute market-level metrics for each watchlist of postal codes. Watchlists may overlap."""
    sales, n_sales = checkpoint_with_count(
        filter_sales(lines).select("code_postal", "area", "prix_m2")
    )
    members, n_members = checkpoint_lookup(
        watchlists.select("market", "code_postal").distinct()
    )
    watchlist_sales = lookup_join(
        sales, members, ["code_postal"], lookup_rows=n_members
    )
    # A sale's postal code has five digits, which bounds the size of collect_set.
    metrics = {**MARKET_METRICS, "n_zones": "size(collect_set(code_postal))"}
    summary = summarise(watchlist_sales, ["market"], metrics, size_bound=n_sales)
    return (
        members.select("market")
        .distinct()
        .join(summary, "market", "left")
        .selectExpr(
            "market",
            "coalesce(n_sales, 0) AS n_sales",
            "coalesce(n_zones, 0L) AS n_zones",
            "median_prix_m2",
            "mean_prix_m2",
            "median_area",
        )
    )


def price_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sale counts, total value and price quartiles by postal code, department and country.

    Each level is reported by year, with ``annee`` 0 representing all years. Prices are binned once
    per postal code and year, and those histograms are merged for the coarser groups.
    """

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        levels_expr = "stack(3, 'country', '', 'dept', dept, 'zone', code_postal) AS (level, place)"
        return (
            df.withColumn("dept", extract_department("code_postal"))
            .selectExpr("*", levels_expr)
            .withColumn("annee", F.expr("explode(array(annee, 0))"))
            .drop("dept", "code_postal")
        )

    sales, n_sales = checkpoint_with_count(
        get_dated_sales(lines).select("code_postal", "annee", "price", "prix_m2")
    )
    base_histograms = build_histogram(
        sales, ["code_postal", "annee"], "prix_m2", "sum(price) AS price"
    )
    metrics = {
        "n_sales": "sum(n)",
        "total_price": "sum(price)",
        "q1": Quantile("prix_m2", 0.25),
        "median": median("prix_m2"),
        "q3": Quantile("prix_m2", 0.75),
    }
    return summarise(
        expand_grouping_sets(sales.withColumn("n", F.lit(1))),
        ["level", "place", "annee"],
        metrics,
        size_bound=n_sales,
        histograms=expand_grouping_sets(base_histograms),
    )


def room_price_table(lines: DataFrame, room_cap: int = 5) -> DataFrame:
    """Pivot each postal code's median price by rooms, with one column for ``room_cap`` or more."""
    sales = compute_once(
        filter_sales(lines), rooms=whole_number("nombre_pieces_principales")
    )
    bucketed_sales = sales.filter("rooms >= 1").selectExpr(
        "code_postal", f"least(rooms, {room_cap}) AS rooms", "prix_m2"
    )
    room_summary = summarise(
        bucketed_sales,
        ["code_postal", "rooms"],
        {"n_sales": "count(*)", "median": median("prix_m2")},
    )
    pivot_cols = {n: f"rooms_{n}" for n in range(1, room_cap)} | {
        room_cap: f"rooms_{room_cap}_plus"
    }
    return room_summary.groupBy("code_postal").agg(
        F.expr("sum(n_sales) AS n_sales"),
        *(
            F.expr(f"max(IF(rooms = {n}, median, NULL)) AS {name}")
            for n, name in pivot_cols.items()
        ),
    )


def price_histogram(lines: DataFrame, bin_width: int = 500) -> DataFrame:
    """Count sales per department, year and price bin, with each bin's share and cumulative share."""
    dept_year_window = "PARTITION BY dept, annee"
    total_expr = f"sum(n_sales) OVER ({dept_year_window})"
    return (
        get_dated_sales(lines)
        .groupBy(
            "dept",
            "annee",
            F.expr(f"floor(prix_m2 / {bin_width}) * {bin_width} AS band_start"),
        )
        .agg(F.expr("count(*) AS n_sales"))
        .selectExpr(
            "*",
            f"n_sales / {total_expr} AS share",
            f"sum(n_sales) OVER ({dept_year_window} ORDER BY band_start) / {total_expr} AS cumulative_share",
        )
    )
