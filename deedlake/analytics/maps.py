"""Spatial analyses: price grids, expensive areas, comparable sales and coordinate imputation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.text import street
from deedlake.operators.components import connected_components
from deedlake.operators.joins import checkpoint_lookup, lookup_join
from deedlake.operators.neighbours import find_nearest_earlier
from deedlake.operators.quantiles import median, quantile_of_sorted, summarise
from deedlake.operators.sales import (
    ADDRESS_COLUMNS,
    IS_LOCATED,
    POSTAL_CODES,
    filter_valid_dates,
    filter_valid_coordinates,
    filter_sales,
    with_coordinates,
    with_postal_code,
)
from deedlake.sources.scratch import checkpoint, checkpoint_with_count

_CELL_KEYS = ("cell_x", "cell_y")
# Location key columns for each level, from most to least precise.
_LOCATION_KEY_LEVELS = (ADDRESS_COLUMNS, ("code_postal", "street"), ("code_postal",))


def _grid_cell_exprs(size_expr: str) -> list[str]:
    """Return SQL expressions mapping ``lon`` and ``lat`` to cells of ``size_expr`` microdegrees."""
    return [
        f"int(floor(rint(lon * 1e6) / {size_expr})) AS cell_x",
        f"int(floor(rint(lat * 1e6) / {size_expr})) AS cell_y",
    ]


def price_grid(
    lines: DataFrame, cell_sizes: Sequence[int] = (2000, 20_000, 200_000)
) -> DataFrame:
    """Compute the count and median price of geolocated sales per grid cell, for each cell size."""
    sales, n_sales = checkpoint_with_count(
        filter_valid_coordinates(filter_sales(lines)).select("lon", "lat", "prix_m2")
    )
    cell_size_col = F.expr(f"explode(array({', '.join(map(str, cell_sizes))}))")
    gridded_sales = sales.withColumn("cell_size", cell_size_col).selectExpr(
        "*", *_grid_cell_exprs("cell_size")
    )
    metrics = {"n_sales": "count(*)", "median_prix_m2": median("prix_m2")}
    return summarise(
        gridded_sales, ["cell_size", *_CELL_KEYS], metrics, size_bound=n_sales
    )


def _find_expensive_cells(lines: DataFrame, cell_size: int) -> DataFrame:
    """Return the grid cells where most sales are above their own postal code's median."""
    sales, n_sales = checkpoint_with_count(
        with_coordinates(filter_sales(lines)).select(
            "code_postal", "lon", "lat", "prix_m2"
        )
    )
    medians = summarise(
        sales, ["code_postal"], {"usual": median("prix_m2")}, size_bound=n_sales
    )
    return (
        lookup_join(
            sales.filter(IS_LOCATED), medians, ["code_postal"], lookup_rows=POSTAL_CODES
        )
        .groupBy(*map(F.expr, _grid_cell_exprs(str(cell_size))))
        .agg(
            F.expr("count(*) AS n_sales"),
            F.expr("count_if(prix_m2 > usual) AS n_above"),
        )
        .filter("2 * n_above > n_sales")
        .drop("n_above")
    )


def cluster_expensive_cells(lines: DataFrame, cell_size: int = 2000) -> DataFrame:
    """Cluster expensive cells into connected components, linking cells sharing a side or corner."""
    # Encode each cell as a single node id that sorts like (cell_x, cell_y).
    x_stride = 2**32
    cells = checkpoint(
        _find_expensive_cells(lines, cell_size).withColumn(
            "node", F.expr(f"cell_x * {x_stride}L + cell_y")
        )
    )
    forward_neighbours = ", ".join(
        f"node + {offset}L" for offset in (1, x_stride - 1, x_stride, x_stride + 1)
    )
    edges = cells.selectExpr(
        "node AS a", f"explode(array({forward_neighbours})) AS b"
    ).join(cells.selectExpr("node AS b"), "b", "left_semi")
    labels, n_linked = connected_components(edges)
    labelled = lookup_join(cells, labels, ["node"], "left", lookup_rows=n_linked)
    clusters = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.expr("min(cell_x) AS cluster_x"),
            F.expr("min_by(cell_y, node) AS cluster_y"),
            F.expr("count(*) AS cluster_cells"),
        )
    )
    return lookup_join(
        labelled, clusters, ["component"], "left", lookup_rows=n_linked
    ).selectExpr(
        *_CELL_KEYS,
        "n_sales",
        "coalesce(cluster_x, cell_x) AS cluster_x",
        "coalesce(cluster_y, cell_y) AS cluster_y",
        "coalesce(cluster_cells, 1) AS cluster_cells",
    )


def find_comparable_sales(
    lines: DataFrame, k: int = 5, radius_m: int = 200, lookback_days: int = 365
) -> DataFrame:
    """Summarise the ``k`` nearest comparables of each sale with a valid date and coordinates.

    Comparables are sales within ``radius_m`` metres in the preceding ``lookback_days`` days.
    """
    sales = filter_valid_coordinates(
        filter_valid_dates(filter_sales(lines))
    ).selectExpr(
        "line_id AS id", "lon", "lat", "unix_date(sale_date) AS day", "prix_m2 AS value"
    )
    return (
        find_nearest_earlier(sales, k, radius_m, lookback_days)
        .withColumn("prices", F.expr("sort_array(neighbours.value)"))
        .selectExpr(
            "id AS line_id",
            "size(neighbours) AS n_comparables",
            "try_element_at(neighbours, 1).id AS nearest_line_id",
            "try_element_at(neighbours, -1).distance AS farthest_m",
            f"{quantile_of_sorted('prices', 0.5)} AS median_prix_m2",
        )
    )


def _with_location_key(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Select ``keys`` and ``columns``, dropping rows with any null key since they cannot match."""
    return df.select(*keys, *columns).dropna(subset=keys)


def _with_median_coordinates(
    unlocated: DataFrame, located: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the median ``longitude`` and ``latitude`` of matching ``located`` rows, if any."""
    # Assign surrogate keys so the aggregation groups on one integer rather than on strings.
    locations, n_locations = checkpoint_lookup(
        _with_location_key(unlocated, keys)
        .distinct()
        .withColumn("place", F.monotonically_increasing_id())
    )
    matched = lookup_join(
        _with_location_key(located, keys, "lon", "lat"),
        locations,
        keys,
        lookup_rows=n_locations,
    )
    median_coords = summarise(
        matched.select("place", "lon", "lat"),
        ["place"],
        {"longitude": median("lon"), "latitude": median("lat")},
    )
    keyed = lookup_join(unlocated, locations, keys, "left", lookup_rows=n_locations)
    return lookup_join(
        keyed, median_coords, ["place"], "left", lookup_rows=n_locations
    ).drop("place")


def impute_coordinates(lines: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates with the median of located lines at the same address.

    Falls back to the street if the address has no located lines, then to the postal code. Medians
    are computed only for locations that still have lines to impute.
    """
    parsed_lines = checkpoint(
        with_coordinates(with_postal_code(lines))
        .withColumn("street", street("adresse_nom_voie"))
        .select("line_id", *ADDRESS_COLUMNS, "lon", "lat")
    )
    unlocated, located = parsed_lines.filter(f"NOT {IS_LOCATED}"), parsed_lines.filter(
        IS_LOCATED
    )
    imputed_dfs = []
    for level, keys in enumerate(_LOCATION_KEY_LEVELS, 1):
        joined = checkpoint(
            _with_median_coordinates(unlocated.select("line_id", *keys), located, keys)
        )
        joined = joined.withColumn("level", F.lit(level))
        imputed_dfs.append(joined.filter("longitude IS NOT NULL"))
        unlocated = joined.filter("longitude IS NULL")

    candidate_expr = "IF(longitude IS NULL, NULL, struct(level, longitude, latitude))"
    candidate_dfs = [
        df.selectExpr("line_id", f"{candidate_expr} AS offer")
        for df in (*imputed_dfs, unlocated)
    ]
    return (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("line_id")
        .agg(F.expr("min(offer) AS best"))
        .selectExpr(
            "line_id",
            "coalesce(elt(best.level, 'address', 'street', 'postal_code'), 'none') AS filled_from",
            "best.longitude",
            "best.latitude",
        )
    )
