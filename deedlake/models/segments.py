"""Cluster postal codes into market segments by median price and apartment size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.errors import DeedlakeError
from deedlake.operators.quantiles import median, summarise
from deedlake.operators.sales import filter_sales
from deedlake.sources.scratch import checkpoint_with_metrics

_FEATURES = {"price": "ln(median_prix_m2)", "size": "median_area"}
# Tolerance for how much farther a point may be from its assigned centroid than from the nearest.
_MAX_EXCESS = 0.01
# Effectively no iteration limit; k-means stops when assignments no longer change.
_UNLIMITED = 2**31 - 1


def _build_feature_vectors(lines: DataFrame, min_sales: int) -> tuple[DataFrame, float]:
    """Return medians and a standardised ``point`` per postal code, and the total sum of squares."""
    aggregations = {
        "n": "count(*)",
        "median_prix_m2": median("prix_m2"),
        "median_area": median("area"),
    }
    sales = filter_sales(lines).select("code_postal", "area", "prix_m2")
    zones, stats = checkpoint_with_metrics(
        summarise(sales, ["code_postal"], aggregations)
        .filter(f"n >= {min_sales}")
        .drop("n"),
        n_zones="count(*)",
        **{f"mean_{feature}": f"avg({expr})" for feature, expr in _FEATURES.items()},
        **{
            f"spread_{feature}": f"stddev_pop({expr})"
            for feature, expr in _FEATURES.items()
        },
    )
    z_scores = [
        f"({expr} - {stats[f'mean_{feature}']}D) / {stats[f'spread_{feature}']}D"
        for feature, expr in _FEATURES.items()
        if stats[f"spread_{feature}"]
    ]
    point = F.expr(f"array({', '.join(z_scores or ['0D'])})")
    return zones.withColumn("point", point), stats["n_zones"] * len(z_scores)


def _has_converged(clustered: DataFrame, k: int, max_inertia: float) -> bool:
    """Check for ``k`` clusters within ``max_inertia``, with points assigned to nearest centroids."""
    dims = range(clustered.selectExpr("size(point)").head()[0])
    centroid = F.array(*(F.avg(F.col("point")[dim]) for dim in dims))
    centroids = dict(clustered.groupBy("cluster").agg(centroid).collect())
    if len(centroids) < k:
        return False
    distances = F.array(
        *(
            F.sqrt(sum((F.col("point")[d] - centroids[i][d]) ** 2 for d in dims))
            for i in range(k)
        )
    )
    assigned_dist = distances[F.col("cluster")]
    excess, inertia = clustered.agg(
        F.max(assigned_dist - F.array_min(distances)), F.sum(assigned_dist**2)
    ).head()
    return excess <= _MAX_EXCESS and inertia <= max_inertia


def _run_kmeans(zones: DataFrame, k: int, max_inertia: float, starts: int) -> DataFrame:
    """Add ``cluster`` from the first k-means initialisation that passes the convergence check."""
    vectors = zones.withColumn("features", array_to_vector("point"))
    for seed in range(starts):
        kmeans = KMeans(
            k=k, predictionCol="cluster", tol=0, maxIter=_UNLIMITED, seed=seed
        )
        clustered = kmeans.fit(vectors).transform(vectors)
        if _has_converged(clustered, k, max_inertia):
            return clustered
    raise DeedlakeError(f"None of {starts} starts found {k} compact segments.")


def segment_zones(
    lines: DataFrame,
    k: int = 4,
    min_sales: int = 5,
    max_spread: float = 0.55,
    starts: int = 30,
) -> DataFrame:
    """Assign each postal code a ``segment``, numbered from 1 in ascending order of price.

    ``max_spread`` is the maximum ratio of within-cluster to total variance. If none of the
    ``starts`` initialisations meets it, the job fails rather than return a poor clustering.
    """
    zones, total_sum_squares = _build_feature_vectors(lines, min_sales)
    if zones.select("point").distinct().count() > k:
        clustered = _run_kmeans(zones, k, max_spread * total_sum_squares, starts)
    else:
        clustered = zones.withColumn("cluster", F.col("point"))
    segment_lookup = (
        clustered.groupBy("cluster")
        .agg(
            *(
                F.expr(f"avg({expr}) AS {feature}")
                for feature, expr in _FEATURES.items()
            )
        )
        .selectExpr(
            "posexplode(sort_array(collect_list(struct(price, size, cluster))).cluster)"
        )
        .selectExpr("col AS cluster", "pos + 1 AS segment")
    )
    return clustered.join(F.broadcast(segment_lookup), "cluster").select(
        "code_postal", "median_prix_m2", "median_area", "segment"
    )
