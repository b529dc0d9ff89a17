"""Street price rankings and fuzzy clustering of street name spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.money import cents
from deedlake.operators.components import connected_components
from deedlake.operators.joins import lookup_join
from deedlake.operators.ordering import top_k
from deedlake.operators.quantiles import median, summarise
from deedlake.operators.sales import (
    filter_valid_streets,
    filter_sales,
    with_postal_code,
)
from deedlake.session import compute_task_count
from deedlake.sources.scratch import checkpoint_with_metrics

_STREET_KEYS = ("code_postal", "street")


def street_rankings(lines: DataFrame, k: int = 20, min_sales: int = 5) -> DataFrame:
    """Return the top ``k`` streets by median price in each postal code.

    Streets with fewer than ``min_sales`` sales are excluded.
    """
    sales = filter_valid_streets(filter_sales(lines)).select(*_STREET_KEYS, "prix_m2")
    street_stats = (
        summarise(
            sales, _STREET_KEYS, {"n_sales": "count(*)", "median": median("prix_m2")}
        )
        .filter(f"n_sales >= {min_sales}")
        .withColumn("prix_m2_median", cents("median"))
    )
    return top_k(
        street_stats, ["code_postal"], "prix_m2_median DESC, street", k
    ).select("code_postal", "position", "street", "n_sales", "prix_m2_median")


def _compute_deletion_digests(streets: DataFrame) -> DataFrame:
    """Compute a 128-bit digest of each street name with the character at ``gap`` deleted.

    A digest is the XOR of the hashes of all (character, position) pairs. Characters before the gap
    keep their position and those after it shift left by one, so two running XORs give all digests
    of a name in linear time. Gap 0 is the unmodified name, represented by a trailing sentinel that
    is never hashed.
    """

    def digest_half_sql(seed: int) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        prefix_xor, suffix_xor = (
            f"nvl(bit_xor(IF(place < n_signs, xxhash64({seed}, sign, {position}), 0)) OVER"
            f" (PARTITION BY node ORDER BY place {direction} {frame}), 0)"
            for position, direction in [("place", "ASC"), ("place - 1", "DESC")]
        )
        return f"{prefix_xor} ^ {suffix_xor} AS half_{seed}"

    return (
        streets.selectExpr("node", "code_postal", "length(street) AS n_signs", "street")
        .selectExpr(
            "* EXCEPT (street)", "posexplode(split(street || '.', '')) AS (place, sign)"
        )
        .selectExpr(
            "node",
            "code_postal",
            "(place + 1) % (n_signs + 1) AS gap",
            digest_half_sql(1),
            digest_half_sql(2),
        )
    )


def _build_single_edit_edges(streets: DataFrame) -> DataFrame:
    """Build edges that connect exactly the streets linked by chains of single-character edits.

    To avoid pairwise comparison, each name is expanded into itself (``gap`` 0) and all its
    single-character deletions. Variants that match at the same gap indicate a substitution, and a
    variant that matches an unmodified name indicates an insertion. Each match gets one edge to a
    hub node. A digest's window size is bounded by the name length times the alphabet size.
    """
    partition_clause = "PARTITION BY code_postal, half_1, half_2"
    insertion_hub = (
        f"min(IF(gap = 0, node, NULL)) OVER ({partition_clause} ORDER BY gap)"
    )
    substitution_hub = (
        f"min(node) OVER ({partition_clause} ORDER BY gap RANGE CURRENT ROW)"
    )
    edges = _compute_deletion_digests(streets).selectExpr(
        "node AS a", f"coalesce({insertion_hub}, {substitution_hub}) AS b"
    )
    return edges.filter("a <> b")


def cluster_street_spellings(lines: DataFrame) -> DataFrame:
    """Cluster spellings linked by single edits and map each to its cluster's most frequent one."""
    # Prefix node ids with the postal code to keep each cluster's edges contiguous.
    streets, metrics = checkpoint_with_metrics(
        filter_valid_streets(with_postal_code(lines))
        .groupBy(*_STREET_KEYS)
        .agg(F.expr("count(*) AS n_lines"))
        .withColumn(
            "node", F.expr("concat(code_postal, monotonically_increasing_id())")
        ),
        n_signs="coalesce(sum(length(street)), 0)",
    )
    # Repartition explicitly: Spark's task sizing cannot anticipate exploding to a row per character.
    repartitioned = streets.repartition(
        compute_task_count(lines.sparkSession, metrics["n_signs"]), "node"
    )
    labels, n_linked = connected_components(_build_single_edit_edges(repartitioned))
    labelled = lookup_join(streets, labels, ["node"], "left", lookup_rows=n_linked)
    clusters = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.expr("min(struct(-n_lines, street)).street AS main_street"),
            F.expr("count(*) AS n_spellings"),
        )
    )
    return lookup_join(
        labelled, clusters, ["component"], "left", lookup_rows=n_linked
    ).selectExpr(
        *_STREET_KEYS,
        "n_lines",
        "coalesce(main_street, street) AS main_street",
        "coalesce(n_spellings, 1) AS n_spellings",
    )
