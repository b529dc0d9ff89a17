"""Near-duplicate detection using locality-sensitive hashing (LSH) of min-max hash signatures.

Documents with identical shingle sets are first deduplicated into one node. Nodes that share an LSH
bucket are candidates, and an edge is added once exact Jaccard similarity verifies the pair. Bucket
sizes are not capped, but all-pairs comparison within a group is avoided:

1. Each node is compared with the most central node in each of its buckets. This connects nearly
   all of a group at a cost linear in its size.
2. Only *outsiders*, the nodes not yet in their bucket's largest group, are compared with the rest.
3. If a bucket has many outsiders, as in a cluster of heavily edited copies, its nodes are instead
   joined on their rarest shingles, using an exact prefix filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.llm.batches import map_column
from deedlake.llm.documents import MAX_ID, join_annotations, document_key
from deedlake.llm.minmax_hash import SIGNATURE_SCHEMA, MinMaxHash
from deedlake.operators.components import connected_components
from deedlake.operators.joins import lookup_join
from deedlake.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

_FEW_OUTSIDERS = 8


def find_near_duplicate_groups(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its smallest document id, and that document is kept.
    A text shorter than a shingle counts as one shingle. Null and empty texts have no shingles and
    never match. A component's id is null only if all its document ids are null. Duplicate rows get
    the same result, and other columns are ignored.
    """
    canonical_id = F.col("first.id")
    component_id = F.when(canonical_id < MAX_ID, canonical_id).otherwise(
        F.col("doc_id")
    )
    return _with_canonical_document(docs, hasher).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc.id") == canonical_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the canonical row of each near-duplicate group in ``docs``, unchanged.

    Exactly one row is kept per group, even if ids or entire rows are duplicated.
    """
    duplicate_keys = checkpoint(
        _with_canonical_document(docs, hasher)
        .groupBy("doc", (F.col("doc") == F.col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs, _ = join_annotations(docs, duplicate_keys.select("doc"), "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays").select("doc")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    duplicate_rows, annotation_col = join_annotations(
        docs, repeated_canonical_keys, "inner"
    )
    return unique_docs.union(
        duplicate_rows.dropDuplicates([annotation_col]).drop(annotation_col)
    )


def _with_canonical_document(docs: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Return each row's key (``doc``) and the key of its group's canonical document (``first``)."""
    texts = docs.select("doc_id", "text")
    signature = map_column(hasher.sign, F.col("text"), SIGNATURE_SCHEMA).alias(
        "signature"
    )
    signatures = checkpoint(
        texts.select("doc_id", document_key().alias("doc"), signature).select(
            "doc_id", "doc", "signature.*"
        )
    )
    nodes = checkpoint(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("n_rows"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "buckets", "sketch")
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    grouped = checkpoint(
        _assign_groups(nodes, _find_duplicate_edges(texts, nodes, hasher))
        .filter("linked OR n_rows > 1")
        .select("digest", "doc", "group")
    )
    canonical_keys = grouped.groupBy("group").agg(F.min("doc").alias("first"))
    canonical_by_digest = lookup_join(grouped, canonical_keys, ["group"]).select(
        "digest", "first"
    )
    joined = lookup_join(
        signatures.drop("buckets", "sketch"), canonical_by_digest, ["digest"], "left"
    )
    return joined.withColumn("first", F.coalesce("first", "doc"))


def _assign_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``group`` to each node's connected component and ``linked`` to whether it has an edge."""
    components, n_nodes = connected_components(edges)
    labelled = lookup_join(df, components, ["node"], "left", lookup_rows=n_nodes)
    new_columns = {
        "group": F.coalesce("component", "node"),
        "linked": F.isnotnull("component"),
    }
    return labelled.withColumns(new_columns).drop("component")


def _find_duplicate_edges(
    texts: DataFrame, nodes: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to connect all near duplicates that share a bucket."""
    members, centrality = _find_shared_buckets(nodes)
    joined, annotation_col = join_annotations(
        texts, nodes.join(centrality, "node").select("doc", "node"), "inner"
    )
    node_texts = checkpoint(
        joined.select(f"{annotation_col}.node", "text").dropDuplicates(["node"])
    )

    ungrouped = members.withColumn("group", F.col("node"))
    same_bucket = "a.bucket = b.bucket"
    pairs = _find_candidate_pairs(
        ungrouped.filter("node = leader"), ungrouped, same_bucket, hasher
    )
    leader_edges = _verify_pairs(pairs, node_texts, hasher)

    non_leaders = checkpoint(
        _assign_groups(members.filter("node <> leader"), leader_edges)
    )
    group_sizes = non_leaders.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, group)).group AS largest"),
        F.expr("sum(count) - max(count) AS n_outsiders"),
    )
    non_leaders, metrics = checkpoint_with_metrics(
        lookup_join(
            non_leaders, bucket_stats.filter("n_outsiders > 0"), ["bucket"]
        ).selectExpr(
            "*",
            "group <> largest AS is_outsider",
            f"n_outsiders > {_FEW_OUTSIDERS} AS is_crowded",
        ),
        n_crowded="count_if(is_crowded)",
    )
    pairwise_members = non_leaders.filter("NOT is_crowded")
    pairs = _find_candidate_pairs(
        pairwise_members.filter("is_outsider"), pairwise_members, same_bucket, hasher
    )
    if metrics["n_crowded"]:
        pairs = pairs.union(
            _find_rare_shingle_candidates(
                non_leaders.filter("is_crowded"), node_texts, hasher
            )
        )
    return leader_edges.union(_verify_pairs(pairs, node_texts, hasher))


def _find_shared_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of multi-node buckets with their ``leader``, and each member's centrality.

    The leader is the node with the largest total bucket size, which distinguishes an original from
    its copies.
    """
    node_buckets = nodes.select(
        "node", "n_shingles", "sketch", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    members = checkpoint(lookup_join(node_buckets, bucket_sizes, ["bucket"]))
    centrality, n_nodes = checkpoint_with_count(
        members.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
    leaders = (
        lookup_join(members, centrality, ["node"], lookup_rows=n_nodes)
        .groupBy("bucket")
        .agg(F.expr("max(struct(centrality, node)).node AS leader"))
    )
    return lookup_join(members.drop("count"), leaders, ["bucket"]), centrality


def _find_rare_shingle_candidates(
    members: DataFrame, node_texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Prefix-filter ``members`` for candidate pairs involving an outsider, with no false negatives.

    With shingles sorted rarest first, two near duplicates must share one that has a long enough
    suffix in both sets. A node with many unique shingles has no such shingle and yields no pairs.
    """
    nodes = members.groupBy("node", "group", "n_shingles", "sketch").agg(
        F.bool_or("is_outsider").alias("is_outsider")
    )
    shingle_sets = map_column(hasher.shingle_lists, F.col("text"), "array<long>").alias(
        "shingles"
    )
    member_texts = lookup_join(node_texts, nodes.select("node"), ["node"])
    node_shingles = checkpoint(member_texts.select("node", shingle_sets))
    shingles = node_shingles.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    suffix_length = (
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS n_left"
    )
    postings = checkpoint(
        lookup_join(shingles, shared_shingles, ["shingle"])
        .selectExpr("node", "shingle", suffix_length)
        .join(nodes, "node")
        .filter(f"100L * n_left >= {hasher.percent} * n_shingles")
    )

    overlap_condition = (
        f"{100 + hasher.percent}L * {{}} >= {hasher.percent} * ({{}} + {{}})".format
    )
    min_set_sizes = postings.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest")
    )
    postings = lookup_join(postings, min_set_sizes, ["shingle"])
    postings = postings.filter(overlap_condition("n_left", "n_shingles", "smallest"))
    positional_filter = overlap_condition(
        "least(a.n_left, b.n_left)", "a.n_shingles", "b.n_shingles"
    )
    join_condition = f"a.shingle = b.shingle AND {positional_filter}"
    return _find_candidate_pairs(
        postings.filter("is_outsider"), postings, join_condition, hasher
    )


def _find_candidate_pairs(
    probes: DataFrame, members: DataFrame, join_condition: str, hasher: MinMaxHash
) -> DataFrame:
    """Return cross-group node pairs that match ``join_condition`` and have similar sizes and sketches."""
    hamming_distance = " + ".join(
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(hasher.sketch_longs)
    )
    is_candidate = F.expr(f"""{join_condition} AND a.group <> b.group
        AND 100 * least(a.n_shingles, b.n_shingles)
            >= {hasher.percent} * greatest(a.n_shingles, b.n_shingles)
        AND {hamming_distance} <= {hasher.max_differing_bits}""")
    # Both sides of these joins are reshuffled, which lets Spark split a skewed bucket or node.
    pairs = probes.alias("a").join(members.alias("b").hint("merge"), is_candidate)
    return pairs.selectExpr(
        "least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b"
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    pairs_with_texts = (
        pairs.distinct()
        .join(node_texts.toDF("b", "text_b").hint("merge"), "b")
        .join(node_texts.toDF("a", "text_a").hint("merge"), "a")
    )
    is_match = map_column(hasher.confirm, F.struct("text_a", "text_b"), "boolean")
    return checkpoint(
        pairs_with_texts.withColumn("alike", is_match).filter("alike").select("a", "b")
    )
