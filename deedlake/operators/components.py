"""Connected components by iterative graph contraction.

Each pass splits the edges into range partitions of bounded size, and every task merges the nodes
connected within its partition. The merged nodes form a smaller graph for the next pass. Graphs
whose nearby nodes have ids that sort close together converge in a pass or two. Any other graph
still shrinks by a constant factor per pass in expectation, because each node takes the label with
the lowest hash among its locally connected nodes (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.operators.joins import lookup_join
from deedlake.session import max_group_rows
from deedlake.sources.scratch import checkpoint_with_count


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the component labels and node count for the undirected edges ``(a, b)``.

    The result has one row per ``node``; ``component`` is the id of one of its component's nodes.
    """
    edges, n_edges = checkpoint_with_count(edges.select("a", "b"))
    return _label_components(edges, n_edges, depth=0)


def _label_components(
    edges: DataFrame, n_edges: int, depth: int
) -> tuple[DataFrame, int]:
    n_partitions = max(1, math.ceil(n_edges / max_group_rows(edges.sparkSession)))
    id_type = edges.schema["a"].dataType.simpleString()
    partitioned = (
        edges.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    labels, n_nodes = checkpoint_with_count(
        partitioned.selectExpr(
            "*", f"xxhash64({depth}, a) AS hash_a", f"xxhash64({depth}, b) AS hash_b"
        )
        .mapInPandas(_merge_range, f"node {id_type}, component {id_type}, hash bigint")
        .groupBy("node")
        .agg(F.expr("min_by(component, hash) AS component"))
    )
    if n_partitions == 1:
        return labels, n_nodes

    for endpoint in ("a", "b"):
        endpoint_labels = labels.toDF(endpoint, f"merged_{endpoint}")
        edges = lookup_join(edges, endpoint_labels, [endpoint], lookup_rows=n_nodes)
    cross_edges, n_cross_edges = checkpoint_with_count(
        edges.where("merged_a <> merged_b")
        .selectExpr(
            "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
        )
        .distinct()
    )
    if not n_cross_edges:
        return labels, n_nodes

    coarse_labels, n_coarse_nodes = _label_components(
        cross_edges, n_cross_edges, depth + 1
    )
    coarse_labels = coarse_labels.toDF("component", "coarser")
    relabelled = lookup_join(
        labels, coarse_labels, ["component"], "left", lookup_rows=n_coarse_nodes
    )
    return checkpoint_with_count(
        relabelled.selectExpr("node", "coalesce(coarser, component) AS component")
    )


def _merge_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node in one partition with the lowest-hash node connected to it."""
    if not (frames := list(batches)):
        return
    edges = pd.concat(frames)
    endpoints = pd.concat([edges["a"], edges["b"]]).to_numpy()
    hashes = pd.concat([edges["hash_a"], edges["hash_b"]]).to_numpy()

    # Nodes are indexed by ascending hash, so the lowest index in a component is its label.
    hash_order = np.argsort(hashes, kind="stable")
    node_idx = np.empty(len(endpoints), dtype=np.int64)
    node_idx[hash_order], nodes = pd.factorize(endpoints[hash_order])
    node_hashes = np.empty(len(nodes), dtype=np.int64)
    node_hashes[node_idx] = hashes

    a, b = np.split(node_idx, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame(
        {"node": nodes, "component": nodes[root], "hash": node_hashes[root]}
    )
