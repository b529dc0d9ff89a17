"""Exact top-k inner-product search with MaxScore (Turtle and Flood, 1995).

Rows are partitioned into shards of bounded size, and each shard is searched with blocks of queries.
Within a shard, query terms whose upper bounds sum to less than the current k-th best score are
*non-essential*: no row can reach the top k on those terms alone. Only the postings of essential
terms are traversed; non-essential terms are probed for the remaining candidates. Each shard emits
its local top k, and the results are merged.

Vectors are sparse, with signed integer weights. A dense vector has one term per dimension.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.batches import lengths_to_offsets
from deedlake.operators.ordering import top_k
from deedlake.sources.scratch import checkpoint_with_metrics

_HIT_COLUMNS = ("query_no", "query_id", "vec_id", "score")
_SEEDS_PER_HIT = 4


def quantize(vectors: DataFrame, components: Column, scale: int) -> DataFrame:
    """Convert dense ``components`` to ``terms`` and integer ``weights`` of floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = components.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return vectors.filter(is_finite).select(
        "vec_id",
        F.transform(values, lambda _, dimension: dimension.cast("long")).alias("terms"),
        F.transform(values, lambda x: F.floor(scale * x)).alias("weights"),
    )


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    *,
    shard_postings: int = 1 << 20,
    block_postings: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need a ``vec_id``, an array of distinct long ``terms`` and their long
    ``weights``. Other columns are ignored, as are vectors with any null in these three. Rows with
    the query's own id are excluded. A row with no shared terms scores 0, and ties go to the smaller
    id. Duplicate rows are separate candidates, and duplicate queries are ranked separately.
    Raises an error if the weights are large enough that a score could overflow a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    rows, n_shards = _partition_vectors(rows, "shard", shard_postings)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    queries, n_blocks = _partition_vectors(
        queries, "block", block_postings, math.ceil(n_cores / n_shards)
    )

    def replicate_and_group(df: DataFrame, col_name: str, n_copies: int):
        replicated = df.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return replicated.repartition(n_shards * n_blocks, "shard", "block").groupBy(
            "shard", "block"
        )

    hits = (
        replicate_and_group(rows, "block", n_blocks)
        .cogroup(replicate_and_group(queries, "shard", n_shards))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        )
    )
    top_hits = top_k(hits, ["query_no"], "score DESC, vec_id", k)
    return top_hits.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _partition_vectors(
    vectors: DataFrame, col_name: str, group_size: int, min_groups: int = 1
) -> tuple[DataFrame, int]:
    """Number valid vectors and hash-partition them into groups of about ``group_size`` terms."""
    valid_vectors = vectors.select("vec_id", "terms", "weights").filter(
        """vec_id IS NOT NULL AND size(terms) = size(weights)
        AND NOT exists(concat(terms, weights), value -> value IS NULL)"""
    )
    numbered, metrics = checkpoint_with_metrics(
        valid_vectors.withColumn("number", F.monotonically_increasing_id()),
        postings="coalesce(sum(size(terms) + 1), 0)",
    )
    n_groups = max(min_groups, math.ceil(metrics["postings"] / group_size))
    return (
        numbered.withColumn(col_name, F.pmod(F.hash("number"), F.lit(n_groups))),
        n_groups,
    )


def _search_shard(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    hits = []
    if rows.num_rows and queries.num_rows:
        search = partial(ShardIndex(rows).search, k=k)
        for query in queries.to_pylist():
            query_hits = search(query["vec_id"], query["terms"], query["weights"])
            hits += [(query["number"], query["vec_id"], *hit) for hit in query_hits]
    columns = np.array(hits, dtype=np.int64).reshape(-1, len(_HIT_COLUMNS)).T
    return pa.table(dict(zip(_HIT_COLUMNS, columns, strict=True)))


class ShardIndex:
    """An inverted index for one shard, with each term's minimum and maximum weight.

    ``n_read`` counts the postings that searches have traversed or probed.
    """

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        terms, weights = (rows[name].combine_chunks() for name in ("terms", "weights"))
        all_terms = terms.flatten().to_numpy()
        term_order = np.argsort(all_terms, kind="stable")
        self._ids = rows["vec_id"].to_numpy()
        self._rows = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy())[
            term_order
        ]
        self._weights = weights.flatten().to_numpy().astype(np.int64)[term_order]
        vocabulary, lengths = np.unique(all_terms, return_counts=True)
        offsets = lengths_to_offsets(lengths)
        self._lists = dict(
            zip(vocabulary.tolist(), range(len(vocabulary)), strict=True)
        )
        self._starts = offsets.tolist()
        self._least = np.minimum.reduceat(self._weights, offsets[:-1]).tolist()
        self._greatest = np.maximum.reduceat(self._weights, offsets[:-1]).tolist()
        self.n_read = 0

    def search(
        self, query_id: int, terms: list[int], weights: list[int], k: int
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` rows."""
        pending = self._by_rising_bound(terms, weights)
        remaining_bound = total_bound = sum(bound for bound, _, _ in pending)
        candidates = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(self._ids), dtype=np.int64)

        # The highest-bound terms identify likely top rows, whose full scores set the threshold.
        threshold = -math.inf
        while pending and remaining_bound >= threshold:
            bound, posting_list, weight = pending.pop()
            self._traverse(posting_list, weight, scores)
            remaining_bound -= bound
            if (
                threshold == -math.inf
                and 3 * remaining_bound <= 2 * total_bound
                and len(candidates) >= k
            ):
                threshold = self._threshold(candidates, scores, pending, k)

        scores = scores[candidates]
        while True:
            can_reach_threshold = scores + remaining_bound >= threshold
            candidates = candidates[can_reach_threshold]
            scores = scores[can_reach_threshold]
            if not pending:
                break
            bound, posting_list, weight = pending.pop()
            scores += weight * self._probe(posting_list, candidates)
            remaining_bound -= bound
        top_idx = np.argsort(-scores, kind="stable")[:k]
        return list(
            zip(
                self._ids[candidates[top_idx]].tolist(),
                scores[top_idx].tolist(),
                strict=True,
            )
        )

    def _by_rising_bound(
        self, terms: list[int], weights: list[int]
    ) -> list[tuple[int, int, int]]:
        """Return (upper bound, posting list, weight) per indexed query term, sorted ascending."""
        term_bounds, max_abs_score = [], 0
        for term, weight in zip(terms, weights, strict=True):
            if weight and (posting_list := self._lists.get(term)) is not None:
                extrema = (
                    weight * self._least[posting_list],
                    weight * self._greatest[posting_list],
                )
                term_bounds.append((max(0, *extrema), posting_list, weight))
                max_abs_score += max(map(abs, extrema))
        if max_abs_score >= 2**63:
            raise OverflowError(
                "A score may not fit in a long; scale the weights down."
            )
        return sorted(term_bounds)

    def _threshold(
        self, candidates: np.ndarray, scores: np.ndarray, pending: list, k: int
    ) -> int:
        """Return the k-th best full score among the rows with the highest partial scores."""
        n_seeds = min(_SEEDS_PER_HIT * k, len(candidates))
        seeds = candidates[np.argpartition(scores[candidates], -n_seeds)[-n_seeds:]]
        term_scores = (
            weight * self._probe(posting_list, seeds)
            for _, posting_list, weight in pending
        )
        return int(np.sort(sum(term_scores, scores[seeds]))[-k])

    def _postings(self, posting_list: int) -> tuple[np.ndarray | None, np.ndarray]:
        """Return a posting list's row indices (None if it covers every row) and weights."""
        span = slice(*self._starts[posting_list : posting_list + 2])
        is_dense = span.stop - span.start == len(self._ids)
        return None if is_dense else self._rows[span], self._weights[span]

    def _traverse(self, posting_list: int, weight: int, scores: np.ndarray) -> None:
        rows, weights = self._postings(posting_list)
        scores[slice(None) if rows is None else rows] += weight * weights
        self.n_read += len(weights)

    def _probe(self, posting_list: int, candidates: np.ndarray) -> np.ndarray:
        rows, weights = self._postings(posting_list)
        self.n_read += len(candidates)
        if rows is None:
            return weights[candidates]
        positions = np.minimum(np.searchsorted(rows, candidates), len(rows) - 1)
        return np.where(rows[positions] == candidates, weights[positions], 0)
