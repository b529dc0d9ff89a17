import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedlake.llm.maxscore import ShardIndex, quantize, top_inner_products
from tests.comparing import assert_rows
from tests.llm import corpus

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
VECTORS = st.dictionaries(st.integers(0, 6), st.integers(-4, 4))


def brute_force_top_k(
    query_id: int, query: dict, rows: list[tuple[int, dict]], k: int
) -> list[tuple]:
    candidates = [(n, row) for n, row in rows if n != query_id]
    scored = [
        (n, sum(w * row.get(t, 0) for t, w in query.items())) for n, row in candidates
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


def to_sparse_rows(rows: list[tuple[int, dict]]) -> list[tuple]:
    return [(n, list(vector), list(vector.values())) for n, vector in rows]


def build_shard_index(rows: list[tuple[int, dict]]) -> ShardIndex:
    ids, terms, weights = zip(*to_sparse_rows(rows), strict=True)
    list_arrays = (
        pa.array(column, pa.list_(pa.int64())) for column in (terms, weights)
    )
    return ShardIndex(
        pa.table([pa.array(ids), *list_arrays], ["vec_id", "terms", "weights"])
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    VECTORS,
    st.lists(st.tuples(st.integers(0, 30), VECTORS), min_size=1),
    st.integers(1, 4),
)
def test_shard_search_matches_brute_force_with_ties_and_negative_weights(
    query, rows, k
):
    actual = build_shard_index(rows).search(3, list(query), list(query.values()), k)
    assert actual == brute_force_top_k(3, query, rows, k)


def test_search_skips_most_postings_of_frequent_low_weight_term():
    rows = [
        (n, {0: 1 + n % 3} | ({1: 50 + n} if n % 100 == 0 else {})) for n in range(5000)
    ]
    index = build_shard_index(rows)
    assert index.search(-1, [0, 1], [1, 1], 5) == brute_force_top_k(
        -1, {0: 1, 1: 1}, rows, 5
    )
    assert index.n_read < 200


def test_search_raises_if_scores_could_overflow():
    with pytest.raises(OverflowError):
        build_shard_index([(1, {0: 2**40})]).search(0, [0], [2**40], 1)


def test_top_k_across_shards_and_blocks_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (n, {t: rng.randint(-3, 3) for t in rng.sample(range(12), n % 7)})
        for n in range(300)
    ]
    rows += [*rows[:20], (500, dict.fromkeys(range(20_000), 1))]
    queries = rows[::10]
    invalid_rows = [
        (None, [1], [9]),
        (600, None, None),
        (601, [1], [None]),
        (602, [1, 2], [9]),
    ]
    actual = top_inner_products(
        corpus.table(
            spark, SPARSE_VECTOR_SCHEMA, to_sparse_rows(queries) + invalid_rows
        ),
        corpus.with_clashing_columns(
            corpus.table(
                spark, SPARSE_VECTOR_SCHEMA, to_sparse_rows(rows) + invalid_rows
            ),
            "shard",
        ),
        k=6,
        shard_postings=5000,
        block_postings=9000,
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in queries
        for rank, hit in enumerate(brute_force_top_k(query_id, query, rows, 6), 1)
    ]
    assert_rows(actual, expected)


def test_excludes_vectors_with_null_or_non_finite_components(spark):
    rows = enumerate([[0.5, -0.001], [1.0], None, [None], [math.nan], [-math.inf], []])
    vectors = quantize(
        corpus.table(spark, "vec_id long, v array<float>", rows), F.col("v"), 1024
    )
    assert_rows(
        vectors.select("vec_id", "weights"), [(0, [512, -2]), (1, [1024]), (6, [])]
    )
    actual = top_inner_products(vectors.filter("vec_id = 0"), vectors)
    assert_rows(actual, [(0, 1, 1, 512 * 1024), (0, 2, 6, 0)])


def test_empty_input(spark):
    empty_df = corpus.table(spark, SPARSE_VECTOR_SCHEMA, [])
    assert top_inner_products(empty_df, empty_df).isEmpty()
