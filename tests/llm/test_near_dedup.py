import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from deedlake.llm.minmax_hash import MinMaxHash
from deedlake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_rows
from tests.llm import corpus


def shingles(text: str | None, width: int) -> set[tuple]:
    words = corpus.split_words(
        "".join(c.lower() if c.isascii() else c for c in text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    group_ids = list(range(len(shingle_sets)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and group_ids[i] != group_ids[j] and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(shingle_sets))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build duplicates, a near-threshold cluster and chain, and texts that share only a prefix."""
    rng = random.Random(5)
    base_text, passage, long_text = (corpus.prose(rng, n) for n in (120, 80, 40_000))
    edit_chain = itertools.accumulate(
        range(12), lambda t, _: corpus.apply_random_edits(rng, t, 1), initial=passage
    )
    texts = [
        corpus.apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(90)
    ] + list(edit_chain)
    texts += [f"{passage} {corpus.prose(rng, rng.randrange(5, 60))}" for _ in range(40)]
    texts += [
        long_text,
        corpus.apply_random_edits(rng, long_text, 300),
        "ONE",
        "a b",
        "A\tb",
        "É",
        "é",
    ]
    texts += corpus.EDGE_CASE_TEXTS * 2
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("is_hot", [False, True])
def test_near_duplicate_groups_match_brute_force(spark, limits, is_hot):
    if is_hot:
        limits(group_rows=40, broadcast_rows=5)
    texts = make_near_duplicate_texts()
    actual = find_near_duplicate_groups(corpus.documents(spark, enumerate(texts)))
    assert_rows(actual, brute_force_dedup(texts, 5))


def test_keeps_one_row_per_group_with_duplicate_ids_and_texts(spark):
    rows = [(2, "a b"), (2, "a b"), (3, "A B"), (3, "c"), (None, "c")]
    rows += (unmatched_rows := [(None, "d"), (4, ""), (5, "")])
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, rows), "digest", "first"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert corpus.clashing_columns_preserved(deduped.collect())
    assert_rows(
        deduped.select("doc_id", "text"), [(2, "a b"), (3, "c"), *unmatched_rows]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).isEmpty()


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    texts = pa.array(["a b c d", "c d e f"])
    estimates = []
    for seed in range(3000):
        hasher = MinMaxHash(shingle_words=1, permutations=12, seed=seed)
        left, right = map(hasher.extremes, hasher.hashed_sets(texts))
        estimates.append(np.mean(left == right))
    minhash_variance = (1 / 3) * (2 / 3) / 24
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.var(estimates) < 0.9 * minhash_variance
