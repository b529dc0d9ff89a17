import random
import re

import pytest

from deedlake.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_rows, plan_of
from tests.llm import corpus


def brute_force_dedup(rows: list[tuple], percent: int) -> list[tuple]:
    seen_sets, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(corpus.split_words(line)):
                if any(
                    100 * len(words & seen) >= percent * len(words | seen)
                    for seen in seen_sets
                ):
                    removed.append(line_no)
                seen_sets.append(words)
        cleaned = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (doc_id, None if text is None else cleaned, removed)
    return [results[row] for row in rows]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Build documents from variants of short and long lines, with many pairs near any threshold."""
    rng = random.Random(seed)
    base_lines = [
        corpus.prose(rng, n, vocabulary=300)
        for n in (1, 2, 4, 5, 9, 10, 15, 40, 90, 700)
    ]

    def make_variant() -> str:
        words = corpus.apply_random_edits(
            rng, rng.choice(base_lines), rng.choice([0, 0, 1, 1, 2, 5])
        ).split(" ")
        return " ".join(
            rng.sample(words, len(words) - rng.randrange(len(words) // 3 + 1))
        )

    texts = [
        "\n".join(make_variant() for _ in range(rng.randrange(1, 9)))
        for _ in range(120)
    ]
    rows = list(enumerate(texts + corpus.EDGE_CASE_TEXTS))
    return rng.sample(rows, len(rows)) + [
        rows[0],
        rows[50],
        (None, texts[7] + "\n\nnew line"),
    ]


@pytest.mark.parametrize("percent", [80, 55])
def test_line_dedup_matches_brute_force(spark, percent):
    rows = make_near_duplicate_corpus(percent)
    cleaned = remove_repeated_lines(
        corpus.documents(spark, rows), percent=percent, counter_bits=10
    )
    assert_rows(cleaned, brute_force_dedup(rows, percent))


def test_matches_brute_force_above_skew_and_broadcast_limits(spark, limits):
    limits(group_rows=10, broadcast_rows=5)
    rows = make_near_duplicate_corpus(3)
    cleaned = remove_repeated_lines(corpus.documents(spark, rows), counter_bits=10)
    assert_rows(cleaned, brute_force_dedup(rows, 80))


def test_handles_chained_matches_exact_threshold_and_long_lines(spark):
    long_line = " ".join(f"w{n}" for n in range(50_000))
    rows = [
        (1, f"a b c d\n\n{long_line}"),
        # The first line is exactly at the threshold. The last matches only that removed line.
        (2, "a b c d e\n\nA B C D\n\na b c d e f"),
        (3, f"{long_line} more"),
    ]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows), "removed_lines")
    actual = remove_repeated_lines(docs).orderBy("doc_id").collect()
    expected = [(rows[0][1], []), ("\nA B C D\n", [0, 4]), ("", [0])]
    assert [(row.text, row.removed_lines) for row in actual] == expected
    assert corpus.clashing_columns_preserved(actual)


def test_plans_avoid_python_udfs_and_duplicate_word_counts_or_postings(
    spark, monkeypatch
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        checkpointed = original_checkpoint(df)
        plans.append(plan_of(df))
        return checkpointed

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    docs = corpus.documents(spark, [(1, "a b c d\na b c d e")])
    plans.append(plan_of(remove_repeated_lines(docs, counter_bits=10)))
    assert any("ReusedExchange" in plan and "LeftSemi" in plan for plan in plans)
    assert not any(
        re.search(r"Python|Arrow|Subquery .* AS levels", plan) for plan in plans
    )


def test_word_hash_is_reused_for_frequency_token_and_both_bitmaps(spark, monkeypatch):
    plan_lines = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        plan_lines.extend(plan_of(df).splitlines())
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    rows = [(1, " a b  c d\n \t"), (2, "e\td\x0bc\x0cb a a\r\n a b c \n\n")]
    cleaned = remove_repeated_lines(corpus.documents(spark, rows), counter_bits=10)
    assert_rows(cleaned, [(*rows[0], []), (2, " a b c \n\n", [0])])
    hash_lines = {
        line.strip() for line in plan_lines if re.search(r"hash\w*\(lambda", line)
    }
    assert [len(re.findall(r"hash\w*\(lambda", line)) for line in hash_lines] == [1]


def test_empty_input(spark):
    assert remove_repeated_lines(corpus.documents(spark, []), counter_bits=10).isEmpty()
