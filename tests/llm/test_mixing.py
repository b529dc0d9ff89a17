import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deedlake.llm import jobs
from deedlake.llm.mixing import mix_sources, explode_copies, allocate_source_targets
from tests.brute_force import group_by
from tests.comparing import assert_rows
from tests.llm import corpus


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 10, 3),
        ("b", 45, 1),
        ("c", 145, 2),
        ("empty", 0, 5),
        ("unweighted", 7, 0),
    ]
    sources = corpus.table(spark, "source string, source_size long, weight long", rows)
    targets = dict(
        allocate_source_targets(sources, 300, 2).select("source", "target").collect()
    )
    assert targets == {"a": 20, "b": 90, "c": 190, "empty": 0, "unweighted": 0}
    targets = dict(
        allocate_source_targets(sources, 999, 2).select("source", "target").collect()
    )
    assert targets == {"a": 20, "b": 90, "c": 290, "empty": 0, "unweighted": 0}


def test_handles_skew_and_source_count_above_broadcast_limit(spark, limits):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 17) AS text",
        "IF(id % 3 = 0, NULL, concat('site', id % 700)) AS source",
    )
    columns = ("doc_id", "source", "size", "source_size", "target", "copies")
    broadcast_result = jobs.training_mix(docs).select(*columns).collect()
    limits(group_rows=100, broadcast_rows=10)
    assert_rows(jobs.training_mix(docs).select(*columns), broadcast_result)

    by_source = group_by(broadcast_result, lambda row: row.source)
    names = [*sorted(filter(None, by_source)), None]
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    remaining_budget = 1.5 * sum(sizes.values())
    for name in sorted(names, key=lambda name: sizes[name] / weights[name]):
        target = min(
            2 * sizes[name],
            remaining_budget / sum(weights.values()) * weights.pop(name),
        )
        remaining_budget -= target
        assert by_source[name][0].target == pytest.approx(target)
        assert (
            abs(sum(row.size * row.copies for row in by_source[name]) - target)
            <= 17 / 2
        )


def test_weights_can_depend_on_source_size(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "'x' AS text", "string(id < 100) AS source"
    )
    mixed = mix_sources(docs, F.sqrt("source_size"), max_copies=3)
    assert_rows(mixed.groupBy("source").sum("copies"), [("true", 250), ("false", 750)])


def test_sampled_size_is_within_half_a_document_of_each_source_target(
    spark, sample_dir
):
    rows = jobs.source_mix(spark, sample_dir).collect()
    texts = dict(corpus.sample_rows(sample_dir, "documents", "doc_id", "text"))
    n_words = {n: len(corpus.split_words(text)) for n, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == n_words
    sources = sorted(group_by(rows, lambda row: row.source).items())
    assert sum(source_rows[0].target for _, source_rows in sources) == pytest.approx(
        1.5 * sum(n_words.values())
    )
    targets_per_weight = set()
    for index, (_, source_rows) in enumerate(sources):
        target, sizes = source_rows[0].target, [row.size for row in source_rows]
        assert source_rows[0].source_size == sum(sizes) >= target / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= max(sizes) / 2
        assert {row.copies - int(target // sum(sizes)) for row in source_rows} <= {0, 1}
        if target < 2 * sum(sizes):
            targets_per_weight.add(round(target / (3, 1, 2)[index % 3], 6))
    assert len(targets_per_weight) == 1


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark, limits):
    limits(group_rows=1000)
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'' AS text", "'hot' AS source"
    )
    options = {"scale": 1.25, "size": F.lit(1), "priority": F.col("doc_id") % 4}
    mixed = (
        mix_sources(docs, {"hot": 1}, **options).select("doc_id", "copies").collect()
    )
    assert Counter(row.copies for row in mixed) == {1: 9000, 2: 3000}
    sampled_by_priority = Counter(row.doc_id % 4 for row in mixed if row.copies == 2)
    assert sampled_by_priority == pytest.approx({1: 500, 2: 1000, 3: 1500}, abs=70)
    repartitioned_mix = mix_sources(docs.repartition(5), {"hot": 1}, **options)
    assert_rows(repartitioned_mix.select("doc_id", "copies"), mixed)


def test_assigns_copy_counts_to_edge_case_rows(spark):
    long_text = corpus.prose(random.Random(1), 99_994)
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (None, long_text, "a"),
        (4, "p q", "unweighted"),
    ]
    rows += [(3, "x y", None)] * 2
    docs = corpus.table(spark, "doc_id long, text string, source string", rows)
    docs = corpus.with_clashing_columns(docs, "size", "copies", "priority", "odds")
    mixed = mix_sources(docs, {"a": 1, "b": 1, None: 1}, scale=2)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 99_994, 2),
        (4, 2, 0),
        (3, 2, 2),
        (3, 2, 2),
    ]
    assert_rows(mixed.select("doc_id", "size", "copies"), expected)
    copies = explode_copies(mixed).collect()
    assert Counter(row.doc_id for row in copies) == {None: 2, 3: 4}
    assert corpus.clashing_columns_preserved(copies)


def test_empty_input(spark):
    docs = corpus.table(spark, "doc_id long, text string, source string", [])
    assert mix_sources(docs, {}).isEmpty()
