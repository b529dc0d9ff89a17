import itertools

import pytest
from pyspark.sql import functions as F

from deedlake.operators.joins import lookup_join, salted_join, join_summary
from deedlake.operators.ordering import with_running_total, with_running_totals, top_k
from tests.comparing import assert_rows, plan_of


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows are duplicates with key 0."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 50 END AS key"
    return spark.range(0, 3000, numPartitions=20).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(40).selectExpr("id % 30 AS key", "id AS value")


@pytest.fixture
def plain_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, limits, how):
    limits(30, broadcast_rows=5)
    assert_rows(
        salted_join(facts, lookup, ["key"], how),
        facts.join(lookup, "key", how).collect(),
    )


@pytest.mark.usefixtures("plain_shuffles")
def test_lookup_join_broadcasts_only_within_row_limit(facts, lookup, limits):
    limits(100, broadcast_rows=40)
    assert "SortMergeJoin" not in plan_of(lookup_join(facts, lookup, ["key"]))

    limits(100, broadcast_rows=39)
    joined_df = lookup_join(facts, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert "SortMergeJoin" in plan_of(joined_df)
    assert len({row.task for row in joined_df.collect() if row.key == 0}) > 2


def test_single_row_summaries_are_combined_without_join(spark):
    combined_df = join_summary(
        spark.sql("SELECT 1 AS a"), spark.range(3).selectExpr("sum(id) AS b"), []
    )
    assert_rows(combined_df, [(1, 3)])
    assert "Join" not in plan_of(combined_df)


def test_top_k_applies_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], "id DESC", 2
    )
    assert_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "Partial" in plan_of(top_df)


def test_running_total_spans_range_partitions_and_includes_ties(spark, limits):
    limits(20)
    df = spark.range(500).selectExpr("id DIV 2 AS turn", "id AS value").repartition(5)
    totals = list(itertools.accumulate(range(500)))
    expected = [(value // 2, value, totals[value | 1]) for value in range(500)]
    assert_rows(with_running_total(df, ["turn"], "value", "total"), expected)


def test_multiple_running_totals_share_range_partitions(spark, limits):
    limits(10)
    totals_df = with_running_totals(
        spark.range(200), ["id"], {"number": "1", "through": "id"}
    )
    assert_rows(totals_df, [(n, n + 1, n * (n + 1) // 2) for n in range(200)])
