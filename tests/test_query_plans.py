"""Check query plans for predicate pushdown, column pruning, and unnecessary Python UDFs or shuffles."""

import re

import pytest
from deedlake.operators.sales import (
    filter_full_addresses,
    get_market_sales,
    filter_sales,
    cast_to_transactions,
)
from deedlake.sources.archives import AuditedArchives
from deedlake.sources.inputs import read_archives, read_lines
from deedlake.sources.raw_zone import prepare_for_landing
from tests.comparing import plan_of


@pytest.fixture
def lines(spark, messy_dir):
    return read_lines(spark, messy_dir)


def test_cleaning_pushes_down_filters_and_prunes_to_six_columns(lines):
    plan = plan_of(get_market_sales(lines).select("code_postal", "prix_m2"))
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    for predicate in (
        "code_departement,75",
        "type_local,Appartement",
        "nature_mutation,Vente",
    ):
        assert f"EqualTo({predicate})" in pushed_filters
    assert re.search("ReadSchema: .*", plan)[0].count(":string") == 6
    assert "Python" not in plan


def test_filters_do_not_reevaluate_parsing_expressions(lines):
    plan = plan_of(filter_full_addresses(filter_sales(lines)))
    assert not [
        line for line in plan.splitlines() if "Condition" in line and "RLIKE" in line
    ]
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


def test_landing_and_casting_avoid_python_udfs_and_shuffles(lines):
    for df in (
        prepare_for_landing(lines, "2026", ["75", "92"]),
        cast_to_transactions(lines),
    ):
        assert not re.search("Exchange|Python", plan_of(df))


def test_only_oversized_archives_are_rebalanced(spark, messy_dir, limits):
    usable_url = AuditedArchives(read_archives(spark, messy_dir)).usable.head().url
    archives = AuditedArchives(
        read_archives(spark, messy_dir).filter(f"url = '{usable_url}'")
    )
    assert "REBALANCE" not in plan_of(archives.lines(archives.usable))
    limits(group_rows=5)
    assert "REBALANCE" in plan_of(archives.lines(archives.usable))
