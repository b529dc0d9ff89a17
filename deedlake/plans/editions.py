"""Sync the nationwide source lines of every published year with the catalogs.

A *release* is a dataset's file for one title year. The publisher corrects it by listing a new
*edition* under a different URL. The lake stores the lines of exactly one edition per release.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.lake import Lake
from deedlake.operators.joins import checkpoint_lookup, lookup_join, lookup_size
from deedlake.operators.quantiles import median, summarise
from deedlake.operators.sales import is_sale, with_amounts
from deedlake.schemas import SOURCE_COLUMNS, TableSpec
from deedlake.session import run_concurrently
from deedlake.sources.archives import AuditedArchives
from deedlake.sources.scratch import checkpoint_with_metrics

RELEASE_KEYS = ["dataset", "title_year"]

_EDITION_COLUMNS = {"dataset": "string", "title_year": "int", "url": "string"}
# Datasets are hashed into this many partitions per year, so a correction rewrites only one.
_NUM_SHARDS = 8

PUBLISHED_LINES_TABLE = TableSpec(
    name="published_lines",
    columns={
        **_EDITION_COLUMNS,
        "shard": "int",
        **dict.fromkeys(SOURCE_COLUMNS, "string"),
    },
    keys=(),
    partition_by=("title_year", "shard"),
)
# The stored edition is identified from its lines, so empty editions are tracked separately.
_EMPTY_EDITIONS_TABLE = TableSpec(
    "empty_editions", _EDITION_COLUMNS, tuple(RELEASE_KEYS), ("title_year",)
)


def read_stored_editions(lake: Lake) -> DataFrame:
    """Return the ``url`` of the edition stored in the lake for each release."""
    non_empty_editions = (
        lake.table(PUBLISHED_LINES_TABLE).read().select(*_EDITION_COLUMNS).distinct()
    )
    empty_editions = (
        lake.table(_EMPTY_EDITIONS_TABLE)
        .read()
        .join(non_empty_editions, RELEASE_KEYS, "left_anti")
    )
    return non_empty_editions.unionByName(empty_editions)


def sync_editions(
    lake: Lake, entries: DataFrame, archives: DataFrame, run: datetime | str
) -> DataFrame:
    """Load the last listed candidate edition of each release in the catalog ``entries``.

    Returns each release's ``outcome`` and the ``url`` stored after the sync. An edition that is
    missing, unusable or lacks a required column is 'rejected' and changes nothing. One that is
    already stored is 'unchanged' and is not unzipped. Any other is 'added' or 'replaced'. Rejected
    editions and datasets without a candidate are recorded in ``audit/editions``.
    """
    latest_editions, editions_size = checkpoint_lookup(
        entries.filter("is_candidate")
        .groupBy(*RELEASE_KEYS)
        .agg(F.expr("max_by(url, pos) AS url"))
        .join(
            read_stored_editions(lake).toDF(*RELEASE_KEYS, "stored_url"),
            RELEASE_KEYS,
            "left",
        )
    )
    new_editions = latest_editions.filter("NOT url <=> stored_url")
    new_archives = AuditedArchives(
        lookup_join(
            archives, new_editions, ["url"], "left_semi", lookup_rows=editions_size
        )
    )
    archive_statuses = archives.selectExpr("url", "true AS is_present").join(
        new_archives.audit, "url", "left"
    )
    outcomes = latest_editions.join(archive_statuses, "url", "left").selectExpr(
        *latest_editions.columns,
        "n_lines",
        "missing",
        """CASE WHEN is_present IS NULL THEN 'absent'
                WHEN url = stored_url THEN 'ok'
                WHEN missing <> '' THEN 'missing_columns'
                ELSE status END AS reason""",
        """CASE WHEN reason <> 'ok' THEN 'rejected'
                WHEN url = stored_url THEN 'unchanged'
                WHEN stored_url IS NULL THEN 'added'
                ELSE 'replaced' END AS outcome""",
        "outcome IN ('added', 'replaced') AS is_loaded",
    )
    outcomes, metrics = checkpoint_with_metrics(
        outcomes,
        size=lookup_size(outcomes),
        n_loaded="count_if(is_loaded)",
        n_empty="count_if(is_loaded AND n_lines = 0)",
    )
    editions_to_load = outcomes.filter("is_loaded")

    def write_editions() -> None:
        if metrics["n_empty"]:
            lake.table(_EMPTY_EDITIONS_TABLE).upsert(
                editions_to_load.filter("n_lines = 0")
            )
        if metrics["n_loaded"]:
            lines = new_archives.lines(new_archives.sound, keep=["url"])
            edition_lookup = editions_to_load.selectExpr(
                *_EDITION_COLUMNS, f"pmod(hash(dataset), {_NUM_SHARDS}) AS shard"
            )
            edition_lines = lookup_join(
                lines, edition_lookup, ["url"], lookup_rows=metrics["size"]
            )
            lake.table(PUBLISHED_LINES_TABLE).replace_groups(
                edition_lines, editions_to_load.select(*RELEASE_KEYS)
            )

    run_concurrently(
        lake.spark,
        write_editions,
        lambda: _record_edition_sources(lake, entries, outcomes, run),
    )
    return outcomes.selectExpr(
        *RELEASE_KEYS, "outcome", "IF(is_loaded, url, stored_url) AS url"
    )


def with_stored_figures(lake: Lake, releases: DataFrame) -> DataFrame:
    """Add each release's stored line count, sale count and median price per square metre."""
    prices = with_amounts(lake.table(PUBLISHED_LINES_TABLE).read()).selectExpr(
        *RELEASE_KEYS, f"IF({is_sale()}, prix_m2, NULL) AS prix_m2"
    )
    count_exprs = {"n_lines": "count(*)", "n_sales": "count(prix_m2)"}
    metrics = summarise(
        prices, RELEASE_KEYS, {**count_exprs, "median_prix_m2": median("prix_m2")}
    )
    return releases.join(metrics, RELEASE_KEYS, "left").fillna(
        dict.fromkeys(count_exprs, 0)
    )


def _record_edition_sources(
    lake: Lake, entries: DataFrame, outcomes: DataFrame, run: datetime | str
) -> None:
    status_expr = """
        CASE WHEN bool_or(is_candidate) THEN 'ok'
             WHEN count(pos) = 0 THEN 'no_resources'
             ELSE 'no_candidate' END AS status"""
    skipped_datasets = (
        entries.groupBy("dataset").agg(F.expr(status_expr)).filter("status <> 'ok'")
    )
    edition_statuses = outcomes.selectExpr(
        *_EDITION_COLUMNS, "outcome", "reason AS status", "missing"
    )
    lake.record_sources(
        "editions",
        run,
        edition_statuses.unionByName(skipped_datasets, allowMissingColumns=True),
    )
