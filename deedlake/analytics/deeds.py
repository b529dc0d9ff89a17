"""Analyses of duplicate lines, multi-lot deeds, resales and changes between dataset releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.market import APARTMENT_SALES, SaleRules
from deedlake.operators.joins import checkpoint_lookup, lookup_join
from deedlake.operators.ordering import top_k
from deedlake.operators.quantiles import median, summarise
from deedlake.operators.sales import (
    ADDRESS_COLUMNS,
    filter_full_addresses,
    filter_valid_dates,
    filter_sale_candidates,
    build_sale_conditions,
    filter_sales,
    with_amounts,
)
from deedlake.schemas import REQUIRED_COLUMNS, SOURCE_COLUMNS
from deedlake.sources.archives import AuditedArchives
from deedlake.sources.catalogs import resources
from deedlake.sources.scratch import checkpoint

_RELEASE_KEYS = ("dataset", "title_year")


def repeated_line_impact(lines: DataFrame) -> DataFrame:
    """Compute each postal code's sale count and median price before and after deduplication."""
    line_counts = (
        filter_sale_candidates(lines)
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.expr("count(*) AS copies"))
    )
    distinct_sales = filter_sales(line_counts).selectExpr(
        "code_postal", "copies", "prix_m2 AS once"
    )
    # Rescan the source for all lines: exploding the counts would put a hot key in a single task.
    all_sales = filter_sales(lines).select("code_postal", "prix_m2")
    metrics = {
        "n_sales": "count(prix_m2)",
        "n_distinct": "count(once)",
        "max_copies": "max(copies)",
        "median_all": median("prix_m2"),
        "median_distinct": median("once"),
    }
    return summarise(
        all_sales.unionByName(distinct_sales, allowMissingColumns=True),
        ["code_postal"],
        metrics,
    )


def aggregate_deeds(lines: DataFrame, rules: SaleRules = APARTMENT_SALES) -> DataFrame:
    """Group lines into deeds by date, price and address, and divide price by total apartment area.

    Every line repeats its deed's full price, so per-line prices per square metre are overstated
    for multi-lot deeds.
    """
    conditions = build_sale_conditions(rules)
    distinct_lines = (
        lines.filter(conditions["nature"])
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.expr("min(line_id) AS line_id"))
    )
    is_apartment = f"{conditions['type']} AND area > 0"
    return (
        filter_full_addresses(
            filter_valid_dates(with_amounts(distinct_lines).filter(conditions["price"]))
        )
        .groupBy(*ADDRESS_COLUMNS, "sale_date", "price")
        .agg(
            F.expr("min(line_id) AS first_line_id"),
            F.expr("count(*) AS n_lines"),
            F.expr(f"count_if({is_apartment}) AS n_flats"),
            F.expr(f"sum(IF({is_apartment}, area, NULL)) AS flat_area"),
        )
        .filter("n_flats > 0")
        .selectExpr(
            "first_line_id",
            "code_postal",
            "sale_date",
            "price",
            "n_lines",
            "n_flats",
            "flat_area",
            "price / flat_area AS prix_m2",
        )
    )


def find_resales(lines: DataFrame) -> DataFrame:
    """Match each resale to the previous sale of the same dwelling, keyed by address and area.

    Sales are first deduplicated to one per dwelling and day, so each window partition is bounded
    by the number of days regardless of duplicate lines.
    """
    dwelling_keys = [*ADDRESS_COLUMNS, "area"]
    dwelling_window = f"PARTITION BY {', '.join(dwelling_keys)} ORDER BY sale_date"
    return (
        filter_full_addresses(filter_valid_dates(filter_sales(lines)))
        .groupBy(*dwelling_keys, "sale_date")
        .agg(
            F.expr("min(line_id) AS line_id"), F.expr("min_by(price, line_id) AS price")
        )
        .withColumn(
            "before",
            F.expr(f"lag(struct(line_id, sale_date, price)) OVER ({dwelling_window})"),
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "line_id",
            "before.line_id AS previous_line_id",
            "code_postal",
            "sale_date",
            "datediff(sale_date, before.sale_date) AS days_held",
            "price / before.price AS price_ratio",
        )
    )


def _find_multi_edition_urls(catalogs: DataFrame) -> DataFrame:
    """Return URLs and their last catalog positions where a dataset and title year has several."""
    candidate_urls = (
        resources(catalogs)
        .filter("is_candidate")
        .groupBy(*_RELEASE_KEYS, "url")
        .agg(F.expr("max(pos) AS last_place"))
    )
    # Each window partition is bounded by the size of one catalog.
    n_urls = F.expr(f"count(*) OVER (PARTITION BY {', '.join(_RELEASE_KEYS)})")
    return candidate_urls.withColumn("n_urls", n_urls).filter("n_urls > 1")


def _get_last_two_editions(
    candidate_urls: DataFrame, valid_archives: DataFrame
) -> DataFrame:
    """Return the last two editions for each dataset and title year that has at least two.

    The ``old`` and ``new`` columns are (n_lines, url) structs.
    """
    editions = lookup_join(
        candidate_urls, valid_archives.select("url", "n_lines"), ["url"]
    )
    return (
        top_k(editions, _RELEASE_KEYS, "last_place DESC", 2)
        .groupBy(*_RELEASE_KEYS)
        .agg(
            F.expr("max(IF(position = 2, struct(n_lines, url), NULL)) AS old"),
            F.expr("max(IF(position = 1, struct(n_lines, url), NULL)) AS new"),
        )
        .filter("old IS NOT NULL")
    )


def diff_releases(catalogs: DataFrame, archives: DataFrame) -> DataFrame:
    """Count lines kept, added and removed between the last two editions of each year's file.

    Each distinct pair of archives is compared once, by looking up the lines of the shorter in the
    longer. This avoids replicating a large archive that is shared by many datasets.
    """
    candidate_urls, n_urls = checkpoint_lookup(_find_multi_edition_urls(catalogs))
    candidate_archives = lookup_join(
        archives, candidate_urls, ["url"], "left_semi", lookup_rows=n_urls
    )
    audited = AuditedArchives(candidate_archives)
    releases, n_releases = checkpoint_lookup(
        _get_last_two_editions(candidate_urls, audited.sound).selectExpr(
            "*", "least(old, new).url AS shorter", "greatest(old, new).url AS longer"
        )
    )
    release_urls = releases.selectExpr(
        "explode(array(shorter, longer)) AS url"
    ).distinct()
    line_counts = checkpoint(
        audited.lines(
            audited.sound.join(release_urls, "url", "left_semi"),
            REQUIRED_COLUMNS,
            keep=["url"],
        )
        .groupBy("url", F.expr(f"struct({', '.join(REQUIRED_COLUMNS)}) AS line"))
        .count()
    )
    url_pairs = releases.select("shorter", "longer").distinct()
    probe_lines = lookup_join(
        line_counts.toDF("shorter", "line", "in_shorter"),
        url_pairs,
        ["shorter"],
        lookup_rows=n_releases,
    )
    overlap_counts = (
        probe_lines.join(
            line_counts.toDF("longer", "line", "in_longer"), ["longer", "line"]
        )
        .groupBy("shorter", "longer")
        .agg(F.expr("sum(least(in_shorter, in_longer)) AS n_kept"))
    )
    return (
        releases.join(overlap_counts, ["shorter", "longer"], "left")
        .fillna({"n_kept": 0})
        .selectExpr(
            "dataset",
            "title_year",
            "old.url AS old_url",
            "new.url AS new_url",
            "n_kept",
            "new.n_lines - n_kept AS n_added",
            "old.n_lines - n_kept AS n_removed",
        )
    )
