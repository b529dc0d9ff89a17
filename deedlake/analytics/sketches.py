"""Approximate aggregations using bounded-size sketches, and deterministic stratified sampling."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlake.functions.parsing import extract_department
from deedlake.functions.text import fold_streets
from deedlake.operators.joins import lookup_join
from deedlake.operators.ordering import top_k
from deedlake.operators.sales import (
    ADDRESS_COLUMNS,
    POSTAL_CODES,
    filter_full_addresses,
    filter_valid_dates,
    get_dated_sales,
    filter_sales,
    with_postal_code,
)
from deedlake.schemas import PERIOD_COLUMNS, TableSpec
from deedlake.sources.scratch import checkpoint

SUMMARY_TABLE = TableSpec(
    name="price_summaries",
    columns={
        "code_postal": "string",
        "annee": "int",
        "mois": "int",
        "buckets": "map<int,bigint>",
    },
    keys=("code_postal", *PERIOD_COLUMNS),
    partition_by=("annee",),
)

# Every scan task builds a partial sketch for a hot key. Pre-aggregating by shard avoids merging
# all of them in a single task.
_SHARD_EXPR = "spark_partition_id() DIV 500 AS shard"

# Bucket boundaries grow by 1.5%, so a bucket's midpoint is within 0.75% of any value in it.
_BUCKET_RATIO = 1.015


def estimate_price_quantiles(lines: DataFrame, k: int = 8192) -> DataFrame:
    """Estimate p10, p50 and p90 prices per postal code and overall ('all') in a single pass.

    A KLL sketch of size ``k`` is exact for up to ``k`` sales. Above that, the default size gives
    a rank error below 0.05% with 99% confidence.
    """
    percentiles_sql = "kll_sketch_get_quantile_double(sketch, array(0.1D, 0.5D, 0.9D))"
    return (
        filter_sales(lines)
        .selectExpr("code_postal", "prix_m2", _SHARD_EXPR)
        .groupBy("code_postal", "shard")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"kll_sketch_agg_double(prix_m2, {k}) AS sketch"),
        )
        .withColumn("place", F.expr("explode(array(code_postal, 'all'))"))
        .groupBy("place")
        .agg(
            F.expr("sum(n) AS n_sales"),
            F.expr(f"kll_merge_agg_double(sketch, {k}) AS sketch"),
        )
        .withColumn("p", F.expr(percentiles_sql))
        .selectExpr("place", "n_sales", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90")
    )


def build_price_summaries(lines: DataFrame) -> DataFrame:
    """Build a log-scale price histogram per postal code and sale month, mergeable by addition.

    Prices from 100 to 100,000 euros need fewer than 500 buckets, regardless of the number of sales
    (Masson, Rim and Lee, "DDSketch", 2019).
    """
    keys = SUMMARY_TABLE.keys
    return (
        get_dated_sales(lines)
        .groupBy(*keys, F.expr(f"int(floor(log({_BUCKET_RATIO}D, prix_m2))) AS bucket"))
        .count()
        .groupBy(*keys)
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(bucket, count)))) AS buckets"
            )
        )
    )


def estimate_medians_from_summaries(summaries: DataFrame) -> DataFrame:
    """Compute the sale count and approximate median per department and year from summaries."""
    partition_clause = "PARTITION BY dept, annee"
    return (
        summaries.selectExpr("code_postal", "annee", "explode(buckets) AS (bucket, n)")
        .groupBy(extract_department("code_postal").alias("dept"), "annee", "bucket")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause}) AS n_sales",
            f"sum(n) OVER ({partition_clause} ORDER BY bucket) AS through",
        )
        .filter("2 * through >= n_sales AND 2 * (through - n) < n_sales")
        .selectExpr(
            "dept",
            "annee",
            "n_sales",
            f"pow({_BUCKET_RATIO}D, bucket + 0.5D) AS median_estimate",
        )
    )


def estimate_distinct_addresses(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct addresses per department and year.

    Rows with ``annee`` 0 cover all years. The theta sketch retains the 2**14 lowest hashes, so it
    is exact up to that many addresses and has a standard error of 0.8% above that. Row order and
    duplicates do not affect the estimate.
    """
    return (
        filter_full_addresses(filter_valid_dates(with_postal_code(lines)))
        .withColumn("dept", extract_department("code_postal"))
        .selectExpr(
            "dept",
            "annee",
            f"xxhash64({', '.join(ADDRESS_COLUMNS)}) AS address",
            _SHARD_EXPR,
        )
        .groupBy("dept", "annee", "shard")
        .agg(F.expr("count(*) AS n"), F.expr("theta_sketch_agg(address, 14) AS sketch"))
        .withColumn("annee", F.expr("explode(array(annee, 0))"))
        .groupBy("dept", "annee")
        .agg(
            F.expr("sum(n) AS n_lines"),
            F.expr("theta_sketch_estimate(theta_union_agg(sketch, 14)) AS n_addresses"),
        )
    )


def find_frequent_streets(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all streets with at least ``min_share`` of the lines (Misra-Gries heavy hitters).

    Streets below 75% of that threshold are never returned. Each task keeps a fixed number of
    counters, so the long tail of streets is never shuffled. Counts are underestimated by at most
    ``min_share / 4`` of all lines (Agarwal et al., "Mergeable summaries", 2012).
    """
    keys = ["code_postal", "street"]
    n_counters = round(4 / min_share)

    def count_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"code_postal": pa.string(), "street": pa.string(), "n": pa.int64()}
        )
        counters, n_seen = schema.empty_table(), 0
        for batch in batches:
            ones = np.ones(len(batch), dtype=np.int64)
            rows = pa.table(
                [batch[0], fold_streets(batch[1]), ones], schema=schema
            ).drop_null()
            n_seen += len(rows)
            grouped = pa.concat_tables([counters, rows]).group_by(
                keys, use_threads=False
            )
            sums = grouped.aggregate([("n", "sum")])
            counts = sums["n_sum"].to_numpy()
            if len(counts) > n_counters:
                counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
            decremented = pa.table([*sums.select(keys), counts], schema=schema)
            counters = decremented.filter(pc.field("n") > 0)
        # Emit the residual count in a row with a null street, so the total stays exact.
        residual = [{"n": n_seen - int(counters["n"].to_numpy().sum())}]
        yield from counters.to_batches()
        yield pa.RecordBatch.from_pylist(residual, schema)

    counters = checkpoint(
        with_postal_code(lines)
        .select("code_postal", "adresse_nom_voie")
        .mapInArrow(count_heavy_hitters, "code_postal string, street string, n bigint")
    )
    return (
        counters.filter("street IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr("sum(n) AS n_lines"))
        .withColumn("n_total", counters.selectExpr("sum(n)").scalar())
        .filter(f"n_lines >= {0.75 * min_share}D * n_total")
    )


def draw_stratified_sample(
    lines: DataFrame, per_zone: int = 20, seed: int = 1
) -> DataFrame:
    """Uniformly sample up to ``per_zone`` sales per postal code and add sampling weights.

    Rows are ranked by a hash of ``line_id``, so the sample is independent of row order and retries.
    """
    sales = checkpoint(filter_sales(lines).select("line_id", "code_postal", "prix_m2"))
    sampled = top_k(
        sales.withColumn("lot", F.expr(f"xxhash64({seed}, line_id)")),
        ["code_postal"],
        "lot, line_id",
        per_zone,
    )
    stratum_sizes = sales.groupBy("code_postal").count()
    return lookup_join(
        sampled, stratum_sizes, ["code_postal"], lookup_rows=POSTAL_CODES
    ).selectExpr(
        "line_id",
        "code_postal",
        "prix_m2",
        f"count / least(count, {per_zone}) AS weight",
    )
