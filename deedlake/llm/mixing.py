"""Mix sources to target weights using full copies and Pareto order sampling.

A source whose target is 1.3 times its size contributes every document once, plus a sample for the
remainder. Each document is ranked by random odds divided by its inclusion odds, and the lowest
ranks are selected until the quota is filled (Rosén, "On sampling with probability proportional to
size", 1997). Unlike Bernoulli sampling, this fixes the sample size in advance.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.documents import (
    join_annotations,
    document_key,
    create_local_dataframe,
    words,
)
from deedlake.operators.joins import lookup_join, lookup_size
from deedlake.operators.ordering import with_running_total, with_running_totals
from deedlake.sources.scratch import checkpoint, checkpoint_with_metrics

Weights = Mapping[str | None, float] | Column

# Decimal sums are exact. With doubles, summation order could change a rank between runs.
_WEIGHT_TYPE = "decimal(28, 12)"
_PRIORITY_TYPE = "decimal(24, 6)"


def allocate_source_targets(
    sources: DataFrame, total: float, max_copies: int
) -> DataFrame:
    """Add ``target``, each source's share of ``total``, given its ``source_size`` and ``weight``.

    Each source is capped at ``max_copies`` times its size, and the excess is redistributed until
    none exceeds its cap. Each iteration collects only two sums, regardless of the source count.
    """
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    share, prev_weight = F.lit(0.0), math.inf
    while True:
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(share >= cap, cap).otherwise(0)),
            F.sum(F.when(share < cap, weight)),
        ).first()
        if not uncapped_weight or uncapped_weight >= prev_weight:
            return sources.withColumn("target", F.least(share, cap))
        share = (total - capped_size) * weight.cast("double") / float(uncapped_weight)
        prev_weight = uncapped_weight


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document go into a mix of ``scale`` times the corpus size.

    Also adds ``size``, and the ``source_size`` and ``target`` of the document's ``source``; null
    is treated as a regular source. ``weights`` maps sources to weights, or is an expression over
    ``source``, ``source_size`` and ``source_no`` (1-based, in code point order, nulls last).
    Sources without a positive weight get no copies. There may be as many sources as documents.

    ``size`` defaults to the word count; a size of 1 gives samples with a fixed document count.
    Inclusion probability is proportional to ``priority``, which may reference ``size`` and
    defaults to its logarithm, so short documents are sampled less often than long ones. A null or
    zero priority ranks last.

    Results are deterministic, and each source is within half a document of its target. Documents
    with null or zero size get no copies. Duplicate rows all count; they share a random value, so
    they are sampled together.
    """
    size = F.size(words(F.col("text"))) if size is None else size
    priority = F.log1p("size") if priority is None else priority
    docs = docs.withColumn("size", F.coalesce(size.cast("long"), F.lit(0)))
    priority = _clamp_min(priority, 1e-100).alias("priority")
    odds = _random_odds(seed)

    candidates = checkpoint(
        docs.select(_source_key(), "size", priority, odds.alias("odds"))
    )
    sources = _with_weights(_compute_source_totals(candidates), weights)
    sources, metrics = checkpoint_with_metrics(
        sources, total="coalesce(sum(source_size), 0)", as_lookup=lookup_size(sources)
    )
    plan = _with_quotas(
        allocate_source_targets(sources, scale * metrics["total"], max_copies)
    )
    cutoff_ranks = _find_cutoff_ranks(
        lookup_join(candidates, plan, ["key"], lookup_rows=metrics["as_lookup"])
    )
    plan = lookup_join(
        plan, cutoff_ranks, ["source_no"], "left", lookup_rows=metrics["as_lookup"]
    )

    keyed_plan = plan.select("key", *plan.drop("key").columns)
    docs, annotation_col = join_annotations(
        docs, keyed_plan, "inner", key=_source_key(), size=lookup_size(keyed_plan)
    )
    source_plan = F.col(annotation_col)
    is_sampled = (
        _pareto_rank(odds, priority * source_plan.chance_per_priority)
        <= source_plan.last_rank
    ).eqNullSafe(True)
    copies = F.when(
        F.col("size") > 0, source_plan.whole_copies + is_sampled.cast("long")
    ).otherwise(0)
    new_columns = {
        "source_size": source_plan.source_size,
        "target": source_plan.target,
        "copies": copies,
    }
    return docs.withColumns(new_columns).drop(annotation_col)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return mixed_docs.withColumn("copy", F.explode(copy_indices))


def _random_odds(seed: int) -> Column:
    """Return u / (1 - u) for a uniform u that depends only on the seed and the document."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 12) + 0.5
    ) / 2**52
    return uniform / (1 - uniform)


def _pareto_rank(odds: Column, inclusion_prob: Column) -> Column:
    """Divide random odds by inclusion odds. A probability of 1 or more gives a rank of 0 or less."""
    return odds * (1 - inclusion_prob) / F.nullif(inclusion_prob, F.lit(0.0))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _clamp_min(value: Column, minimum: float) -> Column:
    """Clamp ``value`` to at least ``minimum``, which also replaces null and NaN."""
    return F.greatest(F.nanvl(value.cast("double"), F.lit(minimum)), F.lit(minimum))


def _compute_source_totals(candidates: DataFrame) -> DataFrame:
    """Aggregate by source, adding a row number (``source_no``) and cumulative size (``source_end``)."""
    totals = candidates.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("priority").cast(_PRIORITY_TYPE)).alias(
            "source_priority"
        ),
    )
    with_sort_keys = totals.selectExpr(
        "*", "key.source", "key.source IS NULL AS unnamed"
    )
    sum_exprs = {"source_no": "1", "source_end": "source_size"}
    return with_running_totals(with_sort_keys, ["unnamed", "source"], sum_exprs).drop(
        "unnamed"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_dataframe(
            sources.sparkSession, "source string, weight double", weights.items()
        )
        sources = lookup_join(
            sources, weights_df.select(_source_key(), "weight"), ["key"], "left"
        )
        weights = F.col("weight")
    return sources.withColumn("weight", _clamp_min(weights, 0.0).cast(_WEIGHT_TYPE))


def _with_quotas(sources: DataFrame) -> DataFrame:
    """Add each source's full copy count, remaining sample quota and inclusion probability factor."""
    return sources.selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies",
        "target - whole_copies * source_size AS quota",
        "quota / IF(source_priority > 0, double(source_priority), 1) AS chance_per_priority",
    )


def _find_cutoff_ranks(candidates: DataFrame) -> DataFrame:
    """Find the cutoff rank that brings each source's sample size closest to its quota.

    The running total is range-partitioned by rank, so a skewed source is spread over many tasks.
    A source with no quota has only null ranks, so it aggregates to one row before the shuffle.
    """
    rank = _pareto_rank(F.col("odds"), F.col("priority") * F.col("chance_per_priority"))
    size_before = F.col("source_end") - F.col("source_size")
    ranked = (
        candidates.filter("size > 0")
        .groupBy(
            "source_no", size_before.alias("size_before"), "quota", rank.alias("rank")
        )
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_running_total(ranked, ["source_no", "rank"], "size", "size_through")
        .filter("size_through - size_before - size / 2 <= quota")
        .groupBy("source_no")
        .agg(F.max("rank").alias("last_rank"))
    )
