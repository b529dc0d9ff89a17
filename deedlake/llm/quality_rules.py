"""Heuristic quality rules, applied as a cascade that short-circuits on the first rejection.

Independent filters are cheapest when run in descending order of rejection rate per unit of cost
(Hellerstein and Stonebraker, "Predicate migration", 1993). Both are measured on a sample. The order
affects the cost and which rule a rejection is attributed to, but never which documents are kept.

All rules are evaluated as Spark SQL expressions.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.documents import bind, has_word, words

log = logging.getLogger(__name__)

_WINDOW_WORDS = 3


def _count_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _length_without(char_class: str) -> Callable[[Column], Column]:
    return lambda text: F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), has_word)


def _count_duplicate_lines(text: Column) -> Column:
    return bind(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key is not unique. The key must be a prefix of their sort order."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return bind(F.sort_array(values), filter_adjacent_duplicates)


def _count_words_in_repeated_windows(text: Column) -> Column:
    """Count words in repeated n-grams. Candidates are found by sorting hashes, then compared as text."""

    def count_covered_words(all_words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [all_words[start + offset] for offset in range(_WINDOW_WORDS)]

        def pack_hash_and_start(start: Column) -> Column:
            return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

        def resolve_ngram(packed: Column) -> Column:
            start = packed.bitwiseAND(2**31 - 1).cast("int")
            return F.struct(
                F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
            )

        starts = F.sequence(F.lit(0), F.size(all_words) - _WINDOW_WORDS)
        candidates = _values_with_duplicate_keys(
            F.transform(starts, pack_hash_and_start), lambda x: F.shiftright(x, 32)
        )
        repeated = _values_with_duplicate_keys(
            F.transform(candidates, resolve_ngram), lambda ngram: ngram.words
        )
        covered = F.transform(
            repeated.start, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
        n_covered = F.size(F.array_distinct(F.flatten(covered)))
        return F.when(F.size(all_words) > _WINDOW_WORDS, n_covered).otherwise(0)

    return bind(words(text), count_covered_words)


METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": _length_without(r"\s"),
    "n_symbols": _count_matches("[#*$%&|<>]"),
    "n_capitals": _count_matches(r"\p{Lu}"),
    "n_exclamations": _count_matches("!"),
    "n_non_letters": _length_without(r"[\p{L}\s\p{M}]"),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_words_in_repeated_windows,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` builds a predicate from ``text`` and its ``METRICS``, keyed by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejected_share: float
    nanoseconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 2 * m["n_repeat_words"] > m["n_words"])
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", lambda m: 4 * m["n_dup_lines"] > 3 * m["n_lines"]),
    Rule(
        "word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("exclamations", lambda m: 2 * m["n_exclamations"] > m["n_words"]),
    Rule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the cascade to reject the text.

    Metrics named in ``report`` are added as columns for every document, and rules reuse them.
    Other metrics are computed only when the cascade reaches a rule that needs them. Null text is
    treated as empty, a null predicate does not reject, and tied rules keep their input order. Rows
    are evaluated independently, so ids may be null or duplicated. Existing columns with the same
    names as the added ones are replaced.
    """
    profiles = profile_rules(docs, rules, report=report, sample_rows=sample_rows)
    log.info(
        "Quality rules run in the order %s", [profile.rule.name for profile in profiles]
    )
    docs, metrics = _with_metrics(docs, report)
    rejection_reasons = [F.when(p.rule.rejects(metrics), p.rule.name) for p in profiles]
    evaluated = docs.withColumn(
        "rejected_by", F.coalesce(*rejection_reasons, F.lit(None).cast("string"))
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents and sort by descending rejections per cost.

    Executors record a timestamp between rules for each row, so the timings exclude the cost of
    reading the sample and scheduling tasks.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample, metrics = _with_metrics(
        docs.select("text").sample(fraction, seed=0), report
    )
    agg_exprs = [F.count("*")]
    sample = sample.withColumn("clock0", _clock())
    for i, rule in enumerate(rules):
        sample = sample.withColumn(
            f"rejects{i}", rule.rejects(metrics).eqNullSafe(True)
        )
        sample = sample.withColumn(f"clock{i + 1}", _clock())
        agg_exprs.append(F.expr(f"coalesce(avg(int(rejects{i})), 0) AS share{i}"))
        agg_exprs.append(
            F.expr(f"coalesce(avg(clock{i + 1} - clock{i}), 0) AS time{i}")
        )
    stats = sample.agg(*agg_exprs).first()
    profiles = [
        RuleProfile(r, stats[f"share{i}"], stats[f"time{i}"])
        for i, r in enumerate(rules)
    ]
    return sorted(profiles, key=lambda profile: -profile.rejections_per_cost)


def _clock() -> Column:
    """Read ``System.nanoTime``. It is nondeterministic, so the optimizer cannot move work across it."""
    return F.expr("bigint(java_method('java.lang.System', 'nanoTime'))")


def _with_metrics(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``docs`` with the reported metrics added, and a column or expression for every metric."""
    text = F.coalesce("text", F.lit(""))
    metrics = {
        name: metric_fn(text).cast("long") for name, metric_fn in METRICS.items()
    }
    docs = docs.withColumns({name: metrics[name] for name in report})
    return docs, {"text": text, **metrics, **{name: F.col(name) for name in report}}
