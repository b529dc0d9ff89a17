import random
from collections import Counter

from pyspark.sql import functions as F

from deedlake.llm.documents import read_corpus_table
from deedlake.llm.quality_rules import Rule, apply_rules, profile_rules
from tests.comparing import assert_rows, plan_of
from tests.llm import corpus

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text: str | None) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a\n \na\n \na \n#<|>",
    ]
    texts += [corpus.prose(rng, n, vocabulary=12) for n in range(40)] + [
        corpus.prose(rng, 150_000)
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, rows), "kept", "n_words", "clock0"
    )
    actual = apply_rules(docs, report=METRIC_COLUMNS)
    assert_rows(
        actual.select("doc_id", *METRIC_COLUMNS),
        [(n, *compute_expected_metrics(text)) for n, text in rows],
    )
    assert corpus.clashing_columns_preserved(actual.head(3))
    assert "Python" not in plan_of(actual)


def test_orders_rules_by_cost_and_selectivity(spark):
    rng = random.Random(2)
    docs = corpus.documents(spark, [(n, corpus.prose(rng, 3000)) for n in range(100)])
    rules = [
        Rule("rejects_none", lambda m: F.length(m["text"]) < 0),
        Rule("costly", lambda m: m["n_repeat_words"] >= 0),
        Rule("cheap", lambda m: F.octet_length(m["text"]) > 0),
    ]
    profiles = profile_rules(docs, rules)
    assert [profile.rule.name for profile in profiles] == [
        "cheap",
        "costly",
        "rejects_none",
    ]
    assert [profile.rejected_share for profile in profiles] == [1, 1, 0]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("short", lambda m: m["n_words"] < 2),
        Rule("fails_on_short", lambda m: F.split(m["text"], " ")[1] == "b"),
        Rule("unknown", lambda m: F.lit(None).cast("boolean")),
    ]
    docs = corpus.documents(spark, enumerate(["a", "a b", "a c"]))
    actual = apply_rules(docs, rules, sample_rows=0).select(
        "doc_id", "rejected_by", "kept"
    )
    assert_rows(
        actual, [(0, "short", False), (1, "fails_on_short", False), (2, None, True)]
    )


def test_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    actual = apply_rules(read_corpus_table(spark, sample_dir, "documents")).collect()
    quality = dict(corpus.sample_rows(sample_dir, "labels", "doc_id", "quality"))
    assert not any(row.kept for row in actual if quality.get(row.doc_id) == 0)
    clean_kept_flags = [
        row.kept
        for row in actual
        for n_words, *_, n_repeated in [compute_expected_metrics(row.text)]
        if quality.get(row.doc_id) == 1 and n_words >= max(50, 2 * n_repeated)
    ]
    assert sum(clean_kept_flags) >= 0.99 * len(clean_kept_flags)


def test_empty_input_and_empty_rule_list(spark):
    assert apply_rules(corpus.documents(spark, [])).isEmpty()
    assert apply_rules(corpus.documents(spark, [(1, None)]), []).first().kept
