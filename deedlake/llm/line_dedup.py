"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of words. With words sorted in a global order, rarest first, two
similar lines must share a word in their short *prefixes*. The join on that word is pruned by
length and positional filters (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008) and by bitmaps (Sandes, Teodoro and Melo, "Bitmap filter", 2020). The
filters have no false negatives, and candidates are verified against the actual words.

A line needs only one earlier match, so groups of similar lines are never expanded into all pairs:

1. Lines with identical word sets are deduplicated, keeping the earliest.
2. A semi-join keeps the *postings* (prefix words of lines) that have a candidate match.
3. Each posting is compared with the earliest line for its word, which resolves most of a group.
4. Only the lines still unmatched are compared with all earlier lines.

Everything runs in Spark SQL expressions.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.documents import join_annotations, bind, document_key, has_word
from deedlake.operators.columns import compute_once
from deedlake.operators.joins import find_skewed_groups, lookup_join
from deedlake.session import max_group_rows
from deedlake.sources.scratch import checkpoint, checkpoint_with_count

_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 2
_COUNTERS_PER_ROW = 8
_LONG_LINE_WORDS = 56
_POSTING_COLUMNS = ("line", "n_words", "n_left", "bits", "half_bits")


def remove_repeated_lines(
    docs: DataFrame, *, percent: int = 80, counter_bits: int = 18
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``percent`` with any
    earlier line, even if that line is also removed.

    Lines are split on line feeds and ordered by document, then by position. ``text`` is replaced,
    and ``removed_lines`` lists the zero-based positions removed. Lines without words are always
    kept, so null and empty texts are unchanged. Words are compared without normalization.
    ``counter_bits`` sizes the word count table and only affects performance. See the package
    documentation for the handling of null ids, duplicate rows and other columns.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    texts = docs.select("doc_id", "text")
    lines, n_lines = checkpoint_with_count(
        _deduplicate_lines(texts, percent, counter_bits)
    )
    positions = lines.select("line", "place")
    postings, n_postings = checkpoint_with_count(
        _filter_candidate_postings(lines, n_lines, percent).join(
            positions.hint("merge"), "line"
        )
    )
    if n_postings:
        duplicates = _find_lines_with_earlier_match(
            postings, _load_word_sets(texts, postings), percent
        )
        positions = lookup_join(positions, duplicates, ["line"], "left_anti")
    retained_lines = _aggregate_by_document(
        positions, F.collect_list("line_no").alias("line_nos")
    )
    return _rebuild_texts(docs, retained_lines)


def _aggregate_by_document(lines: DataFrame, agg_expr: Column) -> DataFrame:
    """Return one row per ``doc``, aggregating ``line`` and ``line_no`` with ``agg_expr``."""
    # Spark sorts primitive keys much faster than structs. A document's lines are spread across
    # partitions, so partial aggregation before the shuffle would not reduce the row count.
    key_cols = ("id", "text_hash")
    return (
        lines.select("place.doc.*", "place.line_no", "line")
        .repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(F.struct(*key_cols).alias("doc"), agg_expr)
        .drop(*key_cols)
    )


def _quantise_count(count: Column) -> Column:
    return F.ceil(_LEVELS_PER_DOUBLING * F.log2(count + 1))


def _split_line(line: Column) -> Column:
    """Split a line into words, keeping empty strings. Uses a fast path for plain spaces."""
    whitespace_checks = (line.contains(char) for char in "\t\x0b\x0c\r")
    return F.split(
        line, F.when(reduce(operator.or_, whitespace_checks), r"\s").otherwise(" ")
    )


def _word_hash(word: Column) -> Column:
    """Hash a word. The high bits select its counter and the low bits its bitmap position."""
    return F.shiftrightunsigned(F.xxhash64(word), 64 - _LEVEL_SHIFT)


def _counter_index(word_hash: Column, counter_bits: int) -> Column:
    return F.shiftright(word_hash, _LEVEL_SHIFT - counter_bits).cast("int")


def _compute_frequency_levels(texts: DataFrame, counter_bits: int) -> Column:
    """Count words in a fixed number of counters and return each frequency level as a byte.

    The global frequency order then fits in one fixed-size array, so each line's words can be
    sorted locally without a shuffle.
    """
    # Packing several counters per row keeps a task's rows within the CPU cache.
    width = _COUNTERS_PER_ROW
    slots = range(_COUNTERS_PER_ROW)
    counts = (F.count_if(F.col("slot") == slot) for slot in slots)
    levels = (
        F.coalesce(_quantise_count(count), F.lit(0)).cast("byte") for count in counts
    )
    used_rows = (
        texts.select(F.replace("text", F.lit("\n"), F.lit(" ")).alias("line"))
        .select(F.explode(_split_line(F.col("line"))).alias("word"))
        .select(
            _counter_index(_word_hash(F.col("word")), counter_bits).alias("counter")
        )
        .selectExpr(f"counter DIV {width} AS id", f"counter % {width} AS slot")
        .groupBy("id")
        .agg(F.array(*levels).alias("levels"))
    )
    # Add unused rows after aggregating: a union before the count would copy every word.
    all_rows = texts.sparkSession.range(
        math.ceil(2**counter_bits / width), numPartitions=1
    )
    levels_df = (
        used_rows.union(
            all_rows.withColumn("levels", F.array_repeat(F.lit(0).cast("byte"), width))
        )
        .groupBy("id")
        .agg(F.max("levels").alias("levels"))
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("id", "levels"))).levels))
    )
    return checkpoint(levels_df).scalar()


def _deduplicate_lines(texts: DataFrame, percent: int, counter_bits: int) -> DataFrame:
    """Return one row per distinct word set, with its earliest ``place``, size, prefix and bitmaps.

    A word's *token* is its frequency level followed by its hash, so rare words sort first. Each
    word toggles one of the 64 ``bits``. This filters long lines poorly, so for those, half of the
    words also toggle a bit in ``half_bits``; together the two act as a 128-bit bitmap.
    """

    def build_tokens(levels: Column) -> Column:
        def to_token(word_hash: Column) -> Column:
            level = levels[_counter_index(word_hash, counter_bits)].cast("long")
            # Non-nullable tokens let Spark sort and hash them as primitive longs.
            return F.coalesce(
                F.shiftleft(level, _LEVEL_SHIFT).bitwiseOR(word_hash), F.lit(0)
            )

        return F.transform("hashes", to_token)

    # Lambdas are interpreted, so deduplicate right after hashing to minimise per-word work.
    hashes = F.array_distinct(F.transform(_split_line(F.col("text")), _word_hash))
    bitmap_sql = "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({}, int(token & 63)))".format
    half_bits = bitmap_sql("shiftright(token, 6) & 1L")
    # Without compute_once, Spark would rehash the full text for every line.
    lines = (
        compute_once(texts, doc=document_key())
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
        .select(F.struct("doc", "line_no").alias("place"), "text")
    )
    levels = F.coalesce("levels", F.array())
    return (
        compute_once(lines, hashes=F.array_remove(hashes, _word_hash(F.lit(""))))
        # Lambdas cannot reference a subquery. Spark inlines this column, so rows do not store it.
        .withColumn("levels", _compute_frequency_levels(texts, counter_bits))
        .select("place", F.sort_array(bind(levels, build_tokens)).alias("tokens"))
        .selectExpr(
            "place",
            "size(tokens) AS n_words",
            "xxhash64(tokens) AS digest",
            f"{bitmap_sql('1L')} AS bits",
            f"IF(size(tokens) >= {_LONG_LINE_WORDS}, {half_bits}, NULL) AS half_bits",
            f"slice(tokens, 1, int(size(tokens) * {100 - percent}L DIV 100) + 1) AS prefix",
        )
        .groupBy("digest", "n_words", "bits", "half_bits", "prefix")
        .agg(F.min("place").alias("place"))
        .withColumn("line", F.monotonically_increasing_id())
        .filter("n_words > 0")
        .drop("digest")
    )


def _may_match(percent: int) -> Column:
    """Build the prefix, length, positional and bitmap filters for postings ``a`` and ``b``.

    The 64-bit bitmap is checked first because it rejects nearly every pair in one test. Sums and
    products use doubles, which represent them exactly and avoid per-pair overflow checks.
    """
    total_words = "(double(a.n_words) + b.n_words)"
    half_xor = "coalesce(a.half_bits ^ b.half_bits, 0L)"
    hamming_distance = (
        f"(double(bit_count(a.bits ^ b.bits ^ {half_xor})) + bit_count({half_xor}))"
    )
    return F.expr(
        f"""a.token = b.token
        AND {100 + percent}D * bit_count(a.bits ^ b.bits) <= {100 - percent}D * {total_words}
        AND {100 + percent}D * least(a.n_left, b.n_left) >= {percent}D * {total_words}
        AND 100D * least(a.n_words, b.n_words) >= {percent}D * greatest(a.n_words, b.n_words)
        AND {100 + percent}D * {hamming_distance} <= {100 - percent}D * {total_words}"""
    )


def _filter_candidate_postings(
    lines: DataFrame, n_lines: int, percent: int
) -> DataFrame:
    """Return the postings that pass the filters against a posting from another line.

    A semi-join buffers all postings of a word in one task, so skewed words bypass it.
    """
    # Preserve the column order so both sides of the join can reuse one shuffle.
    postings = (
        lines.select("*", F.posexplode("prefix").alias("position", "token"))
        .withColumn("n_left", F.col("n_words") - F.col("position"))
        .drop("place", "prefix", "position")
    )
    skew_level = _quantise_count(F.lit(max_group_rows(lines.sparkSession)))
    frequent_postings = postings.filter(
        F.shiftright("token", _LEVEL_SHIFT) >= skew_level
    )
    hot_keys, n_hot_keys = find_skewed_groups(frequent_postings, ["token"], n_lines)

    def filter_candidates(df: DataFrame) -> DataFrame:
        condition = _may_match(percent) & F.expr("a.line <> b.line")
        return df.alias("a").join(df.alias("b").hint("merge"), condition, "left_semi")

    if not n_hot_keys:
        return filter_candidates(postings)
    non_skewed = lookup_join(
        postings, hot_keys, ["token"], "left_anti", lookup_rows=n_hot_keys
    )
    skewed = lookup_join(
        postings, hot_keys, ["token"], "left_semi", lookup_rows=n_hot_keys
    )
    return filter_candidates(non_skewed).unionByName(skewed)


def _load_word_sets(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Reload the ``words`` of each ``line`` that has a posting from its source document."""
    candidates = _aggregate_by_document(
        postings, F.collect_set(F.struct("line", "line_no")).alias("lines")
    )
    joined, col_name = join_annotations(
        texts, candidates, "inner", size="sum(1 + size(lines) DIV 4)"
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            F.col(col_name).lines,
            lambda ref: F.struct(
                ref.line.alias("line"), lines[ref.line_no].alias("text")
            ),
        )

    line_texts = joined.select(
        F.inline(bind(F.split("text", "\n"), select_lines))
    ).dropDuplicates(["line"])
    words = F.array_remove(F.array_distinct(_split_line(F.col("text"))), "")
    return checkpoint(line_texts.select("line", words.alias("words")))


def _find_lines_with_earlier_match(
    postings: DataFrame, word_sets: DataFrame, percent: int
) -> DataFrame:
    def find_matches(later: DataFrame, earlier: DataFrame) -> DataFrame:
        # Both sides of each join are reshuffled, which lets Spark split a skewed word or line.
        condition = _may_match(percent) & F.expr("b.place < a.place")
        return (
            later.alias("a")
            .join(earlier.alias("b").hint("merge"), condition)
            .selectExpr("a.line", "b.line AS other")
            .distinct()
            .join(word_sets.hint("merge"), "line")
            .join(word_sets.toDF("other", "other_words").hint("merge"), "other")
            .filter(f"""{100 + percent}L * size(array_intersect(words, other_words))
                >= {percent}L * (size(words) + size(other_words))""")
            .select("line")
            .distinct()
        )

    earliest = postings.groupBy("token").agg(
        F.min(F.struct("place", *_POSTING_COLUMNS)).alias("first")
    )
    matched, n_matched = checkpoint_with_count(
        find_matches(postings, checkpoint(earliest.select("token", "first.*")))
    )
    unmatched = lookup_join(
        postings, matched, ["line"], "left_anti", lookup_rows=n_matched
    )
    return matched.union(find_matches(unmatched, postings))


def _rebuild_texts(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its ``retained_lines`` and any lines without words."""
    docs, col_name = join_annotations(docs, retained_lines, size=None)
    retained_line_nos = F.coalesce(F.col(col_name).line_nos, F.array())

    def rebuild_text(lines: Column) -> Column:
        line_nos = F.sequence(F.lit(0), F.size(lines) - 1)

        def drop_lines(removed: Column) -> Column:
            remaining_lines = F.transform(
                F.array_except(line_nos, removed), lambda i: lines[i]
            )
            text = F.array_join(remaining_lines, "\n")
            return F.struct(
                text.alias("text"), F.coalesce(removed, F.array()).alias("removed")
            )

        removal_candidates = F.array_except(line_nos, retained_line_nos)
        return bind(
            F.filter(removal_candidates, lambda i: has_word(lines[i])), drop_lines
        )

    return (
        docs.withColumn(col_name, bind(F.split("text", "\n"), rebuild_text))
        .withColumns(
            {"text": F.col(col_name).text, "removed_lines": F.col(col_name).removed}
        )
        .drop(col_name)
    )
