"""Corpus jobs, each applying one operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding). Tokenizer files are read from ``tokenizer_dir``,
which defaults to the TOKENIZER_DIR environment variable.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.llm import chat, sentence_pieces, warc
from deedlake.llm.batches import map_column
from deedlake.llm.compression_classifier import CompressionClassifier, fit_classifier
from deedlake.llm.documents import read_corpus_table
from deedlake.llm.lattice import PieceModel
from deedlake.llm.line_dedup import remove_repeated_lines
from deedlake.llm.maxscore import quantize, top_inner_products
from deedlake.llm.minmax_hash import MinMaxHash
from deedlake.llm.mixing import mix_sources
from deedlake.llm.near_dedup import find_near_duplicate_groups
from deedlake.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from deedlake.llm.text_encoder import TextEncoder
from deedlake.llm.token_files import TokenFiles
from deedlake.llm.warc_records import WarcError
from deedlake.sources.scratch import create_scratch_folder

MIN_QUALITY_SCORE = 0.3

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    results = apply_rules(
        read_corpus_table(spark, data_dir, "documents"), report=_REPORTED_METRICS
    )
    metrics = {name: F.col(name) for name in _REPORTED_METRICS}
    base_failed = (TOO_SHORT.rejects(metrics) | REPETITIVE.rejects(metrics)).alias(
        "base_failed"
    )
    return results.select("doc_id", *_REPORTED_METRICS, base_failed, "kept")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_piece_model(tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    decoded = sentence_pieces.decode(F.col("token_ids"), model)
    return sentence_pieces.encode(docs, model).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        (F.xxhash64(decoded) == F.col("text_hash")).alias("round_trip"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "text", n_removed, "removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    encoder = TextEncoder(
        _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), by_word=True
    )
    files = TokenFiles(spark, output_dir or create_scratch_folder(spark, "tokens").path)
    docs = read_corpus_table(spark, data_dir, "documents")
    stored_docs = files.write(docs, encoder, end_id=1).documents()
    checksum = map_column(_crc32_of_ids, F.col("token_ids"), "long")
    return stored_docs.select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinMaxHash(shingle_words=4))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by quantized inner product."""
    vectors = quantize(
        read_corpus_table(spark, data_dir, "embeddings"), F.col("embedding"), 1024
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality; ``held_out`` flags the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        quality_classifier(docs, data_dir)
        .score(docs)
        .selectExpr(
            "doc_id",
            f"{_HOLDOUT_CONDITION} AS held_out",
            "score",
            f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
        )
    )


def archived_payloads(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise the archives in ``source`` into ``target`` and read back each record's metadata."""
    if (
        failure := warc.normalise_archives(spark, source, target)
        .filter("error IS NOT NULL")
        .first()
    ):
        raise WarcError(f"{failure.file}: {failure.error}")
    return warc.read_records(warc.read_index(spark, target), target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format chat examples, parse them back, and compute counts and hashes per conversation.

    Turns are parsed from the longest example; trainable text is collected from all examples.
    """
    examples = chat.expand_replies(turns, keep_unanswered=True)
    reply = F.struct("n_turns", chat.extract_loss_text().alias("text"))
    turn_texts = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return (
        examples.groupBy("conv_id")
        .agg(
            chat.parse_turns(F.max_by("formatted", "n_turns")).alias("turns"),
            F.array_join(F.sort_array(F.collect_list(reply)).text, "").alias("loss"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on the ``labels`` table, holding out a fifth of the ids for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        f"NOT ({_HOLDOUT_CONDITION})"
    )
    return fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Build a training mix of 1.5 times the corpus size, with at most two copies per document.

    Sources are sorted by name and assigned the repeating weights 3, 1, 2.
    """
    weights = F.lit([3, 1, 2])[(F.col("source_no") - 1) % 3]
    return mix_sources(docs, weights, scale=1.5, max_copies=2)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each id list, encoded as little-endian unsigned 32-bit integers."""
    return pa.array(
        [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in lists], pa.int64()
    )
