import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedlake.llm import jobs, sentence_pieces
from deedlake.llm.lattice import PieceModel, find_boundary_states, max_plus_product
from tests.comparing import assert_rows
from tests.llm import corpus


def make_unigram_model() -> PieceModel:
    """Build a model from synthetic pieces and scores, serialized as a SentencePiece protobuf."""
    rng = random.Random(0)
    pieces = [
        "a",
        "b",
        "▁",
        "aa",
        "ab",
        "ba",
        "aab",
        "bab",
        "▁a",
        "▁ab",
        "b▁",
        "abab",
        "aaaaa",
    ]

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        encoded = piece.encode()
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    serialized = (
        serialize_piece(piece, -rng.randrange(64, 512) / 64, 1) for piece in pieces
    )
    return PieceModel(serialize_piece("<unk>", 0, 2) + b"".join(serialized))


BPE_MODEL = jobs.load_piece_model()
UNIGRAM_MODEL = make_unigram_model()
FRAGMENTS = [" ", "    ", "a", "in", "the", "tion", "=", "----", "<s>", *".\r\né😀▁"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()


def encode_in_chunks(model: PieceModel, text: str, chunk_chars: int) -> list[int]:
    chunks = model.cut(text, chunk_chars)
    states = find_boundary_states([model.transfer_matrix(chunk) for chunk in chunks])
    ids_per_chunk = (
        model.backtrace(chunk, *state_pair)
        for chunk, state_pair in zip(chunks, states, strict=True)
    )
    return [token for ids in ids_per_chunk for token in ids]


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS, st.integers(1, 40))
def test_chunked_encoding_matches_bpe_for_any_chunk_size(text, chunk_chars):
    assert encode_in_chunks(BPE_MODEL, text, chunk_chars) == BPE_MODEL.processor.encode(
        text
    )


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", "international"])
def test_chunked_encoding_handles_text_without_word_boundaries(unit):
    assert encode_in_chunks(BPE_MODEL, unit * 301, 37) == BPE_MODEL.processor.encode(
        unit * 301
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("aaabb ?", max_size=60), st.integers(1, 20))
def test_chunked_encoding_finds_optimal_unigram_path_for_any_chunk_size(
    text, chunk_chars
):
    processor = UNIGRAM_MODEL.processor
    actual = encode_in_chunks(UNIGRAM_MODEL, text, chunk_chars)
    expected = processor.encode(text)
    assert sum(map(processor.get_score, actual)) == sum(
        map(processor.get_score, expected)
    )
    assert processor.decode(actual) == processor.decode(expected)


def test_max_plus_product_is_associative():
    a, b, c = map(UNIGRAM_MODEL.transfer_matrix, UNIGRAM_MODEL.cut("aabab" * 9, 7)[1:4])
    assert len(b) > 1
    assert (
        max_plus_product(max_plus_product(a, b)[0], c)[0]
        == max_plus_product(a, max_plus_product(b, c)[0])[0]
    )


def test_edge_case_duplicate_and_long_documents_round_trip(spark):
    long_text = corpus.prose(random.Random(1), 60_000)
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, "a" * 999]),
        (9, long_text),
        (9, long_text),
        (None, " " * 300),
    ]
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, rows), "token_ids", "chunk_no"
    )
    encoded = sentence_pieces.encode(docs, BPE_MODEL, chunk_chars=100)
    decoded = sentence_pieces.decode(F.col("token_ids"), BPE_MODEL)
    actual = encoded.withColumn("back", decoded).collect()
    assert sorted(str((row.doc_id, row.back)) for row in actual) == sorted(
        map(str, rows)
    )
    for row in actual:
        assert row.token_ids == (
            None if row.text is None else BPE_MODEL.processor.encode(row.text)
        )
    assert corpus.clashing_columns_preserved(actual)


def test_decode_skips_null_token_ids(spark):
    rows = [([None, *BPE_MODEL.processor.encode("a")],), ([],)]
    ids = corpus.table(spark, "ids array<int>", rows)
    assert_rows(
        ids.select(sentence_pieces.decode(F.col("ids"), BPE_MODEL)), [("a",), ("",)]
    )


def test_encode_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted texts, one short and one long.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "repeat(string(X'61FF'), 1 + 9 * id) AS text"
    )
    encoded = sentence_pieces.encode(docs, BPE_MODEL, chunk_chars=8).select("token_ids")
    assert_rows(
        encoded, [(BPE_MODEL.processor.encode("a\ufffd" * n),) for n in (1, 10)]
    )


def test_empty_input(spark):
    assert sentence_pieces.encode(corpus.documents(spark, []), BPE_MODEL).isEmpty()


def test_sample_corpus_encoding_matches_sentencepiece(spark, sample_dir):
    texts = corpus.sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (n, ids := BPE_MODEL.processor.encode(text), len(ids), True)
        for n, text in texts
    ]
    assert_rows(jobs.sentencepiece_round_trip(spark, sample_dir), expected)
