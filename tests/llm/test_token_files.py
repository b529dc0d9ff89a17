import random
import string
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from deedlake.llm import jobs, text_encoder
from deedlake.llm.text_encoder import TextEncoder
from deedlake.llm.token_files import ParquetLayout, TokenFiles
from tests.comparing import assert_rows, plan_of
from tests.llm import corpus

WORD_TOKENIZER_FILE = corpus.tokenizer_file("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_FILE)
WORD_ENCODER = TextEncoder(WORD_TOKENIZER_FILE, by_word=True)
FRAGMENTS = [
    " ",
    "\n",
    "~",
    "'s",
    "Word",
    "e",
    "́",
    "Σ",
    ".",
    "7",
    " ",
    "<|endoftext|>",
]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, offsets = WORD_ENCODER.encode(pa.array(texts, pa.string()))
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [ids_of(text) for text in texts]


def test_full_word_cache_stays_within_limit_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(text_encoder, "_REMEMBERED_BYTES", 2000)
    rng = random.Random(2)
    encoder = TextEncoder(WORD_TOKENIZER_FILE, by_word=True)
    for n_words in [30, 30, 30, 0, 900, 30, 30]:
        text = " ".join(f"w{rng.randrange(500)}" for _ in range(n_words))
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
        assert 0 < encoder._words.nbytes + encoder._word_ids.nbytes <= 2000


def test_word_variants_share_cache_entry_and_bypass_full_tokenizer(monkeypatch):
    encoder = TextEncoder(WORD_TOKENIZER_FILE, by_word=True)
    tokenizer_inputs = []
    encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda texts: tokenizer_inputs.extend(texts) or encode_each(texts),
    )
    for text in ["Maison maison, MAISON. Été", "maison. été, ÉTÉ"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    assert sorted(encoder._words.to_pylist()) == ["", ",", ".", "maison", "été"]
    assert not any(map(str.isalpha, "".join(tokenizer_inputs)))


def test_per_word_encoding_matches_tokenizer_on_unicode_and_punctuation():
    texts = [
        f"{c} {c}{c}. J{c} a{c}s, Word{c}! it'{c}" for c in map(chr, range(0x2200))
    ]
    texts += [f"Été{a}{b}" for a in string.punctuation for b in string.punctuation]
    texts += ["a<|endoftext|>.", "<|ENDOFTEXT|>", "Éa" * 20_000 + "?!"]
    ids, offsets = TextEncoder(WORD_TOKENIZER_FILE, by_word=True).encode(
        pa.array(texts)
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("Mr.", normalized=False)]),
        lambda tokenizer: tokenizer.add_tokens(["e\u0301!"]),
    ],
    ids=["cased", "unsplit punctuation", "added word", "normalized added word"],
)
def test_per_word_encoding_respects_custom_tokenizer_config(tmp_path, change):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_FILE)
    path = str(tmp_path / "tokenizer.json")
    change(tokenizer)
    tokenizer.save(path)
    text = "Mr. Word, word été!"
    ids, _ = TextEncoder(path, by_word=True).encode(pa.array([text]))
    assert ids.tolist() == ids_of(text, tokenizer) != ids_of(text)


def test_write_limits_arrow_batch_size(spark, tmp_path):
    class BatchSizeEncoder:
        """Stub encoder that emits one token ID per text: the size of its batch in bytes."""

        def encode(self, texts):
            sizes = np.full(len(texts), texts.get_total_buffer_size(), np.int32)
            return sizes, np.arange(len(texts) + 1)

    # Identical rows are written to the same file.
    docs = spark.range(3000).selectExpr(
        "id DIV 3000 AS doc_id", "repeat('word ', 1000) AS text"
    )
    stored = (
        TokenFiles(spark, str(tmp_path))
        .write(docs, BatchSizeEncoder(), end_id=1)
        .documents()
    )
    n_documents, max_batch_bytes = stored.selectExpr(
        "count(*)", "max(token_ids[0])"
    ).first()
    assert n_documents == 3000 and max_batch_bytes <= 4 << 20


def test_sample_corpus_round_trips_in_order(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        corpus.sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*ids_of(text), 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows(jobs.token_file_digests(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_selective_reads_of_edge_cases(
    spark, tmp_path, encoding, stored_as
):
    rng = random.Random(1)
    path = corpus.tokenizer_file("byte_bpe_50k.json")
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.prose(rng, n) for n in [50_000, *[200] * 400]),
    ]
    rows = [*enumerate(texts), (999, "twice"), (999, "twice"), (None, "last")]
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, rows[::-1]), "offset", "start"
    )
    layout = ParquetLayout(encoding, row_group_bytes=8 << 10, page_bytes=1 << 10)
    files = TokenFiles(spark, str(tmp_path))
    files.write(docs, TextEncoder(path), end_id=7, metadata=["offset"], layout=layout)

    tokenizer = Tokenizer.from_file(path)
    stream = [token for _, text in rows for token in [*ids_of(text, tokenizer), 7]]
    for start, stop in [
        (0, 10**9),
        (5, 6),
        (20, len(stream) - 30_000),
        (10**9, 10**9 + 1),
    ]:
        parts = files.span(start, stop).orderBy("start").collect()
        assert [token for part in parts for token in part.token_ids] == stream[
            start:stop
        ]

    filtered = (
        files.documents().filter("doc_id = 999").select("metadata.offset", "n_tokens")
    )
    assert_rows(filtered, [("mine", len(ids_of("twice", tokenizer)) + 1)] * 2)
    assert "EqualTo(doc_id,999)" in plan_of(filtered) and "token_ids" not in plan_of(
        filtered
    )
    footers = [
        pq.read_metadata(file) for file in Path(files.tokens_path).glob("*.parquet")
    ]
    largest_footer = max(footers, key=lambda footer: footer.num_row_groups)
    token_column = largest_footer.row_group(0).column(largest_footer.num_columns - 1)
    assert largest_footer.num_row_groups > 1 and stored_as in token_column.encodings
    assert token_column.has_offset_index and token_column.has_column_index


def test_empty_input(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path)).write(
        corpus.documents(spark, []), WORD_ENCODER, end_id=1
    )
    assert files.documents().isEmpty()
