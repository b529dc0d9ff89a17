"""SentencePiece encoding by a max-plus parallel scan, and decoding.

A document longer than a chunk is not left to one task. Its chunks are spread over the cluster,
and each yields a small transfer matrix (see ``lattice``). Only the matrices of a document meet,
to fix the state of the best path at every cut. Each chunk is then backtraced on its own. The ids
equal those of the model's own encoder, even where a cut falls inside a word or a text has no
spaces; only exact ties of a unigram model may be broken differently.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.batches import map_column
from deedlake.llm.documents import document_key, unused_column_name
from deedlake.llm.lattice import Chunk, PieceModel, find_boundary_states
from deedlake.sources.files import Record, flat_map

_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_KEY_SCHEMA = "doc struct<id: long, text_hash: long>, chunk_no int"
_STATE_TYPE = "struct<overhang: int, piece: string>"
_BOUNDARY_STATES_SCHEMA = f"entry {_STATE_TYPE}, leaving {_STATE_TYPE}"


def encode(
    docs: DataFrame, model: PieceModel, *, chunk_chars: int = 16_384
) -> DataFrame:
    """Add or replace ``token_ids``, the encoding of the whole text.

    A null text gives null and an empty one no ids. Every row comes back once, whatever its id, and
    with its other columns. A document of a single chunk has no cut to resolve, so it is encoded
    where it is read. Bytes that are not UTF-8 become replacement characters.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")

    def encode_whole(texts: pa.Array) -> pa.Array:
        ids_of = model.processor.encode_as_numpy
        return pa.array(
            [None if t is None else ids_of(t) for t in texts.to_pylist()], _IDS_TYPE
        )

    is_long = (F.length("text") > chunk_chars).eqNullSafe(True)
    text = F.make_valid_utf8("text").alias("text")
    encoded = map_column(encode_whole, text, "array<int>")
    short = docs.filter(~is_long).withColumn("token_ids", encoded)
    # With its key in a column, a text is shuffled for this join only if the caller reads it again.
    key = unused_column_name(docs, "key")
    ids = unused_column_name(docs, "scanned")
    long = docs.filter(is_long).withColumn(key, document_key())
    scanned = _scan(long.select(F.col(key).alias("doc"), text), model, chunk_chars)
    long = long.join(scanned.toDF(key, ids).hint("merge"), key)
    return short.union(long.withColumn("token_ids", F.col(ids)).drop(key, ids))


def decode(token_ids: Column, model: PieceModel) -> Column:
    """The text of an array of ids; null for null. Null ids are skipped.

    It is the encoded text as the model normalizes it. The block character that stands for a space
    in pieces always comes back as a space.
    """

    def text_of(ids: pa.ListScalar) -> str | None:
        if not ids.is_valid:
            return None
        return model.processor.decode(ids.values.drop_null().to_numpy().tolist())

    return map_column(
        lambda lists: pa.array(map(text_of, lists), pa.string()), token_ids, "string"
    )


def _scan(texts: DataFrame, model: PieceModel, chunk_chars: int) -> DataFrame:
    """The ``token_ids`` of each distinct ``doc``."""
    place = ["doc", "chunk_no"]
    chunk_columns = f"{_CHUNK_KEY_SCHEMA}, window string, start int, stop int"
    cells = f"{_CHUNK_KEY_SCHEMA}, cells array<struct<{_BOUNDARY_STATES_SCHEMA}, weight double>>"
    # The filter is the one that the join below infers. With it, both readers share one shuffle.
    chunks = (
        flat_map(texts, partial(_split_into_chunks, model, chunk_chars), chunk_columns)
        .filter("doc IS NOT NULL AND chunk_no IS NOT NULL")
        .dropDuplicates(place)
    )
    matrices = flat_map(chunks, partial(_compute_transfer_matrix, model), cells)
    states = flat_map(
        _collect_in_chunk_order(matrices, "cells"),
        _resolve_boundary_states,
        f"{_CHUNK_KEY_SCHEMA}, {_BOUNDARY_STATES_SCHEMA}",
    )
    bounded = chunks.join(states.hint("shuffle_hash"), place)
    traced = flat_map(
        bounded, partial(_backtrace, model), f"{_CHUNK_KEY_SCHEMA}, ids array<int>"
    )
    return _collect_in_chunk_order(traced, "ids").select(
        "doc", F.flatten("ids").alias("token_ids")
    )


def _collect_in_chunk_order(chunks: DataFrame, name: str) -> DataFrame:
    """Gather a column per document, which the size of one text bounds."""
    ordered = F.sort_array(F.collect_list(F.struct("chunk_no", name)))
    return chunks.groupBy("doc").agg(ordered[name].alias(name))


def _row_to_chunk(row: Record) -> Chunk:
    return Chunk(row["window"], row["start"], row["stop"])


def _row_to_states(row: Record) -> tuple:
    return tuple(row["entry"].values()), tuple(row["leaving"].values())


def _split_into_chunks(
    model: PieceModel, chunk_chars: int, row: Record
) -> list[Record]:
    chunks = model.cut(row["text"], chunk_chars)
    return [
        {"doc": row["doc"], "chunk_no": n, **c._asdict()} for n, c in enumerate(chunks)
    ]


def _compute_transfer_matrix(model: PieceModel, row: Record) -> list[Record]:
    matrix = model.transfer_matrix(_row_to_chunk(row))
    return [row | {"cells": [(*states, weight) for states, weight in matrix.items()]}]


def _resolve_boundary_states(row: Record) -> list[Record]:
    matrices = [
        {_row_to_states(cell): cell["weight"] for cell in cells}
        for cells in row["cells"]
    ]
    return [
        {"doc": row["doc"], "chunk_no": n, "entry": entry, "leaving": leaving}
        for n, (entry, leaving) in enumerate(find_boundary_states(matrices))
    ]


def _backtrace(model: PieceModel, row: Record) -> list[Record]:
    return [row | {"ids": model.backtrace(_row_to_chunk(row), *_row_to_states(row))}]
