"""Helpers for processing text columns in Arrow slices small enough to bound Python worker memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def iter_slices(
    values: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices of ``values``, each at most ``max_bytes`` or a single row."""
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
        return
    mid = len(values) // 2
    yield from iter_slices(values.slice(0, mid), max_bytes)
    yield from iter_slices(values.slice(mid), max_bytes)


def map_column(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF. Other columns stay in the JVM."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Mark as nondeterministic, or Spark re-evaluates it in every filter and projection that uses it.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(column)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` into a flat dictionary-encoded word array and per-text offsets into it."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return tokens.filter(is_word).dictionary_encode(), offsets
