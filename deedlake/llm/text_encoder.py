"""Texts to token ids with a tokenizer file of the ``tokenizers`` library."""

import itertools
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deedlake.llm import plain_words
from deedlake.llm.batches import lengths_to_offsets, iter_slices

_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 16 << 10
_SEPARATOR = "~"


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding.

    Set ``by_word`` only for a tokenizer that splits at white space and drops it. The ids are then
    the same, but each task remembers the ids of its latest words, which is several times faster.
    """

    def __init__(self, path: str, *, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._splits_words = by_word and plain_words.can_split(
            json.loads(self._definition)
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and each text's offset in it. Null is empty."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        # Adjacent spaces leave empty words, which have no ids.
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = lists.flatten().dictionary_encode()
        encoded = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        offsets = encoded.offsets.to_numpy()[lists.offsets.to_numpy()]
        return encoded.values.to_numpy(), offsets.astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words, put together from their pieces if the tokenizer allows it."""
        if not self._splits_words:
            return self._look_up(words)
        pieces = plain_words.split(words).dictionary_encode()
        encoded = self._look_up(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(encoded.offsets.to_numpy()[::2], encoded.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words, which are encoded unless they are remembered."""
        # This way round, the hash table holds the words of one call, not all remembered ones.
        places = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        asked = np.flatnonzero(places >= 0)
        rows = np.full(len(words), -1)
        rows[places[asked]] = asked
        new = np.flatnonzero(rows < 0)
        rows[new] = len(self._words) + np.arange(len(new))
        new_words = words.take(new)
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_new(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        word_ids = self._word_ids.take(rows)
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._make_room(rows)
        return word_ids

    def _make_room(self, in_use: np.ndarray) -> None:
        """Free a quarter of the memory, oldest words first. The rows ``in_use`` count as newest."""
        by_age = np.concatenate(
            [np.delete(np.arange(len(self._words)), in_use), in_use]
        )
        sizes = _entry_byte_sizes(self._words, self._word_ids)[by_age]
        kept = by_age[sizes[::-1].cumsum()[::-1] <= _REMEMBERED_BYTES * 3 // 4]
        self._words, self._word_ids = self._words.take(kept), self._word_ids.take(kept)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_letters = plain_words.is_letters(words) & self._splits_words
        parts = [
            *map(
                self._encode_words,
                iter_slices(words.filter(~is_letters), _BYTES_PER_CALL),
            ),
            *map(
                self._encode_letters,
                iter_slices(words.filter(is_letters), _BYTES_PER_CALL),
            ),
        ]
        return pa.concat_arrays(parts).take(is_letters.argsort(kind="stable").argsort())

    def _encode_letters(self, runs: pa.Array) -> pa.ListArray:
        """Runs of lower-case letters go straight to the tokenizer's model. Its earlier steps cost
        more than the model does, and would only spell them in its alphabet."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        ends = [0]
        for run in runs.to_numpy(zero_copy_only=False).tolist():
            spelled = run if run.isascii() else run.translate(self._alphabet)
            ids += [token.id for token in tokenize(spelled)]
            ends.append(len(ids))
        return pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """One call for many words costs half as much as one for each. A separator tells their ids
        apart, unless it is not one token or a word holds that token too."""
        spellings = words.to_numpy(zero_copy_only=False).tolist()
        ids, _ = self._encode_each([f" {_SEPARATOR} ".join([*spellings, ""])])
        ends = np.flatnonzero(ids == self._separator_id)
        if len(ends) == len(spellings):
            ids = np.delete(ids, ends)
            offsets = np.append(0, ends - np.arange(len(ends)))
        else:
            ids, offsets = self._encode_each(spellings)
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        ids = np.fromiter(itertools.chain.from_iterable(lists), np.int32)
        return ids, lengths_to_offsets([len(ids) for ids in lists])

    @cached_property
    def _alphabet(self) -> dict[int, str]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(letter)[0][0] for letter in plain_words.LETTERS
        }

    @cached_property
    def _separator_id(self) -> int:
        ids, _ = self._encode_each([_SEPARATOR])
        return ids[0] if len(ids) == 1 else -1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _entry_byte_sizes(words: pa.Array, word_ids: pa.ListArray) -> np.ndarray:
    """The bytes that each word takes with its ids and the offsets of both."""
    return (
        pc.binary_length(words).to_numpy()
        + 4 * np.diff(word_ids.offsets.to_numpy())
        + 8
    )
