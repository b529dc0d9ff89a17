"""SentencePiece segmentation as a best-path search that can be split at any text position.

A path is a sequence of pieces covering the text. In a unigram model, a piece's weight is its score.
In a byte-pair (BPE) model, a transition is valid only if encoding the two pieces together yields
the same two pieces. Exactly one path has only valid transitions, and it is the model's own encoding
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

The *state* of a path at a chunk boundary is how far its last piece extends past the boundary and,
for BPE models, the piece itself. A chunk's *transfer matrix* holds the best weight from each entry
state to each exit state. Matrices multiply associatively in the max-plus semiring.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

State = tuple[int, str]
Matrix = dict[tuple[State, State], float]

TOKEN_BOUNDARY_STATE: State = (0, "")

# Protobuf fields that disable the normalizer when appended to a model: no character map,
# no dummy prefix, no removal of extra spaces.
_WITHOUT_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


class Chunk(NamedTuple):
    """The text ``window[start:stop]``, with a maximum piece length of context on each side where
    the document allows. A piece belongs to the chunk in which it starts."""

    window: str
    start: int
    stop: int


class _Step(NamedTuple):
    weight: float
    text: str
    before: "_Step | None"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece unigram or BPE model."""

    proto: bytes

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self.proto,)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    def cut(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Normalize ``text`` and split it into fixed-size chunks, returning at least one."""
        text = self.processor.normalize(text)
        margin = self._longest
        chunks = []
        for start in range(0, max(len(text), 1), chunk_chars):
            offset = max(start - margin, 0)
            stop = min(start + chunk_chars, len(text))
            chunks.append(
                Chunk(text[offset : stop + margin], start - offset, stop - offset)
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> Matrix:
        """Return the finite entries of the chunk's transfer matrix, up to an additive constant."""
        inner_span = self._inner_stretch(chunk)
        return {
            (entry_state, exit_state): path.weight
            for entry_state in self._entry_states(chunk)
            for exit_state, path in self._best_paths(
                chunk, inner_span, entry_state
            ).items()
        }

    def backtrace(
        self, chunk: Chunk, entry_state: State, exit_state: State
    ) -> list[int]:
        """Return the token ids along the chunk's best path between two states."""
        step = self._best_paths(chunk, self._inner_stretch(chunk), entry_state)[
            exit_state
        ]
        segments = []
        while step.before:
            segments.append(step.text)
            step = step.before
        unk_id = self._plain.unk_id()
        ids = self._plain.encode(chunk.window[max(chunk.start - 1, 0) : chunk.start])
        n_context_ids = len(ids)
        for segment_ids in self._plain.encode(segments[::-1], num_threads=1):
            # Without byte fallback, consecutive unknown characters share a single id.
            ids += (
                segment_ids[1:]
                if ids[-1:] == segment_ids[:1] == [unk_id]
                else segment_ids
            )
        return ids[n_context_ids:]

    def _entry_states(self, chunk: Chunk) -> set[State]:
        window, start, _ = chunk
        if self._is_break(window, start):
            return {TOKEN_BOUNDARY_STATE}
        return {
            (pos + len(piece) - start, self._context(window, pos + len(piece), piece))
            for pos in range(start)
            for piece in self._pieces_at(window, pos)
            if pos + len(piece) >= start
        }

    def _inner_stretch(self, chunk: Chunk) -> range:
        """Return the span between the chunk's first and last forced token boundaries. Every path
        passes through both, so the span favours no state and is searched as a single step.
        """
        window, start, stop = chunk
        first = next(
            (pos for pos in range(start, stop) if self._is_break(window, pos)), stop
        )
        last = next(
            (pos for pos in range(stop, first, -1) if self._is_break(window, pos)),
            first,
        )
        return range(first, last)

    def _best_paths(
        self, chunk: Chunk, inner_span: range, entry_state: State
    ) -> dict[State, _Step]:
        """Run a Viterbi search from one entry state and return the last step to each exit state."""
        window, start, stop = chunk
        paths_by_end: dict[int, dict[str, _Step]] = defaultdict(dict)
        paths_by_end[start + entry_state[0]][entry_state[1]] = _Step(0.0, "", None)
        while (pos := min(paths_by_end, default=stop)) < stop:
            for context, path in paths_by_end.pop(pos).items():
                for text, weight in self._steps(window, pos, context, inner_span):
                    end = pos + len(text)
                    best_paths = paths_by_end[end]
                    key = self._context(window, end, text)
                    if (
                        key not in best_paths
                        or path.weight + weight > best_paths[key].weight
                    ):
                        best_paths[key] = _Step(path.weight + weight, text, path)
        return {
            (end - stop, context): path
            for end, paths in paths_by_end.items()
            for context, path in paths.items()
        }

    def _steps(
        self, text: str, pos: int, context: str, inner_span: range
    ) -> Iterator[tuple[str, float]]:
        if pos in inner_span:
            yield text[pos : inner_span.stop], 0.0
            return
        for piece in self._pieces_at(text, pos):
            if self._is_unigram:
                yield piece, self._scores.get(piece, self._unknown_score)
            elif self._may_follow(context, piece):
                yield piece, -1.0

    def _pieces_at(self, text: str, pos: int) -> list[str]:
        """Return the character at ``pos``, even if unknown, and longer pieces starting there."""
        ends = range(pos + 2, min(pos + self._longest, len(text)) + 1)
        return [
            text[pos],
            *(piece for end in ends if (piece := text[pos:end]) in self._scores),
        ]

    def _context(self, text: str, end: int, piece: str) -> str:
        """Return ``piece`` if the next transition depends on it, otherwise an empty string."""
        return "" if self._is_unigram or self._is_break(text, end) else piece

    def _is_break(self, text: str, pos: int) -> bool:
        """Return whether ``pos`` is a forced token boundary, which no piece can span."""
        return pos == 0 or text[pos - 1 : pos + 1] not in self._inner_pairs

    @cached_property
    def _may_follow(self):
        processor = self._plain

        def encode_piece(piece: str) -> list[int]:
            return (
                [processor.piece_to_id(piece)]
                if len(piece) > 1
                else processor.encode(piece)
            )

        @lru_cache(maxsize=1 << 16)
        def is_valid_transition(prev: str, piece: str) -> bool:
            return processor.encode(prev + piece) == encode_piece(prev) + encode_piece(
                piece
            )

        return is_valid_transition

    @cached_property
    def _plain(self) -> SentencePieceProcessor:
        """A processor for text that is already normalized."""
        return SentencePieceProcessor(model_proto=self.proto + _WITHOUT_NORMALIZER)

    @cached_property
    def _is_unigram(self) -> bool:
        """Whether this is a unigram model, the only type that supports n-best encoding."""
        try:
            return bool(self.processor.nbest_encode("a", nbest_size=2))
        except RuntimeError:
            return False

    @cached_property
    def _scores(self) -> dict[str, float]:
        model = self.processor
        return {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(model.vocab_size())
            if not (model.is_control(piece_id) or model.is_byte(piece_id))
            and not (model.is_unknown(piece_id) or model.is_unused(piece_id))
        }

    @cached_property
    def _unknown_score(self) -> float:
        return min(self._scores.values()) - 10.0

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._scores))

    @cached_property
    def _inner_pairs(self) -> set[str]:
        return {
            piece[pos : pos + 2]
            for piece in self._scores
            for pos in range(len(piece) - 1)
        }


def max_plus_product(
    left: Matrix, right: Matrix
) -> tuple[Matrix, dict[tuple[State, State], State]]:
    """Return the max-plus product of two matrices and the best intermediate state per entry."""
    transitions = defaultdict(list)
    for (mid_state, exit_state), weight in right.items():
        transitions[mid_state].append((exit_state, weight))
    product, argmax = {}, {}
    for (src, mid_state), left_weight in sorted(left.items()):
        for dst, right_weight in transitions[mid_state]:
            if left_weight + right_weight > product.get((src, dst), -math.inf):
                product[src, dst], argmax[src, dst] = (
                    left_weight + right_weight,
                    mid_state,
                )
    return product, argmax


def find_boundary_states(matrices: Sequence[Matrix]) -> list[tuple[State, State]]:
    """Return each chunk's entry and exit states on the document's best path.

    Adjacent matrices are multiplied bottom-up in a balanced tree. A top-down pass then splits each
    product into its two halves at the best intermediate state.
    """
    if len(matrices) == 1:
        return [(TOKEN_BOUNDARY_STATE, TOKEN_BOUNDARY_STATE)]
    pairs = [
        max_plus_product(*matrices[i : i + 2]) for i in range(0, len(matrices) - 1, 2)
    ]
    parent_states = find_boundary_states(
        [*(product for product, _ in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (_, argmax), (src, dst) in zip(pairs, parent_states, strict=False):
        states += [(src, argmax[src, dst]), (argmax[src, dst], dst)]
    return states + parent_states[len(pairs) :]
