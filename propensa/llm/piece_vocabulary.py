"""An array-backed SentencePiece vocabulary for piece matching and adjacency checks.

Both model types choose a best path through a text's piece lattice. A unigram model weights each
piece by its score. A BPE model allows exactly one path: a sequence of pieces is the BPE encoding if
and only if every adjacent pair is the BPE encoding of its own concatenation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from propensa.llm.arrays import flat, list_offsets, slices_by_size, to_lists
from propensa.llm.words import mix_bits

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
NO_PIECE = -1

_NUM_CODE_POINTS = 0x110000
_PAIR_CACHE_SIZE = 2**22
_IDS_PER_BATCH = 2**16


class PieceVocabulary:
    """The vocabulary of a serialized unigram or BPE model. Its size is fixed by the model file."""

    def __init__(self, model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        self._pieces = [model.id_to_piece(i) for i in ids]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        self._scores = {self._pieces[i]: model.get_score(i) for i in regular_ids}
        # BPE models store negated merge ranks where unigram models store log-probabilities.
        self._merges = all(score.is_integer() for score in self._scores.values())

        self.unknown = model.unk_id()
        self.longest = max(map(len, self._scores))
        self.lengths = np.array([len(piece) for piece in self._pieces])
        self.weights = np.array([model.get_score(i) for i in ids])
        self.lengths[self.unknown], self.weights[self.unknown] = (
            1,
            min(self._scores.values()) - 10,
        )
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.byte_ids = byte_ids if model.is_byte(int(byte_ids[0])) else None
        self.splits_words = not any(
            map(re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search, self._scores)
        )

        # Build a trie keyed by (node, character). Each transition's index is its target node id.
        transitions: dict[int, int] = {}
        piece_by_node = {}
        for i in regular_ids:
            node = -1
            for char in self._pieces[i]:
                node = transitions.setdefault(
                    node * _NUM_CODE_POINTS + ord(char), len(transitions)
                )
            piece_by_node[node] = i
        self._steps = pd.Index(np.array(list(transitions)))
        self._piece_at = np.int32(
            [piece_by_node.get(node, NO_PIECE) for node in range(len(transitions))]
        )

        piece_bytes = [b""] * len(ids)
        for i in regular_ids:
            piece_bytes[i] = self._pieces[i].replace(SPACE_MARKER, " ").encode()
        for byte, i in enumerate(byte_ids):
            piece_bytes[i] = bytes([byte])
        piece_bytes[self.unknown] = model.decode([self.unknown]).encode()
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._prefix = " " if model.normalize("a").startswith(SPACE_MARKER) else ""

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, with ``SPACE_MARKER`` for spaces. Nulls become empty."""
        normalized = [self._model.normalize(text or "") for text in texts.to_pylist()]
        return pa.array(normalized, pa.string())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode id lists to text. Null or out-of-range ids decode as the unknown piece."""
        slices = slices_by_size(np.diff(list_offsets(id_lists)), _IDS_PER_BATCH)
        chunks = [self._spell(id_lists[batch]) for batch in slices]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        ids = flat(id_lists)
        valid_ids = np.int32(
            np.where((ids >= 0) & (ids < len(self._pieces)), ids, self.unknown)
        )
        joined = pc.binary_join(
            to_lists(self._spellings.take(valid_ids), list_offsets(id_lists)), b""
        )
        texts = (data.decode(errors="replace") for data in joined.to_pylist())
        trimmed = pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )
        return pc.if_else(id_lists.is_valid(), trimmed, None)

    def occurrences(
        self, char_codes: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start offsets and ids of matching pieces, one piece length at a time.

        ``max_lengths`` caps the match length at each offset. A character that is not in the
        vocabulary matches the unknown piece.
        """
        starts = np.arange(len(char_codes))
        nodes = np.full(len(char_codes), -1)
        for length in range(1, self.longest + 1):
            nodes = self._steps.get_indexer(
                nodes * _NUM_CODE_POINTS + char_codes[length - 1 :][starts]
            )
            ids = np.where(nodes >= 0, self._piece_at[nodes], NO_PIECE)
            if length == 1:
                ids[ids == NO_PIECE] = self.unknown
            matches = np.flatnonzero(ids != NO_PIECE)
            yield starts[matches], ids[matches]
            extendable = np.flatnonzero((nodes >= 0) & (max_lengths[starts] > length))
            starts = starts[extendable]
            nodes = nodes[extendable]

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each right piece can follow its left piece, which may be ``NO_PIECE``."""
        if not self._merges:
            return np.ones(len(right_ids), bool)
        pair_keys = left_ids.astype(np.int64) * len(self._pieces) + right_ids
        slots = mix_bits(pair_keys.view(np.uint64)).view(np.int64) & (
            _PAIR_CACHE_SIZE - 1
        )
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            allowed = [
                self._stay_apart(*divmod(key, len(self._pieces)))
                for key in new_keys.tolist()
            ]
            self._answers[slots[misses]] = entries[misses] = (2 * new_keys + allowed)[
                inverse
            ]
        return entries & 1 == 1

    @cached_property
    def _answers(self) -> np.ndarray:
        """Direct-mapped cache: each slot holds its latest id pair, with the result in the low bit."""
        dtype = np.min_scalar_type(-2 * len(self._pieces) ** 2)
        return np.full(_PAIR_CACHE_SIZE, np.iinfo(dtype).min, dtype)

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        if left_id == NO_PIECE or self.unknown in (left_id, right_id):
            return True
        pair = [self._pieces[left_id], self._pieces[right_id]]
        symbols = list("".join(pair))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -np.inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols == pair
