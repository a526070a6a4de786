"""Byte-level BPE vocabulary for encoding chunks, concatenating encodings exactly, and decoding.

A token sequence is the encoding of its text if and only if no token crosses a word boundary and
each adjacent pair within a word is the result of applying the merges to its concatenated bytes.
Whether a position is a word boundary depends on at most four bytes on either side. Both conditions
are therefore local, so two encodings can be spliced wherever they match on four tokens.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from propensa.llm.arrays import flat, list_offsets, to_lists
from propensa.sources.files import read_text
from propensa.sources.schemas import InvalidInputError

# Byte-level pre-tokenization: contractions, letters, digits, other symbols and whitespace.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_AGREEING_TOKENS = 4


class BpeVocabulary:
    """Token bytes indexed by id in merge order (``spellings``), plus the ``special`` token ids."""

    def __init__(
        self, token_bytes: Sequence[bytes], special_tokens: Mapping[str, int]
    ) -> None:
        self.spellings = list(token_bytes)
        self.special = dict(special_tokens)
        self._within_character = [b"\x80" <= token < b"\xc0" for token in token_bytes]

    def encode(self, chunk: bytes) -> list[int]:
        """Encode a short UTF-8 text. Special token strings are mapped to their ids."""
        text = chunk.decode()
        for token in self.special:
            if token in text:
                return self._merger.encode(text, allowed_special="all")
        return self._merger.encode_ordinary(text)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spellings.__getitem__, ids))

    def extend(self, ids: list[int], next_ids: list[int]) -> None:
        """Extend ``ids`` in place to encode its text followed by the text of ``next_ids``.

        Tokens around the boundary are re-encoded in a window that doubles on each side until the
        new and old tokens match at that edge. The boundary must not fall inside a special token.
        """
        margin = _AGREEING_TOKENS
        is_continuation = self._within_character
        lookback = lookahead = 2 * margin
        while True:
            start = max(len(ids) - lookback, 0)
            end = min(lookahead, len(next_ids))
            while start and is_continuation[ids[start]]:
                start -= 1
            while end < len(next_ids) and is_continuation[next_ids[end]]:
                end += 1
            old_ids = ids[start:] + next_ids[:end]
            new_ids = self.encode(self.spell(old_ids)) if ids else old_ids
            if start and new_ids[:margin] != old_ids[:margin]:
                lookback *= 2
            elif end < len(next_ids) and new_ids[-margin:] != old_ids[-margin:]:
                lookahead *= 2
            else:
                ids[start:] = new_ids
                ids += next_ids[end:]
                return

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping null and out-of-range ids."""
        ids = flat(id_lists)
        vocab_size = len(self.spellings)
        indices = np.int32(np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size))
        joined = pc.binary_join(
            to_lists(self._table.take(indices), list_offsets(id_lists)), b""
        )
        texts = [data.decode(errors="replace") for data in joined.to_pylist()]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    @cached_property
    def _table(self) -> pa.Array:
        return pa.array([*self.spellings, b""], pa.binary())

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        reserved = set(self.special.values())
        ranks = {
            token: i
            for i, token in enumerate(self.spellings)
            if token and i not in reserved
        }
        return tiktoken.Encoding(
            "chunks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )


def load_bpe(spark: SparkSession, path: str) -> BpeVocabulary:
    """Load a ``tokenizer.json`` from any file system accessible to the Spark session."""
    return parse_bpe(read_text(spark, path))


def parse_bpe(text: str) -> BpeVocabulary:
    """Parse tokenizer JSON. Only plain byte-level BPE is accepted, as other options change ids."""
    config = json.loads(text)
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    if unsupported := _find_unsupported_options(config):
        raise InvalidInputError(
            f"not a plain byte-level BPE tokenizer: {', '.join(unsupported)}"
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in pairs]
    special = {token["content"]: token["id"] for token in added_tokens}
    ordinary = {token: i for token, i in model["vocab"].items() if token not in special}
    if merged_ids != sorted(i for token, i in ordinary.items() if len(token) > 1):
        raise InvalidInputError(
            "the tokens must be numbered in the order of their merges"
        )

    decoder = _build_byte_decoder()
    id_to_bytes = {
        i: token.translate(decoder).encode("latin-1") for token, i in ordinary.items()
    }
    id_to_bytes |= {i: token.encode() for token, i in special.items()}
    return BpeVocabulary(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], special
    )


def _find_unsupported_options(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = {
        "model": model.get("type") != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
    }
    for name in (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ):
        options[name] = model.get(name)
    for name in ("single_word", "lstrip", "rstrip"):
        options[name] = any(token[name] for token in config.get("added_tokens") or [])
    return [name for name, used in options.items() if used]


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 back to the non-printable bytes they represent in vocab files."""
    non_printable = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(non_printable, start=256))
