"""Content-defined chunking, which splits identical passages into identical chunks.

A rolling Gear hash (Xia et al., "FastCDC") covers the last 16 bytes, and a chunk ends where the
hash falls below a threshold. An edit therefore shifts only nearby boundaries and leaves later
chunks unchanged.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from propensa.llm.arrays import Texts, utf8_bytes
from propensa.llm.words import mix_bits

_WINDOW_BYTES = 16
_GEAR_TABLE = mix_bits(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks of about ``mean_bytes``.

    Chunks range from a quarter to eight times that size, though a text's last chunk may be shorter.
    Boundaries never fall inside a UTF-8 character or any of the ``kept_whole`` strings.
    """

    mean_bytes: int
    kept_whole: tuple[bytes, ...] = ()

    def __post_init__(self) -> None:
        if not 4 <= self.mean_bytes <= 2**15:
            raise ValueError(
                f"chunks have 4 to {2**15} bytes on average, got {self.mean_bytes}"
            )

    def split(self, texts: Texts) -> Iterator[list[bytes]]:
        """Yield a list of chunks for each text. Null or empty texts yield an empty list."""
        data, offsets = utf8_bytes(texts)
        values = np.frombuffer(data, np.uint8)
        can_split = np.append(values & 0xC0 != 0x80, True)
        for protected in self.kept_whole:
            for match in re.finditer(re.escape(protected), data):
                can_split[match.start() + 1 : match.end()] = False

        min_size = self.mean_bytes // 4
        max_size = self.mean_bytes * 8
        hits = (
            np.flatnonzero(
                rolling_hashes(values) < 2**16 // (self.mean_bytes - min_size)
            )
            + 1
        )
        candidates = [*hits[can_split[hits]].tolist(), len(data) + min_size]
        for start, end in pairwise(offsets.tolist()):
            chunks = []
            while start < end:
                cut = min(candidates[bisect_left(candidates, start + min_size)], end)
                if cut > start + max_size:
                    cut = next(
                        (pos for pos in range(start + max_size, cut) if can_split[pos]),
                        cut,
                    )
                chunks.append(data[start:cut])
                start = cut
            yield chunks


def rolling_hashes(values: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = 2 * hash + gear[byte]`` at each byte by doubling the window."""
    hashes, width = _GEAR_TABLE[values], 1
    while width < _WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes
