"""Words of many texts at once: bounds, hashes and counts as numpy arrays, for use inside Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken together up to so many bytes; a longer one comes alone.
BLOCK = 1 << 21
#: Words are hashed in stretches of so many bytes, or one longer word.
STRETCH = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTES = scramble(np.arange(1, 257, dtype=np.uint64) * ODD)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((int(ODD), pow(int(ODD), -1, 1 << 64))):
            factors = np.full(max(n, STRETCH + 1), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0], _powers[1]


@dataclass
class Block:
    """Consecutive texts: their bytes, where each begins (and the last ends), and their words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each text for which ``table``, with a value for each of the 256, holds."""
        return np.diff(np.concatenate([[0], np.cumsum(table[self.data], dtype=np.int64)])[self.offsets])

    def texts(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        return (whole[a:b] for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; equal words have equal ones, on every machine."""
        out, i = np.empty(len(self.starts), np.uint64), 0
        while i < len(out):
            a = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, a + STRETCH, "right")))
            part = self.data[a : self.ends[j - 1]]
            up, down = _power(len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTES[LOWER[part] if lower else part] * up[: len(part)], out=sums[1:])
            s, e = self.starts[i:j] - a, self.ends[i:j] - a
            out[i:j] = scramble((sums[e] - sums[s]) * down[s])
            i = j
        return out


def blocks(texts: pa.Array) -> Iterator[Block]:
    """The texts in blocks, in order; null ones are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        word = ~SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        before, after = np.concatenate([[False], word[:-1]])[: len(part)], np.concatenate([word[1:], [False]])[: len(part)]
        starts, ends = np.flatnonzero(word & (~before | edge[:-1])), np.flatnonzero(word & (~after | edge[1:])) + 1
        yield Block(part, own, starts, ends, np.searchsorted(starts, own))
        first = last


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = (total + hashes[i : i + len(total)]) * ODD
    return scramble(total)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values``, one for each word, by text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])
