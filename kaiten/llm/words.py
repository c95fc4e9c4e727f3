"""Words of many texts at once, as numpy arrays over one Arrow buffer.

Inside a task the texts of an Arrow batch lie in one byte buffer. Word
boundaries are found on the bytes (every byte of a non-ASCII character is at
least 0x80, so byte classes equal character classes), and each word gets a
64-bit hash of its bytes with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODES = np.arange(256)
#: Bytes that belong to a word when words are separated by ASCII white space.
NOT_SPACE = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))
#: Bytes that belong to a word made of ASCII letters, digits and any non-ASCII character.
LETTERS_DIGITS = ((_CODES >= 0x30) & (_CODES <= 0x39) | (_CODES >= 0x41) & (_CODES <= 0x5A)
                  | (_CODES >= 0x61) & (_CODES <= 0x7A) | (_CODES >= 0x80))
#: Bytes of a line: all but the line feed.
NOT_LINE_FEED = _CODES != 0x0A

_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(max(n, 1 << 16), base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of several texts; those of text i are ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = True, piece: int = 1 << 19) -> np.ndarray:
        """One 64-bit hash per word, computed over pieces of the buffer to bound memory."""
        out = np.empty(len(self.starts), np.uint64)
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        i = 0
        while i < len(out):
            at = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, at + piece, "right")))
            up, down = _power_tables(int(self.ends[j - 1] - at) + 1)
            total = np.zeros(int(self.ends[j - 1] - at) + 1, np.uint64)
            np.cumsum(values[self.data[at:self.ends[j - 1]]] * up[:len(total) - 1], out=total[1:])
            s, e = self.starts[i:j] - at, self.ends[i:j] - at
            out[i:j] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
            i = j
        return mix(out)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text (one longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + most, "right")))
            yield batch.slice(at, end - at)
            at = end
