"""Words and word n-grams of whole Arrow batches as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. These are single bytes in UTF-8, so words are found on the raw bytes of
an Arrow string array, for all rows at once, without making a Python string per word.

Hashes are differences of running sums (each byte, or word, weighted by a power of an odd
base modulo 2^64), so every n-gram of a text costs the same few operations whatever n is.
They only propose matches between texts; callers that need certainty compare the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Rows are worked on in runs of about this many bytes of text, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def _power_run(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of `base` modulo 2^64, kept between calls up to a slice's length."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The hash of values[start:end] for each pair, equal for equal runs wherever they stand."""
    inverse = pow(base, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_run(base, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_run(inverse, len(values) + 1)[starts])


def run_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each run of words [first, end), given the hashes of all words."""
    return _run_hashes(hashes, first, end, _WORD_BASE)


@dataclass
class Words:
    """The words of a run of rows: row index, byte span in `data` and hash of each, in text order."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of `n` words within one row."""
        if len(self.row) < n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        first = np.flatnonzero(self.row[: len(self.row) - n + 1] == self.row[n - 1 :])
        return first, run_hashes(self.hash, first, first + n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the n + 1 offsets of the rows in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw, at


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs [from, to) of rows whose texts have about `max_bytes` bytes; a longer text stands alone."""
    if not len(texts):
        return
    at = text_bytes(texts)[1]
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + max_bytes, side="right")) - 1)
        yield begin, min(end, len(texts))
        begin = end


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, folded: np.ndarray | None = None) -> Words:
    """The words of all rows. `folded` maps each byte to the one it is hashed as (as in lower case)."""
    raw, at = text_bytes(texts)
    raw, at = raw[at[0] : at[-1]], at - at[0]
    # A separator between rows keeps the last word of one apart from the first of the next.
    apart = np.zeros(len(raw) + len(texts) + 1, dtype=bool)
    place = np.arange(len(raw)) + np.repeat(np.arange(len(texts)), np.diff(at)) + 1
    apart[place] = ~separators[raw]
    turns = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    begins, stops = turns[0::2], turns[1::2]
    if len(stops) < len(begins):
        stops = np.append(stops, len(apart))
    row = np.searchsorted(at[1:] + np.arange(1, len(texts) + 1), begins - 1, side="right")
    start, end = begins - 1 - row, stops - 1 - row
    values = _BYTE_VALUES[raw if folded is None else folded[raw]]
    return Words(raw, row, start, end, _run_hashes(values, start, end, _BASE))
