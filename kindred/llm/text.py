"""Vectorized reading of text columns inside Arrow tasks.

A block is a run of whole texts as one byte array. Words, windows and hashes are then
array operations over the block, so no Python code runs per word. A block holds about
``BLOCK_BYTES`` of text (one longer text is a block of its own), which bounds the memory
of a task whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: Bytes that separate words for window and shingle operators: space and \x09-\x0D.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)


class Numbers(dict):
    """Numbers words in order of appearance and lists those added since the list was last emptied."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


@dataclass
class Block:
    """Whole texts: ``data[offsets[i]:offsets[i + 1]]`` is text i of rows ``first`` onward of its batch."""

    batch: pa.RecordBatch
    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> pa.Array:
        return self.batch.column(name).slice(self.first, len(self))

    def ints(self, name: str) -> np.ndarray:
        return self.column(name).to_numpy(zero_copy_only=False)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of Arrow batches in blocks; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        if not len(texts):
            continue
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield Block(batch, at, raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to


@dataclass
class Words:
    """Words of a block: byte range and owning text of each, and ``bounds[i]:bounds[i + 1]`` the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are no separator; a run never crosses from one text into the next."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    powers = np.full(int(lengths.max()) + 1, _STEP[0] | np.uint64(1), np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    values = _BYTE[data[np.repeat(words.starts, lengths) + place]] * powers[place]
    return mix(np.add.reduceat(values, firsts))


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes; entry i starts at word i."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _STEP[seed] + hashes[k : k + n]
    return mix(total)


def window_starts(words: Words, width: int) -> np.ndarray:
    """Word numbers at which a window of ``width`` words fits into its text."""
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    return np.repeat(words.bounds[:-1], counts) + np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated integers start .. start + length - 1 of every range."""
    lengths = np.asarray(lengths, np.int64)
    return np.repeat(np.asarray(starts, np.int64) - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
