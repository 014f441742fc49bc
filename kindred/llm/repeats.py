"""A count-min sketch of everything that documents contain, to tell what can occur twice.

Every task counts hashed items (word windows, shingles) of its own texts in a sketch of two
rows. Merged by addition, the sketches never count an item too low. So an item with fewer
than two in either row is unique, and later steps need not compare it with anything; an
item wrongly thought repeated costs work but changes no result.

A task's sketch is mostly empty, so it travels as the distances between its filled cells.
Cells are merged in segments, in parallel, and only one bit a cell is kept: two or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.text import Block, blocks

#: Cells of a row, as a power of two: as many as the items, within these limits. The merged bits take up to 2 x 32 MB.
LEAST_BITS, MOST_BITS = 20, 28
SEGMENT_BITS = 19
#: An item that so many counting tasks have seen is common. It only matters for the order in which items are compared.
COMMON_TASKS = 12
#: Items that a task counts before it passes its sketch on.
HELD_ITEMS = 4_000_000
_ROW = np.uint64(0xC2B2AE3D27D4EB4F)


def _cells(items: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The cell of each item in either row, one row at a time; the second row follows the first."""
    shift = np.uint64(64 - bits)
    yield (items >> shift).astype(np.uint32)
    second = items * _ROW
    second >>= shift
    second += np.uint64(1 << bits)
    yield second.astype(np.uint32)


@dataclass
class Repeated:
    """One bit for each cell that was counted twice or more, and one for eight cells where any is common."""

    bits: int
    flags: np.ndarray
    commons: np.ndarray

    def __contains__(self, item: int) -> bool:
        return bool(self.of(np.array([item], np.uint64))[0])

    def of(self, items: np.ndarray) -> np.ndarray:
        """Whether each item may occur twice; never false for one that does."""
        return self._read(self.flags, items, 0)

    def common(self, items: np.ndarray) -> np.ndarray:
        """Whether each item was seen by at least COMMON_TASKS counting tasks, or shares its cells with such items."""
        return self._read(self.commons, items, 3)

    def _read(self, flags: np.ndarray, items: np.ndarray, shift: int) -> np.ndarray:
        out = np.ones(len(items), bool)
        for cells in _cells(items, self.bits):
            cells >>= np.uint32(shift)
            out &= (flags[cells >> np.uint32(3)] >> (np.uint32(7) - (cells & np.uint32(7))).astype(np.uint8)) & 1 == 1
        return out


def _pack(cells: np.ndarray) -> bytes:
    """Ascending cells as distances, in the width (1, 2 or 4 bytes, told by the first byte) that suits them."""
    gaps = np.diff(cells.astype(np.int64), prepend=0)
    wide = np.uint8 if len(gaps) and gaps.mean() < 200 else np.uint16 if len(gaps) and gaps.mean() < 50_000 else np.uint32
    most = np.iinfo(wide).max
    ends = np.cumsum(gaps // most + 1) - 1
    out = np.full(int(ends[-1]) + 1 if len(ends) else 0, most, wide)
    out[ends] = gaps % most
    return bytes([out.itemsize]) + out.tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    gaps = np.frombuffer(raw, {1: np.uint8, 2: np.uint16, 4: np.uint32}[raw[0]], offset=1)
    return np.cumsum(gaps, dtype=np.int64)[gaps < np.iinfo(gaps.dtype).max]


def find_repeated(docs: DataFrame, items: Callable[[Block], np.ndarray], bytes_per_item: float, column: str = "text") -> Repeated:
    """Sketch the items of all texts. ``bytes_per_item`` only sets the size of the sketch."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, int(np.ceil(np.log2(max(size / bytes_per_item, 1)))) + 1))

    def sketch(batches):
        held, n = [], 0

        def rows():
            found = np.concatenate(held)
            held.clear()
            for cells in _cells(found, bits):
                cells.sort()
                first = np.ones(len(cells), bool)
                first[1:] = cells[1:] != cells[:-1]
                once, again = cells[first], np.unique(cells[~first])
                cuts = np.arange(int(cells[0]) >> SEGMENT_BITS, (int(cells[-1]) >> SEGMENT_BITS) + 1)
                edges = np.append(cuts, cuts[-1] + 1) << SEGMENT_BITS
                a, b = np.searchsorted(once, edges), np.searchsorted(again, edges)
                packed = [[_pack(x[i:j] - np.uint32(e)) for i, j, e in zip(at, at[1:], edges)] for x, at in ((once, a), (again, b))]
                yield pa.RecordBatch.from_arrays([pa.array(cuts.astype(np.int32)), *(pa.array(p, pa.binary()) for p in packed)], names=["segment", "once", "again"])

        for block in blocks(batches, column):
            held.append(items(block))
            n += len(held[-1])
            if n > HELD_ITEMS:
                yield from rows()
                n = 0
        if n:
            yield from rows()

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                seen = counts.setdefault(segment, np.zeros(1 << SEGMENT_BITS, np.uint8))
                cells = _unpack(once)
                seen[cells] = np.minimum(seen[cells] + 1, 200)
                cells = _unpack(again)
                seen[cells] = np.maximum(seen[cells], 2)
        for segment, seen in counts.items():
            bits_ = [np.packbits(x).tobytes() for x in (seen > 1, (seen >= COMMON_TASKS).reshape(-1, 8).any(1))]
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), *(pa.array([b], pa.binary()) for b in bits_)], names=["segment", "flags", "commons"])

    sketches = docs.select(column).mapInArrow(sketch, "segment int, once binary, again binary")
    out = Repeated(bits, np.zeros((2 << bits) >> 3, np.uint8), np.zeros((2 << bits) >> 6, np.uint8))
    merged = sketches.repartition("segment").mapInArrow(merge, "segment int, flags binary, commons binary")
    for row in merged.toLocalIterator():
        for to, found in ((out.flags, row.flags), (out.commons, row.commons)):
            at = row.segment * len(found)
            to[at : at + len(found)] = np.frombuffer(found, np.uint8)
    return out
