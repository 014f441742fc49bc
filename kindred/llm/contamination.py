"""Passages of benchmark items inside documents, found with an FM-index per shard of text.

A shard is a block of whole documents. Its words become symbols, and only stretches of words
that benchmark phrases use are indexed, as no other stretch can hold a phrase. The index is
the Burrows-Wheeler transform of the shard in a wavelet matrix. All phrases are searched
backward at once, a word a step; the occurrences are located by walking to the next sampled
suffix position, and their spans are merged.

The phrases are read in parts of bounded size, and every part is broadcast and searched in
all documents, so a benchmark of any size fits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.text import blocks, hash_words, ranges, split_words

WIDTH = 13
#: Bytes of benchmark text whose phrases are searched in one pass.
PART_BYTES = 16 << 20
#: Every so many positions the index keeps one.
SAMPLE = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are runs of digits, lower-case letters and bytes beyond ASCII.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def read_words(data: np.ndarray, offsets: np.ndarray):
    data = _LOWER[data]
    words = split_words(data, offsets, _SEPARATORS)
    return words, hash_words(data, words)


@dataclass
class Phrases:
    """Windows of the items: the last ``lengths[i]`` entries of row i are the words of phrase i, as numbers from 2 on."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[np.ndarray]  # of each phrase, the items that have it, as places in ``names``
    names: list[str]


def phrases_of(items: list[tuple[str | None, str | None]], width: int = WIDTH) -> Phrases:
    """All runs of ``width`` words of the (id, text) items; a shorter item is one phrase, one without words none.

    Items without an id count in texts but can't be named.
    """
    raw = [(t or "").encode() for _, t in items]
    offsets = np.append(0, np.cumsum([len(r) for r in raw])).astype(np.int64)
    words, hashes = read_words(np.frombuffer(b"".join(raw), np.uint8), offsets)
    vocabulary = np.unique(hashes)
    number = np.searchsorted(vocabulary, hashes) + 2
    names = sorted({str(i) for i, _ in items if i is not None})
    place = {n: k for k, n in enumerate(names)}
    found: dict[bytes, set[int]] = {}
    for (item, _), start, end in zip(items, words.bounds, words.bounds[1:]):
        for at in range(start, max(end - width, start) + 1) if end > start else ():
            found.setdefault(number[at : min(at + width, end)].astype(np.int32).tobytes(), set()).update(() if item is None else (place[str(item)],))
    table = np.zeros((len(found), width), np.int32)
    lengths = np.array([len(k) // 4 for k in found], np.int64)
    for row, key in zip(table, found):
        row[width - len(key) // 4 :] = np.frombuffer(key, np.int32)
    return Phrases(vocabulary, table, lengths, [np.array(sorted(s), np.int64) for s in found.values()], names)


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by doubling the compared length."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        next_ = np.full(n, -1, np.int64)
        next_[:-step] = rank[step:]
        key = rank * (int(rank.max()) + 2) + next_ + 1
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(np.diff(key[order]) > 0))
        rank = np.empty(n, np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= n:
            return order


class FMIndex:
    """Counts and locates runs of symbols in a text that ends with the only 0."""

    def __init__(self, text: np.ndarray):
        suffixes = sort_suffixes(text)
        last = text[suffixes - 1]
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        self.sampled = suffixes % SAMPLE == 0
        self.positions = np.where(self.sampled, suffixes, -1)
        self.levels: list[tuple[int, np.ndarray, int]] = []  # bit, ones before each place, number of zeros
        rest = last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)), int(len(rest) - ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``end`` of the transform."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol of the transform at each row."""
        out = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = ones[row + 1] - ones[row]
            out |= up << bit
            row = np.where(up == 1, zeros + ones[row], row - ones[row])
        return out

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, found from its last word to its first."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.positions))
        for k in range(phrases.shape[1]):
            open_ = np.flatnonzero((lengths > k) & (low < high))
            symbol = phrases[open_, -1 - k].astype(np.int64)
            known = symbol < len(self.smaller) - 1
            before = self.smaller[np.where(known, symbol, 0)]
            low[open_] = np.where(known, before + self.rank(symbol, low[open_]), 0)
            high[open_] = np.where(known, before + self.rank(symbol, high[open_]), 0)
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """The text position of each suffix: steps back to a sampled one, plus its position."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[row])):
            symbol = self.symbol(row[open_])
            row[open_] = self.smaller[symbol] + self.rank(symbol, row[open_])
            steps[open_] += 1
        return self.positions[row] + steps


def find_phrases(hashes: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase of every occurrence in a block of documents."""
    none = np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(hashes):
        return none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == hashes
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    ends[:-1] &= ~known[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(hashes))]
    begins[edges], ends[edges - 1] = known[edges], known[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = ends - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return none, none
    # each stretch is followed by a 1, and the shard ends with the only 0
    origin = ranges(starts, sizes + 1)
    text = np.append(np.append(at, 0)[origin] + 2, 0)
    text[np.cumsum(sizes + 1) - 1] = 1
    index = FMIndex(text)
    low, high = index.search(phrases.words, phrases.lengths)
    return origin[index.locate(ranges(low, high - low))], np.repeat(np.arange(len(low)), high - low)


def _spans(found: DataFrame, key: str) -> DataFrame:
    """Unite the covered words and items of the parts of a benchmark."""
    return found.groupBy(key).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", width: int = WIDTH) -> DataFrame:
    """Rows of (key, n_words, spans, items), one per document.

    ``spans`` are merged ranges [start, end) of words inside any occurrence of a benchmark phrase,
    ``items`` the ids, as strings, of items with an occurring phrase. Null texts have no words.
    Keys are expected to be unique if the benchmark is larger than one part.
    """
    known = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_words long, spans array<struct<start:int,end:int>>, items array<string>"

    def search(shared):
        def task(batches):
            for block in blocks(batches, text):
                phrases = shared.value
                words, hashes = read_words(block.data, block.offsets)
                start, which = find_phrases(hashes, words.bounds, phrases)
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + phrases.lengths[which], -1)
                hit = np.append(np.cumsum(change)[:-1] > 0, False)
                first, last = hit.copy(), hit.copy()
                first[1:] &= ~hit[:-1]
                last[:-1] &= ~hit[1:]
                edges = words.bounds[1:-1][words.bounds[1:-1] > 0]
                first[edges], last[edges - 1] = hit[edges], hit[edges - 1]
                first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
                owner = np.searchsorted(words.bounds, first, "right") - 1
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(block)))).astype(np.int32)
                base = words.bounds[owner]
                pair = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (first, last)], names=["start", "end"])
                named: list[set[int]] = [set() for _ in range(len(block))]
                for doc, phrase in set(zip((np.searchsorted(words.bounds, start, "right") - 1).tolist(), which.tolist())):
                    named[doc].update(phrases.items[phrase].tolist())
                columns = [pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(ends, pair), pa.array([[phrases.names[i] for i in sorted(s)] for s in named], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([block.column(key), *columns], names=[key, "n_words", "spans", "items"])

        return docs.select(key, text).mapInArrow(task, schema)

    found = None
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        part_found = search(docs.sparkSession.sparkContext.broadcast(phrases_of([(r.item, r.text) for r in rows], width)))
        found = part_found if found is None else found.unionByName(part_found)
    return found if parts == 1 else _spans(found, key)


def covered_words(spans: str = "spans"):
    """Number of words in spans, which may overlap if they come from several parts of a benchmark."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")),
        lambda acc, s: F.struct((acc.n + F.greatest(s.end - F.greatest(s.start, acc.to), F.lit(0))).alias("n"), F.greatest(acc.to, s.end).alias("to")),
        lambda acc: acc.n,
    )


def is_contaminated(n_hit, n_words):
    """A twentieth of a document's words, and at least one, come from benchmark phrases."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
