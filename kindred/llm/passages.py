"""Removal of passages that another document has already.

A window is ``width`` consecutive words. A word goes if a window over it also starts in a
document with a smaller id. All windows are judged on the given texts, not on what is left.

1. A count-min sketch of all windows tells which of them can occur twice.
2. Only these are grouped, exactly, by 96-bit hashes. Each task settles its own copies
   first, so of a window that very many documents share one row per task is left.
3. The starts found go back to their documents, which drop the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm.repeats import find_repeated
from kindred.llm.text import Words, blocks, hash_windows, hash_words, split_words, window_starts

#: Candidate windows that a task gathers before it settles and passes them on.
HELD_WINDOWS = 2_000_000


def _narrow(values: np.ndarray) -> bytes:
    """Integers as distances from their least, in as few bytes each as these need."""
    low = int(values.min())
    span = int(values.max()) - low
    kind = np.dtype(next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if span <= np.iinfo(k).max))
    return np.array([low, kind.itemsize], np.int64).tobytes() + (values - values.dtype.type(low)).astype(kind).tobytes()


def _wide(raw: bytes) -> np.ndarray:
    low, size = np.frombuffer(raw, np.int64, 2).tolist()
    return np.frombuffer(raw, f"u{size}", offset=16).astype(np.int64) + low


#: How to read the columns of a packed row: two parts of the window's hash, document, first word.
_READ = (lambda raw: np.frombuffer(raw, np.uint64), lambda raw: np.frombuffer(raw, np.uint32), _wide, _wide)


def settle(window: np.ndarray, rest: np.ndarray, doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort occurrences by window and document; True where a smaller document has the window."""
    order = np.lexsort((word, doc, rest, window))
    window, rest, doc, word = (x[order] for x in (window, rest, doc, word))
    new = np.ones(len(window), bool)
    new[1:] = (window[1:] != window[:-1]) | (rest[1:] != rest[:-1])
    first = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    return doc > first, [window, rest, doc, word]


def repeated_starts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """One row of (key, starts) for each document with windows that a smaller document has: their first words.

    Null texts and texts of fewer words have no window.
    """
    spark = docs.sparkSession

    def windows(block):
        words = split_words(block.data, block.offsets)
        return hash_windows(hash_words(block.data, words), width)[window_starts(words, width)]

    shared = spark.sparkContext.broadcast(find_repeated(docs, windows, bytes_per_item=6, column=text))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rows(parts: list[np.ndarray], bucket: np.ndarray, settled: bool):
        """One row for each bucket; the parts are in order of their buckets."""
        if not len(bucket):
            return
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(bucket))
        pack = [np.ndarray.tobytes] * (len(parts) - 2) + [_narrow] * 2
        columns = [pa.array([f(p[i:j]) for i, j in zip(starts, ends)], pa.binary()) for f, p in zip(pack, parts)]
        if settled:
            columns = [pa.nulls(len(starts), pa.binary())] * 2 + columns
        yield pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int32)), *columns], names=["bucket", "window", "rest", "doc", "word"])

    def candidates(batches):
        held, n = [], 0

        def passed_on():
            found, parts = settle(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            yield from rows([x[~found] for x in parts], ((parts[0][~found] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), False)
            doc, word = parts[2][found], parts[3][found]
            order = np.argsort(doc % buckets, kind="stable")
            yield from rows([doc[order], word[order]], (doc % buckets)[order], True)

        for block in blocks(batches, text):
            words = split_words(block.data, block.offsets)
            hashes = hash_words(block.data, words)
            at = window_starts(words, width)
            window = hash_windows(hashes, width)[at]
            maybe = shared.value.of(window)
            at, window = at[maybe], window[maybe]
            owner = np.searchsorted(words.bounds, at, "right") - 1
            rest = (hash_windows(hashes, width, 1)[at] >> np.uint64(32)).astype(np.uint32)
            held.append((window, rest, block.ints(key)[owner], (at - words.bounds[owner]).astype(np.int32)))
            n += len(at)
            if n > HELD_WINDOWS:
                yield from passed_on()
                n = 0
        if n:
            yield from passed_on()

    def compare(batches):
        open_, doc, word = [], [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if row[0] is None:
                    doc.append(_wide(row[2]))
                    word.append(_wide(row[3]))
                else:
                    open_.append([read(x) for x, read in zip(row, _READ)])
        if open_:
            found, parts = settle(*(np.concatenate(x) for x in zip(*open_)))
            doc.append(parts[2][found])
            word.append(parts[3][found])
        if doc:
            doc, word = np.concatenate(doc), np.concatenate(word)
            order = np.argsort(doc % buckets, kind="stable")
            yield from rows([doc[order], word[order]], (doc % buckets)[order], True)

    def gather(batches):
        found = [[_wide(x) for x in column.to_pylist()] for batch in batches for column in batch.columns[3:]]
        if not found:
            return
        doc, word = (np.concatenate([x for part in found[i::2] for x in part]) for i in (0, 1))
        order = np.argsort(doc, kind="stable")
        doc, word = doc[order], word[order]
        starts = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1)) if len(doc) else np.zeros(0, np.int64)
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(starts, len(doc))), pa.array(word)).cast(pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(doc[starts]), lists], names=[key, "starts"])

    known = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias(key), text)
    packed = "bucket int, window binary, rest binary, doc binary, word binary"
    settled = known.mapInArrow(candidates, packed).repartition("bucket").mapInArrow(compare, packed)
    return settled.repartition("bucket").mapInArrow(gather, f"`{key}` long, starts array<int>")


def kept_text(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep]
    firsts = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(firsts, lengths) + inside] = data[np.repeat(starts, lengths) + inside]
    count = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    ends = np.append(firsts, len(out))[count]
    drop = ends[1:][np.diff(count) > 0] - 1  # the space after the last word of a text
    offsets = ends - np.concatenate([[0], np.cumsum(np.diff(count) > 0)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(out, drop)))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """Replace each text by its kept words joined by one space, and add ``n_words`` and ``n_removed``.

    All rows and columns stay. A null text stays null, with no words. Rows with one key are
    one document to others, but each is cut by its own rows' starts, so keys should be unique;
    rows with a null key are left whole. Columns named like the two counts are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    starts = repeated_starts(docs, key, text, width).toDF("__key", "__starts")

    def cut(batches):
        for block in blocks(batches, text):
            words = split_words(block.data, block.offsets)
            change = np.zeros(len(words.starts) + 1, np.int64)
            found = block.column("__starts")
            counts = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)
            at = np.repeat(words.bounds[:-1], counts) + found.flatten().to_numpy(zero_copy_only=False)
            np.add.at(change, at, 1)
            np.add.at(change, at + width, -1)
            keep = np.cumsum(change[:-1]) == 0
            total = np.diff(words.bounds)
            left = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.bounds])
            new = kept_text(block.data, words, keep).cast(pa.string())
            if block.column(text).null_count:
                new = pc.if_else(block.column(text).is_null(), None, new)
            columns = [new if c == text else block.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total), pa.array(total - left)], names=[*kept, "n_words", "n_removed"])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.select(*kept).join(starts, F.col(key).cast("long") == F.col("__key"), "left").drop("__key").mapInArrow(cut, schema)
