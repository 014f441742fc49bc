"""Byte-pair encoding and decoding of document texts with a public tokenizer file.

New words of a task are encoded together. An index maps every pair that the vocabulary can
merge to all its positions in these words; the pairs are merged in ascending rank, each at
all its positions at once, and every merge updates the positions of the pairs beside it.
Known words come from a bounded memo, as a text repeats most of its words.

The file is read on the driver and its tables are broadcast; they are as large as the
vocabulary, whatever the number of documents.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kindred.llm.text import Numbers

#: Words whose encoding a task remembers before it starts afresh.
MEMO_WORDS = 300_000
#: Characters of text that are encoded together, one longer text aside.
PART_CHARS = 8_000_000

#: The split pattern of lower-case vocabularies with word ends, and the same for Latin-1 texts only.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORD = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
    r"|[^\t-\r \x85\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+"
)


def byte_symbols() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies: itself, or the next letter from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(0x100 + hidden.index(b)) for b in range(256)]


class PairMergeTokenizer:
    """Encodes and decodes as the file's own library does, for byte-level BPE files with word ends.

    Supports lower-casing normalizers with a split pattern, as in ``word_bpe_49k.json``.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        steps = {s["type"] for s in spec["normalizer"]["normalizers"]}
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or steps != {"NFC", "Replace", "Lowercase"} or level["type"] != "ByteLevel" or spec["decoder"]:
            raise ValueError("this tokenizer file needs another normalizer, pre-tokenizer or decoder")
        suffix = model["end_of_word_suffix"] or ""
        self.vocab = model["vocab"]
        self.tokens = {str(i): t for t, i in self.vocab.items()}
        self.special = {t["content"]: str(t["id"]) for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.latin = split["pattern"]["Regex"] == WORD
        self.merged = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in model["merges"]]
        keys = np.array([a << 32 | b for a, b, _ in self.merged], np.int64)
        self.key_ranks = np.argsort(keys)
        self.keys = keys[self.key_ranks]
        symbols = byte_symbols()
        self.inner = np.array([self.vocab[s] for s in symbols], np.int32)
        self.last = np.array([self.vocab[s + suffix] for s in symbols], np.int32)
        self.names = {i: str(i) for i in self.vocab.values()} | {-1: "|"}
        self.memo, self.known = Numbers(), []

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or -1 for pairs that never merge."""
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.key_ranks[at], -1)

    def merge(self, words: list[str]) -> list[str]:
        """Encode distinct words through one pair occurrence index; ids as decimal text joined by spaces."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        firsts = np.cumsum(lengths + 1) - lengths
        data = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
        symbols = self.inner[data]
        symbols[firsts + lengths - 1] = self.last[data[firsts + lengths - 1]]
        symbols[firsts + lengths] = symbols[0] = -1  # between words
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray, ranks: np.ndarray) -> None:
            found = ranks >= 0
            places, ranks = places[found], ranks[found]
            order = np.argsort(ranks, kind="stable")
            ranks = ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, part in zip(ranks[np.r_[0, cuts]].tolist() if len(ranks) else (), np.split(places[order], cuts)):
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(part)

        add(np.arange(len(symbols) - 1, dtype=np.int32), self.ranks_of(symbols[:-1], symbols[1:]))
        while active:
            rank = heapq.heappop(active)
            a, b, joined = self.merged[rank]
            places = where.pop(rank)
            i = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
            j = after[i]
            held = (symbols[i] == a) & (symbols[j] == b)  # an earlier merge may have taken one of the two
            i, j = i[held], j[held]
            if a == b and len(i) > 1:  # in a run of equal symbols the leftmost pairs merge
                taken, kept = -1, []
                for n, (x, y) in enumerate(zip(i.tolist(), j.tolist())):
                    if x != taken:
                        kept.append(n)
                        taken = y
                i, j = i[kept], j[kept]
            if not len(i):
                continue
            symbols[i], symbols[j] = joined, -2
            k = after[j]
            after[i], before[k] = k, i
            h = before[i]
            left = np.concatenate([h, i])
            add(left, self.ranks_of(symbols[left], symbols[np.concatenate([i, k])]))
        kept = np.flatnonzero(symbols != -2)
        text = " ".join(map(self.names.__getitem__, symbols[kept].tolist()))
        return text[2:-2].split(" | ") if words else []

    def words(self, text: str) -> list[str]:
        """Normalized words of a text without special tokens."""
        if not text.isascii():
            # a capital sigma becomes the same letter in any place, not the form for word ends
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        text = text.lower()
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.word_pattern.findall(text)
        return LATIN_WORD.findall(text) if self.latin else self.word_pattern.findall(text)

    def number(self, text: str | None) -> array:
        """The words of a text as numbers of ``memo``; a special token is a word of its own."""
        if text and any(s in text for s in self.special):
            parts = [[p] if p in self.special else self.words(p) for p in self.special_pattern.split(text)]
            return array("I", [self.memo[w] for part in parts for w in part])
        return array("I", map(self.memo.__getitem__, self.words(text or "")))

    def encode(self, texts: list[str | None]) -> Iterator[str]:
        """Ids of each text as decimal text joined by one space; null and empty texts have none."""
        if not self.memo or len(self.memo) > MEMO_WORDS:
            self.memo, self.known = Numbers(), list(self.special.values())
            self.memo.update(zip(self.special, range(len(self.special))))
        numbered = [self.number(text) for text in texts]
        self.known += self.merge(self.memo.new)
        self.memo.new = []
        for numbers in numbered:
            yield " ".join(map(self.known.__getitem__, numbers))

    def decode(self, ids: str) -> str:
        """The text of ids given as decimal text: the tokens joined by one space, special tokens kept."""
        return " ".join(map(self.tokens.__getitem__, ids.split()))


def load_spec(spark, path: str) -> str:
    """A tokenizer file's text, read through Spark, so that the path may be on any store."""
    return spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0]


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list]]:
    """The texts of a batch in parts of about ``PART_CHARS``, each with its first row."""
    texts = batch.column(column)
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PART_CHARS, "right")))
        yield at, texts.slice(at, to - at).to_pylist()
        at = to


def _apply(docs: DataFrame, spec: str, column: str, name: str, kind: T.DataType, make) -> DataFrame:
    """Replace or add column ``name``, made by ``make(tokenizer, values)`` from parts of bounded size."""
    shared = docs.sparkSession.sparkContext.broadcast(PairMergeTokenizer(spec))
    kept = [c for c in docs.columns if c.lower() != name.lower()]

    def task(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), make(shared.value, part.column(column))], names=[*kept, name])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, kind)])
    return docs.mapInArrow(task, schema)


def encode(docs: DataFrame, spec: str, column: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as array<int>. Null and empty texts give an empty array."""

    def make(tokenizer, texts):
        return pa.array([np.array(x.split(), np.int32) for x in tokenizer.encode(texts.to_pylist())], pa.list_(pa.int32()))

    return _apply(docs, spec, column, into, T.ArrayType(T.IntegerType()), make)


def decode(docs: DataFrame, spec: str, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text of each id array. Null arrays give an empty text; an id outside the vocabulary is an error."""

    def make(tokenizer, rows):
        return pa.array((tokenizer.decode(" ".join(map(str, ids.as_py() or ()))) for ids in rows), pa.string())

    return _apply(docs, spec, column, into, T.StringType(), make)


def round_trip_digest(docs: DataFrame, spec: str, column: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode every text and return only counts and SHA-256 digests, one row per document.

    ``ids_sha256`` is over the decimal ids joined by one space, ``decoded_sha256`` over the
    decoded text in UTF-8. The ids never leave the task, so the job moves no text between machines.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PairMergeTokenizer(spec))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()

    def task(batches):
        for batch in batches:
            for at, texts in _texts(batch, column):
                made = [(x.count(" ") + 1 if x else 0, digest(x), digest(shared.value.decode(x))) for x in shared.value.encode(texts)]
                counts, ids, decoded = zip(*made)
                columns = [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, column).mapInArrow(task, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
