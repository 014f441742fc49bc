"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text. A window
that a toxic text would share compresses to fewer bytes with the toxic dictionary. How much
a saving tells depends on the window's length, so each (length, saving) has a weight fitted
on labelled documents. The sum of a document's weights is compared with a fitted threshold that
rises with its number of windows: a long ordinary text has a few telling windows by chance,
while a toxic one has them all along.

A window is one word, or one of the consecutive parts of a long run of letters, as in scripts without
spaces. It is written four times, as zstandard stores shorter inputs as they are.
Equal windows are compressed once per task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kindred.llm.text import Numbers

WORD = re.compile(r"[^\W\d_]{1,20}")
#: Evidence that every window of a text has to bring, as a share of what it brings in the usual toxic text.
USUAL_SHARE = 0.1
#: Windows that a task remembers before it starts afresh.
MEMO_WINDOWS = 200_000
#: Toxic documents that a dictionary segment must occur in, how much rarer it must be in ordinary ones, and
#: how many segments may pass by chance.
LEAST_DOCS, RARER, BY_CHANCE = 5, 20, 0.1


@dataclass
class CompressionModel:
    toxic: bytes = b""
    ordinary: bytes = b""
    weights: dict[tuple[int, int], float] = field(default_factory=dict)
    threshold: float = 1.0
    rate: float = 0.0

    def __post_init__(self):
        self.memo, self.known = Numbers(), np.zeros(0)

    def __getstate__(self):
        return (self.toxic, self.ordinary, self.weights, self.threshold, self.rate)

    def __setstate__(self, state):
        self.__init__(*state)

    def savings(self, words: Iterable[str]) -> list[tuple[int, int]]:
        """Length of each word and bytes that its window saves with the toxic dictionary."""
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False, write_checksum=False
        )

        def sizes(content):
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings).compress

        # the toxic dictionary also holds the ordinary one, as toxic texts are mostly ordinary language
        plain, toxic = sizes(self.ordinary), sizes(self.toxic + self.ordinary)
        out = []
        for word in words:
            raw = b" " + word.encode()
            window = raw * 4 + b" "
            out.append((min(len(raw) - 1, 15), len(plain(window)) - len(toxic(window))))
        return out

    def evidence(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The sum of window weights of each text, and its number of windows."""
        if not self.weights:
            return np.zeros(len(texts)), np.zeros(len(texts))
        if len(self.memo) > MEMO_WINDOWS:
            self.memo, self.known = Numbers(), np.zeros(0)
        number = self.memo.__getitem__
        numbered = [np.fromiter(map(number, WORD.findall((t or "").lower())), np.int64) for t in texts]
        if self.memo.new:
            new = [self.weights.get(x, 0.0) for x in self.savings(self.memo.new)]
            self.known, self.memo.new = np.concatenate([self.known, new]), []
        return np.array([self.known[x].sum() for x in numbered]), np.array([len(x) for x in numbered])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """0 without evidence, 0.7 at the fitted threshold for a text of this length, and towards 1 beyond it."""
        found, windows = self.evidence(texts)
        return found / (found + (self.threshold + self.rate * windows) * 3 / 7)


def _segments(words: Iterable[str]) -> set[str]:
    """Starts of words, with the space before and, for a whole word, after it."""
    return {w[:n] for w in {f" {w} " for w in words} for n in range(5, min(len(w), 16) + 1)}


def _new_words(texts: list[str]) -> Iterator[set[str]]:
    """The words of each text that stand between other neighbours than in the texts before, so that copies count once."""
    known: set[int] = set()
    for text in texts:
        words = WORD.findall(text)
        places = {hash(x): x[1] for x in zip(["", *words], words, [*words[1:], ""])}
        yield {w for x, w in places.items() if x not in known}
        known.update(places)


def _telling(toxic: list[str], ordinary: list[str]) -> list[str]:
    """The longest word starts that set toxic texts apart, the most frequent last (nearest, so cheapest, in a dictionary)."""
    seen = Counter(s for words in _new_words(toxic) for s in _segments(words))
    seen = Counter({s: n for s, n in seen.items() if n >= LEAST_DOCS})
    usual = Counter(s for t in ordinary for s in _segments(WORD.findall(t)) & seen.keys())
    share = len(toxic) / (len(toxic) + max(len(ordinary), 1))

    def surprise(n: int, m: int) -> float:
        """Bound on -log of the chance that n of n + m documents with a segment are toxic if it tells nothing."""
        return n * log(n / (n + m) / share) + (m * log(m / (n + m) / (1 - share)) if m else 0)

    enough = log(max(len(seen), 1) / BY_CHANCE)
    telling = {s: n for s, n in seen.items() if n / len(toxic) > RARER * usual[s] / max(len(ordinary), 1) and surprise(n, usual[s]) > enough}
    longer: dict[str, list[str]] = {}
    for s in telling:
        longer.setdefault(s[:-1], []).append(s)
    out = set()
    for s in telling:
        if s[:-1] in telling:
            continue
        while (next_ := max(longer.get(s, ()), key=lambda x: (telling[x], x), default=None)) and telling[next_] >= 0.8 * telling[s]:
            s = next_
        out.add(s)
    return sorted(out, key=lambda s: (telling[s], s))


def fit(sample: list[tuple[str, int]]) -> CompressionModel:
    """Train dictionaries, window weights and the threshold on (text, label) rows.

    Without toxic texts, or if nothing sets them apart, every text scores 0.
    """
    toxic = [t.lower() for t, y in sample if y]
    ordinary = [t.lower() for t, y in sample if not y]
    segments = _telling(toxic, ordinary) if toxic else []
    if not segments:
        return CompressionModel()
    usual = Counter(f" {w} " for t in ordinary for w in set(WORD.findall(t)))
    common = "".join(w for w, _ in sorted(usual.items(), key=lambda x: (-x[1], x[0]))[:600][::-1])
    model = CompressionModel("\n".join(segments).encode() + b"\n", common.encode())

    number = Numbers()
    counts = [np.unique(np.fromiter(map(number.__getitem__, WORD.findall(t)), np.int64), return_counts=True) for t in toxic + ordinary]
    saved = model.savings(number)
    seen = [Counter(), Counter()]
    for y in (0, 1):
        total = np.zeros(len(saved), np.int64)
        for w, n in counts[: len(toxic)] if y else counts[len(toxic) :]:
            total[w] += n
        for cell, n in zip(saved, total.tolist()):
            seen[y][cell] += n
    sizes = [max(sum(s.values()), 1) for s in seen]
    for cell, n in seen[1].items():
        weight = log((n + 0.5) / sizes[1]) - log((seen[0][cell] + 0.5) / sizes[0])
        if n and cell[1] > 0 and weight > 1:
            model.weights[cell] = weight
    weights = np.array([model.weights.get(cell, 0.0) for cell in saved])
    found = np.array([(n * weights[w]).sum() for w, n in counts])
    windows = np.array([n.sum() for _, n in counts])
    label = np.arange(len(counts)) < len(toxic)
    telling = label & (found > 0)
    if telling.any():
        model.rate = USUAL_SHARE * float(np.median(found[telling] / windows[telling]))
    found = np.maximum(found - model.rate * windows, 0)
    order = np.argsort(found, kind="stable")
    found, label = found[order], label[order]
    # wrong on either side of each cut, as a share of its class
    missed = np.concatenate([[0], np.cumsum(label)]) / max(label.sum(), 1)
    alarms = 1 - np.concatenate([[0], np.cumsum(~label)]) / max((~label).sum(), 1)
    edges = np.concatenate([[0], (found[1:] + found[:-1]) / 2, [found[-1] + 1]])
    edges[1:-1][found[1:] == found[:-1]] = np.nan
    cost = np.where(np.isnan(edges) | (edges <= 0), np.inf, missed + 3 * alarms)
    model.threshold = float(edges[int(np.argmin(cost))])
    return model


def score_toxicity(docs: DataFrame, model: CompressionModel, text: str = "text", into: str = "toxicity", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add the toxicity of each whole text, 0 to 1; null and empty texts score 0.

    All other columns stay, or those that ``keep`` names; an equally named column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in keep or docs.columns if c.lower() != into.lower()]

    sent = kept if text in kept else [*kept, text]

    def task(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = shared.value.score(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, into])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(into, T.DoubleType())])
    return docs.select(*sent).mapInArrow(task, schema)
