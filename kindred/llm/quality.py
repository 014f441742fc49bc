"""Document quality by a factorisation machine.

The features of a document are its hashed words, statistics of its structure, and the length
that its metadata states. Besides a weight each feature has a short vector, and the dot product
of two vectors weighs that pair. The sum over all pairs needs no pairs: it is half of the
squared sum of the vectors less the sum of their squares, so a text is scored in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.text import blocks, hash_words, split_words

WORD_FEATURES = 1 << 14
RANK = 8
#: Every statistic falls into one of so many steps, each a feature.
STEPS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KINDS = np.zeros((4, 256), np.float64)
_KINDS[0, 65:91] = 1  # capital letters
_KINDS[1, 48:58] = 1  # digits
_KINDS[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1  # signs
_KINDS[3, 10] = 1  # line ends
STATISTICS = 4 + 5


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A share as a step on a square-root scale, which tells small shares apart."""
    return np.minimum(np.sqrt(part / np.maximum(whole, 1)) * STEPS, STEPS - 1).astype(np.int64)


def features(data: np.ndarray, offsets: np.ndarray, stated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, one after another, and where each text's features begin."""
    n_docs, size = len(offsets) - 1, np.diff(offsets)
    data = np.append(data, np.uint8(0))
    sums = [np.add.reduceat(k[data], np.minimum(offsets[:-1], len(data) - 1)) * (size > 0) for k in _KINDS]
    words = split_words(_LOWER[data[:-1]], offsets)
    hashes = hash_words(_LOWER[data[:-1]], words)
    n_words = np.diff(words.bounds)
    owner = words.owner
    pair = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((pair >> np.uint64(40)).astype(np.int64), minlength=n_docs)
    logs = lambda x: np.minimum(np.log2(np.maximum(x, 0) + 1), STEPS - 1).astype(np.int64)
    steps = [
        *(_share(s, size) for s in sums),
        _share(distinct, n_words),
        logs(n_words),
        np.minimum(size // np.maximum(n_words, 1), STEPS - 1),
        logs(sums[3]),
        np.where(stated < 0, STEPS - 1, np.minimum(logs(stated), STEPS - 2)),
    ]
    structure = WORD_FEATURES + np.stack(steps, 1) + STEPS * np.arange(STATISTICS)
    starts = words.bounds[:-1] + STATISTICS * np.arange(n_docs)
    number = np.zeros(len(hashes) + STATISTICS * n_docs, np.int64)
    value = np.full(len(number), 0.5, np.float32)
    at = np.arange(len(hashes)) + STATISTICS * (owner + 1)
    number[at] = (hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    value[at] = 1 / np.sqrt(np.maximum(n_words, 1))[owner]
    number[(starts[:, None] + np.arange(STATISTICS)).ravel()] = structure.ravel()
    return number, value, starts


@dataclass
class FactorisationMachine:
    """Column 0 of ``table`` holds the weight of each feature, the others its vector."""

    bias: float
    table: np.ndarray

    def margins(self, number: np.ndarray, value: np.ndarray, starts: np.ndarray):
        """The log-odds of label 1 of each text, and its summed vector."""
        terms = self.table[number] * value[:, None]
        sums = np.add.reduceat(terms, starts, axis=0, dtype=np.float64)
        squares = np.add.reduceat(np.square(terms[:, 1:]), starts, axis=0, dtype=np.float64)
        return self.bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]) - squares).sum(1), sums[:, 1:]


def fit(sample: list[tuple[str, int]], epochs: int = 12, batch: int = 128, rate: float = 0.02, seed: int = 7) -> FactorisationMachine:
    """Fit on (text, label) rows by Adam on the logistic loss, both classes weighing the same.

    Without labelled rows every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    n = WORD_FEATURES + STATISTICS * STEPS
    table = np.zeros((n, RANK + 1), np.float32)
    table[:, 1:] = rng.normal(0, 0.05, (n, RANK))
    model = FactorisationMachine(0.0, table)
    if not sample:
        return FactorisationMachine(0.0, np.zeros_like(table))
    label = np.array([y for _, y in sample], float)
    weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    rows = []
    for text, _ in sample:
        raw = np.frombuffer(text.encode(), np.uint8)
        rows.append(features(raw, np.array([0, len(raw)]), np.array([len(text)]))[:2])
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            number, value = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in part])
            margin, sums = model.margins(number, value, np.cumsum(sizes) - sizes)
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[part]) * weight[part] / len(part)
            each = np.repeat(slope, sizes) * value
            grad = np.empty_like(table)
            grad[:, 0] = np.bincount(number, each, n)
            squares = np.bincount(number, each * value, n)
            for f in range(RANK):
                grad[:, f + 1] = np.bincount(number, each * np.repeat(sums[:, f], sizes), n) - squares * table[:, f + 1]
            grad += 1e-5 * table
            step += 1
            first += 0.1 * (grad - first)
            second += 0.01 * (np.square(grad) - second)
            table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            model.bias -= rate * float(np.clip(slope.sum() * 10, -1, 1))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text", stated: str = "n_chars", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The chance, 0 to 1, that each whole text is of good quality; null texts count as empty, a null length as unknown."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for block in blocks(batches, "__text"):
            margin, _ = shared.value.margins(*features(block.data, block.offsets, block.ints("__stated")))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], names=[*keep, "score"]
            )

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep) + ", score double"
    length = F.coalesce(F.col(stated).cast("long"), F.lit(-1))
    return docs.select(*keep, F.col(text).alias("__text"), length.alias("__stated")).mapInArrow(task, schema)
