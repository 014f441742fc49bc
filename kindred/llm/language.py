"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to three bytes. A byte seen after a context
costs its share of the context's counts; for an unseen byte the context pays its escape
probability and the next shorter context decides. The language whose tree gives a text the
shortest code is predicted.

The counts come from every training document, and all of them are kept. Once counted they are
frozen, so the code length of each (context, byte) is a constant. A language's tree is a set of
sorted arrays as long as what the language has. A block of text looks up each distinct run of
bytes once per language. Languages whose trees don't fit into memory together score the texts
in groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.text import blocks

ORDER = 3
#: Distinct runs of bytes, about 12 bytes of memory each, of the languages that score texts together.
GROUP_RUNS = 8_000_000
#: Distinct counts that a counting task gathers before it passes them on.
HELD_COUNTS = 1_000_000


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with ORDER zero bytes before each, so that no context reaches into another text."""
    starts = offsets[:-1] + ORDER * np.arange(len(offsets) - 1)
    out = np.zeros(len(data) + ORDER * (len(offsets) - 1), data.dtype)
    out[np.arange(len(data)) + ORDER * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = data
    return out, starts


def count_contexts(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """How often each run of ORDER + 1 bytes occurs per label: (label, gram, n), over whole texts.

    Each task adds up its own counts first, so at most one row per label and run leaves it
    (or one per million distinct runs).
    """

    def task(batches):
        held, names = [], {}

        def merged():
            keys, which = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(which, np.concatenate([n for _, n in held])).astype(np.int64)

        def rows(keys, counts):
            back = np.array(list(names), object)
            return pa.RecordBatch.from_arrays(
                [pa.array(back[(keys >> np.uint64(32)).astype(np.int64)], pa.string()), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
                names=["label", "gram", "n"],
            )

        for block in blocks(batches, text):
            bytes_, starts = _padded(block.data, block.offsets)
            code = np.array([names.setdefault(x, len(names)) for x in block.column(label).to_pylist()], np.uint64)
            x = bytes_.astype(np.uint64)
            grams = np.repeat(code, np.diff(np.append(starts, len(x))))[ORDER:] << np.uint64(32)
            for k in range(ORDER + 1):
                grams |= x[k : len(x) - ORDER + k] << np.uint64(8 * (ORDER - k))
            held.append(np.unique(grams[x[ORDER:] > 0], return_counts=True))
            if len(held) % 16 == 0:
                held[:] = [merged()]
                if len(held[0][0]) > HELD_COUNTS:
                    yield rows(*held.pop())
        if held:
            yield rows(*merged())

    known = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(text, F.col(label).cast("string").alias(label))
    return known.mapInArrow(task, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted array, and which of them it has."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass
class Tree:
    """One language's frozen counts; every list has an array for each length of context, 0 to ORDER."""

    runs: list[np.ndarray]  # a context and a byte seen after it
    costs: list[np.ndarray]  # code length of that byte
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]  # code length of leaving the context for the next shorter one

    @staticmethod
    def freeze(gram: np.ndarray, n: np.ndarray) -> Tree:
        tree = Tree([], [], [], [])
        for depth in range(ORDER + 1):
            runs, which = np.unique((gram & ((1 << 8 * (depth + 1)) - 1)).astype(np.uint32), return_inverse=True)
            seen = np.bincount(which, n)
            contexts, owner, distinct = np.unique(runs >> 8, return_inverse=True, return_counts=True)
            size = np.bincount(owner, seen) + distinct
            tree.runs.append(runs)
            tree.costs.append(np.log2(size[owner] / seen).astype(np.float32))
            tree.contexts.append(contexts)
            tree.escapes.append(np.log2(size / distinct).astype(np.float32))
        return tree

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each run of ORDER + 1 bytes."""
        bits, left = np.zeros(len(grams), np.float32), np.arange(len(grams))
        for depth in range(ORDER, -1, -1):
            run = grams[left] & np.uint32((1 << 8 * (depth + 1)) - 1)
            at, known = _find(self.runs[depth], run)
            bits[left[known]] += self.costs[depth][at[known]]
            left = left[~known]
            at, known = _find(self.contexts[depth], run[~known] >> 8)
            bits[left[known]] += self.escapes[depth][at[known]]
        bits[left] += 8  # a byte that the language never had
        return bits


@dataclass
class ContextTrees:
    """Frozen trees of some languages, in the order of their names."""

    languages: list[str]
    trees: list[Tree]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length in bits of each text under each language."""
        x, starts = _padded(data, offsets)
        x = x.astype(np.uint32)
        grams = np.zeros(len(x) - ORDER, np.uint32)
        for k in range(ORDER + 1):
            grams |= x[k : len(x) - ORDER + k] << np.uint32(8 * (ORDER - k))
        distinct, which = np.unique(grams, return_inverse=True)
        bits = np.stack([tree.bits(distinct) for tree in self.trees], 1)
        bits[distinct & 255 == 0] = 0  # the places before a text cost nothing
        return np.add.reduceat(np.concatenate([bits[which], np.zeros((1, len(self.trees)), np.float32)]), starts, axis=0, dtype=np.float64)


def tree_groups(counts: DataFrame, most_runs: int = GROUP_RUNS) -> Iterator[ContextTrees]:
    """Freeze all counts into trees, in groups of languages with ``most_runs`` runs together or of one language.

    The driver holds one group at a time.
    """
    counts = counts.checkpoint()
    group = ContextTrees([], [])
    held = 0
    for label, runs in counts.groupBy("label").count().orderBy("label").collect():
        if group.trees and held + runs > most_runs:
            yield group
            group, held = ContextTrees([], []), 0
        rows = counts.where(F.col("label") == label).select("gram", "n").toArrow()
        group.languages.append(label)
        group.trees.append(Tree.freeze(rows["gram"].to_numpy(), rows["n"].to_numpy()))
        held += runs
    yield group


def build_trees(counts: DataFrame) -> ContextTrees:
    """Freeze all counts into the trees of one group."""
    return next(tree_groups(counts, 1 << 62))


def identify(docs: DataFrame, trees: ContextTrees | Iterable[ContextTrees], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of each whole text: ``lang_pred`` and ``score``, its share of the likelihood of all languages.

    Null texts, texts without a letter and all texts of a model without languages are ``und``
    with score 0. Ties go to the language that sorts first. Several groups of trees each score
    all texts, and the best language of any group is predicted.
    """
    groups = [docs.sparkSession.sparkContext.broadcast(x) for x in ([trees] if isinstance(trees, ContextTrees) else trees)]
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*keep, F.col(text).alias("__text"), has_letter.alias("__letters"))
    kept = list(keep)
    if len(groups) > 1:
        kept.append("__row")
        rows = rows.withColumn("__row", F.monotonically_increasing_id()).checkpoint()

    def scored(shared) -> DataFrame:
        """The best language of a group, its code length, and the likelihood of all languages of the group as a multiple of its own."""

        def task(batches):
            model = shared.value
            for block in blocks(batches, "__text", max(1 << 16, (8 << 20) // max(4, len(model.languages)))):
                letters = block.ints("__letters").astype(bool)
                best, least, total = np.zeros(len(block), int), np.zeros(len(block)), np.ones(len(block))
                if model.languages:
                    bits = model.score(block.data, block.offsets)
                    best, least = bits.argmin(1), bits.min(1)
                    total = np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                else:
                    letters = np.zeros(len(block), bool)
                names = np.array([*model.languages, "und"], object)[np.where(letters, best, -1)]
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c) for c in kept), pa.array(names, pa.string()), pa.array(least), pa.array(total)], names=[*kept, "lang_pred", "bits", "total"]
                )

        schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept) + ", lang_pred string, bits double, total double"
        return rows.mapInArrow(task, schema)

    found = reduce(DataFrame.unionByName, map(scored, groups))
    if len(groups) > 1:
        best = F.array_min("groups")
        total = F.aggregate("groups", F.lit(0.0), lambda sum_, g: sum_ + g["total"] * F.pow(F.lit(2.0), best["bits"] - g["bits"]))
        found = found.groupBy(*kept).agg(F.collect_list(F.struct("bits", "lang_pred", "total")).alias("groups"))
        found = found.select(*keep, best["lang_pred"].alias("lang_pred"), total.alias("total"))
    return found.select(*keep, "lang_pred", F.when(F.col("lang_pred") == "und", 0.0).otherwise(1 / F.col("total")).alias("score"))
