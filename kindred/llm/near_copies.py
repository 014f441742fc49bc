"""Groups of near copies: documents linked by the Jaccard similarity of their word shingles.

Two sets of similarity 0.8 or more share a token among the first fifth of either, in any order
of tokens that is the same for all documents. Several such orders are used. All place tokens
that occur once first, and common ones last, and differ among equals. So a document with
enough text of its own is compared with nothing, and a passage that thousands of documents
share makes no pairs.

1. Equal sets are one node.
2. Every node is compared with one leader for each token of its first order. Most near copies
   are linked by this, and a group of n copies takes about n comparisons, not n squared.
3. Nodes that share a token and are still in different groups are compared with each other,
   which completes the links between groups.

A pair is a candidate only if the other orders' filters also let it pass; then the whole sets
are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.repeats import Repeated, find_repeated
from kindred.llm.text import Block, blocks, hash_windows, hash_words, mix, split_words, window_starts
from kindred.session import scratch_dir

WORDS = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text whose shingles are sorted at once.
SORTED_BYTES = 1 << 20
_ORDERS = (np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xABCC5167CCAD925F), np.uint64(0x5851F42D4C957F2D))


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of WORDS lower-case words and the text of each; a shorter text is one shingle as a whole."""
    data = _LOWER[block.data]
    words = split_words(data, block.offsets)
    hashes = hash_words(data, words)
    at = window_starts(words, WORDS)
    owner = np.searchsorted(words.bounds, at, "right") - 1
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    whole = counts[short].astype(np.uint64)
    for k in range(WORDS - 1):
        has = counts[short] > k
        whole[has] = mix(whole[has] * _ORDERS[0] + hashes[words.bounds[:-1][short][has] + k])
    return np.concatenate([hash_windows(hashes, WORDS)[at], whole]), np.concatenate([owner, short])


def _lists(values: np.ndarray, counts: np.ndarray, present: np.ndarray) -> pa.Array:
    """One list for each text, null where not present."""
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(~present, False)), pa.array(values))


def token_sets(docs: DataFrame, repeated: Repeated, key: str, text: str) -> DataFrame:
    """The shingle set of each document: its size, and for those that can have a near copy the tokens and filters.

    ``node`` is a hash of the set. ``first`` holds the tokens of the first order's filter with
    ``places``, their places in that order; ``other1`` and ``other2`` the tokens of the other orders.
    Tokens that occur once take part in the order but not in the lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated)
    names = [key, "size", "node", "tokens", "first", "places", "other1", "other2"]

    def task(batches):
        for block in blocks(batches, text, SORTED_BYTES):
            token, owner = shingles(block)
            order = np.lexsort((token, owner))
            token, owner = token[order], owner[order]
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
            token, owner = token[new], owner[new]
            size = np.bincount(owner, minlength=len(block))
            rank = shared.value.of(token).astype(np.int8)
            rank[rank > 0] += shared.value.common(token[rank > 0])
            alone = np.bincount(owner[rank == 0], minlength=len(block))
            near = (size > 0) & (5 * (size - alone) >= 4 * size)  # else the first fifth occurs nowhere else
            mine = near[owner]
            token, owner, rank = token[mine], owner[mine], rank[mine]
            sizes = np.where(near, size, 0)
            starts = np.cumsum(sizes) - sizes
            node = np.zeros(len(block), np.uint64)
            if len(token):
                node[near] = mix(np.add.reduceat(mix(token ^ _ORDERS[0]), starts[near]) + sizes[near].astype(np.uint64))
            lists = []
            for salt in _ORDERS:
                order = np.lexsort((mix(token ^ salt), rank, owner))
                place = np.arange(len(token)) - starts[owner]  # owners keep their ranges
                kept = (5 * (sizes[owner] - place) >= 4 * sizes[owner]) & (rank[order] > 0)
                counts = np.bincount(owner[kept], minlength=len(block))
                lists.append(_lists(token[order][kept].view(np.int64), counts, near))
                if len(lists) == 1:
                    lists.append(_lists(place[kept].astype(np.int32), counts, near))
            columns = [pa.array(size), pa.array(node.view(np.int64), mask=~near), _lists(token.view(np.int64), sizes, near), *lists]
            yield pa.RecordBatch.from_arrays([block.column(key), *columns], names=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, size long, node long, tokens array<long>, first array<long>, places array<int>, other1 array<long>, other2 array<long>"
    return docs.select(key, text).mapInArrow(task, schema)


def similar(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes a and b with so many shared tokens reach a similarity of 0.8."""
    return 9 * shared >= 4 * (a + b)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that pass the other orders' filters and whose whole sets are similar.

    Pairs are checkpointed before each look at the sets, as both sides and the choice of sets read them.
    """
    pairs = pairs.distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    filters = sets.select("node", "other1", "other2").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    for side in ("a", "b"):
        pairs = pairs.join(filters.select(F.col("node").alias(side), *(F.col(c).alias(c + side) for c in ("other1", "other2"))), side)
    pairs = pairs.where(F.arrays_overlap("other1a", "other1b") & F.arrays_overlap("other2a", "other2b")).select("a", "b").checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    whole = sets.select("node", "size", "tokens").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    for side in ("a", "b"):
        pairs = pairs.join(whole.select(F.col("node").alias(side), F.col("size").alias("size" + side), F.col("tokens").alias("tokens" + side)), side)
    overlap = F.size(F.array_intersect("tokensa", "tokensb"))
    return pairs.where(similar(overlap, F.col("sizea"), F.col("sizeb"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node that can be reached.

    Each round gives a node the smallest label around it and then that label's own label, so
    the rounds grow with the logarithm of the longest chain. Every round is checkpointed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        around = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels.node == around.a).select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        new = lower.join(jump, "low", "left").select("node", F.least("low", F.coalesce("next", "low")).alias("component"), F.col("component").alias("old")).checkpoint()
        labels = new.select("node", "component")
        if new.where("component <> old").isEmpty():
            return labels


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, n_shingles, component_id), the smallest key reachable over near copies.

    Documents without words have no shingles and are their own component. Keys are expected to
    be unique integers. The sets are stored once in the session's checkpoint folder.
    """
    spark = docs.sparkSession
    repeated = find_repeated(docs, lambda block: shingles(block)[0], bytes_per_item=6, column=text)
    path = scratch_dir(spark, "shingle-sets") + "/sets"
    token_sets(docs, repeated, key, text).write.parquet(path)
    stored = spark.read.parquet(path)
    sets = stored.where(F.col("node").isNotNull())

    rows = sets.select("node", "size", F.explode(F.arrays_zip("first", "places")).alias("t")).select("node", "size", F.col("t.first").alias("token"), F.col("t.places").alias("place"))
    leaders = (
        rows.groupBy("token")
        .agg(F.min(F.struct("place", "node", "size")).alias("lead"), F.min("node").alias("least"), F.max("node").alias("most"))
        .where("least <> most")
        .select("token", F.col("lead.node").alias("lead"), F.col("lead.place").alias("lead_place"), F.col("lead.size").alias("lead_size"))
    )
    # the shared token may be the first that two sets have in common, so this many can follow
    possible = lambda place, size, place2, size2: similar(F.least(size - place, size2 - place2), size, size2)
    led = rows.join(leaders, "token").where("node <> lead").where(possible(F.col("place"), F.col("size"), F.col("lead_place"), F.col("lead_size")))
    first = _links(led.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")), sets).checkpoint()
    groups = components(first)

    grouped = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.min(F.struct("place", "node", "component")).alias("lead"))
    mixed = mixed.where("least <> most").select("token", F.col("lead.component").alias("main"))
    open_ = grouped.join(mixed, "token").distinct()
    outside = open_.where("component <> main").select("token", *(F.col(c).alias(c + "2") for c in ("node", "size", "place", "component")))
    across = (
        open_.join(outside, "token")
        .where((F.col("component") != F.col("component2")) & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("node2"))))
        .where(possible(F.col("place"), F.col("size"), F.col("place2"), F.col("size2")))
        .select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b"))
    )
    second = _links(across, sets).checkpoint()
    if not second.isEmpty():
        groups = components(first.union(second))

    members = stored.select(key, F.col("size").alias("n_shingles"), "node").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min(key).alias("component_id"))
    return members.join(smallest, "component", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
