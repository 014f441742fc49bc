"""Groups of vectors that are nearly the same: all links by cosine within a label, found by an exact range join.

On unit vectors a least cosine is a largest distance r. Pivots divide the vectors of a label into
cells, each vector at home with its nearest pivot. If two vectors at most r apart have different
homes, the border between the homes lies between them, so by the triangle inequality both are
within r of it. Every vector therefore also visits those cells whose border is within r, and each
cell is joined on its own with nothing lost. A pair meets once, in the earlier of its two homes.

- Equal vectors are one node with a count, however many there are.
- A cell is joined in blocks of bounded size, so a crowded one fills many tasks, not one.
- A block returns one row for each linked node: its number of links and one link towards the
  others of its group. Pairs are never listed.

How much the pivots save depends on the data: where most vectors are about equally far from each
other, as random ones are, many cells are visited. The result doesn't depend on it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.near_copies import components

#: Vectors that pivots are chosen from, and vectors of either side of a block.
SAMPLE, BLOCK = 20_000, 4_000
#: A label with more vectors than the first number is divided into cells: the square root of how often it holds the second.
UNDIVIDED, PER_CELL = 2_000, 500
#: Vectors compared at once.
TILE = 1_000
#: Members of a linked group that link to the same other member.
BRANCHES = 16


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very large and very small components stay finite
    return x / np.sqrt(np.square(x).sum(1, keepdims=True))


def choose_pivots(sample: np.ndarray, wanted: int, apart: float) -> np.ndarray:
    """Vectors of the sample more than ``apart`` from each other, in the sample's order: a crowd of near copies gives one."""
    pivots = sample[:1]
    for x in sample[1:]:
        if len(pivots) >= wanted:
            break
        if np.square(pivots - x).sum(1).min() > apart * apart:
            pivots = np.concatenate([pivots, x[None]])
    return pivots


def cells_of(x: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, at home): the home of each unit vector and the earlier cells that can hold vectors within ``radius`` of it."""
    near = x @ pivots.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    to_border = near[np.arange(len(x)), home][:, None] - near
    visits = (to_border <= radius * apart[home] + 1e-9) & (np.arange(len(pivots)) < home[:, None])
    row, cell = np.nonzero(visits)
    own = np.arange(len(x))
    return np.append(own, row), np.append(home, cell), np.arange(len(own) + len(row)) < len(own)


def linked(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of unit vectors whose cosine reaches ``least``. Close calls are summed in one fixed order."""
    near = x @ y.T
    i, j = np.nonzero(near >= least - 1e-12)
    close = np.flatnonzero(near[i, j] < least + 1e-12)
    keep = np.ones(len(i), bool)
    keep[close] = (x[i[close]] * y[j[close]]).sum(1) >= least
    return i[keep], j[keep]


def join_block(left: pa.Table, right: pa.Table, least: float) -> pa.Table:
    """(node, links, other) of the linked nodes of a block; within the same part of a cell each pair counts once."""
    same = left.num_rows and right.num_rows and left["part"][0] == right["part"][0]
    left, right = left.sort_by("node"), right.sort_by("node")  # rows arrive in any order, and a part meets itself in the same one
    sides = [_unit(t["v"]) if t.num_rows else np.zeros((0, 1)) for t in (left, right)]
    nodes = np.concatenate([t["node"].to_numpy() for t in (left, right)])
    times = np.concatenate([t["times"].to_numpy() for t in (left, right)])
    ids, place = np.unique(nodes, return_inverse=True)
    links = np.zeros(len(ids), np.int64)
    group = np.arange(len(ids))
    met = np.zeros(len(ids), bool)
    for a in range(0, len(sides[0]) if len(sides[1]) else 0, TILE):
        for b in range(a if same else 0, len(sides[1]), TILE):
            i, j = linked(sides[0][a : a + TILE], sides[1][b : b + TILE], least)
            i, j = i + a, j + b
            if same:
                i, j = i[i < j], j[i < j]
            p, q, left_times, right_times = place[i], place[len(sides[0]) + j], times[i], times[len(sides[0]) + j]
            links += np.bincount(p, right_times, len(ids)).astype(np.int64) + np.bincount(q, left_times, len(ids)).astype(np.int64)
            met[p] = met[q] = True
            while len(p):  # all nodes of a group take its smallest place
                low = np.minimum(group[p], group[q])
                np.minimum.at(group, group[p], low)
                np.minimum.at(group, group[q], low)
                while (group != group[group]).any():
                    group = group[group]
                open_ = group[p] != group[q]
                p, q = p[open_], q[open_]
    rows = np.flatnonzero(met)
    rows = rows[np.lexsort((rows, group[rows]))]
    first = np.searchsorted(group[rows], group[rows])
    # a tree with few branches at each node, so that no node stands in very many links
    above = rows[first + np.maximum(np.arange(len(rows)) - first - 1, 0) // BRANCHES]
    return pa.table({"node": ids[rows], "links": links[rows], "other": ids[above]})


def near_copy_links(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", column: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: its key, ``n_links``, the other vectors of its label with a cosine of at least ``least``, and
    ``component_id``, the smallest key that can be reached over links, its own included.

    Vectors without a label, and those that are null, zero or hold null or non-finite components, link
    with nothing. Vectors of different lengths don't either. Rows that repeat a key are vectors of
    their own. Keys are expected to be integers; other columns are ignored.
    """
    spark = vectors.sparkSession
    radius = math.sqrt(2 - 2 * least)
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.struct(F.col(label).alias("label"), F.size(column).alias("size")).alias("kind"), F.col(column).alias("v"))
    rows = rows.withColumn("node", F.when(F.col("kind.label").isNotNull() & finite, F.xxhash64("kind", "v")))
    nodes = rows.where("node is not null").groupBy("kind", "v", "node").agg(F.count("*").alias("times")).checkpoint()

    # kinds with one cell are left out, so there is less than one row for each UNDIVIDED vectors
    crowded = nodes.groupBy("kind").count().where(F.col("count") > UNDIVIDED)
    crowded = crowded.select("kind", F.ceil(F.sqrt(F.col("count") / PER_CELL)).cast("int").alias("cells")).checkpoint()
    pivots = {}
    for size, cells in crowded.groupBy("kind.size").agg(F.max("cells")).collect():  # one row for each length of vectors
        sample = nodes.where(F.col("kind.size") == size).orderBy("node").limit(SAMPLE).select("v").toArrow()
        pivots[size] = choose_pivots(_unit(sample["v"]), cells, 2 * radius)
    shared = spark.sparkContext.broadcast(pivots)

    def settle(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, TILE):
                batch = whole.slice(at, TILE)
                sizes, wanted = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "cells"))
                for size, cells in set(zip(sizes.tolist(), wanted.tolist())):
                    mine = batch.take(pa.array(np.flatnonzero((sizes == size) & (wanted == cells))))
                    if cells > 1:
                        row, cell, home = cells_of(_unit(mine.column("v")), shared.value[size][:cells], radius)
                        mine = mine.take(pa.array(row))
                    else:
                        cell, home = np.zeros(len(mine), np.int64), np.ones(len(mine), bool)
                    columns = [*(mine.column(c) for c in ("kind", "node", "times", "v")), pa.array(cell.astype(np.int32)), pa.array(home)]
                    yield pa.RecordBatch.from_arrays(columns, names=["kind", "node", "times", "v", "cell", "home"])

    of = {f.name: f.dataType.simpleString() for f in nodes.schema}
    settled = nodes.join(F.broadcast(crowded), "kind", "left").withColumn("cells", F.coalesce("cells", F.lit(1))).withColumn("size", F.col("kind.size"))
    settled = settled.mapInArrow(settle, f"kind {of['kind']}, node long, times long, v {of['v']}, cell int, home boolean")

    # parts 0 .. homes - 1 hold the vectors at home, the others the visitors; a home part meets all from itself on
    cell = ["kind", "cell"]
    count = lambda home: F.ceil(F.count_if(F.col("home") == home) / BLOCK).cast("int")
    parts = settled.groupBy(*cell).agg(count(True).alias("homes"), count(False).alias("guests"))
    dealt = settled.join(parts, cell).where("homes > 0")
    spot = F.pmod(F.xxhash64("node", F.lit(1)), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests")))
    dealt = dealt.withColumn("part", (spot + F.when(F.col("home"), 0).otherwise(F.col("homes"))).cast("int"))
    left = dealt.where("home").withColumn("with", F.explode(F.sequence("part", F.col("homes") + F.col("guests") - 1)))
    right = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.least("part", F.col("homes") - 1))))
    # new names on either side, as both come from the same rows
    block = lambda rows, a, b: rows.select(
        *(F.col(c).alias(to) for c, to in zip(["kind", "cell", a, b, "part", "node", "times", "v"], ["kind", "cell", "a", "b", "part", "node", "times", "v"]))
    ).groupBy(*cell, "a", "b")
    found = block(left, "part", "with").cogroup(block(right, "with", "part")).applyInArrow(lambda a, b: join_block(a, b, least), "node long, links long, other long").checkpoint()

    groups = components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    copied = nodes.where("times > 1").select("node", "times")
    linked_nodes = links.join(copied, "node", "full").select(
        "node", (F.coalesce("links", F.lit(0)) + F.coalesce("times", F.lit(1)) - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    members = rows.select("id", "node").join(linked_nodes, "node", "left").select("id", "n_links", "component").checkpoint()
    smallest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return members.join(smallest, "component", "left").select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
