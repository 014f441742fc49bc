"""Merkle manifest of a dataset: one root for all rows, and a proof that ties each row to it.

The rows of every group (a language, say) form a tree in the order of their keys, and the roots
of the groups form one more tree. A changed row no longer leads to the root.

A tree is cut into aligned blocks of leaves. Each block is hashed in a task of its own, and then
the blocks climb together: in round r, blocks whose numbers differ only in digit r swap the roots
of the subtrees they have reached. Each of them hashes the common ancestor itself, so after the
last round every block holds the tree's root and all hashes beside its own path. Nothing is sent
back down, and no task holds more than one block or one swap.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Nodes that become one node of the next level, and leaves of a block at most.
FANOUT, BLOCK_LEAVES = 2, 8192
#: One level of a proof: the joined hashes of the run before and after a node; both empty if it is alone.
STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def digest(*inputs: Column) -> Column:
    """SHA-256 of the inputs one after the other, in lowercase hex."""
    return F.sha2(F.concat(*inputs).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The leaf of a row: its values, each with its length in bytes before it, or ``-`` for null."""
    written = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in written))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, level by level and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _climb_block(leaves: list[str], levels: int | None, fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over so many levels (None: until one node is left) and, for each level, the step of every node."""
    steps = []
    while len(leaves) > 1 if levels is None else len(steps) < levels:
        runs = [leaves[i : i + fanout] for i in range(0, len(leaves), fanout)]
        steps.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        leaves = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return leaves[0], steps


def _place(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its group, and ``total``, the group's size, without sorting in one task."""
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).checkpoint()
    number = F.monotonically_increasing_id()
    rows = rows.withColumn("part", F.shiftright(number, 33)).withColumn("row", number.bitwiseAND((1 << 33) - 1))
    # one row for each partition and group in it
    parts = rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    return rows.join(parts, [group, "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _swap(blocks: DataFrame, group: str, fanout: int) -> DataFrame:
    """Let the blocks of every group swap subtree roots until each has reached the root of its tree.

    A group's blocks are filled up to a power of the fanout with empty ones. They hold nothing, but
    swap and hash like the others, so that every block finds a partner in every round.
    """
    width = F.lit(1).cast("long")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    rounds = 0
    while fanout**rounds < most:
        width = F.when(F.col("blocks") > fanout**rounds, fanout ** (rounds + 1)).otherwise(width)
        rounds += 1
    last = F.col("block") == F.col("blocks") - 1
    filled = F.when(last, F.sequence("block", width - 1)).otherwise(F.array("block"))
    state = blocks.withColumn("number", F.explode(filled)).select(
        group, F.col("number").alias("block"), "blocks", F.when(F.col("number") == F.col("block"), F.col("node")).alias("node"), F.array().cast(STEPS).alias("upper")
    )
    for r in range(rounds):
        digit = F.floor(F.col("block") / fanout**r) % fanout
        member = F.struct(digit.alias("digit"), "block", "node", "upper")
        runs = state.groupBy(group, "blocks", (F.col("block") - digit * fanout**r).alias("run")).agg(F.sort_array(F.collect_list(member)).alias("run_nodes"))
        nodes = lambda keep: F.array_join(F.transform(F.filter("run_nodes", keep), lambda m: m["node"]), "")
        runs = runs.select(group, "blocks", "run_nodes", F.explode("run_nodes").alias("own"))
        joined = nodes(lambda m: m["node"].isNotNull())
        step = F.struct(nodes(lambda m: m["digit"] < F.col("own.digit")).alias("before"), nodes(lambda m: m["digit"] > F.col("own.digit")).alias("after"))
        climbs = F.col("blocks") > fanout**r
        state = runs.select(
            group, F.col("own.block").alias("block"), "blocks",
            F.when(~climbs, F.col("own.node")).when(joined != "", digest(joined)).alias("node"),
            F.when(climbs, F.concat("own.upper", F.array(step))).otherwise(F.col("own.upper")).alias("upper"),
        ).checkpoint()
    return state.where(F.col("block") < F.col("blocks"))


class _Tree:
    """The trees of all groups: placed leaves, and for each block the path from its root to the group's."""

    def __init__(self, leaves: DataFrame, group: str, order: list[str], fanout: int, block_leaves: int):
        self.group, self.fanout, self.levels = group, fanout, 0
        while fanout ** (self.levels + 1) <= block_leaves:
            self.levels += 1
        size = fanout**self.levels
        self.leaves = _place(leaves, group, order).withColumn("block", F.floor(F.col("at") / size))
        levels = self.levels

        def root(table: pa.Table) -> pa.Table:
            table = table.sort_by("at")
            node, _ = _climb_block(table["leaf"].to_pylist(), levels if table["total"][0].as_py() > size else None, fanout)
            return pa.table([table[group][:1], table["block"][:1], pa.array([-(-table["total"][0].as_py() // size)]), pa.array([node])], [group, "block", "blocks", "node"])

        roots = self.leaves.select(group, "block", "at", "total", "leaf").groupBy(group, "block").applyInArrow(root, f"{group} string, block long, blocks long, node string")
        self.blocks = _swap(roots.checkpoint(), group, fanout)

    def proofs(self, blocks: DataFrame) -> DataFrame:
        """All leaves with their other columns, and ``blocks``' columns ``subroot``, ``root`` and ``upper`` completed to whole proofs."""
        group, levels, fanout, size = self.group, self.levels, self.fanout, self.fanout**self.levels
        kept = [f for f in self.leaves.schema if f.name not in (group, "block", "at", "total")]
        schema = T.StructType([*kept, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", STEPS)])

        def complete(table: pa.Table, above: pa.Table) -> pa.Table:
            table, above = table.sort_by("at"), above.to_pylist()[0]
            _, steps = _climb_block(table["leaf"].to_pylist(), levels if table["total"][0].as_py() > size else None, fanout)
            upper = [(s["before"], s["after"]) for s in above["upper"]]
            proofs = [[level[i // fanout**k] for k, level in enumerate(steps)] + upper for i in range(len(table))]
            flat = [step for proof in proofs for step in proof]
            pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], pa.string()) for i in (0, 1)], ["before", "after"])
            ends = pa.array(range(0, len(flat) + 1, len(proofs[0])) if proofs[0] else [0] * (len(proofs) + 1), pa.int32())
            columns = [*(table[f.name] for f in kept), *(pa.array([above[c]] * len(table), pa.string()) for c in ("subroot", "root")), pa.ListArray.from_arrays(ends, pairs)]
            return pa.table(columns, schema.names)

        return self.leaves.groupBy(group, "block").cogroup(blocks.groupBy(group, "block")).applyInArrow(complete, schema)


def merkle_manifest(rows: DataFrame, key: str, group: str, fanout: int = FANOUT, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a column ``leaf``; all other columns stay.

    Groups are ordered by name, a null group first; rows by key, a null key first, and rows of equal
    keys by their leaf. A row alone in its group is the group's subroot. ``fold(leaf, proof)``
    gives ``root`` for every row that is as it was. An empty table has no rows and no root.
    Columns named like the added ones are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    # other columns travel as one, so their names can't clash with those used on the way
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(named.alias("tree"), F.col(f"`{key}`").alias("key"), "leaf", F.struct(*(f"`{c}`" for c in names)).alias("columns"))
    inner = _Tree(leaves, "tree", ["key", "leaf"], fanout, block_leaves)
    subroots = inner.blocks.where("block = 0").select(F.lit("").alias("top"), F.col("tree").alias("name"), F.col("node").alias("leaf"))
    outer = _Tree(subroots, "top", ["name"], fanout, block_leaves)
    above = outer.proofs(outer.blocks.select("top", "block", F.lit("").alias("subroot"), F.col("node").alias("root"), "upper"))
    above = above.select(F.col("name").alias("tree"), "root", F.col("proof").alias("rest"))
    blocks = inner.blocks.join(above, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("upper", "rest").alias("upper"))
    return inner.proofs(blocks).select("columns.*", "subroot", "root", "proof")
