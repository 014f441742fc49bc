"""The Merkle manifest against a plain recursive version. All rows are made up for these tests."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kindred.llm import manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """The root of a list of nodes and the hashes beside each node's path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run = runs[place // fanout]
            beside[leaf] += run[: place % fanout] + run[place % fanout + 1 :]
            at[leaf] = place // fanout
        nodes = [H(*run) for run in runs]
    return nodes[0], beside


def plain_leaf(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("fanout,block", [(2, 8192), (2, 4), (2, 1), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, fanout, block):
    sizes = {None: 5, "": 1, "a": 2, "b": 13, "é": 29, "z": 1}
    rows = [(100 * g + i, lang, None if i % 4 == 1 else "téxt" * (i % 5)) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    frame = spark.createDataFrame(rows[::-1], "doc_id long, lang string, text string").repartition(4)
    frame = frame.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))).withColumn("block", F.lit("kept"))
    got = {r.doc_id: r for r in manifest.merkle_manifest(frame, "doc_id", "lang", fanout, block).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("sha", manifest.proof_digest(F.col("proof"))).collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], plain_leaf(*row)))
    trees = {lang: climb([leaf for _, leaf in members], fanout) for lang, members in groups.items()}
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    root, above = climb([trees[lang][0] for lang in order], fanout)
    for lang, members in groups.items():
        for (key, leaf), beside in zip(members, trees[lang][1]):
            r = got[key]
            assert (r.leaf, r.subroot, r.root, r.folded, r.block) == (leaf, trees[lang][0], root, root, "kept")
            assert r.sha == H(*beside, *above[order.index(lang)])


def test_one_row_equal_rows_and_none(spark):
    frame = spark.createDataFrame([(1, "x")], "id long, kind string").withColumn("leaf", manifest.row_digest(F.col("id")))
    (row,) = manifest.merkle_manifest(frame, "id", "kind").collect()
    assert (row.subroot, row.root, row.proof) == (plain_leaf(1), plain_leaf(1), [])
    twice = manifest.merkle_manifest(frame.union(frame), "id", "kind").collect()
    assert {r.root for r in twice} == {H(plain_leaf(1), plain_leaf(1))}
    assert manifest.merkle_manifest(frame.where("id > 1"), "id", "kind").collect() == []


def test_a_changed_row_leads_elsewhere(spark):
    frame = spark.range(40).select("id", (F.col("id") % 3).cast("string").alias("kind")).withColumn("leaf", manifest.row_digest(F.col("id")))
    frame = frame.withColumn("now", F.when(F.col("id") == 17, manifest.row_digest(F.col("id") + 1)).otherwise(F.col("leaf")))
    rows = manifest.merkle_manifest(frame, "id", "kind", block_leaves=4).where(manifest.fold(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.id for r in rows.collect()] == [17]
