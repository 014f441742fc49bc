"""Exact agglomerative Ward clustering on Spark, and cuts of the merge tree.

Data model
----------
The state of a clustering is two tables:

* clusters ``(id, n, q, sself)``: size ``n``, ``q`` the sum of the members' squared
  norms (used only for pairs absent from the pair table, see below) and ``sself`` the
  sum of squared distances over ordered member pairs;
* pairs ``(a, b, s, u, k)`` with ``a < b``: ``s`` the sum of squared distances over the ``k``
  known member pairs of clusters a and b, and ``u`` the sum of both squared norms over these.

All sums are linear under merging, so merging clusters is a re-keying followed by a
sum. With the member pairs that aren't known added to ``s``, and ``c`` the centroid::

    |cA - cB|^2 = s(A,B) / (nA nB) - sself(A) / (2 nA^2) - sself(B) / (2 nB^2)
    ward(A, B)  = sqrt(2 nA nB / (nA + nB)) * |cA - cB|

In a *sparse* pair table a member pair that isn't known shares no non-zero coordinate (for
movies: no rater in common), so its squared distance is the sum of both squared norms. All
such pairs of A and B together have ``nB q(A) + nA q(B) - u``: they need no rows of their own,
and the table never grows beyond the pairs that share something. A *dense* pair table lists
every pair.

Algorithm
---------
Ward linkage is reducible: a merge never comes closer to a third cluster than its parts
were. So merges below a height t stay within the connected parts of the graph of pairs
below t, and each part can be merged on its own. A pass therefore

1. thins the pairs to a minimum spanning forest per block, which has the same connected
   parts below every height. Clusters that share nothing are linked through the smallest
   centroid of each size (see ``_implied_forest``);
2. finds these parts for several heights at once and takes, for every cluster, the highest
   one at which its part has at most ``local_cap`` clusters;
3. runs the exact greedy Lance-Williams merging in all parts in parallel, one task each;
4. re-keys and sums the pair table.

Passes go on until one part holds all that is left. ``local_cap`` bounds the matrix of a
task and decides how far one pass gets, never the result. If more than ``local_cap``
clusters are tied at the least distance, the pass merges reciprocal nearest neighbours
instead (Murtagh 1983). Each pass is written as Parquet under the shared checkpoint folder
and read back, which cuts the lineage.

Ties: the pair with the least height wins, then the smaller ``(left_id, right_id)``.
The merged cluster keeps the smaller id. The tree has one row per merge:
``(left_id, right_id, height, size)``.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.session import scratch_dir

DEFAULT_LOCAL_CAP = 2048

DENDROGRAM_SCHEMA = T.StructType(
    [
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("size", T.LongType()),
    ]
)


# --------------------------------------------------------------------------------------
# Exact greedy Ward over a bounded matrix (runs inside one executor task)
# --------------------------------------------------------------------------------------


def _tie_tolerance(v):
    """Values this close count as equal, so that ties are decided by ids, not rounding."""
    return np.abs(v) * 1e-12 + 1e-300


def _tolerant_argmin(w: np.ndarray, rows: np.ndarray):
    """Per row: the smallest column index whose value is within tolerance of the row minimum."""
    if rows.size == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    sub = w[rows]
    low = sub.min(axis=1)
    first = np.argmax(sub <= (low + _tie_tolerance(low))[:, None], axis=1)
    return first, sub[np.arange(len(rows)), first]


def ward_greedy(
    ids: np.ndarray,
    sizes: np.ndarray,
    qsum: np.ndarray,
    sself: np.ndarray,
    pair_a: np.ndarray,
    pair_b: np.ndarray,
    pair_s: np.ndarray,
    max_height: float | None = None,
) -> pd.DataFrame:
    """Greedy Ward from cluster sums; pairs are given by id. Returns the merge rows.

    Merges the closest pair (ties: smaller (left_id, right_id)) until one cluster is
    left, or until the closest pair is at ``max_height`` or above.
    """
    ids = np.asarray(ids, dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    nf = np.asarray(sizes, dtype=np.float64)[order]
    q = np.asarray(qsum, dtype=np.float64)[order]
    ss = np.asarray(sself, dtype=np.float64)[order]
    m = len(ids)
    empty = pd.DataFrame({"left_id": np.array([], np.int64), "right_id": np.array([], np.int64),
                          "height": np.array([], np.float64), "size": np.array([], np.int64)})
    if m < 2:
        return empty
    ia, ib = np.searchsorted(ids, pair_a), np.searchsorted(ids, pair_b)

    s = np.outer(q, nf) + np.outer(nf, q)
    s[ia, ib] = pair_s
    s[ib, ia] = pair_s
    nn_prod = np.outer(nf, nf)
    within = ss / (2.0 * nf * nf)
    base = s / nn_prod
    base -= within[:, None]
    base -= within[None, :]
    np.maximum(base, 0.0, out=base)
    w = base
    w *= 2.0 * nn_prod / np.add.outer(nf, nf)
    del s, nn_prod
    np.fill_diagonal(w, np.inf)

    active = np.ones(m, dtype=bool)
    nn, nd = _tolerant_argmin(w, np.arange(m))
    lefts, rights, heights, out_sizes = [], [], [], []
    for _ in range(m - 1):
        cand = np.where(active, nd, np.inf)
        low = cand.min()
        if not np.isfinite(low):
            break
        rows = np.flatnonzero(cand <= low + _tie_tolerance(low))
        lo = np.minimum(rows, nn[rows])
        hi = np.maximum(rows, nn[rows])
        pick = np.lexsort((hi, lo))[0]
        i, j = int(lo[pick]), int(hi[pick])
        best = w[i, j]
        height = math.sqrt(best)
        if max_height is not None and height >= max_height:
            break
        lefts.append(ids[i])
        rights.append(ids[j])
        heights.append(height)
        out_sizes.append(int(round(nf[i] + nf[j])))
        total = nf[i] + nf[j] + nf
        new = ((nf[i] + nf) * w[i] + (nf[j] + nf) * w[j] - nf * best) / total
        new[~active] = np.inf
        new[i] = np.inf
        new[j] = np.inf
        w[i, :] = new
        w[:, i] = new
        w[j, :] = np.inf
        w[:, j] = np.inf
        active[j] = False
        nf[i] += nf[j]
        stale = active & ((nn == i) | (nn == j))
        stale[i] = True
        idx = np.flatnonzero(stale)
        nn[idx], nd[idx] = _tolerant_argmin(w, idx)
        tol = _tie_tolerance(nd)
        with np.errstate(invalid="ignore"):
            better = active & ~stale & ((new < nd - tol) | ((np.abs(new - nd) <= tol) & (i < nn)))
        nn[better] = i
        nd[better] = new[better]
    if not lefts:
        return empty
    return pd.DataFrame(
        {
            "left_id": np.array(lefts, dtype=np.int64),
            "right_id": np.array(rights, dtype=np.int64),
            "height": np.array(heights, dtype=np.float64),
            "size": np.array(out_sizes, dtype=np.int64),
        }
    )


_MERGED = "kind string, left_id long, right_id long, height double, size long"


def _merge_part(c: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
    """Merge the clusters ``c`` of one part, with the pairs ``p`` inside it, below its height ``t`` (null: completely).

    Returns a row of kind ``merge`` for each merge and one of kind ``root`` for each cluster
    that was merged into another: its id and the id that it has now.
    """
    height = c["t"].iloc[0]
    tree = ward_greedy(
        *(c[name].to_numpy() for name in ("id", "n", "q", "sself")),
        *(p[name].to_numpy() for name in ("a", "b", "s")),
        None if pd.isna(height) else float(height),
    )
    root: dict[int, int] = {}
    for left, right in zip(tree["left_id"][::-1], tree["right_id"][::-1]):  # later merges first
        root[int(right)] = root.get(int(left), int(left))
    roots = pd.DataFrame({"kind": "root", "left_id": list(root), "right_id": list(root.values()), "height": 0.0, "size": 0})
    return pd.concat([tree.assign(kind="merge"), roots])[["kind", "left_id", "right_id", "height", "size"]]


def _merge_parts(clusters: DataFrame, pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Merge every part of ``parts`` (id, t, part) in a task of its own."""
    one, other = parts.withColumnRenamed("id", "a"), parts.select(F.col("id").alias("b"), F.col("part").alias("part_b"))
    inside = pairs.join(one, "a").join(other, "b").where("part = part_b").select("part", "a", "b", "s")
    members = clusters.join(parts, "id").select(F.col("part").alias("own"), "t", "id", "n", "q", "sself")
    return members.groupBy("own").cogroup(inside.groupBy("part")).applyInPandas(_merge_part, _MERGED)


# --------------------------------------------------------------------------------------
# Parts that can be merged on their own
# --------------------------------------------------------------------------------------

#: Shares of the clusters that have a neighbour below the heights that a pass tries.
_NEAR_SHARES = (0.0, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1.0)


def _whole_sums(clusters: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, s) with the member pairs that aren't known added to s; exactly nothing where all are known."""
    ends = [clusters.select(F.col("id").alias(end), F.col("n").alias("n" + end), F.col("q").alias("q" + end)) for end in ("a", "b")]
    unknown = F.col("nb") * F.col("qa") + F.col("na") * F.col("qb") - F.col("u")
    rest = F.when(F.col("k") < F.col("na") * F.col("nb"), F.greatest(unknown, F.lit(0.0))).otherwise(0.0)
    return pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", (F.col("s") + rest).alias("s"))


def _ward_weights(clusters: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, h, size): the height and size that each pair would merge to."""
    ca = clusters.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("sself").alias("ssa"))
    cb = clusters.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("sself").alias("ssb"))
    na, nb = F.col("na").cast("double"), F.col("nb").cast("double")
    base = F.col("s") / (na * nb) - F.col("ssa") / (2 * na * na) - F.col("ssb") / (2 * nb * nb)
    w = F.lit(2.0) * na * nb / (na + nb) * F.greatest(base, F.lit(0.0))
    return pairs.join(ca, "a").join(cb, "b").select("a", "b", F.sqrt(w).alias("h"), (F.col("na") + F.col("nb")).alias("size"))


def spanning_forest(a: np.ndarray, b: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Positions of the edges of a minimum spanning forest.

    Every tree takes its least edge to another tree until none is left (Boruvka). Equal edges
    are told apart by their ends, so that no circle forms.
    """
    order = np.lexsort((b, a, h))
    nodes, ends = np.unique(np.concatenate([a[order], b[order]]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    every, tree = np.arange(len(nodes)), np.arange(len(nodes))
    edges, chosen = np.arange(len(a)), [np.zeros(0, np.int64)]
    while True:
        edges = edges[tree[u[edges]] != tree[v[edges]]]
        if not len(edges):
            return order[np.concatenate(chosen)]
        least = np.full(len(nodes), len(a))
        np.minimum.at(least, tree[u[edges]], edges)
        np.minimum.at(least, tree[v[edges]], edges)
        own = np.flatnonzero(least < len(a))
        taken = least[own]
        chosen.append(np.unique(taken))
        parent = every.copy()
        parent[own] = tree[u[taken]] + tree[v[taken]] - own  # the tree at the edge's other end
        top = (parent[parent] == every) & (every < parent)
        parent[top] = every[top]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        tree = parent[tree]


def _forest_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    kept = spanning_forest(pdf["a"].to_numpy(), pdf["b"].to_numpy(), pdf["h"].to_numpy())
    return pdf[["a", "b", "h"]].iloc[kept]


def _centroid_norm() -> F.Column:
    """The squared norm of a cluster's centroid; pairs that share nothing need no more of it."""
    n = F.col("n").cast("double")
    return F.greatest(F.col("q") / n - F.col("sself") / (2 * n * n), F.lit(0.0))


def _implied_forest(clusters: DataFrame, n_active: int, block_rows: int = 1024) -> DataFrame:
    """(a, b, h): links with the same connected parts below every height as all pairs that share nothing.

    Such a pair merges at sqrt(2 nA nB / (nA + nB) (|cA|^2 + |cB|^2)), which only grows with either
    centroid's norm. So whatever links A and B, the smallest centroids of their sizes link them at
    no greater height, and links to these are enough. For pairs that do share something this
    height is too large, so they are linked below it as well and nothing is linked too early.
    There are at most sqrt(2 * items) different sizes.
    """
    sized = clusters.select("id", F.col("n").cast("double").alias("n"), _centroid_norm().alias("c"))
    hubs = sized.groupBy("n").agg(F.min(F.struct("c", "id")).alias("m")).select("n", "m.*").orderBy("n").toPandas()
    hub_n, hub_c, hub_id = (hubs[c].to_numpy() for c in ("n", "c", "id"))

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, n, c = (pdf[x].to_numpy()[:, None] for x in ("id", "n", "c"))
        h = np.sqrt(2 * n * hub_n / (n + hub_n) * (c + hub_c))
        a, b = np.minimum(ids, hub_id), np.maximum(ids, hub_id)
        apart = a != b
        a, b, h = a[apart], b[apart], h[apart]
        kept = spanning_forest(a, b, h)
        return pd.DataFrame({"a": a[kept], "b": b[kept], "h": h[kept]})

    block = F.pmod(F.xxhash64("id"), F.lit(_block_count(n_active, block_rows)))
    return sized.groupBy(block).applyInPandas(links, "a long, b long, h double")


def _connected(edges: DataFrame, path: str) -> DataFrame:
    """(t, id, part): the least id reachable over the edges (t, a, b) of each t.

    A round takes the least label around each id and then that label's own label, so the
    rounds grow with the logarithm of the longest chain.
    """
    both = _materialize(edges.select("t", "a", "b").union(edges.select("t", "b", "a")).distinct(), f"{path}/edges")
    labels = both.groupBy("t", F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("part"))
    step = 0
    while True:
        labels = _materialize(labels.select("t", "id", "part"), f"{path}/labels{step}")
        around = both.join(labels.withColumnRenamed("id", "b"), ["t", "b"]).groupBy("t", F.col("a").alias("id")).agg(F.min("part").alias("near"))
        lower = labels.join(around, ["t", "id"]).withColumn("low", F.least("part", "near"))
        jump = labels.select("t", F.col("id").alias("low"), F.col("part").alias("next"))
        moved = lower.join(jump, ["t", "low"]).select("t", "id", "next", F.col("part").alias("old"))
        moved = _materialize(moved.withColumnRenamed("next", "part"), f"{path}/moved{step}")
        if moved.where("part <> old").isEmpty():
            return labels
        labels, step = moved, step + 1


def _find_parts(weights: DataFrame, implied: DataFrame | None, n_active: int, local_cap: int, max_height: float | None, path: str) -> DataFrame | None:
    """(id, t, part) for clusters that can be merged below t within a part of at most ``local_cap``.

    None if no pair is left below ``max_height``. Clusters without such a part are left out.
    """
    blocks = F.lit(_block_count(n_active, 1024))
    block = lambda end: F.pmod(F.xxhash64(end), blocks)
    forest = weights.groupBy(block("a"), block("b")).applyInPandas(_forest_kernel, "a long, b long, h double")
    if implied is not None:
        forest = forest.unionByName(implied)
    if max_height is not None:
        forest = forest.where(F.col("h") < F.lit(float(max_height)))
    forest = _materialize(forest, f"{path}/forest")
    if forest.isEmpty():
        return None
    nearest = forest.select(F.explode(F.array("a", "b")).alias("id"), "h").groupBy("id").agg(F.min("h").alias("h"))
    shares = {*_NEAR_SHARES, min(1.0, 0.9 * local_cap / n_active)}  # the last one may fill a whole part
    found = nearest.approxQuantile("h", sorted(shares), 0.001)
    heights = {h * (1 + 1e-9) + 1e-150 for h in (*found, 2 * found[-1], 4 * found[-1])}
    if max_height is not None:
        heights = {min(h, float(max_height)) for h in heights}
    edges = forest.select("a", "b", "h", F.explode(F.array(*map(F.lit, sorted(heights)))).alias("t")).where("h < t")
    labels = _connected(edges, path)
    small = labels.groupBy("t", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= local_cap)
    best = labels.join(small, ["t", "part"]).groupBy("id").agg(F.max(F.struct("t", "part")).alias("m"))
    return _materialize(best.select("id", "m.t", "m.part"), f"{path}/parts")


def _implied_nearest(clusters: DataFrame) -> DataFrame:
    """(a, b, h, size): for every cluster the smallest other centroid of each size, as if they shared nothing."""
    sized = clusters.select("id", F.col("n").cast("double").alias("n"), _centroid_norm().alias("c"))
    first = F.row_number().over(Window.partitionBy("n").orderBy("c", "id"))
    hubs = sized.withColumn("place", first).where("place <= 2").select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("c").alias("d"))
    h = F.sqrt(2 * F.col("n") * F.col("m") / (F.col("n") + F.col("m")) * (F.col("c") + F.col("d")))
    # at most two rows for each size
    both = sized.withColumnRenamed("id", "a").join(F.broadcast(hubs), F.col("a") != F.col("b"))
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), h.alias("h"), (F.col("n") + F.col("m")).cast("long").alias("size"))


def _reciprocal_merges(weights: DataFrame, max_height: float | None) -> DataFrame:
    """Merge every two clusters that are each other's nearest, as rows of ``_merge_part``."""
    both = weights.selectExpr("a x", "b y", "h", "size").union(weights.selectExpr("b", "a", "h", "size"))
    nearest = both.groupBy("x").agg(F.min(F.struct("h", "y", "size")).alias("m")).select("x", "m.*")
    back = nearest.select(F.col("x").alias("y"), F.col("y").alias("x"))
    merged = nearest.join(back, ["x", "y"]).where("x < y")
    if max_height is not None:
        merged = merged.where(F.col("h") < F.lit(float(max_height)))
    return merged.selectExpr("'merge' kind", "x left_id", "y right_id", "h height", "size").union(
        merged.selectExpr("'root'", "y", "x", "0D", "0L")
    )


def _merge_state(clusters: DataFrame, pairs: DataFrame, roots: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Clusters and pairs after the merges ``roots`` (id, root); sums within a cluster go to ``sself``."""
    ends = [roots.select(F.col("id").alias(end), F.col("root").alias("root_" + end)) for end in ("a", "b")]
    x, y = F.coalesce("root_a", "a"), F.coalesce("root_b", "b")
    moved = pairs.join(ends[0], "a", "left").join(ends[1], "b", "left").groupBy(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    moved = _materialize(moved.agg(*(F.sum(c).alias(c) for c in ("s", "u", "k"))), f"{path}/pairs")
    n = F.col("n").cast("double")
    grown = clusters.join(roots, "id", "left").groupBy(F.coalesce("root", "id").alias("id")).agg(
        F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum("sself").alias("sself"), F.sum(n * n).alias("nn"), F.sum(n * F.col("q")).alias("nq")
    )
    within = moved.where("a = b").select(F.col("a").alias("id"), "s", "u", "k")
    # member pairs of different old clusters: those known, and the norms of the others
    unknown = n * F.col("q") - F.col("nq") - F.coalesce("u", F.lit(0.0))
    rest = F.when(F.coalesce("k", F.lit(0)) < (n * n - F.col("nn")) / 2, F.greatest(unknown, F.lit(0.0))).otherwise(0.0)
    grown = grown.join(within, "id", "left").select("id", "n", "q", (F.col("sself") + 2 * (F.coalesce("s", F.lit(0.0)) + rest)).alias("sself"))
    return _materialize(grown, f"{path}/clusters"), moved.where("a < b")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write one round's table to the shared folder and read it back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ward_tree(
    clusters: DataFrame,
    pairs: DataFrame,
    *,
    dense: bool,
    local_cap: int = DEFAULT_LOCAL_CAP,
    max_height: float | None = None,
) -> DataFrame:
    """Ward merge tree of single items from their sums and pair sums (see module docstring)."""
    spark = clusters.sparkSession
    n_active = clusters.count()
    passes: list[DataFrame] = []
    if n_active > local_cap:
        root = scratch_dir(spark, "ward")
        clusters = _materialize(clusters, f"{root}/clusters")
        pairs = _materialize(pairs, f"{root}/pairs")
    while n_active > local_cap:
        path = f"{root}/pass{len(passes)}"
        known = _whole_sums(clusters, pairs)
        weights = _ward_weights(clusters, known)
        parts = _find_parts(weights, None if dense else _implied_forest(clusters, n_active), n_active, local_cap, max_height, path)
        if parts is None:
            n_active = 0  # no pair is left below the height, so the tree is complete
            break
        merged = _materialize(_merge_parts(clusters, known, parts), f"{path}/merged")
        if merged.isEmpty():  # too many clusters are tied at the least distance
            near = weights if dense else weights.unionByName(_implied_nearest(clusters))
            merged = _materialize(_reciprocal_merges(near, max_height), f"{path}/nearest")
        passes.append(merged)
        roots = merged.where("kind = 'root'").select(F.col("left_id").alias("id"), F.col("right_id").alias("root"))
        clusters, pairs = _merge_state(clusters, pairs, roots, path)
        n_active = clusters.count()
    if n_active > 1:
        whole = clusters.select("id", F.lit(max_height).cast("double").alias("t"), F.lit(0).cast("long").alias("part"))
        passes.append(_merge_parts(clusters, _whole_sums(clusters, pairs), whole))
    if not passes:
        return spark.createDataFrame([], DENDROGRAM_SCHEMA)
    return reduce(DataFrame.unionByName, passes).where("kind = 'merge'").select("left_id", "right_id", "height", "size")


# --------------------------------------------------------------------------------------
# Pair tables
# --------------------------------------------------------------------------------------


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _with_block_pairs(items: DataFrame, n_blocks: int) -> DataFrame:
    """Route each item to every block pair it belongs to: (lo, hi) with its own block."""
    blocked = items.withColumn("_blk", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_oth")
    return blocked.select("*", other).select(
        "*", F.least("_blk", "_oth").alias("_lo"), F.greatest("_blk", "_oth").alias("_hi")
    ).drop("_oth")


def _pairs_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    ids = pdf["id"].to_numpy(dtype=np.int64)
    blk = pdf["_blk"].to_numpy()
    lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
    x = np.stack(pdf["features"].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, 0))
    if lo == hi:
        left = right = np.arange(len(ids))
    else:
        left = np.flatnonzero(blk == lo)
        right = np.flatnonzero(blk == hi)
    out_a, out_b, out_s = [], [], []
    for li in left:
        d = x[right] - x[li]
        s = np.einsum("ij,ij->i", d, d)
        a = np.minimum(ids[li], ids[right])
        b = np.maximum(ids[li], ids[right])
        keep = ids[right] != ids[li] if lo == hi else np.ones(len(right), dtype=bool)
        if lo == hi:
            keep &= ids[right] > ids[li]
        out_a.append(a[keep])
        out_b.append(b[keep])
        out_s.append(s[keep])
    if not out_a:
        return pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64), "s": np.array([], np.float64)})
    return pd.DataFrame({"a": np.concatenate(out_a), "b": np.concatenate(out_b), "s": np.concatenate(out_s)})


def dense_distance_pairs(points: DataFrame, block_rows: int = 512) -> DataFrame:
    """All pairs (a < b, s = squared Euclidean distance) of points ``(id, features)``.

    Points are hashed into blocks; each block pair is one task that computes its
    distances with NumPy. A task holds at most two blocks, whatever the point count.
    The output has n (n - 1) / 2 rows: Ward needs every pair.
    """
    n = points.count()
    nb = _block_count(n, block_rows)
    routed = _with_block_pairs(points.select("id", "features"), nb)
    return routed.groupBy("_lo", "_hi").applyInPandas(_pairs_kernel, "a long, b long, s double").select("*", F.lit(0.0).alias("u"), F.lit(1).cast("long").alias("k"))


def singleton_clusters(ids: DataFrame, q: str | None = None) -> DataFrame:
    """One cluster per item: ``ids`` has ``id`` and, for sparse pairs, a squared norm column."""
    return ids.select(
        F.col("id").cast("long").alias("id"),
        F.lit(1).cast("long").alias("n"),
        (F.col(q) if q else F.lit(0.0)).cast("double").alias("q"),
        F.lit(0.0).alias("sself"),
    )


def ward_dendrogram(
    points: DataFrame,
    *,
    local_cap: int = DEFAULT_LOCAL_CAP,
    max_height: float | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Exact Ward tree of dense points ``(id, features array<double>)``."""
    pairs = dense_distance_pairs(points, block_rows)
    clusters = singleton_clusters(points.select("id"))
    return ward_tree(clusters, pairs, dense=True, local_cap=local_cap, max_height=max_height)


# --------------------------------------------------------------------------------------
# Cuts
# --------------------------------------------------------------------------------------


def label_components(ids: DataFrame, links: DataFrame, max_iterations: int = 64) -> DataFrame:
    """Root of every id under links ``(child, parent)`` with parent < child.

    Pointer jumping: each pass replaces a pointer by its pointer's pointer, so the
    number of passes grows with the log of the deepest chain.
    """
    root = scratch_dir(ids.sparkSession, "labels")
    labels = (
        ids.select(F.col("id").cast("long").alias("id"))
        .join(links.select(F.col("child").alias("id"), "parent"), "id", "left")
        .select("id", F.coalesce("parent", "id").alias("root"))
    )
    for i in range(max_iterations):
        nxt = labels.alias("x").join(labels.alias("y"), F.col("x.root") == F.col("y.id")).select(
            F.col("x.id").alias("id"), F.col("y.root").alias("root"), (F.col("x.root") != F.col("y.root")).alias("moved")
        )
        nxt = _materialize(nxt, f"{root}/pass{i}")
        if nxt.where("moved").limit(1).count() == 0:
            return nxt.select("id", "root")
        labels = nxt.select("id", "root")
    raise RuntimeError("label propagation did not converge")


def _cut_kernel(ks: list[int], thresholds: list[float]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = pdf[pdf["kind"] == "i"]["left_id"].to_numpy(dtype=np.int64)
        m = pdf[pdf["kind"] == "m"]
        left = m["left_id"].to_numpy(dtype=np.int64)
        right = m["right_id"].to_numpy(dtype=np.int64)
        height = m["height"].to_numpy(dtype=np.float64)
        undo_order = np.lexsort((-right, -left, -height))
        pos = {int(v): i for i, v in enumerate(nodes)}
        out_key, out_id, out_cluster = [], [], []

        def labels(keep: np.ndarray) -> np.ndarray:
            parent = np.arange(len(nodes))
            def find(x):
                while parent[x] != x:
                    parent[x] = parent[parent[x]]
                    x = parent[x]
                return x
            for lv, rv in zip(left[keep], right[keep]):
                a, b = find(pos[int(lv)]), find(pos[int(rv)])
                if a != b:
                    lo, hi = (a, b) if nodes[a] < nodes[b] else (b, a)
                    parent[hi] = lo
            return nodes[np.array([find(i) for i in range(len(nodes))], dtype=np.int64)]

        for k in ks:
            keep = np.ones(len(left), dtype=bool)
            keep[undo_order[: max(k - 1, 0)]] = False
            out_key.append(np.full(len(nodes), float(k)))
            out_id.append(nodes)
            out_cluster.append(labels(keep))
        for t in thresholds:
            out_key.append(np.full(len(nodes), float(t)))
            out_id.append(nodes)
            out_cluster.append(labels(height < t))
        return pd.DataFrame({"key": np.concatenate(out_key), "id": np.concatenate(out_id),
                             "cluster_id": np.concatenate(out_cluster)})

    return run


def _cut_in_one_task(tree: DataFrame, ids: DataFrame, ks: list[int], thresholds: list[float]) -> DataFrame:
    rows = ids.select(F.lit("i").alias("kind"), F.col("id").cast("long").alias("left_id"),
                      F.lit(None).cast("long").alias("right_id"), F.lit(None).cast("double").alias("height"))
    rows = rows.unionByName(tree.select(F.lit("m").alias("kind"), "left_id", "right_id", "height"))
    return rows.groupBy(F.lit(0).alias("_one")).applyInPandas(
        _cut_kernel(ks, thresholds), "key double, id long, cluster_id long"
    )


def cut_tree(
    tree: DataFrame,
    ids: DataFrame,
    *,
    ks: list[int] | None = None,
    thresholds: list[float] | None = None,
    local_cap: int = DEFAULT_LOCAL_CAP,
) -> DataFrame:
    """(key, id, cluster_id) for each requested cut; key is the k or the threshold.

    A tree over at most ``local_cap`` leaves is labelled by union-find in one task
    (the same bound the tree itself was built under); a larger one by pointer jumping.
    """
    ks = [int(k) for k in (ks or [])]
    thresholds = [float(t) for t in (thresholds or [])]
    if ids.count() <= local_cap:
        return _cut_in_one_task(tree, ids, ks, thresholds)
    parts = [cut_k(tree, ids, k).select(F.lit(float(k)).alias("key"), "id", "cluster_id") for k in ks]
    parts += [cut_threshold(tree, ids, t).select(F.lit(t).alias("key"), "id", "cluster_id") for t in thresholds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cut_threshold(tree: DataFrame, ids: DataFrame, threshold: float) -> DataFrame:
    """(id, cluster_id): make exactly the merges with height strictly below the threshold."""
    kept = tree.where(F.col("height") < F.lit(float(threshold)))
    links = kept.select(F.col("right_id").alias("child"), F.col("left_id").alias("parent"))
    return label_components(ids, links).select("id", F.col("root").alias("cluster_id"))


def cut_k(tree: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """(id, cluster_id) for exactly k clusters: undo the k - 1 highest merges.

    Ties in height: the merge with the larger left_id, then larger right_id, is undone first.
    """
    undone = tree.orderBy(F.desc("height"), F.desc("left_id"), F.desc("right_id")).limit(max(k - 1, 0))
    kept = tree.join(undone.select("right_id"), "right_id", "left_anti")
    links = kept.select(F.col("right_id").alias("child"), F.col("left_id").alias("parent"))
    return label_components(ids, links).select("id", F.col("root").alias("cluster_id"))


def cut_many_k(tree: DataFrame, ids: DataFrame, ks, local_cap: int = DEFAULT_LOCAL_CAP) -> DataFrame:
    """(k, id, cluster_id) for several k from one tree."""
    ks = sorted(set(int(k) for k in ks))
    return cut_tree(tree, ids, ks=ks, local_cap=local_cap).select(F.col("key").cast("int").alias("k"), "id", "cluster_id")


def cut_at(tree: DataFrame, ids: DataFrame, threshold: float, local_cap: int = DEFAULT_LOCAL_CAP) -> DataFrame:
    """(id, cluster_id) for one threshold cut."""
    return cut_tree(tree, ids, thresholds=[threshold], local_cap=local_cap).select("id", "cluster_id")
