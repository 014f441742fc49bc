"""Nearest neighbours by cosine through balanced posting lists.

Vectors lie in lists of bounded average size, each around a centroid. The centroids are few; they
are broadcast and searched through a graph of their own neighbours. A vector near the
border of lists is copied into each of them, so a query has to open fewer lists: those whose
centroids are not much farther than the nearest one. How much farther is fitted to each table: the
true neighbours of some queries among all vectors tell which lists must be open.

Lists are searched in blocks of bounded size by exact dot products, so one value that a third of
all vectors share fills many blocks, not one task. The centroids are fitted on a bounded sample;
every vector is indexed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors that the centroids are fitted on, vectors per list on average, and lists at most.
SAMPLE, LIST_SIZE, MOST_LISTS = 20_000, 500, 4_096
#: A vector is copied to lists up to so much farther than its nearest, and to so many at most.
BORDER, COPIES = 1.1, 4
#: Lists that a query opens at least; queries whose true neighbours tell how far to go; share of those neighbours to find.
LEAST_OPEN, FITTED, RECALL = 8, 200, 0.99
#: Vectors and queries of one block.
BLOCK = 2_000


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x @ centroids.T).argmax(1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Spherical k-means that replaces the centroid of an almost empty list by a member of the fullest, which balances them."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(sample, axis=0)
    lists = max(1, min(lists, len(distinct)))
    centroids = distinct[rng.permutation(len(distinct))[:lists]]
    for step in range(rounds):
        at = _nearest(distinct, centroids)
        sizes = np.bincount(at, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, at, distinct)
        centroids = np.where(sizes[:, None] > 0, _unit(sums), centroids)
        if step < rounds - 2:
            for small in np.flatnonzero(sizes < 0.25 * len(distinct) / lists):
                full = int(sizes.argmax())
                centroids[small] = distinct[rng.choice(np.flatnonzero(at == full))]
                sizes[full] //= 2
                sizes[small] = sizes[full]
    return centroids


@dataclass
class CentroidGraph:
    """Each centroid knows its nearest others; a search walks from a few entry points to ever nearer ones."""

    centroids: np.ndarray
    beside: np.ndarray
    entries: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray, degree: int = 16) -> CentroidGraph:
        near = centroids @ centroids.T
        np.fill_diagonal(near, -2)
        degree = min(degree, len(centroids) - 1)
        beside = np.argsort(-near, 1, kind="stable")[:, :degree]
        step = max(1, len(centroids) // max(8, math.isqrt(len(centroids))))
        return CentroidGraph(centroids, beside, np.arange(0, len(centroids), step))

    def search(self, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The n nearest centroids found for each unit vector, nearest first, and their cosines."""
        n = min(n, len(self.centroids))
        width = min(len(self.centroids), 2 * n + 8)
        found = np.full((len(x), len(self.centroids)), -2.0)  # cosines of the centroids seen so far
        found[:, self.entries] = x @ self.centroids[self.entries].T
        walked = np.zeros(found.shape, bool)
        rows = np.arange(len(x))
        while len(rows):
            # from each row's best places not yet walked from, as long as these are among its nearest
            seen = found[rows]
            bar = -np.partition(-seen, width - 1, 1)[:, width - 1]
            seen[walked[rows]] = -3
            best = seen.argmax(1)
            on = seen[np.arange(len(rows)), best] > np.maximum(bar, -1.5)
            on |= (bar < -1.5) & (seen[np.arange(len(rows)), best] > -1.5)
            rows, best = rows[on], best[on]
            walked[rows, best] = True
            beside = self.beside[best]
            found[rows[:, None], beside] = np.einsum("id,ijd->ij", x[rows], self.centroids[beside])
        order = np.argsort(-found, 1, kind="stable")[:, :n]
        return order, np.take_along_axis(found, order, 1)


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """(key, v) of the vectors that take part: not null or zero, all components finite, of the most frequent length."""
    v = F.col(column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), v.alias("v")).where(finite & F.exists("v", lambda x: x != 0))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (size.n if size else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _homes(graph: CentroidGraph, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, list): the lists that hold each unit vector."""
    lists, cosine = graph.search(x, COPIES)
    distance = _distance(cosine)
    chosen = (distance <= BORDER * distance[:, :1]) & (cosine > -1.5)  # not the places that the walk has not seen
    row, place = np.nonzero(chosen)
    return row, lists[row, place]


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _farther(graph: CentroidGraph, x: np.ndarray) -> np.ndarray:
    """How many times farther than the nearest one each list is from each unit vector; 1 for those always open."""
    distance = _distance(x @ graph.centroids.T)
    least = min(LEAST_OPEN, distance.shape[1]) - 1
    always = distance <= np.partition(distance, least, 1)[:, least : least + 1]
    return np.where(always, 1, distance / np.maximum(distance.min(1, keepdims=True), 1e-9))


def _places(vectors: DataFrame, lists_of) -> DataFrame:
    """(list, id, v): each vector with the lists that ``lists_of`` gives as (row, list) for unit vectors."""

    def task(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                row, lists = lists_of(_unit(_matrix(batch.column("v"))))
                copies = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), copies.column("id"), copies.column("v")], names=["list", "id", "v"])

    return vectors.select("id", "v").mapInArrow(task, "list int, id long, v array<double>")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The k nearest vectors of each query, ties to the smaller id: (query row, vector row, cosine)."""
    norms = np.sqrt(np.square(vectors).sum(1)), np.sqrt(np.square(queries).sum(1))
    rough = (queries / norms[1][:, None]) @ (vectors / norms[0][:, None]).T
    rough[query_ids[:, None] == ids] = -2
    k = min(k, rough.shape[1])
    bar = np.maximum(-np.partition(-rough, k - 1, 1)[:, k - 1 : k] - 1e-9, -1.5)
    q, v = np.nonzero(rough >= bar)
    # the matrix product may round equal vectors differently; this does not
    exact = np.concatenate([np.zeros(0), *((queries[q[i : i + 50_000]] * vectors[v[i : i + 50_000]]).sum(1) for i in range(0, len(q), 50_000))])
    exact /= norms[1][q] * norms[0][v]
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], exact[rank < k]


def fit_reach(known: DataFrame, asked: DataFrame, graph: CentroidGraph, k: int) -> float:
    """How much farther than its nearest list a query must look to find ``RECALL`` of its true neighbours.

    A bounded number of queries is compared with all vectors.
    """
    rows = asked.orderBy(F.xxhash64("id"), "id").limit(FITTED).toPandas()
    if not len(rows):
        return 1.0
    queries, query_ids = np.stack(rows["v"].to_numpy()), rows["id"].to_numpy()

    def task(batches):
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, queries.shape[1]))
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                ids, vectors = np.append(ids, batch.column("id").to_numpy()), np.concatenate([vectors, _matrix(batch.column("v"))])
                q, v, score = best_of_block(queries, query_ids, vectors, ids, k)
                best = np.unique(v)
                v, ids, vectors = np.searchsorted(best, v), ids[best], vectors[best]
        if len(ids):
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(ids[v]), pa.array(score), pa.array(list(vectors[v]), pa.list_(pa.float64()))], names=["q", "id", "score", "v"])

    ranked = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))
    near = known.select("id", "v").mapInArrow(task, "q long, id long, score double, v array<double>").withColumn("rank", ranked).where(F.col("rank") <= k).toPandas()
    if not len(near):
        return 1.0
    row, lists = _homes(graph, _unit(np.stack(near["v"].to_numpy())))
    needed = np.full(len(near), np.inf)
    np.minimum.at(needed, row, _farther(graph, _unit(queries))[near["q"].to_numpy()[row], lists])
    return float(np.quantile(needed, RECALL, method="higher"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest vectors found for each query, itself aside.

    The score is the cosine in double precision, nearest first, ties to the smaller id. Null,
    zero, non-finite and odd-sized vectors take no part. Repeated ids count once.
    """
    spark = vectors.sparkSession
    known, asked = usable(vectors, key, column), usable(queries, key, column)
    total = known.count()
    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toPandas()["v"]
    schema = "query_id long, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = fit_centroids(_unit(np.stack(sample.to_numpy())), min(MOST_LISTS, -(-total // LIST_SIZE)))
    graph = CentroidGraph.build(centroids)
    reach = fit_reach(known, asked, graph, k) * (1 + 1e-9)
    shared = spark.sparkContext.broadcast(graph)
    posted = _places(known, lambda x: _homes(shared.value, x))
    opened = _places(asked, lambda x: np.nonzero(_farther(shared.value, x) <= reach))

    # one row a list: bounded by MOST_LISTS
    parts = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(parts(posted, "vector_parts").join(parts(opened, "query_parts"), "list"))
    spread = lambda rows, own, other: (
        rows.join(sizes, "list")
        .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own + "s")).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)))
        .select("list", "vector_part", "query_part", "id", "v")
    )
    block = ["list", "vector_part", "query_part"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (vector, ids), (query, query_ids) = ((_matrix(t.column("v").combine_chunks()), t.column("id").to_numpy()) for t in (left, right))
        q, v, score = best_of_block(query, query_ids, vector, ids, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    near = spread(posted, "vector_part", "query_part").groupBy(*block).cogroup(spread(opened, "query_part", "vector_part").groupBy(*block)).applyInArrow(search, schema)
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return near.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
