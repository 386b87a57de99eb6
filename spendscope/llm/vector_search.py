"""Nearest neighbours by inner product through balanced posting lists.

Vectors are grouped into lists around centroids that are fitted on a bounded
sample and kept even in size. A vector near the border of several lists is
copied into each of them. Centroids are searched through a graph that links
each to its nearest ones. How many of the nearest lists a query reads is measured
on the table itself: a few queries are compared with every vector, and all queries
read as many lists as those need to find nearly all of their true neighbours. A
query reads more if those lists hold too few vectors.

An inner product becomes a distance by one added dimension that gives all
stored vectors the same length; queries are scaled to that length, which changes
no order of their neighbours. Long lists are cut into shards, so a vector
that makes up a third of the table doesn't meet in one task. Every match is
scored on the original vectors in double precision.

Defined results for odd rows: vectors that are null, zero, of another dimension
than most, or hold null or non-finite numbers take no part, nor do rows without
an id; rows that repeat an id and its vector count once; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.common import read_table, shuffle_partitions, written


def _matrix(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(np.float64) if len(vectors) else np.zeros((0, 1))


@dataclass
class Centroids:
    """Centroids and their graph, searched best first."""

    points: np.ndarray
    neighbours: np.ndarray
    longest: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the dimension that evens out their lengths."""
        rest = self.longest**2 - (vectors**2).sum(axis=1)
        return np.concatenate([vectors, np.sqrt(np.maximum(rest, 0))[:, None]], axis=1)

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Queries as points among the lifted vectors. Without one length for all,
        a short query would be nearest to the same lists whatever its direction."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.concatenate([queries * (self.longest / lengths), np.zeros((len(queries), 1))], axis=1)

    def nearest(self, vectors: np.ndarray, width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``width`` nearest centroids of each
        vector, nearest first, found by following the graph from its first node."""
        n, k = len(vectors), len(self.points)
        width = min(width, k)
        rows = np.arange(n)[:, None]
        seen = np.full((n, k), np.inf)
        seen[:, 0] = np.linalg.norm(vectors - self.points[0], axis=1)
        left = seen.copy()
        while True:
            best = np.argpartition(left, min(step, k) - 1, axis=1)[:, :step]
            worst = np.partition(seen, width - 1, axis=1)[:, width - 1 : width]
            open_rows = np.flatnonzero((left[rows, best] < np.inf).any(axis=1) & (left[rows, best] <= worst).any(axis=1))
            if not len(open_rows):
                break
            here = open_rows[:, None]
            left[here, best[open_rows]] = np.inf
            next_to = self.neighbours[best[open_rows]].reshape(len(open_rows), -1)
            fresh = np.isinf(seen[here, next_to])
            which, column = np.nonzero(fresh)
            r, c = open_rows[which], next_to[which, column]
            distance = np.sqrt(((vectors[r] - self.points[c]) ** 2).sum(axis=1))
            seen[r, c] = distance
            left[r, c] = distance
        order = np.argsort(seen, axis=1, kind="stable")[:, :width]
        return order, seen[rows, order]


def fit_centroids(sample: np.ndarray, longest: float, lists: int, rounds: int = 10, links: int = 16, seed: int = 1) -> Centroids:
    """k-means with a price on crowded lists, then a graph of nearest centroids."""
    model = Centroids(np.zeros((1, 1)), np.zeros((1, 1), int), longest)
    points = np.unique(model.lift(sample), axis=0)
    rng = np.random.default_rng(seed)
    lists = min(lists, len(points))
    centroids = points[rng.choice(len(points), lists, replace=False)]
    even, price = len(points) / lists, np.zeros(lists)
    for _ in range(rounds):
        squared = (centroids**2).sum(axis=1) - 2 * points @ centroids.T + (points**2).sum(axis=1)[:, None]
        to = (squared + price).argmin(axis=1)
        sizes = np.bincount(to, minlength=lists)
        price += 0.05 * squared.min(axis=1).mean() * (sizes / even - 1)
        for d in range(centroids.shape[1]):
            total = np.bincount(to, points[:, d], lists)
            centroids[:, d] = np.where(sizes > 0, total / np.maximum(sizes, 1), centroids[:, d])
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2) if lists <= 512 else (
        (centroids**2).sum(axis=1) - 2 * centroids @ centroids.T + (centroids**2).sum(axis=1)[:, None]
    )
    nearest = np.argsort(apart, axis=1)[:, 1 : links + 1]
    # A ring over all centroids keeps the graph connected.
    ring = np.stack([np.roll(np.arange(lists), 1), np.roll(np.arange(lists), -1)], axis=1)
    return Centroids(centroids, np.concatenate([nearest, ring], axis=1), longest)


def _assign(model: Centroids, width: int, slack: float | None = None, read: int = 0):
    """Rows (list, id, vector) for each list of a vector, with ``rank`` from the
    nearest one. Stored vectors go to the lists within ``slack``. Queries, for which
    it is None, get ``width`` lists, the first ``read`` of them marked ``near``."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                vectors = _matrix(part["vector"])
                found, distance = model.nearest(model.aim(vectors) if slack is None else model.lift(vectors), width)
                if slack is None:
                    use = np.isfinite(distance)
                    near = use & (np.arange(distance.shape[1]) < read)
                else:
                    use = near = distance <= distance[:, :1] * (1 + slack)
                row, rank = np.nonzero(use)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found[row, rank].astype(np.int32)),
                        pa.array(rank.astype(np.int32)),
                        pa.array(near[row, rank]),
                        part["vec_id"].take(pa.array(row)),
                        part["vector"].take(pa.array(row)),
                    ],
                    names=["list", "rank", "near", "vec_id", "vector"],
                )

    return assign


def _true_neighbours(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """``query`` (its place in ``queries``) and ``vector`` of the ``k`` best matches
    among all ``rows``; a task hands on no more than its own best ones."""

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, vectors = np.zeros((len(queries), 0)), np.zeros((len(queries), 0, queries.shape[1]))
        for batch in batches:
            found = _matrix(batch["vector"])
            new = queries @ found.T
            new[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            at = np.argsort(-new, axis=1)[:, :k]
            scores = np.concatenate([scores, np.take_along_axis(new, at, axis=1)], axis=1)
            vectors = np.concatenate([vectors, found[at]], axis=1)
            at = np.argsort(-scores, axis=1)[:, :k]
            scores, vectors = np.take_along_axis(scores, at, axis=1), np.take_along_axis(vectors, at[:, :, None], axis=1)
        query, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(scores[query, place]), pa.array(list(vectors[query, place]), pa.list_(pa.float64()))],
            names=["query", "score", "vector"],
        )

    matches = rows.select("vec_id", "vector").mapInArrow(best, "query int, score double, vector array<double>")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "vector").toArrow()


def lists_to_read(rows: DataFrame, model: Centroids, k: int, copies: int, slack: float, recall: float, tried: int) -> int:
    """How many of its nearest lists a query must read to find the share ``recall`` of
    its true neighbours, measured with about ``tried`` queries against all rows."""
    some = rows.where("is_query").select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(tried).toArrow()
    if not len(some):
        return 1
    queries = _matrix(some["vector"])
    true = _true_neighbours(rows, some["vec_id"].to_numpy(), queries, k)
    if not len(true):
        return 1
    order, _ = model.nearest(model.aim(queries), len(model.points))
    place = np.argsort(order, axis=1)
    found, distance = model.nearest(model.lift(_matrix(true["vector"])), copies)
    held = distance <= distance[:, :1] * (1 + slack)
    needed = np.where(held, place[true["query"].to_numpy()[:, None], found], len(model.points)).min(axis=1)
    return 1 + int(np.quantile(needed, recall, method="higher"))


def _search(k: int):
    def search(stored: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(stored) and len(queries):
            lists, ids, vectors = stored["list"].to_numpy(), stored["vec_id"].to_numpy(), _matrix(stored["vector"])
            order = np.lexsort((ids, lists))
            lists, ids, vectors = lists[order], ids[order], vectors[order]
            wanted, query_ids, asked = queries["list"].to_numpy(), queries["vec_id"].to_numpy(), _matrix(queries["vector"])
            by_query = np.lexsort((wanted, query_ids))
            cuts = np.flatnonzero(np.diff(query_ids[by_query], prepend=-1 - abs(int(query_ids.min()))))
            for rows in np.split(by_query, cuts[1:]):
                spans = np.searchsorted(lists, [wanted[rows], wanted[rows] + 1])
                at = np.concatenate([np.arange(a, z) for a, z in spans.T])
                at = at[ids[at] != query_ids[rows[0]]]
                # One order of summation for every row, so equal vectors tie exactly.
                scores = np.einsum("ij,j->i", vectors[at], asked[rows[0]])
                _, once = np.unique(ids[at], return_index=True)
                best = once[np.lexsort((ids[at[once]], -scores[once]))[:k]]
                found["query_id"].append(np.full(len(best), query_ids[rows[0]]))
                found["vec_id"].append(ids[at[best]])
                found["score"].append(scores[best])
        joined = {c: np.concatenate(v) if v else np.zeros(0) for c, v in found.items()}
        return pa.table({c: pa.array(v, pa.float64() if c == "score" else pa.int64()) for c, v in joined.items()})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    sample_rows: int = 20_000,
    rows_per_list: int = 200,
    most_lists: int = 2048,
    copies: int = 8,
    slack: float = 0.1,
    recall: float = 0.99,
    tried: int = 200,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors with the
    largest inner product found for each query, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``. Centroids are fitted on about
    ``sample_rows`` of them; all are indexed and all queries are answered. ``tried``
    queries are compared with all vectors to find how many lists reach ``recall``."""
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad)
        .withColumn("length", length)
        .where("length > 0")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == most["size"])
    share = min(1.0, sample_rows / most["n"])
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").limit(2 * sample_rows)
    lists = int(min(most_lists, max(1, most["n"] // rows_per_list)))
    sample = _matrix(sample.toArrow()["vector"])
    model = fit_centroids(sample if len(sample) else np.ones((1, most["size"])), most["longest"], lists)
    schema = "list int, rank int, near boolean, vec_id long, vector array<double>"
    stored = written(
        rows.select("vec_id", "vector").mapInArrow(_assign(model, copies, slack), schema), "posting-lists"
    )
    # One row per list: how many vectors have it as their nearest, and in all.
    held = stored.groupBy("list").agg(F.count(F.when(F.col("rank") == 0, 1)).alias("own"), F.count(F.lit(1)).alias("n"))
    cut = held.select("list", "own", F.ceil(F.col("n") / (20 * rows_per_list)).cast("int").alias("shards"))
    read = lists_to_read(rows, model, k, copies, slack, recall, tried)
    # Lists beyond those are there for queries whose first ones hold too few vectors.
    assign = _assign(model, max(read, 64), read=read)
    asked = rows.where("is_query").select("vec_id", "vector").mapInArrow(assign, schema)
    nearer = Window.partitionBy("vec_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    asked = (
        asked.join(cut, "list")
        .withColumn("before", F.coalesce(F.sum("own").over(nearer), F.lit(0)))
        .where(F.col("near") | (F.col("before") <= k))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    stored = stored.join(cut, "list").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
    task = F.pmod(F.xxhash64("list", "shard"), F.lit(2 * shuffle_partitions(spark))).alias("task")
    key = (F.col("list") * 65536 + F.col("shard")).alias("list")
    best = (
        stored.select(task, key, "vec_id", "vector")
        .groupBy("task")
        .cogroup(asked.select(task, key, "vec_id", "vector").groupBy("task"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
