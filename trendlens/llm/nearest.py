"""Nearest neighbours by learned partitions.

A sample's neighbour graph is cut into parts of equal size that keep neighbours together,
and a small classifier learns which part a vector belongs to. Every vector is filed under
its most probable part. A query visits its most probable parts, as many as a trial on the
sample needs for the wanted recall, and all vectors there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.sources.tables import read_table

#: Vectors that the graph and the classifier are fitted on at most.
SAMPLE = 6000
#: Parts of a table of any size; a part with many rows is compared in blocks. Only tables
#: with fewer than PART_ROWS rows for each part have fewer parts.
PARTS, PART_ROWS = 16, 100
GRAPH_NEIGHBOURS = 10
RECALL = 0.97
#: Queries and candidates that one task compares at a time.
BLOCK = 8192


def graph_neighbours(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k others with the largest inner product, for each vector."""
    near = []
    for i in range(0, len(vectors), 1024):
        products = vectors[i:i + 1024] @ vectors.T
        products[np.arange(len(products)), np.arange(i, i + len(products))] = -np.inf
        near.append(np.argpartition(-products, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into ``parts`` of equal size with few neighbours apart.

    Starts from halves along the main direction, then moves each vector to the part of
    most of its neighbours while there is room, those that gain most first.
    """
    part = np.zeros(len(vectors), int)
    split = [np.arange(len(vectors))]
    while len(split) < parts:
        rows = max(split, key=len)
        split = [s for s in split if s is not rows]
        centred = vectors[rows] - vectors[rows].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ direction, kind="stable")]
        split += [order[:len(order) // 2], order[len(order) // 2:]]
    for number, rows in enumerate(split):
        part[rows] = number
    room = int(np.ceil(1.1 * len(vectors) / parts))
    for _ in range(12):
        votes = np.zeros((len(vectors), parts), int)
        np.add.at(votes, (np.repeat(np.arange(len(near)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        best = votes.argmax(1)
        gain = votes.max(1) - votes[np.arange(len(part)), part]
        size = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain)]:
            if size[best[i]] < room:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
    return part


class Router:
    """Softmax classifier with one hidden layer from vectors to parts."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, near: np.ndarray, parts: int):
        random = np.random.default_rng(3)
        scale = np.linalg.norm(vectors, axis=1).mean()
        self.weights = [random.normal(0, 1 / scale, (vectors.shape[1], 128)),
                        random.normal(0, 0.05, (128, parts))]
        wanted = np.zeros((len(vectors), parts))
        np.add.at(wanted, (np.repeat(np.arange(len(near)), near.shape[1]), part[near].ravel()), 1)
        wanted[np.arange(len(part)), part] += near.shape[1] / 2
        wanted /= wanted.sum(1, keepdims=True)
        mean, square = [0, 0], [0, 0]
        for step in range(1, 601):
            rows = random.integers(0, len(vectors), 512)
            hidden = np.tanh(vectors[rows] @ self.weights[0])
            error = (softmax(hidden @ self.weights[1]) - wanted[rows]) / len(rows)
            back = (error @ self.weights[1].T) * (1 - hidden ** 2)
            for i, g in enumerate((vectors[rows].T @ back, hidden.T @ error)):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                self.weights[i] = self.weights[i] - 0.01 * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-9)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        return np.argsort(-(np.tanh(vectors @ self.weights[0]) @ self.weights[1]), 1, "stable")


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_router(vectors: np.ndarray, parts: int) -> tuple[Router, int]:
    """A router and how many parts a query has to visit for RECALL of its neighbours.

    The number is measured on a fifth of the vectors that the router isn't fitted on.
    """
    trial, known = vectors[::5], vectors[np.arange(len(vectors)) % 5 > 0]
    near = graph_neighbours(known, min(GRAPH_NEIGHBOURS, len(known) - 1))
    router = Router(known, balanced_parts(known, near, parts), near, parts)
    home = router.ranked(known)[:, 0]
    wanted = np.argsort(-(trial @ known.T), 1)[:, :20]
    place = np.argsort(router.ranked(trial), 1)
    needed = np.take_along_axis(place, home[wanted], 1) + 1
    return router, int(np.quantile(needed, RECALL, method="higher"))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of rows that can be compared: not zero, without null or
    non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return embeddings.select("vec_id", vector.alias("vector")).where(
        good & F.exists(vector, lambda x: x != 0))


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of each query in one block, own row left out.

    Equal vectors are compared once. Those near the k-th place are multiplied again one by
    one, in the same order, so that equal vectors get equal scores.
    """
    vectors, which = np.unique(np.stack(rows["vector"]), axis=0, return_inverse=True)
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort((ids, which.ravel()))
    ids, begins = ids[order], np.searchsorted(which.ravel()[order], np.arange(len(vectors) + 1))
    out = []
    for i in range(0, len(queries), 512):
        part = queries.iloc[i:i + 512]
        own = np.stack(part["query"])
        products = own @ vectors.T
        reach = min(k + 1, len(vectors))
        floor = -np.partition(-products, reach - 1, axis=1)[:, reach - 1:reach]
        q, v = np.nonzero(products >= floor - 1e-9 * np.abs(products).max(1, keepdims=True))
        score = np.einsum("ij,ij->i", own[q], vectors[v])
        size = np.minimum(begins[v + 1] - begins[v], k + 1)
        each = np.repeat(np.arange(len(q)), size)
        vec = ids[begins[v][each] + np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size)]
        found = pd.DataFrame({"query_id": part["query_id"].to_numpy()[q][each], "vec_id": vec,
                              "score": score[each]})
        found = found[found["query_id"] != found["vec_id"]].sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(found.groupby("query_id").head(k))
    return pd.concat(out)


def find_nearest(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The k rows with the largest inner product, for each vec_id divisible by ``every``.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. Rows
    whose vector is null, zero or not finite take no part, and neither do rows without
    vec_id. Vectors are compared with those of their own length. With few rows a query gets
    all others.
    """
    rows = usable_vectors(embeddings.where("vec_id IS NOT NULL"))
    lengths = [r[0] for r in rows.select(F.size("vector")).distinct().collect()] or [0]
    found = [nearest_rows(rows.where(F.size("vector") == n), every, k) for n in sorted(lengths)]
    return reduce(DataFrame.unionByName, found)


def nearest_rows(rows: DataFrame, every: int, k: int) -> DataFrame:
    """:func:`find_nearest` among usable vectors of one length."""
    kind = rows.schema["vec_id"].dataType.simpleString()
    total = rows.count()
    parts = int(np.clip(total // PART_ROWS, 1, PARTS))
    router, visits = None, 1
    if parts > 1:
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
        router, visits = fit_router(np.array([r["vector"] for r in sample]), parts)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ranked = (router.ranked(np.stack(batch["vector"]))[:, :visits] if router
                          else np.zeros((len(batch), 1), int))
                yield batch.assign(parts=[*ranked.astype(np.int32)])

    routed = rows.mapInPandas(route, f"vec_id {kind}, vector array<double>, parts array<int>")
    filed = routed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = routed.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode("parts").alias("part"))
    blocks = part_blocks(filed, "rows").join(part_blocks(asked, "queries"), "part")
    rows_by_block = filed.join(F.broadcast(blocks), "part").select(
        "vec_id", "vector", "part", F.pmod(F.xxhash64("vec_id"), "rows").alias("r"),
        F.explode(F.expr("sequence(0L, queries - 1)")).alias("q"))
    queries_by_block = asked.join(F.broadcast(blocks), "part").select(
        "query_id", "query", "part", F.explode(F.expr("sequence(0L, rows - 1)")).alias("r"),
        F.pmod(F.xxhash64("query_id"), "queries").alias("q"))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(queries, rows, k)

    queries_by_block = queries_by_block.toDF("query_id", "query", "part", "r", "q")
    rows_by_block = rows_by_block.toDF("vec_id", "vector", "part", "r", "q")
    keys = ["part", "r", "q"]
    found = queries_by_block.groupBy(keys).cogroup(rows_by_block.groupBy(keys)).applyInPandas(
        compare, f"query_id {kind}, vec_id {kind}, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def part_blocks(rows: DataFrame, name: str) -> DataFrame:
    """Blocks of about BLOCK rows that each part is divided into; one row per part."""
    return rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias(name))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector of the table."""
    return find_nearest(read_table(spark, base, "embeddings"))
