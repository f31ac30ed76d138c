"""Exact search for the best inner products with segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and
standard deviation. The distance of two vectors is at least what these
differ by; as the distance and the lengths give the inner product, that is an
upper bound on the score of a pair. Bounds are taken from coarse segments to
fine ones, and only candidates that may still beat a query's present best
ones go on. The survivors' scores are computed exactly.

Queries meet all candidates in blocks: a task holds one group of queries and
streams one stripe of the candidates past it. Groups and stripes have a fixed
size, so memory does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.llm.vectors import finite, matrix

QUERY_GROUP = 32_768
STRIPE = 8192
BLOCK_QUERIES, BLOCK_ROWS = 1024, 2048


def _statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations; their product bounds the inner product.

    The squared distance of two segments of n components is at least n times
    the squared differences of their means and deviations. In terms of the
    inner product: at most n times (mean * mean + deviation * deviation).
    """
    parts = np.array_split(np.arange(rows.shape[1]), segments)
    columns = [f(rows[:, p], axis=1) * math.sqrt(len(p)) for p in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


def _levels(width: int) -> list[int]:
    return [s for s in (1, 4, 16) if 2 * s < width]


class _Best:
    """The k best candidates so far of each query."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.levels = [_statistics(rows, s) for s in _levels(rows.shape[1])]
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, rows: np.ndarray) -> None:
        levels = [_statistics(rows, s) for s in _levels(rows.shape[1])]
        for a in range(0, len(self.ids), BLOCK_QUERIES):
            part = slice(a, a + BLOCK_QUERIES)
            least = self.score[part, -1]
            left = np.arange(len(ids))
            for own, other in zip(self.levels, levels):
                most = own[part] @ other[left].T
                # Room for rounding, also below zero, so that equal scores are never passed over.
                left = left[(most + np.abs(most) * 1e-9 + 1e-6 >= least[:, None]).any(axis=0)]
            if not len(left):
                continue
            score = self.rows[part] @ rows[left].T
            score[self.ids[part][:, None] == ids[left]] = -np.inf
            if len(left) > self.k:
                least = np.maximum(least, np.partition(score, -self.k, axis=1)[:, -self.k])
            query, row = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            self._keep(part, query, score[query, row], ids[left[row]])

    def _keep(self, part: slice, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        own = np.repeat(np.arange(len(self.score[part])), self.k)
        query = np.concatenate((own, query))
        score = np.concatenate((self.score[part].ravel(), score))
        ids = np.concatenate((self.found[part].ravel(), ids))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = order[rank < self.k]
        self.score[part] = score[top].reshape(-1, self.k)
        self.found[part] = ids[top].reshape(-1, self.k)

    def batch(self) -> pa.RecordBatch:
        there = self.score > -np.inf
        return pa.record_batch([pa.array(np.repeat(self.ids, there.sum(axis=1))), pa.array(self.found[there]),
                                pa.array(self.score[there].astype(np.int64))], ["query_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], k: int, scale: float) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by task key, in each the queries before the candidates."""
    best, held, task = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(n).to_numpy() for n in ("width", "part", "stripe", "candidate")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if a == b:
                continue
            ids = batch.column("vec_id").slice(a, b - a).to_numpy()
            rows = np.floor(scale * matrix(batch.column("embedding").slice(a, b - a)))
            now = tuple(keys[a, :3].tolist())
            if now != task:
                if best:
                    yield best.batch()
                best, held, task = None, [], now
            if not keys[a, 3]:
                held.append((ids, rows))
                continue
            if held:
                best, held = _Best(*(np.concatenate(x) for x in zip(*held)), k), []
            for at in range(0, len(ids) if best else 0, BLOCK_ROWS):
                best.offer(ids[at:at + BLOCK_ROWS], rows[at:at + BLOCK_ROWS])
    if best:
        yield best.batch()


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k candidates with the highest scores of every query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A vector's components become the
    integers floor(scale * x); a score is the inner product of two such
    vectors, exact while it stays below 2^53. Equal scores go to the smaller
    vec_id. A query is not its own candidate, nor is any row with its vec_id.
    Vectors that are null, empty or hold null or non-finite components, and
    rows without vec_id, take no part. Vectors only meet others of their
    length. A query given twice counts once.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.where(finite() & F.col("vec_id").isNotNull())
                .select(F.size("embedding").alias("width"), F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<float>" if dict(df.dtypes)["embedding"] == "array<float>"
                                                else "array<double>").alias("embedding")))
    rows, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    stripes = max(1, -(-rows.count() // STRIPE))
    groups = max(1, -(-asked.count() // QUERY_GROUP))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    tasks = (asked.withColumn("part", own)
             .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
             .withColumn("candidate", F.lit(0))
             .unionByName(rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                          .withColumn("stripe", F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int"))
                          .withColumn("candidate", F.lit(1))))
    found = (tasks.repartition("width", "part", "stripe")
             .sortWithinPartitions("width", "part", "stripe", "candidate")
             .mapInArrow(lambda batches: _search(batches, k, scale), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
