"""Approximate nearest neighbours by collision counting on single projections.

Every vector is projected on a few random directions, and the values are sorted,
one array per direction.  A query opens a window around its own value in each
array; vectors that fall into many windows at once are close to it and are
verified by their exact similarity.  If too few are near enough, the windows widen
(virtual rehashing), so no radius has to be known before.

The vectors are dealt into blocks of bounded size, and so are the queries; each
pair of blocks is one group of work, and the best of every block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.staging import Staging

#: Directions, half the width of a window at radius 1, and the growth of the radius.
DIRECTIONS, WIDTH, GROWTH = 32, 1.1, 1.4


class Block:
    """Sorted projections of one block of vectors; equal vectors are held once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int):
        order = np.lexsort((ids,))
        raw = np.ascontiguousarray(vectors[order] + 0.0)  # no negative zeros
        _, first, place = np.unique(raw.view(f"V{raw.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
        by_vector = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[by_vector], np.arange(1, len(first)))
        self.ids = [np.unique(x)[:most + 1] for x in np.split(ids[order][by_vector], cuts)]
        self.vectors = raw[first]
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.axes = np.random.default_rng(7).normal(size=(raw.shape[1], DIRECTIONS))
        values = (self.vectors / self.norms[:, None]) @ self.axes
        self.order = np.argsort(values, axis=0).T.astype(np.int32).copy()
        self.values = np.sort(values, axis=0).T.copy()

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, float]]:
        """The ``k`` nearest found other than ``own``, nearest first, ties to the smaller id."""
        norm = np.sqrt((query ** 2).sum())
        at = (query / norm) @ self.axes
        enough, radius = int(0.62 * DIRECTIONS), 0.1
        while True:
            if radius < 2.0:
                hits = [self.order[j, slice(*np.searchsorted(self.values[j], (x - WIDTH * radius, x + WIDTH * radius)))]
                        for j, x in enumerate(at)]
                near = np.flatnonzero(np.bincount(np.concatenate(hits), minlength=len(self.ids)) >= enough)
            else:
                near = np.arange(len(self.ids))
            scores = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm)
            within = scores >= 1 - radius ** 2 / 2  # the cosine at this distance
            if radius >= 2.0 or sum(len(self.ids[i]) for i in near[within][:k + 1]) > k:
                break
            radius *= GROWTH
        if len(scores) > k + 1:
            least = np.partition(scores, -k - 1)[-k - 1]
            near, scores = near[scores >= least], scores[scores >= least]
        found = [(-s, i) for s, n in zip(scores.tolist(), near) for i in self.ids[n].tolist() if i != own]
        return [(i, -s) for s, i in sorted(found)[:k]]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, *, id_col: str = "vec_id",
                       vector_col: str = "vector", block_rows: int = 20_000,
                       query_rows: int = 5_000) -> DataFrame:
    """For each query the ``k`` vectors of largest cosine that were found.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id.  A query never finds vectors of its
    own id.  If there are fewer than ``k`` others, all are returned.

    Vectors that are null, zero or empty or hold null, infinite or NaN components,
    and rows without an id, take no part.  Vectors are compared with vectors of the
    same length.  Of repeated queries with one id, one is searched.
    """
    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
                .filter(~odd & F.exists("vector", lambda v: v != 0)))

    staging = Staging(vectors.sparkSession, "nearest")
    rows = staging.put(usable(vectors), "vectors")
    asked = staging.put(usable(queries).dropDuplicates(["id"]), "queries")
    blocks = -(-max(rows.count(), 1) // block_rows)
    asks = -(-max(asked.count(), 1) // query_rows)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    left = rows.select("id", "vector", size, part(blocks).alias("block"), every(asks).alias("ask"))
    right = asked.select("id", "vector", size, part(asks).alias("ask"), every(blocks).alias("block"))
    key = ["size", "block", "ask"]

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            block = Block(own["id"].to_numpy(), np.stack(own["vector"]), k)
            found = [(q, i, s) for q, v in zip(asked["id"], asked["vector"]) for i, s in block.search(v, q, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
