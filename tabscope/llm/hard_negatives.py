"""Hard negatives for contrastive training: the closest rows of another label.

For each anchor the nearest rows of its own label are positives.  A negative of a
positive is a row of another label that scores close to it, but not so close that its
label is in doubt.

Anchors that point in similar directions form a cluster with one shared candidate list:
the rows sorted by the highest score that any member can give them, which follows
from their length and their angle to the cluster's centre.  Every member walks
that list from the top and stops as soon as no later row can change its result, so
the results are exact.  The rows stay where they are; anchors are sent to them in
blocks of bounded size, and the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.staging import Staging

#: Bytes of the anchors sent to all tasks at once and of the rows that share a list; members of a cluster (about).
ANCHOR_BYTES, LIST_BYTES, CLUSTER_ROWS = 16 << 20, 16 << 20, 50
_HIGHEST = np.iinfo(np.int64).max
_LOWEST = -_HIGHEST


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; beyond 64 bits they end at the largest such number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0 ** 53:  # exact in double precision
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, _LOWEST, _HIGHEST).astype(np.int64)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]


def clusters(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of vectors with similar directions (spherical k-means, the same on every run)."""
    unit = _directions(vectors)
    count = -(-len(unit) // CLUSTER_ROWS)
    centres = unit[np.random.default_rng(11).choice(len(unit), count, replace=False)]
    for _ in range(8):
        nearest = np.argmax(unit @ centres.T, axis=1)
        centres = np.zeros_like(centres)
        np.add.at(centres, nearest, unit)
        centres = _directions(centres)
    return [np.flatnonzero(nearest == i) for i in np.unique(nearest)]


def best(keys: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest values of each key, ties to the smaller id, in that order."""
    order = np.lexsort((ids, -values, keys))
    keys = keys[order]
    rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
    return order[rank < k]


class Search:
    """What a block of anchors looks for: the ``k`` best rows of the same or of another label.

    There is one entry for each place in ``anchor``, which names an anchor by its place
    in ``ids``, ``labels`` and ``vectors``; its scores must lie from ``low`` to ``high``.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchor: np.ndarray,
                 low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.anchor, self.low, self.high, self.same_label, self.k = anchor, low, high, same_label, k
        self.groups = [(vectors[members], entries) for members in clusters(vectors)
                       for entries in [np.flatnonzero(np.isin(anchor, members))] if len(entries)]

    def among(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """The best among some rows: entries, row ids and scores of each cluster."""
        lengths, unit, found = np.linalg.norm(rows, axis=1), _directions(rows), []
        for members, entries in self.groups:
            directions = _directions(members)
            centre = _directions(directions.sum(axis=0, keepdims=True))[0]
            spread = np.arccos(np.clip(directions @ centre, -1, 1)).max()
            angle = np.arccos(np.clip(unit @ centre, -1, 1))
            # no member of length 1 scores more; the last term covers rounding
            bound = lengths * (np.cos(np.maximum(angle - spread, 0)) + 1e-7)
            order = np.argsort(-bound)
            found.append(self._walk(entries, ids[order], labels[order], rows[order], bound[order]))
        return found

    def _walk(self, entries, ids, labels, rows, bound) -> tuple[np.ndarray, ...]:
        held = (np.empty(0, np.int64),) * 3
        length = np.linalg.norm(self.vectors[self.anchor[entries]], axis=1)
        least = self.low[entries]  # what a row must score to count
        going, at, step = np.arange(len(entries)), 0, 256
        while at < len(ids) and len(going):
            part = slice(at, at + step)
            anchors, place = np.unique(self.anchor[entries[going]], return_inverse=True)
            found = scores(self.vectors[anchors], rows[part])
            fits = (self.labels[anchors][:, None] == labels[part]) == self.same_label
            fits &= self.ids[anchors][:, None] != ids[part]
            found, fits = found[place], fits[place]
            fits &= (found >= least[going][:, None]) & (found <= self.high[entries[going]][:, None])
            entry, row = np.nonzero(fits)
            joined = [np.concatenate(x) for x in zip(held, (going[entry], ids[part][row], found[entry, row]))]
            held = tuple(x[best(*joined, self.k)] for x in joined)
            ends = np.searchsorted(held[0], going, "right")
            full = ends - np.searchsorted(held[0], going) == self.k
            least[going[full]] = held[2][ends[full] - 1]
            at, step = at + step, min(2 * step, 4096)
            if at < len(ids):
                going = going[length[going] * bound[at] + 1 >= least[going]]
        return entries[held[0]], held[1], held[2]


def _columns(rows: pa.RecordBatch | pa.Table, scale: int) -> tuple[np.ndarray, ...]:
    """Ids, labels and vectors of whole numbers."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in
                           (rows["vector"].chunks if isinstance(rows, pa.Table) else [rows["vector"]])])
    return rows["id"].to_numpy(), rows["label"].to_numpy(), np.floor(flat.reshape(rows.num_rows, -1) * scale)


def _best_rows(rows: DataFrame, search: Search, keys: dict[str, np.ndarray], scale: int) -> DataFrame:
    """Run a search over all rows: ``rank``, ``id`` and ``score`` for the keys of each entry."""
    sent = rows.sparkSession.sparkContext.broadcast((search, keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, keys = sent.value
        waiting: list[tuple] = []

        def results() -> Iterator[pa.RecordBatch]:
            for entries, ids, found in search.among(*(np.concatenate(x) for x in zip(*waiting))):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*(k[entries] for k in keys.values()), ids, found)],
                                                 [*keys, "id", "score"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(_columns(batch, scale))
            if sum(v.nbytes for *_, v in waiting) >= LIST_BYTES:
                yield from results()
                waiting.clear()
        if waiting:
            yield from results()

    found = rows.select("id", "label", "vector").mapInArrow(run, ", ".join(f"{c} long" for c in [*keys, "id", "score"]))
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= search.k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "vector", label_col: str = "label") -> DataFrame:
    """Positives of each anchor, and the hard negatives of each positive.

    Components become whole numbers, ``floor(scale * x)``, and scores are inner
    products of those.  Higher scores come first, ties go to the smaller id.  The
    positives of an anchor are its best other rows of the same label.  Their negatives
    are the best rows of other labels that score from ``low_percent`` to ``high_percent``
    of the positive.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; a positive without
    negatives has no row.  If there are fewer rows than asked for, all are returned.

    Rows without an id or label, and vectors that are null, empty or hold null, infinite
    or NaN components, take no part.  Vectors are compared with vectors of the same
    length.  Of rows that repeat an id the first by label and vector counts.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, "negatives")
    odd = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"),
                             F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
              .filter("id is not null and label is not null and size(vector) > 0").filter(~odd))
    # dealt out by id, so that rows of any label and copies of a vector are spread over all tasks
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = staging.put(
        usable.repartition(parts, "id").groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
        .select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.anchor",
                F.size("row.vector").alias("size")), "rows")
    results = []
    for size, count in rows.filter("anchor").groupBy("size").count().collect():
        blocks = -(-count // max(ANCHOR_BYTES // (8 * size), 1))
        for block in range(blocks):
            same = rows.filter(F.col("size") == size)
            anchors = same.filter("anchor").filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
            ids, labels, own = _columns(anchors.select("id", "label", "vector").orderBy("id").toArrow(), scale)
            every = np.arange(len(ids))
            search = Search(ids, labels, own, every, np.full(len(ids), _LOWEST), np.full(len(ids), _HIGHEST), True, positives)
            near = staging.put(_best_rows(same, search, {"anchor_id": ids}, scale), f"positives-{size}-{block}").toArrow()
            keys = {"anchor_id": near["anchor_id"].to_numpy(), "positive_id": near["id"].to_numpy(),
                    "positive_score": near["score"].to_numpy()}
            low, high = (np.array([sign * (sign * share * s // 100) for s in keys["positive_score"].tolist()], np.int64)
                         for share, sign in ((low_percent, -1), (high_percent, 1)))
            search = Search(ids, labels, own, np.searchsorted(ids, keys["anchor_id"]), low, high, False, negatives)
            results.append(staging.put(_best_rows(same, search, keys, scale), f"negatives-{size}-{block}"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, results).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
