"""N-gram Jaccard join with a token-group matrix.

Documents are sets of word shingles; two documents are linked if the Jaccard
similarity of their sets reaches a threshold.  All links count, but the result is
each document's component, so links inside a component need not be found.

1. Equal sets become one node.
2. Shingles get one global order, rarest first.  Linked sets must share some of
   their first shingles, so only those (the *tokens*) are stored.  Frequencies
   come from a fixed-size table of counters over all documents; collisions in it
   change the order and the speed, never the result.
3. Similar documents are partitioned into groups: every token leads to one pivot,
   and nodes that are linked to a pivot form a group with it.
4. The token-group matrix holds the union of each group's tokens.  No member holds
   a shingle before the node's first token in the union, which bounds its overlap
   with any of them; only groups of other components that can reach the needed
   overlap are opened.
5. Every set also has a row of parity bits: whether an odd number of its shingles
   fall on each of them.  Each shingle that only one of two sets has flips one bit,
   so the sets differ by at least as many shingles as their rows by bits.  Pairs
   that differ by too many bits are no links; the whole sets of the others are
   compared, and only their texts are moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.llm.components import connected_components
from tabscope.llm.staging import Staging
from tabscope.llm.words import shingles, signed

_SLOTS = 1 << 18
#: Tokens that linked documents must share; more of them make longer token lists and fewer comparisons.
_SHARED = 3
#: 64-bit words of parity bits for each set; more of them rule out more pairs of long texts.
_PARITY_WORDS = 8


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles fall on each slot, over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingles(text, width) >> np.uint64(46)).astype(np.int64), 1)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots.astype(np.int32), "n": total[slots]})

    found = (docs.select("text").mapInPandas(count, "slot int, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())  # one row for each slot at most
    counts = np.zeros(_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def least_overlap(size: int, percent: int) -> int:
    """The smallest overlap of a set of this size with a set linked to it."""
    return -(-percent * size // 100)


def first_tokens(sizes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a sorted set that are stored: enough for linked sets to share ``_SHARED``."""
    least = least_overlap(len(sizes), percent)
    length = len(sizes) - least + min(_SHARED, least)
    order = np.argsort(counts[(sizes >> np.uint64(46)).astype(np.int64)], kind="stable")
    return sizes[order[:length]]


def parity_bits(found: np.ndarray) -> np.ndarray:
    """For each of the bits, whether an odd number of shingles fall on it."""
    bits = 64 * _PARITY_WORDS
    places = ((found >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _bits_apart(a: str, b: str) -> Column:
    """In how many parity bits two columns differ."""
    return reduce(add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(_PARITY_WORDS)))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` / 100."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    same = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * same >= percent * (len(both) - same)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose whole shingle sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            keep = []
            for a, b, x, y in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                if len(sets) > 500:
                    sets.clear()
                for node, text in ((a, x), (b, y)):
                    if node not in sets:
                        sets[node] = shingles(text, width)
                keep.append(linked(sets[a], sets[b], percent))
            yield batch.loc[keep, ["a", "b"]]

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = (docs.join(nodes.join(asked, "node").select("node", "row_hash"), "row_hash")
             .select("node", "text").dropDuplicates(["node"]))
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long"))


def join_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                 percent: int = 80) -> DataFrame:
    """Each document's number of shingles and its component of similar documents.

    Returns ``doc_id``, ``row_hash`` (of id and text), ``n_shingles``,
    ``component_id``, the smallest id that links lead to, and ``component``, a
    number that only its rows share (null without shingles).  Shingles have ``width``
    words with A to Z as a to z; a shorter text is one shingle.  Documents are
    linked if their sets have a Jaccard similarity of ``percent`` / 100 or more.

    Null and empty texts have no shingles and are their own component.  Rows
    without an id take part, but never give a component its id; without any other
    id it is null.  Repeated rows are equal documents.
    """
    staging = Staging(docs.sparkSession, "jaccard-join")
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("row_hash"))
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, width))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, nodes, first, bits = [], [], [], []
            for text in batch["text"]:
                found = shingles(text, width)
                sizes.append(len(found))
                nodes.append(signed(xxhash.xxh3_64_intdigest(found.tobytes())))
                first.append(first_tokens(found, counts.value, percent).view(np.int64))
                bits.append(parity_bits(found))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row_hash": batch["row_hash"],
                                "size": sizes, "node": nodes, "tokens": first, "bits": bits})

    sets = staging.put(docs.mapInPandas(
        tokens, f"doc_id {kind}, row_hash long, size int, node long, tokens array<long>, bits array<long>"),
        "sets")
    nodes = staging.put(sets.filter("size > 0").groupBy("node").agg(
        F.first("size").alias("size"), F.min("doc_id").alias("first_id"), F.min("row_hash").alias("row_hash"),
        F.first("tokens").alias("tokens"), F.first("bits").alias("bits")), "nodes")

    # tokens of two or more nodes; the pivot is the node that has the token nearest to its front
    token = nodes.select("node", "size", F.posexplode("tokens").alias("place", "token"))
    common = (token.groupBy("token").agg(F.min(F.struct("place", "node")).alias("pivot"),
                                         F.count("*").alias("nodes")).filter("nodes > 1"))
    found = staging.put(token.join(common, "token").select(
        "token", "node", "place", F.col("pivot.node").alias("pivot")), "common")
    # a node's tokens that no other node has cannot be shared: they bound what it has in common with any
    least = F.ceil(F.col("size") * percent / 100)
    involved = staging.put(
        found.groupBy("node").agg(F.count("*").alias("held"))
        .join(nodes.select("node", "size", "row_hash", "bits", F.size("tokens").alias("stored")), "node")
        .select("node", "row_hash", "size", "bits", "held", F.least(F.lit(_SHARED), least).cast("int").alias("need"),
                (F.col("size") - F.col("stored") + F.col("held")).alias("open"))
        .filter((F.col("held") >= F.col("need")) & (F.col("open") >= least)).drop("held"), "involved")

    def fits(a: str, b: str) -> Column:
        """Whether two nodes can be linked, by their sizes and the shingles that others may share."""
        overlap = F.least(f"{a}.open", f"{b}.open")
        return 100 * overlap >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size") - overlap)

    def close(apart: Column, sizes: Column) -> Column:
        """Whether sets of this total size can be linked if they differ by so many shingles or more."""
        return (100 + percent) * apart <= (100 - percent) * sizes

    def alike(a: str, b: str) -> Column:
        return fits(a, b) & close(_bits_apart(f"{a}.bits", f"{b}.bits"), F.col(f"{a}.size") + F.col(f"{b}.size"))

    near = (found.filter("node != pivot").groupBy("node", "pivot").agg(F.count("*").alias("shared")).alias("s")
            .join(involved.alias("m"), (F.col("s.node") == F.col("m.node")) & (F.col("shared") >= F.col("need")))
            .join(involved.alias("p"), (F.col("s.pivot") == F.col("p.node")) & alike("m", "p"))
            .select(F.col("m.node").alias("a"), F.col("p.node").alias("b")))
    near = staging.put(near, "near-pivots")
    links = staging.put(_verified(near, involved, docs, width, percent), "pivot-links")
    groups = connected_components(links, staging, "groups")

    # a group's centre is the node that names it; members are so many bits away from it
    centres = groups.join(involved.select(F.col("node").alias("label"), F.col("bits").alias("centre")), "label")
    placed = staging.put(
        involved.join(centres, "node", "left")
        .withColumns({"group": F.coalesce("label", "node"), "centre": F.coalesce("centre", "bits")})
        .withColumn("away", _bits_apart("bits", "centre")).drop("label"), "placed")
    matrix = staging.put(found.drop("pivot").join(placed.drop("row_hash"), "node"), "matrix")
    staging.drop("common")
    union = matrix.groupBy("token", "group").agg(
        F.min("size").alias("size"), F.max("size").alias("largest"), F.max("open").alias("open"),
        F.min("need").alias("need"), F.first("centre").alias("centre"), F.max("away").alias("away"))
    opened = (matrix.alias("q").join(
        union.alias("g"), (F.col("q.token") == F.col("g.token")) & (F.col("q.group") > F.col("g.group"))
        & fits("q", "g") & close(_bits_apart("q.bits", "g.centre") - F.col("g.away"),
                                 F.col("q.size") + F.col("g.largest")))
        .groupBy("q.node", F.col("g.group").alias("group"))
        .agg(F.count("*").alias("held"), F.min(F.least("q.need", "g.need")).alias("need"),
             # a member can hold the first token in the union and all shingles behind it, stored or not
             (F.max("q.size") - F.min("q.place")).alias("most"),
             (F.max("q.size") + F.min("g.size")).alias("sizes"))
        .filter((F.col("held") >= F.col("need"))
                & (100 * F.col("most") >= percent * (F.col("sizes") - F.col("most")))))
    opened = staging.put(opened.select("node", "group"), "opened")
    pairs = (opened.alias("o").join(placed.alias("q"), F.col("o.node") == F.col("q.node"))
             .join(placed.alias("m"), (F.col("o.group") == F.col("m.group")) & alike("q", "m"))
             .select(F.col("q.node").alias("a"), F.col("m.node").alias("b")))
    pairs = staging.put(pairs, "near-members")
    more = staging.put(_verified(pairs, involved, docs, width, percent), "group-links")

    label = connected_components(links.unionAll(more), staging, "components")
    labelled = staging.put(nodes.select("node", "first_id").join(label, "node", "left")
                           .withColumn("label", F.coalesce("label", "node")), "labelled")
    ids = staging.put(labelled.groupBy("label").agg(F.min("first_id").alias("component_id")), "ids")
    found = staging.put(labelled.join(ids, "label").select("node", "component_id", "label"), "found")
    staging.drop("nodes", "involved", "near-pivots", "pivot-links", "placed", "matrix", "opened", "near-members",
                 "group-links", "labelled", "ids")
    return sets.select("doc_id", "row_hash", "size", "node").join(found, "node", "left").select(
        "doc_id", "row_hash", F.col("label").alias("component"), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **join) -> DataFrame:
    """``docs`` with the document of the smallest id from each component, same columns.

    All documents without words stay, and so do repeated rows of a document that does.
    """
    found = join_similar(docs, id_col=id_col, text_col=text_col, **join)
    first = (found.groupBy(F.coalesce("component", "row_hash"), F.col("component").isNull())
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("first")))
    kept = Staging(docs.sparkSession, "first-of-each").put(
        first.select("first.row_hash"), "kept").alias("k")
    docs = docs.alias("d")
    return docs.join(kept, F.xxhash64(F.col(f"d.{id_col}"), F.col(f"d.{text_col}")) == F.col("k.row_hash"),
                     "left_semi")
