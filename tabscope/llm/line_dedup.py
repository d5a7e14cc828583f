"""Line dedup: delete from later documents the blocks they share with earlier ones.

A block has a minimum of words, so it is covered by runs of lines that just reach
this number.  Every such run is hashed and leads to the first document that holds
it; a document loses the lines of all runs that an earlier one holds.  A run in a
million documents gives a million rows, not a square of them, and neither the
order of the blocks nor how often they occur matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.row_marks import split_by_hash
from tabscope.llm.staging import Staging
from tabscope.llm.words import line_hash, normal_line, signed, utf8


def shortest_runs(words: list[int], min_words: int) -> list[tuple[int, int]]:
    """First line and end of the runs that reach ``min_words`` soonest, from each line on and back from each.

    Together they cover every line of any longer run, and nothing outside it is needed to find them.
    """
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    ends = np.searchsorted(before, before[:-1] + min_words)
    starts = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    return sorted({(i, j) for i, j in enumerate(ends.tolist()) if j <= len(words)}
                  | {(i, j) for j, i in enumerate(starts.tolist(), 1) if i >= 0})


def text_runs(text: str | None, min_words: int) -> list[tuple[int, int, int]]:
    """Hash, first line and end of a text's shortest runs; lines without a word do not count."""
    lines = [x for x in map(normal_line, utf8(text).split(b"\n")) if x]
    hashes = np.array([line_hash(x) for x in lines], np.int64)
    return [(signed(xxhash.xxh3_64_intdigest(hashes[i:j].tobytes())), i, j)
            for i, j in shortest_runs([x.count(b" ") + 1 for x in lines], max(min_words, 1))]


def shared_line_places(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       min_words: int = 20) -> DataFrame:
    """The lines to delete: ``row_hash`` (of id and text) and ``places``.

    Places count the lines that hold a word, from 0.
    """
    staging = Staging(docs.sparkSession, "line-dedup")
    kind = docs.schema[id_col].dataType.simpleString()

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_runs(t, min_words) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"], "row_hash": batch["row_hash"],
                                **{name: [[x[k] for x in runs] for runs in found]
                                   for k, name in enumerate(("hashes", "starts", "ends"))}})

    runs = staging.put(
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("row_hash"),
                    F.col(text_col).alias("text"))
        .mapInPandas(runs_of, f"doc {kind}, row_hash long, hashes array<long>, starts array<int>, ends array<int>"),
        "runs")
    # a document is known by its id and text, in this order
    key = F.struct("doc", "row_hash").alias("key")
    first = staging.put(runs.select(key, F.explode("hashes").alias("hash"))
                        .groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                        .filter("first != last").select("hash", "first"), "first")
    run = (runs.select(key, F.explode(F.arrays_zip("hashes", "starts", "ends")).alias("x"))
           .select("key", F.col("x.hashes").alias("hash"), F.col("x.starts").alias("start"), F.col("x.ends").alias("end")))
    cuts = (run.join(first, "hash").filter("first < key")
            .groupBy(F.col("key.row_hash").alias("row_hash"))
            .agg(F.collect_set(F.struct("start", "end")).alias("runs"))
            .select("row_hash", F.array_distinct(F.flatten(F.transform(
                "runs", lambda x: F.sequence(x["start"], x["end"] - 1)))).alias("places")))
    return staging.put(cuts, "cuts")


def cut_lines(text: str, places: list[int]) -> str:
    """The text without the lines at these places, which count lines with a word."""
    gone, at, out = set(places), -1, []
    for line in text.split("\n"):
        at += bool(utf8(line).split())
        if at not in gone or not utf8(line).split():
            out.append(line)
    return "\n".join(out)


def delete_shared_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 20, min_left: int = 0) -> DataFrame:
    """``docs`` with shared blocks deleted from the texts, same columns and rows.

    A block is a run of lines, ``min_words`` words or more in all, that an
    earlier document holds in the same order; earlier means a smaller id, or for
    equal ids a smaller hash of the text.  Lines are compared without regard to
    A-Z against a-z, digits and spacing.  Documents that lose lines and keep
    fewer than ``min_left`` words are dropped.  Null and empty texts stay as they are, and
    so do repeated rows, which count as one document.
    """
    cuts = shared_line_places(docs, id_col=id_col, text_col=text_col, min_words=min_words)
    cut = F.pandas_udf(lambda texts, places: pd.Series(
        [cut_lines(t, p) for t, p in zip(texts, places)], dtype=object), "string")
    # else the filter on the words that are left would cut every text a second time, in a process of its own
    cut = cut.asNondeterministic()
    # only documents that lose lines are moved to their cuts
    row_hash = F.xxhash64(F.col(f"d.{id_col}"), F.col(f"d.{text_col}"))
    marked, others = split_by_hash(docs, row_hash, cuts.select("row_hash"))
    joined = marked.alias("d").join(cuts.alias("c"), row_hash == F.col("c.row_hash"), "left")
    touched = F.col("c.places").isNotNull()
    text = F.when(touched, cut(F.when(touched, F.col(f"d.{text_col}")).otherwise(F.lit("")),
                               F.coalesce(F.col("c.places"), F.array().cast("array<int>")))
                  ).otherwise(F.col(f"d.{text_col}"))
    out = joined.select(*[text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns],
                        *[touched.alias("__touched")] * bool(min_left))
    if min_left:
        words = F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+"))
        out = out.filter(~F.col("__touched") | (words >= min_left)).drop("__touched")
    return out.unionAll(others)
