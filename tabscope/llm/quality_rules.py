"""Quality rules: text statistics and lines that a host repeats everywhere.

Menus, banners and footers appear in a large share of a host's documents.
Lines are normalised and hashed, the families of documents holding each line are
counted for every host, lines above the limit are boilerplate, and a document
that consists mostly of them is rejected.  A family is a text with its copies and
near copies, so a text is not taken for boilerplate because it was copied or
edited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.llm.jaccard_join import join_similar
from tabscope.llm.row_marks import split_by_hash
from tabscope.llm.staging import Staging
from tabscope.llm.words import line_hash, normal_line, utf8, windows

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, line_hashes array<long>, line_words array<int>")


def _host(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """Words inside ``width``-word windows that occur at least twice in the text."""
    if len(words) <= width:
        return 0
    found = windows(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), width)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(found, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_stats(text: str | None) -> tuple:
    """The statistics of one text, in the order of the columns in ``_STATS``."""
    raw = utf8(text)
    words = raw.split()
    seen, repeats, held = set(), 0, {}
    for line in raw.split(b"\n"):
        if line.strip():
            repeats += line in seen
            seen.add(line)
            normal = normal_line(line)
            key = line_hash(normal)
            held[key] = held.get(key, 0) + normal.count(b" ") + 1
    return (len(words),
            len(text or "") - len(raw) + len(raw.translate(None, _SPACE)),
            len(raw) - len(raw.translate(None, _SYMBOLS)),
            repeats, repeated_words(words),
            list(held), list(held.values()))


def _stats_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in _STATS.split(", ")]
    for batch in batches:
        rows = [text_stats(x) for x in batch["text"]]
        yield pd.concat([batch[["doc_id", "host", "text_hash"]].reset_index(drop=True),
                         pd.DataFrame(rows, columns=names)], axis=1)


def frequent_lines(docs: DataFrame, stats: DataFrame, max_share: float, min_documents: int,
                   staging: Staging) -> DataFrame:
    """(host, text_hash, line, words) for each text and each line of it that is above the limits.

    ``docs`` has ``text`` and ``text_hash``.  Lines are first counted by texts; as a family
    has one text at least, only lines that many texts hold can be in many families.  Only
    texts with such a line are then compared with each other, to find their families.
    """
    texts = stats.groupBy("host", "text_hash").agg(F.first(F.arrays_zip("line_hashes", "line_words")).alias("lines"))
    totals = stats.groupBy("host").agg(F.countDistinct("text_hash").alias("host_texts"))
    lines = texts.select("host", "text_hash", F.explode("lines").alias("x")).select(
        "host", "text_hash", F.col("x.line_hashes").alias("line"), F.col("x.line_words").alias("words"))
    above = (F.col("holders") >= min_documents) & (F.col("holders") > max_share * F.col("host_texts"))
    common = staging.put(lines.groupBy("host", "line").agg(F.count("*").alias("holders"))
                         .filter(F.col("holders") >= min_documents).join(totals, "host").filter(above), "common")
    held = staging.put(lines.join(common.drop("holders"), ["host", "line"]), "held")
    holders = held.select("text_hash").distinct()
    marked, _ = split_by_hash(docs, F.col("text_hash"), holders)
    families = (join_similar(marked.join(holders, "text_hash", "left_semi"), id_col="text_hash", text_col="text",
                             width=5, percent=80)
                .filter("component is not null")
                .select(F.col("doc_id").alias("text_hash"), F.col("component").alias("family")).distinct())
    family = F.coalesce("family", "text_hash")
    frequent = (held.join(families, "text_hash", "left").groupBy("host", "line", "host_texts")
                .agg(F.countDistinct(family).alias("holders")).filter(above))
    return held.join(frequent.select("host", "line"), ["host", "line"]).drop("host_texts")


def apply_quality_rules(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source", max_line_share: float = 0.05,
                        min_line_documents: int = 10, max_removed_percent: int = 50,
                        min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """One row per row of ``docs`` with its statistics and the verdict ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` of them in repeated eight-word windows.  A
    line is frequent if at least ``min_line_documents`` families of texts of the
    host hold it, and more families than ``max_line_share`` of the host's texts; of the
    texts with common lines, those that share four fifths of their five-word
    shingles are of one family.  A document is
    rejected if frequent lines hold more than ``max_removed_percent`` of its
    words.  ``frequent`` lists the hashes of those lines for
    :func:`remove_lines`.

    Null and empty texts have zero counts and fail.  Documents without a host
    form one host.  Repeated rows are returned as often as they come.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "quality-rules")
    kind = docs.schema[id_col].dataType.simpleString()
    stats = staging.put(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                    _host(F.col(host_col)).alias("host"), F.xxhash64(text_col).alias("text_hash"))
        .mapInPandas(_stats_of, f"doc_id {kind}, host string, text_hash long, {_STATS}"), "stats")
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = (frequent_lines(texts, stats, max_line_share, min_line_documents, staging).groupBy("host", "text_hash")
             .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("frequent")))
    found = staging.put(found, "found")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (stats.drop("line_hashes", "line_words").join(found, ["host", "text_hash"], "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed")
                        & (100 * F.col("removed_words") <= max_removed_percent * F.col("n_words"))))


def remove_lines(text: str | None, frequent: list[int] | None) -> str | None:
    """The text without the lines whose normalised form has one of the hashes."""
    if not text or frequent is None or not len(frequent):
        return text
    gone = set(frequent)
    return "\n".join(x for x in text.split("\n")
                     if not x.strip() or line_hash(normal_line(utf8(x))) not in gone)


def keep_good_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source", **rules) -> DataFrame:
    """``docs`` without rejected documents and without frequent lines, same columns."""
    verdict = apply_quality_rules(docs, id_col=id_col, text_col=text_col, host_col=host_col, **rules)
    # the verdict depends on host and text alone, so one row for each pair is enough
    verdict = Staging(docs.sparkSession, "quality-verdict").put(
        verdict.filter("kept").groupBy("host", "text_hash")
        .agg(F.first("frequent").alias("frequent")), "kept")
    clean = F.pandas_udf(lambda texts, lines: pd.Series(
        [remove_lines(t, x) for t, x in zip(texts, lines)], dtype=object), "string")
    left, right = docs.alias("d"), verdict.alias("v")
    joined = left.join(right, (_host(F.col(f"d.{host_col}")) == F.col("v.host"))
                       & (F.xxhash64(F.col(f"d.{text_col}")) == F.col("v.text_hash")))
    text, touched = F.col(f"d.{text_col}"), F.col("v.frequent").isNotNull()
    # only texts with frequent lines are sent to Python
    text = F.when(touched, clean(F.when(touched, text), F.col("v.frequent"))).otherwise(text)
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"d.`{c}`")
                           for c in docs.columns])
