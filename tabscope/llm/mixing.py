"""Mixing sources to target weights: temperature mixing under a token budget.

Every source's share of the tokens is raised to one exponent and normalised.
An exponent of 1 keeps the shares, 0 makes all sources equal.  Bisection finds
the exponent that reaches a target entropy, or the flattest mix in which no
source is seen more often than allowed.  Each source then contributes its part
of the budget in whole passes and one partial pass.  A pass is a permutation of
the source's documents: documents fall into blocks by a hash of the pass and the
document, blocks are taken in order while the budget lasts, and only the block
where it ends is ordered document by document.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.staging import Staging

#: A word: anything but the space and U+0009 to U+000D.
_WORD = r"[^\x20\x09-\x0D]+"
#: Exponents tried in one pass over the shares; each pass narrows the range so many times.
_CUTS = 16


def _mixes(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """Per exponent: the entropy of the mix in nats, and the largest and smallest weight over its share."""
    columns = []
    for x in exponents:
        p = F.pow("share", F.lit(x))
        columns += [F.sum(p), F.sum(p * F.log(p)), F.max(p / F.col("share")), F.min(p / F.col("share"))]
    found = shares.agg(*columns).first()
    return [(math.log(total) - plogp / total, most / total, least / total)
            for total, plogp, most, least in zip(*(found[i::4] for i in range(4)))]


def _bisect(shares: DataFrame, low: float, high: float, fits) -> float:
    """The border in [low, high] between exponents that fit (below it) and others."""
    for _ in range(5):
        cuts = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        good = [fits(*found) for found in _mixes(shares, cuts)]
        if all(good):
            return high
        edge = max(good.index(False), 1)
        low, high = cuts[edge - 1], cuts[edge]
    return low


def mixing_exponent(shares: DataFrame, *, target_entropy: float | None = None,
                    max_repeats: float | None = None, budget_share: float | None = 1.0) -> float:
    """The exponent in [0, 1] for a table of ``share`` values that add up to 1.

    ``target_entropy``, as a part of the entropy of equal weights, asks for the
    exponent nearest to 1 whose mix is that even; without it the mix is as flat
    as ``max_repeats``, the most passes over any source, allows.  The limit on
    repeats also holds for a target entropy.
    """
    exponent = 0.0
    if target_entropy is not None:
        least = target_entropy * math.log(max(shares.count(), 1)) - 1e-9
        exponent = _bisect(shares, 0.0, 1.0, lambda entropy, *_: entropy >= least)
    if max_repeats is not None:
        over = lambda _, most, least: most * (budget_share or 1 / least) > max_repeats + 1e-9
        if over(*_mixes(shares, [exponent])[0]):
            border = _bisect(shares, exponent, 1.0, over)
            exponent = min(1.0, border + (1.0 - exponent) / _CUTS ** 5)
    return exponent


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", target_entropy: float | None = None,
                max_repeats: float | None = 4.0, budget_share: float | None = 1.0,
                block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """The mix: one row per document and pass over its source.

    Returns ``doc_id``, ``row_hash`` (of id and text), ``source``, ``n_tokens``
    (words), ``pass`` (from 0) and ``place`` (0 to 1; sorted by it, the sources
    are interleaved in their weights).  ``budget_share`` is the size of the mix
    relative to the input; None takes every document at least once, and no more than
    the weights ask for beyond that.  Documents are taken while the budget of their source
    lasts, so a source exceeds it by less than one document.

    Texts that are null or have no word are never taken.  Documents without a
    source form one source.  Repeated rows share their places and are taken
    together.
    """
    staging = Staging(docs.sparkSession, "mixing")
    sized = staging.put(
        docs.select(F.col(id_col).alias("doc_id"), _row_hash(id_col, text_col).alias("row_hash"),
                    F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                    F.regexp_count(F.col(text_col), F.lit(_WORD)).cast("long").alias("n_tokens"))
        .filter("n_tokens > 0"), "sized")
    sources = staging.put(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "sources")
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return sized.select("*", F.lit(0).alias("pass"), F.lit(0.0).alias("place"))
    shares = sources.withColumn("share", F.col("tokens") / F.lit(total))
    exponent = mixing_exponent(shares, target_entropy=target_entropy, max_repeats=max_repeats,
                               budget_share=budget_share)
    budget_share = budget_share or 1 / _mixes(shares, [exponent])[0][2]
    weight = F.pow("share", F.lit(exponent))
    norm = shares.agg(F.sum(weight)).first()[0]
    plan = (shares.withColumn("budget", weight / F.lit(norm) * F.lit(budget_share * total))
            .withColumn("passes", F.ceil(F.col("budget") / F.col("tokens") - 1e-9).cast("int"))
            .select("source", "budget", "passes",
                    (F.col("budget") / F.col("tokens")).alias("seen"),
                    (F.col("budget") - (F.col("passes") - 1) * F.col("tokens")).alias("rest"),
                    F.ceil(F.col("tokens") / F.lit(block_tokens)).alias("blocks")))

    def turns(number) -> tuple:
        """Place and block of a document in the pass with this number."""
        place = F.pmod(F.xxhash64(F.lit(seed), number, "row_hash"), F.lit(1 << 40)) / float(1 << 40)
        return place, F.floor(place * F.col("blocks"))

    # where the last pass of each source ends: a running sum over blocks, not documents
    last = sized.join(plan, "source").withColumn("block", turns(F.col("passes") - 1)[1])
    order = Window.partitionBy("source").orderBy("block")
    ends = (last.groupBy("source", "block")
            .agg(F.sum("n_tokens").alias("size"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("size").over(order) - F.col("size"))
            .filter((F.col("before") < F.col("rest"))
                    & (F.col("before") + F.col("size") >= F.col("rest")))
            .select("source", F.col("block").alias("end"), (F.col("rest") - F.col("before")).alias("left")))
    plan = staging.put(plan.join(ends, "source", "left"), "plan")
    copies = (sized.join(plan, "source")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
              .withColumn("turn", turns(F.col("pass"))[0])
              .withColumn("block", turns(F.col("pass"))[1])
              .withColumn("place", (F.col("pass") + F.col("turn")) / F.col("seen")))
    columns = ["doc_id", "row_hash", "source", "n_tokens", "pass", "place"]
    whole = copies.filter((F.col("pass") < F.col("passes") - 1) | F.col("end").isNull()
                          | (F.col("block") < F.col("end")))
    order = Window.partitionBy("source").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("source", "turn")
    cut = (copies.filter((F.col("pass") == F.col("passes") - 1) & (F.col("block") == F.col("end")))
           .withColumn("before", F.sum("n_tokens").over(order) - F.sum("n_tokens").over(same))
           .filter(F.col("before") < F.col("left")))
    return whole.select(columns).unionAll(cut.select(columns))


def _row_hash(id_col: str, text_col: str):
    return F.xxhash64(F.col(id_col), F.col(text_col))


def take_mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **mix) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, same columns."""
    mixed = mix_sources(docs, id_col=id_col, text_col=text_col, **mix)
    taken = Staging(docs.sparkSession, "mixed").put(
        mixed.groupBy("row_hash").agg(F.countDistinct("pass").alias("times")), "taken")
    rows = docs.alias("d").join(taken.alias("t"), F.xxhash64(F.col(f"d.{id_col}"), F.col(f"d.{text_col}"))
                                == F.col("t.row_hash"))
    return (rows.select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), F.col("t.times")
                                                                           .cast("int"))))
            .select("row.*"))
