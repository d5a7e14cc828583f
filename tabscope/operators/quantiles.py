"""Exact quantiles by distributed rank selection.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so one high-cardinality column must fit in one task.
Here the value at a given rank is found by narrowing:

1. All values of a column form one span.  While a span that holds a wanted rank
   has more values than one task should sort, a sketch of it proposes *cuts*
   next to the wanted ranks.  The sketches are merged in two levels.
2. One pass counts the rows below and at every cut exactly.  A rank that falls on
   a cut is found; any other goes on with the span between its nearest cuts.
3. The spans that are left are counted by value and walked in order, each in
   one task.

Cuts are values of the span, so each round shortens it, and all counts are exact:
a poor sketch costs rounds, never a wrong answer.

Values are read as doubles; NULL is ignored and NaN is handled by the caller
(either dropped or ranked above every number).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.types import col
from tabscope.session import local_frame

#: Values that one task sorts at the end; longer spans are narrowed first.
SORTED_VALUES = 1_000_000
#: Items a sketch keeps, and the evenly spaced quantiles read from it.
SKETCH_ITEMS = 2_000
GRID = 500
#: Cuts counted by one aggregate, which Spark compiles to one method.
CUTS_AT_ONCE = 16
#: Sketches of a span are first merged in so many parts.
MERGE_PARTS = 64


def numeric_value(c: str) -> Column:
    """The column as double with NaN turned into NULL."""
    x = col(c).cast("double")
    return F.when(~F.isnan(x), x)


Key = tuple[int, str]          # (index of the frame, column)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts_and_nans_many(frames: list[tuple[DataFrame, list[str]]]
                               ) -> dict[Key, tuple[int, int]]:
    """Per (frame, column): (non-NULL non-NaN values, NaN values), one job for all."""
    parts = []
    for k, (df, columns) in enumerate(frames):
        if not columns:
            continue
        aggs, structs = [], []
        for i, c in enumerate(columns):
            x = col(c).cast("double")
            aggs += [F.count(numeric_value(c)).alias(f"n{i}"),
                     F.count_if(F.isnan(x)).alias(f"z{i}")]
            structs.append(F.struct(F.lit(k).alias("k"), F.lit(c).alias("c"),
                                    F.col(f"n{i}").cast("long").alias("n"),
                                    F.col(f"z{i}").cast("long").alias("z")))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    if not parts:
        return {}
    return {(r["k"], r["c"]): (int(r["n"]), int(r["z"])) for r in _union(parts).collect()}


class Span(NamedTuple):
    """The values strictly between two cuts (None: no bound on that side)."""

    low: float | None
    high: float | None
    before: int                # rows at or below ``low``
    rows: int

    def holds(self, x: Column) -> Column:
        inside = x.isNotNull()
        if self.low is not None:
            inside &= x > F.lit(self.low)
        if self.high is not None:
            inside &= x < F.lit(self.high)
        return inside


@dataclass
class Search:
    """What is known of one column: the wanted ranks, and rows below and up to each cut."""

    frame: int
    column: str
    rows: int
    ranks: list[int]
    cuts: dict[float, tuple[int, int]] = field(default_factory=dict)

    def locate(self, rank: int) -> float | Span:
        """The value at the rank if a cut has it, else the span that does."""
        low, before = None, 0
        for cut in sorted(self.cuts):
            below, up_to = self.cuts[cut]
            if rank < below:
                return Span(low, cut, before, below - before)
            if rank < up_to:
                return cut
            low, before = cut, up_to
        return Span(low, None, before, self.rows - before)

    def spans(self) -> dict[Span, list[int]]:
        """The spans that hold ranks not found yet."""
        out: dict[Span, list[int]] = {}
        for rank in self.ranks:
            place = self.locate(rank)
            if isinstance(place, Span):
                out.setdefault(place, []).append(rank)
        return out


def cuts_near(quantiles: list[float], span: Span, ranks: list[int]) -> set[float]:
    """The quantiles on both sides of each wanted rank, beyond the error of a sketch."""
    out = set()
    for rank in ranks:
        share, margin = (rank - span.before) / span.rows, 8 / SKETCH_ITEMS
        out |= {quantiles[max(0, math.floor((share - margin) * GRID))],
                quantiles[min(GRID, math.ceil((share + margin) * GRID))]}
    return out


def _values_in(frames: list[DataFrame], spans: list[tuple[Search, Span]]) -> DataFrame:
    """(g, x): the values of each span, numbered in this order."""
    parts = []
    for k, df in enumerate(frames):
        elements = []
        for g, (search, span) in enumerate(spans):
            if search.frame == k:
                x = numeric_value(search.column)
                elements.append(F.when(span.holds(x), F.struct(F.lit(g).alias("g"), x.alias("x"))))
        if elements:
            # NULLs are dropped as rows: to drop them from the array, Spark would interpret a lambda for every value
            parts.append(df.select(F.inline(F.array(*elements))).filter(F.col("g").isNotNull()))
    return _union(parts)


def _propose_cuts(frames: list[DataFrame], wide: list[tuple[Search, Span]]) -> dict[int, set[float]]:
    """For each search (by its id), new cuts next to the wanted ranks in its wide spans."""
    size = F.lit(SKETCH_ITEMS)
    parts = []
    for k, df in enumerate(frames):
        own = [(g, span.holds(x), x) for g, (s, span) in enumerate(wide) if s.frame == k for x in [numeric_value(s.column)]]
        if own:
            parts.append(df.withColumn("_part", F.spark_partition_id() % MERGE_PARTS).groupBy("_part")
                         .agg(*[F.kll_sketch_agg_double(F.when(held, x), size).alias(f"s{g}") for g, held, x in own])
                         .select(F.inline(F.array(*[F.struct(F.lit(g).alias("g"), F.col(f"s{g}").alias("sketch"))
                                                    for g, _, _ in own]))))
    sketches = _union(parts).groupBy("g").agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    grid = F.array(*[F.lit(i / GRID) for i in range(GRID + 1)])
    out: dict[int, set[float]] = {}
    for row in sketches.select("g", F.kll_sketch_get_quantile_double("sketch", grid).alias("q")).collect():
        search, span = wide[row["g"]]
        out.setdefault(id(search), set()).update(cuts_near(row["q"], span, search.spans()[span]))
    return out


def _count_cuts(frames: list[DataFrame], searches: list[Search], proposed: dict[int, set[float]]) -> None:
    """Add the proposed cuts to the searches, with exact counts of the rows below and up to each."""
    parts = []
    for k, df in enumerate(frames):
        cuts = [(g, cut) for g, s in enumerate(searches) if s.frame == k for cut in sorted(proposed.get(id(s), ()))]
        for start in range(0, len(cuts), CUTS_AT_ONCE):
            aggs, structs = [], []
            for i, (g, cut) in enumerate(cuts[start:start + CUTS_AT_ONCE]):
                x = numeric_value(searches[g].column)
                aggs += [F.count_if(x < F.lit(cut)).alias(f"below{i}"), F.count_if(x <= F.lit(cut)).alias(f"up_to{i}")]
                structs.append(F.struct(F.lit(g).alias("g"), F.lit(cut).alias("cut"),
                                        F.col(f"below{i}").alias("below"), F.col(f"up_to{i}").alias("up_to")))
            parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    for r in _union(parts).collect():
        searches[r["g"]].cuts[r["cut"]] = (r["below"], r["up_to"])


def _sort_spans(frames: list[DataFrame], short: list[tuple[Search, Span]]) -> dict[tuple[int, str, int], float]:
    """The values at the wanted ranks of short spans, each sorted in one task."""
    targets = [(g, rank - span.before, rank) for g, (search, span) in enumerate(short)
               for rank in search.spans()[span]]
    order = Window.partitionBy("g").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = (_values_in(frames, short).groupBy("g", "x").agg(F.count("*").alias("n"))
              .withColumn("up_to", F.sum("n").over(order)))
    # one row per wanted rank, a few per column: small enough to broadcast at any size of the data
    wanted = F.broadcast(local_frame(frames[0].sparkSession, targets, "g int, place long, rank long"))
    hits = (values.join(wanted, "g")
            .filter((F.col("place") < F.col("up_to")) & (F.col("place") >= F.col("up_to") - F.col("n")))
            .select("g", "rank", "x").collect())
    return {(short[h["g"]][0].frame, short[h["g"]][0].column, int(h["rank"])): h["x"] for h in hits}


def values_at_ranks_many(frames: list[tuple[DataFrame, dict[str, list[int]]]], counts: dict[Key, int], *,
                         sorted_values: int = SORTED_VALUES) -> dict[tuple[int, str, int], float]:
    """Value at each 0-based rank among a column's non-NULL, non-NaN values.

    ``frames`` holds, per DataFrame, the wanted ranks per column; ``counts`` the
    number of values of each column.  All frames are narrowed and sorted
    together.
    """
    searches = [Search(k, c, counts[(k, c)], sorted(set(ranks)))
                for k, (_, wanted) in enumerate(frames) for c, ranks in wanted.items() if ranks]
    tables = [df for df, _ in frames]
    while wide := [(s, span) for s in searches for span in s.spans() if span.rows > sorted_values]:
        _count_cuts(tables, searches, _propose_cuts(tables, wide))
    found = {(s.frame, s.column, rank): place for s in searches for rank in s.ranks
             if not isinstance(place := s.locate(rank), Span)}
    short = [(s, span) for s in searches for span in s.spans()]
    return found | _sort_spans(tables, short) if short else found


def interpolated_quantiles_many(frames: list[tuple[DataFrame, list[str]]],
                                probs: list[Fraction], *, nan_as_value: bool = False,
                                sorted_values: int = SORTED_VALUES) -> list[dict[str, dict]]:
    """``interpolated_quantiles`` for several frames, selected together."""
    counts = value_counts_and_nans_many(frames)
    wanted: list[tuple[DataFrame, dict[str, list[int]]]] = []
    plans = []
    for k, (df, columns) in enumerate(frames):
        ranks: dict[str, list[int]] = {}
        for c in columns:
            n_valid, n_nan = counts.get((k, c), (0, 0))
            n = n_valid + (n_nan if nan_as_value else 0)
            positions = []
            for p in probs:
                if n == 0:
                    positions.append(None)
                    continue
                pos = Fraction(n - 1) * Fraction(p)
                lo, hi = math.floor(pos), math.ceil(pos)
                positions.append((lo, hi, pos - lo))
                ranks.setdefault(c, []).extend(r for r in (lo, hi) if r < n_valid)
            plans.append((k, c, n, n_valid, positions))
        wanted.append((df, ranks))
    values = values_at_ranks_many(wanted, {key: v[0] for key, v in counts.items()},
                                  sorted_values=sorted_values)
    out: list[dict[str, dict]] = [{} for _ in frames]
    for k, c, n, n_valid, positions in plans:
        qs = []
        for pos in positions:
            if pos is None:
                qs.append(None)
                continue
            lo, hi, frac = pos
            v_lo = values[(k, c, lo)] if lo < n_valid else math.nan
            v_hi = values[(k, c, hi)] if hi < n_valid else math.nan
            qs.append(interpolate(v_lo, v_hi, frac))
        out[k][c] = {"n": n, "quantiles": qs}
    return out


def interpolated_quantiles(df: DataFrame, columns: list[str], probs: list[Fraction], *,
                           nan_as_value: bool = False,
                           sorted_values: int = SORTED_VALUES) -> dict[str, dict]:
    """Exact quantiles at ``(n - 1) * p``, linear between neighbours.

    Returns, per column, ``{"n": values counted, "quantiles": [..]}`` with
    ``None`` quantiles for a column without values.  With ``nan_as_value``
    NaN counts as a value above every number; otherwise NaN is dropped.
    """
    return interpolated_quantiles_many([(df, columns)], probs, nan_as_value=nan_as_value,
                                       sorted_values=sorted_values)[0]


def interpolate(v_lo: float, v_hi: float, frac: Fraction) -> float:
    if frac == 0 or v_lo == v_hi:
        return v_lo
    return v_lo + float(frac) * (v_hi - v_lo)
