"""Value distributions: top values, histograms, box figures, text-date formats.

These return the numbers behind the usual charts and draw nothing.  Quantile
edges come from exact rank selection (``quantiles``); bucket counts,
whiskers and outliers come from one aggregate with the edges as literals, so
no pass ever holds a column's values in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions import types as ty
from tabscope.functions.text_dates import date_format_label, parse_text_date
from tabscope.operators import quantiles as qn
from tabscope.operators.frequencies import (
    COUNT,
    IS_NULL,
    Frequencies,
    top_values,
    value_frequencies,
)
from tabscope.session import local_frame


def _freq_for(df: DataFrame, columns: list[str], freq: Frequencies | None) -> Frequencies:
    if freq is None:
        return value_frequencies(df, columns)
    return Frequencies(freq.df.filter(F.col("column_name").isin(columns)), freq.slot_of,
                       freq.slot_types)


def value_counts(df: DataFrame, columns: list[str], k: int = 100,
                 freq: Frequencies | None = None) -> DataFrame:
    """The k most frequent non-NULL values per column: value (as text), count, rank.

    Ties are broken by value ascending in the column's own order (numbers
    numerically, text by code point).  ``freq`` reuses a frequency pass.
    """
    return top_values(_freq_for(df, columns, freq), k).select(
        "column_name", "value", "count", "rank")


def top_values_with_other(df: DataFrame, columns: list[str], k: int = 9,
                          freq: Frequencies | None = None) -> DataFrame:
    """Top k values per column plus one remainder row (rank k + 1, value NULL).

    The remainder counts every other non-NULL row and appears only when
    there are such rows.  Counts sum to the column's non-NULL row count.
    """
    freq = _freq_for(df, columns, freq)
    top = top_values(freq, k)
    totals = (freq.df.filter(~F.col(IS_NULL)).groupBy("column_name")
              .agg(F.sum(COUNT).cast("bigint").alias("_total")))
    kept = top.groupBy("column_name").agg(F.sum("count").cast("bigint").alias("_kept"))
    other = (totals.join(kept, "column_name", "left")
             .select("column_name", F.lit(k + 1).cast("int").alias("rank"),
                     F.lit(None).cast("string").alias("value"),
                     (F.col("_total") - F.coalesce(F.col("_kept"), F.lit(0))).cast("bigint")
                     .alias("count"),
                     F.lit(True).alias("is_other"))
             .filter(F.col("count") > 0))
    return (top.select("column_name", "rank", "value", "count", F.lit(False).alias("is_other"))
            .unionByName(other))


def _edges(values: list[float]) -> list[float]:
    out: list[float] = []
    for v in values:
        if not out or v != out[-1]:
            out.append(v)
    return out


def histogram_edges_many(frames: list[tuple[DataFrame, list[str]]], buckets: int = 10) -> list[dict[str, list[float]]]:
    """Exact equi-height edges per column of several frames (NaN dropped).

    Edge k is the interpolated value at position (n - 1) * k / buckets;
    repeated edges are dropped.  All frames share one selection pass.
    """
    probs = [Fraction(k, buckets) for k in range(buckets + 1)]
    res = qn.interpolated_quantiles_many(frames, probs, nan_as_value=False)
    return [{c: ([] if r["n"] == 0 else _edges(r["quantiles"])) for c, r in per.items()}
            for per in res]


def histogram_edges(df: DataFrame, columns: list[str], buckets: int = 10) -> dict[str, list[float]]:
    return histogram_edges_many([(df, columns)], buckets)[0]


def _bucket_counts(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Rows per bucket for literal edges: (column_name, bucket, lower, upper, count).

    Value x falls in bucket 1 + #{inner edges e : x > e}; the minimum is in
    bucket 1 and empty buckets are kept.  One aggregate, no shuffle of rows.
    """
    spark = df.sparkSession
    aggs, layout = [], []
    for i, (c, es) in enumerate(edges.items()):
        if not es:
            continue
        x = qn.numeric_value(c)
        inner = es[1:-1]
        bucket = F.lit(1)
        for e in inner:
            bucket = bucket + F.when(x > F.lit(e), 1).otherwise(0)
        nb = max(len(es) - 1, 1)
        for b in range(1, nb + 1):
            aggs.append(F.count_if(x.isNotNull() & (bucket == b)).alias(f"c{i}_{b}"))
            lower, upper = (es[b - 1], es[b]) if len(es) > 1 else (es[0], es[0])
            layout.append((c, b, lower, upper, f"c{i}_{b}"))
    schema = "column_name string, bucket int, lower double, upper double, count bigint"
    if not aggs:
        return local_frame(spark, [], schema)
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("bucket"),
                 F.lit(lo).cast("double").alias("lower"), F.lit(hi).cast("double").alias("upper"),
                 F.col(alias).cast("bigint").alias("count"))
        for c, b, lo, hi, alias in layout])))


def bucket_label(lower, upper):
    """Both bounds rounded half up to two decimals, joined by ' - '."""
    return F.format_string("%.2f - %.2f", F.round(lower, 2), F.round(upper, 2))


def equi_height_histogram_many(frames: list[tuple[DataFrame, list[str]]], buckets: int = 10) -> DataFrame:
    """``equi_height_histogram`` of several frames, unioned."""
    edges = histogram_edges_many(frames, buckets)
    parts = [_bucket_counts(df, e) for (df, _), e in zip(frames, edges)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("label", bucket_label(F.col("lower"), F.col("upper")))


def equi_height_histogram(df: DataFrame, columns: list[str], buckets: int = 10) -> DataFrame:
    """Quantile buckets per numeric column with bounds, counts and labels.

    Columns without values give no rows; a column of one repeated value gives
    one bucket whose bounds are that value.
    """
    return equi_height_histogram_many([(df, columns)], buckets)


def approx_histogram(df: DataFrame, columns: list[str], buckets: int = 10,
                     accuracy: int = 1000) -> DataFrame:
    """Roughly equal-height buckets from approximate edges, with exact counts.

    Inner edges are ``percentile_approx`` values (rank error at most
    n / accuracy); the outer edges are the exact minimum and maximum.  Two
    passes: one for the sketch and the extremes, one for the counts.
    """
    probs = [k / buckets for k in range(1, buckets)]
    aggs = []
    for i, c in enumerate(columns):
        x = qn.numeric_value(c)
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]), accuracy)
                 .alias(f"q{i}")]
    row = df.agg(*aggs).collect()[0]
    edges = {}
    for i, c in enumerate(columns):
        if row[f"lo{i}"] is None:
            edges[c] = []
            continue
        inner = [v for v in row[f"q{i}"] if row[f"lo{i}"] < v < row[f"hi{i}"]]
        edges[c] = _edges([row[f"lo{i}"], *sorted(inner), row[f"hi{i}"]])
    return _bucket_counts(df, edges)


BOX_SCHEMA = ("column_name string, min_value double, q1 double, median double, q3 double, "
              "max_value double, lower_whisker double, upper_whisker double, "
              "outlier_count bigint")


BOX_PROBS = [Fraction(0), Fraction(1, 4), Fraction(1, 2), Fraction(3, 4), Fraction(1)]


def histogram_and_box(df: DataFrame, columns: list[str], buckets: int = 10,
                      whisker: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Histograms and box figures of the same columns from one quantile selection."""
    hist_probs = [Fraction(k, buckets) for k in range(buckets + 1)]
    probs = sorted(set(hist_probs) | set(BOX_PROBS))
    res = qn.interpolated_quantiles(df, columns, probs, nan_as_value=False)
    at = {p: i for i, p in enumerate(probs)}
    edges = {c: ([] if r["n"] == 0 else _edges([r["quantiles"][at[p]] for p in hist_probs]))
             for c, r in res.items()}
    hist = _bucket_counts(df, edges).withColumn(
        "label", bucket_label(F.col("lower"), F.col("upper")))
    box_q = {c: {"n": r["n"], "quantiles": [r["quantiles"][at[p]] for p in BOX_PROBS]}
             for c, r in res.items()}
    return hist, _box_from_quantiles([(df, columns)], [box_q], whisker)


def box_summary_many(frames: list[tuple[DataFrame, list[str]]], whisker: float = 1.5) -> DataFrame:
    """``box_summary`` of several frames: one selection pass, one fence pass."""
    qs = qn.interpolated_quantiles_many(frames, BOX_PROBS, nan_as_value=False)
    return _box_from_quantiles(frames, qs, whisker)


def _box_from_quantiles(frames, qs, whisker: float) -> DataFrame:
    parts, rows = [], []
    for k, ((df, columns), per) in enumerate(zip(frames, qs)):
        aggs, structs = [], []
        for i, c in enumerate(columns):
            mn, q1, med, q3, mx = per[c]["quantiles"]
            if q1 is None:
                rows.append((c, None, None, None, None, None, None, None, 0))
                continue
            iqr = q3 - q1
            lo_f, hi_f = q1 - whisker * iqr, q3 + whisker * iqr
            x = qn.numeric_value(c)
            aggs += [F.min(F.when(x >= F.lit(lo_f), x)).alias(f"lw{i}"),
                     F.max(F.when(x <= F.lit(hi_f), x)).alias(f"uw{i}"),
                     F.count_if((x < F.lit(lo_f)) | (x > F.lit(hi_f))).alias(f"o{i}")]
            structs.append(F.struct(
                F.lit(c).alias("column_name"), F.lit(mn).cast("double").alias("min_value"),
                F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"),
                F.lit(q3).cast("double").alias("q3"), F.lit(mx).cast("double").alias("max_value"),
                F.col(f"lw{i}").alias("lower_whisker"), F.col(f"uw{i}").alias("upper_whisker"),
                F.col(f"o{i}").cast("bigint").alias("outlier_count")))
        if aggs:
            parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    spark = frames[0][0].sparkSession
    if rows or not parts:
        parts.append(local_frame(spark, rows, BOX_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def box_summary(df: DataFrame, columns: list[str], whisker: float = 1.5, *, basis: str = "rows",
                k: int = 100) -> DataFrame:
    """Box-plot figures per numeric column over all non-NULL, non-NaN values.

    Quartiles are interpolated at (n - 1) * q.  Whiskers are the most extreme
    values within ``whisker`` inter-quartile ranges of the box; values beyond
    them are outliers.  A column without values gives NULL figures and 0.
    ``basis="top_values"`` draws the box over the k most frequent distinct
    values instead, each counted once (a quick look at the common values).
    """
    if basis == "top_values":
        parts = []
        for c in columns:
            top = value_counts(df, [c], k).select(F.col("value").cast("double").alias(c))
            parts.append(box_summary_many([(top, [c])], whisker))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return box_summary_many([(df, columns)], whisker)


def parse_text_dates(df: DataFrame, column: str, key: str) -> DataFrame:
    """Per non-NULL text date: key, date_text, format, is_valid, parsed_date."""
    c = ty.col(column)
    parsed = parse_text_date(c)
    return df.filter(c.isNotNull()).select(
        ty.col(key).alias(key), c.alias("date_text"), date_format_label(c).alias("format"),
        parsed.isNotNull().alias("is_valid"), parsed.alias("parsed_date"))


def _formats_long(df: DataFrame, columns: list[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"),
                        date_format_label(ty.col(c)).alias("format"),
                        parse_text_date(ty.col(c)).isNotNull().alias("is_valid"))
               for c in columns]
    return df.select(F.inline(F.array(*structs))).filter(F.col("format").isNotNull())


def date_format_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, format, count) over non-NULL text dates, one scan."""
    return (_formats_long(df, columns).groupBy("column_name", "format")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def text_date_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per (column, detected format): rows, rows naming a real date, the rest."""
    return (_formats_long(df, columns).groupBy("column_name", "format")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 F.count_if("is_valid").cast("bigint").alias("valid_count"))
            .withColumn("invalid_count", F.col("row_count") - F.col("valid_count")))


def numeric_text_format_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Amounts as text against both separator conventions, one aggregate.

    comma_count breaks the English convention, no_comma_count the Turkish
    one; NULL rows count for neither.
    """
    fields = ty.field_map(df.schema)
    structs = []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        text = ty.as_text(ty.col(c), fields[c].dataType)
        aggs += [F.count_if(text.isNull()).alias(f"n{i}"),
                 F.count_if(text.contains(",")).alias(f"c{i}"),
                 F.count_if(~text.contains(",")).alias(f"d{i}")]
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col("_rows").cast("bigint").alias("total_rows"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col(f"c{i}").cast("bigint").alias("comma_count"),
            F.col(f"d{i}").cast("bigint").alias("no_comma_count")))
    out = df.agg(*aggs).select(F.inline(F.array(*structs)))
    return out.withColumns({
        "eng_status": F.when(F.col("comma_count") == 0, "PASS").otherwise("FAIL"),
        "tr_status": F.when(F.col("no_comma_count") == 0, "PASS").otherwise("FAIL"),
    })
