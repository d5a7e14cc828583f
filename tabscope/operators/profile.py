"""Column profiles.

Two passes cover every column of a table, whatever its width:

* the *wide pass*: one ``agg`` with, per column, the NULL count and the
  metrics of its category (numeric min / max / mean / sample deviation,
  text lengths, first and last dates, average width), reshaped to one row per
  column with ``inline``;
* the *frequency pass* (``frequencies.value_frequencies``): distinct and
  unique counts for all columns from one shuffle of ``(column, value)``
  pairs, or column by column if the table is large.

Exact medians add the rank selection of ``quantiles``.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions import types as ty
from tabscope.operators import quantiles as qn
from tabscope.operators.frequencies import (
    Frequencies,
    columns_at_once,
    distinct_summary,
    value_frequencies,
)
from tabscope.operators.suite import pct
from tabscope.session import local_frame, session_time_zone

PROFILE_COLUMNS = (
    "ordinal_position", "column_name", "data_type", "category", "row_count", "null_count",
    "null_pct", "distinct_count", "distinct_pct", "unique_count", "min_value", "max_value",
    "avg_value", "std_dev", "value_range", "median", "min_length", "max_length", "avg_length",
    "min_date", "max_date", "avg_width", "width_pct",
)

MOMENT_FORMAT = "yyyy-MM-dd HH:mm:ss"

_METRIC_TYPES = {
    "null_count": "bigint", "min_value": "double", "max_value": "double",
    "avg_value": "double", "std_dev": "double", "min_length": "int", "max_length": "int",
    "avg_length": "double", "min_date": "string", "max_date": "string", "avg_width": "double",
}


def format_moment(c: Column, dt: T.DataType, time_zone: str) -> Column:
    """A date or timestamp as ``yyyy-MM-dd HH:mm:ss``, fractions dropped.

    Dates print at midnight; zoned timestamps print in UTC whatever the
    session time zone.
    """
    if isinstance(dt, T.TimestampType):
        c = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), c.cast("timestamp_ntz"))
    elif isinstance(dt, T.DateType):
        c = c.cast("timestamp_ntz")
    return F.date_format(c, MOMENT_FORMAT)


def width_expr(c: Column, dt: T.DataType) -> Column:
    """Average stored width: mean characters for text, the type's size otherwise."""
    fixed = ty.fixed_width(dt)
    if fixed is None:
        return F.coalesce(F.avg(F.char_length(c)), F.lit(0.0))
    return F.lit(fixed)


def _column_metrics(name: str, dt: T.DataType, time_zone: str, groups: set[str],
                    ddof: int = 1) -> dict:
    c = ty.col(name)
    cat = ty.category(dt)
    m: dict[str, Column] = {}
    if "nulls" in groups:
        m["null_count"] = F.count_if(c.isNull())
    if "numeric" in groups and cat == ty.NUMERIC:
        x = c.cast("double")
        m.update(min_value=F.min(x), max_value=F.max(x), avg_value=F.avg(x),
                 std_dev=F.stddev_samp(x) if ddof == 1 else F.stddev_pop(x))
    if "length" in groups and cat == ty.TEXT:
        n = F.char_length(c)
        m.update(min_length=F.min(n), max_length=F.max(n), avg_length=F.avg(n))
    if "date" in groups and cat in (ty.DATE, ty.DATETIME):
        m.update(min_date=format_moment(F.min(c), dt, time_zone),
                 max_date=format_moment(F.max(c), dt, time_zone))
    if "width" in groups:
        m["avg_width"] = width_expr(c, dt)
    return m


def wide_pass(df: DataFrame, columns: list[str] | None = None,
              groups: tuple[str, ...] = ("nulls", "numeric", "length", "date", "width"),
              width_total_over: list[str] | None = None, ddof: int = 1) -> DataFrame:
    """One aggregate over the table, one output row per column.

    Output: ordinal_position, column_name, data_type, category, row_count and
    the requested metric groups; ``width_pct`` when widths are requested,
    relative to the widths of ``width_total_over`` (all columns by default).
    ``ddof=0`` gives the population standard deviation instead of the sample one.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    columns = names if columns is None else list(columns)
    by_name = {f.name: f for f in fields}
    tz = session_time_zone(df.sparkSession)
    group_set = set(groups)
    wanted = [k for k in _METRIC_TYPES if _group_of(k) in group_set]

    aggs = [F.count(F.lit(1)).alias("_rows")]
    per_col = []
    for i, name in enumerate(columns):
        metrics = _column_metrics(name, by_name[name].dataType, tz, group_set, ddof)
        aliases = {}
        for k, expr in metrics.items():
            alias = f"_{k}_{i}"
            aggs.append(expr.alias(alias))
            aliases[k] = alias
        per_col.append((name, aliases))
    if "width" in group_set:
        total_cols = names if width_total_over is None else width_total_over
        aggs.append(sum((width_expr(ty.col(n), by_name[n].dataType) for n in total_cols),
                        F.lit(0.0)).alias("_width_total"))

    structs = []
    for name, aliases in per_col:
        f = by_name[name]
        parts = [F.lit(names.index(name) + 1).alias("ordinal_position"),
                 F.lit(name).alias("column_name"),
                 F.lit(ty.type_string(f.dataType)).alias("data_type"),
                 F.lit(ty.category(f.dataType)).alias("category"),
                 F.col("_rows").cast("bigint").alias("row_count")]
        for k in wanted:
            v = F.col(aliases[k]) if k in aliases else F.lit(None)
            parts.append(v.cast(_METRIC_TYPES[k]).alias(k))
        if "width" in group_set:
            parts.append(F.col("_width_total").alias("_width_total"))
        structs.append(F.struct(*parts))
    out = df.agg(*aggs).select(F.inline(F.array(*structs)))
    if "numeric" in group_set:
        out = out.withColumn("value_range", F.col("max_value") - F.col("min_value"))
    if "nulls" in group_set:
        out = out.withColumn("null_pct", pct(F.col("null_count"), F.col("row_count")))
    if "width" in group_set:
        total = F.col("_width_total")
        out = out.withColumn("width_pct", F.when(total != 0, F.lit(100.0) * F.col("avg_width") / total)
                             ).drop("_width_total")
    return out


def _group_of(metric: str) -> str:
    if metric == "null_count":
        return "nulls"
    if metric in ("min_value", "max_value", "avg_value", "std_dev"):
        return "numeric"
    if metric in ("min_length", "max_length", "avg_length"):
        return "length"
    if metric in ("min_date", "max_date"):
        return "date"
    return "width"


def distinct_counts(df: DataFrame, columns: list[str] | None = None,
                    freq: Frequencies | None = None) -> DataFrame:
    """column_name, row_count, distinct_count, distinct_pct, unique_count, repeated_rows.

    ``freq`` may be a frequency pass already built (and persisted) for these
    columns, so several outputs share one shuffle.
    """
    columns = df.columns if columns is None else columns
    passes = [freq] if freq is not None else [
        value_frequencies(df, some, compare_only=True) for some in columns_at_once(df, columns)]
    s = reduce(DataFrame.unionAll, map(distinct_summary, passes))
    # an empty table has no frequencies, but still a row for each column
    names = local_frame(df.sparkSession, [(c,) for c in columns], "column_name string")
    counts = [c for c in s.columns if c != "column_name"]
    s = names.join(s, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])
    return s.withColumn("distinct_pct", pct(F.col("distinct_count"), F.col("row_count")))


def _of_category(df: DataFrame, categories: tuple[str, ...]) -> list[str]:
    return [f.name for f in df.schema.fields if ty.category(f.dataType) in categories]


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """column_name, null_count, null_pct (an empty string or NaN is not NULL)."""
    return wide_pass(df, columns, groups=("nulls",)).select(
        "column_name", "null_count", "null_pct")


def distinct_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """column_name, distinct_count (non-NULL, exact), distinct_pct of all rows."""
    return distinct_counts(df, columns).select("column_name", "distinct_count", "distinct_pct")


def unique_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """column_name, unique_count: values in exactly one row, a lone NULL included."""
    return distinct_counts(df, columns).select("column_name", "unique_count")


def numeric_profile(df: DataFrame, columns: list[str] | None = None,
                    ddof: int = 1) -> DataFrame:
    """Min, max, mean, standard deviation and range of numeric columns, as doubles.

    The deviation is the sample one (divisor n - 1); ``ddof=0`` divides by n.
    """
    cols = columns if columns is not None else _of_category(df, (ty.NUMERIC,))
    return wide_pass(df, cols, groups=("numeric",), ddof=ddof).select(
        "column_name", "min_value", "max_value", "avg_value", "std_dev", "value_range")


def length_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Shortest, longest and mean length in characters of text columns."""
    cols = columns if columns is not None else _of_category(df, (ty.TEXT,))
    return wide_pass(df, cols, groups=("length",)).select(
        "column_name", "min_length", "max_length", "avg_length")


def date_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """First and last value of date and timestamp columns as yyyy-MM-dd HH:mm:ss."""
    cols = columns if columns is not None else _of_category(df, (ty.DATE, ty.DATETIME))
    return wide_pass(df, cols, groups=("date",)).select("column_name", "min_date", "max_date")


def column_widths(df: DataFrame) -> DataFrame:
    """Average stored width per column and its share of the row (shares sum to 100)."""
    return wide_pass(df, groups=("width",)).select("column_name", "avg_width", "width_pct")


def median_profile(df: DataFrame, columns: list[str] | None = None, *,
                   nan_as_value: bool = True) -> DataFrame:
    """Exact interpolated median of numeric columns (NaN ranked last by default)."""
    cols = columns if columns is not None else numeric_columns(df)
    return medians(df, cols, nan_as_value=nan_as_value)


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-NULL values per column, exact for small counts.

    One pass turns every row into ``(column, 64-bit hash of the value)`` pairs
    and keeps one HyperLogLog++ sketch per column (memory per task bounded by
    the sketches, whatever the data).  A single aggregate with one sketch
    per column would carry all sketches in one buffer, which grows the
    generated code with the column count; the long form does not.  Columns
    estimated at up to twice ``exact_below`` are then counted exactly by the
    frequency pass, which is cheap for so few values.
    """
    cols = columns if columns is not None else [
        f.name for f in df.schema.fields if ty.category(f.dataType) != ty.OTHER]
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.xxhash64(ty.col(c)).alias("h"),
                 ty.col(c).isNull().alias("z")) for c in cols])))
    est = {r["column_name"]: int(r["n"]) for r in
           pairs.filter(~F.col("z")).groupBy("column_name")
           .agg(F.approx_count_distinct("h", rsd).alias("n")).collect()}
    small = [c for c in cols if est.get(c, 0) <= 2 * exact_below]
    if small:
        exact = distinct_counts(df, small).select("column_name", "distinct_count").collect()
        est.update({r["column_name"]: int(r["distinct_count"]) for r in exact})
    return local_frame(df.sparkSession, [(c, est.get(c, 0)) for c in cols],
                       "column_name string, approx_distinct_count bigint")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if ty.category(f.dataType) == ty.NUMERIC]


def medians_many(frames: list[tuple[DataFrame, list[str]]], *, nan_as_value: bool = True) -> list[DataFrame]:
    """Exact interpolated medians of several frames, selected in one pass for all."""
    res = qn.interpolated_quantiles_many(frames, [Fraction(1, 2)], nan_as_value=nan_as_value)
    return [local_frame(df.sparkSession, [(c, r[c]["quantiles"][0]) for c in columns],
                        "column_name string, median double")
            for (df, columns), r in zip(frames, res)]


def medians(df: DataFrame, columns: list[str], *, nan_as_value: bool = True) -> DataFrame:
    """Exact interpolated median per numeric column: ``(column_name, median)``."""
    return medians_many([(df, columns)], nan_as_value=nan_as_value)[0]


def profile_table(df: DataFrame, *,
                  freq: Frequencies | None = None,
                  median: DataFrame | None = None) -> DataFrame:
    """Every column: position, type, category, counts and its category's metrics.

    Scans: the wide pass, the frequency pass and, for numeric columns, the
    median selection (``median`` may carry medians already selected).  An
    empty table gives zero counts and NULL metrics.
    """
    wide = wide_pass(df)
    counts = distinct_counts(df, freq=freq).drop("row_count", "repeated_rows")
    nums = numeric_columns(df)
    if median is None and nums:
        median = medians(df, nums)
    if median is None:
        median = local_frame(df.sparkSession, [], "column_name string, median double")
    # the three parts hold one row per column each: merged by one small
    # aggregate instead of a chain of joins
    parts = wide.unionByName(counts, allowMissingColumns=True) \
        .unionByName(median, allowMissingColumns=True)
    metrics = [c for c in PROFILE_COLUMNS if c != "column_name"]
    merged = parts.groupBy("column_name").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in metrics])
    zero = F.lit(0).cast("bigint")
    merged = merged.withColumns({
        "distinct_count": F.coalesce(F.col("distinct_count"), zero),
        "unique_count": F.coalesce(F.col("unique_count"), zero),
    })
    # one row per column: sorted in one task instead of range-partitioning
    return merged.select(*PROFILE_COLUMNS).coalesce(1).sortWithinPartitions("ordinal_position")


def profile_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``profile_table`` of several tables; their medians are selected together."""
    frames = [(df, numeric_columns(df)) for df in tables.values()]
    meds = medians_many(frames)
    return {name: profile_table(df, median=m)
            for (name, df), m in zip(tables.items(), meds)}
