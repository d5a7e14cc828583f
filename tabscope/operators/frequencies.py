"""The shared frequency pass: ``(column_name, value, n)`` for many columns at once.

Each row is turned into one ``(column_name, value)`` pair per requested
column and the pairs are counted, keeping the NULL group.  Distinct and
unique counts, duplicate detection, top values and quantile inputs all derive
from this one shuffle, whose size is the number of distinct values (partial
aggregation collapses hot values before the exchange).

Values are held in *typed slots*, one per data type present, so values keep
their own equality and order: ``0.0`` and ``-0.0`` are one double, large
longs stay distinct, strings compare by code point.  Maps and variants,
which Spark cannot group, are grouped by their JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.types import col

IS_NULL = "is_null"
COUNT = "n"


def _groupable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.ArrayType):
        return _groupable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_groupable(f.dataType) for f in dt.fields)
    return True


def _slot_type(dt: T.DataType) -> T.DataType:
    return dt if _groupable(dt) else T.StringType()


#: Texts of so many bytes or more are compared by their digest, which is a text of this length.
DIGEST_BYTES = 64


def _slot_value(c: Column, dt: T.DataType, compare_only: bool) -> Column:
    if not _groupable(dt):
        c, dt = F.to_json(c), T.StringType()
    if compare_only and isinstance(dt, (T.StringType, T.BinaryType)):
        return F.when(F.octet_length(c) < DIGEST_BYTES, c).otherwise(F.sha2(c.cast("binary"), 256).cast(dt))
    return c


@dataclass(frozen=True)
class Frequencies:
    """A lazy ``(column_name, is_null, v0.., n)`` frame and its slot layout."""

    df: DataFrame
    slot_of: dict[str, str]          # column -> slot column holding its values
    slot_types: dict[str, T.DataType]

    @property
    def slots(self) -> list[str]:
        return list(self.slot_types)

    def value(self) -> Column:
        """The value of each row's own column, as text."""
        return F.coalesce(*[F.col(s).cast("string") for s in self.slots])

    def order(self) -> list[Column]:
        """Ascending value order within a column (other slots are NULL)."""
        return [F.col(s).asc_nulls_last() for s in self.slots]


#: File formats from which one column is read without the others.
COLUMNAR = ("parquet", "orc")


def columns_at_once(df: DataFrame, columns: list[str]) -> list[list[str]]:
    """The columns in groups, each to be counted by a frequency pass of its own.

    A task holds every different value it meets until the counts are sent on.  If a
    columnar table is larger than the part that one task reads, its columns are therefore
    counted one by one: a pass reads only its own column, and a task holds values of that
    column only, however many there are.  Everything else takes one pass for all columns:
    small tables need little memory, and a query would be computed anew for every column.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    part = df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    columnar = plan.nodeName() == "LogicalRelation" and plan.relation().toString() in COLUMNAR
    return [[c] for c in columns] if columnar and plan.stats().sizeInBytes() > part else [columns]


def value_frequencies(df: DataFrame, columns: list[str] | None = None, *,
                      by: dict[str, Column] | None = None, compare_only: bool = False) -> Frequencies:
    """Count the values of the columns, within each group of ``by`` if given.

    ``compare_only`` replaces long texts by digests of fixed size, for callers that
    need to tell values apart but not to return them; then only digests are shuffled.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = list(fields) if columns is None else list(columns)
    slot_types: dict[str, T.DataType] = {}
    type_slot: dict[str, str] = {}
    slot_of: dict[str, str] = {}
    for c in columns:
        st = _slot_type(fields[c])
        key = st.simpleString()
        if key not in type_slot:
            type_slot[key] = f"v{len(type_slot)}"
            slot_types[type_slot[key]] = st
        slot_of[c] = type_slot[key]

    rows = []
    for c in columns:
        own = slot_of[c]
        values = [
            (_slot_value(col(c), fields[c], compare_only) if s == own else F.lit(None).cast(t)).alias(s)
            for s, t in slot_types.items()
        ]
        rows.append([F.lit(c).alias("column_name"), col(c).isNull().alias(IS_NULL), *values])
    by = by or {}
    # a single column needs no pairs: its name is a constant and takes no room in the counts
    row = rows[0] if len(rows) == 1 else [F.inline(F.array(*[F.struct(*r) for r in rows]))]
    pairs = df.select(*[c.alias(name) for name, c in by.items()], *row)
    freq = pairs.groupBy(*by, "column_name", IS_NULL, *slot_types).agg(
        F.count(F.lit(1)).alias(COUNT))
    return Frequencies(freq, slot_of, slot_types)


def as_one_pass(passes: list[Frequencies]) -> Frequencies:
    """The counts of several passes in the layout of one pass over all their columns."""
    types = {t.simpleString(): t for p in passes for t in p.slot_types.values()}
    slots = {kind: f"v{i}" for i, kind in enumerate(types)}
    parts, slot_of = [], {}
    for p in passes:
        own = {t.simpleString(): s for s, t in p.slot_types.items()}
        values = [(F.col(own[kind]) if kind in own else F.lit(None).cast(types[kind])).alias(s) for kind, s in slots.items()]
        parts.append(p.df.select("column_name", IS_NULL, *values, COUNT))
        slot_of |= {c: slots[p.slot_types[s].simpleString()] for c, s in p.slot_of.items()}
    return Frequencies(reduce(DataFrame.unionAll, parts), slot_of, {slots[kind]: t for kind, t in types.items()})


def distinct_summary(freq: Frequencies, *more: Column) -> DataFrame:
    """Per column: rows, distinct and unique values, rows in repeated values.

    ``distinct_count`` counts non-NULL values; ``unique_count`` counts values
    seen in exactly one row, the NULL group included; ``repeated_rows`` counts
    rows whose non-NULL value occurs at least twice, every copy included.
    ``more`` are further aggregates of a column's counts.
    """
    n = F.col(COUNT)
    non_null = ~F.col(IS_NULL)
    return freq.df.groupBy("column_name").agg(
        F.sum(n).cast("bigint").alias("row_count"),
        F.count_if(non_null).cast("bigint").alias("distinct_count"),
        F.count_if(n == 1).cast("bigint").alias("unique_count"),
        F.coalesce(F.sum(F.when(non_null & (n > 1), n)), F.lit(0)).cast("bigint")
        .alias("repeated_rows"),
        *more,
    )


def top_values(freq: Frequencies, k: int) -> DataFrame:
    """The k most frequent non-NULL values per column, ties by value ascending.

    ``row_number() <= k`` per column lets Spark keep only k rows per column in
    every partition before the exchange, so a column with billions of distinct
    values ships at most k rows per task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy(F.col(COUNT).desc(), *freq.order())
    ranked = (freq.df.filter(~F.col(IS_NULL))
              .withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= k))
    return ranked.select(
        "column_name", freq.value().alias("value"),
        F.col(COUNT).cast("bigint").alias("count"), F.col("rank").cast("int").alias("rank"),
        *freq.slots)
