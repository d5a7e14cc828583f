"""The shapes that text values take, to see odd formats and to write pattern rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.functions import types as ty


def text_shape(c: Column) -> Column:
    """A run of upper-case letters as one ``A``, of other letters as one ``a``, and each digit as ``9``.

    Letters are those of Unicode.  Combining marks are dropped first, so composed and
    decomposed letters have the same shape.  Every other character stays.
    """
    for pattern, sign in ((r"\p{M}+", ""), (r"[\p{L}&&[^\p{Lu}]]+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        c = F.regexp_replace(c, pattern, sign)
    return c


def text_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column and shape: rows, share of all rows, different values and the first of them.

    Values are counted before their shapes are taken, so each value is matched once, and a
    frequent one is one row per task.  Tables without a text column give no rows.
    """
    parts = []
    for table, df in tables.items():
        columns = [f.name for f in df.schema.fields if ty.category(f.dataType) == ty.TEXT]
        if not columns:
            continue
        pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), ty.col(c).alias("value"))
                                             for c in columns])))
        values = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        rows = values.groupBy("column_name").agg(F.sum("n").alias("all_rows"))
        parts.append(values.filter("value is not null").groupBy("column_name", text_shape(F.col("value")).alias("shape")).agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_count"), F.min("value").alias("example"))
            .join(rows, "column_name").select(
                F.lit(table).alias("table_name"), "column_name", "shape", "row_count",
                (F.lit(100.0) * F.col("row_count") / F.col("all_rows")).alias("row_pct"), "distinct_count", "example"))
    return reduce(DataFrame.unionAll, parts)
