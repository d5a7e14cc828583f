"""Finding foreign keys in the data itself, declared or not."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions import types as ty
from tabscope.operators.frequencies import COUNT, IS_NULL, value_frequencies
from tabscope.session import local_frame, scratch_dir
from tabscope.sources.tables import write_report

FOREIGN_KEY_SCHEMA = ("table_name string, column_name string, ref_table string, ref_column string, "
                      "value_rows bigint, matched_rows bigint, matched_pct double, is_declared boolean")


def _value_index(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, list[tuple[int, int, str, str]]]:
    """How often each whole number and text occurs in each column of all tables.

    Returns ``(place, is_null, number, text, n)`` and the columns as ``(place, table
    number, table, column)``.  Whole numbers of any width are one kind of value.
    """
    parts, columns = [], []
    for number, (table, df) in enumerate(tables.items()):
        own = []
        for f in df.schema.fields:
            if isinstance(f.dataType, ty.INTEGRAL_TYPES) or ty.category(f.dataType) == ty.TEXT:
                kind = "bigint" if isinstance(f.dataType, ty.INTEGRAL_TYPES) else "string"
                own.append(ty.col(f.name).cast(kind).alias(str(len(columns))))
                columns.append((len(columns), number, table, f.name))
        if own:
            freq = value_frequencies(df.select(*own), compare_only=True)
            slot = {t.simpleString(): F.col(s) for s, t in freq.slot_types.items()}
            parts.append(freq.df.select(
                F.col("column_name").cast("int").alias("place"), IS_NULL,
                *[slot.get(t, F.lit(None)).cast(t).alias(n) for t, n in (("bigint", "number"), ("string", "text"))], COUNT))
    return (reduce(DataFrame.unionAll, parts) if parts else None), columns


def discover_foreign_keys(tables: Mapping[str, DataFrame], keys: DataFrame, min_percent: int = 95) -> DataFrame:
    """Columns of which nearly all rows hold a value of another table's key column.

    A referenced column has rows, no NULL and no value twice; a referencing one lies in
    another table and has a value.  A pair is found if at least ``min_percent`` of
    the referencing column's non-NULL rows have a partner.  Names and declarations do not
    matter; ``keys``, the declared ones, only tell which pairs are declared.

    All columns share one index from value to the columns that hold it, so the values of
    a column are shuffled once, however many other columns it is compared with.  A value
    is one row for each column in it, however many table rows hold it.
    """
    spark = keys.sparkSession
    index, columns = _value_index(tables)
    if index is None:
        return local_frame(spark, [], FOREIGN_KEY_SCHEMA)
    index = write_report(index, scratch_dir(spark, "value-index"))
    n = F.col(COUNT)
    totals = {r.place: r for r in index.groupBy("place").agg(
        F.coalesce(F.sum(F.when(F.col(IS_NULL), n)), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(~F.col(IS_NULL), n)), F.lit(0)).alias("rows"),
        F.max(F.when(~F.col(IS_NULL), n)).alias("most")).collect()}  # one row per column
    referenced = [p for p, r in totals.items() if r.nulls == 0 and r.most == 1]
    if not referenced:
        return local_frame(spark, [], FOREIGN_KEY_SCHEMA)

    table_of = F.array(*[F.lit(number) for _, number, *_ in columns])
    holders = (index.filter(~F.col(IS_NULL)).groupBy("number", "text")
               .agg(F.collect_list(F.struct("place", COUNT)).alias("held"))
               .filter(F.size("held") > 1)
               .withColumn("refs", F.filter(F.col("held.place"), lambda p: p.isin(referenced)))
               .filter(F.size("refs") > 0))
    matched = (holders.select(F.explode("held").alias("own"), "refs")
               .select("own.place", f"own.{COUNT}", F.explode("refs").alias("ref"))
               .filter(table_of[F.col("place")] != table_of[F.col("ref")])
               .groupBy("place", "ref").agg(F.sum(COUNT).alias("matched_rows")))
    named = local_frame(spark, [(p, t, c, totals[p].rows) for p, _, t, c in columns if p in totals],
                        "place int, table_name string, column_name string, value_rows bigint")
    refs = named.select(F.col("place").alias("ref"), F.col("table_name").alias("ref_table"),
                        F.col("column_name").alias("ref_column"))
    names = ["table_name", "column_name", "ref_table", "ref_column"]
    declared = (keys.filter(~F.col("is_primary_key")).select(*names).distinct().withColumn("is_declared", F.lit(True)))
    found = (matched.join(named, "place").join(refs, "ref")
             .filter(F.col("matched_rows") * 100 >= F.col("value_rows") * min_percent))
    return found.join(declared, names, "left").select(
        *names, "value_rows", "matched_rows",
        (F.lit(100.0) * F.col("matched_rows") / F.col("value_rows")).alias("matched_pct"),
        F.coalesce("is_declared", F.lit(False)).alias("is_declared"))
