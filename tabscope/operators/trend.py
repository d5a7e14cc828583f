"""Rule violations by day, and since when a rule has been failing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.operators import checks as ck
from tabscope.operators.frequencies import COUNT, IS_NULL, value_frequencies
from tabscope.operators.suite import pct, plan_checks, row_local_aggregates


def rule_trend(df: DataFrame, rules: Sequence[ck.Check], day: Column, name: str = "day") -> DataFrame:
    """For each rule and each day that has rows: rows, violations and ``failing_since``.

    A row of a distinct rule violates if its value occurs in two or more rows of the whole
    table, on whatever days; it counts on its own day.  ``failing_since`` is the first
    day of the unbroken run of days with violations; days without rows do not break it, and
    days without violations have none.  Rules that cannot run give no rows, nor do range
    and length rules on a column without a value.  Rows without a day take no part.

    All other rules share one scan.  For the distinct rules, values are counted per day first,
    so a hot value is one row per day when its days are brought together.
    """
    spark = df.sparkSession
    df = df.filter(day.isNotNull())
    meta, row_local, distinct, _ = plan_checks(spark, rules, df.schema)
    aggs, structs = row_local_aggregates(df.schema, row_local, [])
    per_day = df.groupBy(day.alias(name)).agg(*aggs)
    totals = per_day.select(name, F.col("total_rows").cast("bigint").alias("total_rows"))
    parts = []
    if row_local:
        parts.append(per_day.select(name, F.inline(F.array(*structs))).select(
            name, "idx", "total_rows", F.col("violations").alias("violation_count"), "non_null"))
    if distinct:
        freq = value_frequencies(df, list(dict.fromkeys(c.column for _, c in distinct)), by={name: day}, compare_only=True)
        everywhere = F.sum(COUNT).over(Window.partitionBy("column_name", *freq.slots))
        repeated = (freq.df.filter(~F.col(IS_NULL)).withColumn("everywhere", everywhere).filter("everywhere > 1")
                    .groupBy(name, "column_name").agg(F.sum(COUNT).alias("violation_count")))
        own = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(c.column).alias("column_name")) for i, c in distinct])
        parts.append(totals.select("*", F.inline(own)).join(repeated, [name, "column_name"], "left").select(
            name, "idx", "total_rows", F.coalesce("violation_count", F.lit(0)).cast("bigint").alias("violation_count"),
            F.lit(None).cast("bigint").alias("non_null")))
    if not parts:
        parts = [totals.select(name, F.lit(None).cast("int").alias("idx"), "total_rows",
                               F.lit(0).cast("bigint").alias("violation_count"), F.lit(None).cast("bigint").alias("non_null"))]
    by_rule = Window.partitionBy("idx")
    so_far = by_rule.orderBy(name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    violated = F.col("violation_count") > 0
    counts = (reduce(DataFrame.unionByName, parts)
              .withColumn("values", F.sum("non_null").over(by_rule)).filter("coalesce(values, 1) > 0")
              .withColumn("clean_days", F.count_if(~violated).over(so_far)))
    since = F.min(F.when(violated, F.col(name))).over(Window.partitionBy("idx", "clean_days"))
    return counts.withColumn("failing_since", F.when(violated, since)).join(meta, "idx").select(
        "rule_id", name, "column_name", "check_name", "total_rows", "violation_count",
        pct(F.col("violation_count"), F.col("total_rows")).alias("violation_pct"), "failing_since")
