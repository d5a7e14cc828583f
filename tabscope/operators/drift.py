"""How the values of a table shift from one period to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.operators.frequencies import COUNT, IS_NULL, value_frequencies


def _changes(df: DataFrame, period: Column, column: str, name: str) -> DataFrame:
    """How many values have which count in a period, and which in the period they were last seen in."""
    freq = value_frequencies(df, [column], by={name: period}, compare_only=True)
    history = Window.partitionBy(IS_NULL, *freq.slots).orderBy(name)
    return (freq.df.withColumns({"seen": F.lag(name).over(history), "before": F.lag(COUNT).over(history)})
            .groupBy(name, "column_name", IS_NULL, COUNT, "seen", "before").agg(F.count(F.lit(1)).alias("values")))


def column_drift(df: DataFrame, period: Column, columns: list[str] | None = None,
                 name: str = "period") -> DataFrame:
    """Counts of each column in each period, and its distance from the period before.

    ``drift`` is half the sum, over all values, of the absolute difference between a
    value's share of this period's rows and its share of the latest earlier period that has
    rows: 0 for the same mix, 1 for no value in common, NULL for the first period.
    NULL counts as a value.  Differences are summed in whole numbers, so that repeating
    the rows of a period changes nothing.  Rows without a period take no part.

    Each column is counted by itself, so a task holds a part of one column's values
    however many columns there are.  A value is compared with its own last count; the
    values that are gone from a period are the rows of the period before that no value matched.
    """
    dated = df.filter(period.isNotNull())
    order = Window.orderBy(name)  # one row per period
    periods = (dated.groupBy(period.alias(name)).agg(F.count(F.lit(1)).alias("row_count"))
               .withColumns({"last": F.lag(name).over(order), "rows_before": F.lag("row_count").over(order)}))
    columns = df.columns if columns is None else columns
    changes = reduce(DataFrame.unionAll, [_changes(dated, period, c, name) for c in columns])
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    before = F.when(F.col("seen") == F.col("last"), F.col("before")).otherwise(F.lit(0))
    gap = F.abs(whole(COUNT) * whole("rows_before") - whole("before") * whole("row_count")).cast("decimal(38,0)")
    return changes.join(periods, name).withColumn("before", before).groupBy(
        name, "column_name", "row_count", "rows_before").agg(
        F.coalesce(F.sum(F.when(F.col(IS_NULL), F.col(COUNT))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(~F.col(IS_NULL), F.col("values"))), F.lit(0)).alias("distinct_count"),
        F.sum((gap * whole("values")).cast("decimal(38,0)")).alias("gap"),
        F.sum(F.col("before") * F.col("values")).alias("matched")).withColumn(
        "gap", F.col("gap") + (whole("rows_before") - whole("matched")) * whole("row_count")).select(
        name, "column_name", "row_count", "null_count",
        (F.lit(100.0) * F.col("null_count") / F.col("row_count")).alias("null_pct"), "distinct_count",
        (F.col("gap").cast("double") / (F.lit(2.0) * F.col("row_count") * F.col("rows_before"))).alias("drift"))
