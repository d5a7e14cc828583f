"""Quality rule results of a table, kept current as its files arrive.

One streaming query with one checkpoint reads the files.  Every micro-batch

* aggregates its rows for the row-local rules and merges them with the totals
  of the batch before;
* counts the values of the columns with a distinct rule, and looks up how often
  earlier batches saw those values, which tells how the distinct count and the
  rows in repeated values change;
* replaces the results table: one row per rule, with the columns and status rules
  of a batch suite run.

Counts and totals are stored under the number of the batch.  A replayed batch
starts from the totals before it and writes the same figures again, so a restart
neither loses nor double-counts rows, and a copy of a row counts however late it
arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions import types as ty
from tabscope.operators import checks as ck
from tabscope.operators.suite import (
    assemble_results,
    merge_row_aggregates,
    plan_checks,
    row_local_aggregates,
)
from tabscope.session import local_frame
from tabscope.sources.tables import path_exists

MONITOR_COLUMNS = ("rule_id", "column_name", "check_name", "total_rows", "violation_count",
                   "violation_pct", "status", "distinct_count", "distinct_pct", "observed_min",
                   "observed_max", "conforming_count")

_TOTALS_SCHEMA = "column_name string, distinct_count long, repeated_rows long"


def _key_text(c: str, dt: T.DataType) -> Column:
    """A value as an exact text key: -0.0 joins 0.0, all NaN are one value."""
    x = ty.col(c)
    if ty.is_floating(dt):
        x = F.when(F.isnan(x), F.lit(float("nan"))).otherwise(x + F.lit(0.0))
    return x.cast("string")


def count_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, key, n): how often each non-NULL value occurs."""
    fields = ty.field_map(df.schema)
    return (df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _key_text(c, fields[c].dataType).alias("key"))
        for c in columns])))
        .filter(F.col("key").isNotNull()).groupBy("column_name", "key").agg(F.count("*").alias("n")))


def distinct_changes(added: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per column, how the values in ``added`` change the totals of ``earlier``.

    Both hold value counts; ``earlier`` may hold a value several times.  Only
    values that were added are looked up and grouped.
    """
    key = ["column_name", "key"]
    known = earlier.join(added.select(*key), key, "left_semi")
    counts = (added.select(*key, F.lit(0).cast("long").alias("before"), F.col("n").alias("after"))
              .unionByName(known.select(*key, F.col("n").alias("before"), F.col("n").alias("after")))
              .groupBy(*key).agg(F.sum("before").alias("before"), F.sum("after").alias("after")))

    def repeated(n: str) -> Column:
        return F.when(F.col(n) >= 2, F.col(n)).otherwise(0)

    return counts.groupBy("column_name").agg(
        F.count_if(F.col("before") == 0).alias("distinct_count"),
        F.sum(repeated("after") - repeated("before")).alias("repeated_rows"))


def _rule_results(spark: SparkSession, schema: T.StructType, rules: Sequence[ck.Check],
                  row: DataFrame, totals: DataFrame) -> DataFrame:
    """One result row per rule from the merged aggregates and the distinct totals."""
    meta, row_local, distinct, skipped = plan_checks(spark, rules, schema)
    _, structs = row_local_aggregates(schema, row_local, skipped)
    parts = [row.select(F.inline(F.array(*structs)))] if structs else []
    if distinct:
        mapping = local_frame(spark, [(i, c.column) for i, c in distinct], "idx int, column_name string")
        parts.append(mapping.join(totals, "column_name", "left").select(
            "idx", F.lit(row.first()["total_rows"]).cast("bigint").alias("total_rows"),
            F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("violations"),
            F.lit(None).cast("bigint").alias("non_null"),
            F.lit(None).cast("double").alias("obs_min"),
            F.lit(None).cast("double").alias("obs_max"),
            F.lit(None).cast("bigint").alias("conforming"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))
    return assemble_results(meta, parts).select(*MONITOR_COLUMNS)


def start_quality_monitor(spark: SparkSession, input_dir: str, output_dir: str,
                          checkpoint_dir: str, schema: T.StructType | str,
                          rules: Sequence[ck.Check], *, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Start the stream; returns the ``StreamingQuery``.

    ``output_dir`` belongs to this checkpoint: it keeps the totals that later
    batches start from, and the table ``results``.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    _, row_local, distinct, skipped = plan_checks(spark, rules, schema)
    aggs, _ = row_local_aggregates(schema, row_local, skipped)
    columns = list(dict.fromkeys(c.column for _, c in distinct))

    def publish(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession

        def store(df: DataFrame, table: str) -> DataFrame:
            path = f"{output_dir}/{table}/batch={number}"
            df.write.mode("overwrite").parquet(path)
            return session.read.schema(df.schema).parquet(path)

        def with_last(df: DataFrame, table: str) -> DataFrame:
            """``df`` and the rows that the batch before stored."""
            if number == 0:
                return df
            return df.unionByName(session.read.schema(df.schema).parquet(f"{output_dir}/{table}/batch={number - 1}"))

        row = store(merge_row_aggregates(with_last(batch.agg(*aggs), "row_totals")), "row_totals")
        totals = local_frame(session, [], _TOTALS_SCHEMA)
        if columns:
            added = store(count_values(batch, columns), "values")
            earlier = (session.read.schema(added.schema.add("batch", "long")).parquet(f"{output_dir}/values")
                       .filter(F.col("batch") < number).drop("batch"))
            totals = store(with_last(distinct_changes(added, earlier), "distinct_totals").groupBy("column_name").agg(
                F.sum("distinct_count").alias("distinct_count"), F.sum("repeated_rows").alias("repeated_rows")),
                "distinct_totals")
        _rule_results(session, schema, rules, row, totals).write.mode("overwrite").parquet(f"{output_dir}/results")

    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.load(input_dir).writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_quality_monitor(spark: SparkSession, output_dir: str, schema: T.StructType | str,
                         rules: Sequence[ck.Check]) -> DataFrame:
    """The current results; before the first file has arrived, those of an empty table."""
    if path_exists(spark, f"{output_dir}/results"):
        return spark.read.parquet(f"{output_dir}/results")
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    _, row_local, _, skipped = plan_checks(spark, rules, schema)
    aggs, _ = row_local_aggregates(schema, row_local, skipped)
    return _rule_results(spark, schema, rules, local_frame(spark, [], schema).agg(*aggs),
                         local_frame(spark, [], _TOTALS_SCHEMA))


def run_quality_monitor(spark: SparkSession, input_dir: str, output_dir: str,
                        checkpoint_dir: str, schema: T.StructType | str,
                        rules: Sequence[ck.Check],
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all arrived files (resuming from the checkpoint); return the results."""
    start_quality_monitor(spark, input_dir, output_dir, checkpoint_dir, schema, rules,
                          max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_quality_monitor(spark, output_dir, schema, rules)
