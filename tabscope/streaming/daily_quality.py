"""Per booking day counts of transfers and their main data faults, kept current.

The transfer log is read as a stream of arriving Parquet files.  A streaming
aggregation keyed by the booking day keeps one small state row per day in
Spark's checkpointed state store, so

* a late row (however late its file arrives) updates its own booking day;
* a restarted query resumes from the checkpoint without losing or
  double-counting rows;
* after every micro-batch the results table is replaced by the current
  counts of all days (one row per day: small whatever the data volume).

No watermark is set on purpose: days never close, because corrections and
re-sent files may arrive months later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.text_dates import parse_text_date
from tabscope.session import local_frame
from tabscope.sources.tables import path_exists

DAILY_COLUMNS = ("booked_day", "row_count", "null_account_count", "non_positive_amount_count",
                 "bad_value_date_count", "late_count")


def daily_fault_counts(transfers: DataFrame) -> DataFrame:
    """Per booking day: rows and rows with each fault (works on batch or stream)."""
    text = F.col("value_date_text")
    bad_date = text.isNotNull() & parse_text_date(text).isNull()
    late: Column = F.col("loaded_at") > F.col("booked_at") + F.expr("INTERVAL 1 DAY")
    return transfers.groupBy(F.to_date("booked_at").alias("booked_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(F.col("account_id").isNull()).cast("bigint").alias("null_account_count"),
        F.count_if(F.col("amount") <= 0).cast("bigint").alias("non_positive_amount_count"),
        F.count_if(bad_date).cast("bigint").alias("bad_value_date_count"),
        F.count_if(late).cast("bigint").alias("late_count"))


def start_daily_quality(spark: SparkSession, input_dir: str, output_dir: str,
                        checkpoint_dir: str, schema: T.StructType | str, *,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops (a scheduled
    run); otherwise the query keeps running and picks up new files.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = daily_fault_counts(reader.load(input_dir))
    results = f"{output_dir}/daily_quality"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # complete output: every day's current counts; replacing is idempotent
        batch.select(*DAILY_COLUMNS).write.mode("overwrite").parquet(results)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_daily_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current counts; no rows before the first file has arrived."""
    path = f"{output_dir}/daily_quality"
    if not path_exists(spark, path):
        return local_frame(spark, [], "booked_day date, row_count bigint, "
                                      "null_account_count bigint, non_positive_amount_count "
                                      "bigint, bad_value_date_count bigint, late_count bigint")
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def run_daily_quality(spark: SparkSession, input_dir: str, output_dir: str,
                      checkpoint_dir: str, schema: T.StructType | str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all arrived files (resuming from the checkpoint) and return the counts."""
    q = start_daily_quality(spark, input_dir, output_dir, checkpoint_dir, schema,
                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return read_daily_quality(spark, output_dir)
