"""End-to-end analysis of one table, and reading the transfer log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabscope.functions import types as ty
from tabscope.operators import distribution as ds
from tabscope.operators import profile as pf
from tabscope.operators.frequencies import Frequencies, as_one_pass, columns_at_once, value_frequencies
from tabscope.plans.bank import TRANSFERS_DDL, read
from tabscope.plans.report_jobs import default_output
from tabscope.session import shared_dir
from tabscope.sources.tables import read_table, table_path, write_report

VALUE_COUNT_CATEGORIES = (ty.NUMERIC, ty.TEXT, ty.DATE, ty.DATETIME, ty.BOOLEAN)


def _write_robust(fn: Callable[[list[str]], DataFrame], columns: list[str], path: str) -> None:
    """Write ``fn`` over all columns; if Spark cannot plan that, column by column.

    A column for which no plan can be made is left out instead of stopping the
    others.  Failures while the job runs are raised, and so is the last error if
    no column is left, so earlier output never passes for new.
    """
    if not columns:
        return
    try:
        fn(columns).write.mode("overwrite").parquet(path)
        return
    except AnalysisException as error:
        last = error
    mode = "overwrite"
    for c in columns:
        try:
            fn([c]).write.mode(mode).parquet(path)
            mode = "append"
        except AnalysisException as error:
            last = error
    if mode == "overwrite":
        raise last


def analyze_table(df: DataFrame, output_dir: str, value_count_k: int = 100) -> DataFrame:
    """Profile every column and write value counts, top values, histograms, boxes.

    The values are counted once (in one pass, or column by column if the table is large)
    and checkpointed for the run; the counts feed the distinct and unique
    counts, the value counts and the top values.  Outputs, each replaced on
    every run: ``profile``, ``value_counts``, ``top_values``, ``histograms``
    and ``box_summaries`` below ``output_dir``.  Returns the profile as
    written.
    """
    fields = df.schema.fields
    cats = {f.name: ty.category(f.dataType) for f in fields}
    numeric = [c for c, k in cats.items() if k == ty.NUMERIC]
    text = [c for c, k in cats.items() if k == ty.TEXT]
    counted = [c for c, k in cats.items() if k in VALUE_COUNT_CATEGORIES]
    passes = [value_frequencies(df, some) for some in columns_at_once(df, df.columns)]
    # written once to the shared checkpoint folder: the later outputs read it
    # instead of shuffling the table again, also after an executor is lost
    shared_dir(df.sparkSession)
    freq = as_one_pass([Frequencies(p.df.checkpoint(eager=True), p.slot_of, p.slot_types) for p in passes])
    profile = write_report(pf.profile_table(df, freq=freq), f"{output_dir}/profile")
    _write_robust(lambda cs: ds.value_counts(df, cs, value_count_k, freq=freq), counted,
                  f"{output_dir}/value_counts")
    _write_robust(lambda cs: ds.top_values_with_other(df, cs, freq=freq), text,
                  f"{output_dir}/top_values")
    try:
        hist, box = ds.histogram_and_box(df, numeric)
        hist.write.mode("overwrite").parquet(f"{output_dir}/histograms")
        box.write.mode("overwrite").parquet(f"{output_dir}/box_summaries")
    except AnalysisException:
        _write_robust(lambda cs: ds.equi_height_histogram(df, cs), numeric,
                      f"{output_dir}/histograms")
        _write_robust(lambda cs: ds.box_summary(df, cs), numeric, f"{output_dir}/box_summaries")
    return profile.coalesce(1).sortWithinPartitions("ordinal_position")


def table_analysis_report(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Analyze the transfer log end to end, every row counted, nothing sampled."""
    out = output_dir or default_output(spark, "table_analysis_report", source_dir)
    return analyze_table(read(spark, source_dir, "transfers"), out)


def read_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transfer log with its declared schema, laid out in transfer_id ranges."""
    return read_table(spark, table_path(source_dir, "transfers"), TRANSFERS_DDL,
                      partition_column="transfer_id")
