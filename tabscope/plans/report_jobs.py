"""Source-wide reports over the bank tables, and their exports.

Exporting jobs write to ``output_dir`` (default: a folder per job and source
below ``spark.checkpoint.dir``), replace earlier output, and return what
they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.operators import reports as rp
from tabscope.operators.increments import shape_after_changes
from tabscope.operators.profile import profile_tables
from tabscope.plans.bank import bank_source, read
from tabscope.session import job_dir, local_frame
from tabscope import __version__
from tabscope.sources.tables import CatalogSource, Source, file_version, path_exists, sample_rows, write_report


def default_output(spark: SparkSession, job: str, source_dir: str, *extra: str) -> str:
    key = hashlib.sha1("|".join([source_dir.rstrip("/"), *extra]).encode()).hexdigest()[:12]
    return job_dir(spark, job, key)


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Library version and every table's file fingerprint: what a resumed run must match."""
    src = bank_source(source_dir)
    parts = [__version__] + [f"{t}:{file_version(spark, src.path_of(t))}"
                             for t in src.discover(spark)]
    return ";".join(parts)


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return bank_source(source_dir).read_all(spark)


def _schemas(spark: SparkSession, source_dir: str) -> dict[str, T.StructType]:
    return bank_source(source_dir).schemas(spark)


def column_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every bank table: position, Spark type and category."""
    return rp.column_catalog(spark, _schemas(spark, source_dir)).drop("is_nullable")


def available_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which checks apply to each column of the bank tables."""
    return rp.available_checks(spark, _schemas(spark, source_dir))


def key_annotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared primary and foreign keys per column of the bank tables."""
    return rp.key_annotations(spark, _schemas(spark, source_dir),
                              read(spark, source_dir, "declared_keys"))


def table_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, file sizes and bytes per row of each bank table."""
    return rp.table_stats(_tables(spark, source_dir))


def avg_row_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean measured row width of each bank table."""
    return rp.avg_row_width(_tables(spark, source_dir))


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, size, column counts and row width of each bank table."""
    return rp.table_shape(_tables(spark, source_dir))


def growing_table_shapes(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """``table_shape`` for every table of the folder; a rerun reads only the files added since the last run."""
    return shape_after_changes(spark, Source(source_dir), state_dir or default_output(spark, "table_shapes", source_dir))


def schema_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per bank table."""
    return rp.schema_summary(_tables(spark, source_dir))


def schema_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals over the bank source."""
    return rp.schema_totals(rp.schema_summary(_tables(spark, source_dir)))


def detailed_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data dictionary of every column of every bank table."""
    return rp.detailed_statistics(_tables(spark, source_dir),
                                  read(spark, source_dir, "declared_keys"))


def first_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview: the first 100 persons by person_id, whole rows."""
    return sample_rows(read(spark, source_dir, "persons"), 100, ["person_id"])


def write_summary_report(spark: SparkSession, source_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Export the per-table summary as Parquet, replacing earlier exports."""
    out = output_dir or default_output(spark, "write_report", source_dir)
    return write_report(schema_summary(spark, source_dir), out)


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("object_type", T.StringType()),
    *[f for f in rp.STATS_SCHEMA.fields if f.name != "table_name"],
])


def _cannot_be_read(error: Exception) -> bool:
    """Whether a table is missing or its files are broken, and not the job or the cluster."""
    return isinstance(error, AnalysisException) or any(
        condition in str(error) for condition in ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER"))


def summary_statistics_report(spark: SparkSession, source_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Summary row per table plus schema totals, both exported.

    Every table of the source is listed; one that cannot be read gets a row
    with NULL figures and the others are still reported.  Any other failure
    ends the job.  A rerun replaces the earlier export.
    """
    out = output_dir or default_output(spark, "summary_statistics_report", source_dir)
    src = bank_source(source_dir)
    readable: dict[str, DataFrame] = {}
    for t in src.discover(spark):  # those that exist
        try:
            readable[t] = src.read(spark, t)
            readable[t].schema  # footer read; raises for a missing or broken table
        except Exception as error:
            if not _cannot_be_read(error):
                raise
            readable.pop(t, None)
    rows: list[DataFrame] = []
    if readable:
        try:
            rows = [_collect_summary(spark, readable)]
        except Exception as error:
            if not _cannot_be_read(error):
                raise
            for t, df in readable.items():
                try:
                    rows.append(_collect_summary(spark, {t: df}))
                except Exception as error:
                    if not _cannot_be_read(error):
                        raise
    got = rows[0] if rows else local_frame(spark, [], _SUMMARY_SCHEMA)
    for r in rows[1:]:
        got = got.unionByName(r)
    present = {r["table_name"] for r in got.select("table_name").collect()}
    missing = [(t, "TABLE", None, None, None, None, None, None)
               for t in src.expected(spark) if t not in present]
    if missing:
        got = got.unionByName(local_frame(spark, missing, _SUMMARY_SCHEMA))
    summary = write_report(got, f"{out}/summary")
    write_report(rp.schema_totals(summary), f"{out}/totals")
    return summary


def catalog_summary_report(spark: SparkSession, namespace: str, output_dir: str | None = None) -> DataFrame:
    """One row for each table and view of a catalog namespace, and their totals, both exported.

    Views are counted as they are now and have size 0, as they store nothing.
    """
    out = output_dir or default_output(spark, "catalog_summary_report", namespace)
    source = CatalogSource(namespace)
    tables, types = source.read_all(spark), source.object_types(spark)
    if not tables:
        raise ValueError(f"no tables or views in {namespace}")
    columns = local_frame(spark, [(t, len(df.columns)) for t, df in tables.items()], "table_name string, column_count int")
    summary = write_report(rp.schema_summary(tables, types).join(columns, "table_name"), f"{out}/summary")
    write_report(rp.schema_totals(summary), f"{out}/totals")
    return summary.select(F.col("table_name").alias("object_name"), "object_type", "column_count", "row_count",
                          "total_size_mb", "avg_row_bytes")


def _collect_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Summary rows computed now (one small row per table)."""
    rows = rp.schema_summary(tables).collect()
    return local_frame(spark, rows, _SUMMARY_SCHEMA)


REPORT_COLUMNS = tuple(c for c in rp.DETAILED_COLUMNS
                       if c not in ("is_nullable", "total_size_mb", "table_size_mb",
                                    "index_size_mb", "avg_row_bytes", "last_analyzed"))


def detailed_statistics_report(spark: SparkSession, source_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Data dictionary of the whole source, written as one report table.

    Each table's rows are first written to their own part folder; Spark's
    commit marker (``_SUCCESS``) shows the part is complete, so a run that
    stopped resumes with the tables it had not finished, and no table is
    written twice.  The report is then assembled from the parts in one
    overwrite.
    """
    out = output_dir or default_output(spark, "detailed_statistics_report", source_dir)
    # parts are only reused by a run over the same files with the same library
    done = f"{out}/parts/{source_fingerprint(spark, source_dir)}"
    keys = read(spark, source_dir, "declared_keys")
    tables = _tables(spark, source_dir)
    pending = {name: df for name, df in tables.items()
               if not path_exists(spark, f"{done}/table_name={name}/_SUCCESS")}
    profiles = profile_tables(pending) if pending else {}
    for name, df in pending.items():
        rp.detailed_statistics_of(name, df, keys, profile=profiles[name]).drop("table_name") \
            .write.mode("overwrite").parquet(f"{done}/table_name={name}")
    parts = spark.read.option("basePath", done).parquet(
        *[f"{done}/table_name={n}" for n in tables])
    report = write_report(parts.select(*rp.DETAILED_COLUMNS), f"{out}/report")
    return report.select(*REPORT_COLUMNS)


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which declared foreign keys does the data keep, and how many rows break the others."""
    return rp.foreign_key_orphans(_tables(spark, source_dir), read(spark, source_dir, "declared_keys"))


def profile_every_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full column profile of every table in the folder, found by listing it."""
    profiles = profile_tables(Source(source_dir).read_all(spark))
    parts = [p.select(F.lit(name).alias("table_name"), "*") for name, p in profiles.items()]
    return reduce(DataFrame.unionByName, parts)
