"""Table- and source-level reports: catalog, keys, sizes, row widths, dictionary.

Tables are passed as ``dict[name, DataFrame]``.  Figures that need data
(row counts, file sizes, row widths) are computed for all tables in one
Spark job: the per-table aggregates are unioned, so the scans run side by
side instead of one after another.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions import types as ty
from tabscope.operators.checks import applicable_checks
from tabscope.operators.profile import profile_table, profile_tables
from tabscope.session import local_frame

MB = float(2 ** 20)

STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("total_size_mb", T.DoubleType()),
    T.StructField("table_size_mb", T.DoubleType()),
    T.StructField("index_size_mb", T.DoubleType()),
    T.StructField("avg_row_bytes", T.DoubleType()),
    T.StructField("last_analyzed", T.TimestampType()),
])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_catalog(spark: SparkSession, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """One row per top-level column: position, Spark type string and category."""
    rows = [(t, f.name, i + 1, ty.type_string(f.dataType), ty.category(f.dataType), f.nullable)
            for t, s in schemas.items() for i, f in enumerate(s.fields)]
    return local_frame(spark, rows, "table_name string, column_name string, "
                                       "ordinal_position int, data_type string, category string, "
                                       "is_nullable boolean")


def available_checks(spark: SparkSession, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """One row per (table, column, check that applies to the column's category)."""
    rows = [(t, f.name, ty.category(f.dataType), check)
            for t, s in schemas.items() for f in s.fields
            for check in applicable_checks(ty.category(f.dataType))]
    return local_frame(spark, rows, "table_name string, column_name string, "
                                       "category string, check_name string")


def key_annotations(spark: SparkSession, schemas: Mapping[str, T.StructType],
                    keys: DataFrame) -> DataFrame:
    """Declared primary and foreign keys per column; never checked against data.

    ``keys`` has table_name, column_name, is_primary_key, ref_table and
    ref_column.  Declarations of columns not in the schemas give no row.
    """
    cat = column_catalog(spark, schemas).select("table_name", "column_name", "ordinal_position")
    k = keys.select("table_name", "column_name", "is_primary_key", "ref_table", "ref_column")
    pk = (k.filter(F.col("is_primary_key")).select("table_name", "column_name").distinct()
          .withColumn("_pk", F.lit(True)))
    fk = (k.filter(~F.col("is_primary_key"))
          .groupBy("table_name", "column_name")
          .agg(F.first("ref_table", ignorenulls=True).alias("ref_table"),
               F.first("ref_column", ignorenulls=True).alias("ref_column"))
          .withColumn("_fk", F.lit(True)))
    # no broadcast hint: the keys table is read from the source, so adaptive
    # execution decides from its measured size
    out = (cat.join(pk, ["table_name", "column_name"], "left")
           .join(fk, ["table_name", "column_name"], "left"))
    return out.select(
        "table_name", "column_name",
        F.coalesce(F.col("_pk"), F.lit(False)).alias("is_primary_key"),
        F.coalesce(F.col("_fk"), F.lit(False)).alias("is_foreign_key"),
        "ref_table", "ref_column")


def _file_stats(name: str, df: DataFrame) -> DataFrame:
    """Rows, bytes and newest modification time of one file-based table.

    Sizes come from the listing of the files, so files without rows count too;
    the rows are counted without reading a data column.
    """
    paths = [unquote(p) for p in df.inputFiles()]
    if not paths:
        # not backed by files (a view, a JDBC read): rows only, sizes unknown
        return df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
            *[F.lit(None).cast("double").alias(c) for c in
              ("total_size_mb", "table_size_mb", "index_size_mb", "avg_row_bytes")],
            F.lit(None).cast("timestamp").alias("last_analyzed"))
    listed = df.sparkSession.read.format("binaryFile").load(paths).select(
        F.lit(0).cast("bigint").alias("n"), F.col("length").alias("s"), F.col("modificationTime").alias("m"))
    per_file = listed.unionAll(df.agg(F.count(F.lit(1)), F.lit(None).cast("bigint"),
                                      F.lit(None).cast("timestamp")))
    total = F.coalesce(F.sum("s"), F.lit(0)).cast("double")
    rows = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return per_file.agg(
        F.lit(name).alias("table_name"), rows.alias("row_count"),
        (total / F.lit(MB)).alias("total_size_mb"), (total / F.lit(MB)).alias("table_size_mb"),
        F.lit(0.0).alias("index_size_mb"),
        F.when(rows > 0, total / rows).alias("avg_row_bytes"),
        F.max("m").cast("timestamp").alias("last_analyzed"))


def _view_stats(name: str, df: DataFrame) -> DataFrame:
    """Rows of a view.  It stores nothing, whatever the files behind it."""
    rows = F.count(F.lit(1)).cast("bigint")
    return df.agg(F.lit(name).alias("table_name"), rows.alias("row_count"),
                  *[F.lit(0.0).alias(c) for c in ("total_size_mb", "table_size_mb", "index_size_mb")],
                  F.when(rows > 0, F.lit(0.0)).alias("avg_row_bytes"),
                  F.lit(None).cast("timestamp").alias("last_analyzed"))


def table_stats(tables: Mapping[str, DataFrame], object_types: Mapping[str, str] | None = None) -> DataFrame:
    """Rows, stored size (MB of 2^20 bytes) and bytes per row of each table.

    Sizes are those of the data files; there are no indexes, so their size
    is 0.  ``last_analyzed`` is the newest file modification time.  Names that
    ``object_types`` calls VIEW have rows but no size.
    """
    types = object_types or {}
    return _union([(_view_stats if types.get(name) == "VIEW" else _file_stats)(name, df) for name, df in tables.items()])


def row_width_expr(field: T.StructField) -> Column:
    """Measured bytes of one value: UTF-8 / binary length or the type's size."""
    dt = field.dataType
    c = ty.col(field.name)
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType, T.BinaryType)):
        w = F.octet_length(c)
    else:
        fixed = ty.fixed_width(dt) or 0.0
        w = F.when(c.isNotNull(), F.lit(fixed))
    return F.coalesce(w.cast("double"), F.lit(0.0))


def _row_width(name: str, df: DataFrame) -> DataFrame:
    per_row = sum((row_width_expr(f) for f in df.schema.fields), F.lit(0.0))
    return df.agg(F.lit(name).alias("table_name"), F.avg(per_row).alias("avg_row_width"),
                  F.count(F.lit(1)).cast("bigint").alias("_rows"))


def avg_row_width(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Mean measured width in bytes of a row (NULLs weigh 0); NULL when empty."""
    return _union([_row_width(n, df) for n, df in tables.items()]).drop("_rows")


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, size, column counts and measured row width per table."""
    spark = next(iter(tables.values())).sparkSession
    counts = local_frame(spark, 
        [(n, len(df.schema.fields),
          sum(1 for f in df.schema.fields if ty.category(f.dataType) == ty.NUMERIC))
         for n, df in tables.items()],
        "table_name string, column_count int, numeric_column_count int")
    stats = table_stats(tables).select("table_name", "row_count",
                                       F.col("total_size_mb").alias("size_mb"))
    widths = avg_row_width(tables)
    return (stats.join(counts, "table_name").join(widths, "table_name")
            .select("table_name", "row_count", "size_mb", "column_count",
                    "numeric_column_count", "avg_row_width"))


def schema_summary(tables: Mapping[str, DataFrame], object_types: Mapping[str, str] | None = None) -> DataFrame:
    """``table_stats`` with the type of each object: TABLE unless ``object_types`` says VIEW."""
    types = object_types or {}
    views = [name for name in tables if types.get(name) == "VIEW"]
    return table_stats(tables, types).select(
        "table_name", F.when(F.col("table_name").isin(views), "VIEW").otherwise("TABLE").alias("object_type"),
        "row_count", "total_size_mb", "table_size_mb", "index_size_mb", "avg_row_bytes", "last_analyzed")


def schema_totals(summary: DataFrame) -> DataFrame:
    """Object count, total rows and size, unweighted means per table (NULLs ignored)."""
    return summary.agg(
        F.count(F.lit(1)).cast("bigint").alias("object_count"),
        F.sum("row_count").cast("bigint").alias("total_rows"),
        F.sum("total_size_mb").cast("double").alias("total_size_mb"),
        F.avg("total_size_mb").alias("avg_table_size_mb"),
        F.avg("row_count").cast("double").alias("avg_row_count"),
        F.avg("avg_row_bytes").alias("avg_row_bytes"))


DETAILED_COLUMNS = (
    "table_name", "column_name", "data_type", "is_nullable", "is_primary_key",
    "is_foreign_key", "ref_table", "ref_column", "row_count", "total_size_mb", "table_size_mb",
    "index_size_mb", "avg_row_bytes", "last_analyzed", "distinct_count", "null_count",
    "unique_count", "min_value", "max_value", "avg_value", "std_dev", "median", "min_length",
    "max_length", "avg_length", "min_date", "max_date",
)


def _dictionary(profiles: DataFrame, spark: SparkSession, tables: Mapping[str, DataFrame],
                keys: DataFrame) -> DataFrame:
    """Profiles (with table_name) joined to types, keys and table figures, once."""
    schemas = {n: df.schema for n, df in tables.items()}
    catalog = column_catalog(spark, schemas).select("table_name", "column_name", "is_nullable")
    annotated = key_annotations(spark, schemas, keys)
    stats = table_stats(tables)
    out = (profiles.drop("row_count")
           .join(catalog, ["table_name", "column_name"])
           .join(annotated, ["table_name", "column_name"])
           .join(stats, "table_name"))
    return out.select(*DETAILED_COLUMNS)


def detailed_statistics_of(name: str, df: DataFrame, keys: DataFrame,
                           profile: DataFrame | None = None) -> DataFrame:
    """Data-dictionary rows of one table: type, keys, table figures, column metrics."""
    prof = (profile if profile is not None else profile_table(df)) \
        .withColumn("table_name", F.lit(name))
    return _dictionary(prof, df.sparkSession, {name: df}, keys)


def detailed_statistics(tables: Mapping[str, DataFrame], keys: DataFrame) -> DataFrame:
    """Data dictionary of every column of every table.

    Medians of all tables are selected in one pass; keys, table figures and
    types are looked up once for all tables, and every table's profile runs
    side by side in the job that collects the result.
    """
    spark = next(iter(tables.values())).sparkSession
    profiles = profile_tables(dict(tables))
    allp = _union([p.withColumn("table_name", F.lit(n)) for n, p in profiles.items()])
    return _dictionary(allp, spark, tables, keys)


ORPHAN_SCHEMA = ("table_name string, column_name string, ref_table string, ref_column string, "
                 "total_rows bigint, null_count bigint, orphan_count bigint, orphan_pct double, "
                 "is_kept boolean")


def foreign_key_orphans(tables: Mapping[str, DataFrame], keys: DataFrame) -> DataFrame:
    """Per declared foreign key, the child rows whose key no parent row has.

    ``keys`` is the table of declarations (metadata, read to the driver).  Child
    rows are counted per key value before the join, so a hot key is one row of
    it.  A NULL key is no orphan.  A declaration that names a missing table or
    column keeps its row with NULL figures.
    """
    parts, unknown = [], []
    for k in keys.filter(~F.col("is_primary_key")).collect():
        name = (k.table_name, k.column_name, k.ref_table, k.ref_column)
        child, parent = tables.get(k.table_name), tables.get(k.ref_table)
        if child is None or parent is None or k.column_name not in child.columns \
                or k.ref_column not in parent.columns:
            unknown.append((*name, None, None, None, None, None))
            continue
        own, ref = ty.col(k.column_name), ty.col(k.ref_column)
        if child.schema[k.column_name].dataType != parent.schema[k.ref_column].dataType:
            own, ref = own.cast("string"), ref.cast("string")
        counts = child.groupBy(own.alias("own")).agg(F.count("*").alias("n"))
        held = parent.select(ref.alias("ref")).distinct()
        total = F.coalesce(F.sum("n"), F.lit(0))
        orphans = F.coalesce(F.sum(F.when(F.col("own").isNotNull() & F.col("ref").isNull(), F.col("n"))),
                             F.lit(0))
        parts.append(counts.join(held, F.col("own") == F.col("ref"), "left").agg(
            *[F.lit(v).alias(c) for v, c in zip(name, ("table_name", "column_name", "ref_table", "ref_column"))],
            total.alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("own").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            orphans.alias("orphan_count"),
            F.when(total > 0, 100.0 * orphans / total).alias("orphan_pct"),
            (orphans == 0).alias("is_kept")))
    return _union([*parts, local_frame(keys.sparkSession, unknown, ORPHAN_SCHEMA)])
