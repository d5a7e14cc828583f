"""Table shapes kept current: after a change only the new data files are read."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions import types as ty
from tabscope.operators.reports import MB, row_width_expr
from tabscope.session import local_frame
from tabscope.sources.tables import Source, path_exists

_FILE = ["path", "length", "modificationTime"]


def _figures(df: DataFrame) -> DataFrame:
    """Figures of some files that can be added to those of others."""
    width = sum((row_width_expr(f) for f in df.schema.fields), F.lit(0.0))
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(width), F.lit(0.0)).alias("width"))


def _update(spark: SparkSession, source: Source, table: str, state_dir: str) -> DataFrame:
    """Add the figures of a table's new files to its state, and return all that are current."""
    path, state = source.path_of(table), f"{state_dir}/{table}"
    df = source.read(spark, table)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(*_FILE)
    files_schema = listed.schema.add("generation", "string").add("batch", "string")
    fresh, generation, known = True, uuid.uuid4().hex, None
    if path_exists(spark, f"{state}/current"):
        generation = spark.read.schema("generation string").parquet(f"{state}/current").first().generation
        known = spark.read.schema(files_schema).parquet(f"{state}/files").filter(F.col("generation") == generation)
        fresh = not known.join(listed, _FILE, "left_anti").isEmpty()  # a file was changed or deleted
    if fresh:
        generation, new, added = uuid.uuid4().hex, listed, df
    else:
        new = listed.join(known, _FILE, "left_anti")
        paths = [r.path for r in new.select("path").collect()]  # of the new files alone
        added = spark.read.schema(df.schema).option("basePath", path).parquet(*paths) if paths else None
    if added is not None:
        # the list of files comes last: figures without one belong to a run that stopped, and do not count
        batch = uuid.uuid4().hex
        _figures(added).withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{state}/figures")
        new.select(*_FILE, F.lit(generation).alias("generation"), F.lit(batch).alias("batch")).write.mode("append").parquet(
            f"{state}/files")
        if fresh:
            local_frame(spark, [(generation,)], "generation string").write.mode("overwrite").parquet(f"{state}/current")
    files = spark.read.schema(files_schema).parquet(f"{state}/files").filter(F.col("generation") == generation)
    sizes = files.groupBy("batch").agg(F.sum("length").alias("bytes"))
    figures = spark.read.schema("row_count bigint, width double, batch string").parquet(f"{state}/figures")
    numbers = sum(ty.category(f.dataType) == ty.NUMERIC for f in df.schema.fields)
    rows = F.sum("row_count")
    return figures.join(sizes, "batch").agg(
        F.lit(table).alias("table_name"), rows.alias("row_count"), (F.sum("bytes") / F.lit(MB)).alias("size_mb"),
        F.lit(len(df.columns)).alias("column_count"), F.lit(numbers).alias("numeric_column_count"),
        F.when(rows > 0, F.sum("width") / rows).alias("avg_row_width"))


def shape_after_changes(spark: SparkSession, source: Source, state_dir: str) -> DataFrame:
    """``table_shape`` of every table of a folder, from figures stored for the files seen before.

    ``state_dir`` holds those figures and belongs to this source.  Files added since the last run are
    read, all others are not; if a file was changed or deleted, its table is read anew.
    """
    return reduce(DataFrame.unionAll, [_update(spark, source, t, state_dir) for t in source.discover(spark)])
