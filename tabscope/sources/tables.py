"""Tables and sources.

A *source* is a folder whose entries ``<name>.parquet`` (a file or a folder
of part files) are its tables, a catalog namespace, or a JDBC database.  All
reads are lazy Spark scans; only schemas and file listings are read eagerly.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARQUET_SUFFIX = ".parquet"


class SchemaMismatch(ValueError):
    """The stored schema differs from the declared one."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_tables(spark: SparkSession, source_dir: str) -> list[str]:
    """Names of the Parquet tables in a source folder, sorted by name."""
    fs, hpath = _hadoop_fs(spark, source_dir)
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(PARQUET_SUFFIX) and not name.startswith(("_", ".")):
            names.append(name[: -len(PARQUET_SUFFIX)])
    return sorted(names)


def file_version(spark: SparkSession, path: str) -> tuple:
    """Cheap fingerprint of a table's files: count, bytes and latest change.

    The content summary counts files in all subfolders (partitioned tables);
    the folder's own time changes when files are added or removed.
    """
    fs, hpath = _hadoop_fs(spark, path)
    status = fs.getFileStatus(hpath)
    summary = fs.getContentSummary(hpath)
    return (summary.getFileCount(), summary.getLength(), status.getModificationTime())


_READS: dict[tuple, DataFrame] = {}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet`` remembered per session and file version.

    Reading a Parquet table infers its schema from the file footers, which
    costs a small Spark job; repeated reads of an unchanged table reuse the
    first DataFrame.  A change to the files (count, size or time) reads anew.
    """
    key = (id(spark), path, file_version(spark, path))
    df = _READS.get(key)
    if df is None or df.sparkSession is not spark:
        df = spark.read.parquet(path)
        _READS[key] = df
    return df


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}{PARQUET_SUFFIX}"


@dataclass(frozen=True)
class Source:
    """A folder of Parquet tables, optionally restricted to some names.

    ``tables`` lists the tables that belong to the source; those found in the
    folder are discovered by listing it, so a missing one is reported rather
    than assumed.
    """

    path: str
    tables: tuple[str, ...] | None = None

    def discover(self, spark: SparkSession) -> list[str]:
        found = list_tables(spark, self.path)
        if self.tables is None:
            return found
        return [t for t in self.tables if t in set(found)]

    def expected(self, spark: SparkSession) -> list[str]:
        return list(self.tables) if self.tables is not None else self.discover(spark)

    def path_of(self, table: str) -> str:
        return table_path(self.path, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_parquet(spark, self.path_of(table))

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: self.read(spark, t) for t in self.discover(spark)}

    def schemas(self, spark: SparkSession) -> dict[str, T.StructType]:
        """Stored schemas, read from file footers; no row is read."""
        return {t: self.read(spark, t).schema for t in self.discover(spark)}


@dataclass(frozen=True)
class CatalogSource:
    """Tables and views of a catalog namespace (database), read by name.

    ``object_types`` maps each name to TABLE or VIEW, for reports that list
    views too.  The session's temporary views, which Spark lists with every
    namespace, belong to none and are left out.
    """

    namespace: str

    def discover(self, spark: SparkSession) -> list[str]:
        return sorted(self.object_types(spark))

    def object_types(self, spark: SparkSession) -> dict[str, str]:
        return {t.name: ("VIEW" if t.tableType in ("VIEW", "TEMPORARY") else "TABLE")
                for t in spark.catalog.listTables(self.namespace) if t.namespace}

    def expected(self, spark: SparkSession) -> list[str]:
        return self.discover(spark)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.namespace}.{table}")

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: self.read(spark, t) for t in self.discover(spark)}

    def schemas(self, spark: SparkSession) -> dict[str, T.StructType]:
        return {t: self.read(spark, t).schema for t in self.discover(spark)}


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless names and types agree, in order."""
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if a != d:
        missing = [x for x in d if x not in a]
        extra = [x for x in a if x not in d]
        raise SchemaMismatch(
            f"{name}: stored schema differs from the declared one; "
            f"declared but not stored: {missing}; stored but not declared: {extra}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               *, format: str = "parquet", partition_column: str | None = None,
               num_partitions: int | None = None, options: dict | None = None) -> DataFrame:
    """Read one table with its declared schema, split across tasks.

    * Files: the stored schema (from the footers) must equal the declared
      one, else ``SchemaMismatch``; the read then uses the declared schema,
      so nothing is inferred.  Spark splits the scan by byte ranges.  With
      ``partition_column`` the rows are also laid out in ``num_partitions``
      ranges of that numeric column, so keyed work downstream finds each key
      range in one task.
    * ``format="table"``: ``path`` is a catalog table or view name.
    * ``format="jdbc"``: ``path`` is the table (``dbtable``) and ``options``
      carry the URL and credentials; with ``partition_column`` the read is
      split into ``num_partitions`` range queries between the column's
      minimum and maximum, found with one small aggregate query.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    options = dict(options or {})
    if format == "jdbc":
        return _read_jdbc(spark, path, schema, partition_column, num_partitions, options)
    if format == "table":
        df = spark.table(path)
        if schema is not None:
            check_schema(df.schema, schema, path)
        if partition_column is not None:
            n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(n, F.col(partition_column))
        return df
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        stored = spark.read.format(format).options(**options).load(path).schema
        check_schema(stored, schema, path)
        reader = reader.schema(schema)
    df = reader.load(path)
    if partition_column is not None:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, F.col(partition_column))
    return df


def _read_jdbc(spark, table, schema, partition_column, num_partitions, options):
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column is not None:
        bounds = (spark.read.format("jdbc").options(**options)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, "
                                   f"MAX({partition_column}) AS hi FROM {table}")
                  .load().collect()[0])
        if bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(bounds["lo"]))
                      .option("upperBound", str(bounds["hi"]))
                      .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    if schema is not None:
        check_schema(df.schema, schema, table)
    return df


def sample_rows(df: DataFrame, n: int = 100, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows, whole.  With ``order_by`` the choice repeats.

    Ordered samples run as a distributed top-n (each task keeps n rows).
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)


def write_report(df: DataFrame, path: str, format: str = "parquet",
                 partition_by: Iterable[str] | None = None) -> DataFrame:
    """Write a report, replacing earlier contents, and return it read back."""
    writer = df.write.mode("overwrite").format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # the frame's own schema: an export without rows may have no file to infer one from
    return df.sparkSession.read.schema(df.schema).format(format).load(path)
