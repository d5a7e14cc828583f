"""Intermediate tables of multi-step operators, in the cluster's shared folder.

A step that several later steps read is written once as Parquet, so it is not
computed again and survives lost executors.  Only folders made by the same
:class:`Staging` object are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.session import scratch_dir


#: Most bytes that go to a Python worker at once; it keeps the memory of its largest batch.
_BATCH_BYTES, _BATCH_SETTING = "16m", "spark.sql.execution.arrow.maxBytesPerBatch"


class Staging:
    """Writes and drops the intermediate tables of one operator run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self.made: set[str] = set()

    def put(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads it back."""
        path = f"{self.root}/{table}"
        before = self.spark.conf.get(_BATCH_SETTING)
        self.spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_BATCH_SETTING, before)
        self.made.add(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: str) -> None:
        """Delete tables of this run that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            if table in self.made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
                path.getFileSystem(conf).delete(path, True)
                self.made.discard(table)
