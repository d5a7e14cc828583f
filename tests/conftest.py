import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabscope-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1; from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def small_parts(spark):
    """Tasks read so little that even small Parquet tables are large ones."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1k")
    yield
    spark.conf.set(name, before)


@pytest.fixture
def in_memory_and_stored(spark, tmp_path):
    """The same odd rows twice: NULLs, repeated rows, both zeros, NaN, lists and structs."""
    nan = float("nan")
    rows = [(1, "a", 0.0, [0.0], (None,)), (1, "a", -0.0, [-0.0], None), (2, None, nan, [nan], (1,)),
            (2, "x" * 70, nan, [], (1,)), (None, "x" * 70, None, None, (None,)), (3, "", 1.5, [None], (2,))] * 2
    df = spark.createDataFrame(rows, "id int, name string, x double, list array<double>, own struct<a: int>").coalesce(1)
    df.write.parquet(f"{tmp_path}/rows")
    return df, spark.read.parquet(f"{tmp_path}/rows")
