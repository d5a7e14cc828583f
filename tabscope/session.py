"""Session-level helpers: where shared intermediate and report data may live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Everything this library writes without an explicit path (checkpoints,
    stream state, default report folders) goes below it, so that it survives
    the loss of an executor.  The folder is read from the session.  Only a
    local-mode session without one (a test or a laptop run) gets a fresh
    temporary folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabscope-checkpoints-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or pass explicit output paths)"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared folder for one job's outputs."""
    return "/".join([shared_dir(spark), "tabscope", *parts])


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return job_dir(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def sql_literal(value) -> str:
    """A Python value as a Spark SQL literal."""
    import datetime as dt
    import decimal
    import math

    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L" if abs(value) >= 2 ** 31 else str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(value):
            return "CAST('%sInfinity' AS DOUBLE)" % ("-" if value < 0 else "")
        return repr(value) + "D"
    if isinstance(value, decimal.Decimal):
        return f"{value}BD"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'" if value.tzinfo is None \
            else f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def local_frame(spark: SparkSession, rows, schema) -> "DataFrame":
    """A small literal table built on the JVM side from one SQL statement.

    ``createDataFrame`` on Python lists goes through a Python RDD and starts
    Python workers, and building literal Columns costs a JVM round trip per
    value; metadata tables (one row per check, column or table) are instead
    sent as one ``VALUES`` statement, which Spark plans as a local relation.
    """
    from pyspark.sql import types as T

    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f"c{i}" for i in range(len(st.fields))]
    select = ", ".join(f"CAST({n} AS {f.dataType.simpleString()}) AS `{f.name}`"
                       for n, f in zip(names, st.fields))
    if not rows:
        nulls = ", ".join("NULL" for _ in names)
        return spark.sql(f"SELECT {select} FROM VALUES ({nulls}) AS t({', '.join(names)}) "
                         f"WHERE FALSE")
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT {select} FROM VALUES {values} AS t({', '.join(names)})")
