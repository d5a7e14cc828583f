"""Hand-made edge-case table shared by the tests.

All names, e-mail addresses and identity numbers are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

PEOPLE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("tckn", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("amount_text", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("ts_text", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
])


def _ts(s):
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


PEOPLE_ROWS = [
    (1, "ALICE", "a@example.com", "10000000146", 10.0, "1.5", "A", "31.01.2024",
     "2024-01-31 10:00:00", _ts("2024-01-01 00:00:00"), _ts("2024-01-02 00:00:00")),
    (2, "bob", "b.c+d@example.org", "12345678950", 0.0, "1,5", "B", "2024-01-31",
     "2024-02-30 10:00:00", _ts("2024-01-31 00:00:00"), _ts("2024-01-31 00:00:00")),
    (3, "Cem3", "no-at.example.com", "19090909018", -5.0, "1,234.56", "a", "01/02/2024",
     "2024-01-31", _ts("2024-01-31 12:00:00"), _ts("2024-01-30 00:00:00")),
    (4, None, "x@y", "10000000147", 100.0, "42", None, "13/01/2024", None, None,
     _ts("2024-01-01 00:00:00")),
    (5, "", None, "01234567890", 100.5, "abc", "A", "31.02.2024", "junk",
     _ts("2023-12-31 00:00:00"), None),
    (6, "A B!", "a b@example.com", "1234", None, None, "C", "31-01-2024",
     "2024-02-29 23:59:59", _ts("2030-01-01 00:00:00"), _ts("2030-01-02 00:00:00")),
    (7, "ALICE", "a@example.c", "1000000014x", 10.0, "-7", "B", "2024.01.31",
     "2024-01-31 25:00:00", _ts("2024-01-15 00:00:00"), _ts("2024-01-16 00:00:00")),
    (8, "ÇĞÖ", "", None, 50.0, "", "A", None, None, None, None),
]


def people(spark):
    return spark.createDataFrame(PEOPLE_ROWS, PEOPLE_SCHEMA)
