"""Type categories, widths and column references.

Every profiling and checking decision branches on a column's *category*,
derived from its Spark ``DataType``:

numeric   tinyint, smallint, int, bigint, decimal, float, double
text      string (char / varchar read as string)
date      date
datetime  timestamp, timestamp_ntz
time      day-time and year-month intervals
boolean   boolean
binary    binary
other     array, map, struct, variant and anything else
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
TEXT = "text"
DATE = "date"
DATETIME = "datetime"
TIME = "time"
BOOLEAN = "boolean"
BINARY = "binary"
OTHER = "other"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def category(dt: T.DataType) -> str:
    if isinstance(dt, INTEGRAL_TYPES + FLOATING_TYPES + (T.DecimalType,)):
        return NUMERIC
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return TEXT
    if isinstance(dt, T.DateType):
        return DATE
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return DATETIME
    if isinstance(dt, (T.DayTimeIntervalType, T.YearMonthIntervalType)):
        return TIME
    if isinstance(dt, T.BooleanType):
        return BOOLEAN
    if isinstance(dt, T.BinaryType):
        return BINARY
    return OTHER


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING_TYPES)


def is_exact_number(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES + (T.DecimalType,))


def type_string(dt: T.DataType) -> str:
    """Spark's simple type string, e.g. ``decimal(18,2)`` or ``array<string>``."""
    return dt.simpleString()


def fixed_width(dt: T.DataType) -> float | None:
    """Stored width in bytes of a fixed-size type; ``None`` for measured types.

    tinyint 1, smallint 2, int 4, bigint 8, decimal(p, s) floor(p / 2) + 1,
    float 4, double 8, date 3, timestamp 8.  Other non-text types weigh 0.
    """
    if isinstance(dt, T.ByteType):
        return 1.0
    if isinstance(dt, T.ShortType):
        return 2.0
    if isinstance(dt, T.IntegerType):
        return 4.0
    if isinstance(dt, T.LongType):
        return 8.0
    if isinstance(dt, T.DecimalType):
        return float(dt.precision // 2 + 1)
    if isinstance(dt, T.FloatType):
        return 4.0
    if isinstance(dt, T.DoubleType):
        return 8.0
    if isinstance(dt, T.DateType):
        return 3.0
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return 8.0
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return None
    return 0.0


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and keywords resolve."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def field_map(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name: f for f in schema.fields}


def as_text(c: Column, dt: T.DataType) -> Column:
    """The value as text: strings unchanged, numbers in plain decimal form."""
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return c
    return c.cast("string")
