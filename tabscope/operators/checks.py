"""Quality checks: definitions, validation and row predicates.

A check is a rule on one column (two for date logic).  Each row-local check
compiles to one boolean Column that is true on a violating row; suites count
them with ``count_if`` in a single aggregate and list offending rows with
``filter``.  The distinct check is not row-local and is answered by the
frequency pass.

A check *passes* when no row violates it; the distinct check passes only when
its distinct count equals the row count, so one NULL fails it.  NULL values
never violate a value check.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions import types as ty
from tabscope.functions.identity import tckn_is_valid
from tabscope.functions.predicates import (
    ALPHANUMERIC_PATTERN,
    ASCII_DIGIT_PATTERN,
    ASCII_LETTER_PATTERN,
    EMAIL_PATTERN,
)
from tabscope.functions.text_dates import (
    DEFAULT_TIMESTAMP_FORMAT,
    date_mask_regex,
    parse_text_date,
    parses_as_timestamp,
)

COMMON_CHECKS = ("null_check", "distinct_check", "letter_check", "number_check")
CHECKS_BY_CATEGORY: dict[str, tuple[str, ...]] = {
    ty.NUMERIC: ("range_check", "allowed_values", "eng_numeric_format",
                 "tr_numeric_format", "positive_value"),
    ty.TEXT: ("length_check", "allowed_values", "eng_numeric_format", "tr_numeric_format",
              "case_consistency", "no_special_chars", "email_format", "regex_pattern",
              "tckn_check", "date_check", "date_format_check", "datetime_check"),
    ty.BOOLEAN: ("allowed_values",),
    ty.DATE: ("future_date", "date_range", "date_logic_check"),
    ty.DATETIME: ("future_date", "date_range", "date_logic_check"),
}
ALL_CHECKS: tuple[str, ...] = tuple(dict.fromkeys(
    COMMON_CHECKS + tuple(c for cs in CHECKS_BY_CATEGORY.values() for c in cs)))

ERROR_PROBLEMS = ("unknown_table", "missing_column", "unknown_check",
                  "wrong_category", "bad_argument")
SKIP_PROBLEMS = ("empty_list",)


def canonical_name(name: str | None) -> str | None:
    """The name if a check has it, else None."""
    return name if name in ALL_CHECKS else None


def applicable_checks(category: str) -> tuple[str, ...]:
    return COMMON_CHECKS + CHECKS_BY_CATEGORY.get(category, ())


@dataclass(frozen=True)
class Check:
    """One rule: a check on a column with its arguments (NULL when unused).

    ``allowed_chars`` gives the special-character check as a set of allowed
    characters (plus space) instead of a pattern; ``negate`` turns the
    pattern check around, so a value violates when the pattern is found.
    """

    check_name: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: str | None = None
    pattern: str | None = None
    case_mode: str | None = None
    strict: bool | None = None
    start_date: _dt.date | None = None
    end_date: _dt.date | None = None
    as_of: _dt.date | _dt.datetime | None = None
    end_column: str | None = None
    date_mask: str | None = None
    ts_format: str | None = None
    allowed_chars: str | None = None
    negate: bool = False
    rule_id: int | None = None
    table_name: str | None = None

    @property
    def name(self) -> str | None:
        return canonical_name(self.check_name)

    def with_table(self, table_name: str) -> "Check":
        return replace(self, table_name=table_name)


def allowed_items(allowed_values: str) -> list[str]:
    """Comma-split, each item trimmed; empty items kept."""
    return [v.strip() for v in allowed_values.split(",")]


@lru_cache(maxsize=256)
def _regex_error_cached(spark_id: int, pattern: str) -> str | None:
    spark = SparkSession.getActiveSession()
    jvm = getattr(spark.sparkContext, "_jvm", None) if spark is not None else None
    try:
        if jvm is not None:
            # the same engine rlike uses, without running a job
            jvm.java.util.regex.Pattern.compile(pattern)
        else:
            spark.range(1).select(F.lit("").rlike(pattern)).collect()
    except Exception as exc:  # PatternSyntaxException from the JVM
        text = str(exc).strip().splitlines()
        return text[0][:300] if text else "invalid regular expression"
    return None


def java_regex_error(spark: SparkSession, pattern: str) -> str | None:
    """The Java regex compile error of a pattern, or None when it is valid."""
    return _regex_error_cached(id(spark), pattern)


def validate(check: Check, schema: T.StructType | None,
             spark: SparkSession | None = None) -> tuple[str | None, str | None]:
    """First problem of a check against a table schema, with a message.

    Problems, in order: unknown_table, missing_column, unknown_check,
    wrong_category, bad_argument, empty_list.  ``(None, None)`` means the
    check can run.
    """
    if schema is None:
        return "unknown_table", f"table {check.table_name!r} not found"
    fields = ty.field_map(schema)
    name = check.name
    if check.column not in fields:
        return "missing_column", f"column {check.column!r} not found"
    if name == "date_logic_check" and (check.end_column is None
                                       or check.end_column not in fields):
        return "missing_column", f"end column {check.end_column!r} not found"
    if name is None:
        return "unknown_check", f"unknown check {check.check_name!r}"
    cat = ty.category(fields[check.column].dataType)
    if name not in applicable_checks(cat):
        return "wrong_category", f"{name} does not apply to a {cat} column"
    if name == "date_logic_check":
        end_cat = ty.category(fields[check.end_column].dataType)
        if end_cat not in (ty.DATE, ty.DATETIME):
            return "wrong_category", f"end column is {end_cat}, not a date"
    problem = _argument_problem(check, name, spark)
    if problem:
        return "bad_argument", problem
    if name == "allowed_values" and not check.allowed_values.strip():
        return "empty_list", "allowed list is empty"
    return None, None


def _argument_problem(check: Check, name: str, spark: SparkSession | None) -> str | None:
    if name in ("range_check", "length_check"):
        if check.min_value is None or check.max_value is None:
            return "missing bound"
        if check.min_value > check.max_value:
            return "min_value above max_value"
    if name in ("regex_pattern", "no_special_chars") and check.pattern is not None:
        if spark is None:
            spark = SparkSession.getActiveSession()
        err = java_regex_error(spark, check.pattern)
        if err:
            return f"invalid pattern: {err}"
    if name == "case_consistency" and check.case_mode not in ("upper", "lower"):
        return f"case_mode must be upper or lower, not {check.case_mode!r}"
    if name == "date_range":
        if check.start_date is None or check.end_date is None:
            return "missing date bound"
        if check.start_date > check.end_date:
            return "start_date after end_date"
    if name == "date_format_check" and not check.date_mask:
        return "missing date_mask"
    if name == "allowed_values" and check.allowed_values is None:
        return "missing allowed_values"
    return None


def _as_column_type(value, dt: T.DataType) -> Column:
    """A date or timestamp bound as a literal of the column's own type.

    Days become their midnight (00:00:00) in the column's type, so a
    timestamp at noon on the end day lies after it.
    """
    lit = F.lit(value)
    if isinstance(value, _dt.datetime):
        lit = F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f"))
    return lit.cast(dt)


def violation(check: Check, schema: T.StructType) -> Column:
    """Boolean column, true on rows that violate a validated row-local check.

    The expression refers to columns by name, so one built for a schema is
    reused for every DataFrame of that schema (a suite's counts and its
    previews share it).
    """
    return _violation_cached(check, schema.json())


@lru_cache(maxsize=4096)
def _violation_cached(check: Check, schema_json: str) -> Column:
    schema = T.StructType.fromJson(json.loads(schema_json))
    fields = ty.field_map(schema)
    dt = fields[check.column].dataType
    c = ty.col(check.column)
    name = check.name
    pred = _predicate(check, name, c, dt, fields)
    if name == "null_check":
        return pred
    return c.isNotNull() & F.coalesce(pred, F.lit(False))


def _predicate(check: Check, name: str, c: Column, dt: T.DataType, fields) -> Column:
    text = ty.as_text(c, dt)
    if name == "null_check":
        return c.isNull()
    if name == "letter_check":
        if ty.is_exact_number(dt):
            return F.lit(False)
        if ty.is_floating(dt):
            return F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
        return text.rlike(ASCII_LETTER_PATTERN)
    if name == "number_check":
        return text.rlike(ASCII_DIGIT_PATTERN)
    if name == "eng_numeric_format":
        return text.contains(",")
    if name == "tr_numeric_format":
        return ~text.contains(",")
    if name == "range_check":
        return (c < F.lit(float(check.min_value))) | (c > F.lit(float(check.max_value)))
    if name == "length_check":
        n = F.char_length(c)
        return (n < F.lit(float(check.min_value))) | (n > F.lit(float(check.max_value)))
    if name == "allowed_values":
        return ~_in_allowed(c, dt, check.allowed_values)
    if name == "case_consistency":
        mapped = F.upper(c) if check.case_mode == "upper" else F.lower(c)
        return c != mapped
    if name == "future_date":
        as_of = check.as_of if check.as_of is not None else None
        bound = F.current_date().cast(dt) if as_of is None else _as_column_type(as_of, dt)
        return c > bound
    if name == "date_range":
        return (c < _as_column_type(check.start_date, dt)) | (c > _as_column_type(check.end_date, dt))
    if name == "no_special_chars":
        if check.allowed_chars is not None:
            chars = "".join("\\" + ch if ch in "\\[]^-&" else ch for ch in check.allowed_chars)
            return ~c.rlike(r"\A[" + chars + r" ]+\z")
        return ~c.rlike(check.pattern if check.pattern is not None else ALPHANUMERIC_PATTERN)
    if name == "email_format":
        return ~(c.contains("@") & c.rlike(EMAIL_PATTERN))
    if name == "regex_pattern":
        found = c.rlike(check.pattern if check.pattern is not None else "")
        return found if check.negate else ~found
    if name == "positive_value":
        return (c <= F.lit(0)) if check.strict else (c < F.lit(0))
    if name == "tckn_check":
        return ~tckn_is_valid(c)
    if name == "date_check":
        return parse_text_date(c).isNull()
    if name == "date_format_check":
        return ~c.rlike(date_mask_regex(check.date_mask))
    if name == "datetime_check":
        return ~parses_as_timestamp(c, check.ts_format or DEFAULT_TIMESTAMP_FORMAT)
    if name == "date_logic_check":
        end = ty.col(check.end_column)
        return end.isNotNull() & (c >= end)
    raise ValueError(f"no row predicate for {name}")


def _in_allowed(c: Column, dt: T.DataType, allowed_values: str) -> Column:
    """Exact membership; list items are read as literals of the column's type.

    Items that are not valid values of that type match nothing.
    """
    items = allowed_items(allowed_values)
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return c.isin(items)
    typed = [F.lit(v).try_cast(dt) for v in items]
    return F.coalesce(F.array_contains(F.array(*typed), c), F.lit(False)) if typed \
        else F.lit(False)


def conforming(check: Check, schema: T.StructType) -> Column:
    """Rows whose value is in the allowed list (allowed_values only)."""
    dt = ty.field_map(schema)[check.column].dataType
    c = ty.col(check.column)
    return c.isNotNull() & F.coalesce(_in_allowed(c, dt, check.allowed_values), F.lit(False))
