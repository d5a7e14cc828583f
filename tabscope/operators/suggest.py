"""Proposing quality rules for tables from their own data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions import types as ty
from tabscope.operators.checks import Check
from tabscope.operators.frequencies import (
    COUNT,
    DIGEST_BYTES,
    IS_NULL,
    columns_at_once,
    distinct_summary,
    value_frequencies,
)
from tabscope.operators.suite import row_local_aggregates

#: Row-local checks that are tried on the columns of a category, besides null_check and distinct_check.
TRIED = {
    ty.NUMERIC: ("positive_value",),
    ty.TEXT: ("email_format", "tckn_check", "date_check", "datetime_check"),
}

#: Checks counted by one aggregate. Spark compiles an aggregate to one method, and Java only interprets very long
#: methods, so that many checks at once take several times as long as a few at a time.
CHECKS_AT_ONCE = 5


def _candidates(df: DataFrame) -> list[Check]:
    return [Check(name, f.name, strict=False if name == "positive_value" else None) for f in df.schema.fields
            for name in ("null_check", *TRIED.get(ty.category(f.dataType), ()))]


def _figures(table: str, df: DataFrame, rows: int, min_share: int) -> DataFrame:
    """Violations of every candidate, repeated rows of every column and frequent texts, in one frame."""
    checks = list(enumerate(_candidates(df)))
    empty = F.lit(None).cast("string")
    columns = [f.name for f in df.schema.fields if ty.category(f.dataType) == ty.TEXT]
    row = lambda idx, value, n: F.struct(F.lit(idx).alias("idx"), value.alias("value"), F.col(n).alias("n"))
    often = (F.col("column_name").isin(columns) & ~F.col(IS_NULL)
             & (F.col(COUNT) >= 2) & (F.col(COUNT) * 100 >= min_share * rows))
    parts = []
    for some in columns_at_once(df, df.columns):
        freq = value_frequencies(df, some, compare_only=True)
        text = next((F.col(s) for s, t in freq.slot_types.items() if ty.category(t) == ty.TEXT), empty)
        # at most 100 / min_share values of each text column
        summary = distinct_summary(freq, F.collect_list(F.when(often, row(-2, text, COUNT))).alias("often"))
        parts.append(summary.select("column_name", F.inline(F.concat("often", F.array(row(-1, empty, "repeated_rows")))))
                     .select("idx", "column_name", "value", "n"))
    for i in range(0, len(checks), CHECKS_AT_ONCE):
        aggs, structs = row_local_aggregates(df.schema, checks[i:i + CHECKS_AT_ONCE], [])
        parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))).select("idx", empty, empty, "violations"))
    return reduce(DataFrame.unionAll, parts).toDF("idx", "column_name", "value", "n").withColumn("table_name", F.lit(table))


def _long_texts(df: DataFrame, digests: dict[str, set[str]]) -> dict[tuple[str, str], str]:
    """The texts behind the digests of frequent long texts: ``(column, digest)`` to text."""
    own = [F.when((F.octet_length(c) >= DIGEST_BYTES) & digest.isin(list(found)),
                  F.struct(F.lit(name).alias("column_name"), digest.alias("digest"), c.alias("text")))
           for name, found in digests.items() for c in [ty.col(name)] for digest in [F.sha2(c.cast("binary"), 256)]]
    rows = (df.select(F.explode(F.array_compact(F.array(*own))).alias("found")).select("found.*")
            .groupBy("column_name", "digest").agg(F.first("text").alias("text")))
    return {(r.column_name, r.digest): r.text for r in rows.collect()}


def _can_be_listed(value: str) -> bool:
    """Whether a comma-separated list can hold the value: it is read back split and trimmed."""
    return bool(value.strip()) and value == value.strip() and "," not in value


def suggest_rules(tables: Mapping[str, DataFrame], max_violations: int = 5, min_share: int = 1) -> DataFrame:
    """Checks that nearly all rows of a column pass, as rules to start a suite with.

    Tried are null_check and distinct_check on every column, positive_value on numbers, and
    email_format, tckn_check, date_check, datetime_check and allowed_values on texts.
    A check is proposed if the column has a value and at most ``max_violations`` percent of
    its non-NULL rows (null_check: of all rows) violate it.  ``allowed_values`` lists the
    texts that each fill two rows and ``min_share`` percent of all rows, in code point
    order; blank texts and those that a comma list cannot hold are left out.  Running
    a proposed rule gives the violations reported here.

    Each table takes an aggregate for every few row-local checks and one frequency pass; all
    tables run in one job.  Only figures and frequent texts reach Spark's driver: a few
    rows for each column.
    """
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.getActiveSession()
    sizes = {}
    if tables:
        counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n")) for name, df in tables.items()]
        sizes = {r.table_name: r.n for r in reduce(DataFrame.unionAll, counts).collect()}
    filled = {name: df for name, df in tables.items() if sizes[name]}
    figures: dict[str, list] = {name: [] for name in filled}
    if filled:
        parts = [_figures(name, df, sizes[name], min_share) for name, df in filled.items()]
        for r in reduce(DataFrame.unionAll, parts).collect():
            figures[r.table_name].append(r)

    rules = []
    for table, df in filled.items():
        rows, checks = sizes[table], _candidates(df)
        found = [(checks[r.idx].column, checks[r.idx].check_name, None, r.n) for r in figures[table] if r.idx >= 0]
        found += [(r.column_name, "distinct_check", None, r.n) for r in figures[table] if r.idx == -1]
        values = {column: rows - n for column, check, _, n in found if check == "null_check"}
        frequent: dict[str, dict[str, int]] = {}
        for r in figures[table]:
            if r.idx == -2:
                frequent.setdefault(r.column_name, {})[r.value] = r.n
        long = {c: own for c, texts in frequent.items() for own in [{t for t in texts if len(t) == DIGEST_BYTES}] if own}
        texts_of = _long_texts(df, long) if long else {}
        for column, texts in frequent.items():
            texts = {texts_of.get((column, t), t): n for t, n in texts.items()}
            listed = sorted(filter(_can_be_listed, texts))
            if listed:
                found.append((column, "allowed_values", ",".join(listed), values[column] - sum(texts[t] for t in listed)))
        rules += [(table, column, check, allowed, rows, n) for column, check, allowed, n in found if values[column]
                  and 100 * n <= max_violations * (rows if check == "null_check" else values[column])]
    columns = list(zip(*rules)) or [()] * 6
    types = {"table_name": pa.string(), "column_name": pa.string(), "check_name": pa.string(),
             "allowed_values": pa.string(), "total_rows": pa.int64(), "violation_count": pa.int64()}
    return spark.createDataFrame(pa.table({n: pa.array(c, t) for c, (n, t) in zip(columns, types.items())}))
