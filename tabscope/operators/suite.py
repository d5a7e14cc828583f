"""Running suites of checks, and listing the rows that fail them.

``run_checks`` evaluates any number of checks on one table with at most two
scans: one aggregate holds every row-local check (``count_if`` per check plus
the observed extremes), and one frequency pass answers all distinct checks.
Checks that cannot run (missing column, wrong category, bad argument) get
status ERROR without stopping the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions import types as ty
from tabscope.operators import checks as ck
from tabscope.operators.frequencies import distinct_summary, value_frequencies
from tabscope.session import local_frame

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("violation_count", T.LongType()),
    T.StructField("violation_pct", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("distinct_pct", T.DoubleType()),
    T.StructField("observed_min", T.DoubleType()),
    T.StructField("observed_max", T.DoubleType()),
    T.StructField("observed_range", T.DoubleType()),
    T.StructField("conforming_count", T.LongType()),
    T.StructField("message", T.StringType()),
])

_META_SCHEMA = T.StructType([
    T.StructField("idx", T.IntegerType()),
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("canon", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("message", T.StringType()),
])

_PART_SCHEMA = T.StructType([
    T.StructField("idx", T.IntegerType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("violations", T.LongType()),
    T.StructField("non_null", T.LongType()),
    T.StructField("obs_min", T.DoubleType()),
    T.StructField("obs_max", T.DoubleType()),
    T.StructField("conforming", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
])


def pct(count: Column, total: Column) -> Column:
    """100 * count / total, NULL for an empty table or a NULL count."""
    return F.when(total > 0, F.lit(100.0) * count.cast("double") / total.cast("double"))


def bind(checks: Sequence[ck.Check], schema: T.StructType | None,
         spark: SparkSession | None = None) -> list[tuple[ck.Check, str | None, str | None]]:
    return [(c, *ck.validate(c, schema, spark)) for c in checks]


def plan_checks(spark: SparkSession, checks: Sequence[ck.Check],
                schema: T.StructType | None):
    """Validate checks and sort them by how they are answered.

    Returns ``(meta, row_local, distinct, skipped)``: a small metadata frame
    (one row per check, keyed by its position ``idx``), the row-local checks,
    the distinct checks and the positions of skipped checks.
    """
    bound = bind(checks, schema, spark)
    meta_rows, row_local, distinct, skipped = [], [], [], []
    for i, (c, problem, message) in enumerate(bound):
        if problem in ck.ERROR_PROBLEMS:
            kind = "error"
        elif problem in ck.SKIP_PROBLEMS:
            kind = "skipped"
            skipped.append(i)
        elif c.name == "distinct_check":
            kind = "distinct"
            distinct.append((i, c))
        else:
            kind = "row"
            row_local.append((i, c))
        meta_rows.append((i, c.rule_id, c.table_name, c.column, c.check_name, kind,
                          c.name, problem, message))
    return local_frame(spark, meta_rows, _META_SCHEMA), row_local, distinct, skipped


def run_checks(df: DataFrame | None, checks: Sequence[ck.Check],
               table_name: str | None = None, spark: SparkSession | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """One result row per check, in the columns of ``RESULT_SCHEMA``.

    ``df`` may be None for a table that does not exist; every check then
    reports ``unknown_table``.
    """
    spark = spark or (df.sparkSession if df is not None else SparkSession.getActiveSession())
    schema = schema if schema is not None else (df.schema if df is not None else None)
    checks = [c if c.table_name or table_name is None else c.with_table(table_name)
              for c in checks]
    meta, row_local, distinct, skipped = plan_checks(spark, checks, schema)

    parts: list[DataFrame] = []
    if df is not None and (row_local or skipped):
        parts.append(_row_local_part(df, schema, row_local, skipped))
    if df is not None and distinct:
        parts.append(_distinct_part(df, distinct))
    return assemble_results(meta, parts)


def assemble_results(meta: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Join per-check figures (``_PART_SCHEMA`` rows) to the check metadata."""
    if parts:
        results = parts[0]
        for p in parts[1:]:
            results = results.unionByName(p)
    else:
        results = local_frame(meta.sparkSession, [], _PART_SCHEMA)
    r = meta.join(results, "idx", "left")
    # a handful of rows: sort them in one task instead of range-partitioning
    return _finish(r).coalesce(1).sortWithinPartitions("idx").drop("idx")


def row_local_aggregates(schema: T.StructType, row_local: list[tuple[int, ck.Check]],
                         skipped: list[int]) -> tuple[list[Column], list[Column]]:
    """Aggregate expressions for all row-local checks, and their reshaping.

    The aggregates run in one ``agg`` (batch or streaming); the structs turn
    its single row into one ``_PART_SCHEMA`` row per check via ``inline``.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("total_rows")]
    structs = []
    for i, c in row_local:
        aggs.append(F.count_if(ck.violation(c, schema)).alias(f"v{i}"))
        nn = F.lit(None).cast("bigint")
        lo = hi = F.lit(None).cast("double")
        conf = F.lit(None).cast("bigint")
        if c.name in ("range_check", "length_check"):
            x = ty.col(c.column)
            if c.name == "length_check":
                x = F.char_length(x)
            aggs += [F.count(x).alias(f"nn{i}"),
                     F.min(x).cast("double").alias(f"lo{i}"),
                     F.max(x).cast("double").alias(f"hi{i}")]
            nn, lo, hi = F.col(f"nn{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        if c.name == "allowed_values":
            aggs.append(F.count_if(ck.conforming(c, schema)).alias(f"cf{i}"))
            conf = F.col(f"cf{i}")
        structs.append(F.struct(
            F.lit(i).alias("idx"), F.col("total_rows").cast("bigint").alias("total_rows"),
            F.col(f"v{i}").cast("bigint").alias("violations"), nn.cast("bigint").alias("non_null"),
            lo.alias("obs_min"), hi.alias("obs_max"), conf.cast("bigint").alias("conforming"),
            F.lit(None).cast("bigint").alias("distinct_count")))
    for i in skipped:
        structs.append(F.struct(
            F.lit(i).alias("idx"), F.col("total_rows").cast("bigint").alias("total_rows"),
            *[F.lit(None).cast(t).alias(n) for n, t in (
                ("violations", "bigint"), ("non_null", "bigint"), ("obs_min", "double"),
                ("obs_max", "double"), ("conforming", "bigint"), ("distinct_count", "bigint"))]))
    return aggs, structs


def merge_row_aggregates(parts: DataFrame) -> DataFrame:
    """One row for the whole table from the aggregates of its parts, one row each."""
    merge = {"lo": F.min, "hi": F.max}
    return parts.agg(*[merge.get(c[:2], F.sum)(c).alias(c) for c in parts.columns])


def _row_local_part(df: DataFrame, schema: T.StructType,
                    row_local: list[tuple[int, ck.Check]], skipped: list[int]) -> DataFrame:
    aggs, structs = row_local_aggregates(schema, row_local, skipped)
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def _distinct_part(df: DataFrame, distinct: list[tuple[int, ck.Check]]) -> DataFrame:
    spark = df.sparkSession
    columns = list(dict.fromkeys(c.column for _, c in distinct))
    summary = distinct_summary(value_frequencies(df, columns, compare_only=True))
    mapping = local_frame(spark, [(i, c.column) for i, c in distinct],
                                    "idx int, column_name string")
    return mapping.join(summary, "column_name").select(
        "idx", F.col("row_count").alias("total_rows"),
        F.col("repeated_rows").alias("violations"),
        F.lit(None).cast("bigint").alias("non_null"),
        F.lit(None).cast("double").alias("obs_min"),
        F.lit(None).cast("double").alias("obs_max"),
        F.lit(None).cast("bigint").alias("conforming"),
        F.col("distinct_count"))


def _finish(r: DataFrame) -> DataFrame:
    kind = F.col("kind")
    canon = F.col("canon")
    is_error = kind == "error"
    is_range = F.coalesce(canon.isin("range_check", "length_check"), F.lit(False))
    empty = is_range & (F.col("non_null") == 0)
    skipped = (kind == "skipped") | empty
    # an empty table gives the frequency pass no rows: its distinct figures are 0
    is_distinct = kind == "distinct"
    r = r.withColumns({
        name: F.when(is_distinct, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
        .otherwise(F.col(name))
        for name in ("total_rows", "violations", "distinct_count")})
    violations = F.when(is_error | skipped, F.lit(None).cast("bigint")).otherwise(F.col("violations"))
    total = F.when(is_error, F.lit(None).cast("bigint")).otherwise(F.col("total_rows"))
    distinct_ok = F.col("distinct_count") == F.col("total_rows")
    status = (F.when(is_error, "ERROR").when(skipped, "SKIPPED")
              .when(kind == "distinct", F.when(distinct_ok, "PASS").otherwise("FAIL"))
              .when(F.col("violations") == 0, "PASS").otherwise("FAIL"))
    obs_ok = ~(is_error | skipped)
    obs_min = F.when(obs_ok & is_range, F.col("obs_min"))
    obs_max = F.when(obs_ok & is_range, F.col("obs_max"))
    message = F.coalesce(F.col("message"), F.when(empty, F.lit("no non-NULL value")))
    return r.select(
        "idx", "rule_id", "table_name", "column_name", "check_name",
        total.alias("total_rows"), violations.alias("violation_count"),
        pct(violations, total).alias("violation_pct"), status.alias("status"),
        F.col("distinct_count"),
        F.when(kind == "distinct", pct(F.col("distinct_count"), F.col("total_rows")))
        .alias("distinct_pct"),
        obs_min.alias("observed_min"), obs_max.alias("observed_max"),
        F.when(canon == "range_check", obs_max - obs_min).alias("observed_range"),
        F.when(obs_ok, F.col("conforming")).alias("conforming_count"),
        message.alias("message"))


def violating_rows(df: DataFrame, check: ck.Check) -> DataFrame:
    """Whole rows that fail one check, unchanged; no limit.

    For the distinct check these are the rows of ``duplicate_rows``.
    """
    problem, message = ck.validate(check, df.schema, df.sparkSession)
    if problem:
        raise ValueError(f"{check.check_name} on {check.column}: {problem}: {message}")
    if check.name == "distinct_check":
        return duplicate_rows(df, check.column)
    return df.filter(ck.violation(check, df.schema))


def duplicate_rows(df: DataFrame, column: str, salt: int | None = None) -> DataFrame:
    """Every row whose non-NULL value occurs in two or more rows, all copies.

    The repeated keys are found by an aggregate (partial counts before the
    shuffle) and the rows by a left-semi join, so a hot value never has to
    fit in one window partition.  The keys are dealt out anew before the join:
    were they still partitioned by key, the join would take that over, and
    adaptive execution splits only partitions that the join itself asked for.
    ``salt`` spreads every key's rows over that many join partitions explicitly
    (the repeated keys are copied once per salt value), for sessions without
    skew handling.
    """
    c = ty.col(column)
    repeated = (df.filter(c.isNotNull()).groupBy(c.alias("_key"))
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_key"))
    if not salt or salt <= 1:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.join(repeated.repartition(parts), c == F.col("_key"), "left_semi")
    row_salt = F.pmod(F.xxhash64(*[ty.col(n) for n in df.columns]), F.lit(salt))
    salted = df.withColumn("_salt", row_salt)
    keys = repeated.withColumn("_key_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                 F.lit(salt - 1).cast("long"))))
    return (salted.join(keys, (c == F.col("_key")) & (F.col("_salt") == F.col("_key_salt")),
                        "left_semi")
            .drop("_salt"))


def failing_rows_tagged(df: DataFrame, checks: Sequence[ck.Check],
                        columns: Iterable[str] | None = None) -> DataFrame:
    """``(rule_id, <columns>)`` for every (row, check) pair that fails.

    All row-local checks share one scan: each row carries the ids of the
    checks it breaks and is exploded once per id.  Distinct checks add the
    rows of ``duplicate_rows``.  Checks that cannot run add nothing.
    """
    schema = df.schema
    cols = list(columns) if columns is not None else [f.name for f in schema.fields]
    row_local, distinct = [], []
    for i, c in enumerate(checks):
        problem, _ = ck.validate(c, schema, df.sparkSession)
        if problem:
            continue
        rid = c.rule_id if c.rule_id is not None else i
        (distinct if c.name == "distinct_check" else row_local).append((rid, c))
    out_cols = [ty.col(c) for c in cols]
    parts: list[DataFrame] = []
    if row_local:
        ids = F.array(*[F.when(ck.violation(c, schema), F.lit(rid)) for rid, c in row_local])
        # explode emits nothing for a row that breaks no check, so no filter is needed
        # (a filter on the array would evaluate every predicate twice)
        parts.append(df.select(
            F.explode(F.filter(ids, lambda x: x.isNotNull()).cast("array<int>")).alias("rule_id"),
            *out_cols))
    for rid, c in distinct:
        parts.append(duplicate_rows(df, c.column).select(
            F.lit(rid).cast("int").alias("rule_id"), *out_cols))
    if not parts:
        return local_frame(df.sparkSession, 
            [], T.StructType([T.StructField("rule_id", T.IntegerType())]
                             + [schema[c] for c in cols]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violation_preview(df: DataFrame, checks: Sequence[ck.Check], key: str,
                      limit: int = 10) -> DataFrame:
    """Up to ``limit`` failing rows per check, those with the smallest keys.

    One row per (rule_id, key): the check, the column and the checked value as
    text.  ``row_number() <= limit`` per rule is applied before the shuffle in
    every partition, so each task ships at most ``limit`` rows per rule.
    """
    by_id = {(c.rule_id if c.rule_id is not None else i): c for i, c in enumerate(checks)}
    names = F.create_map(*[x for rid, c in by_id.items()
                           for x in (F.lit(rid), F.lit(c.check_name))])
    columns = F.create_map(*[x for rid, c in by_id.items()
                             for x in (F.lit(rid), F.lit(c.column))])
    tagged = failing_rows_tagged(df, checks, columns=df.columns)
    value = F.lit(None).cast("string")
    fields = ty.field_map(df.schema)
    for rid, c in by_id.items():
        if c.column in fields:
            value = F.when(F.col("rule_id") == rid,
                           ty.as_text(ty.col(c.column), fields[c.column].dataType)).otherwise(value)
    w = Window.partitionBy("rule_id").orderBy(ty.col(key).asc_nulls_last())
    return (tagged.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= limit)
            .select("rule_id", ty.col(key).alias(key),
                    names[F.col("rule_id")].alias("check_name"),
                    columns[F.col("rule_id")].alias("column_name"),
                    value.alias("value")))
