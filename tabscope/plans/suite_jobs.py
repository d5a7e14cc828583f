"""The quality suite of the bank source: rules from ``check_rules``.

Rules are validated against the stored schemas before any data is scanned;
a rule that cannot run reports ERROR (or SKIPPED for an empty allowed list)
and never stops the others.  Each table is scanned once for all its
row-local rules and once more when it has distinct rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import checks as ck
from tabscope.operators import profile as pf
from tabscope.operators.suite import duplicate_rows as duplicate_rows_of
from tabscope.operators.suite import failing_rows_tagged, run_checks, violation_preview
from tabscope.operators.suite import violating_rows as violating_rows_of
from tabscope.plans.bank import PREVIEW_KEYS, bank_source, load_rules, read
from tabscope.plans.report_jobs import default_output
from tabscope.session import local_frame
from tabscope.sources.tables import CatalogSource, Source, write_report

SUITE_COLUMNS = ("rule_id", "table_name", "column_name", "check_name", "total_rows",
                 "violation_count", "violation_pct", "status", "distinct_count", "distinct_pct",
                 "observed_min", "observed_max", "observed_range", "conforming_count", "message")


def validate_check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule (enabled or not) against the schemas: OK, SKIPPED or ERROR and why."""
    schemas = bank_source(source_dir).schemas(spark)
    rows = []
    for rule in load_rules(spark, source_dir, enabled_only=False):
        problem, _ = ck.validate(rule, schemas.get(rule.table_name), spark)
        status = "OK" if problem is None else ("SKIPPED" if problem in ck.SKIP_PROBLEMS
                                               else "ERROR")
        rows.append((rule.rule_id, status, problem))
    return local_frame(spark, rows, "rule_id int, status string, problem string")


def run_suite(spark: SparkSession, source: Source | CatalogSource, rules: Sequence[ck.Check],
              output_dir: str) -> DataFrame:
    """Run rules on the tables of any source; write the results and previews of failures.

    Each rule names its table.  Results go to ``<output>/results`` (replaced on every
    run) and up to ten offending rows per failed rule, by the table's key, to
    ``<output>/previews``.  Only tables with a failed rule are read again for the
    previews.  Returns the results as written.
    """
    present = set(source.discover(spark))
    by_table: dict[str, list[ck.Check]] = {}
    for r in rules:
        by_table.setdefault(r.table_name, []).append(r)
    tables = {t: source.read(spark, t) for t in by_table if t in present}
    parts = [run_checks(tables.get(t), own, spark=spark).select(*SUITE_COLUMNS) for t, own in by_table.items()]
    results = write_report(reduce(DataFrame.unionByName, parts), f"{output_dir}/results")
    failed = {r.rule_id for r in results.filter("status = 'FAIL'").select("rule_id").collect()}
    previews = []
    for table, df in tables.items():
        table_rules = [r for r in by_table[table] if r.rule_id in failed]
        if table_rules:
            key = PREVIEW_KEYS.get(table, df.columns[0])
            previews.append(violation_preview(df, table_rules, key).select(
                "rule_id", F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"),
                "check_name", "column_name", "value"))
    if previews:
        write_report(reduce(DataFrame.unionByName, previews), f"{output_dir}/previews")
    return results


def quality_suite_run(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Run every enabled rule of ``check_rules`` against its bank table."""
    out = output_dir or default_output(spark, "quality_suite_run", source_dir)
    return run_suite(spark, bank_source(source_dir), load_rules(spark, source_dir), out)


#: Rules for the order, event and text tables that may lie beside the bank's.
SHOP_RULES = [replace(rule, rule_id=number, table_name=table) for number, (table, rule) in enumerate([
    ("orders", ck.Check("distinct_check", "o_orderkey")),
    ("orders", ck.Check("null_check", "o_custkey")),
    ("orders", ck.Check("date_range", "o_orderdate", start_date=dt.date(1995, 1, 1), end_date=dt.date(2000, 12, 31))),
    ("customer", ck.Check("positive_value", "c_acctbal", strict=False)),
    ("customer", ck.Check("case_consistency", "c_mktsegment", case_mode="upper")),
    ("lineitem", ck.Check("future_date", "l_shipdate", as_of=dt.date(2001, 1, 1))),
    ("events", ck.Check("allowed_values", "event_type", allowed_values="click,view,purchase,signup")),
    ("documents", ck.Check("distinct_check", "text")),
    ("documents", ck.Check("length_check", "lang", min_value=2.0, max_value=2.0)),
    ("pages", ck.Check("regex_pattern", "url", pattern="^https://")),
    ("embeddings", ck.Check("null_check", "embedding")),
    ("embeddings", ck.Check("range_check", "embedding", min_value=0.0, max_value=1.0)),
    ("invoices", ck.Check("null_check", "total")),
], 1)]


def source_suite_run(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     rules: Sequence[ck.Check] = tuple(SHOP_RULES)) -> DataFrame:
    """Run one suite across any tables of the folder; rules that cannot run report why."""
    out = output_dir or default_output(spark, "source_suite_run", source_dir)
    return run_suite(spark, Source(source_dir), rules, out)


def run_persons_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """A suite on the customer register, errors included, in one go."""
    suite = [
        ck.Check("null_check", "national_id"),
        ck.Check("distinct_check", "national_id"),
        ck.Check("tckn_check", "national_id"),
        ck.Check("email_format", "email"),
        ck.Check("allowed_values", "gender", allowed_values="E, K"),
        ck.Check("range_check", "risk_score", min_value=0.0, max_value=100.0),
        ck.Check("date_check", "birth_date_text"),
        ck.Check("case_consistency", "first_name", case_mode="upper"),
        ck.Check("range_check", "is_employee", min_value=0.0, max_value=1.0),
        ck.Check("null_check", "nickname"),
    ]
    return run_checks(read(spark, source_dir, "persons"), suite, table_name="persons").select(
        *[c for c in SUITE_COLUMNS if c not in ("rule_id", "table_name")])


def invalid_identity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole persons rows whose identity number is present but invalid."""
    return violating_rows_of(read(spark, source_dir, "persons"),
                             ck.Check("tckn_check", "national_id"))


def shared_identity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole persons rows whose identity number is shared with another row."""
    return duplicate_rows_of(read(spark, source_dir, "persons"), "national_id")


def persons_violation_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten offending persons per failed rule, smallest person_id first."""
    rules = load_rules(spark, source_dir, table="persons")
    return violation_preview(read(spark, source_dir, "persons"), rules, "person_id")


def quarantine_violations(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Every transfer row failing an enabled rule, tagged with the rule, written.

    One scan tags each row with the rules it breaks (distinct rules add the
    rows sharing a transfer_id).  The quarantine table is partitioned by
    rule_id and replaced on every run.
    """
    out = output_dir or default_output(spark, "quarantine_violations", source_dir)
    transfers = read(spark, source_dir, "transfers")
    rules = load_rules(spark, source_dir, table="transfers")
    tagged = failing_rows_tagged(transfers, rules)
    written = write_report(tagged, f"{out}/quarantine", partition_by=["rule_id"])
    return written.select("rule_id", *transfers.columns)


def profile_and_check_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One health row per account column: profile counts and rule outcomes."""
    accounts = read(spark, source_dir, "accounts")
    rules = load_rules(spark, source_dir, table="accounts")
    results = run_checks(accounts, rules, table_name="accounts", spark=spark)
    outcome = results.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("rules_run"),
        F.count_if(F.col("status") == "FAIL").cast("int").alias("rules_failed"),
        F.count_if(F.col("status") == "ERROR").cast("int").alias("rules_error"),
        F.count_if(F.col("status") == "SKIPPED").cast("int").alias("rules_skipped"))
    nulls = pf.wide_pass(accounts, groups=("nulls",)).select(
        "ordinal_position", "column_name", "row_count", "null_count")
    distinct = pf.distinct_counts(accounts).select("column_name", "distinct_count")
    zero = F.lit(0).cast("int")
    return (nulls.join(distinct, "column_name", "left").join(outcome, "column_name", "left")
            .select("column_name", "row_count", "null_count",
                    F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("rules_run", "rules_failed", "rules_error", "rules_skipped")]))
