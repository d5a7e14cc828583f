"""Column checks over the bank source, one job per kind of check.

Every job lists the columns it audits with the check's arguments, runs them
with ``run_checks`` (one scan per table for all row-local checks of the job,
one frequency pass for distinct checks) and returns one row per
``(table_name, column_name)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators.checks import Check
from tabscope.operators.suite import run_checks
from tabscope.plans.bank import read
from tabscope.session import local_frame
from tabscope.sources.tables import read_parquet, table_path

BASE_COLUMNS = ("table_name", "column_name", "total_rows", "violation_count",
                "violation_pct", "status")


def checks_on_tables(spark: SparkSession, source_dir: str,
                     checks: Sequence[tuple[str, Check]]) -> DataFrame:
    """Run ``(table, check)`` pairs, grouped so each table is scanned once."""
    by_table: dict[str, list[Check]] = {}
    for table, check in checks:
        by_table.setdefault(table, []).append(check.with_table(table))
    parts = [run_checks(read(spark, source_dir, t), cs, table_name=t)
             for t, cs in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _job(spark, source_dir, checks, extra=()):
    return checks_on_tables(spark, source_dir, checks).select(*BASE_COLUMNS, *extra)


def run_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in identity and contact columns, and transfers without an account."""
    return _job(spark, source_dir, [
        ("persons", Check("null_check", "national_id")),
        ("persons", Check("null_check", "last_name")),
        ("persons", Check("null_check", "email")),
        ("transfers", Check("null_check", "account_id")),
    ])


def run_distinct_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and identifiers that should be present and unique."""
    return _job(spark, source_dir, [
        ("persons", Check("distinct_check", "person_id")),
        ("persons", Check("distinct_check", "national_id")),
        ("accounts", Check("distinct_check", "iban")),
        ("transfers", Check("distinct_check", "transfer_id")),
    ], ("distinct_count", "distinct_pct"))


def run_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores, incomes and limits within their business ranges."""
    return _job(spark, source_dir, [
        ("persons", Check("range_check", "risk_score", min_value=0.0, max_value=100.0)),
        ("persons", Check("range_check", "monthly_income", min_value=0.0, max_value=1000000.0)),
        ("accounts", Check("range_check", "credit_limit", min_value=0.0, max_value=250000.0)),
    ], ("observed_min", "observed_max", "observed_range"))


def run_length_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixed-length codes and bounded free text."""
    return checks_on_tables(spark, source_dir, [
        ("persons", Check("length_check", "national_id", min_value=11.0, max_value=11.0)),
        ("accounts", Check("length_check", "branch_code", min_value=4.0, max_value=4.0)),
        ("transfers", Check("length_check", "description", min_value=1.0, max_value=200.0)),
    ]).select(*BASE_COLUMNS, F.col("observed_min").cast("int").alias("observed_min"),
              F.col("observed_max").cast("int").alias("observed_max"))


def run_letter_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Letters in numbers: identity numbers, amounts and balances."""
    return _job(spark, source_dir, [
        ("persons", Check("letter_check", "national_id")),
        ("transfers", Check("letter_check", "amount_text")),
        ("accounts", Check("letter_check", "balance")),
        ("accounts", Check("letter_check", "credit_limit")),
    ])


def run_number_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digits in names, cities and payment texts."""
    return _job(spark, source_dir, [
        ("persons", Check("number_check", "first_name")),
        ("persons", Check("number_check", "city")),
        ("transfers", Check("number_check", "description")),
    ])


def run_allowed_values_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code columns against their allowed lists."""
    return _job(spark, source_dir, [
        ("persons", Check("allowed_values", "gender", allowed_values="E, K")),
        ("persons", Check("allowed_values", "status", allowed_values="ACTIVE,PASSIVE,CLOSED")),
        ("accounts", Check("allowed_values", "currency", allowed_values="TRY,USD,EUR,XAU")),
        ("transfers", Check("allowed_values", "channel",
                            allowed_values="MOBILE,WEB,BRANCH,ATM,API")),
    ], ("conforming_count",))


_AMOUNT_COLUMNS = (("transfers", "amount_text"), ("persons", "income_text"),
                   ("accounts", "balance"))


def run_eng_numeric_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts written with a comma break the English convention."""
    return _job(spark, source_dir, [(t, Check("eng_numeric_format", c))
                                    for t, c in _AMOUNT_COLUMNS])


def run_tr_numeric_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts written without a comma break the Turkish convention."""
    return _job(spark, source_dir, [(t, Check("tr_numeric_format", c))
                                    for t, c in _AMOUNT_COLUMNS])


def run_case_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names upper-case, e-mail addresses lower-case, channels upper-case."""
    return _job(spark, source_dir, [
        ("persons", Check("case_consistency", "first_name", case_mode="upper")),
        ("persons", Check("case_consistency", "email", case_mode="lower")),
        ("transfers", Check("case_consistency", "channel", case_mode="upper")),
    ])


def run_future_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration, opening and booking moments after the reporting day."""
    return _job(spark, source_dir, [
        ("persons", Check("future_date", "registered_on", as_of=dt.date(2025, 1, 1))),
        ("accounts", Check("future_date", "opened_on", as_of=dt.date(2025, 1, 1))),
        ("transfers", Check("future_date", "booked_at", as_of=dt.date(2024, 12, 31))),
    ])


def run_date_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and registrations inside the periods the bank has data for."""
    return _job(spark, source_dir, [
        ("transfers", Check("date_range", "booked_at", start_date=dt.date(2022, 1, 1),
                            end_date=dt.date(2024, 12, 31))),
        ("persons", Check("date_range", "created_at", start_date=dt.date(2010, 1, 1),
                          end_date=dt.date(2024, 12, 31))),
        ("persons", Check("date_range", "registered_on", start_date=dt.date(2010, 1, 1),
                          end_date=dt.date(2024, 12, 31))),
    ])


# Letters of the Turkish alphabet and a space: the allowed characters of a name.
TURKISH_NAME_PATTERN = "^[A-Za-zÇĞİÖŞÜçğıöşü ]+$"


def run_special_chars_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of letters and digits only; names of letters and spaces only."""
    return _job(spark, source_dir, [
        ("accounts", Check("no_special_chars", "iban")),
        ("branches", Check("no_special_chars", "branch_code")),
        ("persons", Check("no_special_chars", "first_name", pattern=TURKISH_NAME_PATTERN)),
    ])


def run_email_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and branch e-mail addresses."""
    return _job(spark, source_dir, [
        ("persons", Check("email_format", "email")),
        ("branches", Check("email_format", "contact_email")),
    ])


def run_regex_pattern_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """IBAN layout, and payment references in transfer texts."""
    return _job(spark, source_dir, [
        ("accounts", Check("regex_pattern", "iban", pattern="^TR[0-9]{24}$")),
        ("transfers", Check("regex_pattern", "description", pattern="REF[0-9]{8}")),
    ])


def run_positive_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts and balances above zero; incomes and fees not negative."""
    return _job(spark, source_dir, [
        ("transfers", Check("positive_value", "amount", strict=True)),
        ("accounts", Check("positive_value", "balance", strict=True)),
        ("persons", Check("positive_value", "monthly_income", strict=False)),
        ("transfers", Check("positive_value", "fee", strict=False)),
    ])


def run_tckn_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity numbers with valid check digits."""
    return _job(spark, source_dir, [("persons", Check("tckn_check", "national_id"))])


def run_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text dates that parse in a recognised format."""
    return _job(spark, source_dir, [
        ("persons", Check("date_check", "birth_date_text")),
        ("transfers", Check("date_check", "value_date_text")),
    ])


def run_date_logic_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start strictly before end: updates after creation, closing after opening."""
    pairs = [("persons", "created_at", "updated_at"), ("accounts", "opened_on", "closed_on"),
             ("branches", "opened_on", "closed_on")]
    res = _job(spark, source_dir, [(t, Check("date_logic_check", s, end_column=e))
                                   for t, s, e in pairs])
    ends = local_frame(spark, [(t, s, e) for t, s, e in pairs],
                                 "table_name string, column_name string, end_column string")
    return res.join(ends, ["table_name", "column_name"], "left")


def run_date_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text dates in the house format DD.MM.YYYY."""
    return _job(spark, source_dir, [
        ("persons", Check("date_format_check", "birth_date_text", date_mask="DD.MM.YYYY")),
        ("transfers", Check("date_format_check", "value_date_text", date_mask="DD.MM.YYYY")),
    ])


def run_datetime_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account opening times as 'yyyy-MM-dd HH:mm:ss' text."""
    return _job(spark, source_dir, [
        ("accounts", Check("datetime_check", "opened_at_text", ts_format="yyyy-MM-dd HH:mm:ss")),
    ])


def lineitem_rule_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which rules the order lines break, and how often: three checks, one pass."""
    lineitem = read_parquet(spark, table_path(source_dir, "lineitem"))
    return run_checks(lineitem, [
        Check("null_check", "l_orderkey"),
        Check("range_check", "l_quantity", min_value=1.0, max_value=45.0),
        Check("allowed_values", "l_returnflag", allowed_values="A, N"),
    ], table_name="lineitem").select(
        "column_name", "check_name", "total_rows", "violation_count", "violation_pct",
        "status", "observed_min", "observed_max", "observed_range", "conforming_count")
