"""The bank source: its tables, declared schemas and rule table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators.checks import Check
from tabscope.sources.tables import Source

# Tables of the core banking source, in report order.
BANK_TABLES = ("persons", "accounts", "transfers", "branches", "declared_keys", "check_rules")

# Declared (catalog) schema of the transfer log.
TRANSFERS_DDL = (
    "transfer_id bigint, account_id bigint, counterparty_iban string, direction string, "
    "amount decimal(18,2), amount_text string, currency string, fee double, channel string, "
    "status string, value_date date, value_date_text string, booked_at timestamp_ntz, "
    "loaded_at timestamp_ntz, description string, tags array<string>, "
    "device struct<os:string,app_version:string,ip:string>"
)

# Primary key used to order previews when a table declares none.
PREVIEW_KEYS = {"persons": "person_id", "accounts": "account_id",
                "transfers": "transfer_id", "branches": "branch_code"}


def bank_source(source_dir: str) -> Source:
    return Source(source_dir, BANK_TABLES)


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return bank_source(source_dir).read(spark, table)


RULE_FIELDS = ("min_value", "max_value", "allowed_values", "pattern", "case_mode", "strict",
               "start_date", "end_date", "as_of", "end_column", "date_mask", "ts_format")


def load_rules(spark: SparkSession, source_dir: str, *, table: str | None = None,
               enabled_only: bool = True) -> list[Check]:
    """The rule table as checks, ordered by rule_id.

    The rule table is configuration (tens of rows), so it is read to the
    driver to build the plans.
    """
    rules = read(spark, source_dir, "check_rules")
    if enabled_only:
        rules = rules.filter(F.col("enabled"))
    if table is not None:
        rules = rules.filter(F.col("table_name") == table)
    out = []
    for r in sorted(rules.collect(), key=lambda r: r["rule_id"]):
        d = r.asDict()
        args = {k: d.get(k) for k in RULE_FIELDS}
        for k in ("start_date", "end_date", "as_of"):
            if isinstance(args[k], dt.datetime):
                args[k] = args[k].date()
        out.append(Check(d["check_name"], d["column_name"], rule_id=d["rule_id"],
                         table_name=d["table_name"], **args))
    return out
