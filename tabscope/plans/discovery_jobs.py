"""What the data says about itself: keys, rules worth checking, and how values change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions import types as ty
from tabscope.operators import drift, keys, shapes, suggest, trend
from tabscope.plans.bank import bank_source, load_rules, read
from tabscope.sources.tables import Source


def discover_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the bank tables that behave like foreign keys, declared or not."""
    return keys.discover_foreign_keys(bank_source(source_dir).read_all(spark), read(spark, source_dir, "declared_keys"))


def suggest_check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first suite of quality rules for every table in the folder, from its own data."""
    return suggest.suggest_rules(Source(source_dir).read_all(spark))


def transfer_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each column of the transfer log shifts from one booking month to the next."""
    transfers = read(spark, source_dir, "transfers")
    flat = [f.name for f in transfers.schema.fields if ty.category(f.dataType) != ty.OTHER]
    return drift.column_drift(transfers, F.trunc("booked_at", "month"), flat, "booked_month")


def transfer_rule_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of each transfer rule per booking day, and since when it has been failing."""
    rules = load_rules(spark, source_dir, table="transfers")
    return trend.rule_trend(read(spark, source_dir, "transfers"), rules, F.col("booked_at").cast("date"), "booked_day")


def text_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shapes of every text column of persons, accounts, transfers and branches."""
    return shapes.text_shapes({t: read(spark, source_dir, t) for t in ("persons", "accounts", "transfers", "branches")})
