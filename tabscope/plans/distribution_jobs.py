"""Value distributions of the bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.operators import distribution as ds
from tabscope.plans.bank import read


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most frequent last names and the 100 busiest accounts."""
    return _union([ds.value_counts(read(spark, source_dir, "persons"), ["last_name"], 100),
                   ds.value_counts(read(spark, source_dir, "transfers"), ["account_id"], 100)])


def top_values_with_other(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top nine cities and channels, plus everything else as one row."""
    return _union([ds.top_values_with_other(read(spark, source_dir, "persons"), ["city"]),
                   ds.top_values_with_other(read(spark, source_dir, "transfers"), ["channel"])])


AMOUNT_COLUMNS = {"persons": ["monthly_income"], "accounts": ["balance"],
                  "transfers": ["amount"]}


def equi_height_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten exact quantile buckets of incomes, balances and transfer amounts."""
    return ds.equi_height_histogram_many([(read(spark, source_dir, t), cols)
                                          for t, cols in AMOUNT_COLUMNS.items()])


def box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of incomes, balances and transfer amounts."""
    return ds.box_summary_many([(read(spark, source_dir, t), cols)
                                for t, cols in AMOUNT_COLUMNS.items()])


def approx_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten roughly equal buckets of transfer amounts, cheaply."""
    return ds.approx_histogram(read(spark, source_dir, "transfers"), ["amount"])


def parse_text_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detected format and safe parse of every birth date kept as text."""
    return ds.parse_text_dates(read(spark, source_dir, "persons"), "birth_date_text",
                               "person_id")


TEXT_DATE_COLUMNS = {"persons": ["birth_date_text"], "transfers": ["value_date_text"]}


def date_format_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many text dates follow each recognised format."""
    return _union([ds.date_format_distribution(read(spark, source_dir, t), cols)
                   for t, cols in TEXT_DATE_COLUMNS.items()])


def text_date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per detected format: text dates that name a real day and those that do not."""
    return _union([ds.text_date_audit(read(spark, source_dir, t), cols)
                   for t, cols in TEXT_DATE_COLUMNS.items()])


def numeric_text_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incomes and amounts typed as text against both separator conventions."""
    return _union([
        ds.numeric_text_format_audit(read(spark, source_dir, "persons"), ["income_text"]),
        ds.numeric_text_format_audit(read(spark, source_dir, "transfers"), ["amount_text"]),
    ]).select("column_name", "total_rows", "null_count", "comma_count", "no_comma_count",
              "eng_status", "tr_status")
