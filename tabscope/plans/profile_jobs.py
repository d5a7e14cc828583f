"""Column profiles of the bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import profile as pf
from tabscope.operators import quantiles as qn
from tabscope.plans.bank import read
from tabscope.session import local_frame


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and share of every column of the customer register."""
    return pf.null_profile(read(spark, source_dir, "persons"))


def distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column of the customer register."""
    return pf.distinct_profile(read(spark, source_dir, "persons"))


def unique_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values seen in exactly one row, per column of the customer register."""
    return pf.unique_profile(read(spark, source_dir, "persons"))


NUMERIC_PROFILE_COLUMNS = {
    "persons": ["monthly_income", "risk_score", "kyc_level"],
    "accounts": ["balance", "credit_limit", "interest_rate"],
}


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min, max, mean, sample deviation and range of incomes, scores and balances."""
    return _union([
        pf.numeric_profile(read(spark, source_dir, t), cols)
        .select(F.lit(t).alias("table_name"), "*")
        for t, cols in NUMERIC_PROFILE_COLUMNS.items()])


MEDIAN_COLUMNS = {
    "persons": ["monthly_income", "risk_score", "kyc_level"],
    "accounts": ["balance", "interest_rate"],
}


def median_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact interpolated medians (NaN ranked above every number)."""
    frames = [(read(spark, source_dir, t), cols) for t, cols in MEDIAN_COLUMNS.items()]
    return _union([m.select(F.lit(t).alias("table_name"), "column_name", "median")
                   for t, m in zip(MEDIAN_COLUMNS, pf.medians_many(frames, nan_as_value=True))])


def length_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortest, longest and mean length of every text column of persons."""
    return pf.length_profile(read(spark, source_dir, "persons"))


def date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last value of every date and timestamp column, as text."""
    return _union([pf.date_profile(read(spark, source_dir, t))
                   .select(F.lit(t).alias("table_name"), "*")
                   for t in ("persons", "accounts", "transfers")])


def column_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average stored width of each account column and its share of the row."""
    return pf.column_widths(read(spark, source_dir, "accounts"))


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full profile of the customer register."""
    return pf.profile_table(read(spark, source_dir, "persons"))


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every scalar column of the transfer log.

    Within 10 % at a 1 % standard error; small cardinalities come out exact.
    """
    return pf.approx_distinct_counts(read(spark, source_dir, "transfers"), rsd=0.01,
                                     exact_below=1000)


APPROX_MEDIAN_COLUMNS = {
    "persons": ["monthly_income"],
    "accounts": ["balance"],
    "transfers": ["amount", "fee"],
}


def approx_median_profile(spark: SparkSession, source_dir: str,
                          accuracy: int = 1000) -> DataFrame:
    """Approximate medians (rank error at most n / accuracy), NaN dropped."""
    rows = []
    for t, cols in APPROX_MEDIAN_COLUMNS.items():
        df = read(spark, source_dir, t)
        aggs = []
        for i, c in enumerate(cols):
            x = qn.numeric_value(c)
            aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, 0.5, accuracy).alias(f"m{i}")]
        r = df.agg(*aggs).collect()[0]
        rows += [(t, c, int(r[f"n{i}"]), r[f"m{i}"]) for i, c in enumerate(cols)]
    return local_frame(spark, 
        rows, "table_name string, column_name string, n bigint, approx_median double")
