"""Streaming jobs: files arriving in batches, restarts, late rows.

All transfer rows here are made up for the test.
"""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabscope.operators import checks as ck
from tabscope.operators.suite import run_checks
from tabscope.streaming.daily_quality import daily_fault_counts, run_daily_quality
from tabscope.streaming.quality_monitor import run_quality_monitor

SCHEMA = ("transfer_id bigint, account_id bigint, amount decimal(18,2), "
          "value_date_text string, booked_at timestamp_ntz, loaded_at timestamp_ntz, "
          "fee double")


def _row(tid, acc, amount, text, booked, delay_days=0.0, fee=0.0):
    b = dt.datetime(2024, 1, booked, 10, 0, 0)
    return (tid, acc, None if amount is None else decimal.Decimal(amount), text, b,
            b + dt.timedelta(days=delay_days), fee)


BATCHES = [
    [_row(1, 10, "5.00", "01.01.2024", 1), _row(2, None, "0.00", "31.02.2024", 1),
     _row(3, 11, "-1.00", None, 2, fee=float("nan"))],
    [_row(2, None, "0.00", "31.02.2024", 1), _row(4, 12, "7.50", "junk", 2, delay_days=3),
     _row(5, 12, None, "2024-01-03", 3)],
    # a late copy of an early row and a row for the first day
    [_row(1, 10, "5.00", "01.01.2024", 1, delay_days=40), _row(6, 13, "1.00", " 01.01.2024", 1)],
]


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="tabscope-stream-")
    return {k: os.path.join(root, k) for k in ("input", "out", "checkpoint")}


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)


def test_daily_quality_restarts_without_double_counting(spark, folders):
    _arrive(spark, folders["input"], BATCHES[0])
    _arrive(spark, folders["input"], BATCHES[1])
    first = run_daily_quality(spark, folders["input"], folders["out"], folders["checkpoint"],
                              SCHEMA, max_files_per_trigger=1)
    assert first.count() == 3
    _arrive(spark, folders["input"], BATCHES[2])
    final = run_daily_quality(spark, folders["input"], folders["out"], folders["checkpoint"],
                              SCHEMA, max_files_per_trigger=1)
    want = sorted(daily_fault_counts(_all_rows(spark)).collect())
    assert sorted(final.collect()) == want
    day1 = [r for r in want if r.booked_day == dt.date(2024, 1, 1)][0]
    assert (day1.row_count, day1.null_account_count, day1.bad_value_date_count,
            day1.late_count) == (5, 2, 3, 1)


RULES = [
    ck.Check("distinct_check", "transfer_id", rule_id=1),
    ck.Check("null_check", "account_id", rule_id=2),
    ck.Check("positive_value", "amount", strict=True, rule_id=3),
    ck.Check("date_check", "value_date_text", rule_id=4),
    ck.Check("positive_value", "fee", rule_id=5),
    ck.Check("case_consistency", "value_date_text", case_mode="title", rule_id=6),
]


def test_quality_monitor_equals_batch_run(spark, folders):
    _arrive(spark, folders["input"], BATCHES[0])
    run_quality_monitor(spark, folders["input"], folders["out"], folders["checkpoint"],
                        SCHEMA, RULES, max_files_per_trigger=1)
    for batch in BATCHES[1:]:
        _arrive(spark, folders["input"], batch)
        got = run_quality_monitor(spark, folders["input"], folders["out"],
                                  folders["checkpoint"], SCHEMA, RULES,
                                  max_files_per_trigger=1)
    cols = got.columns
    want = run_checks(_all_rows(spark), RULES).select(*cols)
    assert sorted(got.collect(), key=lambda r: r.rule_id) == \
        sorted(want.collect(), key=lambda r: r.rule_id)
    distinct = got.filter(F.col("rule_id") == 1).collect()[0]
    assert (distinct.total_rows, distinct.distinct_count, distinct.violation_count) == (8, 6, 4)


def test_replayed_batch_and_hot_value(spark, folders):
    """The last batch runs again, as after a stop before its commit was recorded."""
    hot = [_row(7, 10, "1.00", None, 3)] * 500
    for rows in (BATCHES[0] + hot, BATCHES[1] + hot):
        _arrive(spark, folders["input"], rows)
        got = run_quality_monitor(spark, folders["input"], folders["out"], folders["checkpoint"],
                                  SCHEMA, RULES).collect()
    commits = os.path.join(folders["checkpoint"], "commits")
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = run_quality_monitor(spark, folders["input"], folders["out"], folders["checkpoint"],
                                SCHEMA, RULES)
    rows = spark.createDataFrame(BATCHES[0] + BATCHES[1] + hot + hot, SCHEMA)
    want = run_checks(rows, RULES).select(*again.columns).collect()
    assert again.collect() == got == want
    assert os.path.exists(os.path.join(commits, "1"))


def test_nothing_arrived_yet(spark, folders):
    os.makedirs(folders["input"])
    daily = run_daily_quality(spark, folders["input"], folders["out"], folders["checkpoint"],
                              SCHEMA)
    assert daily.count() == 0
    rules = run_quality_monitor(spark, folders["input"], folders["out"] + "2",
                                folders["checkpoint"] + "2", SCHEMA, RULES).collect()
    by_id = {r.rule_id: r for r in rules}
    assert by_id[2].total_rows == 0 and by_id[2].status == "PASS"
    assert by_id[1].status == "PASS" and by_id[6].status == "ERROR"
