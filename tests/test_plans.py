"""Plan shapes: how many scans a suite or profile costs, and no Python in them."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tabscope.operators import checks as ck
from tabscope.operators import profile as pf
from tabscope.operators import quantiles as qn
from tabscope.operators.drift import column_drift
from tabscope.operators import suggest
from tabscope.operators.frequencies import columns_at_once
from tabscope.operators.suite import run_checks, violation_preview
from tests.people import people

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def people_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tabscope-plans-"), "people.parquet")
    people(spark).write.parquet(path)
    return spark.read.parquet(path)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df):
    return _plan(df).count("FileScan parquet")


ROW_LOCAL = [ck.Check("null_check", "name"), ck.Check("tckn_check", "tckn"),
             ck.Check("email_format", "email"), ck.Check("date_check", "date_text"),
             ck.Check("range_check", "amount", min_value=0.0, max_value=1.0),
             ck.Check("allowed_values", "status", allowed_values="A, B"),
             ck.Check("date_logic_check", "start_ts", end_column="end_ts")]


def test_row_local_suite_scans_once(people_files):
    res = run_checks(people_files, ROW_LOCAL)
    assert _scans(res) == 1
    assert not any(n in _plan(res) for n in PYTHON_NODES)


def test_distinct_checks_add_one_scan(people_files):
    suite = ROW_LOCAL + [ck.Check("distinct_check", "name"), ck.Check("distinct_check", "email")]
    assert _scans(run_checks(people_files, suite)) == 2


def test_profile_scans_do_not_grow_with_columns(people_files):
    narrow = pf.wide_pass(people_files, ["name"])
    wide = pf.wide_pass(people_files)
    assert _scans(narrow) == _scans(wide) == 1
    assert _scans(pf.distinct_counts(people_files)) == 1


def test_scan_reads_only_checked_columns(people_files):
    plan = _plan(run_checks(people_files, [ck.Check("null_check", "name")]))
    assert "ReadSchema: struct<name:string>" in plan


def test_preview_limits_before_the_exchange(people_files):
    plan = _plan(violation_preview(people_files, ROW_LOCAL, "id", 2))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_drift_counts_each_column_by_itself(people_files):
    plan = _plan(column_drift(people_files, F.trunc("start_ts", "month"), ["name", "amount"]))
    assert "Generate" not in plan and "Window" in plan


def test_suggestions_count_a_few_checks_at_a_time_and_values_once(people_files):
    checks = len(suggest._candidates(people_files))
    assert _scans(suggest._figures("people", people_files, 10, 1)) == 1 + -(-checks // suggest.CHECKS_AT_ONCE)


def _columns_read(df):
    return sorted(re.findall(r"ReadSchema: struct<([^>]*)>", _plan(df)))


def test_columns_of_a_large_table_are_counted_one_by_one(people_files, small_parts):
    one_by_one = [[c] for c in people_files.columns]
    assert columns_at_once(people_files, people_files.columns) == one_by_one
    # a query would be computed for each column
    query = people_files.filter("id > 0")
    assert columns_at_once(query, query.columns) == [query.columns]
    rows = people_files.sparkSession.createDataFrame(people_files.collect(), people_files.schema)
    assert columns_at_once(rows, rows.columns) == [rows.columns]


def test_distinct_counts_read_each_column_of_a_large_table_once(people_files, small_parts):
    assert _columns_read(pf.distinct_counts(people_files)) == sorted(f.simpleString() for f in people_files.schema.fields)


def test_suggestions_count_values_of_a_large_table_one_column_at_a_time(people_files, small_parts):
    checks = suggest._candidates(people_files)
    read = _columns_read(suggest._figures("people", people_files, 10, 1))
    for i in range(0, len(checks), suggest.CHECKS_AT_ONCE):
        some = {c.column for c in checks[i:i + suggest.CHECKS_AT_ONCE]}
        read.remove(",".join(f.simpleString() for f in people_files.schema.fields if f.name in some))
    assert read == sorted(f.simpleString() for f in people_files.schema.fields)


def test_rank_selection_interprets_no_lambda_for_each_value(people_files):
    search = qn.Search(0, "amount", 10, [5])
    values = qn._values_in([people_files], [(search, span) for span in search.spans()])
    assert "lambda" not in _plan(values)
