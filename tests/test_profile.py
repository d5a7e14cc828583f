"""Column profiles on hand-made tables, including degenerate ones."""

import datetime as dt

import pytest

from tabscope.operators import checks as ck
from tabscope.operators import profile as pf
from tabscope.operators.frequencies import columns_at_once
from tabscope.operators.suite import run_checks
from tests.people import PEOPLE_SCHEMA, people


def _by_name(df):
    return {r["column_name"]: r for r in df.collect()}


def test_people_profile(spark):
    prof = _by_name(pf.profile_table(people(spark)))
    amount = prof["amount"]
    assert (amount.null_count, amount.distinct_count, amount.unique_count) == (1, 6, 6)
    assert (amount.min_value, amount.max_value, amount.median) == (-5.0, 100.5, 10.0)
    assert amount.value_range == 105.5
    name = prof["name"]
    assert (name.null_count, name.distinct_count, name.unique_count) == (1, 6, 6)
    assert (name.min_length, name.max_length) == (0, 5)
    assert name.min_value is None and amount.min_length is None
    start = prof["start_ts"]
    assert (start.min_date, start.max_date) == ("2023-12-31 00:00:00", "2030-01-01 00:00:00")
    assert sum(r.width_pct for r in prof.values()) == pytest.approx(100.0)
    assert [r.ordinal_position for r in pf.profile_table(people(spark)).collect()] == \
        list(range(1, 12))


def test_empty_table(spark):
    empty = spark.createDataFrame([], PEOPLE_SCHEMA)
    prof = pf.profile_table(empty).collect()
    assert len(prof) == 11
    for r in prof:
        assert r.row_count == 0 and r.null_count == 0 and r.distinct_count == 0
        assert r.null_pct is None and r.distinct_pct is None and r.median is None
    res = {r.check_name: r for r in run_checks(empty, [
        ck.Check("range_check", "amount", min_value=0.0, max_value=1.0),
        ck.Check("length_check", "name", min_value=0.0, max_value=1.0),
        ck.Check("null_check", "name")]).collect()}
    assert res["range_check"].status == "SKIPPED" and res["length_check"].status == "SKIPPED"
    assert res["null_check"].status == "PASS"


def test_all_null(spark):
    df = spark.createDataFrame([(None, None, None)] * 3, "n double, s string, d date")
    prof = _by_name(pf.profile_table(df))
    for r in prof.values():
        assert r.distinct_count == 0 and r.unique_count == 0 and r.null_count == 3
    assert prof["n"].min_value is None and prof["n"].median is None
    assert prof["s"].avg_width == 0.0
    res = run_checks(df, [ck.Check("null_check", "n"), ck.Check("distinct_check", "n")]).collect()
    assert [r.status for r in res] == ["FAIL", "FAIL"]


def test_one_row_has_no_deviation(spark):
    df = spark.createDataFrame([(1.0,)], "n double")
    assert pf.profile_table(df).collect()[0].std_dev is None


def test_extremes(spark):
    rows = [(-2 ** 31, 2 ** 53, 0.0), (2 ** 31 - 1, 2 ** 53 + 1, -0.0), (0, 1, 1e7)]
    df = spark.createDataFrame(rows, "i int, l bigint, f double")
    prof = _by_name(pf.profile_table(df))
    assert prof["i"].value_range == float(2 ** 32 - 1)
    assert prof["l"].distinct_count == 3
    assert prof["f"].distinct_count == 2
    res = run_checks(df, [ck.Check("letter_check", "f")]).collect()[0]
    assert res.violation_count == 0


def test_awkward_column_names(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([("x@example.com\n", "a", "1"), ("y@example.com", "b", "2")],
                               "`a.b` string, `a b` string, count string")
    prof = _by_name(pf.profile_table(df))
    assert set(prof) == {"a.b", "a b", "count"}
    res = run_checks(df, [ck.Check("email_format", "a.b")]).collect()[0]
    assert res.violation_count == 1


def test_unique_counts_lone_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "v int")
    r = pf.distinct_counts(df).collect()[0]
    assert (r.distinct_count, r.unique_count, r.repeated_rows) == (2, 2, 2)


def test_dates_in_utc(spark):
    zoned = dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(zoned, dt.date(2024, 5, 6))], "t timestamp, d date")
    prof = _by_name(pf.wide_pass(df, groups=("date",)))
    assert prof["t"].min_date == "2024-01-02 03:04:05"
    assert prof["d"].max_date == "2024-05-06 00:00:00"


def test_medians_rank_nan_last(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),)], "v double")
    import math
    assert math.isnan(pf.medians(df, ["v"]).collect()[0].median)
    assert pf.medians(df, ["v"], nan_as_value=False).collect()[0].median == 1.0


def test_approx_distinct_counts(spark):
    rows = [(i, i % 7, float(i % 3)) for i in range(5000)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a bigint, b int, c double")
    got = {r.column_name: r.approx_distinct_count for r in pf.approx_distinct_counts(df).collect()}
    assert got["b"] == 7 and got["c"] == 3
    assert abs(got["a"] - 5000) <= 500


def test_all_types(spark):
    df = spark.sql("""
        SELECT CAST(1 AS TINYINT) AS b, CAST(2 AS SMALLINT) AS s, 3 AS i, 4L AS l,
               CAST(5.5 AS DECIMAL(9,2)) AS dec, CAST(1.5 AS FLOAT) AS f, 2.5D AS d,
               'x' AS str, DATE'2024-01-02' AS dt, TIMESTAMP'2024-01-02 03:04:05' AS ts,
               TIMESTAMP_NTZ'2024-01-02 03:04:05' AS ntz, true AS bool, X'0102' AS bin,
               array(1, 2) AS arr, map('k', 1) AS m, named_struct('a', 1) AS st,
               INTERVAL '1' DAY AS dti, INTERVAL '1' MONTH AS ymi
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
               NULL, NULL, NULL, NULL, NULL""")
    prof = _by_name(pf.profile_table(df))
    cats = {k: r.category for k, r in prof.items()}
    assert [cats[c] for c in ("b", "s", "i", "l", "dec", "f", "d")] == ["numeric"] * 7
    assert (cats["str"], cats["dt"], cats["ts"], cats["ntz"], cats["bool"], cats["bin"]) == \
        ("text", "date", "datetime", "datetime", "boolean", "binary")
    assert (cats["arr"], cats["m"], cats["st"], cats["dti"], cats["ymi"]) == \
        ("other", "other", "other", "time", "time")
    widths = {k: r.avg_width for k, r in prof.items()}
    assert (widths["b"], widths["s"], widths["i"], widths["l"], widths["dec"]) == (1, 2, 4, 8, 5)
    assert (widths["f"], widths["d"], widths["dt"], widths["ts"], widths["bool"]) == (4, 8, 3, 8, 0)
    assert all(r.distinct_count == 1 and r.null_count == 1 for r in prof.values())
    common = [ck.Check(n, c) for c in df.columns
              for n in ("null_check", "distinct_check", "letter_check", "number_check")]
    assert len(run_checks(df, common).collect()) == len(common)


def test_columns_of_a_large_table_get_the_same_profile(in_memory_and_stored, small_parts):
    together, apart = in_memory_and_stored
    assert columns_at_once(together, together.columns) == [together.columns]
    assert columns_at_once(apart, apart.columns) == [[c] for c in apart.columns]
    rows = pf.profile_table(apart).collect()
    assert str(rows) == str(pf.profile_table(together).collect())
    assert [(r.column_name, r.distinct_count, r.unique_count) for r in rows] == [
        ("id", 3, 0), ("name", 3, 0), ("x", 3, 0), ("list", 4, 0), ("own", 3, 0)]
