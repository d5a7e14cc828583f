import datetime as dt

import pytest

from tabscope.operators import checks as ck
from tabscope.operators.suite import duplicate_rows, run_checks, violating_rows
from tests.people import people

# (check, column, arguments) -> ids of the violating rows of the people table
EXPECTED = [
    (("null_check", "name", {}), [4]),
    (("range_check", "amount", {"min_value": 0.0, "max_value": 100.0}), [3, 5]),
    (("length_check", "name", {"min_value": 1.0, "max_value": 4.0}), [1, 5, 7]),
    (("letter_check", "name", {}), [1, 2, 3, 6, 7]),
    (("number_check", "name", {}), [3]),
    (("allowed_values", "status", {"allowed_values": "A, B"}), [3, 6]),
    (("eng_numeric_format", "amount_text", {}), [2, 3]),
    (("tr_numeric_format", "amount_text", {}), [1, 4, 5, 7, 8]),
    (("case_consistency", "name", {"case_mode": "upper"}), [2, 3]),
    (("future_date", "start_ts", {"as_of": dt.date(2024, 1, 31)}), [3, 6]),
    (("date_range", "start_ts", {"start_date": dt.date(2024, 1, 1),
                                 "end_date": dt.date(2024, 1, 31)}), [3, 5, 6]),
    (("no_special_chars", "name", {}), [5, 6, 8]),
    (("email_format", "email", {}), [3, 4, 6, 7, 8]),
    (("regex_pattern", "name", {"pattern": "[A-Z]{2}"}), [2, 3, 5, 6, 8]),
    (("positive_value", "amount", {"strict": True}), [2, 3]),
    (("tckn_check", "tckn", {}), [4, 5, 6, 7]),
    (("date_check", "date_text", {}), [5, 6]),
    (("date_logic_check", "start_ts", {"end_column": "end_ts"}), [2, 3]),
    (("date_format_check", "date_text", {"date_mask": "DD.MM.YYYY"}), [2, 3, 4, 6, 7]),
    (("datetime_check", "ts_text", {}), [2, 3, 5, 7]),
    (("distinct_check", "name", {}), [1, 7]),
]


@pytest.mark.parametrize("spec,ids", EXPECTED, ids=[e[0][0] for e in EXPECTED])
def test_violating_ids(spark, spec, ids):
    name, column, args = spec
    df = people(spark)
    check = ck.Check(name, column, **args)
    got = sorted(r.id for r in violating_rows(df, check).collect())
    assert got == ids
    res = run_checks(df, [check]).collect()[0]
    assert res.violation_count == len(ids)
    assert res.total_rows == 8
    assert res.status == ("PASS" if name != "distinct_check" and not ids else "FAIL")


def test_suite_single_scan_matches_each(spark):
    df = people(spark)
    suite = [ck.Check(n, c, **a) for (n, c, a), _ in EXPECTED]
    rows = run_checks(df, suite).collect()
    assert [r.violation_count for r in rows] == [len(ids) for _, ids in EXPECTED]


def test_distinct_fails_on_single_null(spark):
    df = people(spark)
    r = run_checks(df, [ck.Check("distinct_check", "email")]).collect()[0]
    assert r.violation_count == 0 and r.status == "FAIL"
    assert r.distinct_count == 7 and duplicate_rows(df, "email").count() == 0


def test_errors_do_not_stop_others(spark):
    df = people(spark)
    rows = run_checks(df, [
        ck.Check("null_check", "nickname"),
        ck.Check("range_check", "name", min_value=0.0, max_value=1.0),
        ck.Check("regex_pattern", "name", pattern="([a-z"),
        ck.Check("case_consistency", "name", case_mode="title"),
        ck.Check("allowed_values", "status", allowed_values="  "),
        ck.Check("no_such_check", "name"),
        ck.Check("null_check", "name"),
    ]).collect()
    assert [r.status for r in rows] == ["ERROR"] * 4 + ["SKIPPED", "ERROR", "FAIL"]
    assert rows[0].violation_count is None and rows[0].total_rows is None
    assert rows[4].total_rows == 8 and rows[4].violation_count is None
    assert rows[6].violation_count == 1


def test_validate_order(spark):
    schema = people(spark).schema
    assert ck.validate(ck.Check("bogus", "nope"), schema)[0] == "missing_column"
    assert ck.validate(ck.Check("bogus", "name"), schema)[0] == "unknown_check"
    assert ck.validate(ck.Check("date_logic_check", "start_ts", end_column="x"),
                       schema)[0] == "missing_column"
    assert ck.validate(ck.Check("date_logic_check", "start_ts", end_column="name"),
                       schema)[0] == "wrong_category"
    assert ck.validate(ck.Check("null_check", "name"), None)[0] == "unknown_table"


def test_range_and_length_extras_and_skip(spark):
    df = people(spark)
    r = run_checks(df, [ck.Check("range_check", "amount", min_value=0.0, max_value=100.0),
                        ck.Check("length_check", "name", min_value=1.0, max_value=4.0)]
                   ).collect()
    assert (r[0].observed_min, r[0].observed_max, r[0].observed_range) == (-5.0, 100.5, 105.5)
    assert (r[1].observed_min, r[1].observed_max, r[1].observed_range) == (0.0, 5.0, None)
    empty = df.filter("id < 0")
    r = run_checks(empty, [ck.Check("range_check", "amount", min_value=0.0, max_value=1.0),
                           ck.Check("null_check", "name"),
                           ck.Check("distinct_check", "name")]).collect()
    assert r[0].status == "SKIPPED" and r[0].violation_count is None
    assert r[1].status == "PASS" and r[1].violation_pct is None and r[1].total_rows == 0
    assert r[2].status == "PASS" and r[2].total_rows == 0


def test_allowed_values_conforming(spark):
    df = people(spark)
    r = run_checks(df, [ck.Check("allowed_values", "status", allowed_values="A, B")]).collect()[0]
    assert r.conforming_count == 5 and r.violation_count == 2
    assert r.conforming_count + r.violation_count + 1 == r.total_rows


def test_dialect_forms(spark):
    df = people(spark)
    chars = ck.Check("no_special_chars", "name", allowed_chars="ABCEILbo")
    # ALICE and bob pass; '', 'A B!', 'Cem3', ÇĞÖ violate; NULL never does
    assert sorted(r.id for r in violating_rows(df, chars).collect()) == [3, 5, 6, 8]
    found = ck.Check("regex_pattern", "name", pattern="[A-Z]{2}", negate=True)
    assert sorted(r.id for r in violating_rows(df, found).collect()) == [1, 7]


def test_duplicate_rows_with_a_hot_key(spark):
    # a third of the rows share one key; salting must not change the rows returned
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(300)] + [(1000, 5), (1001, 5), (1002, None)]
    df = spark.createDataFrame(rows, "id int, k int")
    counts = {}
    for _, k in rows:
        counts[k] = counts.get(k, 0) + 1
    want = sorted(i for i, k in rows if k is not None and counts[k] > 1)
    assert len(want) == 104
    assert sorted(r.id for r in duplicate_rows(df, "k").collect()) == want
    assert sorted(r.id for r in duplicate_rows(df, "k", salt=8).collect()) == want


def _ids(spark, values, check, dtype="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"id int, v {dtype}")
    return sorted(r.id for r in violating_rows(df, check).collect())


def test_datetime_text_edges(spark):
    values = ["2024-01-31 10:00:00", "2024-01-31 24:00:00", "2024-01-31T10:00:00",
              "2024-1-31 10:00:00", "2024-01-31", "31.01.2024 10:00", "", "2024-02-29 23:59:59",
              "2023-02-29 00:00:00", None]
    assert _ids(spark, values, ck.Check("datetime_check", "v")) == [1, 2, 3, 4, 5, 6, 8]


def test_letters_in_numbers(spark):
    values = [1.0, float("nan"), float("inf"), float("-inf"), 1e7, 1e-4, -0.0, None]
    assert _ids(spark, values, ck.Check("letter_check", "v"), "double") == [1, 2, 3]


def test_case_with_turkish_letters(spark):
    # made-up names for the test
    values = ["ÇAĞRI", "çağrı", "İSTANBUL", "istanbul", "123", " ABC ", None]
    assert _ids(spark, values, ck.Check("case_consistency", "v", case_mode="upper")) == [1, 3]
    assert _ids(spark, values, ck.Check("case_consistency", "v", case_mode="lower")) == [0, 2, 5]


def test_identity_numbers(spark):
    # made-up numbers for the test; 19090909018 has a negative first sum
    values = ["10000000146", "19090909018", "10000000147", "01234567890", " 10000000146",
              "1000000014x", "100000001460", None]
    assert _ids(spark, values, ck.Check("tckn_check", "v")) == [2, 3, 4, 5, 6]
