"""Keys, rules, drift and trends found in small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from tabscope.operators.checks import Check
from tabscope.operators.drift import column_drift
from tabscope.operators.frequencies import columns_at_once
from tabscope.operators.keys import discover_foreign_keys
from tabscope.operators.suggest import suggest_rules
from tabscope.operators.suite import run_checks
from tabscope.operators.trend import rule_trend

KEYS = "table_name string, column_name string, is_primary_key boolean, ref_table string, ref_column string"


def test_foreign_keys_come_from_values_alone(spark):
    parent = spark.createDataFrame([(i, str(i), None if i == 5 else i, 7) for i in range(50)],
                                   "shoe_size int, code string, has_null int, constant int")
    # of 100 rows 96, 94 and 100 hold a value of shoe_size; a text is no number
    child = spark.createDataFrame(
        [(i % 50 if i < 96 else 900 + i, i % 50 if i < 94 else 900 + i, 3, f"{i % 50}", f" {i % 50}") for i in range(100)]
        + [(None, None, None, None, None)],
        "weight bigint, parent_id smallint, three tinyint, label string, spaced string")
    keys = spark.createDataFrame([("child", "weight", False, "parent", "shoe_size"),
                                  ("child", "parent_id", False, "parent", "shoe_size")], KEYS)
    tables = {"parent": parent, "child": child, "empty": child.limit(0)}
    found = {(r.column_name, r.ref_column): r for r in discover_foreign_keys(tables, keys).collect()}
    assert set(found) == {("weight", "shoe_size"), ("three", "shoe_size"), ("label", "code")}
    r = found["weight", "shoe_size"]
    assert (r.table_name, r.ref_table, r.value_rows, r.matched_rows, r.matched_pct, r.is_declared) == (
        "child", "parent", 100, 96, 96.0, True)
    assert not found["three", "shoe_size"].is_declared
    loose = discover_foreign_keys(tables, keys, min_percent=94).collect()
    assert "parent_id" in {r.column_name for r in loose}
    assert discover_foreign_keys({"child": child}, keys).count() == 0


def test_long_texts_match_by_their_whole_value(spark):
    texts = ["x" * 100 + str(i) for i in range(20)]
    tables = {"a": spark.createDataFrame([(t,) for t in texts], "t string"),
              "b": spark.createDataFrame([(t,) for t in texts * 2], "u string"),
              "c": spark.createDataFrame([(t + ".",) for t in texts * 2], "v string")}
    found = discover_foreign_keys(tables, spark.createDataFrame([], KEYS)).collect()
    assert [(r.table_name, r.ref_table) for r in found] == [("b", "a")]


def test_suggested_rules_report_what_running_them_gives(spark):
    long = "a long text without a separator " * 5 + "end"
    rows = [(i, "yes" if i % 2 else "no", f"p{i}@example.com" if i else "nobody", -1.0 if i < 6 else 2.0,
             long if i % 2 else "a,b", None) for i in range(100)] + [(99, "perhaps", None, None, " yes", None)]
    df = spark.createDataFrame(rows, "id int, answer string, mail string, amount double, remark string, nothing string")
    found = {(r.column_name, r.check_name): r for r in suggest_rules({"t": df, "none": df.limit(0)}).collect()}
    assert set(found) == {
        ("id", "null_check"), ("id", "distinct_check"), ("id", "positive_value"), ("answer", "null_check"),
        ("answer", "allowed_values"), ("mail", "null_check"), ("mail", "distinct_check"), ("mail", "email_format"),
        ("amount", "null_check"), ("remark", "null_check")}  # 6 of 100 amounts are negative
    assert found["answer", "allowed_values"].allowed_values == "no,yes"
    assert found["id", "distinct_check"].violation_count == 2
    checks = [Check(n, c, allowed_values=r.allowed_values, strict=False) for (c, n), r in found.items()]
    for r in run_checks(df, checks).collect():
        mine = found[r.column_name, r.check_name]
        assert (mine.total_rows, mine.violation_count) == (r.total_rows, r.violation_count)

    half = spark.createDataFrame([(long,)] * 98 + [("b,c",)] * 2, "remark string")
    rule = [r for r in suggest_rules({"t": half}).collect() if r.check_name == "allowed_values"]
    assert [(r.allowed_values, r.violation_count) for r in rule] == [(long, 2)]


def test_suggested_rules_do_not_depend_on_the_size_of_a_table(spark, tmp_path):
    rows = [(i // 2, "yes" if i % 2 else "no", None, float("nan") if i % 2 else -0.0, "x" * 70 if i else None)
            for i in range(100)]
    spark.createDataFrame(rows, "id int, answer string, nothing string, x double, long string").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    small = suggest_rules({"t": df}).collect()
    part = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert columns_at_once(df, df.columns) == [[c] for c in df.columns]
        assert sorted(suggest_rules({"t": df}).collect(), key=str) == sorted(small, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    assert {r.allowed_values for r in small if r.check_name == "allowed_values"} == {"no,yes", "x" * 70}


def test_drift_between_months(spark):
    nan = float("nan")
    rows = [("2024-01-05", "a", 0.0), ("2024-01-06", "b", nan), ("2024-03-01", "a", -0.0), ("2024-03-02", None, nan),
            ("2024-04-01", "A", 5.0), (None, "a", 1.0)]
    df = spark.createDataFrame(rows, "day string, word string, x double").withColumn("day", F.to_date("day"))

    def result(df):
        return {(r.month.month, r.column_name): tuple(r)[2:] for r in
                column_drift(df, F.trunc("day", "month"), ["word", "x"], "month").collect()}

    found = result(df)
    assert found == {(1, "word"): (2, 0, 0.0, 2, None), (1, "x"): (2, 0, 0.0, 2, None),
                     (3, "word"): (2, 1, 50.0, 1, 0.5), (3, "x"): (2, 0, 0.0, 2, 0.0),
                     (4, "word"): (1, 0, 0.0, 1, 1.0), (4, "x"): (1, 0, 0.0, 1, 1.0)}
    march = df.filter("month(day) = 3")
    again = result(df.unionAll(march).unionAll(march))
    assert {k: v[-1] for k, v in again.items()} == {k: v[-1] for k, v in found.items()}
    assert again[3, "x"][:2] == (6, 0)


def test_trend_of_each_rule(spark):
    day = lambda d: dt.date(2024, 5, d)
    # id 1 repeats on two days; the amounts are negative on the 2nd, 4th and 7th, and no row lies between
    rows = [(day(1), 1, 5, None), (day(2), 2, -5, None), (day(2), 3, 5, None), (day(4), 1, -1, None), (day(5), 4, 1, None),
            (day(7), 5, -2, None), (day(7), None, -2, None)]
    df = spark.createDataFrame(rows, "day date, id int, amount int, none int")
    rules = [Check("positive_value", "amount", rule_id=1), Check("distinct_check", "id", rule_id=2),
             Check("range_check", "none", min_value=0.0, max_value=1.0, rule_id=3), Check("null_check", "gone", rule_id=4),
             Check("allowed_values", "amount", allowed_values=" ", rule_id=5)]
    trend = rule_trend(df, rules, F.col("day")).collect()
    found = {(r.rule_id, r.day.day): (r.total_rows, r.violation_count, r.failing_since and r.failing_since.day) for r in trend}
    assert found == {(1, 1): (1, 0, None), (1, 2): (2, 1, 2), (1, 4): (1, 1, 2), (1, 5): (1, 0, None), (1, 7): (2, 2, 7),
                     (2, 1): (1, 1, 1), (2, 2): (2, 0, None), (2, 4): (1, 1, 4), (2, 5): (1, 0, None), (2, 7): (2, 0, None)}
    for r in run_checks(df, rules[:2]).collect():
        own = [v for (rule, _), v in found.items() if rule == r.rule_id]
        assert (sum(v[0] for v in own), sum(v[1] for v in own)) == (r.total_rows, r.violation_count)
    assert rule_trend(df, rules[2:], F.col("day")).count() == 0
    assert rule_trend(df.limit(0), rules, F.col("day")).count() == 0
