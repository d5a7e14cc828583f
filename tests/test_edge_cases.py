"""Empty tables, tables without faults and changed sources."""

import pytest

from tabscope.operators.checks import Check
from tabscope.operators.profile import distinct_profile, unique_profile
from tabscope.operators.reports import foreign_key_orphans, table_stats
from tabscope.operators.suite import duplicate_rows, failing_rows_tagged
from tabscope.sources.tables import write_report

SCHEMA = "id long, name string"


def test_profiles_of_an_empty_table_have_a_row_per_column(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sorted(map(tuple, distinct_profile(empty).collect())) == [("id", 0, None), ("name", 0, None)]
    assert sorted(map(tuple, unique_profile(empty).collect())) == [("id", 0), ("name", 0)]


def test_files_without_rows_count_in_the_size(spark, tmp_path):
    path = str(tmp_path / "empty table")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    size = sum(f.stat().st_size for f in (tmp_path / "empty table").glob("*.parquet"))
    row = table_stats({"t": spark.read.parquet(path)}).first()
    assert size > 0 and row.total_size_mb == size / 2 ** 20
    assert (row.row_count, row.avg_row_bytes) == (0, None) and row.last_analyzed is not None


def test_partitioned_report_without_rows_reads_back(spark, tmp_path):
    clean = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    rules = [Check("null_check", "name", rule_id=1), Check("distinct_check", "id", rule_id=2)]
    written = write_report(failing_rows_tagged(clean, rules), str(tmp_path / "q"), partition_by=["rule_id"])
    assert written.count() == 0 and "rule_id" in written.columns


@pytest.mark.parametrize("name", ["email_format_check", "positive_value_check", "nonsense"])
def test_only_listed_check_names_are_known(name):
    assert Check(name, "c").name is None


def test_hot_key_join_can_be_split(spark):
    """Both sides of the join are dealt out by the join itself, which skew handling needs."""
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 0, id) as id", "cast(id as string) as name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = duplicate_rows(rows, "id")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 334
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("REPARTITION_BY_NUM") == 1 and plan.count("ENSURE_REQUIREMENTS") >= 3


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a"), (9, "b"), (None, "c"), (9, "x")], "ref long, name string")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    keys = spark.createDataFrame([
        ("c", "ref", False, "p", "id"), ("p", "id", True, None, None), ("c", "name", False, "gone", "id"),
        ("e", "id", False, "p", "id")],
        "table_name string, column_name string, is_primary_key boolean, ref_table string, ref_column string")
    found = foreign_key_orphans({"c": child, "p": parent, "e": parent.limit(0)}, keys).collect()
    assert {(r.table_name, r.column_name): tuple(r)[4:] for r in found} == {
        ("c", "ref"): (5, 1, 2, 40.0, False), ("c", "name"): (None,) * 5, ("e", "id"): (0, 0, 0, None, True)}
