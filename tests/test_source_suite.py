"""A suite over tables of a made-up source folder."""

import os
import tempfile

from tabscope.operators.checks import Check
from tabscope.plans.report_jobs import summary_statistics_report
from tabscope.plans.suite_jobs import run_suite
from tabscope.sources.tables import Source


def test_rules_on_any_table(spark):
    folder = tempfile.mkdtemp(prefix="tabscope-source-")
    spark.createDataFrame([(1, "a"), (1, "B"), (2, None)], "k int, word string").write.parquet(f"{folder}/one.parquet")
    spark.createDataFrame([([1.0],), (None,)], "v array<double>").write.parquet(f"{folder}/two.parquet")
    rules = [Check("distinct_check", "k", rule_id=1, table_name="one"),
             Check("case_consistency", "word", case_mode="lower", rule_id=2, table_name="one"),
             Check("null_check", "v", rule_id=3, table_name="two"),
             Check("range_check", "v", min_value=0.0, max_value=1.0, rule_id=4, table_name="two"),
             Check("null_check", "x", rule_id=5, table_name="three")]
    out = tempfile.mkdtemp(prefix="tabscope-suite-")
    rows = run_suite(spark, Source(folder), rules, out).orderBy("rule_id").collect()
    assert [(r.rule_id, r.total_rows, r.violation_count, r.status) for r in rows] == [
        (1, 3, 2, "FAIL"), (2, 3, 1, "FAIL"), (3, 2, 1, "FAIL"), (4, None, None, "ERROR"), (5, None, None, "ERROR")]
    previews = spark.read.parquet(f"{out}/previews").filter("table_name = 'one'").orderBy("rule_id", "value").collect()
    assert [(r.rule_id, r.key, r.value) for r in previews] == [(1, "1", "1"), (1, "1", "1"), (2, "1", "B")]


def test_summary_report_lists_a_missing_table(spark):
    folder = tempfile.mkdtemp(prefix="tabscope-part-")
    spark.range(3).write.parquet(os.path.join(folder, "accounts.parquet"))
    rows = {r.table_name: r for r in summary_statistics_report(
        spark, folder, tempfile.mkdtemp(prefix="tabscope-summary-")).collect()}
    assert rows["accounts"].row_count == 3
    assert (rows["persons"].object_type, rows["persons"].row_count, rows["persons"].total_size_mb) == ("TABLE", None, None)
