"""The rule table of the bank source: validation before any scan, and the suite run."""

import os
import tempfile

from tabscope.plans.suite_jobs import quality_suite_run, validate_check_rules


def test_faulty_rules_are_reported(spark, sf001):
    rows = {r.rule_id: (r.status, r.problem) for r in validate_check_rules(spark, sf001).collect()}
    bad = {k: v for k, v in rows.items() if v[0] != "OK"}
    assert bad == {
        117: ("SKIPPED", "empty_list"),
        127: ("ERROR", "wrong_category"),
        128: ("ERROR", "missing_column"),
        144: ("ERROR", "bad_argument"),
        150: ("ERROR", "bad_argument"),
    }
    assert all(v == ("OK", None) for k, v in rows.items() if k not in bad)


def test_suite_run_writes_results_and_previews(spark, sf001):
    out = tempfile.mkdtemp(prefix="tabscope-suite-")
    results = {r.rule_id: r for r in quality_suite_run(spark, sf001, out).collect()}
    assert 120 not in results  # disabled rule
    assert results[127].status == "ERROR" and results[127].violation_count is None
    assert results[117].status == "SKIPPED"
    failed = {k for k, r in results.items() if r.status == "FAIL"}
    previews = spark.read.parquet(os.path.join(out, "previews"))
    per_rule = {r.rule_id: r["count"] for r in previews.groupBy("rule_id").count().collect()}
    assert set(per_rule) <= failed
    assert all(n <= 10 for n in per_rule.values())
