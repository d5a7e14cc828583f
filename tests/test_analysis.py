"""The end-to-end table analysis writes every side output, consistent with the profile."""

import os
import tempfile

from pyspark.sql import functions as F

from tabscope.plans import analysis_jobs
from tabscope.plans.analysis_jobs import analyze_table, table_analysis_report


def test_table_analysis_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tabscope-analysis-")
    profile = {r.column_name: r for r in table_analysis_report(spark, sf0001, out).collect()}
    assert len(profile) == 17 and profile["tags"].category == "other"

    def read(name):
        return spark.read.parquet(os.path.join(out, name))

    counted = {r.column_name for r in read("value_counts").select("column_name").distinct().collect()}
    assert counted == {c for c, r in profile.items()
                       if r.category in ("numeric", "text", "date", "datetime", "boolean")
                       and r.null_count < r.row_count}
    assert read("value_counts").agg(F.max("rank")).collect()[0][0] <= 100

    top = read("top_values").groupBy("column_name").agg(F.sum("count").alias("n")).collect()
    for r in top:
        p = profile[r.column_name]
        assert p.category == "text" and r.n == p.row_count - p.null_count

    hist = read("histograms").groupBy("column_name").agg(F.sum("count").alias("n")).collect()
    assert {r.column_name for r in hist} <= {c for c, p in profile.items()
                                            if p.category == "numeric"}
    boxes = {r.column_name: r for r in read("box_summaries").collect()}
    assert set(boxes) == {c for c, p in profile.items() if p.category == "numeric"}
    for r in hist:
        assert r.n <= profile[r.column_name].row_count


def test_analysis_of_a_large_table_gives_the_same_outputs(spark, tmp_path, in_memory_and_stored, small_parts):
    for name, df in zip(("together", "apart"), in_memory_and_stored):
        analyze_table(df, f"{tmp_path}/{name}")
    for output in ("profile", "value_counts", "top_values", "histograms", "box_summaries"):
        together, apart = (sorted(map(str, spark.read.parquet(f"{tmp_path}/{name}/{output}").collect()))
                           for name in ("together", "apart"))
        assert together and together == apart


def test_analysis_holds_the_values_of_one_column_in_a_task(monkeypatch, tmp_path, in_memory_and_stored, small_parts):
    counted = []
    count = analysis_jobs.value_frequencies
    monkeypatch.setattr(analysis_jobs, "value_frequencies", lambda df, some: counted.append(some) or count(df, some))
    analyze_table(in_memory_and_stored[1], f"{tmp_path}/out")
    assert counted == [["id"], ["name"], ["x"], ["list"], ["own"]]
