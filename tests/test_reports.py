"""Reports over small sources written by the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabscope.operators import reports as rp
from tabscope.sources.tables import SchemaMismatch, Source, read_table, write_report


@pytest.fixture()
def source(spark):
    root = tempfile.mkdtemp(prefix="tabscope-source-")
    spark.createDataFrame([(1, "Ada", 10.5), (2, "Bé", None), (2, "Bé", None)],
                          "id bigint, name string, score double") \
        .coalesce(1).write.parquet(os.path.join(root, "people.parquet"))
    spark.createDataFrame([(1, True)], "id int, flag boolean") \
        .coalesce(1).write.parquet(os.path.join(root, "flags.parquet"))
    spark.createDataFrame([("people", "id", True, None, None),
                           ("flags", "id", False, "people", "id"),
                           ("ghost", "x", True, None, None)],
                          "table_name string, column_name string, is_primary_key boolean, "
                          "ref_table string, ref_column string") \
        .coalesce(1).write.parquet(os.path.join(root, "keys.parquet"))
    return root


def _files_size(path):
    return sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)
               if f.endswith(".parquet"))


def test_table_stats_from_files(spark, source):
    src = Source(source, ("people", "flags"))
    stats = {r.table_name: r for r in rp.table_stats(src.read_all(spark)).collect()}
    size = _files_size(os.path.join(source, "people.parquet"))
    assert stats["people"].row_count == 3
    assert stats["people"].total_size_mb == pytest.approx(size / 2 ** 20)
    assert stats["people"].avg_row_bytes == pytest.approx(size / 3)
    assert stats["people"].index_size_mb == 0.0
    assert stats["people"].last_analyzed is not None


def test_row_width_brute_force(spark, source):
    src = Source(source, ("people",))
    r = rp.avg_row_width(src.read_all(spark)).collect()[0]
    # id 8 bytes, name UTF-8 bytes ('Bé' is 3), score 8 when present
    assert r.avg_row_width == pytest.approx(((8 + 3 + 8) + (8 + 3) + (8 + 3)) / 3)


def test_shape_summary_totals(spark, source):
    tables = Source(source, ("people", "flags")).read_all(spark)
    shape = {r.table_name: r for r in rp.table_shape(tables).collect()}
    assert (shape["people"].column_count, shape["people"].numeric_column_count) == (3, 2)
    summary = rp.schema_summary(tables)
    tot = rp.schema_totals(summary).collect()[0]
    assert tot.object_count == 2 and tot.total_rows == 4
    assert tot.avg_row_count == 2.0


def test_keys_and_catalog(spark, source):
    src = Source(source, ("people", "flags"))
    keys = spark.read.parquet(os.path.join(source, "keys.parquet"))
    ann = {(r.table_name, r.column_name): r
           for r in rp.key_annotations(spark, src.schemas(spark), keys).collect()}
    assert len(ann) == 5
    assert ann[("people", "id")].is_primary_key and not ann[("people", "id")].is_foreign_key
    assert ann[("flags", "id")].is_foreign_key and ann[("flags", "id")].ref_table == "people"
    assert not ann[("people", "name")].is_primary_key
    cat = {(r.table_name, r.column_name): r
           for r in rp.column_catalog(spark, src.schemas(spark)).collect()}
    assert cat[("flags", "flag")].category == "boolean"
    assert cat[("people", "score")].ordinal_position == 3


def test_detailed_statistics(spark, source):
    tables = Source(source, ("people",)).read_all(spark)
    keys = spark.read.parquet(os.path.join(source, "keys.parquet"))
    rows = {r.column_name: r for r in rp.detailed_statistics(tables, keys).collect()}
    assert rows["id"].is_primary_key and rows["id"].row_count == 3
    assert rows["name"].distinct_count == 2 and rows["name"].unique_count == 1
    assert rows["score"].null_count == 2 and rows["score"].median == 10.5


def test_read_table_checks_declared_schema(spark, source):
    path = os.path.join(source, "people.parquet")
    df = read_table(spark, path, "id bigint, name string, score double",
                    partition_column="id", num_partitions=2)
    assert sorted(df.collect()) == sorted(spark.read.parquet(path).collect())
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "id int, name string, score double")


def test_write_report_replaces(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tabscope-report-"), "r")
    df = spark.range(3).withColumn("x", F.col("id") * 2)
    write_report(df, out)
    again = write_report(df, out)
    assert again.count() == 3


def test_detailed_report_resumes_after_a_stop(spark, sf0001):
    from tabscope.plans.bank import read
    from tabscope.plans.report_jobs import detailed_statistics_report, source_fingerprint

    out = tempfile.mkdtemp(prefix="tabscope-dict-")
    keys = read(spark, sf0001, "declared_keys")
    # a run that stopped after finishing the persons part
    part = os.path.join(out, "parts", source_fingerprint(spark, sf0001), "table_name=persons")
    rp.detailed_statistics_of("persons", read(spark, sf0001, "persons"), keys).drop("table_name").write.parquet(part)
    marker = os.path.join(part, "_SUCCESS")
    before = os.path.getmtime(marker)
    resumed = detailed_statistics_report(spark, sf0001, out).collect()
    assert os.path.getmtime(marker) == before
    fresh = detailed_statistics_report(spark, sf0001,
                                       tempfile.mkdtemp(prefix="tabscope-dict-")).collect()
    keyset = [(r.table_name, r.column_name) for r in resumed]
    assert len(keyset) == len(set(keyset)) == 81
    assert sorted(map(repr, resumed)) == sorted(map(repr, fresh))


def test_summary_report_keeps_unreadable_tables(spark, sf0001):
    from tabscope.plans.bank import BANK_TABLES
    from tabscope.plans.report_jobs import summary_statistics_report

    src = tempfile.mkdtemp(prefix="tabscope-src-")
    for t in BANK_TABLES:
        if t == "branches":
            # a made-up broken table: not a Parquet file
            with open(os.path.join(src, "branches.parquet"), "w") as f:
                f.write("not parquet")
            continue
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(
            os.path.join(src, f"{t}.parquet"))
    out = tempfile.mkdtemp(prefix="tabscope-summary-")
    rows = {r.table_name: r for r in summary_statistics_report(spark, src, out).collect()}
    assert set(rows) == set(BANK_TABLES)
    assert rows["branches"].row_count is None and rows["branches"].object_type == "TABLE"
    assert rows["persons"].row_count > 0
    totals = spark.read.parquet(os.path.join(out, "totals")).collect()[0]
    assert totals.object_count == 6


def test_summary_report_raises_other_failures(spark, sf0001, tmp_path, monkeypatch):
    from pyspark.errors import PySparkException
    from tabscope.plans import report_jobs

    def lost(*_):
        raise PySparkException("executor lost")  # made up for the test

    monkeypatch.setattr(report_jobs, "_collect_summary", lost)
    with pytest.raises(PySparkException, match="executor lost"):
        report_jobs.summary_statistics_report(spark, sf0001, str(tmp_path))


def test_catalog_source(spark, source):
    from tabscope.sources.tables import CatalogSource

    spark.sql("CREATE DATABASE IF NOT EXISTS audit_src")
    spark.read.parquet(os.path.join(source, "people.parquet")).write.mode("overwrite") \
        .saveAsTable("audit_src.people")
    spark.sql("CREATE OR REPLACE VIEW audit_src.people_view AS SELECT id FROM audit_src.people")
    src = CatalogSource("audit_src")
    assert src.discover(spark) == ["people", "people_view"]
    assert src.object_types(spark) == {"people": "TABLE", "people_view": "VIEW"}
    df = read_table(spark, "audit_src.people", "id bigint, name string, score double",
                    format="table")
    assert df.count() == 3
    summary = {r.table_name: r for r in rp.schema_summary(src.read_all(spark), src.object_types(spark)).collect()}
    table, view = summary["people"], summary["people_view"]
    assert (table.object_type, table.row_count) == ("TABLE", 3) and table.total_size_mb > 0
    assert (view.object_type, view.row_count, view.total_size_mb, view.avg_row_bytes) == ("VIEW", 3, 0.0, 0.0)


def test_catalog_report_follows_the_tables_behind_views(spark):
    from tabscope.plans.report_jobs import catalog_summary_report

    spark.sql("CREATE DATABASE IF NOT EXISTS shop_src")
    spark.range(4).write.mode("overwrite").saveAsTable("shop_src.sales")
    spark.sql("CREATE OR REPLACE VIEW shop_src.late AS SELECT id, id * 2 AS twice FROM shop_src.sales WHERE id > 1")
    out = tempfile.mkdtemp(prefix="tabscope-catalog-")
    rows = {r.object_name: r for r in catalog_summary_report(spark, "shop_src", out).collect()}
    assert (rows["late"].object_type, rows["late"].column_count, rows["late"].row_count) == ("VIEW", 2, 2)
    spark.range(9, 12).write.mode("append").saveAsTable("shop_src.sales")
    rows = {r.object_name: r for r in catalog_summary_report(spark, "shop_src", out).collect()}
    assert (rows["sales"].row_count, rows["late"].row_count) == (7, 5)
    totals = spark.read.parquet(f"{out}/totals").collect()
    assert [(r.object_count, r.total_rows) for r in totals] == [(2, 12)]


def test_stats_without_files_have_rows_only(spark):
    local = rp.table_stats({"local": spark.range(4)}).collect()[0]
    assert local.row_count == 4 and local.total_size_mb is None


def test_remembered_reads_see_new_files(spark):
    from tabscope.sources.tables import read_parquet

    path = os.path.join(tempfile.mkdtemp(prefix="tabscope-reads-"), "t.parquet")
    spark.range(3).withColumn("part", F.col("id") % 2).write.partitionBy("part").parquet(path)
    assert read_parquet(spark, path).count() == 3
    assert read_parquet(spark, path) is read_parquet(spark, path)
    spark.range(3, 5).withColumn("part", F.col("id") % 2).write.mode("append") \
        .partitionBy("part").parquet(path)
    assert read_parquet(spark, path).count() == 5


def test_transfer_log_read_in_id_ranges(spark, sf0001):
    from tabscope.plans.analysis_jobs import read_transfers

    df = read_transfers(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(transfer_id" in plan
    stored = spark.read.parquet(os.path.join(sf0001, "transfers.parquet"))
    assert df.count() == stored.count()
    assert df.exceptAll(stored).count() == 0 and stored.exceptAll(df).count() == 0


def test_catalog_source_leaves_out_temporary_views(spark):
    from tabscope.sources.tables import CatalogSource

    spark.sql("CREATE DATABASE IF NOT EXISTS without_views")
    spark.range(3).createOrReplaceTempView("passing_view")
    try:
        assert CatalogSource("without_views").read_all(spark) == {}
    finally:
        spark.catalog.dropTempView("passing_view")
