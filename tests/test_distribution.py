"""Distributions: top values, histograms, box figures, text dates."""

import datetime as dt
import math

import numpy as np
import pytest

from tabscope.functions.text_dates import date_mask_regex
from tabscope.operators import distribution as ds


def _hist(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = sorted(ds.equi_height_histogram(df, ["v"]).collect(), key=lambda r: r.bucket)
    return [(r.lower, r.upper) for r in rows], [r["count"] for r in rows], rows


def test_histogram_one_to_twenty(spark):
    edges, counts, rows = _hist(spark, [float(i) for i in range(1, 21)])
    assert counts == [2] * 10
    assert edges[0][0] == 1.0 and edges[-1][1] == 20.0
    assert [round(lo, 6) for lo, _ in edges] == [round(1 + 1.9 * k, 6) for k in range(10)]
    assert rows[0].label == "1.00 - 2.90"


def test_histogram_collapsing_edges(spark):
    edges, counts, _ = _hist(spark, [1.0] * 6 + [2.0, 3.0, 4.0, 100.0])
    assert [round(e, 6) for e in [edges[0][0]] + [u for _, u in edges]] == \
        [1.0, 1.4, 2.3, 3.2, 13.6, 100.0]
    assert counts == [6, 1, 1, 1, 1]


def test_histogram_keeps_empty_buckets(spark):
    edges, counts, _ = _hist(spark, [0.0, 10.0])
    assert counts == [1] + [0] * 8 + [1]


def test_histogram_single_value_and_null(spark):
    edges, counts, rows = _hist(spark, [7.0, 7.0, 7.0, None])
    assert edges == [(7.0, 7.0)] and counts == [3]
    assert rows[0].label == "7.00 - 7.00"
    df = spark.createDataFrame([(None,)], "v double")
    assert ds.equi_height_histogram(df, ["v"]).count() == 0


def test_histogram_counts_sum_to_n(spark):
    rng = np.random.default_rng(11)
    values = rng.integers(0, 30, 500).astype(float).tolist() + [math.nan, None]
    _, counts, _ = _hist(spark, values)
    assert sum(counts) == 500


def test_approx_histogram_counts_exact(spark):
    values = [float(i % 97) for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = ds.approx_histogram(df, ["v"]).collect()
    assert sum(r["count"] for r in rows) == 3000
    assert min(r.lower for r in rows) == 0.0 and max(r.upper for r in rows) == 96.0


def test_box_summary_brute_force(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(0, 1, 400), [15.0, -12.0, 30.0]]).round(3).tolist()
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
    r = ds.box_summary(df, ["v"]).collect()[0]
    arr = np.array(values)
    q1, med, q3 = np.percentile(arr, [25, 50, 75])
    iqr = q3 - q1
    lw = arr[arr >= q1 - 1.5 * iqr].min()
    uw = arr[arr <= q3 + 1.5 * iqr].max()
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3), abs=1e-12)
    assert (r.lower_whisker, r.upper_whisker) == (lw, uw)
    assert r.outlier_count == int(((arr < lw) | (arr > uw)).sum())
    assert (r.min_value, r.max_value) == (arr.min(), arr.max())


def test_box_summary_without_values(spark):
    df = spark.createDataFrame([(None,)], "v double")
    r = ds.box_summary(df, ["v"]).collect()[0]
    assert r.median is None and r.outlier_count == 0


def test_top_values_with_other(spark):
    def run(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        return sorted(ds.top_values_with_other(df, ["s"]).collect(), key=lambda r: r.rank)

    nine = run([f"v{i}" for i in range(9) for _ in range(i + 1)])
    assert len(nine) == 9 and not any(r.is_other for r in nine)
    ten = run([f"v{i}" for i in range(10) for _ in range(20 - i)] + [None])
    assert ten[-1].is_other and ten[-1]["count"] == 11 and ten[-1].value is None
    many = run([f"v{i:03d}" for i in range(120)])
    assert many[-1]["count"] == 111
    assert [r.value for r in many[:3]] == ["v000", "v001", "v002"]


def test_value_counts_numeric_order(spark):
    df = spark.createDataFrame([(10,), (9,), (10,), (9,), (100,)], "k bigint")
    rows = sorted(ds.value_counts(df, ["k"], 3).collect(), key=lambda r: r.rank)
    assert [(r.value, r["count"]) for r in rows] == [("9", 2), ("10", 2), ("100", 1)]


def test_parse_text_dates(spark):
    texts = ["01/02/2024", "13/01/2024", "31.02.2024", "2024-01-31", "31.01.2024 ",
             "1.2.2024", "2024.01.31", "25/01/2024", "junk", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    rows = {r.id: r for r in ds.parse_text_dates(df, "t", "id").collect()}
    assert len(rows) == 9
    assert (rows[0].format, rows[0].parsed_date) == ("MM/DD/YYYY", dt.date(2024, 1, 2))
    assert (rows[1].format, rows[1].parsed_date) == ("MM/DD/YYYY", dt.date(2024, 1, 13))
    assert (rows[2].format, rows[2].is_valid) == ("DD.MM.YYYY", False)
    assert rows[4].format == "Unknown" and rows[5].format == "Unknown"
    assert rows[6].parsed_date == dt.date(2024, 1, 31)
    assert (rows[7].format, rows[7].parsed_date) == ("DD/MM/YYYY", dt.date(2024, 1, 25))
    audit = {r.format: r for r in ds.text_date_audit(df, ["t"]).collect()}
    assert audit["DD.MM.YYYY"].invalid_count == 1
    assert sum(r.row_count for r in audit.values()) == 9


def test_date_mask_regex():
    import re
    rx = re.compile(date_mask_regex("DD.MM.YYYY").replace(r"\z", r"\Z"))
    assert rx.match("31.02.2024") and not rx.match("1.2.2024") and not rx.match("31x02x2024")
    rx = re.compile(date_mask_regex("D/M/YY").replace(r"\z", r"\Z"))
    assert rx.match("1/2/24") and not rx.match("01/2/24")


def test_box_over_top_values(spark):
    values = [1.0] * 50 + [2.0] * 3 + [1000.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = ds.box_summary(df, ["v"], basis="top_values", k=2).collect()[0]
    assert (r.min_value, r.max_value, r.median) == (1.0, 2.0, 1.5)
