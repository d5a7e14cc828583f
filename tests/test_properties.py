"""Properties that hold for any input, on small generated tables."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabscope.operators import checks as ck
from tabscope.operators import distribution as ds
from tabscope.operators import profile as pf
from tabscope.operators.suite import run_checks, violating_rows

SCHEMA = "k int, s string, x double"

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.sampled_from(["", "a", "A", "ab1", "x@y.zz", " a", "İ"])),
        st.one_of(st.none(), st.floats(-5, 5, allow_nan=False), st.just(float("nan")),
                  st.just(-0.0)),
    ),
    min_size=0, max_size=25)

CHECKS = [ck.Check("null_check", "s"), ck.Check("letter_check", "s"),
          ck.Check("email_format", "s"), ck.Check("case_consistency", "s", case_mode="upper"),
          ck.Check("range_check", "x", min_value=-1.0, max_value=1.0),
          ck.Check("positive_value", "x", strict=True),
          ck.Check("allowed_values", "k", allowed_values="1, 2"),
          ck.Check("distinct_check", "k")]

SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_counts_equal_rows_returned(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    res = run_checks(df, CHECKS).collect()
    for check, r in zip(CHECKS, res):
        if r.violation_count is not None:
            assert r.violation_count == violating_rows(df, check).count()


@SETTINGS
@given(rows)
def test_profile_laws(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    prof = pf.profile_table(df).collect()
    for r in prof:
        assert r.unique_count <= r.distinct_count + 1
        assert r.null_count + 0 <= r.row_count
    widths = [r.width_pct for r in prof if r.width_pct is not None]
    if widths:
        assert sum(widths) == pytest.approx(100.0)
    # exact figures do not depend on how the rows are partitioned
    exact = ("column_name", "null_count", "distinct_count", "unique_count", "min_value",
             "max_value", "median", "min_length", "max_length")
    again = pf.profile_table(df.repartition(3)).collect()
    assert [[repr(r[k]) for k in exact] for r in again] == \
        [[repr(r[k]) for k in exact] for r in prof]


@SETTINGS
@given(rows)
def test_distribution_counts_sum(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    non_null_s = sum(1 for _, s, _ in data if s is not None)
    top = ds.top_values_with_other(df, ["s"]).collect()
    assert sum(r["count"] for r in top) == non_null_s
    finite = sum(1 for _, _, x in data if x is not None and x == x)
    hist = ds.equi_height_histogram(df, ["x"]).collect()
    assert sum(r["count"] for r in hist) == finite
