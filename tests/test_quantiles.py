"""Exact rank selection against brute force, with and without narrowing."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tabscope.operators import quantiles as qn


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


def _brute(values, probs, nan_as_value):
    xs = [v for v in values if v is not None and (nan_as_value or not math.isnan(v))]
    nums = sorted(x for x in xs if not math.isnan(x))
    ordered = nums + [math.nan] * (len(xs) - len(nums))
    out = []
    for p in probs:
        if not ordered:
            out.append(None)
            continue
        pos = Fraction(len(ordered) - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(qn.interpolate(ordered[lo], ordered[hi], pos - lo))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


PROBS = [Fraction(k, 10) for k in range(11)] + [Fraction(1, 4), Fraction(3, 4)]


@pytest.mark.parametrize("sorted_values", [10 ** 9, 50])
def test_matches_brute_force(spark, sorted_values):
    rng = random.Random(7)
    values = [float(rng.randint(-50, 50)) for _ in range(700)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(300)]
    values += [None] * 20 + [math.nan] * 5 + [0.0] * 40 + [-0.0] * 3 + [math.inf, -math.inf]
    df = _frame(spark, values)
    for nan_as_value in (False, True):
        got = qn.interpolated_quantiles(df, ["v"], PROBS, nan_as_value=nan_as_value,
                                        sorted_values=sorted_values)["v"]["quantiles"]
        want = _brute(values, PROBS, nan_as_value)
        assert all(_same(g, w) for g, w in zip(got, want)), (got, want)


def test_poor_cuts_cost_rounds_but_not_correctness(spark, monkeypatch):
    rounds = []

    def far_off(quantiles, span, ranks):
        rounds.append(span.rows)
        return {quantiles[qn.GRID // 50]} if len(rounds) < 5 else {quantiles[qn.GRID // 2]}

    monkeypatch.setattr(qn, "cuts_near", far_off)
    values = [float(i * i % 1009) for i in range(1000)]
    got = qn.interpolated_quantiles(_frame(spark, values), ["v"], [Fraction(9, 10)], sorted_values=100)
    assert got["v"]["quantiles"] == _brute(values, [Fraction(9, 10)], False)
    assert len(rounds) > 5 and rounds == sorted(rounds, reverse=True)


def test_narrowing_on_skewed_values(spark):
    # a third of the rows hold one value, which no span can split
    values = [5.0] * 400 + [float(i) for i in range(800)]
    df = _frame(spark, values)
    got = qn.interpolated_quantiles(df, ["v"], PROBS, sorted_values=10)["v"]["quantiles"]
    assert all(_same(g, w) for g, w in zip(got, _brute(values, PROBS, False)))


def test_frames_are_selected_together(spark):
    one, two = _frame(spark, [1.0, 2.0, 4.0]), _frame(spark, [float(i) for i in range(101)])
    got = qn.interpolated_quantiles_many([(one, ["v"]), (two, ["v"])], [Fraction(1, 2)], sorted_values=20)
    assert [r["v"] for r in got] == [{"n": 3, "quantiles": [2.0]}, {"n": 101, "quantiles": [50.0]}]


def test_empty_and_single(spark):
    df = _frame(spark, [None, None])
    assert qn.interpolated_quantiles(df, ["v"], PROBS)["v"]["quantiles"] == [None] * len(PROBS)
    one = _frame(spark, [3.5])
    assert qn.interpolated_quantiles(one, ["v"], PROBS)["v"]["quantiles"] == [3.5] * len(PROBS)


def test_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.lognormal(8, 1.5, 999).round(2).tolist()
    df = _frame(spark, values)
    got = qn.interpolated_quantiles(df, ["v"], [Fraction(1, 2)], sorted_values=100)
    assert got["v"]["quantiles"][0] == pytest.approx(float(np.median(values)), rel=0, abs=1e-9)
