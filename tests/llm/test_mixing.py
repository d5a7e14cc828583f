import math
from collections import Counter

import pytest

from tabscope.llm.mixing import mix_sources, mixing_exponent, take_mix
from tests.llm.texts import SCHEMA, documents, odd_documents


def shares(spark, values):
    return spark.createDataFrame([(v / sum(values),) for v in values], "share double")


def test_exponent_meets_the_target(spark):
    table = shares(spark, [1000, 100, 10])
    x = mixing_exponent(table, target_entropy=0.9)
    weights = [(v / 1110) ** x for v in (1000, 100, 10)]
    p = [w / sum(weights) for w in weights]
    assert -sum(v * math.log(v) for v in p) == pytest.approx(0.9 * math.log(3), abs=1e-4)
    x = mixing_exponent(table, max_repeats=5.0)
    weights = [(v / 1110) ** x for v in (1000, 100, 10)]
    assert weights[2] / sum(weights) / (10 / 1110) == pytest.approx(5.0, abs=1e-3)
    assert mixing_exponent(shares(spark, [1]), target_entropy=0.9) == 1.0


@pytest.mark.parametrize("block_tokens", [37, 1_000_000])
def test_budgets_and_passes(spark, block_tokens):
    texts = ["w " * 10] * 400 + ["w " * 7] * 40
    sources = ["big"] * 400 + ["small"] * 40
    rows = mix_sources(documents(spark, texts, sources), target_entropy=1.0, max_repeats=None,
                       block_tokens=block_tokens).collect()
    tokens, total = Counter(), 4280
    for r in rows:
        tokens[r.source] += r.n_tokens
    assert all(total / 2 <= n <= total / 2 + 10 for n in tokens.values()), tokens
    times = Counter(r.doc_id for r in rows)
    assert {times[i] for i in range(400)} == {0, 1} and {times[i] for i in range(400, 440)} == {7, 8}
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)
    front = Counter(r.source for r in rows if r.place < 0.5)
    assert front["big"] * 10 == pytest.approx(front["small"] * 7, rel=0.25)


def test_every_document_is_taken_and_small_sources_repeat(spark):
    texts, sources = ["w " * 10] * 440, ["big"] * 300 + ["mid"] * 100 + ["small"] * 40
    rows = mix_sources(documents(spark, texts, sources), max_repeats=2.0, budget_share=None).collect()
    times = Counter(r.doc_id for r in rows)
    assert set(times) == set(range(440)) and {times[i] for i in range(300)} == {1}
    assert {times[i] for i in range(400, 440)} == {2}
    assert 100 < sum(times[i] for i in range(300, 400)) < 200


def test_odd_rows(spark):
    docs = odd_documents(spark)
    kept = take_mix(docs, max_repeats=1.0)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 4, 4, 5, 6, 7]
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == 0 and take_mix(empty).count() == 0
