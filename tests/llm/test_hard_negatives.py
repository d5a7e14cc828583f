import math
import random

from pyspark.sql import functions as F

from tabscope.llm import hard_negatives
from tabscope.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, vector array<float>, label int, id string, anchor string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def expected(rows, k=5, m=3):
    """All pairs, compared one by one in whole numbers."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for a, (own, label) in whole.items():
        if a % 10:
            continue
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (v, _) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == label][:k]:
            fits = [i for i in order if whole[i][1] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(fits[:m], 1)}
    return found


def test_against_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(900):
        v = [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]
        # thirds and copies give many equal scores
        rows.append((i, [round(3 * x) / 4 for x in v] if i % 3 else rows[i // 2][1] if rows else v, rng.randrange(4)))
    vectors = table(spark, rows).repartition(5)
    for size in (16 << 20, 2000):  # all anchors at once, and in several blocks
        monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", size)
        found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
        assert len(found) > 500 and {tuple(r) for r in found} == expected(rows)
        assert len(found) == len(expected(rows))


def test_huge_components_are_exact(spark):
    rows = [(0, [2.0 ** 20, 1.0], 1), (10, [2.0 ** 20, 3.0], 1), (2, [2.0 ** 19, 5.0], 2), (3, [2.0 ** 19, 4.0], 2)]
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == 4


def test_unusable_rows_and_empty_tables(spark):
    nan = float("nan")
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.7, 0.0], 2), (3, [0.6, 0.0], 2)]
    bad = [(4, None, 2), (5, [nan, 1.0], 2), (6, [None, 1.0], 2), (7, [0.7, 0.0], None), (None, [0.7, 0.0], 2),
           (8, [], 2), (9, [0.7], 2), (3, [0.6, 0.0], 2)]
    is_anchor = F.col("vec_id") % 10 == 0
    found = mine_hard_negatives(table(spark, good + bad), is_anchor).collect()
    assert {tuple(r) for r in found} == expected(good) and len(found) == 2
    assert mine_hard_negatives(table(spark, []), is_anchor).count() == 0
    assert mine_hard_negatives(table(spark, good[:1]), is_anchor).count() == 0
