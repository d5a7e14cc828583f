import numpy as np

from tabscope.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, vector array<float>, score string, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 1200)] + 0.4 * rng.normal(size=(1200, 16))).astype(np.float32)
    vectors = table(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    rows = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 5, block_rows=500, query_rows=25).collect()
    wide = x.astype(np.float64)
    unit = wide / np.linalg.norm(wide, axis=1)[:, None]
    hits = 0
    for q in range(0, 1200, 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        exact = unit @ unit[q]
        assert np.allclose([s for *_, s in mine], [exact[i] for _, i, _ in mine], atol=1e-12)
        exact[q] = -2
        hits += len({i for _, i, _ in mine} & set(np.argsort(-exact)[:5].tolist()))
    assert hits >= 0.9 * 300


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(30, 0, -1)] + [
        (50, [0.0, 1.0]), (51, [0.0, 0.0]), (52, None), (53, [nan, 1.0]), (54, [inf, 1.0]), (55, [None, 1.0]),
        (56, []), (57, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (2, [1.0, 0.0])]
    vectors = table(spark, rows)
    found = nearest_neighbours(vectors, vectors, 3).collect()
    best = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in range(60)}
    assert best[1] == [2, 3, 4] and best[2] == [1, 3, 4] and best[9] == [1, 2, 3] and best[50] == [1, 2, 3]
    assert not any(best[q] for q in range(51, 58))


def test_fewer_than_asked_and_empty(spark):
    vectors = table(spark, [(1, [1.0, 1.0]), (2, [1.0, -1.0])])
    found = nearest_neighbours(vectors, vectors, 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    assert nearest_neighbours(table(spark, []), vectors).count() == 0
