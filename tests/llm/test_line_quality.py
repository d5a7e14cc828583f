import numpy as np

from tabscope.llm.line_quality import LineModel, fit_line_model, fit_on_labels, line_figures, score_documents
from tests.llm.texts import SCHEMA, documents, odd_documents, prose


def shouted(seed: int) -> str:
    return prose(seed, 48).upper().replace(" ", "!! ")


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    x, w, coupling = rng.normal(size=(5, 3)), rng.normal(size=3), 0.7
    states = np.array(np.meshgrid(*[[-1, 1]] * 5)).T.reshape(-1, 5)
    weight = np.exp(states @ (x @ w) / 2 + coupling * (states[:, 1:] * states[:, :-1]).sum(axis=1))
    expected = (weight[:, None] * (states > 0)).sum(axis=0) / weight.sum()
    assert np.allclose(LineModel(w, coupling, (1, 0)).good_lines(x), expected)


def test_held_out_accuracy_and_mixed_documents(spark):
    texts = [prose(i, 60) if i % 3 else shouted(i) for i in range(90)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i in range(60)] + [(None, 1, "x"), (5000, 0, "x")],
                                   "doc_id long, quality int, text string")
    model = fit_on_labels(docs, labels)
    found = {r.doc_id: r for r in score_documents(docs, model).collect()}
    assert all(found[i].predicted == int(i % 3 > 0) for i in range(60, 90))
    mostly_good = model.mean_good(prose(500, 300) + "\n" + shouted(501))
    assert 0.6 < mostly_good < 0.99


def test_odd_rows(spark):
    model = fit_line_model([prose(1, 50), shouted(2), None, prose(3, 50), shouted(4)], [1, 0, 0, 1, 0])
    rows = score_documents(odd_documents(spark), model).collect()
    assert len(rows) == 10 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == 0 for r in rows if r.doc_id in (1, 2, 3))
    assert score_documents(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_capitals_are_counted_over_the_whole_line():
    late = line_figures(" ".join(["word"] * 50 + ["Word"] * 50))[0]
    early = line_figures(" ".join(["Word"] * 50 + ["word"] * 50))[0]
    assert np.allclose(late, early) and 0.5 in late
