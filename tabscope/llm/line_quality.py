"""Quality classifier: a conditional random field over the lines of a document.

Every line is good or bad.  What speaks for either are figures of the line and of
its neighbours, and that neighbouring lines tend to be alike.  Forward-backward
gives each line's probability of being good, and the mean over the lines, weighted
by their length, is the document's quality.

Only documents are labelled, not lines.  A good document's lines count as good; of
a bad document's lines, those that look bad to a first model without neighbours.
The field is fitted by pseudo-likelihood, which is a logistic regression with the
labels of both neighbours as one more figure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.words import utf8

#: Bytes counted in each line: symbols, digits, capitals, marks, and bytes outside ASCII.
_COUNTED = [b"#*$%&|<>{}[]~^_=\\/@+`", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b",;:()'\"-",
            bytes(range(128, 256))]
_OWN = len(_COUNTED) + 6


def line_figures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Figures of each line that has a word, and the lines' lengths in words."""
    rows, sizes, seen = [], [], set()
    for line in utf8(text).split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, chars = len(words), len(line)
        capitals = sum(map(bytes.istitle, words))
        rows.append([*((chars - len(line.translate(None, x))) / chars for x in _COUNTED),
                     np.log1p(n) / 5, min(chars / n / 10, 3.0), len(set(words)) / n,
                     capitals / n, float(line.rstrip()[-1:] in b".!?"), float(line in seen)])
        sizes.append(n)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, _OWN), np.array(sizes, np.float64)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """A constant, the figures of each line, and those of the line before and after."""
    blank = np.zeros((1, own.shape[1]))
    return np.hstack([np.ones((len(own), 1)), own, np.sqrt(own[:, :len(_COUNTED)]),
                      np.vstack([blank, own[:-1]])[:len(own)], np.vstack([own[1:], blank])[-len(own):]])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    scale = weight.sum()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) / scale + ridge * w / 10
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x / scale
        step = np.linalg.solve(curve + ridge / 10 * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class LineModel:
    """Weights of a line's figures, of its neighbours' labels, and of the document's mean."""

    figures: np.ndarray
    coupling: float
    scale: tuple[float, float]

    def good_lines(self, x: np.ndarray) -> np.ndarray:
        """Each line's probability of being good, by forward-backward."""
        own = np.clip(x @ self.figures, -30, 30)
        alike, unlike = math.exp(self.coupling), math.exp(-self.coupling)

        def reach(odds: list[float]) -> np.ndarray:
            """Log odds that reach each line from the lines before it."""
            out, held = [], 0.0
            for x in odds:
                out.append(held)
                e = math.exp(x + held)
                held = math.log((e * alike + unlike) / (e * unlike + alike))
            return np.array(out)

        odds = own + reach(own.tolist()) + reach(own[::-1].tolist())[::-1]
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))

    def mean_good(self, text: str | None) -> float:
        own, sizes = line_figures(text)
        return float(self.good_lines(with_neighbours(own)) @ sizes / sizes.sum()) if len(own) else 0.0

    def score(self, text: str | None) -> float:
        """The probability that the document is good."""
        return float(1 / (1 + np.exp(-(self.scale[0] * self.mean_good(text) + self.scale[1]))))


def fit_line_model(texts: list[str | None], good: list[int]) -> LineModel:
    """Fit the field to documents labelled 1 (good) or 0."""
    found = [line_figures(t) for t in texts]
    rows = [(with_neighbours(own), sizes, g) for (own, sizes), g in zip(found, good) if len(own)]
    if not rows or len({g for *_, g in rows}) < 2:
        raise ValueError("fitting needs documents with text of both labels")
    x = np.vstack([r[0] for r in rows])
    sizes = np.concatenate([r[1] for r in rows])
    doc = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    labels = np.array([r[2] for r in rows], float)
    total = np.bincount(doc, sizes)
    share = np.bincount(labels.astype(int), minlength=2) / len(labels)
    weight = sizes / total[doc] / share[labels.astype(int)][doc]  # documents and labels weigh the same
    first = fit_logistic(x, labels[doc], weight)
    looks = x @ first
    worst = np.full(len(rows), np.inf)
    np.minimum.at(worst, doc, looks)
    line = np.where((labels[doc] == 0) & ((looks < 0) | (looks <= worst[doc])), 0.0, 1.0)
    sign = 2 * line - 1
    same = doc[1:] == doc[:-1]
    around = np.zeros(len(doc))
    around[1:] += np.where(same, sign[:-1], 0)
    around[:-1] += np.where(same, sign[1:], 0)
    w = fit_logistic(np.hstack([x, around[:, None]]), line, weight)
    model = LineModel(w[:-1], float(np.clip(w[-1] / 2, 0, 1.5)), (1.0, 0.0))
    means = np.array([model.good_lines(r[0]) @ r[1] / r[1].sum() for r in rows])
    b = fit_logistic(np.column_stack([means, np.ones(len(means))]), labels, np.ones(len(means)), 1e-3)
    model.scale = (float(b[0]), float(b[1]))
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_documents: int = 6000) -> LineModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    Rows without a label or id are left out, and documents that fail to join one.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(max_documents))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "good").toPandas())
    return fit_line_model(list(rows["text"]), list(rows["good"]))


def score_documents(docs: DataFrame, model: LineModel, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    Texts that are null or have no word score as a document without a good line.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([model.score(t) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores,
                                "predicted": (scores >= 0.5).astype(np.int32)})

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(score, f"doc_id {kind}, score double, predicted int"))
