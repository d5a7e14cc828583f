import re
from itertools import combinations

import numpy as np
import pytest

from tabscope.llm.jaccard_join import join_similar, keep_one_of_each, parity_bits
from tabscope.llm.words import shingles
from tests.llm.texts import SCHEMA, documents, odd_documents, prose


def brute_force(texts, width, percent):
    """Set size and smallest reachable position of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = max(len(words) - width + 1, min(len(words), 1))
        sets.append({tuple(words[i:i + width]) for i in range(n)})
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            same = len(sets[a] & sets[b])
            if same and 100 * same >= percent * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    return [(len(s), x) for s, x in zip(sets, label)]


def variants():
    """Originals, exact copies, copies of copies with more and more changed words, and a shared passage."""
    out, passage = [], prose(99, 70)
    for seed in range(6):
        words = prose(seed, 40 + 60 * seed).split()
        out += [" ".join(words), " ".join(words).upper()]
        for step in range(1, 7):
            words[step * 5] = f"new{seed}{step}"
            out.append("  ".join(words))
    return out + [prose(200 + i, 50) + "\n" + passage for i in range(12)] + [passage, "a", "a b", "A  b", "a b c", ""]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    texts = variants()
    rows = join_similar(documents(spark, texts), width=width, percent=percent).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, width, percent)


def test_odd_rows(spark):
    rows = join_similar(odd_documents(spark)).collect()
    assert len(rows) == 10
    found = {(r.doc_id, r.n_shingles): r.component_id for r in rows}
    assert found[(None, 56)] == found[(4, 56)] == 4
    assert found[(1, 0)] == 1 and found[(2, 0)] == 2 and found[(7, 1)] == 6 and found[(None, 0)] is None
    kept = keep_one_of_each(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 4, 5, 6]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert join_similar(empty).count() == 0 and keep_one_of_each(empty).count() == 0


def test_parity_bits_never_differ_more_than_the_sets():
    sets = [shingles(text, 3) for text in variants()]
    for a, b in combinations(sets, 2):
        apart = sum(int(x).bit_count() for x in (parity_bits(a) ^ parity_bits(b)).view(np.uint64))
        assert apart <= len(np.setxor1d(a, b))


def _family(k: int) -> list[list[str]]:
    """Four texts in one component, whose halves are linked by the first and third alone, and texts that even counts out."""
    q = sorted((f"q{k}x{i}" for i in range(1000)), key=lambda x: int(shingles(x, 1)[0]))
    rare, usual = [f"r{k}x{i}" for i in range(110)], [f"e{k}x{i}" for i in range(30)]
    return [q, q[1:-9], q + rare, q[:14] + q[17:] + rare[20:] + usual, [q[0], *q[14:17], *q[-9:]],
            *(usual + [f"o{k}x{i}x{j}" for j in range(20)] for i in range(6))]


def test_only_link_between_groups_is_found(spark):
    families = [_family(k) for k in range(8)]
    rows = [(100 * k + i, " ".join(x)) for k, texts in enumerate(families) for i, x in enumerate(texts)]
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=90)
    component = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert component == {i: i - i % 100 if i % 100 < 4 else i for i, _ in rows}
