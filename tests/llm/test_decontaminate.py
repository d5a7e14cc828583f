import random

import numpy as np

from tabscope.llm import decontaminate
from tabscope.llm.decontaminate import find_passages, remove_passages, words_of
from tabscope.llm.word_index import WordIndex
from tests.llm.texts import odd_documents, prose

ITEMS = "item_id long, text string, found string"


def expected(text, items, width):
    words = words_of(text)
    hit, names = set(), set()
    for name, item in items:
        own = words_of(item)
        for i in range(max(len(own) - width + 1, min(len(own), 1))):
            window = own[i:i + width]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(20):
        text = np.append(rng.integers(0, 4, rng.integers(1, 300)), 0).astype(np.int32)
        asked = np.unique(np.sort(rng.integers(0, 4, (50, 1))) * 0 + rng.integers(1, 4, (50, 4)), axis=0)
        asked[:5, 0] = 0
        asked[:3, 1] = 0
        asked = np.unique(asked, axis=0).astype(np.int32)
        found = sorted(zip(*(x.tolist() for x in WordIndex(text, 3).search(asked))))
        plain = [row[row > 0].tolist() for row in asked]
        assert found == sorted((n, i) for n, p in enumerate(plain) for i in range(len(text))
                               if text[i:i + len(p)].tolist() == p)


def test_against_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    few = ["a", "B", "c7", "ça", "d"]
    texts = [" ".join(rng.choice(few) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    items = [(i, ", ".join(rng.choice(few) for _ in range(rng.choice([0, 1, 3, 5, 9])))) for i in range(25)]
    items += [(3, texts[7][:30]), (77, "x-y")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([(*r, "x") for r in items], ITEMS)
    for block in (500_000, 70):  # all items in one pass, and in several
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        found = find_passages(docs, bench, 5).collect()
        assert len(found) == 60
        for r in found:
            assert (r.n_words, r.n_hit, r["items"]) == expected(texts[r.doc_id], items, 5), r
            assert sum(s.last - s.first + 1 for s in r.spans) == r.n_hit


def test_passages_are_cut_out(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    texts = [f"Before: {passage.upper()}! After.", "Nothing here.", None, ""]
    docs = spark.createDataFrame([(i, t, [i], {"k": 1}) for i, t in enumerate(texts)],
                                 "doc_id int, text string, row array<int>, found map<string,int>")
    bench = spark.createDataFrame([(1, "so " + passage, "x"), (None, None, "x")], ITEMS)
    clean = remove_passages(docs, bench)
    assert clean.columns == docs.columns
    rows = sorted(clean.collect())
    assert [r.text for r in rows] == ["Before: ! After.", "Nothing here.", None, ""]
    assert [r.row for r in rows] == [[0], [1], [2], [3]] and rows[0].found == {"k": 1}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    bench = spark.createDataFrame([(9, prose(5, 60), None), (9, prose(5, 60), None), (None, "one two", None)], ITEMS)
    rows = find_passages(docs, bench).collect()
    assert len(rows) == docs.count()
    assert {(r.doc_id, r.n_hit, tuple(r["items"])) for r in rows if r.n_hit} == {
        (None, 60, ("9",)), (4, 60, ("9",)), (6, 2, ()), (7, 2, ())}
    assert all(r.n_hit == 0 for r in find_passages(docs, bench.limit(0)).collect())
    assert find_passages(docs.limit(0), bench).count() == 0
