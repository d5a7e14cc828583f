import random
import re
from collections import Counter

import numpy as np

from tabscope.llm import collocations
from tabscope.llm.collocations import find_collocations
from tabscope.llm.phrase_trie import PhraseTrie
from tests.llm.texts import odd_documents

SCHEMA = "doc_id long, text string, lang string, head string, n string"


def expected(rows, min_count, top):
    found = []
    for lang in {r[2] or "und" for r in rows}:
        count, words = Counter(), 0
        for _, text, own, *_ in rows:
            if (own or "und") != lang:
                continue
            for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                w = re.findall(r"[^ \t]+", piece)
                words += len(w)
                count.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
        held = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {}
        for p, a in held.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(a, inside.get(p[i:i + k], 0))
        kept = []
        for p, a in held.items():
            if 100 * inside.get(p, 0) < 80 * a:
                score, _, l, r = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                     for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, words, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


def test_trie_follows_every_phrase():
    rng = np.random.default_rng(3)
    for size in (2, 3, 4):
        phrases = np.unique(rng.zipf(1.5, (3000, size)).clip(1, 400) * 7, axis=0).astype(np.int32)
        text = np.append(rng.zipf(1.5, 20000).clip(1, 401) * 7 * (rng.random(20000) > 0.05), [0] * 4).astype(np.int32)
        trie = PhraseTrie(phrases)
        at, state = trie.follow(text)
        known = {tuple(p) for p in phrases.tolist()}
        assert at.tolist() == [i for i in range(20000) if tuple(text[i:i + size].tolist()) in known]
        assert (trie.phrases[trie.phrase_at[state]] == np.stack([text[at + i] for i in range(size)], axis=1)).all()


def test_against_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    few = ["Alpha", "b", "c", "çay", "d%", "e", "of", "the"]
    rows = []
    for i in range(300):
        words = [rng.choice(few) if rng.random() < 0.8 else "New York City  hall" for _ in range(rng.randint(0, 40))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", ", ", "\n", ".x"]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "en", "tr", None]), "x", "y"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for words, phrases in ((500_000, 500_000), (20, 300)):  # one block of each, and several
        monkeypatch.setattr(collocations, "BLOCK_WORDS", words)
        monkeypatch.setattr(collocations, "TRIE_PHRASES", phrases)
        found = sorted(tuple(r) for r in find_collocations(docs, min_count=8, top=40).collect())
        assert found == expected(rows, 8, 40) and len(found) > 80


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert {r.phrase for r in find_collocations(docs, min_count=2, lang_col="source").collect()} >= {"one two"}
    assert find_collocations(docs, min_count=99, lang_col="source").count() == 0
    assert find_collocations(docs.limit(0), lang_col="source").count() == 0
