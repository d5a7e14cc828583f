from tabscope.llm.quality_rules import apply_quality_rules, keep_good_documents, repeated_words
from tests.llm.texts import SCHEMA, documents, odd_documents, prose

MENU = "Home  News 2024 Contact Imprint"


def test_repeated_words():
    words = [b"%d" % i for i in range(20)]
    assert repeated_words(words) == 0 and repeated_words(words[:3]) == 0
    assert repeated_words(words + words[2:12]) == 20
    assert repeated_words([b"a"] * 10) == 10


def test_statistics_and_host_lines(spark):
    texts = [f"{prose(i, 40)}\nHome News {1000 + i} Contact Imprint" for i in range(12)]
    texts += [f"{MENU}\n{prose(50, 6)}", prose(60, 30), prose(60, 30), "été #1\nété #1\n| x"]
    found = {r.doc_id: r for r in apply_quality_rules(
        documents(spark, texts), min_words=4, max_line_share=0.3).collect()}
    assert [found[15][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] \
        == [6, 12, 3, 1, 0]
    assert found[0].kept and found[0].removed_words == 5
    assert found[12].removed_words == 5 and found[12].kept  # five of eleven words
    assert found[13].removed_words == 0
    kept = keep_good_documents(documents(spark, texts), min_words=4, max_line_share=0.3)
    assert kept.columns == documents(spark, texts).columns
    assert {r.doc_id: r.text for r in kept.collect()}[3] == prose(3, 40)


def test_copies_count_once_and_depleted_documents_go(spark):
    copied = [prose(1, 30)] * 15
    assert all(r.kept for r in apply_quality_rules(documents(spark, copied)).collect())
    banner = prose(2, 24)
    texts = [f"{banner}\n{prose(i, 8 if i == 10 else 60)}" for i in range(10, 25)]
    kept = {r.doc_id: r.kept for r in apply_quality_rules(documents(spark, texts)).collect()}
    assert kept == {i: i > 0 for i in range(15)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == 10 and sum(r.kept for r in rows) == 3
    assert all(r.base_failed for r in rows if not r.n_words)
    assert sorted((r.doc_id or 0) for r in keep_good_documents(docs).collect()) == [0, 4, 4]
    empty = spark.createDataFrame([], SCHEMA)
    assert apply_quality_rules(empty).count() == 0 and keep_good_documents(empty).count() == 0


def _line(name: str, words: int = 10) -> str:
    return " ".join(f"{name}{chr(97 + i)}" for i in range(words))


def _name(i: int) -> str:
    return chr(97 + i // 26) + chr(97 + i % 26)


def _kept(spark, texts: list[list[str]]) -> list[bool]:
    docs = spark.createDataFrame([(i, "\n".join(x), "host") for i, x in enumerate(texts)],
                                 "doc_id long, text string, source string")
    return [r["kept"] for r in apply_quality_rules(docs).orderBy("doc_id").collect()]


def test_near_copies_count_as_one_document(spark):
    body = [_line(f"body{_name(i)}") for i in range(20)]
    copies = [[*body, f"edited {_name(i)}"] for i in range(12)]
    others = [[_line(f"other{_name(i)}{x}") for x in "xyz"] for i in range(12)]
    assert all(_kept(spark, copies + others))


def test_lines_of_different_documents_are_frequent(spark):
    menu = [_line(f"menu{x}") for x in "xyz"]
    pages = [[*menu, _line(f"page{_name(i)}", 20)] for i in range(12)]
    assert not any(_kept(spark, pages))
