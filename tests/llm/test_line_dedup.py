from tabscope.llm.line_dedup import delete_shared_lines
from tests.llm.texts import SCHEMA, documents, odd_documents, prose


def test_deletes_blocks_from_later_documents(spark):
    passage, footer = prose(1, 60), "Read more about this."
    texts = [
        f"{prose(2, 24)}\n{passage}\n{footer}",
        f"{prose(3, 24)}\n{passage.upper()}\n{prose(4, 24)}\n{footer}",  # the passage in other letters
        f"{passage}",
        f"{prose(5, 24)}\n{footer}",  # too few shared words
    ]
    found = {r.doc_id: r.text for r in delete_shared_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: f"{prose(3, 24)}\n{prose(4, 24)}\n{footer}", 2: "", 3: texts[3]}
    left = delete_shared_lines(documents(spark, texts), min_left=1)
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 3]


def test_order_matters(spark):
    """Lines that an earlier document holds one by one in another order are no block."""
    lines = prose(1, 60).split("\n")
    texts = ["\n".join(lines), "\n".join(f"{x}\n{prose(i + 9, 12)}" for i, x in enumerate(lines))]
    found = {r.doc_id: r.text for r in delete_shared_lines(documents(spark, texts)).collect()}
    assert found == dict(enumerate(texts))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = delete_shared_lines(docs)
    assert found.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in found.collect()]
    assert len(texts) == 10
    # a missing id comes before all others, so its copies lose their lines
    assert (None, prose(5, 60)) in texts and texts.count((4, "")) == 2 and (1, None) in texts
    assert delete_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def _line(name: str, words: int = 8) -> str:
    return " ".join(f"{name}{chr(97 + i)}" for i in range(words))


def _left(spark, *texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate("\n".join(x) for x in texts)), "doc_id long, text string")
    rows = delete_shared_lines(docs).orderBy("doc_id").collect()
    return [[x for x in r["text"].split("\n") if x] for r in rows]


def test_block_whose_lines_occur_first_in_other_documents(spark):
    p, q, r = map(_line, ("p", "q", "r"))
    alone = [[p, _line("x")], [q, _line("y")], [r, _line("z")]]
    assert _left(spark, *alone, [p, q, r], [_line("own"), p, q, r]) == [*alone, [p, q, r], [_line("own")]]


def test_passage_that_the_earlier_document_holds_twice(spark):
    passage = [_line("p", 12), _line("q", 12)]
    a, b, c, d = map(_line, "abcd")
    texts = [a, *passage, *passage, b], [c, *passage, d], [a, b, c, d][::2], [a, b, c, d][1::2]
    assert _left(spark, *texts) == [texts[0], [c, d], *texts[2:]]


def test_all_lines_of_a_block_go_and_shorter_ones_stay(spark):
    block = [_line("p", 15), _line("q", 1), _line("r", 15), _line("s", 2)]
    short = [_line("t", 19)]
    texts = [*block, _line("x"), *short], [*short, _line("y"), *block]
    assert _left(spark, *texts) == [texts[0], [*short, _line("y")]]
