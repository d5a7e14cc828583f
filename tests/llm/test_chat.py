from tabscope.llm.chat import format_conversations

SCHEMA = "conv_id long, turn int, role string, text string, turns string, prefixes int"


def turns(spark, conversations):
    # made-up conversations
    rows = [(c, n, role, text, "x", 1) for c, told in conversations for n, (role, text) in enumerate(told)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_maximal_conversations_are_rendered(spark):
    told = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye <|im_end|>")]
    found = format_conversations(turns(spark, [
        (9, told[:1]), (8, told[:2]), (7, told), (3, told), (2, [("user", "Hi"), ("assistant", "No")]),
        (1, [("user", "H"), ("assistant", "iHello")])])).collect()
    assert {r.conv_id: r.n_turns for r in found} == {3: 3, 2: 2, 1: 2}
    assert {r.conv_id: r.text for r in found}[3] == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\nBye <im_end><|im_end|>\n")


def test_odd_rows(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (None, 0, "user", "x"), (2, None, "user", "b"), (2, 0, "user", "a")]
    found = format_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert {r.conv_id: (r.n_turns, r.text.count("start")) for r in found} == {1: (1, 1), None: (1, 1), 2: (2, 2)}
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
