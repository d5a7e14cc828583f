"""Shapes of made-up texts."""

from tabscope.operators.shapes import text_shapes


def test_shapes_of_letters_digits_and_marks(spark):
    texts = ["Çağrı 12", "Çağrı 34", "Ab 99", "Ab 99", "", None, "ABC-1\t", "x" * 5000, "中A", "١"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    found = {r["shape"]: r for r in text_shapes({"people": df, "numbers": df.select("id")}).collect()}
    assert {s: (r.row_count, r.distinct_count) for s, r in found.items()} == {
        "Aa 99": (4, 3), "": (1, 1), "A-9\t": (1, 1), "a": (1, 1), "aA": (1, 1), "١": (1, 1)}
    assert found["Aa 99"].example == "Ab 99" and found["Aa 99"].row_pct == 40.0
    assert sum(r.row_count for r in found.values()) == 9
    assert text_shapes({"people": df.limit(0)}).count() == 0
