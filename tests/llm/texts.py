"""Made-up texts for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, source string, kept int, host string, text_hash string"


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + per_line]).capitalize() + "." for i in range(0, words, per_line))


def documents(spark, texts, sources=None):
    """A documents table with columns that clash with those the operators make."""
    rows = [(i, t, sources[i] if sources else "a", 7, "h", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null ids, texts and sources, blank texts, repeated rows and one very long word."""
    long = prose(5, 60)
    rows = [(1, None, None), (2, "", "a"), (3, " \n\t ", None), (None, long, "a"), (4, long, None), (4, long, None),
            (5, "x" * 50_000, "b"), (None, None, None), (6, "one two", "b"), (7, "one two", "b")]
    return spark.createDataFrame([(*r, 7, "h", "x") for r in rows], SCHEMA)
