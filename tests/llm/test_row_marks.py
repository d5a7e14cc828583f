"""Rows that may match are told from rows that cannot."""

from pyspark.sql import functions as F

from tabscope.llm.row_marks import split_by_hash


def test_every_match_is_in_the_first_part(spark):
    docs = spark.range(3000).select("id", F.lit("x").alias("bits"), F.lit(1).alias("bucket"))
    row_hash = F.xxhash64("id")
    hashes = docs.filter("id % 7 = 0").select(row_hash.alias("h"))
    marked, others = split_by_hash(docs, row_hash, hashes)
    assert marked.columns == others.columns == docs.columns
    first, second = ({r.id for r in part.collect()} for part in (marked, others))
    assert first | second == set(range(3000)) and not first & second
    assert set(range(0, 3000, 7)) <= first and len(first) < 450


def test_no_hashes(spark):
    docs = spark.range(5)
    marked, others = split_by_hash(docs, F.xxhash64("id"), docs.filter("id < 0"))
    assert (marked.count(), others.count()) == (0, 5)
