"""Build a token-ready training corpus from raw documents.

Five stages clean, deduplicate, mix and encode the ``documents`` table.  Each one
gets the previous stage's rows, and its result is written as Parquet before the
next begins, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.jaccard_join import keep_one_of_each
from tabscope.llm.line_dedup import delete_shared_lines
from tabscope.llm.mixing import take_mix
from tabscope.llm.quality_rules import keep_good_documents
from tabscope.llm.sentencepiece_codec import encode_documents
from tabscope.session import scratch_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length of the text, if there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short, repetitive and boilerplate documents, and the boilerplate lines of others."""
    return _with_length(keep_good_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document holds; drop documents of which little is left."""
    return _with_length(delete_shared_lines(docs, min_left=20))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word shingles."""
    return keep_one_of_each(docs, width=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document once, and a quarter of those of small sources twice, to even the sources out."""
    return take_mix(docs, max_repeats=1.25, budget_share=None)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in the folder named by TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the encoded corpus."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
