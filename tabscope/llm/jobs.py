"""Ready-made corpus jobs over a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id and a vector), ``pages`` (page_id, url, html),
``conversations`` (conv_id, turn, role, text) and ``benchmark`` (item_id, text), as the
job needs them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm import (chat, collocations, decontaminate, jaccard_join, license_scan, line_dedup, line_quality,
                          mixing, nearest, quality_rules, sentencepiece_codec, warc)
from tabscope.session import scratch_dir

#: Of three parts of the labelled documents, the one that fitting leaves out.
HELD_OUT = 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    found = jaccard_join.join_similar(_table(spark, source_dir, "documents"), width=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = _table(spark, source_dir, "embeddings")
    column = next(f.name for f in vectors.schema if f.dataType.typeName() == "array")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5, vector_col=column)


def encoded_documents(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_documents(_table(spark, source_dir, "documents"), model_file, keep_ids=False)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents, with how far its wording departs."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def documents_without_shared_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without the blocks of lines that an earlier document holds."""
    return line_dedup.delete_shared_lines(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == HELD_OUT
    model = line_quality.fit_on_labels(docs, labels.filter(~held_out))
    return line_quality.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared folder and list the records read back."""
    folder = scratch_dir(spark, "archives")
    written = warc.write_archives(_table(spark, source_dir, "pages"), folder)
    written.write.parquet(f"{folder}-list")
    records = warc.read_archives(spark, spark.read.parquet(f"{folder}-list"), keep_payload=False)
    return records.select(warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", warc.page_number("refers_to").alias("refers_to"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every maximal conversation as one text with marked turns."""
    return chat.format_conversations(_table(spark, source_dir, "conversations"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """A mix of the documents that is nearly even over sources, none seen over four times."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"), target_entropy=0.95, max_repeats=4.0).drop(
        "row_hash")


def phrases_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations.find_collocations(_table(spark, source_dir, "documents"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands word for word in the benchmark, and in which items."""
    found = decontaminate.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
