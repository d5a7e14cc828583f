"""Find and remove passages of benchmark items in training documents.

Every task joins the words of its documents to shards of bounded size and builds a
word-level FM-index over each (:mod:`tabscope.llm.word_index`).  All windows of the items
are searched backwards in it at the same time, and the places found are merged to
spans.  The items are sent to the tasks in blocks of bounded size; more items
than one block holds take one pass over the documents for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.staging import Staging
from tabscope.llm.word_index import WordIndex
from tabscope.llm.words import utf8

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Words of one index, and words of the items that one pass over the documents looks for.
SHARD_WORDS, BLOCK_WORDS = 1_000_000, 500_000
_PIECE = 50_000

_FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:bigint,last:bigint>>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower-case."""
    return utf8(text).translate(_FOLD).split()


class Phrases:
    """The distinct windows of a block of items, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], width: int):
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, ws in items for w in ws}), 1)}
        names = sorted({n for n, _ in items if n is not None})
        at = {n: i for i, n in enumerate(names)}
        windows, owners = [np.empty((0, width), np.int32)], [np.empty(0, np.int64)]
        for name, words in items:
            own = np.fromiter(map(self.numbers.get, words), np.int32, len(words))
            if len(own) < width:
                own = np.concatenate([np.zeros(width - len(own), np.int32), own])
            windows.append(np.lib.stride_tricks.sliding_window_view(own, width))
            owners.append(np.full(len(windows[-1]), at.get(name, -1)))
        self.windows, number = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([number.ravel(), np.concatenate(owners)], axis=1), axis=0)
        self.names, self.owners = np.array(names, object), pairs[:, 1]
        self.first_owner = np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))
        self.lengths = (self.windows > 0).sum(axis=1)

    def items_of(self, windows: np.ndarray) -> list[str]:
        """Names of the items that hold any of the windows."""
        owners = np.unique(np.concatenate([self.owners[self.first_owner[w]:self.first_owner[w + 1]] for w in windows]))
        return self.names[owners[owners >= 0]].tolist()

    def search(self, text: np.ndarray, shard_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and positions of the windows in an array of word numbers, 0 for other words.

        Runs of known words that are too short for any window are left out of the index.
        """
        breaks = np.concatenate([[-1], np.flatnonzero(text == 0), [len(text)]])
        long = np.diff(breaks) > self.lengths.min(initial=1 << 30)
        starts, sizes = breaks[:-1][long] + 1, np.diff(breaks)[long]  # with the break behind
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
        kept = np.append(text, 0)[places]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start in range(0, len(kept), shard_words):
            part = np.append(kept[start:start + shard_words + self.windows.shape[1] - 1], 0)
            number, at = WordIndex(part, len(self.numbers)).search(self.windows)
            found.append((number, places[at + start]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _merge(old: dict | None, spans: list[tuple[int, int]], items: list[str]) -> tuple[list, list]:
    """Spans and items of this block joined with those of earlier ones."""
    if old and old["spans"]:
        spans = sorted(spans + [(s["first"], s["last"]) for s in old["spans"]])
        joined = spans[:1]
        for first, last in spans[1:]:
            if first <= joined[-1][1] + 1:
                joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
            else:
                joined.append((first, last))
        spans, items = joined, sorted({*old["items"], *items})
    return spans, items


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:places[first][0]])
        at = places[last][1]
    return "".join([*kept, text[at:]])


def _scan(texts: list[str | None], before: list[dict | None], phrases: Phrases, shard_words: int) -> list[dict]:
    """What is found in each text of one shard."""
    sizes, parts = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts += [np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int32, len(words)), np.zeros(1, np.int32)]
    joined = np.concatenate(parts)
    starts = np.cumsum([0, *sizes[:-1]]) + np.arange(len(sizes))
    number, at = phrases.search(joined, shard_words)
    change = np.bincount(at, minlength=len(joined) + 1) - np.bincount(
        at + phrases.lengths[number], minlength=len(joined) + 1)
    hit = np.concatenate([[False], np.cumsum(change) > 0])
    first, behind = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(~hit[1:] & hit[:-1])
    spans: dict[int, list] = {}
    for doc, a, b in zip((np.searchsorted(starts, first, "right") - 1).tolist(), first.tolist(), behind.tolist()):
        spans.setdefault(doc, []).append((a - int(starts[doc]), b - 1 - int(starts[doc])))
    held = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, number], axis=1), axis=0)
    cuts = np.searchsorted(held[:, 0], np.arange(len(texts) + 1))
    rows = []
    for doc, size in enumerate(sizes):
        items = phrases.items_of(held[cuts[doc]:cuts[doc + 1], 1]) if cuts[doc] < cuts[doc + 1] else []
        own, items = _merge(before[doc], spans.get(doc, []), items)
        rows.append({"n_words": size, "n_hit": sum(b - a + 1 for a, b in own), "items": items,
                     "spans": [{"first": a, "last": b} for a, b in own]})
    return rows


def _search_documents(docs: DataFrame, items: DataFrame, width: int, text_col: str, item_id_col: str,
                      item_text_col: str, carried: list[str], cut: bool) -> DataFrame:
    """``row`` (the carried columns), ``found`` and, if asked for, ``text`` without the spans."""
    if width < 1:
        raise ValueError("width must be at least 1")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name, b" ".join(words[i:i + _PIECE + width - 1]).decode(), min(len(words) - i, _PIECE))
                    for name, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist())
                    for words in [words_of(text)]
                    for i in range(0, max(min(len(words), 1), len(words) - width + 1), _PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 3, (pa.string(), pa.string(), pa.int64()))],
                ["item", "words", "size"])

    staging = Staging(docs.sparkSession, "benchmark")
    asked = staging.put(items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                        .mapInArrow(pieces, "item string, words string, size bigint"), "items")
    blocks = -(-(asked.agg(F.sum("size")).first()[0] or 1) // BLOCK_WORDS)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col(text_col).alias("text"),
                        F.lit(None).cast(_FOUND).alias("found"))
    for block in range(blocks):
        # about BLOCK_WORDS words, however many items there are
        rows = asked.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(Phrases([(r.item, r.words.encode().split()) for r in rows], width))
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, before = batch["text"].to_pylist(), batch["found"].to_pylist()
                rows, start, chars = [], 0, 0
                for i, text in enumerate(texts):
                    chars += len(text or "")
                    if chars >= 6 * SHARD_WORDS or i == len(texts) - 1:
                        rows += _scan(texts[start:i + 1], before[start:i + 1], sent.value, SHARD_WORDS)
                        start, chars = i + 1, 0
                if last:
                    texts = [_without(t, [(s["first"], s["last"]) for s in r["spans"]]) if cut and r["spans"]
                             else t if cut else None for t, r in zip(texts, rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array(texts, pa.string()), pa.array(rows, _FOUND_ARROW)], ["row", "text", "found"])

        found = found.mapInArrow(search, found.schema)
        if not last:
            found = staging.put(found, f"block{block}")
    return found


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, *, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document belong to passages of the items.

    A passage is a window of ``width`` consecutive words of an item; an item of fewer
    words is one window.  Returns per document the id, ``n_words``, ``n_hit`` (words
    inside any window found), ``items`` (ids of the items found, as text, in order) and
    ``spans`` (numbers of the first and last word of each run of such words, from 0).

    Null and blank texts have no words, in documents and items alike.  Repeated items
    count once; items without an id are found but not listed.  Repeated documents each
    keep their row.
    """
    return _search_documents(docs, items, width, text_col, item_id_col, item_text_col, [id_col], False).select(
        F.col(f"row.`{id_col}`"), "found.*")


def remove_passages(docs: DataFrame, items: DataFrame, width: int = 10, *, text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, all columns, with the passages of the items cut out of their texts.

    Passages are those of :func:`find_passages`; texts without any stay as they are.
    """
    found = _search_documents(docs, items, width, text_col, item_id_col, item_text_col, docs.columns, True)
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
