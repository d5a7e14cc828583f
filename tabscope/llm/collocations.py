"""Phrases whose words occur together more than apart, for each language of a corpus.

Words that are frequent enough get numbers, and texts are stored as runs of them.  Then
phrases are counted length by length.  A frequent phrase and the word behind it propose
a longer one if the words behind the first are frequent together as well; a phrase with
a rare part is never a candidate, as it cannot be frequent.
The candidates go to all tasks as double-array tries of bounded size, which are followed
from every place of the text at the same time; each task counts the states reached, and the sums
over all tasks are the frequencies.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.phrase_trie import PhraseTrie
from tabscope.llm.staging import Staging
from tabscope.llm.words import utf8

#: Most words of a phrase (two of them fit one long).
LONGEST = 4
#: Words and phrases sent to all tasks at once (about), and words that are counted at a time.
BLOCK_WORDS, TRIE_PHRASES, CHUNK = 500_000, 500_000, 2_000_000

#: Bits of the map that marks frequent phrases, as a power of two: 8 MB.
MARK_BITS = 26

#: A to Z in lower-case; the characters that end a piece become full stops.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 46 if c in b".,;:!?\n\v\f\r" else c for c in range(256))


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return utf8(text).translate(_FOLD).replace(b".", b" . ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``, how often the language holds it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            words = [(lang, w, n) for lang, own in counts.items() for w, n in own.items() if w != b"."]
            lang, word, n = zip(*words) if words else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(word, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                ["lang", "word", "n"])

        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts[lang].update(tokens(text))
                if len(counts[lang]) > BLOCK_WORDS:
                    yield result()
                    counts.clear()
        yield result()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _runs(words: np.ndarray) -> np.ndarray:
    """Places to keep: known words beside another one, and one 0 behind each run of them."""
    known = words > 0
    held = known & (np.append(False, known[:-1]) | np.append(known[1:], False))
    return held | (~known & np.append(False, held[:-1]))


def number_texts(docs: DataFrame, words: DataFrame, blocks: int, staging: Staging) -> DataFrame:
    """Every text as an array of the numbers of its known words, 0 between runs of them."""
    numbered = docs.select("lang", "text", F.lit(None).cast("array<int>").alias("words"))
    for block in range(blocks):
        numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
        for r in words.filter(F.col("block") == block).select("lang", "word", "id").collect():  # about BLOCK_WORDS
            numbers[r.lang][r.word.encode()] = r.id
        sent = docs.sparkSession.sparkContext.broadcast(dict(numbers))
        last = block == blocks - 1

        def encode(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["text"].to_pylist()
                parts, ends = [np.empty(0, np.int32)], [0]
                for lang, text in zip(batch["lang"].to_pylist(), texts):
                    own = tokens(text)
                    parts += [np.fromiter(map(sent.value.get(lang, {}).get, own, repeat(0)), np.int32, len(own)),
                              np.zeros(1, np.int32)]
                    ends.append(ends[-1] + len(own) + 1)
                found = np.concatenate(parts)
                earlier = batch["words"].flatten().to_numpy(zero_copy_only=False)
                if len(earlier):
                    found = np.maximum(found, earlier)
                if last:
                    kept = _runs(found)
                    found, ends = found[kept], np.append(0, np.cumsum(kept))[ends]
                    texts = [None] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"], pa.array(texts, pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))],
                    ["lang", "text", "words"])

        numbered = numbered.mapInArrow(encode, "lang string, text string, words array<int>")
        numbered = staging.put(numbered.select("words").filter("size(words) > 0") if last else numbered, f"texts{block}")
    return numbered


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The texts of a task joined to long arrays, with zeros at the end."""
    waiting = []
    for batch in batches:
        waiting.append(batch["words"].flatten().to_numpy(zero_copy_only=False))
        if sum(map(len, waiting)) >= CHUNK:
            yield np.concatenate([*waiting, np.zeros(LONGEST, np.int32)])
            waiting = []
    if waiting:
        yield np.concatenate([*waiting, np.zeros(LONGEST, np.int32)])


def _pack(*words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``head`` and ``tail`` of phrases, each with two of their words (0 where there is none)."""
    four = [w.astype(np.int64) for w in words] + [np.zeros(len(words[0]), np.int64)] * (LONGEST - len(words))
    return four[0] << 32 | four[1], four[2] << 32 | four[3]


def _dealt(keys: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """Counted keys, one row with all keys of each part; a key always falls into the same part."""
    part = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    part, first = np.unique(part[order], return_index=True)
    ends = pa.array(np.append(first, len(keys)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int64)), *(pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (keys, n))],
        ["part", "keys", "counts"])


def _summed(dealt: DataFrame, min_count: int, words_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Add up the counts of all tasks and return the phrases that occur often enough: ``size, head, tail, n``.

    ``words_of`` spells the keys; the phrase ends at the first 0.
    """
    def add(rows: pa.Table) -> pa.Table:
        keys, n = (np.concatenate([c.flatten().to_numpy() for c in rows[x].chunks]) for x in ("keys", "counts"))
        order = np.argsort(keys)
        keys, first = np.unique(keys[order], return_index=True)
        n = np.add.reduceat(n[order], first) if len(keys) else n
        often = n >= min_count
        words = words_of(keys[often])
        columns = ((words > 0).sum(axis=1).astype(np.int32), *_pack(*words.T), n[often])
        return pa.table(dict(zip(("size", "head", "tail", "n"), map(pa.array, columns))))

    return dealt.groupBy("part").applyInArrow(add, "size int, head long, tail long, n long")


_DEALT = "part long, keys array<long>, counts array<long>"


def _pairs(texts: DataFrame, min_count: int, parts: int) -> DataFrame:
    """All frequent pairs of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _chunks(batches):
            both = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
            yield _dealt(*np.unique(_pack(text[both], text[both + 1])[0], return_counts=True), parts)

    return _summed(texts.mapInArrow(count, _DEALT), min_count,
                   lambda keys: np.column_stack([keys >> 32, keys & 0xFFFFFFFF]))


def _mark_of(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The bit that marks a phrase; several phrases may share one."""
    mixed = (head.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (tail.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - MARK_BITS)


def _follow(texts: DataFrame, phrases: np.ndarray, marks: np.ndarray, min_count: int, parts: int) -> DataFrame:
    """The phrases with their counts, and frequent longer ones that start with them.

    A longer phrase is counted only where its later words are marked as a frequent phrase.
    Keys are the number of the phrase and the word behind it, or 0 for the phrase itself.
    """
    sent = texts.sparkSession.sparkContext.broadcast((PhraseTrie(phrases), marks))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, marks = sent.value
        total = np.zeros(len(trie.base), np.int64)
        for text in _chunks(batches):
            at, state = trie.follow(text)
            total += np.bincount(state, minlength=len(total))
            if trie.size < LONGEST:
                going = text[at + trie.size] > 0
                at, state = at[going], state[going]
                mark = _mark_of(*_pack(*(text[at + i] for i in range(1, trie.size + 1))))
                going = (marks[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8)) & 1 == 1
                keys = trie.phrase_at[state[going]].astype(np.int64) << 32 | text[at[going] + trie.size]
                yield _dealt(*np.unique(keys, return_counts=True), parts)
        reached = np.flatnonzero(total)
        yield _dealt(trie.phrase_at[reached].astype(np.int64) << 32, total[reached], parts)

    return _summed(texts.mapInArrow(count, _DEALT), min_count,
                   lambda keys: np.column_stack([sent.value[0].phrases[keys >> 32], keys & 0xFFFFFFFF]))


def count_phrases(texts: DataFrame, min_count: int, words: int, staging: Staging) -> DataFrame:
    """All phrases of two or more words that occur at least ``min_count`` times: ``size, head, tail, n``.

    ``words`` is the length of all texts together.  Counts are summed in so many parts that
    each has at most about ``CHUNK`` keys.
    """
    parts = -(-max(words, 1) // CHUNK)
    candidates = staging.put(_pairs(texts, min_count, parts), "pairs")
    counted = []
    for size in range(2, LONGEST + 1):
        blocks = -(-candidates.count() // TRIE_PHRASES)

        def block_of(block: int) -> tuple[np.ndarray, np.ndarray]:  # about TRIE_PHRASES each
            own = F.pmod(F.xxhash64("head", "tail"), F.lit(blocks)) == block
            rows = candidates.filter(own).select("head", "tail").toArrow()
            return rows["head"].to_numpy(), rows["tail"].to_numpy()

        marks = np.zeros(1 << MARK_BITS, bool)
        for block in range(blocks):
            marks[_mark_of(*block_of(block))] = True
        marks = np.packbits(marks, bitorder="little")
        found = []
        for block in range(blocks):
            head, tail = block_of(block)
            phrases = np.column_stack([head >> 32, head & 0xFFFFFFFF, tail >> 32, tail & 0xFFFFFFFF])[:, :size]
            # a longer phrase is proposed by the one block that holds its beginning, so the sums are whole
            found.append(staging.put(_follow(texts, phrases.astype(np.int32), marks, min_count, parts), f"phrases{size}-{block}"))
        if not found:
            break
        found = reduce(DataFrame.unionAll, found)
        counted.append(found.filter(F.col("size") == size))
        candidates = found.filter(F.col("size") == size + 1)
    return reduce(DataFrame.unionAll, counted) if counted else candidates


def _words(head: Column, tail: Column) -> list[Column]:
    return [F.shiftright(head, 32), head.bitwiseAND(0xFFFFFFFF), F.shiftright(tail, 32), tail.bitwiseAND(0xFFFFFFFF)]


def _part(words: list[Column], first: int, size: int) -> list[Column]:
    """``head`` and ``tail`` of some words of a phrase."""
    own = [words[i] if i < first + size else F.lit(0).cast("long") for i in range(first, first + size)]
    own += [F.lit(0).cast("long")] * (LONGEST - size)
    return [F.shiftleft(own[i], 32).bitwiseOR(own[i + 1]) for i in (0, 2)]


def _parts(phrases: DataFrame, *columns: str, cuts: bool) -> DataFrame:
    """One row for each cut of a phrase in two (``cuts``), or for each shorter phrase inside it."""
    words = _words(F.col("head"), F.col("tail"))
    rows = []
    for size in range(2, LONGEST + 1):
        if cuts:
            made = [[F.lit(k), *_part(words, 0, k), *_part(words, k, size - k)] for k in range(1, size)]
        else:
            made = [_part(words, i, k) for k in range(2, size) for i in range(size - k + 1)]
        names = ["k", "l_head", "l_tail", "r_head", "r_tail"] if cuts else ["in_head", "in_tail"]
        if made:
            part = F.explode(F.array(*[F.struct(*[c.alias(n) for c, n in zip(m, names)]) for m in made])).alias("part")
            rows.append(phrases.filter(F.col("size") == size).select(*columns, part).select(*columns, "part.*"))
    return reduce(DataFrame.unionAll, rows)


def find_collocations(docs: DataFrame, *, min_count: int = 30, top: int = 2000, covered_percent: int = 80,
                      lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    Texts are cut at ``. , ; : ! ?`` and line breaks, and phrases lie between such cuts.
    A to Z count as lower-case; words end at spaces and tabs.  Candidates occur at
    least ``min_count`` times (``a``).  Cut in two parts that occur ``l`` and ``r``
    times, a phrase scores ``floor(2000000 * a / (l + r))``; its lowest cut counts, of
    equal ones the first.  A candidate inside a longer one is dropped if that occurs at
    least ``covered_percent`` as often.  Order: score, then ``a``, both from the highest,
    then the phrase in UTF-8.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``.

    A null language is ``und``; null texts are empty.  Repeated rows count each time.
    """
    staging = Staging(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = staging.put(count_words(docs), "counts")
    frequent = counts.filter(F.col("n") >= min_count)
    blocks = max(-(-frequent.count() // BLOCK_WORDS), 1)
    block = F.pmod(F.xxhash64("lang", "word"), F.lit(blocks)).cast("int")
    place = F.row_number().over(Window.partitionBy("block").orderBy("lang", "word"))
    words = staging.put(frequent.withColumn("block", block).withColumn("id", place * blocks + F.col("block")), "words")
    texts = number_texts(docs, words, blocks, staging)
    total = counts.agg(F.sum("n")).first()[0] or 0
    phrases = count_phrases(texts, min_count, total, staging)

    known = phrases.select("head", "tail", "n").unionAll(
        words.select(F.shiftleft(F.col("id").cast("long"), 32), F.lit(0).cast("long"), "n"))
    left, right = (known.toDF(f"{x}_head", f"{x}_tail", x) for x in "lr")
    decimal = lambda c: F.col(c).cast("decimal(20,0)")
    scored = (_parts(phrases, "head", "tail", "n", cuts=True)
              .join(left, ["l_head", "l_tail"]).join(right, ["r_head", "r_tail"])
              .withColumns({"n": decimal("n") * 2000000, "both": decimal("l") + decimal("r")})
              .groupBy("head", "tail").agg(F.min(F.struct(F.expr("n div both").alias("score"), "k", "l", "r")).alias("cut")))
    inside = (_parts(phrases, "n", cuts=False).groupBy(F.col("in_head").alias("head"), F.col("in_tail").alias("tail"))
              .agg(F.max("n").alias("longer")))
    covered = decimal("longer") * 100 >= decimal("n") * covered_percent
    left_over = (phrases.join(inside, ["head", "tail"], "left").filter(~F.coalesce(covered, F.lit(False)))
                 .join(scored, ["head", "tail"]))
    spelled = (left_over.select("head", "tail", F.posexplode(F.array(*_words(F.col("head"), F.col("tail")))).alias("at", "id"))
               .filter("id > 0").join(words.select(F.col("id").cast("long").alias("id"), "lang", "word"), "id")
               .groupBy("head", "tail").agg(F.first("lang").alias("lang"),
                                            F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all_words"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (left_over.join(spelled, ["head", "tail"]).join(totals, "lang")
            .select("lang", F.array_join("words.word", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
                    F.col("all_words").alias("n"), "cut.score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
