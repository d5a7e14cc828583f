"""Byte-pair encoding and decoding with a SentencePiece model, by backtracking.

The usual encoder merges the best pair again and again.  The result is also
the only sequence of pieces in which every two neighbours are *compatible*:
re-merging the two pieces alone gives them back.  So the encoder takes the
longest piece at each position (all pieces are found at once by an
Aho-Corasick automaton), checks it against the piece before, falls back to
shorter pieces, and keeps a bitfield of positions from which no way leads on.

No piece crosses from a letter to a following space, so words are encoded one
by one, and the pieces of frequent words are remembered.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE, _CUT = "▁", "\x1f"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n+")
#: Marks that often end a word.
_MARKS = ".,;:!?)*#\"'"
#: Kinds of pieces in a model file.
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("replace_byte", _replace_byte)


class Codec:
    """Encoder and decoder of one merge-type model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        spec, normal = proto.trainer_spec, proto.normalizer_spec
        if spec.model_type != spec.BPE or not spec.byte_fallback or normal.precompiled_charsmap \
                or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("only byte-fallback merge models without text normalisation are supported")
        if any(_SPACE in p.piece.lstrip(_SPACE) or "\n" in p.piece for p in proto.pieces):
            raise ValueError("the model has pieces that reach beyond a word")
        self.text = [p.piece for p in proto.pieces]
        self.score = [p.score for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.raw = {i: int(p.piece[3:5], 16) for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.byte = {value: i for i, value in self.raw.items()}
        self.length = [len(p.piece) for p in proto.pieces]
        self.plain = [None if p.type == _BYTE else p.piece.replace(_SPACE, " ") if p.type == _NORMAL
                      else spec.unk_surface if p.type == _UNKNOWN else "" for p in proto.pieces]
        self.halves: dict[int, tuple[int, int]] = {}
        self.shorter: dict[int, int] = {}
        self.finder = ahocorasick.Automaton()
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            if _SPACE * 2 not in piece and self._reachable(piece, i):
                self.finder.add_word(piece, (len(piece), i))
                self.shorter[i] = next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1)
                                        if self.ids.get(piece[:n]) in self.shorter), -1)
        self.finder.make_automaton()
        self.neighbours = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.fits = _Fits(self._compatible)

    def merge(self, text: str) -> list[int]:
        """Pieces by repeated merging of the best, leftmost pair."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self.ids:
                    heapq.heappush(heap, (-self.score[self.ids[both]], i, both))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = both, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return list(chain.from_iterable(
            (self.ids[p],) if p in self.ids else [self.byte[b] for b in p.encode()]
            for p in parts if p is not None))

    def _reachable(self, piece: str, i: int) -> bool:
        """Whether merging builds the piece; remembers the last merge that does."""
        if len(piece) == 1:
            self.halves[i] = (i, i)
            return True
        best = None
        for cut in range(1, len(piece)):
            left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
            if left in self.halves and right in self.halves and self._compatible(left, right, i):
                best = (left, right)
        if best:
            self.halves[i] = best
        return best is not None

    def _compatible(self, left: int, right: int, joined: int = -1) -> bool:
        """Whether merging the text of both pieces stops at just these two.

        Takes the merges inside the pieces back, latest first.  At each moment
        the two parts that meet at the border must not have formed a better pair
        than the merge that came next.  ``joined`` names a piece that may follow.
        """
        ids, text, score, halves = self.ids, self.text, self.score, self.halves
        best_left = best_right = float("-inf")  # of the merges that came next on either side
        while True:
            both = ids.get(text[left] + text[right], -1)
            if both >= 0 and both != joined:
                # a tie goes to the pair further left: the border comes after the left
                # piece's own pairs and before the right piece's
                if score[both] > best_left and score[both] >= best_right:
                    return False
            can_left, can_right = halves[left][0] != left, halves[right][0] != right
            if not can_left and not can_right:
                return True
            # the merge made last is the one with the lower score; in a tie, the right one
            if can_left and (not can_right or score[left] < score[right]):
                best_left, best_right = score[left], float("-inf")
                left = halves[left][1]
            else:
                best_left, best_right = float("-inf"), score[right]
                right = halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Pieces of one word, with the spaces before it."""
        if _SPACE * 2 in word:  # the pieces of space runs share one score, so order matters
            return self.merge(word)
        size, fits = len(word), self.fits
        out: list[int] = []
        at, last = 0, -1
        for end, (length, piece) in self.finder.iter_long(word):  # the longest pieces, as far as they fit
            if at + length <= end or last >= 0 and not fits[last << 20 | piece]:
                break
            out.append(piece)
            at, last = end + 1, piece
        if at == size:
            return out
        longest = [-1] * (size + 1)
        for end, (length, piece) in self.finder.iter(word):
            longest[end - length + 1] = piece
        shorter, length_of = self.shorter, self.length
        failed = bytearray(size + 1)
        piece = longest[at]
        while at < size:
            if longest[at] < 0:  # a character outside the vocabulary never merges
                last = -1 - at
                out.append(last)
                at += 1
                piece = longest[at]
                continue
            while piece >= 0:
                end = at + length_of[piece]
                if not failed[end] and (last < 0 or fits[last << 20 | piece]):
                    break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                last, at = piece, end
                piece = longest[at]
            else:  # no piece fits here: give up this position and shorten the piece before
                failed[at] = 1
                piece = out.pop()
                at -= length_of[piece]
                piece = shorter[piece]
                last = out[-1] if out else -1
        if min(out) >= 0:
            return out
        return list(chain.from_iterable(
            (p,) if p >= 0 else [self.byte[b] for b in word[-1 - p].encode()] for p in out))

    @staticmethod
    def split(text: str | None) -> list[str]:
        """The words of a text, each with the spaces before it."""
        if not text:
            return []
        cut = _SPACE + text.replace(" ", _CUT + _SPACE).replace("\n", f"{_CUT}\n{_CUT}")
        if _CUT in text or _SPACE in text or cut[-1] == _CUT or _CUT + _CUT in cut \
                or _SPACE + _CUT + _SPACE in cut:  # runs of spaces or lines, or the marks themselves
            return _WORD.findall(_SPACE + text.replace(" ", _SPACE))
        return cut.split(_CUT)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null and empty texts have none."""
        return list(chain.from_iterable(map(self.encode_word, self.split(text))))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        text = self.decode_part(ids)
        return text[1:] if text[:1] == " " and ids[0] not in self.raw else text

    def decode_part(self, ids: list[int]) -> str:
        """The text of some ids; each byte that is not UTF-8 becomes U+FFFD."""
        try:
            return "".join(map(self.plain.__getitem__, ids))
        except TypeError:  # byte pieces among them
            parts, held = [], bytearray()
            for i in chain(ids, (-1,)):
                if i in self.raw:
                    held.append(self.raw[i])
                    continue
                if held:
                    parts.append(held.decode("utf-8", "replace_byte"))
                    held.clear()
                parts.append(self.plain[i] if i >= 0 else "")
            return "".join(parts)


class _Fits(dict):
    """Which pieces may follow which, found when first asked for."""

    def __init__(self, compatible):
        self.compatible = compatible

    def __missing__(self, pair: int) -> bool:
        if len(self) >= 1 << 19:
            self.clear()
        self[pair] = found = self.compatible(pair >> 20, pair & 0xFFFFF)
        return found


class Memory(dict):
    """Encoded words: decimal ids joined by commas, and the text these decode to.

    A word's bytes are whole characters, so words decode one by one.  Words used
    lately are kept, ``limit`` at most: when half as many are new, the older half goes.
    """

    def __init__(self, codec: Codec, limit: int = 200_000):
        self.codec, self.half = codec, limit // 2
        self.older: dict[str, tuple[str, str]] = {}

    def __missing__(self, word: str) -> tuple[str, str]:
        found = self.older.get(word) or self._encode(word)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def _encode(self, word: str) -> tuple[str, str]:
        stem = word.rstrip(_MARKS)
        at = len(stem)
        if 0 < at < len(word) and word[at - 1:at + 1] not in self.codec.neighbours:
            # no piece holds both characters, so nothing merges across them
            (ids, text), (more_ids, more_text) = self[stem], self[word[at:]]
            return f"{ids},{more_ids}", text + more_text
        ids = self.codec.encode_word(word)
        return ",".join(map(str, ids)), self.codec.decode_part(ids)

    def digest(self, text: str | None) -> tuple[str, str]:
        """The ids of a text joined by commas, and the text they decode to."""
        words = list(map(self.__getitem__, self.codec.split(text)))
        return ",".join([ids for ids, _ in words]), "".join([part for _, part in words])[1:]


@lru_cache(1)
def _codec(model: bytes) -> Codec:
    """One codec for each worker process; encoded words are kept for one task only."""
    return Codec(model)


def encode_documents(docs: DataFrame, model_file: str, *, id_col: str = "doc_id",
                     text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again: one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (unless ``keep_ids`` is false),
    ``ids_sha256`` over the decimal ids joined by commas and ``decoded_sha256``
    over the decoded text in UTF-8.  Null and empty texts have no ids and decode
    to the empty text.  ``model_file`` is read once, where the job is started.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(_codec(model.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 250):  # few texts and their ids at a time, as both take room
                part = batch.slice(start, 250)
                ids, counts, digests = [], [], []
                for text in part["text"]:
                    csv, decoded = memory.digest(text.as_py())
                    counts.append(csv.count(",") + 1 if csv else 0)
                    if csv and keep_ids:
                        ids.append(np.fromstring(csv, np.int32, sep=","))
                    digests.append((hashlib.sha256(csv.encode()).hexdigest(),
                                    hashlib.sha256(decoded.encode()).hexdigest()))
                columns = [part["doc_id"], pa.array(counts, pa.int64())]
                if keep_ids:
                    places = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(places, np.concatenate([*ids, no_ids])))
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, zip(*digests))], names)

    no_ids = np.empty(0, np.int32)
    names = ["doc_id", "n_tokens", *["ids"] * keep_ids, "ids_sha256", "decoded_sha256"]
    ids = "ids array<int>, " if keep_ids else ""
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"doc_id {kind}, n_tokens long, {ids}ids_sha256 string, "
                                 "decoded_sha256 string"))
