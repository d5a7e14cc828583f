"""Words, lines and hashes of texts, shared by the text operators.

A word is a run of characters other than the space and U+0009 to U+000D; on
UTF-8 bytes that is exactly ``bytes.split()``.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd 64-bit multipliers, one for each place of a word in a shingle or window.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def utf8(text: str | None) -> bytes:
    """The text in UTF-8; null is empty, lone surrogates are replaced."""
    return text.encode("utf-8", "replace") if text else b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread sums of hashes over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words (at most eight)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += hashes[i:i + count] * _PLACES[i]
    return mix(total)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of a text.

    Letters A to Z count as lower-case.  A text with fewer words has one
    shingle, all its words; one without words has none.
    """
    words = utf8(text).lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(windows(word_hashes(words), min(width, len(words))))


def normal_line(line: bytes) -> bytes:
    """A line with single spaces, A to Z in lower-case and digits as 0."""
    return b" ".join(line.translate(_FOLD).split())


_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")


def signed(value: int) -> int:
    """An unsigned 64-bit hash as the long that Spark stores."""
    return value - (1 << 64) if value >= 1 << 63 else value


def line_hash(line: bytes) -> int:
    return signed(xxhash.xxh3_64_intdigest(line))
