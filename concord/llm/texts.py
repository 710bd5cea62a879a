"""How the operators of this package read texts inside Arrow functions: as UTF-8 bytes cut into words.

Two kinds of words are in use.  *Blank-separated* words are the runs between
ASCII white space (``bytes.split()``).  *Plain* words are runs of ASCII letters
and digits and of any non-ASCII character, with A-Z lower-cased; everything
else separates them.  A null text reads as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow column as bytes; null gives ``b""``."""
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def word_hashes(words: Iterable[bytes], count: int) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits mixed, so that their order looks random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words, given the words' hashes."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count].copy()
    for shift in range(1, width):
        total *= _FACTOR
        total += words[shift : shift + count]
    return mixed(total)
