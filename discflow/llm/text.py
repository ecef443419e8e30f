"""Words, word hashes and counts of one text, shared by the text operators.

A word is a maximal run of characters other than the blank and the ASCII
controls 9 to 13, the set that ``bytes.split`` also uses.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_SPACE = " \t\n\x0b\f\r"


def encode(text: str | None) -> bytes:
    """UTF-8 bytes; null is the empty text, a lone surrogate becomes ``?``."""
    return (text or "").encode("utf-8", "replace")


def mix(keys: np.ndarray) -> np.ndarray:
    """A 64-bit permutation that spreads every input bit over the output."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of all words if there are fewer."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mix(out + hashes[i:i + n])
    return out


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs, A-Z in lower case."""
    return np.unique(hash_windows(hash_words(encode(text).lower().split()), width))


def row_key() -> Column:
    """The doc_id, or a hash of the text where there is none, so that repeated
    rows share a key and rows without an id are not lost."""
    return F.coalesce(F.col("doc_id"), F.xxhash64("text"))


def free_name(rows: DataFrame, name: str) -> str:
    """A column name that the table does not have yet."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name
