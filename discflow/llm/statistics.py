"""Counts taken from one whole text, the raw material of the quality rules and
the quality classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from discflow.llm.text import WORD_SPACE, encode, hash_windows, hash_words

COUNTS = ("n_chars", "n_words", "word_chars", "n_symbols", "n_upper", "n_lower", "n_digits",
          "n_marks", "n_stops", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_capital_words", "n_echo_words", "longest_word", "longest_line")

SYMBOLS = b"#*$%&|<>"
STOPS = b".?,;:"
REPEAT_WINDOW = 5


def measure(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; all 0 for null or no text.

    ``n_dup_lines`` are lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words within any five-word run that the text holds
    twice or more. ``n_echo_words`` equal the word right before them.
    """
    raw = encode(text)
    per_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n_chars = len(raw) - int(per_byte[0x80:0xC0].sum())
    words = raw.split()
    hashes = hash_words(words)
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        _, where, times = np.unique(hash_windows(hashes, REPEAT_WINDOW),
                                    return_inverse=True, return_counts=True)
        twice = np.concatenate([times[where] > 1, np.zeros(REPEAT_WINDOW - 1, bool)])
        covered = twice.copy()
        for i in range(1, REPEAT_WINDOW):
            covered[i:] |= twice[:-i]
        repeated = int(covered.sum())
    lines = [line for line in (text or "").split("\n") if line.strip(WORD_SPACE)]
    upper = per_byte[65:91].sum()
    digits = per_byte[48:58].sum()
    marks = per_byte[33:127].sum() - upper - per_byte[97:123].sum() - digits
    return (
        n_chars, len(words), n_chars - int(per_byte[9:14].sum() + per_byte[32]),
        int(per_byte[list(SYMBOLS)].sum()), int(upper), int(per_byte[97:123].sum()), int(digits),
        int(marks), int(per_byte[list(STOPS)].sum()), len(lines), len(lines) - len(set(lines)),
        repeated, len(np.unique(hashes)),
        sum(map(bytes.isupper, words)), int((hashes[1:] == hashes[:-1]).sum()),
        max(map(len, words), default=0), max(map(len, lines), default=0),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """The counts of each whole text as one struct column."""
    return pd.DataFrame([measure(x) for x in texts], columns=COUNTS)


def counts_of(text: Column) -> Column:
    """Struct column with the counts of ``text``; null text counts as empty."""
    return text_counts(F.coalesce(text, F.lit("")))
