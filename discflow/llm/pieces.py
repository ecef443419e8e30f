"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

The distinct marked words of a batch are sorted, which lays them out as the
depth-first walk of a trie, and the forward table of the search is kept for
the prefix that a word shares with the one before it.

For a model of merges (BPE), two pieces may follow each other only if the
merges would not join text across their border. The forward table holds, for
each prefix, the one last piece that satisfies this, so the result equals the
merge procedure's, piece for piece.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from discflow.llm.shared import share, shared
from discflow.llm.token_counts import read_small_file

MARK = "▁"
NEVER = float("-inf")
TEXTS_AT_ONCE = 500
#: What a worker remembers: bytes of words with their pieces, and borders between pieces.
CACHE_BYTES = 1 << 26
CACHED_BORDERS = 1 << 18
BYTES_PER_ENTRY = 200  # the dictionary's own need, roughly
DEPTH = 100
PAIR = (2,)


class Pieces:
    """Vocabulary of a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.text = [processor.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (
            processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        self.ids = {self.text[i]: i for i in plain}
        self.scores = {self.text[i]: processor.get_score(i) for i in plain if len(self.text[i]) > 1}
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(size) if processor.is_byte(i)}
        self.raw = [b""] * size
        for i in plain:
            self.raw[i] = self.text[i].replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        if any("\n" in piece or MARK in piece.lstrip(MARK) for piece in self.scores):
            raise ValueError("a piece of the model spans words or lines")
        self.histories: dict[str, tuple | None] = {}
        # The pieces that merges really build; a few are only reached by other ways.
        self.built = {piece for piece in self.scores if self.history(piece)}
        # Lengths of the pieces by their last three characters, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.built:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], {2}).add(len(piece))
        self.lengths = {end: tuple(sorted(n, reverse=True)) for end, n in lengths.items()}
        self.borders: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}  # ids as 4-byte integers
        self.words_size = 0

    def history(self, piece: str) -> tuple | None:
        """How merges build the piece: the scores in order, and its first and
        last part before each; None if the merges don't end in one piece."""
        if piece in self.histories:
            return self.histories[piece]
        parts, scores, first, last = list(piece), [], [piece[0]], [piece[-1]]
        while len(parts) > 1:
            pairs = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(pairs)
            if best == NEVER:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            scores.append(best)
            first.append(parts[0])
            last.append(parts[-1])
        self.histories[piece] = found = None if len(parts) > 1 else ([*scores, NEVER], first, last)
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merges leave the border between two pieces alone.

        Both are built side by side in the order of the scores, the leftmost
        first among equals, until a merge across the border would be next.
        """
        if (left, right) in self.borders:
            return self.borders[left, right]
        left_scores, _, ends = self.history(left)
        right_scores, starts, _ = self.history(right)
        i = j = 0
        while True:
            across = self.scores.get(ends[i] + starts[j], NEVER)
            a, b = left_scores[i], right_scores[j]
            if a >= across and a >= b and a > NEVER:
                i += 1
            elif across >= b and across > NEVER:
                apart = False
                break
            elif b > NEVER:
                j += 1
            else:
                apart = True
                break
        if len(self.borders) > CACHED_BORDERS:
            self.borders.clear()
        self.borders[left, right] = apart
        return apart

    def last_piece(self, word: str, end: int, forward: list[str | None]) -> str:
        """The last piece of the word's first ``end`` characters.

        Filled into the forward table where a longer prefix asks for it.
        """
        found = forward[end]
        if found is None:
            for length in self.lengths.get(word[end - 3:end], PAIR) if end > 2 else PAIR:
                start = end - length
                if start < 0:
                    continue
                piece = word[start:end]
                if piece in self.built and (
                        not start or self.stay_apart(self.last_piece(word, start, forward), piece)):
                    found = piece
                    break
            else:
                found = word[end - 1]
            forward[end] = found
        return found

    def learn(self, words: set[str]) -> None:
        """Find the pieces of new words in one walk over their common trie."""
        forward: list[str | None] = [None]
        before = ""
        for word in sorted(words):
            shared, limit = 0, min(len(before), len(word))
            while shared < limit and before[shared] == word[shared]:
                shared += 1
            forward[shared + 1:] = [None] * (len(word) - shared)
            for end in range(DEPTH, len(word), DEPTH):  # bounds the recursion in very long words
                self.last_piece(word, end, forward)
            found, end = [], len(word)
            while end:
                piece = self.last_piece(word, end, forward)
                i = self.ids.get(piece)
                if i is None:
                    found.extend([self.bytes[b] for b in reversed(piece.encode())])
                else:
                    found.append(i)
                end -= len(piece)
            found.reverse()
            self.words[word] = np.array(found, np.int32).tobytes()
            self.words_size += BYTES_PER_ENTRY + len(word) + 4 * len(found)
            before = word

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids one after the other, and where each text's ids begin.

        The last offset is the end. An empty text has no pieces.
        """
        marked = [MARKED_WORD.findall(MARK + x.replace(" ", MARK)) if x else [] for x in texts]
        if self.words_size > CACHE_BYTES:
            self.words.clear()
            self.words_size = 0
        self.learn(set().union(*marked).difference(self.words))
        joined = [b"".join(map(self.words.__getitem__, words)) for words in marked]
        offsets = np.cumsum([0, *map(len, joined)]) // 4
        return np.frombuffer(b"".join(joined), np.int32), offsets.astype(np.int32)

    def decode(self, ids) -> str:
        """The text of the pieces, without the blank that marks its first word."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


MARKED_WORD = re.compile(f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+")


def load_pieces(spark: SparkSession, model_file: str) -> Broadcast:
    """The vocabulary for all tasks. A worker keeps it, with the words it has
    learned, from one task to the next."""
    return share(spark, Pieces(read_small_file(model_file)))


def piece_encoder(pieces: Broadcast):
    """A UDF from text to piece_ids and round_trip, whether they decode to the
    text again; null counts as empty."""
    @F.arrow_udf(T.StructType([T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
                               T.StructField("round_trip", T.BooleanType())]))
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = shared(pieces)
        parts = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            values = [x or "" for x in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
            ids, offsets = vocabulary.encode(values)
            same = [vocabulary.decode(ids[a:b]) == x
                    for x, a, b in zip(values, offsets, offsets[1:], strict=False)]
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, ids), pa.array(same, pa.bool_())],
                                                    ["piece_ids", "round_trip"]))
        return pa.concat_arrays(parts)

    return encode


def piece_decoder(pieces: Broadcast):
    """A UDF from piece ids to text; null gives the empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        vocabulary = shared(pieces)
        return pa.array([vocabulary.decode(x or ()) for x in rows.to_pylist()], pa.string())

    return decode


def encoded_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, piece_ids, n_pieces, and whether decoding gives the text back.

    The round trip fails only for texts that hold the word mark itself, which
    decodes to a blank. Null texts count as empty; repeated rows stay.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = piece_encoder(load_pieces(documents.sparkSession, path))
    return documents.select("doc_id", encode("text").alias("e")).select(
        "doc_id", "e.piece_ids", F.size("e.piece_ids").cast("long").alias("n_pieces"), "e.round_trip")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into pieces and decode them again."""
    return encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
