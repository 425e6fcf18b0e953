"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes. The ends of their tokens, counted in bytes, are looked
up in one table per side; ends that both have cut the text into groups of tokens that
cover each other exactly, and inside a group every two tokens that overlap are linked.
Over a whole corpus the links tell which token of one vocabulary goes with which of the
other, as needed to compare or distil models with different vocabularies.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgregistry.llm.byte_level import SPLIT_PATTERN, WHITE_SPACE, read_vocabulary_file, vocabulary
from orgregistry.session import cut_lineage

# Id pairs that are sent to every executor at once (about 40 MB); more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
# Characters of a text that are split into tokens at once, at a place where tokens end anyway.
CHUNK = 1 << 16

_BORDER = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")
_SPACE_MARK = "▁"
# Signs of groups in writing, as the last byte of a 64-bit integer.
_COMMA, _BAR, _SEMICOLON = [np.uint64(ord(sign) << 56) for sign in ",|;"]


class ByteLevelSide:
    """A byte-level BPE vocabulary; strings of special tokens in a text are plain text."""

    def __init__(self, vocabulary_text: str):
        known = vocabulary(vocabulary_text)
        self.encoding = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=known.ids, special_tokens={})
        self.bytes_of = [known.bytes_of.get(i, b"") for i in range(max(known.bytes_of) + 1)]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        while border := len(text) - start > CHUNK and _BORDER.search(text, start + CHUNK):
            ids += self.encoding.encode_ordinary(text[start:border.start()])
            start = border.start()
        return ids + self.encoding.encode_ordinary(text[start:])


class PieceSide:
    """A vocabulary of pieces with byte fallback, which puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace(_SPACE_MARK, " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode_as_ids(text, num_threads=1)

    def normalized(self, text: str) -> str:
        """What the pieces of a text add up to."""
        return self.model.normalize(text).replace(_SPACE_MARK, " ")


def _digits(count: int) -> np.ndarray:
    """The ids below ``count`` in writing: their digits are the first bytes of an integer,
    whose last byte is free for the sign that follows."""
    return np.array([int.from_bytes(str(i).encode(), "little") for i in range(count)], "<u8")


class Aligner:
    """Aligns the tokens that two vocabularies give for one text."""

    def __init__(self, vocabulary_text: str, model: bytes):
        self.a, self.b = ByteLevelSide(vocabulary_text), PieceSide(model)
        self.a_sizes, self.b_sizes = [np.array(list(map(len, side.bytes_of))) for side in (self.a, self.b)]
        self.a_digits, self.b_digits = [_digits(len(side.bytes_of)) for side in (self.a, self.b)]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens of both sides, groups, the groups written as ``a1,a2|b1;a3|b2``, and links as a id * 2^32 + b id."""
        nothing = 0, 0, 0, "", np.zeros(0, np.int64)
        # Byte-level tokens always give back the text; pieces give back the normalized one.
        if not text or self.b.normalized(text) != " " + text:
            return nothing
        a, b = np.array(self.a.encode(" " + text), np.int64), np.array(self.b.encode(text), np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        size = len(text.encode()) + 1
        if not len(a) or not len(b) or not a_ends[-1] == b_ends[-1] == size:
            return nothing
        ends_a, ends_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        ends_a[a_ends] = ends_b[b_ends] = True
        # A group ends behind the tokens whose end both sides have.
        a_last, b_last = ends_b[a_ends], ends_a[b_ends]
        groups = self._written(a, b, a_last, b_last)
        # Between two ends of any side lie the bytes that one token of each side shares.
        ends = np.flatnonzero(ends_a | ends_b)
        a_at, b_at = [np.cumsum(own[ends]) - own[ends] for own in (ends_a, ends_b)]
        return len(a), len(b), int(a_last.sum()), groups, a[a_at] << 32 | b[b_at]

    def _written(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """The groups in writing; ``a_last`` and ``b_last`` mark the last token of each group."""
        a_to, b_to = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        told = np.empty(len(a) + len(b), "<u8")
        told[np.arange(len(a)) + np.append(0, b_to)[a_group]] = self.a_digits[a] | np.where(a_last, _BAR, _COMMA)
        told[np.arange(len(b)) + a_to[b_group]] = self.b_digits[b] | np.where(b_last, _SEMICOLON, _COMMA)
        characters = told.view(np.uint8)
        return characters[characters != 0][:-1].tobytes().decode()


@lru_cache(maxsize=2)
def _aligner(vocabulary_text: str, model: bytes) -> Aligner:
    return Aligner(vocabulary_text, model)


_ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>")


def aligned_texts(docs: DataFrame, text_column: str, vocabulary_file: str, model_file: str,
                  told: Callable[[str], str] = str) -> Column:
    """The alignment of every text as one struct.

    ``groups`` holds ``told`` of the groups written as ``a1,a2|b1;a3|b2,b3`` (the text
    itself by default; a digest keeps large tables small) and is empty without tokens;
    ``pairs`` are the distinct linked id pairs (a id * 2^32 + b id) and ``times`` their
    links. Null and empty texts, and those that a vocabulary does not give back byte for
    byte, have no tokens.
    """
    context = docs.sparkSession.sparkContext
    with open(model_file, "rb") as source:
        shared = context.broadcast((read_vocabulary_file(vocabulary_file), source.read()))

    def align(texts: pa.Array) -> pa.Array:
        aligner = _aligner(*shared.value)
        counts, groups, pairs, times = [], [], [], []
        for text in texts:
            n_a, n_b, n_groups, written, links = aligner.align(text.as_py())
            distinct, number = np.unique(links, return_counts=True)
            counts.append((n_a, n_b, n_groups, len(links)))
            groups.append(told(written) if written else "")
            pairs.append(distinct)
            times.append(number)
        ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        columns = [pa.array(column, pa.int64()) for column in zip(*counts)] or [pa.array([], pa.int64())] * 4
        flat = [pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for parts in (pairs, times)]
        return pa.StructArray.from_arrays(
            [*columns, pa.array(groups, pa.string()), *[pa.ListArray.from_arrays(ends, values) for values in flat]],
            names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return F.arrow_udf(align, f"struct<{_ALIGNED.replace(' ', ':').replace(',:', ',')}>")(text_column)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus each id pair has, and whether its b id has none with more."""
    counts = (aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("count")))
    most = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(2 ** 32 - 1))))
    return counts.select(F.col("pairs").alias("pair"), "count", (F.col("count") == most).alias("best"))


def linked_tokens(docs: DataFrame, vocabulary_file: str, model_file: str, id_column: str = "doc_id",
                  text_column: str = "text", told: Callable[[str], str] = str) -> DataFrame:
    """Every document's alignment between two tokenizers, weighed by the whole corpus.

    One row per row of ``docs``, repeated and null ids included: its id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose pair is the most frequent one of its b
    id in the corpus, ties included), count_sum (the corpus-wide counts of its links added
    up) and groups (see :func:`aligned_texts`). Documents without tokens have zeros.
    """
    found = aligned_texts(docs, "text", vocabulary_file, model_file, told)
    aligned = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                                      F.col(text_column).alias("text")).select("row", "id", found.alias("f"))
                          .select("row", "id", "f.*"))
    counts = cut_lineage(pair_counts(aligned))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts, F.col("pairs") == F.col("pair"))
    weighed = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                       F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(weighed, "row", "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups")
