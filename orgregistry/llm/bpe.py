"""Exact byte-level BPE by dynamic programming over prefixes.

The BPE encoding of every prefix of a piece ends in exactly one token. An automaton over
the vocabulary reports the tokens that end at each position; the one that can stand next
to the last token of the prefix before it is that unique last token. Following the last
tokens back from the end gives the ids, in time linear in the matches.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orgregistry.llm.byte_level import SPLIT_PATTERN, WHITE_SPACE, read_vocabulary_file, vocabulary
from orgregistry.llm.memory import release_unused

# Remembered words and token pairs per Python worker; both memories start afresh when full.
WORDS_KEPT = 500_000
PAIRS_KEPT = 1_000_000

_PIECES = regex.compile(SPLIT_PATTERN)
# White space with the letters or other characters behind it: cuts only where the split
# pattern always cuts. Letters are Latin here and end before an ASCII character.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_WORDS = re.compile(f"[{WHITE_SPACE}]*+[{_LETTERS}]++(?![^\\x00-\\x7f])|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


class PrefixEncoder:
    """Encodes texts under one vocabulary and decodes ids."""

    def __init__(self, vocabulary_text: str, words_kept: int = WORDS_KEPT):
        known, self.words_kept = vocabulary(vocabulary_text), words_kept
        self.bytes_of, self.specials = known.bytes_of, known.specials
        self.rank = {pair: i for i, pair in enumerate(known.merges)}
        self.parts = dict(zip(known.made, known.merges))
        self.made_at = {token: i for i, token in enumerate(known.made)}
        self.length = [len(known.bytes_of.get(i, b"")) for i in range(max(known.bytes_of) + 1)]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in known.ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.special = re.compile("(" + "|".join(
            re.escape(s) for s in sorted(self.specials, key=len, reverse=True)) + ")") if self.specials else None
        self.pairs: dict[int, bool] = {}  # by left token << 32 | right token
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.words: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that stood at one edge of a token while it was built, each with the
        merge that absorbed it (infinite for the token itself)."""
        if (token, side) in self.edges:
            return self.edges[token, side]
        whole = token
        found: list[tuple[int, float]] = [(token, float("inf"))]
        while token in self.parts:
            absorbed = self.made_at[token]
            token = self.parts[token][side]
            found.append((token, absorbed))
        self.edges[whole, side] = found
        return found

    def can_adjoin(self, a: int, b: int) -> bool:
        """Whether BPE leaves ``a`` followed by ``b`` as they are.

        It does unless some part at the end of ``a`` and some part at the start of ``b``
        have a merge of their own that comes before both are absorbed; of equal merges
        the left one goes first.
        """
        known = self.pairs.get(a << 32 | b)
        if known is None:
            known, right = True, self._edge(b, 0)
            for x, x_end in self._edge(a, 1):
                for y, y_end in right:
                    merged = self.rank.get((x, y))
                    if merged is not None and merged < x_end and merged <= y_end:
                        known = False
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            self.pairs[a << 32 | b] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one piece of the split pattern."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1")  # one character per byte
        # By the position of the prefix's last byte; the entry behind them is the empty prefix.
        last, length, known = [-1] * (len(piece) + 1), self.length, self.pairs.get
        for at, token in self.automaton.iter(piece):
            if last[at] < 0:
                before = last[at - length[token]]
                if before >= 0:
                    fits = known(before << 32 | token)
                    if not (self.can_adjoin(before, token) if fits is None else fits):
                        continue
                last[at] = token
        ids, at = [], len(piece) - 1
        while at >= 0:
            ids.append(last[at])
            at -= length[last[at]]
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        if not (word[1:] if word[0] == " " else word).isalpha():  # letters alone are one piece
            pieces = _PIECES.findall(word)
            if len(pieces) > 1:  # a word and its punctuation: the word is often known without it
                return b"".join([self.words.get(piece) or self._word(piece) for piece in pieces])
        packed = array("i", self.encode_piece(word)).tobytes()
        if len(self.words) >= self.words_kept:
            self.words.clear()
        if len(word) <= 64:
            self.words[word] = packed
        return packed

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as consecutive 32-bit integers."""
        if self.special and self.special.search(text):
            return b"".join(np.int32(self.specials[part]).tobytes() if part in self.specials
                            else self.encode_packed(part) for part in self.special.split(text) if part)
        known = self.words.get
        return b"".join([known(word) or self._word(word) for word in _WORDS.findall(text)])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(vocabulary_text: str, words_kept: int = WORDS_KEPT) -> PrefixEncoder:
    return PrefixEncoder(vocabulary_text, words_kept)


def bpe_encode(spark: SparkSession, text: Column | str, vocabulary_file: str, words_kept: int = WORDS_KEPT) -> Column:
    """The token ids of a text column as ``array<int>``; null and empty texts have none.

    Special-token strings inside texts become their one id; no tokens are added. Texts of any
    length are encoded whole. Workers remember up to ``words_kept`` words; fewer take less
    memory and more time.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary_file(vocabulary_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value, words_kept)
        packed = [encoder.encode_packed(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        values = pa.array(np.frombuffer(b"".join(packed), np.int32))
        release_unused()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return encode(text)


def bpe_decode(spark: SparkSession, ids: Column | str, vocabulary_file: str) -> Column:
    """The text of an ``array<int>`` column of token ids; null ids give an empty text."""
    shared = spark.sparkContext.broadcast(read_vocabulary_file(vocabulary_file))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        return pa.array([encoder.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows],
                        pa.string())

    return decode(ids)
