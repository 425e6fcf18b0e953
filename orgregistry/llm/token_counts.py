"""Exact token counts of documents of any length.

Long texts are encoded in overlapping chunks. The end of a chunk and the text that
overlaps it are encoded separately; where both encodings begin a token at a white-space
character that follows another character, the split pattern has a border in every
context, so the tokens before it are final and the next chunk starts there. When no such
border lies in the overlap, the overlap is widened, at last to the whole rest.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orgregistry.llm.byte_level import SPLIT_PATTERN, WHITE_SPACE, read_vocabulary_file, vocabulary

# Characters per chunk and of the first overlap.
CHUNK = 1 << 16
OVERLAP = 256

_BORDER = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")


class TokenCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary_text: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        known = vocabulary(vocabulary_text)
        self.encoding = tiktoken.Encoding("counter", pat_str=SPLIT_PATTERN, mergeable_ranks=known.ids,
                                          special_tokens=known.specials)
        self.chunk, self.overlap = chunk, overlap

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def _starts(self, ids: list[int]) -> list[int]:
        return self.encoding.decode_with_offsets(ids)[1]

    def count(self, text: str) -> int:
        total, start, size, overlap = 0, 0, self.chunk, self.overlap
        while len(text) - start > size:
            chunk = text[start:start + size]
            head = self._starts(self.encode(chunk))
            cut = max(0, size - overlap)
            tail = {cut + s for s in self._starts(self.encode(chunk[cut:]))}
            borders = {m.start() for m in _BORDER.finditer(chunk, cut)}
            common = max(borders & tail & set(head), default=0)
            if not common:
                overlap *= 2
                if overlap > size:
                    size *= 2
                continue
            total += sum(s < common for s in head)
            start, size, overlap = start + common, self.chunk, self.overlap
        return total + len(self.encode(text[start:]))


@lru_cache(maxsize=2)
def _counter(vocabulary_text: str) -> TokenCounter:
    return TokenCounter(vocabulary_text)


def token_count(spark: SparkSession, text: Column | str, vocabulary_file: str) -> Column:
    """The number of tokens of a text column, as a long.

    Special-token strings inside texts count as their one token, and no tokens are added.
    A null or empty text has none.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary_file(vocabulary_file))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
