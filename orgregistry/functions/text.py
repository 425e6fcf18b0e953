"""Text folding for accent- and case-insensitive search.

Two rules exist. The default (search) rule decomposes with Unicode NFKD, removes the
combining diacritical marks U+0300..U+036F and lowercases, so ``ß`` stays ``ß``.
The casefold rule removes every character with a nonzero combining class and
applies full case folding, so ``ß`` becomes ``ss``.

Spark has no NFKD function, so decomposition runs in an Arrow UDF that calls
Arrow's vectorized ``utf8_normalize``; mark removal and lowercasing then run in
the JVM as built-in expressions.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Combining diacritical marks removed by the default fold.
COMBINING_MARKS = "[\\u0300-\\u036f]"


@F.arrow_udf(StringType())
def nfkd(values: pa.Array) -> pa.Array:
    """Unicode NFKD decomposition of a string column."""
    return pc.utf8_normalize(values, "NFKD")


@F.arrow_udf(ArrayType(StringType()))
def nfkd_list(values: pa.Array) -> pa.Array:
    """NFKD of every element of an ``array<string>`` column, nulls kept."""
    flat = pc.list_flatten(values)
    lengths = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pc.utf8_normalize(flat, "NFKD"),
                                    mask=values.is_null())


def _casefold_one(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


@F.arrow_udf(StringType())
def casefold_text(values: pa.Array) -> pa.Array:
    """The casefold rule, per string (full case folding has no Arrow kernel)."""
    return pa.array([_casefold_one(v) for v in values.to_pylist()], pa.string())


def _strip_and_lower(col: Column) -> Column:
    return F.lower(F.regexp_replace(col, COMBINING_MARKS, ""))


def fold(col: Column) -> Column:
    """The default search fold of a string column (null stays null)."""
    return _strip_and_lower(nfkd(col))


def fold_all(arr: Column) -> Column:
    """The default search fold of every element of an ``array<string>`` column."""
    return F.transform(nfkd_list(arr), _strip_and_lower)


def fold_literal(text: str | None) -> str:
    """The default fold of one driver-side value, such as a search request's text."""
    decomposed = unicodedata.normalize("NFKD", text or "")
    stripped = "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F)
    return stripped.lower()
