"""Strict reading of received archive members, each the whole text of one file.

A member counts as a dump only when its text is exactly one valid JSON value and that is an
array of records. Elements are decoded one after another, so a long array never stands in
memory as objects, and their text is passed on as received, without the white space.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNREADABLE, UNKNOWN, NO_RECORDS = "unreadable", "unknown_schema", "no_records"
BATCH_ROWS = 2048

_SPACE = re.compile(r"[ \t\r\n]*")
# A whole string, kept as it is, or white space between tokens.
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\r\n]+')


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only looked at to tell zero from others.
_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=float)


def _value(text: str, at: int) -> tuple[object, int]:
    """The JSON value at a place and the place of what follows it and its white space."""
    try:
        value, end = _DECODER.raw_decode(text, at)
    except RecursionError as problem:
        raise ValueError("nested too deeply") from problem
    return value, _SPACE.match(text, end).end()


def elements(text: str) -> Iterator[tuple[object, str]]:
    """The elements of a text that is exactly one JSON array, each with its own text.

    Raises ``ValueError`` at the first fault, which may come after good elements.
    """
    at = _SPACE.match(text).end()
    if text[at:at + 1] != "[":
        raise ValueError("no array")
    at = _SPACE.match(text, at + 1).end()
    more = text[at:at + 1] != "]"
    while more:
        value, end = _value(text, at)
        yield value, text[at:end]
        more = text[end:end + 1] == ","
        at = _SPACE.match(text, end + 1).end() if more else end
    if text[at:at + 1] != "]" or _SPACE.match(text, at + 1).end() != len(text):
        raise ValueError("the array is broken or something follows it")


def judge(text: str) -> tuple[str | None, str | None, int]:
    """Why a member fails (None if it doesn't), its schema version and its elements.

    Texts without content (an empty array or object, empty text, zero, false or null) have
    neither a failure nor a version.
    """
    try:
        start = _SPACE.match(text).end()
        if text[start:start + 1] != "[":
            value, end = _value(text, start)
            return (UNREADABLE if end < len(text) else UNKNOWN if value else None), None, 0
        first, count = None, 0
        for value, _ in elements(text):
            first = value if not count else first
            count += 1
    except ValueError:
        return UNREADABLE, None, 0
    if not count:
        return None, None, 0
    version = next((v for key, v in (("locations", "v2"), ("addresses", "v1")) if isinstance(first, dict) and key in first), None)
    return (None if version else UNKNOWN), version, count


def judged(content: Column | str) -> Column:
    """:func:`judge` of a text column, as a struct (problem, version, records)."""
    fields = [("problem", pa.string()), ("version", pa.string()), ("records", pa.int64())]

    def run(texts: pa.Array) -> pa.Array:
        rows = [judge(text.as_py()) for text in texts]
        return pa.array([dict(zip(("problem", "version", "records"), row)) for row in rows], pa.struct(fields))

    return F.arrow_udf(run, "struct<problem:string,version:string,records:bigint>")(content)


def json_members(members: DataFrame) -> DataFrame:
    return members.where(F.col("member").endswith(".json") & ~F.col("member").startswith("__MACOSX"))


def archive_verdicts(members: DataFrame) -> DataFrame:
    """Whether each archive is accepted as a whole.

    ``members`` has one row per member (archive_id, member, member_pos, content). The first
    failing member rejects the archive; an accepted one has the version and the element
    count of its last v2 member, or else of its last v1 member.
    """
    found = json_members(members).select("archive_id", "member", "member_pos", judged("content").alias("j"))
    place = F.col("member_pos")

    def last(version: str) -> Column:
        return F.max_by(F.when(F.col("j.version") == version, F.col("j.records")),
                        F.when(F.col("j.version") == version, place))

    failure = F.struct(F.col("j.problem").alias("reason"), "member")
    failed = F.col("j.problem").isNotNull()
    verdicts = found.groupBy("archive_id").agg(
        F.min_by(F.when(failed, failure), F.when(failed, place)).alias("f"), last("v2").alias("v2"), last("v1").alias("v1"))
    count = F.coalesce("v2", "v1")
    accepted = F.col("f").isNull() & count.isNotNull()
    version = F.when(F.col("v2").isNotNull(), "v2").otherwise("v1")
    return members.select("archive_id").distinct().join(verdicts, "archive_id", "left").select(
        "archive_id", accepted.alias("accepted"),
        F.when(~accepted, F.coalesce("f.reason", F.lit(NO_RECORDS))).alias("reason"), F.col("f.member").alias("member"),
        F.when(accepted, version).alias("schema_version"), F.when(accepted, count).alias("record_count"))


def member_records(members: DataFrame) -> DataFrame:
    """One row per element of every JSON array member, as decoded dumps are stored.

    ``raw`` is the element's text without white space between its tokens: member order,
    escapes and numbers stay as received.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, member, member_pos, content in batch.itertuples(index=False):
                rows = []
                for row_pos, (_, text) in enumerate(elements(content) if content.lstrip(" \t\r\n").startswith("[") else ()):
                    rows.append((archive, member, member_pos, row_pos, _STRING_OR_SPACE.sub(r"\1", text)))
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows)

    return json_members(members).select("archive_id", "member", "member_pos", "content").mapInPandas(
        decode, "archive_id bigint, member string, member_pos int, row_pos bigint, raw string")
