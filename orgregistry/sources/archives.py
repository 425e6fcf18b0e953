"""Reading dump archives: ZIP files holding JSON arrays of records.

Each archive is opened by one executor task straight from shared storage (only
paths travel through Spark, never whole archives). JSON members are decoded
incrementally, element by element, so a member far larger than memory is read in
bounded batches. Archives are the unit of parallelism; the decoded rows are
repartitioned afterwards so later stages are not limited to one task per archive.
"""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry import schemas
from orgregistry.sinks.files import _fs

BATCH_ROWS = 2048
CHUNK_CHARS = 1 << 20
_DECODER = json.JSONDecoder()


def _skip_space(buf: str, i: int) -> int:
    while i < len(buf) and buf[i] in " \t\r\n":
        i += 1
    return i


def iter_array_elements(stream: io.TextIOBase) -> Iterator[object]:
    """Elements of a JSON array read from a text stream, one at a time.

    Yields nothing when the text is not an array or the array is empty, and raises
    ``ValueError`` when an array is broken or cut off. The buffer holds at most one
    element plus one read chunk.
    """
    buf = stream.read(CHUNK_CHARS)
    i = _skip_space(buf, 0)
    if i >= len(buf) or buf[i] != "[":
        return
    i += 1
    expect_value = True
    while True:
        i = _skip_space(buf, i)
        while i >= len(buf):
            more = stream.read(CHUNK_CHARS)
            if not more:
                raise ValueError("the array is cut off")
            buf, i = buf[i:] + more, 0
            i = _skip_space(buf, i)
        ch = buf[i]
        if ch == "]":
            return
        if ch == ",":
            i += 1
            expect_value = True
            continue
        if not expect_value:
            raise ValueError("a comma is missing between elements")
        exhausted = False
        while True:
            try:
                value, end = _DECODER.raw_decode(buf, i)
                # A number (or literal) ending at the buffer's end may continue in
                # the next chunk, so it only counts once more text has been seen.
                if end < len(buf) or exhausted:
                    break
            except json.JSONDecodeError:
                if exhausted:
                    raise ValueError("an element is broken") from None
            more = stream.read(CHUNK_CHARS)
            exhausted = not more
            buf, i = buf[i:] + more, 0
        yield value
        expect_value = False
        i = end


def _is_json_member(name: str) -> bool:
    return name.endswith(".json") and not name.startswith("__MACOSX")


def _elements_of(text: io.TextIOBase, path: str, member: str) -> Iterator[object]:
    try:
        yield from iter_array_elements(text)
    except ValueError as problem:
        raise ValueError(f"{path}, member {member}: {problem}") from problem


def decode_archive(path: str, release_id: int) -> Iterator[pd.DataFrame]:
    """Rows (release_id, member, member_pos, row_pos, raw) of one archive, in batches."""
    fs, local = _fs(path)
    with fs.open_input_file(local) as handle, zipfile.ZipFile(handle) as archive:
        for member_pos, info in enumerate(archive.infolist()):
            if info.is_dir() or not _is_json_member(info.filename):
                continue
            rows: list[tuple] = []
            with archive.open(info) as raw_member:
                text = io.TextIOWrapper(raw_member, encoding="utf-8")
                for row_pos, value in enumerate(_elements_of(text, path, info.filename)):
                    raw = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
                    rows.append((release_id, info.filename, member_pos, row_pos, raw))
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=["release_id", "member", "member_pos",
                                                          "row_pos", "raw"])
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["release_id", "member", "member_pos", "row_pos", "raw"])


def read_dump_archives(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """One row per array element of every JSON member of every ``<release_id>.zip``.

    Non-JSON members, ``__MACOSX`` members and members that are not arrays yield
    nothing; a damaged array fails the job and names its archive and member. ``raw`` is compact JSON with the original key order, nulls, unknown
    fields and non-ASCII characters.
    """
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
             .select("path"))
    paths = paths.select("path", F.regexp_extract("path", r"([^/]*)\.zip$", 1).cast("long")
                         .alias("release_id"))
    paths = paths.repartition(max(1, paths.count()))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, release_id in zip(batch["path"], batch["release_id"]):
                yield from decode_archive(path, int(release_id))

    rows = paths.mapInPandas(decode, schemas.RAW_RECORDS)
    # Round-robin, not by member: one member may hold a third of all rows.
    return rows.repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
