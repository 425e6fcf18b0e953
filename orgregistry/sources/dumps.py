"""Decoded dump members: schema detection, quarantine and typed records.

``raw_records`` holds one row per element of each dump member. A release's archive
may carry a v1 member, a v2 member, both, repeated copies and junk members. The
version of a member is decided from its first record; per release and version the
member with the highest position is used. Every field query reads the *decoded
records*: rows of used members that parse as JSON objects with a usable string id.

Member-level tables (one row per archive member) are broadcast: their size is
bounded by the archive layout, not by the number of records.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgregistry import schemas
from orgregistry.functions.keys import record_key


def json_member_rows(raw: DataFrame) -> DataFrame:
    """Rows of members named ``*.json`` outside ``__MACOSX``."""
    return raw.where(F.col("member").endswith(".json") & ~F.col("member").startswith("__MACOSX"))


def _version_of(first_raw: Column) -> Column:
    keys = F.json_object_keys(first_raw)
    return (F.when(F.coalesce(F.array_contains(keys, "locations"), F.lit(False)), "v2")
            .when(F.coalesce(F.array_contains(keys, "addresses"), F.lit(False)), "v1")
            .otherwise("error"))


def detect_schema(raw: DataFrame) -> DataFrame:
    """One row per JSON member with its schema version and whether it is used.

    The member's first record is its lowest ``row_pos``: a hash aggregation finds
    that position per member (no sort of the records), and a broadcast join with
    the resulting member-sized table fetches those few texts. ``used`` marks the
    highest ``member_pos`` per release and version, never an ``error`` member.
    """
    rows = json_member_rows(raw)
    first_pos = rows.groupBy("release_id", "member", "member_pos").agg(F.min("row_pos").alias("row_pos"))
    firsts = rows.select("release_id", "member", "row_pos", F.col("raw").alias("first_raw")).join(
        F.broadcast(first_pos), ["release_id", "member", "row_pos"])
    versions = firsts.select("release_id", "member", "member_pos",
                             _version_of(F.col("first_raw")).alias("schema_version")).distinct()
    last = Window.partitionBy("release_id", "schema_version").orderBy(F.col("member_pos").desc())
    return versions.withColumn(
        "used", (F.col("schema_version") != "error") & (F.row_number().over(last) == 1))


def failed_releases(members: DataFrame) -> DataFrame:
    """Releases with a member whose version cannot be decided; such a release fails."""
    return members.where(F.col("schema_version") == "error").select("release_id").distinct()


def used_members(members: DataFrame) -> DataFrame:
    """The used member of each release and version."""
    return members.where("used").select("release_id", "member", "schema_version")


def release_schemas(members: DataFrame) -> DataFrame:
    """Per release, the version its subset is stored in: v2 when a v2 member is used."""
    return (used_members(members).groupBy("release_id")
            .agg(F.max("schema_version").alias("schema_version")))


def parse_records(rows: DataFrame, fields: Collection[str] | None = None) -> DataFrame:
    """Add ``r2`` and ``r1``: ``raw`` parsed under the schema of its ``schema_version``.

    ``fields`` names the record fields to parse besides the id (None: all of them).

    Each text is parsed once: the parsed structs come out of a generator, and the
    optimizer never moves later filters below a generator, so conditions on the
    parse result cannot copy the parse into the scan or into a join.
    """
    is_v2 = F.col("schema_version") == "v2"
    r2 = F.when(is_v2, F.from_json("raw", schemas.record_schema(schemas.V2_RECORD, fields), schemas.JSON_OPTIONS))
    r1 = F.when(~is_v2, F.from_json("raw", schemas.record_schema(schemas.V1_RECORD, fields), schemas.JSON_OPTIONS))
    return rows.select("*", F.inline(F.array(F.struct(r2.alias("r2"), r1.alias("r1")))))


def parse_used_rows(raw: DataFrame, members: DataFrame, fields: Collection[str] | None = None) -> DataFrame:
    """Rows of used members with the record parsed under its version's schema.

    Adds ``schema_version``, ``r2`` (v2 struct or null), ``r1`` (v1 struct or null),
    ``id`` (the string id, null when absent or not a string) and ``reason``
    (``unparsable``, ``null_id`` or null for a decoded record). Only one of the two
    parses runs per row.
    """
    rows = raw.join(F.broadcast(used_members(members)), ["release_id", "member"])
    parsed = parse_records(rows, fields)
    # A field of an unexpected type also fills the corrupt-record column, so only
    # rows flagged there are checked again for being a JSON object at all.
    is_v2 = F.col("schema_version") == "v2"
    corrupt = F.when(is_v2, F.col(f"r2.{schemas.CORRUPT}")).otherwise(F.col(f"r1.{schemas.CORRUPT}"))
    parsed_ok = F.when(corrupt.isNull(), F.lit(True)).otherwise(F.json_object_keys("raw").isNotNull())
    id_var = F.when(is_v2, F.col("r2.id")).otherwise(F.col("r1.id"))
    id_str = F.when(F.schema_of_variant(id_var) == "STRING", F.variant_get(id_var, "$", "string"))
    with_id = parsed.withColumn("id", F.when(parsed_ok, id_str))
    reason = (F.when(~F.coalesce(parsed_ok, F.lit(False)), F.lit("unparsable"))
              .when(F.col("id").isNull() | (F.trim(F.col("id")) == ""), F.lit("null_id")))
    return with_id.withColumn("reason", reason)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows of used members that every subset excludes, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("release_id", "member", "row_pos", "reason")


def decoded_records(raw: DataFrame, members: DataFrame | None = None,
                    fields: Collection[str] | None = None) -> DataFrame:
    """The decoded records of every release in ``raw``, with ``key``.

    Columns: release_id, member, member_pos, row_pos, schema_version, raw, id, key,
    r2, r1 (with the named record ``fields``, or all). A release with a member of undecidable version fails as a whole and
    contributes no records (see :func:`failed_releases`).
    """
    if members is None:
        members = detect_schema(raw)
    parsed = parse_used_rows(raw, members, fields).join(
        F.broadcast(failed_releases(members)), "release_id", "left_anti")
    return (parsed.where(F.col("reason").isNull()).drop("reason")
            .withColumn("key", record_key(F.col("id"))))


def decoded_preferred(decoded: DataFrame, members: DataFrame) -> DataFrame:
    """Decoded records of the version each release stores its subset in."""
    return decoded.join(F.broadcast(release_schemas(members)), ["release_id", "schema_version"])


def duplicate_groups(decoded: DataFrame) -> DataFrame:
    """Keys that occur more than once in a used member, and whether the copies agree.

    Copies are compared through the minimum and maximum SHA-256 digest of their
    text, which aggregates partially, so a key repeated very often does not gather
    its texts in one task.
    """
    h = F.sha2(F.col("raw"), 256)
    return (decoded.groupBy("release_id", "member", "key")
            .agg(F.count(F.lit(1)).alias("copies"), (F.min(h) == F.max(h)).alias("identical"))
            .where(F.col("copies") > 1))
