"""Explicit schemas of the registry's two record versions and of the other inputs.

Records are parsed with ``from_json`` under these schemas. ``id`` is a VARIANT so a
non-string id can be told apart from a string one; values whose JSON shape varies
(v1 labels, v1 ``all``) are VARIANT too and are resolved by their runtime type.
``_corrupt`` receives text that is not a JSON object.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import StructType

CORRUPT = "_corrupt"

V2_RECORD = (
    "id VARIANT, status STRING, established INT, types ARRAY<STRING>, domains ARRAY<STRING>, "
    "names ARRAY<STRUCT<value: STRING, lang: STRING, types: ARRAY<STRING>>>, "
    "locations ARRAY<STRUCT<geonames_id: BIGINT, geonames_details: STRUCT<"
    "name: STRING, lat: DOUBLE, lng: DOUBLE, continent_code: STRING, continent_name: STRING, "
    "country_code: STRING, country_name: STRING, "
    "country_subdivision_code: STRING, country_subdivision_name: STRING>>>, "
    "external_ids ARRAY<STRUCT<type: STRING, preferred: STRING, `all`: ARRAY<STRING>>>, "
    "links ARRAY<STRUCT<type: STRING, value: STRING>>, "
    "relationships ARRAY<STRUCT<type: STRING, id: STRING, label: STRING>>, "
    "admin STRUCT<created: STRUCT<date: STRING, schema_version: STRING>, "
    "last_modified: STRUCT<date: STRING, schema_version: STRING>>, "
    f"{CORRUPT} STRING"
)

V1_RECORD = (
    "id VARIANT, name STRING, status STRING, established INT, types ARRAY<STRING>, "
    "acronyms ARRAY<STRING>, aliases ARRAY<STRING>, labels ARRAY<VARIANT>, links ARRAY<STRING>, "
    "country STRUCT<country_code: STRING, country_name: STRING>, "
    "addresses ARRAY<STRUCT<city: STRING, state: STRING, state_code: STRING, "
    "geonames_city: STRUCT<id: BIGINT, city: STRING, "
    "geonames_admin1: STRUCT<id: BIGINT, name: STRING, code: STRING>>>>, "
    "external_ids MAP<STRING, STRUCT<preferred: STRING, `all`: VARIANT>>, "
    "relationships ARRAY<STRUCT<type: STRING, id: STRING, label: STRING>>, "
    f"{CORRUPT} STRING"
)


def record_schema(record: str, fields: Collection[str] | None = None) -> StructType:
    """The schema ``record`` with its id and only the named top-level fields (None: all)."""
    whole = StructType.fromDDL(record)
    return StructType([f for f in whole if fields is None or f.name in {"id", CORRUPT, *fields}])


JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# The v2 fields read from a folder of one-record files.
V2_FILE_RECORD = (
    "id STRING, status STRING, established INT, "
    "names ARRAY<STRUCT<value: STRING, lang: STRING, types: ARRAY<STRING>>>, "
    "locations ARRAY<STRUCT<geonames_id: BIGINT, geonames_details: STRUCT<"
    "name: STRING, country_code: STRING, country_subdivision_code: STRING, "
    "country_subdivision_name: STRING>>>"
)

RAW_RECORDS = "release_id BIGINT, member STRING, member_pos INT, row_pos BIGINT, raw STRING"

ISSUES = "number BIGINT, title STRING, body STRING, state STRING, html_url STRING"
ISSUE_COMMENTS = "comment_id BIGINT, number BIGINT, body STRING"
