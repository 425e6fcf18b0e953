"""Jobs over the decoded records of every release: member versions, quarantine,
per-record fields, the flat table, text folding and regional subsets.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. Field jobs read every decoded record of every release, so they scale
with the dumps; all of them are single-pass projections (no shuffle) except the
member table, whose aggregation is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry import config
from orgregistry.config import Region
from orgregistry.functions import fields
from orgregistry.functions.lists import clean_list, or_empty, variant_as_list
from orgregistry.functions.text import casefold_text, fold
from orgregistry.operators import flat as flat_ops
from orgregistry.operators import profiles
from orgregistry.operators import subset as subset_ops
from orgregistry.plans.context import PLACE_FIELDS, Registry
from orgregistry.sources import dumps

RECORD_ID = ("release_id", "member", "row_pos")


def _decoded(spark: SparkSession, root: str, *parsed: str) -> DataFrame:
    """Decoded records with only the record fields named in ``parsed``."""
    return Registry.shared(spark, root).decoded(parsed)


def _per_record(spark: SparkSession, root: str, *parsed: str, **cols) -> DataFrame:
    return _decoded(spark, root, *parsed).select(*RECORD_ID, *[c.alias(n) for n, c in cols.items()])


# --- members ------------------------------------------------------------------------


def detect_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON member of every release with its version and whether it is used."""
    return Registry.shared(spark, root).members.select(
        "release_id", "member", "member_pos", "schema_version", "used")


def dump_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of used members that are not JSON objects or lack a usable id.

    Every subset excludes these rows; the table is written so curators can review it.
    """
    from orgregistry.sinks.files import write_table

    rows = dumps.quarantine(Registry.shared(spark, root).parsed([]))
    return write_table(spark, rows, "quarantine")


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Keys that occur more than once in a used member, and whether the copies agree."""
    return dumps.duplicate_groups(_decoded(spark, root))


# --- fields -------------------------------------------------------------------------


def record_key(spark: SparkSession, root: str) -> DataFrame:
    """The key (last path segment of the id) of every decoded record."""
    return _decoded(spark, root).select(*RECORD_ID, "key")


def display_name(spark: SparkSession, root: str) -> DataFrame:
    """The display name of every decoded record."""
    return _per_record(spark, root, "names", "name", display_name=fields.display_name())


def acronyms(spark: SparkSession, root: str) -> DataFrame:
    """The acronyms of every decoded record in stored order, repeats kept."""
    return _per_record(spark, root, "names", "acronyms", acronyms=fields.acronyms())


def alt_names(spark: SparkSession, root: str) -> DataFrame:
    """Labels and aliases of every decoded record without the display name, empties and repeats."""
    return _per_record(spark, root, "names", "name", "labels", "aliases", alt_names=fields.alt_names())


def name_groups(spark: SparkSession, root: str) -> DataFrame:
    """The names of every v2 record by group: display, alias, acronym, label."""
    return profiles.name_groups(_decoded(spark, root, "names"))


def primary_city(spark: SparkSession, root: str) -> DataFrame:
    """The first non-empty city of every decoded record, or an empty string."""
    return _per_record(spark, root, "locations", "addresses", primary_city=fields.primary_city())


def all_cities(spark: SparkSession, root: str) -> DataFrame:
    """The distinct non-empty cities of every decoded record in stored order."""
    return _per_record(spark, root, "locations", "addresses", cities=fields.all_cities())


def location_label(spark: SparkSession, root: str) -> DataFrame:
    """City, subdivision and country of the first location of every v2 record."""
    v2 = _decoded(spark, root, "locations").where(F.col("schema_version") == "v2")
    return v2.select(*RECORD_ID, fields.location_label().alias("location_label"))


def core_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Types, status, founding year and admin dates of every decoded record, as text."""
    return _per_record(spark, root, "types", "status", "established", "admin",
                       types=fields.types(), status=fields.status(), established=fields.established(), created=fields.created(),
                       modified=fields.modified())


def clean_list_values(spark: SparkSession, root: str) -> DataFrame:
    """Each v1 external-id entry's ``all`` (a string or a list) as a clean list."""
    v1 = _decoded(spark, root, "external_ids").where(F.col("schema_version") == "v1")
    entries = v1.select(*RECORD_ID, F.explode(F.col("r1.external_ids")).alias("id_type", "e"))
    return entries.select(*RECORD_ID, "id_type",
                          clean_list(variant_as_list(F.col("e.all"))).alias("id_values"))


def external_ids(spark: SparkSession, root: str) -> DataFrame:
    """ISNI, funder and Wikidata identifiers of every decoded record."""
    cols = {col: fields.external_id_values(v2, v1) for v2, v1, col in config.EXTERNAL_ID_TYPES}
    return _per_record(spark, root, "external_ids", **cols)


def _preferred_entries(decoded: DataFrame) -> DataFrame:
    v2 = decoded.where(F.col("schema_version") == "v2")
    entries = v2.select(*RECORD_ID, F.posexplode(or_empty(F.col("r2.external_ids"))).alias("entry_pos", "e"))
    value = F.coalesce(F.nullif(F.col("e.preferred"), F.lit("")),
                       F.nullif(F.get(or_empty(F.col("e.all")), 0), F.lit("")))
    return (entries.select(*RECORD_ID, F.col("entry_pos").cast("int").alias("entry_pos"),
                           F.col("e.type").alias("id_type"), value.alias("value"))
            .where(F.col("value").isNotNull()))


def preferred_external_id(spark: SparkSession, root: str) -> DataFrame:
    """One preferred value per external-id entry of every v2 record."""
    return _preferred_entries(_decoded(spark, root, "external_ids"))


def external_id_urls(spark: SparkSession, root: str) -> DataFrame:
    """A label and a resolver address for each preferred external identifier."""
    entries = _preferred_entries(_decoded(spark, root, "external_ids"))
    label = F.col("id_type")
    url = F.lit(None).cast("string")
    for kind, name, prefix in reversed(config.EXTERNAL_ID_RESOLVERS):
        value = F.col("value")
        if kind == "isni":
            value = F.regexp_replace(value, r"(?U)\s", "")
        label = F.when(F.col("id_type") == kind, F.lit(name)).otherwise(label)
        url = F.when(F.col("id_type") == kind, F.concat(F.lit(prefix), value)).otherwise(url)
    return entries.select(*RECORD_ID, "entry_pos", label.alias("label"), url.alias("url"))


def web_links(spark: SparkSession, root: str) -> DataFrame:
    """The website and the labelled links of every decoded record."""
    return _per_record(spark, root, "links", website=fields.website(), links=fields.link_list())


def relationships_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Target keys of every decoded record's relationships in five typed lists."""
    return _per_record(spark, root, "relationships", **fields.relationship_lists())


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded record as the 19-column text table."""
    return flat_ops.flatten_records(Registry.shared(spark, root).decoded())


def fold_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct name text of the registry and its companions, folded two ways.

    Texts are deduplicated before folding, so each distinct text crosses into
    Python once for the casefold rule.
    """
    reg = Registry.shared(spark, root)
    decoded = reg.decoded(["names", "name", "labels", "aliases"])
    v2 = decoded.where(F.col("schema_version") == "v2").select(
        F.explode(F.transform(fields.names(), lambda n: n["value"])).alias("text"))
    v1_rows = decoded.where(F.col("schema_version") == "v1")
    v1_names = v1_rows.select(F.col("r1.name").alias("text"))
    v1_labels = v1_rows.select(F.explode(F.transform(
        F.coalesce(F.col("r1.labels"), F.array().cast("array<variant>")),
        lambda v: F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
        .otherwise(F.try_variant_get(v, "$.label", "string")))).alias("text"))
    v1_aliases = v1_rows.select(F.explode(or_empty(F.col("r1.aliases"))).alias("text"))
    comp = reg.tables.companions
    c_names = comp.select(F.col("display_name").alias("text"))
    c_alts = comp.select(F.explode(or_empty(F.col("display_name_alternatives"))).alias("text"))
    texts = (v2.unionByName(v1_names).unionByName(v1_labels).unionByName(v1_aliases)
             .unionByName(c_names).unionByName(c_alts)
             .where(F.col("text").isNotNull()).distinct())
    return texts.select("text", fold(F.col("text")).alias("folded"),
                        casefold_text(F.col("text")).alias("casefolded"))


# --- regions --------------------------------------------------------------------------


def _region_filter(spark: SparkSession, root: str, version: str, region: Region) -> DataFrame:
    reg = Registry.shared(spark, root, region)
    parsed = reg.parsed(PLACE_FIELDS).join(F.broadcast(dumps.failed_releases(reg.members)), "release_id", "left_anti")
    return subset_ops.region_filter(parsed.where(F.col("reason").isNull() | (F.col("reason") == "null_id")),
                                    version, region)


def region_filter_v2(spark: SparkSession, root: str, region: Region = config.SAXONY) -> DataFrame:
    """v2 rows in the region: country and subdivision inside one location."""
    return _region_filter(spark, root, "v2", region)


def region_filter_v1(spark: SparkSession, root: str, region: Region = config.SAXONY) -> DataFrame:
    """v1 rows in the region: by admin1 id, or by state code or name for the country."""
    return _region_filter(spark, root, "v1", region)


def region_subset(spark: SparkSession, root: str, region: Region = config.SAXONY) -> DataFrame:
    """The region's records of every release, unchanged, across both versions."""
    return Registry.shared(spark, root, region).subset.select(
        "release_id", "row_pos", "key", "schema_version", "raw")


def lost_region_records(spark: SparkSession, root: str, region: Region = config.SAXONY) -> DataFrame:
    """Region records of a v1 member that the release's v2 member lacks, per release.

    A release that carries both versions stores its subset in v2, so such records
    drop out of the published subset; curators review them here.
    """
    reg = Registry.shared(spark, root, region)
    return subset_ops.lost_region_records(reg.decoded(PLACE_FIELDS), reg.members, region)


def multi_region_subsets(spark: SparkSession, root: str,
                         regions: Sequence[Region] = (config.SAXONY, config.BAVARIA)) -> DataFrame:
    """Subsets of several regions of the newest release in one pass over its records."""
    reg = Registry.shared(spark, root)
    out = subset_ops.multi_region_subsets(reg.newest_decoded(PLACE_FIELDS), reg.newest_members, regions)
    return out.select("region", "row_pos", "key")


# --- expected results as DuckDB statements ----------------------------------------------
# The member table and the decoded records, as common table expressions over the
# raw_records view; the statements below build on them.

MEMBERS_SQL = """
members AS (
  SELECT release_id, member, member_pos,
         CASE WHEN json_valid(first_raw) AND json_type(first_raw) = 'OBJECT'
                   AND list_contains(json_keys(first_raw), 'locations') THEN 'v2'
              WHEN json_valid(first_raw) AND json_type(first_raw) = 'OBJECT'
                   AND list_contains(json_keys(first_raw), 'addresses') THEN 'v1'
              ELSE 'error' END AS schema_version
  FROM (SELECT release_id, member, member_pos, arg_min(raw, row_pos) AS first_raw
        FROM raw_records
        WHERE suffix(member, '.json') AND NOT starts_with(member, '__MACOSX')
        GROUP BY release_id, member, member_pos)),
flagged AS (
  SELECT *, schema_version <> 'error' AND row_number() OVER (
              PARTITION BY release_id, schema_version ORDER BY member_pos DESC) = 1 AS used
  FROM members)"""

DECODED_SQL = MEMBERS_SQL + """,
decoded AS (
  SELECT r.release_id, r.member, r.row_pos, r.raw, f.schema_version, r.raw ->> '$.id' AS id,
         regexp_extract(rtrim(r.raw ->> '$.id', '/'), '[^/]*$') AS key
  FROM raw_records r JOIN flagged f USING (release_id, member)
  WHERE f.used
    AND r.release_id NOT IN (SELECT release_id FROM flagged WHERE schema_version = 'error')
    AND json_valid(r.raw) AND json_type(r.raw) = 'OBJECT'
    AND json_type(r.raw, '$.id') = 'VARCHAR' AND trim(r.raw ->> '$.id') <> '')"""

OBJECT_ROWS_SQL = """,
objects AS (
  SELECT r.release_id, r.member, r.row_pos, r.raw, f.schema_version,
         CASE WHEN json_type(r.raw, '$.id') = 'VARCHAR' THEN r.raw ->> '$.id' END AS id
  FROM raw_records r JOIN flagged f USING (release_id, member)
  WHERE f.used
    AND r.release_id NOT IN (SELECT release_id FROM flagged WHERE schema_version = 'error')
    AND json_valid(r.raw) AND json_type(r.raw) = 'OBJECT')"""

V2_IN_REGION_SQL = """EXISTS (
    SELECT 1 FROM unnest(CAST(json_extract(d.raw, '$.locations') AS JSON[])) AS t(l)
    WHERE l ->> '$.geonames_details.country_code' = 'DE'
      AND (l ->> '$.geonames_details.country_subdivision_code' = 'SN'
           OR l ->> '$.geonames_details.country_subdivision_name' = 'Saxony'))"""

V1_IN_REGION_SQL = """(
    EXISTS (SELECT 1 FROM unnest(CAST(json_extract(d.raw, '$.addresses') AS JSON[])) AS t(a)
            WHERE a ->> '$.geonames_city.geonames_admin1.id' = '2842566')
    OR (d.raw ->> '$.country.country_code' = 'DE' AND EXISTS (
            SELECT 1 FROM unnest(CAST(json_extract(d.raw, '$.addresses') AS JSON[])) AS t(a)
            WHERE a ->> '$.state_code' = 'DE-SN' OR a ->> '$.state' = 'Saxony')))"""

REGION_FILTER_V2_SQL = "WITH " + MEMBERS_SQL + OBJECT_ROWS_SQL + """
SELECT release_id, row_pos, id FROM objects d WHERE schema_version = 'v2' AND """ + V2_IN_REGION_SQL + "\n"

REGION_FILTER_V1_SQL = "WITH " + MEMBERS_SQL + OBJECT_ROWS_SQL + """
SELECT release_id, row_pos, id FROM objects d WHERE schema_version = 'v1' AND """ + V1_IN_REGION_SQL + "\n"

SUBSET_SQL = DECODED_SQL + """,
in_v2 AS (
  SELECT release_id, id FROM decoded d
  WHERE schema_version = 'v2' AND EXISTS (
    SELECT 1 FROM unnest(CAST(json_extract(d.raw, '$.locations') AS JSON[])) AS t(l)
    WHERE l ->> '$.geonames_details.country_code' = 'DE'
      AND (l ->> '$.geonames_details.country_subdivision_code' = 'SN'
           OR l ->> '$.geonames_details.country_subdivision_name' = 'Saxony'))),
in_v1 AS (
  SELECT release_id, id FROM decoded d
  WHERE schema_version = 'v1' AND (
    EXISTS (SELECT 1 FROM unnest(CAST(json_extract(d.raw, '$.addresses') AS JSON[])) AS t(a)
            WHERE a ->> '$.geonames_city.geonames_admin1.id' = '2842566')
    OR (d.raw ->> '$.country.country_code' = 'DE' AND EXISTS (
            SELECT 1 FROM unnest(CAST(json_extract(d.raw, '$.addresses') AS JSON[])) AS t(a)
            WHERE a ->> '$.state_code' = 'DE-SN' OR a ->> '$.state' = 'Saxony')))),
ids AS (SELECT * FROM in_v2 UNION SELECT * FROM in_v1),
preferred AS (SELECT release_id, max(schema_version) AS schema_version FROM flagged
              WHERE used GROUP BY release_id),
subset AS (
  SELECT d.release_id, d.row_pos, d.key, d.id, d.schema_version, d.raw
  FROM decoded d JOIN preferred p USING (release_id, schema_version)
  WHERE (d.release_id, d.id) IN (SELECT (release_id, id) FROM ids))"""

REGION_SUBSET_SQL = "WITH " + SUBSET_SQL + """
SELECT release_id, row_pos, key, schema_version, raw FROM subset
"""

DETECT_SCHEMA_SQL = "WITH " + MEMBERS_SQL + """
SELECT release_id, member, member_pos, schema_version, used FROM flagged
"""

RECORD_KEY_SQL = "WITH " + DECODED_SQL + """
SELECT release_id, member, row_pos, key FROM decoded
"""

DUMP_ROW_QUARANTINE_SQL = "WITH " + MEMBERS_SQL + """
SELECT r.release_id, r.member, r.row_pos,
       CASE WHEN NOT json_valid(r.raw) OR json_type(r.raw) <> 'OBJECT' THEN 'unparsable'
            ELSE 'null_id' END AS reason
FROM raw_records r JOIN flagged f USING (release_id, member)
WHERE f.used AND (NOT json_valid(r.raw) OR json_type(r.raw) <> 'OBJECT'
                  OR coalesce(json_type(r.raw, '$.id'), 'NULL') <> 'VARCHAR'
                  OR trim(r.raw ->> '$.id') = '')
"""

DISPLAY_PART_SQL = """
named AS (SELECT *, CAST(json_extract(raw, '$.names') AS JSON[]) AS names FROM decoded),
display AS (
  SELECT *,
         CASE WHEN schema_version = 'v2' THEN
                CASE WHEN len(list_filter(coalesce(names, []), lambda n:
                              list_contains(CAST(json_extract(n, '$.types') AS VARCHAR[]), 'display'))) > 0
                     THEN coalesce(list_filter(names, lambda n:
                              list_contains(CAST(json_extract(n, '$.types') AS VARCHAR[]), 'display'))[1]
                              ->> '$.value', '')
                     WHEN len(coalesce(names, [])) > 0 THEN coalesce(names[1] ->> '$.value', '')
                     ELSE key END
              WHEN coalesce(raw ->> '$.name', '') <> '' THEN raw ->> '$.name'
              ELSE key END AS display_name
  FROM named)"""

DISPLAY_SQL = DECODED_SQL + "," + DISPLAY_PART_SQL

DISPLAY_NAME_SQL = "WITH " + DISPLAY_SQL + """
SELECT release_id, member, row_pos, display_name FROM display
"""

ALT_NAMES_SQL = "WITH " + DISPLAY_SQL + """,
candidates AS (
  SELECT release_id, member, row_pos, display_name,
         CASE WHEN schema_version = 'v2'
              THEN list_transform(list_filter(coalesce(names, []), lambda n:
                     (list_contains(CAST(json_extract(n, '$.types') AS VARCHAR[]), 'label')
                      OR list_contains(CAST(json_extract(n, '$.types') AS VARCHAR[]), 'alias'))
                     AND NOT coalesce(list_contains(CAST(json_extract(n, '$.types') AS VARCHAR[]), 'display'), false)
                     AND NOT coalesce(list_contains(CAST(json_extract(n, '$.types') AS VARCHAR[]), 'acronym'), false)),
                   lambda n: n ->> '$.value')
              ELSE list_transform(coalesce(CAST(json_extract(raw, '$.labels') AS JSON[]), []),
                                  lambda l: CASE WHEN json_type(l) = 'VARCHAR' THEN l ->> '$'
                                                 ELSE l ->> '$.label' END)
                   || coalesce(CAST(json_extract(raw, '$.aliases') AS VARCHAR[]), []) END AS c
  FROM display),
kept AS (
  SELECT release_id, member, row_pos,
         list_filter(c, lambda v: v IS NOT NULL AND v <> '' AND v <> display_name) AS c
  FROM candidates)
SELECT release_id, member, row_pos, list_filter(c, lambda x, i: list_position(c, x) = i) AS alt_names
FROM kept
"""

PRIMARY_CITY_SQL = "WITH " + DECODED_SQL + """,
cities AS (
  SELECT *, CASE WHEN schema_version = 'v2'
                 THEN list_transform(CAST(json_extract(raw, '$.locations') AS JSON[]),
                                     lambda l: l ->> '$.geonames_details.name')
                 ELSE list_transform(CAST(json_extract(raw, '$.addresses') AS JSON[]),
                                     lambda a: a ->> '$.city') END AS cities
  FROM decoded)
SELECT release_id, member, row_pos,
       coalesce(list_filter(coalesce(cities, []), lambda c: c IS NOT NULL AND c <> '')[1], '')
         AS primary_city
FROM cities
"""

CORE_ATTRIBUTES_SQL = "WITH " + DECODED_SQL + """
SELECT release_id, member, row_pos,
       coalesce(CAST(json_extract(raw, '$.types') AS VARCHAR[]), []) AS types,
       coalesce(raw ->> '$.status', '') AS status,
       coalesce(raw ->> '$.established', '') AS established,
       CASE WHEN schema_version = 'v2' THEN coalesce(raw ->> '$.admin.created.date', '') ELSE '' END
         AS created,
       CASE WHEN schema_version = 'v2' THEN coalesce(raw ->> '$.admin.last_modified.date', '') ELSE '' END
         AS modified
FROM decoded
"""

LOCATION_LABEL_SQL = "WITH " + DECODED_SQL + """
SELECT release_id, member, row_pos,
       concat_ws(', ', nullif(d ->> '$.name', ''), nullif(d ->> '$.country_subdivision_name', ''),
                 nullif(d ->> '$.country_name', '')) AS location_label
FROM (SELECT *, json_extract(CAST(json_extract(raw, '$.locations') AS JSON[])[1], '$.geonames_details') AS d
      FROM decoded WHERE schema_version = 'v2')
"""

ALL_CITIES_SQL = "WITH " + DECODED_SQL + """,
cities AS (
  SELECT *, list_filter(coalesce(CASE WHEN schema_version = 'v2'
                 THEN list_transform(CAST(json_extract(raw, '$.locations') AS JSON[]),
                                     lambda l: l ->> '$.geonames_details.name')
                 ELSE list_transform(CAST(json_extract(raw, '$.addresses') AS JSON[]),
                                     lambda a: a ->> '$.city') END, []),
                 lambda c: c IS NOT NULL AND c <> '') AS cities
  FROM decoded)
SELECT release_id, member, row_pos,
       list_filter(cities, lambda c, i: list_position(cities, c) = i) AS cities
FROM cities
"""

ACRONYMS_SQL = "WITH " + DECODED_SQL + """
SELECT release_id, member, row_pos,
       CASE WHEN schema_version = 'v2'
            THEN list_transform(list_filter(coalesce(CAST(json_extract(raw, '$.names') AS JSON[]), []),
                                            lambda n: list_contains(CAST(json_extract(n, '$.types') AS VARCHAR[]),
                                                                    'acronym')),
                                lambda n: n ->> '$.value')
            ELSE coalesce(CAST(json_extract(raw, '$.acronyms') AS VARCHAR[]), []) END AS acronyms
FROM decoded
"""

RELATIONSHIPS_BY_TYPE_SQL = "WITH " + DECODED_SQL + """,
edges AS (
  SELECT release_id, member, row_pos,
         list_transform(coalesce(CAST(json_extract(raw, '$.relationships') AS JSON[]), []),
                        lambda r: {'t': lower(r ->> '$.type'),
                                   'k': regexp_extract(rtrim(r ->> '$.id', '/'), '[^/]*$')}) AS rels
  FROM decoded),
lists AS (
  SELECT release_id, member, row_pos,
         list_transform(list_filter(rels, lambda r: r.t = 'parent' AND r.k IS NOT NULL AND r.k <> ''), lambda r: r.k) AS parents,
         list_transform(list_filter(rels, lambda r: r.t = 'child' AND r.k IS NOT NULL AND r.k <> ''), lambda r: r.k) AS children,
         list_transform(list_filter(rels, lambda r: r.t = 'related' AND r.k IS NOT NULL AND r.k <> ''), lambda r: r.k) AS related,
         list_transform(list_filter(rels, lambda r: r.t = 'predecessor' AND r.k IS NOT NULL AND r.k <> ''), lambda r: r.k) AS predecessors,
         list_transform(list_filter(rels, lambda r: r.t = 'successor' AND r.k IS NOT NULL AND r.k <> ''), lambda r: r.k) AS successors
  FROM edges)
SELECT release_id, member, row_pos,
       list_filter(parents, lambda x, i: list_position(parents, x) = i) AS parents,
       list_filter(children, lambda x, i: list_position(children, x) = i) AS children,
       list_filter(related, lambda x, i: list_position(related, x) = i) AS related,
       list_filter(predecessors, lambda x, i: list_position(predecessors, x) = i) AS predecessors,
       list_filter(successors, lambda x, i: list_position(successors, x) = i) AS successors
FROM lists
"""

PREFERRED_EXTERNAL_ID_SQL = "WITH " + DECODED_SQL + """,
entries AS (
  SELECT release_id, member, row_pos, e.pos - 1 AS entry_pos, e.entry
  FROM decoded d, unnest(CAST(json_extract(d.raw, '$.external_ids') AS JSON[])) WITH ORDINALITY AS e(entry, pos)
  WHERE schema_version = 'v2')
SELECT release_id, member, row_pos, CAST(entry_pos AS INTEGER) AS entry_pos, entry ->> '$.type' AS id_type,
       coalesce(nullif(entry ->> '$.preferred', ''),
                nullif(CAST(json_extract(entry, '$.all') AS VARCHAR[])[1], '')) AS value
FROM entries
WHERE coalesce(nullif(entry ->> '$.preferred', ''),
               nullif(CAST(json_extract(entry, '$.all') AS VARCHAR[])[1], '')) IS NOT NULL
"""

NAME_GROUPS_SQL = "WITH " + DECODED_SQL + """,
names AS (
  SELECT release_id, member, row_pos, n.pos - 1 AS name_pos, n.name,
         coalesce(CAST(json_extract(n.name, '$.types') AS VARCHAR[]), []) AS types
  FROM decoded d, unnest(CAST(json_extract(d.raw, '$.names') AS JSON[])) WITH ORDINALITY AS n(name, pos)
  WHERE schema_version = 'v2')
SELECT release_id, member, row_pos, CAST(name_pos AS INTEGER) AS name_pos, g.grp,
       name ->> '$.value' AS value, name ->> '$.lang' AS lang
FROM names, (VALUES ('display'), ('alias'), ('acronym'), ('label')) AS g(grp)
WHERE list_contains(types, g.grp) AND NOT (g.grp = 'label' AND list_contains(types, 'display'))
"""


def _external_id_sql(v2_type: str, v1_key: str) -> str:
    v2_entry = (f"list_filter(coalesce(CAST(json_extract(raw, '$.external_ids') AS JSON[]), []), "
                f"lambda e: e ->> '$.type' = '{v2_type}')[1]")
    v1_entry = f"json_extract(raw, '$.external_ids.{v1_key}')"

    def values(entry: str) -> str:
        return (f"(CASE WHEN json_type({entry}, '$.all') = 'VARCHAR' THEN [{entry} ->> '$.all'] "
                f"ELSE coalesce(CAST(json_extract({entry}, '$.all') AS VARCHAR[]), []) END "
                f"|| [{entry} ->> '$.preferred'])")

    return f"CASE WHEN schema_version = 'v2' THEN {values(v2_entry)} ELSE {values(v1_entry)} END"


EXTERNAL_IDS_SQL = "WITH " + DECODED_SQL + """,
raw_ids AS (
  SELECT release_id, member, row_pos,
         list_filter(""" + _external_id_sql("isni", "ISNI") + """, lambda v: v IS NOT NULL AND v <> '') AS isni,
         list_filter(""" + _external_id_sql("fundref", "FundRef") + """, lambda v: v IS NOT NULL AND v <> '') AS fundref,
         list_filter(""" + _external_id_sql("wikidata", "Wikidata") + """, lambda v: v IS NOT NULL AND v <> '') AS wikidata
  FROM decoded)
SELECT release_id, member, row_pos,
       list_filter(isni, lambda x, i: list_position(isni, x) = i) AS isni,
       list_filter(fundref, lambda x, i: list_position(fundref, x) = i) AS fundref,
       list_filter(wikidata, lambda x, i: list_position(wikidata, x) = i) AS wikidata
FROM raw_ids
"""

WEB_LINKS_SQL = "WITH " + DECODED_SQL + """
SELECT release_id, member, row_pos,
       coalesce(CASE WHEN schema_version = 'v2'
                     THEN list_filter(coalesce(CAST(json_extract(raw, '$.links') AS JSON[]), []),
                                      lambda l: l ->> '$.type' = 'website')[1] ->> '$.value'
                     ELSE CAST(json_extract(raw, '$.links') AS VARCHAR[])[1] END, '') AS website,
       CASE WHEN schema_version = 'v2'
            THEN list_transform(coalesce(CAST(json_extract(raw, '$.links') AS JSON[]), []),
                                lambda l: {'label': CASE WHEN l ->> '$.type' = 'wikipedia' THEN 'wikipedia'
                                                         ELSE 'website' END,
                                           'value': l ->> '$.value'})
            ELSE [] END AS links
FROM decoded
"""


def _joined(name: str) -> str:
    return f"coalesce(array_to_string({name}, '; '), '')"


FLATTEN_RECORDS_SQL = """
SELECT d.release_id, d.member, d.row_pos, k.key AS org_id, d.display_name,
       """ + _joined("a.acronyms") + """ AS acronyms, """ + _joined("n.alt_names") + """ AS alt_names,
       """ + _joined("c.types") + """ AS types, """ + _joined("ci.cities") + """ AS city,
       c.status, c.established, c.created, c.modified,
       """ + _joined("x.isni") + """ AS isni, """ + _joined("x.fundref") + """ AS fundref,
       """ + _joined("x.wikidata") + """ AS wikidata_id, w.website,
       """ + _joined("r.parents") + """ AS parents, """ + _joined("r.children") + """ AS children,
       """ + _joined("r.related") + """ AS related, """ + _joined("r.predecessors") + """ AS predecessors,
       """ + _joined("r.successors") + """ AS successors
FROM (""" + DISPLAY_NAME_SQL + """) d
JOIN (""" + RECORD_KEY_SQL + """) k USING (release_id, member, row_pos)
JOIN (""" + ACRONYMS_SQL + """) a USING (release_id, member, row_pos)
JOIN (""" + ALT_NAMES_SQL + """) n USING (release_id, member, row_pos)
JOIN (""" + CORE_ATTRIBUTES_SQL + """) c USING (release_id, member, row_pos)
JOIN (""" + ALL_CITIES_SQL + """) ci USING (release_id, member, row_pos)
JOIN (""" + EXTERNAL_IDS_SQL + """) x USING (release_id, member, row_pos)
JOIN (""" + WEB_LINKS_SQL + """) w USING (release_id, member, row_pos)
JOIN (""" + RELATIONSHIPS_BY_TYPE_SQL + """) r USING (release_id, member, row_pos)
"""

CLEAN_LIST_SQL = "WITH " + DECODED_SQL + """,
entries AS (
  SELECT release_id, member, row_pos, k AS id_type,
         json_extract(d.raw, '$.external_ids') -> ('$."' || k || '"') AS entry
  FROM decoded d, unnest(json_keys(json_extract(d.raw, '$.external_ids'))) AS t(k)
  WHERE schema_version = 'v1'),
listed AS (
  SELECT release_id, member, row_pos, id_type,
         list_filter(CASE WHEN json_type(entry, '$.all') = 'VARCHAR' THEN [entry ->> '$.all']
                          ELSE coalesce(CAST(json_extract(entry, '$.all') AS VARCHAR[]), []) END,
                     lambda v: v IS NOT NULL AND v <> '') AS v
  FROM entries)
SELECT release_id, member, row_pos, id_type, list_filter(v, lambda x, i: list_position(v, x) = i) AS id_values
FROM listed
"""

DUPLICATE_RECORDS_SQL = "WITH " + DECODED_SQL + """
SELECT release_id, member, key, count(*) AS copies, count(DISTINCT raw) = 1 AS identical
FROM decoded GROUP BY release_id, member, key HAVING count(*) > 1
"""
