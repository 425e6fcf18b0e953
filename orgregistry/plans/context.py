"""Shared building blocks of the registry jobs over one folder of input tables.

A :class:`Registry` holds lazily built DataFrames: the release catalog, the member
table, decoded records and regional subsets, for all releases or only for the
newest. Small tables that many jobs reuse (the member table, the regional subsets) are
written once to the shared folder and read back; nothing is held in executor memory.
Records are parsed from the dump text, and only in the fields a job names. The newest release's id is resolved once as a scalar so its filter reaches
the Parquet scan of ``raw_records``.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry.config import SAXONY, Region
from orgregistry.operators import subset as subset_ops
from orgregistry.session import cut_lineage
from orgregistry.sinks.files import stored_state
from orgregistry.sources import dumps, releases
from orgregistry.tables import Tables

# The record fields that place an organization in a region.
PLACE_FIELDS = ("locations", "addresses", "country")


def _input_state(tables: Tables) -> tuple:
    """What tells a changed input folder apart, for the tables that shared results come from."""
    return tuple(stored_state(tables.spark, tables.path(name)) for name in ("raw_records", "release_pages"))


def _all_known(members: DataFrame) -> DataFrame:
    broken = [f"release {r['release_id']}, {r['member']}" for r in
              members.where("schema_version = 'error'").select("release_id", "member").take(5)]
    if broken:
        raise ValueError(f"cannot tell the schema version of {'; '.join(broken)}")
    return members


_SHARED: dict[tuple, "Registry"] = {}


class Registry:
    """Inputs and derived tables of one registry folder."""

    @classmethod
    def shared(cls, spark: SparkSession, root: str, region: Region = SAXONY) -> "Registry":
        """The registry of ``root`` for this session, reused by every job that asks.

        Jobs of one session over unchanged inputs share the materialized member table
        and newest subset instead of deriving them again; a changed input folder (files,
        size or modification time of its dump or release tables) gets a fresh registry.
        """
        probe = cls(spark, root, region)
        key = (spark.sparkContext.applicationId, root.rstrip("/"), region, _input_state(probe.tables))
        if key not in _SHARED:
            _SHARED[key] = probe
        return _SHARED[key]

    def __init__(self, spark: SparkSession, root: str, region: Region = SAXONY,
                 release_id: int | None = None):
        """``release_id`` pins the release that the newest-release views describe;
        by default it is the newest release of the catalog."""
        self.spark = spark
        self.tables = Tables(spark, root)
        self.region = region
        self.pinned_release = release_id

    # --- releases ---------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return releases.release_catalog(self.tables.release_pages)

    @cached_property
    def latest_id(self) -> int | None:
        if self.pinned_release is not None:
            return self.pinned_release
        return releases.latest_release_id(self.catalog)

    def release_raw(self, release_id: int | None) -> DataFrame:
        """``raw_records`` of one release (pushed down to the scan)."""
        raw = self.tables.raw_records
        if release_id is None:
            return raw.where(F.lit(False))
        return raw.where(F.col("release_id") == F.lit(release_id))

    # --- all releases -------------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        """The member table, materialized once: it has one row per archive member, and
        every later stage joins it (broadcast) instead of aggregating the dumps again."""
        return cut_lineage(dumps.detect_schema(self.tables.raw_records))

    def parsed(self, fields: Collection[str] | None = None) -> DataFrame:
        """The rows of used members with the named record fields parsed (None: all)."""
        return dumps.parse_used_rows(self.tables.raw_records, self.known_members, fields)

    def decoded(self, fields: Collection[str] | None = None) -> DataFrame:
        """The decoded records of every release with the named record fields (None: all)."""
        return dumps.decoded_records(self.tables.raw_records, self.known_members, fields)

    @cached_property
    def known_members(self) -> DataFrame:
        """The member table, once every member's version is certain.

        A release that cannot be read is an error: without it, all of its records would seem
        to be removed and added again.
        """
        return _all_known(self.members)

    @cached_property
    def subset(self) -> DataFrame:
        """The region's subset of every release, materialized once: the history jobs
        (snapshots, guard, manifest, timelines) all start from it, and it is a small
        share of the dumps, so they need not parse every release again."""
        return cut_lineage(subset_ops.region_subset(self.decoded(PLACE_FIELDS), self.members, self.region))

    # --- one release --------------------------------------------------------------
    def release_members(self, release_id: int | None) -> DataFrame:
        """The member table of one release; a member of undecidable version is an error."""
        return _all_known(cut_lineage(dumps.detect_schema(self.release_raw(release_id))))

    def release_subset(self, release_id: int | None, region: Region | None = None) -> DataFrame:
        raw = self.release_raw(release_id)
        members = self.release_members(release_id)
        return subset_ops.region_subset(dumps.decoded_records(raw, members, PLACE_FIELDS), members,
                                        region or self.region)

    @cached_property
    def newest_members(self) -> DataFrame:
        return self.release_members(self.latest_id)

    def newest_decoded(self, fields: Collection[str] | None = None) -> DataFrame:
        """The decoded records of the newest release with the named record fields (None: all)."""
        return dumps.decoded_records(self.release_raw(self.latest_id), self.newest_members, fields)

    def newest_records(self, parsed: Collection[str], /, **columns: Column) -> DataFrame:
        """One row per key of the newest release with the given columns.

        Of repeated records the one with the highest row position counts. ``parsed`` are the
        record fields that the columns read.
        """
        rows = dumps.decoded_preferred(self.newest_decoded(parsed), self.newest_members)
        kept = F.struct(*[column.alias(name) for name, column in columns.items()])
        return rows.groupBy("key").agg(F.max_by(kept, "row_pos").alias("r")).select("key", "r.*")

    @cached_property
    def newest_subset(self) -> DataFrame:
        """The newest release's subset, materialized once: every newest-release job
        (browse table, links, companions, publishing) starts from this region-sized
        table instead of decoding the release again."""
        rows = subset_ops.region_subset_records(self.newest_decoded(PLACE_FIELDS), self.newest_members, self.region)
        return cut_lineage(rows.select(*subset_ops.SUBSET_COLUMNS))

    @cached_property
    def newest_subset_records(self) -> DataFrame:
        """The newest subset's rows with their parsed structs."""
        return dumps.parse_records(self.newest_subset)

    # --- newest subset views ---------------------------------------------------
    @cached_property
    def browse(self) -> DataFrame:
        """The browse table of the newest subset (one row per key, with browse_pos)."""
        from orgregistry.operators.search import browse_table

        return browse_table(self.newest_subset_records)

    @cached_property
    def browse_records(self) -> DataFrame:
        """The decoded record behind each browse row (the lowest row_pos per key)."""
        return self.newest_subset_records.join(
            self.browse.select("key", "row_pos"), ["key", "row_pos"], "left_semi")

    @cached_property
    def newest_subset_ids(self) -> DataFrame:
        """Distinct (id, key) of the newest subset."""
        return self.newest_subset.select("id", "key").distinct()
