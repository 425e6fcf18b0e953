"""Regional subsets of every release, across both schema versions.

A release's subset is stored in the version of its preferred member (v2 when a
used v2 member exists, else v1). Membership is decided by the union of ids that
match in either version, because early v2 files carry no subdivision fields and
only their v1 companions can place a record in a region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgregistry.config import SAXONY, Region
from orgregistry.sources.dumps import decoded_preferred

def in_region_v2(region: Region) -> Column:
    """Some single v2 location has the country and the subdivision code or name."""
    def matches(loc: Column) -> Column:
        g = loc["geonames_details"]
        return (g["country_code"] == region.country_code) & (
            (g["country_subdivision_code"] == region.subdivision_code)
            | (g["country_subdivision_name"] == region.subdivision_name))
    return F.coalesce(F.exists(F.coalesce(F.col("r2.locations"), F.array()), matches), F.lit(False))


def in_region_v1(region: Region) -> Column:
    """Some v1 address has the admin1 id; or the country matches and some address
    has the state code or state name (even when its admin1 id differs)."""
    addresses = F.coalesce(F.col("r1.addresses"), F.array())
    by_admin1 = F.exists(addresses, lambda a: F.coalesce(
        a["geonames_city"]["geonames_admin1"]["id"] == region.admin1_id, F.lit(False)))
    by_state = F.exists(addresses, lambda a: F.coalesce(
        (a["state_code"] == region.v1_state_code) | (a["state"] == region.subdivision_name),
        F.lit(False)))
    german = F.coalesce(F.col("r1.country.country_code") == region.country_code, F.lit(False))
    return F.coalesce(by_admin1 | (german & by_state), F.lit(False))


def in_region(region: Region) -> Column:
    return F.when(F.col("schema_version") == "v2", in_region_v2(region)).otherwise(in_region_v1(region))


def region_filter(parsed: DataFrame, version: str, region: Region = SAXONY) -> DataFrame:
    """Rows of used members of one version that lie in the region (ids may be null)."""
    test = in_region_v2(region) if version == "v2" else in_region_v1(region)
    return (parsed.where((F.col("schema_version") == version) & test)
            .select("release_id", "row_pos", "id"))


def region_ids(decoded: DataFrame, region: Region = SAXONY) -> DataFrame:
    """Distinct (release_id, id) matching the region in either used member."""
    return decoded.where(in_region(region)).select("release_id", "id").distinct()


def dual_version_releases(members: DataFrame) -> list[int]:
    """Releases that use both a v1 and a v2 member (a bounded list: one per release)."""
    rows = (members.where("used").groupBy("release_id")
            .agg(F.count_distinct("schema_version").alias("n")).where(F.col("n") > 1)
            .select("release_id").collect())
    return sorted(int(r[0]) for r in rows)


def region_subset_records(decoded: DataFrame, members: DataFrame,
                          region: Region = SAXONY) -> DataFrame:
    """Decoded records (all columns) forming the region's subset of each release.

    The subset is stored in the release's preferred version; a record belongs to it when
    its id matches the region in either used member of that release, so all copies of a
    repeated record stay together. The region-sized set of ids is joined back; adaptive
    execution broadcasts it once its measured size is small.
    """
    return decoded_preferred(decoded, members).join(region_ids(decoded, region), ["release_id", "id"], "left_semi")


SUBSET_COLUMNS = ("release_id", "member", "row_pos", "key", "schema_version", "id", "raw")


def region_subset(decoded: DataFrame, members: DataFrame, region: Region = SAXONY) -> DataFrame:
    """The region's records of every release, unchanged, in the stored version.

    Repeated rows stay repeated. Decoded records never have null ids: such rows are
    reported by :func:`orgregistry.sources.dumps.quarantine`.
    """
    return region_subset_records(decoded, members, region).select(*SUBSET_COLUMNS)


def multi_region_subsets(decoded: DataFrame, members: DataFrame,
                         regions: Sequence[Region]) -> DataFrame:
    """Subsets of many regions in one pass over the records.

    Each row is tested against every region at once (one column per region), and
    the matching region names are exploded, so the records are scanned once.
    """
    names = F.array(*[F.when(in_region(r), F.lit(r.name)) for r in regions])
    tagged = (decoded.select("release_id", "id", F.explode(F.filter(names, lambda n: n.isNotNull()))
                             .alias("region"))
              .distinct())
    return (decoded_preferred(decoded, members)
            .join(tagged, ["release_id", "id"])
            .select("region", "release_id", "row_pos", "key", "id", "schema_version", "raw"))


def lost_region_records(decoded: DataFrame, members: DataFrame, region: Region = SAXONY) -> DataFrame:
    """Records that match the region in a release's v1 member but are missing from
    its v2 member, so the subset (stored in v2) cannot carry them.

    Only releases that use both versions can lose records this way; the v2 ids of
    those releases are anti-joined by (release, id).
    """
    dual = dual_version_releases(members)
    if not dual:
        return decoded.where(F.lit(False)).select("release_id", "id", "key")
    rows = decoded.where(F.col("release_id").isin(dual))
    v1_in = rows.where((F.col("schema_version") == "v1") & in_region_v1(region)).select(
        "release_id", "id", "key").distinct()
    v2_ids = rows.where(F.col("schema_version") == "v2").select("release_id", "id")
    return v1_in.join(v2_ids, ["release_id", "id"], "left_anti")
