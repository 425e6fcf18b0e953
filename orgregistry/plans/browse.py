"""Jobs of the search page, run over whole tables: the browse table of the newest
subset, its facets and filters, every stored search request, and record profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry.functions import fields
from orgregistry.functions.lists import or_empty
from orgregistry.operators import companions as comp_ops
from orgregistry.operators import links as link_ops
from orgregistry.operators import profiles, search
from orgregistry.plans.context import Registry
from orgregistry.sinks.files import write_table

BROWSE_COLUMNS = ("key", "display_name", "primary_city", "types", "status", "terms", "browse_pos")


def search_table_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the browse table of the newest subset, sorted by browse position."""
    browse = Registry.shared(spark, root).browse.select(*BROWSE_COLUMNS)
    return write_table(spark, browse, "browse", sort_by=[F.col("browse_pos")])


def browse_order(spark: SparkSession, root: str) -> DataFrame:
    """Browse records ranked by display name, case and accents ignored, ties by key."""
    return Registry.shared(spark, root).browse.select(F.col("browse_pos").alias("pos"), "key", "display_name")


def status_filter(spark: SparkSession, root: str, statuses: Sequence[str] = ("active",)) -> DataFrame:
    """Browse records whose status is one of ``statuses``; an empty set keeps all."""
    return search.status_filter(Registry.shared(spark, root).browse, statuses).select("key", "status")


def type_filter(spark: SparkSession, root: str,
                kinds: Sequence[str] = ("education", "funder")) -> DataFrame:
    """Browse records having any of ``kinds``; an empty set keeps all."""
    return search.type_filter(Registry.shared(spark, root).browse, kinds).select("key")


def city_filter(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Rows whose primary city is ``city``; by default the city of the first browse row."""
    browse = Registry.shared(spark, root).browse
    if city is None:
        first = browse.where(F.col("browse_pos") == 1).select("primary_city").first()
        city = first[0] if first else ""
    return search.city_filter(browse, city).select("key", "primary_city")


def name_search(spark: SparkSession, root: str) -> DataFrame:
    """Every stored request matched against the folded names, id and key of each record."""
    reg = Registry.shared(spark, root)
    return search.name_search(reg.browse, reg.tables.search_requests)


def faceted_search(spark: SparkSession, root: str) -> DataFrame:
    """Every stored request answered with all four filters, ranked in browse order."""
    reg = Registry.shared(spark, root)
    return search.faceted_search(reg.browse, reg.tables.search_requests).select(
        "request_id", "key", "pos")


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matching and total browse records for every stored request."""
    reg = Registry.shared(spark, root)
    return search.result_counts(reg.browse, reg.tables.search_requests)


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Browse rows of the keys of the stored link map; unknown keys give nothing."""
    reg = Registry.shared(spark, root)
    return search.lookup_by_key(reg.browse, reg.tables.known_links)


def type_facet(spark: SparkSession, root: str) -> DataFrame:
    """Known organization types present in the browse table, in vocabulary order."""
    return search.type_facet(Registry.shared(spark, root).browse)


def city_facet(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty primary cities of the browse table in root-locale order."""
    return search.city_facet(Registry.shared(spark, root).browse)


def visitor_locale_order(spark: SparkSession, root: str) -> DataFrame:
    """Browse positions under the collation of every language the labels are kept in.

    Visitors see the list sorted in their own language; the languages offered are
    those of the code labels. Case and accents are ignored as on the search page.
    """
    reg = Registry.shared(spark, root)
    langs = [r[0] for r in reg.tables.code_labels.select(F.trim("lang")).distinct()
             .orderBy(F.trim("lang")).collect() if r[0]]
    return search.locale_order(reg.browse, langs)


# --- profiles -------------------------------------------------------------------


def resolve_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Every relationship of the browse records, marked inside or outside the subset."""
    reg = Registry.shared(spark, root)
    return profiles.edges(reg.browse_records, reg.newest_subset.select("key"))


def relationship_order(spark: SparkSession, root: str) -> DataFrame:
    """Each browse record's relationships ranked by type, then label, then position."""
    edges = resolve_relationships(spark, root)
    return profiles.relationship_order(edges).select("key", "pos", "edge_pos", "type")


def record_detail(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per browse key with place, links, edges, issues and companion."""
    reg = Registry.shared(spark, root)
    edges = profiles.relationship_order(profiles.edges(reg.browse_records, reg.newest_subset.select("key")))
    overlay = link_ops.enrich_issue_links(reg.tables.known_links, reg.tables.issues)
    refresh = comp_ops.companion_refresh(reg.newest_subset_ids, reg.tables.companions,
                                         comp_ops.DEFAULT_SOURCE)
    metrics = comp_ops.companion_metrics(reg.browse, refresh)
    return profiles.record_detail(reg.browse, reg.browse_records, edges, overlay, metrics)


def code_labels(spark: SparkSession, root: str, lang: str = "de") -> DataFrame:
    """Labels of every status, type and relationship code the profiles show."""
    reg = Registry.shared(spark, root)
    browse = reg.browse
    statuses = browse.where(F.col("status").isNotNull()).select(
        F.lit("status").alias("kind"), F.col("status").alias("code"))
    kinds = browse.select(F.lit("type").alias("kind"), F.explode(or_empty(F.col("types"))).alias("code"))
    rels = reg.browse_records.select(
        F.lit("relationship").alias("kind"),
        F.explode(F.transform(fields.relationships(), lambda r: F.lower(r["type"]))).alias("code"))
    codes = statuses.unionByName(kinds).unionByName(rels).where(F.col("code").isNotNull()).distinct()
    return profiles.code_labels(codes, reg.tables.code_labels, lang)

