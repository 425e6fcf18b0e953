"""Field expressions over decoded records of either schema version.

Every function returns a Column over a decoded-records DataFrame (columns
``schema_version``, ``key``, ``id``, ``r2`` and ``r1``), choosing the v2 or v1 rule
per row. All of them are built-in expressions and stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgregistry import config
from orgregistry.functions.keys import record_key
from orgregistry.functions.lists import (clean_list, first_where, or_empty,
                                         variant_as_list)

def _is_v2() -> Column:
    return F.col("schema_version") == "v2"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _by_version(v2: Column, v1: Column) -> Column:
    return F.when(_is_v2(), v2).otherwise(v1)


def _has_type(name: Column, kind: str) -> Column:
    return F.coalesce(F.array_contains(name["types"], kind), F.lit(False))


def names() -> Column:
    """v2 names, a null array as empty."""
    return or_empty(F.col("r2.names"))


def display_name() -> Column:
    """v2: first ``display`` name (even if empty), else first name, else key.
    v1: ``name`` when non-empty, else key."""
    ns = names()
    display = first_where(ns, lambda n: _has_type(n, "display"))
    v2 = (F.when(display.isNotNull(), F.coalesce(display["value"], F.lit("")))
          .when(F.size(ns) > 0, F.coalesce(F.get(ns, 0)["value"], F.lit("")))
          .otherwise(F.col("key")))
    name = F.col("r1.name")
    v1 = F.when(F.coalesce(name != "", F.lit(False)), name).otherwise(F.col("key"))
    return _by_version(v2, v1)


def acronyms() -> Column:
    """Acronyms in stored order, repeats and empties kept."""
    v2 = F.transform(F.filter(names(), lambda n: _has_type(n, "acronym")), lambda n: n["value"])
    return _by_version(v2, F.coalesce(F.col("r1.acronyms"), _empty()))


def _v1_label(label: Column) -> Column:
    kind = F.schema_of_variant(label)
    return (F.when(kind == "STRING", F.variant_get(label, "$", "string"))
            .when(kind.startswith("OBJECT"), F.try_variant_get(label, "$.label", "string")))


def all_names() -> Column:
    """Every name as stored: v2 names; v1 name, labels and aliases."""
    v1 = F.concat(F.array(F.col("r1.name")),
                  F.transform(F.coalesce(F.col("r1.labels"), F.array().cast("array<variant>")), _v1_label),
                  F.coalesce(F.col("r1.aliases"), _empty()))
    return _by_version(F.transform(names(), lambda n: n["value"]), v1)


def alt_names(display: Column | None = None) -> Column:
    """Labels and aliases minus the display name, acronyms, empties and repeats."""
    display = display_name() if display is None else display
    v2 = F.transform(
        F.filter(names(), lambda n: (_has_type(n, "label") | _has_type(n, "alias"))
                 & ~_has_type(n, "display") & ~_has_type(n, "acronym")),
        lambda n: n["value"])
    v1 = F.concat(F.transform(F.coalesce(F.col("r1.labels"), F.array().cast("array<variant>")),
                              _v1_label),
                  F.coalesce(F.col("r1.aliases"), _empty()))
    candidates = _by_version(v2, v1)
    return F.array_distinct(F.filter(
        candidates, lambda v: F.coalesce((v != "") & (v != display), F.lit(False))))


def city_list() -> Column:
    """Cities in stored order, nulls and empties included."""
    v2 = F.transform(F.coalesce(F.col("r2.locations"), F.array()),
                     lambda loc: loc["geonames_details"]["name"])
    v1 = F.transform(F.coalesce(F.col("r1.addresses"), F.array()), lambda a: a["city"])
    return _by_version(v2, v1)


def primary_city() -> Column:
    """First city that is neither null nor empty, else ``""``."""
    return F.coalesce(first_where(city_list(), lambda c: c != ""), F.lit(""))


def all_cities() -> Column:
    """Distinct non-empty cities in stored order."""
    return clean_list(city_list())


def location_label() -> Column:
    """City, subdivision and country of the first v2 location, joined by ``, ``."""
    details = F.get(F.coalesce(F.col("r2.locations"), F.array()), 0)["geonames_details"]
    parts = [F.nullif(details[f], F.lit("")) for f in
             ("name", "country_subdivision_name", "country_name")]
    return F.concat_ws(", ", *parts)


def types() -> Column:
    return F.coalesce(_by_version(F.col("r2.types"), F.col("r1.types")), _empty())


def status() -> Column:
    return F.coalesce(_by_version(F.col("r2.status"), F.col("r1.status")), F.lit(""))


def raw_status() -> Column:
    """Status as stored, null when absent."""
    return _by_version(F.col("r2.status"), F.col("r1.status"))


def established() -> Column:
    value = _by_version(F.col("r2.established"), F.col("r1.established"))
    return F.coalesce(value.cast("string"), F.lit(""))


def created() -> Column:
    return F.when(_is_v2(), F.coalesce(F.col("r2.admin.created.date"), F.lit(""))).otherwise("")


def modified() -> Column:
    return F.when(_is_v2(), F.coalesce(F.col("r2.admin.last_modified.date"), F.lit(""))).otherwise("")


def external_id_values(v2_type: str, v1_key: str) -> Column:
    """All values then preferred of the first entry of one type, cleaned."""
    entry2 = first_where(F.col("r2.external_ids"), lambda e: e["type"] == v2_type)
    v2 = F.concat(F.coalesce(entry2["all"], _empty()), F.array(entry2["preferred"]))
    entry1 = F.try_element_at(F.col("r1.external_ids"), F.lit(v1_key))
    v1 = F.concat(variant_as_list(entry1["all"]), F.array(entry1["preferred"]))
    return clean_list(_by_version(v2, v1))


def website() -> Column:
    """v2: first link typed ``website``; v1: first link; else ``""``."""
    v2 = first_where(F.col("r2.links"), lambda link: link["type"] == "website")["value"]
    v1 = F.get(or_empty(F.col("r1.links")), 0)
    return F.coalesce(_by_version(v2, v1), F.lit(""))


def link_list() -> Column:
    """v2 links labelled ``wikipedia`` or ``website``; v1 gives an empty list."""
    v2 = F.transform(or_empty(F.col("r2.links")), lambda link: F.struct(
        F.when(F.coalesce(link["type"] == "wikipedia", F.lit(False)), "wikipedia")
        .otherwise("website").alias("label"),
        link["value"].alias("value")))
    return F.when(_is_v2(), v2).otherwise(
        F.array().cast("array<struct<label:string,value:string>>"))


def relationships() -> Column:
    """Relationship structs of either version (type, id, label)."""
    return or_empty(_by_version(F.col("r2.relationships"), F.col("r1.relationships")))


def related_keys(kind: str) -> Column:
    """Distinct target keys of one relationship type (lowercased), first seen order."""
    matching = F.filter(relationships(), lambda r: F.coalesce(F.lower(r["type"]) == kind, F.lit(False)))
    return clean_list(F.transform(matching, lambda r: record_key(r["id"])))


def relationship_lists() -> dict[str, Column]:
    """The five relationship lists under their flat-table names."""
    plural = {"parent": "parents", "child": "children", "related": "related",
              "predecessor": "predecessors", "successor": "successors"}
    return {plural[t]: related_keys(t) for t in config.RELATIONSHIP_TYPES}
