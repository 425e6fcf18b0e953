"""Snapshots, manifest, resolved relationships, browse table and pairing check against
plain-Python evaluations."""

from __future__ import annotations

import re
from collections import Counter

from orgregistry.plans import browse, records
from orgregistry.plans.context import Registry


def test_relationships_are_inside_when_the_subset_has_the_target(spark, sf001):
    reg = Registry.shared(spark, sf001)
    keys = {r.key for r in reg.newest_subset.select("key").collect()}
    expected = []
    for r in reg.browse_records.collect():
        for pos, e in enumerate((r.r2 or r.r1).relationships or []):
            target = None if e.id is None else re.sub("/+$", "", e.id).rsplit("/", 1)[-1]
            expected.append((r.key, pos, e.type, target, e.label, target in keys))
    found = browse.resolve_relationships(spark, sf001).select("key", "edge_pos", "type", "target", "label", "inside")
    assert expected and sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_browse_table_has_one_row_per_key_in_order(spark, sf001):
    rows = browse.search_table_build(spark, sf001).orderBy("browse_pos").collect()
    keys = {r.key for r in Registry.shared(spark, sf001).newest_subset.select("key").collect()}
    assert {r.key for r in rows} == keys and [r.browse_pos for r in rows] == list(range(1, len(keys) + 1))
    assert all(any(r.key in term for term in r.terms) for r in rows)
    cities = [r.city for r in browse.city_facet(spark, sf001).orderBy("pos").collect()]
    plain = [c for c in cities if c.isascii() and c.isalpha()]
    assert plain == sorted(plain, key=str.lower)


def test_the_home_region_among_many_equals_its_own_subset(spark, sf001):
    reg = Registry.shared(spark, sf001)
    many = records.multi_region_subsets(spark, sf001)
    own = Counter(r.key for r in reg.newest_subset.select("key").collect())
    assert own in [Counter(r.key for r in many.where(many[many.columns[0]] == name).collect())
                   for (name,) in many.select(many.columns[0]).distinct().collect()]
