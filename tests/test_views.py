"""Browse filters, facets, labels and companion panels against plain-Python
evaluations over the collected inputs."""

from __future__ import annotations

import unicodedata

from orgregistry.config import TYPE_VOCABULARY
from orgregistry.plans import browse as browse_jobs
from orgregistry.plans.context import Registry


def _fold(text):
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F).lower()


def test_filters_and_facets(spark, sf001):
    rows = Registry(spark, sf001).browse.collect()
    got = {r.key for r in browse_jobs.status_filter(spark, sf001).collect()}
    assert got == {r.key for r in rows if r.status == "active"}
    got = {r.key for r in browse_jobs.type_filter(spark, sf001).collect()}
    assert got == {r.key for r in rows if set(r.types or []) & {"education", "funder"}}
    first_city = min(rows, key=lambda r: r.browse_pos).primary_city
    got = {r.key for r in browse_jobs.city_filter(spark, sf001).collect()}
    assert got == {r.key for r in rows if not first_city or r.primary_city == first_city}
    present = [t for t in TYPE_VOCABULARY if any(t in (r.types or []) for r in rows)]
    facet = sorted((r.pos, r.type) for r in browse_jobs.type_facet(spark, sf001).collect())
    assert facet == list(enumerate(present, start=1))
    cities = {r.city for r in browse_jobs.city_facet(spark, sf001).collect()}
    assert cities == {r.primary_city for r in rows if r.primary_city}


def test_lookup_and_labels(spark, sf001):
    rows = {r.key: r for r in Registry(spark, sf001).browse.collect()}
    known = [r.key for r in spark.read.parquet(f"{sf001}/known_links.parquet").collect()]
    got = {r.key for r in browse_jobs.lookup_by_key(spark, sf001).collect()}
    assert got == {k for k in known if k in rows}
    labels = {}
    for r in spark.read.parquet(f"{sf001}/code_labels.parquet").collect():
        labels[(r.kind, r.code, r.lang)] = r.label
    for r in browse_jobs.code_labels(spark, sf001).collect():
        expected = labels.get((r.kind, r.code, "de"), labels.get((r.kind, r.code, "en"), r.code))
        assert r.label == expected


def _refresh(spark, sf001):
    reg = Registry(spark, sf001)
    ids = {r.id: r.key for r in reg.newest_subset.collect()}
    best = {}
    for c in spark.read.parquet(f"{sf001}/companions.parquet").collect():
        if c.source == "works_index" and c.registry_id in ids:
            if c.registry_id not in best or c.ingest_seq > best[c.registry_id].ingest_seq:
                best[c.registry_id] = c
    return ids, best
