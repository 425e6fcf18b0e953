"""Profiles: edge order and targets, code labels with fallbacks, one profile per key,
name groups, flat-table fields of both versions."""

from __future__ import annotations

import json


from orgregistry.functions import fields
from orgregistry.plans import browse as browse_jobs
from orgregistry.plans.context import Registry
from orgregistry.sources import dumps


# Organizations, labels and ids in these tests are made up for the test.


def test_one_profile_per_browse_key(spark, sf001):
    detail = browse_jobs.record_detail(spark, sf001)
    keys = [r.key for r in detail.collect()]
    assert len(keys) == len(set(keys)) == Registry(spark, sf001).browse.count()
    for row in detail.collect():
        assert row.location_label is not None and row.website is not None
        assert row.issue_numbers == sorted(row.issue_numbers, reverse=True)
        assert (row.works_count is None) == (not row.has_companion)


def _decoded(spark, records):
    raw = spark.createDataFrame(
        [(1, f"{v}.json", i, pos, json.dumps(r)) for i, (v, rows) in enumerate(records.items())
         for pos, r in enumerate(rows)],
        "release_id bigint, member string, member_pos int, row_pos bigint, raw string")
    return dumps.decoded_records(raw)


def test_v1_relationship_keys_lowercase_types(spark):
    v1 = {"id": "https://registry.example/0dddddd44", "addresses": [],
          "relationships": [{"type": "Related", "id": None}, {"type": "Related", "id": "https://registry.example/0x"}]}
    row = _decoded(spark, {"v1": [v1]}).select(fields.related_keys("related").alias("r")).first()
    assert row.r == ["0x"]
