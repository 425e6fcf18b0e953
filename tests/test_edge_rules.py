"""Rules that ordinary data rarely touches: overlapping mentions, repeated records with
different locations, text that folds to nothing, damaged arrays. All inputs are made up."""

from __future__ import annotations

import io
import json

import pytest
from pyspark.sql import functions as F

from orgregistry.config import SAXONY
from orgregistry.operators import search, subset
from orgregistry.sinks.files import _arrow_uri, qualified
from orgregistry.sources import dumps
from orgregistry.sources.archives import iter_array_elements


def _record(state: str) -> str:
    place = {"country_code": "DE", "country_subdivision_code": state, "country_subdivision_name": None}
    return json.dumps({"id": "https://registry.example/0aaaaaa11", "names": [],
                       "locations": [{"geonames_details": place}]})


def test_copies_of_a_record_stay_together(spark):
    raw = spark.createDataFrame([(1, "a.json", 0, 0, _record("SN")), (1, "a.json", 0, 1, _record("BY"))],
                                "release_id long, member string, member_pos int, row_pos long, raw string")
    members = dumps.detect_schema(raw)
    assert subset.region_subset(dumps.decoded_records(raw, members), members, SAXONY).count() == 2


def test_text_of_combining_marks_asks_for_nothing(spark):
    requests = spark.createDataFrame([(1, "\u0301", None, None, [])],
                                     "request_id long, q string, types array<string>, city string, statuses array<string>")
    assert search.prepared_requests(requests).first()["fq"] is None


def test_city_is_probed_before_status(spark):
    requests = spark.createDataFrame([(1, None, None, "Dresden", None)],
                                     "request_id long, q string, types array<string>, city string, statuses array<string>")
    ready = search.prepared_requests(requests).withColumn("text_probe", F.lit(None).cast("string"))
    assert [r["probe"] for r in search._request_probes(ready, text_only=False).collect()] == ["c:Dresden"]


@pytest.mark.parametrize("text", ['[{"a":1},{"a":x},{"a":3}]', '[{"a":1},{"a"', '[{"a":1} {"a":2}]', '[{"a":1}'])
def test_damaged_arrays_raise(text):
    with pytest.raises(ValueError):
        list(iter_array_elements(io.StringIO(text)))


def test_sound_and_other_texts():
    assert list(iter_array_elements(io.StringIO('[1, {"a": [2]}, "x"]'))) == [1, {"a": [2]}, "x"]
    assert list(iter_array_elements(io.StringIO('{"a": 1}'))) == list(iter_array_elements(io.StringIO("[]"))) == []


def test_paths_follow_the_filesystem(spark):
    assert qualified(spark, "/some/folder") == "file:/some/folder"
    assert _arrow_uri("s3a://bucket/folder") == "s3://bucket/folder"
