"""Properties of the column expressions over generated inputs, each checked against
a plain-Python statement of the rule in one Spark evaluation per example batch."""

from __future__ import annotations

import csv
import io

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orgregistry.functions.keys import record_key
from orgregistry.functions.lists import clean_list

TEXT = st.text(alphabet=st.sampled_from(list("ab/ ,\"\n\rßÄ-;")), max_size=12)


def _key_py(value: str) -> str:
    return value.rstrip("/").rsplit("/", 1)[-1]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
@example([";/\r", "a/b/\n", "x//"])
def test_record_key_is_last_segment(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "id string")
    got = [r.k for r in df.select(record_key(F.col("id")).alias("k")).collect()]
    assert got == [_key_py(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), TEXT), max_size=8), min_size=1, max_size=20))
def test_clean_list_keeps_first_occurrences(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<string>")
    got = {r.i: r.c for r in df.select("i", clean_list(F.col("v")).alias("c")).collect()}
    for i, values in enumerate(lists):
        expected = []
        for v in values:
            if v and v not in expected:
                expected.append(v)
        assert got[i] == expected


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from orgregistry.config import SAXONY
    from orgregistry.operators import search, subset
    from orgregistry.plans.context import Registry
    from orgregistry.sources import dumps

    reg = Registry.shared(spark, sf001)
    requests = reg.tables.search_requests
    raw = reg.tables.raw_records
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            shuffled = raw.repartition(int(parts))
            members = dumps.detect_schema(shuffled)
            sub = subset.region_subset(dumps.decoded_records(shuffled, members), members, SAXONY)
            found = search.faceted_search(reg.browse, requests.repartition(int(parts)))
            results.append((sorted(map(tuple, sub.select("release_id", "row_pos", "key").collect())),
                            sorted(map(tuple, found.select("request_id", "key", "pos").collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
