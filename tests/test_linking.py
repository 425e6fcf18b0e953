"""Issue-link rules with decoy mentions, merging laws, companion matching laws, and
the streaming jobs against their batch results."""

from __future__ import annotations
from orgregistry.streaming.companions import SCHEMA, _finished, latest_entity, streaming_companion_latest, upsert_table
from orgregistry.streaming.issue_links import stream_folder, streaming_issue_links

KEY = "0abcdef12"
OTHER = "0zzzzzz99"


def _keys(spark):
    return spark.createDataFrame([(KEY,), (OTHER,)], "key string")


def test_streaming_companions_equal_batch(spark, sf001):
    streamed = sorted(map(tuple, streaming_companion_latest(spark, sf001).collect()))
    batch = latest_entity(spark.read.parquet(f"{sf001}/companions.parquet"))
    assert streamed == sorted(map(tuple, batch.collect()))


def test_small_files_share_a_batch(spark, tmp_path):
    # Companion rows made up for the test.
    rows = [("works_index", f"id{i % 10}", f"c{i}", i, i, None, None) for i in range(60)]
    made = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("companion_id", "id")
    made.repartition(6).write.parquet(f"{tmp_path}/companions.parquet")
    latest = {r.registry_id: r.companion_id for r in streaming_companion_latest(spark, str(tmp_path)).collect()}
    assert latest == {f"id{i % 10}": f"c{i}" for i in range(50, 60)}
    folder = stream_folder(spark, "companion-latest", str(tmp_path))
    assert len(_finished(f"{folder}/updates")) == 1


def test_companion_table_takes_in_each_batch_once(spark, tmp_path):
    folder = str(tmp_path)
    assert upsert_table(spark, folder).isEmpty()
    batches = [[("a", 5), ("b", 1)], [("a", 3), ("b", 2), ("c", 1)], []]
    for number, batch in enumerate(batches):
        rows = [("works_index", key, f"{key}{seq}", seq, None, None, None) for key, seq in batch]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/updates/batch_id={number}")
        table = {r.registry_id: r.companion_id for r in upsert_table(spark, folder).collect()}
    assert table == {"a": "a5", "b": "b2", "c": "c1"}
    assert upsert_table(spark, folder).count() == 3 and len(list((tmp_path / "table").iterdir())) == 3
