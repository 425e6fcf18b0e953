"""Intake of received archives: strict JSON, and all or nothing per archive.

The member texts are made up for the test; many are damaged on purpose.
"""

from __future__ import annotations

import json

import pytest

from orgregistry.plans.intake import dump_intake
from orgregistry.sinks import files
from orgregistry.sources import intake

V1, V2 = '{"addresses": null}', '{"locations":[], "x": "a b\\" ,"}'


@pytest.mark.parametrize("text, verdict", [
    (f" [{V2} , 1, null]\n", (None, "v2", 3)), (f"[{V1}]", (None, "v1", 1)), ('[{"addresses":1,"locations":1}]', (None, "v2", 1)),
    *[(t, (None, None, 0)) for t in ("[]", " [ ] ", "{}", '""', "0", "-0.0", "false", "null", " null ")],
    *[(t, ("unknown_schema", None, 0)) for t in ("1", "true", '"x"', '{"locations": 1}')],
    ("[1]", ("unknown_schema", None, 1)), ('[{"a": 1}]', ("unknown_schema", None, 1)), (f"[[], {V2}]", ("unknown_schema", None, 2)),
    *[(t, ("unreadable", None, 0)) for t in (
        "", " ", "x", f"[{V2}", f"[{V2}]]", f"[{V2}] x", f"[{V2},]", f"[,{V2}]", f"[{V2} {V2}]", f"[{V2}, {{]", f"[{V2}, NaN]",
        "NaN", "[1, 2", "{} {}", "﻿[]", f"[{V2}, '']", f'[{V2}, "\t"]', f"[{V2}, 01]", f"[{V2}] ", "[" * 200_000)]])
def test_member_verdicts(text, verdict):
    assert intake.judge(text) == verdict


def test_archives_are_taken_whole_or_not_at_all(spark, tmp_path):
    rows = [(1, "a.json", 0, f"[{V1}, {V1}]"), (1, "b.json", 1, f"[ {V2} ]"), (1, "c.json", 2, f"[{V2}, {V2}, 1.50e1]"),
            (1, "__MACOSX/c.json", 3, "junk"), (1, "d.csv", 4, "junk"), (1, "e.json", 5, "{}"),
            (2, "a.json", 0, f"[{V2}]"), (2, "z.json", 2, "oops"), (2, "b.json", 1, "[3]"),
            (3, "a.json", 0, f"[{V2}]"), (3, "b.json", 1, f"[{V2}]."), (4, "a.txt", 0, "no json"), (5, "a.json", 0, "[]"),
            (6, "a.json", 1, f"[{V1}]"), (6, "b.json", 0, f"[{V1}, 2]")]
    spark.createDataFrame(rows, "archive_id long, member string, member_pos int, content string").write.parquet(
        f"{tmp_path}/incoming_members.parquet")
    found = sorted(map(tuple, dump_intake(spark, str(tmp_path)).collect()))
    assert found == [(1, True, None, None, "v2", 3), (2, False, "unknown_schema", "b.json", None, None),
                     (3, False, "unreadable", "b.json", None, None), (4, False, "no_records", None, None, None),
                     (5, False, "no_records", None, None, None), (6, True, None, None, "v1", 1)]
    records = spark.read.parquet(f"{files.published_folder(spark, 'intake')}/records").collect()
    assert {r.archive_id for r in records} == {1, 6}
    last = sorted((r.row_pos, r.raw) for r in records if r.member == "c.json")
    assert last == [(0, '{"locations":[],"x":"a b\\" ,"}'), (1, '{"locations":[],"x":"a b\\" ,"}'), (2, "1.50e1")]


def test_given_archives(spark, sf001):
    verdicts = {r.archive_id: r for r in dump_intake(spark, sf001).collect()}
    members = {}
    for r in spark.read.parquet(f"{sf001}/incoming_members.parquet").collect():
        members.setdefault(r.archive_id, []).append(r)
    assert members.keys() == verdicts.keys() and {v.accepted for v in verdicts.values()} == {True, False}
    for archive, own in members.items():
        lengths = {}
        for m in sorted(own, key=lambda m: m.member_pos):
            if m.member.endswith(".json") and not m.member.startswith("__MACOSX") and verdicts[archive].accepted:
                value = json.loads(m.content)
                if value:
                    lengths["v2" if "locations" in value[0] else "v1"] = len(value)
        assert verdicts[archive].record_count == (lengths.get("v2", lengths.get("v1")) if lengths else None)
