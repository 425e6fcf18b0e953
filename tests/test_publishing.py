"""Published formats: CSV quoting and order, indented per-key JSON, JSON Lines,
the incremental archive reader, and the link map file."""

from __future__ import annotations

import csv
import io
import json
import zipfile

from orgregistry import config
from orgregistry.session import fresh_dir
from orgregistry.sinks import files
from orgregistry.sources import archives


# Records, field values and archives built in these tests are made up for the test.


def test_archive_reader_keeps_text_and_skips_other_members(spark):
    folder = fresh_dir(spark, "archive-test")
    records = [{"id": "https://registry.example/0aaaaaa11", "name": "Universität Łódź", "x": None,
                "lat": 3.87e-05}, {"z": 1, "a": [1, {"b": "ß"}]}]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        archive.writestr("data.json", json.dumps(records, indent=2))
        archive.writestr("__MACOSX/data.json", b"\x00junk")
        archive.writestr("data.csv", "a,b\n")
        archive.writestr("empty.json", "[]")
        archive.writestr("object.json", "{\"a\": 1}")
        archive.writestr("more.json", json.dumps([{"k": i} for i in range(5000)]))
    files.write_text_file(f"{folder}/_keep", "")
    fs, path = files._fs(f"{folder}/42.zip")
    with fs.open_output_stream(path) as out:
        out.write(buf.getvalue())
    rows = archives.read_dump_archives(spark, folder).collect()
    data = sorted((r for r in rows if r.member == "data.json"), key=lambda r: r.row_pos)
    assert [json.loads(r.raw) for r in data] == records
    assert list(json.loads(data[0].raw)) == list(records[0])
    assert "Łódź" in data[0].raw and data[0].member_pos == 0 and data[0].release_id == 42
    more = sorted(r.row_pos for r in rows if r.member == "more.json")
    assert more == list(range(5000))
    assert {r.member for r in rows} == {"data.json", "more.json"}
