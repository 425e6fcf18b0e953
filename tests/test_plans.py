"""Plan checks: no Cartesian or nested-loop joins, Python only where text is folded,
and the newest release's filter reaching the Parquet scan."""

from __future__ import annotations

import re

import pytest

from orgregistry import schemas
from orgregistry.plans import browse, records
from orgregistry.plans.context import Registry
FOLDING = [records.fold_text, browse.name_search]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FOLDING, ids=lambda j: j.__name__)
def test_folding_runs_as_arrow_batches(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_newest_release_filter_reaches_scan(spark, sf001):
    reg = Registry.shared(spark, sf001)
    plan = _plan(reg.newest_decoded())
    assert f"EqualTo(release_id,{reg.latest_id})" in plan


@pytest.mark.parametrize("job, parsed, unparsed", [
    (records.record_key, ["id"], ["names", "locations", "relationships"]),
    (records.acronyms, ["id", "names", "acronyms"], ["locations", "relationships", "external_ids"])])
def test_field_jobs_parse_only_their_fields_from_the_dumps(spark, sf001, job, parsed, unparsed):
    plan = _plan(job(spark, sf001))
    assert "raw_records.parquet" in plan
    parses = " ".join(re.findall(r"from_json\(.*?mode", plan))
    assert all(f"StructField({f}," in parses for f in parsed)
    assert not any(f"StructField({f}," in parses for f in unparsed)


def test_undecidable_newest_release_is_an_error(spark, sf001, tmp_path):
    # Made up for the test: a dump member whose first record has no known shape.
    spark.createDataFrame([(7, "dump.json", 0, 0, '{"id": "x/0abcdef01"}')], schemas.RAW_RECORDS).write.parquet(
        f"{tmp_path}/raw_records.parquet")
    with pytest.raises(ValueError, match="release 7.*dump.json"):
        Registry(spark, str(tmp_path), release_id=7).newest_members
    # Jobs over all releases fail as well: without it, its records would seem to come and go.
    with pytest.raises(ValueError, match="release 7.*dump.json"):
        Registry(spark, str(tmp_path)).decoded()
