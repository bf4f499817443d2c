"""Both raw layouts feed staging: JSON array files per place-day, and ingestion's own output."""

import json
from datetime import datetime

RUN = ("raw-run", datetime(2026, 1, 1))


def test_generic_datasets_are_staged_with_all_their_tables(spark, scratch):
    from aerolith.plans.bronze import stage_datasets
    from aerolith.plans.lake import Lake

    day = scratch / "raw" / "events" / "2025-01-01"
    day.mkdir(parents=True)
    # made-up nested records without a dt: keyed by their own id
    records = [{"id": 1, "general": {"clouds": 10}, "events": [{"id": 7, "name": "storm"}]},
               {"id": 2, "general": {"clouds": 20}, "events": []}]
    (day / "site.json").write_text(json.dumps(records))
    lake = Lake(spark, str(scratch / "lake"))
    written = stage_datasets(spark, str(scratch / "raw"), lake, {"events": ("rain__mmh",)}, *RUN,
                             key_columns=("id",))
    assert sorted(written) == ["events", "events__events"]
    assert lake.read("bronze", "events").count() == 2
    child = lake.read("bronze", "events__events").collect()
    assert [(r.parent_id, r.name, r.staged_id) for r in child] == [("1", "storm", "raw-run")]
