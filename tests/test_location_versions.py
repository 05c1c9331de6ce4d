"""The stored location history takes in loads in any order and always equals a rebuild."""

import datetime as dt
import random

import pytest

from snapfold import jobs
from snapfold.plans import analytics, location_versions, models
from snapfold.plans.analytics import SCD2_COLUMNS
from support import data_dir

SCHEMA = ("property_sk string, source_property_id string, snapshot_date date, ingested_time timestamp, extracted_at timestamp, price decimal(18,2), "
          "street_address string, city string, state string, zip_code string, vegas_district string, latitude decimal(13,10), "
          "longitude decimal(13,10), property_type string")


def versions_by_hand(rows):
    """(id, version, city, valid_from, valid_to) from (id, day, load, city) rows."""
    newest = {}
    for i, day, load, city in sorted(rows, key=lambda r: r[2]):
        if i is not None:
            newest[i, day] = city
    out = []
    for (i, day), city in sorted(newest.items()):
        if out and out[-1][0] == i:
            if out[-1][2] == city:
                continue
            out[-1][4] = day
            out.append([i, out[-1][1] + 1, city, day, None])
        else:
            out.append([i, 1, city, day, None])
    return {tuple(r) for r in out}


def staged(spark, rows):
    values = ", ".join(f"({'NULL' if i is None else repr(i)}, {day}, {load}, {'NULL' if city is None else repr(city)})" for i, day, load, city in rows)
    return spark.sql(f"""
        SELECT concat_ws('-', coalesce(i, '?'), d) property_sk, i source_property_id, date_add(date'2025-01-01', d) snapshot_date,
               timestamp_seconds(l) ingested_time, timestamp_seconds(l) extracted_at, 1.00BD price, 'x' street_address, c city, 'NV' state,
               '1' zip_code, 'd' vegas_district, NULL latitude, NULL longitude, 't' property_type
        FROM VALUES {values} AS t(i, d, l, c)""").to(spark.createDataFrame([], SCHEMA).schema)


def test_any_order_of_loads_gives_the_rebuilt_history(spark, scratch):
    # Made-up snapshots: few values and days, so versions split, merge and come back; "hot" is in every load.
    rng = random.Random(4)
    loads = [[(rng.choice(["hot", "a", "b", None]), rng.randrange(12), load, rng.choice(["u", "v", None])) for _ in range(6)] for load in range(5)]
    # One row for each property and day of a load.
    loads = [list({(r[0], r[1]): r for r in load}.values()) for load in loads]
    rng.shuffle(loads)
    seen, before = [], set()
    for n, load in enumerate(loads, 1):
        location_versions.add_load(spark, scratch, staged(spark, load), n)
        if n == 2:  # a repeated load changes nothing
            location_versions.add_load(spark, scratch, staged(spark, load), n)
        seen += load
        expected = versions_by_hand(seen)

        def day(d):
            return None if d is None else (d - dt.date(2025, 1, 1)).days

        got = {(r.source_property_id, r.version, r.city, day(r.valid_from), day(r.valid_to)) for r in location_versions.read_versions(spark, scratch).collect()}
        assert got == expected
        if n > 1:
            old, new = ({r[:2]: r for r in rows} for rows in (before, expected))
            changes = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old | new if old.get(k) != new.get(k)}
            assert {(r.source_property_id, r.version): r.change for r in location_versions.version_changes(spark, scratch, n).collect()} == changes
        before = expected


@pytest.mark.parametrize("folder", ["odd"])
def test_changes_lead_from_the_earlier_history_to_the_rebuilt_one(spark, folder):
    d = data_dir(folder)
    changes = jobs.update_location_history(spark, d).collect()
    rows = jobs.staged(spark, d)
    columns = ["source_property_id", "version", *SCD2_COLUMNS, "valid_from", "valid_to", "is_current"]

    def versions(rows):
        return {tuple(r[:2]): tuple(r) for r in analytics.scd2_location_history(models.history_from_staged(rows)).select(columns).collect()}

    table = versions(rows.where("ingested_time < timestamp'2025-12-01T00:00:00Z'"))
    for r in changes:
        key = (r.source_property_id, r.version)
        assert (key in table) == (r.change != "added")
        if r.change == "removed":
            del table[key]
        else:
            table[key] = tuple(r[c] for c in columns)
    assert changes and table == versions(rows)
