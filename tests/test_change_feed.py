"""Change feeds lead from an earlier state of the tables to the current one."""

import random

from snapfold import jobs
from snapfold.plans.change_feed import apply_feed, change_feed
from support import data_dir


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_feed_lists_changes_and_can_be_applied_again(spark):
    rng = random.Random(2)
    schema = "a string, d int, x int, y string"

    def table():
        keys = {(rng.choice(["p", "q", None]), rng.choice([1, 2, 3, None])) for _ in range(8)}
        return {k: (rng.choice([1, None]), rng.choice(["u", None])) for k in keys}

    for _ in range(3):
        old, new = table(), table()
        before, after = (spark.createDataFrame([(*k, *v) for k, v in t.items()], schema) for t in (old, new))
        feed = change_feed(before, after, ["a", "d"])
        expected = {k: "insert" if k not in old else "delete" if k not in new else "update" for k in old | new if old.get(k) != new.get(k)}
        assert {(r.a, r.d): r.change for r in feed.collect()} == expected
        once = apply_feed(before, feed, ["a", "d"])
        assert rows_of(once) == rows_of(apply_feed(once, feed, ["a", "d"])) == rows_of(after)
    assert change_feed(after, after, ["a", "d"]).count() == 0


def test_star_schema_feed(spark):
    d = data_dir("odd")
    changes = jobs.warehouse_change_feed(spark, d)
    found = changes.collect()
    assert len({(r.table_name, r.property_id, r.snapshot_date) for r in found}) == len(found)
    assert {r.table_name for r in found} <= {"dim_property", "dim_date", "fact_listing_snapshot"} and found
    assert all(r.property_id is None for r in found if r.table_name == "dim_date")
    assert all(r.snapshot_date is None for r in found if r.table_name == "dim_property")
