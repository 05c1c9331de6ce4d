"""Physical plan shapes: no Python in the core jobs, no shuffle in staging, top-k limited early."""

import contextlib
import io

import pytest

from snapfold import jobs
from support import data_dir

CORE = ["stage_listings", "current_price_and_district", "listing_latest", "build_dim_property", "fact_latest",
        "star_join", "price_trend", "market_activity", "attribute_changes", "listing_lifecycle",
        "daily_active_inventory", "largest_price_drops", "bronze_column_profile"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_staging_is_map_only_and_pruned(spark):
    plan = _plan(jobs.stage_listings(spark, data_dir("sf0.001")))
    # The only exchange allowed is the round-robin spread of a small input over all cores.
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: RoundRobinPartitioning")
                 or line.startswith("Arguments: hashpartitioning") or line.startswith("Arguments: rangepartitioning")]
    assert all("RoundRobinPartitioning" in line for line in exchanges)
    current = _plan(jobs.current_price_and_district(spark, data_dir("sf0.001")))
    read_schema = [line for line in current.splitlines() if "ReadSchema" in line][0]
    assert "detailUrl" not in read_schema and "listingSubType" not in read_schema


def test_top_k_per_district_is_limited_before_the_shuffle(spark):
    df = jobs.largest_price_drops(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
