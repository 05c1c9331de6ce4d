"""Staging and the models on made-up listings whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapfold.functions import epoch_millis
from snapfold.operators.classify import keyword_classify
from snapfold.plans import models, places, staging
from snapfold.sources.seed import seed_lookup
from snapfold.sources.sinks import empty_partitions, overwrite, overwrite_partitions
from snapfold.sources.tables import BRONZE_COLUMNS


def listing(**cells) -> tuple:
    """A bronze row: the given cells, the rest NULL but for load times."""
    row = {"zpid": "1", "extracted_at": "2025-07-01T08:00:00", "ingested_time": "2025-07-01T09:00:00", "snapshot_date": "20250701", "source_file": "f"} | cells
    return tuple(row.get(c) for c in BRONZE_COLUMNS)


@pytest.fixture(scope="module")
def rules(spark):
    return seed_lookup(spark.createDataFrame([("Summerlin", "West", 2), ("oak", "Oaks", 1)], "keyword string, district string, priority int"))


def bronze(spark, *rows):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in BRONZE_COLUMNS))


def test_cells_are_typed_and_completed(spark, rules):
    rows = staging.stage_listings(bronze(
        spark,
        listing(zpid=" 7 ", price="1,250,000", bedrooms="3.0", address="12 Oak St, Henderson, NV 89002", lotAreaValue="0.5", lotAreaUnit="Acres",
                listingSubType="{'is_FSBA': True, 'is_openHouse': False}", has3DModel="yes"),
        listing(zpid="", price="abc", bedrooms="2.5", address="Parcel 9", city="Reno", lotAreaValue="900000000000", lotAreaUnit="acres",
                datePriceChanged="9" * 32, is_fsba="no", listingSubType="is_fsba true")), rules).orderBy("property_sk").collect()
    first, second = sorted(rows, key=lambda r: r.source_property_id is None)
    assert (first.source_property_id, first.price, first.bedrooms, first.snapshot_date) == ("7", Decimal("1250000.00"), 3, dt.date(2025, 7, 1))
    assert (first.street_address, first.city, first.state, first.zip_code, first.vegas_district) == ("12 Oak St", "Henderson", "NV", "89002", "Oaks")
    assert (first.normalized_lot_area_value, first.normalized_lot_area_unit) == (Decimal("21780.0000"), "sqft")
    assert (first.is_fsba, first.is_open_house, first.has_3d_model, first.has_video) == (True, False, True, None)
    assert (second.price, second.bedrooms, second.street_address, second.vegas_district, second.is_fsba) == (None, None, "Parcel 9", "Reno", False)
    assert (second.normalized_lot_area_value, second.date_price_changed_at) == (None, None)


def test_history_latest_and_dimension_choose_their_rows(spark, rules):
    day = lambda d, load, price, city="A": listing(snapshot_date=f"2025070{d}", ingested_time=f"2025-07-0{load}T09:00:00", price=price, city=city)
    history = models.history_from_staged(staging.stage_listings(bronze(
        spark, day(1, 1, "100"), day(1, 5, "90", "Late"), day(2, 2, "80"), listing(zpid="2", price="5")), rules))
    prices = {(r.source_property_id, r.snapshot_date.day): int(r.price) for r in history.collect()}
    assert prices == {("1", 1): 90, ("1", 2): 80, ("2", 1): 5}
    assert {r.source_property_id: int(r.price) for r in models.listing_latest(history).collect()} == {"1": 80, "2": 5}
    assert {r.source_property_id: r.city for r in models.dim_property(history).collect()} == {"1": "Late", "2": None}


def test_history_reads_only_the_columns_in_use(spark, rules, scratch):
    overwrite(bronze(spark, listing()), f"{scratch}/b")
    history = models.history_from_staged(staging.stage_listings(spark.read.parquet(f"{scratch}/b"), rules))
    plan = history.groupBy("snapshot_date").count()._jdf.queryExecution().optimizedPlan().toString()
    scan = history.groupBy("snapshot_date").count()._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[-1]
    assert "listingSubType" not in scan and "detailUrl" not in scan, plan


def test_keyword_paths_agree_on_odd_rules(spark):
    odd = spark.createDataFrame([("oak", "A", None), ("st", "B", 3), ("oak st", None, 1), (None, "C", 0), ("elm", "D", None)],
                                "keyword string, district string, priority int")
    texts = spark.createDataFrame([("12 Oak St",), ("Elm",), ("none",), (None,)], "t string")
    found = [{r.t: r.d for r in keyword_classify(texts, F.col("t"), odd, "d", inline_limit=limit).collect()} for limit in (256, 0)]
    assert found[0] == found[1] == {"12 Oak St": "B", "Elm": "D", "none": None, None: None}


def test_oversized_numbers_and_short_addresses(spark):
    assert spark.range(1).select(epoch_millis(F.lit("9" * 32))).first()[0] is None
    rows = places.address_standardization(spark.createDataFrame([("1 Oak St, Henderson, NV", "1"), ("x", "2")], "address string, zpid string")).collect()
    assert len(rows) == 2


def test_table_writes_replace_what_they_say(spark, scratch):
    rows = lambda *pairs: spark.createDataFrame(pairs, "v int, day string")
    read = lambda: {(r.v, r.day) for r in spark.read.parquet(f"{scratch}/t").collect()}
    overwrite(rows((1, "x"), (1, "y")), f"{scratch}/t", ["day"])
    overwrite(rows((2, "y"), (2, "z")), f"{scratch}/t", ["day"])
    assert read() == {(2, "y"), (2, "z")}
    overwrite_partitions(spark, rows((3, "y")), f"{scratch}/t", "day", f"{scratch}/work")
    overwrite(rows((4, "y"), (4, "z")), f"{scratch}/t", ["day"])
    overwrite_partitions(spark, rows((5, "z")), f"{scratch}/t", "day", f"{scratch}/work")
    assert read() == {(4, "y"), (5, "z")}
    empty_partitions(spark, f"{scratch}/t", "day", ["y", "never"])
    assert read() == {(5, "z")}
