"""Column expressions and staging rules on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from snapfold.functions import (
    address_parts, embedded_flag, epoch_millis, normalize_area, parse_boolean, parse_coordinate,
    parse_decimal, parse_integer, parse_snapshot_date, parse_timestamp, surrogate_key,
)
from snapfold.operators.classify import keyword_classify
from snapfold.plans.staging import parse_errors, stage_listings
from snapfold.sources.seed import seed_lookup


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers(spark):
    assert _one(spark, ["1,250,000", "-5,000", "$5", None, " 7 "], parse_decimal) == [
        Decimal("1250000.00"), Decimal("-5000.00"), None, None, Decimal("7.00")]
    assert _one(spark, ["3", "3.0", "3.5", "x", "-1"], parse_integer) == [3, 3, None, None, -1]
    assert _one(spark, ["", "-115.17", " 36.1 ", "abc"], parse_coordinate) == [
        None, Decimal("-115.1700000000"), Decimal("36.1000000000"), None]


def test_dates_and_times(spark):
    assert _one(spark, ["20260207", "2026-02-07", "20261340", "2024", " 20250101 "], parse_snapshot_date) == [
        dt.date(2026, 2, 7), dt.date(2026, 2, 7), None, None, dt.date(2025, 1, 1)]
    got = _one(spark, [" 2026-02-07 15:06:00-08:00 ", "2026-02-07 23:06:00", "2026-02-07T23:06:00Z", "nope"],
               parse_timestamp)
    assert got[:3] == [dt.datetime(2026, 2, 7, 23, 6)] * 3 and got[3] is None
    assert _one(spark, ["1770505560000", "1770505560000.0", "-1", "soon", None], epoch_millis) == [
        dt.datetime(2026, 2, 7, 23, 6), dt.datetime(2026, 2, 7, 23, 6), None, None, None]


def test_flags(spark):
    assert _one(spark, [" YES ", "n", "1.0", "", "maybe", "T", None], parse_boolean) == [
        True, False, None, None, None, True, None]
    rows = [(None, "{'is_FSBA': True}"), ("no", "{'is_FSBA': True}"), ("maybe", "{'is_FSBA': True}"),
            (None, "{'is_FSBA': None}"), (None, "{}"), (None, None)]
    df = spark.createDataFrame(rows, "e string, b string")
    got = [r[0] for r in df.select(embedded_flag(F.col("e"), F.col("b"), "is_fsba")).collect()]
    assert got == [True, False, True, False, None, None]


def test_address_area_and_key(spark):
    df = spark.createDataFrame([("1 Oak St, Henderson, NV 89002",), ("Parcel 7",),
                                ("1 Oak St, Apt 2, Las Vegas, NV 89101",), (None,)], "a string")
    parts = address_parts(F.col("a"))
    got = [tuple(r) for r in df.select(*[parts[k] for k in ("street_address", "city", "state", "zip_code")])
           .collect()]
    assert got == [("1 Oak St", "Henderson", "NV", "89002"), ("Parcel 7", None, None, None),
                   ("1 Oak St", "Apt 2", "Las", "Vegas"), (None, None, None, None)]
    area = spark.createDataFrame([("0.25", "Acres"), ("0.123456", "acre"), (None, "acres"), ("6000", None),
                                  ("500", "sqm")], "v string, u string")
    value, unit = normalize_area(F.col("v").cast("decimal(28,16)"), F.col("u"))
    assert [tuple(r) for r in area.select(value, unit).collect()] == [
        (Decimal("10890.0000"), "sqft"), (Decimal("5377.7400"), "sqft"), (None, "sqft"),
        (Decimal("6000.0000"), "sqft"), (Decimal("500.0000"), "sqm")]
    keys = spark.createDataFrame([("1001", dt.date(2026, 2, 7)), (None, dt.date(2026, 2, 7))], "i string, d date")
    assert [r[0] for r in keys.select(surrogate_key("i", "d")).collect()] == [
        "3095b07246add00748ea6e3888a153e3", "2a830a900da2509bf9572f44ff990db0"]


# Made-up keyword rules for the test: capitals, shared districts and a
# keyword contained in another word.
RULES = [("Henderson", "Henderson", 2), ("anthem", "Anthem", 9), ("strip", "The Strip", 11),
         ("fremont", "Downtown", 12), ("downtown", "Downtown", 10)]


def test_keyword_classify_inline_and_join_agree(spark):
    rules = seed_lookup(spark.createDataFrame(RULES, "keyword string, district string, priority int"))
    texts = ["5 Anthem Dr, Henderson, NV 89052", "9 Stripe Ct, Las Vegas, NV 89101",
             "1 Oak St, Boulder City, NV 89005", None, "FREMONT ST", "a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    inline = [r[0] for r in keyword_classify(df, F.col("t"), rules, "d").select("d").collect()]
    joined = [tuple(r) for r in keyword_classify(df, F.col("t"), rules, "d", inline_limit=0)
              .select("t", "d").collect()]
    assert inline == ["Henderson", "The Strip", None, None, "Downtown", None]
    expected = dict(zip(texts, inline))
    assert sorted(joined, key=lambda r: (r[0] is None, r[0] or "")) == sorted(
        [(t, expected[t]) for t in texts], key=lambda r: (r[0] is None, r[0] or ""))


def _bronze(spark, rows):
    from snapfold.sources.tables import BRONZE_COLUMNS
    full = [{c: r.get(c) for c in BRONZE_COLUMNS} for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in BRONZE_COLUMNS))


def test_staging_keeps_rows_and_quarantines_bad_cells(spark):
    rules = seed_lookup(spark.createDataFrame(RULES, "keyword string, district string, priority int"))
    base = {"extracted_at": "2025-07-01 06:00:00.000000", "ingested_time": "2025-07-01 10:00:00.000000+00:00",
            "snapshot_date": "20250701", "source_file": "raw/a.csv"}
    bronze = _bronze(spark, [
        {**base, "zpid": " 1001 ", "price": "425,000", "address": "5 Anthem Dr, Henderson, NV 89052"},
        {**base, "zpid": "  ", "price": "TBD", "bedrooms": "3.5", "latitude": " "},
        {**base, "zpid": "1002", "price": "$1", "snapshot_date": "2025-13-45", "vegas_district": " Override ",
         "address": "Parcel 9"},
    ])
    staged = stage_listings(bronze, rules)
    rows = staged.orderBy("source_file_key", F.col("source_property_id").asc_nulls_first()).collect()
    assert staged.count() == 3
    by_id = {r["source_property_id"]: r for r in rows}
    assert by_id["1001"]["price"] == Decimal("425000.00") and by_id["1001"]["vegas_district"] == "Henderson"
    assert by_id[None]["latitude"] is None and by_id[None]["bedrooms"] is None
    assert by_id["1002"]["snapshot_date"] is None and by_id["1002"]["vegas_district"] == "Override"
    errors = {(r["zpid"], r["column_name"]) for r in parse_errors(bronze).collect()}
    assert errors == {("  ", "price"), ("  ", "bedrooms"), ("1002", "price"), ("1002", "snapshot_date")}
