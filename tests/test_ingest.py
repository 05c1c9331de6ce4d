"""The landing loader against a brute-force reading of the same deliveries."""

import csv
import datetime as dt
import decimal
import io

import duckdb
import pytest

from snapfold import jobs
from snapfold.sources.tables import BRONZE_COLUMNS
from support import data_dir

NA = {"", "NA", "N/A", "nan", "NaN", "null"}
KEYS = ("zpid", "extracted_at", "price")


def _instant(text):
    if text is None:
        return None
    t = text.strip()
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return ("t", t)
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return ("i", v.astimezone(dt.timezone.utc))


def _price(text):
    if text is None:
        return None
    t = text.strip()
    try:
        return ("n", decimal.Decimal(t.replace(",", "")).normalize())
    except decimal.InvalidOperation:
        return ("t", t)


def _key(row):
    z = row.get("zpid")
    return (None if z is None else z.strip(), _instant(row.get("extracted_at")), _price(row.get("price")))


def brute_force(folder):
    con = duckdb.connect()
    landing = con.execute(f"SELECT delivery_id, file_key, arrived_at, body FROM read_parquet('{folder}/landing_files.parquet') "
                          "ORDER BY arrived_at, delivery_id").fetchall()
    bronze = con.execute(f"SELECT zpid, extracted_at, price FROM read_parquet('{folder}/listing_snapshots.parquet')").fetchall()
    held = {_key(dict(zip(KEYS, r))) for r in bronze}
    audit, appended = {}, []
    for delivery_id, file_key, _, body in landing:
        parsed = [record for record in csv.reader(io.StringIO(body, newline="")) if record]
        header, rows = parsed[0], parsed[1:]
        missing = [k for k in KEYS if k not in header]
        inserted = 0
        if not missing:
            for values in rows:
                rec = {}
                for i, name in enumerate(header):
                    if name not in rec:
                        v = values[i] if i < len(values) else None
                        rec[name] = None if v is None or v in NA else v
                k = _key(rec)
                if k in held:
                    continue
                held.add(k)
                inserted += 1
                appended.append((delivery_id, rec))
        audit[delivery_id] = ("rejected" if missing else "loaded", len(rows), inserted, missing)
    return audit, appended


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_brute_force(spark, folder):
    d = data_dir(folder)
    audit_expected, appended_expected = brute_force(d)
    audit = {r["delivery_id"]: (r["status"], r["rows_read"], r["rows_inserted"], list(r["missing_columns"]))
             for r in jobs.load_audit_by_file(spark, d).collect()}
    assert audit == audit_expected
    got = jobs.load_snapshot_files(spark, d)
    cols = [c for c in BRONZE_COLUMNS if c not in ("ingested_time", "snapshot_date", "source_file")]
    got_rows = sorted(tuple(r[c] for c in cols) for r in got.collect())
    exp_rows = sorted(tuple(rec.get(c) for c in cols) for _, rec in appended_expected)
    assert got_rows == exp_rows
    stamps = got.select("ingested_time", "snapshot_date").distinct().collect()
    assert len(stamps) <= 1
    if stamps:
        assert stamps[0]["ingested_time"].endswith("+00:00") and len(stamps[0]["snapshot_date"]) == 8


KNOWN = ("zpid extracted_at price priceChange bedrooms bathrooms livingArea lotAreaValue lotAreaUnit rentEstimate "
         "valueEstimate daysOnSite propertyType listingStatus listingSubType datePriceChanged latitude longitude "
         "address unit has3DModel hasImage hasVideo detailUrl country currency").split()
OPTIONAL = ["street_address", "city", "state", "zip_code", "vegas_district", "is_fsba", "is_open_house"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, folder):
    d = data_dir(folder)
    con = duckdb.connect()
    landing = con.execute(f"SELECT delivery_id, file_key, arrived_at, body FROM read_parquet('{d}/landing_files.parquet') "
                          "ORDER BY arrived_at, delivery_id").fetchall()
    loaded = {r[0] for r in con.execute(f"SELECT DISTINCT source_file FROM read_parquet('{d}/listing_snapshots.parquet')")
              .fetchall()}
    seen, expected = set(), {}
    for delivery_id, file_key, _, body in landing:
        lines = [ln for ln in body.replace("\r\n", "\n").split("\n") if ln != ""]
        header = next(csv.reader(lines[:1]))
        missing = [k for k in KEYS if k not in header]
        expected[delivery_id] = (file_key, missing, [c for c in OPTIONAL if c not in header],
                                 [c for c in header if c not in KNOWN + OPTIONAL], len(lines) - 1,
                                 file_key in loaded, file_key in seen, not missing)
        seen.add(file_key)
    got = {r["delivery_id"]: (r["file_key"], list(r["missing_required"]), list(r["missing_optional"]),
                              list(r["extra_columns"]), r["data_rows"], r["already_loaded"], r["redelivered"],
                              r["accepted"])
           for r in jobs.landing_file_validation(spark, d).collect()}
    assert got == expected
