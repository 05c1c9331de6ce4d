"""Statistical and graph analyses against brute-force computations of the same quantities."""

import datetime as dt
import hashlib
import math
import re

import numpy as np
import pytest

from snapfold import jobs
from snapfold.plans import places
from support import HISTORY_SQL, LATEST_LISTING_SQL, data_dir, duck_query

STATES = ["FOR_SALE", "PENDING", "SOLD", "FOR_RENT", "OFF_MARKET"]


def _history_pdf(folder):
    return duck_query(HISTORY_SQL, data_dir(folder))


def test_duplicate_clusters_match_union_find(spark):
    h = _history_pdf("odd")
    h = h[h["source_property_id"].notna()]
    parent = {i: i for i in h["source_property_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in h.itertuples(index=False):
        keys = []
        street, zip_code = r.street_address, r.zip_code
        if isinstance(street, str) and street.strip() and isinstance(zip_code, str) and zip_code.strip():
            keys.append(("a", re.sub(" +", " ", street.lower()), zip_code))
        if r.latitude is not None and r.longitude is not None and not (
                isinstance(r.latitude, float) and math.isnan(r.latitude)):
            keys.append(("c", str(r.latitude), str(r.longitude)))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.source_property_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.source_property_id
    comps = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    expected = {i: (min(m), len(m)) for m in comps.values() if len(m) > 1 for i in m}
    got = {r[0]: (r[1], r[2]) for r in jobs.duplicate_property_clusters(spark, data_dir("odd")).collect()}
    assert expected and got == expected


def test_markov_steady_state_solves_pi_equals_pi_p(spark):
    h = _history_pdf("sf0.01")
    h = h[h["source_property_id"].notna()].sort_values(["source_property_id", "snapshot_date"])
    counts = np.zeros((5, 5))
    prev_id, prev_status = None, None
    for r in h.itertuples(index=False):
        if r.source_property_id == prev_id and prev_status in STATES and r.listing_status in STATES:
            counts[STATES.index(prev_status), STATES.index(r.listing_status)] += 1
        prev_id, prev_status = r.source_property_id, r.listing_status
    got = {r["listing_status"]: r for r in jobs.status_markov_steady_state(spark, data_dir("sf0.01")).collect()}
    assert [got[s]["transitions_out"] for s in STATES] == counts.sum(axis=1).astype(int).tolist()
    out = counts.sum(axis=1, keepdims=True)
    p = np.where(out > 0, counts / np.where(out > 0, out, 1), 0.2)
    pi = np.array([got[s]["share"] for s in STATES])
    assert abs(pi.sum() - 1) < 1e-9 and np.allclose(pi @ p, pi, atol=1e-9)


def test_repeat_index_matches_dense_least_squares(spark):
    h = _history_pdf("sf0.01")
    h = h[h["source_property_id"].notna() & (h["listing_status"] == "FOR_SALE") & (h["price"] > 0)].copy()
    h["month"] = h["snapshot_date"].apply(lambda d: d.replace(day=1))
    asks = (h.sort_values("snapshot_date").groupby(["source_property_id", "month"])["price"].last()
            .reset_index().sort_values(["source_property_id", "month"]))
    pairs = []
    for _, g in asks.groupby("source_property_id"):
        rows = list(g.itertuples(index=False))
        pairs += [(a.month, b.month, math.log(float(b.price)) - math.log(float(a.price)))
                  for a, b in zip(rows, rows[1:])]
    months = sorted({m for p in pairs for m in p[:2]})
    a = np.zeros((len(pairs), len(months) - 1))
    y = np.array([p[2] for p in pairs])
    for r, (m1, m2, _) in enumerate(pairs):
        if months.index(m2) > 0:
            a[r, months.index(m2) - 1] += 1
        if months.index(m1) > 0:
            a[r, months.index(m1) - 1] -= 1
    b = np.concatenate([[0.0], np.linalg.lstsq(a, y, rcond=None)[0]])
    got = {r["month"]: r["index"] for r in jobs.repeat_listing_price_index(spark, data_dir("sf0.01")).collect()}
    assert sorted(got) == [m.date() if hasattr(m, "date") else m for m in months]
    for m, coef in zip(months, b):
        key = m.date() if hasattr(m, "date") else m
        assert got[key] == pytest.approx(math.exp(coef), rel=1e-9)


def test_price_model_matches_numpy(spark):
    latest = duck_query(LATEST_LISTING_SQL, data_dir("sf0.1"))
    rows = latest[(latest["listing_status"] == "FOR_SALE") & latest["price"].notna() & latest["living_area"].notna()
                  & latest["bedrooms"].notna() & latest["bathrooms"].notna()]
    got = {r["vegas_district"]: r for r in jobs.price_model_by_district(spark, data_dir("sf0.1")).collect()}
    checked = 0
    for district, g in rows.groupby("vegas_district", dropna=False):
        x = np.column_stack([np.ones(len(g))] + [g[c].astype(float) for c in ("living_area", "bedrooms", "bathrooms")])
        yv = g["price"].astype(float).to_numpy()
        if len(g) < 10 or np.linalg.matrix_rank(x) < 4:
            assert district not in got
            continue
        beta = np.linalg.lstsq(x, yv, rcond=None)[0]
        r2 = 1 - ((yv - x @ beta) ** 2).sum() / ((yv - yv.mean()) ** 2).sum()
        row = got[district]
        assert [row["intercept"], row["per_sqft"], row["per_bedroom"], row["per_bathroom"]] == pytest.approx(
            list(beta), rel=1e-6, abs=1e-3)
        assert row["r2"] == pytest.approx(r2, rel=1e-6) and row["rows"] == len(g)
        checked += 1
    assert checked > 0


def test_address_standardization_examples(spark):
    # Made-up addresses for the test.
    rows = [("12  oak street, unit 4, las vegas, nv 89101-1234",), ("12 Oak St, Unit 4, Las Vegas, NV 89101",),
            ("Parcel 01234",), (None,), ("7 PINE AVENUE, HENDERSON, NV 89002",)]
    df = spark.createDataFrame([(r[0], "1") for r in rows], "address string, zpid string")
    got = {r["address"]: r["canonical_address"] for r in places.address_standardization(df).collect()}
    assert got[rows[0][0]] == got[rows[1][0]] == "12 Oak St Unit 4, Las Vegas, NV 89101"
    assert got["Parcel 01234"] == "Parcel 01234"
    assert got[None] is None
    assert got[rows[4][0]] == "7 Pine Ave, Henderson, NV 89002"
