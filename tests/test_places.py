"""Canonical addresses, places on both sites and as-of matches, on made-up listings worked out by hand or by brute force."""

import random

import pytest
from pyspark.sql import functions as F

from snapfold.functions.addresses import canonical_address
from snapfold.operators import graph
from snapfold.operators.asof import asof_join
from snapfold.plans import places


@pytest.mark.parametrize(("address", "unit", "expected"), [
    ("12  oak street, unit 4, las vegas, nv 89101-1234", None, "12 Oak St Unit 4, Las Vegas, NV 89101"),
    ("12 Oak St Apt 4, Las Vegas, NV 89101", None, "12 Oak St Unit 4, Las Vegas, NV 89101"),
    (" 12 OAK ST #4 , LAS VEGAS,NV 89101", None, "12 Oak St Unit 4, Las Vegas, NV 89101"),
    ("12 Oak St, Apt. #4, Las Vegas, NV 891011234", "Unit 9", "12 Oak St Unit 4, Las Vegas, NV 89101"),
    ("12 Oak Street, Las Vegas, NV 89101", "Unit 4", "12 Oak St Unit 4, Las Vegas, NV 89101"),
    ("12 Oak Street, Las Vegas, NV 89101", "4", "12 Oak St Unit 4, Las Vegas, NV 89101"),
    ("12 Oak Street, Las Vegas, NV 89101", " ", "12 Oak St, Las Vegas, NV 89101"),
    ("5 Court Street Way, Reno, NV 89501", None, "5 Court Street Way, Reno, NV 89501"),
    ("8 Avenida Cañón Drive, Reno, NV", None, "8 Avenida Cañón Dr, Reno, NV"),
    ("Parcel 01234", "Unit 4", "Parcel 01234"), ("  ", None, None), (None, "Unit 4", None)])
def test_spellings_of_an_address(spark, address, unit, expected):
    df = spark.createDataFrame([(address, unit)], "address string, unit string")
    assert df.select(canonical_address("address", "unit")).first()[0] == expected


@pytest.fixture(scope="module")
def sites(spark):
    ours = [(" 1 ", "1 Oak Street, Reno, NV 89501", "Unit 2", "36.1", "-115.1"), ("1", "1 Elm St, Reno, NV 89501", None, None, None),
            ("2", None, None, "36.1000", "-115.10"), ("3", "Undisclosed", None, None, "-115.1"), ("4", "undisclosed", None, "x", "1"),
            (" ", "1 Elm St, Reno, NV 89501", None, None, None), (None, "1 Elm St, Reno, NV 89501", None, None, None)]
    theirs = [(1, "1 OAK ST #2, RENO, NV 89501-0001", None, None, 110), (2, "1 elm street, reno, nv 89501", "36.1", "-115.1", 90),
              (3, "9 Far Rd, Reno, NV 89501", None, None, 50), (4, "1 Elm St, Reno, NV 89501", None, None, None)]
    return (spark.createDataFrame(ours, "zpid string, address string, unit string, latitude string, longitude string"),
            spark.createDataFrame(theirs, "partner_id long, address string, latitude string, longitude string, asking_price long"))


@pytest.mark.parametrize("limit", [1000, 1])
def test_clusters_across_sites(sites, monkeypatch, limit):
    """With a small limit every shared key is dealt into parts."""
    monkeypatch.setattr(graph, "KEY_LIMIT", limit)
    found = places.duplicate_clusters_across_sites(*sites).collect()
    assert {r.listing_key for r in found} == {"site:1", "site:2", "partner:1", "partner:2", "partner:4"}
    assert {(r.cluster_id, r.cluster_size) for r in found} == {("partner:1", 5)}


def test_price_gaps_need_a_direct_link_and_two_prices(spark, sites):
    latest = spark.createDataFrame([("1", "FOR_SALE", 100), ("2", "FOR_SALE", 200), ("3", "FOR_SALE", 50), (None, "FOR_SALE", 5)],
                                   "source_property_id string, listing_status string, price long")
    got = {(r.source_property_id, r.partner_id): (r.matched_by, r.gap_pct) for r in places.cross_site_price_gaps(latest, *sites).collect()}
    assert got == {("1", 1): ("address", 10.0), ("1", 2): ("both", -10.0), ("2", 2): ("coordinates", -55.0)}


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_brute_force(spark, inclusive):
    rng = random.Random(5)
    pick = lambda *values: rng.choice(values)
    left = [(i, pick("hot", "hot", "a", None), pick(None, *range(12))) for i in range(120)]
    right = [(pick("hot", "hot", "a", "b", None), pick(None, *range(12)), pick(None, 1, 2), i) for i in range(150)]
    got = asof_join(spark.createDataFrame(left, "i int, k string, t int"), spark.createDataFrame(right, "k string, at int, tie int, v int"),
                    "k", "t", "at", ["v"], ties=("tie", "v"), inclusive=inclusive).collect()
    for i, k, t in left:
        before = [r for r in right if r[0] == k and None not in (k, t, r[1]) and (r[1] < t or inclusive and r[1] == t)]
        expected = max(before, key=lambda r: (r[1], r[2] or 0, r[3]))[3] if before else None
        assert [r.v for r in got if r.i == i] == [expected]
