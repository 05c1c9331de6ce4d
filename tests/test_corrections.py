"""Corrections lost by loading, against hand-made deliveries."""

import datetime as dt

from snapfold.plans.corrections import landing_corrections_lost


def test_lost_corrections(spark):
    # Made-up listings and deliveries.
    columns = ["zpid", "extracted_at", "price", "bedrooms", "address", "hasImage", "listingStatus", "detailUrl"]
    bronze = spark.createDataFrame([
        ("1", "2025-07-01 06:00:00", "500", "3", "1 Oak St", "true", None, "a"), ("1", "2025-07-01 06:00:00", "500", "4", " 1 OAK ST", None, None, "b"),
        ("2", "2025-07-01T06:00:00Z", "1,000", None, "2 Elm\nUnit 4", "no", " ", "c"), (None, "x", None, "1", "z", None, "SOLD", "d")],
        ", ".join(f"{c} string" for c in columns))
    head = "zpid,extracted_at,price,bedrooms,address,hasImage,listingStatus,detailUrl,hoaFee\n"
    bodies = [
        head + '1,2025-07-01T06:00:00Z,500.00,"4.0",1 oak st,1,PENDING,new,9\n'       # only the status is new
        '2,2025-07-01 06:00:00,1000,2,"2 Elm\nUnit 5",f,,,\n'                          # bedrooms and address are new
        '3,2025-07-01 06:00:00,1000,2,q,f,,,\n',                                         # not in bronze
        "zpid,extracted_at,bedrooms\n1,2025-07-01 06:00:00,9\n",                         # rejected: no price
        head + ",x,,7,Z,maybe,sold,,\n,x,,7,Z,maybe,sold,,\n"]                           # NULL keys meet; repeated rows
    landing = spark.createDataFrame([(i, f"f{i}", dt.datetime(2025, 8, 1), b) for i, b in enumerate(bodies)],
                                    "delivery_id long, file_key string, arrived_at timestamp, body string")
    got = {(r.delivery_id, r.source_property_id, r.column_name, r.new_value, tuple(r.held_values)) for r in landing_corrections_lost(landing, bronze).collect()}
    assert got == {(0, "1", "listingStatus", "PENDING", ()), (0, "2", "bedrooms", "2", ()), (0, "2", "address", "2 Elm\nUnit 5", ("2 Elm\nUnit 4",)),
                   (2, None, "bedrooms", "7", ("1",))}
    assert landing_corrections_lost(landing, bronze).count() == 4
    assert landing_corrections_lost(landing, bronze.limit(0)).count() == 0
