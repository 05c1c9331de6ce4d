"""Reading CSV files with differing header layouts, and the daily-run command line."""

import os

from snapfold import cli
from snapfold.sources.csv_files import read_csv_files
from snapfold.sources.sinks import materialize


def test_files_with_different_layouts_map_by_name(spark, scratch):
    # Made-up listing rows for the test: two layouts, quoted commas, NA tokens and a new column.
    a = "zpid,extracted_at,price,address\n1,2025-07-01 06:00:00,\"425,000\",\"1 Oak St, Henderson, NV 89002\"\n2,2025-07-01 06:01:00,NA,\n"
    b = "price,address,zpid,extracted_at,hoaFee\r\n300000,\"2 Elm Ave, Las Vegas, NV 89101\",3,2025-07-02T06:00:00Z,120\r\n"
    for name, body in (("a.csv", a), ("b.csv", b)):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(body)
    rows = {r["zpid"]: r for r in read_csv_files(spark, [os.path.join(scratch, "a.csv"),
                                                         os.path.join(scratch, "b.csv")]).collect()}
    assert rows["1"]["price"] == "425,000" and rows["1"]["address"] == "1 Oak St, Henderson, NV 89002"
    assert rows["2"]["price"] is None and rows["2"]["address"] is None
    assert rows["3"]["price"] == "300000" and rows["3"]["hoaFee"] == "120" and rows["1"]["hoaFee"] is None
    assert rows["3"]["source_file"].endswith("b.csv")


def test_quoted_fields_may_hold_line_breaks(spark, scratch):
    # Made-up listing rows for the test.
    body = ('zpid,"address","a ""note""\nof two lines",price\r\n1,"1 Oak St\nUnit 4, Henderson","said ""hi"",\r\n\r\nleft",5\r\n\r\n'
            '2,5" pipe,"",6\n3,"","x",7\n4,y,z,8\n5,"never closed,w,9')
    path = os.path.join(scratch, "a.csv")
    with open(path, "w", newline="") as f:
        f.write(body)
    rows = {r["zpid"]: (r["address"], r['a "note"\nof two lines'], r["price"]) for r in read_csv_files(spark, [path]).collect()}
    assert "never closed" in rows.pop("5")[0]
    assert rows == {"1": ("1 Oak St\nUnit 4, Henderson", 'said "hi",\r\n\r\nleft', "5"), "2": ('5" pipe', None, "6"), "3": (None, "x", "7"),
                    "4": ("y", "z", "8")}


def test_long_quoted_fields_and_many_records(spark, scratch):
    # Made-up rows: a field of a million characters over many lines, and a delivery of many records.
    long = 'line ""x""\n' * 100_000
    path = os.path.join(scratch, "b.csv")
    with open(path, "w", newline="") as f:
        f.write("zpid,address\n" + f'0,"{long}"\n' + "".join(f'{i},"a\n{i}"\n' for i in range(1, 5000)))
    rows = {r["zpid"]: r["address"] for r in read_csv_files(spark, [path]).collect()}
    assert len(rows) == 5000 and rows["0"] == long.replace('""', '"') and rows["4999"] == "a\n4999"


def test_materialize_view_and_table(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert materialize(df, "snapfold_test_view", "view").count() == 2
    assert materialize(df, os.path.join(scratch, "t")).count() == 2


def test_cli_exit_code_reflects_checks(spark, scratch):
    from support import data_dir
    d = data_dir("sf0.001")
    code = cli.main(["daily-run", "--bronze", f"{d}/listing_snapshots.parquet", "--rules",
                     f"{d}/district_rules.parquet", "--out", os.path.join(scratch, "out"),
                     "--now", "2026-01-01T00:00:00Z"])
    # The test tables carry values outside the accepted lists, so a data test fails.
    assert code == 1


def test_lineage_stamp_and_required_columns(spark):
    import datetime as dt

    import pytest

    from snapfold.plans.ingest import lineage_stamp, required_columns
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("1", "2025-07-01", "5")], "zpid string, extracted_at string, price string")
    stamped = lineage_stamp(df, dt.datetime(2026, 2, 7, 23, 6), F.lit("raw/x.csv")).collect()[0]
    assert (stamped["ingested_time"], stamped["snapshot_date"], stamped["source_file"]) == (
        "2026-02-07 23:06:00.000000+00:00", "20260207", "raw/x.csv")
    assert required_columns(df) is df
    with pytest.raises(ValueError, match="price"):
        required_columns(df.drop("price"))
    with pytest.raises(ValueError):
        required_columns(df, [])
