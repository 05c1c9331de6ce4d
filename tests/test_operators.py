"""Generic operators against brute-force answers on small rows with ties, NULLs and skew."""

import os
import random
import statistics

from pyspark.sql import functions as F
from snapfold.operators.classify import keyword_classify
from snapfold.operators.graph import connected_components
from snapfold.operators.latest import Desc, latest_by_partition, latest_per_key


def test_latest_per_key_orders_and_nulls(spark):
    rows = [("k", 2, 5), ("k", 2, None), ("k", 1, 9), ("j", None, 1), ("j", None, 3), (None, 1, 1), (None, 4, 0)]
    df = spark.createDataFrame(rows, "k string, a int, b int")
    got = {r["k"]: (r["a"], r["b"]) for r in latest_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {"k": (2, 5), "j": (None, 3), None: (4, 0)}
    nulls_first = {r["k"]: (r["a"], r["b"]) for r in
                   latest_per_key(df, ["k"], [Desc("a", nulls_first=True), "b"]).collect()}
    assert nulls_first["j"] == (None, 3) and nulls_first["k"] == (2, 5)


def test_latest_by_partition_needs_one_shuffle_up_to_the_write(spark, scratch):
    rows = [(f"{d}-{i % 40}" if i % 40 else None, d if i % 40 else None, i) for d in range(6) for i in range(200)]
    newest = latest_by_partition(spark.createDataFrame(rows, "k string, day int, v int"), "day", 2, "k", ["v"])
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    newest.write.partitionBy("day").parquet(f"{scratch}/t")
    files = [[f for f in names if f.endswith(".parquet")] for folder, _, names in os.walk(f"{scratch}/t") if "day=" in folder]
    assert len(files) == 7 and all(len(f) <= 2 for f in files)
    best = {}
    for k, day, v in rows:
        best[k, day] = max(v, best.get((k, day), v))
    assert {(r.k, r.day): r.v for r in spark.read.parquet(f"{scratch}/t").collect()} == best


def test_keywords_are_looked_up_in_text_lowered_once(spark):
    rules = spark.createDataFrame([("oak", "Oaks", 2), ("pine", "Pines", 1), ("elm", "Elms", 3)], "keyword string, district string, priority int")
    texts = spark.range(4).select(F.element_at(F.array(F.lit("1 OAK Pine Rd"), F.lit("2 Elm St"), F.lit("3 Ash Ct"), F.lit(None)),
                                               (F.col("id") + 1).cast("int")).alias("t"))
    found = keyword_classify(texts, F.col("t"), rules, "district")
    assert found.columns == ["t", "district"]
    assert {r.t: r.district for r in found.collect()} == {"1 OAK Pine Rd": "Pines", "2 Elm St": "Elms", "3 Ash Ct": None, None: None}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1


def test_connected_components_long_chain(spark):
    # A chain a0 - a1 - ... - a39 through shared keys, plus a hub key shared by many nodes.
    edges = [(f"a{i:02d}", f"k{i}") for i in range(40)] + [(f"a{i + 1:02d}", f"k{i}") for i in range(39)]
    edges += [(f"h{i:03d}", "hub") for i in range(200)] + [("z", "lonely")]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "node string, key string")).collect()}
    assert {got[f"a{i:02d}"] for i in range(40)} == {"a00"}
    assert {got[f"h{i:03d}"] for i in range(200)} == {"h000"}
    assert got["z"] == "z"
