"""Helpers shared by the tests: DuckDB evaluation and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from functools import lru_cache

import duckdb
import pandas as pd
from pyspark.sql import SparkSession

from snapfold import jobs
from snapfold.plans import models, staging


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


#: The models that report statements read, each as the batch job builds it.
HISTORY_SQL, LATEST_LISTING_SQL = "SELECT * FROM history", "SELECT * FROM latest"
DIM_PROPERTY_SQL, FACT_SNAPSHOT_SQL = "SELECT * FROM dim_property", "SELECT * FROM fact"


@lru_cache(maxsize=None)
def model_table(name: str, folder: str):
    """One model over the tables in ``folder``, as an Arrow table."""
    spark = SparkSession.getActiveSession()
    builders = {
        "staged": jobs.stage_listings, "history": jobs.rebuild_listing_history, "latest": jobs.listing_latest,
        "dim_property": jobs.build_dim_property, "dim_date": jobs.build_dim_date,
        "fact": lambda s, d: models.fact_from_history(jobs.rebuild_listing_history(s, d)),
        "staged_full": lambda s, d: staging._enriched(*jobs._inputs(s, d)).withColumnRenamed("_district_source", "district_source"),
    }
    return builders[name](spark, folder).toArrow()


def duck_query(sql: str, folder: str, tables=("listing_snapshots", "district_rules", "landing_files")) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name in ("staged", "history", "latest", "dim_property", "dim_date", "fact", "staged_full"):
        if re.search(rf"\b(FROM|JOIN)\s+{name}\b", sql, re.I):
            con.register(name, model_table(name, folder))
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-6) -> None:
    """Spark result equals the expected rows as multisets, floats compared loosely."""
    got_pdf = spark_df.toPandas()
    columns = columns or list(got_pdf.columns)
    assert list(got_pdf.columns) == list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected result lacks {missing}"
    got = sorted(rows_of(got_pdf, columns), key=_sort_key)
    exp = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel)]
    if bad:
        from collections import Counter
        only_got = list((Counter(got) - Counter(exp)).elements())[:3]
        only_exp = list((Counter(exp) - Counter(got)).elements())[:3]
        raise AssertionError(f"{len(bad)} rows differ; columns {columns}\n"
                             f"only in result: {only_got}\nonly expected: {only_exp}")
