"""The district keyword seed: the lookup staging classifies addresses with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

RULE_SCHEMA = StructType([
    StructField("keyword", StringType()),
    StructField("district", StringType()),
    StructField("priority", IntegerType()),
])


def seed_lookup(rules: DataFrame) -> DataFrame:
    """Rules with the keyword lower-cased (full Unicode, not trimmed).

    District and priority are copied; two rules that lower-case to the same
    keyword both stay.
    """
    return rules.select(F.lower(F.col("keyword")).alias("keyword"),
                        F.col("district").cast("string").alias("district"),
                        F.col("priority").cast("int").alias("priority"))


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered keyword,district,priority CSV seed file."""
    return seed_lookup(spark.read.schema(RULE_SCHEMA).option("header", "true").csv(path))
