"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.sources.messages import MESSAGE_SCHEMA
from changelake.spec import ORDERS, topic_for

ORDERS_TOPIC = topic_for(ORDERS)
FLAT_ORDERS_TOPIC = "shopflat.shop.orders"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str, name: str = "change_events", topic: str | None = None) -> DataFrame:
    """A message table read with the declared message schema; an optional
    topic filter reaches the Parquet scan as a pushed filter."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, name))
    return df.filter(F.col("topic") == topic) if topic else df

