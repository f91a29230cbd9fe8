"""One stream that feeds every captured shop table, and one that archives the
messages themselves.

A micro-batch is written to several tables one after the other.  Each write
skips what is there already, so a batch that stopped between two of them is
simply run again.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changelake.operators import cdc
from changelake.sinks import tables
from changelake.sources.messages import MESSAGE_ID, MESSAGE_SCHEMA, read_change_stream
from changelake.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec, topic_for
from changelake.streaming import ingest

CAPTURED = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
EVENT_DAY, ARCHIVE_DAY = "event_day", "day"

_DEAD_LETTERS, _LEDGER = "dead_letters", "messages"
_LEDGER_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                               T.StructField("kind", T.StringType()), T.StructField("topic", T.StringType())])


def _log_schema(spec: TableSpec) -> T.StructType:
    fields = [f for f in ingest.change_log_schema(spec, spec.names).fields if f.name not in ("processed_time", ingest.CHANGE_LOG_PARTITION)]
    return T.StructType([*fields, T.StructField(EVENT_DAY, T.DateType())])


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def ingest_shop_tables(spark: SparkSession, source: str | Mapping[str, str], name: str, checkpoint: str, location: str,
                       trigger: dict | None = None, wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream all captured tables into change logs ``<name>_<table>``, one row
    per change event, partitioned by the UTC day of its commit.

    Messages with a value that give no row go to ``<name>_dead_letters``.
    ``<name>_messages`` notes every message (its position and whether it was a
    change, a tombstone or a dead letter).  It is written last: a message noted
    there has reached its table.  Missing tables are created."""
    for spec in CAPTURED:
        tables.ensure_table(spark, f"{name}_{spec.table}", _log_schema(spec), f"{location}/{spec.table}", [EVENT_DAY])
    tables.ensure_table(spark, f"{name}_{_DEAD_LETTERS}", ingest.DEAD_LETTER_SCHEMA, f"{location}/{_DEAD_LETTERS}")
    tables.ensure_table(spark, f"{name}_{_LEDGER}", _LEDGER_SCHEMA, f"{location}/{_LEDGER}", ["topic"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            own = [(spec, batch.filter(F.col("topic") == topic_for(spec))) for spec in CAPTURED]
            for spec, messages in own:
                rows = cdc.decode_changes(messages, spec, with_processed_time=False)
                ingest.append_new_rows(rows.withColumn(EVENT_DAY, F.to_date("event_time")), f"{name}_{spec.table}", EVENT_DAY)
            dead = _union([cdc.dead_letters(messages, spec) for spec, messages in own])
            ingest.append_new_rows(dead.distinct(), f"{name}_{_DEAD_LETTERS}", position=MESSAGE_ID)
            kinds = _union([cdc.classify_messages(messages, spec).select(*_LEDGER_SCHEMA.names) for spec, messages in own])
            ingest.append_new_rows(kinds.distinct(), f"{name}_{_LEDGER}", position=MESSAGE_ID)
        finally:
            batch.unpersist()

    stream = read_change_stream(spark, source, [topic_for(spec) for spec in CAPTURED], max_files_per_trigger)
    written = [f"{name}_{t}" for t in (*(spec.table for spec in CAPTURED), _DEAD_LETTERS, _LEDGER)]
    return ingest.run_stream(stream, ingest.skip_if_empty(write), checkpoint, trigger, wait, written=written)


def shop_table_report(spark: SparkSession, name: str) -> DataFrame:
    """What became of the messages of each table: one row per table, taken
    from the tables as written.  ``messages`` and ``tombstones`` come from the
    noted messages, so messages = change_rows + tombstones + dead_letters shows
    that none was lost or repeated."""
    rows = _union([
        spark.table(f"{name}_{spec.table}").agg(
            F.count(F.lit(1)).alias("change_rows"), F.count_if(F.col("operation") == "d").alias("deletes"),
            F.count_distinct(spec.key).alias("distinct_keys"))
        .select(F.lit(spec.table).alias("table_name"), F.lit(topic_for(spec)).alias("topic"), "*") for spec in CAPTURED])
    noted = spark.table(f"{name}_{_LEDGER}").groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("kind") == "tombstone").alias("tombstones"))
    dead = spark.table(f"{name}_{_DEAD_LETTERS}").groupBy("topic").agg(F.count(F.lit(1)).alias("dead_letters"))
    counted = rows.join(noted, "topic", "left").join(dead, "topic", "left").na.fill(0, ["messages", "tombstones", "dead_letters"])
    return counted.select("table_name", "messages", "change_rows", "deletes", "distinct_keys", "tombstones", "dead_letters")


def archive_stream(spark: SparkSession, source: str | Mapping[str, str], topics: Sequence[str], target: str, checkpoint: str,
                   location: str, trigger: dict | None = None, wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive every message of the topics, byte for byte, in a table that is
    partitioned by the UTC day of the message's timestamp.

    The checkpoint keeps the consumed offsets, so a later run reads only new
    messages, those of new partitions included."""
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(ARCHIVE_DAY, T.DateType())])
    tables.ensure_table(spark, target, schema, location, [ARCHIVE_DAY])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn(ARCHIVE_DAY, F.to_date("timestamp"))
        ingest.append_new_rows(rows, target, ARCHIVE_DAY, MESSAGE_ID)

    stream = read_change_stream(spark, source, topics, max_files_per_trigger)
    return ingest.run_stream(stream, ingest.skip_if_empty(write), checkpoint, trigger, wait, written=[target])


def archive_manifest(spark: SparkSession, target: str) -> DataFrame:
    """What an archive holds, per topic partition and day."""
    return spark.table(target).groupBy("topic", "partition", ARCHIVE_DAY).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
