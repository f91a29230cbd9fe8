"""User-facing jobs: ingest, reload, export, archive, statistics, audit and
maintenance, composed from the operators and sinks."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.scalars import parse_payload
from changelake.maintenance import tables as maint
from changelake.operators import analytics, cdc, quality, state
from changelake.sinks import tables as sinks
from changelake.sources.messages import MESSAGE_ID, bound_offsets, distinct_messages, read_change_batch
from changelake.spec import ORDERS, Col, TableSpec
from changelake.streaming import ingest

log = logging.getLogger("changelake")

FLAT_ROW_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("shipping_address", T.StringType()),
    T.StructField("created_at", T.StringType()), T.StructField("updated_at", T.StringType()),
    T.StructField("processed_time", T.TimestampType())])

RAW_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address"]


@dataclass
class IngestCounts:
    messages_read: int
    records_valid: int
    records_written: int


def _observed_rows(messages: DataFrame, spec: TableSpec, at):
    """Distinct messages decoded as flat rows, with observations that count
    messages read and records valid while the write runs: one pass, one
    parse of each payload."""
    read, valid = Observation("messages_read"), Observation("records_valid")
    msgs = distinct_messages(messages).observe(read, F.count(F.lit(1)).alias("n"))
    rows = cdc.decode_flat(msgs, spec, at).observe(valid, F.count(F.lit(1)).alias("n"))
    return rows, (read, valid)


def reload_table(spark: SparkSession, source: str | Mapping[str, str], topic: str, target: str, location: str,
                 spec: TableSpec = ORDERS, at=None) -> IngestCounts | None:
    """Flat topic to a replaced table.  With no message the target is left
    untouched.  Creates the table if absent and raises if an existing one
    has another schema.  Returns messages read, records valid and records
    written, all about the same input."""
    messages = read_change_batch(spark, source, topic)
    if messages.isEmpty():
        log.info("no messages on %s; %s left untouched", topic, target)
        return None
    sinks.ensure_table(spark, target, FLAT_ROW_SCHEMA, location)
    rows, (read, valid) = _observed_rows(messages, spec, at)
    sinks.replace_table(rows, target)
    written = spark.table(target).count()
    counts = IngestCounts(int(read.get["n"]), int(valid.get["n"]), int(written))
    log.info("reload %s: %s", target, counts)
    return counts


def export_parquet(spark: SparkSession, source: str | Mapping[str, str], topic: str, path: str, spec: TableSpec = ORDERS,
                   at=None) -> DataFrame | None:
    """Flat topic to a replaced Parquet folder; returns the folder's file
    inventory (path, size, rows).  An empty topic leaves the folder as is."""
    messages = read_change_batch(spark, source, topic)
    if messages.isEmpty():
        return None
    rows, _ = _observed_rows(messages, spec, at)
    sinks.replace_parquet(rows, path)
    return maint.file_inventory(spark, path)


def archive_raw(spark: SparkSession, source: str | Mapping[str, str], topic: str, path: str, spec: TableSpec = ORDERS,
                start: dict | None = None, end: dict | None = None, files: int | None = None) -> int:
    """Land every message of the topic (optionally an offset range) with
    its wire-typed fields, broker timestamp and topic in an appended Parquet
    folder.  No filter: tombstones and junk become rows of nulls.  Returns
    the number of rows appended (0 and no write when there is no message)."""
    messages = read_change_batch(spark, source, topic, start, end)
    if messages.isEmpty():
        return 0
    obs = Observation("archive")
    rows = cdc.land_raw(distinct_messages(messages), spec, RAW_COLUMNS).observe(obs, F.count(F.lit(1)).alias("n"))
    sinks.append_parquet(rows, path, files)
    return int(obs.get["n"])


def stored_offsets(spark: SparkSession, offsets_path: str) -> dict[int, int]:
    """Next start offset per partition from the append-only offsets log
    (one small row per partition and run)."""
    if not sinks.exists(spark, offsets_path):
        return {}
    df = spark.read.parquet(offsets_path)
    return {r[0]: r[1] for r in df.groupBy("partition").agg(F.max("next_offset")).collect()}


def archive_raw_incremental(spark: SparkSession, source: str | Mapping[str, str], topic: str, path: str, offsets_path: str,
                            spec: TableSpec = ORDERS) -> int:
    """Append only messages not archived before: each partition starts at
    its stored next offset and runs to the latest present; the next start
    offsets are recorded after the write.  A run that stopped between the two
    leaves landed rows beyond the stored offsets; these are not landed again."""
    start = stored_offsets(spark, offsets_path)
    messages = bound_offsets(read_change_batch(spark, source, topic), start or None)
    if messages.isEmpty():
        return 0
    msgs, mpath = sinks.stage(distinct_messages(messages), "archive-input")
    new = msgs
    if sinks.exists(spark, path):
        landed = bound_offsets(spark.read.parquet(path).select("topic", "partition", "offset"), start or None)
        new = msgs.join(landed, ["topic", "partition", "offset"], "left_anti")
    landing = Observation("archive-incremental")
    sinks.append_parquet(cdc.land_raw(new, spec, RAW_COLUMNS).observe(landing, F.count(F.lit(1)).alias("n")), path)
    nxt = msgs.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    sinks.append_parquet(nxt.coalesce(1), offsets_path)
    sinks.remove_own(spark, mpath)
    return int(landing.get["n"])


def ingest_batch(spark: SparkSession, messages: DataFrame, target: str, location: str, spec: TableSpec = ORDERS,
                 at=None) -> None:
    """Batch form of the change-log ingest: decode, de-duplicate and append
    the rows not yet in the day-partitioned change-log table."""
    ingest.ensure_change_log(spark, target, location, spec)
    rows = ingest.with_order_day(cdc.decode_changes(messages, spec, ingest.CHANGE_LOG_COLUMNS, at))
    ingest.append_new_rows(rows, target, ingest.CHANGE_LOG_PARTITION)


def refresh_daily_stats(spark: SparkSession, source: str, target: str, location: str,
                        full_replace: bool = False) -> DataFrame:
    """Recompute daily statistics from the change-log table and publish them
    to a day-partitioned table, overwriting only the days present (or the
    whole table with ``full_replace``).  Checks the source table first and
    returns its health row."""
    health = maint.table_health(spark, source).collect()
    sinks.ensure_table(spark, target, ingest.stats_schema(), location, [ingest.STATS_PARTITION])
    stats = analytics.daily_order_stats(spark.table(source)).withColumn(ingest.STATS_PARTITION, F.to_date("date"))
    (sinks.replace_table if full_replace else sinks.overwrite_partitions)(stats, target)
    log.info("refreshed %s from %s (location %s, last update %s)", target, source,
             health[0]["location"], health[0]["last_modified"])
    return spark.createDataFrame(health)


def refresh_changed_days(spark: SparkSession, changes: DataFrame, batch: DataFrame, target: str) -> list:
    """Recompute statistics only for the UTC days of ``order_date`` that the
    new batch touches (the null day included) from all change rows, and
    overwrite just those days.  The touched days (a list bounded by the
    calendar) become a literal filter, which prunes the partitions of a
    day-partitioned change-log table.  Returns the touched days."""
    days = [r[0] for r in batch.select(F.to_date("order_date").alias("d")).distinct().collect()]
    day = F.col(ingest.CHANGE_LOG_PARTITION) if ingest.CHANGE_LOG_PARTITION in changes.columns \
        else F.to_date("order_date")
    in_days = day.isin([d for d in days if d is not None])
    if None in days:
        in_days = in_days | day.isNull()
    stats = analytics.daily_order_stats(changes.filter(in_days)).withColumn(ingest.STATS_PARTITION, F.to_date("date"))
    sinks.overwrite_partitions(stats, target)
    return days


QUARANTINE_DAY = "failed_day"
RECOVERED_SCHEMA = T.StructType([*FLAT_ROW_SCHEMA.fields[:-1], T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def quarantine(spark: SparkSession, letters: DataFrame, target: str, location: str) -> None:
    """Append dead letters to a quarantine table that is partitioned by the
    UTC day of the message, so that some can be taken out again."""
    schema = T.StructType([*ingest.DEAD_LETTER_SCHEMA.fields, T.StructField(QUARANTINE_DAY, T.DateType())])
    sinks.ensure_table(spark, target, schema, location, [QUARANTINE_DAY])
    ingest.append_new_rows(letters.withColumn(QUARANTINE_DAY, F.to_date("timestamp")), target, QUARANTINE_DAY, MESSAGE_ID)


def replay_dead_letters(spark: SparkSession, source: str, target: str, location: str, spec: TableSpec = ORDERS) -> int:
    """Move the quarantined messages of one topic that are flat records after
    all from the quarantine table ``source`` to ``target``, as typed rows.

    Rows are appended first, and taken out of quarantine when they are safe.  A
    run that stopped in between is repeated: what has arrived is not appended
    again.  Returns how many messages left the quarantine."""
    sinks.ensure_table(spark, target, RECOVERED_SCHEMA, location)
    rows = cdc.decode_flat(spark.table(source), spec, keep=("partition", "offset")).drop("processed_time")
    ingest.append_new_rows(rows.distinct(), target)
    key = T.StructType([f for f in spec.flat_schema().fields if f.name == spec.key])
    return sinks.delete_where(spark, source, parse_payload("value", key)[spec.key].isNotNull(), QUARANTINE_DAY)


SALES_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampType()), T.StructField("category", T.StringType()), T.StructField("order_count", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("revenue", T.DoubleType()), T.StructField(ingest.STATS_PARTITION, T.DateType())])


def publish_category_sales(spark: SparkSession, lines: DataFrame, target: str, location: str) -> None:
    """Sales per order day and product category to a day-partitioned table,
    overwriting only the days that the new result has."""
    sinks.ensure_table(spark, target, SALES_SCHEMA, location, [ingest.STATS_PARTITION])
    sinks.overwrite_partitions(analytics.daily_category_sales(lines).withColumn(ingest.STATS_PARTITION, F.to_date("date")), target)


def audit_orders(spark: SparkSession, table: str, at) -> DataFrame:
    """The five order checks from one read of the table; warnings are
    logged, never raised."""
    report = quality.audit_frame(spark.table(table), at)
    rows = report.collect()  # five rows
    for r in rows:
        if r["warning"]:
            log.warning("quality check %s on %s: %s", r["check_name"], table, r["value"])
    return spark.createDataFrame(rows, report.schema)


def apply_change_batches(spark: SparkSession, batches: Sequence[DataFrame], target: str, location: str,
                         key: str = "order_id", buckets: int | None = None,
                         width: int | None = ingest.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Fold change batches, in order, into a current-state table that keeps
    delete markers.  The table is partitioned by key range (or hash) bucket
    and each merge rewrites only the buckets its batch touches; replaying a
    batch changes nothing.  Returns the state with markers (``deleted``
    true)."""
    ingest.ensure_state_table(spark, target, location)
    for b in batches:
        ingest.merge_into_state(b, target, key, buckets, width)
    return spark.table(target).select(*state.ORDER_STATE_COLUMNS, "deleted")


def maintain_table(spark: SparkSession, name: str, at, partition_column: str = ingest.CHANGE_LOG_PARTITION,
                   retention_days: float = 7.0, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact, find unreferenced files, analyze - in order - and report
    table rows, data files and bytes after compaction and removable files."""
    compacted, removable, _ = maint.maintain_table(spark, name, partition_column, at, retention_days, target_bytes)
    files = maint.file_rows(spark.table(name)).agg(
        F.count(F.lit(1)).alias("data_files"), F.sum("bytes").alias("total_bytes"), F.sum("rows").alias("table_rows"))
    removable_count = removable.select(F.count(F.lit(1))).scalar()
    return files.select(
        F.col("table_rows").cast("long"), F.col("data_files").cast("long"), F.col("total_bytes").cast("long"),
        removable_count.cast("long").alias("removable_files"))


FLAT_WITH_CHANNEL = TableSpec(table="orders", columns=ORDERS.columns + (Col("channel", "text"),), keys=ORDERS.keys)


def flat_rows_with(messages: DataFrame, spec: TableSpec, at=None) -> DataFrame:
    return cdc.decode_flat(distinct_messages(messages), spec, at)

