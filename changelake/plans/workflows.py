"""Jobs that write lake tables or folders, run over a data folder.

Each run works in a fresh folder under the shared work folder
(``spark.checkpoint.dir``) with uniquely named tables, and returns what it
wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.maintenance import tables as maint
from changelake.operators import analytics, monitoring
from changelake.plans import pipelines, queries
from changelake.plans.tables import FLAT_ORDERS_TOPIC, ORDERS_TOPIC, load, messages, table_path
from changelake.session import fresh_dir, use_utc, utc_job
from changelake.sources.messages import stream_files
from changelake.spec import topic_for
from changelake.streaming import ingest, lag, shop

CHANGE_LOG_OUTPUT = ["order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address",
                     "operation", "event_time", "partition", "offset", "processed_time"]
FLAT_OUTPUT = [f.name for f in pipelines.FLAT_ROW_SCHEMA.fields]
RAW_OUTPUT = pipelines.RAW_COLUMNS + ["kafka_timestamp", "topic", "partition", "offset"]


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


@utc_job
def build_change_log(spark: SparkSession, folder: str, work: str | None = None, streaming: bool = False) -> str:
    """Ingest the orders envelope topic of a data folder into a new
    change-log table, as a stream or as the batch form of the same job
    (same rows); returns the table name."""
    use_utc(spark)
    work = work or fresh_dir(spark, "change-log")
    name = unique_name("change_log")
    source = table_path(folder, "change_events")
    if streaming:
        ingest.ingest_stream(spark, source, name, f"{work}/checkpoint", f"{work}/table")
    else:
        pipelines.ingest_batch(spark, messages(spark, folder, topic=ORDERS_TOPIC), name, f"{work}/table")
    return name


@utc_job
def ingest_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.table(build_change_log(spark, folder, streaming=True)).select(*CHANGE_LOG_OUTPUT)


@utc_job
def reload_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, "reload")
    name = unique_name("orders_reload")
    pipelines.reload_table(spark, table_path(folder, "flat_events"), FLAT_ORDERS_TOPIC, name, f"{work}/table")
    return spark.table(name).select(*FLAT_OUTPUT)


@utc_job
def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, "reload")
    name = unique_name("orders_reload")
    c = pipelines.reload_table(spark, table_path(folder, "flat_events"), FLAT_ORDERS_TOPIC, name, f"{work}/table")
    counts = (c.messages_read, c.records_valid, c.records_written) if c else (0, 0, 0)
    return spark.createDataFrame([counts], "messages_read bigint, records_valid bigint, records_written bigint")


@utc_job
def export_orders_parquet(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    path = f"{fresh_dir(spark, 'export')}/orders"
    pipelines.export_parquet(spark, table_path(folder, "flat_events"), FLAT_ORDERS_TOPIC, path)
    return spark.read.parquet(path).select(*FLAT_OUTPUT)


@utc_job
def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    path = f"{fresh_dir(spark, 'archive')}/raw"
    pipelines.archive_raw(spark, table_path(folder, "flat_events"), FLAT_ORDERS_TOPIC, path)
    return spark.read.parquet(path).select(*RAW_OUTPUT)


@utc_job
def refresh_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "stats")
    source = build_change_log(spark, folder, f"{work}/log")
    target = unique_name("daily_order_stats")
    pipelines.refresh_daily_stats(spark, source, target, f"{work}/stats")
    return spark.table(target).select(*analytics.STATS_COLUMNS)


@utc_job
def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order day and product category, published to a day-partitioned table."""
    target = unique_name("category_sales")
    pipelines.publish_category_sales(spark, queries.order_lines(spark, folder).filter("live"), target, f"{fresh_dir(spark, 'category-sales')}/table")
    return spark.table(target).drop(ingest.STATS_PARTITION)


@utc_job
def audit_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    view = unique_name("change_rows")
    queries.order_changes(spark, folder).createOrReplaceTempView(view)
    return pipelines.audit_orders(spark, view, queries.AUDIT_CLOCK)


@utc_job
def table_health(spark: SparkSession, folder: str) -> DataFrame:
    name = build_change_log(spark, folder)
    return maint.table_health(spark, name)


@utc_job
def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, "state")
    name = unique_name("order_state")
    ingest.stream_latest_state(spark, table_path(folder, "change_events"), name, f"{work}/checkpoint",
                               f"{work}/table")
    return ingest.live_state(spark, name)


@utc_job
def stream_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, "stream-stats")
    name = unique_name("daily_stats")
    ingest.stream_daily_stats(spark, table_path(folder, "change_events"), name, f"{work}/checkpoint",
                              f"{work}/table")
    return ingest.published_stats(spark, name)


@utc_job
def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, "quarantine")
    log_name, dl_name = unique_name("change_log"), unique_name("dead_letters")
    ingest.ingest_with_dead_letters(spark, table_path(folder, "change_events"), log_name, dl_name,
                                    f"{work}/checkpoint", f"{work}/log", f"{work}/dead")
    return spark.table(dl_name)


@utc_job
def ingest_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All captured tables into their own change logs; returns what became of the messages."""
    work, name = fresh_dir(spark, "shop"), unique_name("shop")
    shop.ingest_shop_tables(spark, table_path(folder, "change_events"), name, f"{work}/checkpoint", f"{work}/tables")
    return shop.shop_table_report(spark, name)


@utc_job
def stream_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All captured topics archived whole; returns the archive's manifest."""
    work, name = fresh_dir(spark, "raw-archive"), unique_name("raw_archive")
    topics = [topic_for(spec) for spec in shop.CAPTURED]
    shop.archive_stream(spark, table_path(folder, "change_events"), topics, name, f"{work}/checkpoint", f"{work}/table")
    return shop.archive_manifest(spark, name)


@utc_job
def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the orders topic's dead letters, then recover those that are flat records."""
    work, held, recovered = fresh_dir(spark, "replay"), unique_name("quarantine"), unique_name("recovered_orders")
    pipelines.quarantine(spark, queries.order_dead_letters(spark, folder), held, f"{work}/quarantine")
    pipelines.replay_dead_letters(spark, held, recovered, f"{work}/recovered")
    return spark.table(recovered)


LAG_CLOCK = "2026-11-01T00:00:00Z"


@utc_job
def stream_consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Lag of every consumer group from the stream of its commits, and whether the group has stalled."""
    work, name = fresh_dir(spark, "lag"), unique_name("consumer_lag")
    commits = stream_files(spark, table_path(folder, "offset_commits"), lag.COMMITS)
    lag.stream_consumer_lag(spark, commits, lambda: queries.latest_offsets(spark, folder), name, f"{work}/checkpoint", f"{work}/tables", at=LAG_CLOCK)
    return spark.table(name).select(*lag.LAG_COLUMNS)


@utc_job
def open_delivery_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Records that a consumer failed to deliver in the last 30 days.  Errors that name no record are set aside in a folder."""
    recent = monitoring.apply_retention(load(spark, folder, "error_events").distinct(), LAG_CLOCK)
    errors = monitoring.named_errors(recent)
    errors.filter(F.concat(*[F.col(c).cast("string") for c in monitoring.SOURCE]).isNull()).write.parquet(f"{fresh_dir(spark, 'unnamed-errors')}/errors")
    return monitoring.undelivered_records(errors, messages(spark, folder))
