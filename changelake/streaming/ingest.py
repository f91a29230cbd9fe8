"""Streaming ingest of envelope messages into lake tables.

Each job is a ``readStream`` of the message log whose micro-batches are
handled by ``foreachBatch``.  The checkpoint records the consumed offsets
(or files), so a restart resumes after the last committed batch.  Every
batch write is idempotent: rows already present at the same
(partition, offset) are skipped and merges take the greatest offset, so a
batch replayed after a failure adds nothing.

Copies of one message (same topic, partition and offset) are removed
within each micro-batch; a Kafka source never delivers one offset in two
batches, so no unbounded de-duplication state is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changelake.operators import analytics, cdc, state
from changelake.sinks import tables
from changelake.sources.messages import read_change_stream
from changelake.spec import ORDERS, TableSpec, topic_for

CHANGE_LOG_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address"]
CHANGE_LOG_PARTITION = "order_day"
STATE_BUCKET = "key_bucket"
DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType())])


def change_log_schema(spec: TableSpec = ORDERS, columns: Sequence[str] = CHANGE_LOG_COLUMNS) -> T.StructType:
    typed = spec.typed_schema()
    fields = [typed[c] for c in columns]
    fields += [T.StructField("operation", T.StringType()), T.StructField("event_time", T.TimestampType()),
               T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
               T.StructField("processed_time", T.TimestampType()),
               T.StructField(CHANGE_LOG_PARTITION, T.DateType())]
    return T.StructType(fields)


def ensure_change_log(spark: SparkSession, target: str, location: str, spec: TableSpec = ORDERS,
                      columns: Sequence[str] = CHANGE_LOG_COLUMNS) -> None:
    """Create the change-log table if absent, partitioned by the UTC day of
    ``order_date`` (a null day is its own partition)."""
    tables.ensure_table(spark, target, change_log_schema(spec, columns), location, [CHANGE_LOG_PARTITION])


def with_order_day(rows: DataFrame, date_col: str = "order_date") -> DataFrame:
    return rows.withColumn(CHANGE_LOG_PARTITION, F.to_date(date_col))


def not_yet_written(rows: DataFrame, target: str, day_column: str | None = None, position: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Rows whose ``position`` is not in the target yet.  The target scan is
    pruned to the batch's day partitions and offset ranges, so a batch reads
    only the few files that a replay of it could have written.

    Both are found in one pass; they are small, bounded by the number of
    topic partitions and of calendar days."""
    *where, offset = position
    aggs = [F.min(offset).alias("_low"), F.max(offset).alias("_high")]
    if day_column:
        aggs += [F.collect_set(day_column).alias("_days"), F.max(F.col(day_column).isNull()).alias("_undated")]
    ranges = rows.groupBy(*where).agg(*aggs).collect()
    if not ranges:
        return rows
    inside = F.lit(False)
    for r in ranges:
        here = F.col(offset).between(r["_low"], r["_high"])
        for c in where:
            here = here & (F.col(c) == r[c])
        inside = inside | here
    existing = rows.sparkSession.table(target)
    if day_column:
        days = {d for r in ranges for d in r["_days"]} | ({None} if any(r["_undated"] for r in ranges) else set())
        existing = existing.filter(_in_days(day_column, list(days)))
    return rows.join(existing.filter(inside).select(*position), list(position), "left_anti")


def append_new_rows(rows: DataFrame, target: str, day_column: str | None = None, position: Sequence[str] = ("partition", "offset")) -> None:
    """Append the rows not yet in the target.  The batch is cached so the
    offset ranges and the write decode it once; appending while the same
    job reads the target is safe because new files are committed only when
    the job ends."""
    rows = rows.persist()
    try:
        tables.append_table(not_yet_written(rows, target, day_column, position), target)
    finally:
        rows.unpersist()


def batch_changes(batch: DataFrame, spec: TableSpec = ORDERS, columns: Sequence[str] = CHANGE_LOG_COLUMNS) -> DataFrame:
    return cdc.decode_changes(batch, spec, columns, at=None, keep=("partition", "offset"))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None, wait: bool = True, name: str | None = None, mode: str = "append", written: Sequence[str] = ()) -> StreamingQuery:
    """Start ``handler`` on each micro-batch; ``availableNow`` by default,
    which consumes what is present and stops.  Streams write in a session of
    their own, so the caller's is then told to list the files of the tables
    ``written`` anew."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    if wait:
        q.awaitTermination()
        for table in written:
            stream.sparkSession.catalog.refreshTable(table)
    return q


def skip_if_empty(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch handler so that an empty batch leaves the target
    untouched, even when the handler overwrites."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write(batch, batch_id)
    return handle


def stream_to_table(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                    trigger: dict | None = None, wait: bool = True, key_columns: Sequence[str] = ("partition", "offset"),
                    day_column: str | None = None) -> StreamingQuery:
    """Transform each micro-batch and append it to a catalog table.  Rows
    whose ``key_columns`` are already in the target are skipped, so a
    replayed batch adds nothing; empty batches write nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch)
        if tuple(key_columns) == ("partition", "offset"):
            append_new_rows(rows, target, day_column)
        else:
            present = batch.sparkSession.table(target).select(*key_columns)
            tables.append_table(rows.join(present, list(key_columns), "left_anti"), target)
    return run_stream(stream, skip_if_empty(write), checkpoint, trigger, wait, written=[target])


def ingest_stream(spark: SparkSession, source: str | Mapping[str, str], target: str, checkpoint: str, location: str,
                  spec: TableSpec = ORDERS, topic: str | None = None, trigger: dict | None = None,
                  wait: bool = True,
                  max_files_per_trigger: int | None = None,
                  max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Envelope stream to the day-partitioned change-log table, one row per
    change event.  Empty micro-batches leave the table untouched.  The
    trigger limits bound each micro-batch when a large backlog is read."""
    topic = topic or topic_for(spec)
    ensure_change_log(spark, target, location, spec)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        append_new_rows(with_order_day(batch_changes(batch, spec)), target, CHANGE_LOG_PARTITION)

    stream = read_change_stream(spark, source, topic, max_files_per_trigger, max_offsets_per_trigger)
    return run_stream(stream, handle, checkpoint, trigger, wait, written=[target])


def resume_stream(spark: SparkSession, source: str | Mapping[str, str], target: str, checkpoint: str, location: str, **kw) -> StreamingQuery:
    """Continue the ingest from the offsets its checkpoint last committed."""
    return ingest_stream(spark, source, target, checkpoint, location, **kw)


def ingest_with_dead_letters(spark: SparkSession, source: str | Mapping[str, str], target: str, quarantine: str, checkpoint: str,
                             location: str, quarantine_location: str, spec: TableSpec = ORDERS,
                             trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """One stream, two sinks: change rows to the change log and dead letters
    to a quarantine table, both written from the same micro-batch and
    committed under one checkpoint."""
    ensure_change_log(spark, target, location, spec)
    tables.ensure_table(spark, quarantine, DEAD_LETTER_SCHEMA, quarantine_location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        msgs = batch.distinct().persist()
        try:
            append_new_rows(with_order_day(batch_changes(msgs, spec)), target, CHANGE_LOG_PARTITION)
            append_new_rows(cdc.dead_letters(msgs, spec), quarantine)
        finally:
            msgs.unpersist()

    stream = read_change_stream(spark, source, topic_for(spec))
    return run_stream(stream, handle, checkpoint, trigger, wait, written=[target, quarantine])


# -- current state -----------------------------------------------------------
STATE_COLUMNS = state.ORDER_STATE_COLUMNS


def state_schema(spec: TableSpec = ORDERS) -> T.StructType:
    log = change_log_schema(spec)
    fields = [log[c] for c in STATE_COLUMNS]
    fields += [T.StructField("deleted", T.BooleanType()), T.StructField(STATE_BUCKET, T.IntegerType())]
    return T.StructType(fields)


DEFAULT_BUCKET_WIDTH = 1 << 20
#: Range buckets there can be; beyond them, ranges share buckets.
RANGE_BUCKETS = 4096


def key_bucket(key: str, buckets: int | None = None, width: int | None = DEFAULT_BUCKET_WIDTH):
    """State bucket of a key.  Range buckets (key div ``width``) suit keys
    assigned in sequence: changes cluster on recent keys, so a micro-batch
    touches few buckets and its merge rewrites only those.  Hash buckets
    (``buckets`` given, ``width`` None) spread arbitrary keys evenly."""
    if width:
        return F.pmod(F.floor(F.col(key) / F.lit(width)), F.lit(RANGE_BUCKETS)).cast("int")
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_into_state(batch_rows: DataFrame, target: str, key: str = "order_id", buckets: int | None = None,
                     width: int | None = DEFAULT_BUCKET_WIDTH) -> None:
    """Merge change rows into a state table partitioned by key bucket: only
    the buckets a batch touches are read, merged and overwritten.  The row
    with the greatest offset wins; deletes stay as hidden markers."""
    spark = batch_rows.sparkSession
    if buckets and width is DEFAULT_BUCKET_WIDTH:
        width = None
    rows = batch_rows.select(*STATE_COLUMNS).withColumn(STATE_BUCKET, key_bucket(key, buckets, width))
    # touched buckets: bounded by the key range (or the hash bucket count)
    touched = [r[0] for r in rows.select(STATE_BUCKET).distinct().collect()]
    if not touched:
        return
    old = spark.table(target).filter(F.col(STATE_BUCKET).isin(touched))
    merged = state.merge_latest(old, rows, key, STATE_COLUMNS).withColumn(STATE_BUCKET,
                                                                          key_bucket(key, buckets, width))
    staged, path = tables.stage(merged, "state")
    tables.overwrite_partitions(staged, target)
    tables.remove_own(spark, path)


def ensure_state_table(spark: SparkSession, target: str, location: str) -> None:
    tables.ensure_table(spark, target, state_schema(), location, [STATE_BUCKET])


def stream_latest_state(spark: SparkSession, source: str | Mapping[str, str], target: str, checkpoint: str, location: str,
                        buckets: int | None = None, trigger: dict | None = None, wait: bool = True,
                        width: int | None = DEFAULT_BUCKET_WIDTH) -> StreamingQuery:
    """Keep a current-state orders table up to date from the envelope
    stream, merging each micro-batch; replays change nothing.  The state is
    partitioned by key range (``width``) or, with ``buckets``, by key hash."""
    ensure_state_table(spark, target, location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_into_state(batch_changes(batch), target, buckets=buckets, width=width)

    stream = read_change_stream(spark, source, topic_for(ORDERS))
    return run_stream(stream, handle, checkpoint, trigger, wait, written=[target])


def live_state(spark: SparkSession, target: str) -> DataFrame:
    """The state table without delete markers."""
    return spark.table(target).filter(~F.col("deleted")).select(*STATE_COLUMNS)


# -- daily statistics --------------------------------------------------------
STATS_PARTITION = "stat_day"
MONEY = T.DecimalType(20, 2)


def partials_schema() -> T.StructType:
    return T.StructType([
        T.StructField("date", T.TimestampType()), T.StructField("status", T.StringType()),
        T.StructField("customer_id", T.LongType()), T.StructField("rows", T.LongType()),
        T.StructField("amount_sum", MONEY), T.StructField("amount_n", T.LongType()),
        T.StructField("batch", T.StringType()), T.StructField(STATS_PARTITION, T.DateType())])


def stats_schema() -> T.StructType:
    return T.StructType([
        T.StructField("date", T.TimestampType()), T.StructField("status", T.StringType()),
        T.StructField("order_count", T.LongType()), T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()), T.StructField("unique_customers", T.LongType()),
        T.StructField(STATS_PARTITION, T.DateType())])


def customer_partials(rows: DataFrame) -> DataFrame:
    """Per (day, status, customer): rows, exact amount sum and count.  The
    distinct customer count of a group is the number of its non-null
    customers here, so the state stays exact and mergeable."""
    return (rows.select(F.date_trunc("day", "order_date").alias("date"), "status", "customer_id",
                        F.col("total_amount").cast(T.DecimalType(10, 2)).alias("a"))
            .groupBy("date", "status", "customer_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("a").cast(MONEY).alias("amount_sum"),
                 F.count("a").alias("amount_n")))


def stats_from_partials(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("date", "status").agg(
        F.sum("rows").cast("long").alias("order_count"), F.sum("amount_sum").alias("_s"),
        F.sum("amount_n").alias("_n"), F.count("customer_id").cast("long").alias("unique_customers"))
    rev = F.col("_s").cast("double")
    return agg.select("date", "status", "order_count", rev.alias("total_revenue"),
                      (rev / F.col("_n")).alias("avg_order_value"), "unique_customers",
                      F.to_date("date").alias(STATS_PARTITION))


def _in_days(col: str, days: list):
    cond = F.col(col).isin([d for d in days if d is not None])
    return cond | F.col(col).isNull() if None in days else cond


def seen_schema() -> T.StructType:
    # partitioned by the topic partition: a batch adds one small file per topic partition, and the
    # replay check prunes by partition and by the offset statistics of the files
    return T.StructType([T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType())])


def stream_daily_stats(spark: SparkSession, source: str | Mapping[str, str], target: str, checkpoint: str, location: str,
                       trigger: dict | None = None, wait: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain daily order statistics from the envelope stream.

    Running state per (day, status, customer) lives in a partials table
    inside the checkpoint folder, partitioned by day.  Each batch merges its
    partials into the days it touches (each partials row remembers the last
    batch applied to its day, so a replayed batch is skipped), then
    recomputes and overwrites only those days of the statistics table.
    Late rows simply update their day.  A table of counted messages
    (partition, offset), also in the checkpoint folder, keeps a copy
    of a message that reaches a later batch from being counted again; it is
    appended after the partials, so a failure in between cannot lose a row."""
    base = checkpoint.rstrip("/")
    partials_name, seen_name = f"{target}_partials", f"{target}_seen"
    tables.ensure_table(spark, partials_name, partials_schema(), f"{base}/group_state", [STATS_PARTITION])
    tables.ensure_table(spark, seen_name, seen_schema(), f"{base}/counted", ["partition"])
    tables.ensure_table(spark, target, stats_schema(), location, [STATS_PARTITION])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # batch numbers start anew with each checkpoint, so the query's id belongs to a batch's name
        this_batch = f"{spark.read.text(f'{base}/metadata').first()[0]} {batch_id}"
        rows = batch_changes(batch).withColumn(STATS_PARTITION, F.to_date("order_date"))
        rows, rpath = tables.stage(not_yet_written(rows, seen_name), "new-rows")
        delta = customer_partials(rows).withColumn(STATS_PARTITION, F.to_date("date"))
        delta, dpath = tables.stage(delta, "delta")
        days = [r[0] for r in delta.select(STATS_PARTITION).distinct().collect()]  # bounded by calendar days
        old = spark.table(partials_name).filter(_in_days(STATS_PARTITION, days))
        done = {r[0] for r in old.filter(F.col("batch") == this_batch).select(STATS_PARTITION).distinct().collect()}
        todo = [d for d in days if d not in done]
        if todo:
            keys = ["date", "status", "customer_id"]
            both = (old.filter(_in_days(STATS_PARTITION, todo)).drop("batch")
                    .unionByName(delta.filter(_in_days(STATS_PARTITION, todo))))
            merged = (both.groupBy(*[F.col(k) for k in keys], STATS_PARTITION)
                      .agg(F.sum("rows").cast("long").alias("rows"), F.sum("amount_sum").cast(MONEY).alias("amount_sum"),
                           F.sum("amount_n").cast("long").alias("amount_n"))
                      .withColumn("batch", F.lit(this_batch)))
            staged, spath = tables.stage(merged, "partials")
            tables.overwrite_partitions(staged, partials_name)
            tables.remove_own(spark, spath)
        if days:
            fresh = spark.table(partials_name).filter(_in_days(STATS_PARTITION, days))
            tables.overwrite_partitions(stats_from_partials(fresh), target)
        tables.append_table(rows.select("offset", "partition"), seen_name)
        tables.remove_own(spark, dpath)
        tables.remove_own(spark, rpath)

    stream = read_change_stream(spark, source, topic_for(ORDERS), max_files_per_trigger=max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, trigger, wait, written=[target])


def published_stats(spark: SparkSession, target: str) -> DataFrame:
    return spark.table(target).select(*analytics.STATS_COLUMNS)
