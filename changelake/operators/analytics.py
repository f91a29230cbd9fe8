"""Aggregations over orders and message logs.

All are ``groupBy`` plans with partial (map-side) aggregation, so a hot key is
reduced inside each map task before the shuffle.  Message reports remove copies
of a message after reducing it to its id and the few values they need, so no
payload is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.scalars import day_bucket, epoch_to_timestamp, is_json_object, parse_payload, payload_text
from changelake.sources.messages import MESSAGE_ID

STATS_COLUMNS = ["date", "status", "order_count", "total_revenue", "avg_order_value", "unique_customers"]
MONEY = T.DecimalType(10, 2)


def _money_sum(col: str):
    # Amounts are DECIMAL(10,2) at the source: sum exactly, convert last.
    return F.sum(F.col(col).cast(MONEY))


def daily_order_stats(orders: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per (UTC day of order_date, status): order_count (all rows),
    total_revenue (exact sum of non-null amounts), avg_order_value (mean of
    non-null amounts), unique_customers (distinct non-null customers; an
    HLL sketch when ``approximate``).  Null keys form their own groups."""
    distinct = (F.approx_count_distinct("customer_id", rsd) if approximate
                else F.count_distinct("customer_id"))
    agg = (orders
           .select(day_bucket("order_date").alias("date"), "status", "customer_id", "total_amount")
           .groupBy("date", "status")
           .agg(F.count(F.lit(1)).alias("order_count"),
                _money_sum("total_amount").alias("_sum"),
                F.count("total_amount").alias("_n"),
                distinct.alias("unique_customers")))
    revenue = F.col("_sum").cast("double")
    return agg.select(
        "date", "status", "order_count",
        revenue.alias("total_revenue"),
        (revenue / F.col("_n")).alias("avg_order_value"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Row count and exact revenue; revenue is 0 on empty input."""
    return orders.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum(F.col("total_amount").cast(MONEY)), F.lit(0)).cast(T.DecimalType(20, 2)).alias("total_revenue"),
    )


def ingest_counts(messages: DataFrame, valid: DataFrame, written: DataFrame) -> DataFrame:
    """One row: messages read, records valid, records written (three
    scalar subqueries)."""
    def n(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()
    return messages.sparkSession.range(1).select(n(messages).alias("messages_read"), n(valid).alias("records_valid"),
                                                 n(written).alias("records_written"))


def captured_events(messages: DataFrame, field: str) -> DataFrame:
    """Per topic: distinct messages and those whose value text contains the
    quoted field name.  Tombstones never mention it."""
    needle = f'"{field}"'
    text = payload_text("value")
    return (messages.select(*MESSAGE_ID, F.coalesce(F.contains(text, F.lit(needle)), F.lit(False)).alias("m")).distinct()
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("m").alias("mentioning")))


def change_counts_by_day(messages: DataFrame) -> DataFrame:
    """Per (table, UTC commit day, operation): number of change events.
    Counts messages whose value is a JSON object with a non-null ``op``;
    the day is null when ``ts_ms`` is absent."""
    schema = T.StructType([T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())])
    parsed = parse_payload("value", schema, strings_only=True)
    return (messages
            .select(*MESSAGE_ID, parsed.alias("p"))
            .filter(F.col("p.op").isNotNull())
            .distinct()
            .select(F.element_at(F.split("topic", r"\."), -1).alias("table_name"),
                    F.to_date(epoch_to_timestamp("p.ts_ms")).alias("day"),
                    F.col("p.op").alias("operation"))
            .groupBy("table_name", "day", "operation")
            .agg(F.count(F.lit(1)).alias("events")))


def delivery_latency_quantiles(messages: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per (topic, UTC day of commit): message count and approximate
    quantiles of (message timestamp - commit time) in milliseconds.  The
    sketch keeps rank error within 1/accuracy of n."""
    text = payload_text("value")
    ts = F.from_json(text, T.StructType([T.StructField("ts_ms", T.LongType())]))["ts_ms"]
    df = (messages.select(*MESSAGE_ID, "timestamp", ts.alias("ts_ms"))
          .filter(F.col("ts_ms").isNotNull())
          .distinct()
          .withColumn("committed", epoch_to_timestamp("ts_ms"))
          .select("topic", F.to_date("committed").alias("day"),
                  ((F.unix_micros("timestamp") - F.unix_micros("committed")) / 1000).alias("delay")))
    q = F.percentile_approx("delay", list(quantiles), accuracy)
    agg = df.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    names = [f"p{int(round(x * 100))}_ms" for x in quantiles]
    return agg.select("topic", "day", "messages", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """Top-k message keys by message count per topic, ties at the k-th place
    kept.  The rank filter is planned as a window group limit, so each map
    task ships only its local top-k per topic."""
    counts = messages.select(*MESSAGE_ID, "key").distinct().groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc())
    ranked = counts.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    # per-topic totals from the per-key counts: one row per topic, no second scan
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("_total"))
    return (ranked.join(F.broadcast(totals), "topic")
            .select("topic", "key", "messages", F.col("rank").cast("int").alias("rank"),
                    (F.col("messages") / F.col("_total")).alias("share")))


def late_arrivals(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: change rows, rows arriving more than the
    threshold after their commit, and rows for an earlier order day."""
    arrival = F.to_date("timestamp")
    delayed = F.col("timestamp") > F.col("event_time") + F.make_dt_interval(secs=F.lit(threshold_seconds))
    back = F.to_date("order_date") < arrival
    return (changes.select(arrival.alias("arrival_day"), delayed.alias("d"), back.alias("b"))
            .groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("d").alias("delayed"), F.count_if("b").alias("backdated")))


def unknown_fields(messages: DataFrame, declared_top: list[str], declared_image: list[str] | None,
                   images: Iterable[str] = ("before", "after")) -> DataFrame:
    """Per (topic, location, field): messages carrying a field outside the
    declared schema, with first and last message timestamps.  One scan:
    the unknown keys of every location are computed in one projection and
    only those are exploded, so the fan-out stays small."""
    text = payload_text("value")
    base = messages.select(*MESSAGE_ID, "timestamp", text.alias("t")).filter(is_json_object(F.col("t")))

    def unknown(location: str, keys, declared: list[str]):
        return F.struct(F.lit(location).alias("location"),
                        F.array_except(keys, F.array(*[F.lit(x) for x in declared])).alias("u"))

    parts = [unknown("top", F.json_object_keys("t"), declared_top)]
    if declared_image is not None:
        parts += [unknown(side, F.json_object_keys(F.get_json_object("t", f"$.{side}")), declared_image)
                  for side in images]
    per_location = base.select(*MESSAGE_ID, "timestamp", F.explode(F.array(*parts)).alias("l"))
    return (per_location.filter(F.size("l.u") > 0)
            .select(*MESSAGE_ID, F.col("l.location").alias("location"), F.explode("l.u").alias("field_name"),
                    "timestamp")
            .distinct()
            .groupBy("topic", "location", "field_name")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def message_accounting(classified: DataFrame) -> DataFrame:
    """Per partition: messages = change rows + tombstones + dead letters."""
    k = F.col("kind")
    return (classified.select(*MESSAGE_ID, "kind").distinct().groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(k == "change").alias("change_rows"),
                 F.count_if(k == "tombstone").alias("tombstones"),
                 F.count_if(k == "dead_letter").alias("dead_letters"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the choice is deterministic
    (a top-n sort, planned as TakeOrderedAndProject)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def daily_category_sales(lines: DataFrame) -> DataFrame:
    """Per UTC day of the order and product category: different orders, units
    and revenue of (order_id, order_date, category, quantity, subtotal) lines.
    Amounts are added up as decimals, so the sum does not depend on their order."""
    return (lines.groupBy(day_bucket("order_date").alias("date"), "category")
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("quantity").alias("units"),
                 F.sum(F.col("subtotal").cast(T.DecimalType(10, 2))).cast("double").alias("revenue")))
