"""Read-only jobs over the shop extracts and the message logs.

Each function takes a Spark session and the folder holding the input
tables (``<name>.parquet``) and returns the job's result, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.scalars import decode_decimal, parse_payload
from changelake.operators import analytics, cdc, monitoring, quality, state
from changelake.plans.tables import FLAT_ORDERS_TOPIC, ORDERS_TOPIC, load, messages
from changelake.sources.messages import distinct_messages, route_topics, snapshot_events
from changelake.session import utc_job
from changelake.spec import CLOCK, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES, topic_for

# Columns of the orders change log.
CHANGE_LOG_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address"]
SNAPSHOT_CLOCK = "2026-11-01T00:00:00Z"
AUDIT_CLOCK = "2030-01-01T00:00:00Z"


# -- shared inputs -----------------------------------------------------------
def order_changes(spark: SparkSession, folder: str, at=None, keep=("partition", "offset"), dedupe: bool = True) -> DataFrame:
    """Change-log rows of the orders envelope topic: one per distinct
    message that yields a key.  Jobs that keep only each key's last change
    need no ``dedupe``."""
    return cdc.decode_changes(messages(spark, folder, topic=ORDERS_TOPIC), ORDERS, CHANGE_LOG_COLUMNS, at, keep, dedupe)


@utc_job
def table_changes(spark: SparkSession, folder: str, spec, with_processed_time: bool = False, dedupe: bool = True) -> DataFrame:
    return cdc.decode_changes(messages(spark, folder, topic=topic_for(spec)), spec, dedupe=dedupe,
                              with_processed_time=with_processed_time)


@utc_job
def flat_rows(spark: SparkSession, folder: str, at=None) -> DataFrame:
    msgs = distinct_messages(messages(spark, folder, "flat_events", FLAT_ORDERS_TOPIC))
    return cdc.decode_flat(msgs, ORDERS, at)


# -- decoding ----------------------------------------------------------------
@utc_job
def decode_decimal_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Base64 order amounts decoded to exact DECIMAL(10,2)."""
    msgs = messages(spark, folder, topic=ORDERS_TOPIC)
    schema = T.StructType([T.StructField("after", T.StructType([T.StructField("total_amount", T.StringType())]))])
    p = msgs.select("topic", "partition", "offset", parse_payload("value", schema, strings_only=True).alias("p"))
    texts = (p.select("topic", "partition", "offset", F.col("p.after.total_amount").alias("amount_text"))
             .filter(F.col("amount_text").isNotNull())
             .distinct())
    return texts.select("partition", "offset", "amount_text", decode_decimal("amount_text").alias("amount"))


@utc_job
def decode_order_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each orders message value parsed into before, after, op and ts_ms."""
    msgs = messages(spark, folder, topic=ORDERS_TOPIC).filter(F.col("value").isNotNull())
    e = cdc.decode_envelope(msgs, ORDERS)
    return e.select("topic", "partition", "offset", *cdc.envelope_columns(ORDERS)).distinct().drop("topic")


@utc_job
def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return table_changes(spark, folder, CUSTOMERS)


@utc_job
def product_changes(spark: SparkSession, folder: str) -> DataFrame:
    return table_changes(spark, folder, PRODUCTS)


@utc_job
def order_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    return table_changes(spark, folder, ORDER_ITEMS)


@utc_job
def unwrap_order_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    msgs = distinct_messages(messages(spark, folder, topic=ORDERS_TOPIC))
    return cdc.unwrap_envelope(msgs, ORDERS)


@utc_job
def encode_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows as snapshot-read envelope messages, keyed by order id."""
    events = snapshot_events(load(spark, folder, "shop_orders"), ORDERS, SNAPSHOT_CLOCK)
    return cdc.encode_events(events, ORDERS, ORDERS_TOPIC)


@utc_job
def order_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.dead_letters(distinct_messages(messages(spark, folder, topic=ORDERS_TOPIC)), ORDERS)


@utc_job
def routed_topics(spark: SparkSession, folder: str) -> DataFrame:
    msgs = distinct_messages(messages(spark, folder))
    return route_topics(msgs, "shopsrc", ["customers", "products", "orders", "order_items"])


@utc_job
def order_snapshot_events(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_events(load(spark, folder, "shop_orders"), ORDERS, SNAPSHOT_CLOCK)


@utc_job
def flat_orders_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    msgs = distinct_messages(messages(spark, folder, "flat_events", FLAT_ORDERS_TOPIC))
    defaults = {"status": "pending", "order_date": CLOCK, "created_at": CLOCK, "updated_at": CLOCK}
    return cdc.apply_defaults(msgs, ORDERS, SNAPSHOT_CLOCK, defaults, timestamps_typed=("created_at", "updated_at"))


# -- accounting and monitoring -----------------------------------------------
@utc_job
def order_message_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.message_accounting(cdc.classify_messages(messages(spark, folder, topic=ORDERS_TOPIC), ORDERS))


@utc_job
def captured_order_events(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.captured_events(messages(spark, folder), "order_id")


@utc_job
def change_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    topics = [topic_for(s) for s in (ORDERS, CUSTOMERS, PRODUCTS, ORDER_ITEMS)]
    return analytics.change_counts_by_day(messages(spark, folder).filter(F.col("topic").isin(topics)))


def latest_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest offset per topic partition of both message logs."""
    return monitoring.latest_offsets(
        messages(spark, folder).select("topic", "partition", "offset")
        .unionByName(messages(spark, folder, "flat_events").select("topic", "partition", "offset")))


@utc_job
def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.consumer_lag(latest_offsets(spark, folder), load(spark, folder, "offset_commits"))


@utc_job
def retained_messages(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.apply_retention(messages(spark, folder), "2026-10-25T00:00:00Z")


@utc_job
def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.delivery_latency_quantiles(messages(spark, folder))


@utc_job
def heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heavy_keys(messages(spark, folder), 10)


@utc_job
def unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    env = messages(spark, folder, topic=ORDERS_TOPIC)
    flat = messages(spark, folder, "flat_events", FLAT_ORDERS_TOPIC)
    cols = ORDERS.names
    return analytics.unknown_fields(env, ["before", "after", "op", "ts_ms"], cols).unionByName(
        analytics.unknown_fields(flat, cols, None))


@utc_job
def redelivered(spark: SparkSession, folder: str) -> DataFrame:
    return state.redelivered_messages(messages(spark, folder))


@utc_job
def deduped_messages(spark: SparkSession, folder: str) -> DataFrame:
    return state.dedupe_messages(messages(spark, folder))


@utc_job
def late_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrivals(order_changes(spark, folder, keep=("partition", "offset", "timestamp")))


# -- statistics --------------------------------------------------------------
@utc_job
def daily_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics over the order extract, repeats included."""
    return analytics.daily_order_stats(load(spark, folder, "shop_orders"))


@utc_job
def change_log_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_order_stats(order_changes(spark, folder))


@utc_job
def approx_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_order_stats(order_changes(spark, folder), approximate=True)


@utc_job
def current_state_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_order_stats(latest_orders(spark, folder))


@utc_job
def shared_orders_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics over stand-in shop orders built from the shared
    benchmark ``orders`` table (status codes O, P, F mapped to pending,
    processing, shipped)."""
    o = load(spark, folder, "orders")
    status = (F.when(F.col("o_orderstatus") == "O", "pending").when(F.col("o_orderstatus") == "P", "processing")
              .when(F.col("o_orderstatus") == "F", "shipped").otherwise(F.col("o_orderstatus")))
    stand_in = o.select(
        F.col("o_custkey").alias("customer_id"), status.alias("status"),
        F.col("o_totalprice").cast(T.DecimalType(10, 2)).alias("total_amount"),
        F.to_utc_timestamp(F.col("o_orderdate").cast("date").cast("timestamp_ntz"), "UTC").alias("order_date"))
    return analytics.daily_order_stats(stand_in)


@utc_job
def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_totals(load(spark, folder, "shop_orders"))


# -- quality -----------------------------------------------------------------
@utc_job
def audit_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_frame(load(spark, folder, "shop_orders"), AUDIT_CLOCK)


@utc_job
def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    parts = [quality.constraint_violations(load(spark, folder, f"shop_{name}"), spec, f"shop_{name}")
             for name, spec in SHOP_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@utc_job
def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    customers = load(spark, folder, "shop_customers")
    products = load(spark, folder, "shop_products")
    orders = load(spark, folder, "shop_orders")
    items = load(spark, folder, "shop_order_items")
    return (quality.orphan_rows(orders, customers, "customer_id", "customer_id", "order_id", "orders.customer_id")
            .unionByName(quality.orphan_rows(items, orders, "order_id", "order_id", "order_item_id",
                                             "order_items.order_id"))
            .unionByName(quality.orphan_rows(items, products, "product_id", "product_id", "order_item_id",
                                             "order_items.product_id")))


@utc_job
def item_subtotal_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.item_subtotal_mismatch(load(spark, folder, "shop_order_items"))


@utc_job
def email_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.email_conflicts(load(spark, folder, "shop_customers"))


# -- state and history -------------------------------------------------------
@utc_job
def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return state.latest_state(order_changes(spark, folder, dedupe=False).drop("processed_time"))


@utc_job
def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return state.state_as_of(order_changes(spark, folder, dedupe=False).drop("processed_time"), "2026-10-01T00:00:00Z")


@utc_job
def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return state.version_history(order_changes(spark, folder).drop("processed_time"))


@utc_job
def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return state.status_transitions(order_version_history(spark, folder))


CUSTOMER_STATE_COLUMNS = ["customer_id", "email", "first_name", "last_name", "phone", "created_at", "updated_at",
                          "operation", "event_time", "partition", "offset"]


@utc_job
def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return state.latest_state(table_changes(spark, folder, CUSTOMERS, dedupe=False), "customer_id", CUSTOMER_STATE_COLUMNS)


@utc_job
def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders, revenue and last order date of every current customer."""
    return state.order_summary(latest_customers(spark, folder), latest_orders(spark, folder))


@utc_job
def latest_product_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock and price per product, with its number of changes.
    The hot product is reduced by partial aggregation, not by one task."""
    rows = product_changes(spark, folder)
    cols = ["product_id", "product_name", "category", "price", "stock_quantity", "updated_at", "event_time",
            "operation"]
    last = state.last_change(rows, "product_id", cols, extra_aggs={"changes": F.count(F.lit(1))})
    return (last.filter(~F.coalesce(F.col("operation") == "d", F.lit(False)))
            .select("product_id", "product_name", "category", "price", "stock_quantity", "updated_at",
                    "event_time", "changes"))


ITEM_STATE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal", "created_at",
                      "operation", "event_time", "partition", "offset"]


@utc_job
def latest_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines from the order-items change topic, deleted lines
    removed."""
    return state.latest_state(table_changes(spark, folder, ORDER_ITEMS, dedupe=False), "order_item_id", ITEM_STATE_COLUMNS)


@utc_job
def order_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders whose total differs from the sum of their live lines'
    subtotals, or that have no live line.  Both sides are reduced to one
    row per order before the join, so the join is key-to-key on order_id."""
    orders = latest_orders(spark, folder).select("order_id", "total_amount")
    lines = (latest_order_items(spark, folder)
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum(F.col("subtotal").cast(T.DecimalType(10, 2))).alias("_s")))
    joined = orders.join(lines, "order_id", "left")
    order_amount = F.col("total_amount").cast(T.DecimalType(10, 2))
    diff = (order_amount - F.col("_s")).cast("double")
    return (joined.select("order_id", F.col("total_amount"), F.col("_s").cast("double").alias("lines_subtotal"),
                          F.coalesce("lines", F.lit(0)).alias("lines"), diff.alias("difference"))
            .filter(F.col("difference").isNull() | (F.col("difference") != 0)))


LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal"]
FACT_COLUMNS = LINE_COLUMNS + ["customer_id", "order_date", "status", "product_name", "category", "list_price"]


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The live order lines of ``order_line_facts``, with ``live``: whether their order is."""
    orders = latest_orders(spark, folder).select("order_id", "customer_id", "order_date", "status", F.lit(True).alias("live"))
    lines = latest_order_items(spark, folder).select(*LINE_COLUMNS, "created_at").join(orders, "order_id", "left")
    names = ["product_name", "category", "price"]
    found = state.as_of(lines, table_changes(spark, folder, PRODUCTS, dedupe=False), "product_id", "created_at", names)
    kept = F.when(~F.col("found.operation").eqNullSafe("d"), F.col("found"))
    return (found.withColumn("_p", kept).withColumn("product_name", F.col("_p.product_name")).withColumn("category", F.col("_p.category"))
            .withColumn("list_price", F.col("_p.price")).select(*FACT_COLUMNS, F.coalesce("live", F.lit(False)).alias("live")))


@utc_job
def order_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every live order line with its order, and with the product's name,
    category and price as they stood when the line was created."""
    return order_lines(spark, folder).drop("live")


@utc_job
def fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders of each day were shipped and delivered, and how long that took."""
    return state.fulfilment_times(order_version_history(spark, folder))


@utc_job
def orders_unlike_source(spark: SparkSession, folder: str) -> DataFrame:
    """Replicated orders that are missing, superfluous or different from the
    source database's extract, of which each order's latest rows count."""
    source = load(spark, folder, "shop_orders")
    latest = source.groupBy("order_id").agg(F.max("updated_at").alias("latest"))
    source = source.join(latest, "order_id").filter(F.col("updated_at") == F.col("latest"))
    compared = ["customer_id", "order_date", "status", "total_amount", "shipping_address"]
    replica = latest_orders(spark, folder).withColumn("total_amount", F.col("total_amount").cast(T.DecimalType(10, 2)))
    return quality.differences(replica, source, "order_id", compared)


PRODUCT_VERSION_VALUES = ("product_name", "category", "price", "stock_quantity", "updated_at")


@utc_job
def product_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of products (name, category, price, stock) from the
    products change topic.  One product carries a tenth of all events; the
    bucketed neighbour windows spread its history over many tasks."""
    compare = PRODUCT_VERSION_VALUES + ("created_at", "operation", "event_time")
    return state.version_history(product_changes(spark, folder), "product_id", compare,
                                 values=PRODUCT_VERSION_VALUES)
