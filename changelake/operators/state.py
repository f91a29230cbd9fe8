"""Current state, point-in-time state and history from change rows.

Latest-state reductions use ``max_by`` rather than a window, so partial aggregation collapses a heavily updated key inside each
map task before the shuffle (one product may carry a tenth of all events).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.scalars import processing_time

ORDER_STATE_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address",
                       "operation", "event_time", "partition", "offset"]


def last_change(changes: DataFrame, key: str, columns: Sequence[str], order_by: str = "offset",
                extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order_by`` value (offsets order a
    key's changes because a key stays in one partition).  ``extra_aggs``
    adds named aggregates over all of the key's rows."""
    extra_aggs = extra_aggs or {}
    others = [c for c in columns if c != key]
    s = F.struct(*[F.col(c) for c in others])
    agg = changes.groupBy(key).agg(F.max_by(s, F.col(order_by)).alias("_last"),
                                   *[v.alias(k) for k, v in extra_aggs.items()])
    return agg.select(key, *[F.col(f"_last.{c}").alias(c) for c in others], *extra_aggs.keys())


def latest_state(changes: DataFrame, key: str = "order_id", columns: Sequence[str] = ORDER_STATE_COLUMNS,
                 delete_op: str = "d") -> DataFrame:
    """Last change per key, keys whose last change is a delete removed."""
    last = last_change(changes, key, columns)
    return last.filter(~F.coalesce(F.col("operation") == delete_op, F.lit(False))).select(*columns)


def state_as_of(changes: DataFrame, at, key: str = "order_id", columns: Sequence[str] = ORDER_STATE_COLUMNS) -> DataFrame:
    """State as it stood at ``at``: only changes committed at or before it."""
    return latest_state(changes.filter(F.col("event_time") <= processing_time(at)), key, columns)


def merge_latest(state: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                 delete_op: str = "d") -> DataFrame:
    """Fold a batch of changes into a state with delete markers: per key the
    row with the greatest offset wins; deletes stay as ``deleted`` markers
    so that a replayed older change cannot revive the row.  Idempotent."""
    incoming = changes.select(*columns)
    prior = state.select(*columns)
    merged = last_change(prior.unionByName(incoming), key, columns)
    return merged.withColumn("deleted", F.coalesce(F.col("operation") == delete_op, F.lit(False)))


def ordered_neighbors(df: DataFrame, key: str, order: str, bucket: str, cols: Sequence[str],
                      count_flag: str | None = None) -> DataFrame:
    """Per row, the previous and next row of its key in ``order``
    (``_prev``, ``_next``: structs of ``cols``) and, with ``count_flag``, the
    number of rows up to and including this one whose flag is true
    (``_running``).

    Skew-safe: windows run per (key, bucket), where ``bucket`` splits a
    key's rows into ranges of ``order``.  Rows at a bucket's edge take their
    neighbour, and every row its count offset, from a small per-(key,
    bucket) summary (first row, last row, flag count) whose own window runs
    per key over buckets only, so no task ever holds all rows of a hot key.
    Keys must not be null."""
    w = Window.partitionBy(key, bucket).orderBy(order)
    s = F.struct(*[F.col(c) for c in cols])
    rows = df.withColumn("_s", s).withColumn("_p", F.lag("_s").over(w)).withColumn("_n", F.lead("_s").over(w))
    aggs = [F.min_by("_s", F.col(order)).alias("_first"), F.max_by("_s", F.col(order)).alias("_last")]
    if count_flag:
        flag = F.col(count_flag).cast("int")
        rows = rows.withColumn("_r", F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        aggs.append(F.sum(flag).alias("_cnt"))
    summary = rows.groupBy(key, bucket).agg(*aggs)
    wk = Window.partitionBy(key).orderBy(bucket)
    picked = [key, bucket, F.lag("_last").over(wk).alias("_pl"), F.lead("_first").over(wk).alias("_nf")]
    if count_flag:
        picked.append(F.coalesce(F.sum("_cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("_before"))
    out = (rows.join(summary.select(*picked), [key, bucket])
           .withColumn("_prev", F.coalesce("_p", "_pl")).withColumn("_next", F.coalesce("_n", "_nf")))
    if count_flag:
        out = out.withColumn("_running", (F.col("_before") + F.col("_r")).cast("int")).drop("_r", "_before")
    return out.drop("_s", "_p", "_n", "_pl", "_nf")


DEFAULT_BUCKET_OFFSETS = 1 << 20


ORDER_VERSION_VALUES = ("customer_id", "order_date", "status", "total_amount", "shipping_address")


def version_history(changes: DataFrame, key: str = "order_id",
                    compare: Sequence[str] = ("customer_id", "order_date", "status", "total_amount",
                                              "shipping_address", "operation", "event_time"),
                    delete_op: str = "d", bucket_offsets: int = DEFAULT_BUCKET_OFFSETS,
                    values: Sequence[str] = ORDER_VERSION_VALUES) -> DataFrame:
    """Type-2 history: per key in offset order, drop rows equal to the row
    before them (re-sent or repeated copies), number the non-delete rows as
    versions and give each the interval until the next remaining change.

    Neighbours and version numbers come from ``ordered_neighbors`` over
    offset buckets of ``bucket_offsets``, so a heavily changed key is split
    across tasks; the second pass reuses the first one's partitioning."""
    rows = changes.withColumn("_b", F.floor(F.col("offset") / F.lit(bucket_offsets)))
    with_prev = ordered_neighbors(rows, key, "offset", "_b", list(compare))
    same = F.col("_prev").isNotNull()
    for c in compare:
        same = same & F.col(f"_prev.{c}").eqNullSafe(F.col(c))
    kept = (with_prev.filter(~same).drop("_prev", "_next")
            .withColumn("_version", ~F.coalesce(F.col("operation") == delete_op, F.lit(False))))
    numbered = ordered_neighbors(kept, key, "offset", "_b", ["event_time"], count_flag="_version")
    return numbered.filter("_version").select(
        key, F.col("_running").alias("version"), *values, "operation", F.col("event_time").alias("valid_from"),
        F.col("_next.event_time").alias("valid_to"), F.col("_next.event_time").isNull().alias("is_current"))


def status_transitions(versions: DataFrame, key: str = "order_id",
                       bucket_versions: int = DEFAULT_BUCKET_OFFSETS) -> DataFrame:
    """Consecutive versions whose status differs (null is a value), counted
    per UTC day of the later version and (from, to) status.  Previous
    versions come from ``ordered_neighbors`` over version buckets."""
    v = versions.withColumn("_b", F.floor(F.col("version") / F.lit(bucket_versions)))
    t = ordered_neighbors(v, key, "version", "_b", ["status"])
    t = t.select(F.to_date("valid_from").alias("day"), F.col("_prev.status").alias("from_status"),
                 F.col("status").alias("to_status"), F.col("_prev").isNotNull().alias("hp"))
    return (t.filter(F.col("hp") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("day", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


#: Seconds of changes of one key that a task sorts at once, in ``as_of``.
AS_OF_SECONDS = 3600


def as_of(rows: DataFrame, changes: DataFrame, key: str, at: str, values: Sequence[str], seconds: int = AS_OF_SECONDS) -> DataFrame:
    """``rows`` with ``found``: of the key's changes committed at or before the
    row's time ``at``, the one with the greatest offset, as a struct of
    ``offset``, ``operation`` and ``values``.  Null if there is none, or if the
    row has no key or time.

    Rows and changes are sorted together by key and time, in slices of
    ``seconds``, so a key with a large share of all rows is spread over many
    tasks.  What a slice leaves behind reaches later ones through one short
    row a slice."""
    image = F.struct("offset", "operation", *values)
    undated = rows.filter(F.col(at).isNull() | F.col(key).isNull())
    dated = rows.filter(F.col(at).isNotNull() & F.col(key).isNotNull())
    row = F.struct(*rows.columns)
    both = dated.select(F.col(key).alias("_k"), F.col(at).alias("_t"), row.alias("_row"), F.lit(None).cast(changes.select(image.alias("i")).schema["i"].dataType).alias("_change"))
    both = both.unionByName(changes.filter(F.col("event_time").isNotNull() & F.col(key).isNotNull())
                            .select(F.col(key).alias("_k"), F.col("event_time").alias("_t"), image.alias("_change")), allowMissingColumns=True)
    both = both.withColumn("_slice", F.floor(F.unix_seconds("_t") / F.lit(seconds)))
    so_far = Window.partitionBy("_k", "_slice").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_k").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    left = both.groupBy("_k", "_slice").agg(F.max("_change").alias("_last"))
    left = left.select("_k", "_slice", F.max("_last").over(earlier).alias("_before"))
    found = (both.withColumn("_here", F.max("_change").over(so_far)).filter(F.col("_row").isNotNull())
             .join(left, ["_k", "_slice"]).select("_row.*", F.greatest("_here", "_before").alias("found")))
    return found.unionByName(undated, allowMissingColumns=True)


def fulfilment_times(versions: DataFrame) -> DataFrame:
    """Per UTC day on which orders were placed: how many, how many of them
    were shipped and delivered, and the mean hours until then.

    ``versions`` are those of ``version_history``.  Orders whose first version is
    no creation are left out, as nobody knows when they were placed.  The first
    version with a status counts; case and surrounding spaces do not."""
    status = F.lower(F.trim("status"))
    first = {name: F.min(F.when(status == name, F.struct("version", "valid_from"))).alias(name) for name in ("shipped", "delivered")}
    opening = F.min(F.when(F.col("version") == 1, F.struct("operation", "valid_from")))
    orders = (versions.groupBy("order_id").agg(opening.alias("o"), *first.values()).filter("o.operation = 'c'")
              .select(F.col("o.valid_from").alias("placed"), *first))

    def hours(name: str) -> Column:
        taken = F.unix_micros(f"{name}.valid_from") - F.unix_micros("placed")
        return F.sum(taken) / F.count(taken) / F.lit(3.6e9)

    return orders.groupBy(F.to_date("placed").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped").alias("shipped"), F.count("delivered").alias("delivered"),
        hours("shipped").alias("avg_hours_to_ship"), hours("delivered").alias("avg_hours_to_deliver"))


def order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per current customer: number of orders, revenue and last order date.

    Customers without orders count 0 orders and 0 revenue; orders of unknown
    customers count for nobody.  Orders are added up before the join, so a
    customer with many of them is no burden, and as decimals, so the sum does
    not depend on their order."""
    totals = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("total_amount").cast("decimal(10,2)")).alias("revenue"),
                   F.max("order_date").alias("last_order_date")))
    return (customers.select("customer_id").join(totals, "customer_id", "left")
            .select("customer_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("live_orders"),
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"), "last_order_date"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Keep the first copy (smallest offset) of messages equal in topic,
    partition, key and value; null equals null.  One hash aggregate with a
    map-side partial step, which also collapses copies at the same offset."""
    # fixed-width buffers (long, timestamp) keep this a hash aggregate
    return (messages.groupBy("topic", "partition", "key", "value")
            .agg(F.min("offset").alias("offset"), F.min_by("timestamp", F.col("offset")).alias("timestamp"))
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages with equal topic, partition, key and value bytes
    delivered under two or more offsets.  Tombstones are not considered.
    Values are compared by digest, so that no payload is shuffled."""
    return (messages.filter(F.col("value").isNotNull())
            .groupBy("topic", "partition", "key", F.sha2("value", 256).alias("digest"))
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count_distinct("offset").alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("topic", "partition", "key", "first_offset", "last_offset", "copies"))
