import datetime as dt
import random

from pyspark.sql import functions as F

from changelake.operators import analytics, cdc, quality, state
from changelake.plans.queries import CHANGE_LOG_COLUMNS
from changelake.spec import CLOCK, ORDERS
from tests.messages import edge_case_messages, frame


def changes(spark):
    return cdc.decode_changes(frame(spark, edge_case_messages()), ORDERS, CHANGE_LOG_COLUMNS,
                              at="2024-02-01T00:00:00Z")


def test_every_message_is_a_row_a_tombstone_or_a_dead_letter(spark):
    msgs = frame(spark, edge_case_messages())
    kinds = {r["kind"]: r["n"] for r in cdc.classify_messages(msgs, ORDERS).groupBy("kind")
             .agg(F.count("*").alias("n")).collect()}
    assert kinds == {"change": 5, "tombstone": 1, "dead_letter": 2}
    dead = {r["offset"]: r["reason"] for r in cdc.dead_letters(msgs, ORDERS).collect()}
    assert dead == {6: "malformed", 7: "keyless"}


def test_delete_keeps_key_and_nulls(spark):
    d = changes(spark).filter("operation = 'd'").collect()
    assert len(d) == 1 and d[0]["order_id"] == 2 and d[0]["status"] is None and d[0]["total_amount"] is None


def test_event_time_keeps_milliseconds(spark):
    r = changes(spark).filter("offset = 0").collect()[0]
    assert r["event_time"] == dt.datetime(2024, 1, 1, 1, 0)


def test_daily_stats_by_hand(spark):
    got = {(r["date"], r["status"]): (r["order_count"], r["total_revenue"], r["avg_order_value"], r["unique_customers"])
           for r in analytics.daily_order_stats(changes(spark)).collect()}
    day = dt.datetime(2024, 1, 1)
    assert got == {(day, "pending"): (3, 40.0, 20.0, 2), (day, "shipped"): (1, 10.0, 10.0, 1),
                   (None, None): (1, None, None, 0)}


def test_duplicate_keys_and_latest_state(spark):
    report = {r["check_name"]: r["value"] for r in quality.audit_frame(changes(spark), "2030-01-01").collect()}
    assert report["duplicate_orders"] == 2 and report["total_records"] == 5
    live = {r["order_id"]: r["status"] for r in state.latest_state(changes(spark).drop("processed_time")).collect()}
    assert live == {1: "shipped", 3: "pending"}


def test_copies_at_one_offset_count_once(spark):
    rows = edge_case_messages()
    doubled = frame(spark, rows + rows[:2])
    assert cdc.decode_changes(doubled, ORDERS, CHANGE_LOG_COLUMNS).count() == 5


def test_unwrap_drops_deletes_keeps_tombstones(spark):
    out = cdc.unwrap_envelope(frame(spark, edge_case_messages()), ORDERS).orderBy("offset").collect()
    assert [r["offset"] for r in out] == [0, 1, 2, 3, 5]
    assert out[-1]["value"] is None and b'"status":"shipped"' in out[3]["value"]


def test_encode_then_decode_round_trip(spark, sf0001):
    from changelake.plans.queries import encode_order_events
    msgs = encode_order_events(spark, sf0001).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.monotonically_increasing_id()).withColumn("timestamp", F.current_timestamp())
    back = cdc.change_rows(cdc.decode_envelope(msgs, ORDERS), ORDERS, ORDERS.names, keep=(), with_processed_time=False)
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    want = orders.select(*[F.col(c).cast("double") if c == "total_amount" else F.col(c) for c in ORDERS.names])
    got = back.select(*ORDERS.names)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_flat_decoding_rules(spark):
    import json
    from changelake.sources.messages import MESSAGE_SCHEMA
    ts = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    vals = [json.dumps({"order_id": 1, "total_amount": " 12.50", "channel": "web"}),
            json.dumps({"order_id": 2, "total_amount": "12,50", "status": None}),
            '{"order_id": 3, "total', None, json.dumps({"order_id": 99999999999999999999})]
    rows = [(b"k", None if v is None else v.encode(), "shopflat.shop.orders", 0, i, ts) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    out = {r["order_id"]: r for r in cdc.decode_flat(df, ORDERS).collect()}
    assert set(out) == {1, 2} and out[1]["total_amount"] == 12.5 and out[2]["total_amount"] is None
    filled = {r["order_id"]: r for r in cdc.apply_defaults(df, ORDERS, "2026-11-01T00:00:00Z",
                                                           {"status": "pending"}).collect()}
    assert filled[1]["status"] == "pending" and filled[2]["status"] is None


def test_single_checks_agree_with_report(spark):
    rows = changes(spark)
    assert quality.total_records(rows).collect()[0][0] == 5
    assert quality.null_keys(rows, "order_id").collect()[0][0] == 0
    assert quality.negative_amounts(rows, "total_amount").collect()[0][0] == 0
    assert quality.future_dates(rows, "order_date", "2023-12-31T00:00:00Z").collect()[0][0] == 4
    assert quality.duplicate_keys(rows, ["order_id"]).collect()[0][0] == 2


def test_preview_is_ordered(spark):
    rows = analytics.preview(changes(spark), 2, ["offset"]).collect()
    assert [r["offset"] for r in rows] == [0, 1]


def test_generic_stream_to_table(spark, sf0001):
    from changelake.session import fresh_dir
    from changelake.sinks import tables
    from changelake.sources.messages import read_change_stream
    from changelake.streaming import ingest
    work = fresh_dir(spark, "t-generic")
    tables.ensure_table(spark, "t_generic_log", ingest.change_log_schema(), f"{work}/t", [ingest.CHANGE_LOG_PARTITION])
    stream = read_change_stream(spark, f"{sf0001}/change_events.parquet", "shopsrc.shop.orders")
    for _ in range(2):
        ingest.stream_to_table(stream, lambda b: ingest.with_order_day(ingest.batch_changes(b)), "t_generic_log",
                               f"{work}/cp", day_column=ingest.CHANGE_LOG_PARTITION)
    t = spark.table("t_generic_log")
    assert t.count() == t.select("partition", "offset").distinct().count() > 0


def test_declared_units_and_decimal_text(spark):
    import dataclasses
    import json
    from changelake.sources.messages import MESSAGE_SCHEMA
    spec = dataclasses.replace(ORDERS, timestamp_unit="ms", decimal_encoding="text")
    # a made-up message whose connector sends milliseconds and decimal text
    v = json.dumps({"before": None, "after": {"order_id": 9, "order_date": 1704067200123, "total_amount": "12.50"},
                    "op": "c", "ts_ms": 1704067200123}).encode()
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(b"k", v, "t", 0, 0, ts)], MESSAGE_SCHEMA)
    r = cdc.decode_changes(df, spec, CHANGE_LOG_COLUMNS).collect()[0]
    assert r["order_date"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000) and r["total_amount"] == 12.5


def test_existing_table_with_other_schema_raises(spark):
    import pytest
    from pyspark.sql import types as T
    from changelake.session import fresh_dir
    from changelake.sinks.tables import SchemaMismatch, ensure_table
    loc = fresh_dir(spark, "t-schema")
    a = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    b = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType())])
    assert ensure_table(spark, "t_schema_check", a, loc) is True
    assert ensure_table(spark, "t_schema_check", a, loc) is False
    with pytest.raises(SchemaMismatch):
        ensure_table(spark, "t_schema_check", b, loc)


def test_encode_events_adds_a_tombstone_after_each_delete(spark):
    from pyspark.sql import Row
    changes_df = changes(spark).drop("processed_time")
    events = changes_df.select(F.lit(None).cast(changes_df.select(F.struct(*ORDERS.names[:6]).alias("s")).schema["s"]
                                                .dataType).alias("before"),
                               F.struct(*ORDERS.names[:6]).alias("after"), F.col("operation").alias("op"),
                               F.lit(1).cast("long").alias("ts_ms"))
    from changelake.spec import TableSpec
    spec6 = TableSpec(table="orders", columns=ORDERS.columns[:6], keys=ORDERS.keys)
    out = cdc.encode_events(events, spec6, "t").collect()
    assert len(out) == 6 and sum(1 for r in out if r["value"] is None) == 1
    assert isinstance(out[0], Row)


def test_history_is_the_same_across_offset_buckets(spark, sf0001):
    from changelake.plans.queries import order_changes
    rows = order_changes(spark, sf0001).drop("processed_time")
    one = state.version_history(rows)
    many = state.version_history(rows, bucket_offsets=7)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    t1 = state.status_transitions(one)
    t2 = state.status_transitions(many, bucket_versions=1)
    assert t1.exceptAll(t2).count() == 0 and t2.exceptAll(t1).count() == 0


def test_range_bucketed_state_stream_equals_batch(spark, sf0001):
    from changelake.plans.queries import latest_orders
    from changelake.session import fresh_dir
    from changelake.streaming import ingest
    work = fresh_dir(spark, "t-range")
    ingest.stream_latest_state(spark, f"{sf0001}/change_events.parquet", "t_range_state", f"{work}/cp", f"{work}/t",
                               width=10)
    got = ingest.live_state(spark, "t_range_state")
    assert spark.table("t_range_state").select("key_bucket").distinct().count() > 1
    want = latest_orders(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_retention_keeps_errors_longer(spark):
    from changelake.operators.monitoring import apply_retention
    from changelake.sources.messages import MESSAGE_SCHEMA
    at = dt.datetime(2026, 10, 25, tzinfo=dt.timezone.utc)
    rows = [(None, b"x", topic, 0, i, at - dt.timedelta(days=days))
            for i, (topic, days) in enumerate([("shopsrc.shop.orders", 6), ("shopsrc.shop.orders", 8),
                                               ("shopsrc.errors", 8), ("shopsrc.errors", 31),
                                               ("shopsrc.shop.orders", 7), ("shopsrc.shop.orders", -1)])]
    kept = {r["offset"] for r in apply_retention(spark.createDataFrame(rows, MESSAGE_SCHEMA),
                                                 "2026-10-25T00:00:00Z").collect()}
    assert kept == {0, 2, 4, 5}


def test_ingest_counts_of_three_frames(spark):
    msgs = frame(spark, edge_case_messages())
    valid = changes(spark)
    row = analytics.ingest_counts(msgs, valid, valid.limit(3)).collect()[0]
    assert (row["messages_read"], row["records_valid"], row["records_written"]) == (8, 5, 3)


def test_product_history_is_the_same_across_offset_buckets(spark, sf0001):
    from changelake.plans.queries import PRODUCT_VERSION_VALUES, product_changes, product_stock_history
    rows = product_changes(spark, sf0001)
    compare = PRODUCT_VERSION_VALUES + ("created_at", "operation", "event_time")
    many = state.version_history(rows, "product_id", compare, bucket_offsets=5, values=PRODUCT_VERSION_VALUES)
    one = product_stock_history(spark, sf0001)
    assert one.count() > 0 and one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_absent_order_date_takes_the_clock_in_wire_form(spark):
    values = [b'{"order_id": 1}', b'{"order_id": 2, "order_date": null}', b'{"order_id": 3, "order_date": "2026-09-03T10:15:30.123456Z"}']  # made up
    msgs = frame(spark, [(None, v, "flat", 0, i, None) for i, v in enumerate(values)])
    rows = cdc.apply_defaults(msgs, ORDERS, "2026-11-01T00:00:00Z", {"order_date": CLOCK}, timestamps_typed=("created_at", "updated_at")).collect()
    assert {r.order_id: r.order_date for r in rows} == {1: "2026-11-01T00:00:00.000000Z", 2: None, 3: "2026-09-03T10:15:30.123456Z"}


def test_as_of_finds_the_greatest_offset_in_any_slice(spark):
    """Slices of any length give the rows that a plain search finds."""
    rng = random.Random(4)
    when = lambda: None if rng.random() < 0.05 else dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=rng.randrange(600))
    changes = [(rng.choice([1, 1, 1, 2]), when(), o, rng.choice("ud"), o * 10) for o in range(120)]
    rows = [(i, rng.choice([1, 1, 2, 3, None]), when()) for i in range(80)]
    c = spark.createDataFrame(changes, "k bigint, event_time timestamp, offset bigint, operation string, price int")
    r = spark.createDataFrame(rows, "id int, k bigint, at timestamp")
    want = {i: max((o for key, t, o, _, _ in changes if key == k and t and at and t <= at), default=None) for i, k, at in rows}
    for seconds in (60, 3600, 10**9):
        got = state.as_of(r, c, "k", "at", ["price"], seconds=seconds).collect()
        assert len(got) == len(rows) and {x.id: x.found and x.found.offset for x in got} == want
        assert all(x.found is None or x.found.price == 10 * x.found.offset for x in got)


def test_differences_with_tied_source_rows(spark):
    schema = "id int, a string, b int"
    replica = spark.createDataFrame([(1, "x", 1), (2, "x", None), (3, "x", 1), (4, None, 1)], schema)
    source = spark.createDataFrame([(1, "x", 2), (1, "y", 1), (2, "X", 0), (2, "x ", None), (4, None, 1), (5, "x", 1), (5, "y", 1)], schema)
    got = quality.differences(replica, source, "id", ["a", "b"]).collect()
    assert sorted(map(tuple, got)) == [(2, "a"), (3, "missing_in_source"), (5, "missing_in_lake")]


def test_only_strings_fill_text_fields(spark):
    bodies = ["123", "true", '{"a": 1}', '["x"]', "null", '"null"', '"12"', '"say \\"status\\": 5"']  # made up
    made = lambda v, op='"c"': f'{{"before": null, "after": {{"order_id": 1, "status" : {v}, "shipping_address": "\\"status\\": 1"}}, "op": {op}, "ts_ms": 1}}'.encode()
    values = [made(b) for b in bodies] + [made('"ok"', "7"), b'{"op": "c", "after": "text"}', b'{"op": 5']
    msgs = frame(spark, [(None, v, "shopsrc.shop.orders", 0, i, None) for i, v in enumerate(values)])
    rows = [r.e for r in cdc.decode_envelope(msgs, ORDERS).orderBy("offset").collect()]
    assert [r.after.status for r in rows[:9]] == [None] * 5 + ["null", "12", 'say "status": 5', "ok"]
    assert [r.op for r in rows] == ["c"] * 8 + [None, "c", None] and {r.after.shipping_address for r in rows[:9]} == {'"status": 1'}
    counts = analytics.change_counts_by_day(msgs).collect()
    assert sum(r.events for r in counts) == 9
