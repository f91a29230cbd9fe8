"""Restarts, rewrites and extreme values.  All messages are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changelake.operators import analytics, cdc, monitoring, state
from changelake.plans import pipelines
from changelake.session import fresh_dir
from changelake.sinks import tables
from changelake.sources.messages import kafka_options
from changelake.spec import ORDERS
from changelake.streaming import ingest
from tests.messages import TOPIC, envelope, frame, image

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def orders(spark, offsets, ts_ms=1704070800000, key=lambda o: o, topic=TOPIC):
    return frame(spark, [(json.dumps({"order_id": key(o)}).encode(), envelope("c", image(key(o), 1, "pending", "A+g="), ts_ms=ts_ms), topic, 0, o, NOON)
                         for o in offsets])


def test_statistics_go_on_under_a_new_checkpoint(spark):
    work = fresh_dir(spark, "test-stats")
    for i, offsets in enumerate((range(10), range(10, 25))):
        orders(spark, offsets).write.parquet(f"{work}/in{i}")
        ingest.stream_daily_stats(spark, f"{work}/in{i}", "t_restart_stats", f"{work}/checkpoint{i}", f"{work}/table")
    assert ingest.published_stats(spark, "t_restart_stats").agg(F.sum("order_count")).first()[0] == 25


def test_archive_after_a_stop_before_the_offsets_were_stored(spark):
    work = fresh_dir(spark, "test-archive")
    flat = [(b"k", json.dumps({"order_id": o}).encode(), "flat", 0, o, NOON) for o in range(20)]
    frame(spark, flat[:12]).write.parquet(f"{work}/in")
    run = lambda offsets: pipelines.archive_raw_incremental(spark, f"{work}/in", "flat", f"{work}/raw", f"{work}/{offsets}")
    assert run("lost") == 12
    assert run("offsets") == 0  # the rows had landed, their offsets had not
    frame(spark, flat[12:]).write.mode("append").parquet(f"{work}/in")
    assert run("offsets") == 8
    assert sorted(r.offset for r in spark.read.parquet(f"{work}/raw").collect()) == list(range(20))


def test_delete_empties_the_null_day(spark):
    work = fresh_dir(spark, "test-delete")
    rows = spark.createDataFrame([(1, None), (2, None), (3, dt.date(2024, 1, 1)), (4, dt.date(2024, 1, 2))], "id bigint, day date")
    tables.ensure_table(spark, "t_null_day", rows.schema, f"{work}/t", ["day"])
    tables.append_table(rows, "t_null_day")
    assert tables.delete_where(spark, "t_null_day", F.col("id").isin(1, 2, 3), "day") == 3
    assert [r.id for r in spark.table("t_null_day").collect()] == [4]
    tables.append_table(rows.where("id = 1"), "t_null_day")
    assert sorted(r.id for r in spark.table("t_null_day").collect()) == [1, 4]


@pytest.mark.parametrize("ts_ms", [2**63 - 1, -2**63, 253402300800000])
def test_extreme_commit_time_is_null(spark, ts_ms):
    messages = orders(spark, [1], ts_ms)
    assert cdc.decode_changes(messages, ORDERS).first().event_time is None
    assert analytics.change_counts_by_day(messages).first().day is None
    row = analytics.delivery_latency_quantiles(messages).first()
    assert (row.day, row.messages, row.p50_ms) == (None, 1, None)


def test_sparse_keys_merge_into_few_buckets(spark):
    work = fresh_dir(spark, "test-state")
    rows = cdc.decode_changes(orders(spark, range(1, 5), key=lambda o: 2**60 * o + o), ORDERS)
    ingest.ensure_state_table(spark, "t_sparse", f"{work}/t")
    for _ in range(2):
        ingest.merge_into_state(rows, "t_sparse")
    assert sorted(r.order_id for r in ingest.live_state(spark, "t_sparse").collect()) == [2**60 * o + o for o in range(1, 5)]
    keys = spark.range(0, 2**62, 2**48)
    assert keys.select(ingest.key_bucket("id")).distinct().count() <= ingest.RANGE_BUCKETS


def test_version_before_an_undated_change_stays_current(spark):
    log = orders(spark, [1]).union(orders(spark, [2], None, key=lambda o: 1))
    rows = state.version_history(cdc.decode_changes(log, ORDERS)).collect()
    assert all(r.is_current == (r.valid_to is None) for r in rows) and len(rows) == 2


def test_retention_reaches_the_scan(spark):
    path = fresh_dir(spark, "test-retention")
    orders(spark, range(3)).write.parquet(path)
    kept = monitoring.apply_retention(spark.read.parquet(path), "2024-01-08T12:00:00Z")
    assert kept.count() == 3 and monitoring.apply_retention(spark.read.parquet(path), "2024-01-08T12:00:00.001Z").count() == 0
    assert "GreaterThanOrEqual(timestamp" in kept._jdf.queryExecution().executedPlan().toString()


def test_reports_do_not_shuffle_payloads(spark):
    path = fresh_dir(spark, "test-payload")
    twice = orders(spark, range(3))
    twice.union(twice).write.parquet(path)
    messages = spark.read.parquet(path)
    for report in (analytics.captured_events(messages, "order_id"), analytics.heavy_keys(messages), analytics.change_counts_by_day(messages),
                   analytics.delivery_latency_quantiles(messages), analytics.message_accounting(cdc.classify_messages(messages, ORDERS))):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert not any("Aggregate [" in line and "value#" in line.split("]")[0] for line in plan.splitlines())
        assert report.agg(F.sum("messages" if "messages" in report.columns else "events")).first()[0] == 3


def test_kafka_options():
    source = {"kafka.bootstrap.servers": "host:9092", "kafka.security.protocol": "SSL", "minPartitions": "64"}
    assert kafka_options(source, "orders", {0: 5, 1: 7}) == source | {"subscribe": "orders", "startingOffsets": '{"orders": {"0": 5, "1": 7}}'}
    assert kafka_options(source, ["a", "b"])["subscribe"] == "a,b"
    with pytest.raises(ValueError):
        kafka_options(source, ["a", "b"], {0: 1})
