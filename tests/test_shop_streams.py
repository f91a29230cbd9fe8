"""Streams that feed several tables, and restarts in a new process.  All messages are made up."""

import datetime as dt
import json
import os
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from changelake.maintenance import tables as maint
from changelake.operators import monitoring
from changelake.plans import pipelines
from changelake.plans import queries as q
from changelake.session import fresh_dir
from changelake.sinks import tables
from changelake.sources.messages import distinct_messages, stream_files
from changelake.streaming import ingest, lag, shop
from tests.compare import rows_of
from tests.first_process import run_streams
from tests.messages import DAY_US, TOPIC, envelope, frame, image

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def orders(spark, offsets, partition=0):
    """Creations of one order a day."""
    return frame(spark, [(json.dumps({"order_id": o}).encode(), envelope("c", image(o, 1, "pending", "A+g=", DAY_US + o * 86_400_000_000)),
                          TOPIC, partition, o, NOON) for o in offsets])


def test_second_process_goes_on_with_all_rows(spark):
    work = fresh_dir(spark, "test-two").removeprefix("file:")
    orders(spark, range(6)).write.parquet(f"{work}/in")
    subprocess.run([sys.executable, "-m", "tests.first_process", work], check=True, capture_output=True,
                   cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    orders(spark, range(4, 10)).write.mode("append").parquet(f"{work}/in")
    run_streams(spark, work)
    # Order 3 was deleted in the first process, after a compaction had moved its partition.
    assert sorted(r.offset for r in spark.table("t_two_log").collect()) == [0, 1, 2, *range(4, 10)]
    assert sorted(r.order_id for r in ingest.live_state(spark, "t_two_state").collect()) == list(range(10))
    assert [r.order_count for r in ingest.published_stats(spark, "t_two_stats").collect()] == [1] * 10
    files = maint.file_inventory(spark, "t_two_log", ingest.CHANGE_LOG_PARTITION)
    assert files.agg(F.sum("rows")).first()[0] == 9


class Stopped(RuntimeError):
    pass


def stop_at(monkeypatch, module, name, call):
    """Let the function fail at its n-th call, as if the job had died there."""
    whole, calls = getattr(module, name), []

    def fail_once(*args, **kw):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return whole(*args, **kw)

    monkeypatch.setattr(module, name, fail_once)


@pytest.fixture
def odd(sf001):
    return os.path.join(os.path.dirname(sf001), "odd")


@pytest.mark.parametrize("call", [2, 5, 6])
def test_every_message_is_accounted_for_after_a_stop(spark, odd, monkeypatch, call):
    """Stop before the products, the dead letters or the noted messages are written, then start again."""
    work, name = fresh_dir(spark, "test-shop"), f"t_shop_{call}"
    run = lambda: shop.ingest_shop_tables(spark, f"{odd}/change_events.parquet", name, f"{work}/checkpoint", f"{work}/tables")
    stop_at(monkeypatch, ingest, "append_new_rows", call)
    with pytest.raises(Exception, match="Stopped"):
        run()
    run()
    run()
    report = {r.table_name: r for r in shop.shop_table_report(spark, name).collect()}
    messages = distinct_messages(spark.read.parquet(f"{odd}/change_events.parquet").select("topic", "partition", "offset", F.col("value").isNull().alias("empty")))
    for table, changes in (("customers", q.customer_changes), ("products", q.product_changes), ("orders", q.order_changes), ("order_items", q.order_item_changes)):
        r, own, rows = report[table], messages.filter(F.col("topic") == f"shopsrc.shop.{table}"), changes(spark, odd)
        assert (r.messages, r.tombstones, r.change_rows) == (own.count(), own.filter("empty").count(), rows.count())
        assert r.messages == r.change_rows + r.tombstones + r.dead_letters
        columns = [c for c in rows.columns if c != "processed_time"]
        assert rows_of(spark.table(f"{name}_{table}").select(*columns).collect()) == rows_of(rows.select(*columns).collect())
    assert report["orders"].dead_letters == q.order_dead_letters(spark, odd).count() > 0


def test_empty_tables_are_reported(spark):
    work = fresh_dir(spark, "test-few")
    orders(spark, range(2)).write.parquet(f"{work}/in")
    shop.ingest_shop_tables(spark, f"{work}/in", "t_few", f"{work}/checkpoint", f"{work}/tables")
    report = {r.table_name: tuple(r)[1:] for r in shop.shop_table_report(spark, "t_few").collect()}
    assert report == {"orders": (2, 2, 0, 2, 0, 0)} | {t: (0,) * 6 for t in ("customers", "products", "order_items")}


def test_archive_reads_only_new_messages(spark):
    work = fresh_dir(spark, "test-raw")
    junk = frame(spark, [(None, b"\xff{", TOPIC, 0, 50, NOON), (b"k", None, TOPIC, 0, 51, NOON), (b"k", b"{}", "other", 0, 1, NOON)])
    run = lambda: shop.archive_stream(spark, f"{work}/in", [TOPIC], "t_raw", f"{work}/checkpoint", f"{work}/table")
    first = orders(spark, range(3)).union(junk)
    first.union(first).write.parquet(f"{work}/in")
    run()
    files = set(spark.table("t_raw").inputFiles())
    orders(spark, range(2), partition=7).write.mode("append").parquet(f"{work}/in")  # a partition that did not exist before
    run()
    run()
    assert files < set(spark.table("t_raw").inputFiles())
    want = first.union(orders(spark, range(2), partition=7)).filter(F.col("topic") == TOPIC)
    assert rows_of(spark.table("t_raw").drop("day").collect()) == rows_of(want.collect())
    manifest = {r.partition: (r.messages, r.tombstones, r.first_offset, r.last_offset) for r in shop.archive_manifest(spark, "t_raw").collect()}
    assert manifest == {0: (5, 1, 0, 51), 7: (2, 0, 0, 1)}


@pytest.mark.parametrize("stop", [None, "delete_where"])
def test_replayed_letters_move_once(spark, monkeypatch, stop):
    work, name = fresh_dir(spark, "test-replay"), f"t_replay_{stop}"
    values = [b'{"order_id": 7, "status": "pending", "total_amount": " 12.50"}', b"{oops", b"", b'{"order_id": 99999999999999999999}', b'{"order_id": "8"}',
              b'{"order_id": 7, "status": "pending", "total_amount": " 12.50"}']
    letters = frame(spark, [(None, v, TOPIC, 0, i, NOON) for i, v in enumerate(values)]).withColumn("reason", F.lit("keyless"))
    pipelines.quarantine(spark, letters, f"{name}_held", f"{work}/held")
    pipelines.quarantine(spark, letters, f"{name}_held", f"{work}/held")
    run = lambda: pipelines.replay_dead_letters(spark, f"{name}_held", name, f"{work}/recovered")
    if stop:
        stop_at(monkeypatch, tables, stop, 1)
        with pytest.raises(Stopped):
            run()
    assert run() == 2 and run() == 0
    assert sorted((r.offset, r.order_id, r.total_amount, r.order_date) for r in spark.table(name).collect()) == [(0, 7, 12.5, None), (5, 7, 12.5, None)]
    assert sorted(r.offset for r in spark.table(f"{name}_held").collect()) == [1, 2, 3, 4]


def commits(spark, rows):
    return spark.createDataFrame([(g, "orders", p, o, t, None) for g, p, o, t in rows], lag.COMMITS)


def test_late_commits_and_restarts_do_not_change_the_lag(spark):
    work = fresh_dir(spark, "test-lag")
    at = lambda minute: NOON - dt.timedelta(minutes=minute)
    latest = lambda: monitoring.latest_offsets(orders(spark, range(40)).withColumn("topic", F.lit("orders")))

    def run():
        stream = stream_files(spark, f"{work}/in", lag.COMMITS)
        lag.stream_consumer_lag(spark, stream, latest, "t_lag", f"{work}/checkpoint", f"{work}/tables", at="2024-01-01T12:00:00Z")
        return {(r.consumer_group, r.partition): (r.committed_offset, r.lag, r.stalled) for r in spark.table("t_lag").collect()}

    commits(spark, [("a", 0, 10, at(90)), ("b", 0, 30, at(10)), ("b", 1, 5, at(500)), ("b", 0, 31, at(10))]).write.parquet(f"{work}/in")
    assert run() == {("a", 0): (10, 30, True), ("b", 0): (31, 9, False), ("b", 1): (5, None, False)}
    commits(spark, [("a", 0, 2, at(200)), ("c", 0, 40, at(61))]).write.mode("append").parquet(f"{work}/in")  # the first is late
    want = {("a", 0): (10, 30, True), ("b", 0): (31, 9, False), ("b", 1): (5, None, False), ("c", 0): (40, 0, True)}
    assert run() == want and run() == want
    assert sorted(r.consumer_group for r in spark.table("t_lag_alerts").collect()) == ["a", "c"]


def test_silence_alone_raises_an_alert(spark):
    """The group commits once; the alert comes from its timer, without another row."""
    work = fresh_dir(spark, "test-silence")
    commits(spark, [("quiet", 0, 10, dt.datetime.now(dt.timezone.utc))]).write.parquet(f"{work}/in")
    latest = lambda: spark.createDataFrame([("orders", 0, 9)], "topic string, partition int, latest_offset bigint")
    query = lag.stream_consumer_lag(spark, stream_files(spark, f"{work}/in", lag.COMMITS), latest, "t_silence", f"{work}/checkpoint", f"{work}/tables",
                                    silence_minutes=0.5, trigger={"processingTime": "1 second"}, wait=False)
    try:
        seen, end = [], time.time() + 120
        while time.time() < end and (not seen or not seen[-1]):
            seen += [r.stalled for r in spark.table("t_silence").collect()]
            time.sleep(1)
        while time.time() < end and not spark.read.parquet(f"{work}/tables/alerts").count():
            time.sleep(1)
    finally:
        query.stop()
    assert seen[0] is False and seen[-1] is True
    assert [r.consumer_group for r in spark.table("t_silence_alerts").collect()] == ["quiet"]
