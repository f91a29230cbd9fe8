"""Plan checks: the jobs stay inside the JVM, prune their reads and push
filters into the Parquet scan."""

import inspect

import pytest

from changelake.plans import queries as q

READ_ONLY = sorted(name for name, f in inspect.getmembers(q, inspect.isfunction)
                   if f.__module__ == q.__name__ and list(inspect.signature(f).parameters) == ["spark", "folder"])
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(q, name)(spark, sf0001))
    assert not any(n in text for n in PYTHON_NODES), name


def scans(df):
    return [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]


def test_stats_read_only_needed_columns(spark, sf0001):
    [scan] = scans(q.daily_order_stats(spark, sf0001))
    schema = scan.split("ReadSchema: ")[1]
    assert schema.startswith("struct<customer_id:bigint,order_date:timestamp,status:string,total_amount:decimal(10,2)>")


def test_topic_filter_reaches_the_scan(spark, sf0001):
    [scan] = scans(q.change_log_daily_stats(spark, sf0001))
    assert "EqualTo(topic,shopsrc.shop.orders)" in scan
    schema = scan.split("ReadSchema: ")[1]
    assert "key:" not in schema and "timestamp:" not in schema


def test_audit_reads_the_table_once(spark, sf0001):
    assert len(scans(q.audit_order_extract(spark, sf0001))) == 1


def test_top_keys_limit_before_shuffle(spark, sf0001):
    text = plan_text(q.heavy_keys(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_copies_removed_by_hash_aggregate(spark, sf0001):
    text = plan_text(q.change_log_daily_stats(spark, sf0001))
    assert "SortAggregate" not in text


def test_jobs_pin_utc_day_boundaries(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = {r["date"].hour for r in q.daily_order_stats(spark, sf0001).collect() if r["date"] is not None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == {0}


def test_command_line_lists_jobs():
    from changelake.__main__ import jobs
    names = jobs()
    assert {"daily_order_stats", "latest_orders", "ingest_change_stream", "refresh_daily_stats"} <= set(names)
