"""Queries without reference SQL, checked against plain-Python versions
that parse every message with the json module."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import os

import pyarrow.parquet as pq
import pytest

from changelake.plans import queries as q
from tests.compare import rows_of

CLOCK = dt.datetime(2026, 11, 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address", "created_at",
           "updated_at"]


def distinct_messages(folder, table, topic=None):
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen or (topic and r["topic"] != topic):
            continue
        seen.add(k)
        out.append(r)
    return out


def parse(value):
    if value is None:
        return None
    try:
        j = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return j if isinstance(j, dict) else None


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1] else None


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def string(v):
    return v if isinstance(v, str) else None


def amount_text(v):
    if v is None:
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    try:
        return float(Decimal(t))
    except InvalidOperation:
        return None


@pytest.fixture(scope="module")
def flat(sf001):
    return distinct_messages(sf001, "flat_events", "shopflat.shop.orders")


def test_reload_rows(spark, sf001, flat):
    want = []
    for m in flat:
        j = parse(m["value"])
        if j is None or as_int(j.get("order_id")) is None:
            continue
        want.append((as_int(j.get("order_id")), as_int(j.get("customer_id")), as_text(j.get("order_date")),
                     as_text(j.get("status")), amount_text(as_text(j.get("total_amount"))),
                     as_text(j.get("shipping_address")), as_text(j.get("created_at")), as_text(j.get("updated_at"))))
    got = q.flat_rows(spark, sf001).select(*COLUMNS).collect()
    assert rows_of(got) == rows_of(want)


def test_raw_landing(spark, sf001, flat):
    from changelake.operators import cdc
    from changelake.plans.pipelines import RAW_COLUMNS
    from changelake.plans.tables import messages
    from changelake.sources.messages import distinct_messages as dm
    from changelake.spec import ORDERS
    want = []
    for m in flat:
        j = parse(m["value"]) or {}
        want.append((as_int(j.get("order_id")), as_int(j.get("customer_id")),
                     *[as_text(j.get(c)) for c in ("order_date", "status", "total_amount", "shipping_address")],
                     m["timestamp"], m["topic"], m["partition"], m["offset"]))
    got = cdc.land_raw(dm(messages(spark, sf001, "flat_events", "shopflat.shop.orders")), ORDERS, RAW_COLUMNS)
    assert rows_of(got.collect()) == rows_of(want)


def iso(t):
    if t is None:
        return None
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def test_apply_defaults(spark, sf001, flat):
    want = []
    for m in flat:
        j = parse(m["value"])
        if j is None or as_int(j.get("order_id")) is None:
            continue
        status = as_text(j.get("status")) if "status" in j else "pending"
        created = iso(as_text(j.get("created_at"))) if "created_at" in j else CLOCK
        updated = iso(as_text(j.get("updated_at"))) if "updated_at" in j else CLOCK
        ordered = as_text(j.get("order_date")) if "order_date" in j else "2026-11-01T00:00:00.000000Z"
        want.append((as_int(j["order_id"]), as_int(j.get("customer_id")), ordered, status,
                     amount_text(as_text(j.get("total_amount"))), as_text(j.get("shipping_address")), created, updated))
    assert rows_of(q.flat_orders_with_defaults(spark, sf001).collect()) == rows_of(want)


@pytest.fixture(scope="module")
def envelopes(sf001):
    return distinct_messages(sf001, "change_events", "shopsrc.shop.orders")


def key_of(j):
    if j is None:
        return None
    for side in ("after", "before"):
        img = j.get(side)
        if isinstance(img, dict) and as_int(img.get("order_id")) is not None:
            return as_int(img["order_id"])
    return None


def test_unwrap(spark, sf001, envelopes):
    want = Counter()
    for m in envelopes:
        if m["value"] is None:
            want[(m["partition"], m["offset"], None)] += 1
            continue
        j = parse(m["value"])
        if key_of(j) is not None and j.get("op") in ("c", "u", "r"):
            want[(m["partition"], m["offset"], json.dumps(j.get("after"), sort_keys=True))] += 1
    got = Counter()
    for r in q.unwrap_order_envelopes(spark, sf001).collect():
        v = None if r["value"] is None else json.dumps(json.loads(r["value"]), sort_keys=True)
        got[(r["partition"], r["offset"], v)] += 1
    assert got == want


def test_envelope_fields(spark, sf001, envelopes):
    want = {}
    for m in envelopes:
        if m["value"] is None:
            continue
        j = parse(m["value"]) or {}
        after = j.get("after") if isinstance(j.get("after"), dict) else {}
        want[(m["partition"], m["offset"])] = (string(j.get("op")), as_int(j.get("ts_ms")),
                                                as_int(after.get("order_id")), string(after.get("status")),
                                                string(after.get("total_amount")))
    got = {(r["partition"], r["offset"]): (r["op"], r["ts_ms"], r["after"] and r["after"]["order_id"],
                                           r["after"] and r["after"]["status"],
                                           r["after"] and r["after"]["total_amount"])
           for r in q.decode_order_envelopes(spark, sf001).collect()}
    assert got == want


def test_approximate_distinct_within_five_percent(spark, sf001):
    exact = {(r["date"], r["status"]): r for r in q.change_log_daily_stats(spark, sf001).collect()}
    approx = {(r["date"], r["status"]): r for r in q.approx_daily_stats(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a["order_count"], a["total_revenue"]) == (e["order_count"], e["total_revenue"])
        assert abs(a["unique_customers"] - e["unique_customers"]) <= math.ceil(0.05 * e["unique_customers"])


def test_latency_quantiles_within_rank_tolerance(spark, sf001):
    delays = defaultdict(list)
    for m in distinct_messages(sf001, "change_events"):
        j = parse(m["value"])
        if j is None or as_int(j.get("ts_ms")) is None:
            continue
        ts = j["ts_ms"]
        day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date()
        stamp = m["timestamp"].astimezone(dt.timezone.utc) if m["timestamp"].tzinfo else m["timestamp"].replace(
            tzinfo=dt.timezone.utc)
        delays[(m["topic"], day)].append(((stamp - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1) - 1000 * ts) / 1000)
    got = {(r["topic"], r["day"]): r for r in q.delivery_latency(spark, sf001).collect()}
    assert got.keys() == delays.keys()
    for k, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[k]["messages"] == n
        for qv, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_snapshot_events_keep_every_row(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    ev = q.order_snapshot_events(spark, sf001)
    assert ev.count() == orders.count()
    assert ev.filter("before is not null or op != 'r' or ts_ms != 1793491200000").count() == 0
    assert rows_of(ev.select("after.*").collect()) == rows_of(orders.select(*COLUMNS).collect())


def test_open_delivery_errors(spark, sf001):
    from changelake.plans import workflows

    failed = defaultdict(list)
    for m in distinct_messages(sf001, "error_events"):
        headers = {h["key"].removeprefix("__connect.errors."): h["value"] for h in m["headers"] or []}
        place = [headers.get(k) for k in ("topic", "partition", "offset")]
        stamp = m["timestamp"].replace(tzinfo=None)
        if None in place or not place[1].isdigit() or not place[2].isdigit() or stamp < CLOCK - dt.timedelta(days=30):
            continue
        reason = headers.get("exception.class.name")
        failed[place[0].decode(), int(place[1]), int(place[2])].append((stamp, m["partition"], m["offset"], m["key"], reason and reason.decode()))
    good = defaultdict(int)
    for m in distinct_messages(sf001, "change_events"):
        if m["key"] is not None and (m["topic"], m["partition"], m["offset"]) not in failed:
            good[m["topic"], m["partition"], m["key"]] = max(m["offset"], good[m["topic"], m["partition"], m["key"]])
    want = []
    for (topic, part, offset), found in failed.items():
        found.sort(key=lambda f: f[:3])
        key, reason = found[-1][3:]
        want.append((topic, part, offset, len(found), found[0][0], found[-1][0], reason, key is not None and good.get((topic, part, key), -1) > offset))
    assert rows_of(workflows.open_delivery_errors(spark, sf001).collect()) == rows_of(want) and want
