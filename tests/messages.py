"""Hand-written envelope messages covering the decoder's edge cases.

All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from changelake.sources.messages import MESSAGE_SCHEMA

DAY_US = 1704067200000000  # 2024-01-01T00:00:00Z in microseconds
TOPIC = "shopsrc.shop.orders"


def image(order_id, customer_id, status, amount_b64, t_us=DAY_US + 3_600_000_000):
    return {"order_id": order_id, "customer_id": customer_id, "order_date": t_us, "status": status,
            "total_amount": amount_b64, "shipping_address": "1 Test Road", "created_at": t_us, "updated_at": t_us}


def envelope(op, after, before=None, ts_ms=1704070800000, **extra):
    d = {"before": before, "after": after, "op": op, "ts_ms": ts_ms}
    d.update(extra)
    return json.dumps(d).encode()


def edge_case_messages():
    """Eight messages on one partition: 5 change rows, 1 tombstone and 2
    dead letters.  10.00 is 'A+g=', 30.00 is 'C7g='."""
    def key(i):
        return json.dumps({"order_id": i}).encode()

    ts = dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc)
    vals = [
        (key(1), envelope("r", image(1, 1, "pending", "A+g=")), 0),
        (key(2), envelope("c", image(2, 1, "pending", "C7g=")), 1),
        (key(3), envelope("c", image(3, 2, "pending", None)), 2),
        (key(1), envelope("u", image(1, 1, "shipped", "A+g="), source={"table": "orders"}), 3),
        (key(2), envelope("d", None, before={"order_id": 2}), 4),
        (key(2), None, 5),
        (key(4), b"{oops", 6),
        (key(4), json.dumps({"order_id": 4, "status": "pending"}).encode(), 7),
    ]
    return [(k, v, TOPIC, 0, o, ts) for k, v, o in vals]


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
