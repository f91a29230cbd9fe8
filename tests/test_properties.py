"""Property tests on small, made-up message logs: the decoded state and the
message accounting agree with a plain-Python model of the same log."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.operators import analytics, cdc, state
from changelake.plans.queries import CHANGE_LOG_COLUMNS
from changelake.sources.messages import MESSAGE_SCHEMA, distinct_messages
from changelake.spec import ORDERS

TS = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
AMOUNTS = {"Jw8=": 99.99, "/gw=": -5.0, "AA==": 0.0, "12.50": None, None: None}

# one made-up event: (kind, key, status, amount text, copies at the same offset)
event = st.tuples(st.sampled_from(["c", "u", "d", "tomb", "junk", "resend"]), st.integers(1, 4),
                  st.sampled_from(["pending", "Shipped ", None]), st.sampled_from(sorted(AMOUNTS, key=str)),
                  st.integers(1, 2))


def build(events):
    """Messages on one partition with rising offsets, and the model's
    expectations: last change per key and the message kinds."""
    rows, offset, last_sent, model, kinds = [], 0, {}, {}, {"change": 0, "tombstone": 0, "dead_letter": 0}
    for kind, k, status, amount, copies in events:
        offset += 2
        key = json.dumps({"order_id": k}).encode()
        if kind == "resend" and k in last_sent:
            value = last_sent[k]
        elif kind in ("c", "u", "resend"):
            value = json.dumps({"before": None, "after": {"order_id": k, "customer_id": k * 10, "status": status,
                                                          "total_amount": amount}, "op": "u" if kind == "resend" else kind,
                                "ts_ms": 1788220800000 + offset}).encode()
        elif kind == "d":
            value = json.dumps({"before": {"order_id": k}, "after": None, "op": "d", "ts_ms": 1788220800000 + offset}).encode()
        elif kind == "tomb":
            value = None
        else:
            value = b'{"before":null,"after":{"order_id":'
        for _ in range(copies):
            rows.append((key, value, "shopsrc.shop.orders", 0, offset, TS))
        if value is None:
            kinds["tombstone"] += 1
        elif value.startswith(b'{"before":null,"after":{"order_id":') and not value.endswith(b"}"):
            kinds["dead_letter"] += 1
        else:
            kinds["change"] += 1
            j = json.loads(value)
            model[k] = (j["op"], (j["after"] or {}).get("status"))
            last_sent[k] = value
    live = {k: s for k, (op, s) in model.items() if op != "d"}
    return rows, live, kinds


@settings(max_examples=20, deadline=None)
@given(st.lists(event, min_size=1, max_size=25))
def test_latest_state_and_accounting_match_model(spark, events):
    rows, live, kinds = build(events)
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    changes = cdc.decode_changes(msgs, ORDERS, CHANGE_LOG_COLUMNS, with_processed_time=False)
    got = {r["order_id"]: r["status"] for r in state.latest_state(changes).collect()}
    assert got == live
    acc = analytics.message_accounting(cdc.classify_messages(distinct_messages(msgs), ORDERS)).collect()
    total = {"change": sum(r["change_rows"] for r in acc), "tombstone": sum(r["tombstones"] for r in acc),
             "dead_letter": sum(r["dead_letters"] for r in acc)}
    assert total == kinds
