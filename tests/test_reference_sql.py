import os

import pytest

from changelake.plans import queries as q
from changelake.plans import workflows as w
from changelake.plans.reference_sql import REFERENCE_FILES, reference_sql
from tests.compare import assert_same

QUERIES = {
    "order_totals": q.order_totals,
    "daily_order_stats": q.daily_order_stats,
    "daily_stats_shared_orders": q.shared_orders_daily_stats,
    "constraint_violations": q.constraint_violations,
    "orphan_rows": q.orphan_rows,
    "item_subtotal_mismatch": q.item_subtotal_mismatch,
    "email_conflicts": q.email_conflicts,
    "consumer_lag": q.consumer_lag,
    "apply_retention": q.retained_messages,
    "dedupe_messages": q.deduped_messages,
    "redelivered_messages": q.redelivered,
    "route_topics": q.routed_topics,
    "heavy_keys": q.heavy_keys,
    "captured_events": q.captured_order_events,
    "decode_decimal": q.decode_decimal_amounts,
    "unknown_fields": q.unknown_fields,
    "change_counts_by_day": q.change_counts_by_day,
}


def test_every_reference_has_a_query():
    assert set(QUERIES) == set(REFERENCE_FILES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(QUERIES[name](spark, path), reference_sql()[name], path)


CHANGE_ROW_QUERIES = {
    "change_log_daily_stats": q.change_log_daily_stats,
    "latest_state": q.latest_orders,
    "state_as_of": q.orders_as_of,
    "current_state_daily_stats": q.current_state_daily_stats,
    "late_arrivals": q.late_order_arrivals,
    "dead_letters": q.order_dead_letters,
    "message_accounting": q.order_message_accounting,
    "order_version_history": q.order_version_history,
    "status_transitions": q.order_status_transitions,
    "customer_changes": q.customer_changes,
    "product_changes": q.product_changes,
    "order_item_changes": q.order_item_changes,
    "latest_customers": q.latest_customers,
    "customer_order_summary": q.customer_order_summary,
    "latest_product_stock": q.latest_product_stock,
    "order_line_facts": q.order_line_facts,
    "fulfilment_times": q.fulfilment_times,
    "reconcile_orders_with_source": q.orders_unlike_source,
    "daily_category_sales": w.daily_category_sales,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHANGE_ROW_QUERIES))
def test_change_row_query_matches_reference(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(CHANGE_ROW_QUERIES[name](spark, path), reference_sql()[name], path)


def test_audit_orders_matches_reference(spark, sf001):
    assert_same(w.audit_orders(spark, sf001), reference_sql()["audit_orders"], sf001)
