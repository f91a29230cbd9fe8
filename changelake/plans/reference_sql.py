"""DuckDB statements that state what some queries return, computed from the
base tables by another engine.  Tests run them over the same Parquet
tables, registered as views under their table names, and compare."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# query name -> file holding the statement that computes its result
REFERENCE_FILES = {
    "order_totals": "order_totals.sql",
    "daily_order_stats": "extract_daily_stats.sql",
    "daily_stats_shared_orders": "shared_orders_daily_stats.sql",
    "constraint_violations": "constraint_breaches.sql",
    "orphan_rows": "orphan_foreign_keys.sql",
    "item_subtotal_mismatch": "subtotal_mismatches.sql",
    "email_conflicts": "shared_emails.sql",
    "consumer_lag": "consumer_lag.sql",
    "apply_retention": "retained_messages.sql",
    "dedupe_messages": "first_deliveries.sql",
    "redelivered_messages": "redelivered_groups.sql",
    "route_topics": "routed_messages.sql",
    "heavy_keys": "top_message_keys.sql",
    "captured_events": "key_mentions.sql",
    "decode_decimal": "base64_amounts.sql",
    "unknown_fields": "undeclared_fields.sql",
    "change_counts_by_day": "change_counts.sql",
}

# Statements over ``change_rows``, the decoded orders change log (order_change_rows.sql).
CHANGE_ROW_FILES = {
    "change_log_daily_stats": "change_log_daily_stats.sql",
    "refresh_daily_stats": "change_log_daily_stats.sql",
    "stream_daily_stats": "change_log_daily_stats.sql",
    "refresh_changed_days": "change_log_daily_stats.sql",
    "latest_state": "live_orders.sql",
    "stream_latest_state": "live_orders.sql",
    "state_as_of": "orders_as_of.sql",
    "current_state_daily_stats": "live_orders_daily_stats.sql",
    "late_arrivals": "late_rows_by_arrival.sql",
    "audit_orders": "change_log_quality_report.sql",
    "dead_letters": "order_dead_letters.sql",
    "message_accounting": "order_partition_accounting.sql",
    "order_version_history": "order_versions.sql",
    "status_transitions": "status_transition_counts.sql",
}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


# Statements over the change rows of another table: name -> (rows file, view name, body file or None).
TABLE_ROW_FILES = {
    "customer_changes": ("customer_change_rows.sql", "customer_change_rows", None),
    "product_changes": ("product_change_rows.sql", "product_change_rows", None),
    "order_item_changes": ("order_item_change_rows.sql", "order_item_change_rows", None),
    "latest_customers": ("customer_change_rows.sql", "customer_change_rows", "live_customers.sql"),
    "latest_product_stock": ("product_change_rows.sql", "product_change_rows", "product_stock.sql"),
}


# Statements over several of these views: name -> (views in the order in which they build on each other, body file).
VIEWS = {
    "change_rows": "order_change_rows.sql",
    "live_orders": "live_orders.sql",
    "order_versions": "order_versions.sql",
    "customer_change_rows": "customer_change_rows.sql",
    "live_customers": "live_customers.sql",
    "product_change_rows": "product_change_rows.sql",
    "order_item_change_rows": "order_item_change_rows.sql",
    "live_lines": "live_lines.sql",
    "order_line_facts": "order_line_facts.sql",
}
_LINES = ("change_rows", "live_orders", "product_change_rows", "order_item_change_rows", "live_lines")
VIEW_FILES = {
    "customer_order_summary": (("change_rows", "live_orders", "customer_change_rows", "live_customers"), "customer_order_summary.sql"),
    "order_line_facts": (_LINES, "order_line_facts.sql"),
    "daily_category_sales": ((*_LINES, "order_line_facts"), "category_sales.sql"),
    "reconcile_orders_with_source": (("change_rows", "live_orders"), "orders_unlike_source.sql"),
    "fulfilment_times": (("change_rows", "order_versions"), "fulfilment_times.sql"),
}


def reference_sql() -> dict[str, str]:
    out = {name: (SQL_DIR / f).read_text() for name, f in REFERENCE_FILES.items()}
    rows = _strip_comments((SQL_DIR / "order_change_rows.sql").read_text())
    for name, f in CHANGE_ROW_FILES.items():
        body = _strip_comments((SQL_DIR / f).read_text()).strip()
        if body[:4].upper() == "WITH":
            out[name] = f"WITH change_rows AS (\n{rows}\n),\n{body[4:].lstrip()}"
        else:
            out[name] = f"WITH change_rows AS (\n{rows}\n)\n{body}"
    for name, (rows_file, view, body_file) in TABLE_ROW_FILES.items():
        rows = _strip_comments((SQL_DIR / rows_file).read_text())
        if body_file is None:
            out[name] = rows
        else:
            out[name] = f"WITH {view} AS (\n{rows}\n)\n{_strip_comments((SQL_DIR / body_file).read_text())}"
    for name, (needed, f) in VIEW_FILES.items():
        views = ",\n".join(f"{v} AS (\n{_strip_comments((SQL_DIR / VIEWS[v]).read_text())}\n)" for v in needed)
        body = _strip_comments((SQL_DIR / f).read_text()).strip()
        out[name] = f"WITH {views}" + (f",\n{body[4:].lstrip()}" if body[:4].upper() == "WITH" else f"\n{body}")
    return out
