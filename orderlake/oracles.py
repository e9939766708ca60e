"""Reference SQL (DuckDB dialect) stating what some queries return, read from the .sql files
kept beside each query's code. Tests run it over the same tables and compare."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SQL_FILES = {
    "daily_gross_revenue": "plans/daily_gross_revenue.sql",
    "daily_gross_revenue_corrected": "plans/daily_gross_revenue_corrected.sql",
    "sales_by_product": "plans/sales_by_product.sql",
    "normalize_dates": "functions/normalize_dates.sql",
    "normalize_currency": "functions/normalize_currency.sql",
    "order_quarantine": "operators/order_quarantine.sql",
    "order_quarantine_corrected": "operators/order_quarantine_corrected.sql",
    "detail_quarantine_corrected": "operators/detail_quarantine_corrected.sql",
    "amount_overflow_audit": "operators/amount_overflow_audit.sql",
    "order_fanout": "operators/order_fanout.sql",
    "product_label_collisions": "operators/product_label_collisions.sql",
    "late_arrival_audit": "operators/late_arrival_audit.sql",
    "date_format_profile": "operators/date_format_profile.sql",
    "unparseable_dates": "operators/unparseable_dates.sql",
    "lake_dedup": "operators/lake_dedup.sql",
    "lake_as_of": "operators/lake_as_of.sql",
    "buyer_revenue": "operators/buyer_revenue.sql",
    "payment_mix_by_day": "operators/payment_mix_by_day.sql",
    "currency_mix_by_day": "operators/currency_mix_by_day.sql",
    "top_products_by_units": "operators/top_products_by_units.sql",
    "reject_rate_by_load_date": "operators/reject_rate_by_load_date.sql",
    "user_latest_address": "operators/user_latest_address.sql",
    "duplicate_emails": "operators/duplicate_emails.sql",
    "daily_units_by_category": "operators/daily_units_by_category.sql",
    "hot_key_profile": "operators/hot_key_profile.sql",
    "orphan_reference_audit": "operators/orphan_reference_audit.sql",
    "duplicate_load_audit": "operators/duplicate_load_audit.sql",
    "filter_incomplete": "operators/filter_incomplete.sql",
    "drop_incomplete": "operators/drop_incomplete.sql",
    "empty_to_null": "functions/empty_to_null.sql",
    "stamp_run_date": "functions/stamp_run_date.sql",
    "join_rejects_details": "operators/join_rejects_details.sql",
    "join_orders_details": "operators/join_orders_details.sql",
    "join_product": "operators/join_product.sql",
    "join_inventory": "operators/join_inventory.sql",
    "user_dimension_upsert": "operators/user_dimension_upsert.sql",
    "table_preview": "sources/table_preview.sql",
    "assign_surrogate_ids": "sources/assign_surrogate_ids.sql",
    "high_water_mark": "sources/high_water_mark.sql",
    "null_audit": "operators/null_audit.sql",
    "constraint_violations": "operators/constraint_violations.sql",
    "lake_partition_summary": "operators/lake_partition_summary.sql",
    "profile_diff": "plans/profile_diff.sql",
    "report_validation": "plans/report_validation.sql",
    "lake_inspection": "sources/lake_inspection.sql",
    "late_order_report_impact": "operators/late_report_impact.sql",
    "report_refresh_after_load": "plans/report_refresh_after_load.sql",
    "order_amounts_by_date": "plans/order_amounts_by_date.sql",
    "streaming_late_orders": "streaming/late_orders.sql",
    "streaming_quarantine": "operators/order_quarantine_corrected.sql",
    "report_dropouts": "operators/report_dropouts.sql",
    "ingest_blind_spots": "operators/ingest_blind_spots.sql",
    "buyer_retention_by_month": "operators/buyer_retention.sql",
}


def reference_sql(name: str) -> str:
    return (_HERE / SQL_FILES[name]).read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in SQL_FILES}
