"""Every job returns the columns and types it publishes."""

import os

import pytest

from marketlens.plans import intake, jobs
from marketlens.streaming import jobs as streams

# Published output schema of each job: column names and Spark types, in order.
SCHEMAS = {
    "customer_rfm_scores": "customer_unique_id string, recency_days int, order_count bigint, customer_lifetime_value decimal(22,2), recency_score int, frequency_score int, value_score int",
    "delivery_time_forecast": "order_id string, delivery_days bigint, predicted_days double",
    "freight_share_by_state": "customer_state string, orders bigint, revenue decimal(22,2), freight_value decimal(22,2), freight_share decimal(12,4)",
    "geolocation_coverage": "zip_prefix int, customers bigint, sellers bigint, points_inside bigint, points_outside bigint",
    "daily_order_backlog": "day date, stage string, open_orders bigint, overdue_orders bigint",
    "late_delivery_causes": "order_month date, responsible string, late_orders bigint, average_days_late decimal(12,2), average_review_score decimal(12,2)",
    "order_payment_audit": "order_id string, order_status string, order_total decimal(22,2), paid decimal(22,2), difference decimal(23,2), finding string",
    "payment_installments_by_category": "category_name string, orders bigint, payment_rows bigint, average_installments decimal(12,2), credit_card_share decimal(12,4)",
    "products_bought_together": "product_a string, product_b string, orders_together bigint, orders_a bigint, orders_b bigint, lift double",
    "review_words": "word string, reviews bigint, negative_reviews bigint, negative_rate decimal(12,4)",
    "seller_delivery_scorecard": "seller_id string, delivered_orders bigint, delayed_orders bigint, delayed_rate decimal(12,4), average_review_score decimal(12,2), service_rank int",
    "shipping_lanes": "seller_state string, customer_state string, items bigint, located_items bigint, average_distance_km double, average_freight decimal(12,2), average_delivery_days decimal(12,2)",
    "warehouse_quarantine_load": "table_name string, rows_in bigint, repeats_removed bigint, rows_quarantined bigint, rows_published bigint",
    "approx_customers_by_state": "customer_state string, revenue decimal(22,2), customers_estimate double, orders_estimate double",
    "approx_monthly_customers": "order_month date, revenue decimal(22,2), customers_estimate double, orders_estimate double",
    "assign_geolocation_ids": "geolocation_id bigint, geolocation_zip_code_prefix int, geolocation_lat decimal(10,7), geolocation_lng decimal(10,7), geolocation_city string, geolocation_state string",
    "backfill_categories": "product_category_name string, product_category_name_english string",
    "basket_size_by_month": "order_month date, average_basket_size decimal(12,2), average_distinct_products decimal(12,2)",
    "best_worst_products": "segment string, rank int, product_id string, category_name string, units_sold bigint, orders bigint, revenue decimal(22,2), average_price decimal(12,2)",
    "category_margin_proxy": "category_name string, revenue decimal(22,2), freight_value decimal(22,2), margin_proxy decimal(23,2), margin_proxy_rate decimal(12,4)",
    "check_domain_rules": "rule string, violations bigint",
    "check_foreign_keys": "rule string, violations bigint",
    "check_new_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, is_valid boolean",
    "check_primary_keys": "rule string, violations bigint",
    "cohort_retention": "cohort_month date, month_number int, cohort_customers bigint, active_customers bigint, retention_rate decimal(12,4)",
    "customer_first_month": "customer_unique_id string, cohort_month string",
    "customer_metrics": "customer_unique_id string, first_order_at timestamp_ntz, last_order_at timestamp_ntz, order_count bigint, customer_lifetime_value decimal(22,2), average_order_value decimal(12,2), average_basket_size decimal(12,2)",
    "dashboard_data_build": "period_start date, period_end date, currency string, orders bigint, items bigint, payments bigint",
    "dashboard_slice_refresh": "orders bigint, revenue decimal(22,2), freight decimal(22,2), aov decimal(22,4), customers bigint, retention decimal(12,4), avg_delivery decimal(12,4), delayed_rate decimal(12,4), avg_review decimal(12,4), negative_rate decimal(12,4), basket_size decimal(12,4)",
    "dedup_by_primary_key": "table_name string, rows_in bigint, rows_out bigint, conflicting_keys bigint",
    "delivery_by_state": "customer_state string, delivered_orders bigint, average_delivery_days decimal(12,2), delayed_orders bigint, delayed_rate decimal(12,4)",
    "delivery_vs_review": "delivery_bucket string, reviewed_orders bigint, average_review_score decimal(12,2), negative_reviews bigint",
    "dq_date_anomalies": "approved_before_purchase bigint, carrier_before_purchase bigint, delivered_before_purchase bigint, delayed_orders bigint",
    "dq_duplicate_keys": "check_name string, duplicated_keys bigint",
    "dq_invalid_amounts": "check_name string, invalid_rows bigint",
    "dq_missing_values": "check_name string, missing_rows bigint",
    "dq_orphans": "check_name string, orphan_rows bigint",
    "dq_untranslated_categories": "product_category_name string, products_count bigint",
    "ensure_unknown_category": "product_category_name string, product_category_name_english string",
    "export_mart": "dataset string, row_count bigint",
    "fill_blank_categories": "product_id string, product_category_name string, product_name_length int, product_description_length int, product_photos_qty int, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int",
    "installment_profile": "payment_installments int, payment_rows bigint, orders bigint, payment_value decimal(22,2), average_payment_value decimal(12,2)",
    "kpi_path_comparison": "metric string, sql_value decimal(22,4), mart_value decimal(22,4), difference decimal(22,4)",
    "kpi_summary": "revenue decimal(22,2), orders bigint, average_order_value decimal(22,2), customers bigint, repeat_customers bigint, customer_retention_rate decimal(12,4), average_delivery_time_days decimal(12,2), average_review_score decimal(12,2)",
    "load_csv_by_name": "table_name string, row_count bigint, matches boolean",
    "load_csv_typed": "table_name string, row_count bigint, matches boolean",
    "mart_calendar": "month_idx int, month string, period_start date, period_end date",
    "mart_dictionaries": "dimension string, idx int, value string",
    "mart_encode": "order_idx bigint, month_idx int, state_idx int, customer_idx bigint, revenue decimal(22,2), freight decimal(22,2), item_count bigint, delivery_days decimal(12,4), delayed int, review_score decimal(12,4)",
    "mart_items": "order_id string, category string, seller_id string, price decimal(12,2), freight decimal(12,2)",
    "mart_orders": "order_id string, purchased_at timestamp_ntz, month string, state string, customer_unique_id string, revenue decimal(22,2), freight decimal(22,2), item_count bigint, delivery_days decimal(12,4), delayed int, review_score decimal(12,4)",
    "mart_payments": "order_id string, month string, payment_type string, installments int, payment_value decimal(12,2)",
    "mart_sellers": "seller_idx int, id string, state string, city string",
    "monthly_revenue_trend": "order_month date, orders bigint, revenue decimal(22,2), average_order_value decimal(12,2), previous_month_revenue decimal(22,2), next_month_revenue decimal(22,2), revenue_mom_change decimal(23,2), revenue_trend string",
    "monthly_sales": "order_month date, orders bigint, customers bigint, revenue decimal(22,2), average_order_value decimal(12,2), average_basket_size decimal(12,2)",
    "negative_review_reasons": "possible_reason string, negative_orders bigint, average_review_score decimal(12,2)",
    "new_order_intake": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    "order_items_enriched": "order_id string, order_item_id int, order_status string, order_purchase_timestamp timestamp_ntz, order_month date, customer_unique_id string, customer_state string, customer_city string, product_id string, category_name string, seller_id string, seller_state string, seller_city string, price decimal(12,2), freight_value decimal(12,2), is_commercial_order boolean",
    "order_summary": "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_month date, customer_unique_id string, customer_state string, items_count bigint, distinct_products bigint, revenue decimal(22,2), freight_value decimal(22,2), payment_value decimal(22,2), max_installments int, avg_review_score decimal(4,2), min_review_score int, delivery_days bigint, is_delayed boolean, is_commercial_order boolean",
    "orders_stream_intake": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    "payment_type_mix": "payment_type string, payment_rows bigint, orders bigint, payment_value decimal(22,2), payment_value_share decimal(12,4), payment_rank int",
    "publish_tables": "name string, row_count bigint",
    "repeat_customer_summary": "customers bigint, repeat_customers bigint, repeat_customer_rate decimal(12,4), average_clv decimal(22,2), max_clv decimal(22,2)",
    "report_suite_run": "report_name string, row_count bigint",
    "revenue_by_category": "category_name string, orders bigint, units_sold bigint, revenue decimal(22,2), average_product_price decimal(12,2), revenue_rank int",
    "revenue_by_state": "customer_state string, orders bigint, customers bigint, revenue decimal(22,2), average_order_value decimal(22,2), state_rank int",
    "revenue_reconciliation": "source string, revenue decimal(22,2), agrees boolean",
    "review_by_category": "category_name string, reviewed_orders bigint, average_review_score decimal(12,2), negative_reviews bigint",
    "review_link_clusters": "cluster_id string, orders bigint, reviews bigint",
    "slice_cohort_matrix": "cohort_month string, cohort_size bigint, m0 decimal(12,4), m1 decimal(12,4), m2 decimal(12,4), m3 decimal(12,4), m4 decimal(12,4), m5 decimal(12,4), m6 decimal(12,4), m7 decimal(12,4), m8 decimal(12,4)",
    "slice_delivery_scores": "bucket string, avg_review decimal(12,4), orders bigint",
    "slice_items": "order_id string, category string, seller_id string, price decimal(12,2), freight decimal(12,2)",
    "slice_kpis": "orders bigint, revenue decimal(22,2), freight decimal(22,2), aov decimal(22,4), customers bigint, retention decimal(12,4), avg_delivery decimal(12,4), delayed_rate decimal(12,4), avg_review decimal(12,4), negative_rate decimal(12,4), basket_size decimal(12,4)",
    "slice_monthly": "month string, revenue decimal(22,2), orders bigint",
    "slice_orders": "order_id string, purchased_at timestamp_ntz, month string, state string, customer_unique_id string, revenue decimal(22,2), freight decimal(22,2), item_count bigint, delivery_days decimal(12,4), delayed int, review_score decimal(12,4)",
    "slice_payment_mix": "payment_type string, payment_value decimal(22,2), share decimal(12,4)",
    "slice_top_categories": "category string, revenue decimal(22,2)",
    "slice_top_sellers": "seller_id string, state string, city string, revenue decimal(22,2), orders bigint",
    "slice_top_states": "state string, revenue decimal(22,2)",
    "stream_monthly_sales": "order_month date, orders bigint, customers bigint, revenue decimal(22,2), average_order_value decimal(12,2), average_basket_size decimal(12,2)",
    "stream_negative_review_alerts": "review_id string, order_id string, review_score int, possible_reason string",
    "stream_quality_counters": "check_name string, violations bigint",
    "top_customers": "customer_unique_id string, order_count bigint, customer_lifetime_value decimal(22,2), average_order_value decimal(12,2), average_basket_size decimal(12,2), clv_rank int",
    "top_sellers": "seller_id string, seller_state string, seller_city string, orders bigint, units_sold bigint, revenue decimal(22,2), seller_rank int",
    "warehouse_full_load": "name string, row_count bigint",
}

# Jobs checked elsewhere: the full load refuses these tables by design, and the
# CSV round trips need stand-in files.
SKIP = {"warehouse_full_load", "load_csv_typed", "load_csv_by_name"}


def _job(name):
    if hasattr(jobs, f"{name}_job"):
        return getattr(jobs, f"{name}_job")
    for module in (jobs, intake, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(set(SCHEMAS) - SKIP))
def test_output_schema(spark, data_dir, name):
    df = _job(name)(spark, os.path.join(data_dir, "sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
