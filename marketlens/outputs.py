"""Output columns of every named job, as Spark DDL.

This is the published shape of each result: downstream reports and exports rely
on these names, types and orders.
"""

from __future__ import annotations

OUTPUT_DDL: dict[str, str] = {
    # Staging
    "stg_customers": "customer_id string, customer_zip_code_prefix bigint, customer_city string, customer_state string",
    "stg_geolocation": ("zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
                        "geolocation_city string, geolocation_state string"),
    "stg_order_items": ("order_id string, order_item_id bigint, product_id string, seller_id string, "
                        "shipping_limit_date timestamp_ntz, price double, freight_value double"),
    "stg_order_payments": ("order_id string, payment_sequential bigint, payment_type string, "
                           "payment_installments bigint, payment_value double"),
    "stg_order_reviews": ("review_id string, order_id string, review_score bigint, "
                          "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"),
    "stg_orders": ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                   "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
                   "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"),
    "stg_products": ("product_id string, product_category_name string, product_weight_g double, "
                     "product_length_cm double, product_height_cm double, product_width_cm double"),
    "stg_sellers": "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    "stg_category_translation": "product_category_name string, product_category_name_english string",
    # Intermediate
    "order_date_bounds": "start_date timestamp_ntz, end_date timestamp_ntz",
    "order_review_latest": "order_id string, review_score bigint",
    # Marts
    "fact_sales": ("order_id string, seller_id string, product_id string, customer_id string, price double, "
                   "freight_value double, order_purchase_date_key int, total_cost double"),
    "fact_seller_month": "seller_id string, month_index int, revenue double",
    "seller_months_active": "seller_id string, months_active bigint",
    "seller_revenue_trend": "seller_id string, n bigint, mean_revenue double, slope double, revenue_risk_score double",
    "dim_seller": ("seller_id string, seller_city string, seller_state string, seller_zip_code_prefix bigint, "
                   "months_active bigint, revenue_risk_score double"),
    "dim_product": ("product_id string, product_category_name_english string, product_weight_g double, "
                    "product_length_cm double, product_height_cm double, product_width_cm double"),
    "dim_customer": "customer_id string, customer_city string, customer_state string, customer_zip_code_prefix bigint",
    "dim_order": ("order_id string, order_status string, order_approved_at timestamp_ntz, "
                  "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                  "order_estimated_delivery_date timestamp_ntz, review_score bigint"),
    "dim_payments": ("order_id string, payment_type string, payment_installments bigint, payment_value double, "
                     "payment_methods_count bigint"),
    "dim_date": "date_key int, month_name string, full_date date, year int, quarter int, month int, month_index int",
    "dim_geolocation": ("zip_code_prefix bigint, geolocation_city string, geolocation_state string, "
                        "geolocation_lat double, geolocation_lng double"),
    # Reports
    "at_risk_sellers": ("rank int, seller_id string, seller_city string, seller_state string, months_active bigint, "
                        "revenue_risk_score double, scored_sellers bigint"),
}


OUTPUT_DDL.update({
    "monthly_activity": "month_index int, active_sellers bigint, revenue double",
    "decline_driver_shift": ("seller_id string, revenue_risk_score double, early_orders bigint, "
                             "early_late_rate double, early_review_score double, recent_orders bigint, "
                             "recent_late_rate double, recent_review_score double"),
    "late_delivery_by_route": ("seller_state string, customer_state string, delivered_orders bigint, "
                               "late_orders bigint, late_rate double"),
    "category_revenue_trend": ("category string, months_active bigint, n bigint, mean_revenue double, slope double, "
                               "revenue_risk_score double"),
    "seller_cohort_retention": ("cohort_month int, months_since_first int, active_sellers bigint, cohort_size bigint, "
                                "retention double"),
    "bi_report_measures": ("year int, month int, orders bigint, items bigint, revenue double, freight_share double, "
                           "avg_order_value double, active_sellers bigint, paid_value double, "
                           "late_delivery_rate double, avg_review_score double"),
    "decline_driver_effects": "driver string, sellers bigint, correlation double, effect double",
    "late_order_causes": ("seller_id string, revenue_risk_score double, late_orders bigint, "
                          "late_after_late_handover bigint, late_after_timely_handover bigint, "
                          "late_handover_unknown bigint, late_handover_rate double"),
    "decline_drivers": ("seller_id string, revenue_risk_score double, orders bigint, delivered_orders bigint, "
                        "late_rate double, never_shipped_rate double, never_delivered_rate double, "
                        "avg_review_score double"),
    "seller_scorecard": ("seller_id string, seller_state string, months_active bigint, revenue_risk_score double, "
                         "late_rate double, avg_review_score double, geolocation_lat double, geolocation_lng double, "
                         "risk_rank int"),
    "reconcile_payments": ("order_id string, items_total double, paid_total double, difference double, "
                           "status string"),
    "sales_by_category_month": ("category string, year int, month int, items bigint, orders bigint, revenue double, "
                                "freight double, avg_price double"),
    "top_categories_by_revenue": "rank int, category string, revenue double, items bigint",
    "sales_by_customer_state": ("customer_state string, items bigint, orders bigint, customers bigint, "
                                "revenue double, avg_order_value double"),
    "sales_calendar_rollup": ("level string, year int, quarter int, month int, items bigint, orders bigint, "
                              "revenue double"),
    "payment_mix_by_month": ("year int, month int, payment_type string, orders bigint, payment_value double, "
                             "avg_installments double"),
    "review_score_by_category": "category string, orders bigint, reviewed_orders bigint, avg_review_score double",
    "delivery_performance_by_state": ("customer_state string, delivered_orders bigint, avg_delivery_days double, "
                                      "late_orders bigint, late_rate double"),
    "approx_delivery_days_quantiles": ("customer_state string, delivered_orders bigint, p50_days double, "
                                       "p90_days double"),
    "undelivered_orders": "order_id string, order_status string, order_delivered_carrier_date timestamp_ntz",
    "carrier_bypassed_orders": ("order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                                "order_delivered_customer_date timestamp_ntz"),
    "missing_dates_by_status": "order_status string, orders bigint, missing_carrier bigint, missing_delivery bigint",
    "heavily_split_payments": ("order_id string, payment_sequential bigint, payment_type string, "
                               "payment_installments bigint, payment_value double"),
    "uncategorised_products": ("product_id string, product_category_name string, product_name_lenght double, "
                               "product_description_lenght double, product_photos_qty double, "
                               "product_weight_g double, product_length_cm double, product_height_cm double, "
                               "product_width_cm double"),
    "untranslated_categories": "product_category_name string, products bigint",
    "sellers_without_geolocation": ("seller_id string, seller_zip_code_prefix bigint, seller_city string, "
                                    "seller_state string"),
    "orders_without_payment": "order_id string, order_status string, items bigint, items_total double",
    "duplicate_review_rows": ("review_id string, order_id string, review_score bigint, review_comment_title string, "
                              "review_comment_message string, review_creation_date string, "
                              "review_answer_timestamp string"),
    "order_status_counts": "order_status string, orders bigint",
    "review_score_counts": "review_score bigint, reviews bigint",
    "payment_type_counts": "payment_type string, payments bigint, orders bigint, payment_value double",
    "check_unique_keys": "model string, column_name string, key_value string, occurrences bigint",
    "check_not_null": "model string, column_name string, null_rows bigint",
    "check_relationships": ("child string, column_name string, parent string, parent_column string, "
                            "severity string, orphan_rows bigint"),
    "check_delivery_after_purchase": ("order_id string, order_purchase_timestamp timestamp_ntz, "
                                      "order_delivered_customer_date timestamp_ntz"),
    "check_months_active_positive": "seller_id string, months_active bigint",
    "check_non_negative_amounts": "source_table string, id string, price double, freight_value double",
    "quality_report": ("model string, check_name string, column_name string, target string, severity string, "
                       "failures bigint, status string"),
    "table_info": ("table_name string, row_count bigint, column_count int, ordinal int, column_name string, "
                   "data_type string"),
    "null_counts": "table_name string, column_name string, nulls bigint, row_count bigint",
    "null_fractions": "table_name string, column_name string, null_fraction double, mostly_empty boolean",
    "describe_raw_tables": ("table_name string, column_name string, count bigint, nulls bigint, mean double, "
                            "stddev double, min double, p25 double, p50 double, p75 double, max double"),
    "key_uniqueness": "table_name string, key_columns string, repeated_keys bigint, is_unique boolean",
    "profile_columns": ("table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint, "
                        "zeros bigint, negatives bigint, min_value string, max_value string, min_length int, "
                        "max_length int, top_value string, top_count bigint"),
    "approx_column_profile": ("table_name string, column_name string, rows bigint, nulls bigint, "
                              "distinct_estimate bigint, approx_median double"),
    "check_sources": "table_name string, present boolean, readable boolean",
    "load_raw_tables": "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint",
    "resume_raw_load": "table_name string, action string, rows bigint",
    "build_marts": "mart string, rows bigint",
    "publish_reports": "report string, rows bigint",
    "update_marts": "mart string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint",
    "export_marts_csv": "mart string, rows_written bigint",
    "write_profile_once": "table_name string, column_name string, written boolean",
    "stream_order_items_staging": ("order_id string, order_item_id bigint, product_id string, seller_id string, "
                                   "shipping_limit_date timestamp_ntz, price double, freight_value double"),
    "stream_seller_month_revenue": "seller_id string, month_index int, revenue double",
    "stream_revenue_any_order": "seller_id string, month_index int, revenue double",
    "version_marts": "version int, mart string, rows bigint, current boolean",
    "seller_decline_start": ("seller_id string, revenue_risk_score double, decline_start int, mean_before double, "
                             "mean_after double, explained double"),
    "city_spellings": "state string, city string, rows bigint, standard_city string",
    "discover_column_links": ("child_table string, child_column string, parent_table string, parent_column string, "
                              "child_values bigint, matched_values bigint, orphan_rows bigint, parent_unique boolean"),
    "seller_trend_history": ("seller_id string, as_of_month int, n bigint, mean_revenue double, "
                             "revenue_risk_score double"),
    "buyers_any_period": ("first_month int, last_month int, orders bigint, buyers bigint, "
                          "median_order_value double"),
    "seller_trend_net_of_market": "seller_id string, revenue_risk_score double, net_trend double",
    "nearest_sellers": "zip_code_prefix bigint, rank int, seller_id string, km double, revenue_risk_score double",
    "late_rate_for_distance": ("seller_id string, revenue_risk_score double, deliveries bigint, avg_km double, "
                               "late_rate double, expected_late_rate double"),
})


def output_columns(name: str) -> list[tuple[str, str]]:
    """``(column, type)`` pairs of a job's result."""
    cols = []
    for part in OUTPUT_DDL[name].split(","):
        col, typ = part.strip().split(" ", 1)
        cols.append((col, typ.strip()))
    return cols
