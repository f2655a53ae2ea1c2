"""Every job against its reference SQL (DuckDB over the same Parquet tables),
on the regular tables and on the small tables with NULLs, repeats and odd keys."""

import pytest

from helpers import assert_same
from larder.plans import cleaning, daily_load, documents, extracts, files, incremental, overview, products, quality, reports, transforms, warehouse

CASES = [
    (transforms.monthly_orders, transforms.MONTHLY_ORDER_TOTALS_SQL),
    (transforms.normalize_zscore_prices, transforms.UNIT_PRICE_ZSCORES_SQL),
    (transforms.split_shipping_address, transforms.ADDRESS_PARTS_SQL),
    (transforms.merge_name_columns, transforms.FULL_NAMES_SQL),
    (transforms.encode_product_categories, transforms.CATEGORY_CODES_SQL),
    (transforms.status_pivot_by_month, transforms.STATUS_AMOUNTS_BY_MONTH_SQL),
    (transforms.unpivot_event_metadata, transforms.EVENT_METADATA_LONG_SQL),
    (transforms.parse_registration_dates, transforms.REGISTRATION_DATES_SQL),
    (transforms.latest_order_versions, transforms.LATEST_ORDER_VERSIONS_SQL),
    (files.sales_file_scan, files.SALES_FILE_ROWS_SQL),
    (files.dated_file_scan, files.DATED_SALES_FILE_ROWS_SQL),
    (files.latest_files_scan, files.LATEST_SALES_FILES_ROWS_SQL),
    (files.file_inventory, files.FILE_INVENTORY_SQL),
    (files.csv_file_audit, files.CSV_FILE_AUDIT_SQL),
    (files.landing_watermark_filter, files.LANDING_ROWS_AFTER_MARK_SQL),
    (cleaning.clean_customers, cleaning.CLEANED_CUSTOMERS_SQL),
    (cleaning.normalize_customer_records, cleaning.NORMALIZED_CUSTOMERS_SQL),
    (cleaning.clean_products, cleaning.CLEANED_PRODUCTS_SQL),
    (cleaning.clean_orders, cleaning.CLEANED_ORDERS_SQL),
    (cleaning.clean_sales, cleaning.CLEANED_SALES_SQL),
    (cleaning.order_amount_outliers_iqr, cleaning.ORDERS_WITHIN_IQR_FENCES_SQL),
    (cleaning.order_amount_outliers_zscore, cleaning.ORDERS_WITHIN_ZSCORE_SQL),
    (cleaning.fill_event_country, cleaning.EVENT_COUNTRY_FILLS_SQL),
    (cleaning.interpolate_forecast_humidity, cleaning.INTERPOLATED_HUMIDITY_SQL),
    (quality.multilevel_validation, quality.MULTILEVEL_VALIDATION_SQL),
    (quality.weighted_quality_score, quality.WEIGHTED_QUALITY_SQL),
    (quality.customer_error_repair, quality.CUSTOMER_REPAIR_SQL),
    (quality.validate_order_dates, quality.ORDER_DATE_FLAGS_SQL),
    (quality.validate_orders_split, quality.ORDER_VALIDITY_SQL),
    (quality.format_consistency, quality.FORMAT_CONSISTENCY_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.data_profile, quality.DATA_PROFILE_SQL),
    (quality.assess_data_quality, quality.SALES_QUALITY_SQL),
    (quality.extraction_stats, quality.EXTRACTION_STATS_SQL),
    (quality.quality_history_append, quality.QUALITY_HISTORY_SQL),
    (quality.source_freshness, quality.SOURCE_FRESHNESS_SQL),
    (reports.summary_statistics, reports.ORDER_AMOUNT_STATISTICS_SQL),
    (reports.load_throughput, reports.LOAD_THROUGHPUT_SQL),
    (reports.run_log_summary, reports.RUN_LOG_SUMMARY_SQL),
    (reports.top_email_domains, reports.TOP_EMAIL_DOMAINS_SQL),
    (reports.orders_per_user, reports.ORDERS_PER_USER_SQL),
    (reports.filtered_row_count, reports.FILTERED_ROW_COUNT_SQL),
    (reports.event_type_counts, reports.EVENT_TYPE_COUNTS_SQL),
    (reports.event_daily_aggregate, reports.EVENT_DAILY_AGGREGATE_SQL),
    (reports.traffic_kpis, reports.TRAFFIC_KPIS_SQL),
    (reports.latest_orders_top, reports.LATEST_ORDERS_TOP_SQL),
    (reports.trailing_kpis, reports.TRAILING_KPIS_SQL),
    (reports.delivery_kpis, reports.DELIVERY_KPIS_SQL),
    (reports.product_kpis, reports.PRODUCT_KPIS_SQL),
    (reports.customer_kpis, reports.CUSTOMER_KPIS_SQL),
    (reports.enrich_order_lines, reports.ENRICHED_ORDER_LINES_SQL),
    (reports.daily_extract_summary, reports.DAILY_EXTRACT_SUMMARY_SQL),
    (reports.daily_business_analytics, reports.DAILY_BUSINESS_ANALYTICS_SQL),
    (warehouse.scd2_merge_daily, warehouse.CUSTOMER_DIMENSION_SQL),
    (warehouse.warehouse_scd2_load, warehouse.TIMESTAMP_DIMENSION_SQL),
    (warehouse.scd2_integrity_check, warehouse.SCD2_INTEGRITY_SQL),
    (warehouse.changed_customers, warehouse.CHANGED_CUSTOMERS_SQL),
    (warehouse.fact_orders, warehouse.ORDER_FACTS_SQL),
    (warehouse.fact_feedback, warehouse.FEEDBACK_FACTS_SQL),
    (warehouse.revenue_by_historical_city, warehouse.REVENUE_BY_HISTORICAL_CITY_SQL),
    (warehouse.top_cities, warehouse.TOP_CITIES_SQL),
    (warehouse.dim_date, warehouse.DATE_DIMENSION_SQL),
    (warehouse.dim_time, warehouse.TIME_DIMENSION_SQL),
    (warehouse.customers_insert_if_absent, warehouse.CUSTOMERS_AFTER_INSERT_SQL),
    (warehouse.orders_upsert, warehouse.ORDERS_AFTER_UPSERT_SQL),
    (warehouse.orders_partitioned_load, warehouse.PARTITIONED_ORDERS_SQL),
    (warehouse.rfm_segments, warehouse.RFM_SEGMENTS_SQL),
    (warehouse.segment_revenue, warehouse.SEGMENT_REVENUE_SQL),
    (extracts.payment_docs_normalize, extracts.NORMALIZED_PAYMENTS_SQL),
    (extracts.document_scan, extracts.DOCUMENT_SCAN_SQL),
    (extracts.document_filter, extracts.DOCUMENT_FILTER_SQL),
    (extracts.source_table_extract, extracts.SOURCE_TABLE_EXTRACT_SQL),
    (extracts.events_half_open_extract, extracts.EVENTS_HALF_OPEN_SQL),
    (extracts.events_day_extract, extracts.EVENTS_DAY_SQL),
    (extracts.api_user_extract, extracts.CRAWLED_USERS_SQL),
    (extracts.forecast_summary, extracts.FORECAST_SUMMARY_SQL),
    (extracts.multi_source_merge, extracts.MULTI_SOURCE_MERGE_SQL),
    (extracts.user_source_merge, extracts.USER_MERGE_SQL),
    (extracts.orders_csv_roundtrip, extracts.ORDERS_CSV_ROUNDTRIP_SQL),
    (incremental.orders_watermark_extract, incremental.ORDERS_BY_BATCH_SQL),
    (incremental.payments_watermark_extract, incremental.PAYMENTS_BY_BATCH_SQL),
    (incremental.events_incremental_stream, incremental.UNIQUE_EVENTS_SQL),
    (incremental.order_status_stream, incremental.ORDER_STATE_SQL),
    (transforms.order_line_detail_table, transforms.ORDER_LINE_DETAILS_SQL),
    (files.sales_line_quarantine, files.SALES_LINE_QUARANTINE_SQL),
    (warehouse.fact_orders_quarantine, warehouse.FACT_ORDERS_QUARANTINE_SQL),
    (reports.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL),
    (reports.session_funnel, reports.SESSION_FUNNEL_SQL),
    (extracts.orders_date_range_extract, extracts.ORDERS_OF_DAYS_SQL),
    (products.product_dimension, products.PRODUCT_DIMENSION_SQL),
    (products.monthly_margin, products.MONTHLY_MARGIN_SQL),
    (overview.rating_distribution, overview.RATING_DISTRIBUTION_SQL),
    (overview.customer_overview, overview.CUSTOMER_OVERVIEW_SQL),
    (overview.delivery_facts, overview.DELIVERY_FACTS_SQL),
    (overview.referential_integrity_report, overview.REFERENTIAL_INTEGRITY_SQL),
    (documents.order_documents, documents.ORDER_DOCUMENTS_SQL),
    (daily_load.load_days, daily_load.LOAD_COUNTS_SQL),
    (daily_load.publish_customer_repair, daily_load.REPAIR_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
