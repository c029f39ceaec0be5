"""Each job against the same logic written in SQL and run by DuckDB."""

import os

import pytest

from tests.compare import assert_same_bag, duckdb_rows
from tests.conftest import data_root
from tillflow import jobs
from tillflow.operators import (
    baskets,
    checks,
    cleaning,
    customers,
    measures,
    mix,
    quality,
    rankings,
    recovery,
    returns,
    standardize,
    star,
    timeseries,
)
from tillflow.plans import exports, warehouse

CASES = {
    "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
    "flatten_store_newlines": cleaning.FLATTEN_STORE_NEWLINES_SQL,
    "keep_positive": cleaning.KEEP_POSITIVE_SQL,
    "parse_transaction_time": cleaning.PARSE_TRANSACTION_TIME_SQL,
    "drop_incomplete": cleaning.DROP_INCOMPLETE_SQL,
    "deduplicate_transactions": cleaning.DEDUPLICATE_TRANSACTIONS_SQL,
    "stage_counts": cleaning.STAGE_COUNTS_SQL,
    "rejected_rows_with_reason": cleaning.REJECTED_ROWS_WITH_REASON_SQL,
    "fact_retail": star.FACT_RETAIL_SQL,
    "dim_customer": star.DIM_CUSTOMER_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "sales_totals": measures.SALES_TOTALS_SQL,
    "sales_by_year": measures.SALES_BY_YEAR_SQL,
    "sales_by_month": measures.SALES_BY_MONTH_SQL,
    "sales_by_day": measures.SALES_BY_DAY_SQL,
    "sales_by_product": measures.SALES_BY_PRODUCT_SQL,
    "sales_by_category": measures.SALES_BY_CATEGORY_SQL,
    "sales_by_customer": measures.SALES_BY_CUSTOMER_SQL,
    "sales_by_payment_method": measures.SALES_BY_PAYMENT_METHOD_SQL,
    "sales_by_store": measures.SALES_BY_STORE_SQL,
    "sales_by_region": measures.SALES_BY_REGION_SQL,
    "sales_rollup_calendar": measures.SALES_ROLLUP_CALENDAR_SQL,
    "sales_cube_category_payment": measures.SALES_CUBE_CATEGORY_PAYMENT_SQL,
    "top_customers_by_revenue": rankings.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "top_categories_per_month": rankings.TOP_CATEGORIES_PER_MONTH_SQL,
    "top_stores_per_year": rankings.TOP_STORES_PER_YEAR_SQL,
    "monthly_revenue_growth": timeseries.MONTHLY_REVENUE_GROWTH_SQL,
    "running_revenue_by_day": timeseries.RUNNING_REVENUE_BY_DAY_SQL,
    "moving_avg_revenue_7d": timeseries.MOVING_AVG_REVENUE_7D_SQL,
    "sales_calendar_gaps": timeseries.SALES_CALENDAR_GAPS_SQL,
    "sales_by_weekday_hour": timeseries.SALES_BY_WEEKDAY_HOUR_SQL,
    "customer_purchase_span": customers.CUSTOMER_PURCHASE_SPAN_SQL,
    "repeat_purchase_gaps": customers.REPEAT_PURCHASE_GAPS_SQL,
    "customer_rfm_scores": customers.CUSTOMER_RFM_SCORES_SQL,
    "cohort_retention_monthly": customers.COHORT_RETENTION_MONTHLY_SQL,
    "customer_store_count": customers.CUSTOMER_STORE_COUNT_SQL,
    "customer_attribute_conflicts": customers.CUSTOMER_ATTRIBUTE_CONFLICTS_SQL,
    "customer_primary_attributes": customers.CUSTOMER_PRIMARY_ATTRIBUTES_SQL,
    "product_category_conflicts": customers.PRODUCT_CATEGORY_CONFLICTS_SQL,
    "basket_product_pairs": baskets.BASKET_PRODUCT_PAIRS_SQL,
    "basket_size_distribution": baskets.BASKET_SIZE_DISTRIBUTION_SQL,
    "discount_by_category": mix.DISCOUNT_BY_CATEGORY_SQL,
    "standardize_transactions": standardize.STANDARDIZE_TRANSACTIONS_SQL,
    "recover_rejected_sales": recovery.RECOVER_REJECTED_SALES_SQL,
    "match_returns_to_sales": returns.MATCH_RETURNS_TO_SALES_SQL,
    "discount_effect_on_units": mix.DISCOUNT_EFFECT_ON_UNITS_SQL,
    "dim_customer_history": star.CUSTOMER_HISTORY_SQL,
    "explain_revenue_change": timeseries.EXPLAIN_REVENUE_CHANGE_SQL,
    "price_band_histogram": mix.PRICE_BAND_HISTOGRAM_SQL,
    "payment_mix_by_store": mix.PAYMENT_MIX_BY_STORE_SQL,
    "category_share_by_month": mix.CATEGORY_SHARE_BY_MONTH_SQL,
    "duplicate_key_groups": quality.DUPLICATE_KEY_GROUPS_SQL,
    "total_amount_mismatches": quality.TOTAL_AMOUNT_MISMATCHES_SQL,
    "text_variant_report": quality.TEXT_VARIANT_REPORT_SQL,
    "import_staging_raw": cleaning.FLATTEN_STORE_NEWLINES_SQL,
    "read_jdbc_partitioned": checks.STAGING_ROWS_SQL,
    "row_counts": checks.ROW_COUNTS_SQL,
    "preview_rows": checks.PREVIEW_ROWS_SQL,
    "clean_landed_raw": cleaning.CLEAN_LANDED_RAW_SQL,
    "build_warehouse": warehouse.BUILD_WAREHOUSE_COUNTS_SQL,
    "partitioned_fact_export": exports.FACT_BY_MONTH_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duckdb_rows(data_dir, CASES[name])
    assert_same_bag(got, want, name)
