"""Every job with a reference SQL statement gives the same rows as DuckDB
running that statement over the same source tables, and over the silver and
gold tables built from them."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from strata import jobs
from strata.plans import audits, reports
from strata.plans.gold import build_gold_model
from strata.plans.silver import silver_from_sources
from strata.sources import extracts
from strata.streaming import sales as stream_sales

CASES = {
    "bronze_customers": (jobs.bronze_customers, extracts.bronze_table_sql("crm_cust_info")),
    "bronze_products": (jobs.bronze_products, extracts.bronze_table_sql("crm_prd_info")),
    "bronze_sales": (jobs.bronze_sales, extracts.bronze_table_sql("crm_sales_details")),
    "bronze_demographics": (jobs.bronze_demographics, extracts.bronze_table_sql("erp_cust_az12")),
    "bronze_locations": (jobs.bronze_locations, extracts.bronze_table_sql("erp_loc_a101")),
    "bronze_categories": (jobs.bronze_categories, extracts.bronze_table_sql("erp_px_cat_g1v2")),
    "extract_rejects": (jobs.extract_rejects, extracts.extract_rejects_sql()),
    "customer_report": (jobs.customer_report, reports.CUSTOMER_REPORT_SQL),
    "product_report": (jobs.product_report, reports.PRODUCT_REPORT_SQL),
    "top_customers_per_country": (jobs.top_customers_per_country, reports.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    "sales_by_age_band": (jobs.sales_by_age_band, reports.SALES_BY_AGE_BAND_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    "inactive_customers": (jobs.inactive_customers, reports.INACTIVE_CUSTOMERS_SQL),
    "unsold_products": (jobs.unsold_products, reports.UNSOLD_PRODUCTS_SQL),
    "new_customers_monthly": (jobs.new_customers_monthly, reports.NEW_CUSTOMERS_MONTHLY_SQL),
    "rfm_segments": (jobs.rfm_segments, reports.RFM_SEGMENTS_SQL),
    "monthly_sales_trend": (jobs.monthly_sales_trend, reports.MONTHLY_SALES_TREND_SQL),
    "running_monthly_sales": (jobs.running_monthly_sales, reports.RUNNING_MONTHLY_SALES_SQL),
    "category_sales_share": (jobs.category_sales_share, reports.CATEGORY_SALES_SHARE_SQL),
    "product_yearly_performance": (jobs.product_yearly_performance, reports.PRODUCT_YEARLY_PERFORMANCE_SQL),
    "top_products_per_category": (jobs.top_products_per_category, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "sales_by_country_year": (jobs.sales_by_country_year, reports.SALES_BY_COUNTRY_YEAR_SQL),
    "order_summary": (jobs.order_summary, reports.ORDER_SUMMARY_SQL),
    "basket_product_pairs": (jobs.basket_product_pairs, reports.BASKET_PRODUCT_PAIRS_SQL),
    "shipping_lead_times": (jobs.shipping_lead_times, reports.SHIPPING_LEAD_TIMES_SQL),
    "category_sales_forecast": (jobs.category_sales_forecast, reports.CATEGORY_SALES_FORECAST_SQL),
    "customer_segments": (jobs.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    "bronze_padding_profile": (jobs.bronze_padding_profile, audits.BRONZE_PADDING_PROFILE_SQL),
    "unmapped_codes": (jobs.unmapped_codes, audits.UNMAPPED_CODES_SQL),
    "invalid_raw_dates": (jobs.invalid_raw_dates, audits.INVALID_RAW_DATES_SQL),
    "sales_amount_repairs": (jobs.sales_amount_repairs, audits.SALES_AMOUNT_REPAIRS_SQL),
    "customer_dedup_dropped": (jobs.customer_dedup_dropped, audits.CUSTOMER_DEDUP_DROPPED_SQL),
    "duplicate_sales_lines": (jobs.duplicate_sales_lines, audits.DUPLICATE_SALES_LINES_SQL),
    "product_cost_history": (jobs.product_cost_history, audits.PRODUCT_COST_HISTORY_SQL),
    "product_category_orphans": (jobs.product_category_orphans, audits.PRODUCT_CATEGORY_ORPHANS_SQL),
    "fact_fanout_lines": (jobs.fact_fanout_lines, audits.FACT_FANOUT_LINES_SQL),
    "erp_natural_key_duplicates": (jobs.erp_natural_key_duplicates, audits.ERP_NATURAL_KEY_DUPLICATES_SQL),
    "layer_row_reconciliation": (jobs.layer_row_reconciliation, audits.LAYER_ROW_RECONCILIATION_SQL),
    "stream_bronze_sales": (stream_sales.stream_bronze_sales_job, stream_sales.STREAM_BRONZE_SALES_SQL),
    "stream_daily_sales": (stream_sales.stream_daily_sales_job, stream_sales.STREAM_DAILY_SALES_SQL),
}


SILVER = {"customers": "crm_cust_info", "products": "crm_prd_info", "sales": "crm_sales_details",
          "demographics": "erp_cust_az12", "locations": "erp_loc_a101", "categories": "erp_px_cat_g1v2"}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, tmp_path_factory):
    """A source folder, and DuckDB with its tables and the layers built from them."""
    folder, stored = data_dir(request.param), tmp_path_factory.mktemp("layers")
    layers = silver_from_sources(spark, folder, jobs.AS_OF)
    gold = build_gold_model(layers)
    frames = {f"silver_{short}": layers[name] for short, name in SILVER.items()} | {
        "gold_customers": gold.dim_customers, "gold_products": gold.dim_products, "gold_sales": gold.fact_sales}
    con = duck(folder)
    for name, frame in frames.items():
        frame.write.parquet(f"{stored}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{stored}/{name}/*.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    (job, sql), (folder, con) = CASES[name], tables
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql))
