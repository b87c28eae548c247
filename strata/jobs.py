"""Runnable jobs: each takes a Spark session and the folder holding the source
tables (``{folder}/{table}.parquet``) and returns a DataFrame.

Jobs that publish tables write them to the warehouse under the session's
warehouse root (``strata.warehouse.root``, else ``spark.sql.warehouse.dir``)
and return what was stored.  Jobs on silver or gold data derive those
layers from the given bronze tables in the same run, with the load time
fixed at ``EXAMPLE_AS_OF`` so that runs are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import alerts, approx, audits, checks, customer_history, deliveries, gold, loads, reports, sales_months
from strata.plans.gold import GoldModel, build_gold_model
from strata.plans.silver import EXAMPLE_AS_OF, SILVER_TRANSFORMS, silver_from_sources
from strata.sources import extracts
from strata.session import run_id, warehouse_root
from strata.sources.tables import read_deliveries, read_extract_lines, read_source, read_sources
from strata.sources.warehouse import Warehouse

AS_OF = EXAMPLE_AS_OF


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return silver_from_sources(spark, folder, AS_OF)


def _gold(spark: SparkSession, folder: str) -> GoldModel:
    return build_gold_model(_silver(spark, folder))


# ----- bronze --------------------------------------------------------------------

def _bronze_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    warehouse = Warehouse(spark)
    warehouse.create_layers()
    return loads.load_bronze_table(read_extract_lines(spark, folder), table, warehouse, max_errors=None)[0].data


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CRM customer extracts into bronze crm_cust_info (rejects quarantined)."""
    return _bronze_table(spark, folder, "crm_cust_info")


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CRM product extracts into bronze crm_prd_info (rejects quarantined)."""
    return _bronze_table(spark, folder, "crm_prd_info")


def bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CRM sales extracts into bronze crm_sales_details (rejects quarantined)."""
    return _bronze_table(spark, folder, "crm_sales_details")


def bronze_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ERP demographics extracts into bronze erp_cust_az12 (rejects quarantined)."""
    return _bronze_table(spark, folder, "erp_cust_az12")


def bronze_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ERP location extracts into bronze erp_loc_a101 (rejects quarantined)."""
    return _bronze_table(spark, folder, "erp_loc_a101")


def bronze_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ERP category extracts into bronze erp_px_cat_g1v2 (rejects quarantined)."""
    return _bronze_table(spark, folder, "erp_px_cat_g1v2")


def extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every rejected extract line of all six tables and return the quarantine."""
    warehouse = Warehouse(spark)
    warehouse.create_layers()
    return loads.store_rejects(read_extract_lines(spark, folder), warehouse)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six bronze tables from the extract lines; rows loaded and rejected per table.

    Tolerates any number of rejects, so the report covers every table."""
    return loads.load_bronze(read_extract_lines(spark, folder), Warehouse(spark), max_errors=None)


# ----- silver --------------------------------------------------------------------

def _silver_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    warehouse = Warehouse(spark)
    warehouse.create_layers()
    return warehouse.replace("silver", table, SILVER_TRANSFORMS[table](read_source(spark, folder, table), AS_OF)).data


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record per customer id, names trimmed, codes mapped; stored in silver."""
    return _silver_table(spark, folder, "crm_cust_info")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions split, filled, mapped and with derived validity; stored in silver."""
    return _silver_table(spark, folder, "crm_prd_info")


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with real dates and repaired amounts; stored in silver."""
    return _silver_table(spark, folder, "crm_sales_details")


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographics aligned to CRM keys with mapped gender; stored in silver."""
    return _silver_table(spark, folder, "erp_cust_az12")


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """ERP locations aligned to CRM keys with standard country names; stored in silver."""
    return _silver_table(spark, folder, "erp_loc_a101")


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category master copied and stamped; stored in silver."""
    return _silver_table(spark, folder, "erp_px_cat_g1v2")


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all six silver tables from the bronze tables; rows loaded per table."""
    return loads.load_silver(read_sources(spark, folder), Warehouse(spark), AS_OF)


# ----- gold ----------------------------------------------------------------------

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension, built from the silver tables."""
    s = _silver(spark, folder)
    return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension, built from the silver tables."""
    s = _silver(spark, folder)
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all three gold tables from one silver snapshot; row count per table."""
    written = loads.publish_gold(_silver(spark, folder), Warehouse(spark))
    return spark.createDataFrame([(name, r.rows) for name, r in written.items()], loads.ROW_COUNTS)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold tables (dimensions and fact of one snapshot) and return the fact."""
    return loads.publish_gold(_silver(spark, folder), Warehouse(spark))["fact_sales"].data


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the raw extract lines; rows per written table."""
    return loads.warehouse_refresh(read_extract_lines(spark, folder), Warehouse(spark), AS_OF, max_errors=None)


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a warehouse of its own from the source tables, then reset it; rows per table before and after."""
    sources, own = read_sources(spark, folder), run_id()
    warehouse = Warehouse(spark, f"{warehouse_root(spark)}/reset-{own}", f"reset_{own.replace('-', '_')}_")
    warehouse.create_layers()
    for table, rows in sources.items():
        warehouse.replace("bronze", table, rows)
    loads.load_silver(loads.stored_layer(warehouse, "bronze"), warehouse, AS_OF)
    loads.publish_gold(loads.stored_layer(warehouse, "silver"), warehouse)
    return loads.reset_warehouse(warehouse)


# ----- deliveries ------------------------------------------------------------------

def load_audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery into bronze and silver; rows, rejects, seconds and errors of each run's tables."""
    return loads.load_deliveries(read_deliveries(spark, folder), Warehouse(spark), AS_OF)


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each delivery adds to, removes from and keeps in every source table."""
    return deliveries.delivery_changes(read_deliveries(spark, folder))


def customer_key_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose surrogate key changed from one delivery's refresh to the next."""
    return deliveries.customer_key_stability(read_deliveries(spark, folder))


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the history of all customers over all deliveries."""
    return customer_history.extend_customer_history(read_deliveries(spark, folder), Warehouse(spark), AS_OF, rebuild=True)


def refresh_sales_months(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every delivery to a sales table stored by order month; how the changed months moved."""
    return sales_months.refresh_sales_months(read_deliveries(spark, folder), Warehouse(spark), AS_OF, rebuild=True)


def delivery_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality checks on every delivery; store the results and log alerts."""
    return alerts.check_deliveries(read_deliveries(spark, folder), Warehouse(spark), AS_OF)


# ----- checks --------------------------------------------------------------------

def _silver_check(fn, table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(SILVER_TRANSFORMS[table](read_source(spark, folder, table), AS_OF))
    job.__doc__ = fn.__doc__
    return job


check_customer_id_unique = _silver_check(checks.check_customer_id_unique, "crm_cust_info")
check_customer_key_padding = _silver_check(checks.check_customer_key_padding, "crm_cust_info")
marital_status_values = _silver_check(checks.marital_status_values, "crm_cust_info")
check_product_id_unique = _silver_check(checks.check_product_id_unique, "crm_prd_info")
check_product_name_padding = _silver_check(checks.check_product_name_padding, "crm_prd_info")
check_product_cost = _silver_check(checks.check_product_cost, "crm_prd_info")
product_line_values = _silver_check(checks.product_line_values, "crm_prd_info")
check_product_validity = _silver_check(checks.check_product_validity, "crm_prd_info")
check_sales_date_order = _silver_check(checks.check_sales_date_order, "crm_sales_details")
check_sales_amounts = _silver_check(checks.check_sales_amounts, "crm_sales_details")
check_birthdates = _silver_check(checks.check_birthdates, "erp_cust_az12")
gender_values = _silver_check(checks.gender_values, "erp_cust_az12")
country_values = _silver_check(checks.country_values, "erp_loc_a101")
check_category_padding = _silver_check(checks.check_category_padding, "erp_px_cat_g1v2")
maintenance_values = _silver_check(checks.maintenance_values, "erp_px_cat_g1v2")


def check_raw_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible raw due dates of the bronze sales table."""
    return checks.check_raw_due_dates(read_source(spark, folder, "crm_sales_details"))


def silver_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sixteen silver checks; store and return each one's violations and pass flag."""
    results = checks.silver_check_suite(_silver(spark, folder), read_source(spark, folder, "crm_sales_details"), AS_OF)
    return loads.store_check_results(results, Warehouse(spark), "silver_check_suite", AS_OF)


def check_customer_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Customer surrogate keys repeated in the customer dimension."""
    return checks.check_customer_key_unique(_gold(spark, folder).dim_customers)


def check_product_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Product surrogate keys repeated in the product dimension."""
    return checks.check_product_key_unique(_gold(spark, folder).dim_products)


def check_fact_references(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer or product has no dimension row."""
    g = _gold(spark, folder)
    return checks.check_fact_references(g.fact_sales, g.dim_customers, g.dim_products)


def gold_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gold checks; store and return each one's violations and pass flag."""
    results = checks.gold_check_suite(_gold(spark, folder))
    return loads.store_check_results(results, Warehouse(spark), "gold_check_suite", AS_OF)


# ----- reports -------------------------------------------------------------------

def _gold_report(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_gold(spark, folder))
    job.__doc__ = fn.__doc__
    return job


customer_report = _gold_report(reports.customer_report)
product_report = _gold_report(reports.product_report)
top_customers_per_country = _gold_report(reports.top_customers_per_country)
sales_by_age_band = _gold_report(reports.sales_by_age_band)
customer_cohort_retention = _gold_report(reports.customer_cohort_retention)
inactive_customers = _gold_report(reports.inactive_customers)
unsold_products = _gold_report(reports.unsold_products)
new_customers_monthly = _gold_report(reports.new_customers_monthly)
rfm_segments = _gold_report(reports.rfm_segments)
monthly_sales_trend = _gold_report(reports.monthly_sales_trend)
running_monthly_sales = _gold_report(reports.running_monthly_sales)
category_sales_share = _gold_report(reports.category_sales_share)
product_yearly_performance = _gold_report(reports.product_yearly_performance)
top_products_per_category = _gold_report(reports.top_products_per_category)
sales_by_country_year = _gold_report(reports.sales_by_country_year)
order_summary = _gold_report(reports.order_summary)
category_sales_forecast = _gold_report(reports.category_sales_forecast)
customer_segments = _gold_report(reports.customer_segments)


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly shipping lead times of the silver order lines."""
    return reports.shipping_lead_times(_silver(spark, folder)["crm_sales_details"])


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    return reports.basket_product_pairs(_silver(spark, folder)["crm_sales_details"])


def product_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue, cost and margin per product number."""
    s = _silver(spark, folder)
    return reports.product_margin_by_year(s["crm_sales_details"], s["crm_prd_info"])


# ----- audits --------------------------------------------------------------------

def bronze_padding_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, blanks and padding of every raw string column."""
    return audits.bronze_padding_profile(read_sources(spark, folder))


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw codes that map to N/A, with their frequency."""
    return audits.unmapped_codes(read_sources(spark, folder))


def invalid_raw_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales dates that will not convert, by column, value and reason."""
    return audits.invalid_raw_dates(read_source(spark, folder, "crm_sales_details"))


def sales_amount_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose amount or price the silver repair changes."""
    return audits.sales_amount_repairs(read_source(spark, folder, "crm_sales_details"))


def customer_dedup_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the raw customer rows that deduplication discards."""
    warehouse = Warehouse(spark)
    warehouse.create_layers()
    return warehouse.replace("silver", "crm_cust_info_dropped",
                             audits.customer_dedup_dropped(read_source(spark, folder, "crm_cust_info"))).data


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines delivered more than once."""
    return audits.duplicate_sales_lines(read_source(spark, folder, "crm_sales_details"))


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Product version history with validity and cost changes."""
    return audits.product_cost_history(read_source(spark, folder, "crm_prd_info"))


def product_category_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Product category ids missing from the category master."""
    s = _silver(spark, folder)
    return audits.product_category_orphans(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_fanout_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines the fact repeats because natural keys repeat in a dimension."""
    g = _gold(spark, folder)
    return audits.fact_fanout_lines(g.silver["crm_sales_details"], g)


def erp_natural_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """ERP customer ids held by several rows after id alignment."""
    s = _silver(spark, folder)
    return audits.erp_natural_key_duplicates(s["erp_cust_az12"], s["erp_loc_a101"])


def product_category_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose number occurs under several category ids."""
    return audits.product_category_mismatch(_gold(spark, folder).dim_products)


def customer_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers missing from a source or with conflicting genders."""
    s = _silver(spark, folder)
    return audits.customer_source_reconciliation(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def layer_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source table through bronze, silver and gold."""
    g = _gold(spark, folder)
    return audits.layer_row_reconciliation(read_sources(spark, folder), g.silver, g)


# ----- approximate -----------------------------------------------------------------

def approx_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return approx.approx_monthly_distinct_customers(read_source(spark, folder, "crm_sales_details"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile order value per month."""
    return approx.approx_order_value_quantiles(_silver(spark, folder)["crm_sales_details"])


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 1% of all sales lines, from a bounded summary."""
    return approx.approx_heavy_hitter_products(read_source(spark, folder, "crm_sales_details"))
