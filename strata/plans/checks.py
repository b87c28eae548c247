"""The warehouse's quality checks and the two suites that run them.

Silver checks look at keys, padding, code domains, ranges, date order and
amount consistency; gold checks look at surrogate-key uniqueness and at fact
rows whose keys have no dimension row.  Each function takes the layer's
DataFrames and returns the offending rows or the domain listing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import ntz_literal
from strata.functions import codes
from strata.functions.text import is_padded
from strata.operators import quality
from strata.plans.gold import GoldModel
from strata.plans.silver import EXAMPLE_AS_OF

#: Birth dates before this day are implausible.
EARLIEST_BIRTH_DATE = _dt.date(1924, 1, 1)
#: Plausible range of raw due dates.
RAW_DATE_LOW, RAW_DATE_HIGH = 19000101, 20500101
#: Date pairs of an order line that must not be reversed (ship is not compared with due).
SALES_DATE_ORDER = [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]


# ----- silver customers ------------------------------------------------------

def check_customer_id_unique(customers: DataFrame) -> DataFrame:
    """Customer ids that repeat, and NULL if present, with their row counts."""
    return quality.check_unique(customers, ["cst_id"])


def check_customer_key_padding(customers: DataFrame) -> DataFrame:
    """Customer keys with a leading or trailing space."""
    return quality.check_padded(customers, ["cst_key"], output=["cst_key"])


def marital_status_values(customers: DataFrame) -> DataFrame:
    """Distinct marital status labels, for review."""
    return quality.distinct_values(customers, "cst_marital_status")


# ----- silver products -------------------------------------------------------

def check_product_id_unique(products: DataFrame) -> DataFrame:
    """Product version ids that repeat, and NULL if present, with their row counts."""
    return quality.check_unique(products, ["prd_id"])


def check_product_name_padding(products: DataFrame) -> DataFrame:
    """Product names with a leading or trailing space."""
    return quality.check_padded(products, ["prd_nm"], output=["prd_nm"])


def check_product_cost(products: DataFrame) -> DataFrame:
    """Costs below zero or missing."""
    return quality.check_range(products, "prd_cost", low=0, flag_null=True, output=["prd_cost"])


def product_line_values(products: DataFrame) -> DataFrame:
    """Distinct product line labels, for review."""
    return quality.distinct_values(products, "prd_line")


def check_product_validity(products: DataFrame) -> DataFrame:
    """Versions whose validity ends before it starts."""
    return quality.check_order(products, [("prd_start_dt", "prd_end_dt")])


# ----- sales -----------------------------------------------------------------

def check_raw_due_dates(bronze_sales: DataFrame) -> DataFrame:
    """Implausible raw due dates, read from the bronze table before conversion."""
    return quality.check_int_dates(bronze_sales, "sls_due_dt", RAW_DATE_LOW, RAW_DATE_HIGH)


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Lines ordered after they were shipped or after they were due."""
    return quality.check_order(sales, SALES_DATE_ORDER)


def check_sales_amounts(sales: DataFrame) -> DataFrame:
    """Distinct amount, quantity and price triples that are inconsistent or not positive."""
    return quality.check_line_amounts(sales, "sls_sales", "sls_quantity", "sls_price")


# ----- ERP tables ------------------------------------------------------------

def check_birthdates(demographics: DataFrame, as_of: _dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924 or after the load time."""
    b = F.col("bdate")
    bad = (b < F.lit(EARLIEST_BIRTH_DATE)) | (b.cast("timestamp_ntz") > ntz_literal(as_of))
    return demographics.filter(F.coalesce(bad, F.lit(False))).select("bdate").distinct()


def gender_values(demographics: DataFrame) -> DataFrame:
    """Distinct ERP gender labels, for review."""
    return quality.distinct_values(demographics, "gen")


def country_values(locations: DataFrame) -> DataFrame:
    """Distinct country labels, sorted with NULL first, for review."""
    return quality.distinct_values(locations, "country").orderBy(F.col("country").asc_nulls_first())


def check_category_padding(categories: DataFrame) -> DataFrame:
    """Category rows with padded category, subcategory or maintenance flag."""
    return quality.check_padded(categories, ["cat", "subcat", "maintenance"])


def maintenance_values(categories: DataFrame) -> DataFrame:
    """Distinct maintenance flags, for review."""
    return quality.distinct_values(categories, "maintenance")


# ----- gold ------------------------------------------------------------------

def check_customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    """Customer surrogate keys on more than one row."""
    return quality.check_unique(dim_customers, ["customer_key"], flag_null=False)


def check_product_key_unique(dim_products: DataFrame) -> DataFrame:
    """Product surrogate keys on more than one row."""
    return quality.check_unique(dim_products, ["product_key"], flag_null=False)


def check_fact_references(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key has no dimension row."""
    return quality.check_references(fact, [("customer_key", dim_customers, "customer_key"),
                                           ("product_key", dim_products, "product_key")])


# ----- suites ----------------------------------------------------------------

def silver_checks(silver: dict[str, DataFrame], bronze_sales: DataFrame,
                  as_of: _dt.datetime = EXAMPLE_AS_OF) -> list[quality.Check]:
    """The sixteen silver checks, in review order.  Row-level rules carry
    their table and predicate so a suite counts them in one pass per table."""
    c, p, s = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    d, l, k = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    Check = quality.Check
    padded = is_padded
    return [
        Check("check_customer_id_unique", check_customer_id_unique(c)),
        Check("check_customer_key_padding", check_customer_key_padding(c), source=c, predicate=padded("cst_key")),
        Check("marital_status_values", marital_status_values(c), codes.EXPECTED_MARITAL_STATUS, "cst_marital_status"),
        Check("check_product_id_unique", check_product_id_unique(p)),
        Check("check_product_name_padding", check_product_name_padding(p), source=p, predicate=padded("prd_nm")),
        Check("check_product_cost", check_product_cost(p), source=p,
              predicate=quality.range_violation("prd_cost", low=0, flag_null=True)),
        Check("product_line_values", product_line_values(p), codes.EXPECTED_PRODUCT_LINE, "prd_line"),
        Check("check_product_validity", check_product_validity(p), source=p,
              predicate=quality.order_violation([("prd_start_dt", "prd_end_dt")])),
        Check("check_raw_due_dates", check_raw_due_dates(bronze_sales), source=bronze_sales,
              predicate=quality.int_date_violation("sls_due_dt", RAW_DATE_LOW, RAW_DATE_HIGH)),
        Check("check_sales_date_order", check_sales_date_order(s), source=s,
              predicate=quality.order_violation(SALES_DATE_ORDER)),
        Check("check_sales_amounts", check_sales_amounts(s)),
        Check("check_birthdates", check_birthdates(d, as_of)),
        Check("gender_values", gender_values(d), codes.EXPECTED_GENDER, "gen"),
        Check("country_values", country_values(l), codes.EXPECTED_COUNTRY, "country"),
        Check("check_category_padding", check_category_padding(k), source=k,
              predicate=padded("cat") | padded("subcat") | padded("maintenance")),
        Check("maintenance_values", maintenance_values(k), codes.EXPECTED_MAINTENANCE, "maintenance"),
    ]


def gold_checks(gold: GoldModel) -> list[quality.Check]:
    """The three gold checks."""
    return [
        quality.Check("check_customer_key_unique", check_customer_key_unique(gold.dim_customers)),
        quality.Check("check_product_key_unique", check_product_key_unique(gold.dim_products)),
        quality.Check("check_fact_references",
                      check_fact_references(gold.fact_sales, gold.dim_customers, gold.dim_products)),
    ]


def silver_check_suite(silver: dict[str, DataFrame], bronze_sales: DataFrame,
                       as_of: _dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Violation count and pass flag of each silver check."""
    return quality.run_checks(silver_checks(silver, bronze_sales, as_of))


def gold_check_suite(gold: GoldModel) -> DataFrame:
    """Violation count and pass flag of each gold check."""
    return quality.run_checks(gold_checks(gold))
