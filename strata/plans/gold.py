"""Gold layer: a star schema of two dimensions and one fact.

``dim_customers`` and ``dim_products`` number their rows with dense surrogate
keys in a fixed global order (``add_surrogate_key``), and ``fact_sales``
swaps each order line's natural keys for those surrogate keys.  Surrogate
keys are positions, not identities, so the fact must be built from the same
snapshot as its dimensions: ``build_gold_model`` does that and returns all
three together with their row counts.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.operators import model
from strata.operators.keys import add_surrogate_key_counted
from strata.plans import silver as silver_plan
from strata.plans.silver import SILVER_CTES

def dim_customers_counted(customers: DataFrame, demographics: DataFrame,
                          locations: DataFrame) -> tuple[DataFrame, int]:
    """CRM customers enriched with ERP birth date, gender fallback and country.

    Both ERP lookups join on the customer key ignoring case and trailing
    spaces.  The comparison key is computed once on the customer side, so
    the second join reuses the first join's partitioning and only the
    location rows are shuffled for it.  ERP ids are not unique, so a customer
    can appear on several rows; each gets its own surrogate key.
    """
    cust = model.spread_null_key(customers, match_key("cst_key"), "__ckey")
    with_demo = model.enrich(cust, demographics, "cst_key", "cid", ["bdate", "gen"], key_column="__ckey",
                             prefix="__d_")
    with_loc = model.enrich(with_demo, locations, "cst_key", "cid", ["country"], key_column="__ckey", prefix="__l_")
    rows = with_loc.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("country"),
        F.col("cst_marital_status").alias("marital_status"),
        model.prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    return add_surrogate_key_counted(rows, "customer_key", ["customer_id"])


def dim_products_counted(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """Current product versions with their category attributes.

    The category master is small and fixed, so it is broadcast after its row
    count is checked against the broadcast limit.
    """
    current = model.current_rows(products, "prd_end_dt")
    joined = model.enrich(current, categories, "prd_cat_id", "id", ["cat", "subcat", "maintenance"],
                          broadcast_lookup=True)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return add_surrogate_key_counted(rows, "product_key",
                                     ["start_date", F.upper("product_number").asc_nulls_first()])


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension (see ``dim_customers_counted``)."""
    return dim_customers_counted(customers, demographics, locations)[0]


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension (see ``dim_products_counted``)."""
    return dim_products_counted(products, categories)[0]


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_rows: int | None = None, customer_rows: int | None = None) -> DataFrame:
    """Order lines with product and customer surrogate keys; misses keep NULL.

    The product link ignores the order date and always takes the current
    version.  Each dimension is broadcast when its known row count is within
    the broadcast limit; otherwise the join shuffles and adaptive execution
    splits the partitions of hot products or customers.
    """
    with_product = model.lookup_surrogate_key(sales, products, "sls_prd_key", "product_number", "product_key",
                                              dim_rows=product_rows)
    with_customer = model.lookup_surrogate_key(with_product, customers, "sls_cust_id", "customer_id",
                                               "customer_key", string_key=False, dim_rows=customer_rows)
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_price").alias("price"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
    )


@dataclass
class GoldModel:
    """The three gold tables of one snapshot and the silver tables behind them."""

    silver: dict[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int
    product_rows: int

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


class DerivedGoldModel(GoldModel):
    """Gold tables derived from silver ones, each when it is first read.

    A report on one dimension neither builds the other one nor needs the sales table."""

    def __init__(self, silver: dict[str, DataFrame]):
        self.silver = silver

    @cached_property
    def _customers(self) -> tuple[DataFrame, int]:
        return dim_customers_counted(*[self.silver[t] for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")])

    @cached_property
    def _products(self) -> tuple[DataFrame, int]:
        return dim_products_counted(self.silver["crm_prd_info"], self.silver["erp_px_cat_g1v2"])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.silver["crm_sales_details"], self.dim_products, self.dim_customers,
                          self.product_rows, self.customer_rows)

    dim_customers = property(lambda self: self._customers[0])
    customer_rows = property(lambda self: self._customers[1])
    dim_products = property(lambda self: self._products[0])
    product_rows = property(lambda self: self._products[1])


def build_gold_model(silver: dict[str, DataFrame]) -> GoldModel:
    """Both dimensions and the fact from one silver snapshot.

    The dimensions come back pinned by their key assignment, so the fact and
    any report built on this model see the very same keys.
    """
    return DerivedGoldModel(silver)


def gold_from_sources(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None) -> GoldModel:
    """The gold model derived from the bronze tables under ``source_dir``."""
    return build_gold_model(silver_plan.silver_from_sources(spark, source_dir, as_of or silver_plan.EXAMPLE_AS_OF))


#: Names by which reference SQL of reports and audits reads the stored silver and gold tables.
GOLD_CTES = SILVER_CTES + "".join(f",\ng_{name} AS (SELECT * FROM gold_{name})" for name in ("customers", "products", "sales"))
