"""Approximate sales metrics at a fraction of the exact cost.

* distinct buying customers per order month (HyperLogLog++, about 1%
  standard error, well inside a 5% bound);
* median and 90th percentile order value per month (rank error 0.001);
* products holding at least 1% of all sales lines (Misra-Gries summary with
  error at most 0.05% of the lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import month_start, parse_int_date
from strata.operators import sketches

#: Relative standard error of the distinct-customer estimate.
DISTINCT_ERROR = 0.01
#: Rank error of the order-value quantiles.
QUANTILE_RANK_ERROR = 0.001
#: Share of lines a product needs to be a heavy hitter, and the counters kept:
#: with 2000 counters the undercount is at most 0.05% of the lines, so every
#: product at 1% is reported (estimate >= 0.95%) and none below 0.9%.
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_COUNTERS = 2000
_REPORT_THRESHOLD = HEAVY_HITTER_SHARE - 1.0 / (HEAVY_HITTER_COUNTERS + 1) - 1e-12


def approx_monthly_distinct_customers(bronze_sales: DataFrame, relative_error: float = DISTINCT_ERROR) -> DataFrame:
    """Exact lines and estimated distinct customers per order month.

    Order dates convert by the silver rule; dates that do not convert are
    left out instead of failing the job."""
    month = month_start(parse_int_date("sls_order_dt", on_invalid="null"))
    return (bronze_sales.select(month.alias("order_month"), "sls_cust_id")
            .filter(F.col("order_month").isNotNull())
            .groupBy("order_month").agg(
                F.count(F.lit(1)).alias("lines"),
                sketches.approx_distinct("sls_cust_id", relative_error).cast("double").alias("approx_customers")))


def approx_order_value_quantiles(silver_sales: DataFrame, rank_error: float = QUANTILE_RANK_ERROR) -> DataFrame:
    """Orders and estimated median and 90th percentile order value per month.

    An order's value is the sum of its amounts (orders summing to NULL are
    left out) and its month that of its earliest order date."""
    orders = (silver_sales.filter(F.col("sls_ord_num").isNotNull())
              .groupBy("sls_ord_num").agg(F.sum(F.col("sls_sales").cast("long")).alias("value"),
                                          F.min("sls_order_dt").alias("first_date"))
              .filter(F.col("value").isNotNull() & F.col("first_date").isNotNull()))
    q = sketches.approx_quantiles("value", [0.5, 0.9], rank_error)
    per_month = orders.groupBy(month_start("first_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per_month.select("order_month", "orders", F.col("q")[0].cast("double").alias("p50"),
                            F.col("q")[1].cast("double").alias("p90"))


def approx_heavy_hitter_products(bronze_sales: DataFrame, counters: int = HEAVY_HITTER_COUNTERS,
                                 threshold: float = _REPORT_THRESHOLD) -> DataFrame:
    """Products with at least 1% of the non-NULL product lines, with estimated
    line counts and shares."""
    keyed = bronze_sales.select("sls_prd_key").filter(F.col("sls_prd_key").isNotNull())
    total = keyed.count()
    if total == 0:
        return keyed.select("sls_prd_key", F.lit(0.0).alias("approx_lines"), F.lit(0.0).alias("share")).limit(0)
    summary = sketches.misra_gries(keyed, "sls_prd_key", counters)
    share = F.col("count").cast("double") / F.lit(float(total))
    return summary.filter(share >= threshold).select(
        "sls_prd_key", F.col("count").cast("double").alias("approx_lines"), share.alias("share"))
