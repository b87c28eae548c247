"""Sales analytics on the gold star schema (and two on silver sales).

Every report aggregates the fact first, at the finest grain it needs, and
only then joins the (much smaller) aggregate to a dimension for attributes.
Sums follow SQL: NULLs are ignored and an all-NULL group sums to NULL.
Ages and recency are measured to ``REPORT_DATE``.

The ``*_SQL`` constants state each report in SQL over the bronze tables
(DuckDB); the tests compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_index, month_start, whole_years
from strata.functions.text import match_key
from strata.operators.model import bounded_broadcast
from strata.operators.ranking import count_below
from strata.plans.gold import GOLD_CTES, GoldModel
from strata.plans.silver import SILVER_CTES
from strata.session import ensure_checkpoint_dir

#: Day that ages, recency and customer lifetimes are measured to.
REPORT_DATE = _dt.date(2025, 1, 1)

#: Products of an order that are paired in one piece, and order lines that a task pairs.
BASKET_BLOCK, BASKET_ROWS = 500, 250_000


def _ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; NULL when either is NULL or the denominator is 0."""
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


def _lookup(df: DataFrame, dim: DataFrame, key: str, cols: list[str], known_rows: int | None = None) -> DataFrame:
    """Attach dimension attributes to an aggregate by surrogate key."""
    right = bounded_broadcast(dim.select(key, *cols), known_rows=known_rows)
    return df.join(right, key, "left")


# ----- customer reports --------------------------------------------------------

def customer_report(gold: GoldModel, report_date: _dt.date = REPORT_DATE) -> DataFrame:
    """Per customer: orders, sales, quantity, products, first and last order,
    lifespan and recency in months, age and average order value."""
    fact = gold.fact_sales.filter(F.col("customer_key").isNotNull())
    per_customer = fact.groupBy("customer_key").agg(
        F.countDistinct("order_number").alias("orders"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("product_key").alias("products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    out = _lookup(per_customer, gold.dim_customers, "customer_key",
                  ["customer_number", "first_name", "last_name", "birth_date"], gold.customer_rows)
    ref_index = report_date.year * 12 + report_date.month
    return out.select(
        "customer_key", "customer_number", "first_name", "last_name",
        whole_years("birth_date", report_date).alias("age"),
        "orders", "total_sales", "total_quantity", "products", "first_order_date", "last_order_date",
        (month_index("last_order_date") - month_index("first_order_date")).cast("int").alias("lifespan_months"),
        (F.lit(ref_index) - month_index("last_order_date")).cast("int").alias("recency_months"),
        _ratio(F.col("total_sales"), F.col("orders")).alias("avg_order_value"),
    )


def top_customers_per_country(gold: GoldModel, top: int = 10) -> DataFrame:
    """The ``top`` customers by total sales in each country, ties kept.

    ``rank() <= top`` is planned as a group limit that also runs before the
    shuffle, so a large country sends at most its local top rows per
    partition to the final ranking."""
    totals = (gold.fact_sales.filter(F.col("customer_key").isNotNull())
              .groupBy("customer_key").agg(_sum_long("sales_amount").alias("total_sales")))
    with_attrs = _lookup(totals, gold.dim_customers, "customer_key", ["country", "customer_number"],
                         gold.customer_rows)
    w = Window.partitionBy("country").orderBy(F.col("total_sales").desc_nulls_last())
    ranked = with_attrs.withColumn("sales_rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("sales_rank") <= top).select(
        "country", "customer_key", "customer_number", "total_sales", "sales_rank")


def sales_by_age_band(gold: GoldModel, report_date: _dt.date = REPORT_DATE, width: int = 10) -> DataFrame:
    """Customers, orders and sales per age band of ``width`` years (NULL age is one band)."""
    per_order = (gold.fact_sales.filter(F.col("customer_key").isNotNull())
                 .groupBy("customer_key", "order_number").agg(_sum_long("sales_amount").alias("sales")))
    bands = gold.dim_customers.select(
        "customer_key",
        (F.floor(whole_years("birth_date", report_date) / width) * width).cast("int").alias("age_band"))
    joined = per_order.join(bounded_broadcast(bands, known_rows=gold.customer_rows), "customer_key", "left")
    return joined.groupBy("age_band").agg(
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("sales").alias("total_sales"),
    )


def customer_cohort_retention(gold: GoldModel) -> DataFrame:
    """Customers active in each month since their first order month, per cohort."""
    active = (gold.fact_sales.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", month_start("order_date").alias("order_month")).distinct())
    w = Window.partitionBy("customer_key")
    with_cohort = active.withColumn("cohort_month", F.min("order_month").over(w))
    with_cohort = with_cohort.withColumn(
        "months_since", (month_index("order_month") - month_index("cohort_month")).cast("int"))
    sizes = with_cohort.filter(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    counts = with_cohort.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"))


def inactive_customers(gold: GoldModel) -> DataFrame:
    """Customer dimension rows with no sales at all."""
    sold = gold.fact_sales.select("customer_key").filter(F.col("customer_key").isNotNull()).distinct()
    return gold.dim_customers.join(sold, "customer_key", "left_anti")


def new_customers_monthly(gold: GoldModel) -> DataFrame:
    """New customers per month of record creation and the running total."""
    monthly = (gold.dim_customers.filter(F.col("create_date").isNotNull())
               .groupBy(month_start("create_date").alias("create_month"))
               .agg(F.countDistinct("customer_id").alias("new_customers")))
    # One row per calendar month, so the running total's single window is small.
    running = Window.orderBy("create_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_customers", F.sum("new_customers").over(running).cast("long"))


def rfm_segments(gold: GoldModel, report_date: _dt.date = REPORT_DATE, bins: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``bins`` by rank among customers.

    A customer's score is ``1 + floor(bins * w / n)`` with ``w`` the customers
    strictly worse on that measure.  ``w`` comes from ``count_below``, a
    distributed rank, so no step sorts all customers in one task."""
    per_customer = (gold.fact_sales.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                    .groupBy("customer_key").agg(
                        F.datediff(F.lit(report_date), F.max("order_date")).cast("int").alias("recency_days"),
                        F.countDistinct("order_number").alias("frequency"),
                        F.coalesce(_sum_long("sales_amount"), F.lit(0).cast("long")).alias("monetary")))
    # The three ranks and the customer count all read this aggregate; pin it
    # once (a reliable checkpoint) instead of recomputing the fact for each.
    ensure_checkpoint_dir(per_customer.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    n = per_customer.count()
    scored = count_below(per_customer, "recency_days", "__r", descending=True)
    scored = count_below(scored, "frequency", "__f")
    scored = count_below(scored, "monetary", "__m")

    def score(w: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(bins) * F.col(w) / F.lit(max(n, 1)))).cast("int")

    return scored.select("customer_key", "recency_days", "frequency", "monetary",
                         score("__r").alias("r_score"), score("__f").alias("f_score"), score("__m").alias("m_score"))


#: Spending above which a long-standing customer is a VIP, and the lifespan
#: in months that makes a customer long-standing.
VIP_SPENDING = 5000
LONG_STANDING_MONTHS = 12


def customer_segments(gold: GoldModel, vip_spending: int = VIP_SPENDING,
                      long_standing_months: int = LONG_STANDING_MONTHS) -> DataFrame:
    """Customers grouped by spending and lifespan: 'VIP' (long-standing, spent
    more than ``vip_spending``), 'Regular' (long-standing, spent less) and
    'New' (lifespan under ``long_standing_months`` or no dated order), with
    customers and sales per segment."""
    per_customer = (gold.fact_sales.filter(F.col("customer_key").isNotNull())
                    .groupBy("customer_key").agg(
                        _sum_long("sales_amount").alias("sales"),
                        (month_index(F.max("order_date")) - month_index(F.min("order_date"))).alias("lifespan")))
    spent = F.coalesce(F.col("sales"), F.lit(0))
    long_standing = F.coalesce(F.col("lifespan") >= long_standing_months, F.lit(False))
    segment = (F.when(long_standing & (spent > vip_spending), F.lit("VIP"))
               .when(long_standing, F.lit("Regular")).otherwise(F.lit("New")))
    return per_customer.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("total_sales"))


# ----- product reports -------------------------------------------------------

def product_report(gold: GoldModel) -> DataFrame:
    """Per product: orders, customers, sales, quantity, first and last sale and
    average selling price."""
    per_product = (gold.fact_sales.filter(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(
                       F.countDistinct("order_number").alias("orders"),
                       F.countDistinct("customer_key").alias("customers"),
                       _sum_long("sales_amount").alias("total_sales"),
                       _sum_long("quantity").alias("total_quantity"),
                       F.min("order_date").alias("first_order_date"),
                       F.max("order_date").alias("last_order_date")))
    out = _lookup(per_product, gold.dim_products, "product_key",
                  ["product_number", "product_name", "category", "cost"], gold.product_rows)
    return out.select("product_key", "product_number", "product_name", "category", "cost", "orders", "customers",
                      "total_sales", "total_quantity", "first_order_date", "last_order_date",
                      _ratio(F.col("total_sales"), F.col("total_quantity")).alias("avg_selling_price"))


def unsold_products(gold: GoldModel) -> DataFrame:
    """Current products with no sales at all."""
    sold = gold.fact_sales.select("product_key").filter(F.col("product_key").isNotNull()).distinct()
    return gold.dim_products.join(sold, "product_key", "left_anti")


def top_products_per_category(gold: GoldModel, top: int = 5) -> DataFrame:
    """The ``top`` products by total sales in each category, ties kept."""
    totals = (gold.fact_sales.filter(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(_sum_long("sales_amount").alias("total_sales")))
    with_attrs = _lookup(totals, gold.dim_products, "product_key", ["category", "product_name"], gold.product_rows)
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last())
    ranked = with_attrs.withColumn("sales_rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("sales_rank") <= top).select(
        "category", "product_key", "product_name", "total_sales", "sales_rank")


def product_yearly_performance(gold: GoldModel) -> DataFrame:
    """Each product's yearly sales against its average year and the previous year."""
    yearly = (gold.fact_sales.filter(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("product_key", F.year("order_date").alias("order_year"))
              .agg(_sum_long("sales_amount").alias("current_sales")))
    per_product = Window.partitionBy("product_key")
    by_year = Window.partitionBy("product_key").orderBy("order_year")
    out = (yearly
           .withColumn("avg_sales", F.avg("current_sales").over(per_product))
           .withColumn("__prev_year", F.lag("order_year").over(by_year))
           .withColumn("__prev_sales", F.lag("current_sales").over(by_year)))
    out = out.withColumn("prev_year_sales", F.when(F.col("__prev_year") == F.col("order_year") - 1,
                                                   F.col("__prev_sales")))
    out = _lookup(out, gold.dim_products, "product_key", ["product_name"], gold.product_rows)
    return out.select(
        F.col("order_year").cast("int"), "product_key", "product_name", "current_sales", "avg_sales",
        (F.col("current_sales") - F.col("avg_sales")).alias("diff_avg"),
        "prev_year_sales", (F.col("current_sales") - F.col("prev_year_sales")).alias("diff_prev"))


def category_sales_share(gold: GoldModel) -> DataFrame:
    """Each category's sales and its percentage of all sales."""
    per_product = (gold.fact_sales.filter(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(_sum_long("sales_amount").alias("sales")))
    with_cat = _lookup(per_product, gold.dim_products, "product_key", ["category"], gold.product_rows)
    per_cat = with_cat.groupBy("category").agg(F.sum("sales").alias("total_sales"))
    # One row per category, so the grand total's window is small.
    grand = F.sum("total_sales").over(Window.partitionBy(F.lit(1)))
    return per_cat.select("category", "total_sales",
                          (F.lit(100.0) * _ratio(F.col("total_sales"), grand)).alias("share_pct"))


def category_sales_forecast(gold: GoldModel, horizon: int = 3) -> DataFrame:
    """Least-squares linear trend of each category's monthly sales and a
    forecast for the next ``horizon`` months.

    Months without sales count as 0 between a category's first and last
    month.  The fit needs only sums over months (n, sum t, sum t^2 over the
    full month range in closed form; sum y, sum t*y over months with sales),
    so the zero months are never materialised."""
    fact = gold.fact_sales.filter(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    per_product_month = fact.groupBy("product_key", month_start("order_date").alias("month")).agg(
        _sum_long("sales_amount").alias("sales"))
    with_cat = _lookup(per_product_month, gold.dim_products, "product_key", ["category"], gold.product_rows)
    monthly = with_cat.groupBy("category", "month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("y"))
    first = F.min(month_index("month")).over(Window.partitionBy("category"))
    monthly = monthly.withColumn("t", (month_index("month") - first).cast("double"))
    fits = monthly.groupBy("category").agg(
        F.max("t").alias("T"), F.max("month").alias("last_month"),
        F.sum(F.col("y").cast("double")).alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    n = F.col("T") + 1
    st = F.col("T") * (F.col("T") + 1) / 2
    stt = F.col("T") * (F.col("T") + 1) * (2 * F.col("T") + 1) / 6
    denom = n * stt - st * st
    slope = F.when(F.col("T") == 0, F.lit(0.0)).otherwise((n * F.col("sty") - st * F.col("sy")) / denom)
    fits = fits.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * st) / n)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    out = fits.select("*", steps)
    return out.select(
        "category", F.col("h").cast("int"),
        F.add_months("last_month", F.col("h")).alias("forecast_month"),
        "intercept", "slope",
        (F.col("intercept") + F.col("slope") * (F.col("T") + F.col("h"))).alias("forecast"))


# ----- time series -------------------------------------------------------------

def monthly_sales_trend(gold: GoldModel) -> DataFrame:
    """Monthly sales, quantity, customers, orders and lines.

    Lines are first summed per month, order and customer, so that the two
    distinct counts expand orders and not lines."""
    per_order = (gold.fact_sales.filter(F.col("order_date").isNotNull())
                 .groupBy(month_start("order_date").alias("order_month"), "order_number", "customer_key").agg(
                     _sum_long("sales_amount").alias("sales"), _sum_long("quantity").alias("quantity"),
                     F.count(F.lit(1)).alias("order_lines")))
    return per_order.groupBy("order_month").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.countDistinct("order_number").alias("total_orders"),
        F.sum("order_lines").alias("lines"))


def running_monthly_sales(gold: GoldModel) -> DataFrame:
    """Monthly sales with the running total, a three-month moving average
    (over months with rows) and the month's average price."""
    monthly = (gold.fact_sales.filter(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("order_month")).agg(
                   _sum_long("sales_amount").alias("total_sales"),
                   F.avg("price").alias("avg_price")))
    # One row per calendar month, so these windows without a partition are small.
    filled = F.coalesce(F.col("total_sales"), F.lit(0))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    moving = Window.orderBy("order_month").rowsBetween(-2, 0)
    return monthly.select(
        "order_month", "total_sales",
        F.sum(filled).over(running).cast("long").alias("running_total_sales"),
        F.avg(filled.cast("double")).over(moving).alias("moving_avg_sales"),
        "avg_price").orderBy("order_month")


def sales_by_country_year(gold: GoldModel) -> DataFrame:
    """Yearly sales, quantity, customers and orders per customer country."""
    per_order = (gold.fact_sales.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy("customer_key", F.year("order_date").alias("order_year"), "order_number")
                 .agg(_sum_long("sales_amount").alias("sales"), _sum_long("quantity").alias("qty")))
    joined = _lookup(per_order, gold.dim_customers, "customer_key", ["country", "customer_id"], gold.customer_rows)
    return joined.groupBy("country", F.col("order_year").cast("int").alias("order_year")).agg(
        F.sum("sales").alias("total_sales"), F.sum("qty").alias("total_quantity"),
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_number").alias("orders"))


def order_summary(gold: GoldModel) -> DataFrame:
    """Per order: lines, quantity, amount, dates, customers and products."""
    return (gold.fact_sales.filter(F.col("order_number").isNotNull())
            .groupBy("order_number").agg(
                F.count(F.lit(1)).alias("lines"),
                _sum_long("quantity").alias("total_quantity"),
                _sum_long("sales_amount").alias("total_sales"),
                F.min("order_date").alias("order_date"),
                F.max("shipping_date").alias("last_shipping_date"),
                F.countDistinct("customer_key").alias("customers"),
                F.countDistinct("product_key").alias("products")))


# ----- silver sales ------------------------------------------------------------

def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Monthly shipping lead times, early shipments and late shipments."""
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("order_month")).agg(
                F.count(F.lit(1)).alias("lines"),
                F.avg(days).alias("avg_ship_days"),
                F.max(days).cast("int").alias("max_ship_days"),
                F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_lines"),
                F.count_if(F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt")))
                .alias("late_lines")))


def order_pairs(items: DataFrame, block: int = BASKET_BLOCK, tasks: int = 1) -> DataFrame:
    """``product_a, product_b`` for every two products of an order, from distinct ``order, product`` rows.

    An order of more than ``block`` products is cut into blocks by a hash of the
    product, and each pair of blocks is a join key of its own.  No task then forms
    much more than ``block`` squared pairs of one key, however large the order.  The keys are dealt
    to ``tasks`` tasks, and to no fewer than the session shuffles to."""
    tasks = max(tasks, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    large = (items.groupBy("order").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > block)
             .select("order", F.ceil(F.col("__n") / block).cast("int").alias("__blocks")))
    dealt = items.join(bounded_broadcast(large), "order", "left").withColumn("__blocks", F.coalesce("__blocks", F.lit(1)))
    own, others = F.pmod(F.xxhash64("product"), F.col("__blocks")).cast("int"), F.sequence(F.lit(0), F.col("__blocks") - 1)
    a = dealt.select("order", F.col("product").alias("product_a"), own.alias("__x"), F.explode(others).alias("__y"))
    b = dealt.select("order", F.col("product").alias("product_b"), own.alias("__y"), F.explode(others).alias("__x"))
    keys = ["order", "__x", "__y"]
    return a.repartition(tasks, *keys).join(b.repartition(tasks, *keys), keys).filter(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def basket_product_pairs(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    Products in fewer than ``min_orders`` orders cannot be in such a pair, so
    they are removed before pairs are formed (exact pruning).  The number of tasks that form
    pairs grows with the lines, so that each needs the same memory however many there are."""
    items = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
             .select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).distinct())
    n_orders, n_items = items.groupBy("order").count().agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    frequent = items.groupBy("product").agg(F.count(F.lit(1)).alias("__orders")).filter(
        F.col("__orders") >= min_orders).select("product")
    kept = items.join(frequent, "product", "left_semi")
    counted = order_pairs(kept, tasks=n_items // BASKET_ROWS + 1).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.filter(F.col("orders") >= min_orders).select(
        "product_a", "product_b", "orders",
        (F.col("orders").cast("double") / F.lit(float(max(n_orders, 1)))).alias("support"))


def product_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue, cost and gross margin per product number, at the cost of the version valid on the order date.

    Where several versions are valid the highest cost counts.  Lines are
    summed per product and day before versions are looked up, so a hot product brings one
    row per day to the join.  All versions of a product come in one row, so no line can count
    twice and the days need no second grouping.  Lines without a
    valid version, amount or quantity count as lines but carry no money."""
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = (sales.filter(F.col("sls_prd_key").isNotNull() & F.col("sls_order_dt").isNotNull())
            .groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
                F.count(F.lit(1)).alias("day_lines"), F.count(F.when(complete, 1)).alias("complete"),
                F.sum(F.when(complete, F.col("sls_sales").cast("long"))).alias("amount"),
                F.sum(F.when(complete, F.col("sls_quantity").cast("long"))).alias("units")))
    versions = (products.filter(F.col("prd_start_dt").isNotNull())
                .groupBy(match_key("prd_key").alias("product_number"), "prd_start_dt", "prd_end_dt")
                .agg(F.max(F.col("prd_cost").cast("long")).alias("version_cost"))
                .groupBy("product_number").agg(F.collect_list(F.struct("prd_start_dt", "prd_end_dt", "version_cost")).alias("versions")))
    valid = F.filter("versions", lambda v: (v.prd_start_dt <= F.col("day")) & (v.prd_end_dt.isNull() | (F.col("day") <= v.prd_end_dt)))
    costed = days.join(versions, "product_number", "left").withColumn("valid_costs", F.transform(valid, lambda v: v.version_cost)).select(
        "*", (F.size("valid_costs") > 0).alias("valid"), F.array_max("valid_costs").alias("unit_cost"))
    return (costed.groupBy("product_number", F.year("day").alias("order_year")).agg(
        F.sum("day_lines").alias("lines"),
        F.sum(F.when(F.col("valid"), F.col("complete")).otherwise(0)).alias("costed_lines"),
        F.sum(F.when(F.col("valid"), F.col("amount"))).alias("revenue"),
        F.sum(F.when(F.col("valid"), F.col("units") * F.col("unit_cost"))).alias("cost"))
        .withColumn("margin", F.col("revenue") - F.col("cost")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the bronze tables and the stored silver and gold tables.
# --------------------------------------------------------------------------

def _gold(body: str) -> str:
    return f"WITH {GOLD_CTES}\n{body}"


_AGE_SQL = ("(2025 - year(birth_date) - CASE WHEN month(birth_date) > 1 OR (month(birth_date) = 1 "
            "AND day(birth_date) > 1) THEN 1 ELSE 0 END)")

CUSTOMER_REPORT_SQL = _gold(f"""
SELECT a.customer_key, c.customer_number, c.first_name, c.last_name,
       CAST({_AGE_SQL.replace('birth_date', 'c.birth_date')} AS INTEGER) AS age,
       a.orders, a.total_sales, a.total_quantity, a.products, a.first_order_date, a.last_order_date,
       CAST((year(a.last_order_date) * 12 + month(a.last_order_date))
            - (year(a.first_order_date) * 12 + month(a.first_order_date)) AS INTEGER) AS lifespan_months,
       CAST((2025 * 12 + 1) - (year(a.last_order_date) * 12 + month(a.last_order_date)) AS INTEGER) AS recency_months,
       CASE WHEN a.orders = 0 OR a.total_sales IS NULL THEN NULL ELSE a.total_sales::DOUBLE / a.orders END
         AS avg_order_value
FROM (SELECT customer_key, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             CAST(count(DISTINCT product_key) AS BIGINT) AS products,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM g_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) a
LEFT JOIN g_customers c ON c.customer_key = a.customer_key""")

PRODUCT_REPORT_SQL = _gold("""
SELECT a.product_key, p.product_number, p.product_name, p.category, p.cost, a.orders, a.customers,
       a.total_sales, a.total_quantity, a.first_order_date, a.last_order_date,
       CASE WHEN a.total_quantity = 0 OR a.total_quantity IS NULL OR a.total_sales IS NULL THEN NULL
            ELSE a.total_sales::DOUBLE / a.total_quantity END AS avg_selling_price
FROM (SELECT product_key, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
             CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM g_sales WHERE product_key IS NOT NULL GROUP BY product_key) a
LEFT JOIN g_products p ON p.product_key = a.product_key""")

TOP_CUSTOMERS_PER_COUNTRY_SQL = _gold("""
SELECT country, customer_key, customer_number, total_sales, sales_rank FROM (
  SELECT c.country, a.customer_key, c.customer_number, a.total_sales,
         CAST(rank() OVER (PARTITION BY c.country ORDER BY a.total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
  FROM (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM g_sales
        WHERE customer_key IS NOT NULL GROUP BY customer_key) a
  LEFT JOIN g_customers c ON c.customer_key = a.customer_key) r
WHERE sales_rank <= 10""")

SALES_BY_AGE_BAND_SQL = _gold(f"""
SELECT CAST(floor({_AGE_SQL.replace('birth_date', 'c.birth_date')} / 10) * 10 AS INTEGER) AS age_band,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM g_sales f LEFT JOIN g_customers c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY 1""")

CUSTOMER_COHORT_RETENTION_SQL = _gold("""
, active AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS order_month
             FROM g_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_key, min(order_month) AS cohort_month FROM active GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT k.cohort_month,
       CAST((year(a.order_month) * 12 + month(a.order_month)) - (year(k.cohort_month) * 12 + month(k.cohort_month))
            AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM active a JOIN cohorts k USING (customer_key) JOIN sizes s ON s.cohort_month = k.cohort_month
GROUP BY k.cohort_month, 2, s.cohort_size""".lstrip())

INACTIVE_CUSTOMERS_SQL = _gold(
    "SELECT * FROM g_customers c WHERE NOT EXISTS (SELECT 1 FROM g_sales f WHERE f.customer_key = c.customer_key)")

UNSOLD_PRODUCTS_SQL = _gold(
    "SELECT * FROM g_products p WHERE NOT EXISTS (SELECT 1 FROM g_sales f WHERE f.product_key = p.product_key)")

NEW_CUSTOMERS_MONTHLY_SQL = _gold("""
SELECT create_month, new_customers,
       CAST(sum(new_customers) OVER (ORDER BY create_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS cumulative_customers
FROM (SELECT date_trunc('month', create_date)::DATE AS create_month,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS new_customers
      FROM g_customers WHERE create_date IS NOT NULL GROUP BY 1) m""")

RFM_SEGMENTS_SQL = _gold("""
, base AS (SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
                  CAST(count(DISTINCT order_number) AS BIGINT) AS frequency,
                  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
           FROM g_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key),
n AS (SELECT count(*) AS n FROM base)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM base""".lstrip())

MONTHLY_SALES_TREND_SQL = _gold("""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders, CAST(count(*) AS BIGINT) AS lines
FROM g_sales WHERE order_date IS NOT NULL GROUP BY 1""")

RUNNING_MONTHLY_SALES_SQL = _gold("""
SELECT order_month, total_sales,
       CAST(sum(coalesce(total_sales, 0)) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_total_sales,
       avg(coalesce(total_sales, 0)::DOUBLE) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_avg_sales,
       avg_price
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             avg(price) AS avg_price
      FROM g_sales WHERE order_date IS NOT NULL GROUP BY 1) m
ORDER BY order_month""")

CATEGORY_SALES_SHARE_SQL = _gold("""
SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM g_sales f LEFT JOIN g_products p ON p.product_key = f.product_key
      WHERE f.product_key IS NOT NULL GROUP BY p.category) c""")

PRODUCT_YEARLY_PERFORMANCE_SQL = _gold("""
, yearly AS (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
                    CAST(sum(sales_amount) AS BIGINT) AS current_sales
             FROM g_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.order_year, y.product_key, p.product_name, y.current_sales,
       avg(y.current_sales) OVER (PARTITION BY y.product_key) AS avg_sales,
       y.current_sales - avg(y.current_sales) OVER (PARTITION BY y.product_key) AS diff_avg,
       prev.current_sales AS prev_year_sales, y.current_sales - prev.current_sales AS diff_prev
FROM yearly y
LEFT JOIN yearly prev ON prev.product_key = y.product_key AND prev.order_year = y.order_year - 1
LEFT JOIN g_products p ON p.product_key = y.product_key""".lstrip())

TOP_PRODUCTS_PER_CATEGORY_SQL = _gold("""
SELECT category, product_key, product_name, total_sales, sales_rank FROM (
  SELECT p.category, a.product_key, p.product_name, a.total_sales,
         CAST(rank() OVER (PARTITION BY p.category ORDER BY a.total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
  FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM g_sales
        WHERE product_key IS NOT NULL GROUP BY product_key) a
  LEFT JOIN g_products p ON p.product_key = a.product_key) r
WHERE sales_rank <= 5""")

SALES_BY_COUNTRY_YEAR_SQL = _gold("""
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders
FROM g_sales f LEFT JOIN g_customers c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL AND f.order_date IS NOT NULL
GROUP BY 1, 2""")

ORDER_SUMMARY_SQL = _gold("""
SELECT order_number, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, min(order_date) AS order_date,
       max(shipping_date) AS last_shipping_date, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
       CAST(count(DISTINCT product_key) AS BIGINT) AS products
FROM g_sales WHERE order_number IS NOT NULL GROUP BY order_number""")

CATEGORY_SALES_FORECAST_SQL = _gold("""
, monthly AS (SELECT p.category, date_trunc('month', f.order_date)::DATE AS month,
                     coalesce(sum(f.sales_amount), 0)::DOUBLE AS y
              FROM g_sales f LEFT JOIN g_products p ON p.product_key = f.product_key
              WHERE f.product_key IS NOT NULL AND f.order_date IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT category, min(month) AS first_month, max(month) AS last_month FROM monthly GROUP BY category),
series AS (SELECT b.category, m.month::DATE AS month,
                  (year(m.month) * 12 + month(m.month)) - (year(b.first_month) * 12 + month(b.first_month)) AS t
           FROM bounds b, LATERAL (SELECT unnest(generate_series(b.first_month::TIMESTAMP, b.last_month::TIMESTAMP,
                                                                 INTERVAL 1 MONTH)) AS month) m),
filled AS (SELECT s.category, s.t::DOUBLE AS t, coalesce(m.y, 0) AS y FROM series s
           LEFT JOIN monthly m ON m.category IS NOT DISTINCT FROM s.category AND m.month = s.month),
fit AS (SELECT category, max(t) AS tl,
               CASE WHEN max(t) = 0 THEN 0.0 ELSE regr_slope(y, t) END AS slope,
               CASE WHEN max(t) = 0 THEN avg(y) ELSE regr_intercept(y, t) END AS intercept
        FROM filled GROUP BY category)
SELECT f.category, CAST(h AS INTEGER) AS h, (b.last_month + to_months(CAST(h AS INTEGER)))::DATE AS forecast_month,
       f.intercept, f.slope, f.intercept + f.slope * (f.tl + h) AS forecast
FROM fit f JOIN bounds b ON b.category IS NOT DISTINCT FROM f.category, range(1, 4) r(h)""".lstrip())

SHIPPING_LEAD_TIMES_SQL = f"""WITH {SILVER_CTES}
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, CAST(count(*) AS BIGINT) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       CAST(count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS BIGINT) AS early_lines,
       CAST(count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS BIGINT) AS late_lines
FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1"""

BASKET_PRODUCT_PAIRS_SQL = f"""WITH {SILVER_CTES}
, items AS (SELECT DISTINCT sls_ord_num AS ord, sls_prd_key AS product FROM s_sales
            WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT count(DISTINCT ord) AS n FROM items)
SELECT a.product AS product_a, b.product AS product_b, CAST(count(*) AS BIGINT) AS orders,
       count(*)::DOUBLE / (SELECT n FROM n) AS support
FROM items a JOIN items b ON a.ord = b.ord AND a.product < b.product
GROUP BY 1, 2 HAVING count(*) >= 2"""

CUSTOMER_SEGMENTS_SQL = _gold("""
SELECT CASE WHEN lifespan >= 12 AND coalesce(sales, 0) > 5000 THEN 'VIP'
            WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END AS segment,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS total_sales
FROM (SELECT customer_key, sum(sales_amount) AS sales,
             (year(max(order_date)) * 12 + month(max(order_date)))
             - (year(min(order_date)) * 12 + month(min(order_date))) AS lifespan
      FROM g_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) c
GROUP BY 1""")
