"""Audits that explain what the layers drop, change or multiply.

These look at the same tables as the loads but report, row by row or value
by value, where data is lost, repaired or duplicated: padding and blanks in
raw strings, codes that fall back to N/A, dates that will not convert,
repaired amounts, deduplicated customers, repeated lines and keys, and the
fan-out of the fact joins.  The ``*_SQL`` constants state each result in SQL
over the bronze tables (DuckDB).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import amounts, codes, dates
from strata.functions.text import has_leading_space, has_trailing_space, is_blank, match_key
from strata.operators import model
from strata.operators.sequence import neighbours
from strata.plans.gold import GOLD_CTES, GoldModel
from strata.plans.silver import SILVER_CTES, VERSION_TIEBREAK
from strata.schemas import BRONZE, TABLE_ORDER

#: String columns of each source table, profiled by ``bronze_padding_profile``.
STRING_COLUMNS = {t: [f.name for f in BRONZE[t].fields if f.dataType.simpleString() == "string"]
                  for t in TABLE_ORDER}

#: Code columns of the source tables and the silver rule that maps them:
#: (table, column, mapping, compared trimmed on both sides).
CODE_RULES = [
    ("crm_cust_info", "cst_marital_status", codes.MARITAL_STATUS, False),
    ("crm_cust_info", "cst_gndr", codes.CRM_GENDER, False),
    ("crm_prd_info", "prd_line", codes.PRODUCT_LINE, True),
    ("erp_cust_az12", "gen", codes.ERP_GENDER, True),
    ("erp_loc_a101", "country", codes.COUNTRY, True),
]

RAW_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def bronze_padding_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """NULLs, blanks and leading or trailing spaces of every raw string column.

    One aggregation pass per table computes all its columns' counts, then
    the counts are unpivoted into one row per column."""
    parts = []
    for table in TABLE_ORDER:
        cols = STRING_COLUMNS[table]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in cols:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                     F.count_if(is_blank(c)).alias(f"{c}__blank"),
                     F.count_if(F.coalesce(has_leading_space(c), F.lit(False))).alias(f"{c}__leading"),
                     F.count_if(F.coalesce(has_trailing_space(c), F.lit(False))).alias(f"{c}__trailing")]
        stats = bronze[table].agg(*aggs)
        per_column = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__blank").alias("blank"), F.col(f"{c}__leading").alias("leading"),
                     F.col(f"{c}__trailing").alias("trailing")) for c in cols]))
        parts.append(stats.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"),
                                  per_column.alias("s")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", F.col("s.column_name").alias("column_name"), F.col("rows").cast("long"),
                      *[F.col(f"s.{k}").cast("long").alias(k) for k in ("nulls", "blank", "leading", "trailing")])


def unmapped_codes(bronze: dict[str, DataFrame]) -> DataFrame:
    """Raw code values (exact, NULL included) that their silver rule maps to N/A, with row counts."""
    parts = [
        bronze[table].filter(codes.maps_to_unknown(col, mapping, trim))
        .groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(col).alias("column_name"), "raw_value", "rows")
        for table, col, mapping, trim in CODE_RULES
    ]
    return reduce(DataFrame.unionByName, parts)


def invalid_raw_dates(sales: DataFrame) -> DataFrame:
    """Raw integer dates that will not become dates, by column, value and reason.

    The three date columns are unpivoted in one pass over the table."""
    stacked = sales.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in RAW_DATE_COLUMNS])).alias("d"))
    stacked = stacked.select("d.column_name", "d.raw_value").withColumn("reason", dates.int_date_problem("raw_value"))
    return (stacked.filter(F.col("reason").isNotNull())
            .groupBy("column_name", "raw_value", "reason").agg(F.count(F.lit(1)).alias("rows")))


def sales_amount_repairs(sales: DataFrame) -> DataFrame:
    """Order lines whose amount or price the silver repair changes, raw and repaired."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    out = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        F.col(s).alias("raw_sales"), F.col(q).alias("raw_quantity"), F.col(p).alias("raw_price"),
        amounts.repaired_amount(s, q, p).alias("new_sales"), amounts.repaired_price(s, q, p).alias("new_price"))
    out = out.withColumn("sales_changed", ~F.col("new_sales").eqNullSafe(F.col("raw_sales")))
    out = out.withColumn("price_changed", ~F.col("new_price").eqNullSafe(F.col("raw_price")))
    return out.filter(F.col("sales_changed") | F.col("price_changed"))


def customer_dedup_dropped(customers: DataFrame) -> DataFrame:
    """Raw customer rows the silver deduplication discards, with the reason.

    The kept row of each id is found with an aggregation (the smallest
    ordering key, map-side combined), not a window, so an id repeated on a
    huge number of rows is never sorted in one task.  Rows differing from
    the kept row are 'superseded'; extra copies of the kept row are emitted
    from their count.  With the silver rows these are exactly the input."""
    cols = customers.columns
    others = [c for c in cols if c not in ("cst_id", "cst_create_date")]
    rank_key = F.struct(
        F.col("cst_create_date").isNull().alias("k0"),
        F.date_diff(F.lit(_dt.date(9999, 12, 31)), F.col("cst_create_date")).alias("k1"),
        *[F.col(c).alias(f"k_{c}") for c in others],
        F.col("cst_create_date").alias("k_date"))
    keyed = customers.filter(F.col("cst_id").isNotNull())
    winners = keyed.groupBy("cst_id").agg(F.min(rank_key).alias("__w"))
    joined = keyed.join(winners, "cst_id")
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"__w.k_{c}")) for c in others]
                  + [F.col("cst_create_date").eqNullSafe(F.col("__w.k_date"))])
    superseded = joined.filter(~same).select(*cols, F.lit("superseded").alias("reason"))
    copies = (joined.filter(same).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") > 1)
              .select(*cols, F.explode(F.sequence(F.lit(2), F.col("__n").cast("int"))).alias("__copy"))
              .select(*cols, F.lit("superseded").alias("reason")))
    nulls = customers.filter(F.col("cst_id").isNull()).select(*cols, F.lit("null_id").alias("reason"))
    return nulls.unionByName(superseded).unionByName(copies)


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Raw order lines delivered more than once, with their number of copies."""
    return sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def product_cost_history(bronze_products: DataFrame) -> DataFrame:
    """Each product version with its position, derived validity and cost change.

    Versions are grouped by the raw key (ignoring case and trailing spaces)
    and ordered exactly as the silver validity step orders them; neighbours
    come from ``sequence.neighbours`` (a window, or global positions when a
    key has too many versions for one task).  The other columns follow the
    silver rules."""
    costed = bronze_products.withColumn("__cost", F.coalesce(F.col("prd_cost"), F.lit(0)))
    out = neighbours(costed, match_key("prd_key"), ["prd_start_dt", *VERSION_TIEBREAK],
                          ["prd_start_dt", "__cost"], rank="version")
    return out.select(
        "prd_id",
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("prd_cat_id"),
        F.substring(F.rtrim("prd_key"), 7, 1 << 30).alias("prd_key"),
        F.col("version").cast("int"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("__next_prd_start_dt").cast("date"), 1).alias("prd_end_dt"),
        F.col("__cost").cast("int").alias("prd_cost"),
        (F.col("__cost") - F.col("__prev___cost")).cast("int").alias("cost_change"))


def product_category_orphans(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of products (NULL is one group) with no category master row."""
    per_id = products.groupBy("prd_cat_id").agg(
        F.count(F.lit(1)).alias("product_versions"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("current_products"))
    known = categories.select(match_key("id").alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    known = model.bounded_broadcast(known)
    return per_id.join(known, match_key("prd_cat_id") == F.col("__k"), "left_anti")


def fact_fanout_lines(sales: DataFrame, gold: GoldModel) -> DataFrame:
    """Silver order lines that the fact repeats because a natural key matches
    several dimension rows.

    Match counts are aggregated per natural key on each dimension first, so
    the sales side joins one row per key."""
    pm = (gold.dim_products.groupBy(match_key("product_number").alias("__pk"))
          .agg(F.count(F.lit(1)).alias("product_matches")).filter(F.col("__pk").isNotNull()))
    cm = (gold.dim_customers.groupBy(F.col("customer_id").alias("__ck"))
          .agg(F.count(F.lit(1)).alias("customer_matches")).filter(F.col("__ck").isNotNull()))
    pm = model.bounded_broadcast(pm, known_rows=gold.product_rows)
    cm = model.bounded_broadcast(cm, known_rows=gold.customer_rows)
    out = (sales.join(pm, match_key("sls_prd_key") == F.col("__pk"), "left")
           .join(cm, F.col("sls_cust_id") == F.col("__ck"), "left"))
    pmc = F.coalesce(F.col("product_matches"), F.lit(0))
    cmc = F.coalesce(F.col("customer_matches"), F.lit(0))
    return out.filter((pmc > 1) | (cmc > 1)).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        pmc.cast("long").alias("product_matches"), cmc.cast("long").alias("customer_matches"),
        (F.greatest(F.lit(1), pmc) * F.greatest(F.lit(1), cmc)).cast("long").alias("fact_rows"))


def erp_natural_key_duplicates(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP ids (ignoring case and trailing spaces) held by several rows after
    id alignment, with their row count and number of distinct rows."""
    def dupes(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        return (df.filter(F.col("cid").isNotNull())
                .groupBy(match_key("cid").alias("cid"))
                .agg(F.count(F.lit(1)).alias("duplicate_count"),
                     F.countDistinct(F.struct(*[F.col(c) for c in cols])).alias("distinct_values"))
                .filter(F.col("duplicate_count") > 1)
                .select(F.lit(table).alias("table_name"), "cid", "duplicate_count", "distinct_values"))
    return dupes(demographics, "erp_cust_az12", ["cid", "bdate", "gen"]).unionByName(
        dupes(locations, "erp_loc_a101", ["cid", "country"]))


def layer_row_reconciliation(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                             gold: GoldModel) -> DataFrame:
    """Rows of each source table in bronze, silver and its gold table.

    Each count is one distributed aggregation; only the counts themselves
    come back to the driver to form the small result."""
    gold_of = {"crm_cust_info": ("dim_customers", gold.dim_customers),
               "crm_prd_info": ("dim_products", gold.dim_products),
               "crm_sales_details": ("fact_sales", gold.fact_sales)}
    rows = []
    for table in TABLE_ORDER:
        b, s = bronze[table].count(), silver[table].count()
        name, g = None, None
        if table in gold_of:
            name, df = gold_of[table]
            g = df.count()
        rows.append((table, b, s, b - s, name, g))
    schema = ("table_name string, bronze_rows bigint, silver_rows bigint, dropped_rows bigint, "
              "gold_table string, gold_rows bigint")
    spark = bronze[TABLE_ORDER[0]].sparkSession
    return spark.createDataFrame(rows, schema)


def product_category_mismatch(products: DataFrame) -> DataFrame:
    """Rows of the product dimension whose product number also occurs under another category id.

    Sales carry the product number alone, so such numbers double their fact lines."""
    rows = products.withColumn("__number", match_key("product_number"))
    groups = (rows.groupBy("__number").agg(F.countDistinct(match_key("category_id")).alias("category_ids"))
              .filter(F.col("__number").isNotNull() & (F.col("category_ids") > 1)))
    return rows.join(groups, "__number").select("product_key", "product_id", "product_number", "category_id", "category",
                                                "subcategory", "category_ids")


def customer_source_reconciliation(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers that are missing from a source or whose CRM and ERP genders disagree.

    All three sources are counted in one aggregate over their union, which needs no join."""
    nothing = F.lit(None).cast("string")
    sources = [(customers, "cst_key", F.col("cst_gndr")), (demographics, "cid", F.col("gen")), (locations, "cid", nothing)]
    rows = reduce(DataFrame.unionByName, [
        df.select(match_key(key).alias("customer_number"), F.lit(i).alias("source"), gender.alias("gender"))
        for i, (df, key, gender) in enumerate(sources)]).filter(F.col("customer_number").isNotNull())

    def says(source: int, gender: str):
        return F.coalesce(F.max((F.col("source") == source) & (F.col("gender") == gender)), F.lit(False))

    counts = [F.count(F.when(F.col("source") == i, 1)).alias(name)
              for i, name in enumerate(("crm_rows", "demographics_rows", "location_rows"))]
    conflict = (says(0, "Male") & says(1, "Female")) | (says(0, "Female") & says(1, "Male"))
    return rows.groupBy("customer_number").agg(*counts, conflict.alias("gender_conflict")).filter(
        "gender_conflict or least(crm_rows, demographics_rows, location_rows) = 0")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the bronze tables and the stored silver and gold tables.
# --------------------------------------------------------------------------

def _profile_part(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}, ' ') = '') AS BIGINT) AS blank, "
            f"CAST(count(*) FILTER (WHERE starts_with({col}, ' ')) AS BIGINT) AS leading, "
            f"CAST(count(*) FILTER (WHERE ends_with({col}, ' ')) AS BIGINT) AS trailing FROM {table}")


BRONZE_PADDING_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_part(t, c) for t in TABLE_ORDER for c in STRING_COLUMNS[t])


def _unmapped_part(table: str, col: str, mapping: dict, trim: bool) -> str:
    key = f"upper(trim({col}, ' '))" if trim else f"upper(rtrim({col}, ' '))"
    listed = ", ".join(f"'{k}'" for k in mapping)
    return (f"SELECT '{col}' AS column_name, {col} AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM {table} "
            f"WHERE {col} IS NULL OR {key} NOT IN ({listed}) GROUP BY {col}")


UNMAPPED_CODES_SQL = "\nUNION ALL\n".join(_unmapped_part(*rule) for rule in CODE_RULES)

INVALID_RAW_DATES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, raw_value, reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT {c} AS raw_value,
         CASE WHEN {c} IS NULL THEN 'null' WHEN {c} = 0 THEN 'zero'
              WHEN length(CAST({c} AS VARCHAR)) <> 8 THEN 'length'
              WHEN try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date' END AS reason
  FROM crm_sales_details) d
WHERE reason IS NOT NULL GROUP BY raw_value, reason""" for c in RAW_DATE_COLUMNS)

SALES_AMOUNT_REPAIRS_SQL = """
SELECT *, new_sales IS DISTINCT FROM raw_sales AS sales_changed, new_price IS DISTINCT FROM raw_price AS price_changed
FROM (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales AS raw_sales, sls_quantity AS raw_quantity,
         sls_price AS raw_price,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS new_sales,
         CASE WHEN sls_price IS NULL THEN CAST(trunc(sls_sales::DOUBLE / nullif(sls_quantity, 0)) AS INTEGER)
              WHEN sls_price <= 0 THEN abs(sls_price) ELSE sls_price END AS new_price
  FROM crm_sales_details) r
WHERE new_sales IS DISTINCT FROM raw_sales OR new_price IS DISTINCT FROM raw_price"""

CUSTOMER_DEDUP_DROPPED_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       CASE WHEN cst_id IS NULL THEN 'null_id' ELSE 'superseded' END AS reason
FROM (
  SELECT *, CASE WHEN cst_id IS NULL THEN 2 ELSE row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) END AS rn
  FROM crm_cust_info) ranked
WHERE rn > 1"""

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, CAST(count(*) AS BIGINT) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""

PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS prd_cat_id, substring(rtrim(prd_key, ' '), 7) AS prd_key,
       CAST(row_number() OVER w AS INTEGER) AS version, CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER w AS DATE) - 1 AS prd_end_dt,
       coalesce(prd_cost, 0) AS prd_cost,
       CAST(coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS INTEGER) AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
             ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                      prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                      prd_end_dt ASC NULLS FIRST)"""

PRODUCT_CATEGORY_ORPHANS_SQL = f"""WITH {SILVER_CTES}
SELECT prd_cat_id, CAST(count(*) AS BIGINT) AS product_versions,
       CAST(count(*) FILTER (WHERE prd_end_dt IS NULL) AS BIGINT) AS current_products
FROM s_products p
WHERE NOT EXISTS (SELECT 1 FROM s_categories k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.prd_cat_id, ' ')))
GROUP BY prd_cat_id"""

FACT_FANOUT_LINES_SQL = f"""WITH {GOLD_CTES}
, pm AS (SELECT upper(rtrim(product_number, ' ')) AS k, count(*) AS n FROM g_products GROUP BY 1),
cm AS (SELECT customer_id AS k, count(*) AS n FROM g_customers GROUP BY 1)
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, CAST(coalesce(pm.n, 0) AS BIGINT) AS product_matches,
       CAST(coalesce(cm.n, 0) AS BIGINT) AS customer_matches,
       CAST(greatest(1, coalesce(pm.n, 0)) * greatest(1, coalesce(cm.n, 0)) AS BIGINT) AS fact_rows
FROM s_sales s
LEFT JOIN pm ON pm.k = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN cm ON cm.k = s.sls_cust_id
WHERE coalesce(pm.n, 0) > 1 OR coalesce(cm.n, 0) > 1"""

def _erp_dupes_sql(table: str, source: str, cols: str) -> str:
    return f"""SELECT '{table}' AS table_name, a.k AS cid, CAST(a.n AS BIGINT) AS duplicate_count,
       CAST(b.dv AS BIGINT) AS distinct_values
FROM (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM {source} WHERE cid IS NOT NULL GROUP BY 1
      HAVING count(*) > 1) a
JOIN (SELECT k, count(*) AS dv FROM (SELECT DISTINCT upper(rtrim(cid, ' ')) AS k, {cols} FROM {source}
                                     WHERE cid IS NOT NULL) d GROUP BY k) b ON a.k = b.k"""


ERP_NATURAL_KEY_DUPLICATES_SQL = (f"WITH {SILVER_CTES}\n"
                                  + _erp_dupes_sql("erp_cust_az12", "s_demographics", "cid, bdate, gen")
                                  + "\nUNION ALL\n"
                                  + _erp_dupes_sql("erp_loc_a101", "s_locations", "cid, country"))

LAYER_ROW_RECONCILIATION_SQL = f"""WITH {GOLD_CTES}
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS bronze_rows,
       (SELECT count(*) FROM s_customers) AS silver_rows,
       (SELECT count(*) FROM crm_cust_info) - (SELECT count(*) FROM s_customers) AS dropped_rows,
       'dim_customers' AS gold_table, (SELECT count(*) FROM g_customers) AS gold_rows
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM s_products),
       (SELECT count(*) FROM crm_prd_info) - (SELECT count(*) FROM s_products), 'dim_products',
       (SELECT count(*) FROM g_products)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM s_sales),
       (SELECT count(*) FROM crm_sales_details) - (SELECT count(*) FROM s_sales), 'fact_sales',
       (SELECT count(*) FROM g_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM s_demographics), 0,
       NULL, NULL
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM s_locations), 0, NULL, NULL
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM s_categories), 0,
       NULL, NULL"""
