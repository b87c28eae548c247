"""Declared schemas of the six source extracts and their silver tables.

Schemas are fixed and never inferred.  Every column is nullable: the sources
enforce nothing, so integrity is checked after the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Longest string the source tables accept; longer values reject the line.
MAX_STRING_LENGTH = 50

BRONZE = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

#: Technical column stamped on every silver row.
LOAD_TIMESTAMP = "dwh_create_date"

_STAMP = T.StructField(LOAD_TIMESTAMP, T.TimestampNTZType())

SILVER = {
    "crm_cust_info": T.StructType(BRONZE["crm_cust_info"].fields + [_STAMP]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_cat_id", T.StringType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.DateType()),
        T.StructField("prd_end_dt", T.DateType()),
        _STAMP,
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.DateType()),
        T.StructField("sls_ship_dt", T.DateType()),
        T.StructField("sls_due_dt", T.DateType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
        _STAMP,
    ]),
    "erp_cust_az12": T.StructType(BRONZE["erp_cust_az12"].fields + [_STAMP]),
    "erp_loc_a101": T.StructType(BRONZE["erp_loc_a101"].fields + [_STAMP]),
    "erp_px_cat_g1v2": T.StructType(BRONZE["erp_px_cat_g1v2"].fields + [_STAMP]),
}

#: Source extract file stem of each bronze table, in load order.
EXTRACT_STEMS = {
    "crm_cust_info": "cust_info",
    "crm_prd_info": "prd_info",
    "crm_sales_details": "sales_details",
    "erp_cust_az12": "CUST_AZ12",
    "erp_loc_a101": "LOC_A101",
    "erp_px_cat_g1v2": "PX_CAT_G1V2",
}

#: Load order of the six source tables.
TABLE_ORDER = list(EXTRACT_STEMS)
