"""Silver layer: cleansed, standardised and repaired copies of the sources.

Each ``silver_*`` transform takes one bronze DataFrame and the run's
``as_of`` time and returns the silver rows, stamped with ``dwh_create_date``.
Only the customer and product transforms shuffle (a deduplication and a
version window); the other four are single map stages.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import codes
from strata.functions.text import match_key
from strata.operators import cleanse
from strata.schemas import SILVER
from strata.sources.tables import read_source

#: Order of product versions after the start: version id, then the other raw columns.
VERSION_TIEBREAK = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]

#: Load time used by the published example runs and the reference SQL.
EXAMPLE_AS_OF = _dt.datetime(2025, 1, 1, 12, 0, 0)


def resolve_as_of(as_of: _dt.datetime | None) -> _dt.datetime:
    """One load time per run: the given one, or the driver clock once."""
    return as_of if as_of is not None else _dt.datetime.now().replace(microsecond=0)


def _conform(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    schema = SILVER[table]
    return df.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def silver_customers(bronze: DataFrame, as_of: _dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Latest record per customer id, names trimmed, codes mapped to labels.

    Rows without an id are dropped.  The latest ``cst_create_date`` wins, NULL
    dates last; ties go to the row smallest in the remaining columns.
    ``cst_key`` is kept as sent.  Status and gender codes are compared with
    trailing spaces removed but leading ones kept, as the source does.
    Columns named in ``keep``, such as the day of a delivery, separate snapshots
    that are cleansed side by side.
    """
    as_of = resolve_as_of(as_of)
    df = cleanse.drop_null_keys(bronze, ["cst_id"])
    df = cleanse.latest_per_key(df, [*keep, "cst_id"], "cst_create_date")
    df = cleanse.trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = cleanse.map_code_columns(df, {"cst_marital_status": codes.MARITAL_STATUS, "cst_gndr": codes.CRM_GENDER},
                                  trim=False)
    return _conform(cleanse.with_load_timestamp(df, as_of), "crm_cust_info", keep)


def silver_products(bronze: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Product versions with category id, product number and derived validity.

    Validity is computed on the raw key (equal ignoring case and trailing
    spaces) before the key is split: each version ends the day before the
    next version's start and the last version is open (NULL end).  The source
    end date is ignored.
    """
    as_of = resolve_as_of(as_of)
    df = cleanse.derive_validity(bronze, match_key("prd_key"), "prd_start_dt", "prd_end_dt",
                                 tiebreak=VERSION_TIEBREAK)
    df = cleanse.split_composite_key(df.withColumnRenamed("prd_key", "__raw_key"), "__raw_key", "prd_cat_id", "prd_key")
    df = cleanse.fill_nulls(df, {"prd_cost": 0})
    df = cleanse.map_code_columns(df, {"prd_line": codes.PRODUCT_LINE}, trim=True)
    df = cleanse.truncate_to_date(df, ["prd_start_dt"])
    return _conform(cleanse.with_load_timestamp(df, as_of), "crm_prd_info")


def silver_sales(bronze: DataFrame, as_of: _dt.datetime | None = None, on_invalid: str = "error") -> DataFrame:
    """Order lines with real dates and repaired amounts and prices.

    One map stage, no shuffle.  An eight-digit date that is no calendar date
    fails the job (``on_invalid="null"`` turns it into NULL instead).
    """
    as_of = resolve_as_of(as_of)
    df = cleanse.parse_int_dates(bronze, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], on_invalid=on_invalid)
    df = cleanse.repair_line_amounts(df, "sls_sales", "sls_quantity", "sls_price")
    return _conform(cleanse.with_load_timestamp(df, as_of), "crm_sales_details")


def silver_demographics(bronze: DataFrame, as_of: _dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """ERP ids aligned with CRM keys (one 'NAS' prefix removed), future birth
    dates blanked and gender spellings mapped.  No deduplication."""
    as_of = resolve_as_of(as_of)
    df = cleanse.strip_prefix(bronze, "cid", "NAS")
    df = cleanse.null_future_dates(df, "bdate", as_of)
    df = cleanse.map_code_columns(df, {"gen": codes.ERP_GENDER}, trim=True)
    return _conform(cleanse.with_load_timestamp(df, as_of), "erp_cust_az12", keep)


def silver_locations(bronze: DataFrame, as_of: _dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """ERP location ids without hyphens and standardised country names."""
    as_of = resolve_as_of(as_of)
    df = cleanse.remove_chars(bronze, "cid", "-")
    df = cleanse.map_code_columns(df, {"country": codes.COUNTRY}, trim=True)
    return _conform(cleanse.with_load_timestamp(df, as_of), "erp_loc_a101", keep)


def silver_categories(bronze: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The category master copied unchanged and stamped."""
    return _conform(cleanse.with_load_timestamp(bronze, resolve_as_of(as_of)), "erp_px_cat_g1v2")


#: Silver transform of each source table, in load order.
SILVER_TRANSFORMS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


class LazyLayer(dict):
    """Tables of a layer, each built on first use and then reused.

    Some transforms run a job when built (the product validity pins its
    ordering with a checkpoint), so a query that needs only one table
    should not build the others."""

    def __init__(self, factories: dict):
        super().__init__()
        self._factories = factories

    def __missing__(self, name: str) -> DataFrame:
        table = self._factories[name]()
        self[name] = table
        return table


def build_silver(bronze: dict[str, DataFrame], as_of: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six silver tables from one set of bronze tables and one load time."""
    as_of = resolve_as_of(as_of)
    return LazyLayer({name: (lambda fn=fn, name=name: fn(bronze[name], as_of))
                      for name, fn in SILVER_TRANSFORMS.items()})


def silver_from_sources(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """Silver tables derived from the bronze tables stored under ``source_dir``."""
    as_of = resolve_as_of(as_of)
    return LazyLayer({name: (lambda fn=fn, name=name: fn(read_source(spark, source_dir, name), as_of))
                      for name, fn in SILVER_TRANSFORMS.items()})


#: Names by which reference SQL of later layers reads the stored silver tables.
SILVER_CTES = ",\n".join(f"s_{name} AS (SELECT * FROM silver_{name})" for name in (
    "customers", "products", "sales", "demographics", "locations", "categories"))
