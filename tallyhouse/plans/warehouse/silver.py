"""Silver layer: clean each bronze table independently and conform ids across the CRM and ERP systems."""

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    replace,
    to_date,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import date_from_yyyymmdd, date_literal
from tallyhouse.functions.text import decode_ignore_case, remove_carriage_returns
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.quality import NOT_AVAILABLE, get_string_columns
from tallyhouse.operators.versions import add_version_end_dates, latest_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import BRONZE_SCHEMAS, read_table

LOADED_AT_COLUMN = "loaded_at"
AS_OF_DATE = dt.date(2025, 5, 3)
PRODUCT_VERSION_ORDER = ["prd_start_dt", "prd_id", "prd_nm", "prd_cost"]

# Silver schemas, keyed by bronze table name. Repaired amounts need a wider type than raw ones.
SILVER_SCHEMAS = {
    **BRONZE_SCHEMAS,
    "crm_prd_info": """
        prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string,
        prd_start_dt date, prd_end_dt date""",
    "crm_sales_details": """
        sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date,
        sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price bigint""",
}

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "Female": "Female", "M": "Male", "Male": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "UnitedStates": "United States",
    "UnitedKingdom": "United Kingdom",
    "": NOT_AVAILABLE,
}


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each valid customer id, with names trimmed and codes mapped to labels."""
    return standardize_customers(get_latest_customers(bronze))


def get_latest_customers(bronze: DataFrame) -> DataFrame:
    """Return the latest raw record per id, excluding null and 0. Date ties are broken by the greatest raw values."""
    return latest_per_key(
        bronze.filter("cust_id <> 0"), ["cust_id"], ["cust_create_date"]
    )


def standardize_customers(df: DataFrame) -> DataFrame:
    """Trim names and map codes to labels in raw customer records."""
    return df.withColumns(
        {
            "cust_firstname": trim("cust_firstname"),
            "cust_lastname": trim("cust_lastname"),
            "cust_marital_status": _decode_label(
                "cust_marital_status", MARITAL_STATUSES
            ),
            "cust_gender": _decode_label("cust_gender", CRM_GENDERS),
        }
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Return all product versions, with the key split into category id and product number.

    Source end dates are unreliable, so each version ends the day before the next one with the same raw key starts.
    """
    return _standardize_products(
        add_version_end_dates(
            bronze, ["prd_key"], [*PRODUCT_VERSION_ORDER, "prd_line"], "prd_end_dt"
        )
    )


def get_latest_products(bronze: DataFrame) -> DataFrame:
    """Like `clean_products`, but use an aggregation to return only the latest version of each raw key.

    Only that version can be current. If none of a key's versions has a start date, they are all open-ended
    and are ranked by their cleaned values instead.
    """
    product_line = when(
        isnull("prd_start_dt"), _decode_label("prd_line", PRODUCT_LINES)
    ).otherwise(col("prd_line"))
    versions_df = bronze.drop("prd_end_date").withColumn("ranked_line", product_line)
    latest_df = latest_per_key(
        versions_df, ["prd_key"], [*PRODUCT_VERSION_ORDER, "ranked_line"]
    )
    return _standardize_products(
        latest_df.withColumn("prd_end_dt", lit(None).cast("date"))
    )


def repaired_amount() -> Column:
    """Return quantity times absolute price. If either is null, fall back to the recorded amount when positive."""
    return expr(
        "coalesce(sls_quantity * abs(bigint(sls_price)), IF(sls_sales > 0, sls_sales, NULL))"
    )


def repaired_price() -> Column:
    """Return the price if positive, otherwise the recorded amount per unit, rounded to an integer."""
    return expr(
        "IF(sls_price > 0, sls_price, bigint(round(try_divide(sls_sales, sls_quantity))))"
    )


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Parse the dates and repair the amount and price of each order line. Supports streaming DataFrames."""
    date_columns = {
        name: date_from_yyyymmdd(name)
        for name in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    }
    return bronze.withColumns(
        {**date_columns, "sls_sales": repaired_amount(), "sls_price": repaired_price()}
    )


def clean_erp_customers(bronze: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Conform ids to the CRM customer number, standardize genders and null out birth dates after `as_of`."""
    return bronze.select(
        expr("IF(lower(left(cid, 3)) = 'nas', substr(cid, 4), cid) AS cid"),
        when(col("bdate") <= date_literal(as_of), col("bdate")).alias("bdate"),
        decode_ignore_case(
            remove_carriage_returns("gen"), ERP_GENDERS, NOT_AVAILABLE
        ).alias("gen"),
    )


def clean_erp_locations(bronze: DataFrame) -> DataFrame:
    """Conform ids to the CRM customer number and standardize countries. Unmapped countries have spaces removed."""
    country = coalesce(replace(remove_carriage_returns("cntry"), lit(" ")), lit(""))
    return bronze.select(
        replace("cid", lit("-")).alias("cid"),
        decode_ignore_case(country, COUNTRIES, country).alias("cntry"),
    )


def clean_categories(bronze: DataFrame) -> DataFrame:
    """Remove the carriage returns that line endings leave in `maintenance`."""
    return bronze.withColumn("maintenance", remove_carriage_returns("maintenance"))


def load_silver(
    store: TableStore,
    bronze: Mapping[str, DataFrame],
    as_of: dt.date = AS_OF_DATE,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Clean the given bronze tables and replace their `silver_` tables, with the load time in `loaded_at`.

    Returns the stored tables keyed by bronze table name, without the `loaded_at` column.
    """
    cleaners: dict[str, Callable[[DataFrame], DataFrame]] = {
        "crm_cust_info": clean_customers,
        "crm_prd_info": clean_products,
        "crm_sales_details": clean_sales,
        "erp_cust": partial(clean_erp_customers, as_of=as_of),
        "erp_loc": clean_erp_locations,
        "erp_px_cat": clean_categories,
    }

    def load_table(name: str) -> DataFrame:
        schema = StructType.fromDDL(SILVER_SCHEMAS[name])
        cleaned_df = cleaners[name](bronze[name]).select(*schema.names).to(schema)
        timestamped_df = cleaned_df.withColumn(LOADED_AT_COLUMN, current_timestamp())
        return store.replace(f"silver_{name}", timestamped_df, run_id).drop(
            LOADED_AT_COLUMN
        )

    return dict(zip(bronze, run_concurrently(store.spark, load_table, bronze)))


def silver_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver customers from the latest record per customer, with names trimmed and codes decoded.

    Records without an id are dropped, and an unknown code becomes 'NA'. All of a customer's values come from
    one record.
    """
    return _refresh_table("crm_cust_info", TableStore(spark, store_dir), data_dir)


def silver_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver product versions, each valid until the day before the next version starts.

    The source key is split into `cat_id` and the product number that order lines use. The current version has
    a null end date.
    """
    return _refresh_table("crm_prd_info", TableStore(spark, store_dir), data_dir)


def silver_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver order lines, with parsed dates and repaired amounts and prices.

    No rows are dropped. Invalid dates become null, the amount is recomputed as quantity times price, and a
    non-positive price is derived from the recorded amount.
    """
    return _refresh_table("crm_sales_details", TableStore(spark, store_dir), data_dir)


def silver_erp_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: dt.date = AS_OF_DATE,
) -> DataFrame:
    """Rebuild the silver ERP customers, with conformed ids and genders and no future birth dates.

    The 'NAS' prefix is stripped from ids to match the CRM customer number.
    """
    return _refresh_table("erp_cust", TableStore(spark, store_dir), data_dir, as_of)


def silver_erp_locations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver customer locations, with conformed ids and standardized names for known countries.

    Hyphens are removed from ids to match the CRM customer number. A blank country becomes 'NA'.
    """
    return _refresh_table("erp_loc", TableStore(spark, store_dir), data_dir)


def silver_categories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver product categories, without stray carriage returns."""
    return _refresh_table("erp_px_cat", TableStore(spark, store_dir), data_dir)


def silver_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: dt.date = AS_OF_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all six silver tables, and return row, null and 'NA' counts for each stored table.

    Each table is logged on completion. Retry an interrupted run with the same `run_id` to skip completed tables.
    """
    bronze = {name: read_table(spark, data_dir, name) for name in BRONZE_SCHEMAS}

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_counts = [f"count_if({column} IS NULL)" for column in df.columns]
        na_counts = [
            f"count_if({column} = '{NOT_AVAILABLE}')"
            for column in get_string_columns(df)
        ]
        return df.agg(
            lit(name).alias("table_name"),
            bronze[name].agg(count("*")).scalar().alias("bronze_rows"),
            count("*").alias("silver_rows"),
            expr(" + ".join(null_counts)).alias("null_cells"),
            expr(" + ".join(na_counts)).alias("na_cells"),
        )

    silver = load_silver(TableStore(spark, store_dir), bronze, as_of, run_id)
    return union_all(profile_table(name, df) for name, df in silver.items())


def _standardize_products(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(
        "prd_id",
        expr("replace(left(prd_key, 5), '-', '_') AS cat_id"),
        expr("substr(prd_key, 7) AS prd_key"),
        "prd_nm",
        "prd_cost",
        _decode_label("prd_line", PRODUCT_LINES).alias("prd_line"),
        to_date("prd_start_dt").alias("prd_start_dt"),
        "prd_end_dt",
    )


def _decode_label(code_column: str, labels: Mapping[str, str]) -> Column:
    return decode_ignore_case(trim(code_column), labels, NOT_AVAILABLE)


def _refresh_table(
    name: str, store: TableStore, data_dir: str, as_of: dt.date = AS_OF_DATE
) -> DataFrame:
    return load_silver(store, {name: read_table(store.spark, data_dir, name)}, as_of)[
        name
    ]
