"""The input tables and their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.sources.store import TableStore

BRONZE_SCHEMAS = {
    "crm_cust_info": """
        cust_id bigint, cust_key string, cust_firstname string, cust_lastname string,
        cust_marital_status string, cust_gender string, cust_create_date date""",
    "crm_prd_info": """
        prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string,
        prd_start_dt timestamp_ntz, prd_end_date timestamp_ntz""",
    "crm_sales_details": """
        sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int,
        sls_due_dt int, sls_sales int, sls_quantity int, sls_price int""",
    "erp_cust": "cid string, bdate date, gen string",
    "erp_loc": "cid string, cntry string",
    "erp_px_cat": "id string, cat string, subcat string, maintenance string",
}

SCHEMAS = {
    **BRONZE_SCHEMAS,
    "uploads": "file_name string, line_no int, feed string, line string",
    "leads": """
        cust_id bigint, cust_name string, sector string, city string, state string, postal_code bigint,
        region string, sp_assigned string, lead_date date""",
    "lead_sales": """
        cust_id bigint, cust_name string, sp_assigned string, category string, order_date date,
        sales_amt decimal(10,2)""",
    "retail_sales": "sales_month date, kind_of_business string, sales bigint",
    "legislator_terms": "id_bioguide string, term_start date, term_end date, state string, gender string",
    "employees": """
        empid bigint, fullname string, email string, job string, deptid bigint, salary decimal(10,2),
        comm decimal(10,2), hiredate date, mgrid bigint,
        salary_history array<struct<change_date: date, salary: decimal(10,2), promotion: string>>""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Reads `<data_dir>/<name>.parquet`, a file or a folder. If that is missing, falls back to the table that an earlier
    job stored in `data_dir`, so checks and reports also run on a loaded warehouse or updated order tables.
    """
    store = TableStore(spark, data_dir)
    if not store.folder.exists(f"{name}.parquet"):
        for stored_name in (name, bronze_table_name(name)):
            if store.exists(stored_name):
                return store.read(stored_name).to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(
        store.folder.child(f"{name}.parquet")
    )


def bronze_table_name(feed: str) -> str:
    """Return the name of the bronze table that stores a feed."""
    return f"bronze_{feed}"


def working_copy(store: TableStore, data_dir: str, name: str) -> DataFrame:
    """Return the stored table, initializing it from the input table on first use."""
    return (
        store.read(name)
        if store.exists(name)
        else store.replace(name, read_table(store.spark, data_dir, name))
    )


def file_row_index() -> Column:
    """Return a row's index in its Parquet file, which distinguishes duplicates there and is stable across scans."""
    return col("_metadata.row_index")
