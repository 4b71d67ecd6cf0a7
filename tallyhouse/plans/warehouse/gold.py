"""Gold layer: a star schema with a sales fact table and customer and product dimensions.

All three are materialized as tables rather than views so that surrogate keys are stable across reads.
"""

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, nullif, xxhash64

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.quality import NOT_AVAILABLE
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.plans.warehouse import silver
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import BROADCAST_ROWS
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

DIM_CUSTOMERS = "gold_dim_customers"
DIM_PRODUCTS = "gold_dim_products"
FACT_SALES = "gold_fact_sales"
# Maps each dimension to its (surrogate key, natural key) columns.
KEY_COLUMNS = {
    DIM_CUSTOMERS: ("customer_key", "customer_id"),
    DIM_PRODUCTS: ("product_key", "product_number"),
}
LINES_PER_FILE = 500_000

CUSTOMER_COLUMNS = """customer_key customer_id customer_number first_name last_name country marital_status gender
    birthdate create_date""".split()
PRODUCT_COLUMNS = """product_key product_id product_number product_name category_id category subcategory maintenance
    cost product_line start_date""".split()
FACT_COLUMNS = """order_number product_key customer_key order_date shipping_date due_date sales_amount quantity
    price""".split()


def rename_customer_columns(customers: DataFrame) -> DataFrame:
    """Rename silver customer columns to their reporting names."""
    column_mapping = {
        "customer_id": "cust_id",
        "customer_number": "cust_key",
        "first_name": "cust_firstname",
        "last_name": "cust_lastname",
        "marital_status": "cust_marital_status",
        "crm_gender": "cust_gender",
        "create_date": "cust_create_date",
    }
    return customers.select(*alias_columns(column_mapping))


def rename_sales_columns(sales: DataFrame) -> DataFrame:
    """Rename silver order line columns to their reporting names, keeping the natural keys."""
    column_mapping = {
        "order_number": "sls_ord_num",
        "product_number": "sls_prd_key",
        "customer_id": "sls_cust_id",
        "order_date": "sls_order_dt",
        "shipping_date": "sls_ship_dt",
        "due_date": "sls_due_dt",
        "sales_amount": "sls_sales",
        "quantity": "sls_quantity",
        "price": "sls_price",
    }
    return sales.select(*alias_columns(column_mapping))


def get_current_products(product_versions: DataFrame) -> DataFrame:
    """Return the current silver version for each product number, with reporting column names.

    A product that changed category has an open-ended version in each category; only the latest is kept.
    """
    column_mapping = {
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "category_id": "cat_id",
        "cost": "prd_cost",
        "product_line": "prd_line",
        "start_date": "prd_start_dt",
    }
    open_versions = product_versions.filter("prd_end_dt IS NULL").drop("prd_end_dt")
    return latest_per_key(open_versions, ["prd_key"], ["prd_start_dt"]).select(
        *alias_columns(column_mapping)
    )


def with_erp_attributes(
    customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame
) -> DataFrame:
    """Add `birthdate`, `country`, `erp_gender` and `gender`. The CRM value takes precedence for `gender`.

    The ERP has multiple rows for some customers, so it is aggregated to one row per customer to avoid join fan-out.
    """
    erp_attributes = (
        erp_customers.unionByName(erp_locations, allowMissingColumns=True)
        .groupBy("cid")
        .agg(
            F.max("bdate").alias("birthdate"),
            _max_preferring_known("gen").alias("erp_gender"),
            _max_preferring_known("cntry").alias("country"),
        )
    )
    enriched = lookup(customers, erp_attributes, {"customer_number": "cid"})
    return enriched.withColumn(
        "gender", coalesce(_na_to_null("crm_gender"), "erp_gender", lit(NOT_AVAILABLE))
    )


def customers_from_bronze(read_bronze: Callable[[str], DataFrame]) -> DataFrame:
    """Build the customer dimension attributes, without surrogate keys, using the given bronze table reader."""
    return with_erp_attributes(
        rename_customer_columns(silver.clean_customers(read_bronze("crm_cust_info"))),
        silver.clean_erp_customers(read_bronze("erp_cust")),
        silver.clean_erp_locations(read_bronze("erp_loc")),
    )


def with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `category`, `subcategory` and `maintenance`, deduplicating categories by ID to avoid join fan-out."""
    unique_categories = categories.groupBy("id").agg(
        F.max("cat").alias("category"),
        F.max("subcat").alias("subcategory"),
        F.max("maintenance").alias("maintenance"),
    )
    return lookup(products, unique_categories, {"category_id": "id"})


def with_customer_key(customers: DataFrame) -> DataFrame:
    """Add a sequential surrogate key starting at 1, ordered by customer ID."""
    return with_row_number(customers, "customer_key", ["customer_id"])


def with_product_key(products: DataFrame) -> DataFrame:
    """Add a sequential surrogate key starting at 1, ordered by start date and product number."""
    return with_row_number(products, "product_key", ["start_date", "product_number"])


def build_customer_dimension(
    customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame
) -> DataFrame:
    """Build the customer dimension from the silver CRM customer, ERP customer and ERP location tables."""
    keyed_customers = with_customer_key(rename_customer_columns(customers))
    return with_erp_attributes(keyed_customers, erp_customers, erp_locations).select(
        *CUSTOMER_COLUMNS
    )


def build_product_dimension(
    product_versions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the product dimension from the silver product and category tables."""
    return with_categories(
        with_product_key(get_current_products(product_versions)), categories
    ).select(*PRODUCT_COLUMNS)


def build_sales_fact(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the sales fact table from silver order lines. Unmatched products and customers get null surrogate keys.

    Both joins are hash joins, so they need no sort, and adaptive query execution splits partitions skewed by a
    high-volume product or customer. The result is repartitioned based on row count so that no task sorts much more
    than `LINES_PER_FILE` rows. Each partition is sorted by order date so that date range queries can skip most of
    each output file.
    """
    num_partitions = max(
        sales.sparkSession.sparkContext.defaultParallelism,
        1 + sales.count() // LINES_PER_FILE,
    )
    return (
        rename_sales_columns(sales)
        .join(
            _with_hash_join_hint(products.select("product_number", "product_key")),
            "product_number",
            "left",
        )
        .join(
            _with_hash_join_hint(customers.select("customer_id", "customer_key")),
            "customer_id",
            "left",
        )
        .select(*FACT_COLUMNS)
        .repartition(num_partitions, *FACT_COLUMNS)
        .sortWithinPartitions("order_date")
    )


def load_gold(
    store: TableStore, silver_tables: Mapping[str, DataFrame], run_id: str | None = None
) -> None:
    """Publish both dimensions and then the fact table from the stored silver tables, keyed by bronze name.

    All three are written with the same run ID, which `read_star_schema` uses to find matching versions.
    """
    run_id = run_id or uuid.uuid4().hex

    def publish_customers() -> DataFrame:
        dimension = build_customer_dimension(
            silver_tables["crm_cust_info"],
            silver_tables["erp_cust"],
            silver_tables["erp_loc"],
        )
        return store.publish(DIM_CUSTOMERS, dimension, run_id)

    def publish_products() -> DataFrame:
        return store.publish(
            DIM_PRODUCTS,
            build_product_dimension(
                silver_tables["crm_prd_info"], silver_tables["erp_px_cat"]
            ),
            run_id,
        )

    products, customers = run_concurrently(
        store.spark, call, [publish_products, publish_customers]
    )
    store.publish(
        FACT_SALES,
        build_sales_fact(silver_tables["crm_sales_details"], products, customers),
        run_id,
    )


def read_star_schema(
    store: TableStore, dimension_names: Iterable[str] = KEY_COLUMNS
) -> dict[str, DataFrame]:
    """Return the stored fact table and any requested dimensions that exist, keyed by table name.

    Each load regenerates surrogate keys, so joining an older fact table to the latest dimensions could match the
    wrong customers and products. Dimensions are read from the same load as the fact table or, if it was published
    separately, from the latest version with the same key mapping. Raises `LookupError` if no version matches.
    """
    change_id = store.last_change(FACT_SALES)
    if change_id is None:
        raise LookupError(
            f"The stored {FACT_SALES} does not say which keys it uses. Publish it again."
        )

    def read_matching_version(name: str) -> DataFrame:
        if store.holds_change(name, change_id):
            return store.read(name, change_id)
        for version in store.replacements(name):
            if _key_mapping_digest(name, version) in change_id.split("."):
                return version
        raise LookupError(
            f"No version of {name} has the keys that {FACT_SALES} uses. Publish both from one input."
        )

    dimensions = {
        name: read_matching_version(name)
        for name in dimension_names
        if store.exists(name)
    }
    return {FACT_SALES: store.read(FACT_SALES, change_id), **dimensions}


def gold_dim_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: dt.date = silver.AS_OF_DATE,
) -> DataFrame:
    """Publish the customer dimension: CRM customers with surrogate keys, enriched with ERP birth date and country.

    Keys are sequential from 1, ordered by customer ID. The CRM gender takes precedence unless it is 'NA'. If the
    ERP has multiple rows for a customer, each attribute takes its maximum non-missing value.
    """
    dimension = build_customer_dimension(
        silver.clean_customers(read_table(spark, data_dir, "crm_cust_info")),
        silver.clean_erp_customers(read_table(spark, data_dir, "erp_cust"), as_of),
        silver.clean_erp_locations(read_table(spark, data_dir, "erp_loc")),
    )
    return TableStore(spark, store_dir).publish(DIM_CUSTOMERS, dimension)


def gold_dim_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension: each product's current version with its surrogate key and category.

    Keys are sequential from 1, ordered by start date and product number. Products with no matching category are
    kept with null category attributes.
    """
    dimension = build_product_dimension(
        silver.get_latest_products(read_table(spark, data_dir, "crm_prd_info")),
        silver.clean_categories(read_table(spark, data_dir, "erp_px_cat")),
    )
    return TableStore(spark, store_dir).publish(DIM_PRODUCTS, dimension)


def gold_fact_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact table: every order line with its product and customer surrogate keys.

    The keys depend only on the CRM tables, so the full dimensions are not built. The fact table's change ID
    includes a digest of each key mapping, which reports use to find the matching dimension versions.
    """

    def build_product_keys() -> tuple[DataFrame, str]:
        products = get_current_products(
            silver.get_latest_products(read_table(spark, data_dir, "crm_prd_info"))
        )
        key_mapping = with_product_key(products.select("product_number", "start_date"))
        return key_mapping, _key_mapping_digest(DIM_PRODUCTS, key_mapping)

    def build_customer_keys() -> tuple[DataFrame, str]:
        customers = rename_customer_columns(
            silver.clean_customers(read_table(spark, data_dir, "crm_cust_info"))
        )
        key_mapping = with_customer_key(customers.select("customer_id"))
        return key_mapping, _key_mapping_digest(DIM_CUSTOMERS, key_mapping)

    (products, customers), digests = zip(
        *run_concurrently(spark, call, [build_product_keys, build_customer_keys])
    )
    sales = silver.clean_sales(read_table(spark, data_dir, "crm_sales_details"))
    change_id = ".".join([*digests, uuid.uuid4().hex])
    return TableStore(spark, store_dir).publish(
        FACT_SALES, build_sales_fact(sales, products, customers), change_id
    )


def _with_hash_join_hint(key_mapping: DataFrame) -> DataFrame:
    """Hint a broadcast join if `key_mapping` has at most `BROADCAST_ROWS` rows, otherwise a shuffle hash join."""
    return key_mapping.hint(
        "broadcast" if key_mapping.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def _key_mapping_digest(dimension_name: str, rows: DataFrame) -> str:
    """Compute a digest of a dimension's mapping from surrogate keys to natural keys."""
    digest = rows.agg(bit_xor(xxhash64(*KEY_COLUMNS[dimension_name]))).first()[0] or 0
    return f"{dimension_name}_{digest % 2**64:x}"


def _na_to_null(column: str) -> Column:
    return nullif(column, lit(NOT_AVAILABLE))


def _max_preferring_known(column: str) -> Column:
    """Return a max aggregate that ranks 'NA' below every other non-null value."""
    return coalesce(F.max(_na_to_null(column)), F.max(column))
