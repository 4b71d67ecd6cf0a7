"""Data quality checks that identify issues in the bronze tables for the silver layer to fix."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.functions.columns import is_true
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.quality import (
    find_primary_key_violations,
    profile_nulls,
    count_rule_results,
    shape,
    profile_string_columns,
    count_value_frequencies,
)
from tallyhouse.plans.warehouse import gold, silver
from tallyhouse.sources.tables import BRONZE_SCHEMAS, read_table

KEY_COLUMNS = {
    "crm_cust_info": "cust_id",
    "crm_prd_info": "prd_id",
    "crm_sales_details": "sls_ord_num",
    "erp_cust": "cid",
    "erp_loc": "cid",
    "erp_px_cat": "id",
}
CODED_COLUMNS = {
    "crm_cust_info": ["cust_marital_status", "cust_gender"],
    "crm_prd_info": ["prd_line"],
    "erp_cust": ["gen"],
    "erp_loc": ["cntry"],
    "erp_px_cat": ["cat", "subcat", "maintenance"],
}
# Inclusive bounds for plausible order line dates, as yyyymmdd integers.
VALID_DATE_RANGE = (19000101, 20500101)
AMOUNT_CONSISTENCY_RULE = "sls_sales = bigint(sls_quantity) * sls_price"


def bronze_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of every bronze table."""
    return union_all(
        _with_table_name(table_name, shape(read_table(spark, data_dir, table_name)))
        for table_name in BRONZE_SCHEMAS
    )


def bronze_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and duplicate key values in every bronze table.

    Null, empty string and 0 all count as missing, because the load converts an empty field to one of them.
    """
    return union_all(
        _with_table_name(
            table_name,
            find_primary_key_violations(read_table(spark, data_dir, table_name), key),
        )
        for table_name, key in KEY_COLUMNS.items()
    )


def bronze_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are padded, blank or contain control characters in every bronze string column.

    These values look correct when displayed but cause mismatches in joins and grouping.
    """
    return union_all(
        _with_table_name(
            table_name, profile_string_columns(read_table(spark, data_dir, table_name))
        )
        for table_name in BRONZE_SCHEMAS
    )


def bronze_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct value of the categorical bronze columns, with its bytes to expose hidden characters.

    Use this to check that the silver layer's code mappings still cover all source values.
    """
    return union_all(
        _with_table_name(
            table_name,
            count_value_frequencies(read_table(spark, data_dir, table_name), columns),
        )
        for table_name, columns in CODED_COLUMNS.items()
    )


def bronze_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that pass, fail or cannot be evaluated for each range, ordering and format rule.

    A rule cannot be evaluated if any of its input columns is null. The three counts sum to the table's row count.
    """
    rules_by_table = {
        "crm_prd_info": {
            "cost_positive": expr("prd_cost > 0"),
            "end_after_start": expr("prd_end_date >= prd_start_dt"),
        },
        "crm_sales_details": {
            "order_date_range": col("sls_order_dt").between(*VALID_DATE_RANGE),
            "ship_date_range": col("sls_ship_dt").between(*VALID_DATE_RANGE),
            "due_date_range": col("sls_due_dt").between(*VALID_DATE_RANGE),
            "amount_matches": expr(AMOUNT_CONSISTENCY_RULE),
        },
        "erp_cust": {"cid_prefix": col("cid").rlike("^[Nn]")},
    }
    return union_all(
        count_rule_results(read_table(spark, data_dir, table_name), rules)
        for table_name, rules in rules_by_table.items()
    )


def sales_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines that reference a product or customer missing from the silver layer.

    These lines get a null surrogate key in the fact table. Null foreign keys do not count as orphans.
    """
    products = silver.get_latest_products(read_table(spark, data_dir, "crm_prd_info"))
    customers = silver.clean_customers(read_table(spark, data_dir, "crm_cust_info"))
    order_lines = read_table(spark, data_dir, "crm_sales_details")
    order_lines = with_match_flag(
        order_lines, products, {"sls_prd_key": "prd_key"}, "product_known"
    )
    order_lines = with_match_flag(
        order_lines, customers, {"sls_cust_id": "cust_id"}, "customer_known"
    )
    return order_lines.selectExpr(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_prd_key IS NOT NULL AND NOT product_known AS product_missing",
        "sls_cust_id IS NOT NULL AND NOT customer_known AS customer_missing",
    ).filter("product_missing OR customer_missing")


def sales_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid combination of amount, quantity and price with the correction the silver layer would apply.

    A combination is valid if all three values are positive and the amount equals quantity times price.
    `row_count` is the number of order lines with that combination.
    """
    is_valid = expr(f"sls_quantity > 0 AND sls_price > 0 AND {AMOUNT_CONSISTENCY_RULE}")
    invalid_lines = read_table(spark, data_dir, "crm_sales_details").filter(
        ~is_true(is_valid)
    )
    return (
        invalid_lines.groupBy("sls_sales", "sls_quantity", "sls_price")
        .agg(silver.repaired_amount(), silver.repaired_price(), count("*"))
        .toDF(
            "old_sales", "quantity", "old_price", "new_sales", "new_price", "row_count"
        )
    )


def customer_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by CRM gender, ERP gender and the resolved gender stored in the warehouse."""
    customers = gold.customers_from_bronze(partial(read_table, spark, data_dir))
    return customers.groupBy("crm_gender", "erp_gender", "gender").agg(
        count("*").alias("customers")
    )


def product_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and placeholder values ('NA' and 0) in every column of the product dimension."""
    product_versions = silver.get_latest_products(
        read_table(spark, data_dir, "crm_prd_info")
    )
    categories = silver.clean_categories(read_table(spark, data_dir, "erp_px_cat"))
    # Surrogate keys are never null or 0, so use a constant to avoid the sort needed to generate them.
    products = gold.with_categories(
        gold.get_current_products(product_versions), categories
    ).withColumn("product_key", lit(1))
    return profile_nulls(products.select(*gold.PRODUCT_COLUMNS))


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")
