"""Department reports: headcount, top earners and payroll budgets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, desc, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.joins import lookup, with_group_aggregates
from tallyhouse.operators.ordering import Ordered, descending, running_sum
from tallyhouse.operators.ranking import rank_rows, top_n_per_group
from tallyhouse.sources.scratch import materialize_with_count
from tallyhouse.sources.tables import read_table


def department_colleagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees in departments of two or more, with their department and job headcounts."""
    employees_df = read_table(spark, data_dir, "employees").select(
        "empid", "fullname", "deptid", "job"
    )
    headcounts_df = _headcount_by_department(employees_df).filter("headcount > 1")
    return lookup(
        with_group_aggregates(employees_df, ["job"], job_count=count("*")),
        headcounts_df,
        ["deptid"],
        "inner",
    )


def large_departments(
    spark: SparkSession, data_dir: str, threshold: int = 3
) -> DataFrame:
    """Rank departments with more than `threshold` employees by descending headcount. Ties share a rank."""
    large_departments_df = _headcount_by_department(
        read_table(spark, data_dir, "employees")
    ).filter(col("headcount") > threshold)
    materialized_df, row_count = materialize_with_count(large_departments_df)
    ranked_df = rank_rows(
        materialized_df, [descending("headcount")], "deptid", row_count=row_count
    )
    return ranked_df.selectExpr("deptid", "headcount", "rank_with_gaps AS size_rank")


def top_earners_per_department(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` highest-paid employees per department, breaking ties by ascending employee ID."""
    employees_df = read_table(spark, data_dir, "employees").select(
        "deptid", "empid", "fullname", "salary"
    )
    valid_df = employees_df.filter(all_not_null("deptid", "salary"))
    return top_n_per_group(
        valid_df, ["deptid"], [desc("salary"), "empid"], top_n, "place", keep_ties=False
    )


def payroll_over_budget(
    spark: SparkSession, data_dir: str, budget: int = 500_000
) -> DataFrame:
    """Return the employees for whom the department's running payroll total, in hire date order, exceeds `budget`."""
    employees_df = read_table(spark, data_dir, "employees").select(
        "deptid", "empid", "hiredate", "salary"
    )
    ordered_hires = Ordered.of(
        employees_df.filter(all_not_null("deptid", "hiredate")),
        ["hiredate", "empid"],
        by=["deptid"],
    )
    running_payroll_df = ordered_hires.add(payroll=running_sum("salary")).rows
    return running_payroll_df.filter(col("payroll") > budget).withColumn(
        "payroll", col("payroll").cast(MONEY_TOTAL_TYPE)
    )


def department_sheet(spark: SparkSession, data_dir: str, deptid: int = 10) -> DataFrame:
    """Build a printable report in three numbered sections: one department's staff, a separator and all headcounts."""
    employees_df = read_table(spark, data_dir, "employees")
    sections = [
        employees_df.filter(col("deptid") == deptid).select("fullname", "empid"),
        spark.sql("VALUES (repeat('-', 20), repeat('-', 5))"),
        _headcount_by_department(employees_df).select(
            concat(lit("Department "), "deptid"), "headcount"
        ),
    ]
    return union_all(
        section_df.toDF("label", "figure").selectExpr(
            f"{section_number} AS section", "label", "string(figure)"
        )
        for section_number, section_df in enumerate(sections, start=1)
    )


def _headcount_by_department(employees_df: DataFrame) -> DataFrame:
    return (
        employees_df.filter(all_not_null("deptid"))
        .groupBy("deptid")
        .agg(count("*").alias("headcount"))
    )
