"""Employee reporting hierarchy. Manager IDs may be orphaned or form cycles, and depth is unbounded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.columns import is_true
from tallyhouse.operators.aggregates import ordered_list_agg
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.operators.joins import with_group_aggregates, join_parent
from tallyhouse.sources.tables import read_table


def hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth in the reporting hierarchy.

    A root is an employee with no manager and is at level 0. Employees with no path to a root, because of an
    orphaned manager ID or a cycle, are excluded.
    """
    employees = read_table(spark, data_dir, "employees")
    levels = find_roots(employees, "empid", "mgrid")
    return employees.join(levels, "empid").selectExpr(
        "empid", "fullname", "mgrid", "depth AS emp_level"
    )


def hierarchy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's root manager and the size of that root's tree, or nulls if no root is reachable.

    `family_size` includes the root. `is_boss` flags roots with at least one report.
    """
    employees = read_table(spark, data_dir, "employees")
    hierarchy = with_group_aggregates(
        find_roots(employees, "empid", "mgrid"), ["root"], family_size=count("*")
    )
    is_boss = is_true(expr("depth = 0 AND family_size > 1")).alias("is_boss")
    return employees.join(hierarchy, "empid", "left").select(
        "empid", col("root").alias("root_empid"), "family_size", is_boss
    )


def direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager with the count and names of their direct reports.

    The list of names is ordered by employee ID and never truncated. Manager IDs that match no employee are
    filtered out before aggregation.
    """
    employees = read_table(spark, data_dir, "employees")
    reports = employees.join(
        employees.selectExpr("empid AS mgrid"), "mgrid", "left_semi"
    )
    reports_by_manager = ordered_list_agg(reports, ["mgrid"], "fullname", "empid")
    managers = employees.selectExpr("empid AS manager_id", "fullname AS manager_name")
    return managers.join(
        reports_by_manager.toDF("manager_id", "report_count", "juniors"), "manager_id"
    )


def employee_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with their manager's name, which is null if the manager ID is null or unmatched."""
    employees = read_table(spark, data_dir, "employees").select(
        "empid", "fullname", "mgrid"
    )
    return join_parent(employees, "empid", "mgrid", manager_name="fullname")
