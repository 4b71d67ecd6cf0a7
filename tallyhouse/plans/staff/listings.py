"""Employee listing jobs: filtering, sorting, exporting and gap filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    month,
    posexplode,
    right,
    when,
    year,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import in_year_range
from tallyhouse.functions.numbers import seeded_integer
from tallyhouse.functions.text import like_ignore_case
from tallyhouse.operators.calendars import fill_gaps, build_month_grid
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.ordering import Ordered, last_known
from tallyhouse.sources.delimited import read_export, write_export
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table

EXPORT_SCHEMA = "sort_position bigint, empid bigint, fullname string, job string, sort_value decimal(10,2)"


def staff_filter(
    spark: SparkSession, data_dir: str, max_salary: int = 20000
) -> DataFrame:
    """Return employees who earn less than `max_salary` or match the commission or 2019 hire filter.

    The commission filter requires a commission of 1,000 to 3,000 and a non-null email. The 2019 hire filter
    excludes salesmen and team leads, and requires a name containing 'i' or a job ending in 'er'.
    """
    salary_filter = col("salary") < max_salary
    commission_filter = col("comm").between(1000, 3000) & all_not_null("email")
    hire_filter = (
        ~(like_ignore_case("job", "SALESMAN") | like_ignore_case("job", "TEAM LEAD"))
        & in_year_range("hiredate", 2019)
        & (like_ignore_case("fullname", "%i%") | like_ignore_case("job", "%ER"))
    )
    employees = read_table(spark, data_dir, "employees")
    return employees.filter(salary_filter | commission_filter | hire_filter).select(
        "empid", "fullname", "job", "salary", "comm"
    )


def staff_by_name_ending(
    spark: SparkSession, data_dir: str, min_salary: int = 50000, letters: int = 3
) -> DataFrame:
    """Return employees earning more than `min_salary`, with row numbers ordered by name suffix and then ID."""
    employees = read_table(spark, data_dir, "employees").filter(
        col("salary") > min_salary
    )
    with_suffix = employees.select(
        "empid",
        "fullname",
        right("fullname", lit(letters)).alias("name_ending"),
        "salary",
    )
    return with_row_number(
        with_suffix, "sort_position", ["name_ending", "empid"]
    ).select("sort_position", *with_suffix.columns)


def sorted_staff_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all employees to CSV, sorted by commission for salesmen and salary otherwise, and read the export back.

    `export_dir` must not already exist. Reading its files in name order yields the rows in sort order, nulls last.
    """
    export_dir = export_dir or f"{create_scratch_folder(spark)}/staff"
    sort_value = when(like_ignore_case("job", "SALESMAN"), col("comm")).otherwise(
        col("salary")
    )
    employees = read_table(spark, data_dir, "employees").select(
        "empid", "fullname", "job", sort_value.alias("sort_value")
    )
    numbered = with_row_number(
        employees, "sort_position", [asc_nulls_last("sort_value"), "empid"]
    )
    write_export(
        numbered.select("sort_position", *employees.columns).orderBy("sort_position"),
        export_dir,
    )
    return read_export(spark, export_dir, EXPORT_SCHEMA)


def hiring_calendar(
    spark: SparkSession, data_dir: str, first_year: int = 2012, last_year: int = 2020
) -> DataFrame:
    """List the hires for every month in a range of years.

    Months with no hires get one placeholder row named '**NONE**' so that they still appear in the output.
    """
    hires = (
        read_table(spark, data_dir, "employees")
        .filter(in_year_range("hiredate", first_year, last_year))
        .select(year("hiredate"), month("hiredate"), "empid", "fullname")
        .toDF("year_hired", "month_hired", "empid", "employee_name")
    )
    months = build_month_grid(spark, first_year, last_year, "year_hired", "month_hired")
    return fill_gaps(hires, months, employee_name=lit("**NONE**"))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null departments and commissions in employee ID order.

    Useful for spreadsheet data that records a value only when it changes. The two columns are filled
    independently, across gaps of any length.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "empid", "deptid", "comm"
    )
    return (
        Ordered.of(employees, ["empid"])
        .add(filled_deptid=last_known("deptid"), filled_comm=last_known("comm"))
        .rows
    )


def employees_by_ids(
    spark: SparkSession, data_dir: str, ids: tuple[int, ...] | str | None = None
) -> DataFrame:
    """Look up employees by ID, returning one row per `position` in the ID list.

    `ids` may be a tuple or a comma-separated string, and defaults to all distinct manager IDs in ascending order.
    Unmatched IDs are returned with `found` set to false. Explicit `ids` are also pushed down to the file scan,
    which can then skip most of a table that is clustered by ID.
    """
    employees = read_table(spark, data_dir, "employees")
    if ids is None:
        managers = employees.select(col("mgrid").alias("empid")).dropna().distinct()
        requested_ids = with_row_number(managers, "position", ["empid"])
    else:
        parsed_ids = [
            int(raw_id) for raw_id in (ids.split(",") if isinstance(ids, str) else ids)
        ]
        indexed_ids = spark.range(1).select(
            posexplode(lit(parsed_ids).cast("array<bigint>")).alias("index", "empid")
        )
        requested_ids = indexed_ids.selectExpr("index + 1L AS position", "empid")
        employees = employees.filter(col("empid").isin(parsed_ids))
    return requested_ids.join(
        employees.withColumn("found", lit(True)), "empid", "left"
    ).selectExpr(
        "position", "empid", "found IS NOT NULL AS found", "fullname", "job", "salary"
    )


def staff_review_weeks(
    spark: SparkSession, data_dir: str, weeks: int = 52, seed: int = 1
) -> DataFrame:
    """Assign each employee a pseudorandom annual review week to spread reviews evenly over the year.

    The week depends only on the seed and employee ID, so it is stable when other employees are added or removed.
    """
    review_week = seeded_integer(1, weeks, seed, "empid").alias("review_week")
    return read_table(spark, data_dir, "employees").select(
        "empid", "fullname", "deptid", review_week
    )
