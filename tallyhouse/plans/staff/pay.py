"""Salary analysis. Department sizes are skewed, so these jobs avoid processing a whole department in one task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    try_divide,
)

from tallyhouse.functions.columns import is_true, all_not_null
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    mean_ignore_nulls,
    percent,
    rounded_mean,
)
from tallyhouse.operators.aggregates import exact_median, sum_or_zero, with_subtotals
from tallyhouse.operators.joins import exceeds_all, exceeds_any, lookup, join_parent
from tallyhouse.operators.ordering import (
    Ordered,
    first_in_group,
    lead_value,
    last_in_group,
    previous,
    running_sum,
)
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.operators.selection import nth_highest
from tallyhouse.sources.tables import read_table

ALL_DEPARTMENTS = "ALL DEPTS"


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one company-wide row with the headcount and the count, total, mean and range of non-null salaries."""
    return read_table(spark, data_dir, "employees").agg(
        count("*").alias("headcount"),
        count("salary").alias("salary_count"),
        F.sum("salary").alias("total_salary"),
        rounded_mean("salary", precision=10).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        (F.max("salary") - F.min("salary")).alias("salary_range"),
    )


def pay_comparison(
    spark: SparkSession, data_dir: str, benchmark_dept: int = 2
) -> DataFrame:
    """Compare each salary with the manager's salary, the department and company averages, and other departments.

    Comparisons with null evaluate to false. `low_here_high_elsewhere` flags a salary below its own department's
    average but above another's. The last column flags a salary above every salary in `benchmark_dept`, and is
    false if any salary in that department is null.
    """
    employees = read_table(spark, data_dir, "employees")
    dept_averages = (
        employees.filter(all_not_null("deptid"))
        .groupBy("deptid")
        .agg(_exact_mean("salary").alias("dept_avg"))
    )
    benchmark_salaries = employees.filter(col("deptid") == benchmark_dept).select(
        "salary"
    )
    below_dept_avg = is_true(expr("salary < dept_avg"))
    return lookup(
        join_parent(employees, "empid", "mgrid", manager_salary="salary"),
        dept_averages,
        ["deptid"],
    ).select(
        "empid",
        expr("double(salary - dept_avg) AS diff_from_dept_avg"),
        exceeds_any(
            "salary", employees.agg(_exact_mean("salary").alias("firm_avg"))
        ).alias("above_firm_avg"),
        is_true(expr("salary < manager_salary")).alias("below_manager"),
        (
            below_dept_avg & exceeds_any("salary", dept_averages.select("dept_avg"))
        ).alias("low_here_high_elsewhere"),
        exceeds_all("salary", benchmark_salaries).alias(
            f"above_all_dept{benchmark_dept}"
        ),
    )


def department_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount, salary band counts, payroll share and top earner per department, plus a grand total.

    The grand total row is labelled 'ALL DEPTS'. Employees without a department are grouped under null. Ties for
    top earner are broken by the lowest employee ID.
    """
    employees = read_table(spark, data_dir, "employees")
    dept_stats = employees.groupBy(
        col("deptid").cast("string").alias("department")
    ).agg(
        count("*").alias("headcount"),
        expr("count_if(salary <= 50000) AS up_to_50k"),
        expr("count_if(salary > 50000) AS over_50k"),
        F.sum("salary").alias("payroll"),
        expr("min(IF(salary IS NULL, NULL, struct(-salary, empid))) AS best_paid"),
    )
    count_aggs = {
        name: sum_or_zero(name) for name in ("headcount", "up_to_50k", "over_50k")
    }
    rollup = with_subtotals(
        dept_stats,
        {"department": ALL_DEPARTMENTS},
        **count_aggs,
        total_salary=F.sum("payroll").cast(MONEY_TOTAL_TYPE),
        top_empid=F.min("best_paid")["empid"],
    )
    payroll_pct = percent("total_salary", employees.agg(F.sum("salary")).scalar())
    return rollup.select(
        "department",
        *count_aggs,
        "total_salary",
        payroll_pct.alias("pct_of_net"),
        "top_empid",
    )


def same_salary_colleagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who have the same salary as others in their department, with the number of such peers.

    Peers are counted rather than joined pairwise, so each employee appears once even if thousands share a salary.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "empid", "deptid", "salary"
    )
    peer_counts = (
        employees.groupBy("deptid", "salary")
        .agg(expr("count(*) - 1 AS peer_count"))
        .filter("peer_count > 0")
    )
    return lookup(employees, peer_counts, ["deptid", "salary"], "inner")


def salary_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median salary per department and company-wide.

    Null salaries are ignored. For an even count, the median is the mean of the two middle values. The
    company-wide row is labelled 'ALL DEPTS'.
    """
    department_group = explode(
        array(col("deptid").cast("string"), lit(ALL_DEPARTMENTS))
    ).alias("department")
    salaries = read_table(spark, data_dir, "employees").select(
        department_group, "salary"
    )
    return exact_median(salaries, "salary", ["department"]).selectExpr(
        "department",
        "value_count AS salary_count",
        "CAST(median AS decimal(11,3)) AS median_salary",
    )


def nth_highest_salary(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the nth highest distinct salary, or no rows if there are fewer than `n` distinct salaries."""
    return nth_highest(read_table(spark, data_dir, "employees"), "salary", n).select(
        lit(n).alias("n"), "salary"
    )


def salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's company-wide row number, rank and dense rank by ascending salary.

    Null salaries sort first and tie with each other. Employee ID is the tiebreaker for the row number.
    """
    return rank_rows(
        read_table(spark, data_dir, "employees").select("empid", "salary"),
        ["salary"],
        "empid",
    )


def payroll_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running payroll total by hire date and the salary difference from the previous employee by ID.

    Employees hired on the same day share a total, and the total is null if the hire date is null. `salary_step`
    is 0 when there is no previous salary.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "empid", "hiredate", "salary"
    )
    # One row per hire date is small enough for a single-partition window and a broadcast join.
    running_totals = (
        employees.filter(all_not_null("hiredate"))
        .groupBy("hiredate")
        .agg(
            F.sum(F.sum("salary"))
            .over(Window.orderBy("hiredate"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("running_total")
        )
    )
    salary_step = expr(
        "CAST(IF(before IS NULL, 0, salary - before) AS decimal(11,2)) AS salary_step"
    )
    with_prev_salary = (
        Ordered.of(employees, ["empid"]).add(before=previous("salary")).rows
    )
    return with_prev_salary.join(broadcast(running_totals), "hiredate", "left").select(
        *employees.columns, "running_total", salary_step
    )


def department_salary_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag, lead, first, last, running total and centered mean of salary per department, ordered by name.

    The mean covers the previous, current and next rows. The mean and running total ignore null salaries; the
    other columns preserve them.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "empid", "deptid", "salary", "fullname"
    )
    windowed = Ordered.of(employees, ["fullname", "empid"], by=["deptid"]).add(
        prev_salary=previous("salary"),
        next_salary=lead_value("salary"),
        first_salary=first_in_group("salary"),
        last_salary=last_in_group("salary"),
        running_total=running_sum("salary"),
    )
    return windowed.rows.drop("fullname").withColumns(
        {
            "running_total": col("running_total").cast(MONEY_TOTAL_TYPE),
            "centered_avg": mean_ignore_nulls("prev_salary", "salary", "next_salary"),
        }
    )


def _exact_mean(column: str) -> Column:
    """Return the mean aggregate with 20 decimal places. `avg` rounds to 6, which can falsely equal a salary."""
    return try_divide(F.sum(column), count(column))
