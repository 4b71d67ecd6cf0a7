"""Salary history reports. Each history is an array in the employee's row, so sorting it needs no shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    equal_null,
    exists,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.functions.dates import whole_months
from tallyhouse.functions.numbers import ratio, rounded_ratio
from tallyhouse.functions.text import equals_ignore_case
from tallyhouse.operators.ordering import nulls_last
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.sources.scratch import materialize_with_count
from tallyhouse.sources.tables import read_table


def salary_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employee's salary history and rank employees by salary growth.

    Reports the latest salary, promotion count, largest percentage raise, whether the salary never decreased and
    the average number of whole months between changes. Growth is the latest salary divided by the highest salary
    on the earliest change date, with ties ranked by earliest start. Entries without a date or salary are ignored,
    and employees with no valid entries are excluded.
    """
    first_entry = get("entries", 0)
    latest_salary = try_element_at("entries", lit(-1))["salary"]
    first_day_entries = F.filter(
        "entries", lambda entry: entry["change_date"] == first_entry["change_date"]
    )
    # The result has a decimal scale of 26, enough to distinguish any two different salary ratios.
    growth = try_divide(
        latest_salary.cast("decimal(23,15)"), array_max(first_day_entries["salary"])
    )
    total_months = aggregate(
        "steps.months", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    metrics = {
        "latest_salary": latest_salary,
        "count_promo": size(
            F.filter("entries.promotion", lambda flag: equals_ignore_case(flag, "Yes"))
        ).cast("bigint"),
        "max_salary_growth": rounded_ratio(
            expr("(best.after - best.before) * 100"), "best.before", 2, precision=16
        ),
        "never_decreased": when(
            exists("steps", lambda change: change["after"] < change["before"]), "N"
        ).otherwise("Y"),
        "avg_months_between_changes": ratio(total_months, size("steps")),
    }

    employees_df = read_table(spark, data_dir, "employees").filter(
        exists("salary_history", _is_valid_entry)
    )
    changes_df = employees_df.withColumn("entries", _valid_entries()).withColumn(
        "steps", _salary_changes()
    )
    histories_df = changes_df.withColumn("best", array_max("steps"))
    summary_df = histories_df.select(
        "empid",
        first_entry["change_date"].alias("started"),
        *alias_columns(metrics),
        growth.alias("growth")
    )
    materialized_df, row_count = materialize_with_count(summary_df)
    ranked_df = rank_rows(
        materialized_df,
        [nulls_last(-col("growth")), "started"],
        "empid",
        row_count=row_count,
    )
    return ranked_df.selectExpr("empid", *metrics, "rank_with_gaps AS rnk_by_growth")


def consecutive_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose year-end salary rose twice in a row, with the streak count and earliest start year.

    The year-end salary comes from the year's last entry. Years without an entry are skipped, and overlapping
    streaks are counted separately.
    """

    def is_last_in_year(entry: Column, index: Column) -> Column:
        return ~equal_null(
            year(entry["change_date"]), year(get("entries", index + 1)["change_date"])
        )

    def starts_raise_streak(entry: Column, index: Column) -> Column:
        second_salary, third_salary = (
            get("year_ends", index + offset)["salary"] for offset in (1, 2)
        )
        return (entry["salary"] < second_salary) & (second_salary < third_salary)

    # Exploding the first streak drops employees without one. A filter would re-evaluate all the array expressions.
    return (
        read_table(spark, data_dir, "employees")
        .withColumn("entries", _valid_entries())
        .withColumn("year_ends", F.filter("entries", is_last_in_year))
        .withColumn("rises", F.filter("year_ends", starts_raise_streak))
        .selectExpr(
            "empid",
            "fullname",
            "bigint(size(rises)) AS rise_count",
            "inline(slice(rises, 1, 1))",
        )
        .selectExpr(
            "empid", "fullname", "year(change_date) AS first_rise_year", "rise_count"
        )
    )


def _is_valid_entry(entry: Column) -> Column:
    return all_not_null(entry["change_date"], entry["salary"])


def _valid_entries() -> Column:
    """Return the entries with a non-null date and salary, sorted by date and then salary."""
    return sort_array(F.filter("salary_history", _is_valid_entry))


def _salary_changes() -> Column:
    """Return the changes between consecutive `entries` as structs that sort by `factor`, with changes from 0 first.

    Double precision is enough for sorting: factors that are equal as doubles round to the same percentage.
    """

    def build_change(entry: Column, index: Column) -> Column:
        previous_entry = get("entries", index)
        return struct(
            ratio(entry["salary"], previous_entry["salary"]).alias("factor"),
            previous_entry["salary"].alias("before"),
            entry["salary"].alias("after"),
            whole_months(previous_entry["change_date"], entry["change_date"]).alias(
                "months"
            ),
        )

    return transform(F.slice("entries", 2, size("entries")), build_change)
