"""Data profiles and row-level features derived from employee names, pay and hire dates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    add_months,
    asin,
    atan,
    atan2,
    call_function,
    ceil,
    char,
    col,
    concat,
    concat_ws,
    cos,
    cot,
    datediff,
    dayofweek,
    dayofyear,
    degrees,
    exp,
    expr,
    find_in_set,
    floor,
    format_number,
    last_day,
    left,
    length,
    lit,
    ln,
    log,
    log10,
    log2,
    lower,
    lpad,
    ltrim,
    octet_length,
    overlay,
    pmod,
    quarter,
    radians,
    regexp_replace,
    repeat,
    reverse,
    right,
    rpad,
    rtrim,
    signum,
    sin,
    sqrt,
    substring_index,
    tan,
    upper,
)

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.parsing import parse_leading_number
from tallyhouse.operators.quality import profile_nulls, count_rule_results
from tallyhouse.sources.tables import read_table

# Format rules for contact details: rule name -> (column, regex pattern).
CONTACT_RULES = {
    "email_dot_com": ("email", r"(?i)\.com\z"),
    "email_has_digit": ("email", r"[0-9]"),
    "email_plain_local": ("email", r"\A[A-Za-z]+@"),
    "name_two_words": ("fullname", r"\A[A-Za-z]+ [A-Za-z]+\z"),
    "name_many_words": ("fullname", r"\A[A-Za-z]+(?: [A-Za-z]++){2,}+\z"),
    "name_capitalized": ("fullname", r"\A[A-Z][a-z]+(?: [A-Z][a-z]+)?\z"),
    "name_special": ("fullname", r"[^A-Za-z0-9 ]"),
    "name_ends_digit": ("fullname", r"[0-9]\z"),
    "name_vowel_edge": ("fullname", r"(?i)\A[aeiou]|[aeiou]\z"),
}
JOB_ORDER = ["TEAM LEAD", "FIELD ENGINEER", "SALESMAN"]
THOUSANDS_FROM_MIDPOINT = "(salary - 50000) * 0.001"


def contact_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching, non-matching and null names or email addresses for each format rule.

    The rules in `CONTACT_RULES` run on raw values, so a name with padding or accents fails those that expect
    only ASCII letters.
    """
    rules = {
        rule: col(column).rlike(pattern)
        for rule, (column, pattern) in CONTACT_RULES.items()
    }
    counts_df = count_rule_results(read_table(spark, data_dir, "employees"), rules)
    return counts_df.toDF("rule_name", "matched", "unmatched", "null_count")


def employee_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value sentinels ('NA' and 0) in every column of the employee table."""
    return profile_nulls(read_table(spark, data_dir, "employees"))


def name_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive labels, substrings, positions and counts from each employee's raw name.

    Positions are 1-based character indexes. Only `byte_length` is measured in bytes.
    """
    name = col("fullname")
    features = {
        "label": concat_ws("-", name, "job"),
        "upper_name": upper(name),
        "first_word": substring_index(name, " ", 1),
        "last_three": right(name, lit(3)),
        "padded_name": lpad(name, 15, "SQL"),
        "reversed_name": reverse(name),
        "spliced_name": overlay(name, lit("Su"), 1, 2),
        "odd_chars": text.every_nth_character(name, 2),
        "e_position": text.position_ignore_case(name, "e"),
        "vowel_count": text.count_vowels(name),
        "byte_length": octet_length(name),
        "first_code": F.ascii(name),
    }
    return read_table(spark, data_dir, "employees").select(
        "empid", *alias_columns(features)
    )


def name_edit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, pad, mask and compare each employee's name, and look up the job's position in `JOB_ORDER`.

    `indented_name` is indented two spaces per job position. `filing_letter` maps the ID modulo 26 to A-Z.
    """
    name = col("fullname")
    features = {
        "lower_name": lower(name),
        "first_three": left(ltrim(name), lit(3)),
        "last_word": substring_index(rtrim(name), " ", -1),
        "dotted_name": rpad(name, 15, "."),
        "masked_name": regexp_replace(name, "(?i)[aeiou]", "_"),
        "underline": repeat(lit("="), length(name)),
        "consonant_count": text.count_consonants(name),
        "name_vs_job": text.compare(name, "job"),
        "job_place": text.label_index_ignore_case("job", JOB_ORDER),
        "number_in_name": parse_leading_number(substring_index(name, " ", -1)),
        "exact_job_place": find_in_set("job", lit(",".join(JOB_ORDER))),
        "indented_name": concat(
            call_function("space", 2 * text.label_index_ignore_case("job", JOB_ORDER)),
            name,
        ),
        "filing_letter": char(ord("A") + pmod("empid", lit(26))),
    }
    return read_table(spark, data_dir, "employees").select(
        "empid", *alias_columns(features)
    )


def pay_number_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rounding, division, logarithmic and trigonometric features from x = (salary - 50,000) / 1,000.

    A result is null if x is outside the function's domain, so no salary value can fail the job.
    """
    x = expr(THOUSANDS_FROM_MIDPOINT)
    features = {
        "x_sign": signum(x).cast("int"),
        "x_ceil": ceil(x).cast("bigint"),
        "x_floor": floor(x).cast("bigint"),
        "x_rounded": F.round(x, 2).cast("decimal(10,2)"),
        "x_truncated": numbers.truncate(x, 2).cast("decimal(10,2)"),
        "quotient": numbers.quotient(floor(x).cast("bigint"), lit(4)),
        "remainder": floor(x).cast("bigint") % 4,
        "x_sqrt": numbers.finite_or_null(sqrt(x)),
        "x_ln": ln(x),
        "x_log2": log2(x),
        "x_acos": numbers.finite_or_null(acos(x)),
        "x_sin": sin(x),
        "higher_pay": numbers.strict_greatest("salary", "comm"),
        "salary_text": format_number("salary", 2),
    }
    return read_table(spark, data_dir, "employees").select(
        "empid", *alias_columns(features)
    )


def pay_angle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive power, log and trigonometric features from x = (salary - 50,000) / 1,000. Non-finite results are null."""
    x = expr(THOUSANDS_FROM_MIDPOINT).cast("double")
    features = {
        "x_abs": F.abs(x),
        "x_squared": F.pow(x, 2),
        "x_exp": numbers.finite_or_null(exp(x)),
        "x_log10": log10(x),
        "x_cos": cos(x),
        "x_tan": tan(x),
        "x_cot": numbers.finite_or_null(cot(x)),
        "x_asin": numbers.finite_or_null(asin(x)),
        "x_atan_degrees": degrees(atan(x)),
        "x_as_radians": radians(x),
        "commission_angle": atan2("comm", "salary"),
        "lower_pay": numbers.strict_least("salary", "comm"),
        "x_log3": log(3.0, x),
    }
    return read_table(spark, data_dir, "employees").select(
        "empid", *alias_columns(features)
    )


def hire_date_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 5, 3)
) -> DataFrame:
    """Derive date parts, formatted dates, tenure on `as_of` and offset dates from each hire date.

    Tenure counts completed months and years, and is negative for employees hired after `as_of`. `day_of_week`
    starts with Sunday as 1.
    """
    hire_date = col("hiredate")
    as_of_date = dates.date_literal(as_of)
    features = {
        "hire_month": dates.format_date(hire_date, "%Y-%m"),
        "hire_quarter": quarter(hire_date),
        "day_of_year": dayofyear(hire_date),
        "day_of_week": dayofweek(hire_date),
        "long_date": dates.format_date(hire_date, "%W %M %e %Y"),
        "tenure_days": datediff(as_of_date, hire_date),
        "tenure_months": dates.whole_months(hire_date, as_of_date),
        "tenure_years": dates.whole_years(hire_date, as_of_date),
        "fifth_anniversary": hire_date + dates.interval(5, "YEAR"),
        "next_month_end": last_day(add_months(hire_date, 1)),
    }
    return read_table(spark, data_dir, "employees").select(
        "empid", *alias_columns(features)
    )
