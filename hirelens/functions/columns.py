"""Column expressions shared by the load and the questions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.schema import SALARY

# A plain decimal number: optional sign, ASCII digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Outer white space (space, tab, line breaks, form feed).
OUTER_SPACE = r"^\s+|\s+$"


def strip_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, OUTER_SPACE, "")


def salary_is_plain(text: Column) -> Column:
    """True when non-null salary text is a plain decimal number after trimming."""
    return F.regexp_like(strip_outer_space(text), F.lit(PLAIN_DECIMAL))


def salary_value(text: Column) -> Column:
    """Salary text as decimal(12,2), rounded half up; null when not accepted.

    A cast of the trimmed text rounds half up to two places and yields null when
    more than ten integer digits remain, which is exactly the accepted range.
    """
    trimmed = strip_outer_space(text)
    return F.when(F.regexp_like(trimmed, F.lit(PLAIN_DECIMAL)), trimmed.try_cast(SALARY))


def salary_accepted(text: Column) -> Column:
    """Null for null text; otherwise whether the text converts to a salary."""
    return F.when(text.isNotNull(), salary_value(text).isNotNull())


def clean_members(values: Column) -> Column:
    """Distinct non-null members sorted by code point; a null list becomes empty."""
    return F.array_sort(F.array_distinct(F.array_compact(F.coalesce(values, F.array().cast("array<string>")))))


def member_count(values: Column) -> Column:
    """Number of distinct non-null members (0 for a null or empty list)."""
    return F.size(clean_members(values))


def midpoint(min_salary: Column, max_salary: Column) -> Column:
    """The salary midpoint as an exact decimal; null when either bound is null."""
    return (min_salary + max_salary) / F.lit(2)


def jobs(job_count: Column) -> Column:
    """Openings of a posting: its job_count, one when unknown."""
    return F.coalesce(job_count, F.lit(1)).cast("long")


def band_from_years(min_years: Column) -> Column:
    """Experience band from the lower bound of years."""
    return (F.when(min_years.isNull(), F.lit(None).cast("string"))
            .when(min_years < 2, "Entry")
            .when(min_years < 4, "Junior")
            .when(min_years < 6, "Mid")
            .otherwise("Senior"))


# Experience text, lower-cased and trimmed: "a to b ...", "a-b ..." or "a+ ...".
_RANGE_TO = r"^([0-9]+) to ([0-9]+)"
_RANGE_DASH = r"^([0-9]+)-([0-9]+)"
_OPEN_ENDED = r"^([0-9]+)\+"


def years_from_text(text: Column) -> tuple[Column, Column]:
    """(min_years, max_years) read from free experience text; nulls when no form matches."""
    t = F.lower(strip_outer_space(text))

    def grab(pattern: str, group: int) -> Column:
        return F.when(F.regexp_like(t, F.lit(pattern)), F.regexp_extract(t, pattern, group).try_cast("int"))

    lo = F.coalesce(grab(_RANGE_TO, 1), grab(_RANGE_DASH, 1), grab(_OPEN_ENDED, 1))
    hi = F.coalesce(grab(_RANGE_TO, 2), grab(_RANGE_DASH, 2))
    return lo, hi


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")
