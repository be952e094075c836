"""Build dates from the feeds' separate year, month and day columns, and format date labels for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _is_valid_date(year: str, month: str, day: str) -> str:
    """Build a SQL predicate for a valid date. Needed because ``make_date`` raises on dates such as 30 February."""
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    days_in_month = f"CASE WHEN {month} = 2 THEN IF({is_leap_year}, 29, 28) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return f"{year} >= 1 AND {year} <= 9999 AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {days_in_month}"


def date_from_parts(year: str, month: str, day: str) -> Column:
    """Build a date from its parts, or return null if any part is null or the date is invalid."""
    return expr(
        f"CASE WHEN {_is_valid_date(year, month, day)} THEN make_date({year}, {month}, {day}) END"
    )


def year_month_from_parts(year: str, month: str, day: str) -> Column:
    """Format date parts as ``YYYY-MM``, or return null if the date is invalid."""
    month_suffixes = ", ".join(f"'-{month_number:02}'" for month_number in range(1, 13))
    label = f"IF({year} < 1000, lpad({year}, 4, '0'), string({year})) || element_at(array({month_suffixes}), {month})"
    return expr(f"CASE WHEN {_is_valid_date(year, month, day)} THEN {label} END")


def year_month_key(year: str, month: str) -> Column:
    """Build a monthly feed's ``year-MM`` key without validation, so month 13 stays visible as ``2025-13``."""
    return expr(
        f"concat({year}, IF({month} >= 0 AND {month} <= 9, '-0', '-'), {month})"
    )


def month_start(year_month: str) -> Column:
    """Return the first day of the month for a ``year-MM`` key, or null if the key is invalid."""
    year, month = (
        f"CAST(substring_index({year_month}, '-', {index}) AS INT)" for index in (1, -1)
    )
    is_valid = rf"{year_month} RLIKE r'^(?!0+-)[0-9]{{1,4}}-(0[1-9]|1[0-2])\z'"
    return expr(f"CASE WHEN {is_valid} THEN make_date({year}, {month}, 1) END")


def week_start(date: str) -> Column:
    """Return the Monday on or before a date."""
    return expr(f"date_sub({date}, weekday({date}))")


def week_of_year(date: str) -> Column:
    """Return the week number, which is 1 on 1 January and increments on each later Monday.

    Unlike ISO weeks, these weeks never span two years.
    """
    return expr(
        f"CAST((dayofyear({date}) - 1 + weekday(trunc({date}, 'year'))) DIV 7 + 1 AS INT)"
    )


def day_type(date: str) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, otherwise ``Weekday``."""
    return expr(f"IF(weekday({date}) >= 5, 'Weekend', 'Weekday')")


def day_bitmap_agg(date: str) -> Column:
    """Aggregate one month's dates into a bitmap of days: an exact distinct set that supports map-side aggregation."""
    return expr(f"bit_or(shiftleft(1L, dayofmonth({date})))")


def hour_label(hour: str) -> Column:
    """Format an hour as a label such as ``07:00``, or return null if it is outside 0 to 23."""
    return expr(
        f"CASE WHEN {hour} BETWEEN 0 AND 23 THEN concat(lpad({hour}, 2, '0'), ':00') END"
    )


def report_header(site_count: str, first_date: str, last_date: str) -> Column:
    """A report's heading, such as ``12 sites · 1 Mar – 31 May 2026``."""
    start_label = f"""CASE
        WHEN year({first_date}) <> year({last_date}) THEN date_format({first_date}, 'd MMM yyyy')
        WHEN {first_date} <> {last_date} THEN date_format({first_date}, 'd MMM')
    END"""
    period = f"concat_ws(' – ', {start_label}, coalesce(date_format({last_date}, 'd MMM yyyy'), 'No period'))"
    return expr(
        f"concat({site_count}, IF({site_count} = 1, ' site', ' sites'), ' · ', {period})"
    )
