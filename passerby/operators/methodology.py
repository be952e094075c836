"""Diagnostics that support the counting rules by measuring how much summing hours or segments overcounts people."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, trunc

from passerby.functions.cube import (
    IS_VALID_HOUR,
    IS_DAILY,
    HAS_DATE,
    IS_DAILY_OR_HOURLY_TOTAL,
    IS_DAILY_TOTAL,
    IS_GRAND_TOTAL,
    IS_HOURLY,
    conditional_agg_sql,
    conditional_sum,
)
from passerby.functions.sql import stable_round, stack_rows, text
from passerby.vocabulary import ALL, PAS, POPULATION

# Filters applied before summing the population, ranging from no filter to the correct one.
SCENARIOS = {
    "A": "true",
    "B": IS_GRAND_TOTAL,
    "C": f"{IS_GRAND_TOTAL} AND {IS_VALID_HOUR}",
    "D": IS_DAILY_TOTAL,
}
CORRECT_SCENARIO = "D"

_HAS_SITE_DAY_KEY = f"code IS NOT NULL AND {HAS_DATE}"
_SEGMENT_FILTERS = {
    "movement": f"visitation_modality = '{ALL}' AND movement_modality <> '{ALL}'",
    "visitation": f"movement_modality = '{ALL}' AND visitation_modality <> '{ALL}'",
}


def compare_filter_scenarios(footfall: DataFrame) -> DataFrame:
    """Compute each scenario's monthly population and its ratio to the correct scenario, in a single scan."""
    by_month = footfall.filter(HAS_DATE).groupBy("year_month")
    totals = by_month.agg(
        *(
            conditional_sum(POPULATION, name, condition)
            for name, condition in SCENARIOS.items()
        )
    )
    scenario_rows = (
        (
            text(name),
            name,
            stable_round(f"try_divide({name}, {CORRECT_SCENARIO})", 2),
            text("CORRECT" if name == CORRECT_SCENARIO else "WRONG"),
        )
        for name in SCENARIOS
    )
    return totals.select(
        "year_month",
        stack_rows(("scenario", "population", "factor", "verdict"), scenario_rows),
    )


def compare_hourly_to_daily(footfall: DataFrame) -> DataFrame:
    """Compare each site-day's summed hourly population with its daily total. Missing totals are not imputed."""
    return (
        footfall.filter(
            f"{IS_GRAND_TOTAL} AND {_HAS_SITE_DAY_KEY} AND ({IS_VALID_HOUR} OR {IS_DAILY})"
        )
        .groupBy("code", "date")
        .agg(
            conditional_sum(POPULATION, "sum_of_hours", IS_HOURLY),
            conditional_sum(POPULATION, "day_total", IS_DAILY),
        )
        .selectExpr("*", "try_divide(sum_of_hours, day_total) AS factor")
    )


def compute_cell_totals(footfall: DataFrame) -> DataFrame:
    """Compute the deduplicated total and the sum of segments per cell and axis.

    A cell is keyed by site, date, hour and radius. Without the radius, a second ring would be mistaken for overlap.
    """
    cell_key = ("code", "date", "hour", "radius")
    measures = {"users": "CAST(number_of_users AS BIGINT)", "population": POPULATION}
    total_exprs = (
        f"{conditional_agg_sql('max', column, IS_GRAND_TOTAL)} AS all_{name}"
        for name, column in measures.items()
    )
    segment_exprs = (
        f"{conditional_agg_sql('sum', column, condition)} AS {axis}_{name}"
        for axis, condition in _SEGMENT_FILTERS.items()
        for name, column in measures.items()
    )
    unpivoted_axes = stack_rows(
        (
            "axis",
            "total_users",
            "segment_users",
            "total_population",
            "segment_population",
        ),
        (
            (
                text(axis),
                "all_users",
                f"{axis}_users",
                "all_population",
                f"{axis}_population",
            )
            for axis in _SEGMENT_FILTERS
        ),
    )
    by_cell = footfall.filter(f"{_HAS_SITE_DAY_KEY} AND hour IS NOT NULL").groupBy(
        *cell_key
    )
    return by_cell.agg(*map(expr, (*total_exprs, *segment_exprs))).select(
        *cell_key, unpivoted_axes
    )


def find_overcounted_cells(footfall: DataFrame) -> DataFrame:
    """Return the cells and axes where panel users summed across segments exceed the total."""
    return compute_cell_totals(footfall).filter("segment_users > total_users")


def compute_segment_overlap(footfall: DataFrame) -> DataFrame:
    """Count, per month and axis, the hourly cells where a user appears in more than one segment."""
    return (
        compute_cell_totals(footfall.filter(IS_HOURLY))
        .filter("total_users IS NOT NULL AND segment_users IS NOT NULL")
        .groupBy(trunc("date", "month").alias("month"), "axis")
        .agg(
            expr("count(*) AS cells"),
            expr("count_if(segment_users > total_users) AS overlapping_cells"),
        )
        .selectExpr(
            "date_format(month, 'yyyy-MM') AS year_month",
            "axis",
            "cells",
            "overlapping_cells",
            "round(100 * overlapping_cells / cells, 1) AS overlap_pct",
        )
    )


def find_most_overcounted_days(footfall: DataFrame) -> DataFrame:
    """Return each month's ``code`` and ``date`` where summed hourly panel users most exceed the daily total."""
    excess_sql = f"{conditional_agg_sql('sum', 'number_of_users', IS_HOURLY)} - {conditional_agg_sql('sum', 'number_of_users', IS_DAILY)}"
    return (
        footfall.filter(f"{IS_DAILY_OR_HOURLY_TOTAL} AND {_HAS_SITE_DAY_KEY}")
        .groupBy("code", "date")
        .agg(expr(f"{excess_sql} AS excess"))
        .filter("excess IS NOT NULL")
        .groupBy(trunc("date", "month"))
        .agg(expr("min(struct(-excess, code, date)) AS worst"))
        .select("worst.code", "worst.date")
    )


def _select_drilldown_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "code",
        "date",
        "hour",
        "radius",
        "movement_modality",
        "visitation_modality",
        "number_of_users",
        f"try_cast(round({PAS}) AS BIGINT) AS pas_estimate",
        f"try_cast(round({POPULATION}) AS BIGINT) AS population_estimate",
    )


def get_site_day_rows(footfall: DataFrame, code: str, date: datetime.date) -> DataFrame:
    """Return all rows for one site-day, with estimates rounded to integers."""
    month = date.isoformat()[:7]
    return _select_drilldown_columns(
        footfall.filter(
            f"year_month = '{month}' AND date = DATE '{date}' AND code = {text(code)}"
        )
    )


def get_most_overcounted_day_rows(footfall: DataFrame) -> DataFrame:
    """Return all rows for each month's most overcounted site-day.

    The selected site-days are broadcast because there is only one per calendar month, regardless of data volume.
    """
    return _select_drilldown_columns(
        footfall.join(
            broadcast(find_most_overcounted_days(footfall)), ["code", "date"], "semi"
        )
    )
