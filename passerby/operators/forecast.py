"""Forecast each screen's daily population from its history, for pre-campaign estimates.

A forecast is the screen's level for that weekday, multiplied by estate-wide seasonal factors for
the weekday and the month. Office streets and shopping streets peak on different days, so the level
is fitted per screen and weekday, and shrunk towards the screen's overall level when history is
sparse. Every parameter is a ratio of sums, so fitting the model only requires aggregations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from passerby.functions.cube import (
    HAS_DATE,
    IS_DAILY_TOTAL,
    IS_KNOWN_SITE,
    conditional_sum,
)
from passerby.functions.sql import doubles
from passerby.runtime import materialise
from passerby.vocabulary import POPULATION

# Prior weights, in days of observations. A screen's weekday level is shrunk towards its overall level,
# and the estate-wide weekday and month factors are shrunk towards 1 (no effect).
SCREEN_PRIOR_DAYS = 1
ESTATE_PRIOR_DAYS = 100

_SERIES_KEY = ["code", "radius"]


def compute_daily_actuals(footfall: DataFrame) -> DataFrame:
    """Sum the population per known site, radius and date as ``actual``."""
    daily_totals = footfall.filter(
        f"{IS_DAILY_TOTAL} AND {HAS_DATE} AND {IS_KNOWN_SITE} AND radius IS NOT NULL AND {POPULATION} >= 0"
    )
    return daily_totals.groupBy(*_SERIES_KEY, "date").agg(
        conditional_sum(POPULATION, "actual")
    )


def predict(history: DataFrame, target_days: DataFrame) -> DataFrame:
    """Add ``predicted`` and a historical-mean ``baseline`` to ``target_days``, dropping series with no history."""
    seasonal_factor = _seasonal_factor_sql(history)
    series_window = Window.partitionBy(*_SERIES_KEY)
    weekday_stats = (
        history.groupBy(*_SERIES_KEY, expr("weekday(date) AS weekday"))
        .agg(
            conditional_sum("actual", "people"),
            conditional_sum(seasonal_factor, "expected"),
            expr("count(*) AS days"),
        )
        .withColumn(
            "overall",
            F.sum("people").over(series_window) / F.sum("expected").over(series_window),
        )
    )
    smoothed_level = (
        f"(people + {SCREEN_PRIOR_DAYS} * overall) / (expected + {SCREEN_PRIOR_DAYS})"
    )
    series_levels = weekday_stats.groupBy(*_SERIES_KEY).agg(
        expr("sum(people) / sum(days) AS baseline"),
        expr("max(overall) AS overall"),
        expr(
            f"array({', '.join(f'max(IF(weekday = {day}, {smoothed_level}, NULL))' for day in range(7))}) AS levels"
        ),
    )
    predicted = (
        f"coalesce(levels[weekday(date)], overall) * {seasonal_factor} AS predicted"
    )
    return target_days.join(series_levels, _SERIES_KEY).selectExpr(
        *target_days.columns, "baseline", predicted
    )


def backtest_latest_month(actuals: DataFrame) -> DataFrame:
    """Hold out the latest calendar month of ``compute_daily_actuals`` and predict it from earlier dates only."""
    actuals = materialise(actuals)
    holdout_start = actuals.agg(trunc(F.max("date"), "month")).first()[0]
    is_holdout = col("date") >= lit(holdout_start).cast("date")
    return predict(actuals.filter(~is_holdout), actuals.filter(is_holdout))


def error_metric_exprs() -> list[Column]:
    """Return aggregate expressions for the day count and the total absolute error of the model and the baseline."""
    return [
        expr("count(*) AS days"),
        conditional_sum("abs(predicted - actual)", "model_error"),
        conditional_sum("abs(baseline - actual)", "baseline_error"),
    ]


def _seasonal_factor_sql(history: DataFrame) -> str:
    """Return SQL for a date's estate-wide seasonal factor. Collects only one row per weekday and month of the year."""
    series_means = (
        history.groupBy(*_SERIES_KEY)
        .agg(expr("avg(actual) AS mean"))
        .filter("mean > 0")
    )
    seasonal_stats = (
        history.join(series_means, _SERIES_KEY)
        .groupBy(expr("weekday(date) AS weekday"), expr("month(date) - 1 AS month"))
        .agg(conditional_sum("actual / mean", "relative"), expr("count(*) AS days"))
        .collect()
    )

    def factor_array_sql(date_part: str, size: int) -> str:
        relative_sums = [ESTATE_PRIOR_DAYS] * size
        day_counts = [ESTATE_PRIOR_DAYS] * size
        for row in sorted(seasonal_stats):
            relative_sums[row[date_part]] += row.relative
            day_counts[row[date_part]] += row.days
        return doubles(
            total / count
            for total, count in zip(relative_sums, day_counts, strict=True)
        )

    return f"{factor_array_sql('weekday', 7)}[weekday(date)] * {factor_array_sql('month', 12)}[month(date) - 1]"
