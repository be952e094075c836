"""Validate the supplier's daily totals against its hourly rows.

Inflation is the sum of the hourly values divided by the daily total. It should be stable: about 1 for
signals, which are additive, and well above 1 for people, who are counted again in every hour.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from passerby.functions.bands import inflation_status
from passerby.functions.cube import (
    IS_DAILY,
    HAS_DATE,
    IS_DAILY_OR_HOURLY_TOTAL,
    IS_HOURLY,
    IS_KNOWN_SITE,
    conditional_agg_sql,
    conditional_sum,
)
from passerby.functions.sql import stack_rows, text
from passerby.operators.ranking import with_ntile
from passerby.vocabulary import KPIS, POPULATION, QA_METRICS

TREND_METRICS = tuple(metric for metric in QA_METRICS if "signals" not in metric)


def _metric_agg_sql(metric: str, condition: str, pre_aggregated: bool = False) -> str:
    """Return SQL that aggregates a metric. Dwell time is a duration, so it is averaged; all others are summed."""
    if metric == "dwell_time" and pre_aggregated:
        return f"try_divide({conditional_agg_sql('sum', metric, condition)}, {conditional_agg_sql('sum', 'dwell_rows', condition)})"
    return f"CAST({conditional_agg_sql('avg' if metric == 'dwell_time' else 'sum', metric, condition)} AS DOUBLE)"


def _inflation_sql(metric: str) -> str:
    return f"try_divide({_metric_agg_sql(metric, IS_HOURLY)}, {_metric_agg_sql(metric, IS_DAILY)})"


def _filter_known_site_totals(footfall: DataFrame) -> DataFrame:
    return footfall.filter(f"{IS_DAILY_OR_HOURLY_TOTAL} AND {IS_KNOWN_SITE}")


def compute_kpi_inflation(footfall: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the inflation of the three published KPIs for known sites, each as a ratio of sums."""
    ratios = (
        expr(f"{_inflation_sql(column)} AS {kpi}_inflation")
        for kpi, column in KPIS.items()
    )
    return _filter_known_site_totals(footfall).groupBy(*by).agg(*ratios)


def compute_metric_totals(
    footfall: DataFrame, by: Sequence[str], metrics: Iterable[str] = QA_METRICS
) -> DataFrame:
    """Compute ``daily``, ``hourly``, ``inflation`` and ``status`` per group and metric.

    Published KPIs are restricted to known sites, as they are in reports. Other metrics include every code.
    Rows may be pre-aggregated sums if ``dwell_rows`` holds the number of dwell times summed into each.
    """
    pre_aggregated = "dwell_rows" in footfall.columns

    def daily_hourly_expr(metric: str) -> Column:
        site_filter = IS_KNOWN_SITE if metric in KPIS.values() else "true"
        daily, hourly = (
            _metric_agg_sql(metric, f"{grain} AND {site_filter}", pre_aggregated)
            for grain in (IS_DAILY, IS_HOURLY)
        )
        return expr(f"array({daily}, {hourly}) AS {metric}")

    metric_rows = stack_rows(
        ("metric", "daily", "hourly"),
        ((text(metric), f"{metric}[0]", f"{metric}[1]") for metric in metrics),
    )
    return (
        footfall.filter(IS_DAILY_OR_HOURLY_TOTAL)
        .groupBy(*by)
        .agg(*map(daily_hourly_expr, metrics))
        .select(*by, metric_rows)
        .selectExpr("*", "try_divide(hourly, daily) AS inflation")
        .withColumn("status", inflation_status("inflation"))
    )


def build_qa_matrix(footfall: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``compute_metric_totals`` for known sites only."""
    return compute_metric_totals(footfall.filter(IS_KNOWN_SITE), by)


def compare_sites(footfall: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per known site with an inflation column per metric, for side-by-side comparison."""
    ratios = (expr(f"{_inflation_sql(metric)} AS {metric}") for metric in QA_METRICS)
    return _filter_known_site_totals(footfall).groupBy(*by, "code").agg(*ratios)


def compute_inflation_trend(footfall: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute inflation per month and metric, excluding the signal metrics, which stay at 1."""
    monthly_totals = compute_metric_totals(
        footfall.filter(HAS_DATE), [*by, "year_month"], TREND_METRICS
    )
    return monthly_totals.select(*by, "year_month", "metric", "inflation")


def find_tolerance_breaches(trend: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Return the ``compute_inflation_trend`` rows whose relative deviation from the metric's mean exceeds ``tolerance``."""
    return (
        trend.withColumn("usual", avg("inflation").over(Window.partitionBy("metric")))
        .filter(f"abs(inflation - usual) > {tolerance}D * abs(usual)")
        .selectExpr("*", "IF(inflation > usual, 'above', 'below') AS direction")
    )


def compute_inflation_by_site_size(footfall: DataFrame) -> DataFrame:
    """Compute population inflation per quartile of site audience size, where quartile 1 is the smallest."""
    site_totals = (
        _filter_known_site_totals(footfall)
        .groupBy("code")
        .agg(
            conditional_sum(POPULATION, "daily", IS_DAILY),
            conditional_sum(POPULATION, "hourly", IS_HOURLY),
        )
        .filter("daily > 0")
    )
    return (
        with_ntile(site_totals, [F.round("daily", 2), "code"], 4, "quartile")
        .groupBy("quartile")
        .agg(
            expr("count(*) AS sites"),
            conditional_sum("daily", "daily_population"),
            conditional_sum("hourly", "hourly_population"),
        )
        .selectExpr("*", "hourly_population / daily_population AS inflation")
    )
