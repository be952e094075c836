"""The three published KPIs, aggregated by time, site and location.

``footfall`` is the cleaned table. Functions that filter to known sites also require ``known_site``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from passerby.functions.cube import (
    IS_VALID_HOUR,
    IS_DAILY,
    HAS_DATE,
    IS_DAILY_OR_HOURLY_TOTAL,
    IS_DAILY_TOTAL,
    IS_GRAND_TOTAL,
    IS_HOURLY_TOTAL,
    IS_HOURLY,
    IS_KNOWN_SITE,
    kpi_sums,
    kpi_rollup_sums,
    conditional_sum,
)
from passerby.functions.dates import day_type, hour_label, week_start
from passerby.functions.sql import stable_round
from passerby.functions.text import site_label
from passerby.operators.joins import join_lookup
from passerby.operators.ranking import top_n_per_group, with_row_number
from passerby.runtime import materialise
from passerby.vocabulary import KPIS, OTS, POPULATION

MORNING_HOURS = (7, 8, 9)


def compute_daily_kpis(
    footfall: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the published KPIs by summing the daily totals of known sites."""
    return (
        footfall.filter(f"{IS_DAILY_TOTAL} AND {IS_KNOWN_SITE}")
        .groupBy(*group_cols)
        .agg(*kpi_sums())
    )


def compute_hourly_kpis(
    footfall: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Sum the hourly totals of known sites. The results are exposures: a person is counted once per hour."""
    return (
        footfall.filter(f"{IS_HOURLY_TOTAL} AND {IS_KNOWN_SITE}")
        .groupBy(*group_cols)
        .agg(*kpi_sums())
    )


def compute_headline_kpis(footfall: DataFrame) -> DataFrame:
    """Compute the published KPIs per month, plus ``_all`` variants that include unknown codes."""
    daily_totals = footfall.filter(f"{IS_DAILY_TOTAL} AND {HAS_DATE}")
    return daily_totals.groupBy("year_month").agg(
        *kpi_sums(IS_KNOWN_SITE), *kpi_sums(names="{}_all")
    )


def aggregate_by_site_month(
    footfall: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the KPIs, daily row count and latest date per code and month."""
    daily_totals = footfall.filter(
        f"{IS_DAILY_TOTAL} AND {HAS_DATE} AND code IS NOT NULL"
    )
    return daily_totals.groupBy("code", "year_month", *group_cols).agg(
        *kpi_sums(), expr("count(*) AS day_rows"), expr("max(date) AS last_date")
    )


def aggregate_by_hour_of_day(footfall: DataFrame) -> DataFrame:
    """Aggregate exposures per month and hour of day."""
    hourly_kpis = compute_hourly_kpis(footfall.filter(HAS_DATE), ["year_month", "hour"])
    return hourly_kpis.select(
        "year_month", "hour", hour_label("hour").alias("hour_label"), *KPIS
    )


def count_screens(footfall: DataFrame) -> DataFrame:
    """Count, per month, all codes, codes with a daily total, and known sites with a daily total."""
    by_screen = footfall.filter(HAS_DATE).groupBy("year_month", "code", IS_KNOWN_SITE)
    return (
        by_screen.agg(expr(f"bool_or({IS_DAILY_TOTAL}) AS reporting"))
        .groupBy("year_month")
        .agg(
            expr("count(code) AS screens"),
            expr("count(code) FILTER (WHERE reporting) AS reporting_screens"),
            expr(f"count_if(reporting AND {IS_KNOWN_SITE}) AS known_reporting_screens"),
        )
    )


def compute_daily_averages(
    footfall: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute average daily KPIs for known sites, from both daily totals and summed hourly totals.

    Dates without data are excluded from the average rather than counted as 0.
    """
    kpis_by_date = (
        footfall.filter(
            f"{IS_DAILY_OR_HOURLY_TOTAL} AND {HAS_DATE} AND {IS_KNOWN_SITE}"
        )
        .groupBy(*group_cols, "date")
        .agg(*kpi_sums(IS_DAILY, "daily_{}"), *kpi_sums(IS_HOURLY, "hourly_{}"))
    )
    kpi_cols = (f"{grain}_{kpi}" for grain in ("daily", "hourly") for kpi in KPIS)
    return kpis_by_date.groupBy(*group_cols).agg(
        *(expr(f"avg({name}) AS avg_{name}") for name in kpi_cols)
    )


def compute_daily_trend(
    footfall: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the daily totals of all codes and the hourly totals of known sites per date."""
    return (
        footfall.filter(f"{IS_DAILY_OR_HOURLY_TOTAL} AND {HAS_DATE}")
        .groupBy(*group_cols, "date")
        .agg(
            *kpi_sums(IS_DAILY),
            *kpi_sums(f"{IS_HOURLY} AND {IS_KNOWN_SITE}", "hourly_{}"),
        )
    )


def compute_daypart_exposures(
    footfall: DataFrame, hours: Iterable[int] = MORNING_HOURS
) -> DataFrame:
    """Sum exposures during the given hours per code and month."""
    return (
        footfall.filter(
            expr(f"{IS_GRAND_TOTAL} AND {IS_VALID_HOUR} AND {HAS_DATE}")
            & col("hour").isin(list(hours))
        )
        .groupBy("code", "year_month")
        .agg(*kpi_sums(names="exposures_{}"))
    )


def get_top_sites_by_ots(footfall: DataFrame, n: int = 10) -> DataFrame:
    """Each month's codes with the most impressions, known sites or not. Ties go to the smaller code."""
    daily_totals = footfall.filter(
        f"{IS_DAILY_TOTAL} AND {HAS_DATE} AND code IS NOT NULL"
    )
    monthly_totals = daily_totals.groupBy("year_month", "code").agg(*kpi_sums())
    top_sites = top_n_per_group(
        monthly_totals, ["year_month"], [F.round("ots", 2).desc_nulls_last(), "code"], n
    )
    ots_pct_sql = stable_round("try_divide(100 * ots, pas)", 1)
    return top_sites.selectExpr(
        "year_month", "position", "code", *KPIS, f"{ots_pct_sql} AS ots_pct_of_pas"
    )


def site_ranking(footfall: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank all measured sites by impressions and append a ``Total`` row."""
    site_totals = (
        footfall.filter(IS_DAILY_TOTAL)
        .groupBy(col("code").alias("site_id"))
        .agg(*kpi_sums())
    )
    order_by = [F.round("ots", 2).desc_nulls_last(), "site_id"]
    ranked, _ = with_row_number(
        site_totals.join(sites.select("site_id", "display_name"), "site_id"), order_by
    )
    label = site_label("site_id", "display_name").alias("site_label")
    total_row = ranked.agg(lit("Total").alias("site_label"), *kpi_rollup_sums())
    return ranked.select(label, col("position").cast("int"), *KPIS).unionByName(
        total_row, allowMissingColumns=True
    )


def rollup_by_network_and_city(footfall: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate weekly KPIs per network and city, with network subtotals and an overall total."""
    weekly_site_kpis = (
        footfall.filter(f"{IS_DAILY_TOTAL} AND {HAS_DATE}")
        .groupBy(col("code").alias("site_id"), week_start("date").alias("week_start"))
        .agg(*kpi_sums())
        .join(sites.selectExpr("site_id", "network", "city_geo AS city"), "site_id")
    )
    keys = ["week_start", "network", "city"]
    level_sql = "CASE WHEN grouping(network) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'network' ELSE 'city' END"
    return (
        weekly_site_kpis.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            expr(f"{level_sql} AS level"),
            expr("count(*) AS screens"),
            *kpi_rollup_sums(),
        )
        .select("week_start", "level", "network", "city", "screens", *KPIS)
    )


def compute_weekday_hour_profile(footfall: DataFrame) -> DataFrame:
    """Compute each known site's average exposures per hour, for weekdays and weekends.

    An hour missing from a measured day counts as 0. Grouping sets produce per-hour and per-date
    rows in a single scan; the per-date rows are only used to count the measured days.
    """
    hourly = footfall.filter(
        f"{IS_HOURLY_TOTAL} AND {HAS_DATE} AND {IS_KNOWN_SITE}"
    ).withColumn("day_type", day_type("date"))
    keys = ["code", "day_type"]
    return (
        hourly.groupingSets([[*keys, "hour"], [*keys, "date"]], *keys, "hour", "date")
        .agg(conditional_sum(POPULATION, "population"), conditional_sum(OTS, "ots"))
        .withColumn("days", count("date").over(Window.partitionBy(*keys)))
        .filter("hour IS NOT NULL")
        .selectExpr(
            *keys,
            "hour",
            "days",
            "population / days AS avg_population",
            "ots / days AS avg_ots",
        )
    )


def compare_rings(footfall: DataFrame) -> DataFrame:
    """Compute KPIs per catchment ring for site-months measured at more than one radius.

    The number of rings per site is unbounded, so the site total is joined back rather than computed over a window.
    """
    keys = ["code", "year_month"]
    ring_kpis = materialise(
        compute_daily_kpis(
            footfall.filter(f"{HAS_DATE} AND radius IS NOT NULL"), [*keys, "radius"]
        )
    )
    totals = ring_kpis.groupBy(*keys).agg(
        expr("count(*) AS rings"), conditional_sum("population", "everyone")
    )
    return join_lookup(
        ring_kpis, totals.filter("rings > 1"), keys, "inner", ["radius"]
    ).selectExpr(
        *keys, "radius", *KPIS, "try_divide(population, everyone) AS population_share"
    )


def get_map_points(sites: DataFrame) -> DataFrame:
    """Return sites that have coordinates, as ``code``, ``latitude``, ``longitude`` and their other columns."""
    column_mapping = {
        "site_id": "code",
        "latitude_geo": "latitude",
        "longitude_geo": "longitude",
    }
    return sites.withColumnsRenamed(column_mapping).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )


def compute_map_audience(
    footfall: DataFrame, sites: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the hourly population per map point. Screens with identical coordinates are merged."""
    screen_totals = (
        footfall.filter(IS_HOURLY_TOTAL)
        .groupBy(*group_cols, "code")
        .agg(conditional_sum(POPULATION, "population"))
    )
    return (
        screen_totals.join(get_map_points(sites), "code")
        .groupBy(*group_cols, "latitude", "longitude")
        .agg(expr("count(*) AS screens"), conditional_sum("population", "population"))
    )
