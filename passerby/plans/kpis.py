"""Footfall KPI reports: how many people passed, dwelled at and had an opportunity to see (OTS) the screens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from passerby.jobs.exports import export_forecast
from passerby.model import Model
from passerby.operators import kpis, segments
from passerby.selection import SELECT_ALL, FOOTFALL_FILTERS, Selection
from passerby.sources.warehouse import Warehouse


def _build_model(spark: SparkSession, data_dir: str, selection: Selection) -> Model:
    return Model(spark, data_dir, selection.within(FOOTFALL_FILTERS))


def headline_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the three headline KPIs per month, for known sites and for all delivered data."""
    return kpis.compute_headline_kpis(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def screen_counts(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count the screens with any footfall data and the screens with daily totals, per month."""
    return kpis.count_screens(_build_model(spark, data_dir, selection).site_footfall())


def hourly_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the distribution of exposures by hour of day for each month."""
    return kpis.aggregate_by_hour_of_day(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def kpis_by_segment(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Sum the three daily KPIs by month for each travel mode and visitor type."""
    return segments.compute_segment_kpis(
        _build_model(spark, data_dir, selection).footfall()
    )


def movement_mix(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each travel mode's share of the hourly population."""
    return segments.compute_movement_mix(
        _build_model(spark, data_dir, selection).footfall()
    )


def visitation_mix(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each screen's mix of residents, workers and transient visitors."""
    return segments.compute_visitation_mix(
        _build_model(spark, data_dir, selection).footfall().filter("code IS NOT NULL"),
        ["code"],
    )


def average_daily_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each network's average daily audience, from both daily totals and summed hourly rows."""
    return kpis.compute_daily_averages(
        _build_model(spark, data_dir, selection).site_footfall("network"), ["network"]
    )


def daily_trend(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the audience per date, from both daily totals (audited) and hourly rows (used in charts)."""
    return kpis.compute_daily_trend(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def daypart_exposures(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    hours: Sequence[int] = (),
) -> DataFrame:
    """Return each screen's monthly exposures in ``hours``, falling back to the selection's hours, then 7:00 to 9:59."""
    footfall = _build_model(spark, data_dir, selection).footfall()
    return kpis.compute_daypart_exposures(
        footfall, hours or selection.hours or kpis.MORNING_HOURS
    )


def top_sites_by_ots(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """The ten screens that delivered the most impressions in each month."""
    return kpis.get_top_sites_by_ots(
        _build_model(spark, data_dir, selection).footfall()
    )


def site_ranking(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank all known screens by impressions and add a total row."""
    model = _build_model(spark, data_dir, selection)
    return kpis.site_ranking(model.footfall(), model.sites("display_name"))


def network_city_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Roll up weekly KPIs by network and city, with network subtotals and an overall total."""
    model = _build_model(spark, data_dir, selection)
    return kpis.rollup_by_network_and_city(
        model.footfall(), model.sites("network", "city_geo")
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each screen's typical exposures by hour for weekdays and weekends."""
    return kpis.compute_weekday_hour_profile(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def ring_comparison(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare audiences across each site's catchment rings, for months measured at more than one radius."""
    return kpis.compare_rings(_build_model(spark, data_dir, selection).site_footfall())


def map_audience(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the hourly population at each map point, combining screens with the same coordinates."""
    model = _build_model(spark, data_dir, selection)
    return kpis.compute_map_audience(
        model.footfall(), model.sites("latitude_geo", "longitude_geo")
    )


def footfall_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a forecast of each screen's daily population and evaluate it on the latest month."""
    return export_forecast(
        Model(spark, data_dir).site_footfall(),
        Warehouse.at_or_scratch(spark, output_dir),
    )
