"""Data quality reports on the supplier's figures and the error introduced by incorrect aggregation."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from passerby.functions.cube import HAS_DATE
from passerby.jobs.exports import load_audit_table
from passerby.model import Model
from passerby.operators import exposure, inflation, methodology, profile_checks
from passerby.operators.footfall import standardise_footfall
from passerby.selection import SELECT_ALL, FOOTFALL_FILTERS, Selection
from passerby.sources.warehouse import Warehouse


def _build_model(spark: SparkSession, data_dir: str, selection: Selection) -> Model:
    return Model(spark, data_dir, selection.within(FOOTFALL_FILTERS))


def kpi_inflation(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute how much summing hourly rows overstates or understates the three published KPIs, per screen."""
    return inflation.compute_kpi_inflation(
        _build_model(spark, data_dir, selection).site_footfall(), ["code"]
    )


def qa_matrix(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare daily totals with hourly rows for twelve metrics, per screen and month."""
    return inflation.build_qa_matrix(
        _build_model(spark, data_dir, selection).site_footfall().filter(HAS_DATE),
        ["code", "year_month"],
    )


def qa_metric_totals(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare daily totals with hourly rows for twelve metrics across all screens, per month."""
    return inflation.compute_metric_totals(
        _build_model(spark, data_dir, selection).site_footfall().filter(HAS_DATE),
        ["year_month"],
    )


def qa_site_comparison(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return one row per screen with the inflation of all twelve metrics, for side-by-side comparison."""
    return inflation.compare_sites(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def inflation_trend(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute each metric's monthly inflation, to monitor the stability of the feed."""
    return inflation.compute_inflation_trend(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def inflation_band_alerts(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the months in which a metric's inflation falls outside a 10% tolerance band around its baseline."""
    return inflation.find_tolerance_breaches(
        inflation_trend(spark, data_dir, selection)
    )


def inflation_by_site_size(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute inflation by audience quartile, to show whether summing hourly rows overcounts more at busier screens."""
    return inflation.compute_inflation_by_site_size(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def exposure_ratio(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the share of passers-by who look at each screen."""
    return exposure.exposure_ratio(
        _build_model(spark, data_dir, selection).site_footfall(), ["code"]
    )


def exposure_quartiles(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the overall exposure ratio and the quartiles of the per-screen ratios for each month."""
    return exposure.compute_exposure_quartiles(
        _build_model(spark, data_dir, selection).site_footfall().filter(HAS_DATE),
        ["year_month"],
    )


def exposure_scatter(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the data points for the screen validation chart, per screen and exposure band."""
    return exposure.build_exposure_scatter(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def exposure_trend_fit(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Fit the trend line that screens are compared against in the validation chart."""
    return exposure.fit_trend_line(exposure_scatter(spark, data_dir, selection))


def ratio_band_cuts_approx(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute approximate quartiles of the daily exposure ratio per month, to recalibrate the band thresholds."""
    return exposure.estimate_band_thresholds(
        _build_model(spark, data_dir, selection).site_footfall()
    )


def methodology_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw footfall into an audit table and report how much each incorrect filter inflates the audience."""
    raw_df = Warehouse(spark, data_dir).read("footfall_raw")
    audit_df = load_audit_table(raw_df, Warehouse.at_or_scratch(spark, output_dir))
    return methodology.compare_filter_scenarios(standardise_footfall(audit_df))


def hours_vs_day(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare the sum of hourly rows with the deduplicated daily total for each site-day."""
    return methodology.compare_hourly_to_daily(
        _build_model(spark, data_dir, selection).footfall()
    )


def total_vs_segments(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the cells where the sum over travel modes or visitor types exceeds the total."""
    return methodology.find_overcounted_cells(
        _build_model(spark, data_dir, selection).footfall()
    )


def segment_overlap(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Measure the overlap of travel modes and of visitor types within hourly cells, per month."""
    return methodology.compute_segment_overlap(
        _build_model(spark, data_dir, selection).footfall()
    )


def cell_drilldown(
    spark: SparkSession,
    data_dir: str,
    code: str | None = None,
    date: datetime.date | None = None,
) -> DataFrame:
    """Return all rows for the given site-day or, by default, for each month's most overcounted site-day."""
    if (code is None) != (date is None):
        raise ValueError("Give both a code and a date, or neither.")
    footfall_df = Model(spark, data_dir).footfall()
    return (
        methodology.get_most_overcounted_day_rows(footfall_df)
        if code is None
        else methodology.get_site_day_rows(footfall_df, code, date)
    )


def profile_reconciliation(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Check that the population of each site, month and hour is covered by one age profile that sums to 100."""
    model = _build_model(spark, data_dir, selection)
    return profile_checks.reconcile_profiles(
        model.site_footfall(), model.age_profiles()
    )
