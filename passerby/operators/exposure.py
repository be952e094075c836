"""Compute the exposure ratio: impressions per person at the screen.

An unusual ratio suggests that a screen is badly placed, or that its angle or size is recorded incorrectly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from passerby.functions.bands import RATIO_THRESHOLDS, ratio_band
from passerby.functions.cube import HAS_DATE, IS_DAILY_TOTAL, IS_KNOWN_SITE
from passerby.operators.kpis import compute_daily_kpis
from passerby.operators.ranking import exact_quantiles
from passerby.vocabulary import OTS, PAS

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# The rank error of an approximate quantile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 1_000


def exposure_ratio(footfall: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``pas``, ``ots`` and their ratio for known sites."""
    return compute_daily_kpis(footfall, by).selectExpr(
        *by, "pas", "ots", "try_divide(ots, pas) AS exposure_ratio"
    )


def compute_exposure_quartiles(
    footfall: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the overall ratio and the exact quartiles of the site-level ratios for each group."""
    site_ratios = exposure_ratio(footfall, [*by, "code"])
    overall_ratio = expr("try_divide(sum(ots), sum(pas)) AS overall_ratio")
    return exact_quantiles(
        site_ratios,
        by,
        "exposure_ratio",
        QUARTILES,
        [overall_ratio, expr("count(exposure_ratio) AS sites")],
    )


def build_exposure_scatter(
    footfall: DataFrame,
    by: Sequence[str] = (),
    thresholds: tuple[float, float, float] = RATIO_THRESHOLDS,
) -> DataFrame:
    """Return people at screen and impressions per known site and band. Bands are assigned per daily row."""
    return aggregate_scatter_points(
        footfall.withColumn("ratio_band", scatter_band_expr(thresholds)), by
    )


def scatter_band_expr(
    thresholds: tuple[float, float, float] = RATIO_THRESHOLDS,
) -> Column:
    """Return the scatter chart's ratio band for daily totals with non-zero people and impressions, otherwise null."""
    return when(
        expr(f"{IS_DAILY_TOTAL} AND {PAS} <> 0 AND {OTS} <> 0"), ratio_band(thresholds)
    )


def aggregate_scatter_points(
    banded_footfall: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate rows into scatter points. Rows may be pre-aggregated and need ``scatter_band_expr`` as ``ratio_band``."""
    points = compute_daily_kpis(
        banded_footfall.filter("ratio_band IS NOT NULL"), [*by, "code", "ratio_band"]
    )
    return points.filter("pas > 0 AND ots > 0").drop("population")


def fit_trend_line(scatter: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares regression of ``ots`` on ``pas``. Coefficients are null if ``pas`` has no variance."""
    has_pas_variance = "min(pas) < max(pas)"
    return scatter.groupBy(*by).agg(
        expr("count(*) AS points"),
        expr(f"IF({has_pas_variance}, regr_slope(ots, pas), NULL) AS slope"),
        expr(f"IF({has_pas_variance}, regr_intercept(ots, pas), NULL) AS intercept"),
        expr(
            f"IF({has_pas_variance} AND min(ots) < max(ots), regr_r2(ots, pas), NULL) AS r_squared"
        ),
    )


def estimate_band_thresholds(footfall: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the daily rows' ratios per month, for recalibrating the bands."""
    return (
        footfall.filter(
            f"{IS_DAILY_TOTAL} AND {HAS_DATE} AND {IS_KNOWN_SITE} AND {PAS} > 0 AND {OTS} > 0"
        )
        .groupBy("year_month")
        .agg(
            expr("count(*) AS ratios"),
            percentile_approx(
                col(OTS) / col(PAS), list(QUARTILES.values()), PERCENTILE_ACCURACY
            ).alias("cuts"),
        )
        .selectExpr(
            "year_month", "ratios", "cuts[0] AS p25", "cuts[1] AS p50", "cuts[2] AS p75"
        )
    )
