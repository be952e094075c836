"""Audience breakdowns by travel mode and visitor type.

Segments overlap, since one person can walk past in the morning and drive past at night. Shares are
therefore relative to the sum of the segments, and segments are never summed to derive the total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from passerby.functions.cube import (
    IS_DAILY,
    HAS_DATE,
    IS_HOURLY,
    kpi_sums,
    conditional_sum,
)
from passerby.functions.text import map_labels
from passerby.operators.ranking import with_share
from passerby.vocabulary import ALL, POPULATION, TRAVEL_MODE_LABELS

IS_MOVEMENT_SEGMENT = f"(is_grand_total = 0 AND visitation_modality = '{ALL}')"
IS_VISITATION_SEGMENT = f"(is_grand_total = 0 AND movement_modality = '{ALL}')"


def select_segment_rows(footfall: DataFrame) -> DataFrame:
    """Filter to rows broken down by exactly one modality and add ``axis`` and ``segment`` columns."""
    return footfall.filter(
        f"{IS_MOVEMENT_SEGMENT} OR {IS_VISITATION_SEGMENT}"
    ).selectExpr(
        "*",
        f"IF(visitation_modality = '{ALL}', 'movement', 'visitation') AS axis",
        f"IF(visitation_modality = '{ALL}', movement_modality, visitation_modality) AS segment",
    )


def compute_segment_kpis(footfall: DataFrame) -> DataFrame:
    """Sum the three daily KPIs by month for each travel mode and visitor type."""
    daily_segments = select_segment_rows(footfall.filter(f"{IS_DAILY} AND {HAS_DATE}"))
    return daily_segments.groupBy("year_month", "axis", "segment").agg(*kpi_sums())


def _compute_mix(
    df: DataFrame, group_by: Sequence[str], segment_column: str
) -> DataFrame:
    populations = (
        df.filter(IS_HOURLY)
        .groupBy(*group_by, segment_column)
        .agg(conditional_sum(POPULATION, "population"))
    )
    return with_share(populations, "population", group_by)


def segment_mix(segments: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute each segment's hourly population and share of its axis from ``select_segment_rows`` output."""
    return _compute_mix(segments, [*group_by, "axis"], "segment")


def compute_movement_mix(
    footfall: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the hourly population and share of each travel mode."""
    mix = _compute_mix(
        footfall.filter(IS_MOVEMENT_SEGMENT), group_by, "movement_modality"
    )
    travel_mode = map_labels("movement_modality", TRAVEL_MODE_LABELS).alias(
        "travel_mode"
    )
    return mix.select(*group_by, travel_mode, "population", "share")


def compute_visitation_mix(
    footfall: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the hourly population and share of residents, workers and transient visitors."""
    mix = _compute_mix(
        footfall.filter(IS_VISITATION_SEGMENT), group_by, "visitation_modality"
    )
    return mix.withColumnRenamed("visitation_modality", "visitation")
