"""Bucket ratios into the bands used to colour-code the validation pages."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from passerby.functions.cube import IS_DAILY_TOTAL
from passerby.vocabulary import OTS, PAS

# Lower quartile, median and upper quartile of the exposure ratio at the time the bands were defined.
RATIO_THRESHOLDS = (0.23, 0.40, 0.56)


def ratio_band(thresholds: tuple[float, float, float] = RATIO_THRESHOLDS) -> Column:
    """Return the exposure band of a footfall row. Only daily totals with non-zero footfall are banded."""
    lower, median, upper = thresholds
    return expr(f"""CASE
        WHEN NOT coalesce({IS_DAILY_TOTAL} AND {PAS} <> 0, false) THEN '0 - No data'
        WHEN coalesce({OTS}, 0) = 0 THEN '5 - OTS=0 (anomaly)'
        WHEN {OTS} / {PAS} < {lower}D THEN '4 - Bottom 25%'
        WHEN {OTS} / {PAS} < {median}D THEN '3 - Below median'
        WHEN {OTS} / {PAS} < {upper}D THEN '2 - Above median'
        ELSE '1 - Top 25%'
    END""")


def inflation_status(inflation: str) -> Column:
    """Classify the sum of the hourly rows as above, within 0.5% of, or below the daily total."""
    return expr(f"""CASE
        WHEN {inflation} < -1000 OR {inflation} > 1000000 THEN NULL
        WHEN {inflation} >= 1.005D THEN 'high'
        WHEN {inflation} >= 0.995D THEN 'even'
        WHEN {inflation} IS NOT NULL THEN 'low'
    END""")
