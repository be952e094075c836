"""Brand affinity: an index of how much a screen's audience favours each place category (100 = national average)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, try_divide

from passerby.functions.cube import IS_KNOWN_SITE, conditional_agg_sql
from passerby.functions.dates import year_month_key
from passerby.functions.sql import nan_to_null_exprs
from passerby.functions.text import all_modalities_flag, map_labels, title_case
from passerby.operators.ranking import top_n_per_group
from passerby.sources.tables import TABLES
from passerby.vocabulary import (
    AFFINITY_INDEX,
    ALL,
    CATEGORY,
    CATEGORY_LABELS,
    MOVEMENT_GROUPS,
    NATIONAL_AVERAGE_INDEX,
    VISITATIONS,
    ZERO_AFFINITY,
)

IS_OVERALL_AUDIENCE = "is_default = 1"
IS_MEASURED = f"{AFFINITY_INDEX} IS NULL OR isnan({AFFINITY_INDEX}) OR {AFFINITY_INDEX} >= {ZERO_AFFINITY}D"
HAS_INDEX_AND_CATEGORY = f"{AFFINITY_INDEX} IS NOT NULL AND {CATEGORY} IS NOT NULL"

# The rank error of an approximate percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 10_000


def clean_affinity(raw: DataFrame) -> DataFrame:
    """Standardise raw affinity to hours 0-23 and drop zero placeholders, which would bias means downwards."""
    derived_columns = {
        "year_month": year_month_key("year", "month"),
        "hour": expr("try_subtract(time_interval, 1)"),
        "movement_modality": title_case("movement_modality", MOVEMENT_GROUPS),
        "visitation_modality": title_case("visitation_modality", VISITATIONS),
        "is_default": all_modalities_flag("movement_modality", "visitation_modality"),
    }
    return (
        raw.filter(IS_MEASURED)
        .withColumns(derived_columns)
        .selectExpr(*nan_to_null_exprs(TABLES["affinity"].columns))
    )


def _affinity_agg_exprs(condition: str | None = None, prefix: str = "") -> list[Column]:
    return [
        expr(
            f"{conditional_agg_sql('avg', AFFINITY_INDEX, condition)} AS {prefix}avg_index"
        ),
        expr(
            f"{conditional_agg_sql('sum', 'proportion_of_target_users', condition)} AS {prefix}proportion_sum"
        ),
    ]


def summarise_affinity(affinity: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, the unweighted ``avg_index`` and the ``proportion_sum`` of target users per group."""
    return affinity.groupBy(*group_cols).agg(
        expr("count(*) AS row_count"), *_affinity_agg_exprs()
    )


def aggregate_by_category(
    affinity: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean index per short category label, both over all rows and for the overall audience."""
    return (
        affinity.groupBy(
            *group_cols, map_labels(CATEGORY, CATEGORY_LABELS).alias("category")
        )
        .agg(
            *_affinity_agg_exprs(),
            *_affinity_agg_exprs(IS_OVERALL_AUDIENCE, "default_"),
        )
        .selectExpr("*", f"avg_index > {NATIONAL_AVERAGE_INDEX} AS over_index")
    )


def aggregate_by_segment(affinity: DataFrame) -> DataFrame:
    """Compute the mean index per segment and category, and its ratio to the overall audience's mean."""
    segments = summarise_affinity(
        affinity.filter(HAS_INDEX_AND_CATEGORY),
        [CATEGORY, "movement_modality", "visitation_modality"],
    )
    overall_index = expr(
        f"max(IF(movement_modality = '{ALL}' AND visitation_modality = '{ALL}', avg_index, NULL))"
    )
    return (
        segments.filter(
            "movement_modality IS NOT NULL AND visitation_modality IS NOT NULL"
        )
        .withColumn(
            "ratio_to_overall",
            try_divide("avg_index", overall_index.over(Window.partitionBy(CATEGORY))),
        )
        .drop("proportion_sum")
    )


def get_top_sites_per_category(affinity: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` known sites per category by the overall audience's mean index, including ties."""
    sites = summarise_affinity(
        affinity.filter(
            f"{IS_OVERALL_AUDIENCE} AND {HAS_INDEX_AND_CATEGORY} AND {IS_KNOWN_SITE}"
        ),
        [CATEGORY, "code"],
    )
    top_sites = top_n_per_group(sites, [CATEGORY], [F.round("avg_index", 6).desc()], n)
    return top_sites.select(CATEGORY, "code", "position", "avg_index", "row_count")


def estimate_index_percentiles(affinity: DataFrame) -> DataFrame:
    """Compute the approximate median, 95th and 99th percentiles of the overall audience's index per category."""
    return (
        affinity.filter(f"{IS_OVERALL_AUDIENCE} AND {HAS_INDEX_AND_CATEGORY}")
        .groupBy(CATEGORY)
        .agg(
            expr("count(*) AS row_count"),
            F.max(AFFINITY_INDEX).alias("max_index"),
            percentile_approx(
                AFFINITY_INDEX, [0.50, 0.95, 0.99], PERCENTILE_ACCURACY
            ).alias("caps"),
        )
        .selectExpr(
            CATEGORY,
            "row_count",
            "max_index",
            "caps[0] AS p50",
            "caps[1] AS p95",
            "caps[2] AS p99",
        )
    )
