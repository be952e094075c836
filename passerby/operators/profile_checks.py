"""Validate the assumptions used to deduplicate and weight demographic profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from passerby.functions.cube import HAS_DATE, IS_HOURLY, IS_KNOWN_SITE
from passerby.functions.sql import number, quoted, stack_rows, text
from passerby.operators.audience import (
    PROFILE_GRAIN,
    compute_profile_weights,
    join_age_percentages,
)
from passerby.operators.demographics import (
    AGE_SLICES,
    PROFILE_KEY,
    filter_measured_profiles,
    get_percentage_columns,
)
from passerby.operators.joins import join_lookup
from passerby.runtime import materialise
from passerby.sources.feeds import AGE_TOTALS
from passerby.vocabulary import POPULATION

# Percentages have two decimal places, so sums within this tolerance are treated as equal.
TOLERANCE = 0.005


def reconcile_profiles(footfall: DataFrame, profiles: DataFrame) -> DataFrame:
    """Check that each known site, month and hour has exactly one profile and that its percentages sum to 100."""
    hourly = footfall.filter(f"{IS_HOURLY} AND {HAS_DATE} AND {IS_KNOWN_SITE}")
    status_sql = f"""CASE
        WHEN profiles IS NULL THEN 'no_profile'
        WHEN profiles > 1 THEN 'doubled'
        WHEN abs(pct_sum - 100) <= {TOLERANCE}D THEN 'ok'
        ELSE 'bad_sum'
    END"""
    return (
        join_age_percentages(
            compute_profile_weights(hourly, measures={"population": POPULATION}),
            profiles,
            "left",
        )
        .selectExpr(
            "*",
            f"{' + '.join(age_slice.column for age_slice in AGE_SLICES)} AS pct_sum",
        )
        .selectExpr(
            *PROFILE_GRAIN,
            "population",
            f"{len(AGE_SLICES)} * coalesce(profiles, 0) AS long_rows",
            "pct_sum",
            "pct_sum / 100 * population AS audience",
            f"{status_sql} AS status",
        )
    )


def compare_profiles_across_radii(raw: DataFrame) -> DataFrame:
    """Measure how much each profile differs across radii. A difference of 0 means deduplication is lossless."""
    percentage_cols = get_percentage_columns(raw.columns)
    spreads_sql = ", ".join(
        f"max({number(name)}) - min({quoted(name)})" for name in percentage_cols
    )
    profiles = filter_measured_profiles(raw).withColumn(
        "_profile", struct(*PROFILE_KEY)
    )
    multi_radius_keys = (
        profiles.groupBy("_profile")
        .agg(expr("count(DISTINCT radius) AS radii"))
        .filter("radii > 1")
    )
    return (
        join_lookup(
            profiles, materialise(multi_radius_keys), ["_profile"], "inner", ["row_no"]
        )
        .groupBy(*PROFILE_KEY, "radii")
        .agg(expr("count(*) AS row_count"), expr(f"array({spreads_sql}) AS spreads"))
        .selectExpr(
            *PROFILE_KEY,
            "radii",
            "row_count",
            "array_max(spreads) AS max_diff",
            "array_size(filter(spreads, spread -> spread > 0)) AS differing_columns",
        )
    )


def check_redundant_totals(raw: DataFrame) -> DataFrame:
    """Report, per file, how often and by how much each total column differs from the sum of its parts."""
    diff_exprs = (
        f"nanvl(abs({total} - ({' + '.join(parts)})), NULL) AS {total}"
        for total, parts in AGE_TOTALS.items()
    )
    checks = (
        expr(
            f"struct(count({total}), count_if({total} > {TOLERANCE}D), round(max({total}), 4)) AS {total}"
        )
        for total in AGE_TOTALS
    )
    results = stack_rows(
        ("total_column", "rows_checked", "rows_off", "max_abs_diff"),
        (
            (text(total), f"{total}.col1", f"{total}.col2", f"{total}.col3")
            for total in AGE_TOTALS
        ),
    )
    return (
        raw.selectExpr("source_file", *diff_exprs)
        .groupBy("source_file")
        .agg(*checks)
        .select("source_file", results)
    )
