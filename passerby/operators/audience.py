"""Audience composition: demographic percentages weighted by the corresponding footfall.

Profiles have a grain of site, month and hour, so footfall is pre-aggregated to that grain before the join.
This leaves one row per profile, however many rings and days a high-volume site has. Percentages stay in
wide format during aggregation, and only the small result is unpivoted.

``age_profiles`` has one column per age slice. ``group_cols`` may include any footfall column.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from passerby.functions.cube import (
    HAS_DATE,
    IS_GRAND_TOTAL,
    IS_HOURLY,
    IS_KNOWN_SITE,
    conditional_sum,
)
from passerby.functions.filters import passes
from passerby.functions.sql import quoted, stack_rows, text, string_literals
from passerby.operators.demographics import (
    AGE_SLICES,
    HAS_ALL_PROFILE_IDS,
    AgeSlice,
    get_class_columns,
)
from passerby.operators.kpis import get_map_points, aggregate_by_site_month
from passerby.operators.ranking import with_share
from passerby.vocabulary import (
    AFFINITY_INDEX,
    AGE_BRACKETS,
    ALL,
    GENDERS,
    KPIS,
    POPULATION,
    WEIGHTED_IMPRESSIONS,
)

PROFILE_GRAIN = ["code", "year_month", "hour"]
AUDIENCE_MEASURE = {"audience": POPULATION}
IMPRESSIONS_MEASURE = {"impressions": WEIGHTED_IMPRESSIONS}


class Target(NamedTuple):
    """A target audience, as SQL array expressions of genders and age brackets. None, null or empty means no filter."""

    genders: str | None = None
    age_brackets: str | None = None

    @classmethod
    def of(cls, genders: Sequence[str], age_brackets: Sequence[str]) -> "Target":
        return cls(
            *(
                f"array({string_literals(values)})" if values else None
                for values in (genders, age_brackets)
            )
        )

    def people(self, bracket: str | None = None, gender: str | None = None) -> str:
        """Build SQL that sums the target's ``age_sum_exprs`` columns, optionally for one bracket or gender; null if none match."""
        slices = [
            age_slice
            for age_slice in AGE_SLICES
            if bracket in (None, age_slice.bracket)
            and gender in (None, age_slice.gender)
        ]
        if not any(self):
            return " + ".join(f"audience_{age_slice.column}" for age_slice in slices)
        total_sql = " + ".join(
            f"IF({self._holds(age_slice)}, audience_{age_slice.column}, 0D)"
            for age_slice in slices
        )
        return f"IF({' OR '.join(map(self._holds, slices))}, {total_sql}, NULL)"

    def _holds(self, age_slice: AgeSlice) -> str:
        filters = zip(self, (age_slice.gender, age_slice.bracket))
        return (
            "("
            + " AND ".join(
                passes(allowed_values, text(value))
                for allowed_values, value in filters
                if allowed_values
            )
            + ")"
        )


DEFAULT_TARGET = Target()


def compute_profile_weights(
    footfall: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Mapping[str, str] = AUDIENCE_MEASURE,
) -> DataFrame:
    """Sum the grand-total rows per site, month and hour. ``measures`` maps output names to source columns."""
    sum_exprs = (conditional_sum(column, name) for name, column in measures.items())
    return (
        footfall.filter(IS_GRAND_TOTAL)
        .groupBy(*dict.fromkeys([*PROFILE_GRAIN, *group_cols]))
        .agg(*sum_exprs)
    )


def compute_audience_weights(
    footfall: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the population per known site, month and hour as ``audience``, dropping null totals."""
    return compute_profile_weights(
        footfall.filter(f"{HAS_DATE} AND {IS_KNOWN_SITE}"), group_cols
    ).filter("audience IS NOT NULL")


def get_age_percentages(age_profiles: DataFrame) -> DataFrame:
    """Return the 14 age percentages of all passers-by and the ``profiles`` count per site, month and hour."""
    return _sum_profile_percentages(
        age_profiles.filter(HAS_ALL_PROFILE_IDS),
        [age_slice.column for age_slice in AGE_SLICES],
    )


def get_class_percentages(profiles: DataFrame) -> DataFrame:
    """Return the class percentages of all passers-by per site, month and hour."""
    return _sum_profile_percentages(
        profiles, map(quoted, get_class_columns(profiles.columns))
    )


def join_age_percentages(
    weights: DataFrame, age_profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the weights to their age percentages on site, month and hour."""
    return weights.join(get_age_percentages(age_profiles), PROFILE_GRAIN, how)


def join_class_percentages(weights: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join the weights to their class percentages, dropping weights with no matching profile."""
    return weights.join(get_class_percentages(profiles), PROFILE_GRAIN)


def age_sum_exprs(measures: Iterable[str] = AUDIENCE_MEASURE) -> list[Column]:
    """Build aggregates over ``join_age_percentages`` output that split each measure into ``<measure>_<slice>`` columns."""
    return [
        expr(
            f"sum({age_slice.column} * {measure}) / 100 AS {measure}_{age_slice.column}"
        )
        for measure in measures
        for age_slice in AGE_SLICES
    ]


def age_rollup_exprs() -> list[Column]:
    """Build aggregates that roll up the audience columns produced by ``age_sum_exprs``."""
    return [
        conditional_sum(f"audience_{age_slice.column}", f"audience_{age_slice.column}")
        for age_slice in AGE_SLICES
    ]


def class_sum_exprs(profiled_weights: DataFrame) -> list[Column]:
    """Build aggregates over ``join_class_percentages`` output: each segment's audience, named after its percentage column."""
    return [
        expr(f"sum({name} * audience) / 100 AS {name}")
        for name in map(quoted, get_class_columns(profiled_weights.columns))
    ]


def age_rows(
    totals: DataFrame,
    group_cols: Sequence[str],
    measures: Iterable[str] = AUDIENCE_MEASURE,
) -> DataFrame:
    """Unpivot each row of ``age_sum_exprs`` columns into 14 rows keyed by ``age_bracket`` and ``gender``."""
    slice_rows = (
        (
            text(age_slice.bracket),
            text(age_slice.gender),
            *(f"{measure}_{age_slice.column}" for measure in measures),
        )
        for age_slice in AGE_SLICES
    )
    return totals.select(
        *group_cols, stack_rows(("age_bracket", "gender", *measures), slice_rows)
    )


def unpivot_class_sums(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot the ``class_sum_exprs`` columns into one row per segment, with its share of its breakdown."""
    segment_rows = (
        (text(breakdown), text(name), quoted(name))
        for name, breakdown in get_class_columns(totals.columns).items()
    )
    audiences = totals.select(
        *group_cols,
        stack_rows(("breakdown", "segment_column", "audience"), segment_rows),
    )
    return with_share(
        audiences.filter("audience IS NOT NULL"), "audience", [*group_cols, "breakdown"]
    )


def split_by_age(
    profiled_weights: DataFrame,
    group_cols: Sequence[str],
    measures: Iterable[str] = AUDIENCE_MEASURE,
) -> DataFrame:
    """Aggregate ``join_age_percentages`` output into 14 rows per group, one per ``age_bracket`` and ``gender``."""
    return age_rows(
        profiled_weights.groupBy(*group_cols).agg(*age_sum_exprs(measures)),
        group_cols,
        measures,
    )


def split_by_class(profiled_weights: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``join_class_percentages`` output into each segment's audience and share of its breakdown, per group."""
    return unpivot_class_sums(
        profiled_weights.groupBy(*group_cols).agg(*class_sum_exprs(profiled_weights)),
        group_cols,
    )


def compute_audience_by_age(
    footfall: DataFrame, age_profiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the audience of known sites by age bracket and gender, with each slice's share of its group."""
    return with_share(
        split_by_age(
            join_age_percentages(
                compute_audience_weights(footfall, group_cols), age_profiles
            ),
            group_cols,
        ),
        "audience",
        group_cols,
    )


def compute_impressions_by_age(
    footfall: DataFrame, age_profiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute weighted impressions by age bracket and gender, including unknown site codes."""
    weights = compute_profile_weights(footfall, group_cols, IMPRESSIONS_MEASURE).filter(
        "impressions IS NOT NULL"
    )
    return split_by_age(
        join_age_percentages(weights, age_profiles), group_cols, IMPRESSIONS_MEASURE
    )


def compute_audience_by_class(
    footfall: DataFrame, profiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the audience of known sites by social grade, occupation and industry."""
    return split_by_class(
        join_class_percentages(
            compute_audience_weights(footfall, group_cols), profiles
        ),
        group_cols,
    )


def build_age_gender_matrix(
    footfall: DataFrame,
    age_profiles: DataFrame,
    group_cols: Sequence[str],
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Compute the hourly population of known sites and its gender and age breakdowns; see ``select_matrix_columns``."""
    weights = compute_profile_weights(
        footfall.filter(f"{IS_HOURLY} AND {HAS_DATE} AND {IS_KNOWN_SITE}"), group_cols
    )
    totals = (
        join_age_percentages(weights, age_profiles, "left")
        .groupBy(*group_cols)
        .agg(conditional_sum("audience", "population"), *age_sum_exprs())
    )
    return select_matrix_columns(totals, group_cols, target)


def select_matrix_columns(
    totals: DataFrame, group_cols: Sequence[str], target: Target
) -> DataFrame:
    """Project ``population`` and ``age_sum_exprs`` totals into one column per gender and per age bracket.

    Gender columns apply both of the target's filters. Age bracket columns already specify an age, so they apply only
    the gender filter. Shares are relative to the total population and sum to less than 1 where profiles are missing.
    """
    gender_exprs = {
        label.lower(): target.people(gender=gender) for gender, label in GENDERS.items()
    }
    gender_only_target = Target(target.genders)
    return totals.selectExpr(
        *group_cols,
        "population",
        *(f"{audience_sql} AS {name}" for name, audience_sql in gender_exprs.items()),
        *(
            f"{gender_only_target.people(bracket)} AS {_bracket_column_name(bracket)}"
            for bracket in AGE_BRACKETS
        ),
        *(
            f"try_divide({audience_sql}, population) AS {name}_share"
            for name, audience_sql in gender_exprs.items()
        ),
    )


def aggregate_ages_by_site(footfall: DataFrame, age_profiles: DataFrame) -> DataFrame:
    """Compute the hourly ``population`` and the ``age_sum_exprs`` columns per site code."""
    profiled_weights = join_age_percentages(
        compute_profile_weights(footfall), age_profiles, "left"
    )
    return profiled_weights.groupBy("code").agg(
        conditional_sum("audience", "population", IS_HOURLY), *age_sum_exprs()
    )


def summarise_site_months(
    footfall: DataFrame, age_profiles: DataFrame, affinity: DataFrame
) -> DataFrame:
    """Compute the KPIs, age-profiled audience and mean affinity index for each known site and month with daily totals."""
    join_keys = ["code", "year_month"]
    age_totals = (
        join_age_percentages(compute_audience_weights(footfall), age_profiles)
        .groupBy(*join_keys)
        .agg(*age_sum_exprs())
    )
    return (
        aggregate_by_site_month(footfall.filter(IS_KNOWN_SITE))
        .join(age_totals, join_keys, "left")
        .join(
            affinity.groupBy(*join_keys).agg(avg(AFFINITY_INDEX).alias("avg_index")),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys, *KPIS, f"{DEFAULT_TARGET.people()} AS audience", "avg_index"
        )
    )


def build_site_profile_cards(
    site_age_totals: DataFrame,
    sites: DataFrame,
    group_cols: Sequence[str] = (),
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Build a card (name, hourly population, ages, genders) per profiled map point from ``aggregate_ages_by_site`` output.

    Each card has nine rows, minus any slices outside the target. Shares are relative to the audience shown on the card.
    """
    point_keys = ["latitude", "longitude"]
    points = get_map_points(sites)
    point_names = points.groupBy(*point_keys).agg(
        expr("min(display_name) AS display_name"),
        expr(
            "IF(count(*) = 1, min(concat(display_name, ' - ID ', code)), NULL) AS only_site"
        ),
    )
    slice_exprs = {
        **{("age", bracket): target.people(bracket) for bracket in AGE_BRACKETS},
        **{
            ("gender", label): target.people(gender=gender)
            for gender, label in GENDERS.items()
        },
    }
    slice_sums = (
        conditional_sum(audience_sql, f"slice_{index}")
        for index, audience_sql in enumerate(slice_exprs.values())
    )
    totals = (
        site_age_totals.join(points, "code")
        .groupBy(*group_cols, *point_keys)
        .agg(
            conditional_sum("population", "population"),
            conditional_sum(target.people(), "everyone"),
            *slice_sums,
        )
    )
    slice_rows = (
        (
            text(breakdown),
            text(label),
            f"slice_{index}",
            f"try_divide(slice_{index}, everyone)",
        )
        for index, (breakdown, label) in enumerate(slice_exprs)
    )
    cards = totals.join(point_names, point_keys).select(
        *group_cols,
        *point_keys,
        "display_name",
        expr("coalesce(only_site, 'Multiple sites') AS header"),
        "population",
        stack_rows(("breakdown", "slice", "audience", "share"), slice_rows),
    )
    return cards.filter("audience IS NOT NULL")


def _sum_profile_percentages(profiles: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Sum percentages per profile key to avoid join fan-out. A profile delivered in two files counts twice."""
    return (
        profiles.filter(f"movement_modality = '{ALL}'")
        .groupBy(*PROFILE_GRAIN)
        .agg(
            expr("count(*) AS profiles"),
            *(conditional_sum(name, name) for name in columns),
        )
    )


def _bracket_column_name(bracket: str) -> str:
    return "age_" + re.sub(r"\W", "_", bracket.lower().replace("+", " plus"))
