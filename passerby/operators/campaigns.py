"""Post-campaign reporting: delivery metrics for each campaign's booked screens, days and hours.

Footfall for the booked sites and months is pre-aggregated into daily and monthly cells per site and hour, and each
booking is exploded into the months and hours it covers. A fully booked month joins to its single monthly cell; only
partial months join to daily cells. Profiles are joined last, to each booking's monthly totals. Bookings for sites
that appear in many campaigns are salted to mitigate skew.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit, struct

from passerby.functions.cube import (
    IS_VALID_HOUR,
    IS_DAILY,
    HAS_DATE,
    IS_DAILY_OR_HOURLY_TOTAL,
    IS_KNOWN_SITE,
    kpi_rollup_sums,
    conditional_sum,
)
from passerby.functions.dates import day_bitmap_agg, month_start
from passerby.functions.filters import IN_DATE_RANGE, is_filter_set
from passerby.operators import audience
from passerby.operators.affinity import IS_OVERALL_AUDIENCE, HAS_INDEX_AND_CATEGORY
from passerby.operators.joins import SALT_COLUMN, HotKeys, can_broadcast, join_lookup
from passerby.operators.ranking import with_share
from passerby.operators.reexports import (
    NAMES_A_SITE_DAY,
    apply_reexports,
    corrected_site_days,
)
from passerby.operators.scope import Scope
from passerby.operators.sites import with_sites
from passerby.runtime import repartition_by_keys, materialise, run_concurrently
from passerby.vocabulary import AFFINITY_INDEX, CATEGORY, KPIS, WHOLE_DAY_HOUR

CAMPAIGN_KEY = ["campaign_id"]
PROFILE_WEIGHTS = {**audience.AUDIENCE_MEASURE, **audience.IMPRESSIONS_MEASURE}

_CELL_KEY = ["code", "year_month", "hour"]
_DAYS_BITMASK_AGG = "bit_or(days) AS days"

# Sentinel month for rows without a valid date. Only bookings without date bounds match it.
_EMPTY_MONTH_LITERAL = "''"

# The expression that identifies a row within each report section, and the metrics a section may contain.
_SECTION_ITEM_EXPRS = {
    "summary": "basis",
    "sites": "site_id",
    "days": "string(date)",
    "ages": "concat(gender, ' ', age_bracket)",
    "classes": "segment_column",
    "affinity": CATEGORY,
}
_SECTION_METRICS = (*KPIS, *PROFILE_WEIGHTS, "share", "avg_index")


def footfall_cells(
    footfall: DataFrame, measures: Mapping[str, str] = KPIS
) -> DataFrame:
    """Sum the grand totals of ``measures`` per site, hour and day or ``whole_month`` in one scan, and materialise them.

    ``days`` is a bitmask of the days of the month for which a cell has data.
    """
    month = expr(f"coalesce(year_month, {_EMPTY_MONTH_LITERAL})")
    totals = footfall.filter(IS_DAILY_OR_HOURLY_TOTAL).withColumn("year_month", month)
    cells = totals.groupingSets(
        [[*_CELL_KEY, "date"], _CELL_KEY], *_CELL_KEY, "date"
    ).agg(
        expr("grouping(date) = 1 AS whole_month"),
        day_bitmap_agg("date").alias("days"),
        *(conditional_sum(column, name) for name, column in measures.items()),
    )
    return materialise(cells)


class Campaigns:
    """Campaigns exploded into one booking per campaign and distinct site code. ``reused`` materialises the bookings."""

    def __init__(self, campaigns: DataFrame, sites: DataFrame, reused: bool = False):
        booking_exprs = (
            "* EXCEPT (site_ids)",
            "explode(array_distinct(array_compact(site_ids))) AS code",
        )
        bookings = with_sites(
            repartition_by_keys(campaigns, "campaign_id").selectExpr(*booking_exprs),
            sites,
        )
        self._campaigns = campaigns
        self._bookings = materialise(bookings) if reused else bookings
        self._busy_sites = HotKeys(self._bookings, ["code"])

    @cached_property
    def scope(self) -> Scope:
        """The months, sites and hours booked by any campaign."""
        campaigns_with_sites = self._campaigns.filter(is_filter_set("site_ids"))
        return Scope(
            campaigns_with_sites,
            campaigns_with_sites.selectExpr("explode(array_compact(site_ids)) AS code"),
        )

    def cells(
        self, footfall: DataFrame, measures: Mapping[str, str] = KPIS
    ) -> DataFrame:
        """Build the ``footfall_cells`` within the campaigns' scope."""
        return footfall_cells(self.scope.narrow(footfall), measures)

    def delivery_cells(self, footfall: DataFrame) -> DataFrame:
        """Build only the cells needed when profiles aren't used: campaigns without hours need just daily totals."""
        return footfall_cells(self.scope.narrow_to_totals(footfall))

    def shared_cells(self, cells: DataFrame, measures: Iterable[str]) -> DataFrame:
        """Pre-join ``cells`` to the bookings to save a shuffle per report section. Not usable by ``daily_delivery``.

        Cells small enough to broadcast are never shuffled, so they are returned unchanged.
        """
        return (
            cells
            if can_broadcast(cells)
            else materialise(self._booked_sums(cells, measures))
        )

    def delivery(self, cells: DataFrame) -> DataFrame:
        """Compute the booked site count, measured site and day counts, and the three delivered KPIs per campaign."""
        grouping_sets = [["campaign_id", "code"], ["campaign_id", "year_month"]]
        campaign_totals = (
            self._delivered(cells)
            .groupingSets(grouping_sets, "campaign_id", "code", "year_month")
            .agg(*kpi_rollup_sums(), expr(_DAYS_BITMASK_AGG))
            .groupBy("campaign_id")
            .agg(
                expr("count(code) AS measured_sites"),
                conditional_sum("bit_count(days)", "measured_days", "code IS NULL"),
                *kpi_rollup_sums("code IS NULL"),
            )
        )
        site_counts = (
            self._bookings.filter(IS_KNOWN_SITE)
            .groupBy("campaign_id")
            .agg(expr("count(*) AS booked_sites"))
        )
        return (
            self._campaigns.selectExpr(
                "campaign_id",
                f"IF({is_filter_set('hours')}, 'exposures', 'daily') AS basis",
            )
            .join(site_counts, "campaign_id", "left")
            .join(campaign_totals, "campaign_id", "left")
            .fillna(0, ["booked_sites", "measured_sites", "measured_days"])
        )

    def site_delivery(self, cells: DataFrame) -> DataFrame:
        """Compute delivery per campaign and booked screen, including screens with no delivery."""
        site_totals = (
            self._delivered(cells)
            .groupBy("campaign_id", "code", "year_month")
            .agg(*kpi_rollup_sums(), expr(_DAYS_BITMASK_AGG))
            .groupBy("campaign_id", "code")
            .agg(
                conditional_sum("bit_count(days)", "measured_days"), *kpi_rollup_sums()
            )
        )
        booked_sites = self._bookings.join(
            site_totals, ["campaign_id", "code"], "left"
        ).selectExpr(
            "campaign_id",
            "code AS site_id",
            IS_KNOWN_SITE,
            "coalesce(measured_days, 0) AS measured_days",
            *KPIS,
        )
        return with_share(booked_sites, "ots", CAMPAIGN_KEY, "ots_share")

    def daily_delivery(self, cells: DataFrame) -> DataFrame:
        """Compute the number of reporting screens and the three delivered KPIs per campaign and measured date."""
        slots = self._slots(cells, lit([WHOLE_DAY_HOUR])).drop("whole_month")
        return (
            self._join(slots, cells.filter(HAS_DATE), _CELL_KEY)
            .filter(IN_DATE_RANGE)
            .groupBy("campaign_id", "date")
            .agg(expr("count(DISTINCT code) AS measured_sites"), *kpi_rollup_sums())
        )

    def age_profile(self, cells: DataFrame, age_profiles: DataFrame) -> DataFrame:
        """Compute each campaign's audience and weighted impressions by age bracket and gender."""
        percentages = audience.get_age_percentages(self.scope.narrow(age_profiles))
        profiled_weights = self._join(
            self._weights(cells, PROFILE_WEIGHTS), percentages, _CELL_KEY
        )
        return with_share(
            audience.split_by_age(profiled_weights, CAMPAIGN_KEY, PROFILE_WEIGHTS),
            "audience",
            CAMPAIGN_KEY,
        )

    def class_profile(self, cells: DataFrame, profiles: DataFrame) -> DataFrame:
        """Compute each campaign's audience by social grade, occupation and industry."""
        percentages = audience.get_class_percentages(self.scope.narrow(profiles))
        profiled_weights = self._join(
            self._weights(cells, audience.AUDIENCE_MEASURE), percentages, _CELL_KEY
        )
        return audience.split_by_class(profiled_weights, CAMPAIGN_KEY)

    def category_affinity(self, affinity: DataFrame) -> DataFrame:
        """Compute the overall audience's mean index per campaign and category, counting each month once."""
        exploded_hours = expr(
            f"explode(IF({IS_VALID_HOUR}, array(hour, {WHOLE_DAY_HOUR}), array({WHOLE_DAY_HOUR})))"
        )
        cells = materialise(
            # Pad year_month because this feed keeps the year as delivered, which may have fewer than four digits.
            self.scope.narrow(affinity, "lpad(year_month, 7, '0')")
            .filter(f"{IS_OVERALL_AUDIENCE} AND {HAS_INDEX_AND_CATEGORY}")
            .withColumn("hour", exploded_hours)
            .groupBy(*_CELL_KEY, CATEGORY)
            .agg(
                expr("count(*) AS row_count"),
                conditional_sum(AFFINITY_INDEX, "index_sum"),
            )
        )
        slots = self._slots(
            cells.filter(month_start("year_month").isNotNull()), lit([WHOLE_DAY_HOUR])
        )
        return (
            self._join(slots, cells, _CELL_KEY)
            .groupBy("campaign_id", CATEGORY)
            .agg(
                conditional_sum("row_count", "row_count"),
                expr("sum(index_sum) / sum(row_count) AS avg_index"),
            )
        )

    def touched_by(self, site_days: DataFrame) -> DataFrame:
        """Count the replaced and added site-days for each campaign that booked any of the ``corrected_site_days``."""
        booked_site_days = self._join(
            self._months(site_days), site_days, ["code", "year_month"]
        ).filter(IN_DATE_RANGE)
        return booked_site_days.groupBy("campaign_id").agg(
            expr("count_if(replaces) AS replaced_site_days"),
            expr("count_if(NOT replaces) AS added_site_days"),
        )

    def _delivered(self, cells: DataFrame) -> DataFrame:
        """Return daily totals for bookings without hours, and the booked hours' exposures for the rest."""
        return (
            cells.filter("is_delivered")
            if _is_joined_to_bookings(cells)
            else self._booked_cells(cells, lit([WHOLE_DAY_HOUR]))
        )

    def _weights(self, cells: DataFrame, measures: Iterable[str]) -> DataFrame:
        """Sum ``measures`` per booking, month and hour. Profiles have no daily total, so all-day bookings use every hour."""
        if _is_joined_to_bookings(cells):
            return cells.select(*CAMPAIGN_KEY, *_CELL_KEY, *measures)
        booked_cells = self._booked_cells(
            cells, _distinct_values_array(cells.filter("whole_month").select("hour"))
        )
        return booked_cells.groupBy(*CAMPAIGN_KEY, *_CELL_KEY).agg(
            *(conditional_sum(name, name) for name in measures)
        )

    def _booked_sums(self, cells: DataFrame, measures: Iterable[str]) -> DataFrame:
        """Compute the ``_weights`` totals, with an ``is_delivered`` flag on rows that also count towards delivery.

        Each booking is joined to all hours of its site and month, and aggregated, within a single task.
        """
        booked_months = self._months(cells.filter("whole_month"))
        join_keys = ["code", "year_month", "whole_month"]
        return (
            self._join(booked_months, cells, join_keys, fans_out=True)
            .filter(f"whole_month OR {IN_DATE_RANGE}")
            .filter(
                f"NOT {is_filter_set('hours')} OR ({IS_VALID_HOUR} AND array_contains(hours, hour))"
            )
            .withColumn("is_delivered", expr(f"{is_filter_set('hours')} OR {IS_DAILY}"))
            .groupBy(
                *CAMPAIGN_KEY, *_CELL_KEY, "is_delivered", "whole_month", SALT_COLUMN
            )
            .agg(
                expr(_DAYS_BITMASK_AGG),
                *(conditional_sum(name, name) for name in measures),
            )
            .drop("whole_month", SALT_COLUMN)
        )

    def _booked_cells(self, cells: DataFrame, default_hours: Column) -> DataFrame:
        slots = self._slots(cells.filter("whole_month"), default_hours)
        return self._join(slots, cells, [*_CELL_KEY, "whole_month"]).filter(
            f"whole_month OR {IN_DATE_RANGE}"
        )

    def _months(self, facts: DataFrame) -> DataFrame:
        """Explode known sites' bookings by month. Only months in ``facts`` are used, so open-ended bookings stay small."""
        month_struct = struct(
            "year_month", month_start("year_month").alias("first_day")
        ).alias("month")
        overlaps_booking = """m -> (date_from IS NULL OR date_from <= last_day(m.first_day))
            AND (date_to IS NULL OR greatest(date_from, m.first_day) < date_to)"""
        covers_whole_month = "(date_from IS NULL OR date_from <= first_day) AND (date_to IS NULL OR last_day(first_day) < date_to)"
        return (
            self._bookings.filter(IS_KNOWN_SITE)
            .withColumn(
                "_months",
                _distinct_values_array(
                    facts.select("year_month").distinct().select(month_struct)
                ),
            )
            .selectExpr(
                "campaign_id",
                "code",
                "date_from",
                "date_to",
                "hours",
                f"inline(filter(_months, {overlaps_booking}))",
            )
            .withColumn("whole_month", expr(covers_whole_month))
        )

    def _slots(self, facts: DataFrame, default_hours: Column) -> DataFrame:
        """Explode the booked months by ``hour``, using ``default_hours`` for campaigns that specify no hours."""
        hour_expr = f"explode(IF({is_filter_set('hours')}, array_intersect(hours, sequence(0, 23)), _all_day)) AS hour"
        return (
            self._months(facts)
            .withColumn("_all_day", default_hours)
            .selectExpr("* EXCEPT (hours, _all_day)", hour_expr)
        )

    def _join(
        self,
        bookings: DataFrame,
        lookup: DataFrame,
        join_keys: list[str],
        fans_out: bool = False,
    ) -> DataFrame:
        return join_lookup(
            bookings,
            lookup,
            join_keys,
            "inner",
            CAMPAIGN_KEY,
            self._busy_sites,
            fans_out,
        )


def union_report_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the report sections into one schema of ``section``, ``item`` and all metrics, with nulls for missing metrics."""

    def align_schema(section: str, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("ots_share", "share")
        metric_exprs = (
            name if name in df.columns else f"double(NULL) AS {name}"
            for name in _SECTION_METRICS
        )
        return df.selectExpr(
            "campaign_id",
            f"'{section}' AS section",
            f"{_SECTION_ITEM_EXPRS[section]} AS item",
            *metric_exprs,
        )

    return reduce(
        DataFrame.union, (align_schema(*section) for section in sections.items())
    )


def compute_restatement(
    campaigns: DataFrame,
    sites: DataFrame,
    read_footfall: Callable[[Scope], DataFrame],
    reexports: DataFrame,
) -> DataFrame:
    """Compute delivery before and after applying the re-exports, for each campaign that booked a re-exported site-day.

    Affected campaigns are identified first, using only the corrected sites and months, so only their footfall is aggregated.
    ``read_footfall`` returns the stored rows and may prune those outside the scope passed to it.
    """
    valid_reexports = reexports.filter(NAMES_A_SITE_DAY)
    reexport_scope = Scope(
        valid_reexports.selectExpr("date AS date_from", "date + 1 AS date_to"),
        valid_reexports,
    )
    scoped_footfall = reexport_scope.narrow(read_footfall(reexport_scope))
    correction_counts = Campaigns(campaigns, sites).touched_by(
        materialise(corrected_site_days(scoped_footfall, reexports))
    )
    affected_df = materialise(campaigns.join(correction_counts, "campaign_id"))
    affected_campaigns = Campaigns(affected_df, sites)
    # A re-exported day overwrites every hour of the stored day, including hours missing from the re-export.
    stored_footfall, valid_reexports = affected_campaigns.scope.narrow_to_totals(
        read_footfall(affected_campaigns.scope)
    ), affected_campaigns.scope.narrow_days(valid_reexports)
    cells_before, cells_after = run_concurrently(
        campaigns.sparkSession,
        (
            partial(footfall_cells, stored_footfall),
            lambda: footfall_cells(apply_reexports(stored_footfall, valid_reexports)),
        ),
    )
    restated = (
        affected_campaigns.delivery(cells_before)
        .alias("before")
        .join(affected_campaigns.delivery(cells_after).alias("after"), "campaign_id")
    )
    return restated.join(affected_df, "campaign_id").selectExpr(
        "campaign_id",
        "before.basis",
        "replaced_site_days",
        "added_site_days",
        *(
            f"{side}.{kpi} AS {kpi}_{side}"
            for kpi in KPIS
            for side in ("before", "after")
        ),
    )


def _is_joined_to_bookings(cells: DataFrame) -> bool:
    """Return whether ``cells`` has already been joined to the bookings by ``shared_cells``."""
    return "is_delivered" in cells.columns


def _distinct_values_array(df: DataFrame) -> Column:
    """Collect the distinct values of the first column (months or hours) into an array, as a lazy scalar subquery."""
    return df.agg(collect_set(df.columns[0])).scalar()
