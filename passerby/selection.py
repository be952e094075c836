"""User-selected report filters and the tables that each filter applies to."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Filter groups for the site table, for each feed, and for the segments within a profile.
SITE_FILTERS = ("site_ids", "site_names", "networks", "cities")
PROFILE_FILTERS = (*SITE_FILTERS, "months", "hours")
FOOTFALL_FILTERS = (*PROFILE_FILTERS, "date_from", "date_to")
AFFINITY_FILTERS = (*PROFILE_FILTERS, "movement_groups", "visitations")
AGE_FILTERS = ("genders", "age_brackets")
CLASS_FILTERS = ("breakdowns",)


class SelectionError(ValueError):
    """Raised when a report is given a filter that it does not support."""


@dataclass(frozen=True)
class Selection:
    """Report filters. An empty list or an unset bound matches all rows; ``date_to`` is exclusive.

    Site, month and hour filters apply to every feed. Date filters apply to footfall, and to demographics
    through the footfall weights, but not to brand affinity, which has a monthly grain. Movement group and
    visitor type filters apply only to brand affinity, so that the travel and visitor mixes remain complete.
    Only hours 0 to 23 can be selected, so any hour filter leaves the daily figures empty.
    """

    site_ids: Sequence[str] = ()
    site_names: Sequence[str] = ()
    networks: Sequence[str] = ()
    cities: Sequence[str] = ()
    date_from: datetime.date | None = None
    date_to: datetime.date | None = None
    months: Sequence[str] = ()
    hours: Sequence[int] = ()
    genders: Sequence[str] = ()
    age_brackets: Sequence[str] = ()
    breakdowns: Sequence[str] = ()
    movement_groups: Sequence[str] = ()
    visitations: Sequence[str] = ()

    @property
    def site_filters(self) -> dict[str, Sequence[str]]:
        """The active filters on the site table, keyed by column name."""
        filters = {
            "site_id": self.site_ids,
            "display_name": self.site_names,
            "network": self.networks,
            "city_geo": self.cities,
        }
        return {column: values for column, values in filters.items() if values}

    def within(self, *supported_groups: Sequence[str]) -> "Selection":
        """Return this selection, or raise if it sets a filter outside ``supported_groups``, as ignoring it would mislead."""
        unsupported = (
            field.name
            for field in fields(self)
            if not any(field.name in group for group in supported_groups)
        )
        if invalid_filters := [name for name in unsupported if getattr(self, name)]:
            raise SelectionError(
                f"This report can't be filtered by {' or '.join(invalid_filters)}."
            )
        return self

    def takes_month(self, month: str | None) -> bool:
        """Return whether ``month`` passes the month filter applied by ``narrow_monthly``."""
        return not self.months or month in self.months

    def takes_days_of(self, month: str | None) -> bool:
        """Return whether the date range may include footfall from ``month``. A null month matches only if no bound is set."""
        if month is None:
            return not (self.date_from or self.date_to)
        start_month, end_month = (
            _format_year_month(bound) if bound else month
            for bound in (self.date_from, self.date_to)
        )
        return start_month <= month <= end_month

    def narrow_sites(self, sites_df: DataFrame) -> DataFrame:
        return _apply_filters(sites_df, **self.site_filters)

    def narrow_monthly(self, feed_df: DataFrame) -> DataFrame:
        """Filter a clean feed by site ID, month and hour, using predicates that can be pushed down to the scan."""
        if self.hours:
            feed_df = feed_df.filter(
                col("hour").isin([hour for hour in self.hours if hour in range(24)])
            )
        return _apply_filters(feed_df, code=self.site_ids, year_month=self.months)

    def narrow_footfall(self, footfall_df: DataFrame) -> DataFrame:
        """Filter footfall, repeating each date bound on ``year_month`` to enable partition pruning."""
        if self.date_from:
            footfall_df = footfall_df.filter(
                f"date >= DATE '{self.date_from}' AND year_month >= '{_format_year_month(self.date_from)}'"
            )
        if self.date_to:
            footfall_df = footfall_df.filter(
                f"date < DATE '{self.date_to}' AND year_month <= '{_format_year_month(self.date_to)}'"
            )
        return self.narrow_monthly(footfall_df)

    def narrow_affinity(self, affinity_df: DataFrame) -> DataFrame:
        filtered_df = _apply_filters(
            affinity_df,
            movement_modality=self.movement_groups,
            visitation_modality=self.visitations,
        )
        return self.narrow_monthly(filtered_df)

    def narrow_ages(self, segments_df: DataFrame) -> DataFrame:
        """Filter to the selected genders and age brackets. Shares remain relative to the whole population."""
        return _apply_filters(
            segments_df, gender=self.genders, age_bracket=self.age_brackets
        )

    def narrow_classes(self, segments_df: DataFrame) -> DataFrame:
        """Filter class segment rows to the selected breakdowns, such as ``Occupation``."""
        return _apply_filters(segments_df, breakdown=self.breakdowns)


SELECT_ALL = Selection()


def _format_year_month(date: datetime.date) -> str:
    return date.isoformat()[:7]


def _apply_filters(rows: DataFrame, **filters: Sequence) -> DataFrame:
    for column, values in filters.items():
        if values:
            rows = rows.filter(col(column).isin(list(values)))
    return rows
