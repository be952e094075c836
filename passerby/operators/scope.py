"""Filter feeds to the rows needed by a table of campaigns or saved selections, before aggregation.

Spark only prunes partitions for a join on the partition column itself. These tables hold date ranges and lists of
sites and hours, so their months, codes and hours are collected first and inlined into the query plan as predicates.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from passerby.functions.filters import is_filter_set
from passerby.functions.sql import string_literals
from passerby.operators.joins import can_broadcast
from passerby.runtime import materialise
from passerby.vocabulary import WHOLE_DAY_HOUR

# Maximum number of codes to push down as an IN filter, which lets the scan skip row groups and pages.
MAX_INLINE_CODES = 256

_FIRST_DAY = "DATE '0001-01-01'"
_LAST_DAY = "DATE '9999-12-31'"


class Scope:
    """A pre-filter on the months, hours and codes covered by date ranges and sites. It never drops a row they need.

    ``date_ranges`` has a ``date_from`` and an exclusive ``date_to``, where null means unbounded. A range may list
    ``hours``; otherwise it covers the whole day. ``sites`` has a ``code``, where null matches every code. The driver
    collects one row per start month and at most ``MAX_INLINE_CODES`` + 1 codes.
    """

    def __init__(self, date_ranges: DataFrame, sites: DataFrame):
        self._sites = sites.select("code").distinct()
        first_codes = self._sites.orderBy("code").limit(MAX_INLINE_CODES + 1)
        rows = (
            _get_month_spans(date_ranges)
            .unionByName(first_codes, allowMissingColumns=True)
            .collect()
        )
        self._codes = [row.code for row in rows if row.first is None]
        self._is_endless = any(row.is_endless for row in rows)
        self._spans = _merge_spans([(row.first, row.last) for row in rows if row.first])
        self._is_all_day = not self._spans or any(row.is_all_day for row in rows)
        self._hours = [
            hour
            for hour in range(24)
            if any((row.hour_bits or 0) >> hour & 1 for row in rows)
        ]

    def takes_month(self, month: str | None) -> bool:
        """Return whether a month may be in scope. Brand affinity years may have fewer than four digits."""
        variants = () if month is None else (month, month.rjust(7, "0")[:7])
        return self._is_endless or any(
            first <= variant <= last
            for variant in variants
            for first, last in self._spans
        )

    def narrow(self, feed: DataFrame, month: str = "year_month") -> DataFrame:
        """Filter a feed to the sites, months and hours in scope."""
        feed = self.narrow_days(feed, month)
        return feed if self._is_all_day else _filter_hours(feed, self._hours)

    def narrow_to_totals(self, footfall: DataFrame) -> DataFrame:
        """Filter like ``narrow``, for metrics that only need the daily totals of all-day ranges."""
        return _filter_hours(
            self.narrow_days(footfall),
            [*self._hours, WHOLE_DAY_HOUR] if self._is_all_day else self._hours,
        )

    def narrow_days(self, feed: DataFrame, month: str = "year_month") -> DataFrame:
        """Filter to the sites and months in scope, keeping all hours. A stored feed's other month partitions are pruned."""
        if not self._is_endless:
            predicates = (
                f"{month} >= '{first}' AND {month} <= '{last}'"
                for first, last in self._spans
            )
            feed = feed.filter(" OR ".join(predicates) or "false")
        return self.narrow_sites(feed)

    def narrow_sites(self, feed: DataFrame) -> DataFrame:
        """Filter to the sites in scope. Skipped if the site list is too large to broadcast, to avoid shuffling the feed."""
        if None in self._codes:
            return feed
        if len(self._codes) <= MAX_INLINE_CODES:
            return feed.filter(f"code IN ({string_literals(self._codes) or 'NULL'})")
        sites = self._measured_sites
        return (
            feed.join(broadcast(sites), "code", "semi")
            if can_broadcast(sites)
            else feed
        )

    @cached_property
    def _measured_sites(self) -> DataFrame:
        """The distinct sites, materialised if needed for an accurate size estimate. A large bookings table may have few."""
        return self._sites if can_broadcast(self._sites) else materialise(self._sites)


def _filter_hours(feed: DataFrame, hours: list[int]) -> DataFrame:
    return feed.filter(f"hour IN ({', '.join(map(str, hours)) or 'NULL'})")


def _get_month_spans(date_ranges: DataFrame) -> DataFrame:
    """Return the latest ``last`` month per ``first`` month. Only fully unbounded (``is_endless``) ranges match null dates."""
    if "hours" not in date_ranges.columns:
        date_ranges = date_ranges.withColumn("hours", lit(None).cast("array<int>"))
    clamped_ranges = date_ranges.selectExpr(
        f"greatest(date_from, {_FIRST_DAY}) AS first_day",
        f"least(date_to - 1, {_LAST_DAY}) AS last_day",
        "date_from IS NULL AND date_to IS NULL AS is_endless",
        f"NOT ({is_filter_set('hours')}) AS is_all_day",
        "aggregate(array_intersect(hours, sequence(0, 23)), 0, (bits, hour) -> bits | shiftleft(1, hour)) AS hour_bits",
    )
    flags = (F.max(name).alias(name) for name in ("is_endless", "is_all_day"))
    return (
        clamped_ranges.filter("first_day <= last_day")
        .groupBy(expr("left(first_day, 7) AS first"))
        .agg(
            expr("left(max(last_day), 7) AS last"),
            expr("bit_or(hour_bits) AS hour_bits"),
            *flags,
        )
    )


def _merge_spans(spans: list[tuple[str, str]]) -> list[tuple[str, str]]:
    merged: list[tuple[str, str]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], last)
        else:
            merged.append((first, last))
    return merged
