"""Reporting model that exposes the site table and the three clean feeds, filtered by a selection."""

from collections.abc import Callable
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from passerby.functions.text import normalize_site_id
from passerby.operators import sites as site_table
from passerby.operators.affinity import clean_affinity
from passerby.operators.demographics import (
    age_long,
    age_profiles,
    clean_demographics,
    aggregate_age_bands,
    pivot_ages,
)
from passerby.operators.footfall import clean_footfall, standardise_footfall
from passerby.selection import SELECT_ALL, Selection
from passerby.sources.releases import open_tables
from passerby.sources.warehouse import MonthTest


class Model:
    """Provides the tables in a folder as DataFrames ready for reporting.

    Stored clean tables are read with their declared schema, even if another tool has changed the column types in
    some files. Clean tables that are not stored are derived from the raw tables in the same query plan, so reports
    also run on freshly loaded data. In a folder of releases, the model is pinned to the release that was current
    when it was created. Month partitions excluded by the selection are pruned without listing their files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, selection: Selection = SELECT_ALL
    ):
        self.tables = open_tables(spark, folder)
        self.selection = selection
        self._month_tests: list[MonthTest] = [selection.takes_month]
        self._opened: dict[str, DataFrame] = {}

    def for_months(self, month_filter: MonthTest) -> "Model":
        """Return a copy of the model, on the same release, whose feeds may omit months that fail ``month_filter``."""
        filtered_model = copy(self)
        filtered_model._month_tests, filtered_model._opened = [
            *self._month_tests,
            month_filter,
        ], {}
        return filtered_model

    def site_lists(self) -> DataFrame:
        """Return the union of the active and inactive site lists."""
        return site_table.union_site_lists(
            self.tables.read("sites_active"), self.tables.read("sites_inactive")
        )

    def sites(self, *columns: str) -> DataFrame:
        """Return ``site_id`` and ``columns`` for the selected sites, reading only the source sheets required."""
        required_columns = {*columns, *self.selection.site_filters}
        if self.tables.has("sites"):
            sites = self.tables.read("sites")
        else:
            sites = site_table.deduplicate_site_lists(
                self.site_lists(),
                sorted(required_columns & set(site_table.LIST_SOURCE_COLUMNS)),
            )
            if geo_columns := sorted(
                required_columns & set(site_table.GEO_SOURCE_COLUMNS)
            ):
                sites = site_table.with_geo(
                    sites, self.tables.read("site_geo"), geo_columns
                )
            if site_table.LABEL_COLUMN in required_columns:
                sites = site_table.with_bookings(sites, self.tables.read("site_labels"))
        return self.selection.narrow_sites(sites).selectExpr("site_id", *columns)

    def with_sites(self, facts: DataFrame, *columns: str) -> DataFrame:
        """Add the ``known_site`` flag and the given site table columns to the rows of any feed."""
        if columns:
            return site_table.with_sites(facts, self.sites(*columns))
        if self.selection.site_filters or self.tables.has("sites"):
            return site_table.with_known_site(facts, self.sites())
        return site_table.with_known_site(
            facts,
            self.site_lists().select(normalize_site_id("site_id").alias("site_id")),
        )

    def footfall(self) -> DataFrame:
        """Return footfall for metrics that filter to one aggregation level of the cube.

        Placeholder rows belong to no level, so they are not removed when reading the raw table: detecting
        them would require scanning all 20 data columns, whereas a report needs about eight.
        """
        return self.select_footfall(self._clean("footfall", standardise_footfall))

    def site_footfall(self, *site_columns: str) -> DataFrame:
        """Return ``footfall`` with the ``known_site`` flag and the given site table columns."""
        return self.with_sites(self.footfall(), *site_columns)

    def clean_footfall(self) -> DataFrame:
        """Return exactly the rows of the clean footfall table. Use this when counting or listing rows."""
        return self.select_footfall(self._clean("footfall", clean_footfall))

    def select_footfall(self, footfall: DataFrame) -> DataFrame:
        """Apply the selection's filters to a clean footfall DataFrame."""
        return self._selected(self.selection.narrow_footfall(footfall))

    def demographics(self) -> DataFrame:
        """Return the clean demographic profiles, including any class columns added by stored deliveries."""
        return self._selected(
            self.selection.narrow_monthly(
                self._clean("demographics", clean_demographics)
            )
        )

    def age_profiles(self) -> DataFrame:
        """Return the clean profiles aggregated into seven age brackets by gender, using ``age_long`` if it is stored."""
        if self.tables.has("age_long"):
            profiles = pivot_ages(self._stored("age_long"))
        elif self.tables.has("demographics"):
            profiles = aggregate_age_bands(self._stored("demographics"))
        else:
            profiles = age_profiles(self.tables.read("demographics_raw"))
        return self._selected(self.selection.narrow_monthly(profiles))

    def age_rows(self) -> DataFrame:
        """Return the age profiles in long format, with one row per profile, age bracket and gender."""
        if self.tables.has("age_long"):
            return self._selected(
                self.selection.narrow_monthly(self._stored("age_long"))
            )
        return age_long(self.age_profiles())

    def affinity(self) -> DataFrame:
        """Return the clean brand affinity rows."""
        return self._selected(
            self.selection.narrow_affinity(self._clean("affinity", clean_affinity))
        )

    def _stored(self, table: str) -> DataFrame:
        if table not in self._opened:
            month_filters = self._month_tests + (
                [self.selection.takes_days_of] if table == "footfall" else []
            )
            self._opened[table] = self.tables.read_retyped(
                table,
                lambda month: all(predicate(month) for predicate in month_filters),
            )
        return self._opened[table]

    def _clean(
        self, table: str, clean_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return (
            self._stored(table)
            if self.tables.has(table)
            else clean_fn(self.tables.read(f"{table}_raw"))
        )

    def _selected(self, facts: DataFrame) -> DataFrame:
        """Filter to the selected sites. Without a site filter, all rows are kept, including unknown site codes."""
        if not self.selection.site_filters:
            return facts
        return self.with_sites(facts).filter("known_site").drop("known_site")
