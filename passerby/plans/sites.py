"""Build the site table, audit its source sheets and derive map layers from it."""

from pyspark.sql import DataFrame, SparkSession

from passerby.functions.cube import IS_KNOWN_SITE
from passerby.jobs.exports import export_viewsheds
from passerby.jobs.sites import publish_sites
from passerby.model import Model
from passerby.operators import dimensions, overlaps, site_audits, viewsheds
from passerby.operators.sites import TYPED_FLAGS
from passerby.selection import (
    SELECT_ALL,
    FOOTFALL_FILTERS,
    PROFILE_FILTERS,
    SITE_FILTERS,
    Selection,
)
from passerby.sources.warehouse import Warehouse


def _load_sheet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    model = Model(spark, data_dir)
    return site_audits.extract_sheet_ids(
        model.site_lists(),
        model.tables.read("site_geo"),
        model.tables.read("site_labels"),
    )


def build_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the site table, one row per screen, from the four site sheets."""
    return publish_sites(
        Warehouse(spark, data_dir), Warehouse.at_or_scratch(spark, output_dir)
    )


def site_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with no label row and label rows with no matching site."""
    model = Model(spark, data_dir)
    return site_audits.audit_labels(
        model.sites("display_name"), model.tables.read("site_labels")
    )


def site_invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows excluded from the site table because their id is not an integer."""
    return site_audits.find_invalid_ids(_load_sheet_ids(spark, data_dir))


def site_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site ids duplicated within a source, with the number of rows that deduplication removes."""
    return site_audits.find_duplicate_keys(_load_sheet_ids(spark, data_dir))


def site_join_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match statistics for joining the site lists to the geo sheet and the label file."""
    return site_audits.compute_join_stats(_load_sheet_ids(spark, data_dir))


def site_flag_distribution(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count the sites where each flag is 1, 0 or null."""
    model = Model(spark, data_dir, selection.within(SITE_FILTERS))
    return site_audits.compute_flag_distribution(model.sites("is_active", *TYPED_FLAGS))


def selection_options(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the available values for each report filter, given the currently selected sites."""
    model = Model(spark, data_dir, selection.within(SITE_FILTERS))
    return dimensions.build_selection_options(
        model.sites("display_name", "network", "city_geo")
    )


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footfall codes that are missing from the site table and therefore excluded from client reports."""
    model = Model(spark, data_dir)
    return site_audits.find_orphan_codes(model.with_sites(model.clean_footfall()))


def site_radius(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the maximum measured radius and the number of distinct radii for each site."""
    model = Model(spark, data_dir, selection.within(FOOTFALL_FILTERS))
    return site_audits.summarise_site_radii(model.site_footfall().filter(IS_KNOWN_SITE))


def radius_mismatch(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Find sites whose listed viewing radius differs from their maximum measured radius."""
    model = Model(spark, data_dir, selection.within(FOOTFALL_FILTERS))
    return site_audits.find_radius_mismatches(
        model.footfall(), model.sites("viewing_radius_geo")
    )


def feed_coverage(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return footfall, demographics and brand affinity coverage by code and month."""
    model = Model(spark, data_dir, selection.within(PROFILE_FILTERS))
    return site_audits.compute_feed_coverage(
        model.footfall(), model.demographics(), model.affinity(), model.sites()
    )


def viewshed_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each screen's viewing circle as a GeoJSON polygon sized in ground metres."""
    sites = Model(spark, data_dir).sites(*viewsheds.SITE_COLUMNS)
    return export_viewsheds(sites, Warehouse.at_or_scratch(spark, output_dir))


def viewshed_overlap_groups(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Find groups of screens whose viewing circles overlap and whose audiences are therefore double-counted."""
    return overlaps.find_overlap_groups(
        Model(spark, data_dir, selection.within(SITE_FILTERS)).sites(
            *viewsheds.SITE_COLUMNS
        )
    )
