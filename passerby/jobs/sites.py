"""Build and publish the site table, along with audits of its source sheets."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from passerby.operators import site_audits, sites
from passerby.runtime import run_concurrently
from passerby.sources.sheets import read_sheet
from passerby.sources.tables import SITE_SHEETS
from passerby.sources.warehouse import Warehouse

PREVIEW_SITES = 100


class SiteValidationError(RuntimeError):
    """Raised when the site table fails validation. The previously published table is left in place."""


def publish_sites(
    source: Warehouse, warehouse: Warehouse, separator: str = ","
) -> DataFrame:
    """Build the site table from the four sheets in ``source``, validate it and overwrite the published CSV.

    Also writes ``invalid_site_ids``, ``sites_missing_labels``, ``orphan_labels`` and a ``sites_preview`` of
    the first ids for the sheet maintainers. Returns the published table, read back from storage.
    """
    spark = warehouse.spark
    active_df, inactive_df, geo_df, labels_df = run_concurrently(
        spark, (partial(read_sheet, source, name, separator) for name in SITE_SHEETS)
    )
    combined_df = sites.union_site_lists(active_df, inactive_df)
    sites_df = sites.build_sites(combined_df, geo_df, labels_df)
    _validate_site_table(active_df, inactive_df, combined_df, sites_df)

    label_audit_df = site_audits.audit_labels(sites_df, labels_df)
    outputs = {
        "sites": sites_df,
        "sites_preview": sites_df.orderBy("site_id").limit(PREVIEW_SITES),
        "invalid_site_ids": site_audits.find_invalid_ids(
            site_audits.extract_sheet_ids(combined_df, geo_df, labels_df)
        ),
        "sites_missing_labels": label_audit_df.filter("issue = 'missing_label'").select(
            "site_id", "name"
        ),
        "orphan_labels": label_audit_df.filter("issue = 'orphan_label'").drop("issue"),
    }
    published_df, *_ = run_concurrently(
        spark, (partial(warehouse.replace, *output) for output in outputs.items())
    )
    return published_df


def _validate_site_table(
    active_df: DataFrame,
    inactive_df: DataFrame,
    combined_df: DataFrame,
    sites_df: DataFrame,
) -> None:
    duplicate_count_df = sites_df.agg(expr("count(*) - count(DISTINCT site_id)"))
    active_count, inactive_count, combined_count, (duplicate_count,) = run_concurrently(
        sites_df.sparkSession,
        (
            active_df.count,
            inactive_df.count,
            combined_df.count,
            duplicate_count_df.first,
        ),
    )
    if active_count + inactive_count != combined_count:
        raise SiteValidationError(
            f"{active_count} active and {inactive_count} inactive rows became {combined_count}."
        )
    if duplicate_count:
        raise SiteValidationError(
            f"{duplicate_count} rows of the site table repeat an id."
        )
