"""Data quality reports on dropped rows, missing data and inconsistencies in each delivery."""

from pyspark.sql import DataFrame, SparkSession

from passerby.model import Model
from passerby.operators import profile_checks, quality
from passerby.sources.feeds import AFFINITY, DEMOGRAPHICS, FEEDS, FOOTFALL, Feed
from passerby.sources.warehouse import Warehouse

_STATS_FUNCTION_BY_FEED = {
    FOOTFALL: quality.footfall_tally,
    DEMOGRAPHICS: quality.demographics_tally,
    AFFINITY: quality.affinity_tally,
}


def _raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return Warehouse(spark, data_dir).read(feed.raw_table)


def _compute_feed_stats(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _STATS_FUNCTION_BY_FEED[feed](_raw(spark, data_dir, feed))


def footfall_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each footfall delivery and the overall run, flagging files that a spreadsheet may have truncated."""
    return quality.summarise_footfall_with_total(
        _compute_feed_stats(spark, data_dir, FOOTFALL)
    )


def placeholder_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the screens that each footfall delivery lists without measurements."""
    return quality.find_placeholder_screens(
        _compute_feed_stats(spark, data_dir, FOOTFALL)
    )


def demographics_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each demographics delivery's row counts: empty, deduplicated, clean and long-format."""
    raw_df = _raw(spark, data_dir, DEMOGRAPHICS)
    return quality.summarise_demographics_files(
        raw_df, quality.demographics_tally(raw_df)
    )


def affinity_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each affinity delivery and check that its three metrics have the same zero placeholder count."""
    return quality.summarise_affinity_files(
        _compute_feed_stats(spark, data_dir, AFFINITY)
    )


def lost_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the screens dropped from an affinity delivery because all their rows are zero placeholders."""
    return quality.lost_screens(_compute_feed_stats(spark, data_dir, AFFINITY))


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each delivery's key columns and the footfall rows without a valid date."""
    return quality.union_feed_checks(
        {
            feed: quality.count_null_keys(_compute_feed_stats(spark, data_dir, feed))
            for feed in FEEDS.values()
        }
    )


def invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid screen codes in demographics and affinity deliveries that need manual mapping."""
    feeds = (DEMOGRAPHICS, AFFINITY)
    return quality.union_feed_checks(
        {
            feed: quality.find_invalid_codes(_compute_feed_stats(spark, data_dir, feed))
            for feed in feeds
        }
    )


def domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the modality combinations, hours, months and categories in each clean feed."""
    model = Model(spark, data_dir)
    feed_dfs = {
        FOOTFALL: model.clean_footfall(),
        DEMOGRAPHICS: model.demographics(),
        AFFINITY: model.affinity(),
    }
    return quality.union_feed_checks(
        {feed: quality.profile_domains(df) for feed, df in feed_dfs.items()}
    )


def radius_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether profiles delivered at multiple radii are identical and can be deduplicated without data loss."""
    return profile_checks.compare_profiles_across_radii(
        _raw(spark, data_dir, DEMOGRAPHICS)
    )


def redundant_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of the 37 total columns equals the sum of its components and can be dropped."""
    return profile_checks.check_redundant_totals(_raw(spark, data_dir, DEMOGRAPHICS))
