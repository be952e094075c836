"""Data quality checks for the site sheets and the site table's coverage of the feeds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count

from passerby.functions.cube import (
    HAS_DATE,
    IS_DAILY_TOTAL,
    IS_GRAND_TOTAL,
    IS_KNOWN_SITE,
    conditional_sum,
)
from passerby.functions.dates import day_bitmap_agg
from passerby.functions.sql import stack_rows, text
from passerby.operators.sites import (
    LABEL_COLUMN,
    TYPED_FLAGS,
    deduplicate_by_site,
    with_site_id,
    with_sites,
)
from passerby.vocabulary import POPULATION


def extract_sheet_ids(lists: DataFrame, geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``source``, ``sheet``, ``row_no``, ``raw_id`` and the normalised ``site_id`` of every sheet row."""
    sheet_name_expr = "IF(is_active = 1, 'sites_active', 'sites_inactive')"
    id_dfs = (
        lists.selectExpr(
            "'site_lists' AS source",
            f"{sheet_name_expr} AS sheet",
            "row_no",
            "site_id AS raw_id",
        ),
        geo.selectExpr("'site_geo'", "'site_geo'", "row_no", "custom_id"),
        labels.selectExpr("'site_labels'", "'site_labels'", "row_no", "display_id"),
    )
    return with_site_id(reduce(DataFrame.union, id_dfs), "raw_id")


def find_invalid_ids(sheet_ids: DataFrame) -> DataFrame:
    """Return the sheet rows that cannot be joined because their id is not an integer."""
    return sheet_ids.filter("site_id IS NULL").select("sheet", "row_no", "raw_id")


def find_duplicate_keys(sheet_ids: DataFrame) -> DataFrame:
    """Return the ids duplicated within a source, with the number of rows that deduplication removes."""
    counts = (
        sheet_ids.filter("site_id IS NOT NULL")
        .groupBy("source", "site_id")
        .agg(F.expr("count(*) AS row_count"))
    )
    return counts.filter("row_count > 1").selectExpr(
        "*", "row_count - 1 AS rows_removed"
    )


def compute_join_stats(sheet_ids: DataFrame) -> DataFrame:
    """Compute match statistics for joining site list rows to the geo sheet, and sites to the label file.

    Uses row counts per id, so the fan-out from duplicate keys is measured without running the join.
    """
    sources = ("site_lists", "site_geo", "site_labels")
    id_counts = sheet_ids.groupBy("site_id").agg(
        *(F.expr(f"count_if(source = '{name}') AS {name}") for name in sources)
    )
    left_counts = {
        "site_geo": "site_lists",
        "site_labels": "IF(site_id IS NULL, 0, least(site_lists, 1))",
    }

    def build_metric_exprs(source: str, left_count: str) -> dict[str, str]:
        has_match = f"site_id IS NOT NULL AND {source} > 0"
        return {
            "left_rows": left_count,
            "matched": f"IF({has_match}, {left_count}, 0)",
            "invalid_left": f"IF(site_id IS NULL, {left_count}, 0)",
            "invalid_right": f"IF(site_id IS NULL, {source}, 0)",
            "row_growth": f"IF({has_match}, {left_count} * ({source} - 1), 0)",
        }

    def build_totals_struct(source: str, left_count: str) -> str:
        sums = ", ".join(
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in build_metric_exprs(source, left_count).items()
        )
        return f"struct('{source}' AS source, {sums})"

    stats = id_counts.agg(
        F.expr(
            f"array({', '.join(build_totals_struct(*item) for item in left_counts.items())}) AS sources"
        )
    )
    return stats.selectExpr("inline(sources)").selectExpr(
        "source",
        "left_rows",
        "matched",
        "left_rows - matched AS unmatched",
        "round(try_divide(100 * matched, left_rows), 1) AS match_pct",
        "invalid_left",
        "invalid_right",
        "row_growth",
    )


def audit_labels(sites: DataFrame, labels: DataFrame) -> DataFrame:
    """Find sites with no label row (``missing_label``) and labels with no matching site (``orphan_label``)."""
    deduped_labels = deduplicate_by_site(
        with_site_id(labels, "display_id"), ["display", LABEL_COLUMN]
    )
    listed_sites = sites.selectExpr("site_id", "display_name", "true AS listed")
    joined = listed_sites.join(
        deduped_labels.selectExpr("*", "true AS labelled"), "site_id", "full"
    )
    return joined.filter("listed IS NULL OR labelled IS NULL").selectExpr(
        "IF(listed, 'missing_label', 'orphan_label') AS issue",
        "site_id",
        "IF(listed, display_name, display) AS name",
        LABEL_COLUMN,
    )


def compute_flag_distribution(sites: DataFrame) -> DataFrame:
    """Count the sites where each flag is 1, 0 or null."""
    flags = ("is_active", *TYPED_FLAGS)
    counts = sites.agg(
        *(
            F.expr(
                f"array(count_if({flag} = 1), count_if({flag} = 0), count_if({flag} IS NULL)) AS {flag}"
            )
            for flag in flags
        )
    )
    row_exprs = (
        (text(flag), *(f"{flag}[{index}]" for index in range(3))) for flag in flags
    )
    return counts.select(stack_rows(("flag", "ones", "zeros", "unknown"), row_exprs))


def find_orphan_codes(footfall: DataFrame) -> DataFrame:
    """Find footfall codes with no matching site, and the audience excluded from client reports as a result."""
    return (
        footfall.filter(f"code IS NOT NULL AND NOT {IS_KNOWN_SITE}")
        .groupBy("code")
        .agg(
            F.expr("count(*) AS row_count"),
            conditional_sum(POPULATION, "population_all_hours", IS_GRAND_TOTAL),
            conditional_sum(POPULATION, "population", IS_DAILY_TOTAL),
        )
    )


def summarise_site_radii(footfall: DataFrame) -> DataFrame:
    """Return the maximum radius and the number of distinct radii in each code's daily totals."""
    radii = (
        footfall.filter(f"{IS_DAILY_TOTAL} AND radius IS NOT NULL")
        .select("code", "radius")
        .distinct()
    )
    return radii.groupBy("code").agg(
        F.expr("max(radius) AS measured_radius"), F.expr("count(*) AS radius_count")
    )


def find_radius_mismatches(footfall: DataFrame, sites: DataFrame) -> DataFrame:
    """Find sites whose listed viewing radius differs from their maximum measured radius."""
    measured_radii = summarise_site_radii(footfall).withColumnRenamed("code", "site_id")
    listed_radii = sites.selectExpr("site_id", "viewing_radius_geo AS listed_radius")
    return listed_radii.join(measured_radii, "site_id").filter(
        "listed_radius <> measured_radius"
    )


def compute_feed_coverage(
    footfall: DataFrame, demographics: DataFrame, affinity: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count each clean feed's rows by code and month, flagging known sites with all three feeds as complete."""

    def count_by_site_month(df: DataFrame, count_column: str, *extra_aggs) -> DataFrame:
        valid_rows = df.filter("code IS NOT NULL AND year_month IS NOT NULL")
        return valid_rows.groupBy("code", "year_month").agg(
            F.expr(f"count(*) AS {count_column}"), *extra_aggs
        )

    feed_counts = (
        count_by_site_month(
            footfall.filter(HAS_DATE),
            "footfall_rows",
            bit_count(day_bitmap_agg("date")).alias("footfall_days"),
        ),
        count_by_site_month(demographics, "profile_rows"),
        count_by_site_month(affinity, "affinity_rows"),
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_counts
    )
    count_columns = ("footfall_rows", "profile_rows", "affinity_rows", "footfall_days")
    coverage = unioned.groupBy("code", "year_month").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )
    is_complete = (
        f"{IS_KNOWN_SITE} AND least(footfall_rows, profile_rows, affinity_rows) > 0"
    )
    return with_sites(coverage, sites).selectExpr("*", f"{is_complete} AS complete")
