"""Build the site table, one row per screen, from the four manually maintained sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from passerby.functions.sql import number
from passerby.functions.text import normalize_site_id, parse_boolean_flag
from passerby.operators.joins import can_broadcast, join_lookup
from passerby.runtime import plan_has_operator
from passerby.sources.tables import GEO_COLUMNS, SITE_COLUMNS

TYPED_FLAGS = ("programmatic", "on_trade", "alcohol_approved", "brand_approved")
LABEL_COLUMN = "sum_campaigns_2025"
GEO_SOURCE_COLUMNS = tuple(f"{name}_geo" for name in GEO_COLUMNS)
LIST_SOURCE_COLUMNS = tuple(
    name
    for name in SITE_COLUMNS
    if name not in ("site_id", LABEL_COLUMN, *GEO_SOURCE_COLUMNS)
)


def with_site_id(df: DataFrame, id_column: str) -> DataFrame:
    """Normalise ``id_column`` into ``site_id``, which is null for invalid ids."""
    return df.withColumn("site_id", normalize_site_id(id_column))


def union_site_lists(active: DataFrame, inactive: DataFrame) -> DataFrame:
    """Union the two site lists by column name, adding ``is_active`` to identify each row's source list."""
    return active.selectExpr("*", "1 AS is_active").unionByName(
        inactive.selectExpr("*", "0 AS is_active"), allowMissingColumns=True
    )


def deduplicate_by_site(
    df: DataFrame, columns: Sequence[str], order_by: str = "row_no"
) -> DataFrame:
    """Return ``columns`` from the first row of each non-null ``site_id``. ``order_by`` must have no ties.

    Uses an aggregate rather than a window, so heavily duplicated ids are partially aggregated before the shuffle.
    """
    valid_rows = df.filter("site_id IS NOT NULL")
    if not columns:
        return valid_rows.select("site_id").distinct()
    return valid_rows.groupBy("site_id").agg(
        *(expr(f"min_by({name}, {order_by}) AS {name}") for name in columns)
    )


def deduplicate_site_lists(
    lists: DataFrame, columns: Sequence[str] = LIST_SOURCE_COLUMNS
) -> DataFrame:
    """Deduplicate the combined lists by site, preferring active rows and then the lowest row number."""
    sites = deduplicate_by_site(
        with_site_id(lists, "site_id"), columns, "struct(-is_active, row_no)"
    )
    parsed_flags = {
        flag: parse_boolean_flag(flag) for flag in TYPED_FLAGS if flag in columns
    }
    return sites.withColumns(parsed_flags) if parsed_flags else sites


def with_geo(
    sites: DataFrame, geo: DataFrame, columns: Sequence[str] = GEO_SOURCE_COLUMNS
) -> DataFrame:
    """Add each site's coordinates and screen attributes from its first geo row, with the suffix ``_geo``."""
    geo_exprs = [
        f"{number(name) if data_type == 'double' else name} AS {name}_geo"
        for name, data_type in GEO_COLUMNS.items()
        if f"{name}_geo" in columns
    ]
    geo_rows = with_site_id(geo, "custom_id").selectExpr(
        "site_id", "row_no", *geo_exprs
    )
    return sites.join(deduplicate_by_site(geo_rows, columns), "site_id", "left")


def with_bookings(sites: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each site's booking count from its first label row."""
    return sites.join(
        deduplicate_by_site(with_site_id(labels, "display_id"), [LABEL_COLUMN]),
        "site_id",
        "left",
    )


def build_sites(lists: DataFrame, geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the full site table. Each sheet is deduplicated by id first to prevent join fan-out."""
    return with_bookings(
        with_geo(deduplicate_site_lists(lists), geo), labels
    ).selectExpr(*SITE_COLUMNS)


def with_sites(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join ``sites`` to ``facts`` on the site ``code``, adding the site columns and a ``known_site`` flag.

    Sites are added and removed over time, so the join runs at report time and is never stored with the facts.
    """
    site_columns = [name for name in sites.columns if name != "site_id"]
    lookup = sites.selectExpr("site_id AS code", "true AS known_site", *site_columns)
    salt_columns = [
        name
        for name in ("campaign_id", "year_month", "date", "hour", "radius")
        if name in facts.columns
    ]
    joined = join_lookup(facts, lookup, ["code"], "left", salt_columns)
    return joined.withColumn("known_site", expr("known_site IS NOT NULL"))


def with_known_site(facts: DataFrame, site_ids: DataFrame) -> DataFrame:
    """Add only the ``known_site`` flag. Duplicate ids are allowed, so a small list needs no deduplication shuffle."""
    # Spark fails to plan a correlated EXISTS over a union.
    if not can_broadcast(site_ids) or plan_has_operator(facts, "Union"):
        return with_sites(facts, site_ids.distinct())
    matching_ids = broadcast(site_ids).filter(col("site_id") == col("code").outer())
    return facts.withColumn("known_site", matching_ids.exists())
