"""Test that client reports read only the months, sites and hours specified in their filter table."""

import datetime
import re
from pathlib import Path

import pytest

from passerby.jobs.refresh import refresh
from passerby.model import Model
from passerby.operators import scope
from passerby.plans import campaigns
from passerby.runtime import materialise
from passerby.selection import Selection
from passerby.sources import layouts
from passerby.sources.feeds import FOOTFALL
from passerby.sources.listing import list_files
from passerby.sources.releases import PublishedTable, Release
from passerby.sources.tables import create_local_df
from tests.builders import (
    InputFolder,
    affinity,
    footfall,
    march_date,
    make_profile_row,
    write_csv,
)
from tests.compare import assert_same_rows, get_query_plan, collect_rows

ONE_WEEK_FILTERS = {
    "site_ids": ["10001"],
    "date_from": march_date(25),
    "date_to": datetime.date(2025, 4, 1),
}


@pytest.fixture(scope="module")
def estate(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the raw and model directories for two sites over three months.

    Every month partition in the model except March is corrupted, so reading it fails.
    """
    input_folder = InputFolder(tmp_path_factory.mktemp("input"))
    model_dir = tmp_path_factory.mktemp("model")
    site_months = [
        {"code": code, "month": month}
        for code in ("10001", "10002")
        for month in (2, 3, 4)
    ]
    input_folder.put("sites_active", [{"site_id": "10001"}, {"site_id": "10002"}])
    input_folder.put(
        "footfall_raw",
        [
            footfall(**key, day=26, hour=hour, population=5.0)
            for key in site_months
            for hour in (8, 25)
        ],
    )
    input_folder.put(
        "demographics_raw", [make_profile_row(**key) for key in site_months]
    )
    input_folder.put("affinity_raw", [affinity(**key) for key in site_months])
    input_folder.put("selections", [{"selection_id": 1, **ONE_WEEK_FILTERS}])
    refresh(
        spark,
        input_folder.put(
            "campaigns", [{"campaign_id": 1, **ONE_WEEK_FILTERS}, {"campaign_id": 2}]
        ),
        str(model_dir),
    )
    for file in model_dir.glob("*/year_month=2025-0[24]/*/part-*.parquet"):
        file.write_bytes(b"not a table")
    return str(input_folder.path), str(model_dir)


@pytest.fixture
def listings(monkeypatch) -> list[list[str] | None]:
    """Record the partition directories listed for each stored table the test opens (None means all)."""
    listed_partitions = []

    def spy_list_files(spark, folder, names):
        listed_partitions.append(names)
        return list_files(spark, folder, names)

    monkeypatch.setattr(layouts, "list_files", spy_list_files)
    return listed_partitions


def find_footfall_scans(plans: list[str]) -> list[str]:
    return re.findall(r"Location: .*/footfall\.parquet.*\n.*\n.*", "\n".join(plans))


@pytest.mark.parametrize(
    "report",
    [
        campaigns.post_campaign_export,
        campaigns.pre_campaign_report,
        campaigns.selection_age_profile,
        campaigns.selection_class_profile,
    ],
)
def test_one_week_filter_prunes_to_one_month_and_selected_sites(
    spark, estate, written_plans, listings, report
):
    input_dir, model_dir = estate
    pruned_df = report(spark, model_dir, filters_dir=input_dir)

    assert listings and all(
        partitions == ["year_month=2025-03"] for partitions in listings
    )
    assert (scans := find_footfall_scans([*written_plans, get_query_plan(pruned_df)]))
    for scan in scans:
        assert (
            re.search(r"PartitionFilters: .*>= 2025-03\).*<= 2025-03\)", scan)
            and "EqualTo(code,10001)" in scan
        )
    expected = collect_rows(report(spark, input_dir))
    assert expected
    assert_same_rows(pruned_df, expected)


def test_selection_dates_prune_file_listing_for_footfall_but_not_affinity(
    spark, estate, listings
):
    model = Model(
        spark,
        estate[1],
        Selection(date_from=march_date(2), months=["2025-02", "2025-03"]),
    )
    assert model.footfall().count() == 4 and model.affinity().columns
    assert listings == [
        ["year_month=2025-03"],
        ["year_month=2025-02", "year_month=2025-03"],
    ]


def test_missing_partition_returns_no_rows_and_corrupt_partition_raises(spark, estate):
    assert Model(spark, estate[1], Selection(months=["2031-01"])).footfall().isEmpty()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Model(
            spark, estate[1], Selection(months=["2025-04"], hours=[8])
        ).footfall().collect()


def test_release_reads_only_requested_months(spark, tmp_path):
    partitions = {
        f"release=1-a/table=footfall/year_month=2025-0{month}": None for month in (3, 4)
    }
    spark.sql("SELECT '10001' AS code").write.parquet(f"{tmp_path}/{min(partitions)}")
    table = PublishedTable({"code": "string", "year_month": "string"}, partitions)
    release = Release(spark, str(tmp_path), 1, {"footfall": table})
    assert_same_rows(
        release.read_retyped("footfall", lambda month: month == "2025-03"),
        [("10001", "2025-03")],
    )


def test_restatement_aggregates_only_affected_campaigns(
    spark, estate, folder, written_plans, listings
):
    _, model_dir = estate
    write_csv(
        Path(model_dir, "footfall", "footfall_fix.csv"),
        FOOTFALL,
        [footfall(day=26, population=8.0)],
    )
    filters_dir = folder.put(
        "campaigns",
        [
            {"campaign_id": 1, **ONE_WEEK_FILTERS},
            {"campaign_id": 2, "site_ids": ["10002"]},
        ],
    )

    restated_df = campaigns.campaign_restatement(spark, model_dir, filters_dir)

    assert_same_rows(
        restated_df.select("campaign_id", "population_before", "population_after"),
        [(1, 5.0, 8.0)],
    )
    assert (scans := find_footfall_scans(written_plans)) and all(
        "EqualTo(code,10001)" in scan for scan in scans
    )
    assert listings == [["year_month=2025-03"]] * 2


@pytest.mark.parametrize(
    ("hours", "pushed", "populations"),
    [
        ([None, []], "EqualTo(hour,25)", [5.0, 5.0]),
        ([[8, 8, None, 25, 40], [24]], "EqualTo(hour,8)", [5.0, None]),
        ([None, [8]], "In(hour, [25,8])", [5.0, 5.0]),
    ],
)
def test_post_campaign_report_reads_only_daily_totals_and_booked_hours(
    spark, estate, folder, written_plans, hours, pushed, populations
):
    campaign_rows = [
        {"campaign_id": i, **ONE_WEEK_FILTERS, "hours": booked_hours}
        for i, booked_hours in enumerate(hours)
    ]

    report_df = campaigns.post_campaign_report(
        spark, estate[1], folder.put("campaigns", campaign_rows)
    )

    assert_same_rows(
        report_df.select("campaign_id", "population"), list(enumerate(populations))
    )
    assert (scans := find_footfall_scans(written_plans)) and all(
        pushed in scan for scan in scans
    )


def test_redelivered_day_replaces_original_even_without_booked_hour(
    spark, estate, folder
):
    _, model_dir = estate
    write_csv(
        Path(model_dir, "footfall", "footfall_fix.csv"),
        FOOTFALL,
        [footfall(day=26, population=8.0)],
    )
    filters_dir = folder.put(
        "campaigns", [{"campaign_id": 1, **ONE_WEEK_FILTERS, "hours": [8]}]
    )
    restated_df = campaigns.campaign_restatement(spark, model_dir, filters_dir)
    assert_same_rows(
        restated_df.select("population_before", "population_after"), [(5.0, None)]
    )


def test_site_filter_applies_to_many_bookings_with_few_distinct_sites(spark):
    bookings_df = spark.range(2_000_000).selectExpr(
        f"string(id % {scope.MAX_INLINE_CODES + 1}) AS code"
    )
    unbounded_range_df = spark.sql(
        "SELECT date(NULL) AS date_from, date(NULL) AS date_to"
    )
    filtered_df = scope.Scope(unbounded_range_df, bookings_df).narrow(
        spark.range(1000).selectExpr("string(id) AS code")
    )
    assert (
        not scope.can_broadcast(bookings_df.distinct())
        and filtered_df.count() == scope.MAX_INLINE_CODES + 1
    )


@pytest.mark.parametrize(
    ("ranges", "months"),
    [
        (
            [("2025-02-28", "2025-03-01"), ("2025-04-01", "2025-04-02")],
            ["2025-02", "2025-04"],
        ),
        (
            [("2025-01-01", "2025-04-02"), ("2025-02-01", "2025-02-02")],
            ["2025-02", "2025-03", "2025-04"],
        ),
        (
            [(None, "2025-03-02"), ("2025-04-09", "2025-04-01")],
            ["0001-01", "2025-02", "2025-03"],
        ),
        ([("2025-04-30", None)], ["2025-04", "9999-12"]),
        ([(None, None)], [None, "0001-01", "2025-02", "2025-03", "2025-04", "9999-12"]),
        ([], []),
    ],
)
def test_date_ranges_select_overlapping_months(spark, ranges, months):
    feed_rows = [
        (month, "a")
        for month in (None, "0001-01", "2025-02", "2025-03", "2025-04", "9999-12")
    ]
    feed_df = create_local_df(
        spark, feed_rows, {"year_month": "string", "code": "string"}
    )
    date_ranges = [
        [bound and datetime.date.fromisoformat(bound) for bound in bounds]
        for bounds in ranges
    ]
    read_scope = scope.Scope(
        create_local_df(spark, date_ranges, {"date_from": "date", "date_to": "date"}),
        feed_df,
    )
    assert [row.year_month for row in read_scope.narrow(feed_df).collect()] == months
    assert [month for month, _ in feed_rows if read_scope.takes_month(month)] == months


def test_large_site_filter_uses_broadcast_semi_join_or_is_skipped(spark, monkeypatch):
    feed_df = spark.range(2 * scope.MAX_INLINE_CODES).selectExpr("string(id) AS code")
    unbounded_range_df = spark.sql(
        "SELECT date(NULL) AS date_from, date(NULL) AS date_to"
    )
    large_scope = scope.Scope(
        unbounded_range_df, materialise(feed_df.filter("code NOT LIKE '%7'"))
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(large_scope.narrow(feed_df))
    assert_same_rows(
        large_scope.narrow(feed_df), collect_rows(feed_df.filter("code NOT LIKE '%7'"))
    )
    assert (
        scope.Scope(
            unbounded_range_df, feed_df.selectExpr("nullif(code, '99') AS code")
        ).narrow(feed_df)
        is feed_df
    )
    monkeypatch.setattr(scope, "can_broadcast", lambda df: False)
    assert large_scope.narrow(feed_df) is feed_df
