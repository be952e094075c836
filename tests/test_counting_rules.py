"""Tests for the counting rules behind every metric, using examples small enough to verify by hand."""

import pytest

from passerby.operators import quality as checks
from passerby.plans import campaigns, feeds, kpis, validation
from passerby.sources.warehouse import Warehouse
from passerby.vocabulary import MAX_SPREADSHEET_ROWS
from tests.builders import affinity, footfall, march_date, make_profile_row
from tests.compare import assert_same_rows


def test_headline_kpis_sum_only_daily_totals_across_radii(spark, folder):
    rows = [
        footfall(population=100.0),
        footfall(population=30.0, radius=183),
        footfall(population=80.0, hour=8),
        footfall(population=70.0, movement="PEDESTRIANS"),
        footfall(population=5.0, code="99999"),
    ]
    kpis_df = kpis.headline_kpis(spark, folder.put("footfall_raw", rows))
    assert_same_rows(
        kpis_df.select("year_month", "population", "population_all"),
        [("2025-03", 130.0, 135.0)],
    )


def test_each_incorrect_filter_inflates_population(spark, folder, tmp_path):
    hourly_rows = [footfall(population=75.0, hour=hour) for hour in (8, 9)]
    input_dir = folder.put(
        "footfall_raw",
        [
            footfall(population=100.0),
            *hourly_rows,
            footfall(population=550.0, visitation="WORKERS"),
        ],
    )
    for _ in range(2):
        audit_df = validation.methodology_audit(spark, input_dir, str(tmp_path))
    assert_same_rows(
        audit_df.select("scenario", "factor"),
        [("A", 8.0), ("B", 2.5), ("C", 1.5), ("D", 1.0)],
    )
    loaded_df = Warehouse(spark, tmp_path).read("footfall_audit")
    assert (loaded_df.count(), len(loaded_df.columns)) == (4, 24)


def test_missing_daily_total_is_not_imputed_from_hourly_rows(spark, folder):
    rows = [
        footfall(population=40.0),
        footfall(population=90.0, hour=8),
        footfall(population=10.0, hour=8, day=4),
    ]
    daily_df = validation.hours_vs_day(spark, folder.put("footfall_raw", rows))
    assert_same_rows(
        daily_df,
        [
            ("10001", march_date(3), 90.0, 40.0, 2.25),
            ("10001", march_date(4), 10.0, None, None),
        ],
    )


def test_segment_overlap_is_computed_per_radius(spark, folder):
    def make_cell_rows(radius, total, *segments):
        mode_counts = zip(("ALL", "PEDESTRIANS", "CAR_CITY"), (total, *segments))
        return [
            footfall(hour=17, radius=radius, movement=mode, users=users)
            for mode, users in mode_counts
        ]

    input_dir = folder.put(
        "footfall_raw", [*make_cell_rows(50, 8, 7, 5), *make_cell_rows(183, 20, 12, 8)]
    )
    assert_same_rows(
        validation.segment_overlap(spark, input_dir),
        [("2025-03", "movement", 2, 1, 50.0)],
    )


def test_cell_drilldown_filters_by_site_and_date(spark, folder):
    input_dir = folder.put(
        "footfall_raw",
        [
            footfall(pas=2.5, population=-0.5, users=1),
            footfall(day=4),
            footfall(code="10002"),
        ],
    )
    drilldown_df = validation.cell_drilldown(
        spark, input_dir, code="10001", date=march_date(3)
    )
    assert_same_rows(
        drilldown_df, [("10001", march_date(3), 25, 50, "All", "All", 1, 3, -1)]
    )
    with pytest.raises(ValueError, match="both"):
        validation.cell_drilldown(spark, input_dir, code="10001")


def test_daypart_sums_selected_hours_and_excludes_daily_total(spark, folder):
    input_dir = folder.put(
        "footfall_raw",
        [footfall(hour=hour, population=float(hour)) for hour in (8, 17, 18, 25)],
    )
    assert (
        kpis.daypart_exposures(spark, input_dir, hours=[17, 18, 25])
        .first()
        .exposures_population
        == 35.0
    )


def test_keeps_smallest_radius_with_non_empty_profile(spark, folder):
    rows = [
        make_profile_row(male=0.0, female=0.0, radius=20),
        make_profile_row(male=10.0, radius=None),
        make_profile_row(male=30.0, radius=183),
        make_profile_row(male=50.0, radius=183),
        make_profile_row(male=0.0, female=100.0, hour=9),
        make_profile_row(male=None, female=None, hour=10),
    ]
    male_df = feeds.age_long(spark, folder.put("demographics_raw", rows)).filter(
        "age_bracket = '18-24' AND gender = 'M'"
    )
    assert_same_rows(male_df.select("hour", "radius", "reach_pct"), [(8, 183, 30.0)])


def test_empty_profile_check_includes_male_total(spark, folder):
    input_dir = folder.put(
        "demographics_raw",
        [make_profile_row(male=0.006), make_profile_row(male=0.004, hour=9)],
    )
    assert_same_rows(feeds.age_long(spark, input_dir).select("hour").distinct(), [(8,)])


def test_affinity_drops_zeros_but_keeps_nulls_and_threshold_value(spark, folder):
    indexes = {1: 0.0, 2: 0.0005, 3: 0.001, 24: None}
    input_dir = folder.put(
        "affinity_raw",
        [
            affinity(time_interval=interval, index=index)
            for interval, index in indexes.items()
        ],
    )
    assert_same_rows(
        feeds.clean_affinity(spark, input_dir).select("hour", "brand_affinity_index"),
        [(2, 0.001), (23, None)],
    )


def test_campaign_report_counts_booked_days_and_hours_once(spark, folder):
    daily_rows = [footfall(day=day, population=10.0 * day) for day in (2, 3, 4)]
    folder.put(
        "footfall_raw",
        [
            *daily_rows,
            footfall(hour=8, population=7.0),
            footfall(day=32, population=1.0),
        ],
    )
    date_range = {"date_from": march_date(2), "date_to": march_date(4)}
    campaign_rows = [
        {
            "campaign_id": 1,
            "site_ids": ["10001", "10001", "10002", "99999", None],
            **date_range,
        },
        {"campaign_id": 2, "site_ids": ["10001"], "hours": [8, 8, 25], **date_range},
        {"campaign_id": 3, "site_ids": ["10001"]},
        {
            "campaign_id": 4,
            "site_ids": ["10001"],
            "date_from": march_date(4),
            "date_to": march_date(2),
        },
        {"campaign_id": 5},
    ]
    report_df = campaigns.post_campaign_report(
        spark, folder.put("campaigns", campaign_rows)
    ).drop("pas", "ots")
    expected = [
        (1, "daily", 2, 1, 2, 50.0),
        (2, "exposures", 1, 1, 1, 7.0),
        (3, "daily", 1, 1, 3, 91.0),
        (4, "daily", 1, 0, 0, None),
        (5, "daily", 0, 0, 0, None),
    ]
    assert_same_rows(report_df, expected)


def test_flags_file_at_spreadsheet_row_limit(spark, folder):
    input_dir = folder.put(
        "footfall_raw", [footfall(source_file=str(offset)) for offset in (-1, 0, 1, 2)]
    )
    counts_df = checks.footfall_tally(Warehouse(spark, input_dir).read("footfall_raw"))
    near_limit_df = counts_df.selectExpr(
        "* EXCEPT (raw_rows)",
        f"{MAX_SPREADSHEET_ROWS} + bigint(source_file) AS raw_rows",
    )
    flags_df = checks.summarise_footfall_files(near_limit_df).select(
        "source_file", "truncated", "at_limit"
    )
    assert_same_rows(
        flags_df,
        [
            ("-1", False, False),
            ("0", True, True),
            ("1", True, True),
            ("2", True, False),
        ],
    )
