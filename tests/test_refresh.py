import datetime
from pathlib import Path

import pytest

from passerby.jobs import refresh as job
from passerby.plans import campaigns, feeds, kpis, sites
from passerby.selection import Selection
from passerby.sources.feeds import AFFINITY, DEMOGRAPHICS, FOOTFALL
from passerby.sources.warehouse import Warehouse
from tests.builders import affinity, footfall, make_profile_row, write_csv
from tests.compare import assert_same_rows, get_query_plan, collect_rows


@pytest.mark.parametrize(
    "report",
    [
        feeds.footfall_model_table,
        kpis.network_city_kpis,
        sites.feed_coverage,
    ],
)
def test_reports_on_stored_model_match_raw_tables(spark, tiny_dir, refreshed, report):
    assert_same_rows(report(spark, refreshed), collect_rows(report(spark, tiny_dir)))


@pytest.mark.parametrize(
    "report", [campaigns.pre_campaign_report, campaigns.campaign_affinity]
)
def test_client_reports_read_filters_from_filters_dir(
    spark, tiny_dir, refreshed, report
):
    assert_same_rows(
        report(spark, refreshed, filters_dir=tiny_dir),
        collect_rows(report(spark, tiny_dir)),
    )


def test_date_range_prunes_partitions_and_is_pushed_down(spark, refreshed):
    plan = get_query_plan(
        kpis.top_sites_by_ots(
            spark, refreshed, Selection(date_from=datetime.date(2026, 5, 10))
        )
    )
    partition_filters = next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert ">= 2026-05" in partition_filters
    assert (
        "EqualTo(is_grand_total,1)" in plan
        and "GreaterThanOrEqual(date,2026-05-10)" in plan
    )


def test_refresh_writes_small_dimension_tables(spark, refreshed):
    warehouse = Warehouse(spark, refreshed)
    assert (7, "07:00") in collect_rows(warehouse.read("hours"))
    assert_same_rows(
        warehouse.read("visitations"),
        [(1, "All"), (2, "Residents"), (3, "Workers"), (4, "Transient")],
    )
    assert warehouse.read("metrics").filter("metric_label LIKE '* % *'").count() == 3


def test_rerun_recovers_from_interruption_and_loads_new_month(
    spark, folder, tmp_path: Path, monkeypatch
):
    write_csv(
        folder.path / "footfall" / "03_footfall.csv",
        FOOTFALL,
        [footfall(), footfall(code="99999")],
    )
    write_csv(
        folder.path / "demographics" / "03_demographics.csv",
        DEMOGRAPHICS,
        [make_profile_row(), make_profile_row(radius=183)],
    )
    write_csv(
        folder.path / "brand_affinity" / "03_brand_affinity.csv", AFFINITY, [affinity()]
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "calendar", raise_interrupted)
        job.refresh(spark, str(folder.path), str(tmp_path / "model"))
    write_csv(
        folder.path / "footfall" / "04_footfall.csv", FOOTFALL, [footfall(month=4)]
    )
    write_csv(
        folder.path / "footfall" / "05_footfall.csv",
        FOOTFALL,
        [footfall(month=5)],
        ["code"],
    )

    report_df = job.refresh(spark, str(folder.path), str(tmp_path / "model"))

    expected = [
        ("sites", "ok", "sites", 2, None, None),
        ("footfall", "files skipped: 1", "footfall", 3, 2, 1),
        ("demographics", "ok", "demographics", 1, 1, 0),
        ("demographics", "ok", "age_long", 14, 1, 0),
        ("demographics", "ok", "class_long", 29, 1, 0),
        ("brand_affinity", "ok", "affinity", 1, 1, 0),
    ]
    assert_same_rows(report_df.filter("job <> 'dimensions'"), expected)
