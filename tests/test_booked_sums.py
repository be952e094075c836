"""Tests that all sections of a campaign export reuse a single join of bookings and footfall."""

import datetime
import re

import pytest

from passerby.model import Model
from passerby.operators.campaigns import PROFILE_WEIGHTS, Campaigns
from passerby.plans import campaigns
from passerby.vocabulary import KPIS
from tests.builders import footfall, march_date, make_profile_row
from tests.compare import assert_same_rows, collect_rows

MEASURES = {**KPIS, **PROFILE_WEIGHTS}


@pytest.fixture
def odd_bookings(folder) -> str:
    """Write synthetic campaigns with duplicate and null IDs and edge-case hours, plus footfall with null keys and a duplicate row."""
    rows = [
        (3, 8, 1.0),
        (3, 8, 1.0),
        (4, 8, 4.0),
        (3, 9, 8.0),
        (3, 24, 16.0),
        (3, 25, 32.0),
        (4, 25, None),
    ]
    null_key_rows = [
        footfall(population=64.0, **{key: None}) for key in ("day", "hour", "code")
    ]
    folder.put(
        "footfall_raw",
        [
            *(
                footfall(day=day, hour=hour, population=population)
                for day, hour, population in rows
            ),
            *null_key_rows,
        ],
    )
    folder.put("demographics_raw", [make_profile_row(hour=hour) for hour in (8, 9, 24)])
    bookings = [
        {"campaign_id": 1},
        {"campaign_id": 2, "hours": [8, 8, None, 24, 25], "date_from": march_date(4)},
        {
            "campaign_id": 3,
            "hours": [],
            "date_from": march_date(1),
            "date_to": datetime.date(2025, 4, 1),
        },
        {"campaign_id": 3, "hours": [9], "date_to": march_date(4)},
        {"campaign_id": 4, "hours": [None]},
        {"campaign_id": None, "hours": [8]},
    ]
    site_ids = ["10001", "10001", "10002", "99999", None]
    return folder.put(
        "campaigns", [{"site_ids": site_ids, **booking} for booking in bookings]
    )


def test_export_joins_by_month_once_and_aggregates_without_extra_shuffle(
    spark, odd_bookings, written_plans, no_broadcasts
):
    campaigns.post_campaign_export(spark, odd_bookings)
    (plan,) = (
        plan for plan in written_plans if re.search(r"Left keys .*whole_month", plan)
    )
    plan_above_join, join_node, _ = plan.partition("SortMergeJoin")
    assert (
        join_node
        and "HashAggregate" in plan_above_join
        and "Exchange" not in plan_above_join
    )


def test_shared_cells_give_same_results_as_cells_on_edge_case_rows(
    spark, odd_bookings, no_broadcasts
):
    model = Model(spark, odd_bookings)
    bookings = Campaigns(model.tables.read("campaigns"), model.sites(), reused=True)
    cells = bookings.cells(model.footfall(), MEASURES)
    shared_cells = bookings.shared_cells(cells, MEASURES)

    assert_same_rows(
        bookings.delivery(shared_cells), collect_rows(bookings.delivery(cells))
    )
    assert_same_rows(
        bookings.site_delivery(shared_cells),
        collect_rows(bookings.site_delivery(cells)),
    )
    male_audience_df = bookings.age_profile(shared_cells, model.age_profiles()).filter(
        "gender = 'M' AND audience > 0"
    )
    assert_same_rows(
        male_audience_df.select("campaign_id", "audience"),
        [(1, 12.0), (2, 1.6), (3, 15.2), (None, 2.4)],
    )
