"""Test that a selection gives the same results as a Selection object, a saved row or exported report pages."""

import json

import pyarrow.parquet as pq
import pytest

from passerby.model import Model
from passerby.operators import affinity, exposure, inflation, kpis
from passerby.plans import campaigns
from passerby.selection import Selection
from passerby.vocabulary import CATEGORY
from tests.compare import assert_same_rows, connect_duckdb, collect_rows

PAGES = {
    "home",
    "overview",
    "demographics",
    "site_map",
    "site_profile_card",
    "audience_segments",
    "qa_daily_vs_hourly",
    "qa_site_comparison",
    "qa_inflation_trend",
    "qa_exposure",
}
UNDATED_HOURLY_POPULATION_SQL = """
SELECT selection_id, sum(population) FROM selection_sites JOIN hour_rows USING (code)
WHERE coalesce(date, date_from, date_to) IS NULL AND (hours IS NULL OR list_contains(hours, hour))
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def saved(sample_dir) -> dict[int, Selection]:
    rows = (
        pq.read_table(f"{sample_dir}/selections.parquet")
        .drop_columns("title")
        .to_pylist()
    )
    return {
        row.pop("selection_id"): Selection(
            **{name: value for name, value in row.items() if value}
        )
        for row in rows
    }


@pytest.fixture(scope="module")
def answers(spark, sample_dir):
    return campaigns.pre_campaign_report(spark, sample_dir).collect(), collect_rows(
        campaigns.selection_affinity(spark, sample_dir)
    )


@pytest.fixture(scope="module")
def pages(spark, sample_dir):
    return campaigns.report_page_export(spark, sample_dir).toArrow().to_pandas()


@pytest.mark.parametrize("selection_id", [5, 6, 9, 11, 19])
def test_selection_object_matches_saved_row(
    spark, sample_dir, saved, answers, selection_id
):
    headline_rows, affinity_rows = answers
    model = Model(spark, sample_dir, saved[selection_id])
    headline = next(row for row in headline_rows if row.selection_id == selection_id)
    assert model.sites().count() == headline.site_count
    assert_same_rows(
        kpis.compute_daily_kpis(model.site_footfall()),
        [(headline.population, headline.pas, headline.ots)],
    )
    assert_same_rows(
        affinity.summarise_affinity(model.affinity(), [CATEGORY]),
        [row[1:] for row in affinity_rows if row[0] == selection_id],
    )


def total(pages, visual: str, measure: str, **filters: str) -> dict[int, float]:
    rows = pages[
        (pages.visual == visual) & (pages.measure == measure) & pages.value.notna()
    ]
    for column, value in filters.items():
        rows = rows[rows[column] == value]
    assert len(rows)
    return rows.groupby("selection_id").value.sum().to_dict()


def test_all_pages_are_exported_without_duplicates(pages, saved):
    assert set(pages.page) == PAGES
    assert set(pages[pages.page == "home"].selection_id) == set(saved)
    assert not pages.duplicated(
        ["selection_id", "page", "visual", "item", "series", "measure"]
    ).any()


def test_daily_ots_is_consistent_across_pages(pages, answers):
    expected = pytest.approx(
        {row.selection_id: row.ots for row in answers[0] if row.ots is not None}
    )
    ots_metric = "extrapolated_number_of_eye_contacts"
    assert total(pages, "headline", "ots") == expected
    assert total(pages[pages["item"] != "Total"], "site_ranking", "ots") == expected
    assert total(pages, "site_ranking", "ots", item="Total") == expected
    assert total(pages, "site_ratios", "ots") == expected
    assert (
        total(pages, "matrix", "daily", page="qa_daily_vs_hourly", series=ots_metric)
        == expected
    )
    assert (
        total(pages, "matrix", "daily", page="qa_site_comparison", item=ots_metric)
        == expected
    )


@pytest.mark.parametrize("selection_id", [1, 5, 9])
def test_qa_pages_match_reports_for_same_selection(
    spark, sample_dir, saved, pages, selection_id
):
    def get_exported_rows(*visual_key: str) -> list[tuple]:
        rows = pages[
            (
                pages[["selection_id", "page", "visual", "measure"]]
                == (selection_id, *visual_key)
            ).all(axis=1)
        ]
        return list(
            rows.dropna(subset="value")[["item", "series", "value"]].itertuples(
                index=False
            )
        )

    footfall_df = Model(spark, sample_dir, saved[selection_id]).site_footfall()
    reports = {
        ("qa_daily_vs_hourly", "matrix", "inflation"): inflation.build_qa_matrix(
            footfall_df, ["code"]
        ),
        ("qa_inflation_trend", "trend", "inflation"): inflation.compute_inflation_trend(
            footfall_df
        ),
        ("qa_exposure", "scatter", "ots"): exposure.build_exposure_scatter(footfall_df),
    }
    for visual_key, report_df in reports.items():
        assert_same_rows(
            report_df.select(*report_df.columns[:2], visual_key[2]).dropna(),
            get_exported_rows(*visual_key),
        )
