"""Tests for approximate quantiles, clustering and forecasting, checked against exact values and held-out data."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from passerby.model import Model
from passerby.operators import clusters, forecast
from passerby.plans import kpis, validation
from passerby.plans.sql import with_shared_ctes
from passerby.sources.tables import create_local_df
from tests.builders import affinity, footfall
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

VECTOR_COLUMNS = {"site_id": "string", "audience": "double", "shares": "array<double>"}
ACTUAL_COLUMNS = {"code": "string", "radius": "int", "date": "date", "actual": "double"}


def query_exact_values(folder: str, query: str) -> dict[str, np.ndarray]:
    return {
        key: np.array(values)
        for key, values in connect_duckdb(folder)
        .sql(with_shared_ctes(query))
        .fetchall()
    }


def assert_within_rank_error(
    values: np.ndarray, estimates: dict[float, float], rank_error: float
) -> None:
    for quantile, estimate in estimates.items():
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


@pytest.fixture
def heavy_tailed_dir(folder) -> str:
    """Write enough synthetic rows to trigger quantile sketch compression, with a third of the values tied."""
    values = [
        *np.random.default_rng(5).lognormal(0, 2, 40_000).tolist(),
        *[1.0] * 20_000,
        0.0,
        -1.0,
        None,
        np.nan,
    ]
    folder.put("footfall_raw", [footfall(pas=2.0, ots=value) for value in values])
    return folder.put("affinity_raw", [affinity(index=value) for value in values])


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    "data_dir", ["sample", "damaged", "heavy_tailed"], indirect=True
)
def test_approx_ratio_quartiles_are_within_rank_error(spark, data_dir):
    ratios = query_exact_values(
        data_dir,
        """SELECT year_month, list(ots / pas) FROM day_rows
        WHERE known_site AND date IS NOT NULL AND ots > 0 AND pas > 0 GROUP BY 1""",
    )
    quartiles = validation.ratio_band_cuts_approx(spark, data_dir).collect()
    assert {row.year_month: row.ratios for row in quartiles} == {
        month: len(values) for month, values in ratios.items()
    }
    for row in quartiles:
        assert_within_rank_error(
            ratios[row.year_month], {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}, 0.01
        )


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_best_start", lambda *_: [[0.0] * 14, [99.0] * 14])
    vectors_df = create_local_df(
        spark,
        [(str(site), 1.0, [site % 7 / 10] * 14) for site in range(21)],
        VECTOR_COLUMNS,
    )
    assert {row.cluster for row in clusters.cluster_sites(vectors_df).collect()} == set(
        range(5)
    )


def test_clustering_raises_when_centroids_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_best_start", lambda *_: [[0.0] * 14, [99.0] * 14])
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    vectors_df = create_local_df(
        spark, [(str(site), 1.0, [site / 10] * 14) for site in range(7)], VECTOR_COLUMNS
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.cluster_sites(vectors_df)


def test_clusters_are_independent_of_input_partitioning(spark, sample_dir):
    model = Model(spark, sample_dir)
    vectors_df = create_local_df(
        spark,
        collect_rows(
            clusters.build_site_vectors(model.site_footfall(), model.age_profiles())
        ),
        VECTOR_COLUMNS,
    )
    assert_same_rows(
        clusters.cluster_sites(vectors_df.repartition(7)),
        collect_rows(clusters.cluster_sites(vectors_df.coalesce(1))),
    )


@pytest.mark.parametrize(
    "copies", [[], [3], [400, 1, 1], [500, 1, 1, 1, 1], [90, 1, 1, 1, 1, 1]]
)
def test_no_cluster_is_empty_and_identical_vectors_share_a_cluster(spark, copies):
    shares = [
        [0.1 + 0.1 ** (group + 1)] * 14
        for group, count in enumerate(copies)
        for _ in range(count)
    ]
    clustered_df = clusters.cluster_sites(
        create_local_df(
            spark,
            [(str(site), 1.0, vector) for site, vector in enumerate(shares)],
            VECTOR_COLUMNS,
        )
    )
    assignments = clustered_df.select("shares", "cluster").distinct().collect()
    assert len(assignments) == len(copies)
    assert {row.cluster for row in assignments} == set(range(min(len(copies), 5)))


def test_forecast_beats_mean_baseline_on_held_out_month(spark, sample_dir):
    forecast_df = kpis.footfall_forecast(spark, sample_dir)
    expected_sql = """
        WITH actuals AS (
            SELECT code, radius, date, year_month, sum(population) AS actual FROM day_rows
            WHERE known_site AND date IS NOT NULL AND radius IS NOT NULL AND population >= 0 GROUP BY ALL
        )
        SELECT code, radius, late.date, late.actual, avg(early.actual) AS baseline
        FROM actuals late JOIN actuals early USING (code, radius)
        WHERE late.year_month = (SELECT max(year_month) FROM actuals) AND early.year_month < late.year_month
        GROUP BY ALL"""
    assert_matches_sql(
        forecast_df.drop("predicted"),
        connect_duckdb(sample_dir),
        with_shared_ctes(expected_sql),
    )
    metrics = forecast_df.agg(
        *forecast.error_metric_exprs(), F.min("predicted").alias("lowest")
    ).first()
    assert (
        metrics.days >= 100
        and metrics.model_error < metrics.baseline_error
        and metrics.lowest >= 0
    )


def test_forecast_learns_weekly_seasonality_per_site_without_leakage(spark):
    def run_backtest(held_out_factor: float) -> dict:
        rows = [("new", 50, datetime.date(2025, 4, 1), 5.0)]
        for day in (
            datetime.date(2025, 1, 1) + datetime.timedelta(offset)
            for offset in range(120)
        ):
            levels = (
                {"office": 20.0, "mall": 200.0}
                if day.weekday() >= 5
                else {"office": 200.0, "mall": 50.0}
            )
            factor = held_out_factor if day.month == 4 else 1
            rows += [
                (code, 50, day, level * factor)
                for code, level in {**levels, "closed": 0.0}.items()
            ]
        backtest_df = forecast.backtest_latest_month(
            create_local_df(spark, rows, ACTUAL_COLUMNS)
        )
        return {
            (row.code, row.date.day): row.predicted for row in backtest_df.collect()
        }

    predictions = run_backtest(1)
    friday, saturday = 4, 5
    assert predictions["office", friday] == pytest.approx(200, rel=0.1)
    assert predictions["mall", saturday] == pytest.approx(200, rel=0.1)
    assert predictions["closed", friday] == 0 and ("new", 1) not in predictions
    assert run_backtest(1000) == pytest.approx(predictions, rel=1e-12)


def test_forecast_is_empty_for_empty_input(spark, folder):
    assert kpis.footfall_forecast(spark, str(folder.path)).count() == 0


def test_ineligible_rows_are_excluded_from_training_and_prediction(spark, folder):
    ineligible_cases = [
        {"population": -5.0},
        {"population": np.nan},
        {"radius": None},
        {"day": 32},
        {"code": "99999"},
        {"hour": 8},
    ]
    rows = [
        footfall(**{"month": month, "population": 1e6, **overrides})
        for month in (2, 3, 4)
        for overrides in ineligible_cases
    ]
    rows += [footfall(month=2, population=5.0)] * 2 + [footfall(population=12.0)]
    forecast_df = kpis.footfall_forecast(spark, folder.put("footfall_raw", rows))
    assert_same_rows(
        forecast_df, [("10001", 50, datetime.date(2025, 3, 3), 12.0, 10.0, 10.0)]
    )
