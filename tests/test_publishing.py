"""Tests for model releases and for reports that run during publishing."""

import shutil
from pathlib import Path

import pytest

from passerby.cli import main
from passerby.jobs.publish import UnfinishedModelError, publish
from passerby.jobs.refresh import refresh
from passerby.plans import kpis
from passerby.selection import Selection
from passerby.sources.releases import ReleaseStore
from passerby.sources.warehouse import Warehouse
from tests.builders import InputFolder, footfall, make_profile_row, write_csv
from tests.compare import get_query_plan

OLD = [("2025-03", 10.0), ("2025-04", 20.0)]
NEW = [("2025-03", 10.0), ("2025-05", 30.0)]


@pytest.fixture(scope="module")
def first_release(spark, tmp_path_factory) -> Path:
    """Build ``model`` from March, April and invalid-date rows, and publish its first release to ``published``."""
    root = tmp_path_factory.mktemp("first")
    input_folder = InputFolder(tmp_path_factory.mktemp("input"))
    input_folder.put("sites_active", [{"site_id": "10001"}])
    input_folder.put("demographics_raw", [make_profile_row()])
    april_row = footfall(population=20.0, month=4, source_file="footfall_late.csv")
    refresh(
        spark,
        input_folder.put(
            "footfall_raw", [footfall(population=10.0), footfall(day=32), april_row]
        ),
        str(root / "model"),
    )
    publish(Warehouse(spark, root / "model"), str(root / "published"))
    return root


@pytest.fixture
def published(first_release, tmp_path) -> str:
    return str(shutil.copytree(first_release / "published", tmp_path / "published"))


def get_headline_population(spark, root: str):
    return kpis.headline_kpis(spark, root).select("year_month", "population")


def test_rejects_duplicate_release_number(spark, published):
    with pytest.raises(FileExistsError):
        ReleaseStore(spark, published).add(1, {})


def test_month_filter_prunes_release_partitions(spark, published):
    plan = get_query_plan(
        kpis.top_sites_by_ots(spark, published, Selection(months=["2025-04"]))
    )
    assert any(
        line.startswith("PartitionFilters") and "2025-04" in line
        for line in plan.splitlines()
    )


def test_publish_rejects_model_with_interrupted_refresh(
    spark, first_release, published, tmp_path, capsys
):
    model = Warehouse(
        spark, shutil.copytree(first_release / "model", tmp_path / "model")
    )
    with pytest.raises(FileNotFoundError):
        refresh(spark, str(tmp_path / "nothing"), model.root)
    with pytest.raises(UnfinishedModelError, match="has not ended"):
        publish(model, published)
    with pytest.raises(SystemExit, match="lacks the tables sites"):
        main(["publish", str(tmp_path / "nothing"), published])
    main(["releases", published])
    assert "releases: 1\n" in capsys.readouterr().out
