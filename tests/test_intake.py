"""Tests for ingesting folders of CSV files into clean tables with a per-file status report."""

from pathlib import Path

import pyarrow.parquet as pq
from passerby.model import Model
from passerby.plans import feeds
from passerby.sources.feeds import AFFINITY, DEMOGRAPHICS, FOOTFALL
from tests.builders import affinity, footfall, make_profile_row, write_csv
from tests.compare import assert_same_rows

NEW_AGE_BAND_COLUMN = "t1_1age90_94m_reach"


def test_reports_status_per_pending_file_and_rerun_overwrites_only_its_rows(
    spark, tmp_path
):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    output_dir = str(tmp_path / "model")
    write_csv(
        first_dir / "footfall" / "footfall.csv",
        FOOTFALL,
        [footfall(population=7.0), {"code": "10002"}],
    )
    write_csv(
        first_dir / "footfall" / "footfall_short.csv", FOOTFALL, [footfall()], ["code"]
    )
    write_csv(
        first_dir / "demographics" / "demographics.csv",
        DEMOGRAPHICS,
        [make_profile_row(), make_profile_row(radius=183)],
    )
    new_age_band_rows = [make_profile_row(male=None, **{NEW_AGE_BAND_COLUMN: 5.0})]
    columns = [*DEMOGRAPHICS.columns, NEW_AGE_BAND_COLUMN]
    write_csv(
        first_dir / "demographics" / "demographics_new.csv",
        DEMOGRAPHICS,
        new_age_band_rows,
        columns,
    )
    write_csv(
        first_dir / "brand_affinity" / "brand_affinity.csv",
        AFFINITY,
        [affinity(index=0.0)],
    )

    expected = [
        ("footfall", "footfall.csv", "OK", 1, 1, None, 7.0),
        ("footfall", "footfall_short.csv", "LOAD ERROR", None, None, None, None),
        ("demographics", "demographics.csv", "OK", 1, 1, 14, 200.0),
        (
            "demographics",
            "demographics_new.csv",
            "LONG EXPORT ERROR",
            1,
            1,
            None,
            165.0,
        ),
        ("brand_affinity", "brand_affinity.csv", "OK", 0, 0, None, None),
    ]
    assert_same_rows(
        feeds.process_waiting_deliveries(spark, str(first_dir), output_dir), expected
    )
    part_files = Path(output_dir, "demographics.parquet").rglob("part-*.parquet")
    assert {
        file.parent.name
        for file in part_files
        if NEW_AGE_BAND_COLUMN in pq.read_schema(file).names
    } == {"source_file=demographics_new.csv"}

    write_csv(
        second_dir / "footfall" / "footfall.csv",
        FOOTFALL,
        [footfall(population=9.0, month=4)],
    )
    assert_same_rows(
        feeds.process_waiting_deliveries(spark, str(second_dir), output_dir),
        [(*expected[0][:-1], 9.0)],
    )
    model = Model(spark, output_dir)
    assert_same_rows(
        model.footfall().select("year_month", "extrapolated_users_2"),
        [("2025-04", 9.0)],
    )
    assert_same_rows(
        model.demographics().select(NEW_AGE_BAND_COLUMN), [(None,), (5.0,)]
    )
    assert_same_rows(
        model.age_profiles().select("source_file"), [("demographics.csv",)]
    )
