"""Tests for reading deliveries from CSV files on disk."""

import logging
import os
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from passerby.plans import feeds
from passerby.sources.feeds import AFFINITY, FOOTFALL
from passerby.sources.inbox import FolderInbox
from passerby.sources.warehouse import Warehouse
from tests.builders import affinity, footfall, write_csv
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def delivered(sample_dir, tmp_path_factory) -> Path:
    """Rebuild the source CSV files from the sample's ``deliveries`` and ``inbox_lines`` tables."""
    root = tmp_path_factory.mktemp("delivered")
    lines_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/inbox_lines.parquet").sort_by("row_no").to_pylist()
    ):
        lines_by_file[row["source_file"]].append(row["line"])
    for file in pq.read_table(f"{sample_dir}/deliveries.parquet").to_pylist():
        path = root / file["feed"] / file["source_file"]
        path.parent.mkdir(exist_ok=True)
        content = (
            []
            if file["header"] is None
            else [file["header"], *lines_by_file[file["source_file"]]]
        )
        path.write_text(
            "".join(f"{line}\r\n" for line in content), encoding="utf-8", newline=""
        )
    return root


@pytest.mark.parametrize(
    "report",
    [
        feeds.feed_files,
        feeds.schema_drift,
        feeds.load_footfall_csv,
        feeds.load_demographics_csv,
        feeds.load_affinity_csv,
    ],
)
def test_folder_input_matches_table_input(spark, sample_dir, delivered, report):
    expected = collect_rows(report(spark, sample_dir))
    assert expected
    assert_same_rows(report(spark, str(delivered)), expected)


def test_maps_columns_by_name_and_logs_issues(spark, tmp_path):
    columns = [*reversed(FOOTFALL.columns), "panel"]
    # The malformed values in these rows are synthetic.
    rows = [
        footfall(
            users="3.0", population=" 12.5 ", pas="#VALUE!", display_name='A, "B"'
        ),
        {"code": "10002"},
    ]
    write_csv(tmp_path / "footfall" / "Footfall [1] +100%.csv", FOOTFALL, rows, columns)
    write_csv(
        tmp_path / "footfall" / "footfall_short.csv",
        FOOTFALL,
        rows,
        [name for name in columns if name != "hour"],
    )

    loaded_df = feeds.load_footfall_csv(spark, str(tmp_path), str(tmp_path / "output"))

    actual_df = loaded_df.select(
        "code",
        "number_of_users",
        "extrapolated_users_2",
        "extrapolated_number_of_users",
        "source_file",
    )
    assert_same_rows(actual_df, [("10001", 3, 12.5, None, "Footfall [1] +100%.csv")])
    expected_events = [
        ("Footfall [1] +100%.csv", "extra_columns", "PANEL", None),
        ("Footfall [1] +100%.csv", "placeholder", "10002", 1),
        ("footfall_short.csv", "rejected", "HOUR", None),
    ]
    assert_same_rows(
        Warehouse(spark, tmp_path / "output").read("footfall_log").drop("logged_at"),
        expected_events,
    )


def test_invalid_values_are_null_in_numeric_columns_and_preserved_in_strings(
    spark, tmp_path
):
    # Synthetic invalid values, including formats that Java would parse as numbers.
    invalid_values = [
        "12f",
        "3D",
        "2.d",
        "0x1p3",
        "NaN",
        "Inf",
        "-Infinity",
        "1,5",
        "-",
        " ",
        "n/a",
    ]
    numeric_cases = {
        " 3 ": (3, 3.0),
        "3.0": (3, 3.0),
        "-.5": (None, -0.5),
        "1e2": (100, 100.0),
        "3e9": (None, 3e9),
    }
    cases = {**dict.fromkeys(invalid_values, (None, None)), **numeric_cases}
    rows = [affinity(display_name=value, radius=value, index=value) for value in cases]
    write_csv(tmp_path / "brand_affinity" / "brand_affinity.csv", AFFINITY, rows)

    loaded_df = feeds.load_affinity_csv(spark, str(tmp_path)).select(
        "display_name", "radius", "brand_affinity_index"
    )

    assert_same_rows(
        loaded_df, [(value, *expected) for value, expected in cases.items()]
    )


def test_large_file_is_split_across_partitions_and_preserves_line_order(
    spark, tmp_path
):
    for name, count in {"footfall_a.csv": 900, "footfall_b.csv": 500}.items():
        write_csv(
            tmp_path / name, FOOTFALL, [footfall(code=f"{i:05}") for i in range(count)]
        )
    inbox = FolderInbox.of_feed(spark, FOOTFALL, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        lines = (
            inbox.lines(inbox.deliveries(FOOTFALL))
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert len({line.task for line in lines}) > 10
    sorted_lines = sorted(lines, key=lambda line: (line.source_file, line.row_no))
    assert [int(line.line[:5]) for line in sorted_lines] == [*range(900), *range(500)]


def test_logs_error_for_feed_without_files(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "brand_affinity" / "Brand _Affinity.csv", AFFINITY, [affinity()]
    )
    write_csv(tmp_path / "demographics" / "footfall.csv", FOOTFALL, [])
    with caplog.at_level(logging.ERROR):
        assert_same_rows(
            feeds.feed_files(spark, str(tmp_path)),
            [("brand_affinity", "Brand _Affinity.csv", 1)],
        )
    assert [record.args for record in caplog.records] == [
        ("footfall",),
        ("demographics",),
    ]


def test_manifest_assigns_target_names_without_renaming_files(spark, tmp_path):
    files = {
        "2025_01_Jan_Footfall.csv": [],
        "again.csv": [footfall(month=1)],
        "split.CSV": [footfall(month=4), footfall(month=3)],
        "twin.csv": [footfall()],
        "wrong.csv": [footfall(month=13)],
    }
    for name, rows in files.items():
        write_csv(tmp_path / "footfall" / name, FOOTFALL, rows)

    manifest_df = feeds.delivery_manifest(spark, str(tmp_path)).select(
        "source_file", "target", "status"
    )

    expected = [
        ("2025_01_Jan_Footfall.csv", "2025_01_Jan_Footfall.csv", "standard"),
        ("again.csv", "2025_01_Jan_Footfall.csv", "duplicate"),
        ("split.CSV", "2025_03_Mar_Footfall.csv", "new"),
        ("twin.csv", "2025_03_Mar_Footfall.csv", "duplicate"),
        ("wrong.csv", None, "unreadable"),
    ]
    assert_same_rows(manifest_df, expected)
    assert sorted(os.listdir(tmp_path / "footfall")) == list(files)
