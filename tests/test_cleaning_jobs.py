import pyarrow.parquet as pq
import pytest
from passerby.plans import feeds
from passerby.sources.feeds import AFFINITY, header_name
from passerby.sources.warehouse import Warehouse
from tests.builders import affinity, footfall, write_csv
from tests.compare import assert_same_rows


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, tmp_path / "output")


def test_rejects_removal_of_paths_outside_warehouse(output, tmp_path):
    with pytest.raises(PermissionError):
        output.files.remove_own(str(tmp_path))


def test_lists_and_loads_files_with_names_unsupported_by_spark(spark, tmp_path):
    file_names = [
        ".brand_affinity.csv",
        "_brand_affinity_may.csv",
        "brand affinity 12:30.csv",
        "brand_affinity.csv",
    ]
    for name in file_names:
        write_csv(tmp_path / "brand_affinity" / name, AFFINITY, [affinity()])
    for query in (feeds.feed_files, feeds.load_affinity_csv, feeds.clean_affinity):
        assert_same_rows(
            query(spark, str(tmp_path)).select("source_file"),
            [(name,) for name in file_names],
        )


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    repeated_header = {name: header_name(name) for name in AFFINITY.columns}
    write_csv(
        tmp_path / "brand_affinity" / "brand_affinity.csv",
        AFFINITY,
        [affinity(), repeated_header, affinity()],
    )
    assert_same_rows(
        feeds.load_affinity_csv(spark, str(tmp_path)).select("code"),
        [("10001",), ("CODE",), ("10001",)],
    )
