"""Tests for how incremental jobs track earlier deliveries with minimal file access."""

import shutil

import pytest
from passerby.plans import feeds
from passerby.sources import peeks
from passerby.sources.feeds import FOOTFALL
from passerby.sources.files import HadoopFileSystem
from passerby.sources.inbox import FolderInbox
from passerby.streaming.ingest import start_ingest
from tests.builders import footfall, write_csv
from tests.compare import assert_same_rows


@pytest.fixture
def touched(monkeypatch) -> list[str]:
    """Record every path the driver accesses through ``HadoopFileSystem`` during the test."""
    paths = []
    original_locate = HadoopFileSystem._locate

    def locate_spy(fs: HadoopFileSystem, path: str):
        paths.append(path)
        return original_locate(fs, path)

    monkeypatch.setattr(HadoopFileSystem, "_locate", locate_spy)
    return paths


def test_headers_of_many_files_are_not_read_on_driver(spark, tmp_path, touched):
    (tmp_path / "footfall").mkdir()
    for i in range(1000):
        (tmp_path / "footfall" / f"footfall {i}+%.csv").write_text(
            f"CODE,NEW_{i}\n10001,1\n"
        )

    drift_df = feeds.schema_drift(spark, str(tmp_path)).select("source_file", "extra")

    assert_same_rows(
        drift_df, [(f"footfall {i}+%.csv", f"NEW_{i}") for i in range(1000)]
    )
    assert not any(path.endswith(".csv") for path in touched)


@pytest.mark.parametrize("arrow_reaches_it", [True, False])
def test_header_read_error_is_isolated_to_its_file(
    spark, tmp_path, monkeypatch, arrow_reaches_it
):
    if not arrow_reaches_it:
        monkeypatch.setattr(peeks, "arrow_store", lambda root: (None, root))
    for name in ("footfall 100%.csv", "footfall_gone.csv"):
        write_csv(tmp_path / name, FOOTFALL, [footfall()] * 3, ["code", "hour"])
    inbox = FolderInbox.of_feed(spark, FOOTFALL, str(tmp_path))
    (tmp_path / "footfall_gone.csv").unlink()

    readable, deleted = inbox.deliveries(FOOTFALL)

    assert (readable.header, inbox.fault(readable), deleted.header) == (
        "CODE,HOUR",
        None,
        None,
    ) and inbox.fault(deleted)
