from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from passerby.model import Model
from passerby.sources import peeks
from passerby.sources.feeds import AFFINITY, DEMOGRAPHICS, FOOTFALL
from passerby.sources.warehouse import Warehouse
from passerby.streaming import ingest, site_months
from passerby.streaming.control import await_queries
from tests.builders import (
    affinity,
    footfall,
    march_date,
    make_profile_row,
    write_csv,
    write_parquet,
)
from tests.compare import assert_same_rows


@pytest.fixture
def landing(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, tmp_path / "output")


def fail_before_commit(batch_fn):
    """Wrap ``batch_fn`` so that it runs and then raises before the stream commits the micro-batch."""

    def wrapper(*args):
        batch_fn(*args)
        raise InterruptedError

    return wrapper


def test_new_files_are_ingested_once_and_rejected_files_are_logged(
    tmp_path, landing, output
):
    write_csv(
        tmp_path / "footfall" / "03 footfall+100%.csv", FOOTFALL, [footfall(users=1)]
    )
    write_csv(
        tmp_path / "footfall" / "broken_footfall.csv", FOOTFALL, [footfall()], ["code"]
    )
    write_csv(
        tmp_path / "demographics" / "demographics.csv",
        DEMOGRAPHICS,
        [make_profile_row(), make_profile_row(radius=183)],
    )
    write_csv(
        tmp_path / "brand_affinity" / "brand_affinity.csv",
        AFFINITY,
        [affinity(), affinity(index=0.0)],
    )
    await_queries(ingest.start_ingest(landing, output))
    write_csv(
        tmp_path / "footfall" / "04_footfall.csv",
        FOOTFALL,
        [footfall(users=2, month=4), footfall(users=3, day=31)],
    )

    await_queries(ingest.start_ingest(landing, output))

    footfall_df = output.read("footfall").select("year_month", "number_of_users")
    assert_same_rows(footfall_df, [("2025-03", 1), ("2025-04", 2), ("2025-03", 3)])
    expected_events = [
        ("03 footfall+100%.csv", "cleaned"),
        ("broken_footfall.csv", "rejected"),
        ("04_footfall.csv", "cleaned"),
    ]
    assert_same_rows(
        output.read("footfall_log").select("source_file", "event"), expected_events
    )
    assert [
        output.read(name).count() for name in ("demographics", "age_long", "affinity")
    ] == [1, 14, 1]


def test_rejected_file_is_ingested_once_when_redelivered_with_valid_schema(
    tmp_path, landing, output
):
    csv_path = tmp_path / "footfall" / "footfall.csv"
    for columns in (["code"], ["code"], None, None):
        write_csv(csv_path, FOOTFALL, [footfall()], columns)
        await_queries(ingest.start_ingest(landing, output))

    assert_same_rows(
        output.read("footfall_log").select("event"), [("rejected",), ("cleaned",)]
    )
    assert output.read("footfall").count() == 1


def test_batch_replay_after_failure_is_idempotent(
    tmp_path, landing, output, monkeypatch
):
    for day in (1, 2):
        write_csv(
            tmp_path / "footfall" / f"footfall_{day}.csv", FOOTFALL, [footfall(day=day)]
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ingest, "_clean_arrivals", fail_before_commit(ingest._clean_arrivals)
        )
        await_queries(ingest.start_ingest(landing, output, files_per_batch=1))
    assert output.read("footfall").count() == 1

    await_queries(ingest.start_ingest(landing, output, files_per_batch=1))

    assert_same_rows(
        output.read("footfall").select("date"), [(march_date(1),), (march_date(2),)]
    )


def test_file_with_old_modification_time_is_ingested(tmp_path, landing, output):
    write_csv(tmp_path / "footfall" / "footfall_new.csv", FOOTFALL, [footfall()])
    await_queries(ingest.start_ingest(landing, output))
    write_csv(
        tmp_path / "footfall" / "footfall_archived.csv",
        FOOTFALL,
        [footfall(day=1)],
        received=-400 * 86_400,
    )
    await_queries(ingest.start_ingest(landing, output))
    assert output.read("footfall").count() == 2


def test_polling_stream_stays_active(tmp_path, landing, output):
    (tmp_path / "footfall").mkdir()
    write_csv(tmp_path / "upload.csv", FOOTFALL, [footfall()])
    (query,) = ingest.start_ingest(landing, output, poll_every="1 second")
    try:
        query.processAllAvailable()
        (tmp_path / "upload.csv").rename(tmp_path / "footfall" / "footfall.csv")
        query.processAllAvailable()
        assert query.isActive and output.read("footfall").count() == 1
    finally:
        query.stop()


def test_late_rows_are_counted_once_in_their_event_month(
    spark, tmp_path, folder, landing, output, monkeypatch
):
    def write_raw_partition(partition, *rows):
        write_parquet(
            tmp_path / "footfall_raw.parquet" / partition / "rows.parquet",
            "footfall_raw",
            list(rows),
        )

    write_raw_partition(
        "source_file=march",
        footfall(population=10.0),
        footfall(population=1.0, code="10002"),
        footfall(code="99999"),
    )
    await_queries([site_months.start_site_months(landing, output)])
    write_raw_partition(
        "source_file=december",
        footfall(population=7.0, month=12),
        footfall(population=5.0, day=20),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(site_months, "_upsert", fail_before_commit(site_months._upsert))
        await_queries([site_months.start_site_months(landing, output)])

    await_queries([site_months.start_site_months(landing, output)])

    site_months_df = site_months.read_site_months(
        output, Model(spark, folder.path).sites()
    ).drop("pas", "ots")
    expected = [
        ("10001", "2025-03", 15.0, 2, march_date(20)),
        ("10002", "2025-03", 1.0, 1, march_date(3)),
        ("10001", "2025-12", 7.0, 1, march_date(3).replace(month=12)),
    ]
    assert_same_rows(site_months_df, expected)


def test_file_with_transient_read_error_is_retried_on_restart(
    tmp_path, landing, output, monkeypatch
):
    def raise_connection_reset(*_):
        raise OSError("connection reset")

    write_csv(tmp_path / "footfall" / "footfall.csv", FOOTFALL, [footfall()])
    with monkeypatch.context() as patch:
        patch.setattr(peeks, "first_line", raise_connection_reset)
        await_queries(ingest.start_ingest(landing, output))
    for _ in range(2):
        await_queries(ingest.start_ingest(landing, output))

    assert output.read("footfall").count() == 1
    events_df = output.read("footfall_log").select("event", "subject")
    assert_same_rows(events_df, [("failed", "connection reset"), ("cleaned", None)])


def test_special_file_names_are_ingested_once_and_temp_tables_are_removed(
    spark, tmp_path, landing, output
):
    file_names = ["_footfall.csv", "footfall 12:30.csv", "footfall.csv"]
    for name in file_names:
        write_csv(tmp_path / "footfall" / name, FOOTFALL, [footfall()])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    for _ in range(2):
        await_queries(ingest.start_ingest(landing, output))

    assert_same_rows(
        output.read("footfall_log").select("source_file", "event"),
        [(name, "cleaned") for name in file_names],
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
