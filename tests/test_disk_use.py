"""Tests that already partitioned data is written without another shuffle. All rows are synthetic."""

import pyarrow.parquet as pq

from passerby import runtime
from passerby.jobs.publish import publish
from passerby.jobs.refresh import MODEL_TABLES
from passerby.sources.warehouse import CLEAN_TABLES, Warehouse
from tests.builders import footfall, write_csv
from tests.compare import assert_same_rows, collect_rows


def test_publish_avoids_shuffle_and_preserves_sort_order(
    spark, refreshed, tmp_path, written_plans
):
    model = Warehouse(spark, refreshed)

    release = publish(model, str(tmp_path))

    assert len(written_plans) == len(MODEL_TABLES)
    assert not any(
        operator in plan for plan in written_plans for operator in ("Exchange", "Sort")
    )
    for name in CLEAN_TABLES:
        assert_same_rows(release.read(name), collect_rows(model.read(name)))
    files = list(tmp_path.glob("*/table=footfall/*/*/part-*.parquet"))
    assert files
    for file in files:
        rows = (
            pq.ParquetFile(file)
            .read(["is_grand_total", "hour", "code"])
            .drop_null()
            .to_pylist()
        )
        sort_keys = [tuple(row.values()) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_overlapping_unsorted_writes_restore_session_config(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first = runtime.unsorted_writes(spark)
    second = runtime.unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == str(runtime.MAX_OPEN_FILES)
    assert spark.conf.get(config_key) == "0"
