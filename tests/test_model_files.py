"""Tests for reading monthly files that other tools wrote with different column types. Invalid values are synthetic."""

import datetime
import inspect
import shutil
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from passerby.plans import catalog, kpis, sql
from passerby.runtime import run_concurrently
from passerby.sources import layouts, peeks
from passerby.sources.layouts import LayoutIndex
from passerby.sources.model_files import read_model_files, build_cast_report
from passerby.sources.warehouse import CLEAN_TABLES, Warehouse
from tests.builders import footfall, march_date
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
)


def write(path: Path, **columns: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_failed_casts_become_null_and_are_counted(spark, tmp_path):
    strings = [" 3.0 ", "4", "2.5", "3000000000", "n/a", "NaN", None]
    write(
        tmp_path / "text.parquet",
        number_of_users=strings,
        reach=strings,
        source_file=["text"] * 7,
    )
    write(
        tmp_path / "wide.parquet",
        number_of_users=[5.0, 0.5, float("nan")],
        reach=[1, 2, 3],
        source_file=["wide"] * 3,
    )
    (tmp_path / "_hidden.parquet").write_text("not a table")

    report_df = build_cast_report(spark, str(tmp_path), "footfall")

    assert report_df.count() == 26
    assert_same_rows(
        report_df.filter("total IS NOT NULL"),
        [
            ("text", "number_of_users", 7, 5, 4, 7.0),
            ("text", "reach", 7, 3, 2, 3_000_000_009.5),
            ("wide", "number_of_users", 3, 2, 2, 5.0),
            ("wide", "reach", 3, 0, 0, 6.0),
        ],
    )


def test_loads_demographic_tables_and_casts_codes_to_string(spark, tmp_path):
    write(
        tmp_path / "a.parquet",
        CODE=[10001],
        reach_pct=pa.array([1.5], pa.float32()),
        t9_2_px_reach=["7"],
    )
    write(tmp_path / "b.parquet", code=[10002.0], reach_pct=["2"], t9_2_px_reach=[8])
    ages_df = read_model_files(spark, str(tmp_path), "age_long").select(
        "code", "reach_pct", "hour"
    )
    assert_same_rows(ages_df, [("10001", 1.5, None), ("10002", 2.0, None)])
    assert_same_rows(
        read_model_files(spark, str(tmp_path), "demographics").select("t9_2_px_reach"),
        [(7.0,), (8.0,)],
    )


def save_numbers_as_text(path: Path) -> None:
    """Rewrite a file in place with doubles as strings and ``hour`` as a double.

    Like an edit by an external script, this leaves Spark's schema metadata and checksum stale.
    """
    table = pq.ParquetFile(path).read()
    types = {
        field.name: pa.string() if field.type == pa.float64() else field.type
        for field in table.schema
    }
    pq.write_table(
        table.cast(pa.schema({**types, "hour": pa.float64()}, table.schema.metadata)),
        path,
    )
    assert (
        b"double"
        in pq.read_metadata(path).metadata[b"org.apache.spark.sql.parquet.row.metadata"]
    )


@pytest.fixture(scope="module")
def edited(refreshed, tmp_path_factory) -> str:
    """Copy the refreshed model and change the column types in every third file of each clean table."""
    model_dir = shutil.copytree(refreshed, tmp_path_factory.mktemp("edited") / "model")
    for table in CLEAN_TABLES:
        for file in sorted((model_dir / f"{table}.parquet").rglob("part-*.parquet"))[
            ::3
        ]:
            save_numbers_as_text(file)
    return str(model_dir)


def test_exact_reports_are_unaffected_by_column_type_changes(spark, tiny_dir, edited):
    reports = catalog.get_plans_by_name()
    statements = sql.load_statements()

    def assert_report_matches(name: str, options: dict[str, str]) -> None:
        try:
            assert_matches_sql(
                reports[name](spark, edited, **options),
                connect_duckdb(tiny_dir),
                statements[name],
            )
        except Exception as error:
            raise AssertionError(name) from error

    # The restatement report also needs pending deliveries, which are not stored in the model.
    names = statements.keys() - {"campaign_restatement"}
    parameters = {name: inspect.signature(reports[name]).parameters for name in names}
    model_checks = [
        partial(assert_report_matches, name, {})
        for name, params in parameters.items()
        if "selection" in params
    ]
    client_checks = [
        partial(assert_report_matches, name, {"filters_dir": tiny_dir})
        for name, params in parameters.items()
        if "filters_dir" in params
    ]
    assert len(run_concurrently(spark, model_checks + client_checks)) > 50


def test_filters_are_pushed_down_for_correctly_typed_files(spark, edited):
    plan = get_query_plan(kpis.top_sites_by_ots(spark, edited))
    assert (
        plan.count("EqualTo(hour,25)") == 1
        and plan.count("EqualTo(is_grand_total,1)") == 2
    )


def test_opens_only_files_modified_since_refresh(spark, edited, monkeypatch):
    monkeypatch.setattr(peeks, "_stored_columns", lambda file: "opened")
    part_files = sorted(Path(edited, "footfall.parquet").rglob("part-*.parquet"))
    opened_df = (
        LayoutIndex(spark, f"{edited}/footfall.parquet")
        .files()
        .filter("columns = 'opened'")
    )
    assert {row.path for row in opened_df.collect()} == {
        f"file:{file}" for file in part_files[::3]
    }


def test_unedited_model_is_read_without_python_workers(spark, refreshed, monkeypatch):
    monkeypatch.delattr(layouts, "parquet_columns")
    warehouse = Warehouse(spark, refreshed)
    assert (
        warehouse.read_retyped("footfall").count()
        == warehouse.read("footfall").count()
        > 0
    )


def test_boolean_flags_are_cast_to_integers(spark, tmp_path):
    write(tmp_path / "flags.parquet", is_grand_total=[True, False, None])
    assert_same_rows(
        read_model_files(spark, str(tmp_path), "footfall").select("is_grand_total"),
        [(1,), (0,), (None,)],
    )


@pytest.mark.parametrize("arrow_reaches_it", [True, False])
def test_reads_parquet_types_written_by_other_tools(
    spark, tmp_path, monkeypatch, arrow_reaches_it
):
    if not arrow_reaches_it:
        monkeypatch.setattr(peeks, "arrow_store", lambda root: (None, root))
    noon = datetime.datetime(2025, 3, 3, 12)
    files = {
        "frame 100%+.parquet": (
            pa.array([noon], pa.timestamp("ns")),
            pa.array([25], pa.uint8()),
            [Decimal("1.5")],
        ),
        "2025/march.parquet": (
            pa.array([noon], pa.timestamp("ms", "UTC")),
            pa.array([25], pa.uint64()),
            [None],
        ),
        "batch=1/rows.parquet": (
            pa.array(["2025-03-03"]).dictionary_encode(),
            [25],
            [[1.5]],
        ),
    }
    for name, (date, hour, reach) in files.items():
        write(tmp_path / name, date=date, hour=hour, reach=reach)

    loaded_df = read_model_files(spark, str(tmp_path), "footfall").select(
        "date", "hour", "reach"
    )

    assert_same_rows(
        loaded_df, [(march_date(3), 25, reach) for reach in (1.5, None, None)]
    )


def test_files_with_extra_or_missing_columns_share_one_scan(spark, tmp_path):
    write(
        tmp_path / "year_month=2025-01/a.parquet",
        code=["10001"],
        hour=pa.array([8], pa.int32()),
    )
    write(
        tmp_path / "year_month=2025-02/a.parquet", CODE=["10002"], t9_2_px_reach=[7.0]
    )

    (layout,) = LayoutIndex(spark, str(tmp_path)).layouts({})
    loaded_df = read_model_files(spark, str(tmp_path), "demographics")

    assert layout.paths == [str(tmp_path)]
    assert_same_rows(
        loaded_df.select("code", "hour", "t9_2_px_reach"),
        [("10001", 8, None), ("10002", None, 7.0)],
    )


def test_nested_or_unsupported_column_is_null_and_excludes_file_from_shared_scan(
    spark, tmp_path
):
    for i, reach in enumerate([1.5, [1.5], {"mean": 1.5}, None, datetime.time(12)]):
        write(tmp_path / f"{i}.parquet", code=[str(i)], reach=[reach])
    loaded_df = read_model_files(spark, str(tmp_path), "footfall").select(
        "code", "reach"
    )
    assert_same_rows(loaded_df, [("0", 1.5), *((code, None) for code in "1234")])


def test_files_are_listed_individually_only_in_partitions_with_mixed_schemas(
    spark, tmp_path
):
    names = [
        f"year_month={month}/source_file={file}/{n}"
        for month in "xyz"
        for file in ("[a]", "b")
        for n in "12"
    ]
    string_typed_paths = (
        "year_month=y",
        "year_month=z/source_file=[a]",
        "year_month=z/source_file=b/1",
    )
    for i, name in enumerate(names):
        write(
            tmp_path / name,
            reach=[str(i) if name.startswith(string_typed_paths) else float(i)],
        )

    detected_layouts = LayoutIndex(spark, str(tmp_path)).layouts({})
    loaded_df = read_model_files(spark, str(tmp_path), "footfall")

    paths = [
        tuple(path.removeprefix(f"{tmp_path}/") for path in layout.paths)
        for layout in detected_layouts
    ]
    assert paths == [
        string_typed_paths,
        ("year_month=x", "year_month=z/source_file=b/2"),
    ]
    expected = [("xyz"[i // 4], ("[a]", "b")[i // 2 % 2], float(i)) for i in range(12)]
    assert_same_rows(loaded_df.select("year_month", "source_file", "reach"), expected)
    assert "file_path" not in get_query_plan(loaded_df)


def test_table_without_readable_files_raises_instead_of_returning_empty(
    spark, tmp_path
):
    (tmp_path / "march.parquet").write_text("not a table")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_model_files(spark, str(tmp_path), "footfall").filter("hour = 25").collect()
