import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from passerby.jobs.refresh import refresh
from passerby.operators import joins
from tests.builders import InputFolder
from tests.compare import get_query_plan
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Tests are too short to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset with about 34,000 footfall rows."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the sample dataset with about 3,400 footfall rows."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def damaged_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the smallest sample with duplicate rows, nulls, NaNs and out-of-range values."""
    target_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(tiny_dir, target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def refreshed(
    spark: SparkSession, tiny_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to the model built by running the refresh job on the smallest sample."""
    output_dir = tmp_path_factory.mktemp("model")
    refresh(spark, tiny_dir, str(output_dir))
    # Simulate a hidden metadata file left behind by desktop tools.
    next((output_dir / "footfall.parquet").glob("year_month=*/*")).joinpath(
        ".DS_Store"
    ).write_text("not a table")
    return str(output_dir)


@pytest.fixture
def folder(tmp_path: Path) -> InputFolder:
    """An input directory whose tables are empty except for two active sites, 10001 and 10002."""
    input_folder = InputFolder(tmp_path / "input")
    input_folder.put(
        "sites_active",
        [
            {"site_id": "10001", "display_name": "Arcade"},
            {"site_id": "10002", "display_name": "Bridge"},
        ],
    )
    return input_folder


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs span several tasks after a shuffle, as on a cluster."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable size-based broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every table written during the test, including intermediate tables."""
    plans = []

    def with_plan_capture(write_method: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            plans.append(get_query_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans
