"""Spark session utilities: shared scratch storage, size estimates and concurrent actions."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from passerby.sources.files import HadoopFileSystem

MAX_CONCURRENT_JOBS = 8
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64

_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Per session: the number of active ``unsorted_writes`` contexts and the original config value.
_unsorted_write_state: dict[SparkSession, tuple[int, str]] = {}
_unsorted_write_lock = threading.Lock()
_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    a folder on one machine is invisible to the others and disappears with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="passerby-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_temp_dir.get() or get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write intermediate tables to a dedicated temporary directory that is deleted on exit."""
    fs = HadoopFileSystem(spark)
    scratch_dir = fs.new_folder(get_shared_dir(spark).rstrip("/"))
    token = _temp_dir.set(scratch_dir)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        fs.remove_own(scratch_dir)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so tasks keep one file open per partition instead of sorting and spilling.

    The config is session-wide, so it is restored only when the last overlapping context exits.
    """
    with _unsorted_write_lock:
        ref_count, original_value = _unsorted_write_state.get(spark) or (
            0,
            spark.conf.get(_MAX_OPEN_FILES_CONF),
        )
        spark.conf.set(_MAX_OPEN_FILES_CONF, int(original_value) or MAX_OPEN_FILES)
        _unsorted_write_state[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _unsorted_write_lock:
            ref_count, _ = _unsorted_write_state.pop(spark)
            if ref_count > 1:
                _unsorted_write_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_MAX_OPEN_FILES_CONF, original_value)


def materialise(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss.

    Downstream joins are planned on the actual size rather than an estimate. ``options`` are passed to the writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for ``df``. An unknown size is reported as a very large value."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def plan_has_operator(df: DataFrame, *operators: str) -> bool:
    """Return whether the logical plan of ``df`` contains any of the named operators."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return re.search(rf"(?m)^[ :+-]*({'|'.join(operators)}) ", plan) is not None


def requires_recomputation(df: DataFrame) -> bool:
    """Return whether re-evaluating ``df`` would repeat work beyond a scan."""
    return plan_has_operator(
        df, "Aggregate", "Deduplicate", "Join", "Window", "Generate"
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by unique ``keys`` for full parallelism before a step that is expensive relative to its input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Results are returned in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
