"""Materialize intermediate tables in the shared directory to truncate lineage and survive executor loss."""

import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from passerby.runtime import new_scratch_path, get_shared_dir, temporary_scratch

_STEP_SETTINGS = {
    # A step's shuffle files are not needed once its table is written, so Spark can clean them up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because both the JVM and the Python worker hold copies outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class ScratchDir(ExitStack):
    """A temporary directory for the intermediate tables of an operator and its helpers, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self.enter_context(temporary_scratch(spark))

    def path(self) -> str:
        """Return an unused path in the directory."""
        return new_scratch_path(self._spark, "step")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that is deleted on context exit."""
        return _materialize(df, self.path())


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory, so that it stays readable after the operator returns."""
    return _materialize(
        df, f"{get_shared_dir(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with ExitStack() as stack:
        for key, value in _STEP_SETTINGS.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
