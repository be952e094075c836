"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from passerby.runtime import temporary_scratch
from passerby.sources.warehouse import Warehouse

FILES_PER_BATCH = 1_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_new_files(
    spark: SparkSession, pattern: str, files_per_batch: int
) -> DataFrame:
    """Return a stream that emits the ``path`` of each file under a directory once.

    By default Spark ignores files more than a week older than the newest one. Deliveries are monthly and
    often copied with their original modification times, so ``maxFileAge`` is effectively disabled.
    """
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    return reader.load(pattern, "binaryFile").select("path")


def start(
    paths_df: DataFrame,
    name: str,
    warehouse: Warehouse,
    handler: Callable[[list[str]], None],
    poll_every: str | None,
) -> StreamingQuery:
    """Pass the paths in each micro-batch of ``stream_new_files`` to ``handler``, which must be idempotent.

    The checkpoint is stored in the warehouse, so restarting on the same warehouse resumes the query. Without
    a ``poll_every`` interval, such as ``"10 minutes"``, the query stops once all available files are processed.
    Intermediate tables are deleted after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_scratch(warehouse.spark):
            handler([row.path for row in batch_df.collect()])

    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    return (
        paths_df.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/_progress/{name}"
        )
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
