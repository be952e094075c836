"""Streaming ingestion that cleans the three feeds' files as they arrive.

Only the paths of new files are streamed. A demographics file must be read in full to drop its
duplicate radius, and a bad file must not block the others, so each micro-batch of paths is passed to the
batch cleaning job. That job overwrites each file's output, so replaying a micro-batch is idempotent.
It reads only the micro-batch's deliveries and records them in the ledger shared with the refresh job.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from passerby.jobs.clean import clean_input
from passerby.jobs.log import failed_files
from passerby.runtime import temporary_scratch
from passerby.sources.feeds import FEEDS, Feed
from passerby.sources.files import is_hidden, literal_path
from passerby.sources.inbox import FolderInbox
from passerby.sources.warehouse import Warehouse, parse_partition_value
from passerby.streaming.control import FILES_PER_BATCH, stream_new_files, start

# Callback that cleans a feed's deliveries, given their source file names.
type _Cleaner = Callable[[Collection[str]], None]


def start_ingest(
    landing: Warehouse,
    warehouse: Warehouse,
    poll_every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    multiline: bool = False,
) -> list[StreamingQuery]:
    """Start a streaming query for each feed that has a directory in ``landing``.

    CSV files are read from a directory named after the feed. If there is none, Parquet deliveries are read
    from the feed's raw table; each must be moved in as a complete ``source_file=<name>`` partition. Failed
    files are retried on the next start, as are rejected files that now have all required columns. In-place
    corrections to an already cleaned file are picked up by the next refresh.
    """
    queries = []
    for feed in FEEDS.values():
        folder = f"{landing.root}/{feed.name}"
        if landing.files.exists(folder):
            clean = partial(_clean_csv_files, landing, feed, warehouse, multiline)
            parse_name = _parse_file_name
            resubmitted_files = _find_resubmitted_files(folder, feed, warehouse)
        elif landing.has(feed.raw_table):
            folder = landing.path(feed.raw_table)
            clean = partial(_clean_raw_files, landing, feed, warehouse)
            parse_name = _parse_delivery_name
            resubmitted_files = set()
        else:
            continue
        with temporary_scratch(warehouse.spark):
            clean(failed_files(warehouse, feed) | resubmitted_files)
        paths_df = stream_new_files(
            landing.spark, literal_path(folder), files_per_batch
        )
        handler = partial(_clean_arrivals, clean, parse_name)
        queries.append(
            start(paths_df, f"ingest_{feed.name}", warehouse, handler, poll_every)
        )
    if not queries:
        raise FileNotFoundError(
            f"{landing.root} has no folder for any of the feeds {', '.join(FEEDS)}."
        )
    return queries


def _find_resubmitted_files(folder: str, feed: Feed, warehouse: Warehouse) -> set[str]:
    """Return rejected files that now have all required columns. The stream emits a path once, so it misses them."""
    if not (rejected_files := failed_files(warehouse, feed, "rejected")):
        return set()
    inbox = FolderInbox(warehouse.spark, {feed.name: folder}, rejected_files)
    return {
        delivery.source_file
        for delivery in inbox.deliveries(feed)
        if not delivery.missing
    }


def _clean_arrivals(
    clean: _Cleaner, name_of: Callable[[str], str], paths: list[str]
) -> None:
    clean(set(map(name_of, paths)))


def _clean_csv_files(
    landing: Warehouse,
    feed: Feed,
    warehouse: Warehouse,
    multiline: bool,
    names: Collection[str],
) -> None:
    """Clean the named CSV files. Spark's file listing skips hidden files, so check for those on every call."""
    hidden_files = filter(is_hidden, landing.files.names(f"{landing.root}/{feed.name}"))
    if source_files := {*names, *hidden_files}:
        clean_input(landing, feed, warehouse, source_files, multiline=multiline)


def _clean_raw_files(
    landing: Warehouse, feed: Feed, warehouse: Warehouse, names: Collection[str]
) -> None:
    if names:
        clean_input(landing, feed, warehouse, names)


def _parse_file_name(path: str) -> str:
    return path.split("/")[-1]


def _parse_delivery_name(path: str) -> str:
    return parse_partition_value(path.split("/")[-2])
