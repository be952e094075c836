"""Publish the refreshed model as a release: a snapshot that reports can read while the model is being updated.

Only month partitions that changed since the previous release are copied. Unchanged partitions are reused.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from passerby.jobs.reexports import finish_merging
from passerby.jobs.refresh import MODEL_TABLES, is_refreshing
from passerby.runtime import run_concurrently
from passerby.sources.feeds import FEEDS
from passerby.sources.ledger import HalfCleaned
from passerby.sources.listing import compute_folder_versions, list_files
from passerby.sources.releases import PublishedTable, Release, ReleaseStore
from passerby.sources.tables import TABLES
from passerby.sources.warehouse import CLEAN_TABLES, Warehouse, parse_partition_value

logger = logging.getLogger(__name__)

# Maps each top-level entry in a table's folder to the version of the files under it.
type _Versions = dict[str, str]


class UnfinishedModelError(RuntimeError):
    """Raised when a model cannot be published because of missing tables or a running or interrupted write."""


class _StagedRelease(Warehouse):
    """Staging folder for a release that no manifest references yet."""

    def format_of(self, name: str) -> str:
        return "parquet"

    def path(self, name: str) -> str:
        return f"{self.root}/table={name}"

    def folder(self, name: str) -> str:
        """Return a table's path relative to the release store root."""
        return "/".join(self.path(name).split("/")[-2:])


def publish(model: Warehouse, root: str) -> Release:
    """Atomically publish the eleven tables of ``model`` as the current release at ``root``.

    Reports that opened an earlier release keep reading it. A failed run deletes its staged files, and a killed run
    leaves an orphaned folder. In both cases the previous release stays current and the job can safely be rerun.

    A release is a consistent snapshot of the model. Publishing fails if a refresh or a delivery is incomplete, or if
    any model file changes during the copy. An interrupted merge is completed first, so no merge may run concurrently.
    """
    _validate_model_complete(model)
    finish_merging(model)
    versions = _get_table_versions(model)

    release_store = ReleaseStore(model.spark, root)
    last = release_store.current()
    release_number = last.number + 1 if last else 1
    draft = _StagedRelease(
        model.spark,
        model.files.new_folder(str(root).rstrip("/"), f"release={release_number}-"),
    )
    try:
        copy_tasks = (
            partial(_copy_table, model, draft, name, versions[name], last)
            for name in MODEL_TABLES
        )
        tables = dict(
            zip(MODEL_TABLES, run_concurrently(model.spark, copy_tasks), strict=True)
        )
        _validate_model_complete(model)
        if changed_tables := [
            name
            for name, current in _get_table_versions(model).items()
            if current != versions[name]
        ]:
            raise UnfinishedModelError(
                f"{', '.join(changed_tables)} changed while being published. Publish again."
            )
    except Exception:
        model.files.remove_own(draft.root)
        raise
    release_store.add(release_number, tables)
    return release_store.open(release_number)


def _validate_model_complete(model: Warehouse) -> None:
    if missing_tables := [name for name in MODEL_TABLES if not model.has(name)]:
        raise UnfinishedModelError(
            f"{model.root} lacks the tables {', '.join(missing_tables)}."
        )
    if is_refreshing(model):
        raise UnfinishedModelError(
            f"The last refresh of {model.root} has not ended. Run it again first."
        )
    if incomplete_files := sorted(
        name
        for feed in FEEDS.values()
        for name in HalfCleaned(model, feed.table).names()
    ):
        raise UnfinishedModelError(
            f"The cleaning of {', '.join(incomplete_files)} has not ended. Run it again first."
        )


def _get_table_versions(model: Warehouse) -> dict[str, _Versions]:
    listing_dfs = (
        list_files(model.spark, model.path(name)).withColumn("table", lit(name))
        for name in MODEL_TABLES
    )
    versions: dict[str, _Versions] = {name: {} for name in MODEL_TABLES}
    for table, name, version in compute_folder_versions(
        reduce(DataFrame.union, listing_dfs), "table"
    ).collect():
        versions[table][name] = version
    return versions


def _copy_table(
    model: Warehouse,
    draft: _StagedRelease,
    name: str,
    versions: _Versions,
    last: Release | None,
) -> PublishedTable:
    if name in CLEAN_TABLES:
        return _copy_changed_partitions(model, draft, name, versions, last)
    return PublishedTable(
        dict(draft.replace(name, model.read(name)).dtypes), {draft.folder(name): None}
    )


def _copy_changed_partitions(
    model: Warehouse,
    draft: _StagedRelease,
    name: str,
    versions: _Versions,
    last: Release | None,
) -> PublishedTable:
    """Copy the month partitions that changed since the previous release, and reuse the rest.

    A partition is unchanged if its files have the same names, sizes and modification times. Tables that are not
    partitioned by month are copied in full. Month-partitioned data was already clustered on write, so it is copied
    without a shuffle.
    """
    is_month_partitioned = all(map(_is_month_partition, versions))
    versions = versions if is_month_partitioned else {}
    published = last.tables[name].folders if last else {}
    reused = {
        folder: version
        for folder, version in published.items()
        if (_partition_name(folder), version) in versions.items()
    }

    df = model.read_retyped(name)
    if len(reused) < len(versions) or not is_month_partitioned:
        unchanged_months = [
            parse_partition_value(_partition_name(folder)) or "" for folder in reused
        ]
        changed_df = df.filter(~coalesce("year_month", lit("")).isin(unchanged_months))
        draft.replace(
            name, changed_df, TABLES[name].partitions, is_arranged=is_month_partitioned
        )
    partitions = filter(_is_month_partition, draft.files.names(draft.path(name)))
    copied = {
        f"{draft.folder(name)}/{partition}": versions.get(partition)
        for partition in partitions
    }
    logger.info(
        "%s: %d months copied, %d shared with the last release",
        name,
        len(copied),
        len(reused),
    )
    return PublishedTable(dict(df.dtypes), reused | copied)


def _is_month_partition(name: str) -> bool:
    return name.startswith("year_month=")


def _partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]
