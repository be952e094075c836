"""Published releases of the model: immutable table snapshots and the manifests that reference them.

::

    _releases/00000007.json                            manifest of release 7, listing each table's folders
    release=7-<id>/table=sites/...
    release=7-<id>/table=footfall/year_month=2026-05/...
    release=3-<id>/table=footfall/year_month=2026-01/...       unchanged since release 3, so reused by release 7

The highest-numbered manifest is the current release. It is committed atomically after all of its data is written,
and data referenced by a manifest is never overwritten. Readers therefore need no lock.

Readers can also pin an earlier release, as ``<root>@7``, to reproduce a report exactly as it was sent.
"""

import json
import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from passerby.functions.sql import quoted
from passerby.sources.files import HadoopFileSystem, is_hidden, literal_path
from passerby.sources.tables import to_ddl, create_local_df
from passerby.sources.warehouse import (
    MonthTest,
    Warehouse,
    filter_by_source_files,
    parse_partition_value,
)


class PublishedTable(NamedTuple):
    """A table's column types and data folders, each mapped to the version of the stored files it was copied from."""

    columns: dict[str, str]
    folders: dict[str, str | None]


class Release(Warehouse):
    """A view for reading one release's tables. Other tables, such as ``campaigns``, are looked up at the root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: dict[str, PublishedTable],
    ):
        super().__init__(spark, root)
        self.number, self.tables = number, tables

    def has(self, name: str) -> bool:
        return name in self.tables or super().has(name)

    def read(self, name: str, source_files: Collection[str] | None = None) -> DataFrame:
        if name not in self.tables:
            return super().read(name, source_files)
        return filter_by_source_files(
            self._read_folders(name, self.tables[name].folders), source_files
        )

    def read_retyped(
        self, name: str, month_filter: MonthTest | None = None
    ) -> DataFrame:
        """Read a table, pruning partitions by ``month_filter``. Published files are already cast and split by month."""
        if month_filter is None or name not in self.tables:
            return self.read(name)
        folders = self.tables[name].folders
        return self._read_folders(
            name,
            [
                folder
                for folder in folders
                if month_filter(parse_partition_value(folder.rpartition("/")[2]))
            ],
        )

    def _read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        columns = self.tables[name].columns
        if not folders:
            return create_local_df(self.spark, [], columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.root)
        df = reader.parquet(
            *(literal_path(f"{self.root}/{folder}") for folder in folders)
        )
        return df.selectExpr(*map(quoted, columns))


class ReleaseStore:
    """Manage the releases under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark)

    def numbers(self) -> list[int]:
        """Return the published release numbers, oldest first."""
        manifest_names = self._files.names(f"{self._root}/_releases")
        return [
            int(name.removesuffix(".json"))
            for name in manifest_names
            if re.fullmatch(r"[0-9]+\.json", name)
        ]

    def current(self) -> Release | None:
        return self.open(numbers[-1]) if (numbers := self.numbers()) else None

    def open(self, number: int) -> Release:
        if not self._files.exists(self._note(number)):
            raise FileNotFoundError(f"{self._root} has no release {number}.")
        manifest = json.loads(self._files.read_text(self._note(number)))
        return Release(
            self._spark,
            self._root,
            number,
            {name: PublishedTable(**entry) for name, entry in manifest.items()},
        )

    def add(self, number: int, tables: dict[str, PublishedTable]) -> None:
        """Commit a manifest that points new readers to these tables. Raises if a concurrent publish took the number."""
        self._files.write_new(
            self._note(number),
            json.dumps({name: table._asdict() for name, table in tables.items()}),
        )

    def restore(self, number: int) -> Release:
        """Roll back to an earlier release by republishing its manifest under the next number. No data is copied.

        Raises if any of its folders has been deleted.
        """
        tables = self.open(number).tables
        folders = (folder for table in tables.values() for folder in table.folders)
        if missing_folders := [
            folder
            for folder in folders
            if not self._files.exists(f"{self._root}/{folder}")
        ]:
            raise FileNotFoundError(
                f"Release {number} has lost {', '.join(missing_folders)}."
            )
        next_number = self.numbers()[-1] + 1
        self.add(next_number, tables)
        return self.open(next_number)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List the folders not referenced by the last ``keep`` releases, as cleanup candidates. Nothing is deleted.

        Folders of a publish that may still be in progress are excluded.
        """
        if keep < 1:
            raise ValueError("The current release must be kept.")
        retained_numbers = self.numbers()[-keep:]
        used_folders = {
            folder
            for number in retained_numbers
            for table in self.open(number).tables.values()
            for folder in table.folders
        }

        def find_unused(folder: str) -> list[str]:
            if not any(
                used_folder.startswith(f"{folder}/") for used_folder in used_folders
            ):
                return [] if folder in used_folders else [f"{self._root}/{folder}"]
            children = (
                name
                for name in self._files.names(f"{self._root}/{folder}")
                if not is_hidden(name)
            )
            return [
                path for name in children for path in find_unused(f"{folder}/{name}")
            ]

        release_matches = (
            re.fullmatch(r"release=([0-9]+)-\w+", name)
            for name in self._files.names(self._root)
        )
        return [
            path
            for match in release_matches
            if match and int(match[1]) <= max(retained_numbers, default=0)
            for path in find_unused(match[0])
        ]

    def _note(self, number: int) -> str:
        return f"{self._root}/_releases/{number:08}.json"


def open_tables(spark: SparkSession, root: str) -> Warehouse:
    """Open the current release at ``root``, falling back to the folder's own tables if nothing is published.

    ``<root>@<number>`` pins an earlier release, unless a folder with that name exists.
    """
    if (pinned := re.fullmatch("(.+)@([0-9]+)", str(root))) and not HadoopFileSystem(
        spark
    ).exists(str(root)):
        return ReleaseStore(spark, pinned[1]).open(int(pinned[2]))
    return ReleaseStore(spark, root).current() or Warehouse(spark, root)
