"""Delivered files awaiting ingestion, either in landing directories or staged as raw lines in tables."""

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from passerby.functions.sql import text
from passerby.operators.csv_records import join_quoted_lines
from passerby.runtime import new_scratch_path
from passerby.sources import peeks
from passerby.sources.feeds import FEEDS, Feed, column_name, header_name
from passerby.sources.files import (
    FILE_PATH_EXPR,
    FileEntry,
    HadoopFileSystem,
    is_hidden,
    literal_path,
)
from passerby.sources.listing import describe_files
from passerby.sources.tables import TABLES, VERSION_COLUMNS, create_local_df
from passerby.sources.warehouse import Warehouse

CSV_FILE_PATTERN = r"(?is)\.csv(?!.)"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Use the CSV reader because it skips exactly the first line of each file. The separator and quote are Unicode
# noncharacters, reserved for internal use, so each remaining line is read as a single field.
_RAW_LINE_OPTIONS = {
    "header": True,
    "sep": "\ufdd1",
    "quote": "\ufdd2",
    "inputBufferSize": 1024,
}
_FILE_NAME_EXPR = f"substring_index({FILE_PATH_EXPR}, '/', -1)"
_GZIP_SUFFIX = ".gz"
_UNCOMPRESSED_NAME_EXPR = rf"regexp_replace({_FILE_NAME_EXPR}, r'\.gz\z', '')"
# Spark keeps a file's splits in order, so these IDs increase with line position within a file.
_ROW_NO_EXPR = "monotonically_increasing_id() AS row_no"
_QUOTED_NAME = re.compile('(?<![^,])"(?:[^"]|"")*+"')


class Delivery(NamedTuple):
    """A delivered file and its header line."""

    source_file: str
    feed: str
    received_at: datetime
    header: str | None

    @property
    def names(self) -> list[str]:
        """The column names in the header."""
        header = (self.header or "").removeprefix(BYTE_ORDER_MARK)
        return header.split(",") if header else []

    @property
    def missing(self) -> list[str]:
        """The required header names that are missing from the file."""
        return sorted(
            set(map(header_name, FEEDS[self.feed].required)) - set(self.names)
        )

    @property
    def extra(self) -> list[str]:
        """The header names that are not in the feed's standard schema."""
        return sorted(set(self.names) - set(map(header_name, FEEDS[self.feed].columns)))

    @property
    def new_columns(self) -> dict[str, str]:
        """The columns that the file adds to an open-ended feed's schema, mapped to their header names."""
        feed = FEEDS.get(self.feed)
        if not (feed and feed.open_ended):
            return {}
        reserved_names = {
            *TABLES[feed.raw_table].columns,
            *TABLES[feed.table].columns,
            "",
        }
        return {
            column_name(name): name
            for name in self.extra
            if column_name(name) not in reserved_names
        }

    def positions(self, columns: Iterable[str]) -> dict[str, int]:
        """Map each of ``columns`` that is present in the file to its zero-based index in the header."""
        names, new_columns = self.names, self.new_columns
        header_by_column = {
            column: new_columns.get(column) or header_name(column) for column in columns
        }
        return {
            column: names.index(name)
            for column, name in header_by_column.items()
            if name in names
        }


class Inbox(ABC):
    """A source of delivered files and their unparsed lines."""

    # Whether each task receives ``lines`` grouped by file rather than interleaved.
    file_by_file = False

    @abstractmethod
    def register(self) -> DataFrame:
        """Return a manifest of all delivered files: ``source_file``, ``feed``, ``received_at`` and ``header``."""

    @abstractmethod
    def deliveries(self, feed: Feed | None = None) -> list[Delivery]:
        """List the files to process for ``feed`` in processing order, or all CSV files if no feed is given.

        Only file metadata and headers are collected to the driver. The data lines stay in Spark.
        """

    @abstractmethod
    def lines(self, deliveries: Collection[Delivery]) -> DataFrame:
        """Return the unparsed records of the given files: ``row_no``, ``source_file`` and ``line``."""

    def waiting(self) -> "Inbox":
        """Return an inbox of pending files, excluding those whose staged lines were removed after loading."""
        return self

    def fault(self, delivery: Delivery) -> str | None:
        """Return the error message if a listed file's header could not be read, otherwise ``None``."""
        return None


class TableInbox(Inbox):
    """An inbox backed by the ``deliveries`` and ``inbox_lines`` tables."""

    def __init__(self, warehouse: Warehouse, file_names: Collection[str] | None = None):
        self._warehouse = warehouse
        self._only = file_names

    def register(self) -> DataFrame:
        return self._warehouse.read("deliveries", self._only)

    def waiting(self) -> Inbox:
        pending_files_df = (
            self._warehouse.read("inbox_lines", self._only)
            .select("source_file")
            .distinct()
        )
        return TableInbox(
            self._warehouse, [row.source_file for row in pending_files_df.collect()]
        )

    def deliveries(self, feed: Feed | None = None) -> list[Delivery]:
        files_df = self.register().filter(
            col("source_file").rlike(feed.file_pattern if feed else CSV_FILE_PATTERN)
        )
        if feed:
            files_df = files_df.filter(col("feed") == feed.name)
        return sorted(Delivery(*row) for row in files_df.collect())

    def lines(self, deliveries: Collection[Delivery]) -> DataFrame:
        return self._warehouse.read(
            "inbox_lines", [delivery.source_file for delivery in deliveries]
        )


class FolderInbox(Inbox):
    """An inbox backed by one directory per feed, optionally restricted to ``file_names``.

    Each line is one record, unless ``multiline`` allows line breaks in quoted fields. With ``any_name``, intended for
    archives, every file in a feed's directory is included, and a gzipped ``<name>.gz`` is treated as the delivery
    ``<name>`` unless that file also exists. Each directory is listed once and each header is read once, in a Spark
    task. The results are cached so that all steps of a job see a consistent view.
    """

    file_by_file = True

    def __init__(
        self,
        spark: SparkSession,
        folders: Mapping[str, str],
        file_names: Collection[str] | None = None,
        multiline: bool = False,
        any_name: bool = False,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folders = {
            feed_name: str(directory).rstrip("/")
            for feed_name, directory in folders.items()
        }
        self._only = file_names
        self._multiline = multiline
        self._any_name = any_name
        self._listings: dict[str, list[FileEntry]] = {}
        self._gzipped: set[tuple[str, str]] = set()
        self._first_lines: dict[tuple[str, str], str] = {}
        self._faults: dict[tuple[str, str], str | None] = {}

    @classmethod
    def of_feed(
        cls, spark: SparkSession, feed: Feed, directory: str, multiline: bool = False
    ) -> "FolderInbox":
        """Create an inbox for a single feed's directory. Raises if it contains no files for that feed."""
        inbox = cls(spark, {feed.name: directory}, multiline=multiline)
        if not inbox._picked(feed.name, feed):
            raise FileNotFoundError(f"{directory} holds no {feed.name} CSV file.")
        return inbox

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        multiline: bool = False,
        any_name: bool = False,
    ) -> "FolderInbox":
        """Create an inbox from the subdirectories of ``root`` that are named after the feeds."""
        return cls(
            spark,
            {feed_name: f"{str(root).rstrip('/')}/{feed_name}" for feed_name in FEEDS},
            None,
            multiline,
            any_name,
        )

    def register(self) -> DataFrame:
        deliveries = [
            delivery
            for feed_name in self._folders
            for delivery in self._describe(feed_name, self._entries(feed_name))
        ]
        return create_local_df(self._spark, deliveries, TABLES["deliveries"].columns)

    def deliveries(self, feed: Feed | None = None) -> list[Delivery]:
        feed_names = [
            feed_name
            for feed_name in self._folders
            if feed is None or feed_name == feed.name
        ]
        return [
            delivery
            for feed_name in feed_names
            for delivery in self._describe(feed_name, self._picked(feed_name, feed))
        ]

    def lines(self, deliveries: Collection[Delivery]) -> DataFrame:
        path_groups = defaultdict(list)
        for delivery in deliveries:
            path = f"{self._folders[delivery.feed]}/{delivery.source_file}"
            name_expr = _FILE_NAME_EXPR
            suffix = (
                _GZIP_SUFFIX
                if (delivery.feed, delivery.source_file) in self._gzipped
                else ""
            )
            if delivery.header:
                if _is_unsupported_file_name(delivery.source_file):
                    path = self._plainly_named_copy(path, suffix)
                    name_expr = text(delivery.source_file)
                elif suffix:
                    path = path + suffix
                    name_expr = _UNCOMPRESSED_NAME_EXPR
                path_groups[
                    self._first_lines[delivery.feed, delivery.source_file], name_expr
                ].append(literal_path(path))
        if not path_groups:
            return create_local_df(self._spark, [], TABLES["inbox_lines"].columns)
        read_fn = self._read_records if self._multiline else self._read_lines
        return reduce(
            DataFrame.union,
            (read_fn(paths, *group_key) for group_key, paths in path_groups.items()),
        )

    def fault(self, delivery: Delivery) -> str | None:
        return self._faults.get((delivery.feed, delivery.source_file))

    def versions(self, feed: Feed) -> DataFrame:
        """Return a ``version`` per ``source_file``, hashed from its path, size and modification time without opening it."""
        versions = [
            (entry.name, entry.version) for entry in self._picked(feed.name, feed)
        ]
        return create_local_df(self._spark, versions, VERSION_COLUMNS)

    def _read_lines(
        self, paths: list[str], first_line: str, name_expr: str
    ) -> DataFrame:
        """Read one record per line. Naming the single column after the header avoids a schema mismatch warning per file."""
        reader = self._spark.read.schema(
            StructType().add(first_line.rstrip("\r\n"), "string")
        ).options(**_RAW_LINE_OPTIONS)
        return (
            reader.csv(paths)
            .selectExpr(_ROW_NO_EXPR, name_expr, "*")
            .toDF("row_no", "source_file", "line")
        )

    def _read_records(
        self, paths: list[str], first_line: str, name_expr: str
    ) -> DataFrame:
        line_sep = "\r" if first_line.endswith("\r") else "\n"
        lines_df = self._spark.read.text(paths, lineSep=line_sep)
        select_exprs = (
            _ROW_NO_EXPR,
            f"{name_expr} AS source_file",
            "_metadata.file_block_start AS split",
            "value AS line",
        )
        return join_quoted_lines(lines_df.selectExpr(*select_exprs), line_sep)

    def _plainly_named_copy(self, path: str, suffix: str) -> str:
        scratch_dir = self._files.new_folder(new_scratch_path(self._spark, "delivery"))
        peeks.copy_file_to_folder(
            self._spark, path + suffix, scratch_dir, f"lines.csv{suffix}"
        )
        return f"{scratch_dir}/lines.csv{suffix}"

    def _entries(self, feed_name: str) -> list[FileEntry]:
        if feed_name not in self._listings:
            entries = describe_files(self._spark, self._folders[feed_name], self._only)
            self._listings[feed_name] = (
                self._by_unpacked_name(feed_name, entries)
                if self._any_name
                else entries
            )
        return self._listings[feed_name]

    def _by_unpacked_name(
        self, feed_name: str, entries: list[FileEntry]
    ) -> list[FileEntry]:
        reserved_names = {"", *(entry.name for entry in entries)}
        resolved_entries = []
        for entry in entries:
            if (name := entry.name.removesuffix(_GZIP_SUFFIX)) in reserved_names:
                resolved_entries.append(entry)
            else:
                resolved_entries.append(replace(entry, name=name))
                self._gzipped.add((feed_name, name))
        return sorted(resolved_entries, key=lambda entry: entry.name)

    def _picked(self, feed_name: str, feed: Feed | None) -> list[FileEntry]:
        """List the files that belong to ``feed``, or all CSV files if no feed is given."""
        pattern = feed.file_pattern if feed else CSV_FILE_PATTERN
        return [
            entry
            for entry in self._entries(feed_name)
            if self._any_name or re.search(pattern, entry.name)
        ]

    def _describe(self, feed_name: str, entries: list[FileEntry]) -> list[Delivery]:
        uncached = (
            entry
            for entry in entries
            if entry.size and (feed_name, entry.name) not in self._first_lines
        )
        for name, line, error in self._read_first_lines(
            feed_name, set(self._picked(feed_name, None)).intersection(uncached)
        ):
            self._first_lines[feed_name, name], self._faults[feed_name, name] = (
                line or "",
                error,
            )
        headers = (
            _unquote_header(
                self._first_lines.get((feed_name, entry.name), "").rstrip("\r\n")
            )
            for entry in entries
        )
        return [
            Delivery(entry.name, feed_name, entry.modified_at, header or None)
            for entry, header in zip(entries, headers)
        ]

    def _read_first_lines(
        self, feed_name: str, entries: Collection[FileEntry]
    ) -> list[tuple[str, str | None, str | None]]:
        """Return ``(name, first_line, error)`` for each file, with ``error`` set if the read failed."""
        results = []
        paths_by_compression = defaultdict(list)
        for entry in (
            entry for entry in entries if not _is_unsupported_file_name(entry.name)
        ):
            paths_by_compression[(feed_name, entry.name) in self._gzipped].append(
                (entry.name, entry.path)
            )
        for gzipped, paths in paths_by_compression.items():
            files_df = create_local_df(
                self._spark, paths, {"name": "string", "path": "string"}
            )
            results += (
                peeks.read_first_lines(files_df, self._folders[feed_name], gzipped)
                .drop("path")
                .collect()
            )
        for entry in (
            entry for entry in entries if _is_unsupported_file_name(entry.name)
        ):
            try:
                head = self._files.head(entry.path, peeks.HEADER_BYTES)
                results.append(
                    (
                        entry.name,
                        peeks.first_line(
                            head, (feed_name, entry.name) in self._gzipped
                        ),
                        None,
                    )
                )
            except (Py4JJavaError, PySparkException, OSError) as error:
                results.append(
                    (
                        entry.name,
                        None,
                        str(getattr(error, "java_exception", error)).partition("\n")[0],
                    )
                )
        return results


def _unquote_header(header: str) -> str:
    """Strip quotes from a header, replacing commas in quoted names with semicolons to preserve column positions."""
    return _QUOTED_NAME.sub(lambda match: match[0].replace(",", ";"), header).replace(
        '"', ""
    )


def _is_unsupported_file_name(name: str) -> bool:
    """Return whether a file must be read from a copy, as Spark's readers skip hidden names and fail on colons."""
    return is_hidden(name) or ":" in name


def open_inbox(spark: SparkSession, root: str, multiline: bool = False) -> Inbox:
    """Open the inbox at ``root``, using its ``deliveries`` table if present and its per-feed directories otherwise."""
    warehouse = Warehouse(spark, root)
    return (
        TableInbox(warehouse)
        if warehouse.has("deliveries")
        else FolderInbox.at(spark, root, multiline)
    )
