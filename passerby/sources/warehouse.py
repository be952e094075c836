"""A directory of tables, each stored as a plain Parquet or CSV dataset that any tool can read."""

import json
import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from passerby.functions.sql import quoted, string_literals
from passerby.runtime import new_scratch_path, unsorted_writes
from passerby.sources.feeds import LayoutError
from passerby.sources.files import HadoopFileSystem, is_hidden, literal_path
from passerby.sources.layouts import LayoutIndex
from passerby.sources.listing import (
    compute_folder_versions,
    list_files,
    listing_fingerprint,
)
from passerby.sources.model_files import read_model_files
from passerby.sources.peeks import parquet_columns
from passerby.sources.tables import (
    TABLES,
    VERSION_COLUMNS,
    to_ddl,
    require_columns,
    create_local_df,
)

logger = logging.getLogger(__name__)

CLEAN_TABLES = ("footfall", "demographics", "age_long", "class_long", "affinity")

# Options for a lossless CSV round trip: preserve whitespace and line breaks, and distinguish empty strings from null.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Predicate that selects which ``year_month`` partitions to read. The null partition is passed as None.
type MonthTest = Callable[[str | None], bool]


class Warehouse:
    """Reads and writes the tables under ``root``, each named ``<table>.parquet`` or ``<table>.csv``.

    The site table is always CSV, since users open it manually. An existing clean feed table keeps its
    format, and a new one uses ``clean_format``, which defaults to Parquet like all other tables.
    """

    def __init__(self, spark: SparkSession, root: str, clean_format: str | None = None):
        if clean_format not in (None, "parquet", "csv"):
            raise ValueError(
                f"Clean tables are written as parquet or csv, not {clean_format}."
            )
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.clean_format = clean_format
        self._stored_formats: dict[str, str] = {}
        self._appending = threading.Lock()

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in the session's shared scratch directory if not given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    @cached_property
    def files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark)

    def format_of(self, name: str) -> str:
        """Return a table's file format. Raises if it is stored in both formats or conflicts with ``clean_format``."""
        if name not in CLEAN_TABLES:
            return "csv" if name == "sites" else "parquet"
        if name not in self._stored_formats:
            formats = [fmt for fmt in ("parquet", "csv") if self._holds(name, fmt)]
            if not formats:
                return self.clean_format or "parquet"
            if len({*formats, self.clean_format} - {None}) > 1:
                raise LayoutError(
                    f"{self.root} holds {name} as {' and '.join(formats)}; a table has one format only."
                )
            self._stored_formats[name] = formats[0]
        return self._stored_formats[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.format_of(name)}"

    def has(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def read(self, name: str, source_files: Collection[str] | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtered by source file. Hidden files are skipped."""
        if name not in TABLES:
            return self.spark.read.parquet(literal_path(self.path(name)))
        return filter_by_source_files(
            self._scan(name, TABLES[name].columns, self._paths(name, source_files)),
            source_files,
        )

    def read_or_empty(
        self, name: str, source_files: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(name, source_files)
            if self.has(name)
            else create_local_df(self.spark, [], TABLES[name].columns)
        )

    def read_retyped(
        self, name: str, month_filter: MonthTest | None = None
    ) -> DataFrame:
        """Read a clean table, tolerating files that other tools wrote with different column types.

        For a Parquet table partitioned by month, only partitions matching ``month_filter`` are listed. Any other
        table is read in full, so the caller must still filter the rows.
        """
        if self.format_of(name) == "csv" or not self.has(name):
            return self.read_or_empty(name)
        return read_model_files(
            self.spark,
            self.path(name),
            name,
            month_filter and self._month_folders(name, month_filter),
        )

    def index_layouts(self, name: str) -> None:
        """Index the layouts of a clean table's files so that ``read_retyped`` can skip reading their footers."""
        if self.format_of(name) == "parquet":
            LayoutIndex(self.spark, self.path(name)).store()

    def read_checked(
        self,
        name: str,
        required_columns: Iterable[str] = (),
        source_files: Collection[str] | None = None,
    ) -> DataFrame:
        """Like ``read``, but first validate the schema using the Parquet footers of only the selected files.

        Raises if a required column is missing. Extra columns of type double are kept.
        """
        columns = TABLES[name].columns
        paths = self._paths(name, source_files)
        if not paths or self.format_of(name) == "csv":
            return self.read(name, source_files)
        stored_types = dict(
            self.spark.read.option("mergeSchema", True)
            .parquet(*map(literal_path, paths))
            .dtypes
        )
        require_columns(name, stored_types, required_columns)
        extra_doubles = {
            column: dtype
            for column, dtype in stored_types.items()
            if column not in columns and dtype == "double"
        }
        if unexpected_columns := sorted(stored_types.keys() - columns.keys()):
            logger.warning(
                "%s has columns that are not standard: %s",
                name,
                ", ".join(unexpected_columns),
            )
        return filter_by_source_files(
            self._scan(name, {**columns, **extra_doubles}, paths), source_files
        )

    def source_files(self, name: str) -> list[str]:
        """Return the sorted, distinct source file names in a table."""
        if self._has_foreign_layout(name):
            return sorted(
                row.source_file
                for row in self.read(name).select("source_file").distinct().collect()
            )
        return sorted(
            {values["source_file"] for values in self._partitions(name).values()}
        )

    def versions(
        self, name: str, source_files: Collection[str] | None = None
    ) -> DataFrame:
        """Return a ``version`` per source file of a raw table that changes whenever its rows may have changed.

        If ``source_files`` is given, only their partitions are listed.
        """
        if self._has_foreign_layout(name):
            version = (
                list_files(self.spark, self.path(name))
                .agg(listing_fingerprint())
                .scalar()
            )
            return (
                self.read(name, source_files)
                .select("source_file")
                .distinct()
                .withColumn("version", version)
            )
        folder_names = [
            path.rpartition("/")[2]
            for path in self._partitions(name, source_file=source_files)
        ]
        if not folder_names:
            return create_local_df(self.spark, [], VERSION_COLUMNS)
        files_df = list_files(
            self.spark, self.path(name), None if source_files is None else folder_names
        )
        folder_rows = [
            (folder, parse_partition_value(folder)) for folder in folder_names
        ]
        folders_df = create_local_df(
            self.spark, folder_rows, {"name": "string", "source_file": "string"}
        )
        return (
            folders_df.join(compute_folder_versions(files_df), "name", "left")
            .fillna("empty", "version")
            .drop("name")
        )

    def alike(self, name: str, source_files: Sequence[str]) -> list[list[str]]:
        """Group the given source files of a raw table by their stored schema."""
        if len(source_files) < 2 or self._has_foreign_layout(name):
            return [list(source_files)]
        folder_names = [
            path.rpartition("/")[2] for path in self._paths(name, source_files)
        ]
        schemas_df = parquet_columns(
            list_files(self.spark, self.path(name), folder_names), self.path(name)
        )
        folder_hashes = (
            schemas_df.selectExpr("substring_index(file, '/', 1)", "xxhash64(found)")
            .distinct()
            .collect()
        )
        hash_by_file = {
            parse_partition_value(folder): schema_hash
            for folder, schema_hash in folder_hashes
        }
        groups = defaultdict(list)
        for source_file in source_files:
            groups[hash_by_file.get(source_file)].append(source_file)
        return list(groups.values())

    def note(self, name: str, key: str) -> dict:
        """Read job metadata from a hidden JSON file in the table's directory. It is deleted along with the table."""
        path = f"{self.path(name)}/_{key}.json"
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else {}

    def write_note(self, name: str, key: str, metadata: Mapping) -> None:
        self.files.write_text(
            f"{self.path(name)}/_{key}.json", json.dumps(metadata, sort_keys=True)
        )

    def months(
        self, name: str, source_files: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's non-null ``year_month`` partition values, optionally filtered by source file."""
        partitions = self._partitions(name, source_file=source_files).values()
        return sorted({partition["year_month"] for partition in partitions} - {None})

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_columns: Sequence[str] = (),
        is_arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a whole table and read it back. See ``replace_partitions`` for ``is_arranged``."""
        self._overwrite(name, df, partition_columns, "static", is_arranged)
        return self._scan(name, dict(df.dtypes), [self.path(name)])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows under a lock, since concurrent appends to one directory would share its temporary files."""
        with self._appending:
            self._writer(name, df).mode("append").save(self.path(name))

    def replace_folder(self, name: str, partition: str, df: DataFrame) -> None:
        """Overwrite one partition, such as ``page=home``. Different partitions can be written concurrently."""
        self._writer(name, df).mode("overwrite").save(f"{self.path(name)}/{partition}")

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Collection[str],
        preserved_months: Collection[str] = (),
        is_arranged: bool = False,
    ) -> None:
        """Overwrite the partitions where ``column`` is in ``values``, keeping all others and ``preserved_months``.

        The call is idempotent, even after an interruption. Set ``is_arranged`` if ``df`` is already partitioned
        and sorted in the table's order, to write it without a shuffle or a sort.
        """
        partition_columns = TABLES[name].partitions
        old_files = {
            path: self._any_name(path)
            for path, partition in self._partitions(name, **{column: values}).items()
            if partition.get("year_month") not in preserved_months
        }
        self._overwrite(name, df, partition_columns, "dynamic", is_arranged)

        # Dynamic overwrite skips partitions with no new rows, so truncate the stale ones explicitly,
        # e.g. a month whose late-arriving rows were removed from a corrected file.
        for path, old_file in old_files.items():
            if old_file and self.files.exists(f"{path}/{old_file}"):
                self._writer(name, df.drop(*partition_columns).limit(0)).mode(
                    "overwrite"
                ).save(path)

    def _holds(self, name: str, fmt: str) -> bool:
        """A single file called ``footfall.csv`` is a delivery, not a table."""
        path = f"{self.root}/{name}.{fmt}"
        return self.files.is_folder(path) if fmt == "csv" else self.files.exists(path)

    def _has_foreign_layout(self, name: str) -> bool:
        """Check whether another tool wrote the table, either unpartitioned or with different partition columns."""
        first_entry = self._any_name(self.path(name))
        return first_entry is not None and not first_entry.startswith(
            tuple(f"{column}=" for column in TABLES[name].partitions[:1])
        )

    def _month_folders(self, name: str, month_filter: MonthTest) -> list[str] | None:
        """Return the partition directory names matching ``month_filter``, or None to read the whole table."""
        entries = [
            entry for entry in self.files.names(self.path(name)) if not is_hidden(entry)
        ]
        if not all(entry.startswith("year_month=") for entry in entries):
            return None
        selected = [
            entry for entry in entries if month_filter(parse_partition_value(entry))
        ]
        return selected if selected != entries else None

    def _any_name(self, folder: str) -> str | None:
        return next(
            (name for name in self.files.names(folder) if not is_hidden(name)), None
        )

    def _paths(self, name: str, source_files: Collection[str] | None) -> list[str]:
        """Return the paths to scan for the given source files, pruning partitions to avoid listing the whole table."""
        if (
            source_files is None
            or "source_file" not in TABLES[name].partitions
            or self._has_foreign_layout(name)
        ):
            return [self.path(name)]
        return list(self._partitions(name, source_file=source_files))

    def _partitions(
        self, name: str, **wanted: Collection[str] | None
    ) -> dict[str, dict[str, str | None]]:
        """Map leaf partition paths to their partition values. Directories excluded by ``wanted`` are not listed."""
        partitions: dict[str, dict[str, str | None]] = {self.path(name): {}}
        for column in TABLES[name].partitions:
            allowed_values = None if wanted.get(column) is None else set(wanted[column])
            partitions = {
                f"{parent}/{child}": {**values, column: parse_partition_value(child)}
                for parent, values in partitions.items()
                for child in self.files.names(parent)
                if child.startswith(f"{column}=")
                and (
                    allowed_values is None
                    or parse_partition_value(child) in allowed_values
                )
            }
        return partitions

    def _scan(
        self, name: str, columns: Mapping[str, str], paths: Sequence[str]
    ) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], columns)
        reader = self.spark.read.format(self.format_of(name)).schema(to_ddl(columns))
        if self.format_of(name) == "csv":
            reader = reader.options(**_CSV_READ_OPTIONS)
        if list(paths) != [self.path(name)]:
            reader = reader.option("basePath", self.path(name))
        df = reader.load([literal_path(path) for path in paths])
        return (
            df if df.columns == list(columns) else df.selectExpr(*map(quoted, columns))
        )

    def _overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_columns: Sequence[str],
        mode: str,
        is_arranged: bool = False,
    ) -> None:
        if partition_columns and not is_arranged:
            df = rebalance_and_sort(
                df, partition_columns, TABLES[name].order if name in TABLES else ()
            )
        with unsorted_writes(df.sparkSession) if is_arranged else nullcontext():
            self._writer(name, df, partition_columns).mode("overwrite").save(
                self.path(name), partitionOverwriteMode=mode
            )

    def _writer(
        self, name: str, df: DataFrame, partition_columns: Sequence[str] = ()
    ) -> DataFrameWriter:
        writer = df.write.format(self.format_of(name)).partitionBy(*partition_columns)
        return (
            writer.options(**_CSV_WRITE_OPTIONS)
            if self.format_of(name) == "csv"
            else writer
        )


def rebalance_and_sort(
    df: DataFrame, partition_columns: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Shuffle each partition's rows to one task and sort them. Spark may split a skewed partition across tasks."""
    return df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *sort_columns
    )


def filter_by_source_files(
    df: DataFrame, source_files: Collection[str] | None
) -> DataFrame:
    """Return the rows from the given source files, or all rows if ``source_files`` is None."""
    return (
        df
        if source_files is None
        else df.filter(f"source_file IN ({string_literals(source_files) or 'NULL'})")
    )


def parse_partition_value(folder_name: str) -> str | None:
    """Decode the value from a partition directory name, such as ``source_file=100%25.csv``."""
    value = unquote(folder_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value
