"""A per-file schema index for a Parquet table, so that files with conflicting types can be read separately.

Footers are read on the executors. A job that writes the table may persist the results in the table's folder. Readers
then open only new or modified files, detected by size and modification time. If there are none, no Python runs in
their tasks.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace, substring_index, when

from passerby.runtime import get_shuffle_partitions
from passerby.sources.files import HadoopFileSystem, literal_path
from passerby.sources.listing import list_files
from passerby.sources.peeks import parquet_columns
from passerby.sources.tables import create_local_df

_FILE_KEY_COLUMNS = ["file", "size", "modified"]
_INDEX_SCHEMA = "file string, size bigint, modified bigint, columns string"
_FILE_SCHEMA_COLUMNS = {"columns": "string", "folders": "array<string>"}
# The partition key of each folder in a file's relative path, or '' for a non-partition folder.
_PARTITION_KEYS_EXPR = "transform(regexp_extract_all(file, '([^/]*)/'), folder -> regexp_extract(folder, '^([^=]*)='))"


class Layout(NamedTuple):
    """A group of files with compatible schemas. Files may lack some columns, but no column has conflicting types.

    Attributes:
        columns: the stored type of each column, or None if unsupported, keyed by lower-case name.
        folders: the partition key at each folder level, or '' for a non-partition folder.
        paths: the paths to read. A partition folder containing only this layout is listed in place of its files.
    """

    columns: dict[str, str | None]
    folders: list[str]
    paths: list[str]

    def admits(self, other: "Layout") -> bool:
        types_match = all(
            self.columns.get(name, dtype) == dtype
            for name, dtype in other.columns.items()
        )
        return types_match and self.folders == other.folders


class LayoutIndex:
    """Index the layouts of the Parquet files in a folder, optionally limited to ``names``. Hidden files are skipped."""

    def __init__(
        self, spark: SparkSession, folder: str, names: Sequence[str] | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._names = names
        self._files = HadoopFileSystem(spark)
        self._stored = f"{folder}/_index/layouts"

    def files(self) -> DataFrame:
        """Return each file's ``path``, ``folders`` and ``columns``. ``columns`` is null if the footer is unreadable."""
        return self._completed(self._indexed())

    def store(self) -> None:
        """Add unindexed files to the persisted index. It is append-only, so concurrent reads are safe."""
        if self._files.is_folder(self._folder):
            new_entries_df = (
                self._opened(self._indexed())
                .filter("columns IS NOT NULL")
                .select(*_FILE_KEY_COLUMNS, "columns")
            )
            new_entries_df.hint("rebalance").write.mode("append").json(
                self._stored, compression="gzip"
            )

    def layouts(self, expected: Mapping[str, str]) -> list[Layout]:
        """Return the groups of files that must be read separately, starting with that of the most common schema.

        A file with an unreadable footer is assumed to have the ``expected`` types, so only reports that need it fail.
        Files are listed individually only if a folder mixes layouts or the folders are not consistently partitioned.
        """
        if self._names is not None and not self._names:
            return []
        files_df = self._indexed()
        schemas = (
            _collect_distinct_schemas(files_df)
            if self._files.exists(self._stored)
            else None
        )
        if schemas is None or any(schema.columns is None for schema in schemas):
            files_df = self._completed(files_df)
            schemas = _collect_distinct_schemas(files_df)
        layouts, layout_ids = _merge_schemas(schemas, expected)

        is_partitioned = all(
            layout.folders == layouts[0].folders and "" not in layout.folders
            for layout in layouts
        )
        if is_partitioned and len(layouts) <= 1:
            root_paths = (
                [self._folder]
                if self._names is None
                else [f"{self._folder}/{name}" for name in self._names]
            )
            return [layout._replace(paths=root_paths) for layout in layouts]

        rows = [
            (schema.columns or "", schema.folders, layout_id)
            for schema, layout_id in zip(schemas, layout_ids, strict=True)
        ]
        files_df = files_df.fillna("", "columns").join(
            create_local_df(
                self._spark, rows, _FILE_SCHEMA_COLUMNS | {"layout": "int"}
            ),
            list(_FILE_SCHEMA_COLUMNS),
        )
        paths_df = files_df.select(
            "layout", _widest_uniform_path() if is_partitioned else "file"
        )
        for layout_id, path in sorted(paths_df.distinct().collect()):
            layouts[layout_id].paths.append(f"{self._folder}/{path}")
        return layouts

    def _indexed(self) -> DataFrame:
        """List all files without opening them, with ``columns`` from the persisted index where available."""
        files_df = list_files(self._spark, self._folder, self._names).withColumn(
            "folders", expr(_PARTITION_KEYS_EXPR)
        )
        if not self._files.exists(self._stored):
            return files_df.withColumn("columns", lit(None).cast("string"))
        return files_df.join(
            self._spark.read.schema(_INDEX_SCHEMA).json(literal_path(self._stored)),
            _FILE_KEY_COLUMNS,
            "left",
        )

    def _opened(self, files_df: DataFrame) -> DataFrame:
        unindexed_df = (
            files_df.filter("columns IS NULL")
            .drop("columns")
            .coalesce(get_shuffle_partitions(self._spark))
        )
        return (
            parquet_columns(unindexed_df, self._folder)
            .withColumnRenamed("found", "columns")
            .drop("fault")
        )

    def _completed(self, files_df: DataFrame) -> DataFrame:
        resolved_df = files_df.filter("columns IS NOT NULL").unionByName(
            self._opened(files_df)
        )
        return resolved_df.select("path", "file", "folders", "columns")


def _collect_distinct_schemas(files_df: DataFrame) -> list[Row]:
    """Collect the distinct (``columns``, ``folders``) pairs, most common first."""
    schemas = files_df.groupBy(*_FILE_SCHEMA_COLUMNS).count().collect()
    return sorted(
        schemas,
        key=lambda schema: (-schema["count"], schema.columns or "", schema.folders),
    )


def _merge_schemas(
    schemas: Sequence[Row], expected: Mapping[str, str]
) -> tuple[list[Layout], list[int]]:
    """Merge each schema into the first compatible layout.

    Returns the layouts, with no paths yet, and the layout index of each schema.
    """
    layouts, layout_ids = [], []
    for schema in schemas:
        stored_types = json.loads(schema.columns) if schema.columns else expected
        candidate = Layout(
            {name.lower(): stored_types[name] for name in stored_types},
            schema.folders,
            [],
        )
        layout_ids.append(
            next(
                (
                    layout_id
                    for layout_id, layout in enumerate(layouts)
                    if layout.admits(candidate)
                ),
                len(layouts),
            )
        )
        if layout_ids[-1] == len(layouts):
            layouts.append(candidate)
        layouts[layout_ids[-1]].columns.update(candidate.columns)
    return layouts, layout_ids


def _widest_uniform_path() -> Column:
    """Return the first path with a single ``layout`` among a file's top-level folder, its parent and the file itself."""
    top_folder = substring_index("file", "/", 1)
    parent_folder = regexp_replace("file", "/[^/]*\\z", "")

    def has_single_layout(*folders: Column) -> Column:
        window = Window.partitionBy(*folders)
        return F.min("layout").over(window) == F.max("layout").over(window)

    return (
        when(has_single_layout(top_folder), top_folder)
        .when(has_single_layout(top_folder, parent_folder), parent_folder)
        .otherwise(col("file"))
    )
