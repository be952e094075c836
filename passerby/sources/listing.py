"""File listings as DataFrames, so that the driver doesn't have to fetch metadata one file at a time."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from passerby.sources.files import FileEntry, HadoopFileSystem, is_hidden, literal_path


def list_files(
    spark: SparkSession,
    folder: str,
    names: Collection[str] | None = None,
    recursive: bool = True,
) -> DataFrame:
    """List the files Spark would read in ``folder``, optionally limited to ``names``, without opening them.

    Each row has the full ``path``, the ``file`` path relative to the folder, the ``size`` and the ``modified`` time in
    epoch milliseconds. Hidden and empty files are excluded.
    """
    root = HadoopFileSystem(spark).qualified(folder)
    paths = [root] if names is None else [f"{root}/{name}" for name in names]
    files_df = spark.read.option("recursiveFileLookup", recursive).load(
        list(map(literal_path, paths)), "binaryFile"
    )
    return files_df.selectExpr(
        "path",
        f"substr(path, {len(root) + 2}) AS file",
        "length AS size",
        "unix_millis(modificationTime) AS modified",
    )


def listing_fingerprint() -> Column:
    """Return an aggregate over ``list_files`` that changes when a file is added, removed, resized or touched."""
    return expr(
        "concat(count(*), '-', hex(bit_xor(xxhash64(path, size, modified)))) AS version"
    )


def compute_folder_versions(files_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute a ``version`` fingerprint of a file listing, grouped by ``group_cols`` and top-level entry ``name``."""
    return files_df.groupBy(
        *group_cols, substring_index("file", "/", 1).alias("name")
    ).agg(listing_fingerprint())


def describe_files(
    spark: SparkSession, folder: str, include_names: Collection[str] | None = None
) -> list[FileEntry]:
    """Return metadata for the files in ``folder``, sorted by name and optionally limited to ``include_names``.

    Sub-folders are excluded. Spark fetches the metadata in bulk; only the hidden and empty files it skips are looked
    up individually.
    """
    fs = HadoopFileSystem(spark)
    names = set(fs.names(folder))
    if include_names is not None:
        names &= set(include_names)
    entries = []
    if visible_names := [name for name in names if not is_hidden(name)]:
        entries = [
            FileEntry(
                row.file,
                row.path,
                False,
                datetime.fromtimestamp(row.modified / 1000, UTC),
                row.size,
            )
            for row in list_files(
                spark,
                folder,
                None if include_names is None else visible_names,
                recursive=False,
            ).collect()
            if row.file in names
        ]
    entries += [
        fs.entry(f"{folder}/{name}")
        for name in names - {entry.name for entry in entries}
    ]
    return sorted(
        (entry for entry in entries if not entry.is_folder),
        key=lambda entry: entry.name,
    )
