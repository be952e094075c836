"""Read CSV headers and Parquet footers from many files on the executors.

Spark's readers can't return either per file, so tasks open the files with Arrow. On a file system that only Spark
can access, its readers scan the files and extract the same bytes. An unreadable file gets an error message in
``fault`` instead of failing the job.
"""

import json
import re
import sys
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType, copy_files
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from passerby.functions.sql import string_literals
from passerby.sources.files import FILE_PATH_EXPR, HadoopFileSystem, literal_path

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 1 << 18

_GZIP_MAGIC = b"\x1f\x8b"
_FIRST_LINE = re.compile(rb"[^\r\n]*(?:\r\n?|\n)?")
# Spark types for Parquet's unannotated physical types and non-parameterized logical types.
_PHYSICAL_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp_ntz",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "binary",
}
_LOGICAL_TYPES = {
    "String": "string",
    "Enum": "string",
    "JSON": "string",
    "Date": "date",
}
# pandas stores dates as nanosecond timestamps, which have no Spark equivalent.
NANOSECOND_TIMESTAMP_TYPE = "timestamp_ns"


def read_first_lines(files: DataFrame, folder: str, gzipped: bool = False) -> DataFrame:
    """For each ``path`` in ``folder``, add its first line (with line ending) as ``found``, or an error as ``fault``."""
    return _read_file_excerpts(
        files,
        folder,
        lambda file: first_line(file.read(HEADER_BYTES), gzipped),
        _extract_headers,
    )


def parquet_columns(files: DataFrame, folder: str) -> DataFrame:
    """For each ``path`` in ``folder``, add its column types in JSON as ``found``, or an error as ``fault``.

    Types come from the Parquet schema itself. Writer-specific schema metadata may be stale and is ignored. Non-scalar
    columns, such as lists, have a null type.
    """
    return _read_file_excerpts(files, folder, _stored_columns, _extract_footers)


def first_line(head: bytes, gzipped: bool = False) -> str:
    """Return the first line from the leading bytes of a UTF-8 file, keeping the line ending and stripping any BOM.

    If ``gzipped``, the bytes are decompressed first, unless Spark's reader has already done so.
    """
    if gzipped and head.startswith(_GZIP_MAGIC):
        try:
            head = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
                head, HEADER_BYTES
            )
        except zlib.error as error:
            raise OSError(str(error)) from error
    return _FIRST_LINE.match(head)[0].decode("utf-8-sig", errors="replace")


def copy_file_to_folder(spark: SparkSession, path: str, folder: str, name: str) -> None:
    """Copy a file into an existing folder on an executor, or in the driver's JVM if Arrow can't access both paths."""
    fs = HadoopFileSystem(spark)
    (source_fs, source_path), (target_fs, target_folder) = (
        arrow_store(fs.qualified(location)) for location in (path, folder)
    )
    if source_fs is None or target_fs is None:
        fs.copy(path, f"{folder}/{name}")
    else:
        copy = partial(
            copy_files, source_path, f"{target_folder}/{name}", source_fs, target_fs
        )
        spark.range(1, numPartitions=1).foreach(lambda _: copy())


def _read_file_excerpts(
    files: DataFrame,
    folder: str,
    read_fn: Callable[[pa.NativeFile], str],
    extract_fn: Callable[[Callable[..., DataFrame]], DataFrame],
) -> DataFrame:
    root = HadoopFileSystem(files.sparkSession).qualified(folder)
    arrow_fs, base_path = arrow_store(root)
    schema = files.selectExpr(
        "*", "string(NULL) AS found", "string(NULL) AS fault"
    ).schema
    if arrow_fs is None:
        excerpts_df = extract_fn(partial(_scan, files, folder))
        files = files.join(excerpts_df, "path", "left").select(
            *files.columns, "excerpt"
        )

    def try_read(file: dict) -> tuple[str | None, str | None]:
        try:
            if arrow_fs is None:
                return (
                    (read_fn(pa.BufferReader(file["excerpt"])), None)
                    if file["excerpt"]
                    else (None, "unreadable file")
                )
            with arrow_fs.open_input_file(
                base_path + file["path"].removeprefix(root)
            ) as input_file:
                return read_fn(input_file), None
        except (OSError, pa.ArrowException) as error:
            return None, str(error).partition("\n")[0] or repr(error)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result_arrays = (
                pa.array(column, pa.string())
                for column in zip(*map(try_read, batch.to_pylist()))
            )
            yield pa.record_batch(
                [*batch.select(schema.names[:-2]).columns, *result_arrays],
                names=schema.names,
            )

    return files.mapInArrow(process_batches, schema)


def arrow_store(root: str) -> tuple[FileSystem | None, str]:
    """Resolve ``root`` to an Arrow file system and path. The file system is None if Arrow can't find ``root``."""
    try:
        arrow_fs, base_path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", root), safe="/:@")
        )
        return (
            None
            if arrow_fs.get_file_info(base_path).type == FileType.NotFound
            else arrow_fs
        ), base_path
    except (OSError, ImportError, ValueError, pa.ArrowException):
        return None, root


def _scan(files: DataFrame, folder: str, source: str, **options: str) -> DataFrame:
    """Read only the given files from a folder. Corrupt or missing files yield no rows."""
    reader = files.sparkSession.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    paths = string_literals(row.path for row in files.select("path").collect())
    return reader.load(literal_path(folder), source, **options).where(
        f"{FILE_PATH_EXPR} IN ({paths or 'NULL'})"
    )


def _extract_headers(scan: Callable[..., DataFrame]) -> DataFrame:
    lines_df = scan("text", lineSep="\n").where("_metadata.file_block_start = 0")
    numbered_df = lines_df.selectExpr(
        f"{FILE_PATH_EXPR} AS path", "value", "monotonically_increasing_id() AS number"
    )
    return numbered_df.groupBy("path").agg(
        expr(f"binary(min_by(left(value, {HEADER_BYTES}), number)) AS excerpt")
    )


def _extract_footers(scan: Callable[..., DataFrame]) -> DataFrame:
    """Extract each Parquet file's tail: the footer, its 4-byte little-endian length and the 4 magic bytes."""
    length_expr = f"conv(hex(concat({', '.join(f'substr(content, -{offset}, 1)' for offset in range(5, 9))})), 16, 10)"
    footer_expr = (
        f"substr(content, -int(least(bigint({length_expr}) + 8, length(content))))"
    )
    return scan("binaryFile").selectExpr("path", f"{footer_expr} AS excerpt")


def _stored_columns(file: pa.NativeFile) -> str:
    schema = pq.read_metadata(file).schema
    leaf_columns = [schema.column(index) for index in range(len(schema))]
    flat_columns = (column for column in leaf_columns if column.path == column.name)
    flat_types = {
        column.name: None if column.max_repetition_level else _to_spark_type(column)
        for column in flat_columns
    }
    nested_types = dict.fromkeys(
        column.path.partition(".")[0]
        for column in leaf_columns
        if column.path != column.name
    )
    return json.dumps(nested_types | flat_types, sort_keys=True)


def _to_spark_type(column: pq.ColumnSchema) -> str | None:
    match json.loads(column.logical_type.to_json()):
        case {"Type": "Int", "isSigned": False, "bitWidth": bits}:
            return {32: "bigint", 64: "decimal(20,0)"}.get(bits, "int")
        case {"Type": "None" | "Int"}:
            return _PHYSICAL_TYPES.get(column.physical_type)
        case {"Type": "Decimal", "precision": precision, "scale": scale}:
            return f"decimal({precision},{scale})"
        case {"Type": "Timestamp", "timeUnit": unit}:
            return (
                NANOSECOND_TIMESTAMP_TYPE if unit == "nanoseconds" else "timestamp_ntz"
            )
        case {"Type": name}:
            return _LOGICAL_TYPES.get(name)
