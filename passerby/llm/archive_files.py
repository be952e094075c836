"""Read and write web archive files with Spark, on any file system that Spark supports."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from passerby.sources.files import HadoopFileSystem, is_hidden, literal_path
from passerby.sources.peeks import arrow_store

# Exceptions raised when reading a truncated or corrupt compressed file.
CORRUPT_FILE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
# File size recommended by the WARC standard.
MAX_FILE_BYTES = 10**9

_BATCH_BYTES = 4 << 20
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)


def read_records(
    spark: SparkSession,
    folder: str,
    extension: str,
    parse: Callable[[BinaryIO], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Recursively read plain or gzipped files under ``folder`` with ``parse``, matching ``extension`` in any case.

    The ``file`` column is the path relative to the folder. Spark can't open a file if any path component starts with a
    dot or an underscore, so each such file is reported as one row with ``problem`` set to *hidden name*.

    Spark assigns files to tasks by size. Each task streams its files through Arrow's file system, buffering a few
    megabytes at a time. On a store that only Spark can access, each file is loaded whole, which Spark limits to 2 GB.
    """
    suffixes = f".{extension}", f".{extension}.gz"
    suffix_globs = (
        "".join(f"[{char}{char.upper()}]" for char in suffix) for suffix in suffixes
    )
    options = {
        "pathGlobFilter": f"*{{{','.join(suffix_globs)}}}",
        "recursiveFileLookup": "true",
    }
    files_df = (
        spark.read.format("binaryFile").options(**options).load(literal_path(folder))
    )
    schema = schema.insert(0, pa.field("file", pa.string()))
    root = f"{HadoopFileSystem(spark).qualified(folder)}/"
    hidden_rows = [
        {"file": path, "problem": "hidden name"}
        for path in _find_hidden_archives(HadoopFileSystem(spark), root, suffixes)
    ]
    arrow_fs, base_path = arrow_store(root.rstrip("/"))

    def open_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.NativeFile]]:
        for batch in batches:
            for row_index, file in enumerate(
                path.removeprefix(root) for path in batch["path"].to_pylist()
            ):
                if arrow_fs is None:
                    yield file, pa.BufferReader(batch["content"][row_index].as_buffer())
                else:
                    yield file, arrow_fs.open_input_stream(
                        f"{base_path}/{file}", compression=None
                    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, source in open_files(batches):
            with io.BufferedReader(source, _BATCH_BYTES) as stream:
                rows, size = [], 0
                for row in parse(
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek(2)[:2] == b"\x1f\x8b"
                    else stream
                ):
                    rows.append({"file": file, **row})
                    size += 1024 + len(row.get("payload", b""))
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    input_columns = ["path", "content"] if arrow_fs is None else ["path"]
    records_df = files_df.select(input_columns).mapInArrow(
        parse_files, from_arrow_schema(schema)
    )
    return (
        records_df.union(
            spark.createDataFrame(pa.Table.from_pylist(hidden_rows, schema))
        )
        if hidden_rows
        else records_df
    )


def _find_hidden_archives(
    fs: HadoopFileSystem, root: str, suffixes: tuple[str, ...], prefix: str = ""
) -> Iterator[str]:
    for path in (prefix + name for name in fs.names(root + prefix)):
        if path.lower().endswith(suffixes):
            if any(map(is_hidden, path.split("/"))):
                yield path
        elif fs.is_folder(root + path):
            yield from _find_hidden_archives(fs, root, suffixes, f"{path}/")


def write_records(
    records: DataFrame,
    folder: str,
    extension: str,
    level: int = zlib.Z_BEST_SPEED,
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write a column of binary records to a new folder, compressing each record as a separate gzip member.

    A task rolls over to a new file before exceeding ``file_bytes``. The limit is enforced by counting chunks of members
    of up to 4 MiB, so a file can only exceed it if a single member is larger than a chunk.

    Writes go through Spark's text sink, so a failed task leaves no partial output. The sink appends a separator to
    each row. A gzip member under 16 MiB already ends in a zero byte, so that byte is used as the separator.
    """
    chunk_bytes = min(_BATCH_BYTES, file_bytes)

    def compress_to_trimmed_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(record.as_buffer(), level, wbits=31)
            for batch in batches
            for record in batch[0]
        )
        for chunk in _chunk_members(
            (
                member + _EMPTY_GZIP_MEMBER if member[-1] else member
                for member in members
            ),
            chunk_bytes,
        ):
            yield pa.record_batch({"run": pa.array([chunk[:-1]], pa.binary())})

    chunks_df = (
        records.toDF("record")
        .mapInArrow(compress_to_trimmed_chunks, "run binary")
        .select(col("run").cast("string"))
    )
    chunks_df.write.option("maxRecordsPerFile", file_bytes // chunk_bytes).text(
        folder, compression="none", lineSep="\0"
    )
    fs = HadoopFileSystem(records.sparkSession)
    for entry in fs.entries(folder):
        fs.rename(entry.path, f"{entry.path.removesuffix('.txt')}.{extension}.gz")


def _chunk_members(members: Iterable[bytes], size: int) -> Iterator[bytearray]:
    chunk = bytearray()
    for member in members:
        if chunk and len(chunk) + len(member) > size:
            yield chunk
            chunk = bytearray()
        chunk += member
    if chunk:
        yield chunk


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a bogus declared length can't cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the trailing blank line) and payload. Non-HTTP input is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    headers_end = (
        match.end() if (match := _END_OF_HEADERS.search(block)) else len(block)
    )
    return block[:headers_end], block[headers_end:]
