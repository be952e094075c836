"""Reader for ARC, the web archive format that preceded WARC.

Each record is a header line of space-separated fields, ending in the content length, followed by that many bytes.
A file starts with a ``filedesc://`` record whose first token is the version, which determines the fields of the
subsequent headers.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from passerby.llm.archive_files import (
    CORRUPT_FILE_ERRORS,
    read_block,
    read_records,
    split_http_response,
)

# Old crawlers left spaces in URLs and content types, so the patterns anchor on the date and the end of the line.
_COMMON_FIELDS_PATTERN = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>\S*) (?P<date>\d{12,17}) (?P<content_type>.*?) ?"
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ "
)
_LENGTH_PATTERN = r"(?<= )(?P<length>\d{1,18})"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN, re.ASCII),
    2: re.compile(
        _COMMON_FIELDS_PATTERN + "(?<= )" + _V2_FIELDS_PATTERN + _LENGTH_PATTERN,
        re.ASCII,
    ),
}
_MAX_LINE_BYTES = 1 << 20

_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "version": pa.int32(),
        **dict.fromkeys(("url", "ip_address", "date", "content_type"), pa.string()),
        **dict.fromkeys(("result_code", "checksum", "location"), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.arc`` and ``.arc.gz`` files under ``folder`` into a DataFrame with one row per capture.

    ``offset`` is in uncompressed bytes, ``date`` is ISO 8601 in UTC, and version 2 fields are null for version 1
    records. Corrupt input never fails the job and is reported in ``problem`` instead:

    - ``truncated``: the capture keeps the bytes that were read.
    - ``invalid date``: the capture has a null date.
    - ``malformed header``: a row without content. Parsing resumes at the next valid header.
    - ``unreadable``: a row without content, for corrupt compressed data. The rest of the file is skipped.
    - ``hidden name``: a row without content. The file must be renamed before it can be read.
    """
    return read_records(spark, folder, "arc", parse_arc, _SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one file, which may contain several concatenated archives of either version."""
    version, offset, is_resyncing = 1, 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            record_offset, offset = offset, offset + len(line)
            text = line.decode(errors="replace").rstrip("\r\n ")
            is_file_header = text.startswith("filedesc:")
            header = _HEADER_PATTERNS[1 if is_file_header else version].fullmatch(text)
            if not header:
                if text and not is_resyncing:
                    is_resyncing = True
                    yield {
                        "offset": record_offset,
                        "version": version,
                        "problem": "malformed header",
                    }
                continue
            block = read_block(stream, int(header["length"]))
            offset, is_resyncing = offset + len(block), False
            if is_file_header:
                version = 2 if block.startswith(b"2 ") else 1
            else:
                yield {
                    "offset": record_offset,
                    "version": version,
                    **_parse_capture(header, block),
                }
    except CORRUPT_FILE_ERRORS:
        yield {"offset": offset, "version": version, "problem": "unreadable"}


def _parse_capture(header: re.Match, block: bytes) -> dict:
    fields = {
        name: None if value in ("", "-") else value
        for name, value in header.groupdict().items()
    }
    fields["http_headers"], fields["payload"] = split_http_response(block)
    timestamp = header["date"].ljust(14, "0")
    try:
        fields["date"] = (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}").isoformat()
            + "Z"
        )
    except ValueError:
        fields |= {"date": None, "problem": "invalid date"}
    if len(block) < int(header["length"]):
        fields["problem"] = "truncated"
    return fields
