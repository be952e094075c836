"""Convert ARC captures to WARC (ISO 28500) and read WARC files.

ARC has no record identifiers, types or digests. They are derived from each capture's content and source location,
so the conversion is deterministic.
"""

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lpad,
    regexp_replace,
    sha1,
    translate,
    when,
)

from passerby.llm.archive_files import (
    CORRUPT_FILE_ERRORS,
    MAX_FILE_BYTES,
    read_block,
    read_records,
    split_http_response,
    write_records,
)
from passerby.llm.frames import let_bind, join_summary, row_count
from passerby.llm.scratch import ScratchDir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The URL namespace for name-based UUIDs (RFC 4122) and the Base32 alphabet (RFC 4648).
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_BY_COLUMN, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def convert_to_warc(
    captures: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write ``read_arc`` rows as records in ``.warc.gz`` files of up to ``file_bytes`` in a new ``output_dir``.

    HTTP captures become *response* records and all others *resource* records. Untruncated HTTP captures with payloads
    of at least ``min_revisit_bytes`` are deduplicated by payload: the first by ``precedence`` (default: the date) keeps
    its payload and the rest become *revisit* records that refer to it. Ties go to the smaller record id, and duplicate
    rows are written once per occurrence. A missing date defaults to the Unix epoch. Rows with a null payload only
    report a problem and are skipped. Other columns are ignored, and empty input produces a directory with no records.

    The input is scanned twice, first to compute digests, so that the aggregation handles digests instead of payloads.
    """
    rank = (col("date") if precedence is None else precedence).alias("rank")
    passthrough_cols = ("url", "ip_address", "content_type", "http_headers", "payload")
    valid_df = captures.filter("payload IS NOT NULL").withColumn(
        "http_headers", coalesce("http_headers", lit(b""))
    )
    record_key = concat_ws(
        " ", "file", "offset", "date", "url", sha1(concat("http_headers", "payload"))
    )
    records_df = valid_df.select(
        *passthrough_cols,
        rank,
        _make_record_id(record_key).alias("record_id"),
        coalesce("date", lit(UNKNOWN_DATE)).alias("date"),
        col("problem").eqNullSafe("truncated").alias("is_truncated"),
    )
    with ScratchDir(captures.sparkSession) as scratch:
        revisits_df = scratch.store(
            _find_revisits(records_df, min_revisit_bytes, scratch)
        )
        write_records(
            _serialise_records(records_df.join(revisits_df, "record_id", "left")),
            output_dir,
            "warc",
            file_bytes=file_bytes,
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir`` into one row per record.

    ``headers`` holds every header, keyed by lower-case name. Parsing of a corrupt file stops with a row whose
    ``problem`` column describes the error.
    """
    return read_records(spark, input_dir, "warc", parse_warc, _SCHEMA)


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Parse one WARC file, yielding a row per record."""
    try:
        for line in filter(bytes.strip, iter(stream.readline, b"")):
            headers = (
                dict(_parse_header_fields(stream)) if line.startswith(b"WARC/") else {}
            )
            if not headers.get("content-length", "").isdecimal():
                yield {"problem": "malformed header"}
                return
            block = read_block(stream, int(headers["content-length"]))
            is_http = headers.get("content-type", "").startswith("application/http")
            yield {
                **{
                    column: headers.get(name)
                    for column, name in _HEADER_BY_COLUMN.items()
                },
                **dict(
                    zip(
                        ("http_headers", "payload"),
                        split_http_response(block) if is_http else (b"", block),
                    )
                ),
                "headers": headers,
                "problem": (
                    "truncated" if len(block) < int(headers["content-length"]) else None
                ),
            }
    except CORRUPT_FILE_ERRORS:
        yield {"problem": "unreadable"}


def _parse_header_fields(stream: BinaryIO) -> Iterator[tuple[str, str]]:
    """Yield (name, value) pairs up to the blank line. A folded header is yielded again for each continuation line."""
    name, value = "", ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            value += " " + line.strip()
        else:
            name, _, value = line.partition(":")
        yield name.lower(), value.strip()


def _find_revisits(
    records_df: DataFrame, min_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ``record_id`` of each capture with a duplicate payload, along with the ``original`` capture."""
    eligible_df = records_df.filter(
        f"length(http_headers) > 0 AND length(payload) >= {min_bytes} AND NOT is_truncated"
    )
    capture_expr = "struct(rank IS NULL, rank, record_id, url, date) AS capture"
    digests_df = scratch.store(
        eligible_df.selectExpr("unhex(sha2(payload, 256)) AS digest", capture_expr)
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(row_count(), F.min("capture").alias("original"))
        .filter("n_rows > 1")
    )
    duplicates_df = join_summary(
        digests_df, scratch.store(originals_df), "digest"
    ).filter("capture.record_id <> original.record_id")
    return duplicates_df.select("capture.record_id", "original").distinct()


def _serialise_records(records_df: DataFrame) -> DataFrame:
    is_http = length("http_headers") > 0
    is_revisit = col("original").isNotNull()
    block = when(is_revisit, col("http_headers")).otherwise(
        concat("http_headers", "payload")
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit")
        .when(is_http, "response")
        .otherwise("resource"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": _escape_uri(col("url")),
        "WARC-IP-Address": col("ip_address"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": _escape_uri(col("original.url")),
        "WARC-Refers-To-Date": col("original.date"),
        "WARC-Truncated": when(col("is_truncated"), "unspecified"),
        "WARC-Payload-Digest": _sha1_base32_digest(col("payload")),
        "WARC-Block-Digest": _sha1_base32_digest(col("block")),
        "Content-Type": when(is_http, "application/http; msgtype=response").otherwise(
            col("content_type")
        ),
        "Content-Length": length("block").cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    blank_line = lit(b"\r\n\r\n")
    return records_df.withColumn("block", block).select(
        concat(header, blank_line, "block", blank_line)
    )


def _escape_uri(url: Column) -> Column:
    return regexp_replace(url, r"\s", "%20")


def _make_record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` as a URN."""

    def format_urn(hex_digest: Column) -> Column:
        variant = translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        groups = [
            hex_digest.substr(*span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *groups[:3], variant, *groups[3:]
        )

    return let_bind(sha1(concat(lit(_URL_NAMESPACE), name.cast("binary"))), format_urn)


def _sha1_base32_digest(content: Column) -> Column:
    """Return the Base32-encoded SHA-1, as archive tools write it. Every ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(
            concat(*chunks), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET
        )

    return concat(lit("sha1:"), let_bind(sha1(content), hex_to_base32))
