"""Tests for ARC parsing and WARC conversion. The archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import uuid
import zlib
from pathlib import Path

from passerby.llm import archive_files
from passerby.llm.arc import parse_arc, read_arc
from passerby.llm.warc import convert_to_warc, parse_warc, read_warc
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
ARC_V2_FIELDS = "text/html 302 0123abcd http://example.org/new 209 old.arc"


def make_arc_record(
    url: str, block: bytes, fields: str = "text/html", date: str = "19970203040506"
) -> bytes:
    return f"{url} 192.0.2.7 {date} {fields} {len(block)}\n".encode() + block + b"\n"


def archive(version: int, *records: bytes) -> list[bytes]:
    fields = "text/plain" if version == 1 else "text/plain 200 - - 0 old.arc"
    return [
        make_arc_record(
            "filedesc://old.arc", f"{version} 0 Test\nURL IP-address\n".encode(), fields
        ),
        *records,
    ]


def read_archive_members(directory: Path) -> list[bytes]:
    members = []
    for file in directory.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return [member for member in members if member]


def test_parses_headers_by_version_and_content_by_declared_length():
    embedded_record = make_arc_record("http://example.org/inner", b"not a record")
    v1_records = archive(
        1,
        make_arc_record(
            "http://example.org/a b 7",
            HTTP_HEADER + embedded_record,
            "text/html; charset=utf-8",
            "199702030405",
        ),
    )
    rows = list(
        parse_arc(
            io.BytesIO(
                b"".join(
                    v1_records
                    + archive(2, make_arc_record("dns:example.org", b"", ARC_V2_FIELDS))
                )
            )
        )
    )
    assert [
        (row["version"], row["url"], row["date"], row["content_type"], row["payload"])
        for row in rows
    ] == [
        (
            1,
            "http://example.org/a b 7",
            "1997-02-03T04:05:00Z",
            "text/html; charset=utf-8",
            embedded_record,
        ),
        (2, "dns:example.org", "1997-02-03T04:05:06Z", "text/html", b""),
    ]
    assert (
        rows[0]["offset"],
        rows[1]["result_code"],
        rows[1]["location"],
    ) == (len(v1_records[0]), "302", "http://example.org/new")


def test_reports_corrupt_records_and_parses_valid_ones():
    valid_record = make_arc_record("http://example.org/", HTTP_HEADER + b"fine")
    corrupt_archive = archive(
        1,
        b"junk\n\xff more\n",
        valid_record,
        make_arc_record("http://example.org/", b"x", date="19971301000000"),
        valid_record[:-3],
    )
    problems = [
        row.get("problem") for row in parse_arc(io.BytesIO(b"".join(corrupt_archive)))
    ]
    assert problems == ["malformed header", None, "invalid date", "truncated"]
    truncated_gzip = b"".join(
        map(gzip.compress, archive(1, valid_record, valid_record))
    )[:-30]
    assert [
        row.get("problem")
        for row in parse_arc(gzip.GzipFile(fileobj=io.BytesIO(truncated_gzip)))
    ] == [None, "unreadable"]
    assert [
        row["problem"]
        for row in parse_warc(io.BytesIO(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nab"))
    ] == ["truncated"]


def test_warc_record_has_standard_id_date_type_and_digests(spark, tmp_path):
    (tmp_path / "old.arc").write_bytes(
        b"".join(
            records := archive(
                1, make_arc_record("http://example.org/a b", HTTP_HEADER + b"\xff\0hi")
            )
        )
    )
    convert_to_warc(read_arc(spark, str(tmp_path)), str(tmp_path / "new"))
    content_hash = hashlib.sha1(HTTP_HEADER + b"\xff\0hi").hexdigest()
    uuid_name = f"old.arc {len(records[0])} 1997-02-03T04:05:06Z http://example.org/a b {content_hash}"
    payload_digest, block_digest = (
        base64.b32encode(hashlib.sha1(data).digest()).decode()
        for data in (b"\xff\0hi", HTTP_HEADER + b"\xff\0hi")
    )
    header_lines = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "WARC-Date: 1997-02-03T04:05:06Z",
        "WARC-Target-URI: http://example.org/a%20b",
        "WARC-IP-Address: 192.0.2.7",
        f"WARC-Payload-Digest: sha1:{payload_digest}",
        f"WARC-Block-Digest: sha1:{block_digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(HTTP_HEADER) + 4}",
    ]
    assert read_archive_members(tmp_path / "new") == [
        "\r\n".join(header_lines).encode()
        + b"\r\n\r\n"
        + HTTP_HEADER
        + b"\xff\0hi\r\n\r\n"
    ]


def test_round_trip_with_revisits_and_edge_case_captures(spark, tmp_path):
    payloads = {
        "late": b"p" * 1000,
        "small": b"s" * 999,
        "also-small": b"s" * 999,
        "empty": b"",
        "huge": b"h" * (17 << 20),
    }
    v1_records = archive(
        1,
        *(
            make_arc_record(f"http://example.org/{name}", HTTP_HEADER + payload)
            for name, payload in payloads.items()
        ),
        b"junk\n",
    )
    early_record = make_arc_record(
        "http://example.org/early",
        HTTP_HEADER + payloads["late"],
        ARC_V2_FIELDS,
        "19960101000000",
    )
    undated_record = make_arc_record(
        "ftp://example.org/undated", payloads["late"], ARC_V2_FIELDS, "00000000000000"
    )
    (tmp_path / "one.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, archive(2, early_record, undated_record)))
    )
    captures_df = with_conflicting_columns(
        read_arc(spark, str(tmp_path)), "record_id", "rank", "block", "original"
    )
    convert_to_warc(
        captures_df.union(captures_df.filter("url LIKE '%late'")), str(tmp_path / "new")
    )

    rows = read_warc(spark, str(tmp_path / "new")).collect()
    rows_by_name = {row.url.rpartition("/")[2]: row for row in rows}
    assert {
        name: (row.record_type, row.payload) for name, row in rows_by_name.items()
    } == {
        **{name: ("response", payload) for name, payload in payloads.items()},
        "early": ("response", payloads["late"]),
        "late": ("revisit", b""),
        "undated": ("resource", payloads["late"]),
    }
    assert (rows_by_name["late"].refers_to, rows_by_name["late"].payload_digest) == (
        rows_by_name["early"].record_id,
        rows_by_name["early"].payload_digest,
    )
    assert len(rows) == len(
        read_archive_members(tmp_path / "new")
    ) == 8 and rows_by_name["undated"].date.startswith("1970")


def store(directory: Path, payloads: dict[str, bytes]) -> str:
    for name, payload in payloads.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            b"".join(
                archive(
                    1, make_arc_record("http://example.org/", HTTP_HEADER + payload)
                )
            )
        )
    return str(directory)


def test_reads_visible_archives_and_reports_hidden_ones(spark, tmp_path):
    visible_files = ["U.ARC", "a/Mixed.Arc.GZ", "a/b/c.arc"]
    hidden_files = ["_h.arc", "a/b/.h.ARC", "a/_old/d/e.arc"]
    captures_df = read_arc(
        spark,
        store(
            tmp_path,
            dict.fromkeys(
                [*visible_files, *hidden_files, "notes.txt", "_SUCCESS"], b"x"
            ),
        ),
    )
    assert dict(captures_df.select("file", "problem").collect()) == dict.fromkeys(
        visible_files
    ) | dict.fromkeys(hidden_files, "hidden name")


def test_preserves_captures_differing_only_in_directory_or_payload(spark, tmp_path):
    first_dir = store(
        tmp_path / "one",
        {"a.arc": b"a" * 1000, "n1/c.arc": b"a" * 1000, "n2/c.arc": b"b" * 1000},
    )
    second_dir = store(tmp_path / "two", {"n1/c.arc": b"c" * 1000})
    captures_df = read_arc(spark, first_dir).union(read_arc(spark, second_dir))
    convert_to_warc(captures_df, str(tmp_path / "new"), precedence=captures_df.file)
    rows = read_warc(spark, str(tmp_path / "new")).collect()
    assert sorted(row.payload for row in rows) == [
        b"",
        b"a" * 1000,
        b"b" * 1000,
        b"c" * 1000,
    ]
    assert len({row.record_id for row in rows}) == 4


def test_output_files_respect_size_limit(spark, tmp_path):
    payloads = [random.Random(seed).randbytes(2000) for seed in range(40)]
    (tmp_path / "old.arc").write_bytes(
        b"".join(
            archive(
                1,
                *(
                    make_arc_record("http://a/", HTTP_HEADER + payload)
                    for payload in payloads
                ),
            )
        )
    )
    convert_to_warc(
        read_arc(spark, str(tmp_path)), str(tmp_path / "new"), file_bytes=10_000
    )
    assert (
        max(file.stat().st_size for file in (tmp_path / "new").glob("*.warc.gz"))
        <= 10_000
    )
    assert sorted(
        row.payload for row in read_warc(spark, str(tmp_path / "new")).collect()
    ) == sorted(payloads)


def test_streaming_oversized_archive_matches_in_memory_read(
    spark, tmp_path, monkeypatch
):
    directory = store(
        tmp_path / "100% a+b",
        {"n 1/c%20.arc": random.Random(1).randbytes(9 << 20), "d.arc": b"d"},
    )
    with monkeypatch.context() as patch:
        patch.setattr(archive_files, "arrow_store", lambda root: (None, root))
        in_memory_rows = sorted(read_arc(spark, directory).collect())

    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        assert (
            len(in_memory_rows) == 2
            and sorted(read_arc(spark, directory).collect()) == in_memory_rows
        )
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_empty_directory_returns_no_records(spark, tmp_path):
    convert_to_warc(read_arc(spark, str(tmp_path)), str(tmp_path / "new"))
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
