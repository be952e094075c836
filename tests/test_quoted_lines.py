"""Tests for CSV deliveries with multiline quoted fields. All names and malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from passerby.operators import csv_records
from passerby.plans import feeds
from passerby.sources.feeds import AFFINITY, FOOTFALL
from passerby.sources.inbox import BYTE_ORDER_MARK, FolderInbox
from tests.builders import affinity, footfall, write_csv
from tests.compare import assert_same_rows


def test_quoted_line_breaks_are_preserved_only_in_multiline_mode(spark, tmp_path):
    names = ["Main\nStreet", 'The "Quay",\r\nWest', "\n\nGap\n", "Old\rRoad", "Plain"]
    write_csv(
        tmp_path / "brand_affinity" / "brand_affinity.csv",
        AFFINITY,
        [affinity(display_name=n) for n in names],
    )

    multiline_df = feeds.load_affinity_csv(spark, str(tmp_path), multiline=True)

    assert_same_rows(
        multiline_df.select("display_name", "brand_affinity_index"),
        [(name, 100.0) for name in names],
    )
    assert feeds.load_affinity_csv(spark, str(tmp_path)).count() > len(names)


def make_random_csv(rng: random.Random, line_ending: str, num_records: int) -> str:
    multi_split_field = '"' + "long{0}" * 90 + '"'
    fields = [
        "",
        "x",
        '55" screen',
        '""',
        '"a,b"',
        '"{0}"',
        '"a{0}""b"",{0}{0}c"',
        '"{0}"""',
        multi_split_field,
    ]
    lines = (
        ",".join(rng.choices(fields, [9] * 8 + [1], k=3)).format(line_ending)
        for _ in range(num_records)
    )
    return f"{BYTE_ORDER_MARK}A,B,C" + "".join(
        f"{line_ending}{i},{line}" for i, line in enumerate(lines)
    )


def test_records_match_sequential_reader_regardless_of_split_boundaries(
    spark, tmp_path
):
    rng = random.Random(0)
    files = {
        f"footfall_{i}.csv": make_random_csv(rng, ending, 120)
        for i, ending in enumerate(["\n", "\r\n", "\r"])
    }
    files["footfall_empty.csv"] = "A,B,C\n"
    for name, content in files.items():
        (tmp_path / name).write_text(content, encoding="utf-8", newline="")
    inbox = FolderInbox.of_feed(spark, FOOTFALL, str(tmp_path), multiline=True)
    deliveries = inbox.deliveries(FOOTFALL)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        records = sorted(inbox.lines(deliveries).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    for name, content in files.items():
        parsed = [
            list(csv.reader(io.StringIO(row.line, newline="")))
            for row in records
            if row.source_file == name
        ]
        assert (
            parsed
            == [[fields] for fields in csv.reader(io.StringIO(content, newline=""))][1:]
        )


@pytest.mark.parametrize("multiline", [False, True])
def test_comma_in_quoted_header_does_not_shift_columns(spark, tmp_path, multiline):
    columns = ['notes, "misc", other', *FOOTFALL.columns]
    write_csv(
        tmp_path / "footfall" / "footfall.csv", FOOTFALL, [footfall(users=7)], columns
    )
    loaded_df = feeds.load_footfall_csv(spark, str(tmp_path), multiline=multiline)
    assert_same_rows(loaded_df.select("code", "number_of_users"), [("10001", 7)])


@pytest.mark.parametrize(
    ("field", "shuffled"),
    [('"Main\nHigh\nStreet"', 4), ("Plain", csv_records.MAX_RECORD_LINES + 1)],
)
def test_shuffles_only_lines_at_split_boundaries(
    spark, tmp_path, monkeypatch, field, shuffled
):
    records = [f"{i},{field},x" for i in range(25_000)]
    (tmp_path / "footfall.csv").write_text("\n".join(["A,B,C", *records]))
    inbox = FolderInbox.of_feed(spark, FOOTFALL, str(tmp_path), multiline=True)
    shuffled_counts = []
    original_join = csv_records._join_across_splits

    def count_and_join(lines, separator):
        shuffled_counts.append(lines.count())
        return original_join(lines, separator)

    monkeypatch.setattr(csv_records, "_join_across_splits", count_and_join)
    assert [
        row.line for row in sorted(inbox.lines(inbox.deliveries(FOOTFALL)).collect())
    ] == records
    assert shuffled_counts == [shuffled]


def test_max_record_lines_limit_is_inclusive(spark, tmp_path):
    def read_record_line_counts(num_lines: int) -> list[int]:
        (tmp_path / "footfall.csv").write_text(
            'A,B\n1,"x"\n2,"' + "\n" * (num_lines - 1) + 'y"\n3,z\n'
        )
        inbox = FolderInbox.of_feed(spark, FOOTFALL, str(tmp_path), multiline=True)
        return [
            row.line.count("\n") + 1
            for row in sorted(inbox.lines(inbox.deliveries(FOOTFALL)).collect())
        ]

    assert read_record_line_counts(csv_records.MAX_RECORD_LINES) == [
        1,
        csv_records.MAX_RECORD_LINES,
        1,
    ]
    with pytest.raises(Exception, match="never ends in footfall.csv"):
        read_record_line_counts(csv_records.MAX_RECORD_LINES + 1)
