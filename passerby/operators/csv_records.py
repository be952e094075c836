"""Reassemble CSV lines into records when quoted fields may contain line breaks.

Spark's multi-line reader assigns each file to a single task, since a split can't know whether it starts inside quotes.
Here files are split as usual, and each line's ending quote state is computed for both possible starting states. The
two candidate parses of a split usually converge on a record boundary early, after which the task reading the split
assembles records as it streams. Only the lines before convergence, and those of an incomplete trailing record, are
shuffled. Their actual quote states are resolved by composing state transitions within each split, then across splits.

As in other CSV readers, a quote is only special at the start of a field, so ``55" screen`` needs no quoting.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lag,
    lit,
    max_by,
    raise_error,
    regexp_replace,
    when,
)

from passerby.runtime import materialise

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Longer records are treated as an unclosed quote and fail the file before they can exhaust a task's memory.
MAX_RECORD_LINES = 1_000
UNCLOSED_QUOTE = "UNCLOSED_QUOTE"

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
_FILE = ["source_file"]
_SPLIT = ["source_file", "split"]
_QUOTE_STATE_COLUMNS = ["from_outside", "from_inside"]
_FRAGMENT_SCHEMA = (
    "row_no bigint, source_file string, split bigint, line string, is_record boolean"
)
# Small row groups allow a single file to be parsed by many tasks in parallel.
_TEXT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def join_quoted_lines(lines: DataFrame, separator: str = "\n") -> DataFrame:
    """Return each file's records, excluding the header, as ``row_no``, ``source_file`` and ``line``.

    ``lines`` must hold every line of the files as scanned, delimited by ``separator``, with its ``split`` offset and a
    ``row_no`` that increases through the file. The input is read once and materialised to a compressed scratch table,
    since a second scan might use different split boundaries. Quoted line breaks are preserved. An unclosed quote
    raises an error naming the file when the result is evaluated.
    """
    fragments = _with_quote_states(lines).mapInArrow(
        partial(_join_within_splits, separator), _FRAGMENT_SCHEMA
    )
    fragments = materialise(fragments, **_TEXT_WRITE_OPTIONS)
    boundary_records = _join_across_splits(fragments.filter("NOT is_record"), separator)
    line = col("line")
    stripped_line = when(
        line.endswith("\r"), regexp_replace(line, r"\r\z", "")
    ).otherwise(line)
    return (
        fragments.filter("is_record")
        .select(boundary_records.columns)
        .union(boundary_records)
        .withColumn("line", stripped_line)
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's ending quote state (1 inside quotes, 0 outside) for both possible starting states."""
    line = col("line")
    has_quote = line.contains('"')
    return lines.withColumns(
        {
            "from_outside": (has_quote & line.rlike(_ENDS_IN_QUOTES_PATTERN)).cast(
                "int"
            ),
            "from_inside": (
                ~has_quote | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
            ).cast("int"),
        }
    )


def _join_within_splits(
    separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records that can be resolved within a single split, and the remaining lines as individual rows."""
    parts = (part for batch in batches if len(batch) for part in _slice_by_split(batch))
    for _, split_parts in groupby(
        parts, lambda part: [part[name][0].as_py() for name in _SPLIT]
    ):
        yield from _join_split(split_parts, separator)


def _slice_by_split(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    split_changed = pc.or_(
        *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT)
    )
    boundaries = np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1
    return [batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])]


def _join_split(
    parts: Iterator[pa.RecordBatch], separator: str
) -> Iterator[pa.RecordBatch]:
    candidates, pending = [(0, 0), (1, 0)], []
    for part in parts:
        lines = pa.concat_batches([*pending, part])
        if candidates:
            ambiguous_count, candidates = _count_ambiguous_lines(lines, candidates)
            yield _to_line_fragments(lines[:ambiguous_count])
            lines = lines[ambiguous_count:]
        offsets = np.append(0, np.flatnonzero(_record_end_mask(lines)) + 1)
        if np.diff(offsets, append=len(lines)).max() > MAX_RECORD_LINES:
            # These lines will fail the file when they are joined downstream, so skip the rest of the split.
            yield _to_line_fragments(lines)
            return
        text = lines["line"]
        records = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, text),
            pa.scalar(separator, text.type),
        )
        yield _build_fragment_batch(lines.take(offsets[:-1]), records, True)
        pending = [lines[offsets[-1] :]]
    yield from map(_to_line_fragments, pending)


def _count_ambiguous_lines(
    lines: pa.RecordBatch, candidates: list[tuple[int, int]]
) -> tuple[int, list[tuple[int, int]]]:
    """Return the line count until all candidate parses end a record together, and the open candidates if they never do.

    Each candidate is a pair of its quote state and the line count of its open record. A candidate whose record grows
    too long is discarded: if it was the correct parse, the ambiguous lines fail the file downstream.
    """
    for count, end_states in enumerate(
        zip(*(lines[name].to_pylist() for name in _QUOTE_STATE_COLUMNS)), 1
    ):
        candidates = [
            (end_states[inside], (size + 1) * end_states[inside])
            for inside, size in candidates
            if size < MAX_RECORD_LINES
        ]
        if not any(inside for inside, _ in candidates):
            return count, []
    return len(lines), candidates


def _record_end_mask(lines: pa.RecordBatch) -> np.ndarray:
    """Flag the lines that end a record, assuming the first line starts one. See ``_accumulate_quote_states``."""
    from_outside, from_inside = (
        np.append(0, lines[name].to_numpy()) for name in _QUOTE_STATE_COLUMNS
    )
    toggles = np.cumsum(from_outside > from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggles)), 0)
    )
    return (((from_outside - toggles)[last_reset] + toggles) % 2 == 0)[1:]


def _to_line_fragments(lines: pa.RecordBatch) -> pa.RecordBatch:
    return _build_fragment_batch(lines, lines["line"], False)


def _build_fragment_batch(
    first_lines: pa.RecordBatch, text: pa.Array, is_record: bool
) -> pa.RecordBatch:
    position_columns = {name: first_lines[name] for name in ("row_no", *_SPLIT)}
    return pa.record_batch(
        {**position_columns, "line": text, "is_record": pa.repeat(is_record, len(text))}
    )


def _join_across_splits(lines: DataFrame, separator: str) -> DataFrame:
    """Assemble lines into records, excluding each file's header. The input may omit complete records between lines."""
    line_states = _accumulate_quote_states(_with_quote_states(lines), _SPLIT)
    end_states = (max_by(name, "row_no").alias(name) for name in _QUOTE_STATE_COLUMNS)
    split_states = _accumulate_quote_states(
        line_states.groupBy(*_SPLIT).agg(F.min("row_no").alias("row_no"), *end_states),
        _FILE,
    )
    entered_inside = (
        lag("from_outside", default=0).over(
            Window.partitionBy(*_FILE).orderBy("row_no")
        )
        == 1
    )
    start_states = split_states.select(*_SPLIT, entered_inside.alias("entered_inside"))

    ends_record = expr("if(entered_inside, from_inside, from_outside) = 0")
    keyed_lines = _with_record_id(
        line_states.join(start_states, _SPLIT).withColumn("closes", ends_record), _SPLIT
    )
    validated_lines = _assert_valid_records(
        keyed_lines,
        F.count("*").over(_cumulative_window([*_SPLIT, "record"])) <= MAX_RECORD_LINES,
    )
    fragments = _concat_record_lines(
        validated_lines, [*_SPLIT, "entered_inside"], separator
    )

    is_complete = expr(
        "closes AND (record IS NOT NULL OR split > 0 AND NOT entered_inside)"
    )
    merged_records = _concat_record_lines(
        _with_record_id(fragments.filter(~is_complete), _FILE), _FILE, separator
    )
    data_records = _assert_valid_records(merged_records, col("closes")).filter(
        "record IS NOT NULL OR NOT closes"
    )
    output_columns = "row_no", "source_file", "line"
    return (
        fragments.filter(is_complete)
        .select(*output_columns)
        .union(data_records.select(*output_columns))
    )


def _cumulative_window(partition_by: Sequence[str], last: int = 0) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, last)
    )


def _accumulate_quote_states(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Replace ``from_outside`` and ``from_inside`` with the cumulative quote states up to and including each row.

    A row either preserves, toggles or resets the state, so only the last reset and the toggles after it matter.
    """
    with_toggles = rows.withColumn(
        "swaps",
        expr("sum(int(from_outside > from_inside))").over(
            _cumulative_window(partition_by)
        ),
    )
    last_reset = expr(
        "last(if(from_outside = from_inside, from_outside - swaps, NULL), true)"
    ).over(_cumulative_window(partition_by))
    start_states = {"from_outside": 0, "from_inside": 1}
    end_states = {
        name: expr(f"pmod(coalesce(was_set, {state}) + swaps, 2)")
        for name, state in start_states.items()
    }
    return (
        with_toggles.withColumn("was_set", last_reset)
        .withColumns(end_states)
        .drop("swaps", "was_set")
    )


def _with_record_id(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add a ``record`` ID: the ``row_no`` that ends the previous record, or null for the first record."""
    return rows.withColumn(
        "record",
        expr("max(if(closes, row_no, NULL))").over(
            _cumulative_window(partition_by, last=-1)
        ),
    )


def _concat_record_lines(
    rows: DataFrame, partition_by: Sequence[str], separator: str
) -> DataFrame:
    text = array_join(
        expr("sort_array(collect_list(struct(row_no, line))).line"), separator
    )
    return rows.groupBy(*partition_by, "record").agg(
        F.min("row_no").alias("row_no"),
        F.max("closes").alias("closes"),
        text.alias("line"),
    )


def _assert_valid_records(rows: DataFrame, is_valid: Column) -> DataFrame:
    message = concat(
        lit(f"{UNCLOSED_QUOTE}: a quoted field never ends in "), "source_file"
    )
    return rows.withColumn(
        "line", when(is_valid, col("line")).otherwise(raise_error(message))
    )
