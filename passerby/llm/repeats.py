"""Exact substring deduplication with sharded suffix arrays, keeping the first occurrence of each long string.

A *window* is a substring of the minimum repeat length. A suffix array over the whole corpus would not fit on one
machine, so the text is partitioned into shards such that identical windows are always compared:

1. A window's *anchor* is its minimizer, the smallest hash among its shorter substrings, so identical windows have
   the same anchor. Consecutive windows usually share an anchor and form an *anchor run* (the ``stretches`` column).
2. A window whose anchor occurs only once cannot repeat. Every other anchor is assigned a partition key, its *route*,
   and adjacent runs with the same route are extracted as a *passage*. Each task deduplicates its passages before the
   shuffle.
3. The passages are sorted by route and split into evenly sized shards. Each shard builds a suffix array and a
   longest common prefix (LCP) array and uses them to find repeats.
4. A skewed route that spans several shards, such as boilerplate in many different contexts, needs another pass.
   Each shard forwards only the first occurrence of each window, rekeyed by a longer anchor to spread the skew. In the
   final pass the anchor is the whole window.

Hashes are used only for partitioning. Every repeat is verified by comparing the actual bytes.
"""

import math
from collections.abc import Collection, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from passerby.llm.arrays import (
    sliding_uint64,
    enumerate_runs,
    flatten_bytes,
    flatten_lists,
    run_starts,
    slice_batches_by_bytes,
)
from passerby.llm.frames import (
    let_bind,
    join_salted,
    deduplicate_documents,
    join_results,
)
from passerby.llm.scratch import ScratchDir, keep
from passerby.llm.suffix_array import permuted_lcp_array, suffix_array

SHARD_BYTES = 1 << 20
_MAX_PASSAGE_WINDOWS = 4096
# Anchors with at most this many occurrences are routed by location, which keeps copied text in long passages.
_NEARBY_OCCURRENCES = 32
# Anchor length in each pass, as a fraction of the window length.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 0.94, 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ANCHOR_RUN_SCHEMA = "doc_id long, first int, windows int, anchor long, echoes boolean"
# Passages still to be searched have a route and content. Both are null for confirmed repeats.
_PASSAGE_SCHEMA = "route long, doc_id long, start int, end int, content binary"


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by start offset. They may overlap, never span documents and are
    matched against the original input. The result has the input columns plus the following, which overwrite any
    existing columns of the same name:

    - ``removed_spans``: the maximal removed spans, as sorted half-open byte ranges;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining bytes as valid text, without partial characters at span boundaries.

    Null text is treated as empty and its ``kept_text`` stays null. Duplicate ids keep the row with the greatest
    text, rows with a null id are dropped, and empty input returns no rows. Very long text is searched in full, in
    passages of bounded length.
    """
    documents = deduplicate_documents(documents)
    with_spans = join_results(
        documents, find_repeated_spans(documents, min_bytes, shard_bytes)
    )
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    content = col("text").cast("binary")
    spans = col("removed_spans")
    kept_bytes = let_bind(
        coalesce(content, lit(b"")), lambda data: _remove_spans(data, spans)
    ).cast("binary")
    kept_text = let_bind(
        content,
        lambda data: _remove_spans(
            data, transform(spans, partial(_align_to_char_boundaries, data))
        ),
    )
    return with_spans.withColumns(
        {"kept_bytes": kept_bytes, "kept_text": when(content.isNotNull(), kept_text)}
    )


def find_repeated_spans(
    documents: DataFrame, min_bytes: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``removed_spans`` for each document that contains repeats. Ids must be unique."""
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "0 AS start", "binary(text) AS content"
    )
    first_anchor, *later_anchors = sorted(
        {math.ceil(min_bytes * ratio) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    with ScratchDir(documents.sparkSession) as scratch:
        passes = [
            scratch.store(_route_passages(texts, min_bytes, first_anchor, scratch))
        ]
        for next_anchor in (*later_anchors, None):
            pending = passes[-1].filter("route IS NOT NULL")
            # Range partitioning spreads a skewed route across tasks. In the final pass each route is a single window
            # and must stay in one partition.
            partitioned = (
                pending.repartitionByRange("route", "doc_id", "start")
                if next_anchor
                else pending.repartition("route")
            )
            search = partial(
                _search_partition,
                min_bytes=min_bytes,
                next_anchor=next_anchor,
                shard_bytes=shard_bytes,
            )
            passes.append(
                scratch.store(
                    partitioned.sortWithinPartitions("route").mapInArrow(
                        search, _PASSAGE_SCHEMA
                    )
                )
            )
        return keep(
            _merge_spans(reduce(DataFrame.union, passes).filter("route IS NULL"))
        )


def _route_passages(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Extract the passages of ``texts`` that may repeat, assigning identical windows the same ``route``."""
    find_runs = partial(
        _find_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    anchor_runs = scratch.store(texts.mapInArrow(find_runs, _ANCHOR_RUN_SCHEMA))
    anchor_stats = anchor_runs.groupBy("anchor").agg(
        expr("sum(1 + int(echoes)) AS n_rows"),
        expr(f"min(xxhash64(doc_id, first DIV {_MAX_PASSAGE_WINDOWS})) AS place"),
    )
    route = f"if(n_rows > {_NEARBY_OCCURRENCES}, anchor, place) AS route"
    repeated_anchors = scratch.store(
        anchor_stats.filter("n_rows > 1").selectExpr("anchor", "n_rows", route)
    )
    sorted_runs = expr(
        "sort_array(collect_list(struct(first, windows, route))) AS stretches"
    )
    runs_by_doc = scratch.store(
        join_salted(anchor_runs, repeated_anchors, "anchor")
        .groupBy("doc_id")
        .agg(sorted_runs)
    )
    return texts.join(runs_by_doc, "doc_id").mapInArrow(
        partial(_extract_passages, min_bytes=min_bytes), _PASSAGE_SCHEMA
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. ``echoes`` flags runs whose anchor recurs, as in periodic text."""
    for batch in slice_batches_by_bytes(batches, "content"):
        data, offsets = flatten_bytes(batch["content"])
        if len(data) < min_bytes:
            continue
        hashes = _substring_hashes(data, anchor_bytes)
        anchors = _sliding_minimum(hashes, min_bytes - anchor_bytes + 1)

        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[offsets[offsets < len(anchors)]] = True
        starts = is_run_start.nonzero()[0]
        anchor_recurs = np.zeros(len(starts), bool)
        recurrences = (
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        ).nonzero()[0]
        anchor_recurs[np.searchsorted(starts, recurrences, "right") - 1] = True

        row_idx = np.searchsorted(offsets, starts, "right") - 1
        window_counts = (
            np.minimum(
                np.append(starts[1:], len(anchors)),
                offsets[row_idx + 1] - min_bytes + 1,
            )
            - starts
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_idx),
            "first": (starts - offsets[row_idx]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "echoes": anchor_recurs,
        }
        yield pa.record_batch(columns).filter(window_counts > 0)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by repeatedly combining the hashes of two shorter substrings."""
    hashes, covered = (
        (sliding_uint64(data)[:-8], 8) if length >= 8 else (data.astype(np.uint64), 1)
    )
    hashes = hashes * _HASH_MULTIPLIER
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIER
        hashes, covered = mixed, covered + step
    return hashes


class _TextBuffer:
    """The concatenated ``content`` of a batch, which can be sliced into passages with document-relative offsets."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.data, self.bounds = flatten_bytes(rows["content"])

    def cut(
        self, starts: np.ndarray, ends: np.ndarray, routes: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Return byte ranges as passages with the given ``routes``, or as confirmed repeats if ``routes`` is None."""
        row_idx = np.searchsorted(self.bounds, starts, "right") - 1
        shift = self.rows["start"].to_numpy()[row_idx] - self.bounds[row_idx]
        locations = (
            self.rows["doc_id"].take(row_idx),
            (starts + shift).astype(np.int32),
            (ends + shift).astype(np.int32),
        )
        if routes is None:
            return _make_repeat_batch(*locations)
        data = self.data.tobytes()
        content = pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        return _make_passage_batch(routes, *locations, content)

    def runs(
        self, mask: np.ndarray, *labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each true run in ``mask``, split at row boundaries and label changes."""
        edges = reduce(np.union1d, map(run_starts, (mask, *labels)), self.bounds)
        is_selected = mask[edges[:-1]]
        return edges[:-1][is_selected], edges[1:][is_selected] - 1


def _make_passage_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["route", "doc_id", "start", "end", "content"]
    )


def _make_repeat_batch(
    doc_ids: pa.Array, starts: pa.Array | np.ndarray, ends: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return _make_passage_batch(
        pa.nulls(len(doc_ids), pa.int64()),
        doc_ids,
        starts,
        ends,
        pa.nulls(len(doc_ids), pa.binary()),
    )


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct passage in corpus order, and the duplicates as repeats."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    is_first = np.zeros(len(passages), bool)
    is_first[
        np.unique(
            passages["content"].dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = True
    return passages.filter(is_first), _make_repeat_batch(
        *passages.select(["doc_id", "start", "end"]).filter(~is_first).columns
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent anchor runs with the same route and extract their bytes as passages of bounded length."""
    for batch in slice_batches_by_bytes(batches, "content", SHARD_BYTES):
        anchor_runs, offsets = flatten_lists(batch["stretches"])
        row_idx, pos_in_row = enumerate_runs(np.diff(offsets))
        first, windows, route = (field.to_numpy() for field in anchor_runs.flatten())
        extends_previous = (
            (pos_in_row > 0)
            & (route == np.roll(route, 1))
            & (first == np.roll(first + windows, 1))
        )
        merge_starts = (~extends_previous).nonzero()[0]
        merged_windows = np.add.reduceat(windows, merge_starts)

        buffer = _TextBuffer(batch)
        run_idx, chunk_idx = enumerate_runs(-(-merged_windows // _MAX_PASSAGE_WINDOWS))
        starts = (buffer.bounds[row_idx] + first)[
            merge_starts[run_idx]
        ] + chunk_idx * _MAX_PASSAGE_WINDOWS
        lengths = (
            np.minimum(
                merged_windows[run_idx] - chunk_idx * _MAX_PASSAGE_WINDOWS,
                _MAX_PASSAGE_WINDOWS,
            )
            + min_bytes
            - 1
        )
        yield from _deduplicate_passages(
            buffer.cut(starts, starts + lengths, route[merge_starts[run_idx]])
        )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    next_anchor: int | None,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Search a partition of passages for repeats, one shard at a time. The input must be sorted by route.

    The current route is carried over to the next shard unless it is large enough to be split across shards. Split
    routes need another pass, as do the partition's first and last routes, which may continue in other partitions.
    No route is split when ``next_anchor`` is None.
    """
    split_routes: set[int] = set()
    buffered, current_route = [], None
    for batch in slice_batches_by_bytes(batches, "content", max(shard_bytes // 4, 1)):
        if current_route is None:
            split_routes.add(batch["route"][0].as_py())
        current_route = batch["route"][-1].as_py()
        buffered.append(batch)
        if (
            sum(chunk["content"].total_values_length for chunk in buffered)
            < shard_bytes
        ):
            continue
        shard, duplicates = _deduplicate_passages(pa.concat_batches(buffered))
        yield duplicates
        is_current = pc.equal(shard["route"], current_route)
        buffered = [shard.filter(is_current)]
        if next_anchor and 2 * buffered[0]["content"].total_values_length > shard_bytes:
            split_routes.add(current_route)
            buffered = []
        else:
            shard = shard.filter(pc.invert(is_current))
        yield from _search_shard(shard, split_routes, min_bytes, next_anchor)
    if buffered:
        shard, duplicates = _deduplicate_passages(pa.concat_batches(buffered))
        yield duplicates
        yield from _search_shard(
            shard, {*split_routes, current_route}, min_bytes, next_anchor
        )


def _search_shard(
    shard: pa.RecordBatch,
    split_routes: Collection[int],
    min_bytes: int,
    next_anchor: int | None,
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's repeats, then the remaining windows of ``split_routes`` as passages for the next pass.

    The passages must be in corpus order. Suffixes with a common prefix of ``min_bytes`` are adjacent in the suffix
    array, and all but the earliest in each group are repeats.
    """
    if len(shard) == 0:
        return
    buffer = _TextBuffer(shard)
    size = len(buffer.data)
    lengths = np.diff(buffer.bounds)
    suffixes = suffix_array(buffer.data)
    group_starts = (permuted_lcp_array(buffer.data, suffixes) < min_bytes)[
        suffixes
    ].nonzero()[0]

    # Exclude positions near the end of a passage, where a window would cross into the next passage.
    is_window = np.repeat(buffer.bounds[1:] - min_bytes, lengths) >= np.arange(size)
    earliest = np.minimum.reduceat(
        np.where(is_window[suffixes], suffixes, size), group_starts
    )
    is_earliest = np.zeros(size, bool)
    is_earliest[earliest[earliest < size]] = True
    first_idx, last_idx = buffer.runs(is_window & ~is_earliest)
    yield buffer.cut(first_idx, last_idx + min_bytes)

    is_split = np.isin(shard["route"].to_numpy(), list(split_routes))
    if next_anchor and is_split.any():
        anchors = _sliding_minimum(
            _substring_hashes(buffer.data, next_anchor), min_bytes - next_anchor + 1
        )
        first_idx, last_idx = buffer.runs(
            is_earliest & np.repeat(is_split, lengths), anchors
        )
        yield buffer.cut(
            first_idx, last_idx + min_bytes, anchors[first_idx].view(np.int64)
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted list of maximal spans."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    is_run_start = expr(
        f"int(start > coalesce(max(end) OVER ({window_prefix} 1 PRECEDING), -1))"
    )
    numbered = spans.withColumn("opens", is_run_start).withColumn(
        "run", expr(f"sum(opens) OVER ({window_prefix} CURRENT ROW)")
    )
    merged = numbered.groupBy("doc_id", "run").agg(
        expr("struct(min(start) AS start, max(end) AS end) AS span")
    )
    return merged.groupBy("doc_id").agg(
        expr("sort_array(collect_list(span)) AS removed_spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted ``spans``, as a string that may not be valid UTF-8."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(content)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def _align_to_char_boundaries(content: Column, span: Column) -> Column:
    """Expand ``span`` to the nearest UTF-8 character boundaries, which are at most three bytes away."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = (offset + step * distance for distance in range(4))
        return coalesce(
            *(
                when(~content.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
        )

    return struct(
        find_boundary(span["start"], -1).alias("start"),
        find_boundary(span["end"], 1).alias("end"),
    )
