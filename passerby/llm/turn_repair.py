"""Repair the structure of conversations with minimum-cost edits.

Turns are range-partitioned, sorted and split into *parts* of bounded size, so no task has to hold a long conversation
in memory. A part that covers a whole conversation needs one search of its edit lattice. Any other part is searched for
every possible pair of entry and exit states. A conversation's parts within one partition form a *span*, and their
paths (the ``routes`` column) are composed into paths across that span. Only one summary row per span is then grouped
by conversation to choose the best path, which gives the same edits as searching the whole conversation at once.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from passerby.llm.edit_lattice import (
    BLANK,
    DUPLICATE,
    END,
    FAULTS,
    START,
    STATES,
    TRUNCATED,
    EditCosts,
    TurnSignature,
    apply_edits,
    reachable_states,
    make_cached_search,
)
from passerby.llm.frames import join_summary, row_count
from passerby.llm.scratch import ScratchDir, keep

MAX_ROWS_PER_PART = 1024
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
# The low bits of ``place`` hold the row number within a partition. The high bits hold the partition id.
_ROW_BITS = 33

_TURNS_TYPE = pa.list_(
    pa.struct({"turn": pa.int64(), "role": pa.string(), "text": pa.string()})
)
_PATH_TYPE = pa.struct({"entry": pa.int32(), "leave": pa.int32(), "cost": pa.int64()})
_BOUNDARY_TURN_TYPE = pa.struct({"turn": pa.int64(), "initial": pa.string()})
# The summary of a part or span: only the fields needed to merge it with its neighbours.
_SUMMARY_FIELDS = {
    "conv_id": pa.int64(),
    "place": pa.int64(),
    "first": _BOUNDARY_TURN_TYPE,
    "last": _BOUNDARY_TURN_TYPE,
    "routes": pa.list_(_PATH_TYPE),
}
_BOUNDARY_FIELDS = dict.fromkeys(("place", "gap_before", "illegal_before"), pa.int64())
_PART_SCHEMA = pa.schema(
    {
        **_SUMMARY_FIELDS,
        **dict.fromkeys(("gaps", *FAULTS, "illegal"), pa.int64()),
        "is_whole": pa.bool_(),
        "audits": pa.list_(pa.string()),
        "turns": _TURNS_TYPE,
    }
)
_SPAN_SCHEMA = pa.schema(
    {
        **_SUMMARY_FIELDS,
        "size": pa.int64(),
        "seams": pa.list_(pa.struct(_BOUNDARY_FIELDS)),
        "steps": pa.list_(pa.list_(pa.int64())),
    }
)
_PATH_CHOICE_SCHEMA = pa.schema(
    {**_BOUNDARY_FIELDS, **dict.fromkeys(("part", "parts", "route"), pa.int64())}
)
_REPORT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", *COUNT_COLUMNS), pa.int64()),
        **dict.fromkeys(("audit", "repaired_sha256"), pa.string()),
    }
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = MAX_ROWS_PER_PART
) -> DataFrame:
    """Repair each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) so that it is valid.

    Each row gets the first matching fault: *blank* if its text is only whitespace, *duplicate* if its role and text
    appeared earlier, *truncated* if its text has no sentence terminator at the end. Blank and duplicate rows are always
    deleted. Ties between equal-cost repairs go to the first audit string in ASCII order.

    Each conversation is returned as one or more rows of at most ``part_rows`` input turns, numbered by ``part`` from 0
    to ``parts`` - 1. To reassemble it, concatenate ``audit`` and the repaired ``turns`` in that order, and sum the
    ``cost``, the fault counts, ``gaps`` (missing turn numbers) and ``illegal`` (invalid role transitions).

    Null turn numbers sort first, and ties are broken by role and then text. A null role or text is treated as empty,
    and long texts are never truncated. Repeated rows count as duplicates. Rows with a null ``conv_id`` are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    turns_df = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    with ScratchDir(turns.sparkSession) as scratch:
        search_fn = partial(_search_parts, costs=costs, part_rows=part_rows)
        parts_df = scratch.store(
            _sort_with_position(_flag_repeated_turns(turns_df, scratch)).mapInArrow(
                search_fn, from_arrow_schema(_PART_SCHEMA)
            )
        )

        multipart_df = parts_df.where("NOT is_whole")
        choices_df = _choose_paths(multipart_df.select(*_SUMMARY_FIELDS), scratch)
        single_part_defaults = {
            name: lit(int(name == "parts"))
            for name in _PATH_CHOICE_SCHEMA.names
            if name != "place"
        }
        resolved_df = (
            parts_df.where("is_whole")
            .withColumns(single_part_defaults)
            .unionByName(multipart_df.join(choices_df, "place"))
        )
        edit_plan_df = resolved_df.selectExpr(
            "conv_id",
            "part",
            "parts",
            "gaps + gap_before AS gaps",
            *FAULTS,
            "illegal + illegal_before AS illegal",
            "routes[route].cost AS cost",
            "routes[route].entry AS entry",
            "audits[route] AS audit",
            "turns",
        )
        return keep(
            edit_plan_df.mapInArrow(
                _apply_part_edits, edit_plan_df.schema.toNullable()
            ).drop("entry")
        )


def build_repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, full ``audit`` and the SHA-256 of its ``role:text`` lines.

    The digest must be computed sequentially, so the parts of a long conversation are streamed through one task, a
    batch at a time. Single-part conversations are not shuffled.
    """
    multipart_df = (
        repaired_df.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    map_args = _build_report_batches, from_arrow_schema(_REPORT_SCHEMA)
    return keep(
        repaired_df.where("parts = 1")
        .mapInArrow(*map_args)
        .union(multipart_df.mapInArrow(*map_args))
    )


def _flag_repeated_turns(rows: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Flag rows whose role and text appear in an earlier turn of the conversation. Groups by hash, not full text."""
    hashed_df = rows.withColumn(
        "said",
        expr("unhex(sha2(concat_ws(':', conv_id, length(role), role, text), 256))"),
    )
    duplicates_df = (
        hashed_df.groupBy("said")
        .agg(row_count(), expr("min(struct(turn)) AS earliest"))
        .where("n_rows > 1")
    )
    joined_df = join_summary(
        hashed_df, scratch.store(duplicates_df), "said", "left", spread=["turn"]
    )
    return joined_df.selectExpr(
        *rows.columns, "coalesce(struct(turn) > earliest, false) AS said_before"
    )


def _sort_with_position(rows: DataFrame) -> DataFrame:
    """Sort rows globally and add an increasing ``place``. Range partition bounds hold only a prefix of the text."""
    partitioned_df = rows.repartitionByRange(
        "conv_id", "turn", "role", expr("left(text, 64)")
    )
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", "turn", "role", "text")
    return sorted_df.withColumn("place", monotonically_increasing_id())


def _search_parts(
    batches: Iterator[pa.RecordBatch], costs: EditCosts, part_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into parts and search each. A batch's first and last conversations may extend beyond it."""
    search = make_cached_search(costs)
    row_key = itemgetter("conv_id", "turn", "role", "text")
    prev_key = None
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["shape"] = TurnSignature(
                row["role"][:1],
                _classify_fault(
                    row["text"], row["said_before"] or row_key(row) == prev_key
                ),
            )
            prev_key = row_key(row)
        parts = []
        for _, group in groupby(rows, itemgetter("conv_id")):
            conv_rows = list(group)
            for part in batched(conv_rows, part_rows):
                opens, closes = (
                    part[i] is conv_rows[i] and conv_rows[i] is not rows[i]
                    for i in (0, -1)
                )
                parts.append(
                    _describe(part)
                    | _find_min_cost_paths(
                        part, search, opens, closes, part[-1] is conv_rows[-1]
                    )
                )
        yield pa.RecordBatch.from_pylist(parts, _PART_SCHEMA)


def _classify_fault(text: str, is_duplicate: bool) -> str | None:
    if not (content := text.rstrip(_WHITESPACE)):
        return BLANK
    if is_duplicate:
        return DUPLICATE
    return None if content.endswith(_SENTENCE_TERMINATORS) else TRUNCATED


def _describe(rows: Sequence[dict]) -> dict:
    turn_infos = [
        {"turn": row["turn"], "initial": row["shape"].initial} for row in rows
    ]
    return {
        "conv_id": rows[0]["conv_id"],
        "place": rows[0]["place"],
        "gaps": sum(_count_missing_turns(*pair) for pair in pairwise(turn_infos)),
        **{fault: sum(row["shape"].fault == fault for row in rows) for fault in FAULTS},
        "illegal": sum(_is_illegal_transition(*pair) for pair in pairwise(turn_infos)),
        "first": turn_infos[0],
        "last": turn_infos[-1],
        "turns": list(rows),
    }


def _count_missing_turns(prev_turn: dict, next_turn: dict) -> int:
    return (
        0
        if prev_turn["turn"] is None
        else max(next_turn["turn"] - prev_turn["turn"] - 1, 0)
    )


def _is_illegal_transition(prev_turn: dict, next_turn: dict) -> bool:
    return (prev_turn["initial"], next_turn["initial"]) not in _VALID_ROLE_TRANSITIONS


def _find_min_cost_paths(
    rows: Sequence[dict], search: Callable, opens: bool, closes: bool, may_close: bool
) -> dict:
    """Find a part's minimum-cost path for each possible pair of entry and exit states, sorted by audit string."""
    signatures = tuple(row["shape"] for row in rows)
    paths = []
    for entry in [START] if opens else STATES:
        exit_states = [] if closes else reachable_states(entry)
        for leave in [*exit_states, END] if may_close else exit_states:
            if result := search(signatures, entry, leave):
                paths.append(
                    {
                        "entry": entry,
                        "leave": leave,
                        "cost": result[0],
                        "audit": result[1],
                    }
                )
    paths.sort(key=itemgetter("audit"))
    return {
        "is_whole": opens and closes,
        "routes": paths,
        "audits": [path["audit"] for path in paths],
    }


def _choose_paths(outlines: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each part's index and the first of its paths that lies on a minimum-cost path for the conversation."""
    by_partition = outlines.withColumn("task", shiftright("place", _ROW_BITS)).groupBy(
        "conv_id", "task"
    )
    spans_df = scratch.store(
        by_partition.applyInArrow(_merge_parts, from_arrow_schema(_SPAN_SCHEMA))
    )
    by_conversation = spans_df.select(*_SUMMARY_FIELDS, "size").groupBy("conv_id")
    span_choices_df = by_conversation.applyInArrow(
        _choose_routes, from_arrow_schema(_PATH_CHOICE_SCHEMA)
    )
    exploded_df = span_choices_df.join(
        spans_df.select("place", "seams", "steps"), "place"
    ).selectExpr(
        "* EXCEPT (seams, steps)",
        "posexplode(zip_with(seams, steps[route], (a, b) -> struct(a AS seam, b AS step))) AS (number, own)",
    )
    return exploded_df.selectExpr(
        "own.seam.place",
        *(
            f"IF(number = 0, {name}, own.seam.{name}) AS {name}"
            for name in ("gap_before", "illegal_before")
        ),
        "part + number AS part",
        "parts",
        "own.step AS route",
    )


def _merge_parts(outlines: pa.Table) -> pa.Table:
    """Merge part summaries into one span row. Sorting paths by ``steps`` also sorts them by concatenated audit."""
    parts = outlines.sort_by("place").to_pylist()
    paths = sorted(
        (
            path
            for leave in (*STATES, END)
            for path in _trace_min_cost_paths(parts, leave)
        ),
        key=itemgetter("steps"),
    )
    span_fields = {
        "size": len(parts),
        "seams": _check_boundaries(parts),
        "steps": [path["steps"] for path in paths],
    }
    return pa.Table.from_pylist(
        [{**parts[0], "last": parts[-1]["last"], "routes": paths, **span_fields}],
        _SPAN_SCHEMA,
    )


def _choose_routes(outlines: pa.Table) -> pa.Table:
    """Return the chosen path and the index of the first part for each span of one conversation."""
    spans = outlines.sort_by("place").to_pylist()
    steps = next(
        path["steps"]
        for path in _trace_min_cost_paths(spans, END)
        if path["entry"] == START
    )
    *part_offsets, num_parts = accumulate((span["size"] for span in spans), initial=0)
    choices = zip(_check_boundaries(spans), part_offsets, steps, strict=True)
    rows = [
        {**boundary, "part": offset, "parts": num_parts, "route": path_idx}
        for boundary, offset, path_idx in choices
    ]
    return pa.Table.from_pylist(rows, _PATH_CHOICE_SCHEMA)


def _trace_min_cost_paths(outlines: Sequence[dict], leave: int) -> Iterator[dict]:
    """Yield the minimum-cost path through ``outlines`` from each state to ``leave``, breaking ties by path index."""
    dp_tables = [{leave: (0, None)}]
    for summary in reversed(outlines):
        next_best, best = dp_tables[-1], {}
        for path_idx, path in enumerate(summary["routes"]):
            if path["leave"] in next_best:
                candidate = path["cost"] + next_best[path["leave"]][0], path_idx
                best[path["entry"]] = min(
                    candidate, best.get(path["entry"], (math.inf,))
                )
        dp_tables.append(best)

    for entry, (cost, _) in dp_tables[-1].items():
        state, steps = entry, []
        for summary, best in zip(outlines, reversed(dp_tables)):
            steps.append(best[state][1])
            state = summary["routes"][steps[-1]]["leave"]
        yield {"entry": entry, "leave": leave, "cost": cost, "steps": steps}


def _check_boundaries(outlines: Sequence[dict]) -> list[dict]:
    """Count the missing turns and illegal role transitions between each summary and the previous one."""
    turn_pairs = [(prev["last"], curr["first"]) for prev, curr in pairwise(outlines)]
    faults = [
        (0, 0),
        *(
            (_count_missing_turns(*pair), int(_is_illegal_transition(*pair)))
            for pair in turn_pairs
        ),
    ]
    return [
        dict(zip(_BOUNDARY_FIELDS, (summary["place"], *fault)))
        for summary, fault in zip(outlines, faults)
    ]


def _apply_part_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = zip(*(batch[name].to_pylist() for name in ("turns", "audit", "entry")))
        repaired = pa.array([list(apply_edits(*plan)) for plan in plans], _TURNS_TYPE)
        yield batch.drop_columns("turns").append_column("turns", repaired)


def _build_report_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for reports in batched(
        (
            _build_conversation_report(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        ),
        4096,
    ):
        yield pa.RecordBatch.from_pylist(list(reports), _REPORT_SCHEMA)


def _build_conversation_report(conv_id: int, parts: Iterable[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        audits.append(part["audit"])
        for turn in part["turns"]:
            digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
            separator = "\n"
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
