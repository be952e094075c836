"""All conversations in these tests are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passerby.llm import turn_repair
from passerby.llm.edit_lattice import (
    FAULTS,
    EditCosts,
    TurnSignature,
    find_min_cost_edits,
)
from passerby.llm.turn_repair import repair_conversations, build_repair_report
from passerby.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

COLUMNS = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
VALID = re.compile("(s?(ua)+)?")
VALID_SO_FAR = re.compile("s?(ua)*u?")


def extend_edit_path(
    path: tuple, row: tuple | None, costs: EditCosts
) -> Iterator[tuple]:
    """Yield each extension of a (cost, audit, turns) path by up to two inserts and one edit of the next (role, text, fault) row."""
    for inserted_roles in (
        (),
        ("user",),
        ("assistant",),
        ("user", "assistant"),
        ("assistant", "user"),
    ):
        cost, audit = path[0] + costs.insert * len(inserted_roles), path[1] + "I" * len(
            inserted_roles
        )
        turns = (*path[2], *((role, "") for role in inserted_roles))
        if row is None:
            yield cost, audit, turns
            continue
        role, text, fault = row
        yield cost + costs.delete, audit + "D", turns
        if fault not in ("blank", "duplicate"):
            cost += costs.truncated * (fault == "truncated")
            yield cost, audit + "K", (*turns, (role, text))
            yield from (
                (cost + costs.rerole, audit + "R", (*turns, (new_role, text)))
                for new_role in ("user", "assistant")
            )


def repair_by_brute_force(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the cheapest valid repair by trying every edit and keeping the best path per sequence of role initials."""
    paths = {"": (0, "", ())}
    for row in [*rows, None]:
        candidates = sorted(
            (
                extended
                for path in paths.values()
                for extended in extend_edit_path(path, row, costs)
            ),
            reverse=True,
        )
        paths = {
            "".join(role[:1] or "?" for role, _ in path[2]): path for path in candidates
        }
        paths = {
            initials: path
            for initials, path in paths.items()
            if VALID_SO_FAR.fullmatch(initials)
        }
    return min(path for initials, path in paths.items() if VALID.fullmatch(initials))


def report_by_brute_force(input_rows: list[tuple]) -> list[tuple]:
    conversations, reports = defaultdict(list), []
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id in sorted(conversations.keys() - {None}):
        rows = []
        for _, _, role, text in sorted(conversations[conv_id]):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            fault_flags = (
                not non_whitespace,
                (role, text) in [row[:2] for row in rows],
                non_whitespace and non_whitespace[-1] not in ".!?",
            )
            rows.append(
                (
                    role,
                    text,
                    next(
                        (fault for fault, flag in zip(FAULTS, fault_flags) if flag),
                        None,
                    ),
                )
            )
        turn_numbers = {row[1] for row in conversations[conv_id]} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        )
        cost, audit, turns = repair_by_brute_force(rows)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        fault_counts = (sum(row[2] == fault for row in rows) for fault in FAULTS)
        reports.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
        )
    return reports


@given(
    st.lists(
        st.builds(
            TurnSignature,
            st.sampled_from(["s", "u", "a", "t", ""]),
            st.sampled_from([None, *FAULTS]),
        ),
        max_size=9,
    ),
    st.just(EditCosts())
    | st.builds(EditCosts, *[st.integers(1, 4)] * 3, st.integers(0, 3)),
)
@settings(deadline=None, database=None, max_examples=400)
def test_search_finds_min_cost_and_breaks_ties_by_audit_string(signatures, costs):
    rows = [(signature.initial, "", signature.fault) for signature in signatures]
    assert (
        find_min_cost_edits(signatures, costs) == repair_by_brute_force(rows, costs)[:2]
    )


def test_repair_inserts_deletes_and_relabels_turns(spark):
    messages = [
        ("system", "Be kind."),
        ("assistant", "Hi!"),
        ("user", "Why?"),
        ("user", "Why?"),
        ("tool", "Because"),
    ]
    turns_df = create_local_df(
        spark,
        [(1, 2 * turn, *message) for turn, message in enumerate(messages)],
        COLUMNS,
    )
    (row,) = repair_conversations(turns_df).collect()
    assert row[:-1] == (1, 0, 1, 4, 0, 1, 1, 3, 13, "KIKKDR")
    assert row.turns == [
        (0, "system", "Be kind."),
        (None, "user", ""),
        (2, "assistant", "Hi!"),
        (4, "user", "Why?"),
        (8, "assistant", "Because"),
    ]


def make_edge_case_conversations(count: int) -> list[tuple]:
    rng, rows = random.Random(4), []
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    for conv_id in range(-3, count):
        for turn in range(rng.randint(1, 14)):
            texts = [f"Text {turn}."] * 6 + [
                "Again!",
                "Again!",
                "cut",
                "Só? \n",
                "\xa0",
                " \t\v",
                "",
                None,
            ]
            turn_number = rng.choice([turn] * 6 + [turn + 3, 0, None])
            rows.append((conv_id, turn_number, rng.choice(roles), rng.choice(texts)))
    return [
        *rows,
        *rows[::9],
        (None, 0, "user", "Nobody's."),
        (1, 1, "user", "long " * 200_000),
    ]


@pytest.mark.parametrize("part_rows", [1024, 3, 1])
def test_edge_case_rows_match_brute_force_for_any_part_size(
    spark, many_partitions, part_rows
):
    rows = make_edge_case_conversations(120)
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, COLUMNS), "place", "said", "audit", "cost", "turns"
    )
    report_df = build_repair_report(repair_conversations(turns_df, part_rows=part_rows))
    assert sorted(report_df.collect()) == report_by_brute_force(rows)


def test_large_conversation_is_repaired_in_bounded_parts(
    spark, many_partitions, no_broadcasts
):
    messages = [
        (
            ("user", "Go on.")
            if n % 3 == 2
            else (("user", "assistant")[n % 3], f"Turn {n}.")
        )
        for n in range(3000)
    ]
    turns_df = create_local_df(
        spark, [(7, turn, *message) for turn, message in enumerate(messages)], COLUMNS
    )
    repaired_df = repair_conversations(turns_df, part_rows=200)
    assert all(len(row.audit.replace("I", "")) <= 200 for row in repaired_df.collect())
    signatures = [
        TurnSignature(role[0], "duplicate" if n > 2 and n % 3 == 2 else None)
        for n, (role, _) in enumerate(messages)
    ]
    (report,) = build_repair_report(repaired_df).collect()
    assert (report.duplicate, report.illegal, report.cost, report.audit) == (
        999,
        999,
        *find_min_cost_edits(signatures),
    )


def test_merge_receives_at_most_one_row_per_partition_regardless_of_part_count(
    spark, many_partitions, monkeypatch
):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    original_choose_routes = turn_repair._choose_routes

    def choose_routes_with_size_check(summaries):
        if not 1 < len(summaries) <= num_partitions:
            raise ValueError(f"{len(summaries)} rows met in one task.")
        return original_choose_routes(summaries)

    monkeypatch.setattr(turn_repair, "_choose_routes", choose_routes_with_size_check)
    rng = random.Random(2)
    roles = ["user", "assistant", "system"]
    rows = [
        (7, 2 * turn, rng.choice(roles), f"Turn {turn}{rng.choice('..,')}")
        for turn in range(40)
    ]
    repaired_df = repair_conversations(
        create_local_df(spark, rows, COLUMNS), part_rows=1
    )

    assert sorted(repaired_df.select("part", "parts").collect()) == [
        (part, 40) for part in range(40)
    ]
    assert build_repair_report(repaired_df).collect() == report_by_brute_force(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(
            repair_conversations(create_local_df(spark, [], COLUMNS))
        ).collect()
        == []
    )
