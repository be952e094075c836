"""All messages and names in these tests are synthetic."""

import random
import textwrap
from itertools import accumulate

from passerby.llm.quotations import (
    to_chat_format,
    link_conversations,
    split_by_quote_level,
)
from passerby.sources.tables import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns

COLUMNS = {"message_id": "long", "sent": "long", "author": "string", "text": "string"}
QUESTION = (
    "Shall we move the launch to the spring? The screens will not arrive before March."
)


def make_quoted_thread(*turns: str) -> list[str]:
    """Return one message per turn, each quoting the previous message in full."""
    return list(
        accumulate(
            turns, lambda quoted, turn: f"{textwrap.indent(quoted, '> ')}\n{turn}"
        )
    )


def get_parent_ids(spark, texts: list[str]) -> list[int | None]:
    turns_df = link_conversations(
        create_local_df(
            spark, [(n, n, "al", text) for n, text in enumerate(texts)], COLUMNS
        )
    )
    return [
        parent_id
        for _, parent_id in sorted(turns_df.select("message_id", "parent_id").collect())
    ]


def test_split_strips_quote_markers_and_attribution_lines():
    levels = split_by_quote_level(
        "Bo wrote:\r\n\r\n> Al said:\n> > inner\n>>more\n > outer\nmine > yours\nI said this:\nend"
    )
    non_empty_lines = {
        level: [line.strip() for line in lines if line]
        for level, lines in levels.items()
    }
    assert non_empty_lines == {
        0: ["mine > yours", "I said this:", "end"],
        1: ["outer"],
        2: ["inner", "more"],
    }


def test_reply_separator_marks_rest_of_enclosing_message_as_quoted():
    levels = split_by_quote_level(
        "> outer\n> -- Ursprüngliche Nachricht --\n> Von: Al\n\n> inner\n>> oldest\nTo: all, mine"
    )
    non_empty_lines = {
        level: [line.strip() for line in lines if line]
        for level, lines in levels.items()
    }
    assert non_empty_lines == {
        0: ["To: all, mine"],
        1: ["outer"],
        2: ["inner"],
        3: ["oldest"],
    }


def test_code_blocks_and_comparison_operators_are_not_treated_as_quotes(spark):
    body = "Try this.\n```python\n>>> 1+1\n2\n```\n>= 5 is fine"
    rows = [
        (n, n, "al", text)
        for n, text in enumerate(make_quoted_thread(body, "~~~\n> dir\n~~~", "Thanks."))
    ]
    turns_df = link_conversations(create_local_df(spark, rows, COLUMNS)).select(
        "message_id", "parent_id", "text"
    )
    assert sorted(turns_df.collect()) == [
        (0, None, body),
        (1, 0, "~~~\n> dir\n~~~"),
        (2, 1, "Thanks."),
    ]
    unclosed_fence_levels = split_by_quote_level("> ```\n> >>> x\nmine\n> theirs")
    assert unclosed_fence_levels == {
        1: [" ```", " >>> x", "", " theirs"],
        0: ["", "mine", ""],
    }


def test_random_reply_trees_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for message_id in range(300):
        quoted_lines = (
            rng.choice(texts).split("\n")[-rng.randint(1, 5) :]
            if message_id % 9
            else []
        )
        body_lines = (f"{generate_text(6, 2 * message_id + n)}." for n in (0, 1))
        texts.append(
            "\n".join([*(f"> {line.upper()}" for line in quoted_lines), *body_lines])
        )

    def find_parent_by_brute_force(text: str) -> int | None:
        direct_quotes = {
            line[2:]
            for line in text.split("\n")
            if line.startswith("> ") and not line.startswith("> >")
        }
        bodies = (
            {line.upper() for line in other.split("\n") if line[0] != ">"}
            for other in texts
        )
        return next(
            (
                message_id
                for message_id, lines in enumerate(bodies)
                if lines & direct_quotes
            ),
            None,
        )

    assert get_parent_ids(spark, texts) == list(map(find_parent_by_brute_force, texts))


def test_links_top_posted_replies_without_quote_markers(spark):
    reply_header = "\n\n-----Original Message-----\nFrom: someone\nSent: Monday\nSubject: Launch\n\n"
    answer = f"April, then.{reply_header}{QUESTION}"
    rows = [
        (1, 1, "al", QUESTION),
        (2, 2, "bo", answer),
        (3, 3, "cy", f"Agreed.{reply_header}{answer}"),
    ]
    turns_df = link_conversations(create_local_df(spark, rows, COLUMNS)).select(
        "message_id", "parent_id", "text"
    )
    assert sorted(turns_df.collect()) == [
        (1, None, QUESTION),
        (2, 1, "April, then."),
        (3, 2, "Agreed."),
    ]


def test_reconstructs_thread_from_trimmed_wrapped_and_nested_quotes(spark):
    rows = [
        (50, 1, "al", QUESTION),
        (
            40,
            2,
            "bo",
            "Al wrote:\n> the screens will NOT\n> arrive before March\n\nApril, then.",
        ),
        (30, 3, "cy", f"Agreed.\n\nBo wrote:\n> > {QUESTION}\n> April, then."),
        (20, 4, "di", f"> {QUESTION}\nWhy not now?"),
        (
            10,
            5,
            "ed",
            f">> {QUESTION}\n> A message that the archive has lost.\nWho said that?",
        ),
        (60, 0, "fay", f"> {QUESTION}\nQuoted before it was written."),
    ]
    turns_df = link_conversations(create_local_df(spark, rows, COLUMNS))
    assert sorted(turns_df.drop("sent", "author").collect()) == [
        (50, 0, 0, 50, None, QUESTION),
        (50, 1, 1, 40, 50, "April, then."),
        (50, 2, 1, 20, 50, "Why not now?"),
        (50, 3, 1, 10, 50, "Who said that?"),
        (50, 4, 2, 30, 40, "Agreed."),
        (60, 0, 0, 60, None, "Quoted before it was written."),
    ]
    chat_roles = [
        [message.role for message in row.messages]
        for row in sorted(to_chat_format(turns_df, 3).collect())
    ]
    assert chat_roles == [["al", "bo", "di"], ["ed", "cy"], ["fay"]]


def test_conversations_with_identical_middle_turns_are_not_merged(spark, no_broadcasts):
    middle_turns_by_thread = [["Thanks"]] * 300 + [
        ["Continue", QUESTION, "Continue"]
    ] * 2
    texts, expected = [], []
    for n, middle_turns in enumerate(middle_turns_by_thread):
        expected += [None, *range(len(texts), len(texts) + len(middle_turns) + 1)]
        texts += make_quoted_thread(
            generate_text(8, n), *middle_turns, generate_text(8, 1000 + n)
        )
    assert get_parent_ids(spark, texts) == expected


def test_resolves_ambiguous_parent_despite_trimmed_quotes_or_missing_messages(spark):
    first, second, third, fourth, missing, unknown = (
        generate_text(8, n) for n in range(6)
    )
    archive = [
        *make_quoted_thread(first, QUESTION),
        *make_quoted_thread(f"{second}. {third}", QUESTION),
        f"> {missing}\n{QUESTION}",
        fourth,
    ]
    parent_by_reply = {
        f">> {third}\n> The screens will not arrive before March.\nBoth quotes are trimmed.": 3,
        f">> {missing}\n> {QUESTION}\nThe opening is lost.": 4,
        f">> {fourth}\n> {QUESTION}\nThe parent is lost.": 5,
        f">> {unknown}\n> {QUESTION}\nNothing tells the writers apart.": 1,
    }
    assert get_parent_ids(spark, [*archive, *parent_by_reply]) == [
        None,
        0,
        None,
        2,
        None,
        None,
        *parent_by_reply.values(),
    ]


def test_links_short_quotes_unless_match_is_coincidental(spark):
    archive = [
        f"Thanks. {QUESTION} Is gate 7 open?",
        *make_quoted_thread(generate_text(8, 1), "Thanks. Which way?"),
        "Thanks",
    ]
    parent_by_reply = {
        "> Is gate 7 open?\nIt is.": 0,
        f">> {generate_text(8, 1)}\n> Which way?\nTo the left.": 2,
        f">> {generate_text(8, 1)}\n> Thanks.\nThe nested quote says whose.": 2,
        "> Thanks\nThat is all of a message.": 3,
        f"> Thanks. {generate_text(8, 2)}\nThe parent is lost.": None,
        f">> {generate_text(8, 1)}\n> Thanks. {generate_text(8, 3)}\nThe grandparent is not.": 1,
    }
    assert get_parent_ids(spark, [*archive, *parent_by_reply]) == [
        None,
        None,
        1,
        None,
        *parent_by_reply.values(),
    ]


def test_handles_deep_reply_chain_and_high_fan_out(spark, many_partitions):
    parent_ids = {n: n - 1 if n < 20 else 10 for n in range(1, 700)}
    rows = [
        (
            n,
            0,
            "al",
            f"> {generate_text(8, parent_ids.get(n, 9999))}\n{generate_text(8, n)}",
        )
        for n in range(700)
    ]
    turns = sorted(link_conversations(create_local_df(spark, rows, COLUMNS)).collect())
    assert [row[:2] for row in turns] == [(0, turn) for turn in range(700)]
    assert [row.message_id for row in turns] == [
        *range(12),
        *range(20, 700),
        *range(12, 20),
    ]
    assert {row.message_id: row.parent_id for row in turns[1:]} == parent_ids


def test_handles_edge_case_rows_and_links_only_within_scope(spark):
    long_text = ".\n".join(generate_text(10, n) for n in range(5000))
    rows = [
        (1, None, None, long_text, None),
        (2, 1, "bo", f"> {generate_text(10, 4999)}", None),
        (2, 1, "bo", f"> {generate_text(10, 4999)}", None),
        (3, 1, "cy", f"> {generate_text(10, 4999)}\nOn another list.", "other"),
        (4, 2, "di", "Sent again under the same id.", None),
        (4, 1, "di", None, None),
        (5, 1, "ed", ">\n", None),
        (None, 1, "fay", "no id", None),
    ]
    messages_df = with_conflicting_columns(
        create_local_df(spark, rows, COLUMNS | {"list": "string"}),
        "scope",
        "depth",
        "turn",
        "parsed",
    )
    actual = {
        row.message_id: (row.parent_id, row.text)
        for row in link_conversations(messages_df, "list").collect()
    }
    assert actual == {
        1: (None, long_text),
        2: (1, ""),
        3: (None, "On another list."),
        4: (None, ""),
        5: (None, ""),
    }


def test_empty_input_returns_no_rows(spark):
    turns_df = link_conversations(create_local_df(spark, [], COLUMNS))
    assert turns_df.collect() == to_chat_format(turns_df).collect() == []
