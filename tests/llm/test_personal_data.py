"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from passerby.llm import queries
from passerby.llm.identifiers import IDENTIFIER_PATTERNS, extract_mentions
from passerby.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact,
    spans_per_document,
)
from passerby.sources.tables import create_local_df
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

ENTITY_COLUMNS = {"identifier": "string", "kind": "string"}
SPAN_COLUMNS = {"doc_id": "long", "kind": "string", "start": "long", "end": "long"}


def extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def is_card(found: str) -> bool:
    luhn_digits = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(found)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def seeds_by_brute_force(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_discovered_entities(texts: list[str], spans: list) -> dict[str, tuple]:
    return {
        texts[row.doc_id][row.start : row.end]: (row.kind, row.round)
        for row in spans
        if row.round
    }


def test_seeds_match_reference_regexes_on_random_strings(spark):
    fragments = [
        *"0159 .-+@()a_%é🙂\n",
        "255",
        "256",
        "007",
        "1.2",
        "10.0.0.1",
        "a@b.c",
        "4111 1111",
        "0000",
        "+44 20",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 12,
        "0" * 20,
        "+0 000 000 000 00",
    ]
    mentions = extract_mentions(make_documents_df(spark, enumerate(texts))).collect()
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in seeds_by_brute_force(text)
    )
    assert sorted(row[:4] for row in mentions if row.kind) == expected and {
        span[1] for span in expected
    } == set(IDENTIFIER_PATTERNS)
    for row in mentions:
        assert texts[row.doc_id][row.start : row.end] == row.found
        overlaps = (
            row.start < end and start < row.end
            for _, start, end in seeds_by_brute_force(texts[row.doc_id])
        )
        assert row.kind or not any(overlaps)


def test_bootstrapping_learns_patterns_from_seeds_and_discovered_entities(spark):
    local_numbers = [f"020 7946 00{n:02}" for n in range(8)]
    texts = [
        *(f"Call me on +44 20 7946 1{n:03}." for n in range(40)),
        *(f"🙂 CALL ME ON: {number}." for number in local_numbers),
        *(f"Tel. {number}" for number in [*local_numbers, "(0161) 496-0000"]),
        *(f"Write to user{n}@example.org" for n in range(9)),
        "Write to ann[at]example.org",
        f"Someone scrawled {local_numbers[0]} here",
        "Order 2031-445566 has shipped, so call me on Monday or on 12.",
        *["Ref +44 20 7946 0999"] * 50,
        "Ref 7654321",
    ]
    result = find_personal_data(make_documents_df(spark, enumerate(texts)))
    spans = result.spans.collect()
    expected = dict.fromkeys(local_numbers, ("phone", 1)) | {
        "ann[at]example.org": ("email", 1)
    }
    assert get_discovered_entities(texts, spans) == expected | {
        "(0161) 496-0000": ("phone", 2)
    }
    assert sum(row.round > 0 for row in spans) == 2 * len(local_numbers) + 3
    assert {row.pattern for row in result.patterns.collect()} == {
        "on _",
        "me on _",
        "tel _",
        "to _",
        "write to _",
    }


def bootstrap_by_brute_force(
    mentions: list[tuple[str, str]], config: BootstrapConfig
) -> dict[str, tuple]:
    instances_by_context = defaultdict(set)
    for context, instance in mentions:
        instances_by_context[context].add(instance)
    known = {
        entity: (1000, span[0], 0)
        for _, entity in mentions
        for span in seeds_by_brute_force(entity)
    }
    for round_number in range(1, config.rounds + 1):
        candidates = defaultdict(list)
        for instances in instances_by_context.values():
            support = Counter()
            for entity in instances & known.keys():
                support[known[entity][1]] += known[entity][0]
            for kind, weight in support.items():
                confidence = (
                    1000
                    * weight
                    // (support.total() + 1000 + 250 * len(instances - known.keys()))
                )
                for entity in (
                    instances - known.keys()
                    if confidence >= 1000 * config.min_confidence
                    else ()
                ):
                    candidates[entity].append((confidence, kind, round_number))
        known |= {entity: max(labels) for entity, labels in candidates.items()}
    return {entity: label[1:] for entity, label in known.items() if label[2]}


def test_random_graph_matches_brute_force_without_broadcast_joins(spark, no_broadcasts):
    rng, mentions = random.Random(2), []
    for topic, seed_template in enumerate(("u{}@example.org", "10.0.0.{}")):
        pool = [
            *map(seed_template.format, range(14)),
            *(f"id{topic}x{n:03}" for n in range(30)),
        ]
        for i, letter in enumerate("abcdefghijklmnop"):
            mentions += [
                (letter * (topic + 1), entity)
                for entity in rng.sample(pool[2 * i : 2 * i + 12], 9)
            ]
        mentions += [("the", entity) for entity in pool]
    texts = [" ".join(mention) for mention in mentions]
    config = BootstrapConfig(0.7, rounds=2)
    expected = bootstrap_by_brute_force(mentions, config)
    spans = find_personal_data(
        make_documents_df(spark, enumerate(texts)), config
    ).spans.collect()
    assert get_discovered_entities(texts, spans) == expected and {
        round_number for _, round_number in expected.values()
    } == {1, 2}


def test_handles_edge_case_rows_and_very_long_character_runs(spark):
    long_runs = (
        " ; ".join(fragment * 200_000 for fragment in ("a", "7", "1 ", "b.", "-"))
        + " x@y"
        + ".z" * 100_000
    )
    repeated_ips = "é 10.0.0.1 " * 20_000
    texts = [
        (1, None),
        (2, ""),
        (3, "a 1.1.1.1"),
        (3, "b@c.d"),
        (3, "b@c.d"),
        (None, "b@c.d"),
        (4, long_runs),
        (5, repeated_ips),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, (6, generate_text(50, 1))]),
        "kind",
        "start",
        "spans",
        "found",
        "instance",
    )
    rows = spans_per_document(docs_df, find_personal_data(docs_df).spans).collect()
    assert {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in rows
    } == {
        **{doc_id: [] for doc_id in (1, 2, 6)},
        3: [("email", 0, 5)],
        4: [("email", long_runs.index("x@y"), len(long_runs))],
        5: [("ip", start, start + 8) for start in range(2, len(repeated_ips), 11)],
    }
    assert len(rows) == 6


def test_empty_input_returns_no_rows(spark):
    assert [
        df.collect() for df in find_personal_data(make_documents_df(spark, []))
    ] == [[], []]


def test_sample_corpus_matches_brute_force_without_python_udfs(
    spark, sample_dir, written_plans
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert len(rows_by_id) == len(documents) and not re.search(
        "Python|Arrow|Pandas", "".join(written_plans)
    )
    for document in documents:
        row, seeds = rows_by_id[document["doc_id"]], seeds_by_brute_force(
            document["text"]
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in seeds]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in seeds) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_discovers_held_out_keys_from_known_keys_in_sample_corpus(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    keys = sorted(
        {
            key
            for text in texts.values()
            for key in re.findall(r"\b[0-9a-f]{40}\b", text.lower())
        }
    )
    held_out = set(keys[::4])
    known_entities = [
        (key.upper(), kind)
        for key in keys
        if key not in held_out
        for kind in ("key", "secret", None)
    ]
    entities_df = create_local_df(
        spark, [*known_entities, (None, "key")], ENTITY_COLUMNS
    )

    result = find_personal_data(
        queries.read_table(spark, sample_dir, "documents"), entities=entities_df
    )

    discovered = {
        key.lower(): label
        for key, label in get_discovered_entities(texts, result.spans.collect()).items()
    }
    assert held_out and discovered == dict.fromkeys(held_out, ("key", 1))


def redaction_by_brute_force(text: str, spans: list[tuple]) -> str:
    chars = list(text)
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0]), reverse=True
    ):
        chars[start:end] = [f"[{kind.upper()}]", *[""] * (end - start - 1)]
    return "".join(chars)


def test_redaction_matches_brute_force_on_overlapping_spans_and_edge_cases(spark):
    rng = random.Random(8)
    texts = {
        doc_id: "".join(rng.choices("ab %é🙂\ufeff", k=30)) for doc_id in range(200)
    } | {200: "é" * 400_000}
    spans = {doc_id: [] for doc_id in texts}
    for doc_id, text in texts.items():
        for start in rng.choices(range(len(text)), k=rng.randint(0, len(text) // 4)):
            spans[doc_id].append(
                (
                    rng.choice(list(IDENTIFIER_PATTERNS)),
                    start,
                    min(start + rng.randint(1, 5), len(text)),
                )
            )
    edge_case_rows = [(-1, None), (-2, ""), (None, "lost"), (0, "")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), *edge_case_rows]),
        "redacted",
        "start",
        "kind",
    )
    spans_df = create_local_df(
        spark,
        [(doc_id, *span) for doc_id, doc_spans in spans.items() for span in doc_spans],
        SPAN_COLUMNS,
    )

    actual = redact(docs_df, spans_df).select("doc_id", "redacted", "kind").collect()

    expected = {
        doc_id: redaction_by_brute_force(text, spans[doc_id])
        for doc_id, text in texts.items()
    }
    assert sorted(actual) == sorted(
        (*item, "extra") for item in (expected | {-1: None, -2: ""}).items()
    )
    assert (
        redact(
            make_documents_df(spark, []), create_local_df(spark, [], SPAN_COLUMNS)
        ).collect()
        == []
    )
