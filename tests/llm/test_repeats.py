import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passerby.llm import queries, repeats
from passerby.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def spans_by_brute_force(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def assert_matches_brute_force(
    rows: list, texts: dict[int, str | None], length: int
) -> None:
    expected = spans_by_brute_force(texts, length)
    assert sorted(
        (row.doc_id, list(map(tuple, row.removed_spans))) for row in rows
    ) == sorted(expected.items())
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        boundaries = [
            0,
            *(offset for span in expected[row.doc_id] for offset in span),
            len(content),
        ]
        kept_segments = [
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        assert row.kept_bytes == b"".join(kept_segments)
        assert row.kept_text == (
            texts[row.doc_id]
            and "".join(segment.decode(errors="ignore") for segment in kept_segments)
        )


def assert_sorted_suffixes(content: bytes) -> None:
    text = np.frombuffer(content, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(
        range(len(content)), key=lambda start: content[start:]
    )
    lcp_lengths = [
        len(os.path.commonprefix([content[left:], content[right:]]))
        for left, right in zip(order, order[1:])
    ]
    assert (
        permuted_lcp_array(text, order)[order].tolist()
        == [0, *lcp_lengths][: len(content)]
    )


@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60), st.integers(1, 6))
@settings(deadline=None, database=None)
def test_induced_sorting_matches_naive_suffix_sort(symbols, copies):
    assert_sorted_suffixes(bytes(symbols) * copies)


@pytest.mark.parametrize(
    "content",
    [generate_text(700, 1).encode() * 2, b"a" * 900, bytes(range(256)) * 3],
    ids=len,
)
def test_induced_sorting_handles_texts_scanned_in_blocks(content):
    assert_sorted_suffixes(content)


def test_handles_duplicate_documents_repeated_passages_and_edge_case_rows(spark):
    passage = generate_text(60, 1)
    long_text = generate_text(40_000, 2)
    texts = {
        9: f"{generate_text(30, 3)} {passage} {generate_text(30, 4)}",
        -4: passage,
        5: passage,
        6: None,
        7: "",
        8: "x" * 20_000,
        10: "abcdefg" * 16,
        11: long_text + long_text[1000:9000],
        12: passage.encode()[:99].decode(errors="ignore"),
        13: "é" + generate_text(40, 5) + "é",
        14: "ĩ" + generate_text(40, 5) + "è",
        15: "p" * 50 + "q" * 10,
        16: "r" * 10 + "s" * 50,
        17: "p" * 50 + "q" * 10 + "r" * 10 + "s" * 50,
    }
    docs_df = make_documents_df(spark, [*texts.items(), (9, texts[9]), (None, passage)])
    result_df = repeats.remove_repeats(
        with_conflicting_columns(docs_df, "start", "content", "removed_spans"),
        shard_bytes=2000,
    )
    assert_matches_brute_force(result_df.collect(), texts, 100)


@pytest.mark.parametrize(("length", "shard_bytes"), [(16, 4000), (16, 40), (1, 300)])
def test_finds_all_repeats_when_routes_are_split_across_shards(
    spark, many_partitions, length, shard_bytes
):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randint(0, 90)))
        for doc_id in range(300)
    }
    result_df = repeats.remove_repeats(
        make_documents_df(spark, texts.items()), length, shard_bytes
    )
    assert_matches_brute_force(result_df.collect(), texts, length)


def make_near_duplicates(count: int) -> dict[int, str]:
    original, rng = words(90, 7), random.Random(count)
    edits = (
        dict(zip(rng.sample(range(90), 2), words(2, seed)))
        for seed in range(100, 100 + count)
    )
    return dict(
        enumerate(
            " ".join(edit.get(i, word) for i, word in enumerate(original))
            for edit in edits
        )
    )


def test_intermediate_row_counts_scale_linearly_with_near_duplicates(
    spark, many_partitions, stored_rows
):
    """Routes fit in one shard for the smaller corpus and overflow it for the larger. Only the first four steps use joins."""
    row_counts = []
    for count in (1500, 3000):
        texts = make_near_duplicates(count)
        result_df = repeats.remove_repeats(
            make_documents_df(spark, texts.items()), shard_bytes=1 << 17
        )
        assert_matches_brute_force(result_df.collect(), texts, 100)
        row_counts.append(list(stored_rows))
        stored_rows.clear()
    small_counts, large_counts = row_counts
    assert all(
        large < 2.1 * small for small, large in zip(small_counts[:4], large_counts[:4])
    ), row_counts
    assert sum(large_counts) < 2.3 * sum(small_counts), row_counts
    assert large_counts[3:] == sorted(large_counts[3:], reverse=True)


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).collect() == []


def test_duplicate_doc_ids_resolve_to_max_text(spark):
    texts = {
        1: "z" + generate_text(40, 1),
        2: generate_text(40, 2),
        3: generate_text(40, 1),
    }
    result_df = repeats.remove_repeats(
        make_documents_df(spark, [(1, "a" + texts[2]), *texts.items(), (1, None)])
    )
    assert_matches_brute_force(result_df.collect(), texts, 100)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(columns["doc_id"], columns["text"]))
    expected = []
    for doc_id, spans in spans_by_brute_force(texts, 100).items():
        kept_bytes = content = (texts[doc_id] or "").encode()
        for start, end in reversed(spans):
            kept_bytes = kept_bytes[:start] + kept_bytes[end:]
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_bytes(spark, sample_dir).collect()) == expected
