import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passerby.llm import jaccard, queries
from passerby.llm.jaccard import SimilarityConfig
from passerby.llm.shingles import shingle_sets
from passerby.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def build_shingles(text: str | None, size: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def links_by_brute_force(
    shingles_by_id: dict[int, frozenset], percent: int
) -> set[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        return (overlap := len(left & right)) > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    return {
        (high, low)
        for low, high in combinations(sorted(shingles_by_id), 2)
        if is_similar(shingles_by_id[low], shingles_by_id[high])
    }


def groups_by_brute_force(
    texts: dict[int, str | None], config: SimilarityConfig
) -> list[tuple[int, int, int]]:
    shingles_by_id = {
        doc_id: build_shingles(text, config.words) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for left_id, right_id in links_by_brute_force(shingles_by_id, config.percent):
        merged = groups[left_id] | groups[right_id]
        groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), min(group))
        for doc_id, group in groups.items()
    )


def make_chained_near_duplicates(count: int) -> dict[int, str]:
    """Generate chains of near-duplicates, each copying an earlier text with up to three word edits.

    This yields many candidate pairs, only some of which meet the similarity threshold.
    """
    rng = random.Random(1)
    versions = [words(60, 1), words(70, 2)]
    for i in range(count):
        variant = list(rng.choice(versions))
        for _ in range(rng.choice([0, 1, 1, 1, 3])):
            variant[rng.randrange(len(variant))] = f"edit{i}"
        versions.append(variant)
    rng.shuffle(versions)
    return dict(enumerate(map(" ".join, versions)))


@given(
    st.lists(
        st.none() | st.text("aAé\0\x1f\xa0 \t\n\x0b", max_size=40),
        min_size=2,
        max_size=5,
    ),
    st.integers(1, 4),
)
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), size)
    ]
    unhashed = [build_shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_thresholds_short_texts_and_edge_cases(spark):
    base_words = words(24, 1)
    long_text_words = words(30_000, 2)
    texts = {
        3: " ".join(base_words),
        -1: " ".join(base_words[:20]),
        4: " ".join(base_words[5:]),
        5: "Two  words",
        6: "two\tWORDS\n",
        7: "É",
        8: "é",
        9: None,
        10: "",
        11: " \n",
        12: " \n",
        13: " ".join(long_text_words),
        14: " ".join(words(2000, 3) + long_text_words[2000:]),
    }
    df = make_documents_df(
        spark, [*texts.items(), (3, texts[3]), (5, "One"), (7, None), (None, texts[3])]
    )
    actual = sorted(
        jaccard.find_similar_groups(
            with_conflicting_columns(df, "digest", "n_shingles", "component_id")
        ).collect()
    )
    assert actual == groups_by_brute_force(texts, SimilarityConfig())
    assert [row.doc_id for row in actual if row.doc_id != row.component_id] == [
        3,
        6,
        14,
    ]


@pytest.mark.parametrize("boundary", [0, 9, 99])
def test_groups_match_brute_force_across_size_boundaries_with_small_blocks(
    spark, monkeypatch, boundary
):
    monkeypatch.setattr(jaccard, "size_boundary", lambda prefixes: boundary)
    texts = make_chained_near_duplicates(150)
    actual = jaccard.find_similar_groups(
        make_documents_df(spark, texts.items()), block_sets=4
    ).collect()
    assert sorted(actual) == groups_by_brute_force(texts, SimilarityConfig())


@pytest.mark.parametrize(
    "own_words", [range(20, 21), range(8, 40)], ids=["equal lengths", "mixed lengths"]
)
def test_verification_cost_is_linear_for_templated_pages(spark, monkeypatch, own_words):
    original_verify = jaccard._verify
    cell_row_counts = []

    def verify_spy(cells_df, *args, **kwargs):
        cell_row_counts.append(cells_df.count())
        return original_verify(cells_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    texts = {
        n: f"{generate_text(180, 1)} {generate_text(own_words[n % len(own_words)], 1000 + n)}"
        for n in range(-200, 200)
    }
    actual = jaccard.find_similar_groups(
        make_documents_df(spark, texts.items()), SimilarityConfig(4, 85), block_sets=16
    ).collect()
    assert sorted(actual) == groups_by_brute_force(texts, SimilarityConfig(4, 85))
    assert sum(cell_row_counts) <= len(texts)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = (
        make_chained_near_duplicates(60)
        | {100: "one", 101: "one two"}
        | dict.fromkeys(range(200, 900), generate_text(30, 7))
    )
    pairs_df, membership_df = jaccard.find_similar_pairs(
        make_documents_df(spark, texts.items()), SimilarityConfig(1, 50), block_sets=8
    )
    first_id_by_shingles = {
        build_shingles(text, 1): doc_id for doc_id, text in reversed(texts.items())
    }
    assert {row.doc_id: row.set_id for row in membership_df.collect()} == {
        doc_id: first_id_by_shingles[build_shingles(text, 1)]
        for doc_id, text in texts.items()
    }
    expected = links_by_brute_force(
        {doc_id: shingles for shingles, doc_id in first_id_by_shingles.items()}, 50
    )
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(expected)


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length: int) -> int:
        rows = [(size, (size - 1) * list_length) for size in (2, 8, 40, 300)]
        return jaccard.size_boundary(
            create_local_df(spark, rows, {"size": "int", "entries": "long"})
        )

    assert [compute_boundary(length) for length in (2, 1000, 5000, 100_000)] == [
        2,
        8,
        40,
        300,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similar_groups(make_documents_df(spark, [])).collect() == []
    assert [
        df.collect() for df in jaccard.find_similar_pairs(make_documents_df(spark, []))
    ] == [[], []]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = groups_by_brute_force(
        dict(zip(documents["doc_id"], documents["text"])), SimilarityConfig(4, 85)
    )
    assert sorted(queries.similar_documents(spark, sample_dir).collect()) == expected
