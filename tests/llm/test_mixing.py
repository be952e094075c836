import random
from collections import Counter

import pytest

from passerby.llm import queries
from passerby.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from passerby.sources.tables import create_local_df
from tests.compare import get_query_plan
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1}),
    MixtureLevel("lang", {"en": 2, "de": 1}),
    MixtureLevel("source", {"spam": 0}),
]


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ((900, 900, 900, 900), (300, 300, 300, 300)),
        ((100, 900, 900, 900), (100, 500, 300, 300)),
        ((100, 200, 900, 900), (100, 200, 600, 300)),
        ((100, 200, 150, 900), (100, 200, 150, 750)),
        ((100, 200, 150, 50), (100, 200, 150, 50)),
    ],
    ids=[
        "no shortage",
        "a sibling makes it up",
        "then the next language",
        "then the other domain",
        "nobody can",
    ],
)
def test_reallocates_shortfall_to_nearest_leaves(spark, supplies, expected):
    paths = [
        ["web", "en", "a"],
        ["web", "en", "b"],
        ["web", "de", "c"],
        ["books", None, "d"],
        ["web", "en", "spam"],
    ]
    leaves_df = create_local_df(
        spark,
        list(zip(paths, (*supplies, 5000))),
        {"path": "array<string>", "supply": "long"},
    )
    budgets = {
        row.path[-1]: row.budget
        for row in allocate_leaf_budgets(
            leaves_df, MIXTURE_LEVELS, 1200, 1, 1
        ).collect()
    }
    assert budgets == dict(zip("abcd", expected), spam=0)


def budgets_by_brute_force(
    supplies: dict[tuple, int], levels: list[MixtureLevel], budget: float
) -> dict[tuple, float]:
    """Allocate the budget by weight, capping each child at its supply and redistributing the excess to its siblings."""
    if not levels:
        return {(): budget}
    subtrees = {
        path[0]: {leaf[1:]: supplies[leaf] for leaf in supplies if leaf[0] == path[0]}
        for path in supplies
    }
    allocated = dict.fromkeys(subtrees, 0.0)
    while budget > 1e-6 and (
        unsaturated := [
            name for name in subtrees if allocated[name] < sum(subtrees[name].values())
        ]
    ):
        budget_per_weight = budget / sum(
            levels[0].weights[name] for name in unsaturated
        )
        for name in unsaturated:
            share = min(
                allocated[name] + budget_per_weight * levels[0].weights[name],
                sum(subtrees[name].values()),
            )
            budget, allocated[name] = budget - share + allocated[name], share
    subtree_budgets = {
        name: budgets_by_brute_force(subtrees[name], levels[1:], allocated[name])
        for name in subtrees
    }
    return {
        (name, *path): share
        for name, leaf_budgets in subtree_budgets.items()
        for path, share in leaf_budgets.items()
    }


@pytest.mark.parametrize("corpus_share", [0.2, 0.6, 0.95])
def test_budgets_match_brute_force_on_random_trees(spark, corpus_share):
    rng = random.Random(corpus_share)
    supplies = {
        tuple(rng.choices("abcd", k=3)): int(10 ** rng.uniform(1, 5)) for _ in range(40)
    }
    levels = [
        MixtureLevel(level, {name: rng.uniform(0.1, 5) for name in "abcd"})
        for level in ("domain", "lang", "source")
    ]
    leaves_df = create_local_df(
        spark, list(supplies.items()), {"path": "array<string>", "supply": "long"}
    )
    actual = {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(
            leaves_df, levels, None, corpus_share, 1
        ).collect()
    }
    expected = budgets_by_brute_force(
        supplies, levels, corpus_share * sum(supplies.values())
    )
    assert actual == pytest.approx(expected, abs=0.51)


def test_samples_each_leaf_in_seeded_epoch_order_up_to_token_budget(
    spark, many_partitions
):
    token_counts = {doc_id: 1 + doc_id * 7 % 23 for doc_id in range(900)}
    source_by_id = {doc_id: "hot" if doc_id % 10 else "rare" for doc_id in token_counts}
    rows = [
        (doc_id, generate_text(num_tokens, doc_id), "en", source_by_id[doc_id], 0)
        for doc_id, num_tokens in token_counts.items()
    ]
    df = create_local_df(spark, rows, DOCUMENT_COLUMNS)
    hashed_rows = df.selectExpr(
        "doc_id", "explode(sequence(0L, 3L)) AS epoch", "xxhash64(5L, epoch, doc_id)"
    ).collect()

    expected = []
    for source, num_buckets, budget in (("hot", 29, 6000), ("rare", 10, 3000)):
        for doc_id, epoch, _ in sorted(
            hashed_rows, key=lambda row: (row.epoch, row[2] % num_buckets, row[2])
        ):
            if source_by_id[doc_id] == source:
                expected += [(doc_id, epoch)] * (token_counts[doc_id] / 2 <= budget)
                budget -= token_counts[doc_id]
    mixture_df = sample_mixture(
        df.repartition(5),
        [MixtureLevel("source", {"hot": 2})],
        total_tokens=9000,
        max_epochs=4,
        seed=5,
    )
    assert sorted(mixture_df.select("doc_id", "epoch").collect()) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a b", None, None, 3),
        (2, None, None, None, None),
        (3, generate_text(50_000, 1), "en", "x", 0),
    ]
    extra_rows = [
        rows[0],
        (1, "a", "de", "y", 1),
        (None, "no id", "en", "x", 5),
        (4, "", "en", "wordless", 0),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, rows + extra_rows, DOCUMENT_COLUMNS),
        "path",
        "tokens",
        "epoch",
        "document",
    )
    mixture_df = sample_mixture(
        df, [MixtureLevel("lang"), MixtureLevel("source")], corpus_share=9, max_epochs=2
    )
    assert mixture_df.columns == df.columns
    assert sorted((row.doc_id, row.epoch) for row in mixture_df.collect()) == [
        (n, e) for n in (1, 2, 3) for e in (0, 1)
    ]
    assert {row.text for row in mixture_df.filter("doc_id = 1").collect()} == {"a b"}


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(make_documents_df(spark, []), queries.target_mixture()).collect()
        == []
    )


def test_sample_mixture_matches_language_weights_without_python_udfs(spark, sample_dir):
    mixture_df = queries.source_mixture(spark, sample_dir)
    chars_by_lang = Counter()
    for row in mixture_df.collect():
        chars_by_lang[row.lang] += row.n_chars
    assert chars_by_lang["en"] / chars_by_lang.total() == pytest.approx(0.5, abs=0.05)
    assert "Python" not in get_query_plan(mixture_df)
