import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from passerby.llm import queries
from passerby.llm.divergence import AuditConfig, audit_sources
from passerby.llm.pattern_tree import PatternTree
from passerby.sources.tables import create_local_df
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import with_conflicting_columns, words

COLUMNS = dict.fromkeys(("lang", "source", "text"), "string")


def audit_by_brute_force(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    term_counts = defaultdict(Counter)
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang, source].update(terms)
        doc_frequencies[lang].update(set(terms))

    def compute_shares(lang: str, counts: Counter) -> dict[str, int]:
        smoothed = {
            term: counts[term] + config.smoothing
            for term, n in doc_frequencies[lang].items()
            if n >= config.min_documents
        }
        return {
            term: 1 + 10**9 * count // sum(smoothed.values())
            for term, count in smoothed.items()
        }

    expected = []
    for (lang, source), counts in term_counts.items():
        counts_by_source = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in term_counts.items()
            if peer_lang == lang
        }
        source_shares, lang_shares = compute_shares(lang, counts), compute_shares(
            lang, sum(counts_by_source.values(), Counter())
        )
        peer_shares = {
            peer: compute_shares(lang, peer_counts)
            for peer, peer_counts in counts_by_source.items()
            if peer != source
        }
        distances = {
            peer: sum(abs(source_shares[term] - shares[term]) for term in source_shares)
            for peer, shares in peer_shares.items()
        }
        terms = {
            term: source_shares[term] - lang_shares[term]
            for term in source_shares
            if counts[term] and source_shares[term] > lang_shares[term]
        }
        for part, values, limit in (
            ("pair", distances, None),
            ("term", terms, config.top_terms),
        ):
            ranked = sorted(
                values.items(), key=lambda item: (-item[1], item[0].encode())
            )[:limit]
            expected += [
                (lang, source, part, *item, rank) for rank, item in enumerate(ranked, 1)
            ]
    return sorted(expected)


def test_pattern_tree_shares_prefixes_and_counts_all_pairs():
    rows = {(1, 2, 3): 5, (1, 2, 4): 2, (1, 3): 1, (2, 3): 7, (): 3}
    tree = PatternTree()
    actual = Counter()
    expected = Counter()
    for items, multiplicity in rows.items():
        tree.insert(items, multiplicity)
        expected.update(dict.fromkeys(combinations(items, 2), multiplicity))
    weighted_pairs = [pair for batch in tree.combinations() for pair in zip(*batch)]
    for item, ancestor, weight in weighted_pairs:
        actual[ancestor, item] += weight
    assert actual == expected and (len(tree), len(weighted_pairs)) == (7, 7)
    assert list(PatternTree().combinations()) == []


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = [*words(40, 1), "Ab", "aB", "É", "é", "🙂", "￮", "x1y", "a_b@c[d`e{f"]
    sources = [None, "", "hot", "hot", "hot", "b", "B", "é", "z"]
    texts = (
        " ".join(rng.choices(vocabulary, range(48, 0, -1), k=rng.randint(0, 12)))
        for _ in range(300)
    )
    rows = [
        (rng.choice(["en", "en", "de", None]), rng.choice(sources), text)
        for text in texts
    ]
    tied_rows = [
        ("en", source, " ".join(vocabulary)) for source in ("twin 1", "twin 2")
    ]
    sparse_rows = [
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        ("fr", "a", "rare"),
        ("fr", "b", ""),
        ("it", "a", "x"),
    ]
    return [
        *rows,
        *rows[:20],
        *tied_rows,
        *sparse_rows,
        ("de", "long", "ab " * 400_000 + "z" * 100_000),
    ]


@pytest.mark.parametrize("block_sources", [256, 3])
def test_edge_cases_and_ties_match_brute_force_across_block_sizes(spark, block_sources):
    rows = make_mixed_rows()
    config = AuditConfig(min_documents=4, top_terms=6)
    df = with_conflicting_columns(
        create_local_df(spark, rows, COLUMNS),
        "term",
        "share",
        "rank",
        "value",
        "number",
    )
    assert sorted(
        audit_sources(df, config, block_sources).collect()
    ) == audit_by_brute_force(rows, config)


def test_matches_brute_force_with_broadcast_joins_disabled(
    spark, no_broadcasts, many_partitions
):
    rows = make_mixed_rows()[:120]
    config = AuditConfig(min_documents=3, smoothing=1)
    result_df = audit_sources(
        create_local_df(spark, rows, COLUMNS), config, block_sources=5
    )
    assert sorted(result_df.collect()) == audit_by_brute_force(rows, config)


def test_share_is_exact_when_scaled_count_overflows_long(spark):
    count, total = 7 * 10**13 + 1, 9 * 10**14 + 7
    share_df = spark.sql(
        f"SELECT {AuditConfig().share(f'{count}L', f'{total}L')} FROM VALUES (1000L) AS t(vocabulary)"
    )
    assert share_df.first()[0] == 1 + 10**9 * (count + 5) // (total + 5000)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_local_df(spark, [], COLUMNS)).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.source_divergence(spark, sample_dir)
    assert_matches_sql(
        result_df, connect_duckdb(sample_dir), queries.SOURCE_DIVERGENCE_SQL
    )
