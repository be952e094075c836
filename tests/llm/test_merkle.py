import hashlib
import random
import re
from itertools import zip_longest

from pyspark.sql.functions import col

from passerby.llm.merkle import (
    compute_fingerprints,
    first_changed_paragraph,
    dice_similarity,
    diff_paragraphs,
    merkle_tree,
    serialize_tree,
)
from passerby.llm.scratch import keep
from passerby.sources.tables import create_local_df
from tests.compare import get_query_plan
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def root_by_hand(text: str | None) -> str:
    def hash_node(level: str, children) -> str:
        return hashlib.sha256((level + "".join(children)).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        if line.startswith("#"):
            sections.append([])
        sentences = re.findall(r".*?(?:[.!?] |。)|.+", line) or [""]
        sections[-1].append(
            hash_node("p", (hash_node("s", sentence) for sentence in sentences))
        )
        if not line.strip() or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node("r", (hash_node("c", section) for section in sections if section))


def compare_tree_pairs(spark, pairs: list[tuple[str, str]]) -> list:
    pairs_df = create_local_df(spark, pairs, {"one": "string", "other": "string"})
    trees_df = pairs_df.select(
        *(merkle_tree(col(name)).alias(name) for name in pairs_df.columns)
    )
    similarity = dice_similarity(
        serialize_tree(trees_df.one), serialize_tree(trees_df.other)
    )
    return trees_df.select(
        similarity, first_changed_paragraph(trees_df.one, trees_df.other)
    ).collect()


def test_root_hashes_match_reference_for_typical_and_edge_case_rows(spark):
    long_text = "\n".join(
        f"{generate_text(6, n)}. {generate_text(5, -n)}?" for n in range(20_000)
    )
    texts = [
        None,
        "",
        "\n",
        "a",
        "A",
        "a ",
        "a\n",
        "a.b",
        "a.\nb",
        "...",
        "# T\nx. y!\n\nz\n# U",
        long_text,
        "x" * 10**6,
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (3, "a"), (3, "B"), (None, "a")]),
        "tree",
    )
    roots_df = compute_fingerprints(df).select("doc_id", "tree.root")
    assert sorted(roots_df.collect()) == list(enumerate(map(root_by_hand, texts)))
    assert len(set(map(root_by_hand, texts))) == len(
        texts
    ) - 1 and "Python" not in get_query_plan(roots_df)
    empty_df = compute_fingerprints(make_documents_df(spark, []))
    assert empty_df.collect() == diff_paragraphs(empty_df, empty_df).collect() == []


def test_serialized_tree_preserves_nesting(spark):
    text = "One. Two.\n# Three"
    serialized = (
        make_documents_df(spark, [(1, text)])
        .select(serialize_tree(merkle_tree(col("text"))))
        .first()[0]
    )
    assert (
        serialized.startswith(root_by_hand(text))
        and re.sub(r"\w+", "n", serialized) == "n(n(n(n n)) n(n(n)))"
    )


def test_similarity_decreases_with_more_edits(spark):
    def make_text(num_edits: int) -> str:
        return "".join(
            f"{generate_text(8, n + 100 * (n < num_edits))}." + " \n"[n % 4 == 3]
            for n in range(39)
        )

    similarities = [
        row[0]
        for row in compare_tree_pairs(
            spark,
            [
                (make_text(0).strip(), make_text(num_edits).strip())
                for num_edits in (0, 1, 13, 30, 39)
            ],
        )
    ]
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_first_changed_paragraph_matches_first_differing_line(spark):
    rng, pairs = random.Random(0), []
    for _ in range(300):
        lines = rng.choices(["", "a", "b.", "# c", "d", "e"], k=rng.randint(1, 12))
        pairs.append(
            (
                lines,
                lines[: rng.randint(0, 12)]
                + rng.choices(["", "a", "# z"], k=rng.randint(0, 2))
                or [""],
            )
        )
    pairs += [pair[::-1] for pair in pairs]
    expected = [
        next((n for n, (a, b) in enumerate(zip_longest(*pair)) if a != b), None)
        for pair in pairs
    ]
    assert [
        row[1]
        for row in compare_tree_pairs(
            spark, [tuple(map("\n".join, pair)) for pair in pairs]
        )
    ] == expected


def test_diff_reports_all_added_and_removed_paragraphs(spark):
    lines = [generate_text(9, n) for n in range(200)]
    edited_lines = [
        *lines[:20],
        "inserted",
        *lines[20:90],
        "rewritten",
        *lines[91:150],
        *lines[151:],
    ]
    old_df = keep(
        compute_fingerprints(
            make_documents_df(spark, [(1, "\n".join(lines)), (2, "same"), (3, "gone")])
        )
    )
    new_df = keep(
        compute_fingerprints(
            make_documents_df(spark, [(1, "\n".join(edited_lines)), (2, "same")])
        )
    )
    actual = sorted(diff_paragraphs(old_df, new_df).drop("section").collect())
    assert actual == [
        (1, "added", 20),
        (1, "added", 91),
        (1, "removed", 90),
        (1, "removed", 150),
        (3, "removed", 0),
    ]
