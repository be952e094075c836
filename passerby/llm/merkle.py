"""Merkle tree document fingerprints, using only DataFrame operations.

A text is split into sections, sections into paragraphs (one per line), and paragraphs into sentences. A sentence's
digest is the SHA-256 of its text, and each parent node's is the SHA-256 of its children's digests. Text is not
normalised, so two roots are equal exactly when the texts are, and edits are found by following the differing branches.

A section ends at a blank line, before a heading, or after a paragraph whose digest is below a threshold. Boundaries are
therefore content-defined, and inserting a paragraph changes only its own section.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from passerby.llm.frames import let_bind, deduplicate_documents

_SENTENCE_BOUNDARY = r"(?<=[.!?] |。)(?!\z)"
# Number of hex digits kept for each non-root node in a serialized fingerprint.
_SHORT_DIGEST_LENGTH = 12
# Two of the sixteen leading hex digits sort below this, so sections of unstructured text average eight paragraphs.
_SECTION_BOUNDARY_THRESHOLD = "2"


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of hex digests, treating null as empty.

    The struct holds the ``root``; the ``sections``, each with its ``digest``, zero-based ``first`` paragraph index and
    paragraph ``count``; the digests of all ``paragraphs`` in order; and the digests of each paragraph's ``sentences``.
    """
    lines = split(coalesce(text, lit("")), "\n")
    return let_bind(
        transform(lines, lambda line: _build_paragraph_node(line)), _build_tree
    )


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and Merkle ``tree`` of each document.

    Null text is treated as empty. Duplicate ids are resolved to the row with the greatest text, rows with a null id
    are dropped, other columns are ignored, and empty input returns no rows. Texts are never truncated before
    hashing.
    """
    return deduplicate_documents(documents).select(
        "doc_id", merkle_tree(col("text")).alias("tree")
    )


def serialize_tree(tree: Column) -> Column:
    """Serialize a tree to a string of the form ``root(section(paragraph(sentence ...) ...) ...)``."""

    def format_node(label: Column, children: Column) -> Column:
        return concat(label, lit("("), array_join(children, " "), lit(")"))

    def format_paragraph(digest: Column, sentences: Column) -> Column:
        return format_node(_short_digest(digest), transform(sentences, _short_digest))

    def format_section(section: Column) -> Column:
        sentences = F.slice(tree["sentences"], section["first"] + 1, section["count"])
        return format_node(
            _short_digest(section["digest"]),
            zip_with(_section_paragraphs(tree, section), sentences, format_paragraph),
        )

    return format_node(tree["root"], transform(tree["sections"], format_section))


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of the distinct nodes of two ``serialize_tree`` strings; only equal texts score 1."""

    def distinct_nodes(fingerprint: Column) -> Column:
        space_delimited = replace(replace(fingerprint, lit(")")), lit("("), lit(" "))
        return array_distinct(split(space_delimited, " "))

    def dice_coefficient(sets: Column) -> Column:
        return (
            2
            * size(array_intersect(sets[0], sets[1]))
            / (size(sets[0]) + size(sets[1]))
        )

    return let_bind(
        array(distinct_nodes(left), distinct_nodes(right)), dice_coefficient
    )


def first_changed_paragraph(left: Column, right: Column) -> Column:
    """Return the zero-based index of the first paragraph where two trees differ, or null if their roots are equal."""

    def find_in_section(section_index: Column) -> Column:
        left_digests, right_digests = (
            _section_paragraphs(tree, get(tree["sections"], section_index))
            for tree in (left, right)
        )
        return coalesce(
            get(left["sections"], section_index)["first"]
            + _common_prefix_length(left_digests, right_digests),
            least(size(left["paragraphs"]), size(right["paragraphs"])),
        )

    first_changed_section = _common_prefix_length(
        left["sections"]["digest"], right["sections"]["digest"]
    )
    return when(
        left["root"] != right["root"], let_bind(first_changed_section, find_in_section)
    )


def diff_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two corpus versions, given their stored ``compute_fingerprints`` output.

    Only documents whose roots differ are exploded, and within them only the sections missing from the other version.
    Each row has the ``doc_id``, the ``change`` (removed or added) and the ``section`` and ``paragraph`` indices in the
    version that contains it. Paragraphs that were only moved or repeated are not reported.
    """
    sides = [
        trees.selectExpr("doc_id", "tree.root AS digest", "tree")
        for trees in (old, new)
    ]
    for explode_children in (_explode_sections, _explode_paragraphs):
        sides = [
            explode_children(unmatched) for unmatched in _find_unmatched_nodes(*sides)
        ]
    removed, added = _find_unmatched_nodes(*sides)
    changes = removed.withColumn("change", lit("removed")).union(
        added.withColumn("change", lit("added"))
    )
    return changes.select("doc_id", "change", "section", "paragraph")


def _node_digest(level: str, children: Column) -> Column:
    """Hash a node, prefixing its level tag so that nodes at different levels cannot collide (domain separation)."""
    return sha2(concat_ws("", lit(level), children), 256)


def _short_digest(digest: Column) -> Column:
    return digest.substr(1, _SHORT_DIGEST_LENGTH)


def _build_paragraph_node(line: Column) -> Column:
    def build_node(sentences: Column) -> Column:
        return struct(
            _node_digest("p", sentences).alias("digest"),
            sentences.alias("sentences"),
            ((trim(line) == "") | (line == "\r")).alias("is_blank"),
            line.startswith("#").alias("is_heading"),
        )

    return let_bind(
        transform(
            split(line, _SENTENCE_BOUNDARY),
            lambda sentence: _node_digest("s", sentence),
        ),
        build_node,
    )


def _build_tree(paragraphs: Column) -> Column:
    def is_section_end(end: Column) -> Column:
        last = paragraphs[end - 1]
        following = get(paragraphs, end)
        return (
            following.isNull()
            | last["is_blank"]
            | following["is_heading"]
            | (last["digest"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(start: Column, end: Column) -> Column:
        digest = _node_digest(
            "c", F.slice(paragraphs, start + 1, end - start)["digest"]
        )
        return struct(
            digest.alias("digest"), start.alias("first"), (end - start).alias("count")
        )

    def build_sections(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, index: build_section(
                coalesce(get(ends, index - 1), lit(0)), end
            ),
        )

    def build_root(sections: Column) -> Column:
        return struct(
            _node_digest("r", sections["digest"]).alias("root"),
            sections.alias("sections"),
            paragraphs["digest"].alias("paragraphs"),
            paragraphs["sentences"].alias("sentences"),
        )

    return let_bind(
        let_bind(
            F.filter(sequence(lit(1), size(paragraphs)), is_section_end), build_sections
        ),
        build_root,
    )


def _section_paragraphs(tree: Column, section: Column) -> Column:
    return F.slice(tree["paragraphs"], section["first"] + 1, section["count"])


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading digests that two arrays share. The arrays must differ."""
    return (
        array_position(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False) - 1
    ).cast("int")


def _find_unmatched_nodes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Return, for each side, the nodes that are missing from the same document on the other side."""
    join_keys = ["doc_id", "digest"]
    return [
        df.join(other.select(join_keys), join_keys, "left_anti")
        for df, other in ((left, right), (right, left))
    ]


def _explode_sections(documents: DataFrame) -> DataFrame:
    tree = col("tree")
    sections = transform(
        tree["sections"],
        lambda section: section.withField(
            "paragraphs", _section_paragraphs(tree, section)
        ),
    )
    return documents.select(
        "doc_id", posexplode(sections).alias("section", "node")
    ).select("*", "node.*")


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    exploded = sections.selectExpr(
        "doc_id", "section", "first", "posexplode(paragraphs) AS (place, digest)"
    )
    return exploded.selectExpr(
        "doc_id", "digest", "section", "first + place AS paragraph"
    )
