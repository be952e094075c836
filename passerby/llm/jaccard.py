"""Exact Jaccard self-join on word shingles, using the size-aware algorithm of Deng, Tao and Li (2018).

1. Deduplicate: documents with identical shingle sets collapse into one set, identified by the smallest ``doc_id``.
2. Prefilter: use a sample of each set to drop the sets that overlap too little with the rest of the corpus.
3. Reduce each remaining set to a *prefix* of its rarest shared shingles. Similar sets share at least two of these.
4. *Small* prefixes enumerate their 2-subsets, while *large* ones scan the posting list of each of their shingles.
   The size boundary between the two is chosen to minimize the estimated cost.
5. Sets that share a subset or posting list are candidates if they pass a positional filter: enough shingles must
   follow the match to reach the threshold for the other set's size. This rejects pages that share only a template.
   Candidates are never expanded into pairs: those with the same smallest member form a *group*, whose overlaps are
   computed exactly in cells of bounded size.

No step introduces false negatives. Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from passerby.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    run_starts,
    slice_batches_by_bytes,
)
from passerby.llm.frames import (
    broadcast_if_small,
    join_summary,
    row_count,
    deduplicate_documents,
)
from passerby.llm.scratch import ScratchDir, keep
from passerby.llm.shingles import shingle_sets
from passerby.operators.components import connected_components
from passerby.operators.joins import join_lookup

# Target number of sets per block of a candidate group. Blocks hold fewer sets when the sets are large.
SETS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 1 << 19
# Shuffling one subset or posting costs about as much as scanning this many posting list entries within a task.
_ROW_COST = 128
_POSTING_LIST_BATCH_SIZE = 4096
# Pack a set's size and id into one decimal: min() can hash-aggregate a decimal, but would need a sort for a struct.
_ID_SPACE_SIZE = 1 << 64
_SIZE_ID_SORT_KEY = (
    f"int(n_shingles) * {_ID_SPACE_SIZE} + ({_ID_SPACE_SIZE // 2} + set_id)"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the minimum Jaccard index, in ``percent``, for two documents to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 1 to 100 percent."
            )

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum number of shingles that a set of this size shares with any similar set."""
        return f"((({size}) * {self.percent} + 99) DIV 100)"

    def largest_partner(self, size: str, overlap: str) -> str:
        """Return SQL for the size of the largest set that can match a set of this size with the given overlap."""
        return f"((({overlap}) * {100 + self.percent}) DIV {self.percent} - ({size}))"


def find_similar_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Texts that are null or have no words match nothing, not even each other. Duplicate ids are resolved to the row
    with the greatest text, rows with a null id are dropped, other columns are ignored, and empty input returns no
    rows. Texts are never truncated before shingling.

    Large groups are first verified block by block. Only the sets outside a group's largest component then need
    comparing with the other blocks, so a large cluster of near-duplicates takes roughly linear work.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        membership, sets, groups = _generate_candidates(
            deduplicate_documents(documents), similarity, block_sets, scratch
        )
        cells = _materialize_lookup(_blocks(groups), scratch)
        components = connected_components(
            scratch.store(_verify(cells, sets, similarity, every_link=False))
        )
        large_groups = groups.filter("blocks > 1")
        if not large_groups.isEmpty():
            cells = _block_pairs(
                _flag_largest_component(large_groups, components, scratch),
                block_sets,
                scratch,
            )
            new_edges = scratch.store(
                _verify(cells, sets, similarity, every_link=False).filter(
                    "node <> other"
                )
            )
            components = (
                components
                if new_edges.isEmpty()
                else scratch.store(_merge_components(components, new_edges))
            )

        component_id_expr = "coalesce(smallest, set_id) AS component_id"
        with_min_id = membership.classes.join(
            _min_id_per_component(components, scratch), "set_id", "left"
        )
        classes = with_min_id.selectExpr("digest", "n_rows", component_id_expr)
        return keep(membership.spread(scratch.store(classes), "component_id"))


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the mapping from documents to sets.

    The pairs have ``set_id`` > ``other_id`` and their ``jaccard``; the mapping has ``doc_id``, ``n_shingles`` and
    ``set_id``. Edge cases are handled as in ``find_similar_groups``. Prefer that function when groups are enough,
    because n near-duplicates produce up to n² pairs.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        membership, sets, groups = _generate_candidates(
            deduplicate_documents(documents), similarity, block_sets, scratch
        )
        cells = _block_pairs(
            groups.selectExpr("*", "set_id AS node", "false AS in_core"),
            block_sets,
            scratch,
        )
        pairs = (
            _verify(cells, sets, similarity, every_link=True)
            .distinct()
            .toDF("set_id", "other_id", "jaccard")
        )
        return keep(pairs), keep(membership.spread(membership.classes, "set_id"))


def size_boundary(prefixes: DataFrame) -> int:
    """Return the largest prefix size that should enumerate subsets rather than scan posting lists.

    Enumerating costs one row per subset. Scanning costs one row per posting list, plus the ``entries`` in those
    lists. Costs are summed over logarithmic size buckets, four per doubling, so at most 128 rows are collected.
    """
    saving_expr = f"sum({_ROW_COST} * (size - 1) * (1 - size / 2) + entries) AS saving"
    buckets = prefixes.groupBy(expr("ceil(4 * log2(size))")).agg(
        F.max("size").alias("size"), expr(saving_expr)
    )
    rows = sorted(buckets.select("size", "saving").collect())
    return max(
        zip(
            accumulate((row.saving for row in rows), initial=0),
            [0, *(row.size for row in rows)],
        )
    )[1]


@dataclass(frozen=True)
class _Membership:
    """Mapping from each document to its set digest, and from each digest to its ``set_id`` and document count."""

    sketches: DataFrame
    classes: DataFrame

    def spread(self, classes: DataFrame, label_col: str) -> DataFrame:
        """Join each set's ``label_col`` onto its documents. Documents without shingles get their own id."""
        joined = join_summary(self.sketches.drop("sample"), classes, "digest")
        return joined.selectExpr(
            "doc_id",
            "n_shingles",
            f"if(n_shingles > 0, {label_col}, doc_id) AS {label_col}",
        )


def _generate_candidates(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_sets: int,
    scratch: ScratchDir,
) -> tuple[_Membership, DataFrame, DataFrame]:
    """Return the membership, the prefiltered sets, and their groups (``home``, ``set_id``, size and block count)."""
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    sample_size = f"n_shingles - {similarity.least_overlap('n_shingles')} + {_sketch_margin('n_shingles')}"
    sample = f"slice(shingles, 1, {sample_size}) AS sample"
    sketches = scratch.store(
        _compute_shingles(texts, similarity).selectExpr(
            "doc_id", "n_shingles", "digest", sample
        )
    )
    classes = scratch.store(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("set_id"), row_count())
    )

    duplicate_ids = sketches.select("doc_id").join(
        classes.selectExpr("set_id AS doc_id"), "doc_id", "left_anti"
    )
    deduped = sketches.join(
        _materialize_lookup(duplicate_ids, scratch), "doc_id", "left_anti"
    )
    candidates = texts.join(
        _materialize_lookup(_prefilter_sets(deduped, similarity, scratch), scratch),
        "doc_id",
        "left_semi",
    )
    sets = scratch.store(
        _compute_shingles(candidates, similarity).selectExpr(
            "doc_id AS set_id", "n_shingles", "shingles"
        )
    )

    prefixes = scratch.store(_rare_prefixes(sets, similarity, block_sets, scratch))
    members = scratch.store(
        _group_members(prefixes, size_boundary(prefixes), similarity, scratch)
    )
    group_sizes = members.groupBy("home").agg(
        row_count(), expr(f"{_block_count('true', block_sets)} AS blocks")
    )
    groups = scratch.store(
        join_summary(
            members, scratch.store(group_sizes.filter("n_rows > 1")), "home"
        ).drop("n_rows")
    )
    return _Membership(sketches, classes), sets, groups


def _materialize_lookup(ids: DataFrame, scratch: ScratchDir) -> DataFrame:
    return broadcast_if_small(scratch.store(ids))


def _compute_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text"):
            sets = list(shingle_sets(batch["text"], similarity.words))
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [
                    hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets
                ],
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), np.concatenate(sets)
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        shingle_batches,
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _sketch_margin(size: str) -> str:
    """Return SQL for how many shingles to sample beyond the number that a similar set may lack.

    At typical thresholds, the prefilter then requires about a quarter of a sample to be shared, which is more
    than is shared by chance.
    """
    return f"(3 + ({size}) DIV 12)"


def _prefilter_sets(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the ids of the sets that may be similar to another set.

    A sample holds a set's smallest hashes. The samples of two similar sets share at least as many hashes as the
    smaller margin, so a set can be dropped if fewer of its sampled hashes occur in other samples.
    """
    min_overlap = similarity.least_overlap("n_shingles")
    postings = sketches.selectExpr("doc_id", "explode(sample) AS shingle")
    shared_counts = _shared_postings(postings, scratch).groupBy("doc_id").count()
    is_candidate = f"count >= least({min_overlap}, {_sketch_margin(min_overlap)})"
    return (
        shared_counts.join(sketches.select("doc_id", "n_shingles"), "doc_id")
        .filter(is_candidate)
        .select("doc_id")
    )


def _shared_postings(postings: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the postings whose shingle occurs more than once, with the posting list length as ``n_rows``."""
    shingle_counts = scratch.store(
        postings.groupBy("shingle").agg(row_count()).filter("n_rows > 1")
    )
    return join_summary(postings, shingle_counts, "shingle")


def _rare_prefixes(
    sets: DataFrame, similarity: SimilarityConfig, block_sets: int, scratch: ScratchDir
) -> DataFrame:
    """Return each set's prefix of rarest shared shingles, two longer than the number a similar set may lack.

    ``entries`` estimates how many posting list entries a scan would read, capped at one block per list.
    """
    postings = _shared_postings(
        sets.selectExpr("set_id", "n_shingles", "explode(shingles) AS shingle"), scratch
    )
    ranked = postings.groupBy("set_id", "n_shingles").agg(
        expr("sort_array(collect_list(struct(n_rows, shingle))) AS shared")
    )
    min_overlap = similarity.least_overlap("n_shingles")
    with_size = ranked.withColumn(
        "size", expr(f"int(size(shared) - {min_overlap} + 2)")
    ).filter("size >= 2")
    return with_size.selectExpr(
        "set_id",
        "n_shingles",
        "size",
        "bigint(size(shared)) AS n_shared",
        f"{min_overlap} >= 2 AS has_subsets",
        "slice(shared.shingle, 1, size) AS prefix",
        f"aggregate(slice(shared.n_rows, 1, size - 1), 0L, (sum, list) -> sum + least(list, {block_sets})) AS entries",
    )


def _group_members(
    prefixes: DataFrame,
    boundary: int,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Group the sets that share a 2-subset or a posting list scanned by a large set, with the smallest as ``home``.

    Small sets are added to the posting lists too, so that large sets can find them. The rarer of two common shingles
    is never last in a prefix, so that posting is skipped. Two sets only need to match on their rarest common
    shingles, and any further overlap must come from later positions. This bounds the size of a matching set by the
    entry's ``reach``.
    """
    is_small = f"has_subsets AND size <= {boundary}"

    def build_entries(
        sets: DataFrame, keys_expr: str, max_overlap: str, probe_expr: str
    ) -> DataFrame:
        max_size = similarity.largest_partner("n_shingles", max_overlap)
        exploded = sets.selectExpr("*", "posexplode(prefix) AS (at, shingle)")
        return exploded.selectExpr(
            "set_id",
            "n_shingles",
            f"explode({keys_expr}) AS key",
            f"{max_size} AS reach",
            probe_expr,
        )

    subset_keys = "transform(slice(prefix, 1, at), rarer -> xxhash64(shingle, rarer))"
    subsets = build_entries(
        prefixes.filter(is_small), subset_keys, "n_shared - at + 1", "true AS seeks"
    )
    postings = build_entries(
        prefixes,
        "if(at < size - 1, array(shingle), array())",
        "n_shared - at",
        f"NOT ({is_small})",
    )
    entries = subsets.union(postings)
    buckets = entries.groupBy("key").agg(
        row_count(),
        F.min("n_shingles").alias("fewest"),
        expr(
            f"bigint(min({_SIZE_ID_SORT_KEY}) % {_ID_SPACE_SIZE} - {_ID_SPACE_SIZE // 2}) AS home"
        ),
        F.max("reach").alias("farthest"),
        F.max("seeks").alias("sought"),
    )
    candidate_buckets = scratch.store(
        buckets.filter("n_rows > 1 AND sought AND fewest <= farthest")
    )
    matching = join_summary(entries, candidate_buckets, "key").filter(
        "fewest <= reach AND n_shingles <= farthest"
    )
    return matching.select("home", "set_id", "n_shingles").distinct()


def _block_count(condition: str, block_sets: int) -> str:
    """Return SQL for the number of blocks needed to hold the sets of a group that satisfy ``condition``."""
    return f"int(ceil(sum(if({condition}, least(1, greatest(1 / {block_sets}, n_shingles / {_SHINGLES_PER_BLOCK})), 0))))"


def _blocks(groups: DataFrame) -> DataFrame:
    """Build one cell per block. Replicating the ``home`` set to every block of its group connects most of them."""
    block_ids = "if(set_id = home, sequence(0, blocks - 1), array(pmod(hash(home, set_id), blocks)))"
    assignments = groups.selectExpr("home", "set_id", f"explode({block_ids}) AS block")
    return assignments.selectExpr(
        "xxhash64(home, block) AS cell", "set_id", "set_id AS node"
    )


def _flag_largest_component(
    groups: DataFrame, components: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add each member's component as ``node``, and flag the largest component of each group with ``in_core``."""
    labelled = groups.join(components.toDF("set_id", "node"), "set_id", "left")
    labelled = labelled.withColumn("node", coalesce("node", "set_id"))
    counts = labelled.groupBy("home", "node").count()
    largest = counts.groupBy("home").agg(
        expr("sum(count) AS n_rows"), expr("max(struct(count, node)).node AS core")
    )
    joined = join_summary(labelled, scratch.store(largest), "home")
    return scratch.store(
        joined.selectExpr(
            "home", "set_id", "n_shingles", "node", "node = core AS in_core"
        )
    )


def _block_pairs(groups: DataFrame, block_sets: int, scratch: ScratchDir) -> DataFrame:
    """Build cells that pair each block of sets not flagged ``in_core`` with itself and with every later block."""
    group_sizes = groups.groupBy("home").agg(
        row_count(),
        expr(f"{_block_count('NOT in_core', block_sets)} AS outer_blocks"),
        expr(f"{_block_count('in_core', block_sets)} AS core_blocks"),
    )
    with_sizes = join_summary(
        groups, scratch.store(group_sizes.filter("outer_blocks > 0")), "home"
    )
    block_id = "if(in_core, outer_blocks + pmod(hash(set_id), core_blocks), pmod(hash(set_id), outer_blocks))"
    paired_block_ids = "sequence(0, outer_blocks + if(in_core, 0, core_blocks) - 1)"
    assignments = with_sizes.selectExpr(
        "*", f"{block_id} AS block", f"explode({paired_block_ids}) AS partner"
    )
    cell_expr = (
        "xxhash64(home, least(block, partner), greatest(block, partner)) AS cell"
    )
    return _materialize_lookup(
        assignments.selectExpr(cell_expr, "set_id", "node"), scratch
    )


def _verify(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return the similarity edges between each cell's nodes: all if ``every_link``, else just enough to connect them."""
    by_cell = (
        cells.join(sets.select("set_id", "shingles"), "set_id")
        .repartition("cell")
        .groupBy("cell")
    )
    members = by_cell.agg(
        expr("sort_array(collect_list(struct(node, shingles))) AS members")
    ).select("members")
    find_edges = partial(
        _find_links_in_cells, percent=similarity.percent, every_link=every_link
    )
    edges = members.mapInArrow(find_edges, "node long, other long, jaccard double")
    return edges if every_link else edges.drop("jaccard")


def _find_links_in_cells(
    batches: Iterator[pa.RecordBatch], percent: int, every_link: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, cell_offsets = flatten_lists(batch["members"])
        shingles, set_offsets = flatten_lists(members.field("shingles"))
        shingles = shingles.to_numpy()
        ids = members.field("node").to_numpy()
        all_sizes = np.diff(set_offsets)
        edges = []
        for start, end in pairwise(cell_offsets.tolist()):
            sizes = all_sizes[start:end]
            overlap = _intersection_sizes(
                shingles[set_offsets[start] : set_offsets[end]], sizes
            )
            union = sizes[:, None] + sizes - overlap
            adjacency = 100 * overlap >= percent * union
            src, dst = (
                np.tril(adjacency, -1).nonzero()
                if every_link
                else _component_star_edges(adjacency)
            )
            edges.append(
                (
                    ids[start + src],
                    ids[start + dst],
                    overlap[src, dst] / union[src, dst],
                )
            )
            if every_link or end == cell_offsets[-1]:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*edges))),
                    ["set_id", "other_id", "jaccard"],
                )
                edges = []


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets in a cell, using the cell's posting lists."""
    order = shingles.argsort()
    lengths = np.diff(run_starts(shingles[order]), append=len(order))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(lengths > 1, lengths)]
    ]
    lengths = lengths[lengths > 1]
    offsets = lengths_to_offsets(lengths)
    overlap = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(lengths), _POSTING_LIST_BATCH_SIZE):
        chunk = lengths[start : start + _POSTING_LIST_BATCH_SIZE]
        incidence = np.zeros((len(chunk), len(sizes)), np.float32)
        incidence[
            np.repeat(np.arange(len(chunk)), chunk),
            set_indices[offsets[start] : offsets[start + len(chunk)]],
        ] = 1
        overlap += incidence.T @ incidence
    return overlap


def _component_star_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to the lowest-indexed node of its connected component, omitting self-loops."""
    nodes = labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return nodes[labels != nodes], labels[labels != nodes]


def _merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update the components with new edges, whose endpoints are existing components or previously isolated sets."""
    merged = connected_components(new_edges)
    relabelled = join_lookup(
        components, merged.toDF("component", "merged"), ["component"], "left", ["node"]
    )
    return (
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
        .union(merged)
        .distinct()
    )


def _min_id_per_component(components: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each connected ``set_id`` to the ``smallest`` id in its component."""
    min_ids = scratch.store(
        components.groupBy("component").agg(
            row_count(), F.min("node").alias("smallest")
        )
    )
    return join_summary(components, min_ids, "component").selectExpr(
        "node AS set_id", "smallest"
    )
