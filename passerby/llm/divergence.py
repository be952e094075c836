"""Audit how much term distributions diverge between the sources of each language.

The distance between two sources is the L1 distance between their smoothed relative term frequencies (*shares*). Most
terms are absent from most sources, and an absent term gets the source's minimum share (``least``). The distance is thus

- a baseline that assumes every term is absent from both sources,
- plus each source's one-sided contribution, which assumes the other has none of its terms and only needs a histogram,
- plus a *correction* for every term present in both.

To compute the corrections, each term becomes a row of its non-zero counts ordered by source. Identical rows are merged,
then sorted and inserted into frequent-pattern trees (FP-trees). Rare terms tend to share prefixes, so a single
node-ancestor pair gives the correction for many terms at once.

Shares are fixed-point values scaled by 10^9 and all arithmetic is on integers, so results don't depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number, xxhash64

from passerby.llm.arrays import flatten_lists, run_starts
from passerby.llm.pattern_tree import PatternTree
from passerby.llm.scratch import ScratchDir, keep
from passerby.llm.terms import term_counts
from passerby.operators.joins import join_lookup
from passerby.operators.ranking import with_row_number

# Each tree covers at most two blocks of sources, which bounds its depth and the size of its correction table.
SOURCES_PER_BLOCK = 256
_FIXED_POINT_SCALE = 1_000_000_000
_PARTITION_PREFIX_LENGTH = 2
_GROUP_COLUMNS = ["lang", "source"]
_EXPLODE_BLOCKS = "explode(sequence(first_block, last_block))"


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings. Vocabulary terms occur in at least ``min_documents``; ``smoothing`` is added to their counts."""

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50

    def __post_init__(self):
        if self.smoothing < 1:
            raise ValueError(
                "Without smoothing, a source that has no terms has no shares."
            )

    def share(self, count: str, total: str) -> str:
        """Return SQL for a term's share, scaled by 10^9 and floored, plus one. Uses decimals to avoid long overflow."""
        scaled_count = (
            f"CAST({count} + {self.smoothing} AS decimal(20, 0)) * {_FIXED_POINT_SCALE}"
        )
        return f"int(1 + {scaled_count} DIV ({total} + {self.smoothing} * greatest(vocabulary, 1)))"


def audit_sources(
    documents: DataFrame,
    config: AuditConfig = AuditConfig(),
    block_sources: int = SOURCES_PER_BLOCK,
) -> DataFrame:
    """Return two rankings of ``item`` and ``value`` per ``lang`` and ``source``, distinguished by ``part``.

    - ``pair``: the distance to every other source in the same language;
    - ``term``: the ``top_terms`` terms whose share in the source most exceeds their share in the whole language.

    ``rank`` starts at 1 and orders by descending value, breaking ties by item in UTF-8 order. A null text, language or
    source is treated as an empty string. A source with no terms still gets distances, which are 0 if its language has
    an empty vocabulary. Every row counts as a document: rows are not deduplicated and texts are not truncated. Other
    columns are ignored, and empty input produces no rows.
    """
    texts = documents.select(
        *(coalesce(name, lit("")).alias(name) for name in (*_GROUP_COLUMNS, "text"))
    )
    with ScratchDir(documents.sparkSession) as scratch:
        counts = scratch.store(_vocabulary_counts(texts, config))
        sources = scratch.store(
            _build_source_stats(texts, counts, config, block_sources)
        )
        shares = join_lookup(counts, sources, _GROUP_COLUMNS, "inner", ["term"])
        shares = scratch.store(
            shares.withColumn("share", expr(config.share("count", "total")))
        )

        distances = _pairwise_distances(shares, sources, block_sources, scratch)
        excess_sql = (
            f"bigint(share - {config.share('lang_count', 'lang_total')}) AS value"
        )
        distinctive_terms = shares.selectExpr(
            *_GROUP_COLUMNS, "term AS item", excess_sql
        ).filter("value > 0")
        return keep(
            _rank_items(distances, "pair").union(
                _rank_items(distinctive_terms, "term").filter(
                    f"rank <= {config.top_terms}"
                )
            )
        )


def _vocabulary_counts(texts: DataFrame, config: AuditConfig) -> DataFrame:
    """Count the terms in each language's vocabulary. ``leads`` flags one row per term, for counting distinct terms."""
    term_window = "OVER (PARTITION BY lang, term)"
    with_totals = term_counts(texts).selectExpr(
        "*",
        f"sum(documents) {term_window} AS lang_documents",
        f"sum(count) {term_window} AS lang_count",
        f"source = min(source) {term_window} AS leads",
    )
    return with_totals.filter(col("lang_documents") >= config.min_documents).drop(
        "documents", "lang_documents"
    )


def _build_source_stats(
    texts: DataFrame, counts: DataFrame, config: AuditConfig, block_sources: int
) -> DataFrame:
    """Return one row per language and source, with its sort index (``number``), block, totals and minimum share."""
    zero_counts = texts.selectExpr(*_GROUP_COLUMNS, "0L AS count", "false AS leads")
    aggregates = expr("sum(count) AS total"), expr("count_if(leads) AS terms")
    source_totals = (
        counts.select(zero_counts.columns)
        .union(zero_counts)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*aggregates)
    )
    numbered, _ = with_row_number(source_totals, _GROUP_COLUMNS)
    numbered = numbered.selectExpr(
        "*", "position - 1 AS number", f"number DIV {block_sources} AS block"
    )
    language_stats = numbered.groupBy("lang").agg(
        expr("sum(total) AS lang_total"),
        expr("sum(terms) AS vocabulary"),
        expr("min(block) AS first_block"),
        expr("max(block) AS last_block"),
    )
    source_stats = join_lookup(
        numbered.drop("position", "terms"),
        language_stats,
        ["lang"],
        "inner",
        ["source"],
    )
    return source_stats.withColumn("least", expr(config.share("0", "total")))


def _pairwise_distances(
    shares: DataFrame, sources: DataFrame, block_sources: int, scratch: ScratchDir
) -> DataFrame:
    paths = scratch.store(_aggregate_term_paths(shares))
    correction_fn = partial(_compute_corrections, block_sources=block_sources)
    # Range partitioning samples keys onto the driver, so the key includes only a prefix of the path.
    partitioned = paths.repartitionByRange(
        "cell", F.slice("path", 1, _PARTITION_PREFIX_LENGTH), xxhash64("path")
    )
    corrections = partitioned.sortWithinPartitions("cell", "path").mapInArrow(
        correction_fn, "number long, other long, value long"
    )
    contributions = _one_sided_distances(shares, sources).union(corrections)
    distances = contributions.groupBy(
        expr("sort_array(array(number, other)) AS pair")
    ).agg(F.sum("value").alias("value"))

    exploded = distances.selectExpr(
        "value", "explode(pair) AS number", "pair[0] + pair[1] AS both"
    )
    directed = exploded.selectExpr("value", "number", "both - number AS other")
    with_source = join_lookup(
        directed,
        sources.select("number", *_GROUP_COLUMNS),
        ["number"],
        "inner",
        ["other"],
    )
    return join_lookup(
        with_source,
        sources.selectExpr("number AS other", "source AS item"),
        ["other"],
        "inner",
        ["number"],
    )


def _one_sided_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's part of a distance, assuming no shared terms. The higher-numbered one adds the baseline."""
    histograms = (
        shares.groupBy("number", "share")
        .agg(F.count("*").alias("terms"))
        .groupBy("number")
        .agg(expr("collect_list(struct(share, terms)) AS histogram"))
    )
    others_agg = expr(
        "collect_list(struct(number AS other, least AS other_least)) AS others"
    )
    blocks = sources.groupBy("lang", "block").agg(others_agg)
    source_block_pairs = sources.join(histograms, "number", "left").withColumn(
        "block", expr(_EXPLODE_BLOCKS)
    )
    baseline_sql = "abs(least - other_least)"
    contribution_sql = f"aggregate(histogram, 0L, (sum, bar) -> sum + bar.terms * (abs(bar.share - other_least) - {baseline_sql}))"
    return (
        join_lookup(source_block_pairs, blocks, ["lang", "block"], "inner", ["number"])
        .selectExpr("number", "least", "vocabulary", "histogram", "inline(others)")
        .filter("number <> other")
        .selectExpr(
            "number",
            "other",
            f"coalesce({contribution_sql}, 0) + if(number > other, vocabulary * {baseline_sql}, 0) AS value",
        )
    )


def _aggregate_term_paths(shares: DataFrame) -> DataFrame:
    """Count the ``terms`` that have each distinct ``path`` of counts, per block pair (``cell``)."""
    cell = expr(
        "struct(least(block, partner) AS low, greatest(block, partner) AS high) AS cell"
    )
    paths = (
        shares.withColumn("partner", expr(_EXPLODE_BLOCKS))
        .groupBy("lang", "term", cell)
        .agg(
            expr(
                "sort_array(collect_list(struct(number, count, share, least))) AS path"
            )
        )
    )
    return (
        paths.filter("size(path) > 1")
        .groupBy("cell", "path")
        .agg(F.count("*").alias("terms"))
    )


def _compute_corrections(
    batches: Iterator[pa.RecordBatch], block_sources: int
) -> Iterator[pa.RecordBatch]:
    """Compute corrections with one FP-tree per cell and batch. Rows are sorted, so few shared prefixes span batches."""
    for batch in batches:
        low_blocks, high_blocks = (
            blocks.to_numpy() for blocks in batch["cell"].flatten()
        )
        for start, end in pairwise(
            [
                *np.union1d(run_starts(low_blocks), run_starts(high_blocks)).tolist(),
                len(batch),
            ]
        ):
            source_ids, other_ids, values = _tree_corrections(
                batch.slice(start, end - start)
            )
            # Two sources from the same block appear together in many cells, so count them only in the diagonal cell.
            in_cell = (other_ids // block_sources == low_blocks[start]) & (
                source_ids // block_sources == high_blocks[start]
            )
            yield pa.record_batch(
                {"number": source_ids, "other": other_ids, "value": values}
            ).filter(in_cell)


def _tree_corrections(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the higher id, lower id and total correction for the source pairs that share terms in ``batch``."""
    entries, offsets = flatten_lists(batch["path"])
    source_id, count, share, min_share = (
        field.to_numpy().astype(np.int64) for field in entries.flatten()
    )
    unique_ids, source_index = np.unique(source_id, return_inverse=True)
    _, first_indices, items = np.unique(
        count * len(unique_ids) + source_index, return_index=True, return_inverse=True
    )
    source_index = source_index[first_indices]
    share = share[first_indices]
    min_share = min_share[first_indices]

    tree, items = PatternTree(), items.tolist()
    for (start, end), num_terms in zip(
        pairwise(offsets.tolist()), batch["terms"].to_pylist()
    ):
        tree.insert(items[start:end], num_terms)

    totals = np.zeros(len(unique_ids) ** 2, np.int64)
    for node, ancestor, num_terms in tree.combinations():
        estimate = (
            abs(share[node] - min_share[ancestor])
            + abs(min_share[node] - share[ancestor])
            - abs(min_share[node] - min_share[ancestor])
        )
        correction = abs(share[node] - share[ancestor]) - estimate
        np.add.at(
            totals,
            source_index[node] * len(unique_ids) + source_index[ancestor],
            num_terms * correction,
        )
    high_index, low_index = np.divmod(totals.nonzero()[0], len(unique_ids))
    return unique_ids[high_index], unique_ids[low_index], totals[totals != 0]


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
