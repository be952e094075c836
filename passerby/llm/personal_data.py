"""Detect personal data by bootstrapping (Agichtein and Gravano, 2000), using only DataFrame operations.

The *seeds* are identifiers recognised by their format or supplied by the caller. The context words around an identifier
or candidate are its *patterns*, and patterns and distinct *instances* form a bipartite graph. A pattern is trusted if
most of its instances are labelled with one kind. That label propagates to its unlabelled instances, which then support
their other patterns in the next round. For example, "call me on", seen with international numbers, discovers a local
number, from which the pattern "tel." may be learned in turn.

Instances are deduplicated per pattern, so a signature copied a million times counts only once.
Confidences are stored as integer thousandths, which keeps their sums independent of partitioning.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    format_string,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from passerby.llm.frames import (
    let_bind,
    join_summary,
    row_count,
    deduplicate_documents,
    join_results,
)
from passerby.llm.identifiers import IDENTIFIER_PATTERNS, extract_mentions
from passerby.llm.scratch import ScratchDir, keep
from passerby.operators.joins import HotKeys, join_lookup

_CONFIDENCE_SCALE = 1000
# Each pattern starts with a prior penalty of one negative instance, and each unlabelled instance adds a quarter of that.
_PRIOR_DOUBT = _CONFIDENCE_SCALE
_UNKNOWN_DOUBT = _CONFIDENCE_SCALE // 4
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. Patterns are trusted at or above ``min_confidence``; few ``rounds`` limit semantic drift."""

    min_confidence: float = 0.8
    rounds: int = 3

    def __post_init__(self):
        if self.rounds < 1 or not 0.5 < self.min_confidence <= 1:
            raise ValueError(
                "Bootstrapping needs a round, and a confidence above a half and up to 1."
            )


class PersonalDataResult(NamedTuple):
    """The detected spans and the learned patterns.

    Attributes:
        spans: ``doc_id``, ``kind``, ``start`` and ``end`` in code points, ``confidence``, and the ``round`` and
            ``pattern`` that discovered the identifier. Seeds have round 0 and a null pattern.
        patterns: each ``pattern`` trusted in the last round, with its ``kind``, ``confidence`` and ``instances``.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> PersonalDataResult:
    """Find email addresses, IP addresses, card numbers and phone numbers, plus identifiers used in similar contexts.

    ``entities`` supplies extra seeds of any ``kind`` that have no recognisable format, such as account numbers or leaked
    keys. Its ``identifier`` column is matched against candidates case-insensitively. The table may be of any size; rows
    with a null are ignored, and an identifier with several kinds takes the first alphabetically.

    Once an identifier is discovered, all its mentions are labelled. If several patterns match it, the most confident is
    used, with ties broken by the last kind and pattern alphabetically. A null or empty text has no spans, and texts of
    any length are searched in full. Rows are deduplicated by id, keeping the greatest text, rows without an id are
    dropped, other columns are ignored, and empty input produces no rows. Identifiers are stored only as hashes.
    """
    raw_mentions = extract_mentions(
        deduplicate_documents(documents.select("doc_id", "text"))
    )
    feature_columns = _instance_hash("found"), _context_patterns(
        col("before"), col("after")
    )
    with ScratchDir(documents.sparkSession) as scratch:
        mentions = scratch.store(
            raw_mentions.select("doc_id", "kind", "start", "end", *feature_columns)
        )
        if entities is not None:
            mentions = scratch.store(_apply_seed_entities(mentions, entities))
        seeds = mentions.filter("kind IS NOT NULL")
        candidates = mentions.filter("kind IS NULL").drop("kind", "patterns")
        learned_instances, patterns = _run_bootstrap(
            _PatternInstanceGraph(mentions, scratch), seeds, config, scratch
        )

        discovered_spans = join_lookup(
            candidates, learned_instances, ["instance"], "inner", ["doc_id"]
        )
        seed_spans = seeds.selectExpr(
            "*",
            f"{_CONFIDENCE_SCALE}L AS confidence",
            "0 AS round",
            "string(NULL) AS pattern",
        )
        confidence_expr = f"confidence / {_CONFIDENCE_SCALE} AS confidence"
        span_columns = (
            "doc_id",
            "kind",
            "start",
            "end",
            confidence_expr,
            "round",
            "pattern",
        )
        return PersonalDataResult(
            keep(
                seed_spans.selectExpr(*span_columns).union(
                    discovered_spans.selectExpr(*span_columns)
                )
            ),
            keep(
                patterns.selectExpr(
                    "pattern", "kind", confidence_expr, "n_rows AS instances"
                )
            ),
        )


def spans_per_document(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect a possibly empty ``spans`` array per ``doc_id``, sorted by start, then ``IDENTIFIER_PATTERNS`` order."""
    kind_order = array_position(lit(list(IDENTIFIER_PATTERNS)), col("kind")).alias(
        "order"
    )
    sorted_spans = sort_array(
        collect_list(struct("start", kind_order, "kind", "end", "round", "confidence"))
    )
    doc_ids = documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    doc_spans = spans.groupBy("doc_id").agg(
        transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans")
    )
    return doc_ids.join(doc_spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``redacted`` column in which each span is replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping or duplicate spans are merged and take the kind of the earliest, then the longest, then the first
    alphabetically. A null text stays null, and run time is linear in text length. Other columns are preserved, but an
    existing ``redacted`` column is overwritten. Rows are deduplicated by id, keeping the greatest text, rows without an
    id are dropped, and empty input produces no rows.
    """
    window_spec = "PARTITION BY doc_id ORDER BY start, end DESC, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_prev_end = spans.selectExpr(
        "doc_id",
        "kind",
        "start",
        "end",
        f"coalesce(max(end) OVER ({window_spec}), 0) AS resume",
    )
    gaps_expr = "sort_array(collect_list(struct(resume, start, kind)) FILTER (WHERE resume <= start))"
    redactions = keep(
        with_prev_end.groupBy("doc_id").agg(
            expr(f"struct({gaps_expr} AS gaps, max(end) AS rest) AS redacted")
        )
    )

    def apply_redactions(utf32_text: Column) -> Column:
        def format_segment(gap: Column) -> Column:
            return format_string(
                "%s[%s]",
                _utf32_substring(utf32_text, gap.resume, gap.start),
                upper(gap.kind),
            )

        suffix = _utf32_substring(utf32_text, col("redacted.rest"), length("text"))
        return concat(
            array_join(transform("redacted.gaps", format_segment), ""), suffix
        )

    redacted_text = when(col("redacted").isNull(), col("text")).otherwise(
        let_bind(encode("text", "UTF-32"), apply_redactions)
    )
    return join_results(deduplicate_documents(documents), redactions).withColumn(
        "redacted", redacted_text
    )


def _utf32_substring(utf32_text: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text by code point without scanning it.

    A byte-order mark is prepended because the decoder strips a leading one.
    """
    byte_slice = utf32_text.substr(
        (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")


def _instance_hash(column_name: str) -> Column:
    return xxhash64(lower(column_name)).alias("instance")


def _apply_seed_entities(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    valid_entities = entities.select("identifier", "kind").dropna()
    entity_kinds = valid_entities.groupBy(_instance_hash("identifier")).agg(
        F.min("kind").alias("given")
    )
    joined = join_lookup(
        mentions, entity_kinds, ["instance"], "left", ["doc_id", "start"]
    )
    return joined.withColumn("kind", coalesce("kind", "given")).drop("given")


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: one or two words before it, one or two after it, and one on each side.

    Case and punctuation are ignored.
    """

    def build_patterns(context: Column) -> Column:
        (prev_word2, prev_word), slot = (
            try_element_at(context[0], lit(i)) for i in (-2, -1)
        ), lit("_")
        next_word, next_word2 = (get(context[1], i) for i in (0, 1))
        templates = [
            (prev_word, slot),
            (prev_word2, prev_word, slot),
            (slot, next_word),
            (slot, next_word, next_word2),
            (prev_word, slot, next_word),
        ]
        return array_compact(
            array(
                *(
                    reduce(lambda acc, x: concat(acc, lit(" "), x), template)
                    for template in templates
                )
            )
        )

    words = (
        regexp_extract_all(lower(side), lit(r"\p{L}++"), 0) for side in (before, after)
    )
    return let_bind(array(*words), build_patterns).alias("patterns")


class _PatternInstanceGraph:
    """Bipartite graph of distinct (pattern, instance) edges, with each pattern's instance count as ``n_rows``.

    Patterns with a single instance cannot propagate a label, so they are dropped.
    """

    def __init__(self, mentions: DataFrame, scratch: ScratchDir):
        edges = scratch.store(
            mentions.selectExpr("explode(patterns) AS pattern", "instance").distinct()
        )
        instance_counts = scratch.store(
            edges.groupBy("pattern").agg(row_count()).filter("n_rows > 1")
        )
        self._edges = scratch.store(join_summary(edges, instance_counts, "pattern"))
        self._common_instances = HotKeys(self._edges, ["instance"])

    def score_patterns(self, labelled: DataFrame) -> DataFrame:
        """Return each pattern's most likely ``kind`` and its ``confidence``. Other kinds count as full negatives."""
        labelled_edges = join_lookup(
            self._edges,
            labelled,
            ["instance"],
            "inner",
            ["pattern"],
            self._common_instances,
        )
        support_by_kind = labelled_edges.groupBy("pattern", "n_rows", "kind").agg(
            expr("sum(confidence) AS support"), expr("count(*) AS known")
        )
        penalty = f"{_PRIOR_DOUBT} + {_UNKNOWN_DOUBT} * (n_rows - sum(known))"
        return support_by_kind.groupBy("pattern", "n_rows").agg(
            expr("max(struct(support, kind)).kind AS kind"),
            expr(
                f"{_CONFIDENCE_SCALE} * max(support) DIV (sum(support) + {penalty}) AS confidence"
            ),
        )

    def score_instances(self, trusted_patterns: DataFrame) -> DataFrame:
        """Return the ``confidence``, ``kind`` and ``pattern`` of each instance's best match in ``trusted_patterns``."""
        matches = join_summary(self._edges.drop("n_rows"), trusted_patterns, "pattern")
        best_matches = matches.groupBy("instance").agg(
            expr("max(struct(confidence, kind, pattern)) AS best")
        )
        return best_matches.select("instance", "best.*")


def _run_bootstrap(
    graph: _PatternInstanceGraph,
    seeds: DataFrame,
    config: BootstrapConfig,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Return the discovered instances and the final trusted patterns, stopping early if a round discovers nothing."""
    seed_columns = F.min("kind").alias("kind"), lit(_CONFIDENCE_SCALE).cast(
        "long"
    ).alias("confidence")
    labelled = scratch.store(seeds.groupBy("instance").agg(*seed_columns))
    learned_by_round = []
    for round_number in range(1, config.rounds + 1):
        scored_patterns = graph.score_patterns(labelled)
        trusted_patterns = scratch.store(
            scored_patterns.filter(
                col("confidence") >= round(config.min_confidence * _CONFIDENCE_SCALE)
            )
        )
        new_instances = (
            graph.score_instances(trusted_patterns)
            .join(labelled, "instance", "left_anti")
            .withColumn("round", lit(round_number))
        )
        learned_by_round.append(scratch.store(new_instances))
        if learned_by_round[-1].isEmpty():
            break
        labelled = labelled.union(learned_by_round[-1].select(labelled.columns))
    return reduce(DataFrame.union, learned_by_round), trusted_patterns
