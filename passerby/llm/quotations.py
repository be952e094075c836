"""Reconstruct conversation threads from quoted text, for email and forum dumps that lack reply headers.

A line's quote level is its number of leading ``>`` markers, plus one for each enclosing "Original Message" banner.
A ``>`` inside a code fence or in ``>=`` is not a quote marker. The text at each level is normalised and hashed, both
as a whole and per sentence, so that a quote still matches after it is trimmed or rewrapped. Each quoted passage is
joined to its source message (``original``), which contains it unquoted. If there are several candidate sources, the
quotes nested under the passage disambiguate them.

Input schema: an integer ``message_id``, ``sent`` of any orderable type, ``author`` and ``text``.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from passerby.llm.arrays import slice_batches_by_bytes
from passerby.llm.frames import join_summary, row_count
from passerby.llm.scratch import ScratchDir, keep
from passerby.operators.ranking import with_row_number

# Shorter sentences may match by chance, so they are weighed against the rest of the quote.
MIN_DISTINCTIVE_CHARS = 20

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>(?!=(?!=)))*")
_FENCE = re.compile(r"\s*(`{3,}(?=[^`]*$)|~{3,})")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$", re.IGNORECASE
)
# The banner and header fields that email clients insert above an unmarked quote (English, German, French, Spanish).
_BANNER = re.compile(
    r"\s*-{2,} ?(?:original message|ursprüngliche nachricht|message d'origine|mensaje original) ?-{2,}\s*",
    re.IGNORECASE,
)
_HEADER_FIELD = re.compile(
    r"\s*(?:from|sent|date|to|cc|subject|von|gesendet|an|betreff|de|envoyé|à|objet|enviado(?: el)?|para|asunto)\s?:",
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(r"[.!?](?:\s|$)|\n")
_NON_WORD_CHARS = re.compile(r"\W+")

# Match confidence, from lowest to highest: a short sentence, a passage with several sources, a passage with a unique
# source, and a passage with a unique source that is also the full text of its quote level.
_SHORT, _SHARED, _SOLE, _SOLE_AND_WHOLE = range(4)
_ORIGINAL_IS_EARLIER = "original < struct(sent, message_id)"


def link_conversations(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Assign each message to a conversation and strip its quotes, returning one row per message.

    A message's parent is the source of its shallowest quote level that matches an earlier message. Among several
    candidates the most quoted one wins, with passages down-weighted by their number of sources, and ties go to the
    latest. A reply to a missing message is therefore attached to the nearest ancestor it quotes. If ``scope`` names a
    column, such as a mailing list, only messages with the same value are linked, and null is treated as a value.

    A passage with several sources is attributed to the one whose own quotes match its nested quotes most deeply, with
    ties going to the earliest. If none matches, the fallback is a deeper quote with a unique source, and then the
    passage's earliest source. Sentences of any length are matched, but if only short ones match, their length divided
    by their number of sources must offset the length of the unmatched sentences at the same level.

    The output columns are ``conversation_id`` (the root message's id), ``turn`` (zero-based, ordered by depth and
    then time, so a reply always follows its parent), ``depth``, ``message_id``, ``parent_id``, ``sent``, ``author``
    and ``text``. Ties in ``sent`` are broken by the smaller id, and nulls sort first. Null text is treated as empty,
    and long text is never truncated. Duplicate ids keep the earliest row, rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    scope_key = xxhash64(col(scope) if scope else lit(0)).alias("scope")
    rows = messages.select(
        "message_id",
        "sent",
        "author",
        scope_key,
        _parse_message_column("text").alias("parsed"),
    )
    with ScratchDir(messages.sparkSession) as scratch:
        parsed = _deduplicate_messages(
            scratch.store(rows.filter("message_id IS NOT NULL")), scratch
        )
        parents = scratch.store(_resolve_parents(parsed, scratch))
        turns = _number_turns(
            parsed.select("message_id", "sent"), _find_roots(parents, scratch), scratch
        )
        bodies = parsed.select("message_id", "sent", "author", "parsed.text")
        linked = turns.join(parents, "message_id", "left").join(bodies, "message_id")
        return keep(
            linked.select(
                "conversation_id",
                "turn",
                "depth",
                "message_id",
                "parent_id",
                *bodies.columns[1:],
            )
        )


def to_chat_format(turns: DataFrame, max_turns: int = 64) -> DataFrame:
    """Collect linked messages into ``role``/``content`` lists, with at most ``max_turns`` turns per ``part``."""
    parts = turns.groupBy("conversation_id", expr(f"turn DIV {max_turns} AS part"))
    sorted_turns = "sort_array(collect_list(struct(turn, struct(author AS role, text AS content) AS message)))"
    return parts.agg(expr(f"{sorted_turns}.message AS messages"))


def split_by_quote_level(text: str) -> dict[int, list[str]]:
    """Group lines by quote level, removing quote markers and "... wrote:" attribution lines.

    An empty line is inserted wherever a level is interrupted by another.
    """
    levels = defaultdict(list)
    prev_level = 0
    last_nonblank = None
    for level, content in _iter_lines_with_level(text):
        if level != prev_level:
            levels[prev_level].append("")
        if content.strip():
            if (
                last_nonblank
                and level > last_nonblank[0]
                and _ATTRIBUTION.search(last_nonblank[2])
            ):
                levels[last_nonblank[0]][last_nonblank[1]] = ""
            last_nonblank = (level, len(levels[level]), content)
        levels[level].append(content)
        prev_level = level
    return levels


def _iter_lines_with_level(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and content, skipping banners and their header fields.

    A banner applies to the rest of its enclosing message, which ends at a line with fewer markers than the banner.
    An unclosed code fence ends the same way.
    """
    banner_depths = []
    in_header = False
    fence = None
    fence_depth = 0
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = _QUOTE_MARKS.match(line)[0]
        depth = markers.count(">")
        content = line[len(markers) :]
        if fence and depth >= fence_depth:
            code = line.split(">", fence_depth)[-1]
            fence = None if code.lstrip().startswith(fence[1]) else fence
            yield fence_depth + len(banner_depths), code
            continue
        fence, fence_depth = _FENCE.match(content), depth
        while banner_depths and banner_depths[-1] > depth and content.strip():
            banner_depths.pop()
        if _BANNER.fullmatch(content):
            banner_depths.append(depth)
            in_header = True
        elif not (in_header and _HEADER_FIELD.match(content)):
            in_header = False
            yield depth + len(banner_depths), content


def _extract_passages(lines: list[str]) -> dict[str, bool]:
    """Map a level's full text to True and its sentences to False, normalised to case-folded letters and digits."""
    unwrapped = unicodedata.normalize(
        "NFKC", " ".join(line.strip() or "\n" for line in lines)
    ).casefold()
    sentences = [
        _NON_WORD_CHARS.sub("", sentence.replace(" ", ""))
        for sentence in _SENTENCE_END.split(unwrapped)
    ]
    full_text = "".join(sentences)
    return {
        passage: passage == full_text for passage in (full_text, *sentences) if passage
    }


def _parse_message(text: str) -> dict:
    levels = split_by_quote_level(text)
    passages = [
        (level, xxhash.xxh3_64_intdigest(passage.encode()) >> 1, len(passage), is_whole)
        for level, lines in levels.items()
        for passage, is_whole in _extract_passages(lines).items()
    ]
    return {
        "text": re.sub(r"\n{3,}", "\n\n", "\n".join(levels[0])).strip(),
        "passages": sorted(passages),
    }


def _parse_message_column(column: str) -> Column:
    passage_type = pa.struct(
        {
            "level": pa.int32(),
            "hash": pa.int64(),
            "chars": pa.int32(),
            "whole": pa.bool_(),
        }
    )
    result_type = pa.struct({"text": pa.string(), "passages": pa.list_(passage_type)})

    @arrow_udf(
        "text string, passages array<struct<level int, hash long, chars int, whole boolean>>"
    )
    def parse(texts: pa.Array) -> pa.Array:
        batches = slice_batches_by_bytes(
            [pa.record_batch({"text": texts.fill_null("")})], "text"
        )
        chunks = [
            pa.array(map(_parse_message, batch["text"].to_pylist()), result_type)
            for batch in batches
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    return parse(column)


def _deduplicate_messages(parsed: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Keep the earliest row per ``message_id``. If there are no duplicates, only the ids are shuffled."""
    if parsed.groupBy("message_id").count().filter("count > 1").isEmpty():
        return parsed
    earliest = F.min(struct("sent", "author", "parsed", "scope")).alias("message")
    return scratch.store(
        parsed.groupBy("message_id").agg(earliest).select("message_id", "message.*")
    )


def _resolve_parents(parsed: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the ``message_id`` and ``parent_id`` of every reply."""
    passages = parsed.selectExpr(
        "message_id", "sent", "scope", "inline(parsed.passages)"
    )
    passages = passages.withColumn("passage", xxhash64("scope", "hash")).drop(
        "scope", "hash"
    )
    unquoted = passages.filter("level = 0").select(
        "message_id", "sent", "passage", "whole"
    )
    votes = scratch.store(
        _compute_parent_votes(
            passages.filter("level > 0"),
            _find_earliest_sources(unquoted, "passage", scratch),
        )
    )
    resolved_sources = _disambiguate_sources(votes, unquoted, scratch)
    resolved_votes = votes.repartition("message_id").join(
        resolved_sources, ["message_id", "level", "passage"], "left"
    )
    by_source = resolved_votes.groupBy(
        "message_id", "level", coalesce("writer", "original").alias("original")
    ).agg(
        expr("sum(weight) AS weight"),
        expr("max(certainty) AS certainty"),
        expr("count_if(agreement > 0) AS agreed"),
    )
    by_level = by_source.groupBy("message_id", "level").agg(
        expr("max(struct(weight, original)).original.message_id AS parent_id"),
        expr(f"if(sum(agreed) > 0, {_SOLE}, least(max(certainty), {_SOLE})) AS trust"),
        expr(
            f"max(certainty) > {_SHORT} OR (max(certainty) = {_SHORT} AND sum(weight) >= 0) AS found"
        ),
    )
    best_parent = expr("max(struct(trust, -level, parent_id)).parent_id AS parent_id")
    return by_level.filter("found").groupBy("message_id").agg(best_parent)


def _find_earliest_sources(
    unquoted: DataFrame, key: str, scratch: ScratchDir
) -> DataFrame:
    """Count the source messages per ``key`` and return the earliest as ``original``."""
    return scratch.store(
        unquoted.groupBy(key).agg(
            row_count(), expr("min(struct(sent, message_id)) AS original")
        )
    )


def _compute_parent_votes(quoted: DataFrame, earliest_sources: DataFrame) -> DataFrame:
    """Compute ``weight`` and ``certainty`` per message, quote level and candidate ``original`` (null if unmatched).

    A ``passage`` with an ambiguous source keeps its own row, so that its vote can be reassigned later.
    Unmatched sentences have a negative weight.
    """
    quotes = join_summary(quoted, earliest_sources, "passage", "left")
    quotes = quotes.withColumn(
        "original", expr(f"if({_ORIGINAL_IS_EARLIER}, original, NULL)")
    )
    certainty = (
        when(isnull("original"), None)
        .when(~col("whole") & (col("chars") < MIN_DISTINCTIVE_CHARS), _SHORT)
        .when(col("n_rows") > 1, _SHARED)
        .when(col("whole"), _SOLE_AND_WHOLE)
        .otherwise(_SOLE)
    )
    ambiguous_passage = when(certainty < _SOLE, col("passage")).alias("doubtful")
    # Use integer weights so that summation order cannot affect ties.
    weight = "CASE WHEN original IS NOT NULL THEN chars * 1024L DIV n_rows WHEN whole THEN 0 ELSE -chars * 1024L END"
    votes = quotes.groupBy(
        "message_id", "sent", "level", "original", "n_rows", ambiguous_passage
    ).agg(
        expr(f"sum({weight}) AS weight"),
        F.max(certainty).alias("certainty"),
        expr("max(passage) FILTER (WHERE whole) AS wording"),
    )
    return votes.withColumnRenamed("doubtful", "passage")


def _disambiguate_sources(
    votes: DataFrame, unquoted: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """For each ambiguous ``passage``, find the source (``writer``) whose quotes match its nested quotes most deeply.

    Candidates are reduced to one per passage and context before the join, which avoids a many-to-many join on
    common phrases.
    """
    chains = scratch.store(_build_quote_chains(votes))
    nearest_level = f"array_min(filter(chain, link -> link.certainty >= {_SHARED}).level) AS nearest"
    levels = chains.selectExpr("message_id", "chain", nearest_level, "inline(chain)")
    levels = levels.filter(
        f"certainty < {_SOLE_AND_WHOLE} AND level <= coalesce(nearest, level)"
    )
    nested = levels.selectExpr(
        "message_id", "level", "filter(chain, link -> link.level > level) AS chain"
    )
    contexts = nested.select("message_id", "level", _context_hashes())
    ambiguous_votes = votes.filter("passage IS NOT NULL").withColumn(
        "whole", isnotnull("wording")
    )
    lookups = scratch.store(ambiguous_votes.join(contexts, ["message_id", "level"]))

    ambiguous_passages = scratch.store(lookups.select("passage", "n_rows").distinct())
    sources = join_summary(unquoted, ambiguous_passages, "passage").join(
        chains, "message_id", "left"
    )
    # As a tie-breaker, a quote of just "Thanks" prefers a message with exactly that text over one that contains it.
    context_keys = "flatten(transform(contexts, each -> array(xxhash64(passage, each), xxhash64(passage, each, whole))))"
    join_keys = expr(
        f"posexplode(concat(array(xxhash64(passage, whole)), {context_keys})) AS (agreement, key)"
    )
    candidates = _find_earliest_sources(
        sources.select("*", _context_hashes()).select("message_id", "sent", join_keys),
        "key",
        scratch,
    )
    matches = join_summary(
        lookups.select("message_id", "sent", "level", "passage", join_keys),
        candidates,
        "key",
    )
    by_passage = matches.filter(_ORIGINAL_IS_EARLIER).groupBy(
        "message_id", "level", "passage"
    )
    best_match_aggs = expr("max_by(original, agreement) AS writer"), expr(
        "max(agreement) AS agreement"
    )
    return scratch.store(by_passage.agg(*best_match_aggs))


def _build_quote_chains(votes: DataFrame) -> DataFrame:
    """Collect each message's quote levels in order, with their ``wording`` and ``source`` (robust to trimming)."""
    common_aggs = expr("max(wording) AS wording"), expr("max(certainty) AS certainty")
    by_source = votes.repartition("message_id").groupBy(
        "message_id", "level", "original"
    )
    by_level = by_source.agg(expr("sum(weight) AS weight"), *common_aggs).groupBy(
        "message_id", "level"
    )
    source = expr(
        "coalesce(max(struct(weight, original)).original.message_id, max(wording)) AS source"
    )
    chain = expr(
        "sort_array(collect_list(struct(level, wording, source, certainty))) AS chain"
    )
    return by_level.agg(source, *common_aggs).groupBy("message_id").agg(chain)


def _context_hashes() -> Column:
    """Hash a ``chain`` from least to most specific: each prefix's sources and wordings, then the complete chain."""
    prefix_hashes = "array(xxhash64(0, slice(chain.source, 1, n + 1)), xxhash64(1, slice(chain.wording, 1, n + 1)))"
    all_prefix_hashes = (
        f"coalesce(flatten(transform(chain, (link, n) -> {prefix_hashes})), array())"
    )
    return expr(
        f"concat({all_prefix_hashes}, array(xxhash64(2, chain.wording))) AS contexts"
    )


def _find_roots(parents: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find each reply's root ``ancestor`` and ``depth`` by pointer jumping, doubling the distance per iteration."""
    ancestors = parents.selectExpr("message_id", "parent_id AS ancestor", "1L AS depth")
    while True:
        next_hops = ancestors.toDF("ancestor", "further", "climb")
        jumps = scratch.store(
            ancestors.groupBy("ancestor").agg(row_count()).join(next_hops, "ancestor")
        )
        if jumps.isEmpty():
            return ancestors
        joined = join_summary(ancestors, jumps, "ancestor", "left")
        update_exprs = (
            "coalesce(further, ancestor) AS ancestor",
            "depth + coalesce(climb, 0) AS depth",
        )
        ancestors = scratch.store(joined.selectExpr("message_id", *update_exprs))


def _number_turns(
    messages: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Number the turns with a global sort, since a single conversation may be too large for a window partition."""
    threaded = messages.join(roots, "message_id", "left").selectExpr(
        "coalesce(ancestor, message_id) AS conversation_id",
        "coalesce(depth, 0) AS depth",
        "sent",
        "message_id",
    )
    ordered, _ = with_row_number(threaded, threaded.columns)
    starts = scratch.store(
        ordered.groupBy("conversation_id").agg(
            row_count(), F.min("position").alias("start")
        )
    )
    numbered = join_summary(ordered, starts, "conversation_id")
    return numbered.selectExpr(
        "message_id", "conversation_id", "depth", "position - start AS turn"
    )
