"""Pack documents into training sequences with the minimum bin slack heuristic (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed from its length
histogram, which has at most as many entries as a sequence has tokens. Each chunk is then assigned a slot by its rank
among the chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
)

from passerby.llm.scratch import keep
from passerby.llm.tokens import tokenize_into_chunks
from passerby.runtime import get_shuffle_partitions
from passerby.sources.tables import create_local_df

type Plan = list[tuple[Counter, int]]

# Fractions of the sequence capacity.
_SLACK_TOLERANCES = (0, 1 / 512, 1 / 128, 1 / 64, 1 / 32, 1 / 16)
_SLOT_COLUMNS = dict.fromkeys(
    ("length", "first_rank", "end_rank", "per_bin", "first_sequence", "first_offset"),
    "long",
)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise the documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split. Returns the output of ``tokenize_into_chunks`` with each chunk's
    ``sequence_id`` and ``offset``. Every row is packed, including duplicates and rows without an id, since a mixture
    repeats documents on purpose. A null or empty text yields only ``eos_token_id``, other columns are ignored, and
    empty input produces no rows.
    """
    return pack_pieces(
        tokenize_into_chunks(documents, tokenizer_file, eos_token_id, capacity),
        capacity,
    )


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row from ``tokenize_into_chunks`` a ``sequence_id`` and an ``offset`` within that sequence.

    Chunks are laid out contiguously from offset 0, but sequence ids are not consecutive. Chunks that fill a whole
    sequence bypass the shuffle.
    """
    columns = chunks.columns
    # Materialise the generated ids before anything reads them, so a task retry can't change them.
    materialised = keep(chunks.withColumn("serial", monotonically_increasing_id()))
    salt = pmod(F.hash("doc_id"), lit(get_shuffle_partitions(chunks.sparkSession)))
    short_chunks = materialised.filter(col("length") < capacity).withColumn(
        "stripe", salt
    )

    # Rank within salted buckets so that a very common length doesn't skew a single task.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    buckets = keep(
        short_chunks.groupBy("length", "stripe")
        .count()
        .withColumn("earlier", bucket_offset)
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "stripe").orderBy("doc_id", "serial")
        )
        - 1
    )
    ranked = short_chunks.join(buckets, ["length", "stripe"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )

    plan = plan_bins(dict(buckets.groupBy("length").sum("count").collect()), capacity)
    slots = create_local_df(chunks.sparkSession, list(_slots(plan)), _SLOT_COLUMNS)
    assigned = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    packed = assigned.selectExpr(
        *columns,
        "first_sequence + (rank - first_rank) DIV per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * length AS offset",
    )
    full_chunks = materialised.filter(col("length") == capacity)
    return packed.union(
        full_chunks.selectExpr(*columns, f"{_count_bins(plan)} + serial", "0L")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per ``sequence_id``, with its token ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    ids_expr = "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> Plan:
    """Return a packing plan as pairs of a bin pattern (item counts by length) and the number of bins that use it.

    Always choosing the fullest bin can use up short items that later bins need. Unless the zero-slack plan reaches
    the lower bound on bins, plans with small slack tolerances are also tried, and the one with the fewest bins is used.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    total_tokens = sum(length * count for length, count in counts.items())
    plans = []
    for slack in sorted({int(fraction * capacity) for fraction in _SLACK_TOLERANCES}):
        plans.append(list(_fill_bins(counts, capacity, slack)))
        if (_count_bins(plans[-1]) - 1) * capacity < total_tokens:
            break
    return min(plans, key=_count_bins)


def best_subset_sum(
    counts: Mapping[int, int], capacity: int, slack: int = 0
) -> Counter:
    """Return the items with the largest total length up to ``capacity``. ``counts`` must be ordered longest first.

    Uses dynamic programming on a bitset: bit s is set if some subset sums to s, so adding an item is one shift. The
    search stops once a sum is within ``slack`` of the capacity, which saves short items for the bins that need them.
    """
    mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length, count in counts.items():
        if reachable.bit_length() > capacity - slack:
            break
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & mask

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _fill_bins(
    counts: Mapping[int, int], capacity: int, slack: int
) -> Iterator[tuple[Counter, int]]:
    """Fill each bin with the longest remaining item plus the best-fitting subset (Fleszar and Hindi, 2002).

    A pattern remains the best choice until its items run out, so it is repeated until then. This leaves fewer than half
    the items of some length, which bounds the plan size by ``capacity`` times the logarithm of the item count.
    """
    remaining = {
        length: count for length, count in sorted(counts.items(), reverse=True) if count
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = best_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest, slack
        ) + Counter([longest])
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _count_bins(plan: Plan) -> int:
    return sum(num_bins for _, num_bins in plan)


def _slots(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows that map a rank range of each length to a range of bins and a starting offset."""
    next_rank = Counter()
    for (pattern, num_bins), first_sequence in zip(
        plan, accumulate((num_bins for _, num_bins in plan), initial=0)
    ):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * per_bin, per_bin, first_sequence, offset
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
