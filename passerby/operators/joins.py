"""Skew-aware joins between fact tables and lookup tables."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from passerby.runtime import (
    estimate_size_bytes,
    requires_recomputation,
    materialise,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 10 << 20
SALT_COLUMN = "_salt"


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast, based on the size of its source files."""
    return estimate_size_bytes(table) <= BROADCAST_BYTES


class HotKeys:
    """Join keys with more ``rows`` than an average shuffle partition, detected lazily and cached."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._rows, self._on = rows, on

    @cached_property
    def salts(self) -> Column:
        """The salt count for a row's key: 1, or for a hot key the next power of two above the partitions it fills.

        Requires one pass over the key columns. Only hot keys are collected to the driver, and there
        can't be more of them than shuffle partitions.
        """
        key_hash = xxhash64(
            *(col(name).try_cast(self._rows.schema[name].dataType) for name in self._on)
        )
        key_counts = self._rows.groupBy(key_hash.alias("key")).count()
        partitions_needed = ceil(
            col("count")
            * get_shuffle_partitions(self._rows.sparkSession)
            / key_counts.agg(F.sum("count")).scalar()
        )
        keys_by_salt_count = defaultdict(list)
        for hot_key, partition_count in (
            key_counts.select("key", partitions_needed.alias("tasks"))
            .filter("tasks > 1")
            .collect()
        ):
            keys_by_salt_count[1 << partition_count.bit_length()].append(hot_key)
        return coalesce(
            *(
                when(key_hash.isin(keys), salt_count)
                for salt_count, keys in keys_by_salt_count.items()
            ),
            lit(1)
        )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread: Sequence[Column | str],
    hot: HotKeys | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all facts of a hot key to one task.

    A lookup that is known to be small is broadcast, which avoids shuffling the facts.
    Otherwise both sides are shuffled, and keys with more facts than an average partition are salted:
    their facts are distributed across enough partitions, and their lookup rows are replicated to each.
    The salt is a hash of the ``spread`` columns, so partitioning is deterministic across task retries.

    To avoid recomputation, a derived lookup that appears large is materialised, which also gives its actual size.
    The ``hot`` keys may cover all or some of the join columns and may come from a table upstream of the
    facts. If omitted, they are detected from the facts, which are materialised first if they are derived.

    Set ``fans_out`` for a join that produces far more rows than it reads; the result then keeps ``SALT_COLUMN``.
    After a shuffle join, grouping by at least ``on`` and ``SALT_COLUMN`` aggregates it without another shuffle.
    """
    if not can_broadcast(lookup) and requires_recomputation(lookup):
        lookup = materialise(lookup)
    if can_broadcast(lookup):
        joined = facts.join(broadcast(lookup), list(on), how)
        return joined.withColumn(SALT_COLUMN, lit(0)) if fans_out else joined

    if hot is None:
        facts = materialise(facts) if requires_recomputation(facts) else facts
        hot = HotKeys(facts, on)
    salted_facts = facts.withColumn(SALT_COLUMN, pmod(F.hash(*spread), hot.salts))
    replicated_lookup = lookup.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), hot.salts - 1))
    )
    if fans_out:
        # Each task holds its partial and final aggregates in memory at once, so double the partition count.
        salted_facts = salted_facts.repartition(
            2 * get_shuffle_partitions(facts.sparkSession), *on, SALT_COLUMN
        )
    # The lookup is known to be large, so force a sort-merge join. Without the hint Spark may broadcast
    # facts whose size it underestimates, such as exploded arrays.
    joined = salted_facts.hint("merge").join(replicated_lookup, [*on, SALT_COLUMN], how)
    return joined if fans_out else joined.drop(SALT_COLUMN)
