"""DataFrame helpers shared by several corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from passerby.operators.joins import can_broadcast
from passerby.runtime import estimate_size_bytes, get_shuffle_partitions

# A skewed key gets one salt bucket per this many rows.
_ROWS_PER_SALT = 256


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    Only the ids are shuffled unless there are duplicates.
    """
    valid_df = documents.filter("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return valid_df
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row)))
    return valid_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its files are small enough, to avoid shuffling the texts it is joined to."""
    return broadcast(df) if can_broadcast(df) else df


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join materialized per-document ``results`` on ``doc_id``, replacing input columns with the same names."""
    return documents.drop(*set(results.columns) - {"doc_id"}).join(
        broadcast_if_small(results), "doc_id", "left"
    )


def seeded_sample(
    df: DataFrame, key: str, total_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``total_rows`` rows, ordered by a seeded hash of their unique ``key``.

    Each task pre-filters its own rows, so only about twice the sample size reaches the final sort.
    """
    hash_bucket = pmod(xxhash64(key, lit(seed)), lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * sample_size + 64)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )


def row_count() -> Column:
    """Return the ``n_rows`` aggregate that ``join_summary`` requires in a summary."""
    return count("*").alias("n_rows")


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    how: str = "inner",
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to its materialized ``summary``, which has one row per ``key`` and an ``n_rows`` column.

    If the summary's files are within the session's broadcast threshold, it is broadcast to avoid a shuffle. Otherwise
    this falls back to ``join_salted``.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(summary) <= broadcast_threshold:
        return df.join(broadcast(summary), key, how)
    return join_salted(df, summary, key, how, spread)


def join_salted(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    how: str = "inner",
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a ``summary`` that scales with it, salting hot keys in proportion to their row counts.

    The hot key list is broadcast and capped at four entries per shuffle partition, so any other key fills less than
    a quarter of a partition. The salt is a hash of the ``spread`` columns (the whole row by default), so partitioning
    is deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        summary.filter(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"), key)
        .limit(4 * num_partitions)
    )
    salt_counts = broadcast(
        hot_keys.selectExpr(
            key,
            f"int(least(ceil(n_rows / {_ROWS_PER_SALT}), {num_partitions})) AS _salts",
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(salt_counts, key, "left").withColumn(
        "_salt", pmod(F.hash(*(spread or df.columns)), num_salts)
    )
    replicated_summary = summary.join(salt_counts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_summary.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often lambdas in ``body`` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
