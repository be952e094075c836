"""Weighted source mixing with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into a tree, typically domain > language > source. The token budget is allocated top-down in
proportion to sibling weights. A node's shortfall is redistributed to its siblings first, and passes up to an ancestor
only if they can't cover it either. Each leaf then samples its documents in seeded epochs until its budget is spent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    when,
)

from passerby.llm.frames import join_summary, row_count, deduplicate_documents
from passerby.llm.scratch import ScratchDir, keep


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that names a document's node, and each name's weight among its siblings.

    Unlisted and null names get the ``default`` weight. A weight of 0 excludes a node and its entire subtree.
    """

    name: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight(self, name: Column) -> Column:
        cases = (
            when(name == key, float(weight)) for key, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, as a token count that needs no tokenizer."""
    return regexp_count(text, lit(r"\S++"))


def sample_mixture(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a weighted mixture, returning one row per document for each zero-based ``epoch`` that includes it.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus, measured by ``tokens`` or by word
    count. No leaf is read more than ``max_epochs`` times, so the mixture is under budget only when every leaf is
    exhausted. Each epoch has its own seeded order, and a leaf takes the prefix of that sequence closest to its budget.

    All input columns are kept, except any named ``epoch``. Null names form their own node, null text has no tokens,
    and a leaf without tokens contributes no rows. Duplicates of the integer ``doc_id`` are resolved to the row with
    the greatest text, rows with a null id are dropped, and empty input returns no rows.
    """
    documents = deduplicate_documents(documents)
    path = array(*(_to_column(level.name).cast("string") for level in levels)).alias(
        "path"
    )
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    ).alias("tokens")
    with ScratchDir(documents.sparkSession) as scratch:
        doc_sizes = scratch.store(documents.select("doc_id", path, token_count))
        leaves = scratch.store(
            doc_sizes.groupBy("path").agg(row_count(), F.sum("tokens").alias("supply"))
        )
        budgets = scratch.store(
            allocate_leaf_budgets(
                leaves, levels, total_tokens, corpus_share, max_epochs
            )
        )
        cutoffs = keep(_compute_epoch_cutoffs(doc_sizes, budgets, seed, scratch))

    # Temporarily rename the input columns by position so that they can't collide with the cutoff columns.
    aliases = {name: f"column_{index}" for index, name in enumerate(documents.columns)}
    renamed = documents.select("doc_id", path, "*").toDF(
        "doc_id", "path", *aliases.values()
    )
    with_order = _with_sampling_order(
        join_summary(renamed, cutoffs, "path", spread=["doc_id"]), seed
    )
    in_last_epoch = "stripe < cut_stripe OR stripe = cut_stripe AND draw <= cut_draw"
    sampled = with_order.withColumn(
        "epochs", expr(f"whole_epochs + if({in_last_epoch}, 1, 0)")
    ).filter("epochs > 0")
    repeated = sampled.withColumn(
        "epoch", expr("explode(sequence(0, int(epochs) - 1))")
    )
    aliases["epoch"] = "epoch"
    return repeated.select(*aliases.values()).toDF(*aliases)


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    corpus_share: float,
    max_epochs: float,
) -> DataFrame:
    """Add the ``budget`` of each leaf, given its ``path`` of names and its ``supply`` of tokens.

    A node's capacity is the sum of its leaves' capacities. Capping every allocation at capacity ensures that a
    shortfall is covered by the nearest siblings with tokens to spare.
    """
    if min(total_tokens or 0, corpus_share, max_epochs) < 0:
        raise ValueError("The budget and the number of epochs can't be negative.")
    weights = [level.weight(col("path")[depth]) for depth, level in enumerate(levels)]
    capacity = when(
        array_min(array(*weights)) > 0, floor(col("supply") * max_epochs)
    ).otherwise(0)
    total_budget = (
        F.sum("supply") * corpus_share
        if total_tokens is None
        else F.max(lit(total_tokens))
    )
    parents = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.cast("double").alias("budget")
    )
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum(capacity).alias("capacity")
        )
        nodes = nodes.filter("capacity > 0").withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        parents = _allocate_sibling_budgets(
            nodes.join(parents.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(parents, "path", "left").withColumn(
        "budget", expr("bigint(round(coalesce(budget, 0)))")
    )


def _to_column(name: Column | str) -> Column:
    return col(name) if isinstance(name, str) else name


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by weight, capping each node at its ``capacity`` (water-filling).

    Siblings saturate in order of capacity per unit weight. Assuming that all siblings before a node are saturated
    gives a rate per unit weight for the rest, and the largest such rate is the one that spends the budget.
    """
    siblings = Window.partitionBy("parent")
    saturation_order = siblings.orderBy(col("capacity") / col("weight"), "path")
    reverse_order = siblings.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_budget = col("budget") - (
        F.sum("capacity").over(saturation_order) - col("capacity")
    )
    with_rate = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(reverse_order)
    )
    return with_rate.select(
        "path",
        least("capacity", F.max("rate").over(siblings) * col("weight")).alias("budget"),
    )


def _with_sampling_order(df: DataFrame, seed: int) -> DataFrame:
    """Add the sort keys for each leaf's final, partial epoch: ``stripe`` (a hash bucket), then ``draw`` (the hash)."""
    hash_expr = f"xxhash64({seed}L, whole_epochs, doc_id)"
    return df.withColumns(
        {
            "draw": expr(hash_expr),
            "stripe": expr(f"pmod({hash_expr}, ceil(sqrt(n_rows)))"),
        }
    )


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int, scratch: ScratchDir
) -> DataFrame:
    """Return each leaf's ``whole_epochs`` and the ``stripe`` and ``draw`` values at which its partial epoch ends.

    A leaf of n documents is hashed into √n buckets. A running sum over the bucket totals finds the bucket where
    the budget ends, and a second one within it finds the cutoff, so no task sorts more than about √n rows of a leaf.
    """
    nonzero_budgets = budgets.filter("budget > 0")
    epoch_plans = nonzero_budgets.selectExpr(
        "path", "n_rows", "budget DIV supply AS whole_epochs", "budget % supply AS rest"
    )
    with_order = _with_sampling_order(
        join_summary(doc_sizes, epoch_plans.filter("rest > 0"), "path"), seed
    )
    bucket_totals = with_order.groupBy("path", "stripe", "rest").agg(
        F.sum("tokens").alias("held")
    )
    remaining_budget = (
        col("rest")
        - F.sum("held").over(Window.partitionBy("path").orderBy("stripe"))
        + col("held")
    )
    cutoff_buckets = bucket_totals.withColumn("room", remaining_budget).filter(
        "room > 0 AND room <= held"
    )
    cutoff_buckets = scratch.store(cutoff_buckets.select("path", "stripe", "room"))

    running_total = F.sum("tokens").over(
        Window.partitionBy("path", "stripe").orderBy("draw")
    )
    cutoff_bucket_docs = with_order.join(cutoff_buckets, ["path", "stripe"]).withColumn(
        "reached", running_total
    )
    cutoffs = cutoff_bucket_docs.groupBy("path", col("stripe").alias("cut_stripe")).agg(
        expr("max(draw) FILTER (WHERE 2 * reached - tokens <= 2 * room) AS cut_draw")
    )
    return epoch_plans.drop("rest").join(cutoffs, "path", "left")
