"""Scalability tests for the corpus operators: hot keys are spread across tasks, and no data is left on executors."""

from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from passerby.llm import queries
from passerby.llm.frames import join_summary, row_count, seeded_sample
from passerby.llm.jaccard import SimilarityConfig, find_similar_groups
from passerby.llm.repeats import remove_repeats
from passerby.llm.scratch import ScratchDir, keep
from passerby.runtime import materialise
from tests.compare import get_query_plan
from tests.llm.corpus import make_documents_df, generate_text, words
from tests.llm.test_jaccard import groups_by_brute_force
from tests.llm.test_repeats import assert_matches_brute_force


def make_duplicate_heavy_corpus() -> dict[int, str]:
    """Build a corpus of equal parts exact duplicates, near-duplicates and documents sharing a boilerplate phrase."""
    template = words(120, 1)
    boilerplate = generate_text(9, 2)
    text_factories = (
        lambda doc_id: generate_text(60, 3),
        lambda doc_id: " ".join(
            [*template[: doc_id % 120], f"edit{doc_id}", *template[doc_id % 120 :]]
        ),
        lambda doc_id: f"{generate_text(15, 10_000 + doc_id % 400)} {boilerplate} {generate_text(15, 20_000 + doc_id)}",
    )
    return {doc_id: text_factories[doc_id % 3](doc_id) for doc_id in range(1800)}


def test_skewed_join_key_is_spread_across_partitions(
    spark, no_broadcasts, many_partitions
):
    skewed_df = spark.range(8000).selectExpr("if(id % 4 = 0, id, -1) AS key", "id")
    joined_df = join_summary(
        skewed_df, keep(skewed_df.groupBy("key").agg(row_count())), "key"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


def test_duplicate_heavy_corpus_matches_brute_force_without_broadcast_joins(
    spark, no_broadcasts
):
    texts = make_duplicate_heavy_corpus()
    docs_df = make_documents_df(spark, texts.items())
    assert sorted(find_similar_groups(docs_df).collect()) == groups_by_brute_force(
        texts, SimilarityConfig()
    )
    assert_matches_brute_force(remove_repeats(docs_df).collect(), texts, 100)


def test_seeded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    first_sample, second_sample = (
        seeded_sample(
            spark.range(5000, numPartitions=n), "id", 5000, 40, seed=1
        ).collect()
        for n in (1, 9)
    )
    assert first_sample == second_sample and len(set(first_sample)) == 40


def test_source_mixture_prunes_unused_columns(spark, tiny_dir):
    assert "text:string" not in get_query_plan(queries.source_mixture(spark, tiny_dir))


def test_scratch_cleanup_deletes_intermediates_and_retains_kept_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchDir(spark) as scratch:
        intermediate_dfs = [scratch.store(spark.range(3)), materialise(spark.range(3))]
        result_df = keep(intermediate_dfs[0].union(intermediate_dfs[1]))
    paths_per_df = [
        [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        for df in (*intermediate_dfs, result_df)
    ]
    assert all(
        path.is_relative_to(checkpoint_dir) for paths in paths_per_df for path in paths
    )
    assert [any(map(Path.exists, paths)) for paths in paths_per_df] == [
        False,
        False,
        True,
    ] and result_df.count() == 6
