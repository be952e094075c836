"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the directory of input tables. All but the last
preserve their input columns, regardless of name. Every stage handles text of any length without truncation and
returns no rows for empty input.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from passerby.llm import queries
from passerby.llm.frames import broadcast_if_small, deduplicate_documents
from passerby.llm.jaccard import SimilarityConfig, find_similar_groups
from passerby.llm.mixing import sample_mixture
from passerby.llm.packing import pack_documents
from passerby.llm.repeats import remove_repeats
from passerby.llm.scratch import ScratchDir, keep

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIXTURE_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Null and empty texts are kept, and long texts are scored in full. Each row is scored independently, even if its id
    is null or duplicated. Empty input returns no rows.
    """
    rows = docs.select("doc_id", "text", struct("*").alias("document"))
    scored = queries.with_toxicity(rows, queries.read_table(spark, folder, "labels"))
    return scored.filter(
        f"score < {queries.TOXICITY_THRESHOLD} OR coalesce(text, '') = ''"
    ).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates (80% Jaccard similarity on five-word shingles).

    Texts without words are always kept, and long texts are compared in full. Duplicate ids keep the row with the
    greatest text, and rows with a null id are dropped. Empty input returns no rows.
    """
    docs = deduplicate_documents(docs)
    groups = find_similar_groups(docs, SimilarityConfig(words=5, percent=80))
    duplicate_ids = keep(groups.filter("doc_id <> component_id").select("doc_id"))
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs.doc_id == duplicate_ids.doc_id,
        "left_anti",
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and recompute ``n_chars``.

    Documents whose entire text is removed are dropped, but those that were already null or empty are kept. Long texts
    are searched in full. Duplicate ids keep the row with the greatest text, and rows with a null id are dropped. Empty
    input returns no rows.
    """
    rows = docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    deduplicated = remove_repeats(rows, queries.MIN_REPEAT_BYTES)
    retained = deduplicated.filter(
        "size(removed_spans) = 0 OR size(removed_spans) > 1 OR kept_text <> ''"
    )
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("long"),
    }
    return retained.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample 90% of the corpus by word count, without replacement, matching the target weights as closely as possible.

    A null language or source is a separate node in the mixture. Documents are kept or dropped whole. Duplicate ids
    keep the row with the greatest text, and rows with a null id are dropped. Empty input returns no rows.
    """
    rows = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("document")
    )
    return sample_mixture(
        rows, queries.target_mixture(), corpus_share=MIXTURE_SHARE, max_epochs=1
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document chunk.

    Null or empty text produces only the end-of-document token, and long text is split into chunks. Duplicate rows are
    packed once per occurrence, columns other than the id and text are dropped, and empty input returns no rows.
    """
    return pack_documents(
        docs,
        queries.tokenizer_file(),
        queries.END_OF_DOCUMENT_ID,
        queries.SEQUENCE_TOKENS,
    )


def run_stages(spark: SparkSession, folder: str, stages: Iterable[Stage]) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each result as Parquet."""
    *filter_stages, final_stage = stages
    docs = queries.read_table(spark, folder, "documents")
    with ScratchDir(spark) as scratch:
        for stage in filter_stages:
            docs = scratch.store(stage(spark, docs, folder))
        return keep(final_stage(spark, docs, folder))
