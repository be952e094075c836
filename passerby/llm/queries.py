"""Queries that run each corpus operator with production settings on a full table from a Parquet data directory."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, when

from passerby.llm import toxicity
from passerby.llm.divergence import audit_sources
from passerby.llm.identifiers import IDENTIFIER_PATTERNS
from passerby.llm.jaccard import SimilarityConfig, find_similar_groups
from passerby.llm.licence_catalogue import standard_licences
from passerby.llm.licences import licence_digests, scan_licences
from passerby.llm.mixing import MixtureLevel, sample_mixture
from passerby.llm.neighbours import nearest_neighbours
from passerby.llm.packing import pack_documents
from passerby.llm.personal_data import find_personal_data, spans_per_document
from passerby.llm.repeats import remove_repeats
from passerby.llm.scratch import keep

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILENAME = "byte_bpe_50k.json"
MIN_REPEAT_BYTES = 100
TOXICITY_THRESHOLD = 0.5

SOURCE_DIVERGENCE_SQL = (
    resources.files(__package__).joinpath("source_divergence.sql").read_text("utf-8")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity ``score`` from a classifier trained without the held-out labels."""
    return toxicity.score(
        documents, toxicity.train(documents, labels.filter(~is_held_out()))
    )


def target_mixture() -> list[MixtureLevel]:
    """Return the domain > language > source weight hierarchy. Sources with no curated domain count as web text."""
    source = col("source")
    domain = when(source.isin("src1", "src2", "src3"), "reference").when(
        source.isin("src4", "src5", "src6"), "news"
    )
    return [
        MixtureLevel(
            domain.otherwise("web"), {"web": 0.7, "reference": 0.2, "news": 0.1}
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default=0.05
        ),
        MixtureLevel("source", {"src0": 6}),
    ]


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    packed = pack_documents(
        documents, tokenizer_file(tokenizer_dir), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return packed.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate a long substring from earlier in the corpus, and hash the rest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture at the target weights, with at most three epochs per source."""
    mixture = sample_mixture(
        read_table(spark, data_dir, "documents"), target_mixture(), max_epochs=3
    )
    return mixture.select("doc_id", "epoch", "lang", "source", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class and whether its label was held out from training."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document, and each of its paragraphs and lines, against the standard licences."""
    return scan_licences(
        read_table(spark, data_dir, "documents"),
        keep(licence_digests(standard_licences(spark))),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to every other source in its language, and its 50 most over-represented terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed identifier counts and digest, plus all of its spans, including discovered ones."""
    documents = read_table(spark, data_dir, "documents")
    doc_spans = spans_per_document(documents, find_personal_data(documents).spans)

    def format_spans_sql(column_name: str) -> str:
        return f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return doc_spans.withColumn(
        "seeds", expr("filter(spans, span -> span.round = 0)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(seeds, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in IDENTIFIER_PATTERNS
        ),
        f"sha2({format_spans_sql('seeds')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(seeds)) AS n_discovered",
    )
