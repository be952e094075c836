"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is split into character n-grams, each n-gram is hashed to an embedding, and the mean of a text's
embeddings feeds a linear softmax layer. An unseen misspelling shares most of its n-grams with the original
word, so it gets a similar vector.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, octet_length

from passerby.llm.arrays import lengths_to_offsets, run_starts, slice_batches_by_bytes
from passerby.llm.frames import seeded_sample
from passerby.llm.optimiser import descend, softmax
from passerby.llm.scratch import ScratchDir
from passerby.sources.tables import create_local_df

BUCKET_BITS = 20
# Trigrams are excluded: those of toxic words also occur in too many benign words missing from the training data.
NGRAM_LENGTHS = range(4, 6)
EMBEDDING_DIM = 8

# Symbols that replace letters in obfuscated words.
_OBFUSCATION_CHARS = "@$*"
_IS_WORD_CHARACTER = np.array(
    [chr(code).isalnum() or chr(code) in _OBFUSCATION_CHARS for code in range(128)]
    + [True]
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_STEPS, _RATE, _DECAY = 200, 0.2, 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the learned hash ``buckets`` and the parameters of a softmax over (clean, toxic).

    Subwords in any other bucket have a zero embedding.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_margins(self) -> np.ndarray:
        """Return each bucket's toxic-minus-clean logit. The head is linear, so it can precede mean pooling."""
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins


def train(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    bytes_per_class: int = 5 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a seeded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Sampling stops for a class at ``rows_per_class`` texts or once they reach ``bytes_per_class``; texts are never
    truncated. Null labels are ignored, conflicting labels resolve to toxic, and null text is treated as empty.
    With no examples every text scores low, and with only one class every text scores as that class.
    """
    labels_df = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    with ScratchDir(documents.sparkSession) as scratch:
        labelled_df = scratch.store(
            labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        texts_df = documents.select("doc_id", "text").join(
            broadcast(_sample_per_class(labelled_df, rows_per_class, seed)), "doc_id"
        )
        texts_df = scratch.store(
            texts_df.groupBy("toxic", "turn").agg(
                expr("coalesce(max(text), '') AS text")
            )
        )
        bytes_used, max_rank = [0, 0], [-1, -1]
        for toxic, rank, size in sorted(
            texts_df.select("toxic", "turn", octet_length("text")).collect()
        ):
            if bytes_used[toxic] < bytes_per_class:
                bytes_used[toxic], max_rank[toxic] = bytes_used[toxic] + size, rank
        sample = sorted(
            texts_df.filter(col("turn") <= lit(max_rank)[col("toxic")]).collect()
        )
    return fit(
        [row.text for row in sample], np.array([row.toxic for row in sample], int), seed
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

    Rows are scored independently, including duplicates. Text that is null, empty or has no words gets the model's
    prior. The model holds at most one vector per bucket and is shipped in the UDF closure; no shuffle is needed.
    """

    @arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margins = model.bucket_margins()
        for texts in batches:
            chunks = slice_batches_by_bytes([pa.record_batch({"text": texts})], "text")
            means = np.concatenate(
                [
                    [],
                    *(
                        _mean_margins(chunk["text"].to_pylist(), margins)
                        for chunk in chunks
                    ),
                ]
            )
            yield pa.array(softmax(np.outer(means, [0, 1]) + model.bias)[:, 1])

    return documents.withColumn("score", predict_proba("text"))


def fit(texts: Sequence[str], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on in-memory texts, with balanced class weights.

    There are many more subwords than labelled texts, so each embedding is scaled by its bucket's feature score.
    This regularises the model against overfitting to rare words in the training data.
    """
    if len(set(toxic)) < 2:
        bias = np.array([0.0, 4.0 if toxic.any() else -4.0])
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros((0, EMBEDDING_DIM)),
            np.zeros((EMBEDDING_DIM, 2)),
            bias,
        )

    bucket_scores = _score_buckets(texts, toxic)
    buckets = np.flatnonzero(bucket_scores)
    rows, columns, values = _build_feature_matrix(texts, buckets)
    scales = (
        bucket_scores[buckets]
        * toxic.sum()
        / max((values * bucket_scores[buckets][columns]).sum(), 1e-12)
    )
    values = values * scales[columns]

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (len(buckets), EMBEDDING_DIM))
    weights, bias = rng.normal(0, 0.3, (EMBEDDING_DIM, 2)), np.zeros(2)
    targets = np.eye(2)[toxic]
    sample_weights = 0.5 / np.bincount(toxic)[toxic, None]

    def compute_gradients() -> tuple[np.ndarray, ...]:
        logits = (
            _sparse_dense_matmul(
                rows, columns, values, embeddings @ weights, len(texts)
            )
            + bias
        )
        errors = (softmax(logits) - targets) * sample_weights
        bucket_grads = _sparse_dense_matmul(columns, rows, values, errors, len(buckets))
        return (
            bucket_grads @ weights.T + _DECAY * embeddings,
            embeddings.T @ bucket_grads + _DECAY * weights,
            errors.sum(axis=0),
        )

    descend([embeddings, weights, bias], compute_gradients, _STEPS, _RATE)
    return ToxicityModel(buckets, embeddings * scales[:, None], weights, bias)


def _sample_per_class(
    labelled_df: DataFrame, rows_per_class: int, seed: int
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per class as ``doc_id``, ``toxic`` and ``turn`` (the sample rank)."""
    rows = [
        (row.doc_id, toxic, rank)
        for toxic, count in labelled_df.groupBy("toxic").count().collect()
        for rank, row in enumerate(
            seeded_sample(
                labelled_df.filter(col("toxic") == toxic),
                "doc_id",
                count,
                rows_per_class,
                seed,
            ).collect()
        )
    ]
    return create_local_df(
        labelled_df.sparkSession,
        rows,
        {"doc_id": "long", "toxic": "int", "turn": "int"},
    )


def _hash_subwords(
    texts: Sequence[str | None],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the bucket at each position, a mask of within-word n-grams and the text offsets.

    An n-gram may start or end with the space that marks a word boundary.
    """
    padded = [f" {text or ''} ".lower() for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])[:-1]
    codes = np.frombuffer(
        "".join([*padded, " " * NGRAM_LENGTHS[-1]]).encode("utf-32-le"), np.uint32
    )
    is_word_char = _IS_WORD_CHARACTER.take(codes, mode="clip")
    codes = codes * is_word_char + np.uint32(1)
    hashes = (codes[:-1] * _HASH_MULTIPLIER + codes[1:]) * _HASH_MULTIPLIER
    is_valid = np.ones(len(codes) - 1, bool)
    for length in range(3, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + codes[length - 1 :]) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & is_word_char[length - 2 : -1]
        if length in NGRAM_LENGTHS:
            yield hashes >> np.uint32(32 - BUCKET_BITS), is_valid, offsets


def _mean_margins(texts: Sequence[str | None], margins: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for buckets, is_valid, offsets in _hash_subwords(texts):
        totals += np.add.reduceat(
            margins.take(buckets) * is_valid, offsets, dtype=np.float64
        )
        counts += np.add.reduceat(is_valid, offsets, dtype=np.int32)
    return totals / np.maximum(counts, 1)


def _count_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets of a text and the number of subwords in each."""
    sorted_buckets = np.sort(
        np.concatenate(
            [buckets[is_valid] for buckets, is_valid, _ in _hash_subwords([text])]
        )
    )
    starts = run_starts(sorted_buckets)
    return sorted_buckets[starts], np.diff(starts, append=len(sorted_buckets))


def _score_buckets(texts: Sequence[str], toxic: np.ndarray) -> np.ndarray:
    """Score each bucket by the log ratio of its class frequencies, shrunk by two standard errors and then squared.

    Each text contributes the square root of its count, so that no single text can dominate.
    """
    class_counts = np.full((2, 1 << BUCKET_BITS), 0.5, np.float32)
    for text, label in zip(texts, toxic):
        buckets, counts = _count_buckets(text)
        class_counts[label, buckets] += np.sqrt(counts)
    totals = (class_counts - 0.5).sum(axis=1, dtype=np.float64) + 1
    log_ratio = np.abs(
        np.log(class_counts[1] / class_counts[0] * float(totals[0] / totals[1]))
    )
    toxic_fraction = float(totals[1] / totals.sum())
    margin_of_error = 2 / np.sqrt(
        class_counts.sum(axis=0) * toxic_fraction * (1 - toxic_fraction)
    )
    return np.maximum(log_ratio - margin_of_error, 0) ** 2


def _build_feature_matrix(
    texts: Sequence[str], buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the relative frequencies of ``buckets`` in ``texts`` as a sparse COO matrix (rows, columns, values)."""
    column_by_bucket = np.full(1 << BUCKET_BITS, -1)
    column_by_bucket[buckets] = np.arange(len(buckets))
    entries = []
    for row, text in enumerate(texts):
        text_buckets, counts = _count_buckets(text)
        is_feature = column_by_bucket[text_buckets] >= 0
        entries.append(
            (
                np.full(is_feature.sum(), row),
                column_by_bucket[text_buckets[is_feature]],
                counts[is_feature] / counts.sum(),
            )
        )
    return tuple(map(np.concatenate, zip(*entries)))


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(rows, values * dense_column[columns], num_rows)
            for dense_column in dense.T
        ]
    )
