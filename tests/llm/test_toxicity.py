import random
import re
from functools import reduce

import numpy as np
import pytest

from passerby.llm import queries, toxicity
from passerby.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

LABEL_COLUMNS = {"doc_id": "long", "toxic": "int"}
# Synthetic insults, invented for these tests.
INSULTS = ("snorkwaffle", "blighthog", "gruntcheese")


def make_toxic_text(insults: tuple[str, ...], seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(insults) if i % 12 == 5 else word
        for i, word in enumerate(words(60, seed))
    )


def make_labelled_examples(count: int) -> tuple[list[str], np.ndarray]:
    labels = (np.arange(count) % 4 == 0).astype(int)
    return [
        make_toxic_text(INSULTS, seed) if label else generate_text(60, seed)
        for seed, label in enumerate(labels)
    ], labels


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    return toxicity.fit(*make_labelled_examples(300))


def score_texts(
    spark, model: toxicity.ToxicityModel, texts: list[str | None]
) -> list[float]:
    scored_df = toxicity.score(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)), "score"),
        model,
    )
    return [row.score for row in sorted(scored_df.collect())]


def compute_reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    """Compute the forward pass without vectorisation, one word and one n-gram at a time."""
    padded_words = [
        f"\0{word}\0"
        for word in re.findall(r"[a-z0-9@$*\x80-\U0010ffff]+", text.lower())
    ]
    ngrams = [
        word[i : i + size]
        for word in padded_words
        for size in (4, 5)
        for i in range(len(word) - size + 1)
    ]
    hashes = (
        reduce(lambda acc, char: (acc + ord(char) + 1) * 0x9E3779B1 % 2**32, ngram, 0)
        for ngram in ngrams
    )
    embeddings = dict(zip(model.buckets, model.embeddings))
    zero_vector = np.zeros(toxicity.EMBEDDING_DIM)
    mean_embedding = sum(
        (embeddings.get(value >> 12, zero_vector) for value in hashes), zero_vector
    ) / max(len(ngrams), 1)
    clean_logit, toxic_logit = mean_embedding @ model.weights + model.bias
    return 1 / (1 + np.exp(clean_logit - toxic_logit))


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        f"{generate_text(length, length)}, Snorkwaffle!" for length in (5, 40, 80, 300)
    ] + ["", "a b@$ 漢字-x"]
    assert score_texts(spark, model, texts) == pytest.approx(
        [compute_reference_score(model, text) for text in texts], abs=1e-5
    )


def test_gradients_match_finite_differences(monkeypatch):
    (texts, labels), calls = make_labelled_examples(24), []
    monkeypatch.setattr(
        toxicity,
        "descend",
        lambda parameters, gradients, *_: calls.append((parameters, gradients())),
    )
    initial_model = toxicity.fit(texts, labels)
    ((parameters, gradients),) = calls

    def compute_loss(
        vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> float:
        perturbed_model = toxicity.ToxicityModel(
            initial_model.buckets,
            initial_model.embeddings / parameters[0] * vectors,
            weights,
            bias,
        )
        likelihoods = np.array(
            [
                abs(1 - label - compute_reference_score(perturbed_model, text))
                for text, label in zip(texts, labels)
            ]
        )
        l2_penalty = toxicity._DECAY / 2 * ((vectors**2).sum() + (weights**2).sum())
        return (
            l2_penalty
            - sum(np.log(likelihoods[labels == label]).mean() for label in (0, 1)) / 2
        )

    for i, gradient in enumerate(gradients):
        delta = np.random.default_rng(i).normal(0, 1e-6, gradient.shape)
        before = parameters[:i]
        parameter = parameters[i]
        after = parameters[i + 1 :]
        loss_plus = compute_loss(*before, parameter + delta, *after)
        loss_minus = compute_loss(*before, parameter - delta, *after)
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_subword_embeddings_generalise_to_unseen_misspellings(spark, model):
    misspelt_texts = [
        make_toxic_text((word,), 1000)
        for word in ("sn0rkwaffle", "BLIGHTHOGGG", "gruntcheeze")
    ]
    *misspelt_scores, clean_score = score_texts(
        spark, model, [*misspelt_texts, generate_text(60, 1000)]
    )
    assert min(misspelt_scores) > 0.5 > clean_score


def test_long_texts_are_not_truncated_and_wordless_texts_get_the_prior(spark, model):
    clean_text = generate_text(30_000, 1)
    texts = [
        None,
        "",
        " ?! ",
        clean_text,
        f"{clean_text} {' '.join(INSULTS) * 2000}",
        "İ 漢字 🙂",
        clean_text,
    ]
    null, empty, wordless, clean, toxic_suffix, non_ascii, duplicate = score_texts(
        spark, model, texts
    )
    assert (
        null == empty == wordless < 0.5
        and clean == duplicate < 0.5 < toxic_suffix
        and 0 <= non_ascii < 0.5
    )


def test_learns_rare_insult_among_thousands_of_more_frequent_subwords(spark):
    # Random letter sequences serve as synthetic insults.
    rng = random.Random(0)
    unseen, rare, *common = (
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=12)) for _ in range(402)
    )
    toxic_texts = [" ".join(common)] * 40 + [
        f"{generate_text(5, n)} {rare}" for n in range(20)
    ]
    clean_texts = [generate_text(900 if n < 40 else 6, 100 + n) for n in range(120)]
    fitted_model = toxicity.fit(
        [*toxic_texts, *clean_texts], np.repeat([1, 0], [60, 120])
    )
    assert (fitted_model.bucket_margins()[toxicity._count_buckets(rare)[0]] > 0).all()
    rare_score, unseen_score = score_texts(
        spark,
        fitted_model,
        [f"{generate_text(5, 1000)} {word}" for word in (rare, unseen)],
    )
    assert rare_score > 0.5 > unseen_score


def test_training_respects_per_class_limits_and_skips_invalid_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, toxic, seed: (texts, toxic.tolist())
    )
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(n, "x" * 100) for n in [*range(60), 1, 1]] + [(None, "?")]
        ),
        "toxic",
        "turn",
    )
    labels_df = create_local_df(
        spark,
        [(n, n % 2) for n in range(4, 200)] + [(0, None), (None, 1), (5, 1)],
        LABEL_COLUMNS,
    )
    assert toxicity.train(docs_df, labels_df, rows_per_class=5)[1] == [0] * 5 + [1] * 5
    assert (
        toxicity.train(docs_df, labels_df, bytes_per_class=250)[1] == [0] * 3 + [1] * 3
    )


def test_training_and_scoring_handle_empty_input(spark):
    untrained_model = toxicity.train(
        make_documents_df(spark, []), create_local_df(spark, [], LABEL_COLUMNS)
    )
    assert (
        score_texts(spark, untrained_model, []) == []
        and score_texts(spark, untrained_model, ["anything"])[0] < 0.5
    )


def test_held_out_recall_and_specificity_on_sample_corpus(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    recall, specificity = (
        np.mean([row.predicted == label for row in rows if row.toxic == label])
        for label in (1, 0)
    )
    assert recall >= 0.8 and specificity >= 0.95
