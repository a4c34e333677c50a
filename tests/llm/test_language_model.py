"""Test token counts against plain Python, the GRU against its definition, and held-out likelihood."""

import math
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from haulbook.llm import arrays
from haulbook.llm.gru import Gru, init_weights
from haulbook.llm.language_model import GruSettings, fit_language_model, score_documents
from haulbook.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    generate_text,
    read_documents,
    split_words,
)

SMALL_GRU_SETTINGS = GruSettings(hidden=6, classes=4, endings=1, common_words=20)


def tokenize_text(text) -> list:
    return [*split_words(lower_ascii(text)), None]


def make_random_gru() -> Gru:
    rng = np.random.default_rng(0)
    weights = init_weights(np.ones((3, 3)), hidden=4)
    return Gru(
        {name: rng.normal(0, 0.7, value.shape) for name, value in weights.items()},
        end=0,
    )


def test_counts_and_base_scores_match_reference(spark, corpus):
    docs = [
        (
            doc_id,
            doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1,
            tokenize_text(text),
        )
        for doc_id, text in read_documents(corpus)
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in docs
    ]
    actual = language_model_scores(spark, corpus).collect()
    sorted_rows = (
        sorted(rows, key=lambda row: str(row[:5])) for rows in (actual, expected)
    )
    for row, expected_row in zip(*sorted_rows, strict=True):
        assert row[:5] == expected_row[:5] and row.base_score == pytest.approx(
            expected_row[5], rel=1e-9
        )
        assert -math.inf < row.score < 0


def test_held_out_likelihood_exceeds_unigram_baseline(spark, larger_sample):
    rows = language_model_scores(spark, larger_sample).filter("held_out").collect()
    assert (
        sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows) > 0.15
    )
    assert np.mean([row.score > row.base_score for row in rows]) > 0.9


def test_model_learns_word_order(spark):
    train_df = make_documents_df(spark, [(i, "a b c d " * (20 + i)) for i in range(90)])
    test_df = make_documents_df(spark, [(0, "a b c d " * 9), (1, "d c b a " * 9)])
    scores_df = score_documents(
        test_df, fit_language_model(train_df, SMALL_GRU_SETTINGS)
    )
    forward_row, reversed_row = scores_df.orderBy("doc_id").collect()
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.score > forward_row.base_score + 5 > reversed_row.score + 5


def test_joined_and_broadcast_counts_give_same_scores(spark):
    docs_df = make_documents_df(spark, [(i, generate_text(i, 50)) for i in range(30)])

    def compute_scores(common_words: int) -> np.ndarray:
        settings = replace(SMALL_GRU_SETTINGS, endings=7, common_words=common_words)
        model = fit_language_model(docs_df.filter("doc_id < 20"), settings)
        words, counts = model.counts.toArrow().columns
        symbols = model.vocabulary.look_up(words.combine_chunks())[0]
        unseen_mass = model.vocabulary.masses - np.bincount(
            symbols, counts.to_numpy() + 0.5, 16
        )
        assert Counter(unseen_mass.tolist()) == {0.0: 9, 0.5: 7}
        return np.array(score_documents(docs_df, model).orderBy("doc_id").collect())

    assert compute_scores(10) == pytest.approx(compute_scores(10_000))


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    model = fit_language_model(make_documents_df(spark, []), SMALL_GRU_SETTINGS)
    row = score_documents(make_documents_df(spark, [(None, "a b")]), model).first()
    assert row[:5] == (None, 3, 0, 0, pytest.approx(0)) and -math.inf < row.score < 0


def test_gradients_match_finite_differences():
    network = make_random_gru()
    rng = np.random.default_rng(1)
    state, (inputs, targets) = rng.normal(size=(4, 3)), rng.integers(9, size=(2, 7, 3))
    inputs[3, 1], targets[-1, -1] = 0, -1
    loss, gradients, _ = network.gradients(state, inputs, targets)
    assert set(gradients) == set(network.weights)
    for name, gradient in gradients.items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        network.weights[name] += perturbation
        loss_delta = network.gradients(state, inputs, targets)[0] - loss
        network.weights[name] -= perturbation
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_hidden_state_persists_across_windows():
    network = make_random_gru()
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, 9, length), 0) for length in (5000, 0, 17, 1500)
    ]
    offsets = arrays.lengths_to_offsets([len(seq) for seq in sequences])
    log_likelihoods = np.add.reduceat(
        network.log_probabilities(np.concatenate(sequences), offsets), offsets[:-1]
    )
    for seq, log_likelihood in zip(sequences, log_likelihoods):
        loss = network.gradients(
            np.zeros((4, 1)), np.roll(seq, 1)[:, None], seq[:, None]
        )[0]
        assert log_likelihood == pytest.approx(-loss * len(seq), rel=1e-5)


def test_factored_softmax_sums_to_one():
    sequences = np.array([[3, 5, next_token, 0] for next_token in range(9)])
    log_probs = make_random_gru().log_probabilities(
        sequences.ravel(), np.arange(0, 37, 4)
    )
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1)
