"""Test the quality and toxicity classifiers on held-out labels and edge-case rows."""

import random
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import ftrl
from haulbook.llm.byte_cnn import ByteCnn, Chunks, CnnSettings, fit_byte_cnn
from haulbook.llm.frames import read_table
from haulbook.llm.queries import quality_classifier, toxicity_classifier
from haulbook.llm.samples import fit_on_sample, labelled_sample
from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_documents,
    write_corpus,
)

# Synthetic words that stand in for toxic terms.
INSULTS = ["grobnik", "snarfle", "plonkish"]


def insulting(seed: int, n_words: int = 80) -> str:
    words = generate_text(seed, n_words).split()
    rng = random.Random(seed)
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(n_words), insult)
    return " ".join(words)


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [(quality_classifier, "quality", 0.97), (toxicity_classifier, "toxic", 0.94)],
)
def test_held_out_accuracy_meets_minimum(spark, larger_sample, query, label, accuracy):
    labels_df = read_table(spark, larger_sample, "labels")
    rows = (
        query(spark, larger_sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) > 50
    assert np.mean([row.predicted == row[label] for row in rows]) >= accuracy


@pytest.mark.parametrize(
    ("query", "threshold"), [(quality_classifier, 0.3), (toxicity_classifier, 0.5)]
)
def test_edge_case_scores_depend_only_on_text(
    spark, odd_corpus, empty_corpus, query, threshold
):
    rows = query(spark, odd_corpus).collect()
    score_by_text = {}
    for row, (doc_id, text) in zip(rows, read_documents(odd_corpus), strict=True):
        assert row.held_out == (
            doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.score == pytest.approx(
            score_by_text.setdefault(text or "", row.score), abs=1e-5
        )
    assert query(spark, empty_corpus).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs = [(i, insulting(i) if i % 2 else generate_text(i, 80)) for i in range(60)]

    def compute_scores(flip: bool):
        labels = [
            (i, 1, (i + (flip and crc32(str(i).encode()) % 5 == 0)) % 2)
            for i, _ in docs
        ]
        return count_rows(
            toxicity_classifier(
                spark, write_corpus(tmp_path_factory.mktemp("c"), docs, labels)
            )
        )

    assert compute_scores(False) == compute_scores(True)


@pytest.mark.parametrize("fit", [fit_byte_cnn, ftrl.fit_ftrl])
def test_scores_default_to_half_without_labels(spark, fit):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    labels_df = spark.createDataFrame([], "doc_id long, label int")
    assert count_rows(docs_df.select(fit(docs_df, labels_df, "label").score())) == {
        (0.5,): len(make_edge_case_documents())
    }


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(i, generate_text(i % 150, 20)) for i in range(300)]
    )
    labels_df = spark.createDataFrame(
        [(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, label int"
    )

    def collect_sample(df, max_bytes):
        return fit_on_sample(
            labelled_sample(df, labels_df, "label", 20, max_bytes), lambda *args: args
        )

    texts, labels = collect_sample(docs_df, 1 << 20)
    assert len(set(texts)) == 20 and labels.sum() == 10
    assert collect_sample(docs_df.repartition(7), 1 << 20)[0] == texts
    capped_texts, _ = collect_sample(docs_df, 1000)
    assert 0 < sum(len(text.encode()) for text in capped_texts.to_pylist()) <= 1000


@pytest.mark.parametrize("length", [0, 3, 16, 17, 28, 29, 200])
def test_chunks_cover_every_convolution_window(length):
    settings = CnnSettings(chunk_bytes=16)
    data = bytes(range(length))
    chunks = Chunks(pa.array([data]), settings).symbols(slice(None)).tolist()
    chunk_windows = {tuple(chunk[i : i + 5]) for chunk in chunks for i in range(12)}
    assert (
        chunks and {tuple(data[i : i + 5]) for i in range(length - 4)} <= chunk_windows
    )


def test_cnn_gradients_match_finite_differences():
    model = ByteCnn(CnnSettings(chunk_bytes=12, filters=4, hidden=3))
    rng = np.random.default_rng(0)
    model.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in model.weights.items()
    }
    symbols = rng.integers(257, size=(6, 12))
    labels = np.array([0.0, 1.0, 1.0])
    loss, gradients = model.gradients(symbols, labels)
    for name, gradient in gradients.items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        model.weights[name] += perturbation
        loss_delta = model.gradients(symbols, labels)[0] - loss
        model.weights[name] -= perturbation
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_noise_after_clean_prefix_lowers_quality_score():
    texts = [generate_text(i, 60) for i in range(40)]
    model = ByteCnn(CnnSettings(steps=60))
    model.train(
        pa.array(texts + [t.replace(" ", "$$$ ") for t in texts]),
        np.repeat([1.0, 0.0], 40),
    )
    prefix = generate_text(90, 2000)
    noise = generate_text(91, 9000).replace(" ", "$$$ ")
    clean_score, noisy_score = model.probabilities(pa.array([prefix, prefix + noise]))
    assert clean_score > 0.9 and noisy_score < 0.3


def test_sparse_model_detects_toxic_terms_at_end_of_long_text():
    texts = [insulting(i) if i % 2 else generate_text(i, 80) for i in range(400)]
    model = ftrl.train(pa.array(texts), np.arange(400) % 2, ftrl.FtrlSettings())
    long_text = generate_text(900, 3000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} GROBNIK, snarfle! (plonkish)"])
    )
    assert clean_score < 0.5 < toxic_score and len(model.weights) < 100


def test_skip_grams_capture_word_order_that_unigrams_miss():
    phrases = ["away {} go", "go {} away"]
    texts = [
        f"{generate_text(i, 20)} {phrases[i % 2].format(i)} {generate_text(-i - 1, 20)}"
        for i in range(500)
    ]
    labels = np.arange(500) % 2
    settings = ftrl.FtrlSettings()

    def compute_accuracy(shapes) -> float:
        model = ftrl.train(
            pa.array(texts[:400]), labels[:400], replace(settings, shapes=shapes)
        )
        return np.mean(
            (model.probabilities(pa.array(texts[400:])) >= 0.5) == labels[400:]
        )

    assert compute_accuracy(settings.shapes) == 1 and compute_accuracy(((0,),)) < 0.7
