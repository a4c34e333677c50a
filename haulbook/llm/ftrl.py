"""Toxicity classifier using FTRL-proximal logistic regression (McMahan et al., 2013).

Features are binary indicators of hashed word n-grams and skip-grams. Training uses per-coordinate
learning rates, and L1 regularization drives nearly all weights to exactly zero. Only non-zero
weights are stored, so the model shipped to tasks stays small regardless of corpus size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm import arrays
from haulbook.llm.frames import map_texts
from haulbook.llm.learning import sigmoid
from haulbook.llm.samples import fit_on_sample, labelled_sample

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_SLICE_BYTES = 1 << 20
_SMOOTHING = 2.0


@dataclass(frozen=True)
class FtrlSettings:
    """Feature extraction settings and training hyperparameters.

    Attributes:
        shapes: N-gram patterns, as offsets from the first word: (0, 1) is a bigram, and (0, 2)
            is a skip-gram that skips one word.
        alpha, beta: The per-coordinate learning rate is alpha / (beta + sqrt(sum(gradient**2))).
        sample_rows, sample_bytes: Size limits for the labelled sample, which also bound model size.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    alpha: float = 0.7
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 4
    sample_rows: int = 12_000
    sample_bytes: int = 24 << 20
    seed: int = 0


def _hash_features(texts: pa.Array, shapes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and 32-bit hashes of all occurrences of each n-gram pattern."""
    words = arrays.split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
    hashes = arrays.hash_strings(normalized)[words.codes]
    row_ids = arrays.offsets_to_row_indices(words.offsets)
    for shape in shapes:
        count = max(len(hashes) - shape[-1], 0)
        ngrams = hashes[:count]
        for offset in shape[1:]:
            ngrams = arrays.hash_combine(
                ngrams + np.uint64(offset), hashes[offset : offset + count]
            )
        same_row = row_ids[:count] == row_ids[shape[-1] :]
        yield row_ids[:count][same_row], (ngrams[same_row] >> np.uint64(32)).view(
            np.int64
        )


def _deduplicate_features(
    row_ids: list[np.ndarray], features: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(
        np.concatenate(row_ids).astype(np.int64) << 32 | np.concatenate(features)
    )
    pairs = pairs[arrays.run_starts(pairs)]
    return pairs >> 32, pairs.astype(np.uint32)


def extract_feature_sets(texts: pa.Array, shapes) -> list[np.ndarray]:
    """Return the distinct feature hashes of each text."""
    feature_sets = []
    for rows in arrays.text_slices(texts, _SLICE_BYTES):
        row_ids, hashes = _deduplicate_features(
            *zip(*_hash_features(texts[rows], shapes))
        )
        feature_sets += np.split(
            hashes, row_ids.searchsorted(np.arange(1, rows.stop - rows.start))
        )
    return feature_sets


class SparseModel:
    """Logistic regression model that stores only non-zero weights, sorted by feature hash."""

    def __init__(
        self, hashes: np.ndarray, weights: np.ndarray, bias: float, shapes
    ) -> None:
        self._index = arrays.KeyIndex(hashes.astype(np.int64))
        self.hashes = hashes
        self.weights = weights
        self.bias = bias
        self.shapes = shapes

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        matches = []
        for row_ids, hashes in _hash_features(texts, self.shapes):
            indices = self._index.find(hashes)
            matched = np.flatnonzero(indices < len(self.weights))
            matches.append((row_ids[matched], indices[matched]))
        row_ids, indices = _deduplicate_features(*zip(*matches))
        return sigmoid(
            self.bias + np.bincount(row_ids, self.weights[indices], len(texts))
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return a column with the positive-class probability of each full text.

        Null and empty texts score ``sigmoid(bias)``. Case and punctuation around words are ignored.
        """
        valid_text = F.make_valid_utf8(text)
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)),
            "double",
            valid_text,
            _SLICE_BYTES,
        )


def _index_features(
    feature_sets: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the retained hashes and each text's feature indices, with the bias index appended.

    Features that occur in only one text are dropped because they could only overfit to it.
    """
    hashes = np.concatenate([np.zeros(0, np.uint32), *feature_sets])
    hashes.sort()
    is_run_start = arrays.run_starts(hashes)
    hashes = hashes[:-1][is_run_start[:-1] > is_run_start[1:]]
    for row, features in enumerate(feature_sets):
        indices = hashes.searchsorted(features)
        in_bounds = indices < len(hashes)
        matched_indices = indices[in_bounds][
            hashes[indices[in_bounds]] == features[in_bounds]
        ]
        feature_sets[row] = np.append(matched_indices, len(hashes)).astype(np.int32)
    return hashes, feature_sets


def _log_count_ratios(
    feature_sets: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute each feature's log-count ratio between the two classes (Wang and Manning, 2012).

    Using these ratios instead of binary values keeps thousands of uninformative words in a text
    from outweighing the few discriminative ones.
    """
    counts = np.zeros((2, n_features))
    for features, label in zip(feature_sets, labels):
        counts[int(label), features] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    smoothed_counts = counts / class_fractions + _SMOOTHING
    return np.log(smoothed_counts[1] / smoothed_counts[0])


def train(texts: pa.Array, labels: np.ndarray, settings: FtrlSettings) -> SparseModel:
    """Train with online FTRL-proximal updates, shuffling the examples each epoch."""
    hashes, feature_sets = _index_features(extract_feature_sets(texts, settings.shapes))
    bias_idx = len(hashes)
    ratios = _log_count_ratios(feature_sets, labels, bias_idx + 1)
    z = np.zeros(bias_idx + 1)
    grad_sq = np.zeros(bias_idx + 1)
    l1 = np.full(bias_idx + 1, settings.l1)
    l1[bias_idx], ratios[bias_idx] = 0, 1

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        inverse_rates = (settings.beta + np.sqrt(grad_sq[indices])) / settings.alpha
        thresholded = np.sign(z[indices]) * np.maximum(
            np.abs(z[indices]) - l1[indices], 0
        )
        return -thresholded / (inverse_rates + settings.l2)

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(feature_sets)):
            indices = feature_sets[row].astype(np.intp)
            weights = compute_weights(indices)
            old_sq = grad_sq[indices]
            gradient = (sigmoid(weights @ ratios[indices]) - labels[row]) * ratios[
                indices
            ]
            grad_sq[indices] = new_sq = old_sq + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sq) - np.sqrt(old_sq)) / settings.alpha * weights
            )
    weights = compute_weights(slice(None)) * ratios
    nonzero = np.flatnonzero(weights[:bias_idx])
    return SparseModel(
        hashes[nonzero], weights[nonzero], weights[bias_idx], settings.shapes
    )


def fit_ftrl(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: FtrlSettings = FtrlSettings(),
) -> SparseModel:
    """Train on a ``labelled_sample`` of the documents. If it is empty, every text scores 0.5."""

    def fit(
        texts: pa.Array, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        model = train(texts, targets, settings)
        return model.hashes, model.weights, model.bias

    valid_docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    sample = labelled_sample(
        valid_docs, labels, label, settings.sample_rows, settings.sample_bytes
    )
    return SparseModel(*fit_on_sample(sample, fit), settings.shapes)
