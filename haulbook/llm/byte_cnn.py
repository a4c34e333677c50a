"""A byte-level CNN text quality classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer to produce a logit, and the text's logit is the mean over its chunks.
No tokenizer is needed, and only a few hundred chunks are processed at a time to bound memory use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from haulbook.llm import arrays
from haulbook.llm.frames import map_texts
from haulbook.llm.learning import Adam, Weights, sigmoid, scatter_add_rows
from haulbook.llm.samples import fit_on_sample, labelled_sample

_PADDING_ID = 256
_CHUNKS_PER_BATCH = 256
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        sample_rows, sample_bytes: Size limits for the labelled training sample.
        steps: Number of optimizer steps. Each samples ``texts_per_step`` texts and
            ``chunks_per_text`` random chunks from each text.
    """

    chunk_bytes: int = 128
    filter_bytes: int = 5
    embedding: int = 8
    filters: int = 64
    hidden: int = 32
    sample_rows: int = 8_000
    sample_bytes: int = 24 << 20
    steps: int = 800
    texts_per_step: int = 64
    chunks_per_text: int = 2
    rate: float = 0.01
    seed: int = 0


class Chunks:
    """Text chunks that overlap so that every convolution window fits entirely within one chunk.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """

    def __init__(self, texts: pa.Array, settings: CnnSettings) -> None:
        data, offsets = arrays.flatten_bytes(texts)
        self._size = settings.chunk_bytes
        stride = self._size - settings.filter_bytes + 1
        max_starts = np.maximum(np.diff(offsets) - self._size, 0)
        self.offsets = arrays.lengths_to_offsets(-(-max_starts // stride) + 1)
        row_indices = arrays.offsets_to_row_indices(self.offsets)
        relative_starts = np.minimum(
            (np.arange(len(row_indices)) - self.offsets[row_indices]) * stride,
            max_starts[row_indices],
        )
        self._starts = offsets[row_indices] + relative_starts
        self._lengths = offsets[row_indices + 1] - self._starts
        self._windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, self._size)), self._size
        )

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return a padded row of byte IDs for each selected chunk."""
        byte_ids = self._windows[self._starts[indices]].astype(np.int64)
        byte_ids[np.arange(self._size) >= self._lengths[indices, None]] = _PADDING_ID
        return byte_ids


class ByteCnn:
    """A byte-level CNN binary classifier. An untrained model scores every text 0.5."""

    def __init__(self, settings: CnnSettings = CnnSettings()) -> None:
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        fan_in = settings.filter_bytes * settings.embedding
        weights = {
            "embedding": rng.normal(0, 1, (_PADDING_ID + 1, settings.embedding)),
            "filters": rng.normal(0, fan_in**-0.5, (fan_in, settings.filters)),
            # Center the pooled output: the max of a chunk's unit-variance activations starts near 2.
            "filter_bias": np.full(settings.filters, -2.0),
            "hidden": rng.normal(
                0, settings.filters**-0.5, (settings.filters, settings.hidden)
            ),
            "hidden_bias": np.zeros(settings.hidden),
            "output": np.zeros(settings.hidden),
            "output_bias": np.zeros(1),
        }
        self.weights: Weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def _windows(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return a sliding-window view of the byte embeddings, indexed by position and chunk."""
        embedded = (
            self.weights["embedding"].take(byte_ids, axis=0).reshape(len(byte_ids), -1)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, len(self.weights["filters"]), 1
        )
        return windows[:, :: self.settings.embedding].transpose(1, 0, 2)

    def _pool(
        self, windows: np.ndarray, argmax: np.ndarray | None = None
    ) -> np.ndarray:
        """Convolve and max-pool each chunk, writing the max positions to ``argmax`` if given."""
        pooled = windows[0] @ self.weights["filters"]
        activations = np.empty_like(pooled)
        for position in range(1, len(windows)):
            np.matmul(windows[position], self.weights["filters"], out=activations)
            if argmax is not None:
                np.maximum(
                    argmax, (activations > pooled) * np.int16(position), out=argmax
                )
            np.maximum(pooled, activations, out=pooled)
        return pooled + self.weights["filter_bias"]

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks(texts, self.settings)
        logits = np.empty(chunks.offsets[-1])
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            logits[batch] = self._judge(
                self._pool(self._windows(chunks.symbols(batch)))
            )[1]
        return sigmoid(
            np.add.reduceat(logits, chunks.offsets[:-1]) / np.diff(chunks.offsets)
        )

    def gradients(
        self, byte_ids: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean log loss and its gradients.

        Each label must correspond to the same number of consecutive chunks.
        """
        weights = self.weights
        windows = self._windows(byte_ids)
        argmax = np.zeros((len(byte_ids), self.settings.filters), np.int16)
        pooled = self._pool(windows, argmax)
        hidden, logits = self._judge(pooled)
        logits = logits.reshape(len(labels), -1).mean(axis=1)

        d_logits = np.repeat(
            sigmoid(logits) - labels, len(byte_ids) // len(labels)
        ) / len(byte_ids)
        d_hidden = np.outer(d_logits, weights["output"]) * (1 - hidden**2)
        d_pooled = d_hidden @ weights["hidden"].T
        chunk_indices = np.arange(len(byte_ids))[:, None]
        selected_ids = byte_ids[
            chunk_indices[..., None],
            argmax[..., None] + np.arange(self.settings.filter_bytes),
        ]
        d_embedded = (d_pooled[..., None] * weights["filters"].T).reshape(
            selected_ids.size, -1
        )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), {
            "embedding": scatter_add_rows(
                selected_ids.ravel(), d_embedded, _PADDING_ID + 1
            ),
            "filters": np.einsum(
                "cfw,cf->wf", windows[argmax, chunk_indices], d_pooled
            ),
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def train(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Train on randomly sampled chunks, decaying the learning rate linearly to zero."""
        settings = self.settings
        chunks = Chunks(texts, self.settings)
        rng = np.random.default_rng(settings.seed)
        optimizer = Adam(self.weights)
        for step in range(settings.steps if len(texts) else 0):
            rows = rng.integers(len(texts), size=settings.texts_per_step)
            repeated_rows = np.repeat(rows, settings.chunks_per_text)
            chunk_indices = rng.integers(
                chunks.offsets[repeated_rows], chunks.offsets[repeated_rows + 1]
            )
            _, gradients = self.gradients(chunks.symbols(chunk_indices), labels[rows])
            optimizer.step(gradients, settings.rate * (1 - step / settings.steps))

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability of label 1. Null or empty text is scored as one padding chunk."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)),
            "double",
            text,
            _SLICE_BYTES,
        )


def fit_byte_cnn(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: CnnSettings = CnnSettings(),
) -> ByteCnn:
    """Train on a ``labelled_sample`` of the documents. If it is empty, every text scores 0.5."""
    model = ByteCnn(settings)

    def fit(texts: pa.Array, targets: np.ndarray) -> Weights:
        model.train(texts, targets)
        return model.weights

    sample_df = labelled_sample(
        docs, labels, label, settings.sample_rows, settings.sample_bytes
    )
    model.weights = fit_on_sample(sample_df, fit)
    return model
