"""NumPy implementation of a gated recurrent unit (GRU) network over symbols (Cho et al., 2014).

The output is a class-factored softmax (Goodman, 2001): it predicts the class, then the symbol
within that class. For V symbols, this reduces the cost per token from V to 2 * sqrt(V).
Hidden states and logits have one column per token so that reductions run over contiguous rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from haulbook.llm import arrays
from haulbook.llm.learning import Adam, Weights, sigmoid, scatter_add_rows

_TOKENS_PER_BATCH = 4096


def init_weights(frequencies: np.ndarray, hidden: int, seed: int = 0) -> Weights:
    """Initialize weights to predict symbols in proportion to ``frequencies`` (one row per class).

    The last column of each output layer is its bias. Update gate biases cover short to long
    timescales so that some units retain their state for hundreds of words.
    """
    rng = np.random.default_rng(seed)

    def init_output(biases: np.ndarray) -> np.ndarray:
        return np.append(
            rng.normal(0, 0.01, (*biases.shape, hidden)), biases[..., None], -1
        )

    weights = {
        "embedding": rng.normal(0, 0.1, (frequencies.size, hidden)),
        "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        "bias": np.pad(np.linspace(-2, 5, hidden), (0, 2 * hidden))[:, None],
        "classes": init_output(np.log(frequencies.sum(axis=1) / frequencies.sum())),
        "members": init_output(
            np.log(frequencies / frequencies.sum(axis=1, keepdims=True))
        ),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _softmax_in_place(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Exponentiate shifted logits in place; return column sums and target log probabilities."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    totals = np.exp(logits, out=logits).sum(axis=0)
    return totals, target_logits - np.log(totals)


class Gru:
    """GRU network. Each text starts from a zero hidden state, as if preceded by ``end`` (EOS)."""

    def __init__(self, weights: Weights, end: int) -> None:
        self.weights, self._end = weights, end
        self._hidden = weights["embedding"].shape[1]

    def _drive(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings and input projections of ``symbols`` (one row per time step)."""
        embedded = self.weights["embedding"].take(symbols, axis=0)
        return (
            embedded,
            self.weights["input"] @ embedded.transpose(0, 2, 1) + self.weights["bias"],
        )

    def _step(self, state: np.ndarray, x_proj: np.ndarray) -> tuple[np.ndarray, tuple]:
        size = self._hidden
        h_proj = self.weights["recurrent"] @ state
        gates = sigmoid(x_proj[: 2 * size] + h_proj[: 2 * size])
        update = gates[:size]
        reset = gates[size:]
        h_proj = h_proj[2 * size :]
        candidate = np.tanh(x_proj[2 * size :] + reset * h_proj)
        return candidate + update * (state - candidate), (
            update,
            reset,
            h_proj,
            candidate,
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradients: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target given the corresponding row of ``states``.

        If ``gradients`` is provided, store the output layers' gradients of the mean loss in it and
        also return the gradient with respect to ``states``.
        """
        member_weights = self.weights["members"]
        order = targets.astype(np.uint16).argsort(kind="stable")
        class_ids, member_ids = np.divmod(targets[order], member_weights.shape[1])
        inputs = np.ones((len(order), self._hidden + 1), states.dtype)
        inputs[:, :-1] = states.take(order, axis=0)
        bounds = arrays.run_offsets(class_ids).tolist()
        groups = [
            (class_ids[start], slice(start, stop))
            for start, stop in zip(bounds, bounds[1:])
        ]

        class_scores = self.weights["classes"] @ inputs.T
        member_scores = np.empty((member_weights.shape[1], len(order)), states.dtype)
        for class_id, rows in groups:
            np.matmul(
                member_weights[class_id], inputs[rows].T, out=member_scores[:, rows]
            )
        log_probs = np.zeros(len(order))
        columns = np.arange(len(order))
        for scores, target_ids in (
            (class_scores, class_ids),
            (member_scores, member_ids),
        ):
            totals, target_log_probs = _softmax_in_place(scores, target_ids)
            log_probs[order] += target_log_probs
            if gradients is not None:
                scores *= 1 / (totals * len(order))
                scores[target_ids, columns] -= 1 / len(order)
        if gradients is None:
            return log_probs, None

        gradients["classes"], gradients["members"] = (
            class_scores @ inputs,
            np.zeros_like(member_weights),
        )
        d_inputs = class_scores.T @ self.weights["classes"][:, :-1]
        for class_id, rows in groups:
            np.matmul(
                member_scores[:, rows], inputs[rows], out=gradients["members"][class_id]
            )
            d_inputs[rows] += (
                member_scores[:, rows].T @ member_weights[class_id, :, :-1]
            )
        columns[order] = np.arange(len(order))
        return log_probs, d_inputs.take(columns, axis=0)

    def gradients(
        self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Backpropagate through one window and return its mean loss, gradients and final state.

        Rows are time steps, columns are streams of concatenated texts, and negative targets are padding.
        """
        size, (steps, batch_size) = self._hidden, inputs.shape
        embedded, x_proj = self._drive(inputs)
        not_eos = (inputs != self._end).astype(state.dtype)
        prev_states, next_states = np.empty((2, steps, size, batch_size), state.dtype)
        cache = []
        for step in range(steps):
            prev_states[step] = state * not_eos[step]
            state, activations = self._step(prev_states[step], x_proj[step])
            next_states[step] = state
            cache.append(activations)

        gradients: Weights = {}
        valid = np.flatnonzero(targets >= 0) if targets.min() < 0 else slice(None)
        states = next_states.transpose(0, 2, 1).reshape(-1, size)
        d_states = np.zeros_like(states)
        log_probs, d_states[valid] = self._predict(
            states[valid], targets.ravel()[valid], gradients
        )
        d_states = d_states.reshape(steps, batch_size, size).transpose(0, 2, 1).copy()

        d_x_proj = np.empty_like(x_proj)
        d_h_proj = np.empty_like(x_proj)
        d_carry = 0
        for step in reversed(range(steps)):
            update, reset, h_proj, candidate = cache[step]
            d_state = d_states[step] + d_carry
            d_prev = d_state * update
            d_candidate = d_state - d_prev
            d_x_proj[step, 2 * size :] = d_preactivation = d_candidate * (
                1 - candidate * candidate
            )
            d_h_proj[step, 2 * size :] = d_gated = d_preactivation * reset
            d_h_proj[step, size : 2 * size] = d_gated * h_proj * (1 - reset)
            d_h_proj[step, :size] = (
                d_candidate * update * (prev_states[step] - candidate)
            )
            d_carry = (d_prev + self.weights["recurrent"].T @ d_h_proj[step]) * not_eos[
                step
            ]
        d_x_proj[:, : 2 * size] = d_h_proj[:, : 2 * size]
        d_embedded = (d_x_proj.transpose(0, 2, 1) @ self.weights["input"]).reshape(
            -1, size
        )
        gradients |= {
            "embedding": scatter_add_rows(
                inputs.ravel(), d_embedded, len(self.weights["embedding"])
            ),
            "input": (d_x_proj @ embedded).sum(axis=0),
            "recurrent": (d_h_proj @ prev_states.transpose(0, 2, 1)).sum(axis=0),
            "bias": d_x_proj.sum(axis=0).sum(axis=1, keepdims=True),
        }
        return -float(log_probs.mean()), gradients, state

    def train(
        self,
        symbols: np.ndarray,
        optimizer: Adam,
        rate: float,
        window: int,
        batch_size: int,
    ) -> None:
        """Run one pass of truncated backpropagation over full texts, each terminated by ``end``."""
        padding = -len(symbols) % batch_size
        targets = (
            np.pad(symbols, (0, padding), constant_values=-1).reshape(batch_size, -1).T
        )
        inputs = (
            np.pad(symbols[:-1], (1, padding), constant_values=self._end)
            .reshape(batch_size, -1)
            .T
        )
        state = np.zeros((self._hidden, batch_size), np.float32)
        for start in range(0, len(inputs), window):
            rows = slice(start, start + window)
            _, gradients, state = self.gradients(
                state, inputs[rows].copy(), targets[rows].copy()
            )
            optimizer.step(gradients, rate)

    def _windows(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Run a batched forward pass, yielding token positions and hidden states per window."""
        starts, stops = offsets[:-1], offsets[1:]
        state = np.zeros((self._hidden, len(starts)), np.float32)
        while len(starts):
            steps = min(
                max(1, _TOKENS_PER_BATCH // len(starts)), (stops - starts).max()
            )
            positions = starts + np.arange(steps)[:, None]
            _, x_proj = self._drive(symbols.take(positions - 1, mode="wrap"))
            states = np.empty((steps, *state.shape), np.float32)
            for step in range(steps):
                states[step] = state = self._step(state, x_proj[step])[0]
            in_bounds = positions < stops
            yield positions[in_bounds], states.transpose(0, 2, 1)[in_bounds]
            active = starts + steps < stops
            starts = starts[active] + steps
            stops = stops[active]
            state = state.compress(active, axis=1)

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its text."""
        log_probs = np.empty(len(symbols))
        for positions, states in self._windows(symbols, offsets):
            log_probs[positions] = self._predict(states, symbols[positions])[0]
        return log_probs
