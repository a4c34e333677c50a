"""Document fingerprints using locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

Each parse level collapses runs of a repeated symbol, labels the result by deterministic coin
tossing (Cole and Vishkin, 1986), and starts a phrase at each local maximum of the labels. Each
phrase is hashed, and the hashes become the next level's symbols, until a single root remains.

A label depends only on a few preceding symbols. Identical substrings are therefore parsed the same
way at any position, except near their boundaries, so texts that share passages share phrase hashes.

A fingerprint is the root hash followed by a one-permutation MinHash of the phrase hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.llm import arrays
from haulbook.llm.frames import evaluate_once, map_texts

_ROOT_BYTES, _BINS, _BIN_BYTES = 8, 128, 2
_EMPTY_BIN = b"\xff" * _BIN_BYTES
# Four rounds reduce 64-bit hashes to six labels.
_COIN_TOSS_ROUNDS = 4
_BLOCK_BYTES = 1 << 16
_SLICE_BYTES = 4 << 20


class Phrases(NamedTuple):
    """One parse level: each phrase's row index (``owners``), hash (``names``) and byte length."""

    owners: np.ndarray
    names: np.ndarray
    lengths: np.ndarray

    def take(self, indexer: np.ndarray) -> Phrases:
        """Select phrases by index array or boolean mask."""
        return Phrases(*(column[indexer] for column in self))


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the lowest bit that differs from the left neighbour. Neighbours stay distinct."""
    diff_bits = labels.copy()
    diff_bits[1:] ^= labels[:-1]
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _collapse_runs(symbols: Phrases) -> Phrases:
    is_start = arrays.run_starts(symbols.names, symbols.owners)
    if is_start.all():
        return symbols
    starts = np.flatnonzero(is_start)
    runs = symbols.take(starts)
    run_lengths = np.diff(starts, append=len(is_start))
    repeated = np.flatnonzero(run_lengths > 1)
    runs.names[repeated] = arrays.hash_combine(
        runs.names[repeated], run_lengths[repeated]
    )
    runs.lengths[repeated] *= run_lengths[repeated]
    return runs


def _parse_next_level(symbols: Phrases) -> Phrases:
    row_indices, hashes, lengths = _collapse_runs(symbols)
    is_start = arrays.run_starts(row_indices)
    labels = hashes
    text_starts = np.flatnonzero(is_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, text_starts)
    # Never split before a text's last symbol, so every level is shorter than the previous one.
    is_start[1:-1] |= (
        (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~is_start[2:]
    )
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(hashes))
    positions = np.arange(len(hashes)) - np.repeat(starts, ends - starts)

    def sum_by_phrase(values: np.ndarray) -> np.ndarray:
        sums = values.cumsum(dtype=values.dtype)[ends - 1]
        sums[1:] -= sums[:-1].copy()
        return sums

    return Phrases(
        row_indices[starts],
        sum_by_phrase(arrays.hash_combine(hashes, positions.view(np.uint64))),
        sum_by_phrase(lengths),
    )


def parse(texts: pa.Array) -> Iterator[Phrases]:
    """Yield each parse level above the UTF-8 bytes. A text is parsed until it is a single phrase."""
    data, offsets = arrays.flatten_bytes(texts)
    level = Phrases(
        arrays.offsets_to_row_indices(offsets),
        data.astype(np.uint64),
        np.ones(len(data), np.int32),
    )
    while len(level.names):
        level = _parse_next_level(level)
        yield level
        is_text_start = arrays.run_starts(level.owners)
        is_root = is_text_start & np.append(is_text_start[1:], True)
        if is_root.any():
            level = level.take(~is_root)


def _compute_fingerprints(texts: pa.Array, min_phrase_bytes: int) -> list[str]:
    root_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * _BINS, np.iinfo(np.uint64).max, np.uint64)

    def update_sketch(row_indices: np.ndarray, hashes: np.ndarray) -> None:
        bins = (hashes >> np.uint64(16)) % np.uint64(_BINS)
        np.minimum.at(min_hashes, row_indices * _BINS + bins.view(np.int64), hashes)

    for level in parse(texts):
        root_hashes[level.owners] = level.names
        long_phrases = level.take(np.flatnonzero(level.lengths >= min_phrase_bytes))
        update_sketch(long_phrases.owners, long_phrases.names)
    update_sketch(np.arange(len(texts)), root_hashes)
    parts = (root_hashes.astype(">u8"), min_hashes.astype(">u2"))
    packed = np.hstack([part.view(np.uint8).reshape(len(texts), -1) for part in parts])
    return [row.tobytes().hex() for row in packed]


def fingerprint_texts(texts: pa.Array, min_phrase_bytes: int = 10) -> pa.Array:
    """Fingerprint each string, working in blocks that fit in the CPU cache."""
    blocks = (texts[row_slice] for row_slice in arrays.text_slices(texts, _BLOCK_BYTES))
    fingerprints = [
        value
        for block in blocks
        for value in _compute_fingerprints(block, min_phrase_bytes)
    ]
    return pa.array(fingerprints, pa.string())


def fingerprint(text: str | Column, min_phrase_bytes: int = 10) -> Column:
    """Return a fingerprint of the full text as 528 hex digits. It depends only on the text.

    Null is treated as empty. Phrases under ``min_phrase_bytes`` are excluded from the sketch, since
    unrelated texts in the same language share them. A text that short only matches identical texts.
    """
    return map_texts(
        lambda texts: fingerprint_texts(texts, min_phrase_bytes),
        "string",
        text,
        _SLICE_BYTES,
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, including empty ones, and null if either fingerprint is null.
    """
    bin_positions = F.lit(
        list(range(_ROOT_BYTES + 1, _ROOT_BYTES + _BINS * _BIN_BYTES, _BIN_BYTES))
    )

    def compare_sketches(pair: Column) -> Column:
        """Return a match flag for each bin that is non-empty in either fingerprint."""

        def compare_bin(position: Column) -> Column:
            left_bin, right_bin = (
                F.substring(pair[side], position, _BIN_BYTES) for side in (0, 1)
            )
            return F.when(left_bin != right_bin, False).when(
                left_bin != F.lit(_EMPTY_BIN), True
            )

        return F.array_compact(F.transform(bin_positions, compare_bin))

    bin_matches = evaluate_once(
        F.array(F.unhex(left), F.unhex(right)), compare_sketches
    )
    return evaluate_once(
        bin_matches,
        lambda flags: F.try_divide(F.size(F.array_remove(flags, False)), F.size(flags)),
    )
