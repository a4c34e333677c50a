"""Task-local suffix operations: bucketing by minimizer and sorting buckets to a fixed depth."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from haulbook.llm import arrays

_DIGIT_BYTES = 8
_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
MAX_WINDOW = 1 << 20


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, which occurs ``hits`` times in each run."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    hits: np.ndarray


def _radix_digits(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian integer, preserving sort order."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def _ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` bytes using prefix doubling."""
    span = min(size, _DIGIT_BYTES)
    hashes = _radix_digits(data)[: len(data) - span + 1] >> np.uint64(
        8 * (_DIGIT_BYTES - span)
    )
    hashes = arrays.mix64(hashes)
    while span < size:
        step = min(span, size - span)
        hashes = arrays.hash_combine(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def anchor_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    anchor: int,
    join_repeats: bool = True,
) -> Iterator[AnchorRuns]:
    """Anchor each text window on its minimizer: the smallest hash of its ``anchor``-byte n-grams.

    An anchor depends only on its window's contents, so identical windows have identical anchors.
    With ``join_repeats``, periodic text yields one run per block instead of one per period.
    """
    block_offsets = arrays.lengths_to_offsets(-(-np.diff(offsets) // _BLOCK_WINDOWS))
    block_rows = arrays.offsets_to_row_indices(block_offsets)
    block_starts = (
        offsets[block_rows]
        + (np.arange(len(block_rows)) - block_offsets[block_rows]) * _BLOCK_WINDOWS
    )
    block_stops = np.minimum(
        block_starts + _BLOCK_WINDOWS, offsets[block_rows + 1] - window + 1
    )
    for batch in arrays.slices(np.append(block_starts, len(data)), _BLOCK_WINDOWS):
        blocks = batch.start + np.flatnonzero(block_starts[batch] < block_stops[batch])
        if not len(blocks):
            continue
        base = block_starts[blocks[0]]
        hashes = _ngram_hashes(
            data[base : block_stops[blocks[-1]] + window - 1], anchor
        )
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, window - anchor + 1)
        is_boundary = np.append(arrays.run_starts(minimizers), True)
        is_boundary[block_starts[blocks] - base] = is_boundary[
            block_stops[blocks] - base
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        block = blocks[
            block_starts[blocks].searchsorted(base + boundaries[:-1], "right") - 1
        ]
        in_block = base + boundaries[:-1] < block_stops[block]
        positions = boundaries[:-1][in_block]
        counts = np.diff(boundaries)[in_block]
        block = block[in_block]
        anchors = hashes[minimizers[positions] & _POSITION_MASK].view(np.int64)
        runs = (
            arrays.run_offsets(anchors, block)
            if join_repeats
            else np.arange(len(positions) + 1)
        )
        run_starts = runs[:-1]
        rows = block_rows[block[run_starts]]
        window_counts = np.add.reduceat(counts, run_starts)
        starts = base + positions[run_starts] - offsets[rows]
        yield AnchorRuns(
            rows, starts, window_counts, anchors[run_starts], np.diff(runs)
        )


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted suffixes that share a ``depth``-byte prefix with another in their bucket.

    Uses a most-significant-digit radix sort that stops at ``depth``. Each pass reads the next digit
    of every suffix, sorts the groups whose digits differ, and drops singleton groups. The remaining
    groups are exactly the repeated windows.
    """
    digits = _radix_digits(data)
    suffixes = suffixes.copy()
    is_group_start = arrays.run_starts(buckets)
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[offset:][suffixes] >> np.uint64(
            8 * max(offset + _DIGIT_BYTES - depth, 0)
        )
        splits = arrays.run_starts(digit) & ~is_group_start
        if splits.any():
            groups = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(groups[-1] + 1, bool)
            needs_sort[groups[splits]] = True
            members = np.flatnonzero(needs_sort[groups])
            by_digit = members[digit[members].argsort()]
            ranks = np.sort(
                groups[by_digit].astype(np.int64) << 32 | np.arange(len(members))
            )
            order = by_digit[ranks & 0xFFFFFFFF]
            suffixes[members], digit[members] = suffixes[order], digit[order]
            is_group_start |= arrays.run_starts(digit)
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return suffixes
