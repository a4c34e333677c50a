"""Task-local operations on shingle sets: segment signatures and exact Jaccard verification."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulbook.llm import arrays

# Segments per band as a multiple of the pigeonhole minimum, so expensive ones can be skipped.
_SPARE_SEGMENTS = Fraction(5, 4)
_BAND_GROWTH = Fraction(3, 2)


class Segments(NamedTuple):
    """A batch of shingle sets, each partitioned into the segments of one size band.

    Attributes:
        home: Whether each set is in the band for its own size, where it is indexed.
        needed: Per set, one plus the maximum symmetric difference with a match no larger than it.
        needed_by_any: Like ``needed``, but for any set it is compared with in this band.
        offsets: Per set, the offset of its first segment. Sets outside the band have no segments.
        signatures, sizes: Per segment, a hash of its position and shingles, and its shingle count.
        cells, deletions: Per shingle, its segment index, and that segment's signature without it.
    """

    home: bool
    needed: np.ndarray
    needed_by_any: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray
    deletions: np.ndarray


class Tile(NamedTuple):
    """The texts compared by one task, with the posting lists each one probes and is indexed in."""

    texts: Sequence[bytes]
    probes: Sequence[Sequence[int]]
    postings: Sequence[Sequence[int]]


class DeltaEncodedSets:
    """Integer sets stored as deltas from a base set of the elements that most of them contain.

    Two sets have the same symmetric difference as their deltas, so the cost of comparing
    near-duplicates depends only on the size of their deltas.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        frequencies = np.bincount(np.concatenate(sets))
        base_set = np.flatnonzero(2 * frequencies > len(sets)).astype(np.int32)
        edits = [np.setxor1d(members, base_set, assume_unique=True) for members in sets]
        self.sizes = np.array([len(members) for members in sets])
        self._lengths = np.array([len(members) for members in edits])
        self._edits, self._offsets = np.concatenate(edits), arrays.lengths_to_offsets(
            self._lengths
        )
        self._marked = np.zeros(len(frequencies), bool)

    def common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each set in ``other_rows``."""
        row_edits = self._edits[self._offsets[row] : self._offsets[row + 1]]
        lengths = self._lengths[other_rows]
        self._marked[row_edits] = True
        hits = self._marked[
            self._edits[arrays.spread(self._offsets[other_rows], lengths)]
        ]
        self._marked[row_edits] = False
        shared_edits = np.diff(
            arrays.lengths_to_offsets(hits)[arrays.lengths_to_offsets(lengths)]
        )
        distances = len(row_edits) + lengths - 2 * shared_edits
        return (self.sizes[row] + self.sizes[other_rows] - distances) // 2


def merge_components(components: np.ndarray, row: int, matches: np.ndarray) -> None:
    """Merge the components of a row and its matches in place, keeping the smallest label."""
    labels = np.unique(np.append(components[matches], components[row]))
    if len(labels) > 1:
        components[np.isin(components, labels)] = labels[0]


class Similarity:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    def __init__(self, width: int = 5, threshold: float = 0.8) -> None:
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        if width < 1 or not Fraction(1, 2) <= ratio <= 1:
            raise ValueError(
                "the width must be positive and the threshold from 0.5 to 1"
            )
        self.width, (self._over, self._under) = width, ratio.as_integer_ratio()
        lower_bounds = [1]
        while lower_bounds[-1] < 2**31:
            lower_bounds.append(
                math.ceil(lower_bounds[-1] * max(1 / ratio, _BAND_GROWTH))
            )
        self._lows = np.array(lower_bounds)
        segments_per_shingle = _SPARE_SEGMENTS * (1 - ratio) / ratio
        self._segments = np.array(
            [
                math.ceil(segments_per_shingle * (low - 1)) + 2
                for low in lower_bounds[1:]
            ]
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each distinct shingle in each text."""
        words = arrays.split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        row_indices = arrays.offsets_to_row_indices(words.offsets)
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        padded = np.zeros(len(row_indices) + self.width * len(texts), np.uint64)
        word_hashes = arrays.hash_strings(words.distinct)[words.codes]
        padded[np.arange(len(row_indices)) + self.width * row_indices] = word_hashes
        ngrams = padded
        for shift in range(1, self.width):
            ngrams = arrays.hash_combine(ngrams[:-1], padded[shift:])
        counts = np.maximum(lengths - self.width + 1, lengths > 0)
        rows = np.arange(len(texts))
        hashes = ngrams[arrays.spread(words.offsets[:-1] + self.width * rows, counts)]
        row_indices = np.repeat(rows, counts)
        dedup_keys = hashes + arrays.mix64(rows)[row_indices]
        order = dedup_keys.argsort()
        duplicates = order[~arrays.run_starts(dedup_keys[order])]
        return np.delete(row_indices, duplicates), np.delete(hashes, duplicates)

    def sizes(self, texts: pa.Array) -> pa.Array:
        """Count the distinct shingles in each text."""
        return pa.array(np.bincount(self.hashed_sets(texts)[0], minlength=len(texts)))

    def divide(
        self, shingle_rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[Segments]:
        """Segment each set for its home band, then for the band below if that can hold a match."""
        numer, denom = self._over, self._under
        home_bands = self._lows.searchsorted(sizes, "right") - 1
        can_match_below = (sizes > 0) & (
            numer * sizes <= denom * (self._lows[home_bands] - 1)
        )
        for is_home, bands, in_band in (
            (True, home_bands, sizes > 0),
            (False, home_bands - 1, can_match_below),
        ):
            # A pair of sets is compared in the band of the smaller set.
            max_match_size = (
                denom * sizes // numer if is_home else self._lows[home_bands] - 1
            )
            needed, needed_by_any = (
                in_band
                * ((denom - numer) * (sizes + match_size) // (denom + numer) + 1)
                for match_size in (np.minimum(max_match_size, sizes), max_match_size)
            )
            counts = in_band * self._segments[bands]
            offsets = arrays.lengths_to_offsets(counts)
            members = np.flatnonzero(in_band[shingle_rows])
            rows = shingle_rows[members]
            shingles = hashes[members]
            segment_ids = offsets[rows] + (
                (shingles >> np.uint64(33)).view(np.int64) * counts[rows] >> 31
            )
            signatures = arrays.mix64(arrays.spread(bands << 32, counts))
            np.add.at(signatures, segment_ids, shingles)
            segment_sizes = np.bincount(segment_ids, minlength=len(signatures))
            deletions = signatures[segment_ids] - shingles
            yield Segments(
                is_home,
                needed,
                needed_by_any,
                offsets,
                signatures,
                segment_sizes,
                segment_ids,
                deletions,
            )

    def _exact_sets(self, texts: Sequence[bytes]) -> DeltaEncodedSets:
        """Build dictionary-encoded shingle sets, which are free of hash collisions."""
        shingle_ids: dict[tuple, int] = defaultdict(count().__next__)
        sets = []
        for text in texts:
            words = text.lower().split()
            shingles = set(zip(*(words[i:] for i in range(self.width)))) or {
                tuple(words)
            }
            sets.append(
                np.fromiter(
                    map(shingle_ids.__getitem__, shingles), np.int32, len(shingles)
                )
            )
        return DeltaEncodedSets(sets)

    def _candidates(self, tile: Tile, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each text's candidate rows from the posting lists it probes.

        A size filter drops sets that are larger than the probing set or too small to match it.
        """
        rows_by_key = defaultdict(list)
        for row, keys in enumerate(tile.postings):
            for key in keys:
                rows_by_key[key].append(row)
        index = {key: np.array(rows) for key, rows in rows_by_key.items()}
        for row, keys in enumerate(tile.probes):
            mask = np.zeros(len(sizes), bool)
            mask[
                np.concatenate([[row], *(index[key] for key in keys if key in index)])
            ] = True
            mask &= (sizes <= sizes[row]) & (
                self._under * sizes >= self._over * sizes[row]
            )
            yield np.flatnonzero(mask)

    def _partners(
        self, sets: DeltaEncodedSets, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        intersection = sets.common(row, candidates)
        union = sets.sizes[row] + sets.sizes[candidates] - intersection
        return candidates[self._under * intersection >= self._over * union]

    def connect(self, tile: Tile, components: np.ndarray) -> np.ndarray:
        """Merge the components of similar texts where one probes a list containing the other.

        Candidates are verified in growing batches, skipping any already merged into the same
        component, so a cluster of near-duplicates needs only a few comparisons per member.
        """
        sets = self._exact_sets(tile.texts)
        components = components.copy()
        for row, pending in enumerate(self._candidates(tile, sets.sizes)):
            batch_size = 8
            while len(pending := pending[components[pending] != components[row]]):
                candidates = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = batch_size * 8
                merge_components(components, row, self._partners(sets, row, candidates))
        return components

    def links(self, tile: Tile, sides: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, matches)`` for texts on different ``sides``, reporting each pair once."""
        sets = self._exact_sets(tile.texts)
        for row, candidates in enumerate(self._candidates(tile, sets.sizes)):
            # Equal-sized sets are candidates of each other, so only the later row emits the pair.
            should_emit = (sets.sizes[candidates] < sets.sizes[row]) | (
                candidates < row
            )
            yield row, self._partners(
                sets, row, candidates[should_emit & (sides[candidates] != sides[row])]
            )
