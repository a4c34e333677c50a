"""SentencePiece BPE encoding and decoding in numpy, with the same results as the library.

No piece spans a word boundary, so each distinct word in a batch is encoded once. Words are stored
in one flat symbol array. Each round finds every word's best-ranked pair with a segmented minimum
(leftmost on ties), merges those pairs in all words at once, and compacts the array. Rounds repeat
until no mergeable pair remains.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.llm import arrays
from haulbook.llm.frames import map_texts

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _BYTE_FALLBACK, _BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 3, 35, 41, 42, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_BPE_MODEL_TYPE = 2
_SPACE_MARK = "▁"

# Each round applies one merge per word, so beyond this many characters a priority queue is faster.
_LONG_WORD = 256
# Large text slices deduplicate more words; small word blocks fit in the CPU cache.
_SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 16
_SLICE_IDS = 1 << 19


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            yield field, message[pos : pos + size]
            pos += size


class PieceModel:
    """A BPE model with byte fallback and no text normalization. Other model types are rejected."""

    def __init__(self, path: str) -> None:
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields)[k]))
            for k in (_TRAINER, _NORMALIZER)
        )
        entries = [
            dict(_parse_protobuf_fields(value))
            for field, value in fields
            if field == _PIECE
        ]
        texts = [entry[_TEXT].decode().replace(_SPACE_MARK, " ") for entry in entries]
        self._kinds = np.array(
            [entry.get(_KIND, _NORMAL) for entry in entries], np.int8
        )
        if (
            trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
            or not trainer.get(_BYTE_FALLBACK)
            or normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or not set(self._kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or any(" " in text.lstrip(" ") for text in texts)
        ):
            raise ValueError(
                f"{path} is not a word-bounded, unnormalized BPE with byte fallback"
            )
        self.size = len(entries)
        self.begin_id = trainer.get(_BEGIN_ID, 1)
        self.end_id = trainer.get(_END_ID, 2)
        self._prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self._index_merges(
            texts, [struct.unpack("<f", entry[_SCORE])[0] for entry in entries]
        )
        self._index_surfaces(texts, trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()))

    def _index_merges(self, texts: list[str], scores: list[float]) -> None:
        """Index every pair of pieces that merges into another piece. Equal scores share a rank."""
        vocab = {text: i for i, text in enumerate(texts) if self._kinds[i] == _NORMAL}
        if any(character not in vocab for text in vocab for character in text):
            raise ValueError("the model has pieces whose characters are no pieces")
        merges = sorted(
            (vocab[text[:split_pos]] << 32 | vocab[text[split_pos:]], piece_id)
            for text, piece_id in vocab.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in vocab and text[split_pos:] in vocab
        )
        pairs, self._merged = np.array(merges, np.int64).T.copy()
        self._pairs = arrays.KeyIndex(pairs)
        ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        self._ranks = np.append(ranks[self._merged], self.size)
        char_pieces = sorted(
            (ord(text), piece_id) for text, piece_id in vocab.items() if len(text) == 1
        )
        self._characters, self._character_ids = np.array(char_pieces, np.int32).T.copy()

    def _index_surfaces(self, texts: list[str], unknown_surface: bytes) -> None:
        surfaces = []
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id, (text, kind) in enumerate(zip(texts, self._kinds)):
            if kind == _BYTE:
                surfaces.append(bytes([int(text[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    {_UNKNOWN: unknown_surface, _CONTROL: b""}.get(kind, text.encode())
                )
        self._surfaces = pa.array(surfaces, pa.binary())

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.Array:
        """Encode each string as a list of token ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        data, offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise(prefixes, texts, "")
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        blocks = arrays.text_slices(words.dictionary, _BLOCK_BYTES)
        encoded = [self._encode_words(words.dictionary[block]) for block in blocks]
        encoded = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        ids, id_offsets = arrays.flatten_lists(encoded.take(words.indices))
        offsets = id_offsets[word_offsets.searchsorted(offsets)]
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self.begin_id)
            offsets += np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets += np.arange(len(offsets))
        return arrays.lists(ids, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Unknown characters use symbol ``size`` + code point, which never merges."""
        lengths = pc.utf8_length(words.cast(pa.string())).to_numpy().astype(np.int64)
        characters = arrays.flatten_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(characters.encode("utf-32-le"), np.int32)
        alphabet = np.arange(
            max(code_points.max(initial=0), self._characters[-1]) + 1, dtype=np.int32
        )
        alphabet += self.size
        alphabet[self._characters] = self._character_ids
        symbols = alphabet[code_points]
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        for i in np.flatnonzero(lengths > _LONG_WORD):
            merged = self._merge_by_queue(symbols[starts[i] : starts[i] + lengths[i]])
            symbols[starts[i] : starts[i] + len(merged)] = merged
            lengths[i] = len(merged)
        symbols, lengths = self._merge_in_rounds(
            symbols[arrays.spread(starts, lengths)], lengths
        )
        return self._fall_back_to_bytes(symbols, arrays.lengths_to_offsets(lengths))

    def _merge_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.find(left.astype(np.int64) << 32 | right)

    def _merge_in_rounds(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges to each word. ``merges[i]`` joins symbols i and i + 1."""
        no_merge = len(self._merged)
        offsets = arrays.lengths_to_offsets(lengths)
        word_indices = np.arange(len(lengths))
        original_starts = offsets[:-1]
        final_symbols = symbols.copy()
        final_lengths = lengths.copy()
        merges = self._merge_numbers(symbols, np.roll(symbols, -1))
        while len(word_indices):
            merges[offsets[1:] - 1] = no_merge
            priorities = self._ranks.take(merges) << 32 | np.arange(len(merges))
            best = np.minimum.reduceat(priorities, offsets[:-1])
            active = best >> 32 < self.size
            keep_mask = np.repeat(active, lengths)
            finished = word_indices[~active]
            final_lengths[finished] = lengths[~active]
            final_symbols[
                arrays.spread(original_starts[finished], final_lengths[finished])
            ] = symbols[~keep_mask]

            positions = best[active] & 0xFFFFFFFF
            symbols[positions] = self._merged[merges[positions]]
            keep_mask[positions + 1] = False
            positions -= offsets[:-1][active]
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            word_indices = word_indices[active]
            lengths = lengths[active] - 1
            offsets = arrays.lengths_to_offsets(lengths)
            positions += offsets[:-1]
            merges[positions - 1] = self._merge_numbers(
                symbols[positions - 1], symbols[positions]
            )
            merges[positions] = self._merge_numbers(
                symbols[positions], symbols.take(positions + 1, mode="clip")
            )
        return (
            final_symbols[arrays.spread(original_starts, final_lengths)],
            final_lengths,
        )

    def _merge_by_queue(self, word: np.ndarray) -> list[int]:
        """Apply the same merges to one very long word in O(n log n), using a priority queue."""
        if not hasattr(self, "_by_pair"):
            merges = zip(self._ranks.tolist(), self._merged.tolist())
            self._by_pair = dict(zip(self._pairs.keys.tolist(), merges))
        sentinel = -1
        symbols = [sentinel, *word.tolist(), sentinel]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        queue: list[tuple[int, int, int, int]] = []

        def enqueue_pair(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if merge := self._by_pair.get(pair):
                heapq.heappush(queue, (merge[0], pos, pair, merge[1]))

        for pos in range(1, len(word)):
            enqueue_pair(pos)
        while queue:
            _, pos, pair, piece_id = heapq.heappop(queue)
            right = next_pos[pos]
            if pair == symbols[pos] << 32 | symbols[right]:
                symbols[pos], symbols[right] = piece_id, sentinel
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                enqueue_pair(prev_pos[pos])
                enqueue_pair(pos)
        return [symbol for symbol in symbols if symbol != sentinel]

    def _fall_back_to_bytes(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_unknown = symbols >= self.size
        code_points = symbols[is_unknown] - self.size
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, widths)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self.size] = self._byte_ids[utf8_bytes]
        return arrays.lists(ids, arrays.lengths_to_offsets(widths)[offsets])

    def decode(self, rows: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids, offsets = arrays.flatten_lists(rows)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"ids must be from 0 to {self.size - 1}")
        kinds = self._kinds[ids]
        row_indices = arrays.offsets_to_row_indices(offsets)
        data, piece_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        texts = arrays.to_binary_array(data, piece_offsets[offsets])

        # A run of byte pieces must be valid UTF-8 by itself.
        runs = arrays.run_offsets(kinds == _BYTE, row_indices)
        try:
            arrays.to_binary_array(data, piece_offsets[runs]).cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(map(self._mend, np.split(ids, offsets[1:-1])), pa.binary())

        non_control = np.flatnonzero(kinds != _CONTROL)
        first_indices = non_control[arrays.run_starts(row_indices[non_control])]
        has_prefix = np.zeros(len(rows), bool)
        if self._prefix:
            starts_with_space = data[piece_offsets[first_indices]] == ord(" ")
            has_prefix[row_indices[first_indices]] = starts_with_space & (
                kinds[first_indices] == _NORMAL
            )
        return pc.if_else(
            has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        ).cast("string")

    def _mend(self, ids: np.ndarray) -> bytes:
        """Decode ids, substituting a replacement character for each invalid UTF-8 byte."""
        replacements = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")
        runs = groupby(ids.tolist(), lambda piece_id: self._kinds[piece_id] == _BYTE)
        parts = (
            b"".join(self._surfaces.take(list(run)).to_pylist()) for _, run in runs
        )
        text = "".join(part.decode(errors="surrogateescape") for part in parts)
        return text.translate(replacements).encode()


def encode(
    text: str | Column,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = False,
) -> Column:
    """Encode a text column as token ids, without truncation.

    A null or empty text yields only the requested begin and end ids. Invalid UTF-8 bytes are read
    as replacement characters.
    """
    return map_texts(
        lambda texts: model.encode(texts, add_begin, add_end),
        "array<int>",
        F.make_valid_utf8(text),
        _SLICE_BYTES,
    )


def decode(ids: str | Column, model: PieceModel) -> Column:
    """Decode token ids to text. A null array gives an empty string; out-of-range ids raise."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.slices(arrays.flatten_lists(batch)[1], _SLICE_IDS):
                yield model.decode(batch[row_slice])

    return F.arrow_udf(apply, "string")(ids)


def round_trip(text: str | Column, model: PieceModel, add_end: bool = False) -> Column:
    """Encode and decode text in a single UDF, returning a struct of ``ids`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, add_end=add_end)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    return map_texts(
        encode_and_decode,
        "ids array<int>, decoded string",
        F.make_valid_utf8(text),
        _SLICE_BYTES,
    )
