"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are assigned, longest first, to the open
sequence with the smallest remaining capacity that fits them (best-fit decreasing). A segment tree
over the remaining capacities finds that sequence in logarithmic time.

Pieces are hash-partitioned into shards of bounded size that are packed in parallel. Each shard has
the same length distribution as the corpus, so sharding costs about one extra sequence per shard.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from haulbook.llm import arrays
from haulbook.llm.frames import repartition_by_shard, unique_column_name, text_or_empty
from haulbook.llm.token_ids import TokenEncoder
from haulbook.sources.scratch import materialize

_SLICE_BYTES = 8 << 20


class OpenSequences:
    """Segment tree of open sequences. Leaf r is r if a sequence has r free slots, else 0."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self.opened = 0

    def _set(self, free_slots: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + free_slots
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence id and offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._most_room[1] < length:
            free_slots = self._capacity
            sequence_id = self.opened
            self.opened += 1
        else:
            free_slots = self._tightest(length)
            sequence_id = self._by_room[free_slots].pop()
            if not self._by_room[free_slots]:
                self._set(free_slots, 0)
        if remaining := free_slots - length:
            self._by_room[remaining].append(sequence_id)
            self._set(remaining, remaining)
        return sequence_id, self._capacity - free_slots


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize texts with a ``tokenizers`` file, append ``end_id``, and split at ``capacity``.

    A null or empty text yields one piece containing only the end id. Rows with null or duplicate
    ids each yield their own pieces. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` offset in the document, ``length``,
        ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers), and ``ids`` if
        ``keep_ids`` is true.
    """
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_text("utf-8")}
    )

    def split_tokens(doc_ids: pa.Array, tokens: pa.Array) -> pa.RecordBatch:
        ids, offsets = arrays.flatten_lists(tokens)
        ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
        lengths = np.diff(offsets) + 1
        piece_offsets = arrays.lengths_to_offsets(-(-lengths // capacity))
        row_indices = arrays.offsets_to_row_indices(piece_offsets)
        piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
        bounds = arrays.lengths_to_offsets(
            np.minimum(capacity, lengths[row_indices] - piece_indices * capacity)
        )
        columns = {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[start:stop]) for start, stop in zip(bounds, bounds[1:])
            ],
        }
        return pa.record_batch(
            columns | ({"ids": arrays.lists(ids, bounds)} if keep_ids else {})
        )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = TokenEncoder(broadcast.value["file"])
            for row_slice in arrays.text_slices(batch["text"], _SLICE_BYTES):
                yield split_tokens(
                    batch["doc_id"][row_slice],
                    broadcast.value["encoder"].encode(batch["text"][row_slice]),
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(tokenize, schema + (", ids array<int>" if keep_ids else ""))


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_rows: int = 100_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``. Ties on length are broken
    by ``doc_id`` and ``piece``. Duplicate rows are each packed, and empty input gives empty output.
    Rows are first materialized with a row id so that task retries are deterministic.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    shard_col = unique_column_name(pieces, "shard")
    materialized = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    num_shards = max(1, math.ceil(materialized.count() / shard_rows))
    sharded = materialized.withColumn(
        shard_col, F.pmod(F.xxhash64(row_id_col), F.lit(num_shards)).cast("int")
    )
    ordered = repartition_by_shard(
        sharded, shard_col, num_shards, F.desc("length"), "doc_id", "piece", row_id_col
    ).drop(row_id_col)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = sequences = None
        for batch in batches:
            placements = []
            for shard_id, length in zip(
                batch[shard_col].to_pylist(), batch["length"].to_pylist()
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    sequences = OpenSequences(capacity)
                placements.append(sequences.place(length))
            local_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = pa.array(
                local_ids * num_shards + batch[shard_col].to_numpy()
            )
            packed = batch.drop_columns(shard_col).append_column(
                "sequence_id", sequence_ids
            )
            yield packed.append_column("offset", pa.array(offsets))

    new_fields = [StructField(name, LongType()) for name in ("sequence_id", "offset")]
    return ordered.mapInArrow(
        pack_partition,
        StructType(materialized.drop(row_id_col).schema.fields + new_fields),
    )
