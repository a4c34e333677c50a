"""Partition-based candidate generation for the Jaccard join (Deng, Li, Wen and Feng, 2015).

Sets of similar size form a band, which hashes shingles into a fixed number of segments. A set can
allocate one unit to a segment to look up sets with identical shingles in it, or two units to also
look up sets that differ in it by one shingle. If the total allocation exceeds the number of
shingles by which a match can differ, the pigeonhole principle guarantees that every match is found.
The cost of a lookup is the length of its posting list, and each set picks the cheapest allocation.

Lookups on empty segments have the lowest priority, regardless of list length. They return a fixed
fraction of the band's unrelated sets, all of which must be verified, whereas a long list of
near-duplicates quickly merges into one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulbook.distributed.joins import skew_join
from haulbook.llm import arrays
from haulbook.llm.frames import repartition_by_shard
from haulbook.llm.segments import Similarity
from haulbook.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_SHARD_TEXT_BYTES = 16 << 20
# A row holds either the packed segments for one shard or one document's slack: how many segments it
# can share, in its home band and in the band below, while still guaranteed to have no match.
_SCREEN_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "signatures": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int64()),
        "roles": pa.list_(pa.int8()),
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "home": pa.int64(),
        "below": pa.int64(),
    }
)
# The band in which a segment counts against its document's slack. _SETTLED means already counted.
_HOME, _BELOW, _SETTLED = 0, 1, 2
_ENTRY_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "node": pa.int64(),
        "segment": pa.int32(),
        "spare": pa.int32(),
        "home": pa.bool_(),
        "whole": pa.bool_(),
        "empty": pa.bool_(),
    }
)
# Lookup cost per candidate found through an empty segment, i.e. without a shared shingle.
_UNRELATED_COST = 1 << 24


def _build_screen_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    padded = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _SCREEN_SCHEMA
    ]
    return pa.record_batch(padded, schema=_SCREEN_SCHEMA)


def _non_empty_segments(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Return each text's set size and slack per role, then its non-empty segments.

    The segments are returned as three arrays: signature, text row index and role.
    """
    by_text, by_segment = [], []
    for rows in arrays.text_slices(texts, SLICE_BYTES):
        shingle_rows, hashes = similarity.hashed_sets(texts[rows])
        sizes = np.bincount(shingle_rows, minlength=rows.stop - rows.start)
        slack = []
        for role, band in enumerate(similarity.divide(shingle_rows, hashes, sizes)):
            non_empty = np.flatnonzero(band.sizes)
            segment_rows = arrays.offsets_to_row_indices(band.offsets)[non_empty]
            slack.append(
                np.bincount(segment_rows, minlength=len(sizes)) - band.needed_by_any
            )
            roles = np.full(len(non_empty), role, np.int8)
            by_segment.append(
                (band.signatures[non_empty], segment_rows + rows.start, roles)
            )
        by_text.append((sizes, np.column_stack(slack)))
    return tuple(map(np.concatenate, [*zip(*by_text), *zip(*by_segment)]))


def _shard_segments(
    batch: pa.RecordBatch, similarity: Similarity, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the per-document slack rows, then the segments packed by shard.

    Segments duplicated within the batch are counted map-side and shuffled only once.
    """
    sizes, slack, signatures, rows, roles = _non_empty_segments(
        batch["text"], similarity
    )
    order = signatures.argsort()
    runs = arrays.run_offsets(signatures[order])
    counts = np.diff(runs)
    shared = order[np.repeat(counts > 1, counts)]
    np.subtract.at(slack, (rows[shared], roles[shared]), 1)
    ids = batch["doc_id"].fill_null(0).to_numpy()
    has_id = np.asarray(batch["doc_id"].is_valid())
    yield _build_screen_batch(
        shard=(ids % shards).astype(np.int32),
        doc_id=ids,
        n_shingles=sizes,
        home=slack[:, _HOME],
        below=slack[:, _BELOW],
    ).filter(has_id)

    signatures, rows, roles = (
        column[order[runs[:-1]]] for column in (signatures, rows, roles)
    )
    shard = ((signatures >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )
    offsets = arrays.run_offsets(shard)
    yield _build_screen_batch(
        shard=shard[offsets[:-1]],
        signatures=arrays.lists(signatures.astype(np.int32), offsets),
        owners=arrays.lists(ids[rows], offsets),
        roles=arrays.lists(
            np.where((counts == 1) & has_id[rows], roles, _SETTLED), offsets
        ),
    )


def _shard_batches(
    batches: Batches, similarity: Similarity, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.text_slices(batch["text"], _SHARD_TEXT_BYTES):
            yield from _shard_segments(batch[rows], similarity, shards)


def _filter_shared_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pass document rows through and keep only the duplicated segments of each shard."""
    for batch in arrays.rebatch_by_key(batches, "shard"):
        yield batch.filter(batch["doc_id"].is_valid())
        for start, stop in pairwise(arrays.run_offsets(batch["shard"].to_numpy())):
            signatures, doc_ids, roles = (
                arrays.flatten_lists(batch[name][start:stop])[0]
                for name in ("signatures", "owners", "roles")
            )
            order = signatures.argsort()
            counts = np.diff(arrays.run_offsets(signatures[order]))
            shared = order[np.repeat(counts > 1, counts) & (roles[order] != _SETTLED)]
            yield _build_screen_batch(owners=[doc_ids[shared]], roles=[roles[shared]])


def find_isolated_documents(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for documents with a zero-cost lookup allocation.

    These have more unique segments than any match could differ in, so they have no match and need
    not be indexed. This prunes most of a corpus using whole-segment signatures alone. Documents
    with a null or duplicate id are not pruned and go through the index.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    shards = math.ceil(total_bytes / _SHARD_TEXT_BYTES)
    schema = from_arrow_schema(_SCREEN_SCHEMA)
    sharded = texts.mapInArrow(
        partial(_shard_batches, similarity=similarity, shards=shards), schema
    )
    screened = repartition_by_shard(sharded, "shard", shards).mapInArrow(
        _filter_shared_segments, schema
    )
    shared = F.inline_outer(F.arrays_zip("owners", "roles")).alias("owner", "role")
    within_slack = [
        F.max(n) >= F.count_if(F.col("role") == r)
        for r, n in enumerate(("home", "below"))
    ]
    is_isolated = (
        (F.count("n_shingles") == 1) & within_slack[_HOME] & within_slack[_BELOW]
    )
    return (
        screened.select("doc_id", "n_shingles", "home", "below", shared)
        .groupBy(F.coalesce("doc_id", "owner").alias("doc_id"))
        .agg(F.max("n_shingles").alias("n_shingles"), is_isolated.alias("isolated"))
        .where("isolated")
        .drop("isolated")
    )


def _build_index_entries(
    batches: Batches, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.text_slices(batch["text"], SLICE_BYTES):
            nodes = batch["node"][rows].to_numpy()
            shingle_rows, hashes = similarity.hashed_sets(batch["text"][rows])
            for band in similarity.divide(
                shingle_rows, hashes, np.bincount(shingle_rows, minlength=len(nodes))
            ):
                segment_ids = np.append(np.arange(len(band.signatures)), band.cells)
                entry_rows = arrays.offsets_to_row_indices(band.offsets)[segment_ids]
                columns = [
                    np.append(band.signatures, band.deletions).view(np.int64),
                    nodes[entry_rows],
                    (segment_ids - band.offsets[entry_rows]).astype(np.int32),
                    (2 * np.diff(band.offsets) - band.needed).astype(np.int32)[
                        entry_rows
                    ],
                    np.full(len(segment_ids), band.home),
                    np.arange(len(segment_ids)) < len(band.signatures),
                    np.append(band.sizes, band.sizes[band.cells] - 1) == 0,
                ]
                yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)


def _select_cheapest_lookups(entries: DataFrame) -> DataFrame:
    """Select the cheapest required lookups for each ``node``, omitting those with no candidates.

    The posting list for a whole segment is keyed by its signature. The list of sets with one extra
    shingle in that segment is keyed by the signature's bitwise complement. Each set has two units
    per segment and skips the ``spare`` most expensive units overall. A segment's second unit
    requires its first, so it is never assigned a lower cost.
    """
    is_whole = F.col("whole")
    is_home = F.col("home")
    signature = F.col("signature")
    list_lengths = entries.groupBy("signature").agg(
        F.count_if(is_home & is_whole).alias("equal"),
        F.count_if(is_home & ~is_whole).alias("larger"),
        F.count("*").alias("entries"),
    )
    exact_match_count = F.when(is_whole, F.col("equal") - is_home.cast("int"))
    first_unit = (F.lit(1), signature, exact_match_count)
    second_unit = (
        F.lit(2),
        F.when(is_whole, F.bitwise_not(signature)).otherwise(signature),
        F.when(is_whole, F.col("larger")).otherwise(F.col("equal")),
    )
    cost_per_set = F.when(F.col("empty"), _UNRELATED_COST).otherwise(1)
    units = [
        F.struct(
            unit.alias("unit"),
            list_key.alias("list"),
            (length * cost_per_set).alias("cost"),
        )
        for unit, list_key, length in (first_unit, second_unit)
    ]
    lookups = (
        skew_join(entries, list_lengths.where("entries > 1"), ["signature"])
        .select("*", F.inline(F.array(*units)))
        .where((F.col("cost") > 0) | (exact_match_count > 0))
        .repartition("node")
    )
    running_window = Window.partitionBy("node", "home", "segment").orderBy("unit")
    costs = [
        F.sum(F.when(F.col("unit") == unit, F.col("cost"))).over(running_window)
        for unit in (1, 2)
    ]
    rank_window = Window.partitionBy("node", "home").orderBy(
        F.desc("price"), F.desc("unit"), "segment"
    )
    ranked = lookups.withColumn("price", F.greatest(*costs)).withColumn(
        "rank", F.dense_rank().over(rank_window)
    )
    return ranked.where("rank > spare AND cost > 0").select("list", "node")


def probed_lists(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``list``, ``node`` and ``probe`` rows for every posting list that is probed.

    ``probe`` is true for nodes that look up the list and false for nodes indexed in it.
    """
    entries = nodes.select("node", "text").mapInArrow(
        partial(_build_index_entries, similarity=similarity),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    entries = materialize(entries, "entries")
    whole_segments = entries.where("whole")
    # A one-deletion neighbour can only match a whole segment, and very few do, so prune the rest.
    signatures = whole_segments.select("signature").distinct()
    neighbours = skew_join(
        entries.where("NOT whole"), signatures, ["signature"], "left_semi"
    )
    entries = whole_segments.unionByName(materialize(neighbours, "neighbours"))

    probes = materialize(_select_cheapest_lookups(entries), "probes")
    list_key = F.when(F.col("whole"), F.col("signature")).otherwise(
        F.bitwise_not("signature")
    )
    postings = entries.where("home").select(list_key.alias("list"), "node")
    probed_postings = skew_join(
        postings, probes.select("list").distinct(), ["list"], "left_semi"
    )
    return probes.withColumn("probe", F.lit(True)).unionByName(
        probed_postings.withColumn("probe", F.lit(False))
    )
