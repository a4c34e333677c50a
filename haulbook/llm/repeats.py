"""Exact substring deduplication (Lee et al., 2022) using a depth-limited suffix sort.

A window is repeated if its bytes also occur at any other position. Suffixes only need to be sorted
up to the window length, and only against suffixes that could match them:

1. Every window gets an anchor, which identical windows share. The anchor is the first digit of the
   radix sort, and Spark's shuffle is the first pass. Adjacent windows usually share an anchor and
   are shuffled as one text segment. Segments with a unique anchor are pruned before their text is
   shuffled.
2. Identical segments are deduplicated and counted. Buckets that are still too large for a task are
   repartitioned by longer anchors, up to the full window, so even very common passages are handled.
3. Tasks radix-sort the buckets and emit the unique windows. Each belongs to a single document,
   which avoids fanning results out to the thousands of documents that may share a repeated window.

Hashes are only used for bucketing. Window equality is determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.llm import arrays
from haulbook.llm.frames import (
    evaluate_once,
    broadcast_if_small,
    checkpoint_and_cleanup,
    row_key,
    unique_column_name,
    text_or_empty,
)
from haulbook.llm.suffix_sort import MAX_WINDOW, anchor_windows, find_repeated_suffixes
from haulbook.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

_RANGE_SCHEMA = "key struct<id: long, hash: long>, start int, windows int"
_SORT_BATCH_SIZE = 1 << 16


def _range_columns(
    keys: pa.Array, starts: np.ndarray, window_counts: np.ndarray
) -> dict:
    return {
        "key": keys,
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _assign_anchors(
    batches: Batches, window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if chunks := list(
            anchor_windows(*arrays.flatten_bytes(batch["bytes"]), window, anchor)
        ):
            row_indices, starts, window_counts, anchors, hits = map(
                np.concatenate, zip(*chunks)
            )
            ranges = _range_columns(
                batch["key"].take(row_indices), starts, window_counts
            )
            yield pa.record_batch({**ranges, "anchor": anchors, "hits": hits})


def _reassign_anchors(
    batches: Batches, window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        for chunk in anchor_windows(data, offsets, window, anchor, join_repeats=False):
            parents = batch.drop_columns("bytes").take(chunk.owners)
            starts = parents["start"].to_numpy() + chunk.starts
            lengths = chunk.windows + window - 1
            segment_bytes = data[
                arrays.spread(offsets[chunk.owners] + chunk.starts, lengths)
            ]
            yield pa.record_batch(
                {
                    **_range_columns(parents["key"], starts, chunk.windows),
                    "anchor": chunk.anchors,
                    "bytes": arrays.to_binary_array(
                        segment_bytes, arrays.lengths_to_offsets(lengths)
                    ),
                    "copies": parents["copies"],
                }
            )


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor into small batches without splitting any bucket."""
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        bucket_offsets = arrays.run_offsets(batch["anchor"].to_numpy())
        window_offsets = arrays.lengths_to_offsets(batch["windows"].to_numpy())[
            bucket_offsets
        ]
        for bucket_slice in arrays.slices(window_offsets, _SORT_BATCH_SIZE):
            yield batch[
                bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
            ]


def _find_unique_windows(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        window_counts = batch["windows"].to_numpy()
        suffixes = arrays.spread(offsets[:-1], window_counts)
        buckets = np.repeat(batch["anchor"].to_numpy(), window_counts)
        is_unique = np.zeros(len(data), bool)
        is_unique[suffixes] = np.repeat(batch["copies"].to_numpy() == 1, window_counts)
        is_unique[find_repeated_suffixes(data, suffixes, buckets, window)] = False
        # No window starts in a segment's last bytes, so runs of unique windows never span segments.
        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        row_indices = offsets.searchsorted(starts, "right") - 1
        doc_positions = (
            batch["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
        )
        yield pa.record_batch(
            _range_columns(
                batch["key"].take(row_indices), doc_positions, stops - starts
            )
        )


def _find_candidate_ranges(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return each text's ``ranges`` of windows whose anchor occurs more than once in the corpus."""
    anchored = texts.mapInArrow(
        partial(_assign_anchors, window=window, anchor=anchor),
        f"{_RANGE_SCHEMA}, anchor long, hits long",
    )
    anchored = materialize(anchored, "anchors")
    repeated_anchors = (
        anchored.groupBy("anchor").agg(F.sum("hits").alias("hits")).filter("hits > 1")
    )
    candidates = skew_join(
        anchored, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
    )
    ranges = F.collect_set(F.struct("start", "windows", "anchor")).alias("ranges")
    return materialize(candidates.groupBy("key").agg(ranges), "suspects")


def _split_oversized_buckets(
    segments: DataFrame, window: int, anchor: int, bucket_windows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct segments with at most ``bucket_windows`` windows per bucket."""
    while True:
        # Location only matters for a segment that occurs once, whose minima all come from one row.
        min_key = F.struct(F.min("key.id").alias("id"), F.min("key.hash").alias("hash"))
        deduplicated = segments.groupBy("anchor", "bytes", "windows").agg(
            min_key.alias("key"),
            F.min("start").alias("start"),
            F.sum("copies").alias("copies"),
        )
        deduplicated = materialize(deduplicated, "stretches")
        bucket_sizes = deduplicated.groupBy("anchor").agg(
            F.sum("windows").alias("size")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("size") > bucket_windows).drop("size"), "crowded"
        )
        if anchor == window or oversized.isEmpty():
            yield deduplicated
            return
        yield skew_join(deduplicated, oversized, ["anchor"], "left_anti")
        anchor = window - (window - anchor) // 8
        segments = skew_join(
            deduplicated, oversized, ["anchor"], "left_semi"
        ).mapInArrow(
            partial(_reassign_anchors, window=window, anchor=anchor),
            f"{_RANGE_SCHEMA}, anchor long, bytes binary, copies long",
        )


def _covered_spans(endpoints: Column, window: int) -> Column:
    """Return the maximal byte spans covered by repeated windows.

    ``endpoints`` holds the sorted bounds of the candidate ranges and the unique ranges within them,
    so repeated windows lie between the first and second, the third and fourth, and so on.
    """
    raw_spans = F.transform(
        F.sequence(F.lit(1), F.size(endpoints), F.lit(2)),
        lambda i: F.struct(
            endpoints[i - 1].alias("start"), (endpoints[i] + window - 1).alias("stop")
        ),
    )

    def merge_spans(spans: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i)["stop"] < F.get(spans, i + 1)["start"], F.lit(True)
            )

        return F.zip_with(
            F.filter(spans["start"], lambda _, i: has_gap_after(i - 1)),
            F.filter(spans["stop"], lambda _, i: has_gap_after(i)),
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    return evaluate_once(
        F.filter(raw_spans, lambda span: span["stop"] - span["start"] >= window),
        merge_spans,
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_windows: int
) -> DataFrame:
    # Shorter anchors produce fewer segments but more false-positive matches.
    anchor = max(1, window // 3)
    candidates = _find_candidate_ranges(texts, window, anchor)
    ranges_with_bytes = F.transform(
        "ranges",
        lambda segment: segment.withField(
            "bytes",
            F.substring("bytes", segment["start"] + 1, segment["windows"] + window - 1),
        ),
    )
    segments = skew_join(texts, candidates, ["key"]).select(
        "key", F.inline(ranges_with_bytes), F.lit(1).alias("copies")
    )
    buckets = _split_oversized_buckets(segments, window, anchor, bucket_windows)
    unique_ranges = (
        reduce(DataFrame.unionByName, buckets)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_unique_windows, window=window), _RANGE_SCHEMA)
    )
    ranges = (
        candidates.select("key", F.inline("ranges"))
        .drop("anchor")
        .unionByName(unique_ranges)
    )
    bounds = F.collect_list(F.array("start", F.col("start") + F.col("windows")))
    endpoints = ranges.groupBy("key").agg(
        F.sort_array(F.flatten(bounds)).alias("edges")
    )
    spans = evaluate_once(
        F.col("edges"),
        lambda sorted_endpoints: _covered_spans(sorted_endpoints, window),
    )
    return endpoints.select("key", spans.alias("repeats"))


def find_repeats(
    docs: DataFrame, window: int = 200, bucket_windows: int = 1 << 16
) -> DataFrame:
    """Add a ``repeats`` column with the maximal UTF-8 byte spans covered by repeated windows.

    Spans have a zero-based ``start`` and an exclusive ``stop``. Every occurrence is reported,
    including the first, overlapping ones and those within the same text. Windows never cross the
    end of a text, so null, empty or short texts have no spans. Duplicate rows count as repeats, and
    ids may be null or duplicated.

    Args:
        bucket_windows: Maximum number of suffixes a task sorts at once. Does not affect the result.
    """
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must have 2 to {MAX_WINDOW} bytes")
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    spans = checkpoint_and_cleanup(
        docs.sparkSession,
        "repeats",
        lambda: _find_repeated_spans(texts, window, bucket_windows),
    )
    join_key = unique_column_name(docs, "key")
    spans = spans.filter(F.size("repeats") > 0).withColumnRenamed("key", join_key)
    spans = broadcast_if_small(
        spans, row_bytes=96 + 32 * F.size("repeats").cast("long")
    )
    annotated = skew_join(
        docs.drop("repeats").withColumn(join_key, row_key()), spans, [join_key], "left"
    )
    return annotated.withColumn("repeats", F.coalesce("repeats", F.array())).drop(
        join_key
    )


def remaining_bytes(spans: str | Column = "repeats") -> Column:
    """Return the bytes of ``text`` outside the sorted spans. A span may end mid-character."""

    def extract_gaps(data: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform(spans, lambda span: span["stop"])
        )
        stops = F.concat(
            F.transform(spans, lambda span: span["start"]), F.array(F.length(data))
        )
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start),
        )

    parts = evaluate_once(text_or_empty().cast("binary"), extract_gaps)
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _align_to_char_boundaries(data: Column) -> Column:
    """Expand the ``repeats`` spans to UTF-8 character boundaries in ``data``."""

    def find_boundary(pos: Column, step: int) -> Column:
        *candidates, fallback = (pos + step * distance for distance in range(4))
        starts = [
            F.when(~F.substring(data, p + 1, 1).between(b"\x80", b"\xbf"), p)
            for p in candidates
        ]
        return F.coalesce(*starts, fallback)

    def expand_span(span: Column) -> Column:
        start = find_boundary(span["start"], -1)
        stop = find_boundary(span["stop"], 1)
        return F.struct(start.alias("start"), stop.alias("stop"))

    return F.transform("repeats", expand_span)


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, including partially covered characters.

    Documents that become empty are dropped. Those that were already null or empty are unchanged.
    """
    backup_col = unique_column_name(docs, "theirs")
    annotated = find_repeats(docs.withColumnRenamed("repeats", backup_col), window)
    has_no_repeats = F.size("repeats") == 0
    remaining = evaluate_once(
        evaluate_once(F.col("text").cast("binary"), _align_to_char_boundaries),
        remaining_bytes,
    )
    deduplicated = annotated.withColumn(
        "text",
        F.when(has_no_repeats, F.col("text")).otherwise(remaining.cast("string")),
    )
    return (
        deduplicated.filter(has_no_repeats | (F.col("text") != ""))
        .drop("repeats")
        .toDF(*docs.columns)
    )
