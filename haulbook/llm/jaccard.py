"""Exact Jaccard self-join on word shingles, producing near-duplicate groups and link counts.

``segment_index`` builds posting lists such that every pair of similar texts shares at least one.
Candidate pairs are never materialized. Instead, texts that share lists are partitioned into blocks
of bounded size. Each task verifies a tile (one block or a pair of blocks) against the actual
shingles and returns only the component merges. Texts spread over several blocks are first compared
between adjacent blocks in a ring, and any large components found are moved to dedicated blocks.
If a list then spans many blocks, nearby blocks are compared first, and distant ones only while the
list still contains multiple components. No link is missed and no task holds more than two blocks.

Link counting cannot use this pruning. It verifies all tiles in one pass, and each tile returns a
count per text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from haulbook.distributed.graphs import connected_components
from haulbook.distributed.joins import skew_join
from haulbook.llm.frames import (
    broadcast_if_small,
    checkpoint_and_cleanup,
    map_texts,
    row_key,
    unique_column_name,
    text_or_empty,
)
from haulbook.llm.segment_index import (
    SLICE_BYTES,
    find_isolated_documents,
    probed_lists,
)
from haulbook.llm.segments import Similarity, Tile, merge_components
from haulbook.sources.scratch import materialize

# Per-text overhead added to the shingle count, so that blocks of very short texts stay bounded.
_TEXT_WEIGHT = 100
_MAX_RANK_DISTANCE = 2**31 - 1
# Components larger than this fraction of a block are moved to dedicated blocks.
_LARGE_GROUP_FRACTION = 1 / 8


def _assign_leaders(nodes: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Assign each candidate text a ``leader``: the minimum node id within two posting-list hops.

    After a single hop, a group of near duplicates still has several leaders, and each of its texts
    would be shuffled to all of their blocks.
    """

    def propagate_min_leader(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
        min_leader = F.min("leader").alias("leader")
        candidates = skew_join(
            posting_lists, entries.groupBy("list").agg(min_leader), ["list"]
        )
        return candidates.groupBy("node").agg(min_leader, *extra_aggs)

    one_hop_leaders = propagate_min_leader(
        posting_lists.withColumn("leader", F.col("node"))
    )
    members = propagate_min_leader(
        posting_lists.join(one_hop_leaders, "node"),
        F.collect_list(F.when(F.col("probe"), F.col("list"))).alias("probes"),
        F.collect_list(F.when(~F.col("probe"), F.col("list"))).alias("postings"),
    )
    weight = (F.col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    texts = nodes.select("node", weight, "copies", "text")
    return materialize(members.join(texts, "node"), "members")


def _block(offset: int = 0) -> Column:
    """Return the id of the block ``offset`` positions from a text's own in its leader's ring."""
    return F.xxhash64(
        "leader", F.pmod(F.pmod(F.xxhash64("node"), "parts") + offset, "parts")
    )


def _blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each text a ``block`` by leader, hash-partitioning oversized blocks into ``parts``."""
    n_parts = F.ceil(F.sum("weight") / block_shingles)
    oversized = (
        members.groupBy("leader").agg(n_parts.alias("parts")).filter("parts > 1")
    )
    oversized = broadcast_if_small(materialize(oversized, "split"), row_bytes=F.lit(64))
    return skew_join(members, oversized, ["leader"], "left").withColumn(
        "block", _block()
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _reassign_blocks(
    blocks: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Move large components in split blocks to dedicated blocks and mark the rest ``loose``.

    Blocks containing only the same component are never compared, but a single loose text in each
    would defeat that optimization.
    """
    split_nodes = _with_components(
        blocks.filter("parts > 1").select("node", "weight"), components
    )
    weights = split_nodes.groupBy("component").agg(F.sum("weight").alias("total"))
    large_components = weights.filter(
        F.col("total") > _LARGE_GROUP_FRACTION * block_shingles
    ).select("component")
    moved_nodes = skew_join(split_nodes, large_components, ["component"]).select(
        "node", "component"
    )
    moved_nodes = broadcast_if_small(
        materialize(moved_nodes, "moved"), row_bytes=F.lit(64)
    )
    assignment_cols = {
        "leader": F.coalesce(F.bitwise_not("component"), "leader"),
        "loose": F.isnotnull("parts") & F.isnull("component"),
    }
    members = blocks.join(moved_nodes, "node", "left").withColumns(assignment_cols)
    return _blocks(members.drop("component", "parts", "block"), block_shingles)


def _find_unresolved_spans(members: DataFrame) -> DataFrame:
    """Return the ranked blocks of each posting list that spans multiple blocks and components."""
    exploded_lists = F.posexplode(F.concat("probes", "postings")).alias("at", "list")
    list_blocks = members.select(
        "block", "component", F.size("probes").alias("n_probes"), exploded_lists
    )
    list_blocks = list_blocks.groupBy("list", "block").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.bool_or(F.col("at") < F.col("n_probes")).alias("probes"),
    )
    list_window = Window.partitionBy("list")
    ranked = list_blocks.withColumns(
        {
            "rank": F.row_number().over(list_window.orderBy("block")),
            "blocks": F.count("*").over(list_window),
            "open": F.min("low").over(list_window) < F.max("high").over(list_window),
        }
    )
    return ranked.filter("open AND blocks > 1").drop("open")


def _build_tiles(
    members: DataFrame, spans: DataFrame, min_distance: int, max_distance: int
) -> DataFrame:
    """Pair texts with each ``other`` block in the rank distance range that they probe or that probes them."""
    distances = F.sequence(
        F.lit(min_distance), F.least(F.lit(max_distance), F.col("blocks") - 1)
    )
    rank_offsets = F.flatten(
        F.transform(distances, lambda distance: F.array(-distance, distance))
    )
    probing = spans.filter(F.col("probes") & (F.col("blocks") > min_distance))
    probed = spans.select("list", "rank", F.struct("block", "low", "high").alias("far"))
    both_directions = F.expr(
        "stack(2, block, far.block, list, NULL, far.block, block, NULL, list)"
    )
    block_pairs = (
        probing.withColumn("step", F.explode(rank_offsets))
        .withColumn("rank", F.col("rank") + F.col("step"))
        .join(probed, ["list", "rank"])
        .filter("least(low, far.low) < greatest(high, far.high)")
        .select(both_directions.alias("block", "other", "asked", "offered"))
        .groupBy("block", "other")
        .agg(
            F.collect_list("asked").alias("asked"),
            F.collect_list("offered").alias("offered"),
        )
    )
    shares_list = F.arrays_overlap("probes", "asked") | F.arrays_overlap(
        "postings", "offered"
    )
    return skew_join(members, block_pairs, ["block"], where=shares_list).drop(
        "asked", "offered"
    )


def _by_tile(tiles: DataFrame) -> GroupedData:
    tile_keys = {
        "block": F.least("block", "other"),
        "other": F.greatest("block", "other"),
    }
    return tiles.withColumns(tile_keys).repartition(*tile_keys).groupBy(*tile_keys)


def _as_tile(table: pa.Table) -> Tile:
    texts = table["text"].cast(pa.binary()).to_pylist()
    return Tile(texts, table["probes"].to_pylist(), table["postings"].to_pylist())


def _verify_tile(table: pa.Table, similarity: Similarity) -> pa.Table:
    old_ids = table["component"].to_numpy()
    new_ids = similarity.connect(_as_tile(table), old_ids)
    return pa.table(
        {"node": old_ids[old_ids != new_ids], "component": new_ids[old_ids != new_ids]}
    )


def _find_components(
    members: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to a node with a smaller id."""

    def find_links(tiles: DataFrame) -> DataFrame:
        texts = tiles.select(
            "block", "other", "component", "probes", "postings", "text"
        )
        return _by_tile(texts).applyInArrow(
            lambda table: _verify_tile(table, similarity), "node long, component long"
        )

    blocks = _blocks(members, block_shingles)
    adjacent_block = F.explode(F.array_distinct(F.array(_block(-1), _block(1))))
    ring_tiles = blocks.withColumn("component", F.col("node")).withColumn(
        "other", adjacent_block
    )
    components = connected_components(find_links(ring_tiles))
    blocks = _reassign_blocks(blocks, components, block_shingles)
    max_distance = 0
    while True:
        members = _with_components(
            blocks, broadcast_if_small(components, row_bytes=F.lit(64))
        )
        spans = materialize(_find_unresolved_spans(members), "spans")
        min_distance = max_distance + 1
        max_distance = 4 * max_distance + 8
        tiles = _build_tiles(members, spans, min_distance, max_distance)
        if min_distance == 1:
            tiles = tiles.unionByName(
                members.filter("loose").withColumn("other", F.col("block"))
            )
        components = connected_components(find_links(tiles).union(components))
        if spans.filter(F.col("blocks") > max_distance + 1).isEmpty():
            return components


def _count_tile_links(table: pa.Table, similarity: Similarity) -> pa.Table:
    nodes, copies, sides = (
        table[name].to_numpy() for name in ("node", "copies", "side")
    )
    components = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for row, matches in similarity.links(_as_tile(table), sides):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        merge_components(components, row, matches)
    tile_counts = pa.table(
        {"node": nodes, "component": components, "partners": link_counts}
    )
    return tile_counts.filter(link_counts > 0)


def _find_components_with_link_counts(
    members: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return each linked node's ``component`` and count of similar, non-identical rows (``partners``)."""
    members = _blocks(members, block_shingles).withColumn("component", F.col("node"))
    spans = materialize(_find_unresolved_spans(members), "spans")
    # A pair from the same block may appear in many tiles, so count it only in the intra-block tile.
    cross_block = _build_tiles(members, spans, 1, _MAX_RANK_DISTANCE).withColumn(
        "side", F.col("block")
    )
    intra_block = members.withColumns({"other": F.col("block"), "side": F.col("node")})
    tile_counts = _by_tile(cross_block.unionByName(intra_block)).applyInArrow(
        lambda table: _count_tile_links(table, similarity),
        "node long, component long, partners long",
    )
    tile_counts = materialize(tile_counts, "tallies")
    totals = tile_counts.groupBy("node").agg(F.sum("partners").alias("partners"))
    return totals.join(
        connected_components(tile_counts.drop("partners")), "node", "left"
    )


def _exclude_isolated(texts: DataFrame, isolated: DataFrame) -> DataFrame:
    """Filter out isolated texts. No text is shuffled if the remaining ids can be broadcast."""
    ids = texts.select("doc_id").distinct().join(isolated, "doc_id", "left_anti")
    ids = broadcast_if_small(materialize(ids, "suspects"), row_bytes=F.lit(64))
    return skew_join(texts, ids, ["doc_id"], "left_semi", nulls_match=True)


def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity,
    block_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document, with the ``row_key`` in ``surplus`` for all but each group's first."""
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    isolated = materialize(find_isolated_documents(texts, similarity), "isolated")
    candidates = _exclude_isolated(texts, isolated)
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", row_key().alias("key")
    )
    candidates = materialize(
        candidates.select("text", sort_key.alias("place")), "texts"
    )

    distinct_texts = candidates.groupBy("text").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    digest = F.unhex(F.sha2("text", 256))
    n_shingles = map_texts(similarity.sizes, "long", "text", SLICE_BYTES)
    node_cols = {
        "digest": digest,
        "n_shingles": n_shingles,
        "node": F.monotonically_increasing_id(),
    }
    nodes = materialize(distinct_texts.withColumns(node_cols), "nodes")
    posting_lists = checkpoint_and_cleanup(
        docs.sparkSession, "lists", partial(probed_lists, nodes, similarity)
    )
    find_components = (
        _find_components_with_link_counts if count_links else _find_components
    )
    components = find_components(
        _assign_leaders(nodes, posting_lists), similarity, block_shingles
    )
    labelled_nodes = nodes.join(components, "node", "left")
    labelled_nodes = labelled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )

    representatives = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("head")
    )
    text_groups = skew_join(labelled_nodes, representatives, ["component"]).drop("text")
    has_words = F.col("n_shingles") > 0
    representative = F.when(has_words, F.col("head")).otherwise(F.col("place"))
    n_links = F.when(has_words, F.col("copies") - 1 + F.zeroifnull("partners"))
    grouped = skew_join(
        candidates.select("place", digest.alias("digest")), text_groups, ["digest"]
    ).select(
        "place.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.when(representative != F.col("place"), F.col("place.key")).alias("surplus"),
        *([n_links.alias("n_links")] if count_links else []),
    )
    singletons = isolated.withColumn("component_id", F.col("doc_id"))
    return grouped.unionByName(singletons, allowMissingColumns=True)


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 750_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words has one shingle. Null texts and texts without words have no shingles and never match.
    ``threshold`` is inclusive. Rows with null or duplicate ids are treated as ordinary documents,
    and a group's id is null only if all of its rows have null ids. Other columns are ignored.

    Args:
        block_shingles: Approximate number of shingles per block. Does not affect the result.
    """
    build_groups = partial(
        _assign_duplicate_groups, docs, Similarity(width, threshold), block_shingles
    )
    return checkpoint_and_cleanup(docs.sparkSession, "groups", build_groups).drop(
        "surplus"
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 750_000,
) -> DataFrame:
    """Return ``near_duplicate_groups`` plus ``n_links``, the number of other rows each row matches.

    Identical texts and duplicate rows are counted. Null texts and texts without words get 0.
    Texts are deduplicated before comparison, but all distinct texts in a group are compared
    pairwise in parallel tiles, so prefer ``near_duplicate_groups`` if the counts are not needed.
    """
    similarity = Similarity(width, threshold)
    build_groups = partial(
        _assign_duplicate_groups, docs, similarity, block_shingles, count_links=True
    )
    groups = checkpoint_and_cleanup(docs.sparkSession, "groups", build_groups).drop(
        "surplus"
    )
    return groups.fillna({"n_links": 0})


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 750_000,
) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by a hash of the text. Rows with the same
    id and text are deduplicated even if they contain no words.
    """
    build_groups = partial(
        _assign_duplicate_groups, docs, Similarity(width, threshold), block_shingles
    )
    key_col = unique_column_name(docs, "key")
    duplicate_keys = (
        checkpoint_and_cleanup(docs.sparkSession, "groups", build_groups)
        .select("surplus")
        .toDF(key_col)
    )
    unique_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return unique_docs.join(
        duplicate_keys.dropna().distinct(), key_col, "left_anti"
    ).drop(key_col)
