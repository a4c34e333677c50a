"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import jaccard, segment_index
from haulbook.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from haulbook.llm.queries import jaccard_groups
from haulbook.llm.segments import DeltaEncodedSets, Similarity
from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    read_documents,
    split_words,
)


def get_shingles(text, width=5) -> set:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(rows, width=5, threshold=0.8) -> list[tuple[int, int]]:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]


def brute_force_clusters(rows, width=5, threshold=0.8) -> Counter:
    clusters = list(range(len(rows)))
    for i, j in links(rows, width, threshold):
        clusters = [
            clusters[i] if cluster == clusters[j] else cluster for cluster in clusters
        ]
    ids_by_cluster = {
        c: [
            r[0]
            for r, row_cluster in zip(rows, clusters)
            if row_cluster == c and r[0] is not None
        ]
        for c in clusters
    }
    return Counter(
        (
            doc_id,
            len(get_shingles(text, width)),
            min(ids_by_cluster[cluster], default=None),
        )
        for (doc_id, text), cluster in zip(rows, clusters)
    )


def make_near_duplicate_clusters(seed: int, families: int, members: int) -> list:
    """Generate clusters of texts of varying length, edited to have Jaccard similarity near 0.8."""
    rng, texts = random.Random(seed), []
    for cluster in range(families):
        n_words = rng.choice([5, 9, 14, 20, 31, 45, 70, 105, 160])
        base = generate_text(seed * 1000 + cluster, n_words).split()
        for _ in range(members):
            words = base[: len(base) - rng.randrange(len(base) // 4 + 1)]
            for _ in range(rng.randrange(len(base) // 40 + 2)):
                words[rng.randrange(len(words))] = str(rng.randrange(3))
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_sparse_cluster(members: int) -> list:
    """Generate copies of a text with two words replaced in each, so only some pairs match."""
    rng = random.Random(5)
    base = generate_text(5, 100).split()
    texts = []
    for _ in range(members):
        edit_positions = set(rng.sample(range(100), 2))
        texts.append(
            " ".join(
                "x" if i in edit_positions else word for i, word in enumerate(base)
            )
        )
    return list(enumerate(texts))


def test_query_matches_brute_force(spark, corpus):
    assert count_rows(jaccard_groups(spark, corpus)) == brute_force_clusters(
        read_documents(corpus)
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.9), (2, 0.5)])
def test_clustering_is_exact_near_threshold(spark, width, threshold):
    rows = make_near_duplicate_clusters(width, families=250, members=3)
    actual_df = near_duplicate_groups(make_documents_df(spark, rows), width, threshold)
    assert count_rows(actual_df) == brute_force_clusters(rows, width, threshold)


def test_splitting_large_group_into_blocks_preserves_clusters(spark):
    rows = make_sparse_cluster(150)
    expected = brute_force_clusters(rows)
    assert 1 < len({cluster for _, _, cluster in expected}) < 140
    assert (
        count_rows(
            near_duplicate_groups(make_documents_df(spark, rows), block_shingles=1500)
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [
        make_sparse_cluster(120)
        + make_sparse_cluster(30)
        + make_near_duplicate_clusters(3, families=60, members=5),
        make_edge_case_documents(),
        [],
    ],
    ids=["split_groups_with_copies", "odd", "empty"],
)
def test_counts_each_similar_pair_once(spark, rows):
    degrees = Counter(node for pair in links(rows) for node in pair)
    expected = [
        (doc_id, len(get_shingles(text)), degrees[i])
        for i, (doc_id, text) in enumerate(rows)
    ]
    joined_df = jaccard_join(make_documents_df(spark, rows), block_shingles=1500)
    assert count_rows(joined_df, "doc_id", "n_shingles", "n_links") == Counter(expected)
    assert count_rows(joined_df.drop("n_links")) == brute_force_clusters(rows)


def test_delta_encoded_intersection_sizes_match_python_sets():
    rng, base = random.Random(0), set(range(20))
    sets = [base, base, {40}] + [
        base ^ set(rng.sample(range(30), 4)) for _ in range(20)
    ]
    encoded = DeltaEncodedSets([np.array(list(members), np.int32) for members in sets])
    for i, members in enumerate(sets):
        actual = encoded.common(i, np.arange(len(sets)))
        assert actual.tolist() == [len(members & other) for other in sets]


def test_index_probes_find_every_similar_pair(spark):
    rows = make_near_duplicate_clusters(9, families=120, members=6)
    nodes_df = make_documents_df(spark, rows, clashing=False).withColumnRenamed(
        "doc_id", "node"
    )
    probed, indexed = ([set() for _ in rows] for _ in range(2))
    for key, node, is_probe in segment_index.probed_lists(
        nodes_df, Similarity()
    ).collect():
        (probed if is_probe else indexed)[node].add(key)
    assert all(probed[i] & indexed[j] or probed[j] & indexed[i] for i, j in links(rows))


def test_one_deletion_neighbour_matches_segment_of_smaller_set():
    similarity = Similarity(width=1)
    words = [f"w{i}" for i in range(40)]
    text_indices, hashes = similarity.hashed_sets(
        pa.array([" ".join(words), " ".join(words[1:])])
    )
    segments, _ = similarity.divide(text_indices, hashes, np.bincount(text_indices))
    larger, smaller = np.split(segments.signatures, 2)
    (changed_signature,) = smaller[larger != smaller]
    assert changed_signature in segments.deletions[text_indices == 0]


def test_texts_sharing_only_boilerplate_are_pruned_before_indexing(spark):
    rows = [
        (i, f"{generate_text(i, 150)} {generate_text(-1 - 10**6, 30)}")
        for i in range(200)
    ]
    assert (
        segment_index.find_isolated_documents(
            make_documents_df(spark, rows, False), Similarity()
        ).count()
        >= 195
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_min_id(spark):
    words = [f"w{i}" for i in range(14)]
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[:n]) for n in (14, 12, 10)
    )
    rows = [
        (7, ten_shingles),
        (3, eight_shingles),
        (3, eight_shingles),
        (1, six_shingles),
        (None, ten_shingles.upper()),
        (8, ""),
        (9, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        [(3, eight_shingles), (1, six_shingles), (8, ""), (9, None)]
    )


def make_dense_cluster(members: int) -> list[str]:
    """Generate copies of a text with one word replaced in each, so all pairs match."""
    base = generate_text(7, 200).split()
    return [
        " ".join([*base[: n % 200], f"x{n}", *base[n % 200 + 1 :]])
        for n in range(members)
    ]


def test_large_cluster_candidates_exclude_unrelated_texts(spark):
    unrelated = [" ".join(f"t{n}w{i}" for i in range(200)) for n in range(200)]
    rows = list(enumerate(make_dense_cluster(300) + unrelated))
    nodes_df = make_documents_df(spark, rows, clashing=False).withColumnRenamed(
        "doc_id", "node"
    )
    candidates_df = (
        segment_index.probed_lists(nodes_df, Similarity()).select("node").distinct()
    )
    assert {node for (node,) in candidates_df.collect()} == set(range(300))


def test_multi_block_cluster_verifies_each_text_in_two_tiles(spark, monkeypatch):
    row_counts = []
    original_by_tile = jaccard._by_tile

    def spy_by_tile(tiles_df):
        row_counts.append(tiles_df.count())
        return original_by_tile(tiles_df)

    monkeypatch.setattr(jaccard, "_by_tile", spy_by_tile)
    rows = list(enumerate(make_dense_cluster(300)))
    actual_df = near_duplicate_groups(
        make_documents_df(spark, rows), block_shingles=6000
    )
    assert count_rows(actual_df) == brute_force_clusters(rows)
    assert sum(row_counts) == 2 * len(rows)
