"""Tests for the skew-resistant primitives against brute-force implementations."""

import random
import statistics
import threading
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.distributed import ordered
from haulbook.distributed.concurrent import once, run_concurrently
from haulbook.distributed.graphs import connected_components, find_roots
from haulbook.distributed.joins import skew_join
from haulbook.distributed.spelling import (
    find_nearest_spelling,
    find_wildcard_candidates,
)
from haulbook.operators.pruning import compute_covering_spans


@pytest.fixture(params=[10_000, 5], ids=["whole groups", "sliced groups"])
def either_method(request, configure):
    configure(ordered.MAX_GROUP_ROWS_KEY, request.param)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def make_skewed_rows(num_rows, seed=0):
    """Generate (key, value, id) rows where about half share one key and some have a null key."""
    rng = random.Random(seed)
    return [
        (rng.choice([0, 0, 0, 0, 1, 2, 3, None]), rng.randrange(40), n)
        for n in range(num_rows)
    ]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key int, value int, id int")


@pytest.mark.usefixtures("either_method")
def test_row_number_and_previous_row(spark):
    rows = make_skewed_rows(300)
    expected = {}
    for key in {key for key, _, _ in rows}:
        ids = [n for _, n in sorted((value, n) for k, value, n in rows if k == key)]
        expected |= {n: (i + 1, ids[i - 1] if i else None) for i, n in enumerate(ids)}
    numbered_df = ordered.with_row_number(
        make_df(spark, rows), ["key"], ["value", "id"]
    )
    actual = ordered.with_previous_row(
        numbered_df, ["key"], ["value", "id"], []
    ).collect()
    assert {
        row.id: (row.position, row.previous and row.previous.id) for row in actual
    } == expected


@pytest.mark.usefixtures("either_method")
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join(spark, forward, inclusive):
    left_rows = make_skewed_rows(80, seed=1) + [(0, None, 80)]
    right_rows = make_skewed_rows(80, seed=2)

    def find_expected_match(key, as_of):
        candidates = [
            (value, n)
            for k, value, n in right_rows
            if None not in (key, as_of) and k == key
            if (inclusive if value == as_of else (value > as_of) == forward)
        ]
        return (min if forward else max)(candidates, default=None)

    right_df = make_df(spark, right_rows).select(
        "key", F.struct("value", "id").alias("mark")
    )
    result_df = ordered.as_of_join(
        make_df(spark, left_rows),
        right_df,
        ["key"],
        F.col("value"),
        "mark",
        forward,
        inclusive,
    )
    assert sorted((row.id, row.mark) for row in result_df.collect()) == [
        (n, find_expected_match(key, as_of)) for key, as_of, n in left_rows
    ]


@pytest.mark.usefixtures("either_method")
def test_exact_median(spark):
    rows = make_skewed_rows(200) + [(7, 1, 0), (8, 1, 0), (8, 4, 0)]
    counts_df = make_df(spark, rows).groupBy("key", "value").count()
    assert dict(
        ordered.exact_median(counts_df, ["key"], "value", "median").collect()
    ) == {
        key: statistics.median(value for k, value, _ in rows if k == key)
        for key, _, _ in rows
    }


def test_skewed_group_is_split_across_partitions(spark, configure):
    configure(ordered.MAX_GROUP_ROWS_KEY, 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    single_key_df = spark.range(20_000).withColumn("key", F.lit(0))
    numbered_df = ordered.with_row_number(single_key_df, ["key"], ["id"])
    partition_ids_df = numbered_df.select("position", F.spark_partition_id())
    partition_sizes = Counter(
        partition_id for _, partition_id in partition_ids_df.collect()
    )
    assert max(partition_sizes.values()) < 10_000


def test_skew_join_splits_hot_key_between_aggregation_stages(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 < 2, 0, id % 1000) AS key", "id"
    )
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("greatest"))
    joined_df = skew_join(skewed_df, max_ids_df, ["key"], "left")
    gaps_df = joined_df.groupBy("key").agg(F.expr("min(greatest - id)"))
    assert {gap for _, gap in gaps_df.collect()} == {0}
    gaps_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(1, n, n - 1 if n else None) for n in range(700)]
    cyclic_graph = [(2, 0, 1), (2, 1, 2), (2, 2, 0), (2, 3, 0), (2, 4, None)]
    nodes_df = spark.createDataFrame(
        chain + cyclic_graph, "tank int, node int, parent int"
    )
    actual = {
        row[:2]: row[3:]
        for row in find_roots(nodes_df, "tank", "node", "parent").collect()
    }
    rootless_nodes = {(2, n): (None, None) for n in range(4)}
    assert actual == {(1, n): (0, n) for n in range(700)} | rootless_nodes | {
        (2, 4): (4, 0)
    }


def test_connected_components_of_path_and_star_graphs(spark):
    ids = random.Random(0).sample(range(10_000), 500)
    path = ids[:300]
    star = ids[300:498]
    pair = ids[498:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    expected = [
        (n, min(group))
        for group in (path, star, pair)
        for n in group
        if n != min(group)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def edit_distance(left, right):
    """Return the Levenshtein distance. Results above 2 may be inexact due to early termination."""
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
        if min(costs) > 2:
            break
    return costs[-1]


@pytest.mark.parametrize("few_words", [1000, 0], ids=["few words", "crowded"])
def test_nearest_spelling_across_word_lengths(spark, few_words):
    rng = random.Random(0)
    alphabet = "ab?\U0001f6e2"

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        return word or "a"

    lengths = [1, 2, 3, 4, 7, 7, 12, 25, 150] * 4 + [*range(98, 106)] * 4
    base_words = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    vocabulary = sorted({*base_words, *map(add_typos, base_words)})
    query_words = sorted({add_typos(base_word) for base_word in base_words * 3})

    def find_expected_match(word):
        candidates = [
            other
            for other in vocabulary
            if other != word and abs(len(other) - len(word)) <= 2
        ]
        scored = [(edit_distance(word, other), other) for other in candidates]
        return min((pair for pair in scored if pair[0] <= 2), default=(None, None))

    def make_words_df(words, *extra_rows):
        return spark.createDataFrame(
            [*((1, word) for word in words), *extra_rows], "site int, w string"
        )

    actual = find_nearest_spelling(
        make_words_df(query_words, (2, "a")),
        make_words_df(vocabulary),
        "site",
        "w",
        few_words,
    ).collect()
    expected = {(1, word): find_expected_match(word) for word in query_words} | {
        (2, "a"): (None, None)
    }
    assert {
        (row.site, row.w): (row.distance, row.nearest) for row in actual
    } == expected


def test_nearest_spelling_scales_to_large_group_with_long_common_prefix(spark):
    def make_words_df(pattern):
        return spark.range(5000).selectExpr(
            "1 AS site", f"format_string('{pattern}', id) AS w"
        )

    name_pattern = "north field central battery tank %04d"
    result_df = find_nearest_spelling(
        make_words_df(name_pattern + "x"), make_words_df(name_pattern), "site", "w"
    )
    assert result_df.filter("distance = 1 AND w = concat(nearest, 'x')").count() == 5000


@pytest.mark.parametrize(
    "pattern", ["n" * 150 + "%04d", "n" * 80 + "%04d" + "th battery" * 9]
)
def test_candidate_count_is_bounded_for_long_similar_words(spark, pattern):
    def make_words_df(column, start):
        word_expr = f"format_string('{pattern}', id) AS {column}"
        return spark.range(start, 2000, 2).selectExpr("1 AS site", word_expr)

    query_df = make_words_df("w", 1)
    vocabulary_df = make_words_df("nearest", 0)
    assert (
        find_wildcard_candidates(query_df, vocabulary_df, "site", "w")
        .distinct()
        .count()
        < 30 * 1000
    )
    result_df = find_nearest_spelling(
        query_df, vocabulary_df.toDF("site", "w"), "site", "w"
    ).select("w", "nearest")
    assert dict(result_df.collect()) == {
        pattern % n: pattern % (n - n % 10) for n in range(1, 2000, 2)
    }


@given(st.sets(st.integers(0, 300)), st.integers(0, 3), st.integers(1, 5))
def test_spans_cover_every_day_and_its_margin(days, margin, max_spans):
    spans = compute_covering_spans(list(days), margin, max_spans)
    assert len(spans) <= max_spans
    assert all(
        any(a <= day - margin and day + margin <= b for a, b in spans) for day in days
    )


def test_spans_exclude_largest_gaps():
    assert compute_covering_spans([0, 9000, 9001, 9010, 20_000], 2, 3) == [
        (-2, 2),
        (8998, 9012),
        (19_998, 20_002),
    ]


def test_once_memoizes_across_threads(spark):
    barrier = threading.Barrier(4)

    class CallCounter:
        calls = 0

        @once
        def result(self):
            self.calls += 1
            return spark.range(3).count()

    counter = CallCounter()

    def get_result():
        barrier.wait()
        return counter.result()

    assert (
        run_concurrently(spark, get_result, get_result, get_result, get_result)
        == [3] * 4
    )
    assert counter.calls == 1
