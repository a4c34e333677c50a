"""Test repeated passage detection against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm.queries import repeated_passages
from haulbook.llm.repeats import find_repeats, remove_repeats
from haulbook.llm.suffix_sort import find_repeated_suffixes
from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    generate_text,
    read_documents,
)


def brute_force_repeated_spans(rows, window) -> list[list[tuple[int, int]]]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    spans = []
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans


def assert_matches_brute_force(spark, rows, window, **options):
    actual = (
        find_repeats(make_documents_df(spark, rows), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        list(map(tuple, row.repeats)) for row in actual
    ] == brute_force_repeated_spans(rows, window)
    assert {row.key for row in actual} == {"theirs"}


def test_query_matches_brute_force(spark, corpus):
    rows, expected = read_documents(corpus), Counter()
    for (doc_id, text), spans in zip(rows, brute_force_repeated_spans(rows, 200)):
        data = (text or "").encode()
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        deduplicated = b"".join(
            data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        digest = sha256(deduplicated).hexdigest()
        expected[
            doc_id, len(data), len(data) - len(deduplicated), len(spans), digest
        ] += 1
    assert count_rows(repeated_passages(spark, corpus)) == expected


@pytest.mark.parametrize("window", [3, 13, 16])
def test_random_repeats_in_small_alphabet_match_brute_force(spark, window):
    rng = random.Random(window)
    alphabet = "abcdefghijklmnopqrstuvwxyzé" if window == 3 else "ab"
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(200)))) for i in range(80)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_ignores_repeats_shorter_than_window_or_spanning_document_boundaries(spark):
    first, second = (
        generate_text(n, 120).encode("ascii", "ignore").decode() for n in (1, 2)
    )
    texts = [
        f"<{first[:199]}>",
        f"({first[:199]})",
        f"<{second[:200]}>",
        f"({second[:200]})",
    ]
    texts += [second[210:330], second[330:450], second[210:450]]
    rows = list(enumerate(texts))
    assert brute_force_repeated_spans(rows, 200) == [
        [],
        [],
        [(1, 201)],
        [(1, 201)],
        [],
        [],
        [],
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_repartitioning_skewed_buckets_preserves_results(spark):
    passage = generate_text(10**6, 60)
    rows = [
        (i, generate_text(i, 40) + passage[: 120 + 2 * i] + generate_text(500 + i, 40))
        for i in range(90)
    ]
    rows += [(100 + i, f"{i}{'a' * (190 + i)}{i}") for i in range(40)]
    assert_matches_brute_force(spark, rows, 200, bucket_windows=20)


def test_removal_leaves_valid_utf8_and_drops_only_emptied_documents(spark):
    shared = generate_text(1, 60)
    duplicate = generate_text(2, 60)
    # The characters before the passage share their last UTF-8 byte; those after it, their first.
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"cĩ{shared}èd"),
        (3, duplicate),
        (3, duplicate),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, "")]
    assert count_rows(deduplicated_df, "doc_id", "text", "repeats") == Counter(
        (*row, "theirs") for row in expected
    )


@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\x00", b"abababababab"]), min_size=25),
    st.integers(1, 25),
)
def test_radix_sort_returns_exactly_the_repeated_suffixes_in_order(parts, depth):
    data = b"".join(parts)
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    suffixes = np.arange(len(windows))
    actual = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), suffixes, 0 * suffixes, depth
    )
    assert [windows[i] for i in actual] == sorted(
        w for w in windows if windows.count(w) > 1
    )
    assert len(set(actual)) == len(actual)
