"""Test document splitting against the tokenizers library and packing against naive best fit."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulbook.llm.frames import resolve_tokenizer_path
from haulbook.llm.packing import OpenSequences, split_into_pieces, pack_pieces
from haulbook.llm.queries import best_fit_packing
from haulbook.llm.token_ids import TokenEncoder
from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_documents,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def naive_best_fit(lengths, capacity) -> list[int]:
    """Return each piece's best-fit offset, using a linear scan of all sequences."""
    sequence_sizes, offsets = [], []
    for length in lengths:
        offsets.append(
            max(
                (size for size in sequence_sizes if size + length <= capacity),
                default=0,
            )
        )
        if offsets[-1]:
            sequence_sizes.remove(offsets[-1])
        sequence_sizes.append(offsets[-1] + length)
    return offsets


def count_gapless_sequences(rows, capacity) -> int:
    sequence_sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_sizes[row.sequence_id]
        sequence_sizes[row.sequence_id] += row.length
    assert all(size <= capacity for size in sequence_sizes.values())
    return len(sequence_sizes)


def test_query_splits_and_packs_every_document(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in read_documents(corpus):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected[doc_id, piece_idx, start, len(piece), crc32(piece)] += 1
    rows = best_fit_packing(spark, corpus).collect()
    assert Counter(row[:5] for row in rows) == expected
    lengths_desc = sorted((row.length for row in rows), reverse=True)
    assert count_gapless_sequences(rows, 2048) == naive_best_fit(
        lengths_desc, 2048
    ).count(0)


@given(
    st.integers(1, 70).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_tree_placement_matches_naive_best_fit(case):
    capacity, lengths = case
    sequences = OpenSequences(capacity)
    assert [sequences.place(length)[1] for length in lengths] == naive_best_fit(
        lengths, capacity
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        OpenSequences(10).place(length)


def test_sharded_packing_is_near_optimal_and_deterministic(spark):
    lengths = [
        min(100, 1 + int(random.Random(i).expovariate(1 / 25))) for i in range(4000)
    ]
    rows = [
        (i % 900, 0, length, "theirs", "theirs") for i, length in enumerate(lengths)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, row string, shard string"
    )
    packed_df = pack_pieces(pieces_df, capacity=100, shard_rows=500)
    assert count_rows(packed_df, *pieces_df.columns) == Counter(rows) and count_rows(
        packed_df
    ) == count_rows(packed_df)
    assert count_gapless_sequences(packed_df.collect(), 100) <= sum(lengths) / 100 + 8


def test_packing_preserves_token_ids(spark):
    text = generate_text(1, 60)
    ids = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE)).encode(text).ids
    pieces_df = split_into_pieces(
        make_documents_df(spark, [(1, text)]),
        resolve_tokenizer_path(TOKENIZER_FILE),
        capacity=len(ids),
        end_id=9,
    )
    packed_rows = pack_pieces(pieces_df, len(ids)).orderBy("piece").collect()
    assert [row.ids for row in packed_rows] == [ids, [9]]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = [
        text
        for _, text in make_edge_case_documents()
        if text is not None and len(text) < 5000
    ]
    for texts in (
        edge_cases,
        [""],
        [generate_text(3, 500), "it's <|endoftext|>x ́a İ"],
        edge_cases,
    ):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(t).ids for t in texts
        ]
