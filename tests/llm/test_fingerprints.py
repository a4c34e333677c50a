"""Test that parsing is locally consistent and fingerprint similarity tracks phrase overlap."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm.fingerprints import (
    fingerprint,
    fingerprint_texts,
    fingerprint_similarity,
    parse,
)
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text

TEXTS = st.lists(st.text() | st.text("ab", max_size=300), min_size=1)


def phrase_names(text: str, min_bytes: int = 10) -> set:
    levels = parse(pa.array([text]))
    return {
        name
        for level in levels
        for name in level.names[level.lengths >= min_bytes].tolist()
    }


@given(TEXTS)
def test_phrase_lengths_sum_to_text_length_at_every_level(texts):
    for level in parse(pa.array(texts)):
        for text_idx in set(level.owners):
            assert level.lengths[level.owners == text_idx].sum() == len(
                texts[text_idx].encode()
            )


@given(TEXTS)
def test_fingerprint_depends_only_on_text(texts):
    batched = fingerprint_texts(pa.array(texts)).to_pylist()
    assert batched == [fingerprint_texts(pa.array([text]))[0].as_py() for text in texts]
    assert len(set(batched)) == len(set(texts))


@pytest.mark.parametrize("offset", [1, 2, 3, 7, 64, 1001])
def test_substring_parse_is_locally_consistent_at_any_offset(offset):
    passage = generate_text(1, 3000)
    document = generate_text(2, 400)[:offset] + passage + generate_text(3, 50)
    for passage_level, doc_level in zip(
        parse(pa.array([passage])), parse(pa.array([document]))
    ):
        assert (
            Counter(passage_level.names.tolist()) - Counter(doc_level.names.tolist())
        ).total() <= 8


def test_similarity_approximates_phrase_jaccard(spark):
    text = generate_text(1, 3000)
    unrelated = "".join(reversed(generate_text(2, 3000)))
    variants = [text[:pos] + unrelated[pos:] for pos in (0, 5000, 10_000, 15_000)]
    variants += [text[9000:] + text[:9000], f"{text}!", text]
    pairs_df = spark.createDataFrame(
        [(text, variant) for variant in variants], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    actual = [
        row[0]
        for row in fingerprints_df.select(fingerprint_similarity("a", "b")).collect()
    ]
    base_phrases = phrase_names(text)
    expected = [
        len(base_phrases & phrases) / len(base_phrases | phrases)
        for phrases in map(phrase_names, variants)
    ]
    assert actual == pytest.approx(expected, abs=0.12)
    assert actual[0] < 0.05 and actual[-3] > 0.9 and actual[-1] == 1


def test_fingerprint_handles_edge_cases_and_treats_null_as_empty(spark):
    fingerprints_df = make_documents_df(spark, make_edge_case_documents()).withColumn(
        "print", fingerprint("text")
    )
    rows = fingerprints_df.select(
        "text", "print", fingerprint_similarity("print", "print").alias("same")
    ).collect()
    texts = {row.text or "" for row in rows}
    assert (
        len(texts)
        == len({row.print for row in rows})
        == len({(r.text or "", r.print) for r in rows})
    )
    assert {row.same for row in rows} == {1} and len(rows) == len(
        make_edge_case_documents()
    )
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
