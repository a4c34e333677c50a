"""Test encoding and decoding against the sentencepiece library."""

from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from haulbook.llm import pieces
from haulbook.llm.frames import resolve_tokenizer_path
from haulbook.llm.queries import sentencepiece_round_trip
from tests.llm.corpora import count_rows, generate_text, read_documents

TOKENIZER_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    " ",
    "  ",
    "a",
    "the",
    "in",
    "▁",
    "\n",
    "\r",
    ";",
    "é",
    "😀",
    "𒀀",
    "\x00",
    "<s>",
    "1",
]


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(TOKENIZER_FILE))


def test_query_matches_sentencepiece(spark, corpus, library):
    expected = Counter()
    for doc_id, text in read_documents(corpus):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        expected[
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in hash_inputs),
        ] += 1
    assert count_rows(sentencepiece_round_trip(spark, corpus)) == expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts), add_begin=True, add_end=True)
    assert ids.to_pylist() == library.encode(texts, add_bos=True, add_eos=True)


def test_tied_ranks_and_very_long_words_merge_leftmost_first(model, library):
    texts = [" " * n + "x" for n in range(70)] + [
        " " * 3000,
        "ab" * 900,
        "".join(generate_text(1, 900).split()),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.sampled_from([28705, 229, 153, 132])),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_on_control_ids_and_invalid_utf8(
    model, library, rows
):
    decoded = model.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in rows]


def test_null_ids_decode_to_empty_string_and_invalid_bytes_are_replaced(spark, model):
    df = spark.sql(
        "SELECT CAST(NULL AS array<int>) AS ids, CAST(X'61FF' AS string) AS text"
    )
    round_trip = pieces.decode(pieces.encode("text", model), model)
    assert tuple(df.select(pieces.decode("ids", model), round_trip).first()) == (
        "",
        "a�",
    )


def test_rejects_out_of_range_ids_and_non_bpe_models(model, tmp_path):
    with pytest.raises(ValueError, match="ids must be"):
        model.decode(pa.array([[32_000]]))
    # Append a second, synthetic trainer spec that sets the model type to unigram.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(
        Path(resolve_tokenizer_path(TOKENIZER_FILE)).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="BPE"):
        pieces.PieceModel(str(unigram_path))
