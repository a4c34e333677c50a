"""Test that each pipeline stage acts on its injected test cases and handles edge-case tables."""

import pytest

import corpus_pipeline
from haulbook.llm.frames import read_table
from haulbook.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_classifiers import insulting


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write labelled training documents plus unlabelled cases for each filter (doc_id >= 1000)."""
    factories = [
        lambda i: generate_text(i, 80),
        lambda i: generate_text(i, 80).replace(" ", "### "),
        insulting,
    ]
    docs = [(i, factories[i % 3](i)) for i in range(450)]
    labels = [(i, int(i % 3 != 1), int(i % 3 == 2)) for i in range(450)]
    original = generate_text(2000, 200)
    passage = generate_text(2001, 60)
    cases = [
        factories[1](1000),
        insulting(1001),
        original,
        original,
        f"{original} more",
    ]
    cases += [
        f"{generate_text(i, 70)}{i} {passage}{i} {generate_text(i + 50, 70)}"
        for i in (1005, 2006)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), docs + list(enumerate(cases, 1000)), labels
    )


def test_each_stage_removes_only_its_target_cases(spark, planted):
    docs_df = source_df = read_table(spark, planted, "documents")
    before = source_texts = dict(docs_df.select("doc_id", "text").collect())
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted), name)
        assert docs_df.dtypes == source_df.dtypes
        after = dict(docs_df.select("doc_id", "text").collect())
        dropped_ids.append(set(before) - set(after))
        before = after
    assert dropped_ids == [
        {*range(1, 450, 3), 1000},
        {*range(2, 450, 3), 1001},
        {1003, 1004},
        set(),
    ]
    assert {doc_id for doc_id in after if after[doc_id] != source_texts[doc_id]} == {
        1005,
        1006,
    }
    assert after[1005] == f"{generate_text(1005, 70)}10051005 {generate_text(1055, 70)}"
    assert docs_df.filter("n_chars <> length(text)").isEmpty()
    packed_rows = corpus_pipeline.pack(spark, docs_df, planted).collect()
    assert {row.doc_id for row in packed_rows} == set(after)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, odd_corpus, stage
):
    docs_df = make_documents_df(spark, make_edge_case_documents()).selectExpr(
        "*", "CAST(NULL AS long) AS n_chars"
    )
    result_df = stage(spark, docs_df, odd_corpus)
    assert stage is corpus_pipeline.pack or result_df.dtypes == docs_df.dtypes
    assert {7, -5} <= {row.doc_id for row in result_df.collect()}


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
