"""Test text metrics against plain Python and the label model against votes of known accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from haulbook.llm.frames import read_table
from haulbook.llm.quality_rules import (
    Rule,
    fit_label_model,
    classify_texts,
    compute_text_metrics,
)
from haulbook.llm.queries import weak_quality_rules
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_documents,
    split_words,
)


def compute_base_metrics(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference(spark, corpus):
    rows = weak_quality_rules(spark, corpus).collect()
    expected = Counter(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in read_documents(corpus)
    )
    assert Counter(row[:7] for row in rows) == expected
    assert all(row.kept == (not row.base_failed and row.quality >= 0.5) for row in rows)


def test_predictions_agree_with_unseen_labels(spark, larger_sample):
    labels_df = read_table(spark, larger_sample, "labels").withColumnRenamed(
        "quality", "label"
    )
    predictions_df = (
        weak_quality_rules(spark, larger_sample)
        .join(labels_df, "doc_id")
        .where("NOT base_failed")
    )
    confusion_matrix = Counter(
        (row.label, row.kept) for row in predictions_df.collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = random.Random(0)
    accuracies = {"a": 0.97, "b": 0.95, "c": 0.9, "d": 0.6}
    rules = [Rule(name, f"NOT {name}", name) for name in accuracies]
    rows = [
        [
            None if rng.random() < 0.1 else label == (rng.random() < p)
            for p in accuracies.values()
        ]
        for label in (rng.random() < 0.7 for _ in range(6000))
    ]
    model = fit_label_model(spark.createDataFrame(rows, list(accuracies)), rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.025)
    patterns = [(1, 1, 1, -1), (-1, -1, 0, 1)]
    votes = [
        [{1: True, 0: None, -1: False}[vote] for vote in pattern]
        for pattern in patterns
    ]
    actual = (
        spark.createDataFrame(votes, list(accuracies))
        .select(model.probability())
        .collect()
    )
    assert np.ravel(actual) == pytest.approx(model.posteriors(patterns))
    assert actual[0][0] > 0.99 and actual[1][0] < 0.05


def test_base_thresholds_are_inclusive_and_extra_columns_are_preserved(spark):
    def make_text(n_words: int, n_repeated: int) -> str:
        return " ".join(
            ["again"] * n_repeated + [f"word{i}" for i in range(n_words - n_repeated)]
        )

    metrics_df = compute_text_metrics(
        make_documents_df(
            spark,
            [(1, make_text(49, 0)), (2, make_text(50, 25)), (3, make_text(50, 26))],
        )
    )
    rows = (
        classify_texts(metrics_df, fit_label_model(metrics_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in rows] == [True, False, True]
    assert {(row.words, row.lines) for row in rows} == {("theirs", "theirs")}


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    compute_text_metrics(make_documents_df(spark, make_edge_case_documents())).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Pandas", "InArrow"))
