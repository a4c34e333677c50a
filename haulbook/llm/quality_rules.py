"""Weakly supervised quality filtering using only built-in Spark functions.

Each rule checks a text's metrics and votes good or bad, or abstains. No labels are needed:
expectation-maximisation uses the agreement between rules to estimate how each votes on good and
bad texts (Dawid and Skene, 1979). Texts are then classified by their posterior probability of being
good, so a single unreliable rule cannot reject a text as it would if every rule had to pass.

Metrics are row-level expressions, so no text is shuffled. The model is fitted on all rows,
aggregated into counts of at most 3^rules vote patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.frames import evaluate_once, unique_column_name, text_or_empty

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 10

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL conditions on the metrics. It abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column: ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "lettered_words",
        "n_unlettered > 0.2 * n_words",
        "n_unlettered < 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
)


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda trigram, i: (
                trigram["words"] == F.get(sorted_trigrams, i - 1)["words"]
            )
            | (trigram["words"] == F.get(sorted_trigrams, i + 1)["words"]),
        )
        positions = F.transform(repeated["at"], lambda i: F.array(i, i + 1, i + 2))
        return F.size(F.array_distinct(F.flatten(positions)))

    return F.when(
        F.size(words) > 3, evaluate_once(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the whole-text metrics used by the rules. All are 0 for a null or empty text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, of which
    ``n_letters`` are letters or marks, ``n_capitals`` are uppercase and ``n_symbols`` are one of
    ``#*$%&|<>``. ``n_unlettered`` counts words with no letters. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words in a
    trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    lines_col = unique_column_name(docs, "lines")
    temp_columns = {
        words_col: F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE}]+"), 0),
        lines_col: F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ),
    }
    non_alpha_word_pattern = (
        rf"(?:^|[{_WHITESPACE}])[^{_WHITESPACE}\p{{L}}]++(?![^{_WHITESPACE}])"
    )
    metrics = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": _count_characters(text, _SYMBOLS),
        "n_letters": _count_characters(text, r"\p{L}\p{M}"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_unlettered": F.regexp_count(text, F.lit(non_alpha_word_pattern)),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(F.col(words_col)),
    }
    metric_columns = {name: metric.cast("bigint") for name, metric in metrics.items()}
    return (
        docs.withColumns(temp_columns)
        .withColumns(metric_columns)
        .drop(words_col, lines_col)
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's vote probabilities, conditional on a good or bad text."""

    rules: Sequence[Rule]
    share_good: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def _evidence(self) -> list[dict[int, float]]:
        return [
            {vote: math.log(good_probs[vote] / bad_probs[vote]) for vote in good_probs}
            for good_probs, bad_probs in zip(self.on_good, self.on_bad)
        ]

    def _prior(self) -> float:
        return math.log(self.share_good / (1 - self.share_good))

    def posteriors(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        """Return the posterior probability that a text is good for each vote pattern."""
        log_ratios = self._evidence()
        log_odds = (
            self._prior() + sum(map(dict.get, log_ratios, votes)) for votes in patterns
        )
        return [1 / (1 + math.exp(-value)) for value in log_odds]

    def probability(self) -> Column:
        """Return the posterior probability of good text as an expression on the metric columns."""
        log_odds = F.lit(self._prior())
        for rule, weights in zip(self.rules, self._evidence()):
            log_odds += F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                rule.vote() - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        accuracy_by_rule = {}
        for rule, good_probs, bad_probs in zip(self.rules, self.on_good, self.on_bad):
            p_correct = (
                self.share_good * good_probs[GOOD]
                + (1 - self.share_good) * bad_probs[BAD]
            )
            p_error = (
                self.share_good * good_probs[BAD]
                + (1 - self.share_good) * bad_probs[GOOD]
            )
            accuracy_by_rule[rule.name] = p_correct / (p_correct + p_error)
        return accuracy_by_rule


# Pseudo-counts of votes on good and bad texts. They assume rules are right more often than wrong,
# which makes the classes identifiable and stabilizes the fit on a tiny or single-class corpus.
_PRIOR_ON_GOOD = {BAD: 0.1, ABSTAIN: 2.0, GOOD: 3.9}
_PRIOR_ON_BAD = {BAD: 2.0, ABSTAIN: 2.0, GOOD: 2.0}


def _estimate_vote_probabilities(
    votes: Sequence[int], counts: Sequence[float], prior: Mapping[int, float]
) -> dict[int, float]:
    totals = dict(prior)
    for vote, count in zip(votes, counts):
        totals[vote] += count
    return {vote: total / sum(totals.values()) for vote, total in totals.items()}


def fit_label_model(
    metrics: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the label model to the votes on all rows, or to the prior alone if the input is empty.

    EM starts from all-rules-must-pass labels and iterates until every posterior changes by less
    than ``tolerance``. Texts with no ``BAD`` vote stay fixed in the good class, so that the classes
    do not drift towards a difference unrelated to quality, such as language.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    pattern_counts = sorted(metrics.groupBy(votes).count().collect())
    patterns = [row[0] for row in pattern_counts]
    counts = [row[1] for row in pattern_counts]
    votes_by_rule = [[pattern[i] for pattern in patterns] for i in range(len(rules))]
    soft_labels = [float(BAD not in pattern) for pattern in patterns]
    while True:
        good_counts = [count * label for count, label in zip(counts, soft_labels)]
        bad_counts = [
            count - good_count for count, good_count in zip(counts, good_counts)
        ]
        model = LabelModel(
            rules,
            (sum(good_counts) + 1) / (sum(counts) + 2),
            [
                _estimate_vote_probabilities(rule_votes, good_counts, _PRIOR_ON_GOOD)
                for rule_votes in votes_by_rule
            ],
            [
                _estimate_vote_probabilities(rule_votes, bad_counts, _PRIOR_ON_BAD)
                for rule_votes in votes_by_rule
            ],
        )
        posteriors = zip(patterns, model.posteriors(patterns))
        prev_labels, soft_labels = soft_labels, [
            p if BAD in pattern else 1.0 for pattern, p in posteriors
        ]
        if all(
            abs(new - old) < tolerance for new, old in zip(soft_labels, prev_labels)
        ):
            return model


def classify_texts(
    metrics: DataFrame,
    model: LabelModel,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Add the posterior as ``quality``, and a ``kept`` flag for texts that reach ``threshold``.

    Texts that are too short (including null and empty ones) or too repetitive are flagged as
    ``base_failed`` and never kept. Identical texts get identical results regardless of their ids.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    scored = metrics.withColumns(
        {"base_failed": base_failed, "quality": model.probability()}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )
