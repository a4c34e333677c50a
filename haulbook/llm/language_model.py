"""Document-level log-likelihood scoring with a GRU language model.

Each of the most frequent words has a dedicated symbol. Other words map to a suffix bucket and share
its symbol's probability according to their exact corpus counts. Common word counts are shipped to
the tasks; counts for the unbounded long tail stay in a table and are joined.

Training makes one pass over the documents, split into a few stages. In each stage, every partition
trains a copy of the current weights on its share of that stage's documents, and the resulting
weights are averaged (McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.llm import arrays
from haulbook.llm.frames import checkpoint_and_cleanup, text_or_empty
from haulbook.llm.gru import Gru, init_weights
from haulbook.llm.learning import Adam, Weights
from haulbook.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

# End-of-sequence (EOS) token. Words are never empty, so it cannot collide with one.
_EOS_TOKEN = ""
_SMOOTHING = 0.5
_SUFFIX_BYTES = 3
_SLICE_BYTES = 12 << 20
# Sum weights as fixed-point integers so that their mean does not depend on task completion order.
_FIXED_POINT_SCALE = 2.0**48


@dataclass(frozen=True)
class GruSettings:
    """Model dimensions and training hyperparameters.

    Attributes:
        classes: Number of output classes, and of symbols per class. At most 256.
        endings: Number of symbols reserved for suffix buckets.
        common_words: Number of word counts shipped to tasks. Does not affect the result.
        window: Time steps per truncated backpropagation window. The hidden state carries over.
        stages: Relative share of the documents and learning rate for each averaging stage.
    """

    hidden: int = 16
    classes: int = 64
    endings: int = 1021
    common_words: int = 1 << 18
    window: int = 16
    max_lanes: int = 384
    stages: tuple[tuple[int, float], ...] = ((1, 0.02), (3, 0.01), (12, 0.003))
    seed: int = 0


def _tokenize(texts: pa.Array) -> arrays.EncodedWords:
    words = arrays.split_words(pc.ascii_lower(texts.cast(pa.string())))
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    distinct = pa.concat_arrays([words.distinct, pa.array([_EOS_TOKEN])])
    return arrays.EncodedWords(
        distinct, codes, words.offsets + np.arange(len(words.offsets))
    )


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, arrays.EncodedWords]]:
    for batch in batches:
        for rows in arrays.text_slices(batch["text"], _SLICE_BYTES):
            yield batch[rows], _tokenize(batch["text"][rows])


class Vocabulary(NamedTuple):
    """Symbol mapping and training token statistics shipped to tasks.

    Attributes:
        words, counts: Common words and their counts. The first ``own`` have dedicated symbols.
        symbols: Symbol ids of those ``own`` words, followed by those of the suffix buckets.
        masses: Total smoothed word count per symbol, including one unseen word per suffix bucket.
        tokens, types: Total and distinct training token counts.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    symbols: np.ndarray
    masses: np.ndarray
    tokens: int
    types: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and index in ``self.words`` (``len(self.words)`` if absent)."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = arrays.flatten_bytes(words)
        suffixes = np.zeros(len(words), np.int64)
        for i in range(_SUFFIX_BYTES):
            rows = np.flatnonzero(np.diff(offsets) > i)
            suffixes[rows] += data[offsets[rows + 1] - i - 1].astype(np.int64) << 8 * i
        suffix_indices = self.own + suffixes % (len(self.symbols) - self.own)
        return (
            self.symbols[np.where(indices < self.own, indices, suffix_indices)],
            indices,
        )


class LanguageModel(NamedTuple):
    """Trained weights, vocabulary, and a table of every training ``word`` with its count ``n``."""

    weights: Weights
    vocabulary: Vocabulary
    counts: DataFrame


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, tokens in _tokenize_batches(batches):
        yield pa.record_batch({"word": tokens.distinct, "n": np.bincount(tokens.codes)})


def _most_frequent_words(counts: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the EOS token and the most frequent words, with their counts.

    A log-scale histogram of the counts is used to filter out nearly all words first. Otherwise,
    every partition would send its own top words to a single merge task.
    """
    log_bin = F.floor(8 * F.log2("n"))
    is_eos = F.col("word") == _EOS_TOKEN
    min_bin = n_candidates = 0
    for min_bin, n_words in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        n_candidates += n_words
        if n_candidates >= limit:
            break
    ranked = counts.filter(is_eos | (log_bin >= min_bin)).orderBy(
        ~is_eos, F.desc("n"), "word"
    )
    top_words = (
        ranked.limit(limit).toArrow()
        if n_candidates
        else pa.table({"word": [_EOS_TOKEN], "n": [0]})
    )
    return (
        top_words["word"].cast(pa.string()).combine_chunks(),
        top_words["n"].to_numpy(),
    )


def _build_vocabulary(counts: DataFrame, settings: GruSettings) -> Vocabulary:
    n_symbols = settings.classes**2
    words, word_counts = _most_frequent_words(
        counts, max(settings.common_words, n_symbols - settings.endings)
    )
    suffix = F.substring(F.col("word").cast("binary"), -_SUFFIX_BYTES, _SUFFIX_BYTES)
    bucket = (
        F.coalesce(F.conv(F.hex(suffix), 16, 10).cast("long"), F.lit(0))
        % settings.endings
    )
    totals = np.zeros((settings.endings, 2), np.int64)
    for bucket_id, *sums in (
        counts.groupBy(bucket).agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[bucket_id] = sums

    n_dedicated = min(len(words), n_symbols - settings.endings)
    suffix_vocab = Vocabulary(
        words,
        word_counts,
        0,
        np.arange(settings.endings),
        None,
        *totals.sum(0).tolist(),
    )
    word_masses = word_counts[:n_dedicated] + _SMOOTHING
    excluded_masses = np.bincount(
        suffix_vocab.look_up(words[:n_dedicated])[0], word_masses, settings.endings
    )
    suffix_masses = np.maximum(
        totals[:, 0] + _SMOOTHING * totals[:, 1] - excluded_masses, 0
    )
    masses = np.append(word_masses, suffix_masses + _SMOOTHING)
    order = np.argsort(-masses, kind="stable")
    masses = np.pad(masses[order], (0, n_symbols - len(masses)), constant_values=1e-6)
    return suffix_vocab._replace(
        own=n_dedicated, symbols=order.argsort().astype(np.int32), masses=masses
    )


def _train_partition(
    batches: Batches,
    weights: Weights,
    vocabulary: Vocabulary,
    settings: GruSettings,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Train on a partition and yield one row: ``[1, *weights]`` scaled by its share of tokens."""
    network = Gru(
        {name: value.copy() for name, value in weights.items()}, vocabulary.symbols[0]
    )
    optimizer, n_tokens = Adam(network.weights), 0
    for _, tokens in _tokenize_batches(batches):
        symbols = vocabulary.look_up(tokens.distinct)[0][tokens.codes]
        # Keep the batch size close to the number of updates so small inputs still get many updates.
        batch_size = min(
            settings.max_lanes, math.ceil(math.sqrt(len(symbols) / settings.window))
        )
        network.train(symbols, optimizer, rate, settings.window, batch_size)
        n_tokens += len(symbols)
    if n_tokens:
        flat = np.concatenate(
            [[1.0], *(value.ravel() for value in network.weights.values())]
        )
        scaled = np.rint(
            flat * (_FIXED_POINT_SCALE * n_tokens / vocabulary.tokens)
        ).astype(np.int64)
        yield pa.record_batch({"weights": [scaled.tobytes()]})


def _train(texts: DataFrame, vocabulary: Vocabulary, settings: GruSettings) -> Weights:
    masses = vocabulary.masses.reshape(settings.classes, -1)
    weights = init_weights(masses, settings.hidden, settings.seed)
    bounds = arrays.lengths_to_offsets([share for share, _ in settings.stages]).tolist()
    bucket = F.pmod(F.xxhash64("text"), F.lit(bounds[-1]))
    for low, high, (_, rate) in zip(bounds, bounds[1:], settings.stages):
        train = partial(
            _train_partition,
            weights=weights,
            vocabulary=vocabulary,
            settings=settings,
            rate=rate,
        )
        partition_weights = texts.filter(bucket.between(low, high - 1)).mapInArrow(
            train, "weights binary"
        )
        vectors = partition_weights.rdd.map(lambda row: np.frombuffer(row[0], np.int64))
        total = vectors.treeAggregate(np.zeros(1, np.int64), add, add, depth=3)
        if total[0]:
            split_points = np.cumsum([value.size for value in weights.values()])
            means = np.split(
                (total[1:] / total[0]).astype(np.float32), split_points[:-1]
            )
            weights = {
                name: mean.reshape(weights[name].shape)
                for name, mean in zip(weights, means)
            }
    return weights


def fit_language_model(
    docs: DataFrame, settings: GruSettings = GruSettings()
) -> LanguageModel:
    """Count words and train on all full texts, tokenized as ASCII-lowercased words plus EOS.

    A null or empty text contributes only EOS, and duplicate rows are counted each time. With no
    input rows, every token is unknown and the network keeps its initial weights.
    """
    if not settings.endings < settings.classes**2 <= 1 << 16:
        raise ValueError("there must be more symbols than endings, and at most 65,536")
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, n long").groupBy(
        "word"
    )
    counts = checkpoint_and_cleanup(
        docs.sparkSession, "counts", lambda: partial_counts.agg(F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(counts, settings)
    return LanguageModel(_train(texts, vocabulary, settings), vocabulary, counts)


def _score_partition(
    batches: Batches, weights: Weights, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield partial document scores. Counts of ``rare`` words are joined in later."""
    network = Gru(weights, vocabulary.symbols[0])
    is_known = np.append(vocabulary.counts > 0, False).astype(np.int64)
    log_counts = np.append(np.log10(vocabulary.counts + _SMOOTHING), 0)
    for batch, (distinct, codes, offsets) in _tokenize_batches(batches):
        symbols, indices = (values[codes] for values in vocabulary.look_up(distinct))
        log_rates = (
            network.log_probabilities(symbols, offsets)
            - np.log(vocabulary.masses)[symbols]
        )
        rare_idx = np.flatnonzero(indices == len(vocabulary.words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "known": np.add.reduceat(is_known[indices], offsets[:-1]),
                "log_counts": np.add.reduceat(log_counts[indices], offsets[:-1]),
                "log_rates": np.add.reduceat(log_rates, offsets[:-1]) / math.log(10),
                "rare": arrays.lists(
                    distinct.take(codes[rare_idx]), rare_idx.searchsorted(offsets)
                ),
            }
        )


def _compute_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    scored = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_score_partition, weights=model.weights, vocabulary=vocabulary),
        "doc_id long, n_tokens long, known long, log_counts double, log_rates double, "
        "rare array<string>",
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare_counts = skew_join(
        scored.select("row", F.explode("rare").alias("word")), model.counts, ["word"]
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("n") + _SMOOTHING)).alias("rare_logs"),
    )
    n_unknown = F.size("rare") - F.zeroifnull("rare_known")
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_logs")
        + n_unknown * math.log10(_SMOOTHING)
    )
    total_mass = vocabulary.tokens + _SMOOTHING * (vocabulary.types + 1)
    return scored.join(rare_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (log_counts + F.col("log_rates")).alias("score"),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's log10 probability, carrying the hidden state through its full text.

    A null or empty text is scored as a single EOS token. Ids may be null or duplicated, and other
    columns are ignored.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (unigram baseline with add-0.5 smoothing), and the model's ``score``.
    """
    return checkpoint_and_cleanup(
        docs.sparkSession, "scores", partial(_compute_scores, docs, model)
    )
