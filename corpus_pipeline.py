"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the output of the previous one. The classifiers are trained on the original
labelled documents in the input directory, because the labels apply to the unmodified text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.frames import (
    checkpoint_and_cleanup,
    read_table,
    resolve_tokenizer_path,
)
from haulbook.llm.jaccard import drop_near_duplicates
from haulbook.llm.packing import split_into_pieces, pack_pieces
from haulbook.llm.repeats import remove_repeats


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Null text is scored as empty."""
    return docs.filter(
        queries.quality_score(spark, sf_dir) >= queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold. Null text is scored as empty."""
    return docs.filter(
        queries.toxicity_score(spark, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text covered by a repeated 200-byte window, and drop documents this leaves empty."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences. Empty text yields just its end token."""
    return pack_pieces(
        split_into_pieces(
            docs, resolve_tokenizer_path("word_bpe_49k.json"), keep_ids=False
        )
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_and_cleanup(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
