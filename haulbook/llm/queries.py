"""Queries that run each corpus operator on a full table in a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm import jaccard, packing, pieces, quality_rules, repeats, warc
from haulbook.llm.byte_cnn import fit_byte_cnn
from haulbook.llm.frames import (
    in_fold,
    read_table,
    resolve_tokenizer_path,
    text_or_empty,
)
from haulbook.llm.ftrl import fit_ftrl
from haulbook.llm.language_model import fit_language_model, score_documents
from haulbook.sources.scratch import materialize, new_scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

_LABELS_HELD_OUT, _TEXTS_HELD_OUT = 0, 1


def _read_training_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, folder, "labels").filter(~in_fold(_LABELS_HELD_OUT))
    return read_table(spark, folder, "documents"), labels


def quality_score(spark: SparkSession, folder: str) -> Column:
    """Train on 80% of the folder's labels and return the probability that ``text`` is good."""
    return fit_byte_cnn(*_read_training_tables(spark, folder)).score()


def toxicity_score(spark: SparkSession, folder: str) -> Column:
    """Train on 80% of the folder's labels and return the probability that ``text`` is toxic."""
    return fit_ftrl(*_read_training_tables(spark, folder)).score()


def _predict_labels(
    spark: SparkSession, folder: str, score: Column, threshold: float
) -> DataFrame:
    held_out = in_fold(_LABELS_HELD_OUT).alias("held_out")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", held_out, score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classify document quality with the byte-level CNN and flag held-out rows."""
    return _predict_labels(
        spark, folder, quality_score(spark, folder), QUALITY_THRESHOLD
    )


def toxicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classify document toxicity with the sparse FTRL regression and flag held-out rows."""
    return _predict_labels(
        spark, folder, toxicity_score(spark, folder), TOXICITY_THRESHOLD
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to near-duplicate groups (five-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(_TEXTS_HELD_OUT)
    scores = score_documents(docs, fit_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte windows and hash the remainder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return repeats.find_repeats(docs).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model = pieces.PieceModel(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_table(spark, folder, "documents")
    round_trips = docs.select(
        "doc_id", pieces.round_trip("text", model, add_end=True).alias("trip")
    )
    decimal_ids = F.array_join(F.col("trip.ids").cast("array<string>"), " ")
    return round_trips.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packing.pack_pieces(
        packing.split_into_pieces(docs, tokenizer_path, keep_ids=False)
    )


def weak_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes the weighted quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    metrics = materialize(
        quality_rules.compute_text_metrics(docs).drop("text"), "measures"
    )
    classified = quality_rules.classify_texts(
        metrics, quality_rules.fit_label_model(metrics)
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def warc_round_trip(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC to ``output_dir`` or scratch, then read back and summarize each record."""
    pages = read_table(spark, folder, "pages")
    archives = warc.write_archives(pages, output_dir or new_scratch_path(spark, "warc"))
    return warc.summarize_records(warc.read_archives(archives))
