"""Size-bounded samples of labelled texts for training classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.llm.arrays import release_memory
from haulbook.llm.frames import text_or_empty

Fitted = TypeVar("Fitted")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct, untruncated labelled texts within ``max_bytes`` in total.

    The sample is stratified: each label gets half of both limits, so a rare class is well
    represented. Texts are sampled by hash, so the result is independent of partitioning and only
    hashes are shuffled. Null ids and labels other than 0 and 1 are ignored. A text with both labels
    may be sampled once for each.
    """
    label_expr = F.col(label_col).cast("int").alias("label")
    valid_labels = (
        labels.select("doc_id", label_expr).filter("label IN (0, 1)").distinct()
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    text_sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
    deduplicated = (
        skew_join(text_sizes, valid_labels, ["doc_id"])
        .groupBy("draw", "label", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    candidates = deduplicated.persist()
    sampled = []
    for label in (0, 1):
        remaining_bytes = max_bytes // 2
        for row in (
            candidates.filter(F.col("label") == label)
            .orderBy("draw")
            .take(max_rows // 2)
        ):
            if row["size"] <= remaining_bytes:
                remaining_bytes -= row["size"]
                sampled.append((row["draw"], row["doc_id"], label))
    candidates.unpersist()

    columns = np.array(sampled, np.int64).reshape(-1, 3).T
    keys = docs.sparkSession.createDataFrame(
        pa.table([*columns], ["draw", "doc_id", "label"])
    )
    return texts.join(F.broadcast(keys), ["draw", "doc_id"]).drop("doc_id").distinct()


def fit_on_sample(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], Fitted]
) -> Fitted:
    """Call ``fit`` on the texts and labels of a ``labelled_sample``, in a deterministic order.

    ``fit`` runs on an executor, so only its result is collected to the driver. The result is
    pickled and may contain plain values and arrays.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            rows = pa.concat_batches(buffered)
            buffered.clear()
            release_memory()
            fitted = fit(rows["text"], rows["label"].to_numpy().astype(np.float32))
            yield pa.record_batch({"fitted": [pickle.dumps(fitted)]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "label")
    for (fitted,) in sorted_sample.mapInArrow(fit_partition, "fitted binary").collect():
        return pickle.loads(fitted)
    return fit(pa.array([], pa.string()), np.zeros(0, np.float32))
