"""Small test corpora and helpers. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key bytes repeats words lines row shard node score label draw length offset place payload "
    "content word n_shingles quality _other_key"
).split()

_SYLLABLES = "ka lo mi ren tu sha vé or ün bel dra po is qua ne ft".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text of synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + s for s in separators
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank, very long and unusual texts with null, negative and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (4, "one"),
        (5, "ONE\n"),
        (6, "Été ÉTÉ été   a b \x1c \x85 😀𒀀 中文 ▁x \x00 <s> <|endoftext|> é ΟΔΟΣ"),
        (7, generate_text(7, 40_000)),
        (8, "a" * 70_000),
        (9, "la " * 30_000),
        (10, generate_text(10, 80)),
        (10, generate_text(10, 80)),
        (11, generate_text(11, 70)),
        (11, generate_text(12, 60)),
        (None, generate_text(13, 90)),
        (None, generate_text(11, 70)),
        (None, None),
        (-5, generate_text(14, 55)),
        (2**62, "x y\n\nx y\n \n \nx y \nx y"),
    ]


def _table(rows: Sequence[Document]) -> pa.Table:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame with up to three partitions, adding CONFLICTING_COLUMNS if `clashing`."""
    docs_df = spark.createDataFrame(_table(rows)).coalesce(3)
    return docs_df.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS if clashing}
    )


def write_corpus(
    corpus_dir: Path, rows: Sequence[Document], labels: Iterable[tuple] = ()
) -> str:
    """Write documents, pages and (doc_id, quality, toxic) labels as Parquet; return the directory."""
    docs = _table(rows)
    nulls = pa.nulls(len(rows), pa.string())
    char_counts = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    tables = {
        "documents": pa.table(
            [*docs.columns, nulls, nulls, char_counts],
            [
                *docs.column_names,
                "lang",
                "source",
                "n_chars",
            ],
        ),
        "pages": pa.table(
            {"page_id": docs["doc_id"], "url": nulls, "html": docs["text"]}
        ),
        "labels": pa.Table.from_pylist(
            [dict(zip(label_schema.names, r)) for r in labels], label_schema
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_documents(corpus_dir: str) -> list[Document]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over `columns` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
