"""Fuzzy-match words to known spellings within edit distance 2, avoiding an all-pairs comparison.

Candidate pairs are generated by joining on a blocking key, or *signature*, and then verified with
Levenshtein distance. A group with few known words is a single block. In a large group, a signature
is a word with one or two wildcards, each matching zero or one character. Words with the same
signature are guaranteed to be within the maximum distance, so only the lexicographically smallest
words per signature are needed, regardless of block size or word length.

The first edit between two words can always be placed right after their common prefix, and the last
right before their common suffix. Wildcards are therefore only placed at branch points, where some
words in the group diverge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

_BRUTE_FORCE_MAX_WORDS = 64

# Number of preceding characters used to detect a branch point, which keeps the cost linear in word
# length. A shorter context would add false positives, but never false negatives.
_CONTEXT_LENGTH = 64


def find_nearest_spelling(
    words_df: DataFrame,
    known_df: DataFrame,
    group_col: str,
    word_col: str,
    brute_force_max_words: int = _BRUTE_FORCE_MAX_WORDS,
) -> DataFrame:
    """Add the ``nearest`` known word in the same group and its edit ``distance``, or nulls if none.

    Exact matches are excluded, and ties go to the lexicographically smallest word. Both inputs must
    be unique on ``group_col`` and ``word_col``.
    """
    words_df = materialize(words_df, "words")
    known_df = materialize(
        known_df.select(group_col, F.col(word_col).alias("nearest")), "known-words"
    )
    large_groups_df = (
        known_df.groupBy(group_col)
        .count()
        .filter(F.col("count") > brute_force_max_words)
        .select(group_col)
    )

    query_df = words_df.select(group_col, word_col)
    pairs_df = skew_join(
        query_df, skew_join(known_df, large_groups_df, [group_col], "anti"), [group_col]
    )
    if not large_groups_df.isEmpty():
        large_group_inputs = [
            skew_join(df, large_groups_df, [group_col], "semi")
            for df in (query_df, known_df)
        ]
        pairs_df = pairs_df.unionByName(
            find_wildcard_candidates(*large_group_inputs, group_col, word_col)
        )

    distance = F.levenshtein(word_col, "nearest", MAX_EDIT_DISTANCE).alias("distance")
    matches_df = pairs_df.select("*", distance).filter(F.col("distance") > 0)
    best_df = matches_df.groupBy(group_col, word_col).agg(
        F.min(F.struct("distance", "nearest")).alias("best")
    )
    return words_df.join(
        best_df.select(group_col, word_col, "best.*"), [group_col, word_col], "left"
    )


def _shuffle_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join: Spark underestimates the exploded rows and could broadcast them."""
    return skew_join(left_df, right_df.hint("merge"), join_keys, how)


def _find_branch_points(texts_df: DataFrame, group_col: str) -> DataFrame:
    """Add the prefix (``stems``) and suffix (``endings``) lengths where query and known words diverge."""
    directions = F.posexplode(F.array("text", F.reverse("text"))).alias(
        "backwards", "read"
    )
    position = F.col("at")
    context = F.xxhash64(
        "backwards", position, F.right(F.left("read", position), F.lit(_CONTEXT_LENGTH))
    )
    positions_df = (
        texts_df.select("*", directions)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .withColumns({"context": context, "next": F.substring("read", position + 1, 1)})
        .drop("text", "read")
    )
    is_branch_point = (F.min("next") != F.max("next")) & (
        F.min("asked") != F.max("asked")
    )
    branch_points_df = (
        positions_df.groupBy(group_col, "context")
        .agg(is_branch_point.alias("fork"))
        .filter("fork")
    )
    prefix_lengths, suffix_lengths = (
        F.collect_set(F.when(F.col("backwards") == direction, position))
        for direction in (0, 1)
    )
    by_text = _shuffle_join(
        positions_df, branch_points_df, [group_col, "context"], "semi"
    ).groupBy(group_col, "digest")
    return texts_df.join(
        by_text.agg(prefix_lengths.alias("stems"), suffix_lengths.alias("endings")),
        [group_col, "digest"],
    )


def _with_wildcard_signatures(branch_points_df: DataFrame) -> DataFrame:
    """Explode to one row per ``signature``: a word's substrings around one or two wildcards."""
    prefix = F.left("text", "at")
    remainders = F.array(
        *[F.substr("text", F.col("at") + 1 + skipped) for skipped in (0, 1)]
    )
    # A cut locates the second wildcard: even is between characters, odd consumes one, -1 is none.
    # If the words differ only by insertions, the second wildcard immediately follows the first.
    suffix_cuts = F.transform(
        "endings", lambda suffix_length: 2 * (F.length("rest") - suffix_length)
    )
    cuts = F.concat(
        F.lit([-1, 0, 1]), suffix_cuts, F.transform(suffix_cuts, lambda c: c - 1)
    )
    cut = F.col("cut")
    middle = F.left("rest", F.shiftright(cut, 1))
    suffix = F.substr("rest", F.shiftright(cut + 1, 1) + 1)
    signature = F.when(cut < 0, F.array(prefix, "rest")).otherwise(
        F.array(prefix, middle, suffix)
    )
    return (
        branch_points_df.withColumn("at", F.explode("stems"))
        .withColumn("rest", F.explode(F.array_distinct(remainders)))
        .withColumn("cut", F.explode(F.array_distinct(cuts)))
        .filter(cut.between(-1, 2 * F.length("rest")))
        .withColumn("signature", signature)
    )


def find_wildcard_candidates(
    query_df: DataFrame, known_df: DataFrame, group_col: str, word_col: str
) -> DataFrame:
    """Pair each query word with a few ``nearest`` candidates per signature, including its best match."""
    texts_df = query_df.select(
        group_col, F.col(word_col).alias("text"), F.lit(True).alias("asked")
    )
    texts_df = texts_df.union(known_df.select(group_col, "nearest", F.lit(False)))
    texts_df = texts_df.withColumn("digest", F.xxhash64("text")).repartition(
        group_col, "digest"
    )
    signatures_df = _with_wildcard_signatures(
        materialize(_find_branch_points(texts_df, group_col), "forks")
    )

    # Keep two words per signature, because the first may be the query word itself.
    rank = F.dense_rank().over(
        Window.partitionBy(group_col, "signature").orderBy("text")
    )
    top_known_df = (
        signatures_df.filter(~F.col("asked"))
        .withColumn("place", rank)
        .filter(F.col("place") <= 2)
    )
    candidates_df = top_known_df.select(
        group_col, "signature", F.col("text").alias("nearest")
    )
    pairs_df = _shuffle_join(
        signatures_df.filter("asked"), candidates_df, [group_col, "signature"]
    )
    return pairs_df.select(group_col, F.col("text").alias(word_col), "nearest")
