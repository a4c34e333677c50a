"""Bloom filter for pruning non-matching rows before a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.sources.scratch import materialize

_WORDS = 1 << 19

# Each key sets three bits in one 64-bit word, each selected by six bits of the key's hash.
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_sieved, {shift}) & 63))" for shift in (40, 46, 52)
]


class BloomFilter:
    """A Bloom filter built from a DataFrame of keys. Nulls are treated as ordinary values.

    The filter is a table of at most ``_WORDS`` words, so it can be broadcast regardless of key
    count. It has no false negatives. The false positive rate is about 1% for two million keys and
    20% for ten million, which affects performance but not correctness.
    """

    def __init__(self, keys: DataFrame) -> None:
        hashes = keys.select(F.xxhash64("*").alias("_sieved"))
        by_word = hashes.groupBy(F.pmod("_sieved", F.lit(_WORDS)).alias("_sieve_word"))
        bits = F.bit_or(F.expr(" | ".join(_BIT_MASK_EXPRS))).alias("_sieve_bits")
        self._words = materialize(by_word.agg(bits), "sieve")

    def split(self, df: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        ``key`` must match the filter's key columns in order and type. Each output rescans ``df``.
        """
        hashed = df.withColumn("_sieved", F.xxhash64(*key))
        join_condition = F.pmod("_sieved", F.lit(_WORDS)) == F.col("_sieve_word")
        joined = hashed.join(F.broadcast(self._words), join_condition, "left")
        # ``forall`` breaks whole-stage codegen, so later steps cannot make it too large to compile.
        might_contain = F.forall(
            F.array(*map(F.expr, _BIT_MASK_EXPRS)),
            lambda mask: F.coalesce("_sieve_bits", F.lit(0)).bitwiseAND(mask) != 0,
        )
        temp_cols = ("_sieved", "_sieve_word", "_sieve_bits")
        return joined.filter(might_contain).drop(*temp_cols), joined.filter(
            ~might_contain
        ).drop(*temp_cols)

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        how: str,
        nulls_match: bool = False,
    ) -> DataFrame:
        """Run an inner, left, semi or anti ``skew_join``. The filter must cover all ``other`` keys."""
        keeps_unmatched = {"inner": False, "semi": False, "left": True, "anti": True}[
            how
        ]
        candidates, unmatched = self.split(df, *on)
        joined = skew_join(candidates, other, on, how, nulls_match=nulls_match)
        if not keeps_unmatched:
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)
