"""Encode texts as token ids using a ``tokenizers`` JSON file and a per-worker word cache."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from haulbook.llm import arrays

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 64 << 20


class TokenEncoder:
    """Encodes full texts, matching the tokenizer's output with ``add_special_tokens=False``.

    Word-level encoding is exact only if the tokenizer discards whitespace and no token spans it.
    Other tokenizers fall back to encoding each text in a single library call.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        has_multiword_tokens = any(
            len(token["content"].split()) != 1 for token in spec["added_tokens"]
        )
        probe = " one \t two,\n\n(three)\r\n4 5 "
        per_word_ids = [token for word in probe.split() for token in self._ids(word)]
        has_word_suffix = bool(spec["model"].get("end_of_word_suffix"))
        self._by_word = (
            has_word_suffix
            and not has_multiword_tokens
            and self._ids(probe) == per_word_ids
        )
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), _TOKEN_IDS_TYPE)
        words = arrays.split_words(texts.cast(pa.string()))
        return arrays.concat_lists(
            self._look_up(words.distinct).take(words.codes), words.offsets
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        encoded = [
            self._encode_words(
                cache_misses[start : start + _WORDS_PER_CALL].to_pylist()
            )
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return arrays.lists(
            np.array(encoding.ids, np.int32), arrays.lengths_to_offsets(lengths)
        )
