"""Encodes texts as token ids, for tokenizers that drop whitespace and therefore encode each word independently."""

import re
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sigmatide.llm.support.arrays import lengths_to_offsets
from sigmatide.llm.support.frames import cache_per_worker
from sigmatide.llm.support.memo import ExpansionCache
from sigmatide.llm.support.texts import concat_text_bytes, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without added special tokens, caching them per distinct word."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): "".join(self._pre_tokens(letter)) for letter in _LATIN_LETTERS
        }
        expected = [_LATIN_LETTERS.translate(self._spelling), _PUNCTUATION] * 2
        if (
            self._pre_tokens(
                string.whitespace.join([_LATIN_LETTERS + _PUNCTUATION] * 2)
            )
            != expected
        ):
            raise ValueError(
                "The tokenizer must drop white space and split letters from punctuation"
            )
        self._punctuation_ids = lru_cache(1 << 12)(self._merge)
        self._memo = ExpansionCache(self._word_ids, TOKEN_ID_DTYPE)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the per-text offsets."""
        ids, offsets = self._memo(split_words(*concat_text_bytes(texts)))
        return np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(
            np.diff(offsets) + 1
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _merge(self, pre_token: str) -> list[int]:
        return [token.id for token in self._model.tokenize(pre_token)]

    def _word_ids(self, word: str) -> list[int]:
        # Fast path: normalization and pre-tokenization cost more than merging, and are predictable for plain words.
        if match := _PLAIN_WORD.fullmatch(word):
            return self._merge(
                match[1].translate(self._spelling)
            ) + self._punctuation_ids(match[2])
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def make_encoder_provider(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], WordEncoder]:
    """Return a function that tasks call to get their worker's cached encoder. Only the driver needs the file."""
    return cache_per_worker(
        spark, WordEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
