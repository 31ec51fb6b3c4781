"""Exact token counts for byte-level BPE, with a fast path for pre-tokens that encode to a single token."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sigmatide.llm.support.arrays import segment_sums
from sigmatide.llm.support.frames import cache_per_worker
from sigmatide.llm.support.memo import ExpansionCache
from sigmatide.llm.support.texts import (
    ByteSlices,
    is_space,
    concat_text_bytes,
    map_blocks,
    select_texts,
)

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (counted without BPE merging) for each row.

    Counts match ``Tokenizer.encode`` without adding special tokens; a special token inside a text counts as one.
    No shuffle is needed. Null or empty texts have 0 bytes and 0 tokens, and long texts are never truncated. Duplicate
    rows are counted separately, a null ``doc_id`` is passed through, other columns are ignored, and empty input
    produces empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    whole_tokens = find_whole_tokens(Tokenizer.from_str(definition))
    get_counter = cache_per_worker(
        documents.sparkSession, _make_phrase_counter, definition, whole_tokens
    )

    def count_block_tokens(blocks):
        for block in blocks:
            count_pairs, offsets = get_counter()(_split_phrases(block["text"]))
            n_whole, n_merged = segment_sums(count_pairs.reshape(-1, 2), offsets // 2).T
            sizes = {
                "n_bytes": pc.binary_length(block["text"]),
                "n_tokens": n_whole + n_merged,
            }
            yield {"doc_id": block["doc_id"], **sizes, "n_whole_tokens": n_whole}

    schema = "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long"
    return map_blocks(select_texts(documents, "doc_id"), count_block_tokens, schema)


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to a single token on their own.

    Vocabulary membership is not enough, because higher-priority merges can split an entry into other tokens. Every
    entry is therefore tokenised once up front. Merges never cross pre-token boundaries, so the result holds wherever
    that pre-token occurs.
    """
    model = tokenizer.model
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(model.tokenize(entry)) == 1
    )


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_boundary_flags = any(
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_plain_byte_level
        or has_boundary_flags
        or definition["normalizer"]
        or definition["model"].get("dropout")
    ):
        raise ValueError(
            "Token counts need byte-level BPE without normaliser, prefix space, stripping or dropout"
        )


def _make_phrase_counter(definition: str, whole: frozenset[str]) -> ExpansionCache:
    """Build a cache that maps each phrase to its counts of fast-path tokens and BPE-merged tokens."""
    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count_phrase_tokens(phrase: str) -> tuple[int, int]:
        parts = special_pattern.split(phrase)
        n_whole, n_merged = len(parts) - 1, 0
        for part in parts:
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(part):
                if pre_token in whole:
                    n_whole += 1
                else:
                    n_merged += len(model.tokenize(pre_token))
        return n_whole, n_merged

    return ExpansionCache(count_phrase_tokens, np.int32)


def _split_phrases(texts: pa.Array) -> ByteSlices:
    """Split texts where whitespace follows a definite non-whitespace character. No pre-token spans such a boundary."""
    data, offsets = concat_text_bytes(texts, b"")
    split_points = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 32)) + 1
    is_ambiguous = (data[split_points - 1] >= 0x80) & np.isin(
        data[split_points - 2], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~is_ambiguous]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ByteSlices(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )
