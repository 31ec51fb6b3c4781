"""Tests for token counts, shards and packing, using the tokenizers library as the reference."""

import random
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from sigmatide.llm import jobs
from sigmatide.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from sigmatide.llm.support.encoding import WordEncoder
from sigmatide.llm.token_counts import count_tokens, find_whole_tokens
from sigmatide.llm.token_shards import TokenShards, write_shards
from sigmatide.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_text,
)

TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(seed, 7 * seed) for seed in range(40))]
FRAGMENTS = [
    *"ab AZ  \n\t'.,<|1é\u00a0\u2009\u0301à—語",
    "'s",
    "'ll",
    "<|endoftext|>",
    "\u1680",
    "\u205f",
    "\x1d",
]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 30)) for seed in range(3000)
]


def decode_token_ids(binary) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def test_token_counts_match_reference_tokenizer(spark):
    path = jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)
    texts = TEXTS + FUZZ_TEXTS
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    counts = sorted(count_tokens(documents(spark, texts), path).collect())
    assert [row.n_tokens for row in counts] == list(map(len, encoded))
    assert [row.n_bytes for row in counts] == [
        len((text or "").encode()) for text in texts
    ]


def test_token_counts_handle_duplicate_rows_and_empty_input(spark):
    path = jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)
    rows = count_tokens(with_edge_cases(documents(spark, ["the qzxv"])), path).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (0, 8, 4, 1),
        (0, 8, 4, 1),
        (None, 8, 4, 1),
    ]
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_whole_tokens(tokenizer) == set(vocabulary) - {"abc"}


def test_rejects_unsupported_tokenizers(spark, word_tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_tokenizer_file)
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(
            Path(jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)).read_text()
        )


def test_word_encoder_matches_reference_tokenizer(word_tokenizer_file, word_ids):
    texts = [text or "" for text in TEXTS + FUZZ_TEXTS]
    ids, offsets = WordEncoder(Path(word_tokenizer_file).read_text()).encode(
        pa.array(texts, pa.binary()), 7
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*word_ids(text), 7] for text in texts
    ]


@pytest.mark.parametrize(
    "length, kinds", [(0, 1), (1, 1), (512, 2), (700, 256), (70_000, 3000)]
)
def test_wavelet_matrix_queries_match_plain_array(length, kinds):
    ids = (np.random.default_rng(length).integers(0, kinds, length) * 23).astype(
        np.uint32
    )
    matrix = WaveletMatrix.build(ids)
    positions = np.arange(length + 1)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions[:-1]), ids)
    for token in (0, 23, 5):
        assert np.array_equal(
            matrix.rank(token, positions), np.append(0, np.cumsum(ids == token))
        )
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))


def test_shards_round_trip_and_answer_queries(
    spark, tmp_path, word_tokenizer_file, word_ids
):
    shard_dir = tmp_path / "shards"
    expected = [[*word_ids(text), 1] for text in TEXTS]
    write_shards(
        with_edge_cases(documents(spark, TEXTS)),
        str(shard_dir),
        word_tokenizer_file,
        end_id=1,
        shard_tokens=1500,
    )
    files = [
        pq.read_table(file).to_pylist() for file in sorted(shard_dir.glob("*.parquet"))
    ]
    assert len(files) > 3 and [
        doc_id for (shard,) in files for doc_id in shard["doc_ids"]
    ] == list(range(len(TEXTS)))

    shards = TokenShards(spark, str(shard_dir))
    lengths = list(map(len, expected))
    token = expected[-1][0]
    assert [
        decode_token_ids(row.ids) for row in sorted(shards.documents().collect())
    ] == expected
    assert sorted(shards.index().collect()) == list(
        zip(range(len(TEXTS)), accumulate(lengths, initial=0), lengths)
    )
    occurrences = [
        (doc_id, i)
        for doc_id, ids in enumerate(expected)
        for i, token_id in enumerate(ids)
        if token_id == token
    ]
    assert sorted(shards.occurrences(token).collect()) == occurrences
    assert dict(shards.count(token).collect()) == Counter(
        doc_id for doc_id, _ in occurrences
    )
    assert [row.token for row in shards.span(30, 5, 10_000).collect()] == expected[30][
        5:
    ]


def test_text_exceeding_block_and_shard_size_is_not_truncated(
    spark, tmp_path, word_tokenizer_file, word_ids
):
    text = generate_text("long", 400_000)
    path = jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False)
    assert count_tokens(documents(spark, [text]), path).first().n_tokens == len(
        expected
    )
    write_shards(
        documents(spark, [text]),
        str(tmp_path / "long"),
        word_tokenizer_file,
        end_id=1,
        shard_tokens=1500,
    )
    assert decode_token_ids(
        TokenShards(spark, str(tmp_path / "long")).documents().first().ids
    ) == [*word_ids(text), 1]


def test_empty_input_produces_no_shards_or_pieces(spark, tmp_path, word_tokenizer_file):
    write_shards(
        documents(spark, []), str(tmp_path / "none"), word_tokenizer_file, end_id=1
    )
    shards = TokenShards(spark, str(tmp_path / "none"))
    assert shards.index().isEmpty() and shards.documents().isEmpty()
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), word_tokenizer_file, 64, 2), 64
    ).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_assigns_each_piece_to_fullest_bin_with_room(lengths):
    bin_loads = []
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 16)):
        feasible_loads = [load for load in bin_loads if load + length <= 16]
        bin_loads += [] if feasible_loads else [0]
        assert offset == bin_loads[bin_id] == max(feasible_loads, default=0)
        bin_loads[bin_id] += length


def test_packing_places_every_token_once_without_gaps(
    spark, word_tokenizer_file, word_ids
):
    expected = [[*word_ids(text), 2] for text in TEXTS]
    pieces = tokenize_and_split(
        with_edge_cases(documents(spark, TEXTS)), word_tokenizer_file, 128, end_id=2
    )
    placements_df = pack_pieces(
        pieces.selectExpr("*", "'mine' AS pool", "'old' AS offset"),
        128,
        pieces_per_pool=100,
    )
    rows = sorted(placements_df.collect())
    sequences = collect_by_id(assemble_sequences(placements_df, 128, pad_id=9))
    packed = {
        sequence_id: decode_token_ids(row.ids) for sequence_id, row in sequences.items()
    }

    for doc_id, doc_rows in groupby(rows, lambda row: row.doc_id):
        parts = [
            packed[row.sequence_id][row.offset : row.offset + row.length]
            for row in doc_rows
        ]
        assert sum(parts, []) == expected[doc_id] and all(
            len(part) == 128 for part in parts[:-1]
        )
    assert {(row.doc_id, row.doc_tokens) for row in rows} == set(
        enumerate(map(len, expected))
    )
    assert {row.pool for row in rows} == {"mine"}
    for sequence_id, row in sequences.items():
        assert packed[sequence_id][row.n_tokens :] == [9] * (128 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
    assert (
        sum(row.n_tokens for row in sequences.values())
        == sum(map(len, expected))
        > 0.95 * 128 * len(sequences)
    )
    assert sorted(sequences) == list(range(len(sequences)))


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces = [(length, length, 0, bytes(4 * length)) for length in (3, 4)]
    sequences = assemble_sequences(
        spark.createDataFrame(pieces, ["sequence_id", "length", "offset", "ids"]), 8, 9
    )
    assert [decode_token_ids(row.ids) for row in sorted(sequences.collect())] == [
        [0] * 3 + [9] * 5,
        [0] * 4,
    ]


def test_packing_breaks_ties_independently_of_partitioning(spark):
    pieces = spark.range(40).selectExpr(
        "id AS doc_id", "0L AS start", "3 + id % 2 AS length"
    )
    assert sorted(pack_pieces(pieces, 10).collect()) == sorted(
        pack_pieces(pieces.repartition(7), 10).collect()
    )
