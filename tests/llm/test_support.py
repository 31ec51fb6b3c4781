"""Tests for the utilities shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from sigmatide.llm.support.arrays import SortedHashIndex, splitmix64
from sigmatide.llm.support.components import find_roots
from sigmatide.llm.support.frames import (
    CheckpointManager,
    skew_aware_left_join,
    collect_most_frequent,
    exclusive_prefix_sum,
)
from sigmatide.llm.support.memo import ExpansionCache
from sigmatide.llm.support.texts import (
    split_into_blocks,
    concat_text_bytes,
    split_words,
)
from tests.llm.corpus import generate_text, connected_components


@given(st.lists(st.text("ab \n\x00é", max_size=40).map(str.encode)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(*concat_text_bytes(pa.array(texts, pa.binary())))
    expected = [word for text in texts for word in text.split()]
    hashes = words.hashes().tolist()
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(st.sets(st.integers(0, 300)))
def test_sorted_hash_index_handles_present_and_missing_hashes(members):
    hashes = np.sort(splitmix64(np.array(list(members), np.int64)))
    queries = splitmix64(np.arange(301))
    expected = [
        hashes.tolist().index(value) if value in hashes else len(hashes)
        for value in queries
    ]
    assert SortedHashIndex(hashes).find(queries).tolist() == expected


def test_expansion_cache_handles_slot_collisions_and_full_pool():
    cache = ExpansionCache(
        lambda word: list(word.encode()), np.int32, slot_bits=3, pool_bytes=64
    )
    for seed in range(20):
        text = generate_text(seed, 10 * seed).encode()
        values, offsets = cache(split_words(*concat_text_bytes(pa.array([b"", text]))))
        assert bytes(values.tolist()) == text.replace(b" ", b"")
        assert offsets.tolist() == [0, 0, len(values)]


def test_blocks_are_size_limited_without_splitting_texts():
    batch = pa.record_batch({"text": [b"abc", b"de", b"x" * 50, b"", b"f"]})
    assert [block["text"].to_pylist() for block in split_into_blocks([batch], 5)] == [
        [b"abc", b"de"],
        [b"x" * 50],
        [b"", b"f"],
    ]


def test_checkpoints_disable_dictionary_encoding_and_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    with CheckpointManager(spark) as checkpoints:
        (file,) = checkpoints.spill(
            spark.range(0, 1000, 1, 1).selectExpr("id % 2 AS bit")
        ).inputFiles()
        encodings = pq.read_metadata(file).row_group(0).column(0).encodings
    assert not any("DICTIONARY" in encoding for encoding in encodings)
    assert spark.conf.getAll == original_conf


def test_find_roots_handles_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (900, 900),
        (7, chain[0]),
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = find_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_skew_aware_join_handles_hot_cold_and_missing_keys(spark, large_corpus_plans):
    left_df = spark.createDataFrame(
        list(enumerate([1] * 30 + [2, 3, None])), "row long, key long"
    )
    lookup_df = spark.createDataFrame(
        [(1, 30, "hot"), (2, 1, "cold")], "key long, n long, value string"
    )
    actual = skew_aware_left_join(left_df, lookup_df, "key", scatter_by="row").collect()
    assert [row.value for row in sorted(actual)] == ["hot"] * 30 + ["cold", None, None]


def test_collect_most_frequent_respects_limit(spark):
    counts_df = spark.range(1, 21).toDF("n")
    most_frequent, min_count = collect_most_frequent(counts_df, 13)
    assert (sorted(most_frequent["n"].to_pylist()), min_count) == (
        list(range(8, 21)),
        8,
    )
    assert collect_most_frequent(counts_df, 20)[1] == 1


def test_exclusive_prefix_sum_in_key_order(spark):
    sizes = spark.range(-5, 50).selectExpr("id AS key", "id + 5 AS size")
    assert dict(exclusive_prefix_sum(sizes, "key", "size").collect()) == {
        key - 5: sum(range(key)) for key in range(55)
    }
