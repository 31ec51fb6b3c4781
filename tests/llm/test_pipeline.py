"""Tests for the corpus pipeline, using synthetic documents with one case per stage."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sigmatide import runtime
from sigmatide.sources.tables import Table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_text,
)

QUESTION = generate_text("question", 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame([(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder, word_ids, monkeypatch):
    clean = [generate_text(seed, 150) for seed in range(20)]
    footer = generate_text("footer", 12)
    short = "too short"
    duplicate = clean[2]
    rewrapped = clean[3].replace(" ", "\n", 2).replace(" the ", "\nthe ")
    contaminated = f"{generate_text('leak', 100)} {QUESTION}"
    texts = [
        f"{clean[0]}\n{footer}",
        f"{clean[1]}\n{footer}",
        *clean[2:],
        short,
        duplicate,
        rewrapped,
        contaminated,
        None,
    ]
    texts += [
        f"{clean[4]}\n{generate_text('mostly a copy', 60)}",
        f"{footer}\n{generate_text('too little left', 45)}",
    ]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(runtime, "shared_folder", lambda _: f"{folder}/shared")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert len(list(Path(folder).glob("shared/spill-*"))) <= 3
    expected = {
        doc_id: len(word_ids(text)) + 1
        for doc_id, text in enumerate([texts[0], *clean[1:]])
    }
    assert {piece.doc_id: piece.length for piece in pieces} == expected


def test_training_data_round_trips(spark, folder, word_ids, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    texts = [generate_text(0, 300), generate_text("long", 200_000), QUESTION]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.write_training_data(spark, folder, folder)
    sequences = Table(spark, f"{folder}/sequences").read().collect()
    pieces = [
        np.split(np.frombuffer(row.ids, "<u4")[: row.n_tokens], row.piece_offsets[1:])
        for row in sequences
    ]
    encoded = [[*word_ids(text), 2] for text in texts[:2]]
    expected = [
        ids[start : start + 4096]
        for ids in encoded
        for start in range(0, len(ids), 4096)
    ]
    assert sorted(
        piece.tolist() for sequence_pieces in pieces for piece in sequence_pieces
    ) == sorted(expected)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_cleaning_stages_preserve_schema_on_edge_case_rows(spark, folder, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 500), "again\n\n" * 30_000]
    docs = with_edge_cases(
        documents(spark, texts, [None] * len(texts)).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    docs = docs.withColumn("n_removed", F.lit("mine"))
    result = STAGES[name](spark, docs, folder)
    rows = collect_by_id(result)
    assert result.dtypes == docs.dtypes
    too_short_ids = (
        {len(EDGE_CASE_TEXTS) - 1, len(texts) - 1} if name == "line_dedup" else set()
    )
    assert set(rows) == (
        {len(EDGE_CASE_TEXTS)}
        if name == "quality_rules"
        else set(range(len(texts))) - too_short_ids
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in rows.values()
    )
    assert {(row.kept, row.n_removed, row.document) for row in rows.values()} == {
        ("mine",) * 3
    }


def test_packing_includes_each_edge_case_document_once(spark, folder):
    pieces = STAGES["packing"](
        spark, with_edge_cases(documents(spark, EDGE_CASE_TEXTS)), folder
    ).filter("start = 0")
    assert sorted(collect_by_id(pieces)) == list(range(len(EDGE_CASE_TEXTS)))


def test_empty_input_returns_no_pieces(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
