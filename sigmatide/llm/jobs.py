"""Corpus jobs. Each takes a SparkSession and the directory of the ``documents``, ``pages`` and ``benchmark`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.llm.decontamination import flag_contaminated
from sigmatide.llm.html import extraction
from sigmatide.llm.html.cues import MAIN_TEXT_ATTRIBUTE
from sigmatide.llm.html.layouts import generate_labelled_pages
from sigmatide.llm.jaccard_join import cluster_similar_documents
from sigmatide.llm.lexical_search import rank_documents
from sigmatide.llm.line_dedup import drop_similar_lines
from sigmatide.llm.lm_scoring import score_bytes, score_words
from sigmatide.llm.minhash_dedup import group_near_duplicates
from sigmatide.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from sigmatide.llm.periodic_runs import RUN_FIELDS, find_runs, most_repeated_run
from sigmatide.llm.quality import evaluate_quality
from sigmatide.llm.secret_scan import SECRET_KINDS, scan_secrets
from sigmatide.llm.token_counts import count_tokens
from sigmatide.llm.token_shards import TokenShards, write_shards
from sigmatide.runtime import new_work_path
from sigmatide.sources.market import table_path
from sigmatide.sources.tables import OutputFolder, Table

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def near_duplicate_components(
    spark: SparkSession, data_dir: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest id, and its number of direct matches."""
    return cluster_similar_documents(read_corpus_table(spark, data_dir), width, percent)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``spans`` lists every secret as ``kind:start:end``. The per-kind counts and ``base_sha256``, a digest for comparing
    scans, cover only plaintext secrets; ``n_encoded`` counts the encoded ones.
    """

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    findings = scan_secrets(read_corpus_table(spark, data_dir))
    findings = findings.withColumn(
        "plain", F.filter("spans", lambda span: F.size(span.encodings) == 0)
    )
    other_kind_counts = {
        kind: F.size(F.array_remove("plain.kind", kind)) for kind in SECRET_KINDS
    }
    return findings.select(
        "doc_id",
        *(
            (F.size("plain") - n_other).cast("long").alias(f"n_{kind}")
            for kind, n_other in other_kind_counts.items()
        ),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias("n_encoded"),
    )


def page_texts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract the main text of each page, using the default model or one saved by ``train_page_model``."""
    model = (
        extraction.load_node_model(Table(spark, f"{model_dir}/page_model"))
        if model_dir
        else None
    )
    return extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), model
    )


def train_page_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pages: int = extraction.MAX_TRAINING_PAGES,
) -> DataFrame:
    """Train a main-text extraction model on up to ``max_pages`` labelled pages and save it as ``page_model``.

    A labelled page has the attribute ``data-main-text`` on every element whose own text belongs to the article.
    If there are too few labelled pages, synthetic pages make up the difference.
    """
    labelled = (
        read_corpus_table(spark, data_dir, "pages")
        .select("html")
        .filter(F.col("html").contains(MAIN_TEXT_ATTRIBUTE))
    )
    pages = [
        page
        for (page,) in labelled.distinct()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
        .collect()
    ]
    model = extraction.fit_node_model(
        pages + generate_labelled_pages(max_pages - len(pages)), max_pages
    )
    return extraction.save_node_model(
        model, OutputFolder(spark, output_dir, "train_page_model").table("page_model")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, repetition and perplexity, and whether it passes the quality filters."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def write_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_id: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as wavelet matrices, then read them back to report each document's location and checksum."""
    shard_dir = output_dir or new_work_path(spark, "token_shards")
    write_shards(
        read_corpus_table(spark, data_dir),
        shard_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        end_id,
    )
    shards = TokenShards(spark, shard_dir)
    return shards.index().join(
        shards.documents().select("doc_id", F.crc32("ids").alias("ids_crc32")), "doc_id"
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    window: int = 4096,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assign each document chunk a position in a training sequence of ``window`` tokens."""
    return plan_sequences(
        read_corpus_table(spark, data_dir), window, end_id, tokenizer_dir
    )


def plan_sequences(
    documents: DataFrame,
    window: int = 4096,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Build the ``packing_plan`` for a DataFrame. A checksum replaces each chunk's token ids to avoid shuffling them."""
    chunks = tokenize_and_split(
        documents,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        window,
        end_id,
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunk_metadata, window)


def write_sequences(
    documents: DataFrame,
    table: Table,
    window: int = 4096,
    end_id: int = 2,
    pad_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with padded token id sequences, packed as in ``plan_sequences``."""
    chunks = tokenize_and_split(
        documents,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        window,
        end_id,
    )
    return table.replace(
        assemble_sequences(pack_pieces(chunks, window), window, pad_id)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out one of ``folds`` folds."""
    documents = read_corpus_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    scores = score_words(documents, ~held_out).join(
        score_bytes(documents, ~held_out), "doc_id"
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_similar_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def benchmark_search(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top BM25 matches for each benchmark item, as candidates for its sources and paraphrases."""
    return rank_documents(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        count,
    )


def repetition_report(
    spark: SparkSession, data_dir: str, min_words: int = 24, min_turns: int = 3
) -> DataFrame:
    """Report the number of periodic runs in each document and the run with the most repetitions."""
    return summarise_runs(
        find_runs(read_corpus_table(spark, data_dir), min_words, min_turns)
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise the output of ``find_runs``, replacing the run list and the collapsed text with SHA-256 digests."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS)),
    )
    return runs_df.withColumn("top", most_repeated_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def minhash_groups(
    spark: SparkSession, data_dir: str, width: int = 5, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents with MinHash and flag the one to keep in each cluster."""
    return group_near_duplicates(read_corpus_table(spark, data_dir), width, percent)
