"""Turns raw documents into a plan of packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, whatever their names. Each stage deduplicates by ``doc_id``, drops rows with a null
``doc_id``, processes texts of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.llm.decontamination import flag_contaminated
from sigmatide.llm.jaccard_join import cluster_similar_documents
from sigmatide.llm.jobs import plan_sequences, read_corpus_table, write_sequences
from sigmatide.llm.line_dedup import drop_similar_lines
from sigmatide.llm.quality import QualityRules, evaluate_quality
from sigmatide.llm.support.frames import (
    CheckpointManager,
    deduplicate_by_doc_id,
    releasing_stored,
    store,
)
from sigmatide.sources.tables import Table

# A text that retains less than this fraction of its characters was mostly a duplicate; only its edited lines remain.
MIN_RETAINED_RATIO = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Null ``lang`` is its own language."""
    return _filter_by_doc_ids(docs, evaluate_quality(docs).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and update ``n_chars``.

    The remainder of a near-duplicate would no longer match its original in the next stage, so a shortened document is
    dropped if it retains less than ``MIN_RETAINED_RATIO`` of its text, or fewer words than the quality rules require.
    Documents with no lines removed pass through unchanged, as do null and empty texts.
    """
    other_columns = F.struct("*").dropFields("text").alias("rest")
    has_enough_words = F.col("text").rlike(
        rf"^(?:\s*+\S++){{{QualityRules().min_words}}}"
    )
    has_enough_text = has_enough_words & (
        F.length("text") >= MIN_RETAINED_RATIO * F.col("before")
    )
    deduped_df = drop_similar_lines(
        docs.select("doc_id", "text", F.length("text").alias("before"), other_columns)
    )
    cleaned_df = deduped_df.filter((F.col("n_removed") == 0) | has_enough_text)
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned_df.select(
        *(overrides.get(name, F.col("rest")[name]).alias(name) for name in docs.columns)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster. Null and empty texts are unclustered and are kept."""
    return _filter_by_doc_ids(
        docs,
        cluster_similar_documents(docs).filter(
            F.col("doc_id") == F.col("component_id")
        ),
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    flags_df = flag_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return _filter_by_doc_ids(docs, flags_df.filter(~F.col("contaminated")))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences. A null or empty text yields one segment holding only the EOS token."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    _, final_stage = STAGES[-1]
    with CheckpointManager(spark) as steps:
        return store(
            final_stage(spark, _run_cleaning_stages(spark, sf_dir, steps), sf_dir)
        )


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but execute the packing plan: write the token ids to the ``sequences`` table and return it."""
    with CheckpointManager(spark) as steps:
        return write_sequences(
            _run_cleaning_stages(spark, sf_dir, steps),
            Table(spark, f"{output_dir}/sequences"),
        )


def _run_cleaning_stages(
    spark: SparkSession, sf_dir: str, steps: CheckpointManager
) -> DataFrame:
    """Run all stages but the last. Once a result is checkpointed, its upstream intermediate data is deleted."""
    docs = read_corpus_table(spark, sf_dir)
    previous_checkpoints = ()
    for _, stage in STAGES[:-1]:
        with releasing_stored(spark):
            docs = steps.spill(stage(spark, docs, sf_dir))
        steps.release(*previous_checkpoints)
        previous_checkpoints = (docs,)
    return docs


def _filter_by_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    return (
        deduplicate_by_doc_id(docs)
        .join(ids_df.select("doc_id"), "doc_id", "left_semi")
        .select("document.*")
    )
