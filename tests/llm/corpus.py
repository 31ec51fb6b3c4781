"""Synthetic texts and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's WE'RE they'll  x   y \n\n z ",
    "a\u00a0 b  \u00a0c \u2003 d\u0085 e\u3000\n f \x1c g\x1f  h",
    "ÀÉÎ İstanbul ΟΔΥΣΣΕΥΣ J\u030c e\u0301 Straße ÿ × 日本語のテキスト 🙂🙂",
    "before  <|endoftext|>  after<|startoftext|>x<|ENDOFTEXT|> 1234.5, done!?",
    "nul\x00byte \x00 \x00\x00",
    "x" * 20_000,
    "same line\nsame line\n\n\nsame line \na b c a b c #*$%&|<>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "n key line position start length ids kept group root bits document copy rest gone id hash".split()


def generate_text(seed, n_words: int) -> str:
    """Generate text of random pseudo-words, with short words occurring more often."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel or ni the".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["zig", "zag", "quux", "wobble"])
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def documents(
    spark, texts: Iterable[str | None], langs: Iterable[str | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    texts = list(texts)
    rows = list(zip(range(len(texts)), texts, langs or ["en"] * len(texts)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def with_edge_cases(df: DataFrame) -> DataFrame:
    """Add a duplicate and a null-id copy of every row, plus columns with conflicting names."""
    duplicated_df = df.union(df).union(
        df.withColumn(df.columns[0], F.lit(None).cast("long"))
    )
    return duplicated_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    ).coalesce(2)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
