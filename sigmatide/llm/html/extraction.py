"""Extracts the main text of web pages with gradient-boosted trees over their DOM nodes."""

from collections.abc import Iterable
from dataclasses import replace
from functools import cache
from itertools import compress, count, islice, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.llm.html.boosting import BoostedTrees, fit_trees
from sigmatide.llm.html.dom import Forest, parse_pages
from sigmatide.llm.html.features import node_features, node_labels
from sigmatide.llm.html.layouts import generate_labelled_pages
from sigmatide.llm.support.texts import map_blocks, select_texts, decode_texts
from sigmatide.sources.tables import Table
from sigmatide.validation import require_in_range

MAX_TRAINING_PAGES = 1000
# Cost of dropping an article block, relative to keeping a boilerplate block.
FALSE_NEGATIVE_COST = 2.0

_TREE_SCHEMA = (
    "number int, features array<long>, thresholds array<float>, leaves array<double>"
)


def fit_node_model(
    pages: Iterable[str], max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train a main-text node classifier on up to ``max_pages`` pages labelled with ``cues.MAIN_TEXT_ATTRIBUTE``."""
    forest = parse_pages(islice(pages, max_pages))
    labels = node_labels(forest)
    require_in_range("The number of nodes marked as main text", labels.sum(), 1)
    model = fit_trees(node_features(forest), labels)
    return replace(
        model, leaves=model.leaves + np.log(FALSE_NEGATIVE_COST) / len(model.leaves)
    )


def save_node_model(model: BoostedTrees, table: Table) -> DataFrame:
    """Overwrite ``table`` with the model, one row per tree."""
    tree_rows = zip(
        count(),
        model.features.tolist(),
        model.thresholds.tolist(),
        model.leaves.tolist(),
    )
    return table.replace(
        table.spark.createDataFrame(list(tree_rows), _TREE_SCHEMA).coalesce(1)
    )


def load_node_model(table: Table) -> BoostedTrees:
    """Load the model most recently written by ``save_node_model``."""
    _, features, thresholds, leaves = zip(*sorted(table.read().collect()))
    return BoostedTrees(
        np.array(features), np.array(thresholds, np.float32), np.array(leaves)
    )


@cache
def default_node_model() -> BoostedTrees:
    """Return a model trained on synthetic pages. Training takes about ten seconds and runs once per process."""
    return fit_node_model(generate_labelled_pages(MAX_TRAINING_PAGES))


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees | None = None
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text is the article without menus, page headers and footers, sidebars, notices, adverts, forms and comments.
    Character references are decoded and whitespace within a block is collapsed to one space. Each block, or part of a
    block between line breaks, becomes one line.

    No shuffle is needed. Null or empty HTML, or a page without an article, yields an empty string. Pages are parsed in
    full regardless of length or depth. Duplicate rows and null IDs or URLs are preserved, other columns are ignored,
    and empty input yields an empty DataFrame.
    """
    model = model or default_node_model()

    def extract_blocks(blocks):
        for block in blocks:
            yield {
                "page_id": block["page_id"],
                "url": block["url"],
                "text": extract_page_texts(decode_texts(block["text"]), model),
            }

    html_df = select_texts(pages_df, "page_id", "url", text="html")
    return map_blocks(
        html_df, extract_blocks, "page_id long, url string, text string"
    ).withColumn("n_chars", F.length("text").cast("long"))


def extract_page_texts(pages: Iterable[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    forest = parse_pages(pages)
    selected = select_content_nodes(forest, model.log_odds(node_features(forest)))
    page_bounds = pairwise([*forest.roots, len(selected)])
    return [
        "\n".join(filter(None, compress(forest.texts[start:end], selected[start:end])))
        for start, end in page_bounds
    ]


def select_content_nodes(forest: Forest, log_odds: np.ndarray) -> list[bool]:
    """Return a mask of the most likely node selection that is consistent with the tree. Ties drop the node.

    A node is selected when its subtree contains main text, so a selected node needs a selected parent, and a selected
    element needs at least one selected child. A bottom-up pass computes the gain of selecting each subtree, and a
    top-down pass selects those with a positive gain, plus the best child of each selected element.
    """
    parents = forest.parents.tolist()
    gains = log_odds.tolist()
    best_child = [None] * len(gains)
    for node in reversed(range(len(gains))):
        if best_child[node] is not None:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] is None or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected = []
    for node, parent in enumerate(parents):
        selected.append(
            (parent == node or selected[parent])
            and (gains[node] > 0 or best_child[parent] == node)
        )
    return selected
