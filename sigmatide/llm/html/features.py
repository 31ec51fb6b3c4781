"""Computes language- and site-independent numeric features for DOM nodes."""

import numpy as np

from sigmatide.llm.html.cues import CUE_BITS, CUES, MAIN_TEXT_BIT
from sigmatide.llm.html.dom import Forest
from sigmatide.llm.support.arrays import offsets_to_segment_ids

_BOILERPLATE_CUES = "nav_tag footer_tag aside_tag control_tag menu footer sidebar advert notice form comments meta hidden"
_BOILERPLATE_MASK = sum(CUE_BITS[cue] for cue in _BOILERPLATE_CUES.split())
_LANDMARK_MASK = CUE_BITS["article_tag"] | CUE_BITS["main_tag"]
_HEADER_MASK = CUE_BITS["header_tag"] | CUE_BITS["header"]


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with one row per node."""
    char_counts = np.fromiter(map(len, forest.texts), np.int64, len(forest.texts))
    page_roots = forest.roots[
        offsets_to_segment_ids(np.append(forest.roots, len(char_counts)))
    ]
    features = [
        *_density_features(forest, char_counts, page_roots),
        *_sibling_features(forest, char_counts),
        *_position_features(forest, char_counts, page_roots),
    ]
    features += _core_element_features(forest, char_counts, page_roots)
    for cues in (forest.cues, forest.ancestor_cues):
        features += [cues & CUE_BITS[cue] != 0 for cue in CUES] + [
            cues & _BOILERPLATE_MASK != 0
        ]
    nearest_cues = forest.cues[
        _find_nearest_ancestor(
            forest,
            _BOILERPLATE_MASK | _HEADER_MASK | _LANDMARK_MASK | CUE_BITS["content"],
        )
    ]
    features += [
        (nearest_cues & mask != 0) & (nearest_cues & _BOILERPLATE_MASK == 0)
        for mask in (_LANDMARK_MASK, CUE_BITS["content"], _HEADER_MASK)
    ]
    return np.array([*features, nearest_cues & _BOILERPLATE_MASK != 0], np.float32).T


def node_labels(forest: Forest) -> np.ndarray:
    """Return whether each node's subtree contains main text. Requires labelled pages."""
    is_main_text = (forest.cues & CUE_BITS["text"] != 0) & (
        forest.cues[forest.parents] & MAIN_TEXT_BIT != 0
    )
    return forest.subtree_sums(is_main_text) > 0


def _find_nearest_ancestor(forest: Forest, mask: int) -> np.ndarray:
    """Return each node's nearest ancestor (including itself) with any cue in ``mask``, or its root if none matches."""
    ancestors = np.where(
        forest.cues & mask != 0, np.arange(len(forest.cues)), forest.parents
    )
    while (ancestors != ancestors[ancestors]).any():
        ancestors = ancestors[ancestors]
    return ancestors


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _density_features(
    forest: Forest, char_counts: np.ndarray, page_roots: np.ndarray
) -> list[np.ndarray]:
    """Compute text, link and prose density features for the subtrees of each node and its parent."""
    subtree_chars = forest.subtree_sums(char_counts)
    leaf_counts = forest.subtree_sums(char_counts > 0)
    link_chars = forest.subtree_sums(forest.link_chars)
    prose_chars = forest.subtree_sums(
        char_counts * (forest.ancestor_cues & CUE_BITS["prose_tag"] != 0)
    )
    subtree_sizes = forest.ends - np.arange(len(char_counts))
    # Count link blocks too, so that a list of short links still outweighs a long heading before it.
    link_block_counts = forest.subtree_sums(
        (char_counts > 0) & (2 * forest.link_chars > char_counts)
    )
    features = [
        leaf_counts,
        _safe_ratio(subtree_chars, subtree_sizes),
        _safe_ratio(link_chars, subtree_chars),
        _safe_ratio(
            subtree_chars - link_chars, (subtree_chars - link_chars)[page_roots]
        ),
    ]
    features.append(_safe_ratio(link_block_counts - 1, leaf_counts))
    return [
        subtree_chars,
        _safe_ratio(subtree_chars, leaf_counts),
        _safe_ratio(prose_chars, subtree_chars),
        *features,
        *(values[forest.parents] for values in features),
    ]


def _sibling_features(forest: Forest, char_counts: np.ndarray) -> list[np.ndarray]:
    """Compare each node with its siblings and describe the next and previous sibling, using -1 where there is none."""
    subtree_chars = forest.subtree_sums(char_counts)
    parents = forest.parents
    is_child = forest.depths > 0
    max_child_chars = np.zeros(len(char_counts), np.int64)
    np.maximum.at(max_child_chars, parents, subtree_chars * is_child)
    sibling_counts = np.bincount(parents, is_child, len(char_counts))[parents]
    prose_sibling_counts = np.bincount(
        parents, forest.cues & CUE_BITS["prose_tag"] != 0, len(char_counts)
    )[parents]
    features = [
        sibling_counts,
        _safe_ratio(prose_sibling_counts, sibling_counts),
        _safe_ratio(subtree_chars, subtree_chars[parents]),
        _safe_ratio(subtree_chars, max_child_chars[parents]),
    ]
    non_link_chars = subtree_chars - forest.subtree_sums(forest.link_chars)
    prev_siblings = np.flatnonzero(forest.ends < forest.ends[parents])
    is_prose, is_title = (
        forest.cues & CUE_BITS[cue] != 0 for cue in ("prose_tag", "title_tag")
    )
    for nodes, neighbours in (
        (prev_siblings, forest.ends[prev_siblings]),
        (forest.ends[prev_siblings], prev_siblings),
    ):
        for values in (
            subtree_chars * is_prose,
            is_prose | is_title,
            non_link_chars * (forest.ends - np.arange(len(char_counts)) <= 2),
        ):
            features.append(np.full(len(char_counts), -1))
            features[-1][nodes] = values[neighbours]
    return features


def _core_element_features(
    forest: Forest, char_counts: np.ndarray, page_roots: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the core element of its page.

    The core element is the one whose child blocks contain the most non-link text, regardless of their tags.
    """
    parents = forest.parents
    node_ids = np.arange(len(char_counts))
    # An element with a boilerplate cue that contains the title, or nearly the whole page, is more likely a wrapper.
    containers = _find_nearest_ancestor(
        forest, _BOILERPLATE_MASK | _LANDMARK_MASK | CUE_BITS["content"]
    )
    subtree_chars = forest.subtree_sums(char_counts)
    page_fraction = _safe_ratio(subtree_chars[containers], subtree_chars[page_roots])
    has_title = forest.subtree_sums(forest.cues & CUE_BITS["title_tag"])[containers] > 0
    is_boilerplate = (
        (forest.cues[containers] & _BOILERPLATE_MASK != 0)
        & ~has_title
        & (page_fraction < 0.9)
    )
    leaf_scores = np.sqrt(char_counts - forest.link_chars) * np.where(
        is_boilerplate, 0.1, 1
    )
    element_scores = np.bincount(parents[parents], leaf_scores, len(char_counts))
    order = np.lexsort((-element_scores, page_roots))
    core = order[page_roots]
    is_inside_core = (core <= node_ids) & (node_ids < forest.ends[core])
    contains_core = (node_ids <= core) & (core < forest.ends)
    leaf_offsets = np.append(0, np.cumsum(char_counts > 0))
    distance_before = leaf_offsets[core] - leaf_offsets[forest.ends]
    distance_after = leaf_offsets[node_ids] - leaf_offsets[forest.ends[core]]
    score_ratios = _safe_ratio(element_scores, element_scores[core])
    relative_depths = forest.depths - forest.depths[core]
    return [
        page_fraction,
        has_title,
        is_boilerplate,
        is_inside_core,
        contains_core,
        distance_before,
        distance_after,
        relative_depths,
        score_ratios,
        score_ratios[parents],
    ]


def _position_features(
    forest: Forest, char_counts: np.ndarray, page_roots: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position within its page and relative to the page's titles and landmarks."""
    char_offsets = np.cumsum(char_counts) - char_counts
    features = [
        forest.depths,
        _safe_ratio(
            char_offsets - char_offsets[page_roots],
            forest.subtree_sums(char_counts)[page_roots],
        ),
    ]
    for mask in (CUE_BITS["title_tag"], _LANDMARK_MASK, CUE_BITS["content"]):
        is_match = forest.cues & mask != 0
        contains_match = forest.subtree_sums(is_match) > 0
        matches_before = np.cumsum(is_match) - is_match
        is_outside_match = (
            contains_match[page_roots]
            & ~contains_match
            & (forest.ancestor_cues & mask == 0)
        )
        features += [
            contains_match,
            contains_match[forest.parents],
            matches_before > matches_before[page_roots],
            is_outside_match,
        ]
    return features
