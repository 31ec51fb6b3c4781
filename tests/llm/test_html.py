"""Tests for HTML main text extraction. All pages and reader comments are synthetic."""

from itertools import compress, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigmatide.llm import jobs
from sigmatide.llm.html.boosting import fit_trees
from sigmatide.llm.html.dom import parse_pages
from sigmatide.llm.html.extraction import (
    select_content_nodes,
    default_node_model,
    extract_main_text,
    extract_page_texts,
)
from sigmatide.llm.html.features import node_features, node_labels
from sigmatide.llm.html.layouts import generate_labelled_pages
from tests.llm.corpus import with_edge_cases, generate_text

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 40)
CHATTER = generate_text(3, 45)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
ARTICLE_HTML = f"<h1>Tides &amp; moons</h1><p>{FIRST}</p><h2>Later</h2><p>{SECOND} <a href='/x'>source</a>.</p><p>Done.</p>"
MAIN_TEXT = f"Tides & moons\n{FIRST}\nLater\n{SECOND} source.\nDone."
LINKED_TITLE = "<a href='/tides'>Tides &amp; moons</a>"
PAGES = {
    "semantic": f"""<header><p>The Daily Example</p><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h3>Comments</h3><article class="comment"><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><form><label>Your mail</label><button>Send</button></form>
        <footer>© us</footer>""",
    "class names": f"""<div class="cookieBanner">We use cookies to improve this site. <button>OK</button></div>
        <div id="page" class="has-sidebar"><div class="top-menu">{NAV_LINKS_HTML}</div><div class="entry-content">{ARTICLE_HTML}
        <div class="ad-box">Buy two boats for the price of one, only this week.</div></div>
        <div class="sidebar"><p>{CHATTER}</p></div></div><div class="site-footer"><p>All rights reserved.</p></div>""",
    "no cues": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>See also</h3>{NAV_LINKS_HTML}</div></div>
        <div>© 2020 Example <a href="/terms">Terms</a></div>""",
    "misleading": f"""<nav>{NAV_LINKS_HTML}</nav><article class="post has-comments tag-cookies">{ARTICLE_HTML}</article>""",
    "linked title": f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.replace('Tides &amp; moons', LINKED_TITLE)}</article>",
    "flat": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>Made with care</footer>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div class=footer>Made with care</div>",
}


def extract_blocks(page: str) -> list[str]:
    return list(filter(None, parse_pages([page]).texts))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P>a<b>b</B> \n c&nbsp;&#x41;&lt;p&gt;<p>d<br>e", ["ab c A<p>", "d", "e"]),
        (
            '<title>t</title><script>var p="</p>";</script><style>p{}</style><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        ('<div title="a > b">1 < 2</span></div></div>after', ["1 < 2", "after"]),
        (
            '<p>seen <span style="display: none">un<span>se</span>en </span>too<svg/> well',
            ["seen too well"],
        ),
        ("text<!-- never closed <p>no", ["text"]),
        ("<p>a<!-->b<!--->c<!-- no --!>d", ["abcd"]),
        (
            "<p>a<svg><svg></svg><text>no</text></svg>b<template><template></template><p>no</template>c",
            ["abc"],
        ),
        ("<p>a <video controls>Your browser cannot play this.</video>b", ["a b"]),
        (
            "<p>so <math><mi>x</mi><mo>+</mo><mn>1</mn><annotation>x plus 1</annotation></math> is",
            ["so x+1 is"],
        ),
        (
            "<div><video><p>no</p></video>a<audio src=x></div>b<p>c<svg><p>d",
            ["a", "b", "c", "d"],
        ),
        ("<site-box><p>a <tool-tip>b</tool-tip> c</site-box>d", ["a b c", "d"]),
        (
            '<div><span class="ad"><span>a</span></span>b <span class="ad">c</span> d</div>',
            ["a", "b c d"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parsing(page, expected):
    assert extract_blocks(page) == expected


@pytest.mark.parametrize("layout", PAGES)
def test_hand_written_layouts(layout):
    assert extract_page_texts([PAGES[layout]], default_node_model()) == [MAIN_TEXT]


LEAD_HTML = f"<h1>Tides</h1><p>{FIRST}</p>"
# HTML snippets to insert between two article paragraphs, mapped to the text blocks that should be extracted.
EXPECTED_BLOCKS_BY_SNIPPET = {
    f'<section id="discussion"><h2>Discussion</h2><p>{CHATTER}</p></section>': [
        "Discussion",
        CHATTER,
    ],
    f'<section id="related-work"><h2>Related work</h2><p>{CHATTER}</p></section>': [
        "Related work",
        CHATTER,
    ],
    f'<div id="social-impact"><h3>Social impact</h3><p>{CHATTER}</p></div>': [
        "Social impact",
        CHATTER,
    ],
    f'<section id="login"><h2>Login</h2><p>{CHATTER}</p></section>': ["Login", CHATTER],
    f'<section class="discussion"><h2>Discussion</h2><p>{CHATTER}</p></section>': [
        "Discussion",
        CHATTER,
    ],
    f'<div class="commentary margin-top"><p>{CHATTER}</p></div>': [CHATTER],
    '<h2 id="legal-background">Legal background</h2>': ["Legal background"],
    '<h3 id="the-menu">The menu</h3>': ["The menu"],
    '<h2><a href="#results">Results</a></h2>': ["Results"],
    '<p><a href="/report.pdf">Read the full report of the harbour board</a></p>': [
        "Read the full report of the harbour board"
    ],
    "<ol><li>Moor the boat<li>Wait for low water</ol>": [
        "Moor the boat",
        "Wait for low water",
    ],
    "<dl><dt>Neap<dd>A weak tide at half moon</dl>": [
        "Neap",
        "A weak tide at half moon",
    ],
    "<table><tr><th>Port<th>Range<tr><td>Vel<td>4 m</table>": [
        "Port",
        "Range",
        "Vel",
        "4 m",
    ],
    "<figure><img src=a.png><figcaption>The bay at dawn</figcaption></figure>": [
        "The bay at dawn"
    ],
    "<blockquote>The sea keeps its own hours.</blockquote>": [
        "The sea keeps its own hours."
    ],
    '<div class="highlight"><pre>height = a * cos(t)</pre></div>': [
        "height = a * cos(t)"
    ],
    f'<div class="formatted downloads"><p>{CHATTER}</p></div>': [CHATTER],
    '<div class="adsbygoogle">Buy two boats for the price of one, only this week.</div>': [],
    '<ins class="adsbygoogle">Buy two boats for the price of one, only this week.</ins>': [],
    '<span class="ad-slot"><span>Advert</span> Buy two boats for the price of one.</span>': [],
    '<a class="sponsored" href="/boats">Buy two boats for the price of one</a>': [],
    '<p><span class="sponsor">The harbour board</span> paid for it.</p>': [
        "The harbour board paid for it."
    ],
    '<div data-ad-slot="7"><p>Buy two boats for the price of one, only this week.</p></div>': [],
    '<div class="inlinenewsletter"><p>Get our best stories in your inbox every morning.</p></div>': [],
    f'<div id="related"><h3>Related</h3>{NAV_LINKS_HTML}</div>': [],
    f'<div class="sharebar">{NAV_LINKS_HTML}</div>': [],
    f"<aside><h3>More from us</h3>{NAV_LINKS_HTML}</aside>": [],
    f'<section id="comments"><h3>Comments</h3><div><p>{CHATTER}</p></div></section>': [],
    f'<div id="disqus_thread"><p>{CHATTER}</p></div>': [],
    f'<ol class="commentlist"><li><p>{CHATTER}</p></ol>': [],
}


@pytest.mark.parametrize(
    "opening, closing", [("<article>", "</article>"), ('<div class="post">', "</div>")]
)
@pytest.mark.parametrize(
    "insert", EXPECTED_BLOCKS_BY_SNIPPET, ids=lambda insert: insert[:28]
)
def test_keeps_content_and_drops_boilerplate_within_article(insert, opening, closing):
    page = f"<nav>{NAV_LINKS_HTML}</nav>{opening}{LEAD_HTML}{insert}<p>{SECOND}</p>{closing}<footer>Made with care</footer>"
    assert extract_page_texts([page], default_node_model()) == [
        "\n".join(["Tides", FIRST, *EXPECTED_BLOCKS_BY_SNIPPET[insert], SECOND])
    ]


@pytest.mark.parametrize("body", ["{}", "<div>{}</div>", "<div><div>{}</div></div>"])
def test_extracts_all_paragraphs_from_plain_divs(body):
    paragraphs = [SECOND, FIRST, generate_text(4, 25), CHATTER]
    article = body.format(
        "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    )
    page = f"<div><a href='/'>Home</a> <a href='/news'>News</a></div>{article}<div><a href='/terms'>Terms</a></div>"
    assert extract_page_texts([page], default_node_model()) == ["\n".join(paragraphs)]


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).integers(0, 10, (4000, 5)).astype(np.float32)
    labels = (samples[:, 0] > 6) != (samples[:, 3] > 2)
    model = fit_trees(samples[:3800], labels[:3800], trees=30, depth=3)
    holdout = samples[3800:]

    def traverse(sample, features, thresholds, leaves, node: int = 1) -> float:
        while node < len(leaves):
            node = 2 * node + int(sample[features[node]] > thresholds[node])
        return leaves[node - len(leaves)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    assert model.log_odds(holdout) == pytest.approx(
        [sum(traverse(sample, *tree) for tree in trees) for sample in holdout]
    )
    assert ((model.log_odds(holdout) > 0) == labels[3800:]).all()


def test_precision_and_recall_on_held_out_layouts():
    forest = parse_pages(generate_labelled_pages(300, seed=1))
    selected = np.array(
        select_content_nodes(
            forest, default_node_model().log_odds(node_features(forest))
        )
    )
    labels = node_labels(forest)
    has_text = np.array(list(map(bool, forest.texts)))
    assert (selected & labels)[has_text].sum() > 0.96 * max(
        selected[has_text].sum(), labels[has_text].sum()
    )


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=9, max_size=9))
def test_decoding_finds_optimal_consistent_selection(scores):
    forest = parse_pages(["<div>a<p>b</p><p>c</p></div><p>d</p>"])

    def is_consistent(mask) -> bool:
        children = [
            [child for child in range(1, 9) if forest.parents[child] == node]
            for node in range(9)
        ]
        return all(
            mask[node] == any(mask[child] for child in child_ids)
            for node, child_ids in enumerate(children)
            if child_ids
        )

    selected = select_content_nodes(forest, np.array(scores, float))
    best_score = max(
        sum(compress(scores, mask))
        for mask in product([False, True], repeat=9)
        if is_consistent(mask)
    )
    assert is_consistent(selected) and sum(compress(scores, selected)) == best_score


def test_saved_model_learns_from_labelled_pages(spark, tmp_path):
    template = "<article><p>{}</p></article><aside><p data-main-text>{}</p></aside>"
    pages = [
        (
            page_id,
            None,
            template.format(generate_text(page_id, 50), generate_text(-page_id, 20)),
        )
        for page_id in range(200)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    jobs.train_page_model(spark, tmp_path, tmp_path, max_pages=150)
    rows = sorted(jobs.page_texts(spark, tmp_path, model_dir=tmp_path).collect())
    assert [row.text for row in rows] == [
        generate_text(-page_id, 20) for page_id in range(200)
    ]


def test_handles_edge_case_pages(spark):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST} 🙂' * 3000}"
    text_by_page = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        long_page: "\n".join([f"{FIRST} 🙂"] * 3000),
    }
    text_by_page[f"<article>{'<div>' * 5000}{ARTICLE_HTML}"] = MAIN_TEXT
    schema = "page_id long, url string, html string"
    pages_df = spark.createDataFrame(
        [(page_id, None, page) for page_id, page in enumerate(text_by_page)], schema
    )
    rows = extract_main_text(
        with_edge_cases(pages_df).withColumnRenamed("line", "text")
    ).collect()
    expected = [
        (page_id, None, text, len(text))
        for page_id, text in enumerate(text_by_page.values())
    ]
    assert len(rows) == 3 * len(text_by_page) and {
        tuple(row) for row in rows if row.page_id is not None
    } == set(expected)
    assert extract_main_text(spark.createDataFrame([], schema)).isEmpty()
