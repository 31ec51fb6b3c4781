"""A lenient HTML parser that builds a tree of block elements, with the text runs between them as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

from sigmatide.llm.html.cues import CUE_BITS, TAG_BITS, attribute_bits

# HTML tags grouped by how they are parsed. Unlisted tags are blocks, except custom elements inside a text block.
_SKIPPED_CONTENT_TAGS = (
    "script style title textarea noscript noembed noframes iframe select"
)
_EMBEDDED_TAGS = frozenset("svg template audio video canvas annotation".split())
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small
    span strike strong sub sup time tt u var meter output progress
    math menclose mfenced mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder
    munderover semantics""".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd caption figcaption".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "option": ("option",)}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|({_SKIPPED_CONTENT_TAGS.replace(' ', '|')})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Forest(NamedTuple):
    """The DOM nodes of multiple pages in document order. ``ends`` holds the exclusive end index of each subtree.

    Each page has a root, which is its own parent. Only leaves have text, and elements containing no text are omitted.
    """

    parents: np.ndarray
    ends: np.ndarray
    depths: np.ndarray
    cues: np.ndarray
    ancestor_cues: np.ndarray
    link_chars: np.ndarray
    texts: list[str]

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depths == 0)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse possibly malformed HTML, skipping unmatched end tags and closing open elements at the end of each page."""
    nodes, texts = [], []
    for page in pages:
        _PageParser(nodes, texts).read(page)
    return Forest(*np.array(nodes, np.int64).reshape(-1, 6).T, texts)


class _PageParser:
    """Parses one page and appends each node as a list of values in ``Forest`` field order."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        self._stack = [("", len(nodes), 0)]
        self._open = Counter()
        self._run, self._link_chars = [], 0
        self._in_link = False
        self._hiding = []
        self._embedded = Counter()
        nodes.append([len(nodes), 0, 0, 0, 0, 0])
        texts.append("")

    def read(self, page: str) -> None:
        parts = _MARKUP.split(page)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if (
                tag
                and (tag := tag.lower()) not in _IGNORED_TAGS
                and not self._skip_embedded(tag, closing, attributes)
            ):
                if tag in _INLINE_TAGS or "-" in tag and self._in_running_text(tag):
                    self._inline(tag, closing, attributes)
                else:
                    self._block(tag, closing, attributes)
            if text and not self._embedded:
                self._text(text)
        self._end_run()
        while self._stack:
            self._close()

    def _skip_embedded(self, tag: str, closing: str, attributes: str) -> bool:
        """Consume the tag and return True if it is part of an embedded element.

        An unclosed embedded element ends with its enclosing element.
        """
        open_embedded = self._embedded
        if not open_embedded and tag not in _EMBEDDED_TAGS:
            return False
        starts_next_paragraph = (
            not closing
            and tag == self._stack[-1][0] == "p"
            and not open_embedded["template"]
        )
        if (
            starts_next_paragraph
            or closing
            and self._open[tag]
            and not open_embedded[tag]
        ):
            open_embedded.clear()
            return False
        if not closing and not attributes.endswith("/"):
            open_embedded[tag] += 1
        elif closing and open_embedded[tag]:
            open_embedded[tag] -= 1
            outermost_tag = next(iter(open_embedded))
            if not open_embedded[outermost_tag]:
                open_embedded.clear()
        return True

    def _in_running_text(self, custom_tag: str) -> bool:
        return self._stack[-1][0] in _TEXT_BLOCK_TAGS and not self._open[custom_tag]

    def _text(self, text: str) -> None:
        if not self._hiding:
            self._run.append(
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._in_link:
                self._link_chars += len(text)

    def _inline(self, tag: str, closing: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        if tag in self._hiding:
            self._hiding.pop() if closing else self._hiding.append(tag)
        elif (
            self._open.get(tag)
            or attributes
            and self._is_advert_between_blocks(attributes)
        ):
            self._block(tag, closing, attributes)
        elif not self._hiding and ("hidden" in attributes or "none" in attributes):
            self._hiding = (
                [tag] if attribute_bits(attributes) & CUE_BITS["hidden"] else []
            )

    def _is_advert_between_blocks(self, attributes: str) -> bool:
        """Check for an inline advert between blocks, which gets its own node so that the model can classify it."""
        if (
            self._stack[-1][0] in _TEXT_BLOCK_TAGS
            or self._hiding
            or attributes.endswith("/")
        ):
            return False
        return bool(attribute_bits(attributes) & CUE_BITS["advert"]) and all(
            map(str.isspace, reversed(self._run))
        )

    def _block(self, tag: str, closing: str, attributes: str) -> None:
        if self._run or self._hiding:
            self._end_run()
        if closing:
            if self._open[tag]:
                while self._close() != tag:
                    pass
        elif tag not in _BREAK_TAGS:
            while (
                current_tag := self._stack[-1][0]
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            cues = TAG_BITS.get(tag, 0) | (
                attribute_bits(attributes, tag) if attributes else 0
            )
            ancestor_cues = self._add(cues, "")
            self._stack.append((tag, len(self._nodes) - 1, ancestor_cues | cues))
            self._open[tag] += 1

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._add(CUE_BITS["text"], text)
        self._run, self._link_chars, self._hiding = [], 0, []

    def _add(self, cues: int, text: str) -> int:
        _, parent, ancestor_cues = self._stack[-1]
        link_chars = min(self._link_chars, len(text))
        self._nodes.append(
            [
                parent,
                len(self._nodes) + 1,
                len(self._stack),
                cues,
                ancestor_cues,
                link_chars,
            ]
        )
        self._texts.append(text)
        return ancestor_cues

    def _close(self) -> str:
        tag, node, _ = self._stack.pop()
        self._open[tag] -= 1
        self._nodes[node][1] = len(self._nodes)
        if self._stack and node == len(self._nodes) - 1:
            del self._nodes[node], self._texts[node]
        return tag
