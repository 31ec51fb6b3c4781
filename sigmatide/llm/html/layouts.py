"""Generates labelled pages with random layouts, to train the node model when no hand-labelled pages are available.

The features ignore the wording of the text, so filler words are enough. Sites vary in whether they use semantic tags,
descriptive class names or neither, which forces the model to learn from text density and structure as well as cues.
"""

import random
import re

from sigmatide.llm.html.cues import MAIN_TEXT_ATTRIBUTE, TOKEN_CUES, TOPIC_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_MISLEADING_NAMES = ("sidebar-right", "ad-free", "nav-open", "comments-open")
_TEXT_BLOCK = re.compile(r"<(/?)(?:p|h[1-6]|section)\b")


def generate_labelled_pages(num_pages: int, seed: int = 0) -> list[str]:
    """Generate ``num_pages`` pages whose main text is labelled with ``MAIN_TEXT_ATTRIBUTE``."""
    return [
        _SyntheticSite(random.Random(f"{seed}/{page_index}")).page()
        for page_index in range(num_pages)
    ]


class _SyntheticSite:
    def __init__(self, rng: random.Random):
        self._dice = rng
        self._semantic = self._chance(0.6)
        self._telling = rng.choice([1, 1, 1, 0.8, 0.5, 0])
        self._busy = rng.choice([0.15, 0.4, 0.7])

    def page(self) -> str:
        """Generate a page. Some non-semantic sites use ``div`` for all paragraphs, headings and sections."""
        html = self._page()
        return (
            _TEXT_BLOCK.sub(r"<\1div", html)
            if not self._semantic and self._chance(0.25)
            else html
        )

    def _page(self) -> str:
        main_column = self._some(self._menu, self._advert) + self._article()
        main_column += self._some(
            self._meta, self._advert, self._sidebar, self._comments, self._form
        )
        if self._chance(0.5):
            main_column = self._box(
                "content", main_column, "main" if self._semantic else "div"
            )
        columns = [main_column, self._some(self._sidebar), self._some(self._sidebar)]
        self._dice.shuffle(columns)
        top = self._some(
            self._notice, self._header, self._advert
        ) + self._menu() * self._chance(0.7)
        bottom = self._some(
            self._comments, self._form, self._notice
        ) + self._footer() * self._chance(0.9)
        if not self._semantic and self._chance(0.25):
            rows = [
                [top or self._words(1, 6)],
                columns,
                [self._dice.choice([bottom, self._words(2, 15)])],
            ]
            return (
                "<table>"
                + "".join("<tr><td>" + "<td>".join(cells) for cells in rows)
                + "</table>"
            )
        return self._wrapped(
            top
            + self._wrapped("".join(columns))
            + bottom
            + self._some(self._notice, self._hidden)
        )

    def _article(self) -> str:
        headline = self._link(14) if self._chance(0.2) else self._words(1, 14)
        title = self._main(
            self._dice.choice(["h1"] * 8 + ["h2", "div"]), headline
        ) * self._chance(0.9)
        if self._chance(0.2):
            title = self._box("header", title + self._some(self._meta))
        tag, max_words = self._dice.choice(["p"] * 6 + ["div"]), self._dice.choice(
            [6, 40, 120, 120, 400]
        )
        blocks = [
            self._main(tag, self._prose(max_words)) for _ in range(self._number(1, 30))
        ]
        if self._chance(0.08):
            blocks = [
                self._main("div", "<br>".join(self._prose(max_words) for _ in blocks))
            ]
        for _ in range(self._number(1, 6) - 1):
            extra_block = self._insert()
            boilerplate_builders = [
                self._advert,
                self._sidebar,
                self._form,
                self._hidden,
                self._further_reading,
            ]
            extra_block += self._some(self._dice.choice(boilerplate_builders))
            blocks.insert(self._dice.randint(1, len(blocks)), extra_block)
        if self._chance(0.15):
            blocks = [self._main("p", self._words(1, 20))]
        body = "".join(blocks)
        if self._chance(0.3):
            section_size = self._number(1, 5)
            intro_size = self._dice.randint(0, 2)
            sections = (
                self._section("".join(blocks[start : start + section_size]))
                for start in range(intro_size, len(blocks), section_size)
            )
            body = "".join([*blocks[:intro_size], *sections])
        if self._chance(0.35):
            body = self._box("content", body)
        if self._chance(0.3):
            body += self._some(self._meta, self._footer, self._comments, self._notice)
        tag = "article" if self._semantic and self._chance(0.85) else "div"
        layout_weights = {
            self._box("content", title + body, tag): 72,
            title + self._box("content", body, tag): 10,
            title + body: 12,
            f'<{tag} class="post {self._dice.choice(_MISLEADING_NAMES)}">{title}{body}</{tag}>': 6,
        }
        return self._dice.choices(list(layout_weights), layout_weights.values())[0]

    def _section(self, inner_html: str) -> str:
        """Generate an article section, whose id may be a topic word that resembles a boilerplate cue."""
        tag = self._dice.choice(["section", "section", "div"])
        heading = self._main("h2", self._words(1, 6))
        if self._chance(0.5):
            return f'<{tag} id="{self._dice.choice(TOPIC_WORDS)}">{heading}{inner_html}</{tag}>'
        return f"<{tag}>{heading * self._chance(0.5)}{inner_html}</{tag}>"

    def _insert(self) -> str:
        """Generate a main-text block other than a prose paragraph, such as a heading, list or table."""
        items = "".join(
            self._main("li", self._prose(25)) for _ in range(self._number(2, 8))
        )
        row = (
            "<tr>"
            + "".join(
                self._main("td", self._words(1, 5)) for _ in range(self._number(2, 4))
            )
            + "</tr>"
        )
        return self._dice.choice(
            [
                self._main("h2", self._words(1, 9)),
                self._main("h3", self._words(1, 9)),
                f'<h2 id="{self._dice.choice(TOPIC_WORDS)}" {MAIN_TEXT_ATTRIBUTE}>{self._words(1, 9)}</h2>',
                self._main(self._dice.choice(["p", "p", "h2"]), self._link(12)),
                f"<ul>{items}</ul>",
                f"<table>{row * self._number(1, 4)}</table>",
                f"<blockquote>{self._main('p', self._prose(60))}</blockquote>",
                f"<figure>{self._main('figcaption', self._words(2, 20))}</figure>",
                self._main("pre", self._words(3, 60)),
            ]
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(3))

    def _header(self) -> str:
        tag = self._dice.choice(["div", "div", "p", "h1"])
        site_name = self._dice.choice([self._link(3), self._words(1, 4)])
        return self._box(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self._some(self._line, self._menu, self._form),
        )

    def _footer(self) -> str:
        return self._box("footer", self._some(self._menu, self._line) + self._line())

    def _sidebar(self) -> str:
        def build_teasers() -> str:
            tag = "article" if self._semantic and self._chance(0.3) else "div"
            return "".join(
                f"<{tag}><h3>{self._link(9)}</h3>{self._line()}</{tag}>"
                for _ in range(self._number(1, 4))
            )

        return self._box(
            "sidebar",
            self._heading()
            + self._dice.choice([self._links(9), build_teasers(), self._line(60)]),
        )

    def _further_reading(self) -> str:
        return f'<div id="{self._dice.choice(TOPIC_WORDS)}">{self._heading()}{self._links(9)}</div>'

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._dice.choice(
                [self._line(), self._line() + self._link(3), self._link(12)]
            ),
        )

    def _notice(self) -> str:
        action = self._dice.choice(
            ["", self._link(3), f"<button>{self._words(1, 2)}</button>"]
        )
        return self._box("notice", self._line(50) + action)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 5)}</label><input>" * self._dice.randint(0, 2)
        inner_html = (
            self._heading()
            + self._some(self._line)
            + f"{fields}<button>{self._words(1, 2)}</button>"
        )
        return (
            self._box("form", inner_html, "form")
            if self._chance(0.6)
            else self._box("form", f"<form>{inner_html}</form>")
        )

    def _comments(self) -> str:
        tag = self._dice.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        show_author = self._chance(0.7)

        def build_comment() -> str:
            text = self._words(4, 150)
            author = self._dice.choice([self._link(2), self._words(1, 4)])
            return self._box(
                "comments", f"<div>{author}</div>" * show_author + f"<p>{text}</p>", tag
            )

        comments = "".join(build_comment() for _ in range(self._number(1, 10)))
        inner_html = (
            self._heading()
            + (f"<ol>{comments}</ol>" if tag == "li" else comments)
            + self._some(self._form)
        )
        return self._box("comments", inner_html, "section")

    def _meta(self) -> str:
        return self._box(
            "meta",
            self._dice.choice([self._links(2), f"{self._words(1, 4)} {self._link(2)}"]),
        )

    def _hidden(self) -> str:
        return f"<div hidden>{self._line(80)}</div>"

    def _box(self, cue: str, inner_html: str, tag: str = "div") -> str:
        """Wrap HTML in a container whose class or id indicates ``cue`` with a site-specific probability."""
        tag = (
            _SEMANTIC_TAGS.get(cue, tag)
            if self._semantic and self._chance(0.85)
            else tag
        )
        is_descriptive = self._chance(
            self._telling * (1 if tag in ("div", "section") else 0.4)
        )
        name = self._dice.choice(TOKEN_CUES[cue].split()) if is_descriptive else "box"
        name += self._dice.choice(["-content", "box", *[""] * 8]) * is_descriptive
        return f'<{tag} {self._dice.choice(["class", "class", "class", "id"])}="{name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        """Add up to two layout wrappers, some with misleading class names."""
        for _ in range(self._dice.choice([0, 0, 1, 2])):
            class_name = self._dice.choice(
                ["wrap"] * 14 + ["site-content", *_MISLEADING_NAMES]
            )
            tag = "form" if self._chance(0.03) else "div"
            inner_html = f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        return inner_html

    def _main(self, tag: str, inner_html: str) -> str:
        return f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{inner_html}</{tag}>"

    def _prose(self, max_words: int) -> str:
        sentence = self._words(max(1, max_words // 40), max_words)
        return sentence + f" {self._link(4)} {self._words(2, 9)}" * self._chance(0.15)

    def _line(self, max_words: int = 30) -> str:
        return self._dice.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self._words(2, max_words)
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" * self._chance(0.6)

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._number(2, 10))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.65)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(self._busy))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["x" * self._dice.randint(3, 8)] * self._number(min_words, max_words)
        )

    def _number(self, low: int, high: int) -> int:
        """Sample a log-uniform integer between ``low`` and ``high``, inclusive."""
        return int(low * ((high + 1) / low) ** self._dice.random())

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
