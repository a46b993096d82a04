"""Generate synthetic training pages from random layouts, for use when no labelled pages are available.

Article and boilerplate use the same source text, so they differ only in structure. Layouts range from
semantic HTML through divs with descriptive class names to generic divs and tables, and include common hard
cases: boilerplate inside the article, comments longer than the article, and wrappers with misleading class names.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape

from listpulse.llm.html.dom import HINT_KEYWORDS, MAIN_TEXT_ATTRIBUTE

# Class names that give no hint of an element's purpose.
_GENERIC_CLASS_NAMES = "block box col container grid inner item layout module page panel row section wrap wrapper".split()


class Layout:
    """Generates a page with a random style determined by ``seed`` and text sampled from ``words``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._rng = rng = random.Random(seed)
        self._words = [escape(word) for word in words] or ["text"]
        self._semantic = rng.choice([0, 0, 0.5, 1, 1])
        self._named = rng.choice([0, 0.5, 0.9, 1, 1])
        self._paragraph_tag = rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        self._paragraph_words = rng.choice([8, 25, 50, 100])

    def page(self) -> str:
        """Return an HTML page whose main text is labelled with :data:`MAIN_TEXT_ATTRIBUTE`."""
        if self._chance(0.12):
            return self._article() if self._chance(0.4) else self._fragment()
        above_article = self._some((self._menu, 0.15), (self._advert, 0.2))
        below_article = self._some(
            (self._links, 0.3),
            (self._comments, 0.45),
            (self._form, 0.15),
            (self._advert, 0.15),
        )
        columns = [above_article + self._some((self._article, 0.95)) + below_article]
        if self._chance(0.5):
            columns = [self._box("content", "main", columns[0])]
        for _ in range(self._rng.choice([0, 0, 1, 1, 2])):
            columns.insert(self._rng.randint(0, len(columns)), self._sidebar())
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        header = self._some(
            (self._notice, 0.25),
            (self._masthead, 0.55),
            (self._menu, 0.6),
            (self._advert, 0.3),
        )
        footer = self._some(
            (self._footer, 0.85), (self._notice, 0.15), (self._form, 0.1)
        )
        return self._wrapped(header + self._wrapped("".join(columns)) + footer)

    def _fragment(self) -> str:
        """Return a few paragraphs with no surrounding boilerplate."""
        tag = self._rng.choice(["body", "body", "div", "article"])
        return f"<{tag} {MAIN_TEXT_ATTRIBUTE}>" + "".join(
            self._paragraph() for _ in range(self._rng.choice([1, 1, 2, 4]))
        )

    def _article(self) -> str:
        title = (
            self._main(self._rng.choices(["h1", "h2"], [6, 1])[0], 2, 12)
            if self._chance(0.88)
            else ""
        )
        if title and self._chance(0.2):
            title = self._box("top", "header", title)
        boilerplate_rate = self._rng.choice([0, 0, 0.1, 0.25])
        parts = [self._paragraph()]
        for _ in range(self._rng.choice([0, 1, 2, 3, 5, 8, 14])):
            if self._chance(boilerplate_rate):
                parts.append(self._interruption())
            parts.append(
                self._paragraph() if self._chance(0.75) else self._special_block()
            )
        if self._chance(0.2):
            tag = self._rng.choice(["section", "div"])
            section_size = self._rng.randint(1, 4)
            sections = [
                "".join(parts[start : start + section_size])
                for start in range(0, len(parts), section_size)
            ]
            parts = [
                f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{section}</{tag}>"
                for section in sections
            ]
        body = "".join(parts)
        if self._chance(0.35):
            body = self._box("content", "section", body, MAIN_TEXT_ATTRIBUTE)
        footer = self._some(
            (self._share_bar, 0.15),
            (self._footer, 0.08),
            (self._comments, 0.12),
            (self._links, 0.08),
        )
        if self._chance(0.1):
            return title + self._box(
                "content", "article", body + footer, MAIN_TEXT_ATTRIBUTE
            )
        if self._paragraph_tag != "br" and self._chance(0.08):
            return title + body + footer
        use_misleading_hint = title and self._chance(0.04)
        return self._box(
            "side" if use_misleading_hint else "content",
            "article",
            title + body + footer,
            MAIN_TEXT_ATTRIBUTE,
        )

    def _interruption(self) -> str:
        """Return a boilerplate block to insert inside the article.

        Adverts and notices use ``named=1``, since only a descriptive class name distinguishes them from a paragraph.
        """
        if self._chance(0.6):
            return self._rng.choice([self._advert, self._advert, self._notice])(named=1)
        return self._rng.choice([self._links, self._form])()

    def _paragraph(self) -> str:
        text = self._text(1, 2 * self._paragraph_words)
        for _ in range(self._rng.choice([0, 0, 0, 1, 2])):
            text += f" {self._link(1, 4)} {self._text(3, self._paragraph_words)}"
        if self._chance(0.03):
            text = f"{self._text(1, 5)} {self._link(4, 15)}."
        if self._chance(0.04):
            hint, label_attribute = self._rng.choice(
                [("advert", ""), ("action", ""), ("content", MAIN_TEXT_ATTRIBUTE)]
            )
            text += f' <span class="{self._name(hint)}" {label_attribute}>{self._text(1, 8)}</span> {self._text(1, 20)}'
        tag = self._paragraph_tag
        return (
            f"{text}<br><br>"
            if tag == "br"
            else f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{text}</{tag}>"
        )

    def _special_block(self) -> str:
        kind = self._rng.choice(
            ["h2", "h3", "ul", "ul", "quote", "pre", "table", "figure"]
        )
        num_items = self._rng.randint(2, 4)
        if kind == "ul":
            return (
                f"<ul>{''.join(self._main('li', 1, 20) for _ in range(num_items))}</ul>"
            )
        if kind == "table":
            rows = [
                "<tr>" + self._main("td", 1, 6) + self._main("td", 1, 6)
                for _ in range(num_items)
            ]
            return f"<table>{''.join(rows)}</table>"
        if kind == "quote":
            return f"<blockquote>{self._main('p', 5, 50)}</blockquote>"
        if kind == "figure":
            return f"<figure><img>{self._main('figcaption', 3, 15)}</figure>"
        return self._main(kind, 1, 60 if kind == "pre" else 9)

    def _masthead(self) -> str:
        tag = self._rng.choice(["h1", "div", "div", "p"])
        site_name = f"<{tag}>{self._link(1, 3) if self._chance(0.6) else self._text(1, 4)}</{tag}>"
        return self._box(
            "top",
            "header",
            site_name
            + self._some((self._line, 0.35), (self._menu, 0.5), (self._form, 0.2)),
        )

    def _menu(self) -> str:
        return self._box("menu", "nav", self._link_list(2))

    def _links(self) -> str:
        return self._box(
            "side", "aside", self._some((self._heading, 0.7)) + self._link_list(10)
        )

    def _share_bar(self) -> str:
        return self._box("action", "div", self._link_list(2))

    def _sidebar(self) -> str:
        components = [
            (self._links, 0.7),
            (self._prose, 0.5),
            (self._teasers, 0.25),
            (self._advert, 0.3),
            (self._form, 0.2),
        ]
        return self._box("side", "aside", self._some(*components))

    def _teasers(self) -> str:
        teasers = (
            f"<h3>{self._link(3, 9)}</h3>{self._line()}"
            for _ in range(self._rng.randint(1, 3))
        )
        return "".join(self._box("side", "article", teaser) for teaser in teasers)

    def _advert(self, named: float = 0.6) -> str:
        content = self._rng.choice([self._text(1, 40), self._link(2, 15), self._line()])
        return self._box(
            "advert", self._rng.choice(["div", "div", "aside"]), content, named=named
        )

    def _notice(self, named: float = 0.6) -> str:
        actions = self._rng.choice(["", "<button>OK</button>", f" {self._link(1, 3)}"])
        if self._chance(0.2):
            return f'<p class="{self._name("notice")}">{self._text(4, 50)}{actions}</p>'
        return self._box(
            "notice",
            "div",
            self._rng.choice([self._text(6, 60), self._line()]) + actions,
            named=named,
        )

    def _form(self) -> str:
        fields = (
            self._some((self._heading, 0.4), (self._line, 0.6))
            + "<input><button>Send</button>"
        )
        return self._box("action", "form", fields)

    def _comments(self) -> str:
        tag = self._rng.choice(["div", "div", "article", "li"])
        has_byline = self._chance(0.75)
        use_hint = self._chance(0.6)
        render_author = self._rng.choice([self._link, self._text])
        wrap_text = self._chance(0.25)
        comments = []
        for _ in range(self._rng.choice([1, 2, 3, 5, 9])):
            byline = f"<div>{render_author(1, 4)}</div>" if has_byline else ""
            text = "".join(
                f"<p>{self._text(3, 110)}</p>"
                for _ in range(self._rng.choice([1, 1, 1, 2]))
            )
            text = self._box("content", "blockquote", text) if wrap_text else text
            comments.append(
                self._box("comments" if use_hint else None, tag, byline + text)
            )
        heading = self._some((self._heading, 0.7))
        return self._box(
            "comments",
            "section",
            heading + "".join(comments) + self._some((self._form, 0.3)),
            named=0.6,
        )

    def _footer(self) -> str:
        text = (
            self._text(2, 40)
            if self._chance(0.4)
            else self._some((self._line, 0.8), (self._prose, 0.2))
        )
        return self._box("bottom", "footer", text + self._some((self._menu, 0.4)))

    def _prose(self) -> str:
        return self._some((self._heading, 0.6)) + f"<p>{self._text(15, 90)}</p>"

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>"

    def _line(self) -> str:
        return f"<p>{self._text(3, 30)}</p>"

    def _link_list(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in range(self._rng.randint(1, 6))]
        if self._chance(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._rng.choice([" ", " | "]).join(links)

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._text(min_words, max_words)}</a>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        return (
            f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{self._text(min_words, max_words)}</{tag}>"
        )

    def _wrapped(self, content: str) -> str:
        for _ in range(self._rng.choice([0, 0, 1, 1, 2])):
            misleading_hint = (
                self._rng.choice(["side", "top", "menu", "advert"])
                if self._chance(0.12)
                else None
            )
            content = self._box(
                misleading_hint or self._rng.choice([None, None, "content"]),
                "div",
                content,
            )
        return f"<form>{content}</form>" if self._chance(0.015) else content

    def _box(
        self,
        hint: str | None,
        tag: str,
        content: str,
        label_attribute: str = "",
        named: float = 0,
    ) -> str:
        """Wrap ``content`` in an element that may use a semantic tag and a descriptive class, depending on the page style."""
        tag = tag if self._chance(self._semantic) else "div"
        use_hint = hint and self._chance(
            max(self._named, named) * (1 if tag in ("div", "section") else 0.4)
        )
        return f'<{tag} class="{self._name(hint if use_hint else None)}" {label_attribute}>{content}</{tag}>'

    def _name(self, hint: str | None) -> str:
        class_name = self._rng.choice(
            HINT_KEYWORDS[hint].split() if hint else _GENERIC_CLASS_NAMES
        )
        return (
            f"{self._name('content')}-{class_name}"
            if hint and self._chance(0.12)
            else class_name
        )

    def _some(self, *components: tuple) -> str:
        """Render each component with its given probability and concatenate the results in random order."""
        rendered = [
            render() for render, probability in components if self._chance(probability)
        ]
        return "".join(self._rng.sample(rendered, len(rendered)))

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = self._rng.randint(min_words, max_words)
        start = self._rng.randrange(len(self._words))
        return " ".join(
            self._words[(start + offset) % len(self._words)]
            for offset in range(num_words)
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
