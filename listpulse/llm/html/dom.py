"""Parse HTML pages, including malformed ones, into flat arrays of DOM nodes.

A node is a block element, an inline element whose attributes hint at its purpose, or a *text run*: the
text between two such tags. Nodes are indexed in document order, so a subtree is a contiguous index range.
Content that a browser would not render as text (scripts, styles, form controls, hidden elements) is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

# In training pages, this attribute labels the elements whose direct text is main text.
MAIN_TEXT_ATTRIBUTE = "data-main-text"

# Node kinds and the HTML tags that map to each.
TAGS_BY_KIND = {
    "run": "",
    "page": "",
    "inline": "",
    "box": "div section center details dialog fieldset address hgroup",
    "article": "article",
    "main": "main",
    "header": "header",
    "footer": "footer",
    "nav": "nav menu",
    "aside": "aside",
    "form": "form",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption caption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
}

# Keywords in an element's class, id, role or label that hint at its purpose, grouped by category.
HINT_KEYWORDS = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb crumbs mainmenu mainnav menu menubar nav navbar navigation pager pagination toolbar topnav",
    "top": "banner head header hdr masthead top topbar",
    "bottom": "bottom colophon contentinfo copyright foot footer ftr legal",
    "side": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad adbox ads adsbygoogle adslot adunit adv advert promo promoted promotion sponsor",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice overlay paywall popup",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "action": "login newsletter search share sharing signup social subscribe tags",
}

_KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(TAGS_BY_KIND)}
_BLOCK_TAG_KINDS = {
    tag: _KIND_IDS[kind] for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}

# From the HTML standard: void elements, raw text elements, and elements that render no body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes xmp".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_CONTROLS = frozenset("button input select textarea".split())
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Every alternative can also match up to the end of the input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Long hint keywords also match as substrings of compound names, such as "cookiebar".
_LONG_HINT_PATTERN = re.compile(
    "(?!commentary)(?:{})".format(
        "|".join(word for word in _HINT_BITS if len(word) > 5)
    )
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated names, and modifiers that describe an element's contents rather than its purpose, such as "has-comments".
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?=[a-zA-Z]*\d+[a-zA-Z])[a-zA-Z\d]+|\b(?:has|no|with|without|tag|category)[-_]\S+"
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class DomForest:
    """The DOM nodes of a batch of pages, in columnar form.

    Attributes:
        roots: the root index of each page, followed by the total node count.
        parents: each node's parent index. A root is its own parent.
        stops: the exclusive end index of each node's subtree.
        depths: each node's depth; 0 for a root.
        kinds: indices into :data:`TAGS_BY_KIND`.
        hints: a bitmask with one bit per category in :data:`HINT_KEYWORDS`.
        marked: 1 for an element with :data:`MAIN_TEXT_ATTRIBUTE` and for the text runs directly inside it.
        controls: the number of form controls directly inside the node.
        linked: the number of characters of a text run that are inside links.
        blocks: block ids; text runs with the same id belong to the same block of text.
        texts: the text of each run, with character references decoded; empty for elements.
    """

    roots: np.ndarray
    parents: np.ndarray
    stops: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    marked: np.ndarray
    controls: np.ndarray
    linked: np.ndarray
    blocks: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        """Parse one or more pages into a forest. Runs in linear time regardless of nesting depth."""
        builder, roots = _DomBuilder(), []
        for page in pages:
            roots.append(len(builder.nodes))
            builder.add_page(page)
        columns = np.array(builder.nodes, np.int64).T.copy()
        return cls(np.array([*roots, len(builder.nodes)]), *columns, builder.texts)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.stops] - prefix_sums[:-1]

    def path_counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes set in ``mask`` on the path from the root to each node, inclusive."""
        return np.cumsum(
            mask - np.bincount(self.stops[mask], minlength=len(mask) + 1)[:-1]
        )

    def is_kind(self, kind: str) -> np.ndarray:
        """Return a boolean mask of the nodes of the given kind."""
        return self.kinds == _KIND_IDS[kind]


class _DomBuilder:
    """Builds nodes from tags, closing elements as a browser would. Each node is a list of DomForest column values."""

    _STOP, _MARKED, _CONTROLS = 1, 5, 6

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._path: list[int] = []
        self._open: list[tuple[str, int | None, bool]] = []
        self._places: dict[str, list[int]] = {}
        self._pending: list[str] = []
        self._described: dict[str, tuple[int, bool, bool]] = {}
        self._hidden = self._linked = self._block = 0

    def add_page(self, html: str) -> None:
        self._push("", _KIND_IDS["page"], False)
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            closing_slash, tag, attributes = match.groups()
            position = match.end()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag := tag.lower(), attributes)
                if tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                    end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                        html, position
                    )
                    position = end_match.start() if end_match else len(html)
        self._text(html[position:])
        self._close_from(0)

    def _text(self, raw_text: str) -> None:
        if not self._hidden:
            self._pending.append(
                text := _decode_char_refs(raw_text) if "&" in raw_text else raw_text
            )
            if self._places.get("a"):
                self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        kind = _BLOCK_TAG_KINDS.get(tag)
        if (kind or tag == "hr") and self._places.get("p"):
            self._close_from(self._places["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_index > scope_index:
                self._close_from(close_index)
        if tag == "a" and self._places.get("a"):
            self._end("a")
        if tag in _CONTROLS:
            self.nodes[self._path[-1]][self._CONTROLS] += 1
        if tag in ("br", "hr"):
            self._text(" ")
        if tag == "body" and MAIN_TEXT_ATTRIBUTE in attributes:
            self.nodes[self._path[0]][self._MARKED] = True
        if (
            tag in _VOID_TAGS
            or tag in _RAW_TEXT_TAGS
            or tag in ("html", "head", "body")
            or (not kind and attributes.endswith("/"))
        ):
            return
        if attributes not in self._described:
            self._described[attributes] = _parse_attributes(attributes)
        hints, hidden, marked = self._described[attributes]
        kind = kind or (_KIND_IDS["inline"] if hints or marked else None)
        self._push(
            tag,
            None if self._hidden else kind,
            hidden or tag in _NON_CONTENT_TAGS,
            hints,
            marked,
        )

    def _end(self, tag: str) -> None:
        stack_index = self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        if stack_index < 0:
            self._text(" " if tag in ("p", "br") else "")
        elif (
            tag in _BLOCK_TAG_KINDS
            or stack_index > self._innermost(("#block",))
            or self._open[stack_index][1:] != (None, False)
        ):
            self._close_from(stack_index)
        else:
            # Closing a plain inline element does not close the block elements opened inside it.
            self._places[tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [indices[-1] for tag in tags if (indices := self._places.get(tag))],
            default=-1,
        )

    def _push(
        self,
        tag: str,
        kind: int | None,
        hidden: bool,
        hints: int = 0,
        marked: bool = False,
    ) -> None:
        if kind:
            self._flush(kind)
            self._path.append(self._add_node(kind, hints, marked, ""))
        for name in (tag, "#block") if tag in _BLOCK_TAG_KINDS else (tag,):
            self._places.setdefault(name, []).append(len(self._open))
        self._open.append((tag, kind, hidden))
        self._hidden += hidden

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, kind, hidden = self._open.pop()
            for name in (tag, "#block") if tag in _BLOCK_TAG_KINDS else (tag,):
                if self._places[name][-1:] == [len(self._open)]:
                    self._places[name].pop()
            self._hidden -= hidden
            if kind:
                self._flush(kind)
                self.nodes[self._path.pop()][self._STOP] = len(self.nodes)

    def _flush(self, boundary_kind: int) -> None:
        """Flush the buffered text run at the start or end of a node of kind ``boundary_kind``."""
        text = "".join(self._pending)
        if text.strip():
            self._add_node(
                _KIND_IDS["run"], 0, self.nodes[self._path[-1]][self._MARKED], text
            )
        self._block += boundary_kind != _KIND_IDS["inline"] or text.isspace()
        self._pending.clear()
        self._linked = 0

    def _add_node(self, kind: int, hints: int, marked: int, text: str) -> int:
        node_id = len(self.nodes)
        parent = self._path[-1] if self._path else node_id
        self.nodes.append(
            [
                parent,
                node_id + 1,
                len(self._path),
                kind,
                hints,
                marked,
                0,
                self._linked,
                self._block,
            ]
        )
        self.texts.append(text)
        return node_id


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references.

    Long numeric references are truncated first: Python rejects integers with thousands of digits, and
    eight digits are already outside the Unicode range.
    """
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _parse_attributes(attributes: str) -> tuple[int, bool, bool]:
    """Return an element's hint bitmask, whether it is hidden, and whether it is labelled as main text."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        [
            values[name]
            for name in ("class", "id", "role", "aria-label", "itemprop")
            if name in values
        ]
    )
    words = " ".join(
        _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
    ).lower()
    hints = sum(
        {
            _HINT_BITS.get(word, 0)
            for word in (*words.split(), *_LONG_HINT_PATTERN.findall(words))
        }
    )
    return (
        hints,
        "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
        MAIN_TEXT_ATTRIBUTE in values,
    )
