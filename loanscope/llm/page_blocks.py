"""Parse a web page into text blocks, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption hgroup".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form search menu dialog address fieldset".split()
)
LANDMARK_TAGS = frozenset("main article".split())
CONTAINER_TAGS = (
    BOILERPLATE_TAGS
    | LANDMARK_TAGS
    | frozenset("html body section div center details summary".split())
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea label".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "th": ({"th", "td"}, {"tr", "table"}),
    "td": ({"th", "td"}, {"tr", "table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead banner footer contentinfo copyright
    sidebar aside complementary widget related recommended trending share sharing social
    notice alert cookie cookies consent gdpr popup modal dialog disclaimer newsletter subscribe signup login
    ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored
    comment comments commentlist reply replies respond discussion
    """.split())
# Keywords indicating that a name describes a layout or topic, not boilerplate, e.g. "has-sidebar" or "tag-social".
MODIFIER_KEYWORDS = frozenset("has with without no tag category".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block elements from the root, with totals for the text blocks directly under it.

    ``marks`` holds the boilerplate keywords found in the last element's class, id or role.
    """

    tag: str
    parent: TagPath | None
    marks: frozenset[str] = frozenset()
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_punctuation: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict)


class TextBlock(NamedTuple):
    path: TagPath
    text: str
    n_link_chars: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths (parents before children) and its visible text blocks in document order."""
    parser = _BlockParser()
    # Truncate numeric character references to stay within Python's int conversion limit.
    # Eight digits already exceed the maximum code point.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return parser.paths, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    is_unread: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths = [TagPath("html", None)]
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("", self.paths[0], False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        attr_map = dict(attrs)
        classes, keywords, is_hidden = (
            _parse_attributes(tag, attr_map) if attr_map else ("", frozenset(), False)
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
            path = self._path_to(
                attr_map["role"] if attr_map.get("role") in LANDMARK_TAGS else tag,
                classes,
                keywords,
            )
        else:
            # Syntax-highlighted code uses span classes such as "comment", which are content, not boilerplate.
            is_boilerplate = bool(keywords) and not (
                self._n_open["pre"] or self._n_open["code"]
            )
            path = self._stack[-1].path
            is_hidden = is_hidden or is_boilerplate or tag in SKIPPED_TAGS
        self._stack.append(
            _OpenElement(tag, path, is_hidden or self._stack[-1].is_unread)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > target_depth:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._parts.append(data)
            if self._n_open["a"]:
                self._n_link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, like browsers do. The base class would reject the page."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard any truncated trailing tag or comment and flush the last block."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _path_to(self, tag: str, classes: str, keywords: frozenset[str]) -> TagPath:
        parent = self._stack[-1].path
        key = (tag, classes, keywords)
        if key not in parent.children:
            parent.children[key] = TagPath(tag, parent, keywords)
            self.paths.append(parent.children[key])
        return parent.children[key]

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        if any(self._n_open[tag] for tag in tags_to_close):
            nearest = next(
                tag
                for tag, _, _ in reversed(self._stack)
                if tag in tags_to_close or tag in boundary_tags
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)

    def _end_block(self) -> None:
        if self._parts:
            # Split as bytes to preserve non-breaking spaces, as browsers do.
            text = b" ".join("".join(self._parts).encode().split()).decode()
            if text.strip():
                self.blocks.append(
                    TextBlock(
                        self._stack[-1].path, text, min(self._n_link_chars, len(text))
                    )
                )
            self._parts, self._n_link_chars = [], 0


def _parse_attributes(
    tag: str, attrs: dict[str, str | None]
) -> tuple[str, frozenset[str], bool]:
    """Return an element's normalized classes (digits removed), its boilerplate keywords and whether it is hidden."""
    classes, keywords = _parse_names(attrs.get("class") or "")
    # Ignore heading ids: they are generated from the heading text and do not indicate the element's role.
    for key in ("role",) if tag in HEADING_TAGS else ("id", "role"):
        keywords |= _parse_names(attrs.get(key) or "")[1]
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return (
        classes,
        keywords,
        is_hidden or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")),
    )


@lru_cache(maxsize=4096)
def _parse_names(names: str) -> tuple[str, frozenset[str]]:
    tokenized_names = [
        [word.lower() for word in _NAME_WORDS.findall(name)] for name in names.split()
    ]
    keywords = BOILERPLATE_KEYWORDS & {
        word
        for words in tokenized_names
        if MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words
    }
    return " ".join("-".join(words) for words in tokenized_names), keywords
