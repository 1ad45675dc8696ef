"""Main-text extraction from web pages by tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013)."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from loanscope.llm.batches import utf8, with_arrow_columns
from loanscope.llm.page_blocks import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    LANDMARK_TAGS,
    PROSE_TAGS,
    TagPath,
    parse_blocks,
)

# Fraction of a container's ratios inherited by prose nested one container deeper.
INHERITED_SHARE = 0.75
# Weight multipliers for text inside <main>, an <article>, the headline's container and the <article> with the headline.
LANDMARK_WEIGHTS = {"main": 4, "article": 4, "headline": 4, "lead article": 32}
MAX_LINK_SHARE = 0.6

_ROOT_TAGS = ("html", "body")
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add each page's main ``text`` and its ``n_chars`` (code points), replacing input columns of those names.

    A page's blocks are grouped by tag path. Each path gets a text ratio and a punctuation ratio; both are smoothed over
    related paths and then combined into one score. Paths scoring at least ``threshold`` times the page's top score
    (ties included) are content, unless they are mostly links. Anything marked up as a menu, header, footer, sidebar,
    notice, advert, form or comment is excluded. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined by newlines; ``<br>`` ends a block.

    Null or empty ``html``, or a page without content, produces an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. Returns one row per input row, including duplicates, without a
    shuffle.
    """

    def extract(htmls: pa.Array) -> dict[str, list]:
        texts = [
            main_text(html.decode(errors="replace"), threshold)
            for html in htmls.to_pylist()
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_arrow_columns(pages, extract, "text string, n_chars long", utf8("html"))


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the content blocks of one page, joined by newlines."""
    paths, blocks = parse_blocks(html)
    for path, text, n_link_chars in blocks:
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_link_chars += n_link_chars
        path.n_punctuation += len(_PUNCTUATION.findall(text))

    headers = _article_headers(paths)
    weights = _weights(paths, _non_boilerplate_paths(paths, headers))
    text_ratios = _smooth_ratios(
        paths, headers, weights, lambda path: path.n_chars - path.n_link_chars
    )
    punctuation_ratios = _smooth_ratios(
        paths, headers, weights, lambda path: path.n_punctuation + 1
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punctuation_ratios[path])
        for path in weights
    }
    min_score = threshold * max(scores.values(), default=0.0)
    return "\n".join(
        text for path, text, _ in blocks if path in scores and scores[path] >= min_score
    )


def _subtree_totals(
    paths: list[TagPath], metric: Callable[[TagPath], int]
) -> dict[TagPath | None, int]:
    """Sum ``metric`` over each path and its descendants. The ``None`` key holds the page total."""
    totals = defaultdict(int)
    for path in reversed(paths):
        totals[path] += metric(path)
        totals[path.parent] += totals[path]
    return totals


def _article_headers(paths: list[TagPath]) -> set[TagPath]:
    """Return the containers of article-level headers, which hold the article's title rather than the site's."""
    in_landmark, headers = set(), set()
    for path in paths:
        if path.tag in LANDMARK_TAGS or path.parent in in_landmark:
            in_landmark.add(path)
            markers = path.marks | (BOILERPLATE_TAGS & {path.tag})
            is_plain = not markers and path.tag not in LANDMARK_TAGS
            if markers == {"header"} or (is_plain and path.parent in headers):
                headers.add(path)
    return headers


def _non_boilerplate_paths(paths: list[TagPath], headers: set[TagPath]) -> set[TagPath]:
    """Return the paths outside boilerplate elements, plus the titles in ``headers``.

    An element containing a headline and most of the page's text is treated as a wrapper. An article nested in the
    article with the headline is treated as a comment.
    """
    n_chars = _subtree_totals(
        paths,
        lambda path: (
            0 if path.tag in HEADING_TAGS else path.n_chars - path.n_link_chars
        ),
    )
    n_headlines = _subtree_totals(paths, lambda path: path.tag == "h1")

    candidates = {paths[0]}
    reachable_headers = set()
    in_lead_article = set()
    for path in paths[1:]:
        if path.parent in in_lead_article or (
            path.tag == "article" and n_headlines[path]
        ):
            in_lead_article.add(path)
        if path in headers and (
            path.parent in candidates or path.parent in reachable_headers
        ):
            reachable_headers.add(path)
        is_wrapper = path.tag in (*_ROOT_TAGS, "main") or (
            n_headlines[path] and 2 * n_chars[path] > n_chars[None]
        )
        is_marked = path.tag == "form" or (path.marks and path.tag != "h1")
        is_comment = (
            path.tag == "article"
            and path.parent in in_lead_article
            and not n_headlines[path]
        )
        is_boilerplate = (
            not is_wrapper if is_marked else path.tag in BOILERPLATE_TAGS or is_comment
        )
        is_title = path in reachable_headers and path.tag in HEADING_TAGS
        if (
            path.tag == "main"
            or is_title
            or (path.parent in candidates and not is_boilerplate)
        ):
            candidates.add(path)
    return candidates


def _weights(paths: list[TagPath], candidates: set[TagPath]) -> dict[TagPath, float]:
    """Return the weight that converts each candidate's total to a ratio: the geometric mean of total and block mean.

    Excludes link-heavy paths, and subheadings of sections that contain only links and boilerplate.
    """
    n_headlines = _subtree_totals(paths, lambda path: path.tag == "h1")
    landmarks, weights = defaultdict(frozenset), {}
    for path in paths:
        has_headline = any(child.tag == "h1" for child in path.children.values())
        is_lead_article = path.tag == "article" and n_headlines[path]
        labels = {
            path.tag,
            "headline" if has_headline else "",
            "lead article" if is_lead_article else "",
        }
        landmarks[path] = landmarks[path.parent] | (labels & LANDMARK_WEIGHTS.keys())
        is_link_heavy = path.n_link_chars > MAX_LINK_SHARE * path.n_chars
        if (
            path.n_blocks
            and path in candidates
            and (
                not is_link_heavy or (path.tag == "h1" and "article" in landmarks[path])
            )
        ):
            weights[path] = math.prod(
                map(LANDMARK_WEIGHTS.get, landmarks[path])
            ) / math.sqrt(path.n_blocks)

    n_text_paths = _subtree_totals(
        paths, lambda path: path.n_blocks and path.tag not in HEADING_TAGS
    )
    n_weighted_paths = _subtree_totals(
        paths, lambda path: path in weights and path.tag not in _SUBHEADINGS
    )
    boilerplate_sections = {
        path for path in candidates if n_text_paths[path] and not n_weighted_paths[path]
    }
    return {
        path: weight
        for path, weight in weights.items()
        if path.parent not in boilerplate_sections
    }


def _smooth_ratios(
    paths: list[TagPath],
    headers: set[TagPath],
    weights: dict[TagPath, float],
    metric: Callable[[TagPath], int],
) -> dict[TagPath, float]:
    """Smooth ratios over the tree so that headings, lists and short paragraphs are kept or dropped with their article.

    Paths in the same container pool their ratios, and prose inherits a fraction from its ancestor containers. Headings
    and ``<article>`` elements take the highest pooled ratio within their container, and prose also takes that of
    sibling paragraphs written as ``<div>``.
    """
    container: dict[TagPath, TagPath] = {}
    pooled = defaultdict(float)
    inherited = defaultdict(float)
    subtree_max = defaultdict(float)
    for path in paths:
        is_layout_cell = path.tag == "td" and path.children
        pools_with_parent = path in headers or (
            path.tag in PROSE_TAGS and not is_layout_cell
        )
        container[path] = container[path.parent] if pools_with_parent else path
        pooled[container[path]] += weights.get(path, 0.0) * metric(path)
    for path in reversed(paths):
        subtree_max[path] = max(subtree_max[path], pooled[path])
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    for path in paths:
        if container[path] is path and path.tag not in _ROOT_TAGS:
            own_ratio = subtree_max[path] if path.tag == "article" else pooled[path]
            child_ratios = (
                pooled[child] for child in path.children.values() if child.n_blocks > 1
            )
            inherited[path] = max(
                own_ratio,
                INHERITED_SHARE * inherited[container[path.parent]],
                *child_ratios,
            )

    def compute_ratio(path: TagPath) -> float:
        enclosing = container[path]
        inherited_ratio = inherited[enclosing] if path.tag in PROSE_TAGS else 0.0
        return max(
            pooled[enclosing],
            inherited_ratio,
            subtree_max[enclosing] if path.tag in HEADING_TAGS else 0.0,
        )

    return {path: compute_ratio(path) for path in weights}
