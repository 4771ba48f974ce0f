"""Main text extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's
density is its characters per tag, with a penalty for links. The node with the highest sum of child
densities is selected as content, and the minimum density on its path to the body is the threshold
for additional content.

Density alone can rank long comments or notices above a short article. To avoid this, elements
marked up as boilerplate are removed first, and the search starts around the headline or an article
landmark.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.arrays import slice_by_text_size
from tapeloom.llm.dom import HEADING_TAGS, Node, parse

# Tags, ARIA roles and class/id keywords that identify non-article content.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_LANDMARK_TAGS = ("article", "main")
# These elements hold only part of an article. If one scores highest, its container is used instead.
_CONTENT_PART_TAGS = frozenset("blockquote dd dl figure li ol pre section ul".split())

# Minimum density sum, as a fraction of the highest, for an additional subtree to count as content.
_EXTRA_CONTENT_RATIO = 0.3
# Within content, a block with multiple links is treated as a menu above this link density.
_MAX_LINK_DENSITY = 0.6


def with_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Extract the :func:`main_blocks` of ``html`` into ``text``, replacing that column if present.

    Each page is processed independently and in full. Null pages and pages without main text produce
    an empty string. Ties between subtrees go to the outer or earlier one.
    """

    @F.arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_text_size(batch):
                blocks = map(main_blocks, batch[row_slice].fill_null("").to_pylist())
                yield pa.array(map(separator.join, blocks), pa.string())

    return pages.withColumn("text", extract_main_text("html"))


def main_blocks(page: str) -> list[str]:
    """Return the article's text blocks in document order, with whitespace normalized."""
    nodes = parse(page)
    visible = _remove_boilerplate(nodes)
    densities = _TextDensities(nodes, visible)
    is_content = [False] * len(nodes)
    for root in densities.content_roots():
        is_content[root.index] = True
    blocks, current_block = [], None
    for node in visible[1:]:
        is_content[node.index] |= is_content[
            node.parent.index
        ] and not densities.is_menu(node)
        if node.block is not current_block:
            current_block = node.block
            blocks.append([])
        if is_content[node.index] and node.tag in ("", "br"):
            blocks[-1].append(" " if node.tag else node.content)
    return [text for parts in blocks if (text := " ".join("".join(parts).split()))]


def _remove_boilerplate(nodes: Sequence[Node]) -> list[Node]:
    """Drop boilerplate subtrees, keeping any element that wraps the article."""
    counted_tags = ("h1", "article", "main", "p")
    prefix_sums = [
        [0, *accumulate(node.tag == tag for node in nodes)] for tag in counted_tags
    ]

    def wraps_article(node: Node) -> bool:
        n_headlines, n_articles, n_mains, n_paragraphs = (
            sums[node.end] - sums[node.index] for sums in prefix_sums
        )
        has_most_paragraphs = 2 * n_paragraphs > max(2, prefix_sums[-1][-1])
        has_article = n_headlines > 0 and (n_articles > 0 or has_most_paragraphs)
        return (
            has_article or n_mains > 0 or (node.tag == "form" and has_most_paragraphs)
        )

    visible, index, article_end = [nodes[0]], 1, 0
    while index < len(nodes):
        node = nodes[index]
        if (
            node.tag
            and _is_boilerplate(node, index < article_end)
            and not wraps_article(node)
        ):
            index = node.end
            continue
        if node.tag in _LANDMARK_TAGS:
            article_end = max(article_end, node.end)
        visible.append(node)
        index += 1
    return visible


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    is_article_header = in_article and node.tag == "header"
    if node.tag in _NON_TEXT_TAGS or (
        node.tag in _BOILERPLATE_TAGS and not is_article_header
    ):
        return True
    if not node.content:
        return False
    attrs = node.attributes()
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    # Ignore heading ids, which are usually slugs of the heading text.
    keys = ("class", "role") if node.tag in HEADING_TAGS else ("class", "role", "id")
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(key, "") for key in keys)
    )
    has_keyword = any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for word in _NAME_TOKEN_PATTERN.findall(names)
    )
    is_in_prose = node.block is not node and node.block.tag in ("p", "pre")
    return (has_keyword and not is_in_prose) or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


@dataclass(slots=True)
class _Counts:
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0

    def add(self, child: "_Counts", tag: str) -> None:
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.tags += child.tags + bool(tag)
        self.links += child.links + (tag == "a")

    def density(self, page_link_ratio: float) -> float:
        """Return characters per tag, scaled by a logarithmic factor that penalizes links."""
        if not self.chars:
            return 0.0
        tags = self.tags or 1
        links = self.links or 1
        link_chars = self.link_chars or 1
        link_penalty = self.chars / (self.chars - self.link_chars or 1) * link_chars
        base = math.log(link_penalty + page_link_ratio * self.chars + math.e)
        return (
            self.chars / tags * math.log(self.chars / link_chars * tags / links, base)
        )


class _TextDensities:
    """Text density and density sum for every visible node.

    A node's direct text and inline elements count as a single child, just as a browser lays them
    out in one box. This prevents a paragraph from outscoring its parent.
    """

    def __init__(self, nodes: Sequence[Node], visible: Sequence[Node]):
        self._counts = counts = [_Counts() for _ in nodes]
        inline_counts = {node: _Counts() for node in visible if node.tag}
        self._children: dict[Node, list[Node]] = {node: [] for node in inline_counts}
        link_end = 0
        for node in visible:
            if node.tag == "a" and "href" in node.content.lower():
                link_end = max(link_end, node.end)
            elif not node.tag:
                chars = len(node.content.strip())
                counts[node.index] = _Counts(
                    chars, chars if node.index < link_end else 0
                )
        for node in reversed(visible[1:]):
            counts[node.parent.index].add(counts[node.index], node.tag)
            if node.block is node or self._children.get(node):
                self._children[node.parent].append(node)
            else:
                inline_counts[node.parent].add(counts[node.index], node.tag)

        link_ratio = counts[0].link_chars / (counts[0].chars or 1)
        self._density = {
            node: counts[node.index].density(link_ratio) for node in inline_counts
        }
        self._sum, self._best = {}, {}
        for node, children in reversed(self._children.items()):
            children.reverse()
            inline_density = inline_counts[node].density(link_ratio)
            self._sum[node] = inline_density + sum(
                self._density[child] for child in children
            )
            self._best[node] = max(
                [node, *map(self._best.get, children)], key=self._sum.get
            )
        self._body = nodes[0]

    def content_roots(self) -> list[Node]:
        """Return the subtree with the highest density sum, plus others that meet the threshold."""
        scope = self._scope()
        best = self._best[scope]
        while (
            best.tag in _CONTENT_PART_TAGS
            and best is not scope
            and best.parent is not self._body
        ):
            best = best.parent
        path = _path_to_body(best)
        threshold = min(self._density[node] for node in path)
        path_nodes = set(path)
        # Keep an enclosing <article> whole, even if some of its sections are short.
        article = next((node for node in path if node.tag == "article"), best)
        roots = [article, *self._headline(best, path)]
        stack = [self._body]
        while stack:
            node = stack.pop()
            if node is article or self._density[node] < threshold:
                continue
            if node not in path_nodes and self._continues(
                self._best[node], best, scope
            ):
                roots.append(self._best[node])
            stack += self._children[node]
        return roots

    def is_menu(self, node: Node) -> bool:
        """Return whether the node is a block with multiple links and a high link density."""
        counts = self._counts[node.index]
        return (
            node.block is node
            and counts.links > 1
            and counts.link_chars > _MAX_LINK_DENSITY * counts.chars
        )

    def _scope(self) -> Node:
        """Return the nearest headline ancestor with enough text, else a landmark or the body."""
        headlines = [
            node for node in self._children if node.tag == "h1" and self._density[node]
        ]
        ancestors = (
            _path_to_body(max(headlines, key=self._density.get))[1:]
            if headlines
            else []
        )
        if article := next((node for node in ancestors if node.tag == "article"), None):
            return article
        landmarks = [node for node in self._children if node.tag in _LANDMARK_TAGS]
        landmarks.sort(
            key=lambda node: (_LANDMARK_TAGS.index(node.tag), -self._peak(node))
        )
        threshold = _EXTRA_CONTENT_RATIO * self._peak(self._body)
        prose_ancestors = [
            node for node in ancestors[:-1] if self._has_prose(self._best[node])
        ]
        return next(
            node
            for node in (*prose_ancestors, *landmarks, self._body)
            if self._peak(node) >= threshold
        )

    def _peak(self, node: Node) -> float:
        return self._sum[self._best[node]]

    def _has_prose(self, node: Node) -> bool:
        """Return whether the node contains more than a heading and byline."""
        headings = (child for child in self._children[node] if child.tag == "h1")
        return self._sum[node] > 2 * sum(map(self._density.get, headings))

    def _continues(self, node: Node, best: Node, scope: Node) -> bool:
        """Return whether a subtree matches the markup of ``best`` or is substantial nearby text."""
        if best.content.strip() and (node.tag, node.content) == (
            best.tag,
            best.content,
        ):
            return node.tag != "article"
        if not scope.index <= node.index < scope.end:
            return False
        if node.tag == "p":
            return node.parent is best.parent
        has_paragraphs = sum(child.tag == "p" for child in self._children[node]) > 1
        return (
            has_paragraphs and self._sum[node] >= _EXTRA_CONTENT_RATIO * self._sum[best]
        )

    def _headline(self, best: Node, path: Sequence[Node]) -> list[Node]:
        """Return the headings just before the content, unless it already contains an ``h1``."""
        if any(
            node.tag == "h1" and best.index < node.index < best.end
            for node in self._children
        ):
            return []
        for node in path[:-1]:
            siblings = self._children[node.parent]
            preceding = [
                sibling
                for sibling in siblings
                if sibling.index < node.index and self._density[sibling]
            ]
            if preceding:
                candidates = [
                    *preceding[-2:],
                    *(c for c in self._children[preceding[-1]] if c.tag == "h1"),
                ]
                return [
                    candidate
                    for candidate in candidates
                    if candidate.tag in HEADING_TAGS
                ]
        return []


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path
