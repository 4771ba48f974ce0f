"""A lenient, single-pass HTML parser that handles any nesting depth without recursion."""

import html
import re
from collections import defaultdict

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Numeric references with more digits than any code point needs, possibly over int()'s limit.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,})")

# Standard HTML elements, grouped by parsing and layout rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*HEADING_TAGS, "p"), HEADING_TAGS),
}
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))


class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree is ``nodes[index:end]``."""

    def __init__(self, index: int, parent: "Node | None", tag: str, content: str):
        self.index, self.end = index, index + 1
        self.parent = parent
        self.tag = tag
        self.content = content
        self.block: Node = self if tag in BLOCK_TAGS else parent.block

    def attributes(self) -> dict[str, str]:
        """Return the element's attributes, keyed by lowercase name."""
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.content)
        }


def parse(page: str) -> list[Node]:
    """Parse a page into a list of nodes in document order, starting with the body element.

    Missing end tags are inferred and unmatched ones are ignored. Comments, scripts, styles and the
    title are skipped. Character references in text are decoded.
    """
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(page, pos):
        builder.add_text(page[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if closing:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
    builder.add_text(page[pos:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node(0, None, "body", "")]
        self._current = self._nodes[0]
        self._open: dict[str, list[Node]] = defaultdict(list, body=[self._current])

    def add_text(self, text: str) -> None:
        if "&" in text:
            sanitized = _LONG_CHAR_REF_PATTERN.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
            )
            text = html.unescape(sanitized)
        if text:
            self._nodes.append(Node(len(self._nodes), self._current, "", text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(block)
        elif tag == "a":
            self.close(tag)
        node = Node(len(self._nodes), self._current, tag, attributes)
        self._nodes.append(node)
        is_self_closing = (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._current = node
            self._open[tag].append(node)

    def close(self, tag: str) -> None:
        open_nodes = self._open[tag]
        # An inline end tag can only close an element in the current block.
        if open_nodes and (
            tag in BLOCK_TAGS or open_nodes[-1].block is self._current.block
        ):
            self._close_through(open_nodes[-1])
        elif tag in ("p", "br"):
            self.open("br", "")

    def finish(self) -> list[Node]:
        self._close_through(self._nodes[0])
        return self._nodes

    def _close_through(self, last: Node) -> None:
        closed = None
        while closed is not last:
            closed, self._current = self._current, self._current.parent
            closed.end = len(self._nodes)
            self._open[closed.tag].pop()
