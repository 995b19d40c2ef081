"""A lenient HTML parser that preserves block structure and visible text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that contain prose, and those that only group other blocks.
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section".split()
)
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Blocks nested deeper than this are flattened into the enclosing node, keeping their text.
MAX_DEPTH = 64

_TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" do not describe the element's own role.
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+")
# Truncate to eight digits: valid code points fit, out-of-range values stay out of range, and
# Python rejects very long integer strings.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """The text between two block boundaries. ``place`` is its index in document order."""

    place: int
    text: str
    link_chars: int


@dataclass(eq=False, slots=True)
class Node:
    """A block element. ``names`` holds the tokens of its class, id and role attributes."""

    tag: str
    names: frozenset[str] = frozenset()
    blocks: list[Block] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    depth: int
    block_at: int
    hidden: bool
    in_link: bool


def parse(html: str, hidden_names: frozenset[str] = frozenset()) -> Node:
    """Parse a page into a block tree, dropping text in inline elements matching ``hidden_names``.

    Character references are decoded and whitespace is collapsed. Unclosed elements end with their
    parent, and unmatched end tags are ignored. A single ``<br>`` becomes a space, and two
    consecutive ones end a block.
    """
    builder, position = _TreeBuilder(hidden_names), 0
    while match := _TAG_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        closing, tag, attributes = match.groups("")
        position, tag = match.end(), tag.lower()
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start() if end_match else len(html)
        elif tag not in ("", "html", "head", "body"):
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self, hidden_names: frozenset[str]):
        self.root = Node("body")
        self._hidden_names = hidden_names
        self._stack = [_OpenElement("body", self.root, 0, 0, False, False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._places = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].hidden:
            self._parts.append(
                unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._after_break &= raw.isspace()
            if self._stack[-1].in_link:
                self._link_chars += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Block(self._places, text, min(self._link_chars, len(text)))
            self._stack[-1].node.blocks.append(block)
            self._places += 1
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        names, hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        if tag in _BLOCK_TAGS:
            self._open_block(tag, names, hidden)
        else:
            _, node, depth, block_index, parent_hidden, in_link = self._stack[-1]
            hidden = (
                hidden
                or parent_hidden
                or tag in _NON_TEXT_TAGS
                or bool(names & self._hidden_names)
            )
            self._stack.append(
                _OpenElement(
                    tag, node, depth, block_index, hidden, in_link or tag == "a"
                )
            )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].hidden:
            self.end_block()
        if not self._open_tags[tag]:
            return
        while True:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].hidden:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _open_block(self, tag: str, names: frozenset[str], hidden: bool) -> None:
        if not self._stack[-1].hidden:
            self.end_block()
        while (enclosing_tag := self._stack[self._stack[-1].block_at].tag) == "p" or (
            enclosing_tag in HEADINGS or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close(enclosing_tag)
        _, node, depth, _, parent_hidden, in_link = self._stack[-1]
        hidden = hidden or parent_hidden
        if depth < MAX_DEPTH and not hidden:
            node.children.append(Node(tag, names))
            node = node.children[-1]
        self._stack.append(
            _OpenElement(tag, node, depth + 1, len(self._stack), hidden, in_link)
        )


def _parse_attributes(text: str) -> tuple[frozenset[str], bool]:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }
    labels = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    labels = _IGNORED_NAME_PATTERN.sub("", labels)
    hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    return (
        frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(labels)),
        hidden,
    )
