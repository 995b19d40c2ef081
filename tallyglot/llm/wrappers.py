"""Wrapper induction: align the DOM trees of a host's pages by simple tree matching (Yang, 1991).

Each page is collapsed into a tree of *slots*, where similar siblings share one slot. Aligning two
such trees and summing the matched slots gives another, so wrappers of any page sets can be merged.
Each slot tracks how much of its text recurs across pages, which separates template from content.
"""

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from tallyglot.llm.dom import PROSE_TAGS, Block, Node

# Size limits for a wrapper. A pruned slot is treated as varying content, so no text is lost.
MAX_SLOTS = 2048
MAX_CHILDREN = 96

SLOT_TOTAL_FIELDS = (
    "pages",
    "instances",
    "chars",
    "link_chars",
    "recurring_chars",
    "repeated_chars",
)


@dataclass(eq=False, slots=True)
class Slot:
    """A position in a page layout, with totals over the ``pages`` that contain it.

    ``texts`` holds the page count of each text in the slot, keyed by its packed length and
    checksum. Only single-page trees have ``blocks``. A serialized wrapper omits ``texts`` and keeps
    two total lengths for the texts that appear on multiple pages: ``recurring_chars`` counts each
    text once, and ``repeated_chars`` counts it once per page.
    """

    tag: str
    names: frozenset[str]
    pages: int
    instances: int
    chars: int
    link_chars: int
    recurring_chars: int = 0
    repeated_chars: int = 0
    texts: Counter = field(default_factory=Counter)
    children: list["Slot"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and all its descendants."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += slot.children

    def varying_chars(self) -> int:
        """Return the total length of this slot's texts that appear on only one page."""
        return self.chars - self.repeated_chars

    def add_texts(self, texts: Counter) -> None:
        """Add the page counts in ``texts`` and update the recurring and repeated totals."""
        for key, pages in texts.items():
            previous_pages = self.texts[key]
            length = key >> 32
            self.texts[key] += pages
            if previous_pages > 1:
                self.repeated_chars += pages * length
            elif previous_pages + pages > 1:
                self.recurring_chars += length
                self.repeated_chars += (previous_pages + pages) * length

    def to_list(self) -> list:
        """Return the tree and its totals as JSON-serializable nested lists."""
        totals = [getattr(self, name) for name in SLOT_TOTAL_FIELDS]
        return [
            self.tag,
            sorted(self.names),
            totals,
            [child.to_list() for child in self.children],
        ]

    @classmethod
    def from_list(cls, values: list) -> "Slot":
        tag, names, totals, children = values
        child_slots = [cls.from_list(child) for child in children]
        return cls(tag, frozenset(names), *totals, children=child_slots)


def build_page_wrapper(root: Node) -> Slot:
    """Build the wrapper for a single page."""
    shapes = {}
    _record_shapes(root, shapes)
    return _merge_nodes([root], shapes)


def align_trees(left: Slot, right: Slot) -> tuple[float, list[tuple[Slot, Slot]]]:
    """Return the weight and pairs of the maximum-weight matching that preserves order and ancestry.

    Slots match if they have the same tag and their names overlap. Slots with disjoint names still
    match, at a reduced weight, if any of their descendants do.
    """
    if left.tag != right.tag:
        return 0, []
    row = [(0, ())] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, row[:1]
        for column, right_child in enumerate(right.children):
            best = (
                prev_row[column + 1]
                if prev_row[column + 1][0] >= row[-1][0]
                else row[-1]
            )
            if left_child.tag == right_child.tag:
                weight, pairs = align_trees(left_child, right_child)
                if prev_row[column][0] + weight > best[0]:
                    best = (prev_row[column][0] + weight, (*prev_row[column][1], pairs))
            row.append(best)
    children_weight, child_matches = row[-1]
    names = left.names | right.names
    jaccard = len(left.names & right.names) / len(names) if names else 1
    weight = jaccard + (children_weight if jaccard else children_weight / 4)
    return weight, [(left, right), *(pair for pairs in child_matches for pair in pairs)]


def merge_wrapper(wrapper: Slot, other: Slot) -> None:
    """Merge ``other`` into ``wrapper``, summing matched slots and inserting the rest in order."""
    _, pairs = align_trees(wrapper, other)
    source_to_target = {source: target for target, source in pairs}
    has_new_slots = False
    for target, source in pairs:
        target.pages += source.pages
        target.instances += source.instances
        target.chars += source.chars
        target.link_chars += source.link_chars
        target.add_texts(source.texts)
        position = 0
        for child in source.children:
            if child in source_to_target:
                position = target.children.index(source_to_target[child], position)
            else:
                target.children.insert(position, child)
                has_new_slots = True
            position += 1
    if has_new_slots:
        prune_rare_slots(wrapper)


def prune_rare_slots(wrapper: Slot) -> None:
    """Drop the least frequent slots to stay within ``MAX_SLOTS`` and ``MAX_CHILDREN``."""
    slots = list(wrapper.walk())
    top_slots = set(heapq.nlargest(MAX_SLOTS, slots, key=lambda slot: slot.pages))
    for slot in slots:
        top_children = heapq.nlargest(
            MAX_CHILDREN, slot.children, key=lambda child: child.pages
        )
        slot.children = [
            child
            for child in slot.children
            if child in top_slots and child in top_children
        ]


def _record_shapes(node: Node, shapes: dict[Node, int]) -> int:
    child_shapes = frozenset(_record_shapes(child, shapes) for child in node.children)
    shapes[node] = hash((node.tag, node.names, child_shapes))
    return shapes[node]


def _merge_nodes(nodes: list[Node], shapes: dict[Node, int]) -> Slot:
    """Merge ``nodes`` into one slot, grouping prose by tag and names, and containers by shape.

    Unnamed containers must also be adjacent, because only their position distinguishes them.
    """
    groups = defaultdict(list)
    for node in nodes:
        run_counts, previous_shape = Counter(), None
        for child in node.children:
            shape = shapes[child]
            run_counts[shape] += shape != previous_shape and not child.names
            previous_shape = shape
            label = (child.tag, child.names)
            groups[
                label if child.tag in PROSE_TAGS else (shape, run_counts[shape])
            ].append(child)
    if len(groups) > MAX_CHILDREN:
        groups = defaultdict(list)
        for child in (child for node in nodes for child in node.children):
            groups[child.tag, child.names].append(child)

    blocks = [block for node in nodes for block in node.blocks]
    link_chars_by_text = {block.text: block.link_chars for block in blocks}
    return Slot(
        nodes[0].tag,
        nodes[0].names,
        pages=1,
        instances=len(nodes),
        chars=sum(map(len, link_chars_by_text)),
        link_chars=sum(link_chars_by_text.values()),
        texts=Counter(
            len(text) << 32 | zlib.crc32(text.encode()) for text in link_chars_by_text
        ),
        children=[_merge_nodes(group, shapes) for group in groups.values()],
        blocks=blocks,
    )
