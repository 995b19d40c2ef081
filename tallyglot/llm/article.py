"""Extract the article text of a page using the wrapper induced for its host.

The *body* is the container whose prose varies most across pages. Slots in or around it whose text
is constant, or drawn from a small set of values, are treated as template content. Reader comments
and teasers vary as much as articles do, so they are detected by markup, link density or repetition
instead. These heuristics also make extraction work for hosts with a single page.
"""

from collections.abc import Iterable, Iterator

from tallyglot.llm.dom import HEADINGS, PROSE_TAGS, Block, parse
from tallyglot.llm.wrappers import Slot, align_trees, build_page_wrapper

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Tokens in a class, id or role attribute that identify ads and other boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup related replies reply share sidebar social subscribe
    widget""".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_NON_LISTING_TAGS = HEADINGS | {"p", "li", "td", "th", "tr"}

# Score multiplier, applied once for following a headline and once for being in an article element.
_MARKUP_BONUS = 4
# Recurring text keeps a small weight because all pages of a host may be duplicates.
_RECURRING_WEIGHT = 0.25
# Template detection requires a minimum body variation and, for plain prose, a minimum page count.
# A template slot has at most a quarter of the body's variation.
_MIN_BODY_VARIATION = 0.3
_MIN_PAGES_FOR_PROSE = 8
_TEMPLATE_VARIATION = 0.25
_MAX_LINK_DENSITY = 0.6
_RECORDS_PER_PAGE = 1.2


def parse_page_slots(html: str) -> Slot:
    """Parse a page into its slot tree."""
    return build_page_wrapper(parse(html, _ADVERT_NAMES))


def extract_article_text(html: str, wrapper: Slot | None = None) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    blocks = sorted(set(_Page(parse_page_slots(html), wrapper).article()))
    return "\n\n".join(block.text for block in blocks)


class _Page:
    def __init__(self, root: Slot, wrapper: Slot | None):
        self._parent = {child: slot for slot in root.walk() for child in slot.children}
        # Map each slot to its host-level statistics. Slots missing from the wrapper use their own.
        self._known = {slot: slot for slot in root.walk()}
        if wrapper:
            _, pairs = align_trees(root, wrapper)
            self._known.update(
                (slot, host_slot) for slot, host_slot in pairs if host_slot.pages
            )
        headlines = [
            headline
            for headline in _find_headlines(root)
            if self._variation([headline])
        ]
        self._openings = {
            block.place + 1 for headline in headlines for block in headline.blocks
        }
        self._body = max(_iter_containers(root), key=self._weight)
        self._path = list(self._ancestry(self._body))
        self._body_variation = self._variation(_iter_prose_slots(self._body))

    def article(self) -> list[Block]:
        article_root = next(
            (slot for slot in self._path if slot.tag == "article"), self._body
        )
        if article_root is self._body and self._goes_on_in_siblings():
            article_root = self._path[1]
        blocks = list(self._content(article_root))
        if blocks and not _find_headlines(article_root):
            blocks += self._opening_before(min(blocks).place)
        return blocks

    def _ancestry(self, slot: Slot) -> Iterator[Slot]:
        while slot:
            yield slot
            slot = self._parent.get(slot)

    def _weight(self, container: Slot) -> float:
        """Score ``container`` by its average amount of non-link prose per instance."""
        prose_slots = list(_iter_prose_slots(container))
        chars = sum(
            (host_slot.varying_chars() + _RECURRING_WEIGHT * host_slot.recurring_chars)
            * (1 - host_slot.link_chars / host_slot.chars)
            / host_slot.pages
            for host_slot in map(self._known.get, prose_slots)
            if host_slot.chars
        )
        in_article = any(
            slot.tag in _ARTICLE_TAGS for slot in self._ancestry(container)
        )
        has_headline = any(child.tag == "h1" for child in container.children)
        follows_headline = has_headline or not self._openings.isdisjoint(
            _places(prose_slots)
        )
        instances = 1 if container.tag == "section" else self._per_page(container)
        return chars / instances * _MARKUP_BONUS ** (in_article + follows_headline)

    def _variation(self, slots: Iterable[Slot]) -> float:
        """Return the fraction of the slots' text that is unique to a single page of the host."""
        host_slots = [self._known[slot] for slot in slots]
        return sum(s.varying_chars() for s in host_slots) / max(
            1, sum(s.chars for s in host_slots)
        )

    def _per_page(self, slot: Slot) -> float:
        return self._known[slot].instances / self._known[slot].pages

    def _is_like_body(self, slot: Slot) -> bool:
        same_label = (slot.tag, slot.names) == (self._body.tag, self._body.names)
        return same_label and self._parent.get(slot) is self._parent.get(self._body)

    def _goes_on_in_siblings(self) -> bool:
        body = self._body
        is_section = body.tag == "section" or (body.names and body.tag != "article")
        return (
            bool(is_section)
            and sum(map(self._is_like_body, self._parent[body].children)) > 1
        )

    def _content(self, slot: Slot) -> Iterator[Block]:
        yield from slot.blocks
        for child in slot.children:
            if child.tag == "h1" or child in self._path:
                yield from self._content(child)
            elif child.tag == "header" or "header" in child.names:
                yield from (
                    block
                    for headline in _find_headlines(child)
                    for block in headline.blocks
                )
            elif not (
                _is_boilerplate(child)
                or self._is_template(child)
                or self._is_list(child)
            ):
                yield from self._content(child)

    def _is_template(self, slot: Slot) -> bool:
        is_plain_prose = slot.tag in PROSE_TAGS and not slot.names
        return (
            self._known[slot].pages >= (_MIN_PAGES_FOR_PROSE if is_plain_prose else 2)
            and self._body_variation >= _MIN_BODY_VARIATION
            and self._variation(slot.walk())
            <= _TEMPLATE_VARIATION * self._body_variation
        )

    def _is_list(self, slot: Slot) -> bool:
        """Return whether ``slot`` contains a link list, or repeated records after the body."""
        if slot.tag in _NON_LISTING_TAGS:
            return False
        host_slots = [self._known[node] for node in slot.walk()]
        if sum(s.link_chars for s in host_slots) > _MAX_LINK_DENSITY * sum(
            s.chars for s in host_slots
        ):
            return True
        if _is_prose(slot) or self._is_like_body(slot):
            return False
        records = (node for node in slot.walk() if not _is_prose(node))
        has_repeats = any(
            self._per_page(record) >= _RECORDS_PER_PAGE for record in records
        )
        return has_repeats and min(_places(slot.walk())) > max(
            _places(_iter_prose_slots(self._body))
        )

    def _opening_before(self, position: int) -> list[Block]:
        """Return a page-specific headline near the body and the lead paragraphs between them."""
        for node, parent in zip(self._path, self._path[1:3]):
            siblings = [child for child in parent.children if child is not node]
            if parent is self._path[-1]:
                siblings = [child for child in siblings if not _is_boilerplate(child)]
            headlines = [
                h
                for child in siblings
                for h in _find_headlines(child)
                if self._variation([h])
            ]
            if headlines:
                leads = [s for s in siblings if s.tag == "p" and not _is_boilerplate(s)]
                parts = [
                    headlines[-1],
                    *(lead for lead in leads if not self._is_template(lead)),
                ]
                start = min(_places(headlines[-1:]))
                return [
                    b
                    for part in parts
                    for b in part.blocks
                    if start <= b.place < position
                ]
        return []


def _places(slots: Iterable[Slot]) -> list[int]:
    return [block.place for slot in slots for block in slot.blocks] or [0]


def _find_headlines(slot: Slot) -> list[Slot]:
    return [node for node in slot.walk() if node.tag == "h1"]


def _iter_containers(slot: Slot) -> Iterator[Slot]:
    """Yield candidate body slots, including table cells because legacy layouts use them."""
    if not _is_prose(slot) or slot.tag == "td":
        yield slot
    for child in slot.children:
        if not _is_boilerplate(child):
            yield from _iter_containers(child)


def _iter_prose_slots(slot: Slot) -> Iterator[Slot]:
    """Yield ``slot`` and its prose descendants, skipping nested containers and boilerplate."""
    yield slot
    for child in slot.children:
        if _is_prose(child) and not _is_boilerplate(child):
            yield from _iter_prose_slots(child)


def _is_prose(slot: Slot) -> bool:
    """Return whether ``slot`` is a prose element or a text-only container."""
    return slot.tag in PROSE_TAGS or not (
        slot.children or slot.tag in ("body", *_ARTICLE_TAGS)
    )


def _is_boilerplate(slot: Slot) -> bool:
    """Return whether ``slot`` is boilerplate.

    Forms and elements with boilerplate names can enclose a whole page, so their content is checked.
    """
    if slot.tag in _BOILERPLATE_TAGS:
        return True
    if slot.tag not in ("form", "header") and not slot.names & _BOILERPLATE_NAMES:
        return False
    subtree = list(slot.walk())
    tags = {s.tag for s in subtree}
    n_paragraphs = sum(s.instances for s in subtree if s.tag == "p")
    is_header = bool({slot.tag, *slot.names} & {"header", "masthead", "banner"})
    has_article = "h1" in tags and (
        "article" in tags or n_paragraphs > (2 if is_header else 0)
    )
    return not (has_article or "main" in tags)
