"""Strip the markup from an HTML page, producing one line per text block."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count
from typing import NamedTuple

# HTML tags grouped by their role in a page.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
    "summary table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section td th".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/id keywords that identify boilerplate and article content.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_NAMES = frozenset({"head", "header"})
ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
MODIFIER_NAMES = frozenset({"category", "has", "no", "tag", "with", "without"})

# Boilerplate penalty (``doubt``) that an element applies to its text. Penalties accumulate across nested elements.
CONTENT, SUSPECT, EXCLUDED = 0, 1, 2

# Semantic page regions, from outermost to innermost.
PAGE, MAIN, ARTICLE = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class Slot:
    """A node in the page's layout tree.

    Containers with the same signature and parent slot share a slot, except for table cells. A slot is
    ``marked`` if it is a section or has attributes, which indicates that its contents belong together.
    """

    marked: bool = False
    inner: dict[str | int, "Slot"] = field(default_factory=dict, repr=False)

    def enter(self, name: str, signature: str, container_id: int) -> "Slot":
        """Get or create a child container's slot. Sections are keyed by class only, as their ids are link targets."""
        is_cell = name in ("td", "th")
        if name == "section":
            attributes = _ATTRIBUTE_PATTERN.findall(signature.removeprefix(name))
            signature = " ".join(
                [
                    name,
                    *(
                        "".join(groups)
                        for key, *groups in attributes
                        if key.lower() == "class"
                    ),
                ]
            )
        marked = name == "section" or (
            signature != name and name != "body" and not is_cell
        )
        return self.inner.setdefault(
            container_id if is_cell else signature, Slot(marked)
        )

    def extent(self) -> set["Slot"]:
        """Return this slot and, if it is marked, all its descendants."""
        slots = [self]
        if self.marked:
            for slot in slots:
                slots.extend(slot.inner.values())
        return set(slots)


class Line(NamedTuple):
    """A text block and its layout metadata.

    ``gap`` is the number of layout boundaries since the previous line, and ``home`` is the id of the container
    that holds the block as a paragraph. ``links`` is the link count and ``linked`` is the link density.
    ``heading`` is the enclosing heading tag, if any. ``slot`` is the slot of the ``home`` container, and
    ``section`` is the slot of the outermost enclosing section, if any.
    """

    text: str
    gap: int
    home: int
    links: int
    linked: float
    region: int
    heading: str
    slot: Slot
    section: Slot | None


class _Container(NamedTuple):
    """A layout element. ``look`` is its signature: the start tag without digits, so that numbered siblings match."""

    slot: Slot
    parent_slot: Slot
    section: Slot | None = None
    number: int = 0
    depth: int = 0
    look: str = ""
    parent: int = -1

    def is_like(self, other: "_Container") -> bool:
        return (self.parent, self.look) == (other.parent, other.look)


class _Element(NamedTuple):
    """An open element and the state its children inherit. ``bare`` text is in a container but not in a text block."""

    name: str
    container: _Container
    doubt: int = CONTENT
    region: int = PAGE
    bare: bool = True
    heading: str = ""


def extract_text_lines(page: str, max_penalty: int = CONTENT) -> list[Line]:
    """Extract a page's text blocks in order, skipping those whose boilerplate penalty exceeds ``max_penalty``.

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed on a
    best-effort basis, in linear time.
    """
    parser = _TextBlockParser(max_penalty)
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        parser.add_text(page[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if tag["end"]:
            parser.close(name)
        elif name in RAW_TEXT_TAGS and not tag["attributes"].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
        elif name:
            parser.open(name, tag["attributes"])
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _TextBlockParser:
    """Tracks the stack of open elements and collects the text between block boundaries."""

    def __init__(self, max_penalty: int):
        self.lines: list[Line] = []
        self._tolerated = max_penalty
        root_slot = Slot()
        self._stack = [_Element("", _Container(root_slot, root_slot))]
        self._open = Counter()
        self._parts: list[str] = []
        self._links = self._linked = 0
        self._numbers = count(1)
        self._last = self._stack[0]
        self._least_depth = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and self._stack[-1].doubt <= self._tolerated:
            text = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            if self._open["a"]:
                self._linked += len("".join(text.split()))

    def end_line(self) -> None:
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._stack[-1]
            container = element.container
            container_id, slot = (
                (container.parent, container.parent_slot)
                if self._is_paragraph_like(element)
                else (container.number, container.slot)
            )
            link_density = self._linked / (len(text) - len(words) + 1)
            gap = self._gap(element)
            line = Line(
                text,
                gap,
                container_id,
                self._links,
                link_density,
                element.region,
                element.heading,
                slot,
                container.section,
            )
            self.lines.append(line)
            self._last, self._least_depth = element, element.container.depth
        self._parts.clear()
        self._links = self._linked = 0

    def open(self, name: str, attributes: str) -> None:
        if name in TEXT_BLOCK_TAGS or name in CONTAINER_TAGS:
            self.end_line()
            if name != "br":
                self.close("p")
        elif name == "a":
            self.close("a")
            if "href" not in attributes.lower():
                return
            self._links += 1
        while self._stack[-1].name in IMPLIED_END_TAGS.get(name, ()):
            self.close(self._stack[-1].name)
        if (
            name in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parent = self._stack[-1]
        penalty, region = _classify_element(
            name, attributes if name != "a" else "", parent.region > PAGE
        )
        container = parent.container
        if name in CONTAINER_TAGS:
            signature = name + _DIGITS_PATTERN.sub("", attributes).rstrip()
            container_id = next(self._numbers)
            slot = container.slot.enter(name, signature, container_id)
            section = container.section or (slot if name == "section" else None)
            container = _Container(
                slot,
                container.slot,
                section,
                container_id,
                container.depth + 1,
                signature,
                container.number,
            )
        # A wrapper around the main region is not boilerplate, whatever its class or id suggests.
        inherited_penalty = (
            CONTENT if region == MAIN and parent.doubt == SUSPECT else parent.doubt
        )
        is_bare = name in CONTAINER_TAGS or (
            parent.bare and name not in TEXT_BLOCK_TAGS
        )
        heading = name if name in HEADING_TAGS else parent.heading
        penalty = penalty + inherited_penalty
        region = max(region, parent.region)
        self._stack.append(_Element(name, container, penalty, region, is_bare, heading))
        self._open[name] += 1

    def close(self, name: str) -> None:
        is_block = name in TEXT_BLOCK_TAGS or name in CONTAINER_TAGS
        if is_block:
            self.end_line()
        if not self._open[name]:
            return
        while True:
            if not is_block and self._stack[-1].name in CONTAINER_TAGS:
                self.end_line()
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
            if closed_tag == name:
                break
        self._least_depth = min(self._least_depth, self._stack[-1].container.depth)

    def _is_paragraph_like(self, element: _Element) -> bool:
        """Return whether the container holds bare text and either has no attributes or matches the previous one."""
        current = element.container
        previous = self._last.container
        return element.bare and (
            current.look in CONTAINER_TAGS
            or (current != previous and self._last.bare and current.is_like(previous))
        )

    def _gap(self, element: _Element) -> int:
        """Count containers exited and entered since the previous line. A styled container of bare text counts twice."""
        current = element.container
        previous = self._last.container
        if current == previous or (
            element.bare and self._last.bare and current.is_like(previous)
        ):
            return 0
        deepest = max(
            element, self._last, key=lambda candidate: candidate.container.depth
        )
        is_styled_text = deepest.bare and deepest.container.look not in CONTAINER_TAGS
        return previous.depth + current.depth - 2 * self._least_depth + is_styled_text


@lru_cache(maxsize=256)
def _classify_element(name: str, attributes: str, in_region: bool) -> tuple[int, int]:
    """Return the boilerplate penalty and region for a start tag. An article's own header counts as content."""
    if name in ("html", "body"):
        return CONTENT, PAGE
    values = {
        key.lower(): "".join(groups)
        for key, *groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = values.get("role", "").lower()
    style = values.get("style", "")
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(style)
    )
    if name in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden:
        return EXCLUDED, PAGE
    keywords = set()
    for class_or_id in f"{values.get('class', '')} {values.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART_PATTERN.findall(class_or_id)}
        if parts.isdisjoint(MODIFIER_NAMES):
            keywords |= parts
    is_page_header = (name == "header" or keywords & HEADER_NAMES) and not (
        in_region or keywords & ARTICLE_NAMES
    )
    is_suspect = name == "form" or keywords & BOILERPLATE_NAMES or is_page_header
    if "main" in (name, role):
        return CONTENT, MAIN
    is_article = "article" in (name, role) or values.get("itemprop") == "articleBody"
    return SUSPECT if is_suspect else CONTENT, ARTICLE if is_article else PAGE
