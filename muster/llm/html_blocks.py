"""Parse possibly malformed HTML into an element tree and blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Self

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags: those that structure prose, and generic containers.
PROSE_TAGS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre section table tbody "
    "td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form main menu nav "
    "summary".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements and ARIA roles whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer iframe label menu nav noscript object "
    "script select style svg template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)

# Keywords in a class or id that suggest boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disclaimer footer masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes describe an element's features or topic rather than its role.
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# int() rejects thousands of digits. Truncating to eight is safe, as that already exceeds Unicode.
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with boilerplate flags.

    ``is_furniture`` marks definite boilerplate. ``is_suspect`` is a name-based heuristic that can
    also match a page wrapper.
    """

    tag: str
    classes: str = ""
    parent: Self | None = field(default=None, repr=False)
    is_furniture: bool = False
    is_suspect: bool = False

    @property
    def is_box(self) -> bool:
        return self.tag in CONTAINER_TAGS

    @property
    def is_block(self) -> bool:
        return self.tag in PROSE_TAGS or self.tag in CONTAINER_TAGS


@dataclass(eq=False, slots=True)
class Block:
    """The text runs between two rendered line breaks, each paired with its innermost element."""

    owner: Element
    runs: list[tuple[str, Element]]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first, parents before children) and blocks in document order."""
    parser = _BlockParser()
    parser.feed(OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element("body")], []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._block: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._block = None
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = _build_element(tag, dict(attrs))
        if tag in IMPLIED_END_TAGS:
            self._close_nearest(*IMPLIED_END_TAGS[tag])
        if element.is_block:
            self._close_nearest({"p"}, BOILERPLATE_TAGS)
            self._open_blocks.append(element)
            self._block = None
        element.parent = self._open[-1]
        self._open.append(element)
        self._open_tags[tag] += 1
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br"):
            self._block = None
        self._close_nearest(HEADINGS if tag in HEADINGS else {tag}, set())

    def handle_data(self, data: str) -> None:
        if self._block is None:
            self._block = Block(self._open_blocks[-1], [])
            self.blocks.append(self._block)
        self._block.runs.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The standard library may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _close_nearest(self, tags: set[str], stop_tags: set[str]) -> None:
        if not any(self._open_tags[tag] for tag in tags):
            return
        nearest = next(
            el for el in reversed(self._open) if el.tag in tags or el.tag in stop_tags
        )
        if nearest.tag not in tags:
            return
        closed = None
        while closed is not nearest:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.is_block:
                self._open_blocks.pop()
                self._block = None


def _build_element(tag: str, attributes: dict[str, str | None]) -> Element:
    if not attributes:
        return Element(
            tag, is_furniture=tag in BOILERPLATE_TAGS, is_suspect=tag == "form"
        )
    classes = attributes.get("class") or ""
    names = f"{classes} {attributes.get('id') or ''}".split()
    role_hints = " ".join(
        name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    words = {word.lower() for word in NAME_WORD.findall(role_hints)}
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
    is_suspect = tag == "form" or (
        tag not in HEADINGS and not words.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    return Element(tag, classes, None, is_boilerplate, is_suspect)
