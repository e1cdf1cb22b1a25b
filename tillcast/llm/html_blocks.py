"""Parse an HTML page into visible text blocks, classifying each block by its markup."""

import html
import re
from collections import Counter
from itertools import count
from typing import NamedTuple
from zlib import crc32

# Markup zones, from least to most likely to be main content. FURNITURE means boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Block-level elements, void elements (no end tag), and elements that never contain the article.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_CONTAINER_TAGS = frozenset("article div form main section td".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Keywords commonly found in an element's class, id or role attribute.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | (?P<raw>script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}(?<!/)>
      (?P<inside>.*?)(?:</(?P=raw)\s*>|\Z)
    | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DIGITS = re.compile(r"\d+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z\d]+|[A-Z\d]+(?![a-z])")
# Names such as "has-sidebar" or "tag-social" describe the page, not the element they are set on.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MENU_LINK_DENSITY = 0.7


class Block(NamedTuple):
    """A block of visible text and the tags that precede it.

    ``box`` is the ID of the enclosing container element. Containers with the same DOM path, such
    as the sections of one article, have the same ``box_kind``.
    """

    text: str
    tags: str
    zone: int
    headline: bool
    box: int
    box_kind: int


class _Element:
    """An open element, with its nearest block and container elements (possibly itself)."""

    def __init__(
        self, tag: str, number: int, zone: int, parent: "_Element | None"
    ) -> None:
        self.tag = tag
        self.number = number
        self.zone = zone
        self.parent = parent
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.box = self if parent is None or tag in _CONTAINER_TAGS else parent.box
        self.kind = 0
        self.characters = 0
        self.has_headline = tag == "h1"


def parse_page(page_html: str) -> tuple[str, list[Block]]:
    """Return a page's title and text blocks. Malformed HTML is parsed on a best-effort basis.

    A container holding a headline and most of the text is treated as a page wrapper rather than
    boilerplate, regardless of its own tag and attributes.
    """
    parser = _PageParser(page_html, set())
    half_length = parser.inside.characters / 2
    wrapper_ids = {
        box.number
        for box in parser.furniture_with_headline
        if box.characters > half_length
    }
    if wrapper_ids:
        parser = _PageParser(page_html, wrapper_ids)
    return parser.title, parser.blocks


class _PageParser:
    """HTML parser that tracks open elements and buffers the current text block."""

    def __init__(self, page_html: str, wrapper_ids: set[int]) -> None:
        self.title = ""
        self.blocks = []
        self.furniture_with_headline = []
        self.wrappers = wrapper_ids
        self.numbers = count(1)
        self.inside = _Element("", 0, UNMARKED, None)
        self.depths = Counter()
        self.texts = []
        self.link_texts = []
        self.tags = []
        self.after_break = False
        position = 0
        for match in _MARKUP.finditer(page_html):
            self.add_text(page_html[position : match.start()])
            position = match.end()
            if match["end"]:
                self.close(match["tag"].lower())
            elif match["tag"]:
                self.open(match["tag"].lower(), match["attributes"])
            elif not self.title and (match["raw"] or "").lower() == "title":
                self.title = " ".join(_unescape_html(match["inside"]).split())
        self.add_text(page_html[position:])
        self.end_block()
        while self.inside.parent:
            self.leave()

    def add_text(self, raw_text: str) -> None:
        if raw_text and (
            self.inside.zone != FURNITURE or self.inside.block.zone == FURNITURE
        ):
            self.texts.append(_unescape_html(raw_text))
            self.inside.characters += len(raw_text.strip())
            self.after_break &= raw_text.isspace()
            if self.depths["a"]:
                self.link_texts.append(self.texts[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.break_line()
        elif tag in _BLOCK_TAGS:
            enclosing_tag = self.inside.block.tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(enclosing_tag)
            self.end_block()
            self.tags.append(f"<{tag}>")
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent, number = self.inside, next(self.numbers)
        zone = (
            parent.zone
            if number in self.wrappers
            else _classify_zone(tag, attributes, parent.zone)
        )
        self.inside = _Element(tag, number, zone, parent)
        self.depths[tag] += 1
        if tag in _CONTAINER_TAGS:
            self.inside.kind = crc32(
                _DIGITS.sub("", tag + attributes).encode(), parent.box.kind
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.tags.append(f"</{tag}>")
        while self.depths[tag] and (
            tag in _BLOCK_TAGS or self.inside.tag not in _BLOCK_TAGS
        ):
            if self.leave() == tag:
                break

    def leave(self) -> str:
        """Close the innermost element and return its tag."""
        closed, self.inside = self.inside, self.inside.parent
        self.depths[closed.tag] -= 1
        self.inside.characters += closed.characters
        self.inside.has_headline |= closed.has_headline
        if (
            closed.has_headline
            and closed.zone == FURNITURE
            and closed.tag in _CONTAINER_TAGS
        ):
            self.furniture_with_headline.append(closed)
        return closed.tag

    def break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self.after_break:
            self.end_block()
        self.texts.append(" ")
        self.after_break = True

    def end_block(self) -> None:
        words = "".join(self.texts).split()
        if words:
            block = self.inside.block
            is_headline = self.depths["h1"] > 0
            zone = block.zone
            box = (block.parent or block).box
            link_chars = len("".join("".join(self.link_texts).split()))
            if (
                zone != ARTICLE
                and not is_headline
                and link_chars > _MENU_LINK_DENSITY * len("".join(words))
            ):
                zone = FURNITURE
            text, tags = " ".join(words), " ".join(self.tags)
            self.blocks.append(
                Block(text, tags, zone, is_headline, box.number, box.kind >> 1)
            )
            self.tags = []
        self.texts, self.link_texts = [], []


def _unescape_html(text: str) -> str:
    """Decode character references, replacing overlong numeric ones that Python cannot convert."""
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    """Return an element's zone based on its tag, its attributes and its parent's zone."""
    keywords = frozenset()
    if attributes and tag not in ("html", "body"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
            return FURNITURE
        if attrs.get("itemprop") == "articleBody":
            return ARTICLE
        if attrs.get("role") in ("article", "main"):
            tag = attrs["role"]
        # A heading's id is usually a slug of its text, so it does not indicate its purpose.
        keys = ("class",) if tag[1:].isdigit() else ("class", "id", "role")
        names = _DESCRIPTIVE_NAME.sub("", " ".join(attrs.get(key, "") for key in keys))
        keywords = {word.lower() for word in _NAME_WORD.findall(names)}
    if tag == "main":
        return max(parent_zone, MAIN)
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    if keywords & _MAIN_CONTENT_KEYWORDS:
        return max(parent_zone, MAIN)
    # A header inside the main content belongs to the article and contains its headline.
    return (
        FURNITURE
        if parent_zone == UNMARKED and (tag == "header" or "header" in keywords)
        else parent_zone
    )
