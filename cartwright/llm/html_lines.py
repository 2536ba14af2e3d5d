"""HTML parsing into lines of text, each annotated with its position in the page structure."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Zones a line can belong to: site boilerplate, unclassified, under a class name that suggests
# content, inside the main element, or inside an article.
FURNITURE, PLAIN, CONTENT, MAIN, ARTICLE = range(5)

# Standard HTML element names, grouped by how they affect the text.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}
# Keywords commonly used in class, id and role attributes.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_CONTENT_NAMES = {"article", "articlebody", "content", "entry", "main", "post", "story"}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
       | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?
         (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
       | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
       | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own text.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}+;?")


class Line(NamedTuple):
    """The text of one block element. Lines that share a ``slot`` are siblings of the same kind."""

    text: str
    zone: int
    slot: int


class _Element(NamedTuple):
    tag: str
    number: int
    slot: int
    zone: int
    furniture: str
    is_link: bool
    is_unseen: bool


def parse_page(markup: str) -> tuple[str, list[Line]]:
    """Return a page's title and lines in order. Tolerates unclosed, unmatched or truncated tags."""
    parser, title, pos = _LineParser(), "", 0
    for match in _MARKUP_PATTERN.finditer(markup):
        parser.add_text(markup[pos : match.start()])
        pos = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"].lower())
        elif not title and (match["raw"] or "").lower() == "title":
            title = match["content"]
    parser.add_text(markup[pos:])
    parser.end_line()
    return title, parser.lines


class _LineParser:
    """A parser that tracks the stack of open elements and buffers the current line's text."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("", 0, 0, PLAIN, "", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._slots: dict[tuple, int] = {}
        self._elements = 0
        self._pieces: list[tuple[str, _Element]] = []

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            decoded = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._open[-1]))

    def end_line(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not (
            text_elements := [element for text, element in fragments if text.strip()]
        ):
            return
        content_elements = [
            element for element in text_elements if not element.furniture
        ]
        if content_elements:
            fragments = [
                (text, element) for text, element in fragments if not element.furniture
            ]
        first = (content_elements or text_elements)[0]
        is_menu = first.zone == PLAIN and _is_link_only(fragments)
        line = " ".join("".join(text for text, _ in fragments).split())
        self.lines.append(
            Line(
                line,
                first.zone if content_elements and not is_menu else FURNITURE,
                first.slot,
            )
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("br" if tag == "br" else "p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _NON_TEXT_TAGS
        ):
            self._open.append(
                self._describe(tag, dict(_ATTRIBUTE_PATTERN.findall(attributes)))
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._pieces:
            self.end_line()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent, names = self._open[-1], set()
        if attributes and tag not in ("html", "body"):
            attr_text = " ".join(
                attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            names = set(
                re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", attr_text))
            )

        zone = {"article": ARTICLE, "main": MAIN}.get(tag, PLAIN)
        zone = max(zone, parent.zone, CONTENT if names & _CONTENT_NAMES else PLAIN)
        boilerplate_tag = parent.furniture
        # Some frameworks wrap the whole page in a form, or in an element with a sidebar class.
        if tag == "main" or tag == "article" and boilerplate_tag == "form":
            boilerplate_tag = ""
        is_page_header = zone < MAIN and (
            tag == "header" or "header" in names and zone == PLAIN
        )
        if tag != "main" and (
            tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES or is_page_header
        ):
            boilerplate_tag = boilerplate_tag or tag

        slot = parent.slot
        if tag in _BLOCK_TAGS:
            block_type = "p" if tag in _HEADING_TAGS else tag
            slot_key = (parent.number, block_type, attributes.get("class"))
            slot = self._slots.setdefault(slot_key, len(self._slots) + 1)
        style = attributes.get("style", "").replace(" ", "")
        is_hidden = "hidden" in attributes or "display:none" in style
        skip_text = parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS
        self._elements += 1
        is_link = parent.is_link or tag == "a"
        return _Element(
            tag, self._elements, slot, zone, boilerplate_tag, is_link, skip_text
        )


def _is_link_only(fragments: list[tuple[str, _Element]]) -> bool:
    """Return whether a line has links and only punctuation or whitespace outside them."""
    non_link_text = "".join(text for text, element in fragments if not element.is_link)
    return not re.search(r"\w", non_link_text) and any(
        element.is_link for _, element in fragments
    )
