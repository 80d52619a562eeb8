"""Parse HTML into leaf blocks: runs of visible text between block-level tags."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Matches a comment, tag or declaration. Unclosed markup extends to the end of the page, as in a
# browser. A match never fails partway through, so even adversarial input is parsed in linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")


class Element(NamedTuple):
    """A block or named inline element. ``parent`` is an earlier element's index (0 at the root)."""

    parent: int
    tag: str
    names: str


class LeafBlock(NamedTuple):
    """A run of text with character references decoded and whitespace collapsed.

    ``link_share`` is the fraction of the text inside links, ``tag`` is the enclosing block's tag,
    and ``element`` is the index of the innermost element that contains all of the text.
    """

    text: str
    link_share: float
    tag: str
    element: int


class Page(NamedTuple):
    """A parsed page's blocks and elements, both in document order."""

    blocks: list[LeafBlock]
    elements: list[Element]


class _OpenTag(NamedTuple):
    tag: str = ""
    block: str = "body"
    element: int = 0
    linked: bool = False
    hidden: bool = False


def parse_page(html: str) -> Page:
    """Parse a full page, tolerating unclosed, unmatched and arbitrarily nested tags."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            parser.leave(tag)
        elif tag:
            parser.enter(tag, _parse_attributes(markup["attributes"]))
            if markup["attributes"][-2:] in ("/", " /", '"/', "'/"):
                parser.leave(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    parser.add_text(html[pos:])
    parser.end_block()
    return Page(parser.blocks, parser.elements)


class _BlockParser:
    """Tracks the stack of open elements and buffers text until the next block boundary."""

    def __init__(self) -> None:
        self.blocks: list[LeafBlock] = []
        self.elements = [Element(0, "body", "")]
        self._open = [_OpenTag()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        # The element enclosing the buffered text, and the outermost one reached since it started.
        self._holder = self._outermost = 0

    def enter(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag in _BLOCK_TAGS and self._open[-1].tag not in _INVISIBLE_TAGS:
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self.leave(self._open[-1].block)
            if not self._open[-1].hidden:
                self.end_block()
        if tag not in _VOID_TAGS:
            self._open.append(self._entered(tag, attributes))
            self._open_tags[tag] += 1

    def leave(self, tag: str) -> None:
        while self._open_tags[tag]:
            current = self._open[-1]
            if current.tag in _BLOCK_TAGS and not current.hidden:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            self._outermost = min(self._outermost, self._open[-1].element)
            if current.tag == tag:
                break

    def add_text(self, raw_text: str) -> None:
        current = self._open[-1]
        if not raw_text or current.hidden:
            return
        text = unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text))
        if visible_chars := len(text.strip()):
            self._holder = self._outermost = (
                self._outermost if self._parts else current.element
            )
            self._linked_chars += visible_chars * current.linked
        if visible_chars or self._parts:
            self._parts.append(text)

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            link_share = min(self._linked_chars / len(text), 1.0)
            self.blocks.append(
                LeafBlock(text, link_share, self._open[-1].block, self._holder)
            )
            self._parts, self._linked_chars = [], 0

    def _entered(self, tag: str, attributes: dict[str, str]) -> _OpenTag:
        _, block_tag, elem_id, linked, hidden = self._open[-1]
        style = attributes.get("style", "").replace(" ", "").lower()
        hidden = (
            hidden
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or "display:none" in style
        )
        names = [attributes[key] for key in _NAMING_ATTRIBUTES if key in attributes]
        if "-" in tag:
            names.append(tag)
        is_block = tag in _BLOCK_TAGS
        if (names or is_block) and tag not in ("html", "body"):
            self.elements.append(
                Element(elem_id, tag if is_block else "span", " ".join(names))
            )
            elem_id = len(self.elements) - 1
        return _OpenTag(
            tag, tag if is_block else block_tag, elem_id, linked or tag == "a", hidden
        )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
