"""Extract lines of text from a web page with the standard library's streaming HTML parser.

A *line* is the text between two block boundaries, regardless of line wrapping in the source.
Each line records its tag count, link text length and enclosing block element.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements start a new line, void elements have no end tag, and non-content text is skipped.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)

# Boilerplate is detected by tag, by ARIA role, and by the words in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")
_MARKUP_START = re.compile(r"<[A-Za-z!/?]")
_FEED_CHARS = 1 << 20


@dataclass(eq=False)
class Element:
    """A block element spanning ``lines[first:stop]``. ``furniture`` marks it as boilerplate."""

    tag: str
    classes: str
    parent: "Element | None"
    furniture: bool
    first: int
    stop: int = 0


@dataclass
class Line:
    """A block of text, with its link character count and the tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the lines and block elements in document order. The first element spans all lines."""
    parser = _LineParser()
    html = _OVERLONG_REFERENCE.sub("&#xFFFD", html)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines, parser.elements


def _is_hidden(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_boilerplate(attributes: dict) -> bool:
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(
            words
        ):
            return True
    return attributes.get("role") in _BOILERPLATE_ROLES


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, False, 0)]
        self._block = self.elements[0]
        # Stack of open (tag, skip_text) pairs. An inline element closed out of order leaves None.
        self._open: list[tuple[str, bool] | None] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._muting = 0
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_line()
            while tag != "br" and self._block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_through(self._block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        if tag == "a":
            if self._depths["a"] and self._open[-1][0] == "a":
                self._close_through("a")
            if attributes.pop("href", None) is None:
                return
        is_root = tag in ("html", "body")
        is_boilerplate = (
            bool(attributes) and not is_root and _is_boilerplate(attributes)
        )
        is_hidden = bool(attributes) and not is_root and _is_hidden(attributes)
        skip_text = (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or (is_boilerplate and not is_block and not self._in_code())
        )
        self._muting += skip_text
        self._depths[tag].append(len(self._open))
        self._open.append((tag, skip_text))
        if is_block:
            is_boilerplate = tag in _BOILERPLATE_TAGS or (
                is_boilerplate and tag not in HEADING_TAGS
            )
            classes = attributes.get("class") or ""
            self._block = Element(
                tag, classes, self._block, is_boilerplate, len(self.lines)
            )
            self.elements.append(self._block)

    def handle_endtag(self, tag):
        self._tags += 1
        if not self._depths[tag]:
            return
        if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS:
            self._close_through(tag)
        else:
            # Closing an inline element does not close the blocks nested inside it.
            self._close_innermost(tag)

    def handle_data(self, data):
        if not self._muting:
            self._parts.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...]>`` as a comment, as browsers do, instead of failing on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip source position tracking, which is unused here."""
        return j

    def close(self):
        # As in browsers, an unterminated tag or comment consumes the rest of the page.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._block:
            self._block.stop, self._block = len(self.lines), self._block.parent

    def _in_code(self) -> bool:
        return bool(self._depths["pre"] or self._depths["code"])

    def _close_through(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        while len(self._open) > depth:
            self._close_innermost(self._open[-1][0])

    def _close_innermost(self, tag: str) -> None:
        depth = self._depths[tag].pop()
        self._muting -= self._open[depth][1]
        self._open[depth] = None
        while self._open and self._open[-1] is None:
            self._open.pop()
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._block.stop, self._block = len(self.lines), self._block.parent

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, min(self._link_chars, len(text)), self._tags, self._block)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0
