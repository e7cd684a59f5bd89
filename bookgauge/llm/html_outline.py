"""Parse an HTML page into an outline: its text lines and the hashed subtrees that contain them.

The outline is flat, so any nesting depth is supported. Missing and unmatched end tags are tolerated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from enum import Enum
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches comments and declarations, elements whose content is not page text, and tags.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Matches numeric character references long enough that decoding them could raise an error.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Headings, prose elements, block elements (which start a new line), and void elements.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p li dt dd blockquote pre tr td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    """html body main article section div header footer nav aside form fieldset address center
    details summary dialog figure hgroup menu ul ol dl table thead tbody tfoot br hr""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark boilerplate around the main content.
BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select label svg template audio video".split()
)
BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header
    masthead banner footer contentinfo copyright sidebar aside complementary widget related
    recommended cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe
    signup login search ad ads advert adverts advertisement advertising adsbygoogle sponsor
    sponsored promo share sharing social comment comments reply replies respond
    discussion""".split()
)

# Keywords that mark the main content, and qualifiers that only describe a layout or topic.
CONTENT_WORDS = set("main article articlebody content post entry story body".split())
QUALIFIERS = set("has with without no tag category".split())


class ElementRole(Enum):
    """An element's role as inferred from its markup. `FURNITURE` means boilerplate."""

    PLAIN = 0
    CONTENT = 1
    FURNITURE = 2


@dataclass(slots=True)
class Subtree:
    """A block element spanning the lines from `first` (inclusive) to `last` (exclusive).

    Its digest hashes its tag, its own lines and its children's digests, and ignores attributes.
    """

    tag: str
    role: ElementRole
    first: int
    last: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Outline:
    """A page's `lines`, their link density (`linked`), and non-empty `subtrees` in post-order."""

    def __init__(self, html: str) -> None:
        self.lines: list[str] = []
        self.linked: list[float] = []
        self.subtrees: list[Subtree] = []
        self._blocks = [Subtree("", ElementRole.PLAIN, 0)]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: dict[str, int] = {"a": 0}
        self._pending: list[str] = []
        self._pending_linked = self._hiding = 0

        tokens = MARKUP.split(OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        self._add_text(tokens[0].removeprefix("\N{BYTE ORDER MARK}"))
        for is_end_tag, tag, attributes, text in zip(
            *(tokens[i::5] for i in range(2, 6))
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_line()
        while self._open:
            self._end(self._open[-1][0])

    def _add_text(self, text: str) -> None:
        if not self._hiding:
            text = unescape(text)
            self._pending.append(text)
            if self._open_counts["a"]:
                self._pending_linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_line()
        if tag in VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        role = _classify_element(tag, attributes)
        if is_block:
            while (
                open_tag := self._blocks[-1].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            self._blocks.append(Subtree(tag, role, len(self.lines)))
        hides_text = not is_block and role is ElementRole.FURNITURE
        self._hiding += hides_text
        self._open.append((tag, hides_text))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        closed_tag = None if self._open_counts.get(tag) else tag
        while closed_tag != tag:
            closed_tag, hides_text = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._hiding -= hides_text
            if closed_tag in BLOCK_TAGS:
                self._end_line()
                self._end_block(self._blocks.pop())

    def _end_block(self, block: Subtree) -> None:
        if block.parts:
            block.last = len(self.lines)
            block.digest = (
                xxh3_64_intdigest("\n".join([block.tag, *block.parts]).encode()) >> 1
            )
            self._blocks[-1].parts.append(f" {block.digest}")
            self.subtrees.append(block)

    def _end_line(self) -> None:
        if self._pending:
            if line := " ".join("".join(self._pending).split()):
                self.lines.append(line)
                self.linked.append(self._pending_linked / len(line))
                self._blocks[-1].parts.append(line)
            self._pending, self._pending_linked = [], 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> ElementRole:
    attrs = {
        name: "".join(value) for name, *value in ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in BOILERPLATE_TAGS or is_hidden:
        return ElementRole.FURNITURE
    # Classes and ids on these tags only describe the page layout or repeat the heading text.
    if tag in ("html", "body") or tag in HEADING_TAGS:
        return ElementRole.PLAIN
    labels = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    word_sets = [set(re.findall("[a-z]+", label)) for label in labels.split()]
    word_sets = [words for words in word_sets if words and not words & QUALIFIERS]
    # An article's own header is content, not boilerplate.
    word_sets = [
        words - {"header"} if words & CONTENT_WORDS - {"main"} else words
        for words in word_sets
    ]
    if tag != "main" and any(words & BOILERPLATE_WORDS for words in word_sets):
        return ElementRole.FURNITURE
    if tag in ("main", "article") or any(words <= CONTENT_WORDS for words in word_sets):
        return ElementRole.CONTENT
    return ElementRole.PLAIN
