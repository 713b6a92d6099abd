"""Parse a web page into a sequence of leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

PATH_BITS = 256

# Page zones inferred from the markup, from least likely to be the article (boilerplate) to most likely.
FURNITURE, UNMARKED, CONTENT, ARTICLE = range(4)

# HTML elements grouped by behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())
_LANDMARK_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)

# Keywords in tag names, classes, ids and roles that distinguish boilerplate from the article.
BOILERPLATE_WORDS = tuple(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer form header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsored subscribe widget".split()
)
CONTENT_WORDS = ("article", "content", "entry", "main", "post", "story")
_COMMON_TAGS = tuple(
    "blockquote div figure h1 h2 h3 h4 li ol p pre section table td tr ul".split()
)

# Each keyword has a reserved bit in the path vector; other words are hashed into the remaining bits. The
# two keyword categories also get a bit each, so the model generalises across words in the same category.
_WORD_CATEGORIES = dict.fromkeys(BOILERPLATE_WORDS, "(furniture)") | dict.fromkeys(
    CONTENT_WORDS, "(content)"
)
_RESERVED_BITS = {
    word: bit
    for bit, word in enumerate(
        dict.fromkeys((*_WORD_CATEGORIES, *_WORD_CATEGORIES.values(), *_COMMON_TAGS))
    )
}
# Python refuses to parse integers with thousands of digits, and no valid code point is that long.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_HINT_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class ElementContext(NamedTuple):
    """The combined features of an open element and its ancestors."""

    tag: str = ""
    path: int = 0
    """Bitset of the tag names, classes, ids and roles on the path from the root."""
    bare_path: int = 0
    """Like ``path``, but ignoring attributes and treating every landmark element as a ``div``."""
    zone: int = UNMARKED
    in_link: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    place: ElementContext


def parse_blocks(html: str | None) -> list[Block]:
    """Return the blocks that have visible text, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    parser.close()
    return parser.blocks


def _feature_bit(word: str) -> int:
    return 1 << _RESERVED_BITS.get(
        word,
        len(_RESERVED_BITS) + crc32(word.encode()) % (PATH_BITS - len(_RESERVED_BITS)),
    )


_BOILERPLATE_BITS = sum(map(_feature_bit, BOILERPLATE_WORDS))
# Some sites wrap the whole page in a form, or in an element named after layout parts such as the sidebar.
_WRAPPER_BITS = sum(
    map(_feature_bit, ("footer", "form", "header", "menu", "nav", "navbar", "sidebar"))
)


@lru_cache(maxsize=4096)
def _enter_element(parent: ElementContext, tag: str, hints: str) -> ElementContext:
    # <html> and <body> are optional, and their classes describe the whole page rather than a part of it.
    if tag in _INLINE_TAGS or tag in ("html", "body"):
        return parent._replace(tag=tag, in_link=parent.in_link or tag == "a")
    words = {tag, *map(str.lower, _HINT_WORD.findall(hints))}
    if parent.zone == ARTICLE:
        words.discard("header")
    inherited = (
        parent.path & ~(_WRAPPER_BITS | _feature_bit("(furniture)"))
        if tag == "main"
        else parent.path
    )
    path = inherited | sum(
        {
            _feature_bit(name)
            for word in words
            for name in (word, _WORD_CATEGORIES.get(word, word))
        }
    )
    if path & _BOILERPLATE_BITS:
        path = path | _feature_bit("(furniture)")
        zone = FURNITURE
    else:
        zone = (
            ARTICLE
            if path & _feature_bit("article")
            else CONTENT if path & _feature_bit("(content)") else UNMARKED
        )
    return ElementContext(
        tag,
        path,
        parent.bare_path | _feature_bit("div" if tag in _LANDMARK_TAGS else tag),
        zone,
        parent.in_link,
    )


class _BlockParser(HTMLParser):
    """Extracts text blocks in constant time per tag, even from deeply nested or malformed HTML."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [ElementContext()]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._hiding = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            if tag not in _NON_TEXT_TAGS and not self._hiding:
                self.handle_endtag("p")
            if tag in _OPTIONAL_END_TAGS and tag == self._stack[-1].tag:
                self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            hints = " ".join(
                value
                for name, value in attributes
                if value and name in ("class", "id", "role")
            )
            self._stack.append(_enter_element(self._stack[-1], tag, hints))
            self._open[tag] += 1
            self._hiding += tag in _NON_TEXT_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        # An inline end tag other than </a> does not close a block that is still open inside it.
        while self._open[tag] and (
            tag not in _INLINE_TAGS or tag == "a" or self._stack[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._hiding -= closed_tag in _NON_TEXT_TAGS
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._parts.append(data)
            self._link_chars += len(data) * self._stack[-1].in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the page."""
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._parts:
            raw_text = "".join(self._parts)
            if text := " ".join(raw_text.split()):
                self.blocks.append(
                    Block(text, self._link_chars / len(raw_text), self._stack[-1])
                )
            self._parts, self._link_chars = [], 0
