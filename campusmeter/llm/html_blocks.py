"""Split an HTML page into plain-text blocks annotated with their position in the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Block kinds, and content zones (the type of enclosing semantic content element, if any).
PROSE, HEADING, TITLE, LINKS = range(4)
UNMARKED, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML tag categories: block containers, text blocks, void elements (no end tag), elements with
# no visible text, typical boilerplate elements, and page-level wrappers.
_CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main nav section".split()
)
_PARAGRAPHS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXTLESS = frozenset("select svg template".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_PAGE_LEVEL_TAGS = frozenset("body form html main".split())
_HEADINGS = {"h1": TITLE} | dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING)
_SELF_CLOSING = ("/", " /", '"/', "'/")

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Boilerplate keywords that are also generic layout terms, so they are inconclusive inside an article.
_LAYOUT_WORDS = frozenset("banner masthead widget".split())
# Structural words ignored when finding a label's keyword, so "comment-list" still matches "comment".
_STRUCTURAL_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content inner item items left links list "
    "outer panel posts right section slot text thread top unit wrap wrapper".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}


# An element's block indices as a half-open range: [start, end).
Span = list[int]


class Block(NamedTuple):
    """A text block. ``slot`` hashes its container and class path, which pages with the same template share.

    ``extent`` spans the enclosing article, or else the block's container. ``suspicions`` counts the ancestors
    marked as boilerplate, and ``furniture`` spans the nearest one. ``hint`` spans the nearest ancestor with only
    a weak match, such as "related-work". Final classification happens once host-level repetition is known.
    """

    text: str
    kind: int
    slot: int
    zone: int
    extent: Span | None
    furniture: Span | None
    suspicions: int
    hint: Span | None


class _Element(NamedTuple):
    """An open element. ``holder`` is the tag of the nearest block-level element, including this one."""

    tag: str
    holder: str
    span: Span
    hidden: bool = False
    slot: int = 0
    zone: int = UNMARKED
    extent: Span | None = None
    furniture: Span | None = None
    suspicions: int = 0
    hint: Span | None = None


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order, with HTML entities decoded and whitespace collapsed.

    Comments, scripts, styles and hidden elements are skipped. Missing and unmatched end tags are tolerated.
    """
    parser = _PageParser()
    tokens = _MARKUP.split(html)
    parser.add_text(tokens[0])
    for index in range(1, len(tokens), 5):
        _, closing_slash, tag, attributes, text = tokens[index : index + 5]
        if tag:
            parser.add_tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", "", [0, 0])]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._holder = self._open[0]
        self._only_links = True

    def add_text(self, text: str) -> None:
        # Exclude inline boilerplate, such as a button within a paragraph, from the block's text.
        if (
            not self._open[-1].hidden
            and self._open[-1].suspicions <= self._holder.suspicions
        ):
            self._texts.append(_decode_entities(text) if "&" in text else text)
            self._only_links = self._only_links and (
                self._open_tags["a"] > 0 or not text.strip(" \t\r\n|/-·•»")
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            _, block_tag, _, _, *context = self._holder
            kind = (
                LINKS
                if self._only_links and block_tag != "h1"
                else _HEADINGS.get(block_tag, PROSE)
            )
            self.blocks.append(Block(text, kind, *context))
        self._texts, self._only_links = [], True

    def finish(self) -> list[Block]:
        self.end_block()
        for element in self._open:
            element.span[1] = len(self.blocks)
        return self.blocks

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        is_block = tag in _PARAGRAPHS or tag in _CONTAINERS
        if is_block and self._texts:
            self.end_block()
        if is_closing:
            self._close(tag)
        elif tag not in _VOID and (is_block or attributes[-2:] not in _SELF_CLOSING):
            if is_block and self._open[-1].holder == "p":
                self._close("p")
            if self._open[-1].holder in _IMPLIED_ENDS.get(tag, ()):
                self._close(self._open[-1].holder)
            self._open.append(
                _open_element(
                    self._open[-1], tag, attributes, is_block, [len(self.blocks), 0]
                )
            )
            self._open_tags[tag] += 1
        if is_block:
            self._holder = self._open[-1]

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag, _, span, *_ = self._open.pop()
            span[1] = len(self.blocks)
            self._open_tags[closed_tag] -= 1


def _open_element(
    parent: _Element, tag: str, attributes: str, is_block: bool, span: Span
) -> _Element:
    (
        _,
        block_tag,
        _,
        hidden,
        slot,
        zone,
        extent,
        boilerplate_span,
        boilerplate_depth,
        hint,
    ) = parent
    attrs = {} if tag in ("html", "body") else _parse_attributes(attributes)
    words, keywords = _label_words(
        f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    )
    hidden |= (
        tag in _TEXTLESS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    is_header = tag == "header" or "header" in words
    if zone == ARTICLE and words & _BOILERPLATE_WORDS <= _LAYOUT_WORDS:
        keywords = set()

    if tag == "main" or attrs.get("role") == "main":
        zone = max(zone, MAIN)
        boilerplate_span = None
        boilerplate_depth = 0
        hint = None
    elif (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(keywords)
        or is_header
        and zone == UNMARKED
    ):
        boilerplate_span = span
        boilerplate_depth = boilerplate_depth + 1
    elif not _BOILERPLATE_WORDS.isdisjoint(words) or is_header and zone == MAIN:
        hint = span
    if tag in _CONTAINERS and zone != ARTICLE:
        zone = ARTICLE if tag == "article" else zone
        extent = None if tag in _PAGE_LEVEL_TAGS else span
    if tag in _CONTAINERS or is_block and words or boilerplate_span is span:
        slot = crc32(" ".join([tag, *sorted(words)]).encode(), slot)
    return _Element(
        tag,
        tag if is_block else block_tag,
        span,
        hidden,
        slot,
        zone,
        extent,
        boilerplate_span,
        boilerplate_depth,
        hint,
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if attributes
        else {}
    )


def _label_words(labels: str) -> tuple[set[str], set[str]]:
    """Return all words in an element's labels, and each label's keyword (its last non-structural word)."""
    words, keywords = set(), set()
    for label in labels.split():
        if not label.startswith(_MODIFIER_PREFIXES):
            tokens = re.findall("[a-z]+", label)
            words.update(tokens)
            keywords.update(
                [word for word in tokens if word not in _STRUCTURAL_WORDS][-1:]
            )
    return words, keywords


def _decode_entities(text: str) -> str:
    """Decode HTML entities, shortening long numeric ones to equivalents within Python's integer digit limit."""
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
