"""Parse a web page into blocks of visible text, each with its position in the element tree.

The parser tolerates malformed real-world HTML. Every step takes time linear in the page size,
regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Element roles and the keywords that indicate them in a tag name, class, id or role attribute.
ROLE_KEYWORDS = {
    "content": _word_set("article main content post entry story prose"),
    "menu": _word_set(
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager skip"
    ),
    "header": _word_set("header masthead topbar banner logo brand"),
    "footer": _word_set("footer foot contentinfo copyright colophon legal"),
    "sidebar": _word_set("aside sidebar side complementary widget widgets rail"),
    "notice": _word_set(
        "dialog notice cookie cookies consent gdpr alert modal popup overlay paywall"
    ),
    "advert": _word_set(
        "ad ads advert advertisement advertising sponsor sponsored promo promotion"
    ),
    "form": _word_set("form button label newsletter subscribe signup login search"),
    "comments": _word_set(
        "comment comments reply replies respond responses discussion"
    ),
    "related": _word_set(
        "related recommended share sharing social tags trending popular teaser"
    ),
    "byline": _word_set("byline author meta dateline"),
}
ROLE_BITS = {name: 1 << bit for bit, name in enumerate(ROLE_KEYWORDS)}
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - ROLE_BITS["content"]
# Role keywords that are ambiguous on their own, as they just as often name an article section.
_TOPIC_WORDS = _word_set(
    "advertising author brand consent cookies copyright discussion foot form label legal meta "
    "popular promotion rail recommended respond responses search sharing side social trending"
)
# Layout terms that do not change the meaning of an accompanying role keyword.
_STRUCTURAL_WORDS = _word_set(
    "area articles bar block body bottom box buttons col column container global icons inline "
    "inner item items left link links list media page panel posts primary right section site slot "
    "text top unit user wrap wrapper"
)

# Tags grouped by their browser behaviour under the HTML standard.
_BLOCK_TAGS = _word_set(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu "
    "nav ol p pre search section summary table td th tr ul"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _word_set(
    "audio canvas datalist noscript object select svg template video"
)
# End-tag patterns for invisible elements whose content is raw text rather than markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
_PAGE_LEVEL_TAGS = _word_set("html head body")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    **dict.fromkeys(("dd", "dt"), _word_set("dd dt")),
    **dict.fromkeys(("td", "th"), _word_set("td th")),
    "tr": _word_set("td th tr"),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Matches a comment, tag or declaration. The standard library's parser is unsuitable: it raises on
# some malformed pages and takes quadratic time on others.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_ROLE_BY_KEYWORD = {
    word: ROLE_BITS[role] for role, words in ROLE_KEYWORDS.items() for word in words
}
_NAMING_ATTRIBUTES = _word_set("class id role itemprop")
# Modifiers such as "has-sidebar" or "category-social" do not describe the element's own role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|category|tag)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. Its character counts include its descendants.

    Attributes:
        roles: Bitmask of the ``ROLE_BITS`` that its tag and attributes clearly indicate.
        hints: Bitmask of roles suggested by ambiguous names, such as "side-effects" or "discussion".
        is_landmark: Whether the markup declares it to be the article or the main content.
        has_headline: Whether it is or contains an ``h1`` or ``main`` element.
        n_prose: Number of non-link characters in its own blocks and those of its direct children.
    """

    tag: str
    parent: "Element | None" = None
    roles: int = 0
    depth: int = 0
    is_landmark: bool = False
    has_headline: bool = False
    hints: int = 0
    has_content: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_prose: int = 0


class Block(NamedTuple):
    """A text run between block-level tags, with the minimum tree depth since the previous block."""

    text: str
    element: Element
    n_link_chars: int
    joint_depth: int


class Page(NamedTuple):
    """A page's elements (parents before children) and blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    page = _PageParser().read(html.removeprefix("\ufeff"))
    for element in reversed(page.elements[1:]):
        parent = element.parent
        parent.n_chars += element.n_chars
        parent.n_link_chars += element.n_link_chars
        parent.has_headline |= element.has_headline
        parent.has_content |= (
            element.has_content or element.roles == ROLE_BITS["content"]
        )
    for element in page.elements:
        if element.roles & BOILERPLATE_MASK and _wraps_article(
            element, page.elements[0]
        ):
            element.roles &= ROLE_BITS["content"] * element.is_landmark
    return page


def _wraps_article(element: Element, root: Element) -> bool:
    """Check if apparent boilerplate (e.g. an unclosed menu or page-wide form) wraps the article."""
    is_comments_or_related = element.roles & (
        ROLE_BITS["comments"] | ROLE_BITS["related"]
    )
    return 2 * element.n_chars > root.n_chars and (
        element.has_headline
        and (element.has_content or element.is_landmark or element.tag == "form")
        or element.has_content
        and not root.has_headline
        and not is_comments_or_related
    )


class _OpenTag(NamedTuple):
    """An open tag and the parser state to restore when it closes."""

    tag: str
    element: Element
    is_unseen: bool
    in_link: bool


class _PageParser:
    def __init__(self) -> None:
        self.element = Element("body")
        self.page = Page([self.element], [])
        self.is_unseen = self.in_link = False
        self.stack: list[_OpenTag] = []
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.n_link_chars = self.joint_depth = 0

    def read(self, html: str) -> Page:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            slash, tag, raw_attrs = markup.groups("")
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif raw_attrs.endswith("/") and (
                tag in _RAW_TEXT_END_PATTERNS or tag in _NON_TEXT_TAGS
            ):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag:
                attributes = _ATTRIBUTE_PATTERN.findall(raw_attrs)
                self._start(
                    tag,
                    [(name.lower(), value.strip("'\"")) for name, value in attributes],
                )
        self._text(html[position:])
        self._end_block()
        return self.page

    def _start(self, tag: str, attributes: list[tuple[str, str]]) -> None:
        roles, hints, is_landmark, is_hidden = _classify_tag(tag, attributes)
        is_block = tag in _BLOCK_TAGS or bool(
            roles | hints if "-" in tag else roles & ROLE_BITS["advert"]
        )
        if tag in _BLOCK_TAGS and tag not in ("button", "label"):
            self._end_implied(tag)
        if tag in _VOID_TAGS or tag in _PAGE_LEVEL_TAGS:
            if tag in ("br", "hr"):
                self._text(" ")
            return

        self.stack.append(_OpenTag(tag, self.element, self.is_unseen, self.in_link))
        self.n_open[tag] += 1
        self.is_unseen |= is_hidden or tag in _NON_TEXT_TAGS
        self.in_link |= tag == "a" and any(name == "href" for name, _ in attributes)
        if is_block:
            self._end_block()
            parent = self.element
            is_headline = tag in ("h1", "main") and not self.is_unseen
            depth = parent.depth + 1
            self.element = Element(
                tag, parent, roles, depth, is_landmark, is_headline, hints
            )
            self.page.elements.append(self.element)

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self.element.tag in _HEADING_TAGS:
            tag = self.element.tag
        if not self.n_open[tag]:
            if tag in ("p", "br"):
                self._text(" ")
            return
        # A misnested inline end tag, as in <b><p></b>, does not close the enclosing block.
        in_block = (
            self.stack[-1].element is not self.element and self.stack[-1].tag != tag
        )
        if in_block and not (
            tag in _BLOCK_TAGS or self.is_unseen or "-" in tag or tag == "a"
        ):
            return
        while True:
            closed = self.stack.pop()
            self.n_open[closed.tag] -= 1
            if closed.tag == tag:
                break
        if closed.element is not self.element:
            self._end_block()
            self.joint_depth = min(self.joint_depth, closed.element.depth)
        _, self.element, self.is_unseen, self.in_link = closed

    def _text(self, data: str) -> None:
        if data and not self.is_unseen:
            if "&" in data:
                data = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", data))
            self.pieces.append(data)
            self.n_link_chars += self.in_link and len(data.strip())

    def _end_implied(self, tag: str) -> None:
        if self.is_unseen and any(self.n_open[name] for name in _NON_TEXT_TAGS):
            return
        while self.element.tag == "p" or self.element.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end(self.element.tag)

    def _end_block(self) -> None:
        if text := self.pieces and " ".join("".join(self.pieces).split()):
            element = self.element
            n_link_chars = min(self.n_link_chars, len(text))
            self.page.blocks.append(
                Block(text, element, n_link_chars, self.joint_depth)
            )
            self.joint_depth = element.depth
            element.n_chars += len(text)
            element.n_link_chars += n_link_chars
            for container in filter(None, (element, element.parent)):
                container.n_prose += len(text) - n_link_chars
        self.pieces, self.n_link_chars = [], 0


def _classify_tag(
    tag: str, attributes: list[tuple[str, str]]
) -> tuple[int, int, bool, bool]:
    """Return a tag's roles and hints, whether it marks the main content, and whether it is hidden."""
    roles = _ROLE_BY_KEYWORD.get(tag, 0)
    is_landmark = tag in ("article", "main")
    is_hidden = False
    hints = 0
    for name, value in [("class", tag), *attributes] if "-" in tag else attributes:
        if name in _NAMING_ATTRIBUTES:
            is_landmark |= (name, value) in (
                ("role", "main"),
                ("itemprop", "articleBody"),
            )
            # A heading's id is usually generated from its text, so it names a topic, not a role.
            if not (name == "id" and tag in _HEADING_TAGS):
                for role_mask, is_unambiguous in map(
                    _classify_name, _MODIFIER_NAME_PATTERN.sub("", value).split()
                ):
                    roles |= (
                        role_mask
                        if is_unambiguous or name == "role"
                        else role_mask & ROLE_BITS["content"]
                    )
                    hints |= role_mask
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return (
        roles | ROLE_BITS["content"] * is_landmark,
        hints & ~roles,
        is_landmark,
        is_hidden,
    )


def _classify_name(name: str) -> tuple[int, bool]:
    """Return the role bitmask that an id or class name matches, and whether it is unambiguous."""
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    is_topic = len(words) == 1 and words <= _TOPIC_WORDS
    is_unambiguous = (
        not is_topic and words - _STRUCTURAL_WORDS <= _ROLE_BY_KEYWORD.keys()
    )
    return sum({_ROLE_BY_KEYWORD.get(word, 0) for word in words}), is_unambiguous
