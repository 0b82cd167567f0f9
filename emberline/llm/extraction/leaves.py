"""Parse an HTML page into leaves: the blocks of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html import unescape

BLOCK_TAGS = """html body address article aside blockquote button caption center dd details dialog
    div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li
    main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()

# Element roles and the keywords that indicate them in a tag, class, id or ARIA role.
ROLE_WORDS = {
    "article": "article articlebody entry post story",
    "main": "content main",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination topnav",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "sharing": "share sharing social tags toolbar",
    "hidden": "hidden",
}
ROLE_BITS = {role: 1 << i for i, role in enumerate(ROLE_WORDS)}
# A role bitmask stores explicit roles in its low half and role hints in its high half.
ROLE_SET_BITS = 2 * len(ROLE_BITS)

_ALL_ROLES_MASK = sum(ROLE_BITS.values())
_TAG_BITS = {tag: 1 << i for i, tag in enumerate(BLOCK_TAGS)}
_WORD_ROLE_BITS = {
    word: ROLE_BITS[role] for role in ROLE_WORDS for word in ROLE_WORDS[role].split()
}

# Names with one of these prefixes describe an element's state or topic rather than its role:
# `has-sidebar`, `tag-social`, `overflow-hidden`.
_QUALIFIERS = {"category", "has", "no", "overflow", "tag", "topic", "with", "without"}
# Generic layout terms. Any other non-role word, as in `social-impact`, makes a name only a hint.
_LAYOUT_WORDS = set(
    """area bar block body bottom box buttons column container global inner item left links list
    page panel posts primary right section site slot thread top unit wrap wrapper""".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold phrasing content. Custom elements inside them are treated as inline.
_PHRASING_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "caption",
    "figcaption",
    "dt",
    "summary",
    "label",
}
_CONTENT_ROLES_MASK = ROLE_BITS["article"] | ROLE_BITS["main"]
_IGNORED_ROLES_MASK = ROLE_BITS["hidden"] | ROLE_BITS["advert"]

# Inline elements that have no content and no end tag.
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
# End tag patterns for elements whose content is never page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in """audio canvas iframe noscript object script select style svg template textarea
        title video""".split()
}
# The open elements that each start tag implicitly closes. Unlisted block tags close an open `p`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    "button": set(),
    "label": set(),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """A block-level element, with bitmasks of the tags and roles on its path from the root.

    `nearest_roles` holds the roles of the innermost element on the path that has any. `chars`
    counts the non-link characters in this element and its direct children only.
    """

    tag: str = "html"
    parent: "Element | None" = None
    depth: int = 0
    tags: int = 0
    roles: int = 0
    nearest_roles: int = 0
    chars: int = 0

    def child(self, tag: str, own_roles: int) -> "Element":
        """Create a child element that adds `tag` and `own_roles` to the inherited bitmasks."""
        tags = self.tags | _TAG_BITS.get(tag, _TAG_BITS["div"])
        return Element(
            tag,
            self,
            self.depth + 1,
            tags,
            self.roles | own_roles,
            own_roles or self.nearest_roles,
        )


@dataclass(slots=True)
class Leaf:
    """A text block, its link character count, and how many elements closed since the last leaf."""

    text: str
    element: Element
    link_chars: int
    ended: int


class TagRoleCache(dict):
    """Cache of role bitmasks keyed by (tag, attributes). Most keys recur across a site's pages."""

    def __missing__(self, start_tag: tuple[str, str]) -> int:
        return self.setdefault(start_tag, _infer_roles(*start_tag))


def find_leaves(html: str, role_cache: TagRoleCache | None = None) -> list[Leaf]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    Any string is accepted: unmatched end tags are ignored, and unclosed elements end with the page.
    Inline elements, and custom elements within text, never split a block. A block inherits the
    roles of an inline element that wraps all of its text, except within code. Text in hidden or
    advert inline elements is dropped. Sharing `role_cache` across pages only affects performance.
    """
    parser = _PageParser(TagRoleCache() if role_cache is None else role_cache)
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _SKIPPED_TAG_END_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                pos = _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos).end()
        elif tag in ("html", "body", "hr"):
            parser.end_leaf()
        elif (
            tag in _TAG_BITS
            or "-" in tag
            and not parser.is_inline(tag, bool(is_end_tag))
        ):
            parser.end_leaf()
            if is_end_tag:
                parser.close(tag)
            else:
                parser.open(tag, attributes)
        elif tag == "br":
            parser.add_text(" ")
        elif is_end_tag:
            parser.close_inline(tag)
        elif tag and tag not in _VOID_TAGS:
            parser.open_inline(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_leaf()
    return parser.leaves


class _PageParser:
    """Parser state: the completed leaves, the open elements and the current block's text buffer."""

    def __init__(self, role_cache: TagRoleCache):
        self.leaves: list[Leaf] = []
        self._start_tags = role_cache
        self._element = Element()
        self._inline: list[tuple[str, int]] = []
        self._is_in_link = False
        self._open_tags = Counter()
        self._open_inline = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._ended = 0
        self._lent_roles = _ALL_ROLES_MASK

    def is_inline(self, custom_tag: str, is_end_tag: bool) -> bool:
        if is_end_tag:
            return self._open_inline[custom_tag] > 0
        has_text = self._lent_roles != _ALL_ROLES_MASK
        return has_text or self._element.tag in _PHRASING_TAGS

    def add_text(self, raw_text: str) -> None:
        if not raw_text or (roles := self._inline_roles()) & _IGNORED_ROLES_MASK:
            return
        self._pieces.append(unescape(raw_text))
        if num_chars := len(self._pieces[-1].strip()):
            self._link_chars += num_chars * self._is_in_link
            self._lent_roles &= roles

    def end_leaf(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._element
            link_chars = min(self._link_chars, len(text))
            if inline_roles := self._lent_roles:
                element = replace(
                    element,
                    roles=element.roles | inline_roles,
                    nearest_roles=inline_roles,
                )
            self.leaves.append(Leaf(text, element, link_chars, self._ended))
            self._element.chars += len(text) - link_chars
            if self._element.parent:
                self._element.parent.chars += len(text) - link_chars
            self._ended = 0
        self._pieces, self._link_chars, self._lent_roles = [], 0, _ALL_ROLES_MASK

    def open(self, tag: str, attributes: str) -> None:
        while self._element.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
            self._pop()
        self._element = self._element.child(tag, self._start_tags[tag, attributes])
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._element.tag != tag:
                self._pop()
            self._pop()

    def open_inline(self, tag: str, attributes: str) -> None:
        self._is_in_link |= tag == "a"
        own_roles = self._start_tags[tag, attributes]
        if self._open_tags["pre"] or self._open_inline["code"]:
            own_roles &= ROLE_BITS["hidden"]
        self._inline.append((tag, self._inline_roles() | own_roles))
        self._open_inline[tag] += 1

    def close_inline(self, tag: str) -> None:
        self._is_in_link &= tag != "a"
        closed_tag = None
        while self._open_inline[tag] and closed_tag != tag:
            closed_tag, _ = self._inline.pop()
            self._open_inline[closed_tag] -= 1

    def _inline_roles(self) -> int:
        return self._inline[-1][1] if self._inline else 0

    def _pop(self) -> None:
        while self._inline:
            self.close_inline(self._inline[-1][0])
        self._open_tags[self._element.tag] -= 1
        self._element, self._ended = self._element.parent, self._ended + 1


def _infer_roles(tag: str, attributes: str) -> int:
    roles = _roles_from_name(tag.split("-"))
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        # Ids are often generated from titles, so ignore heading ids and treat section ids as hints.
        if (
            attribute in ("class", "role", "itemprop")
            or attribute == "id"
            and tag not in _HEADING_TAGS
        ):
            for name in value.strip("\"'").split():
                is_title = (attribute, tag) == ("id", "section") and name != "comments"
                roles |= _roles_from_name(
                    [*map(str.lower, _NAME_WORD_PATTERN.findall(name))], is_title
                )
                roles |= ROLE_BITS["hidden"] * (
                    (attribute, name) == ("class", "hidden")
                )
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _DISPLAY_NONE_PATTERN.search(value)
        ):
            roles |= ROLE_BITS["hidden"]
    return roles


def _roles_from_name(words: list[str], is_title: bool = False) -> int:
    """Return a name's role bitmask. If it could be a topic, non-content roles become hints."""
    if not words or words[0] in _QUALIFIERS:
        return 0
    roles = sum({_WORD_ROLE_BITS.get(word, 0) for word in words}) & ~ROLE_BITS["hidden"]
    if not is_title and all(
        word in _WORD_ROLE_BITS or word in _LAYOUT_WORDS for word in words
    ):
        return roles
    return roles & _CONTENT_ROLES_MASK | (roles & ~_CONTENT_ROLES_MASK) << len(
        ROLE_BITS
    )
