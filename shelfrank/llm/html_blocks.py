"""Single-pass, non-recursive parsing of possibly malformed HTML into visible text blocks."""

import html
import re
import zlib
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Inline elements don't split a block, void elements have no end tag, and raw text is skipped.
_INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|iframe"
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Elements, ARIA roles and class/id keywords that indicate non-article content.
_ASIDE_ELEMENTS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_ASIDE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)
_COMMENT_NAMES = frozenset("comment comments replies reply".split())
_ASIDE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related share sidebar social sponsor sponsored subscribe".split()
)
# Keywords that only describe position or layout, so `top-ad-slot` is equivalent to `ad`.
_LAYOUT_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons col column container entry "
    "form global header icons inline inner item items left link links list main media outer page "
    "panel post posts primary reader right secondary section signup site slot stories text thread "
    "tools top unit user widget wrap wrapper".split()
)
# Class/id prefixes that describe the page rather than the element, e.g. `has-sidebar`.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({_RAW_TEXT_TAG_PATTERN})(?![^\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?[a-z][^\s/>]*+{_ATTRIBUTES_PATTERN})(?:>|\Z)"
    rf"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_TAG_NAME_RE = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY_RE = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")

# Bit flags derived from a block's enclosing markup. ASIDE is explicit non-article content. NAMED
# means a block element's whole class or id indicates non-article content; HINT is a partial match.
ASIDE, NAMED, HINT, FORM, MAIN, ARTICLE, TITLE, LINKS = (1 << bit for bit in range(8))


class Block(NamedTuple):
    """A block of visible text and its markup context.

    `slot` is a hash of the block's DOM path, which is stable across pages that share a template.
    `wrappers` counts the enclosing elements flagged FORM, NAMED or HINT.
    """

    text: str
    slot: int
    marks: int
    wrappers: int


class _Element(NamedTuple):
    name: str
    slot: int
    marks: int
    wrappers: int


class _Tag(NamedTuple):
    name: str
    opens: bool
    closes: bool
    inline: bool
    marks: int
    identity: bytes


def extract_page_blocks(page: str) -> list[Block]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed."""
    parts = _MARKUP_RE.split(page)
    blocks = []
    fragments = [parts[0]]
    link_chars = 0
    in_link = False
    stack = [_Element("", 0, 0, 0)]
    open_counts = Counter()
    block = stack[-1]

    for markup, text in zip([*parts[2::3], "br"], [*parts[3::3], ""]):
        if markup:
            tag = _parse_tag(markup)
            # Track inline elements only if they set a flag, e.g. a hidden span.
            if not tag.inline or tag.marks or open_counts[tag.name]:
                _update_element_stack(tag, stack, open_counts)
            if tag.name == "a" or (tag.closes and not tag.inline):
                in_link = tag.opens
            if not tag.inline or block.marks & ~stack[-1].marks:
                raw = "".join(fragments)
                if words := _decode_entities(raw).split():
                    flags = block.marks | (
                        LINKS if 2 * link_chars > len(raw.strip()) else 0
                    )
                    blocks.append(
                        Block(" ".join(words), block.slot, flags, block.wrappers)
                    )
                fragments, link_chars, block = [], 0, stack[-1]
        if text and stack[-1].marks == block.marks:
            fragments.append(text)
            link_chars += len(text) * in_link
    return blocks


def _update_element_stack(
    tag: _Tag, stack: list[_Element], open_counts: Counter
) -> None:
    """Apply a start or end tag to the stack of open elements, in place."""
    if tag.closes and open_counts[tag.name]:
        name = None
        while name != tag.name:
            name = stack.pop().name
            open_counts[name] -= 1
    elif tag.opens:
        implied_end_tags = _IMPLIED_END_TAGS.get(tag.name, ())
        while stack[-1].name in implied_end_tags or (
            stack[-1].name == "p" and not tag.inline
        ):
            open_counts[stack.pop().name] -= 1
        _, path_hash, flags, wrapper_count = stack[-1]
        if tag.name == "header" and not flags & (ARTICLE | MAIN):
            flags |= ASIDE
        if tag.marks & MAIN:
            flags &= ARTICLE
        wrapper_count += bool(tag.marks & (NAMED | HINT | FORM))
        path_hash = zlib.crc32(tag.identity, path_hash)
        stack.append(_Element(tag.name, path_hash, flags | tag.marks, wrapper_count))
        open_counts[tag.name] += 1


@lru_cache(maxsize=4096)
def _parse_tag(markup: str) -> _Tag:
    match = _TAG_NAME_RE.match(markup)
    name = match[1].lower()
    closes = markup.startswith("/")
    opens = (
        not closes
        and name not in _VOID_ELEMENTS
        and not (name == "svg" and markup.endswith("/"))
    )
    raw_attrs = (
        _ATTRIBUTE_RE.findall(markup, match.end())
        if opens and name not in ("html", "body")
        else []
    )
    attributes = {
        key.lower(): _CAMEL_CASE_BOUNDARY_RE.sub("-", "".join(values)).lower()
        for key, *values in raw_attrs
    }
    identifiers = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    role = attributes.get("role")

    flags = {"article": ARTICLE, "main": MAIN, "form": FORM, "h1": TITLE}.get(
        role or name, 0
    )
    identifier_words = [
        re.findall("[a-z]+", ident)
        for ident in identifiers
        if not ident.startswith(_MODIFIER_PREFIXES)
    ]
    if name not in _INLINE_ELEMENTS:
        for words in identifier_words:
            flags |= _classify_aside_names({word for word in words if len(word) > 1})
    if (
        name in _ASIDE_ELEMENTS
        or role in _ASIDE_ROLES
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        flags |= ASIDE
    signature = " ".join([name, *map("-".join, identifier_words)]).encode()
    return _Tag(name, opens, closes, name in _INLINE_ELEMENTS, flags, signature)


def _classify_aside_names(words: set[str]) -> int:
    if words.isdisjoint(_ASIDE_NAMES):
        return 0
    if not words - _ASIDE_NAMES <= _LAYOUT_NAMES:
        return HINT
    return NAMED if words.isdisjoint(_COMMENT_NAMES) else ASIDE


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
        if "&" in text
        else text
    )
