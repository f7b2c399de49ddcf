"""HTML parsing into leaf blocks: the text between block-level tags, each with its tag path.

A path is a bitmask with one bit per known ancestor tag, one per region type declared by a tag or class name,
and a few hash buckets for all other class names. The parser tolerates common forms of malformed markup.
"""

import re
import zlib
from bisect import bisect_left
from collections import Counter
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Block-level elements, void elements, and the open elements that each start tag implicitly closes.
BLOCK_TAGS = """address article aside blockquote body br button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
summary table tbody td tfoot th thead tr ul""".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLICITLY_CLOSED_TAGS = {tag: {"p"} for tag in BLOCK_TAGS} | {
    "br": set(),
    "button": set(),
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(_HEADINGS, {"p", *_HEADINGS}),
}

# Common keywords in class, id and role attributes, grouped by region type.
CLASS_WORDS = {
    "content": "article content entry main post story".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination".split(),
    "header": "banner header masthead topbar".split(),
    "footer": "colophon contentinfo copyright footer legal".split(),
    "sidebar": "aside complementary rail recommended related share sharing side sidebar social widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup".split(),
    "advert": "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment commentlist comments discussion replies reply respond responses".split(),
}
REGION_TAGS = {
    "content": ["article", "main"],
    "menu": ["nav", "menu"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog"],
    "form": ["form", "button", "label"],
}
NAME_HASH_BUCKETS = 16
# An element with a boilerplate-like name must contain more text than this to count as a page wrapper.
MIN_WRAPPED_CHARS = 200
_REGIONS = [f".{region}" for region in (*CLASS_WORDS, "furniture")]
FEATURE_BITS = {
    name: 1 << i for i, name in enumerate([*BLOCK_TAGS, "a", "label", *_REGIONS])
}
PATH_BITS = len(FEATURE_BITS) + NAME_HASH_BUCKETS

_HIDDEN_BIT = 1 << PATH_BITS
# All boilerplate region types also share the ".furniture" bit, so the model generalises across them.
_KIND_BITS = {
    kind: FEATURE_BITS[f".{kind}"] | FEATURE_BITS[".furniture"] * (kind != "content")
    for kind in CLASS_WORDS
}
_WORD_BITS = {
    word: _KIND_BITS[kind] for kind, words in CLASS_WORDS.items() for word in words
}
_TAG_BITS = FEATURE_BITS | {
    tag: FEATURE_BITS[tag] | _KIND_BITS[kind]
    for kind, tags in REGION_TAGS.items()
    for tag in tags
}
_BOILERPLATE_BITS = sum(
    FEATURE_BITS[name] for name in ("form", *_REGIONS) if name != ".content"
)
_WRAPPING_TAGS = {"article", "div", "form", "main", "section", "table", "td"}
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |[!?][^>]*+>?
    |(script|style|title|textarea|noscript|template|iframe|svg|select|object|video|audio|canvas)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" describe the page rather than identify a region.
_QUALIFIERS = ("has-", "no-", "with-", "tag-", "category-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A block's decoded ``text``, tag ``path`` bitmask, link density (``linked``) and ``parent`` element id."""

    text: str
    path: int
    linked: float
    parent: int


class _Element(NamedTuple):
    tag: str
    path: int
    block_depth: int
    number: int


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible, non-blank blocks in page order, with whitespace collapsed to single spaces."""
    page = _parse_page(html, wrappers=set())
    if wrappers := page.find_wrappers():
        page = _parse_page(html, wrappers)
    return page.blocks


def _parse_page(html: str, wrappers: set[int]) -> "_Page":
    page, end = _Page(wrappers), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > end:
            page.add_text(html[end : markup.start()])
        end = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes, end)
    page.add_text(html[end:])
    page.end_block()
    return page


class _Page:
    """Parser state: the open elements, the current block and the completed blocks.

    Elements whose ids are in ``wrappers`` are never marked as boilerplate.
    """

    def __init__(self, wrappers: set[int]):
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._furniture_starts = {}
        self._furniture_ends = {}
        self._stack = [_Element("", 0, 0, 0)]
        self._open = Counter()
        self._runs, self._path, self._linked = [], -1, 0

    def add_text(self, text: str) -> None:
        path = self._stack[-1].path
        if text and not path & _HIDDEN_BIT:
            self._runs.append(text := unescape(text))
            if not text.isspace():
                self._path &= path
                self._linked += len(text) if path & FEATURE_BITS["a"] else 0

    def end_block(self) -> None:
        if self._runs:
            raw_text = "".join(self._runs)
            if text := " ".join(raw_text.split()):
                parent_id = self._stack[max(self._stack[-1].block_depth - 1, 0)].number
                self.blocks.append(
                    Block(text, self._path, self._linked / len(raw_text), parent_id)
                )
            self._runs, self._path, self._linked = [], -1, 0

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        stack = self._stack
        tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag)
        if tags_to_close is not None:
            self.end_block()
            while stack[stack[-1].block_depth].tag in tags_to_close:
                self.close(stack[stack[-1].block_depth].tag)
        if tag not in _VOID_TAGS:
            element_bits = _TAG_BITS.get(tag, 0)
            if attributes and tag not in ("html", "body"):
                element_bits |= _attribute_bits(attributes)
            if element_id in self._wrappers:
                element_bits &= ~_BOILERPLATE_BITS
            elif element_bits & FEATURE_BITS[".furniture"] and tag in _WRAPPING_TAGS:
                self._furniture_starts[element_id] = len(self.blocks)
            depth = stack[-1].block_depth if tags_to_close is None else len(stack)
            stack.append(
                _Element(
                    tag, _extend_path(stack[-1].path, element_bits), depth, element_id
                )
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, _, _, element_id = self._stack.pop()
            self._open[closed_tag] -= 1
            if element_id in self._furniture_starts:
                self._furniture_ends[element_id] = len(self.blocks)

    def find_wrappers(self) -> set[int]:
        """Return the ids of layout wrappers with boilerplate-like names, such as "content-sidebar-wrap".

        Applies only if every ``h1`` is marked as boilerplate. A wrapper contains an ``h1`` and most non-link text.
        """
        h1_indices = [
            i for i, block in enumerate(self.blocks) if block.path & FEATURE_BITS["h1"]
        ]
        if not h1_indices or not all(
            self.blocks[i].path & FEATURE_BITS[".furniture"] for i in h1_indices
        ):
            return set()
        char_offsets = [
            0,
            *accumulate(len(block.text) * (1 - block.linked) for block in self.blocks),
        ]

        def is_wrapper(element_id: int) -> bool:
            start = self._furniture_starts[element_id]
            end = self._furniture_ends.get(element_id, len(self.blocks))
            has_h1 = bisect_left(h1_indices, start) < bisect_left(h1_indices, end)
            return has_h1 and char_offsets[end] - char_offsets[start] > max(
                char_offsets[-1] / 2, MIN_WRAPPED_CHARS
            )

        return set(filter(is_wrapper, self._furniture_starts))


def _extend_path(path: int, element_bits: int) -> int:
    """Return an element's path by combining its parent's ``path`` with ``element_bits``."""
    # Wrapper features are irrelevant to the main region inside them, and a form may wrap a whole page.
    if (
        element_bits & FEATURE_BITS["main"]
        or element_bits & FEATURE_BITS["article"]
        and path & FEATURE_BITS["form"]
    ):
        path &= _HIDDEN_BIT
    # An article's header contains its headline, so don't mark it as boilerplate.
    if (
        element_bits & FEATURE_BITS[".header"]
        and (path | element_bits) & FEATURE_BITS[".content"]
    ):
        element_bits &= ~FEATURE_BITS[".furniture"]
    return path | element_bits


def _attribute_bits(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            bits |= _HIDDEN_BIT
        elif name in ("class", "id", "role"):
            names = " ".join(
                token
                for token in value.strip("\"'").split()
                if not token.startswith(_QUALIFIERS)
            )
            for word in map(str.lower, _NAME_WORD.findall(names)):
                bits |= (
                    _WORD_BITS.get(word)
                    or 1
                    << len(FEATURE_BITS) + zlib.crc32(word.encode()) % NAME_HASH_BUCKETS
                )
    return bits
