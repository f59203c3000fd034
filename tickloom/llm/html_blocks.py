"""Parse HTML into text blocks and their tag paths, tolerating malformed nesting."""

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{32,};?")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe toolbar""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# A class such as "has-sidebar" describes a layout, not the element itself.
_LAYOUT_WORDS = frozenset("and has is no with without".split())


class TagPath(NamedTuple):
    """The path from the root to a block element: the `parent` path's index, the tag and classes.

    `region` is the innermost of "page", "main" and "article" that contains the element, and
    `furniture_depth` counts the boilerplate elements along the path.
    """

    parent: int
    tag: str
    classes: str
    region: str
    furniture_depth: int


class Block(NamedTuple):
    """A run of text between block-level tags, with the index of its path."""

    path: int
    text: str
    linked_length: int


class Page(NamedTuple):
    """A parsed page: distinct paths (parents first), element counts per path, and text blocks."""

    paths: list[TagPath]
    elements: Counter[int]
    blocks: list[Block]


class _Element(NamedTuple):
    tag: str
    path: int
    block_depth: int
    is_link: bool
    is_muted: bool


def parse_page(html: str) -> Page:
    """Extract a page's non-empty blocks, in document order, and their paths."""
    html = _OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", html)
    parser, position = _PageParser(), 0
    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return Page(parser.paths, parser.elements, parser.blocks)


class _PageParser:
    """A parser that tracks the stack of open elements. Each step takes amortized constant time."""

    def __init__(self) -> None:
        self.paths = [TagPath(0, "", "", "page", 0)]
        self.elements: Counter[int] = Counter()
        self.blocks: list[Block] = []
        self._path_numbers: dict[TagPath, int] = {}
        self._stack = [_Element("", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked_length = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_muted:
            self._texts.append(unescape(text))
            self._linked_length += element.is_link and len(self._texts[-1].strip())

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                linked_length = min(self._linked_length, len(text))
                self.blocks.append(Block(self._stack[-1].path, text, linked_length))
            self._texts, self._linked_length = [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (block := self._stack[self._stack[-1].block_depth]).tag in (
                "p",
                *implied_end_tags,
            ):
                self._close_from(block.block_depth)
        elif tag == "br":
            self._texts.append(" ")
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attribute_text.endswith("/")
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(attribute_text)
        }
        parent, depth = self._stack[-1], len(self._stack)
        is_link = parent.is_link or tag == "a" and "href" in attributes
        skip_text = parent.is_muted or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            path = self._path(parent.path, tag, attributes)
            block_depth = depth
        else:
            path = parent.path
            block_depth = parent.block_depth
            # In code blocks, classes such as "comment" are syntax highlighting, not boilerplate.
            attributes_to_check = (
                {} if self._depths["pre"] or self._depths["code"] else attributes
            )
            skip_text = skip_text or _is_boilerplate(
                tag, attributes_to_check, in_article=True
            )
        self._depths[tag].append(depth)
        self._stack.append(_Element(tag, path, block_depth, is_link, skip_text))

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not depths:
            return
        element = self._stack[depths[-1]]
        # A misnested formatting end tag must not close blocks opened after its start tag.
        if depths[-1] > self._stack[-1].block_depth:
            self._close_from(depths[-1])
        elif tag in _BLOCK_TAGS or element.is_link or element.is_muted:
            self.end_block()
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _path(self, parent: int, tag: str, attributes: dict[str, str]) -> int:
        parent_path = self.paths[parent]
        is_main = tag == "main" or attributes.get("role") == "main"
        region = (
            "article" if tag == "article" else "main" if is_main else parent_path.region
        )
        # Forms and layout containers can wrap whole pages, so reset the depth at the main element.
        inherited_depth = 0 if is_main else parent_path.furniture_depth
        boilerplate_depth = inherited_depth + _is_boilerplate(
            tag, attributes, parent_path.region != "page"
        )
        path = TagPath(
            parent, tag, attributes.get("class", ""), region, boilerplate_depth
        )
        if path not in self._path_numbers:
            self._path_numbers[path] = len(self.paths)
            self.paths.append(path)
        self.elements[self._path_numbers[path]] += 1
        return self._path_numbers[path]


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element's tag or attributes mark it as boilerplate.

    An article's own header counts as content because it contains the title.
    """
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    # Ignore heading ids, which usually repeat the heading text.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    for name in " ".join(attributes.get(key, "") for key in keys).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        is_page_header = (
            "header" in words and not in_article and not words & _ARTICLE_WORDS
        )
        if (is_page_header or words & _BOILERPLATE_WORDS) and not words & _LAYOUT_WORDS:
            return True
    return False
