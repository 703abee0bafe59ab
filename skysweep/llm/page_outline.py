"""Parse an HTML page into text blocks and scored containers for main content extraction."""

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Each alternative always matches once started, consuming to the end of input if necessary, so
# malformed HTML cannot cause a failure or quadratic backtracking. html.parser guarantees neither.
_TOKEN = re.compile(
    r"""(?P<text> [^<]+ | <(?![a-z/!?]) )
      | <!-- .*? (?: --> | \Z)
      | <(?P<raw> script|style|textarea|title) (?=[\s>]) (.*?) (?: </(?P=raw) [^>]* >? | \Z)
      | <(?P<end> /?) (?P<tag> [a-z][^\s/>]*) (?P<attributes> (?: ="[^"]*" | ='[^']*' | [^>])*+) >?
      | <[^>]* >?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by structural role.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_CONTAINER_TAGS = _name_set("article body center div form html main section td")
_PAGE_LEVEL_TAGS = _name_set("body html main") | {""}
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _name_set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "header hgroup hr legend li menu nav ol p pre summary table th tr ul"
    )
)
_FORMATTING_TAGS = _name_set("b big code em font i s small strike strong tt u")
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer iframe menu nav noframes noscript object script "
    "select style svg template textarea title video"
)
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pager pagination paywall popup promo rail recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
# A boilerplate keyword with a position prefix or layout suffix, e.g. "mainmenu" or "adbox".
_BOILERPLATE_COMPOUND = re.compile(
    "(?:bottom|global|left|main|page|reader|right|site|top|user)?"
    f"({'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:area|banner|bar|block|box|container|form|links|list|panel|section|slot|unit|wrap|wrapper)?"
)
# Headings that identify an element as boilerplate even when its class and id do not.
_BOILERPLATE_HEADING = re.compile(
    r"""(?: (?: \d+ \s | reader \s | user \s )? comments | \d+ \s (?: comment | reply | replies )
          | leave \s a \s (?: comment | reply ) | related \s (?: articles | posts | stories )
          | advertisement | share \s this
        ) (?: \s? \( \d+ \) )? :?""",
    re.VERBOSE | re.IGNORECASE,
)
# Keywords indicating that a class or id describes page state (e.g. "has-sidebar"), not the element.
_STATE_WORDS = _name_set("category closed enabled free has no open tag with without")
_ARTICLE_WORDS = _name_set("article entry post story")
_CONTENT_WORDS = _ARTICLE_WORDS | _name_set("content main")
# Keywords whose numeric suffix enumerates fragments of the same text.
_FRAGMENT_WORDS = _name_set("chapter page para paragraph part")

# Fraction of a container's text weight propagated to a parent that also has other content.
_DECAY = 0.6


class _ElementDescriptor(NamedTuple):
    """An element's path segment, with and without digits, and its tag, class and id keywords."""

    exact: str
    general: str
    words: frozenset[str]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    name: _ElementDescriptor
    parent: "_Element | None"
    first_block: int
    first_container: int
    step: str = ""
    path: int = 0
    hidden: bool = False
    headings_only: bool = False
    suspect: bool = False
    named_content: bool = False
    has_headline: bool = False
    own_headline: bool = False
    has_main: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    own_blocks: int = 0
    own_weight: float = 0
    inner_weight: float = 0


def outline(html: str) -> dict:
    """Return the page's text ``blocks``, ``containers`` and highest-scoring ``best_path``.

    A container is a block range plus the CRC-32 of its DOM path (tags and normalised classes).
    Scores increase with directly contained text, a headline, or a content-related class or id.
    Link lists and elements marked as boilerplate by their class, id or first heading are dropped.
    Article headers keep only their headings, and the site header is dropped entirely.
    """
    parser = _OutlineParser()
    parser.read(html)

    by_path = defaultdict(list)
    for container in parser.containers:
        by_path[container[0].path].append(container)
    for group in by_path.values():
        # Siblings with the same classes belong together, but bare div/td elements may be unrelated.
        if group[0][0].step in ("/div", "/td"):
            group[:] = [max(group, key=lambda container: container[2])]

    best = max(
        by_path.values(),
        key=lambda group: sum(score for *_, score in group),
        default=None,
    )
    return {
        "blocks": parser.blocks,
        "containers": [
            (path, element.first_block, stop)
            for path, group in by_path.items()
            for element, stop, _ in group
        ],
        "best_path": best and _format_path(best[0][0]),
    }


class _OutlineParser:
    """HTML parser that auto-closes elements much like a browser, without building a full DOM."""

    def __init__(self):
        self.blocks: list[str] = []
        self.containers: list[tuple[_Element, int, float]] = []
        self._pieces: list[str] = []
        self._title = ""
        self._all_blocks: list[_Element] = []
        self._stack = [_Element("", _describe_element("", "", ""), None, 0, 0)]
        self._open_blocks = self._stack[:]
        self._open_tags = Counter()

    def read(self, html: str) -> None:
        for text, raw, content, end, tag, attributes in map(
            re.Match.groups, _TOKEN.finditer(html)
        ):
            if text:
                self._text(text)
            elif end:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw and raw.lower() == "title" and not self._title:
                self._title = " ".join(
                    _decode_entities(content.partition(">")[2]).split()
                )
        while self._stack:
            self._close_innermost()
        _assign_paths(self._all_blocks)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_tag("p")
            while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(self._open_blocks[-1].tag)
        elif tag == "br":
            self._text(" ")
        if tag not in _VOID_TAGS:
            pairs = _ATTRIBUTE.findall(attributes)
            self._open(tag, {name.lower(): value.strip("\"'") for name, value in pairs})
            # A trailing slash in an unquoted attribute value is part of the value.
            self_closing = attributes.endswith("/") and not (
                pairs and pairs[-1][1].endswith("/")
            )
            # Close formatting tags early: they often end inside a later block that must stay open.
            if self_closing or (tag in _FORMATTING_TAGS and not self._stack[-1].hidden):
                self._close_innermost()

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _text(self, text: str) -> None:
        if self._stack[-1].hidden or self._stack[-1].headings_only:
            return
        text = _decode_entities(text)
        self._pieces.append(text)
        if self._open_tags["a"] and not self._open_tags["p"]:
            self._open_blocks[-1].link_chars += len(text.strip())
            self._open_blocks[-1].links += 1

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        enclosing = self._stack[-1]
        parent = self._open_blocks[-1]
        descriptor = _describe_element(tag, attrs.get("class", ""), attrs.get("id", ""))
        words = descriptor.words
        boilerplate_words = descriptor.words & _BOILERPLATE_WORDS
        is_article_header = boilerplate_words == {"header"} and bool(
            self._open_tags["article"]
            or words & _ARTICLE_WORDS
            or tag in _HEADING_TAGS - {"h1"}
        )
        is_boilerplate = (
            bool(boilerplate_words)
            and not is_article_header
            and tag not in _PAGE_LEVEL_TAGS
        )

        element = _Element(
            tag, descriptor, parent, len(self.blocks), len(self.containers)
        )
        element.suspect = is_boilerplate or tag == "form"
        element.named_content = bool(words & _CONTENT_WORDS) and not is_article_header
        element.has_main = "main" in (tag, attrs.get("role"))
        element.headings_only = (
            enclosing.headings_only or is_article_header
        ) and tag not in _HEADING_TAGS
        element.hidden = (
            enclosing.hidden
            or tag in _BOILERPLATE_TAGS
            or (is_boilerplate and tag not in _CONTAINER_TAGS)
            or attrs.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
        self._stack.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self._all_blocks.append(element)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(text)
            element = self._open_blocks[-1]
            element.chars += len(text)
            element.own_weight += len(text)
            element.own_blocks += 1
            if (
                element.tag == "h1"
                or element.tag in _HEADING_TAGS
                and self._title.startswith(text)
            ):
                element.has_headline = element.own_headline = True
            elif element.tag in _HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(text):
                parent = element.parent
                parent.suspect |= (
                    parent.first_block == element.first_block
                    and parent.tag not in _PAGE_LEVEL_TAGS
                )
        self._pieces.clear()

    def _close_innermost(self) -> str:
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            if _is_boilerplate(element):
                del (
                    self.blocks[element.first_block :],
                    self.containers[element.first_container :],
                )
            elif element.chars:
                self._score(element)
        return element.tag

    def _score(self, element: _Element) -> None:
        own_weight = element.own_weight
        inner_weight = element.inner_weight
        parent = element.parent
        if element.tag in _CONTAINER_TAGS or not parent:
            is_wrapper = inner_weight and self.containers[-1][0].chars == element.chars
            own_weight, inner_weight = 0, (
                inner_weight if is_wrapper else own_weight + _DECAY * inner_weight
            )
            self.containers.append(
                (element, len(self.blocks), inner_weight * _headline_bonus(element))
            )
        else:
            parent.own_blocks += element.own_blocks
            parent.own_headline |= element.own_headline
        if parent:
            parent.own_weight += own_weight
            parent.inner_weight += inner_weight
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.has_headline |= element.has_headline
            parent.has_main |= (
                element.has_main or element.tag == "article" and element.has_headline
            )


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits, which is already beyond the Unicode range.
    # Thousands of digits would exceed Python's int conversion limit.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _headline_bonus(container: _Element) -> int:
    """Return the score multiplier, highest when a headline and its paragraphs share a container."""
    name_bonus = (
        3 if container.tag == "article" else 2 if container.named_content else 1
    )
    if not container.has_headline or container.tag in ("", "html", "body"):
        return name_bonus
    return name_bonus * (
        4 if container.own_headline and container.own_blocks >= 3 else 2
    )


def _is_boilerplate(element: _Element) -> bool:
    """Return True for forms, link lists and flagged elements, unless they wrap the main content."""
    if element.has_main or element.has_headline and element.chars > 200:
        return False
    if element.suspect:
        return True
    is_menu = element.links >= 3 and element.link_chars >= 0.6 * element.chars
    return is_menu and element.tag in ("div", "ol", "section", "table", "td", "ul")


@lru_cache(maxsize=1024)
def _describe_element(tag: str, classes: str, element_id: str) -> _ElementDescriptor:
    # Ignore heading ids, which are usually slugs of the heading text (e.g. "side-effects").
    element_id = "" if tag in _HEADING_TAGS else element_id
    word_sets = [
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in (*classes.split(), element_id)
    ]
    words = {
        word
        for word_set in word_sets
        if not word_set & _STATE_WORDS
        for word in word_set
    }
    words |= {
        match[1] for match in map(_BOILERPLATE_COMPOUND.fullmatch, words) if match
    }
    exact = set((classes or element_id).split())
    normalised = {re.sub(r"\d+", "", name) for name in exact}
    segments = ("/" + ".".join([tag, *sorted(names)]) for names in (exact, normalised))
    return _ElementDescriptor(*segments, frozenset({tag, *words}))


def _assign_paths(elements: list[_Element]) -> None:
    """Set ``step`` and ``path`` on each element. Parents must precede their children.

    Digits are stripped so that paths match across pages ("post-17" vs. "post-18"). They are kept
    when they are the only difference between siblings, such as the columns "col-8" and "col-4".
    """
    variants = defaultdict(set)
    for element in elements:
        variants[element.parent, element.name.general].add(element.name.exact)
    for element in elements:
        exact, normalised, words = element.name
        keep_digits = (
            len(variants[element.parent, normalised]) > 1
            and not words & _FRAGMENT_WORDS
        )
        element.step = exact if keep_digits else normalised
        element.path = zlib.crc32(element.step.encode(), element.parent.path)


def _format_path(element: _Element | None) -> str:
    segments = []
    while element:
        segments.append(element.step)
        element = element.parent
    return "".join(reversed(segments))
