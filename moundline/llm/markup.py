"""Extract text from HTML, one line per block element.

Text that the markup identifies as boilerplate (menus, ads, comments, etc.) is dropped. Parsing is
linear in the page length and handles unclosed and unmatched tags the way browsers do.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by structural role.
_VOID_TAGS = _to_word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_CONTAINER_TAGS = _to_word_set("article div main section td")
_BOILERPLATE_TAGS = _to_word_set(
    "aside audio button canvas dialog footer head label menu nav object select svg template video"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _to_word_set(
    "address aside blockquote body br caption center dd details dialog dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th"
    " tr ul"
)
_HEAD_TAGS = _to_word_set("base link meta template")
_IMPLICITLY_CLOSED_TAGS = _to_word_set("a dd dt li option td th tr")
# Keywords in roles, classes and ids that indicate boilerplate or article content.
_BOILERPLATE_WORDS = _to_word_set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog aside banner"
    " breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog discussion disqus foot footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond"
    " search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget"
)
_ARTICLE_WORDS = _to_word_set("article articlebody entry post story")
_STATE_WORDS = _to_word_set("category has no tag with without")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"""(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An open or closed HTML element, with statistics about its content."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    # ``furniture`` marks definite boilerplate. ``suspect`` marks an element named like
    # boilerplate, which is dropped unless it wraps the main content.
    furniture: bool = False
    suspect: bool = False
    in_link: bool = False
    # The nearest layout container (possibly this element) and the root of its marked-up article.
    container: "Element | None" = None
    article: "Element | None" = None
    in_main: bool = False
    depth: int = 0
    characters: int = 0
    has_headline: bool = False
    has_main: bool = False


@dataclass(frozen=True)
class Line:
    """A text block, with its link character count and the element it starts in."""

    text: str
    linked: int
    element: Element
    headline: bool


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    words = {
        word
        for parts in split_names
        if _STATE_WORDS.isdisjoint(parts)
        for word in parts
    }
    is_hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    is_page_header = (tag == "header" or "header" in words) and not (
        parent.article or parent.in_main
    )
    maybe_boilerplate = (
        tag == "form" or is_page_header or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    element = Element(
        tag,
        parent,
        values.get("class", ""),
        furniture=tag in _BOILERPLATE_TAGS or is_hidden,
        suspect=maybe_boilerplate and tag not in ("html", "body"),
        in_link=parent.in_link or tag == "a" and "href" in values,
        container=parent.container,
        article=parent.article,
        depth=parent.depth,
        has_main=tag == "main" or values.get("role") == "main",
    )
    element.in_main = parent.in_main or element.has_main
    if tag in _CONTAINER_TAGS:
        element.container, element.depth = element, parent.depth + 1
        if tag == "article":
            element.article = parent.article or element
        elif not _ARTICLE_WORDS.isdisjoint(words):
            # Siblings such as "post-title" and "post-body" belong to the same article.
            element.article = parent.article or parent
    return element


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (text, tag, is_end_tag, attributes) for each text run and the tag that follows it."""
    position = 0
    for match in _TOKEN.finditer(page):
        end, tag, attributes = match.group("end", "tag", "attributes")
        yield page[position : match.start()], (tag or "").lower(), bool(end), attributes
        position = match.end()
    yield page[position:], "br", False, ""


class _ElementStack:
    """The stack of open elements, plus all elements parsed so far in document order."""

    def __init__(self) -> None:
        self.current = Element("", None)
        self.current.container = self.current
        self.all = [self.current]
        self.counts = Counter()

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants; ignore an unmatched end tag."""
        open_count = self.counts[tag]
        while open_count and self.counts[tag] == open_count:
            self.counts[self.current.tag] -= 1
            self.current = self.current.parent

    def open(self, tag: str, attributes: str) -> None:
        """Open an element, first closing any elements that its start tag implicitly ends."""
        if tag not in _HEAD_TAGS:
            self.close("head")
        if tag in _BLOCK_TAGS and tag != "br":
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.current.tag == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self.current = _build_element(tag, attributes, self.current)
            self.all.append(self.current)
            self.counts[tag] += 1


def _resolve_boilerplate(elements: list[Element]) -> None:
    """Finalize boilerplate flags, exempting suspected elements that wrap the main content."""
    for element in reversed(elements[1:]):
        if not element.furniture:
            element.parent.characters += element.characters
            element.parent.has_headline |= element.has_headline
            element.parent.has_main |= element.has_main
    half_length = elements[0].characters / 2
    for element in elements[1:]:
        wraps_main = (
            element.has_main
            or element.has_headline
            and element.characters > half_length
        )
        element.furniture |= (
            element.parent.furniture or element.suspect and not wraps_main
        )


def extract_text_lines(page: str) -> list[Line]:
    """Return the non-boilerplate text blocks, with entities decoded and whitespace collapsed."""
    stack = _ElementStack()
    lines = []
    fragments = []
    link_chars = 0
    start_element = None
    for text, tag, is_end_tag, attributes in _tokenize_html(page):
        current = stack.current
        if text and not (
            current.tag not in _BLOCK_TAGS and (current.furniture or current.suspect)
        ):
            text = (
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            fragments.append(text)
            link_chars += len(text.strip()) if current.in_link else 0
            start_element = start_element or (None if text.isspace() else current)
        if tag in _BLOCK_TAGS and fragments:
            if block := " ".join("".join(fragments).split()):
                is_headline = stack.counts["h1"] > 0
                lines.append(Line(block, link_chars, start_element, is_headline))
                start_element.characters += (
                    0 if is_headline else max(len(block) - link_chars, 0)
                )
                start_element.has_headline |= is_headline
            fragments, link_chars, start_element = [], 0, None
        if tag:
            stack.close(tag) if is_end_tag else stack.open(tag, attributes)
    _resolve_boilerplate(stack.all)
    return [line for line in lines if not line.element.furniture]
