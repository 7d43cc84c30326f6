"""Tokenize an HTML page into tags and text runs, each annotated with its structural context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout role. All other elements are treated as inline.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = set("iframe noscript object script style svg template title".split())
CONTROL_TAGS = set("button select textarea".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = (
    set("blockquote caption dd dt figcaption li p pre summary td th".split())
    | HEADING_TAGS
)
GROUPING_TAGS = set("dl figure hr ol table tbody tfoot thead tr ul".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = set(
    "address article body center details div fieldset html main section".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | GROUPING_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = set("""
    ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
# Boilerplate hints that can also wrap the article, e.g. a page-wide form or "content-sidebar-wrap".
WRAPPER_HINTS = {"form", "sidebar", "widget"}
# Class names for an article's body and header, such as "entry-content" or "postHeader".
ARTICLE_BODY_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
ARTICLE_HEADER_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE
)
# Class names that describe a layout, topic or state: "has-sidebar", "tag-social", "comments-open".
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:.*[-_])?(?:category|has|no|tag|with)[-_]|.*[-_](?:closed|disabled|enabled|open)$"
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Character references this long are invalid and can exceed Python's integer parsing digit limit.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag (`text` is None) or a text run. `path` lists its features from general to specific."""

    path: tuple[str, ...]
    block: int
    text: str | None = None
    in_article: bool = False


class _Element(NamedTuple):
    """An open element and the state its children inherit. Any `hints` mark it as boilerplate."""

    tag: str = ""
    kind: str = "container"
    block_tag: str = "body"
    styled_as: str = ""
    unseen: bool = False
    in_link: bool = False
    hints: frozenset[str] = frozenset()
    in_article: bool = False
    in_inset: bool = False
    is_story: bool = False


def tokenize_page(html: str) -> list[Token]:
    """Return the visible tokens in document order, with character references decoded.

    Accepts any string. If article markup appears only inside apparent boilerplate that also holds
    most of the page's prose, that boilerplate is treated as a wrapper. Boilerplate that directly
    follows a paragraph is an inset: its inner tags are omitted so that a large inset cannot split
    the article.
    """
    strict_parser = _read(html, unwraps=False)
    if strict_parser.story_hints and frozenset() not in strict_parser.story_hints:
        lenient_parser = _read(html, unwraps=True)
        if _prose_length(lenient_parser.tokens) > 2 * _prose_length(
            strict_parser.tokens
        ):
            return lenient_parser.tokens
    return strict_parser.tokens


def _read(html: str, unwraps: bool) -> "_PageReader":
    parser = _PageReader(unwraps)
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser


def _prose_length(tokens: list[Token]) -> int:
    return sum(
        len(token.text.strip())
        for token in tokens
        if token.path[1] in ("prose", "loose")
    )


class _PageReader(HTMLParser):
    def __init__(self, unwraps: bool) -> None:
        super().__init__()
        self.tokens: list[Token] = []
        self.story_hints: set[frozenset[str]] = set()
        self._unwraps = unwraps
        self._paragraph_parent: _Element | None = None
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in BLOCK_TAGS and self._open[-1].block_tag in {
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        }:
            self.handle_endtag(self._open[-1].block_tag)
        parent = self._open[-1]
        element = _make_child_element(
            parent, tag, {name: value or "" for name, value in attrs}, self._unwraps
        )
        if element.is_story:
            self.story_hints.add(element.hints)
        if element.hints and parent is self._paragraph_parent:
            element = element._replace(in_inset=True)
        elif tag == "p" and not element.hints:
            self._paragraph_parent = parent
        self._break_at(element)
        self._add_tag(element)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._add_tag(element)
            self._break_at(element)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        if element.hints or element.in_link:
            kind = "furniture" if element.hints else "link"
        else:
            kind = "prose" if element.block_tag in TEXT_BLOCK_TAGS else "loose"
        path = ("word", kind, element.block_tag, element.styled_as)
        self.tokens.append(Token(path, self._block, data, element.in_article))

    def parse_html_declaration(self, i: int) -> int:
        # Treat "<![" as the start of a comment, as browsers do. The base class may raise on it.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _break_at(self, element: _Element) -> None:
        self._block += element.tag in BLOCK_TAGS and not element.unseen

    def _add_tag(self, element: _Element) -> None:
        if not element.unseen and not self._open[-1].in_inset:
            path = ("tag", element.kind, element.tag)
            self.tokens.append(
                Token(path, self._block, None, self._open[-1].in_article)
            )


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], unwraps: bool
) -> _Element:
    class_attr = attributes.get("class", "")
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or bool(
        class_attr and ARTICLE_BODY_PATTERN.search(class_attr)
    )
    is_unwrapped = is_main or unwraps and is_article and parent.hints <= WRAPPER_HINTS
    hints = frozenset() if is_unwrapped else parent.hints
    if not is_main:
        hints |= _boilerplate_hints(parent, tag, attributes)
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if hints or tag in CONTAINER_TAGS:
        kind = "furniture" if hints else "container"
    else:
        kind = "block" if tag in BLOCK_TAGS else "inline"
    return _Element(
        tag=tag,
        kind=kind,
        block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
        styled_as=(
            f"{tag}.{class_attr[:64]}"
            if class_attr and tag in BLOCK_TAGS
            else parent.styled_as
        ),
        unseen=parent.unseen
        or tag in INVISIBLE_TAGS
        or tag in CONTROL_TAGS
        or bool(is_hidden),
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        hints=hints,
        in_article=parent.in_article or tag == "article" and not hints,
        in_inset=parent.in_inset and bool(hints),
        is_story=is_article,
    )


def _boilerplate_hints(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> set[str]:
    """Return the tag name and attribute words that mark an element as boilerplate.

    Ignores syntax highlighting classes in code blocks, and heading ids, which just repeat the
    heading text.
    """
    if tag in ("html", "body") or parent.block_tag == "pre" and tag not in BLOCK_TAGS:
        return set()
    class_attr = attributes.get("class", "")
    id_attr = "" if tag in HEADING_TAGS else attributes.get("id", "")
    attribute_words = _split_attribute_words(
        f"{class_attr} {id_attr} {attributes.get('role', '')}"
    )
    hints = attribute_words & BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS
    if "header" in hints and (
        parent.in_article or ARTICLE_HEADER_PATTERN.search(class_attr)
    ):
        hints.remove("header")
    return hints


def _split_attribute_words(attribute_text: str) -> set[str]:
    if attribute_text.isspace():
        return set()
    filtered_text = " ".join(
        name
        for name in attribute_text.split()
        if not MODIFIER_CLASS_PATTERN.match(name)
    )
    return {
        word.lower()
        for word in re.findall(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*", filtered_text)
    }
