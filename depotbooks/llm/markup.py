"""Tokenize HTML, including malformed HTML, into a sequence of tags and text spans."""

import html
import re
from collections import Counter
from typing import NamedTuple

WORDS, LINKED_WORDS, FURNITURE, OTHER_TAG = (
    "#words",
    "#linked-words",
    "#furniture",
    "#other",
)

# Standard HTML element names, grouped by their role in the text flow.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
PROSE_TAGS = frozenset(
    """blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre tbody td tfoot th thead tr
    ul""".split()
)
LAYOUT_TAGS = frozenset("article body center div head html main section table".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | LAYOUT_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Common class, id and role keywords that indicate boilerplate. Patterns that indicate the article follow below.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion feedback footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended
    related replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar trending widget""".split()
)
# Whole pages are sometimes wrapped in a form, or in a layout that is named after one of its parts.
_WRAPPER_NAMES = frozenset("form header menu sidebar widget".split())
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]?(?:body|content|text))?"
)
_MAIN_NAME = re.compile(r"main|content|main[-_]?content")
_PAGE_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?][^>]*+>?
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """An HTML tag or the text between two tags.

    ``kind`` is a tag name or one of the ``#`` constants above. ``count`` is 1 for a tag and the word count for text.
    ``claim`` is the confidence, based on the enclosing markup, that the token is part of the article (0 means no
    evidence). ``text`` is the token's contribution to the extracted text, which is a space for block-level tags.
    """

    position: int
    kind: str
    count: int
    claim: int
    text: str


class _Element(NamedTuple):
    name: str
    claim: int
    furniture: frozenset[str]
    is_link: bool


def tokenize(page: str) -> list[Token]:
    """Return the page's tokens in document order, decoding character references. Runs in linear time.

    Comments, scripts and styles are dropped. Each boilerplate element, such as a menu, advert or form, collapses to
    one ``FURNITURE`` token. If no words remain, a second pass also looks for the article inside wrapper elements.
    """
    tokens = _tokenize(page, wrappers=frozenset())
    has_words = any(
        token.count and token.kind in (WORDS, LINKED_WORDS) for token in tokens
    )
    return tokens if has_words else _tokenize(page, _WRAPPER_NAMES)


def _tokenize(page: str, wrappers: frozenset[str]) -> list[Token]:
    tokens, elements, position = [], _OpenElements(wrappers), 0

    def add_text(end: int) -> None:
        parent = elements.innermost
        if end > position and not parent.furniture:
            text = _unescape(page[position:end])
            kind = LINKED_WORDS if parent.is_link else WORDS
            tokens.append(Token(position, kind, len(text.split()), parent.claim, text))

    for match in _MARKUP.finditer(page):
        add_text(match.start())
        position = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        element, parent = (
            elements.close(name)
            if match["slash"]
            else elements.open(name, match["attributes"])
        )
        if not (element.furniture and (parent.furniture or match["slash"])):
            kind = (
                FURNITURE
                if element.furniture
                else name if name in _KNOWN_TAGS else OTHER_TAG
            )
            tokens.append(
                Token(
                    match.start(),
                    kind,
                    1,
                    parent.claim,
                    "" if name in INLINE_TAGS else " ",
                )
            )
    add_text(len(page))
    return tokens


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # Raised for numeric references with thousands of digits, which are not valid code points.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


class _OpenElements:
    """The stack of currently open elements. ``open`` and ``close`` return the element and its parent."""

    def __init__(self, wrappers: frozenset[str]):
        self._wrappers = wrappers
        self._stack = [_Element("", 0, frozenset(), False)]
        self._open = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def open(self, name: str, attributes: str) -> tuple[_Element, _Element]:
        if name == self.innermost.name and name in _IMPLICITLY_CLOSED_TAGS:
            self.close(name)
        elif (
            self.innermost.name == "p"
            and name != "br"
            and (name in PROSE_TAGS or name in LAYOUT_TAGS)
        ):
            self.close("p")
        parent = self.innermost
        confidence, boilerplate = _classify_element(name, attributes)
        is_headline = (
            name == "h1" and parent.claim > 1 and parent.furniture == {"header"}
        )
        if name in ("html", "body", "main"):
            boilerplate = frozenset()
        elif not (is_headline or confidence and parent.furniture <= self._wrappers):
            boilerplate |= parent.furniture
        element = _Element(
            name,
            max(0 if boilerplate else confidence, parent.claim),
            boilerplate,
            parent.is_link or name == "a",
        )
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            self._stack.append(element)
            self._open[name] += 1
        return element, parent

    def close(self, name: str) -> tuple[_Element, _Element]:
        """Close the element and any unclosed descendants. An unmatched end tag leaves the stack unchanged."""
        element = self.innermost
        while self._open[name]:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.name == name:
                break
        return element, self.innermost


def _classify_element(name: str, attributes: str) -> tuple[int, frozenset[str]]:
    """Return the confidence that an element is the article, and the boilerplate markers it matches."""
    confidence = {"article": 3, "main": 1}.get(name, 0)
    boilerplate = _BOILERPLATE_TAGS & {name}
    if not attributes or name in ("html", "body"):
        return confidence, boilerplate
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        return confidence, boilerplate | {"hidden"}
    # Ignore ids on headings and paragraphs: they are derived from the text and do not indicate the element's role.
    label_attrs = (
        ("class", "role", "itemprop")
        if name in PROSE_TAGS - {"ul", "ol"}
        else ("class", "role", "itemprop", "id")
    )
    for label in " ".join(values.get(key, "") for key in label_attrs).split():
        if label.startswith(_PAGE_MODIFIER_PREFIXES):
            continue
        boilerplate |= _BOILERPLATE_NAMES & {
            part.lower() for part in _NAME_PART.findall(label)
        }
        if name in LAYOUT_TAGS or name == "td":
            label_confidence = (
                2
                if _ARTICLE_NAME.fullmatch(label.lower())
                else 1 if _MAIN_NAME.fullmatch(label.lower()) else 0
            )
            confidence = max(confidence, label_confidence)
    return confidence, boilerplate
