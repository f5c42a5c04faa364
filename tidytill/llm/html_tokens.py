"""Tokenize web pages for template inference in `html_templates`.

A token is an element start, an element end or a text block. Tokens are distinguished by their role: the path
of tags, classes and ids from the root. Inline markup is treated as part of the surrounding text.
"""

import re
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

ROOT_ROLE = 0

# HTML tags, grouped by their function in a page.
CONTAINERS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS.union(
    "p hgroup ul ol li dl dt dd blockquote pre address figure figcaption details summary caption thead tfoot th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog fieldset button select svg video audio".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = (CONTAINERS | _TEXT_BLOCKS | _BOILERPLATE_TAGS | {"br", "hr"}) - {
    "button",
    "select",
    "svg",
}
_IMPLICITLY_CLOSED_BY = {
    "p": _BREAK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A word or camelCase name with an optional numeric suffix. Generated names like "3ad9" or "bxAdKq" carry no meaning.
_SEMANTIC_NAME = re.compile(
    r"(?:[a-z]+|[A-Z]+|(?:[Aa]d|[A-Za-z][a-z]{2,})(?:Ad|[A-Z][a-z]{2,})*)[0-9]*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A structural HTML element. `marked` is true if its tag or attributes identify it as boilerplate or hidden."""

    tag: str
    label: str
    role: int
    parent: "Element | None"
    marked: bool = False
    children_seen: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `prose` is the number of characters outside links."""

    element: Element
    token: int
    text: str
    prose: int


def _hash_token(role: int, name: str) -> int:
    """Return a non-negative token hash. An element's end token is the bitwise complement of its start token."""
    return xxh3_64_intdigest(name.encode(), role) >> 1


def _extract_semantic_words(names: str) -> set[str]:
    """Split names into lowercase words, skipping names that look auto-generated."""
    semantic_names = " ".join(
        filter(_SEMANTIC_NAME.fullmatch, re.findall("[A-Za-z0-9]+", names))
    )
    return set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", semantic_names)))


def _parse_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the words in an element's class, id and role, and whether the element is boilerplate or hidden.

    Heading ids are often slugs of their text, like "share-prices", so they count only if every word is boilerplate.
    """
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    classes, element_id, role = (
        values.get(name, "") for name in ("class", "id", "role")
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", "").lower())
    )
    if not (classes or element_id or role):
        return "", is_hidden
    if (
        tag in _HEADINGS
        and not _extract_semantic_words(element_id) <= _BOILERPLATE_WORDS
    ):
        element_id = ""
    names = f"{classes} {element_id} {role}"
    is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(_extract_semantic_words(names))
    return " ".join(re.findall("[a-z]+", names.lower())), is_hidden or is_boilerplate


class Page:
    """A page parsed into `elements`, text `blocks` and `tokens`, each in document order. Tolerates malformed HTML."""

    def __init__(self, html: str):
        self._current = Element("", "", ROOT_ROLE, None)
        self.elements = [self._current]
        self.blocks = []
        self.tokens = [ROOT_ROLE]
        self._pieces: list[str] = []
        self._open_tags = {"": 1}
        self._in_link, self._link_chars = False, 0
        parts = _MARKUP.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag:
                self._read_tag(tag.lower(), bool(slash), attributes)
        self._add_text(parts[-1])
        self._end_block()
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if self._current.tag in _BREAK_TAGS or not self._current.marked:
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text) * self._in_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            token = _hash_token(self._current.role, text)
            self.blocks.append(
                Block(self._current, token, text, max(len(text) - self._link_chars, 0))
            )
            self.tokens.append(token)
        self._pieces, self._link_chars = [], 0

    def _read_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if self._pieces and tag in _BREAK_TAGS:
            self._end_block()
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if is_end:
            if self._open_tags.get(tag):
                while self._close() != tag:
                    pass
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self._close()
        if tag not in _VOID_TAGS:
            self._open(tag, attributes)

    def _open(self, tag: str, attributes: str) -> None:
        label, is_boilerplate = (
            _parse_attributes(tag, attributes) if attributes else ("", False)
        )
        is_boilerplate = (
            is_boilerplate
            and tag not in ("html", "body", "main")
            or tag in _BOILERPLATE_TAGS
            or tag == "form"
        )
        parent = self._current
        if tag not in _BREAK_TAGS:
            # Inline elements are tracked only to exclude their text up to the matching end tag, even when nested.
            if attributes.endswith("/") or not (is_boilerplate or parent.tag == tag):
                return
            is_boilerplate = True
        name = f"<{tag} {label}>"
        if tag in CONTAINERS:
            # Sibling containers often differ only by position.
            position = parent.children_seen[name] = (
                parent.children_seen.get(name, 0) + 1
            )
            name += str(position)
        self._current = Element(
            tag, label, _hash_token(parent.role, name), parent, is_boilerplate
        )
        self.elements.append(self._current)
        self.tokens.append(self._current.role)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self.tokens.append(~closed.role)
        self._open_tags[closed.tag] -= 1
        self._in_link = (
            self._in_link and closed.tag not in CONTAINERS and not closed.marked
        )
        return closed.tag
