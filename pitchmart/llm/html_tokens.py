"""Tokenize HTML into a flat sequence of tags and text runs for main text extraction, without building a DOM tree."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

# Tag categories, in order: not rendered as text; void (no end tag); block-level (ends a text block); landmarks that
# enclose the main content; and boilerplate containers.
NON_RENDERED_TAGS = "script style title noscript template textarea iframe svg".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
LANDMARK_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply respond share sidebar social sponsor sponsored
    subscribe topbar widget""".split()
)
# Boilerplate markers that sites also use on full-page wrappers, which then contain the page's only article.
WRAPPER_NAMES = frozenset("form sidebar widget".split())
# Heading ids are usually slugs of the heading text, such as `related-work`.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by the next start tag with the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    rf"|<({'|'.join(NON_RENDERED_TAGS)})(?=[\s>])(?![^<>]*/>).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ARTICLE = re.compile(r"<article[\s>]", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as `has-sidebar` or `comments-open` describe an element's contents, topic or state, not its role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|(?<!\S)\S+[-_](?:open|closed|enabled|disabled|collapsed|fixed)(?![\w-])"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Element(NamedTuple):
    """An open HTML element. `path` is a checksum of its tag name and classes and those of its ancestors.

    `furniture` is true if the element or an ancestor is marked as boilerplate. `surely` is true if that
    classification does not rely solely on markers that could also belong to a full-page wrapper.
    """

    name: str
    path: int
    block: str
    in_link: bool
    in_landmark: bool
    furniture: bool
    surely: bool


class Token(NamedTuple):
    """A tag (`text` is None) or the text between two tags. `block` is the index of its block within the page."""

    kind: str
    element: Element
    block: int
    text: str | None


_ROOT_ELEMENT = Element("", 0, "body", False, False, False, False)


def tokenize(page: str) -> list[Token]:
    """Return a page's tokens in document order, in linear time. Tolerates invalid nesting and missing end tags.

    Tags nested inside boilerplate emit no tokens, so a boilerplate element within an article has a fixed penalty.
    If the page marks a single region as its main content, text outside that region gets the kind `outside`.
    """
    tokens = []
    stack = [_ROOT_ELEMENT]
    open_counts = Counter()
    block_index = 0
    num_articles = len(_ARTICLE.findall(page))
    parts = iter([*_MARKUP.split(page.removeprefix("\ufeff")), None, None, None, None])
    segments = list(zip(*[parts] * 5))
    # Treat boilerplate tags that are never closed as wrappers, since they enclose the rest of the page by accident.
    wrapper_names = WRAPPER_NAMES | BOILERPLATE_TAGS.difference(
        name.lower() for _, _, closing, name, _ in segments if closing
    )

    def close_element(name: str) -> Element:
        while (element := stack.pop()).name != name:
            open_counts[element.name] -= 1
        open_counts[name] -= 1
        return element

    for text, _, closing, name, attributes in segments:
        if text:
            container = stack[-1]
            kind = (
                "furniture"
                if container.furniture
                else f"{container.block} link" if container.in_link else container.block
            )
            tokens.append(Token(kind, container, block_index, _decode_references(text)))
        if not name:
            continue
        name = name.lower()
        block_index += name in BLOCK_TAGS
        if closing:
            element = close_element(name) if open_counts[name] else stack[-1]
        else:
            if name in BLOCK_TAGS and name != "br" and open_counts["p"]:
                close_element("p")
            if name in IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
                close_element(name)
            element = _create_child_element(
                stack[-1], name, attributes, num_articles == 1, wrapper_names
            )
            if (
                name not in VOID_TAGS
                and not attributes.endswith((" /", '"/', "'/"))
                and attributes != "/"
            ):
                stack.append(element)
                open_counts[name] += 1
        parent = stack[-2] if stack[-1] is element and not closing else stack[-1]
        if not (parent.furniture and element.furniture):
            tokens.append(
                Token(
                    f"<{closing}{'furniture' if element.furniture else name}>",
                    element,
                    block_index,
                    None,
                )
            )
    return _mark_outside_landmarks(tokens) if num_articles <= 1 else tokens


def extract_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Map each block index to its whitespace-normalized text, excluding boilerplate and empty blocks."""
    text_tokens = (
        token for token in tokens if token.text and not token.element.furniture
    )
    blocks = (
        (block, "".join(token.text for token in group))
        for block, group in groupby(text_tokens, lambda token: token.block)
    )
    return {block: " ".join(words) for block, text in blocks if (words := text.split())}


def _mark_outside_landmarks(tokens: list[Token]) -> list[Token]:
    text_indices = [
        i
        for i, token in enumerate(tokens)
        if token.text and not token.element.furniture
    ]
    if any(
        tokens[i].element.in_landmark and not tokens[i].text.isspace()
        for i in text_indices
    ):
        for i in text_indices:
            if not (tokens[i].element.in_landmark or tokens[i].element.in_link):
                tokens[i] = tokens[i]._replace(kind="outside")
    return tokens


def _create_child_element(
    parent: Element,
    name: str,
    attributes: str,
    has_single_article: bool,
    wrapper_names: frozenset[str],
) -> Element:
    keywords, is_hidden = (), False
    if attributes and name not in ("html", "body"):
        keywords, is_hidden = _parse_attributes(attributes, name in HEADING_TAGS)
    if parent.block == "pre" or parent.name == "code":
        # Syntax highlighting classes such as `comment` do not indicate boilerplate.
        keywords = ()
    markers = BOILERPLATE_NAMES.intersection(keywords) | BOILERPLATE_TAGS.intersection(
        [name]
    )
    if parent.in_landmark:
        # A header inside an article contains the headline, so it is not boilerplate.
        markers -= {"header"}
    is_definite_boilerplate = parent.surely or not markers <= wrapper_names
    is_main = (
        name == "main"
        or keywords == ("main",)
        or (name == "article" and has_single_article and not is_definite_boilerplate)
    )
    return Element(
        name,
        (
            zlib.crc32(" ".join((name, *keywords)).encode(), parent.path)
            if name in BLOCK_TAGS
            else parent.path
        ),
        name if name in BLOCK_TAGS else parent.block,
        parent.in_link or name == "a",
        parent.in_landmark or is_main or name in LANDMARK_TAGS,
        is_hidden or (not is_main and (parent.furniture or bool(markers))),
        is_hidden or (not is_main and is_definite_boilerplate),
    )


@lru_cache(maxsize=4096)
def _parse_attributes(
    attributes: str, of_heading: bool
) -> tuple[tuple[str, ...], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden.

    A camelCase name such as `sideBar` or `adSlot` yields both the full name and its parts.
    """
    values = {
        attribute.lower(): value for attribute, value in _ATTRIBUTE.findall(attributes)
    }
    keyword_attributes = ("class", "role") if of_heading else ("class", "id", "role")
    keywords = []
    for name in " ".join(
        values.get(attribute, "") for attribute in keyword_attributes
    ).split():
        kebab_name = _CAMEL_CASE_BOUNDARY.sub("-", name).lower()
        base_name = _MODIFIER_CLASS.sub("", kebab_name)
        keywords += re.findall(
            "[a-z]+",
            f"{base_name} {name.lower()}" if base_name == kebab_name else base_name,
        )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", "").lower())
    )
    return tuple(dict.fromkeys(keywords)), is_hidden


def _decode_references(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
