"""Classify HTML elements by tag, class and role."""

import re
from functools import lru_cache


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements, split into layout containers and text containers. All other elements are inline.
LAYOUT_TAGS = _to_word_set(
    "article aside center dialog div footer form header main menu nav section table tbody td tr"
)
TEXT_TAGS = _to_word_set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre"
    " summary tfoot th thead ul"
)
BLOCK_TAGS = LAYOUT_TAGS | TEXT_TAGS
BREAK_TAGS = _to_word_set("br hr")
# These elements have no content of their own to remove.
VOID_TAGS = _to_word_set(
    "area base body col embed head html img input link meta param source track wbr"
)
ARTICLE_TAGS = _to_word_set("article main")

# The open elements that each start tag implicitly closes, in addition to <p>.
CLOSED_BY = {
    "li": _to_word_set("li"),
    "dd": _to_word_set("dd dt"),
    "dt": _to_word_set("dd dt"),
    "td": _to_word_set("td th"),
    "th": _to_word_set("td th"),
    "tr": _to_word_set("td th tr"),
    "tbody": _to_word_set("td th tr thead tbody"),
}

# Tags and class, role or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = _to_word_set(
    "aside audio button canvas dialog footer form label menu nav object select svg video"
)
_BOILERPLATE_NAMES = _to_word_set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr login"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related"
    " replies reply search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar"
    " widget"
)
_HEADER_NAMES = _to_word_set("head header")

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"(?<![^\s_-])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+")
# These classes describe an element's state or topic rather than its role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@lru_cache(4096)
def describe(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's label (its tag plus class, role and id keywords) and whether it is boilerplate.

    A header is boilerplate only outside the article, since inside it contains the headline.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Heading and paragraph ids are derived from their text, so they do not indicate a role.
    raw_names = " ".join(
        attrs.get(name, "")
        for name in ("class", "role", *(["id"] if tag in LAYOUT_TAGS else []))
    )
    names = {
        name.lower()
        for name in _NAME.findall(
            _GENERATED_NAME.sub("", _STATE_CLASS.sub("", raw_names))
        )
    }
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not names.isdisjoint(_BOILERPLATE_NAMES)
        or not (in_article or _HEADER_NAMES.isdisjoint({tag, *names}))
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return ".".join([tag, *sorted(names)]), is_boilerplate
