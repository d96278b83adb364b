"""Heuristics for classifying HTML elements by tag, role and conventional class names."""

from __future__ import annotations

import re
from collections.abc import Mapping


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by their function in the HTML standard.
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
CONTAINER_TAGS = _word_set("article center div form main section td")
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _word_set(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure "
        "footer header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul"
    )
)
INLINE_TAGS = _word_set(
    "a abbr b big cite code em font i mark q s small span strong sub sup time u"
)
# Maps a start tag to the open tags it implicitly closes when they are the innermost block.
IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dt": _word_set("dt dd"),
    "dd": _word_set("dt dd"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}

# Tags, ARIA roles and class or id tokens that identify boilerplate.
_BOILERPLATE_TAGS = _word_set(
    "audio button canvas dialog iframe label noembed noframes noscript object script select style "
    "svg template textarea title video"
)
# Also boilerplate, but an unclosed landmark appears to contain the rest of the page.
LANDMARK_TAGS = _word_set("aside footer menu nav")
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
COMMENT_NAMES = _word_set("comment commentlist comments disqus replies")
_BOILERPLATE_NAMES = COMMENT_NAMES | _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "consent cookie cookies foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related share sharing sidebar signup skip social sponsor "
    "sponsored subscribe toolbar topbar widget"
)
_BOILERPLATE_NAMES_OUTSIDE_ARTICLE = _BOILERPLATE_NAMES | {"header"}
# Layout and presentation tokens that do not change the meaning of a class name or id.
_LAYOUT_NAMES = _word_set(
    "area article articles bar block body bottom box button buttons container content form icons "
    "inner item js layout left link links list main media outer page panel post posts primary "
    "reader right secondary section site slot stories thread top unit user wrap wrapper"
)
_ARTICLE_NAMES = _word_set("article entry hentry post story")
_CONTENT_NAMES = _word_set("content main")

# Score multipliers for a container's text, by how strongly its markup hints at main content.
NO_CLAIM = 1.0
CONTENT_CLAIM = 1.2
NAMED_CLAIM = 2.0
TAGGED_CLAIM = 2.5

_PAGE_SPECIFIC_PREFIX = re.compile(r"(?:author|category|has|is|js|no|tag|with)[-_]")
_STATE_PREFIX = re.compile(r"(?:author|category|has|is|no|tag|with)[-_]")
_GENERATED_ID = re.compile(
    r"((?:article|entry|id|item|node|page|post|story)[-_]?)\d+|[\da-f]*\d{3}[\da-f]*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_NAME_CHARS = 100


def extract_template_names(attribute: str | None) -> list[str]:
    """Return the template-level names in a class or id attribute, without page-specific parts."""
    return [
        _GENERATED_ID.sub(r"\1#", name)
        for name in (attribute or "").split()
        if len(name) <= _MAX_NAME_CHARS and not _PAGE_SPECIFIC_PREFIX.match(name)
    ]


def tokenize_names(names: list[str]) -> set[str]:
    return {token.lower() for name in names for token in _NAME_WORD.findall(name)}


def is_boilerplate(tag: str, attributes: Mapping[str, str | None]) -> bool:
    """Return whether an element is hidden or has a boilerplate tag or ARIA role."""
    return tag in _BOILERPLATE_TAGS or bool(
        attributes
        and (
            attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    )


def extract_semantic_names(attribute: str | None) -> list[str]:
    """Return class or id names, excluding modifiers such as ``has-ads`` or ``tag-social``."""
    return [name for name in (attribute or "").split() if not _STATE_PREFIX.match(name)]


def is_likely_boilerplate(tag: str, names: list[str], in_article: bool) -> bool:
    """Return whether a block's tag, class or id suggests boilerplate.

    This is not conclusive, as some pages wrap all their content in such a block. Every non-layout
    token in a name must match: ``js-comments`` qualifies, but ``related-work`` does not.
    """
    keywords = _BOILERPLATE_NAMES if in_article else _BOILERPLATE_NAMES_OUTSIDE_ARTICLE
    token_sets = (tokenize_names([name]) - _LAYOUT_NAMES for name in names)
    tag_matches = (
        tag == "form" or tag in LANDMARK_TAGS or (tag == "header" and not in_article)
    )
    return tag_matches or any(tokens and tokens <= keywords for tokens in token_sets)


def has_boilerplate_hint(tokens: set[str], in_article: bool) -> bool:
    """Return whether any class or id token hints at boilerplate. A hint alone removes nothing."""
    return not tokens.isdisjoint(
        _BOILERPLATE_NAMES if in_article else _BOILERPLATE_NAMES_OUTSIDE_ARTICLE
    )


def score_content_hint(
    tag: str, attributes: Mapping[str, str | None], tokens: set[str]
) -> float:
    if tag == "article":
        return TAGGED_CLAIM
    if attributes.get("itemprop") == "articleBody" or tokens & _ARTICLE_NAMES:
        return NAMED_CLAIM
    if "main" in (tag, attributes.get("role")) or tokens & _CONTENT_NAMES:
        return CONTENT_CLAIM
    return NO_CLAIM
