"""Map HTML tags and attribute values to node kinds and hints. These are model features, not extraction rules."""

import re
from enum import IntEnum, IntFlag

NodeKind = IntEnum(
    "Kind",
    "TEXT PARAGRAPH HEADLINE HEADING QUOTE ITEM LIST TABLE CELL FIGURE BOX ARTICLE MAIN HEADER FOOTER NAV ASIDE FORM",
    start=0,
)
Hint = IntFlag(
    "Hint",
    "CONTENT HEADER FOOTER MENU SIDEBAR NOTICE ADVERT FORM COMMENTS SOCIAL HIDDEN",
)

# Block-level tags by node kind. All other tags are inline, except custom elements.
_TAGS_BY_KIND = {
    NodeKind.PARAGRAPH: "p address",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 summary",
    NodeKind.QUOTE: "blockquote pre",
    NodeKind.ITEM: "li dt dd",
    NodeKind.LIST: "ul ol dl",
    NodeKind.TABLE: "table thead tbody tfoot tr",
    NodeKind.CELL: "td th caption",
    NodeKind.FIGURE: "figure figcaption",
    NodeKind.BOX: "div section center details hgroup",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.HEADER: "header",
    NodeKind.FOOTER: "footer",
    NodeKind.NAV: "nav menu",
    NodeKind.ASIDE: "aside dialog",
    NodeKind.FORM: "form fieldset legend search",
}
BLOCK_KINDS = {
    tag: int(kind) for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}

# Keywords commonly used in class names, ids and roles.
HINT_WORDS = {
    Hint.CONTENT: "article blog body content entry main post prose story text",
    Hint.HEADER: "brand branding hdr head header logo masthead top topbar",
    Hint.FOOTER: "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    Hint.MENU: "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip tags toc",
    Hint.SIDEBAR: "aside complementary popular rail recommended related side sidebar teaser teasers trending widget",
    Hint.NOTICE: "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    Hint.ADVERT: "ad ads adsbygoogle adslot adv advert advertisement advertising banner promo sponsor sponsored",
    Hint.FORM: "form login newsletter search signin signup subscribe subscription",
    Hint.COMMENTS: "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    Hint.SOCIAL: "bio byline follow meta share sharing social toolbar",
}
_WORD_HINTS = {
    word: int(hint) for hint, words in HINT_WORDS.items() for word in words.split()
}

_HINT_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# These keywords are distinctive enough to match as substrings, as in 'leftsidebar'.
_STEM_PATTERN = re.compile(
    "advert|article|breadcrumb|comment(?!ary)|content|cookie|footer|header|menu|nav$|sidebar|sponsor"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def get_attribute_hints(name: str, value: str | None) -> int:
    """Return the ``Hint`` bitmask for an HTML attribute."""
    if name == "hidden" or (
        name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
    ):
        return int(Hint.HIDDEN)
    hints = 0
    for token in map(
        str.lower,
        _TOKEN_PATTERN.findall(value or "") if name in _HINT_ATTRIBUTES else (),
    ):
        if token in _WORD_HINTS:
            hints |= _WORD_HINTS[token]
        elif stem_match := _STEM_PATTERN.search(token):
            hints |= _WORD_HINTS[stem_match[0]]
    return hints
