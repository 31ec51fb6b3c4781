"""Binary features (cues) from tag names and attribute tokens. Each cue is one bit, and the model learns its weight."""

import re

# Block-level tags, grouped by role.
TAG_CUES = {
    "article_tag": "article",
    "main_tag": "main",
    "nav_tag": "nav menu",
    "header_tag": "header hgroup",
    "footer_tag": "footer address",
    "aside_tag": "aside dialog",
    "form_tag": "form fieldset search",
    "control_tag": "button label legend option",
    "title_tag": "h1",
    "heading_tag": "h2 h3 h4 h5 h6",
    "prose_tag": "p pre blockquote",
    "list_tag": "ul ol dl li dt dd",
    "table_tag": "table thead tbody tfoot tr td th caption figure figcaption",
}
# Tokens commonly used in classes, ids, roles and labels, grouped by category.
TOKEN_CUES = {
    "content": "article content main post entry story body text prose blog",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar tabs links skip toc",
    "header": "header masthead head top topbar logo brand branding banner",
    "footer": "footer foot bottom copyright legal colophon contentinfo imprint",
    "sidebar": "sidebar side aside rail widget complementary related recommended popular trending teaser more",
    "advert": "ad ads adv advert advertisement advertising adslot sponsor sponsored promo promotion adsense taboola",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer paywall notification",
    "form": "form search login signup subscribe subscription newsletter register",
    "comments": "comment comments reply replies respond responses discussion thread feedback reviews disqus",
    "meta": "share sharing social follow tags meta byline",
}
# Ambiguous cue tokens that often name the topic of an article section, and so appear in its id or class.
TOPIC_WORDS = """advertising alert bottom brand branding consent cookies copyright dialog disclaimer discussion feedback
follow form head legal links logo meta more navigation notice popular promotion rail recommended register related
responses reviews search sharing side social sponsor subscription tabs tags thread top trending""".split()
# Any cue token in a section's id may be a topic, except for these.
_NON_TOPIC_TOKENS = "ad ads advert advertisement comment comments footer newsletter replies respond share sidebar".split()
CUES = (*TAG_CUES, *TOKEN_CUES, "topic", "glued", "hidden", "text")
CUE_BITS = {cue: 1 << index for index, cue in enumerate(CUES)}

TAG_BITS = {
    tag: CUE_BITS[cue] for cue, tags in TAG_CUES.items() for tag in tags.split()
}
_TOKEN_BITS = {
    token: CUE_BITS[cue]
    for cue, tokens in TOKEN_CUES.items()
    for token in tokens.split()
}

# In labelled pages, this attribute marks the elements whose direct text is main text.
MAIN_TEXT_ATTRIBUTE = "data-main-text"
MAIN_TEXT_BIT = 1 << len(CUES)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" or "tag-cookies" describe a property of an element rather than its role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category|align|border|margin|padding|rounded)[-_][\w-]+"
)
# Compound names such as "adsbygoogle" or "rightsidebar" join a cue token to one of these words without a delimiter.
_LAYOUT_WORDS = "area bar block box by.+ container inline items? left list main page panel right site sub unit wrap.*"
_COMPOUND_TOKEN = re.compile(
    "(?:{0})?({1})(?:{0})?".format(
        "|".join(_LAYOUT_WORDS.split()), "|".join(_TOKEN_BITS)
    )
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def attribute_bits(attributes: str, tag: str = "") -> int:
    """Return the bitmask of cues found in a start tag's attributes."""
    bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            for token in map(str.lower, _TOKEN.findall(_MODIFIER.sub("", value))):
                token_bits = _get_token_cue_bits(token)
                bits |= (
                    CUE_BITS["topic"]
                    if token_bits and _may_be_topic(token, name, tag)
                    else token_bits
                )
        elif name.startswith("data-ad-"):
            bits |= CUE_BITS["advert"]
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            bits |= CUE_BITS["hidden"]
        elif name == MAIN_TEXT_ATTRIBUTE:
            bits |= MAIN_TEXT_BIT
    return bits


def _may_be_topic(token: str, attribute: str, tag: str) -> bool:
    if attribute != "id":
        return (attribute, tag) == ("class", "section") and token in TOPIC_WORDS
    is_heading = TAG_BITS.get(tag) in (CUE_BITS["title_tag"], CUE_BITS["heading_tag"])
    return (
        is_heading
        or token in TOPIC_WORDS
        or tag == "section"
        and token in _TOKEN_BITS.keys() - _NON_TOPIC_TOKENS
    )


def _get_token_cue_bits(token: str) -> int:
    if token in _TOKEN_BITS or not (match := _COMPOUND_TOKEN.fullmatch(token)):
        return _TOKEN_BITS.get(token, 0)
    return _TOKEN_BITS[match[1]] | CUE_BITS["glued"]
