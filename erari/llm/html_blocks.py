"""Single-pass HTML parser that extracts a page's text blocks and their containers, and detects boilerplate.

*Boilerplate* (``furniture`` in field names) is everything outside the main content. Some tags and roles
are always boilerplate. A class or id such as ``related-work`` only contributes a ``suspicion`` score,
which is combined with the element's link density and amount of prose.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section table td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form head header menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search toolbar".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PAGE_LEVEL_TAGS = frozenset("body html main".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | (_BOILERPLATE_TAGS - {"button", "object", "select", "svg", "template"})
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hr".split()
    )
    | set("hgroup html li ol p pre summary tbody tfoot th thead tr ul".split())
)
_HEAD_TAGS = frozenset("base link meta template".split())
# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Class and id keywords by category: reader comments, other boilerplate, article content, and neutral.
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "dialog footer gdpr header legal masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset(
    "abstract article content entry intro lead post standfirst story summary text".split()
)
_NEUTRAL_WORDS = frozenset(
    "area articles bar block body bottom box buttons container icons inner item items left links list main outer "
    "page panel posts primary right secondary section site slot stories thread top unit user wrap wrapper".split()
)
# A class or id starting with one of these describes a topic or state, not the element's role in the page.
_LABEL_WORDS = frozenset(
    "cat category has is layout no tag term topic with without".split()
)
# An element is boilerplate if its suspicion score plus link density, minus its content bonus, reaches this threshold.
_BOILERPLATE_THRESHOLD = 0.7
# Penalty for a suspected element with no paragraph or heading, and the text length below which it applies.
_BARENESS, _SHORT_TEXT = 0.25, 80

_TOKEN_RE = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | [!?][^>]*+>?
      | ({_RAW_TEXT_TAGS})(?=[\s/>])(?:[^<]++|<(?!/\1[\s/>]))*+(?:<[^>]*+>?)?
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_WITH_DIGIT_RE = re.compile(r"(?<![^\W_])[^\W\d_]*+\d[^\W_]*+")
_DECIMAL_REFERENCE_RE = re.compile(r"&#(?=[0-9])0*+([0-9]{0,8})[0-9]*+")


class _ElementFeatures(NamedTuple):
    """Features derived from an element's tag and attributes.

    ``names`` holds its id and classes, normalized to match across pages. ``suspicion`` is a boilerplate score from 0 to 1.
    """

    names: str = ""
    is_furniture: bool = False
    suspicion: float = 0.0
    names_comments: bool = False
    names_article: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's ``blocks[first:end]``. ``step`` is its tag, id and classes, with numbers masked."""

    tag: str
    step: str
    parent: "Element | None"
    first: int
    traits: _ElementFeatures
    # True inside inline boilerplate, such as a button, whose text is skipped.
    is_muted: bool = False
    # The nearest ancestor-or-self that is, respectively, a container, a block, suspected boilerplate, or named as an article.
    container: "Element | None" = None
    block: "Element | None" = None
    suspected: "Element | None" = None
    named_article: "Element | None" = None
    # For containers only: the nearest ancestor-or-self classified as boilerplate.
    furniture: "Element | None" = None
    end: int = 0


@dataclass(slots=True)
class Block:
    text: str
    link_characters: int
    element: Element


@dataclass
class Page:
    """A page's blocks and containers in document order. The first container is the root and spans the whole page."""

    blocks: list[Block] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)


def parse(markup: str) -> Page:
    """Parse any string as HTML with browser-like leniency: missing end tags are implied and unmatched ones are ignored."""
    parser, offset = _PageParser(), 0
    for token in _TOKEN_RE.finditer(markup):
        start, end = token.span()
        if start > offset:
            parser.add_text(markup[offset:start])
        _, closing, tag, attributes = token.groups()
        if closing:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        offset = end
    parser.add_text(markup[offset:])
    parser.close("")
    _mark_boilerplate(parser.page)
    return parser.page


def _mark_boilerplate(page: Page) -> None:
    """Classify containers bottom-up, so that nested boilerplate does not count against its ancestors."""
    container_stats = {container: Counter() for container in page.containers}
    for block in page.blocks:
        stats, tag = container_stats[block.element.container], block.element.block.tag
        stats["text"] += len(block.text)
        stats["links"] += block.link_characters
        stats["paragraphs"] += tag == "p" or tag in _HEADING_TAGS
        stats["signs"] += tag == "h1" or block.element.container.tag in (
            "article",
            "main",
        )
    total_prose_chars = (
        sum(stats["text"] - stats["links"] for stats in container_stats.values()) or 1
    )
    for container in reversed(page.containers[1:]):
        stats, features = container_stats[container], container.traits
        score = features.suspicion
        if score:
            is_sparse = not stats["paragraphs"] and stats["text"] < _SHORT_TEXT
            score += stats["links"] / (stats["text"] or 1) + _BARENESS * is_sparse
            if (
                stats["signs"] or features.suspicion < 1
            ) and not features.names_comments:
                score -= ((stats["text"] - stats["links"]) / total_prose_chars) ** 2
        if features.is_furniture or score >= _BOILERPLATE_THRESHOLD:
            container.furniture = container
        else:
            container_stats[container.parent.container].update(stats)
    for container in page.containers[1:]:
        if container.tag not in _PAGE_LEVEL_TAGS:
            container.furniture = (
                container.furniture or container.parent.container.furniture
            )


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed any valid code point, and Python refuses to parse integers with thousands of digits.
    """
    return html.unescape(
        _DECIMAL_REFERENCE_RE.sub(r"&#0\1", text) if "&#" in text else text
    )


class _PageParser:
    def __init__(self) -> None:
        self.current = root = Element("", "", None, 0, _ElementFeatures())
        root.container = root.block = root
        self.page = Page(containers=[root])
        self.open_tags: Counter[str] = Counter()
        self.texts: list[str] = []
        self.link_characters = 0
        self.holder = root

    def add_text(self, text: str) -> None:
        if not self.current.is_muted:
            self.texts.append(_unescape_html(text))
            self.link_characters += len(text) if self.open_tags["a"] else 0
            self.holder = self.current

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                self.page.blocks.append(
                    Block(text, min(self.link_characters, len(text)), self.holder)
                )
            self.texts, self.link_characters = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if (
            self.current.tag == "head"
            and tag not in _HEAD_TAGS
            or self.current.tag == tag == "a"
        ):
            self.close(self.current.tag)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self.current.block.tag == "p"
                or self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self.current.block.tag)
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/") or tag == "a"
        ):
            self._open(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self.open_tags[tag] and tag not in ("body", "html"):
                self.close(tag)
        elif tag == "br":
            self.add_text(" ")
        elif self.open_tags[tag]:
            self.close(tag)

    def _open(self, tag: str, attributes: str) -> None:
        parent = self.current
        features = _extract_features(
            tag, attributes, in_article=self.open_tags["article"] > 0
        )
        self.current = element = Element(
            tag, tag + features.names, parent, len(self.page.blocks), features
        )
        element.is_muted = tag not in _PAGE_LEVEL_TAGS and (
            parent.is_muted or features.is_furniture and tag not in _BLOCK_TAGS
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.suspected = element if features.suspicion else parent.suspected
        element.named_article = (
            element if features.names_article else parent.named_article
        )
        element.container = parent.container
        if (
            tag in _CONTAINER_TAGS
            or tag in _BLOCK_TAGS
            and (features.is_furniture or features.suspicion)
        ):
            element.container = element
            self.page.containers.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self.current
            if element.block is element:
                self.end_block()
            element.end, self.current = len(self.page.blocks), element.parent
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return


def _extract_features(tag: str, attributes: str, in_article: bool) -> _ElementFeatures:
    """Extract boilerplate features from an element's tag and attributes.

    Class and id names are not scored for headings or inline elements. A ``header`` tag inside an article
    does not imply boilerplate, because it holds the article's title.
    """
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    if "=" not in attributes and "hidden" not in attributes:
        return _ElementFeatures(is_furniture=is_boilerplate)
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    selectors = [f"#{name}" for name in attrs.get("id", "").split()]
    selectors += [f".{name}" for name in attrs.get("class", "").split()]
    selector_words = {
        name: [word.lower() for word in _NAME_WORD_RE.findall(name)]
        for name in selectors
    }
    selector_words = {
        name: words
        for name, words in selector_words.items()
        if len(words) < 2 or words[0] not in _LABEL_WORDS
    }
    normalized_names = "".join(
        sorted({_WORD_WITH_DIGIT_RE.sub("0", name.lower()) for name in selector_words})
    )
    if tag in _PAGE_LEVEL_TAGS:
        return _ElementFeatures(normalized_names)
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    is_boilerplate = bool(
        is_boilerplate or is_hidden or attrs.get("role") in _BOILERPLATE_ROLES
    )
    if tag not in _BLOCK_TAGS or tag in _HEADING_TAGS:
        return _ElementFeatures(normalized_names, is_boilerplate)
    ratios = [
        (_boilerplate_word_ratio(words, in_article), set(words))
        for words in selector_words.values()
    ]
    has_comment_name = any(
        ratio == 1 and words & _COMMENT_WORDS for ratio, words in ratios
    )
    has_article_name = not has_comment_name and any(
        not ratio and words & _ARTICLE_WORDS for ratio, words in ratios
    )
    boilerplate_score = max((ratio for ratio, _ in ratios), default=0) / (
        1 + has_article_name
    )
    return _ElementFeatures(
        normalized_names,
        is_boilerplate,
        boilerplate_score,
        has_comment_name,
        has_article_name,
    )


def _boilerplate_word_ratio(words: list[str], in_article: bool) -> float:
    """Return the fraction of a name's informative words that signal boilerplate: 1 for ``ad-box``, 0.5 for ``share-price``."""
    if in_article or _ARTICLE_WORDS.intersection(words):
        words = [word for word in words if word != "header"]
    informative_words = [
        word
        for word in words
        if word not in _NEUTRAL_WORDS and word not in _ARTICLE_WORDS
    ]
    # A name such as "content-sidebar" indicates a wrapper around both the content and the sidebar.
    wraps_content = words[:1] == ["content"]
    return sum(word in _BOILERPLATE_WORDS for word in informative_words) / (
        len(informative_words) + wraps_content or 1
    )
