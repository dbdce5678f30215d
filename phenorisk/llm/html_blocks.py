"""Parse HTML into visible text blocks annotated with features from the markup."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Page zones inferred from the markup, ordered from least to most likely to be main content.
BOILERPLATE, UNMARKED, CONTENT, ARTICLE = range(4)

# HTML tags grouped by role.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A form containing one of these tags is treated as a page wrapper rather than boilerplate.
_LANDMARK_TAGS = frozenset("article main nav".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords matched against an element's class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    login menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply
    respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
HEADER_NAMES = frozenset("header masthead topbar".split())
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Skip names like "has-sidebar", which describe the surrounding layout rather than the element itself.
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+(?![a-z]))"
)
# On an article, a class like "category-social" describes its topic rather than its role.
_TAXONOMY_CLASS_PATTERN = re.compile(r"\b(?:category|tag)[-_]\S+")
# Inside content, an id like "related-work" is usually a heading anchor, so it gets a lower weight.
_ANCHOR_WEIGHT = 0.15
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These references are not valid code points and can exceed Python's digit limit for int conversion.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{99,};?")


@dataclass(eq=False)
class Hint:
    """An element whose name suggests boilerplate. The final strength of the hint depends on the whole page."""

    # The matched keywords.
    words: frozenset[str]
    # True if one of its names contains only keywords, e.g. "comments" but not "comments-open".
    is_plain: bool
    weight: float
    # The nearest enclosing hint.
    outer: "Hint | None"


@dataclass
class Block:
    text: str
    # Link density: the fraction of characters inside links.
    link_share: float
    tag: str
    zone: int
    # ID of the parent element, shared by sibling blocks.
    parent: int
    # Distance from the previous block in the tree of block-level elements.
    distance: int
    # The innermost hint that covers the most characters.
    hint: Hint | None


@dataclass
class _Element:
    tag: str
    zone: int = UNMARKED
    hint: Hint | None = None
    in_link: bool = False
    unseen: bool = False
    # Inside an ignored element (button, fallback content, etc.), where tags do not split the enclosing block.
    sealed: bool = False
    is_block: bool = False


def _tokenize_attribute(tag: str, value: str) -> list[set[str]]:
    """Split each name in an attribute value into a set of lowercase words."""

    def tokenize(text: str) -> list[set[str]]:
        return [
            {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            for name in text.split()
        ]

    names = tokenize(value)
    is_content = tag == "article" or any(name & _CONTENT_NAMES for name in names)
    return tokenize(_TAXONOMY_CLASS_PATTERN.sub("", value)) if is_content else names


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_by_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _resolve_zone_and_hint(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> tuple[int, Hint | None]:
    """Return an element's zone and the innermost hint that applies to it."""
    if tag in ("html", "body"):
        return parent.zone, parent.hint
    if tag == "main" or attributes.get("role") == "main":
        return max(parent.zone, CONTENT), None
    classes = ids = []
    if attributes:
        classes = _tokenize_attribute(
            tag, f"{attributes.get('class') or ''} {attributes.get('role') or ''}"
        )
        ids = _tokenize_attribute(tag, attributes.get("id") or "")
    words = set().union(*classes, *ids)
    is_header = tag == "header" or words & HEADER_NAMES
    if (
        parent.zone == BOILERPLATE
        or tag in _BOILERPLATE_TAGS
        or (is_header and parent.zone == UNMARKED)
    ):
        return BOILERPLATE, None

    hint = parent.hint
    keywords = _BOILERPLATE_NAMES & words
    if keywords:
        is_plain = any(name and name <= keywords for name in classes + ids)
        only_id_matches = parent.zone >= CONTENT and not any(
            name & keywords for name in classes
        )
        is_anchor = only_id_matches and (tag in _HEADING_TAGS or not is_plain)
        hint = Hint(keywords, is_plain, _ANCHOR_WEIGHT if is_anchor else 1.0, hint)
    elif is_header and parent.zone == CONTENT:
        # A header inside an article holds its title; elsewhere in the content it could be the site header.
        hint = Hint(HEADER_NAMES, True, 1.0, hint)
    if tag == "article":
        return ARTICLE, hint
    return max(parent.zone, CONTENT if words & _CONTENT_NAMES else UNMARKED), hint


class _BlockReader(HTMLParser):
    def __init__(self, wrapping_forms: Iterable[int] = ()):
        super().__init__()
        self.blocks: list[Block] = []
        # Sequence numbers of the forms known to contain a landmark tag.
        self.wrapping_forms = set(wrapping_forms)
        self._forms_seen = 0
        self._open = [_Element("")]
        self._open_tags = Counter()
        # Stack of (index in ``_open``, ID) for open block elements. The root is its own parent.
        self._containers = [(0, 0), (0, 0)]
        self._containers_seen = 0
        # Depth of the previous block and the minimum depth reached since then.
        self._last_depth = self._least_depth = 0
        self._parts: list[str] = []
        self._link_characters = 0
        self._hinted_characters = Counter()

    def read(self, html: str) -> "_BlockReader":
        self.feed(html)
        self.close()
        self._end_block()
        return self

    def _container(self) -> _Element:
        return self._open[self._containers[-1][0]]

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            container = self._container()
            depth = len(self._containers)
            text = " ".join(words)
            link_share = self._link_characters / (len(text) - len(words) + 1)
            parent_id = self._containers[-2][1]
            distance = self._last_depth + depth - 2 * self._least_depth
            hint = max(self._hinted_characters, key=self._hinted_characters.get)
            self.blocks.append(
                Block(
                    text,
                    link_share,
                    container.tag,
                    container.zone,
                    parent_id,
                    distance,
                    hint,
                )
            )
            self._hinted_characters.clear()
            self._last_depth = self._least_depth = depth
        self._parts, self._link_characters = [], 0

    def _role_of(
        self, tag: str, attributes: dict[str, str | None]
    ) -> tuple[int, Hint | None]:
        parent = self._open[-1]
        self._forms_seen += tag == "form"
        if tag in _LANDMARK_TAGS and self._open_tags["form"]:
            self.wrapping_forms.add(self._forms_seen)
        wraps_page = tag == "form" and self._forms_seen in self.wrapping_forms
        # In code listings, a class like "comment" is only used for syntax highlighting.
        is_code_span = tag == "span" and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        return (
            (parent.zone, parent.hint)
            if wraps_page or is_code_span
            else _resolve_zone_and_hint(parent, tag, attributes)
        )

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS and not self._open[-1].sealed
        if is_block:
            self._end_block()
            while self._container().tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._container().tag)
        if tag == "br" and not self._open[-1].unseen:
            self._parts.append(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        (zone, hint), is_ignored = (
            self._role_of(tag, attributes),
            parent.sealed or tag in _IGNORED_TAGS,
        )
        is_hidden = parent.unseen or is_ignored or _is_hidden(attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if is_block:
            self._containers_seen += 1
            self._containers.append((len(self._open), self._containers_seen))
        self._open.append(
            _Element(tag, zone, hint, in_link, is_hidden, is_ignored, is_block)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        # Browsers treat an unmatched ``</p>`` as an empty paragraph, which splits the surrounding text.
        if tag == "p" and not self._open[-1].unseen:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].is_block:
                self._end_block()
                self._containers.pop()
                self._least_depth = min(self._least_depth, len(self._containers))
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._hinted_characters[self._open[-1].hint] += len(data.strip())
            if self._open[-1].in_link:
                self._link_characters += len("".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)


def parse_text_blocks(html: str | None) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed.

    Missing end tags are inferred and unmatched ones close nothing. A page wrapped in a form is parsed twice.
    """
    html = _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or "")
    reader = _BlockReader().read(html)
    return (
        _BlockReader(reader.wrapping_forms).read(html).blocks
        if reader.wrapping_forms
        else reader.blocks
    )
