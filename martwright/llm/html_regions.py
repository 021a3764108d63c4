"""Classify the regions of an HTML page as boilerplate or likely main content, based on its markup.

The resulting flags do not filter anything directly. They are used as features of the text blocks in each region.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

# HTML tags by role: inline tags do not end a block, non-text tags render no prose, grouping tags wrap article parts.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
GROUPING_TAGS = frozenset("dl figure hgroup ol section ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = (
    frozenset("p li dd dt blockquote pre td th caption figcaption".split())
    | HEADING_TAGS
)
ROOT_TAGS = frozenset(("", "html", "body"))

# Tags and class/id/role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary"
    " consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header legal login masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo recommended related search share"
    " sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
CONTENT_KEYWORDS = ARTICLE_KEYWORDS | {"content", "main"}
# Names with these prefixes describe an element's state or topic rather than its role, e.g. has-sidebar or tag-social.
QUALIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
UNMARKED, MARKED_BY_NAME, MARKED_AS_ARTICLE = range(3)
# Score multiplier for prose in the same container as a title.
TITLED_WEIGHT = 3

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    id: str | None = None
    # The nearest non-inline element, article and paragraph container. Each may be this element itself.
    box: "Element | None" = None
    article: "Element | None" = None
    container: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_furniture_by_id_alone: bool = False
    is_inline_furniture: bool = False
    is_named_content: bool = False
    owns_headers: bool = False
    content_mark: int = UNMARKED
    in_wordiest: bool = False
    has_paragraph: bool = False
    has_own_text: bool = False
    own_prose: float = 0.0
    # Aggregates over the element's subtree, excluding boilerplate (`is_furniture`) descendants.
    holds_title: bool = False
    holds_heading: bool = False
    blocks: int = 0
    words: int = 0


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    unlinked_words: int
    is_inline_furniture: bool
    box: Element

    @property
    def is_furniture(self) -> bool:
        return self.is_inline_furniture or self.box.is_furniture


def create_element(
    tag: str, attributes: Mapping[str, str | None], parent: Element
) -> Element:
    """Create an element, deriving its initial flags from its start tag and the page parsed so far."""
    tokens = (
        set()
        if tag in ROOT_TAGS or not attributes
        else _tokenize_element_names(tag, attributes)
    )
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_content = tag == "main" or bool(tokens & CONTENT_KEYWORDS)
    owns_headers = (
        parent.owns_headers
        or is_article
        or tag == "main"
        or bool(tokens & ARTICLE_KEYWORDS)
    )
    boilerplate_hints = tokens & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
    if owns_headers or "content" in tokens:
        # An article's own header contains its title, so it is not boilerplate.
        boilerplate_hints -= {"header"}
    # A nested article that follows the outer article's text is a comment or a teaser.
    is_reply = (
        tag == "article"
        and not is_content
        and parent.article is not None
        and parent.article.has_paragraph
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    is_heading_anchor = parent.box.tag in HEADING_TAGS and (
        attributes.get("href") or ""
    ).startswith("#")
    element = Element(
        tag,
        parent,
        attributes.get("id"),
        is_unseen=parent.is_unseen or tag in NON_TEXT_TAGS or is_hidden,
        is_link=parent.is_link
        or tag == "a"
        and "href" in attributes
        and not is_heading_anchor,
        is_furniture=bool(boilerplate_hints) or is_reply,
        is_named_content=is_content,
        owns_headers=owns_headers,
        content_mark=(
            MARKED_AS_ARTICLE
            if is_article
            else max(MARKED_BY_NAME * is_content, parent.content_mark)
        ),
        holds_title=tag in ("h1", "main"),
        holds_heading=tag in HEADING_TAGS,
    )
    element.box = parent.box if tag in INLINE_TAGS else element
    element.article = element if is_article else parent.article
    if boilerplate_hints and element.id and not is_reply:
        other_hints = (
            _tokenize_element_names(tag, {**attributes, "id": None})
            | {tag}
            | COMMENT_KEYWORDS
        )
        element.is_furniture_by_id_alone = boilerplate_hints.isdisjoint(other_hints)
    # Inside <pre>, a span named "comment" is source code rather than boilerplate.
    if tag in INLINE_TAGS and element.box.tag != "pre":
        element.is_inline_furniture = element.is_furniture or parent.is_inline_furniture
    return element


def classify_regions(elements: Sequence[Element], blocks: Sequence[Block]) -> None:
    """Finalize the flags of a page's elements in place. `elements` must be in document order, root first."""
    _unmark_anchored_sections(blocks)
    _aggregate_element_counts(elements, blocks)
    _unmark_page_wrappers(elements)
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture

    content_blocks = [block for block in blocks if not block.is_furniture]
    _score_containers(elements, content_blocks)
    main_container = _mark_main_container(elements, elements)
    if main_container.holds_title:
        _demote_untitled(elements, main_container.content_mark)
    best_mark = max(
        (block.box.content_mark for block in content_blocks), default=UNMARKED
    )
    # Long comments must not outrank a short text that is explicitly marked as content.
    if not any(
        block.box.in_wordiest
        for block in content_blocks
        if block.box.content_mark == best_mark
    ):
        main_container = _mark_main_container(
            elements, [el for el in elements if el.content_mark == best_mark]
        )
    _attach_preceding_title(main_container, content_blocks)


def _tokenize_element_names(tag: str, attributes: Mapping[str, str | None]) -> set[str]:
    """Return the lowercase tokens of an element's class, role, itemprop, id and aria-label.

    Heading ids are skipped because they only repeat the heading text, and multi-word labels because they are prose.
    """
    keys = ("class", "role", "itemprop", *(() if tag in HEADING_TAGS else ("id",)))
    label = (attributes.get("aria-label") or "").split()
    names = " ".join(attributes.get(key) or "" for key in keys).split() + (
        label if len(label) == 1 else []
    )
    tokenized_names = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    )
    return {
        token
        for tokens in tokenized_names
        if tokens and tokens[0] not in QUALIFIER_KEYWORDS
        for token in tokens
    }


def _unmark_anchored_sections(blocks: Sequence[Block]) -> None:
    """Clear the boilerplate flag on sections whose id is just a slug of their heading, e.g. search-and-replace.

    Applies only if a parent or sibling section follows the same naming convention.
    """

    def normalize(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    headings = (
        (block.box.parent, block.text)
        for block in blocks
        if block.box.tag in HEADING_TAGS
    )
    anchored = [
        section
        for section, heading in headings
        if section.id and normalize(section.id) == normalize(heading)
    ]
    outline_nodes = {
        node
        for section in anchored
        if not section.is_furniture
        for node in (section, section.parent)
    }
    for section in anchored:
        if section.is_furniture_by_id_alone and section.parent in outline_nodes:
            section.is_furniture = False
            outline_nodes.add(section)


def _aggregate_element_counts(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> None:
    for block in blocks:
        block.box.has_own_text = True
        block.box.blocks += 1
        block.box.words += block.unlinked_words
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            element.parent.blocks += element.blocks
            element.parent.words += element.words
            element.parent.holds_title |= element.holds_title
            element.parent.holds_heading |= element.holds_heading


def _unmark_page_wrappers(elements: Sequence[Element]) -> None:
    """Clear the boilerplate flag on elements that wrap the article, such as a page-wide form.

    A wrapper must contain a title and more words than the page has outside boilerplate.
    """
    root = elements[0]

    def has_title(element: Element) -> bool:
        return (
            element.holds_title
            or element.is_named_content
            and element.holds_heading
            and not root.holds_title
        )

    candidates = (
        element
        for element in elements
        if element.is_furniture and element.tag != "header"
    )
    wrapper = max(
        filter(has_title, candidates), key=lambda element: element.words, default=root
    )
    if wrapper.words > root.words:
        while wrapper is not root:
            wrapper.is_furniture, wrapper = False, wrapper.parent


def _score_containers(elements: Sequence[Element], blocks: Sequence[Block]) -> None:
    """Score each container by the unlinked words in its own paragraphs, lists and sections.

    Words in containers one level down get half weight.
    """
    elements[0].container = elements[0]
    for element in elements[1:]:
        parent = element.parent
        is_single_block = (
            element.has_own_text and element.blocks == 1 and parent.tag not in ROOT_TAGS
        )
        is_paragraph = (
            element.tag in PROSE_TAGS or is_single_block
        ) and element.tag != "td"
        is_group = (
            element.tag in GROUPING_TAGS or element.blocks == parent.blocks
        ) and not element.holds_title
        outranks_parent = element.content_mark > parent.content_mark
        element.container = (
            parent.container
            if (is_paragraph or is_group) and not outranks_parent
            else element
        )
    titled_containers = {
        block.box.container for block in blocks if block.box.tag == "h1"
    }
    for block in blocks:
        container = block.box.container
        container.own_prose += block.unlinked_words * (
            TITLED_WEIGHT if container in titled_containers else 1
        )
        if container.parent:
            container.parent.container.own_prose += block.unlinked_words / 2


def _mark_main_container(
    elements: Sequence[Element], candidates: Sequence[Element]
) -> Element:
    """Return the highest-scoring candidate, or its enclosing article if any, and flag that element's subtree."""
    main_container = max(candidates, key=lambda element: element.own_prose)
    main_container = main_container.article or main_container
    for element in elements:
        element.in_wordiest = (
            element is main_container
            or element.parent is not None
            and element.parent.in_wordiest
        )
    return main_container


def _demote_untitled(elements: Sequence[Element], max_mark: int) -> None:
    """Cap `content_mark` at `max_mark` outside the main container and titled articles.

    Only a titled article may outrank a titled main container. Other regions are teasers or callouts.
    """
    for element in elements:
        if not (element.in_wordiest or element.article and element.article.holds_title):
            element.content_mark = min(element.content_mark, max_mark)


def _attach_preceding_title(main_container: Element, blocks: Sequence[Block]) -> None:
    """Treat an h1 directly before the main container as part of it, unless the container already has one."""
    if any(block.box.tag == "h1" and block.box.in_wordiest for block in blocks):
        return
    for title, next_element in pairwise(block.box for block in blocks):
        if title.tag == "h1" and next_element.in_wordiest:
            title.in_wordiest, title.content_mark = True, max(
                title.content_mark, main_container.content_mark
            )
