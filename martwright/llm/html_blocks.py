"""Segment an HTML page into a flat list of text blocks with features for the block classifier."""

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa

from martwright.llm.html_regions import (
    HEADING_TAGS,
    INLINE_TAGS,
    PROSE_TAGS,
    UNMARKED,
    NON_TEXT_TAGS,
    Block,
    Element,
    classify_regions,
    create_element,
)

# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose end tag may be omitted when a sibling follows.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

BLOCK_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.float64(),
        "link_density": pa.float64(),
        "unlinked_words": pa.float64(),
        "is_title": pa.float64(),
        "is_heading": pa.float64(),
        "is_prose": pa.float64(),
        "in_furniture": pa.float64(),
        "content_mark": pa.float64(),
        "content_mark_elsewhere": pa.float64(),
        "in_wordiest": pa.float64(),
    }
)

# Chinese, Japanese and Thai are written without spaces, so two of their characters count as a word.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{64,};?")


class _Segmenter(HTMLParser):
    """Collects the text between block boundaries. Tracks open elements but tolerates invalid nesting."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.box = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._parts = []
        self._unlinked = []
        self._is_furniture = True

    def read(self, html: str) -> None:
        """Parse a complete page. An unterminated trailing tag or comment is treated as markup, not text."""
        self.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.handle_endtag(tag)
        elif self._is_boundary(tag):
            self.end_block()
            while tag not in VOID_TAGS and self._open[-1].box.tag in (
                "p",
                *IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._open[-1].box.tag)
        if tag not in VOID_TAGS:
            self.elements.append(create_element(tag, dict(attrs), self._open[-1]))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._is_boundary(tag):
            self.end_block()
        while self._open_tags[tag] and (
            tag not in INLINE_TAGS or self._open[-1].tag in INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._unlinked.append(" " if self._open[-1].is_link else data)
            self._is_furniture &= self._open[-1].is_inline_furniture or data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse <![...]> as a comment, as browsers do. The base class fails on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            container = self._open[-1].box
            unlinked_words = words
            link_density = 0.0
            if self._unlinked != self._parts:
                unlinked_tokens = "".join(self._unlinked).split()
                link_density = 1 - sum(map(len, unlinked_tokens)) / sum(map(len, words))
                # Symbols and numbers between links are separators, counters or prices, not prose.
                unlinked_words = [
                    token for token in unlinked_tokens if any(map(str.isalpha, token))
                ]
            text_stats = _count_words(words), link_density, _count_words(unlinked_words)
            self.blocks.append(
                Block(" ".join(words), *text_stats, self._is_furniture, container)
            )
            if container.tag == "p" and container.article:
                container.article.has_paragraph = True
        self._parts, self._unlinked, self._is_furniture = [], [], True

    def _is_boundary(self, tag: str) -> bool:
        return not (
            tag in INLINE_TAGS or tag in NON_TEXT_TAGS or self._open[-1].box.is_unseen
        )


def _count_words(words: list[str]) -> int:
    joined = "".join(words)
    return len(words) + (
        0 if joined.isascii() else len(_UNSPACED_SCRIPT_PATTERN.findall(joined)) // 2
    )


def page_blocks(html: str | None) -> list[tuple]:
    """Return the page's visible blocks in document order, as tuples matching `BLOCK_ARROW_TYPE`.

    Character references are decoded and whitespace is collapsed to single spaces.
    """
    segmenter = _Segmenter()
    segmenter.read(html or "")
    classify_regions(segmenter.elements, segmenter.blocks)
    max_content_mark = max(
        (
            block.box.content_mark
            for block in segmenter.blocks
            if not block.is_furniture
        ),
        default=UNMARKED,
    )

    def extract_features(block: Block) -> tuple:
        container = block.box
        tag_features = (
            container.tag == "h1",
            container.tag in HEADING_TAGS,
            container.tag in PROSE_TAGS,
        )
        region_features = (
            block.is_furniture,
            container.content_mark,
            container.content_mark < max_content_mark,
            container.in_wordiest,
        )
        return (
            block.words,
            block.link_density,
            block.unlinked_words,
            *tag_features,
            *region_features,
        )

    return [
        (block.text, *map(float, extract_features(block))) for block in segmenter.blocks
    ]
