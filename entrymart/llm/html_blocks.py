"""Parse an HTML page into a flat list of text blocks with features for content classification."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, chain, groupby

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "in_furniture",
    "in_body",
    "page_has_body",
)

# Tags that delimit text blocks, tags whose content is skipped, and tags that mark boilerplate.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre search section summary table td th tr ul".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_LAYOUT_TAGS = frozenset(("div", "td"))
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Inline elements, which are skipped if hidden or marked as an advert.
_INLINE_TAGS = frozenset("a b em font i ins small span strong sup".split())
_ADVERT_NAME = re.compile(
    r"(?<![a-z])(?:ads?|adsby\w+|advert\w*|sponsored)(?![a-z])", re.IGNORECASE
)
# Modifier classes such as has-comments or tag-social describe an element without identifying its role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category)[\-_]\S*|comments-(?:open|closed))"
)
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?:(?<![a-zA-Z])|(?<=[a-z])(?=[A-Z]))"
    r"(?i:ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"copyright|dialog|discussion|foot|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notice|pagination|popup|promo|related|replies|reply|search|share|side|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_TRUNCATED_MARKUP = re.compile("<[a-zA-Z/!?]")
_OVERLONG_CHAR_REFERENCE = re.compile(
    "&#[0-9]{100,};?"
)  # Python's int() rejects strings with thousands of digits
# A block with fewer non-link words than this is more likely a label than a passage of prose.
_PASSAGE_WORDS = 10


def parse_blocks(html: str) -> list[tuple]:
    """Return one tuple per block: its text followed by its `FEATURES`. Malformed HTML is parsed best-effort.

    ``in_furniture`` flags boilerplate: blocks marked up as menus, adverts, comments and so on. ``in_body`` flags
    the main content, inferred from the markup, the title or the bulk of the prose. A page may have neither.
    """
    page = _BlockParser()
    page.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    page.close()
    boilerplate = _flag_boilerplate(page)
    main_content = _find_main_content(page, boilerplate)
    padding = (0, 0.0)
    stats = list(zip(page.words, page.link_densities))
    windows = zip(
        page.texts,
        stats,
        [padding, *stats],
        [*stats[1:], padding],
        page.titles,
        boilerplate,
    )
    return [
        (
            text,
            *current,
            *previous,
            *following,
            int(is_title),
            int(is_boilerplate),
            int(index in main_content),
            int(bool(main_content)),
        )
        for index, (
            text,
            current,
            previous,
            following,
            is_title,
            is_boilerplate,
        ) in enumerate(windows)
    ]


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the blocks from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    is_furniture: bool
    is_main: bool
    is_read: bool
    ends_at_next_block: bool
    start: int
    stop: int = 0
    has_parts: bool = False

    def share_of(self, prefix_sums: list[float]) -> float:
        """Return this element's fraction of the page total, given the prefix sums of a per-block metric."""
        return (prefix_sums[self.stop] - prefix_sums[self.start]) / (
            prefix_sums[-1] or 1
        )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.texts: list[str] = []
        self.words: list[int] = []
        self.link_densities: list[float] = []
        self.titles: list[bool] = []
        self.elements: list[_Element] = []
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_characters = 0
        self._link_depth: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open and self._open[-1].ends_at_next_block:
                self._close_innermost()
            if (
                self._open
                and self._open[-1].tag == tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close_innermost()
        attributes = {name: value or "" for name, value in attrs}
        if (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or self._is_unread_inline(tag, attributes)
        ):
            self._open_element(tag, attributes)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes else None
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self._link_depth = None
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open or self._open[-1].is_read:
            self._parts.append(data)
            if self._link_depth is not None:
                self._linked_characters += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            super().close()
        self._end_block()
        while self._open:
            self._close_innermost()

    def _is_unread_inline(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether to skip an inline element. Same-tag descendants are tracked too, so that end tags pair up."""
        if tag not in _INLINE_TAGS:
            return False
        return bool(
            self._open_tags[tag]
            or _is_hidden(attributes)
            or _ADVERT_NAME.search(_semantic_names(attributes))
        )

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1] if self._open else None
        is_main = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            _BOILERPLATE_NAME.search(_semantic_names(attributes))
        )
        should_extract = (
            tag in _BLOCK_TAGS
            and not _is_hidden(attributes)
            and (parent is None or parent.is_read)
        )
        ends_at_next_block = tag == "p" or (
            tag in _INLINE_TAGS and parent is not None and parent.ends_at_next_block
        )
        # Per the HTML standard, a nested article represents a comment on the outer one.
        is_boilerplate |= tag == "article" and self._open_tags[tag] > 0
        self._open.append(
            _Element(
                tag,
                is_boilerplate,
                is_main,
                should_extract,
                ends_at_next_block,
                len(self.texts),
            )
        )
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.stop = len(self.texts)
        if element.start < element.stop:
            self.elements.append(element)
            if self._open:
                self._open[-1].has_parts = True
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            self.texts.append(" ".join(words))
            self.words.append(len(words))
            self.link_densities.append(
                self._linked_characters / (len(self.texts[-1]) - len(words) + 1)
            )
            self.titles.append(self._open_tags["h1"] > 0)
        self._parts, self._linked_characters = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


def _semantic_names(attributes: dict[str, str]) -> str:
    """Return an element's classes, id and role as one string, excluding modifier classes."""
    names = " ".join(
        [attributes[name] for name in ("class", "id", "role") if name in attributes]
    )
    return names and _DESCRIPTIVE_NAME.sub("", names)


def _flag_boilerplate(page: _BlockParser) -> list[bool]:
    """Flag each block that is inside a boilerplate element. Main content wrappers are exempt regardless of name."""
    word_sums, title_sums = (
        list(accumulate(values, initial=0)) for values in (page.words, page.titles)
    )
    main = next((element for element in page.elements if element.is_main), None)
    candidates = [element for element in page.elements if element.is_furniture]
    depth_deltas = [0] * len(word_sums)
    for element in candidates:
        wraps_page = (
            element.tag in ("div", "form")
            and element.share_of(word_sums) == 1
            and len(candidates) > 1
        )
        wraps_title = element.share_of(title_sums) > 0 and (
            element.tag == "article" or element.share_of(word_sums) > 1 / 2
        )
        wraps_main = (
            main is not None
            and element.start <= main.start
            and main.stop <= element.stop
        )
        if element.tag == "header" or not (wraps_page or wraps_title or wraps_main):
            depth_deltas[element.start] += 1
            depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_main_content(page: _BlockParser, boilerplate: list[bool]) -> Collection[int]:
    """Return the block indices of the highest-scoring article or main element.

    Fall back to the smallest element with a title and some of the prose, or with most of the prose. That may cover
    only part of the article, so also include a preceding titled lead and the content that continues from either.
    """
    blocks = list(zip(page.words, page.link_densities, page.titles, boilerplate))
    title_sums = list(accumulate(page.titles, initial=0))
    content_title_sums = list(
        accumulate(
            (
                is_title and not is_boilerplate
                for _, _, is_title, is_boilerplate in blocks
            ),
            initial=0,
        )
    )
    prose_words = (
        0 if is_title or is_boilerplate else words * (1 - link_density)
        for words, link_density, is_title, is_boilerplate in blocks
    )
    prose_sums = list(accumulate(prose_words, initial=0))

    def score(element: _Element) -> tuple[bool, float]:
        return element.share_of(title_sums) > 0, element.share_of(prose_sums)

    articles = [
        element
        for element in page.elements
        if element.tag == "article" and any(score(element))
    ]
    main_elements = [element for element in page.elements if element.is_main]
    if best := max(articles or main_elements, key=score, default=None):
        return range(best.start, best.stop)

    containers = [
        element
        for element in page.elements
        if element.has_parts and element.stop - element.start < len(blocks)
    ]
    titled = [element for element in containers if element.share_of(content_title_sums)]
    titled_with_prose = (
        element for element in titled if element.share_of(prose_sums) > 1 / 10
    )
    dominant = (
        element
        for element in containers
        if element.tag in _LAYOUT_TAGS and element.share_of(prose_sums) > 2 / 3
    )
    if not (core := next(chain(titled_with_prose, dominant), None)):
        return range(0)
    preceding = (
        element
        for element in titled
        if element.stop <= core.start and not core.share_of(content_title_sums)
    )
    lead = next(
        (
            element
            for element in preceding
            if prose_sums[element.stop] - prose_sums[element.start] >= _PASSAGE_WORDS
        ),
        None,
    )
    return {
        index
        for element in (lead, core)
        if element
        for index in _extend_content(element, page, boilerplate, prose_sums)
    }


def _extend_content(
    element: _Element,
    page: _BlockParser,
    boilerplate: list[bool],
    prose_sums: list[float],
) -> Iterator[int]:
    """Yield the block indices of an element and of the prose that continues from it.

    ``prose_sums`` holds prefix sums of prose word counts. Boilerplate, links, teasers and comments interrupt the
    prose. A single passage after an interruption is treated as a footer unless it holds over a third of the prose.
    """

    def count_words(span: range) -> float:
        return prose_sums[span.stop] - prose_sums[span.start]

    def is_passage(index: int) -> bool:
        return prose_sums[index + 1] - prose_sums[index] >= _PASSAGE_WORDS

    def interrupts_content(span: range) -> bool:
        content_indices = (index for index in span if not boilerplate[index])
        link_heavy = [
            page.link_densities[index] > 1 / 5 and not is_passage(index)
            for index in content_indices
        ]
        # Teasers and comments start with a link to their page or author.
        return not link_heavy or (
            link_heavy[0] and sum(link_heavy) >= len(link_heavy) / 4
        )

    for is_interruption, spans in groupby(
        _iter_outermost_ranges(element.stop, page), interrupts_content
    ):
        if is_interruption:
            continue
        spans = list(spans)
        start = spans[0].start
        candidate = range(
            start,
            max(
                (span.stop for span in spans if count_words(span) >= _PASSAGE_WORDS),
                default=start,
            ),
        )
        if (
            start == element.stop
            or sum(map(is_passage, candidate)) > 1
            or count_words(candidate) > prose_sums[-1] / 3
        ):
            yield from candidate
    yield from range(element.start, element.stop)


def _iter_outermost_ranges(start: int, page: _BlockParser) -> Iterator[range]:
    """Yield the block range of each outermost element or standalone block from ``start`` to the end of the page."""
    stops = {element.start: element.stop for element in page.elements}
    while start < len(page.texts):
        span = range(start, stops.get(start, start + 1))
        yield span
        start = span.stop
