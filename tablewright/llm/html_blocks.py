"""Parse an HTML page into a flat list of text blocks with features for boilerplate detection."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from tablewright.llm.page_hints import (
    ADVERT_WORDS,
    BOILERPLATE_WORDS,
    BOILERPLATE_PHRASE,
    hints_of,
    naming_words,
)
from tablewright.llm.texts import map_texts

# HTML tags grouped by layout behaviour.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote p pre".split())
# End tags are optional inside lists and tables. Maps each start tag to the open tags it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(
        ("tbody", "tfoot", "thead"), ("td", "th", "tr", "tbody", "tfoot", "thead")
    ),
}
SCOPE_TAGS = frozenset("dl menu ol table ul".split()).union(
    IMPLIED_END_TAGS, NON_RENDERED_TAGS
)
# These tags format text without starting a new container: their blocks are siblings of the surrounding ones.
FLOW_TAGS = HEADING_TAGS.union(
    PROSE_TAGS,
    "caption dd dl dt figcaption figure hgroup li ol table tbody tfoot thead tr ul".split(),
)
MAX_NOTICE_WORDS = 40
MAX_TITLE_DISTANCE = 9
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises when parsing integers with thousands of digits. Valid code points have fewer than eight.
OVERLONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Box:
    """A block-level element.

    ``n_words`` counts the non-link words in its subtree. The ``n_own_*`` fields aggregate the sibling blocks
    that have this element as their container.
    """

    tag: str = ""
    parent: "Box | None" = None
    furniture_hint: int = 0
    article_hint: int = 0
    has_boxes: bool = False
    n_words: float = 0.0
    title_depth: int = MAX_TITLE_DISTANCE
    title_distance: int = MAX_TITLE_DISTANCE
    container: "Box | None" = None
    furniture: "Box | None" = None
    inner_article_hint: int = 0
    n_own_blocks: int = 0
    n_own_words: float = 0.0
    n_own_linked: float = 0.0
    n_own_prose: int = 0


class ElementContext(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    tag: str
    box: Box
    scope_tag: str = ""
    is_unseen: bool = False
    in_link: bool = False


class Block(NamedTuple):
    """A text block with its own statistics, sibling statistics, and hints from the enclosing markup.

    Siblings are blocks in the same container, such as a ``div``. ``sibling_word_share`` is their non-link
    word count relative to the highest count of any container on the page. ``title_distance`` is the number of
    containers on the path to an ``h1``. The ``furniture_*`` fields describe the innermost enclosing element
    that looks like boilerplate. Its weight is its hint times the fraction of the page's words outside it, so
    page-wide wrappers get a low weight. ``inner_article_hint`` is the part of ``article_hint`` that comes
    from inside that element.
    """

    text: str
    n_words: int
    link_density: float
    is_prose: bool
    heading_level: int
    has_stock_phrase: bool
    sibling_word_share: float
    sibling_mean_words: float
    sibling_link_density: float
    sibling_prose_words: int
    title_distance: int
    in_section: bool
    article_hint: int
    inner_article_hint: int
    furniture_hint: int
    furniture_weight: float
    furniture_has_title: bool


ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float64(), bool: pa.bool_()}
BLOCKS_TYPE = pa.list_(
    pa.struct(
        {name: ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
    )
)


class BlockParser(HTMLParser):
    """Collects the text between block element boundaries, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.boxes: list[Box] = [Box()]
        self.runs: list[tuple[Box, str, int, float]] = []
        self._open = [ElementContext("", self.boxes[0])]
        self._n_open = Counter()
        self._parts, self._n_linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == self._open[-1].tag == "a":
            self._close(tag)
        while self._open[-1].scope_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].scope_tag)
        parent = self._open[-1]
        if tag in BLOCK_TAGS and not parent.is_unseen:
            self.end_block()
        if (
            tag in BLOCK_TAGS
            and parent.box.tag == "p"
            and parent.scope_tag not in NON_RENDERED_TAGS
        ):
            self._close("p")
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(self._enter(self._open[-1], tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Like browsers, imply a start tag for an unmatched ``</p>`` or ``</br>``; ignore other unmatched tags."""
        if tag in ("br", "p") and not self._n_open[tag]:
            self.handle_starttag(tag, [])
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._n_linked += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation may raise instead."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._n_linked / (len(text) - len(words) + 1)
            self.runs.append((self._open[-1].box, text, len(words), link_density))
        self._parts, self._n_linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in BLOCK_TAGS and not self._open[-1].is_unseen:
                self.end_block()
            self._n_open[self._open.pop().tag] -= 1

    def _enter(
        self, parent: ElementContext, tag: str, attributes: dict[str, str | None]
    ) -> ElementContext:
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        skip_text = parent.is_unseen or tag in NON_RENDERED_TAGS or is_hidden
        box = parent.box
        attr_text = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        if tag not in BLOCK_TAGS:
            # Inline ads and widgets have no block of their own for the tree to drop, so skip their text here.
            is_widget = "-" in tag and not naming_words(tag).isdisjoint(
                BOILERPLATE_WORDS
            )
            skip_text = (
                skip_text
                or is_widget
                or not naming_words(attr_text).isdisjoint(ADVERT_WORDS)
            )
        elif not skip_text and tag not in ("html", "body"):
            parent.box.has_boxes = True
            self.boxes.append(box := Box(tag, parent.box, *hints_of(tag, attr_text)))
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        return ElementContext(
            tag, box, tag if tag in SCOPE_TAGS else parent.scope_tag, skip_text, in_link
        )


def parse_blocks(html: str) -> list[Block]:
    """Return the page's visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = BlockParser()
    parser.feed(OVERLONG_NUMERIC_ENTITY.sub(r"&#\1", html.removeprefix("\ufeff")))
    # If the page is truncated inside a tag or comment, the unparsed remainder is markup: don't flush it as text.
    if not re.match(r"<[A-Za-z!/?]", parser.rawdata):
        parser.close()
    parser.end_block()
    _propagate_word_counts(parser.boxes, parser.runs)
    max_words = max(box.n_own_words for box in parser.boxes)
    return [
        _build_block(*run, max(max_words, 1), max(parser.boxes[0].n_words, 1))
        for run in parser.runs
    ]


def _propagate_word_counts(
    boxes: list[Box], runs: list[tuple[Box, str, int, float]]
) -> None:
    """Propagate counts, hints and title distances through the tree in place. Parents must precede children."""
    root, *descendants = boxes
    root.container = root.furniture = root
    for box in descendants:
        box.container = (
            box if box.has_boxes and box.tag not in FLOW_TAGS else box.parent.container
        )
        box.furniture = box if box.furniture_hint else box.parent.furniture
        if not box.furniture_hint:
            box.inner_article_hint = max(
                box.article_hint, box.parent.inner_article_hint
            )
        box.article_hint = max(box.article_hint, box.parent.article_hint)
    for box, _, n_words, link_density in runs:
        box.n_words += n_words * (1 - link_density)
        box.container.n_own_blocks += 1
        box.container.n_own_words += n_words * (1 - link_density)
        box.container.n_own_linked += n_words * link_density
        box.container.n_own_prose += n_words * (box.tag in PROSE_TAGS)
        box.title_depth = 0 if box.tag == "h1" else box.title_depth
    for box in reversed(descendants):
        box.parent.n_words += box.n_words
        box.parent.title_depth = min(
            box.parent.title_depth, box.title_depth + (box.container is box)
        )
    root.title_distance = root.title_depth
    for box in descendants:
        box.title_distance = min(
            box.title_depth, box.parent.title_distance + (box.container is box)
        )


def _build_block(
    box: Box,
    text: str,
    n_words: int,
    link_density: float,
    max_words: float,
    total_words: float,
) -> Block:
    container = box.container
    boilerplate = box.furniture
    return Block(
        text,
        n_words,
        link_density,
        is_prose=box.tag in PROSE_TAGS,
        heading_level=int(box.tag[1]) if box.tag in HEADING_TAGS else 0,
        has_stock_phrase=n_words <= MAX_NOTICE_WORDS
        and bool(BOILERPLATE_PHRASE.search(text.lower())),
        sibling_word_share=container.n_own_words / max_words,
        sibling_mean_words=container.n_own_words / container.n_own_blocks,
        sibling_link_density=container.n_own_linked
        / (container.n_own_linked + container.n_own_words),
        sibling_prose_words=container.n_own_prose,
        title_distance=container.title_distance,
        in_section=container.tag == "section",
        article_hint=box.article_hint,
        inner_article_hint=box.inner_article_hint,
        furniture_hint=boilerplate.furniture_hint,
        furniture_weight=boilerplate.furniture_hint
        * (1 - boilerplate.n_words / total_words),
        furniture_has_title=boilerplate.furniture_hint > 0
        and boilerplate.title_depth < MAX_TITLE_DISTANCE,
    )


def extract_blocks(html_col: str) -> Column:
    """Return a column of each page's blocks, as an array of structs with the fields of ``Block``."""

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array([parse_blocks(page) for page in pages.to_pylist()], BLOCKS_TYPE)

    return map_texts(
        lambda: parse_batch, from_arrow_type(BLOCKS_TYPE).simpleString(), html_col
    )
