"""Synthetic training data for the default block classifier: generated pages labelled with their main text.

The classifier only uses counts and markup, so the text is placeholder words. Each page is assembled from common
site sections. A section can be a semantic element, a ``div`` with a descriptive name, or a bare ``div`` that is
identifiable only by word count and link density. Many pages also include misleading markup: the article's
wrapper or subsections have boilerplate-like names, or a teaser is marked up as an article.
"""

import random
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import create_small_dataframe

N_PAGES = 1_500
MARKUP_STYLES = ("element", "name", "bare")
# Maps each page section to its semantic element, followed by typical class names.
PAGE_SECTIONS = {
    "masthead": ("header", "site-header", "masthead"),
    "menu": ("nav", "menu", "topmost-nav"),
    "notice": ("dialog", "cookie-notice", "cookie-law", "alert"),
    "advert": ("aside", "advert", "ad-slot", "leader-ad"),
    "article": ("article", "post", "entry-content"),
    "headline": ("header", "post-header"),
    "teaser": ("article", "latest-post", "featured-story"),
    "sharing": ("aside", "share", "related-reading", "social-icons"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("section id='comments'", "comments", "discussion", "responses"),
    "comment": ("article", "comment", "content", "post"),
    "footer": ("footer", "footer", "site-footer"),
}
WRAPPERS = (
    "form",
    "div class='site sidebar-right'",
    "div class='content-sidebar-wrap'",
    "div id='ad-free'",
)
REGIONS = ("main", "div id='content'")


class PageGenerator:
    """Generates one synthetic page and records its article blocks."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._block_numbers = count()
        self._styles = self._pick(
            MARKUP_STYLES,
            MARKUP_STYLES[:2],
            MARKUP_STYLES[:1],
            MARKUP_STYLES[1:2],
            MARKUP_STYLES[2:],
            MARKUP_STYLES[2:],
        )
        self.article_blocks: list[str] = []

    def page(self) -> str:
        menu = self._part("menu", self._links(3, 6))
        site_name = self._block(self._pick("h1", "h1", "div"), 1, 4)
        masthead = self._part(
            "masthead", site_name + self._pick("", "", self._links(1, 4), menu)
        )
        banners = [self._inset("notice", self._links(0, 2)), self._inset("advert")]
        trailing_sections = [
            self._inset("sidebar", self._links(0, 4), self._block("h3", 1, 3)),
            self._inset("form", self._block("div", 1, 3)),
            self._teaser(),
        ]
        body = self._middle() if self._chance(0.95) else ""
        body = self._some([self._teaser()], 0.15) + body + self._some(trailing_sections)
        body = self._wrapped(body, WRAPPERS, 0.15)
        header = (
            self._some(banners, 0.15)
            + self._some([masthead])
            + self._some([menu], 0.6)
            + self._some(banners)
        )
        footer = self._some(
            [self._inset("footer", self._some([self._links(1, 3)]))], 0.8
        )
        return (
            self._wrapped(header + body + footer, WRAPPERS, 0.15)
            if self._chance(0.85)
            else body
        )

    def _middle(self) -> str:
        """Generate the article and its trailing sections, optionally wrapped in a shared content region."""
        if not self._chance(0.45):
            return self._part("article", self._article(True)) + self._some(
                [self._comments()]
            )
        has_container = self._chance(0.5)
        article = (
            self._part("article", self._article(True))
            if has_container
            else self._article(False)
        )
        trailing_sections = [
            self._comments(),
            self._inset("advert"),
            self._notice(),
            self._notice(),
            self._links(1, 3),
        ]
        return self._wrapped(
            self._some([self._notice()], 0.15)
            + article
            + self._some(trailing_sections),
            REGIONS,
            1,
        )

    def _article(self, has_container: bool) -> str:
        parts = (
            [self._block("h1", 1, self._pick(4, 12, 24), is_article=True)]
            if self._chance(0.75)
            else []
        )
        is_short = has_container and self._chance(0.3 if parts else 0.1)
        if parts and self._chance(0.2):
            lead = self._block("p", 8, 40, is_article=True) if self._chance(0.6) else ""
            parts = [self._part("headline", parts[0] + lead + self._links(0, 1))]
        for i in range(self._random.randint(1, self._pick(2 - is_short, 7))):
            if i and self._chance(0.1):
                parts.append(
                    self._inset("advert", style=self._pick(*MARKUP_STYLES[:2]))
                )
            if i and self._chance(0.1):
                tag = self._pick("li", "td")
                parts += [self._block(tag, 1, 15, is_article=True) for _ in range(3)]
            if (i or parts) and self._chance(0.2):
                parts.append(self._section())
            else:
                parts.append(
                    self._paragraph(
                        0.8 if is_short else 0.15, has_container and self._chance(0.15)
                    )
                )
        trailing_sections = [
            self._part("sharing", self._block("h3", 1, 3) + self._links(2, 4)),
            self._comments(),
        ]
        return "".join(parts) + self._some(trailing_sections, 0.12)

    def _section(self) -> str:
        heading = self._block("h2", 1, 7, is_article=True) if self._chance(0.8) else ""
        content = heading + "".join(
            self._paragraph(0.1) for _ in range(self._random.randint(1, 2))
        )
        section_id = self._pick(
            "",
            "history",
            "market-share",
            "related-work",
            "social-impact",
            "header-files",
        )
        start_tags = [f"section id='{section_id}'"] * 3 + [
            f"div id='{section_id}'"
        ] * bool(heading)
        return self._wrapped(content, start_tags, 0.7)

    def _paragraph(self, short_probability: float, is_stock: bool = False) -> str:
        tag = self._pick(*"pppppppp", "blockquote", "div")
        word_count_range = (
            (1, self._pick(5, 17))
            if self._chance(short_probability)
            else (15, self._pick(30, 90))
        )
        link_density = self._pick(0, 0, 0, 0, 0, 0, 0.1, 0.4)
        return self._block(
            tag, *word_count_range, link_density, is_article=True, is_stock=is_stock
        )

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self._pick("", self._links(1, 1), self._block("div", 1, 5))
            content = (
                author + self._block("p", 2, self._pick(12, 25, 50)) + self._links(0, 1)
            )
            return self._part("comment", content) if has_containers else content

        style = self._pick(*self._styles)
        has_containers = style == "bare" or self._chance(0.6)
        heading = self._some([self._block(self._pick("h2", "h3"), 1, 3)], 0.7)
        return self._part(
            "comments",
            heading + "".join(generate_comment() for _ in range(self._pick(1, 2, 3))),
            style,
        )

    def _teaser(self) -> str:
        return self._part(
            "teaser",
            self._some([self._block("h3", 2, 8, 1)], 0.7) + self._block("p", 3, 20),
        )

    def _notice(self) -> str:
        return self._block(
            self._pick("p", "div"), 2, 16, self._pick(0, 0, 0.3), is_stock=True
        )

    def _inset(
        self, section: str, suffix: str = "", prefix: str = "", style: str | None = None
    ) -> str:
        """Wrap one text block in a section. The text can be paragraph-length only if markup identifies the section."""
        style = style or self._pick(*self._styles)
        max_words = self._pick(8, 14, 25) if style == "bare" else self._pick(14, 25, 80)
        tag = (
            self._pick("span", "span", "p", "div")
            if prefix or suffix or style != "bare"
            else "span"
        )
        text = self._block(
            tag, 1, max_words, self._pick(0, 0, 0, 0.2, 0.5), is_stock=self._chance(0.4)
        )
        return self._part(section, prefix + text + suffix, style)

    def _links(self, min_links: int, max_links: int) -> str:
        items = "".join(
            self._block("li", 1, 4, linked=1)
            for _ in range(self._random.randint(min_links, max_links))
        )
        return items and f"<ul>{items}</ul>"

    def _block(
        self,
        tag: str,
        min_words: int,
        max_words: int,
        linked: float = 0,
        is_article=False,
        is_stock=False,
    ) -> str:
        first_word = f"{'©' * is_stock}w{next(self._block_numbers)}"
        words = [
            first_word,
            *["word"] * (self._random.randint(min_words, max_words) - 1),
        ]
        if is_article:
            self.article_blocks.append(" ".join(words))
        if n_linked := int(linked * len(words)):
            words[:n_linked] = [f"<a href='/'>{' '.join(words[:n_linked])}</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _part(self, section: str, content: str, style: str | None = None) -> str:
        element, *class_names = PAGE_SECTIONS[section]
        start_tags = {
            "element": element,
            "name": f"div class='{self._pick(*class_names)}'",
            "bare": "div",
        }
        return self._wrapped(
            content, [start_tags[style or self._pick(*self._styles)]], 1
        )

    def _wrapped(
        self, content: str, start_tags: list[str] | tuple[str, ...], probability: float
    ) -> str:
        start_tag = self._pick(*start_tags)
        return (
            f"<{start_tag}>{content}</{start_tag.split()[0]}>"
            if self._chance(probability)
            else content
        )

    def _some(self, parts: list[str], probability: float = 0.4) -> str:
        return "".join(
            part
            for part in self._random.sample(parts, len(parts))
            if self._chance(probability)
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def example_page(seed: int) -> tuple[str, str]:
    generator = PageGenerator(seed)
    return generator.page(), "\n\n".join(generator.article_blocks)


def generate_example_pages(
    spark: SparkSession, seeds: range = range(N_PAGES)
) -> DataFrame:
    """Return the ``html`` and ``main_text`` of one synthetic page per seed."""
    return create_small_dataframe(
        spark, map(example_page, seeds), "html string, main_text string"
    )
