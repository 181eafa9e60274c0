"""Generate a small labelled training set of synthetic web pages from common page sections.

The classifier uses only block lengths and page structure, so one placeholder word fills the article
and another fills everything else. You can train on your own labelled pages instead.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripleloom.llm.html_blocks import extract_text_blocks

_ARTICLE_WORD, _OTHER_WORD = "story", "other"
# Section -> (semantic element, class name on sites that use `div` for everything).
_PAGE_SECTIONS = {
    "top": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("div role=alert", "cookie-notice"),
    "advert": ("div class=advert", "ad-slot"),
    "teasers": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("section id=comments", "comments"),
    "bottom": ("footer", "footer"),
    "article": ("article", "post"),
}
_MARKUP_STYLES = ("semantic", "main", "named", "bare", "bare", "flat")


def generate_example_pages(
    spark: SparkSession, pages: int = 300, seed: int = 0
) -> DataFrame:
    """Generate (html, main_blocks) rows: pages in five markup styles and their article block texts."""
    rng = random.Random(seed)
    html = [
        _PageGenerator(rng, _MARKUP_STYLES[i % len(_MARKUP_STYLES)]).html()
        for i in range(pages)
    ]
    main_blocks = [
        [b.text for b in extract_text_blocks(page) if _ARTICLE_WORD in b.text]
        for page in html
    ]
    return spark.createDataFrame(pa.table({"html": html, "main_blocks": main_blocks}))


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self._chance, self._style = rng, style

    def html(self) -> str:
        before = self._some("top", "notice", "menu", "advert", "teasers")
        after = self._some("advert", "comments", "teasers", "form", "notice", "bottom")
        body = before + self._wrap("article", self._article()) + after
        return f"<div>{body}</div>" if self._chance.random() < 0.5 else body

    def _some(self, *sections: str) -> str:
        sample_rate = self._chance.choice([0, 0.5, 0.7, 0.9])
        sampled = [
            section for section in sections if self._chance.random() < sample_rate
        ]
        # Even sites with descriptive markup give some sections uninformative names.
        return "".join(
            self._furniture(section, self._chance.random() < 0.8) for section in sampled
        )

    def _wrap(self, section: str, inner_html: str) -> str:
        element, class_name = _PAGE_SECTIONS[section]
        if self._style == "flat" and section == "article":
            return inner_html
        if self._style == "named":
            element = f"div class={class_name}"
        elif self._style == "main" and section == "article":
            element = "main"
        elif self._style in ("bare", "flat"):
            element = "div"
        return f"<{element}>{inner_html}</{element.split()[0]}>"

    def _words(self, min_words: int, max_words: int, word: str = _OTHER_WORD) -> str:
        return " ".join([word] * self._chance.randint(min_words, max_words))

    def _links(self, max_words: int) -> str:
        count = self._chance.randint(2, 5)
        links = [f"<a href=/>{self._words(1, max_words)}</a>" for _ in range(count)]
        if self._chance.random() < 0.4:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _furniture(self, section: str, is_named: bool = True) -> str:
        tag = self._chance.choice(["p", "div", "span", "span"])
        link = self._chance.choice(["", f" <a href=/>{self._words(1, 3)}</a>"])
        inner_html = f"<{tag}>{self._words(3, 30)}{link}</{tag}>"
        if section == "top":
            inner_html = (
                f"<a href=/>{self._words(1, 3)}</a><{tag}>{self._words(2, 8)}</{tag}>"
            )
        elif section == "menu":
            inner_html = self._links(2)
        elif section == "teasers":
            inner_html = f"<h3>{self._words(1, 3)}</h3>{self._links(9)}{inner_html}"
        elif section == "comments":
            inner_html = f"<h3>{self._words(1, 3)}</h3>" + "".join(
                f"<div><b>{self._words(1, 4)}</b><p>{self._words(3, 50)}</p></div>"
                for _ in range(self._chance.randint(1, 3))
            )
        return (
            self._wrap(section, inner_html) if is_named else f"<div>{inner_html}</div>"
        )

    def _article(self) -> str:
        def make_text(min_words: int, max_words: int) -> str:
            return self._words(min_words, max_words, _ARTICLE_WORD)

        def make_link(min_words: int, max_words: int) -> str:
            return f"<a href=/>{make_text(min_words, max_words)}</a>"

        extra_templates = [] if self._style == "flat" else ["<div>{}</div>", "{}<br>"]
        format_paragraph = self._chance.choice(
            ["<p>{}</p>"] * 4 + extra_templates
        ).format
        title_templates = ["<h1>{}</h1>", "<div><h1>{}</h1></div>"] * 2 + [
            "<h2>{}</h2>",
            "",
        ]
        format_title = self._chance.choice(title_templates).format
        is_marked = self._style in ("semantic", "main", "named")
        weighted_factories = [
            (8, lambda: format_paragraph(make_text(15, 120))),
            (5, lambda: format_paragraph(make_text(1, 14))),
            (
                2,
                lambda: format_paragraph(
                    f"{make_text(3, 60)} {make_link(1, 6)} {make_text(0, 40)}"
                ),
            ),
            (1, lambda: f"<p>{make_text(0, 2)} {make_link(1, 4)}</p>"),
            (1, lambda: f"<h2>{make_text(1, 8)}</h2>"),
            (
                1,
                lambda: f"<ul><li>{make_text(1, 20)}<li>{make_text(4, 9)} {make_link(1, 3)}</ul>",
            ),
            (
                1,
                lambda: f"<table><tr><td>{make_text(1, 4)}<td>{make_text(1, 12)}</table>",
            ),
            (1, lambda: f"<blockquote>{make_text(3, 40)}</blockquote>"),
            (1, lambda: self._furniture("advert") if is_marked else ""),
            (1, lambda: self._links(6)),
        ]
        weights, factories = zip(*weighted_factories)
        sampled = self._chance.choices(
            factories, weights, k=self._chance.choice([0, 1, 3, 6, 14])
        )
        intro = format_title(make_text(1, 12)) + format_paragraph(make_text(1, 90))
        blocks = [factory() for factory in sampled]
        format_section = self._chance.choice(
            ["{}", "{}", "<section>{}</section>", "<div>{}</div>"]
        ).format
        section_size = self._chance.randint(3, 14)
        sections = (
            "".join(blocks[i : i + section_size])
            for i in range(0, len(blocks), section_size)
        )
        has_sections = self._style != "flat" and "<h1>" in intro
        return intro + "".join(
            map(format_section, sections) if has_sections else sections
        )
