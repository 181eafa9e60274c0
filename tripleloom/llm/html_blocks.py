"""Flatten a web page into text blocks with features for main content classification.

Parsing is lenient: end tags may be missing or unmatched, and nesting depth is unlimited.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Elements that delimit a block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as text.
_INVISIBLE_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_CONTAINER_TAGS = frozenset(["", "article", "div", "main", "section", "td"])
# Start tag -> the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header legal login masthead menu
    menubar modal nav navbar navigation newsletter notice notification overlay pager pagination
    popup promo recommended related replies reply respond search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Names such as 'has-sidebar', 'tag-search' and 'post-header' do not indicate boilerplate.
_FALSE_POSITIVE_NAMES = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*|(?:article|entry|post|story)[-_]+header"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_UNTERMINATED_MARKUP = re.compile(r"<!--|<[^>]+\Z")
_MAIN, _ARTICLE = 1, 2
_MIN_PARAGRAPH_WORDS = 25


class ContentLikelihood(IntEnum):
    """How likely a block is to be main content given its surrounding markup, in ascending order."""

    FURNITURE = 0
    BESIDE_MARKED_ARTICLE = 1
    AWAY_FROM_MOST_TEXT = 2
    ON_UNDIVIDED_PAGE = 3
    NEAR_MOST_TEXT = 4
    AMONG_MOST_TEXT = 5
    LIKE_MOST_TEXT = 6
    IN_MARKED_ARTICLE = 7


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    is_heading: bool
    is_prose: bool
    standing: ContentLikelihood
    page_names_furniture: bool


BLOCK_TYPE = """struct<text: string, words: int, link_density: double, is_heading: boolean,
    is_prose: boolean, standing: int, page_names_furniture: boolean>"""


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning the text runs with indices in [`first`, `after`)."""

    tag: str
    parent: "_Element | None"
    first: int
    after: float = float("inf")
    is_furniture: bool = False
    is_unseen: bool = False
    # The nearest ancestor (or self) marked as content, and the priority of that marker.
    content: "_Element | None" = None
    rank: int = 0

    def holds(self, run_idx: int) -> bool:
        return self.first <= run_idx < self.after


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def container(self) -> _Element:
        """The run's element if it is a container (e.g. `div`) with multiple runs, else its parent."""
        element = self.element
        return (
            element
            if element.tag in _CONTAINER_TAGS and element.after - element.first > 1
            else element.parent
        )


class _HtmlFlattener(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.runs: list[_TextRun] = []
        self.elements = [_Element("", None, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False

    def read(self, html: str) -> None:
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
        # Skip an unterminated tag or comment: it is not text, and recovery takes quadratic time.
        if not _UNTERMINATED_MARKUP.match(self.rawdata):
            self.close()
        self.end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_block = tag in _BLOCK_TAGS
        if tag == "br":
            self.end_run()
        if is_block:
            self.end_run()
            self._in_link &= tag not in _IMPLIED_END_TAGS
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        is_boilerplate = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
            tag, attributes
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if (
            is_block
            or is_boilerplate
            or is_hidden
            or tag in _INVISIBLE_TAGS
            or self._open[tag]
        ):
            self._enter(
                tag, attributes, is_boilerplate, is_hidden or tag in _INVISIBLE_TAGS
            )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self.end_run()
        if self._open[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(data)
            self._linked += len("".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse '<![...>' as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.runs.append(_TextRun(text, len(words), link_density, self._current))
        self._pieces, self._linked = [], 0

    def _enter(
        self,
        tag: str,
        attributes: dict[str, str],
        is_boilerplate: bool,
        is_hidden: bool,
    ) -> None:
        if is_boilerplate:
            self.end_run()
        parent = self._current
        element = _Element(tag, parent, len(self.runs), is_furniture=is_boilerplate)
        element.is_unseen, element.content = (
            is_hidden or parent.is_unseen,
            parent.content,
        )
        if "article" in (tag, attributes.get("role")) or "main" in (
            tag,
            attributes.get("role"),
        ):
            element.content = element
            element.rank = (
                _MAIN if "main" in (tag, attributes.get("role")) else _ARTICLE
            )
            # Treat a nested article as boilerplate: it is a reader comment or a teaser.
            element.is_furniture |= tag == "article" and self._open[tag] > 0
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _close(self) -> str:
        element = self._current
        if element.is_furniture or element.tag in _BLOCK_TAGS:
            self.end_run()
            self._in_link &= not element.is_furniture
        element.after, self._current = len(self.runs), element.parent
        self._open[element.tag] -= 1
        return element.tag


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    # Ignore a heading's id, which usually repeats its text.
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    names = _FALSE_POSITIVE_NAMES.sub(
        "", " ".join(attributes[key] for key in keys if key in attributes)
    )
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in _NAME_WORD.findall(names)
    )


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _HtmlFlattener()
    parser.read(html or "")
    _propagate_boilerplate(parser.elements, parser.runs)
    likelihoods = list(_classify_runs(parser.runs))
    has_boilerplate = ContentLikelihood.FURNITURE in likelihoods
    return [
        Block(
            run.text,
            run.words,
            run.link_density,
            is_heading=run.element.tag in _HEADING_TAGS,
            is_prose=run.element.tag in _PROSE_TAGS,
            standing=likelihood,
            page_names_furniture=has_boilerplate,
        )
        for run, likelihood in zip(parser.runs, likelihoods, strict=True)
    ]


def _classify_runs(runs: list[_TextRun]) -> Iterator[ContentLikelihood]:
    """Classify each run. Without article markup, fall back to the densest container near the title."""
    candidates = {i: run for i, run in enumerate(runs) if not run.element.is_furniture}
    articles, (title_idx, title_scope) = _find_article_elements(
        candidates
    ), _find_title(candidates)
    eligible = {
        i: run
        for i, run in candidates.items()
        if i >= title_idx and (not title_scope or title_scope.holds(i))
    }
    densest = _find_densest_container(eligible)
    words_by_tag = Counter()
    for run in eligible.values():
        words_by_tag[run.element.tag] += run.words * (run.container is densest)
    dominant_tag = max(words_by_tag, key=words_by_tag.__getitem__, default=None)
    region = title_scope or densest
    for i, run in enumerate(runs):
        if i not in candidates:
            yield ContentLikelihood.FURNITURE
        elif run.element.content in articles:
            yield ContentLikelihood.IN_MARKED_ARTICLE
        elif articles:
            yield ContentLikelihood.BESIDE_MARKED_ARTICLE
        elif i < title_idx or not region.holds(i):
            yield ContentLikelihood.AWAY_FROM_MOST_TEXT
        elif run.container is densest and run.element.tag == dominant_tag:
            yield ContentLikelihood.LIKE_MOST_TEXT
        elif run.container is densest and run.element.tag not in _CONTAINER_TAGS:
            yield ContentLikelihood.AMONG_MOST_TEXT
        elif (
            region.holds(0) and region.holds(len(runs) - 1) and run.element.tag != "h1"
        ):
            yield ContentLikelihood.ON_UNDIVIDED_PAGE
        else:
            yield ContentLikelihood.NEAR_MOST_TEXT


def _propagate_boilerplate(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Propagate the boilerplate flag to descendants, exempting the article's wrappers and title."""
    titles = (run.element for run in runs if run.element.tag == "h1")
    title = next((element for element in titles if element.content), None)
    wrapper = (
        title.content if title else next((e for e in elements if e.rank == _MAIN), None)
    )
    while wrapper:
        wrapper.is_furniture, wrapper = False, wrapper.parent
    word_cumsum = list(
        accumulate((run.words * (1 - run.link_density) for run in runs), initial=0)
    )
    h1_cumsum = list(accumulate((run.element.tag == "h1" for run in runs), initial=0))

    def contains_main_content(element: _Element) -> bool:
        start = element.first
        end = min(element.after, len(runs))
        has_title = h1_cumsum[end] > h1_cumsum[start] and end - start > 2
        return has_title and word_cumsum[end] - word_cumsum[start] > word_cumsum[-1] / 2

    for element in elements[1:]:
        is_flagged = element.is_furniture and not contains_main_content(element)
        element.is_furniture = (
            is_flagged or element.parent.is_furniture
        ) and element is not title


def _find_article_elements(runs: dict[int, _TextRun]) -> set[_Element]:
    """Return the title's content element, plus all top-ranked ones if it is not among them."""
    marked = [run.element for run in runs.values() if run.element.content]
    max_rank = max((element.content.rank for element in marked), default=0)
    top_ranked = {
        element.content for element in marked if element.content.rank == max_rank
    }
    title_content = next(
        (element.content for element in marked if element.tag == "h1"), None
    )
    return (
        {title_content}
        if title_content in top_ranked
        else top_ranked | {title_content} - {None}
    )


def _find_densest_container(runs: dict[int, _TextRun]) -> _Element | None:
    """Return the container with the most non-link words, down-weighting more deeply nested text."""
    scores: Counter[_Element] = Counter()
    for run in runs.values():
        element = run.container
        for weight in (1, 0.4, 0.1):
            scores[element] += weight * run.words * (1 - run.link_density)
            if not (element := element.parent):
                break
    return max(scores, key=scores.__getitem__, default=None)


def _find_title(runs: dict[int, _TextRun]) -> tuple[int, _Element | None]:
    """Return the last leading title's run index and the smallest element enclosing it and its body.

    The body is the next paragraph, or two blocks that follow the title within its parent element.
    """
    title_idx, title = 0, None
    for i, run in runs.items():
        is_paragraph = (
            run.element.tag in _PROSE_TAGS or run.words >= _MIN_PARAGRAPH_WORDS
        )
        if run.element.tag == "h1" and run.link_density < 1:
            title_idx = title_idx if run.element is title else i
            title = run.element
        elif title and is_paragraph:
            if title.parent.holds(title_idx + 2):
                break
            while not title.holds(i):
                title = title.parent
            return title_idx, title
    return title_idx, title and title.parent
