"""Tests that the decision tree keeps article text and drops boilerplate, even on unseen layouts.

All pages are synthetic.
"""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, create_df, to_sorted_rows
from tests.llm.corpus import get_executed_plan, generate_text
from tripleloom.llm import queries
from tripleloom.llm.extraction import extract_main_text, train_block_tree
from tripleloom.llm.html_blocks import extract_text_blocks
from tripleloom.llm.html_examples import generate_example_pages

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 25)
ARTICLE_HTML = (
    f"<h1>Big news</h1><p>{FIRST}<p>Yes.</p><p>{SECOND} <a href=/x>source</a>.</p>"
)
ARTICLE_TEXT = f"Big news {FIRST} Yes. {SECOND} source."
MENU_HTML = "<a href=/>Home</a> | <a href=/a>About us</a> | <a href=/c>Contact</a>"
COMMENTS_HTML = (
    f"<h3>Replies</h3><div><b>Reader</b><p>{NOISE}</p></div><div><p>{NOISE}</p></div>"
)
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{NOISE}</footer>",
    f"<article>{ARTICLE_HTML}<aside>{NOISE}</aside><section class=userComments>{COMMENTS_HTML}</section></article>",
    f"<main><article>{ARTICLE_HTML}<article>{NOISE}</article></article><article>{NOISE}</article></main>",
    f"<div id=cookie-bar><p>{NOISE}</div><div class='entry has-sidebar'>{ARTICLE_HTML}</div>"
    f"<div id=comments>{COMMENTS_HTML * 5}</div><form><label>Your address</label><button>Go</button></form>",
    f"<div class=c1>{MENU_HTML}</div><div class=c2>{ARTICLE_HTML}</div><div class=c3>{COMMENTS_HTML}</div>"
    "<div>© Us</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><a href=/b>Buy this</a><tr><td>All rights kept</table>",
    f"<form><div class=sidebar-layout><nav>{MENU_HTML}<article>{ARTICLE_HTML}</article></div></form>",
    f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}"
    f"<div hidden>{NOISE}</div></article>",
    f"<div class=menu>{MENU_HTML}</div><div class='text sidebar-left'>{ARTICLE_HTML}</div><footer>Us</footer>",
    f"<div><div class=post-header>{ARTICLE_HTML.replace('</h1>', '</h1></div>')}</div><div>{MENU_HTML}</div>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_TEXT.replace('Yes.', '<br><br>Yes.<br>')}</div><div>Made by us</div>",
    f"<title>T</title><style>p{{}}</style><script>a='<p>b</p>'</script><!-- <p>c -->{ARTICLE_HTML}",
]
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "<nav><a href=/>Home</a></nav>": "",
    "<article><p>a&amp;lt;b &copy;&#33;&#x1F642; c<b>d</b>e<br>f\n\t g&nbsp;h &am": (
        "a&lt;b ©!🙂 cde f g h &am"
    ),
    "</div></p><article><![odd]><p>1 < 2</i></article></article>": "1 < 2",
    f"<article>&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
    "<article>cut off" + "<a " * 50_000: "cut off",
    "<article>cut off<!-- <p>never shown": "cut off",
    "<article>" + "<div>" * 20_000 + "deep": "deep",
    "<article>" + f"<p>{FIRST}" * 3000: " ".join([FIRST] * 3000),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def test_handles_unseen_layouts_and_edge_case_pages(spark, tree):
    cases = [
        *((page, ARTICLE_TEXT) for page in LAYOUTS),
        *EDGE_CASE_PAGES.items(),
        (LAYOUTS[0], ARTICLE_TEXT),
    ]
    rows = [(i, page, "old", "mine") for i, (page, _) in enumerate(cases)]
    pages = create_df(
        spark, rows, "page_id int, html string, text string, blocks string"
    )
    extracted_df = extract_main_text(pages, tree).select("page_id", "blocks", "text")
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert_same_rows(
        extracted_df, [(i, "mine", text) for i, (_, text) in enumerate(cases)]
    )
    assert to_sorted_rows(extract_main_text(pages.limit(0), tree)) == []


def test_held_out_precision_and_recall(spark, tree):
    pages = extract_main_text(
        generate_example_pages(spark, pages=300, seed=1), tree
    ).collect()
    true_positives = sum(page.text.count("story") for page in pages)
    assert true_positives / sum(len(page.text.split()) for page in pages) > 0.98
    assert (
        true_positives
        / sum(len(block.split()) for page in pages for block in page.main_blocks)
        > 0.98
    )


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in to_sorted_rows(
        pq.read_table(f"{medium_dir}/pages.parquet")
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium_dir), expected)


_HTML_FRAGMENTS = """< > </ <! <![ ]> <? <!-- & &# &#x ; = " 99999999
    a p h1 li td nav main article script svg""".split()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*_HTML_FRAGMENTS, " "])).map("".join))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(page):
    for block in extract_text_blocks(page):
        assert block.text == " ".join(block.text.split()) != ""
        assert 0 <= block.link_density <= 1
