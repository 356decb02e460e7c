"""The pages in these tests are synthetic, and none of them appears in the labelled training data."""

import html
import re
from itertools import product

import pytest

from lotwatch.llm.html_blocks import parse_text_blocks
from lotwatch.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    load_labelled_blocks,
    strip_semantic_hints,
)
from lotwatch.llm.queries import page_texts
from lotwatch.sources.literals import create_literal_df
from tests.llm import corpus
from tests.llm.corpus import to_sorted_tuples, random_sentence

pytestmark = pytest.mark.usefixtures("side_by_side")

FIRST = random_sentence(1, 60)
SECOND = random_sentence(2, 35)
OTHER = random_sentence(3, 50)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "Local news", "Sport", "Contact")
)
LAYOUTS = {
    "semantic": (
        f"""<head><title>Site</title><script>if (a<b) "</p>"</script><body><header><h1>Site</h1></header><nav><ul>{MENU_HTML}
        </ul></nav><div id="cookieNotice">{OTHER}</div><main><article><header><h1>Rain &amp; cane</h1></header>
        <p>{FIRST}<aside>{OTHER}</aside><p>Yes.<div class="ad-slot">Buy now</div><p>{SECOND}<footer>Filed under rain
        </footer></article><section id="comments"><article><p>{OTHER}</article><form><p>Your name <input></form>
        </section></main><div>{OTHER}</div><footer>&copy; Site</footer>""",
        ["Rain & cane", FIRST, "Yes.", SECOND],
    ),
    "named divs": (
        f"""<body class="sidebar-left"><div class="wrap has-sidebar"><div class="menu"><ul>{MENU_HTML}</ul></div>
        <div class="post tag-cookies"><h2>Title</h2><p>{FIRST} <a href="x">a link</a>.</p><ul><li>one<li>two</ul></div>
        <div class="sidebar"><p>{OTHER}</p></div></div>""",
        ["Title", f"{FIRST} a link.", "one", "two"],
    ),
    "unmarked": (
        f"""<table><tr><td><ul>{MENU_HTML}</ul><td><h1>A plain title</h1><p>{FIRST}<p>Short one.<p>{SECOND}</table>
        <div><a href="a">Privacy</a> | <a href="b">Terms of use</a></div><div>Copyright 2020 Site</div>""",
        ["A plain title", FIRST, "Short one.", SECOND],
    ),
    "links inside the article": (
        f"<article><p>{FIRST}</p><ul>{MENU_HTML}</ul></article>",
        [FIRST],
    ),
    "page inside one form": (
        f'<form id="page"><nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{FIRST}</article></form>',
        ["Title", FIRST],
    ),
    "no content": (f"<nav><ul>{MENU_HTML}</ul></nav>", []),
    "a topic as id": (
        f'<article><h1>Title</h1><p>{FIRST}<section id="social-security"><p>{SECOND}</section></article>',
        ["Title", FIRST, SECOND],
    ),
    "a topic as a heading's id": (
        f'<article><p>{FIRST}<h2 id="market-share">Market share</h2><p>{SECOND}</article>',
        [FIRST, "Market share", SECOND],
    ),
    "an advert within a line": (
        f'<article><p>{FIRST} <span class="advertisement">Buy our boots now</span> {SECOND}</article>',
        [f"{FIRST} {SECOND}"],
    ),
    "a comment as a nested article": (
        f"<article><h1>Title</h1><p>{SECOND}</p><article><h3>Ana wrote</h3><p>{FIRST}</article></article>",
        ["Title", SECOND],
    ),
    "the site's name above a frame": (
        f"""<header><h1>Site</h1></header><div class="right-sidebar"><article><h2>Title</h2><p>{FIRST}</article>
        <aside>{OTHER}</aside></div><footer><div class="content">Made by us</div></footer>""",
        ["Title", FIRST],
    ),
    "the only top heading in the sidebar": (
        f"<div><h2>Title</h2><p>{FIRST}<p>{SECOND}</div><aside><h1>About</h1><p>Just us</aside>",
        ["Title", FIRST, SECOND],
    ),
    "text before the headline": (
        f"<article><p>{SECOND}<h1>Title</h1><p>{FIRST}</article>",
        [SECOND, "Title", FIRST],
    ),
    "a box for each paragraph": (
        f"<ul>{MENU_HTML}</ul><div>{FIRST}</div><div>{SECOND}</div><div>{OTHER}</div><div>Copyright 2020 Site</div>",
        [FIRST, SECOND, OTHER],
    ),
}
WRAPPER_TEMPLATES = (
    '<div class="content-sidebar-wrap"><article>{}</article>',
    '<div class="content-sidebar-wrap"><div>{}</div>',
    '<div class="container right-sidebar"><article>{}</article>',
    '<article class="post comments-open">{}</article>',
)
LAYOUTS |= {
    wrapper
    + title: (
        f"<nav>{MENU_HTML}</nav>{wrapper.format(f'{title}<p>{FIRST}<p>{SECOND}')}<aside>{OTHER}</aside>",
        texts,
    )
    for wrapper in WRAPPER_TEMPLATES
    for title, texts in (
        ("<h1>Title</h1>", ["Title", FIRST, SECOND]),
        ("", [FIRST, SECOND]),
    )
    if title or "article" in wrapper
}


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.fit(load_labelled_blocks(spark))


def run_extraction(spark, classifier, rows):
    pages_df = corpus.with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )
    return (
        extract_main_text(
            pages_df.selectExpr("*", "'old' AS text", "1 AS blocks"), classifier
        )
        .drop("n_blocks")
        .collect()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_unseen_layouts(spark, classifier, layout):
    page, expected_blocks = LAYOUTS[layout]
    assert run_extraction(spark, classifier, [(1, "u", page)])[0].text == "\n".join(
        expected_blocks
    )


def get_expected_article_text(page):
    parts = re.split("<p>", page.partition("<article>")[2].partition("</article>")[0])
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
                for part in parts
            ),
        )
    )


def test_extracts_pages_without_semantic_hints(spark, classifier, data_dir):
    pages = corpus.read_table_rows(data_dir, "pages", "page_id", "html")
    rows = [
        (page_id, get_expected_article_text(page), strip_semantic_hints(page))
        for page_id, page in pages
    ]
    assert not any(re.search("<(article|nav|footer)|class=", page) for *_, page in rows)
    assert sum(
        row.text == row.url for row in run_extraction(spark, classifier, rows)
    ) >= 0.95 * len(rows)
    assert classifier.nodes[0]["feature"] < 6


def test_job_extracts_article_text_from_every_page(spark, data_dir):
    pages = corpus.read_table_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (
            page_id,
            url,
            get_expected_article_text(page),
            len(get_expected_article_text(page)),
        )
        for page_id, url, page in pages
    ]
    assert to_sorted_tuples(
        page_texts(spark, data_dir).drop("n_blocks").collect()
    ) == to_sorted_tuples(expected)


def test_keeps_plain_text_content_regardless_of_adjacent_blocks(spark, classifier):
    plain_texts = [random_sentence(size, size) for size in (1, 3, 5, 9, 14, 80)]
    adjacent_blocks = [
        "",
        *plain_texts,
        *(f'<a href="x">{text}</a>' for text in plain_texts),
    ]
    cases = list(product(adjacent_blocks, ("p", "h2"), plain_texts, adjacent_blocks))
    rows = [
        (0, text, f"<nav>{before}</nav><main><{tag}>{text}</main><nav>{after}")
        for before, tag, text, after in cases
    ]
    assert all(row.text == row.url for row in run_extraction(spark, classifier, rows))


def test_inverted_training_labels_invert_predictions(spark):
    inverted_classifier = BlockClassifier.fit(
        load_labelled_blocks(spark).selectExpr(
            "* EXCEPT (is_content)", "NOT is_content AS is_content"
        )
    )
    assert (
        run_extraction(
            spark,
            inverted_classifier,
            [(1, "u", f"<nav>Home</nav><article>{FIRST}</article>")],
        )[0].text
        == "Home"
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a<b>b</b>\n\t c<br>d &lt;p&gt; &#x1F600;&nbsp;&amp;amp;",
            ["ab c d <p> 😀 &amp;"],
        ),
        (
            '<p title="a>b">one<!-- <p>no --></span></div><p hidden>no<p style="display: none">no<p>two',
            ["one", "two"],
        ),
        ("<p>one<script>never closed", ["one"]),
        (
            "<p>one<noscript><p>no</p></noscript> two<svg/><hr>3 < 4",
            ["one two", "3 < 4"],
        ),
        ("<![odd[ x ]]><?pi?><!>a<![if b]>b", ["ab"]),
        ("a&#" + "1" * 5_000 + ";b", ["a�b"]),
    ],
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block["text"] for block in parse_text_blocks(page)] == texts


def test_edge_case_rows(spark, classifier):
    deeply_nested_html = "<article>" + "<div>" * 20_000 + f"<p>{SECOND}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "just some text"),
        *[(3, "u", "<main>twice")] * 2,
        (4, "u", deeply_nested_html),
    ]
    expected_texts = [
        "",
        "",
        "just some text",
        "twice",
        "twice",
        "\n".join([SECOND] * 20_000),
    ]
    assert to_sorted_tuples(
        run_extraction(spark, classifier, rows)
    ) == to_sorted_tuples((*row[:2], text) for row, text in zip(rows, expected_texts))


def test_empty_table(spark, classifier):
    assert run_extraction(spark, classifier, []) == []
