"""Test main-text extraction on layouts not seen in training. All pages are synthetic."""

from random import Random

import pytest

from cohortwatch.llm.extraction import fit_extractor, with_main_text
from cohortwatch.llm.html_blocks import leaf_blocks
from tests.llm.corpora import (
    to_sorted_tuples,
    random_sentence,
    with_conflicting_columns,
)

LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
LAYOUTS = {
    "trained": "<body><nav>{links}</nav><div class=ad>{junk}</div><article>{story}</article><footer>{junk}</footer>",
    "semantic": """<html><body class="has-sidebar"><header><h1>Site</h1><nav>{links}</nav></header>
        <div role="dialog">{junk}<button>OK</button></div><main><article>{story}<aside>{junk}</aside>
        <section id="comments"><h3>Replies</h3><article><p>{junk}</p></article></section></article></main>
        <form><label>Mail</label><input></form><footer><p>{junk}</p></footer>""",
    "named": """<div id="topbar">{links}</div><div class="cookieNotice">{junk}</div><div class="wrap">
        <div class="entry-content">{story}<div class="ad-slot">{junk}</div></div>
        <div class="comment-list"><div><p>{junk}</p></div></div><div id="sidebar"><p>{junk}</p>{links}</div></div>
        <div id="footer">{junk}</div>""",
    "unnamed": "<body><div>{links}</div><div>{story}</div><div>{links}<p>© All rights reserved.</p></div>",
    "wrapped": """<body><header><h1>Site</h1></header><div class="content-sidebar-wrap">
        <article class="post comments-open">{story}</article><aside><p>{junk}</p></aside></div>""",
    "left open": """<body><div class="layout sidebar-right"><div id="content">{story}</div>
        <div id="sidebar"><p>{junk}</p></div>""",
    "in a form": """<body><form id="page"><div id="menu">{links}</div><div id="content">{story}</div>
        <div id="footer">{junk}</div></form>""",
}


def page(rng, layout, n_paragraphs):
    blocks = [
        random_sentence(rng, 5)[:-1],
        *(random_sentence(rng, rng.randint(15, 70)) for _ in range(n_paragraphs)),
    ]
    article_html = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    return LAYOUTS[layout].format(
        links=LINKS, junk=random_sentence(rng, 14), story=article_html
    ), "\n".join(blocks)


def make_pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )


@pytest.fixture(scope="module")
def labeller(spark):
    rng = Random(22)
    rows = [(n, page(rng, "trained", rng.randint(1, 9))[0], None) for n in range(60)]
    return fit_extractor(make_pages(spark, [*rows, (None, None, None)]))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_are_extracted_exactly(labeller, layout):
    rng = Random(23)
    html_pages, expected_texts = zip(
        *(page(rng, layout, rng.randint(2, 30)) for _ in range(50))
    )
    extracted_texts = labeller.main_texts([leaf_blocks(html) for html in html_pages])
    assert (
        sum(
            actual == expected
            for actual, expected in zip(extracted_texts, expected_texts)
        )
        >= 49
    )


def test_excludes_boilerplate_containing_a_heading_and_most_of_the_text(labeller):
    rng = Random(28)
    html, expected = page(rng, "trained", 2)
    comments = (
        f'<div id="comments"><h1>Replies</h1><p>{random_sentence(rng, 900)}</p></div>'
    )
    masthead = f'<body><div id="masthead"><h1>Site</h1>{LINKS}</div>'
    aside = f"<body><aside><h1>About</h1><p>{random_sentence(rng, 90)}</p></aside>"
    assert labeller.main_texts(
        list(map(leaf_blocks, [html + comments, masthead, aside]))
    ) == [expected, "", ""]


def test_preserves_rows_for_edge_case_and_very_long_pages(spark, labeller):
    short_page = page(Random(24), "trained", 1)
    long_page = page(Random(25), "trained", 20_000)
    rows = [(1, None, ""), (2, "", ""), (3, f"<nav>{LINKS}</nav>", "")]
    rows += [(None, *short_page), (4, *short_page), (4, *short_page), (5, *long_page)]
    stale_df = make_pages(
        spark, [(page_id, html, "stale") for page_id, html, _ in rows]
    )
    assert to_sorted_tuples(with_main_text(stale_df, labeller)) == to_sorted_tuples(
        make_pages(spark, rows)
    )


def test_fit_on_empty_input_returns_working_labeller(spark):
    labeller = fit_extractor(make_pages(spark, []))
    html, expected = page(Random(26), "semantic", 4)
    assert labeller.main_texts([leaf_blocks(html)]) == [expected]
    assert with_main_text(make_pages(spark, []), labeller).collect() == []


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a &amp;amp; &#233;&nbsp;\n <b>bo</b>ld<p>1 < 2 &lt;p&gt;",
            ["a &amp; é bold", "1 < 2 <p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<p title="a > b">one<br>two</i></div><span hidden>no</span>', ["one", "two"]),
        ('<div style="display: none"><p>no</div><svg/>yes<script>cut off', ["yes"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<p", ["deep"]),
    ],
    ids=["references", "unrendered", "broken", "hidden", "deep"],
)
def test_blocks_contain_decoded_visible_text(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts
