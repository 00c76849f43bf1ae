from __future__ import annotations

import html
import re
import time
from itertools import product

import numpy as np
import pytest

from marketloom.llm import queries
from marketloom.llm.decision_tree import DecisionTree
from marketloom.llm.html_blocks import Zone, extract_text_blocks
from marketloom.llm.html_extraction import (
    block_features,
    get_default_tree,
    extract_main_text,
    fit_block_tree,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    generate_text,
    read_table_rows,
)

TITLE = "A title"
FIRST = generate_text(1, 60)
SHORT = "Just so."
LAST = generate_text(2, 35)
NOISE = generate_text("noise", 70)
BODY_HTML = f"<p>{FIRST}<p>{SHORT}</p><p>{LAST}</p>"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
ARTICLE = "\n".join([TITLE, FIRST, SHORT, LAST])

# Synthetic layouts, none of which appear in the decision tree's training data.
LAYOUTS = {
    "semantic": f"""<head><title>{NOISE}</title><style>p{{}}</style></head><header><h1>Site</h1>{NOISE}</header>
        <nav>{MENU_HTML}</nav><div>{NOISE}</div><main><article><header><h1>{TITLE}</h1><p>By someone</header>
        <script>x = "</p><p>{NOISE}"</script><!-- {NOISE} --><div class="inline-ad">{NOISE}</div>{BODY_HTML}
        <form><label>{NOISE}</label></form><section id="comments"><article><p>{NOISE}</article></section></article>
        <aside>{NOISE}</aside></main><footer>{NOISE}""",
    "class names": f"""<body class="sidebar-left"><div class="page has-sidebar"><div class="cookieBanner">{NOISE}</div>
        <div id="header"><div class="content">{NOISE}</div></div><div class="post"><h2>{TITLE}</h2>{BODY_HTML}
        <p class="notice">{NOISE}<p hidden>{NOISE}</div><div class="comment-list"><p>{NOISE}</div><div>{NOISE}</div>""",
    "misleading wrapper": f"""{MENU_HTML}<div class="layout sidebar-right"><aside><article><h1>Teaser</h1>{NOISE}</article>
        </aside><article><header><h1>{TITLE}</h1></header>{BODY_HTML}<div class="ad">{NOISE}</div></article>
        <div class="comments"><article><h1>Reply</h1>{NOISE}</article></div></div>""",
    "wrapper and stray text": f"""Hello<div class="sidebar-right"><article><h1>{TITLE}</h1>{BODY_HTML}</article></div>""",
    "titled comment": f"""<h1>{TITLE}</h1>{BODY_HTML}<div id="comments"><article><h1>Reply</h1>{NOISE}</article></div>""",
    "state names": f"""<article class="post comments-open"><h2>{TITLE}</h2>{BODY_HTML}</article><p>{NOISE} {NOISE}""",
    "roles": f"""<div class="sidebar-layout"><div role="main"><h1>{TITLE}</h1>{BODY_HTML}<div role="dialog">{NOISE}</div>
        </div>{NOISE}</div>""",
    "teasers": f"<main><h1>{TITLE}</h1>{BODY_HTML}</main><article><h3><a href=/d>Read on</a></h3><p>{NOISE}</article>",
    "inner form": f"""<article><h1>{TITLE}</h1>{BODY_HTML}<p style="DISPLAY: none">{NOISE}</p><noframes>{NOISE}</noframes>
        <form><h3>Write to us</h3><div class="form-content">{NOISE}</div></form></article>""",
    "cut off in a tag": f'<article><h1>{TITLE}</h1>{BODY_HTML}<a href="/next',
    "inline adverts": f"""<article><h1>{TITLE}</h1><ins class="ad-slot">{NOISE}</ins><p>{FIRST}
        <span class="sponsored">Buy now</span><p><span class="comment">{SHORT}</span><p>{LAST}</article>""",
    "one big form": f"<form>{MENU_HTML}<main><h1>{TITLE}</h1>{BODY_HTML}</main><select><option>{NOISE}</select></form>",
    "no markers": f"""<table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{BODY_HTML}<tr><td><a href=/c>{generate_text(3, 30)}</a>
        <tr><td>&copy; Some site</table>""",
}


def create_pages_df(spark, rows):
    return create_documents_df(
        spark, rows, "n_kept", "row", id_name="page_id"
    ).selectExpr("*", "text AS html")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    blocks = extract_text_blocks(LAYOUTS[layout])
    predictions = get_default_tree().predict(block_features(blocks))
    assert (
        "\n".join(block.text for block, is_main in zip(blocks, predictions) if is_main)
        == ARTICLE
    )


def test_block_extraction_decodes_entities_collapses_whitespace_and_computes_link_density():
    first, second = extract_text_blocks(
        "<![if x]><p> a&amp;b\n\t&lt;c&gt;<br>d<b>e</b>&nbsp;&#233; </i><div>ab <a>c d</a>"
    )
    assert first.text == "a&b <c> de é"
    assert (
        extract_text_blocks(f"&#{'9' * 5000};&#xD800;")[0].text
        == "\N{REPLACEMENT CHARACTER}" * 2
    )
    assert (second.text, second.n_words, second.link_density) == ("ab c d", 3, 0.5)


@pytest.mark.parametrize("unit", ["<a ", "<!--", "<li></li>"])
def test_parses_malformed_html_in_linear_time(unit):
    # Deliberately malformed HTML that would take minutes to parse in quadratic time.
    start_time = time.process_time()
    blocks = extract_text_blocks(f"<p>{FIRST}<li><ul>" + "<b>" * 30_000 + unit * 30_000)
    assert [block.text for block in blocks] == [
        FIRST
    ] and time.process_time() - start_time < 20


def test_neighbour_features_affect_short_blocks_only_on_unmarked_pages():
    grid = np.array(
        list(
            product(
                [0], [1, 4, 30, 5000], [0, 1], [0, 1], [0, 2, 90], [0, 1], [0, 2, 90]
            )
        ),
        float,
    )
    predictions = {
        zone: get_default_tree().predict(np.insert(grid, 0, zone, axis=1))
        for zone in Zone
    }
    assert predictions[Zone.ARTICLE].all() and predictions[Zone.CONTENT].all()
    assert not predictions[Zone.FURNITURE].any() and not predictions[Zone.OUTSIDE].any()
    assert set(predictions[Zone.UNMARKED][(grid[:, 1] == 4) & (grid[:, 2] == 0)]) == {
        True,
        False,
    }


def test_decision_tree_learns_axis_aligned_region():
    features = np.random.default_rng(1).random((1200, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert (
        np.mean(
            DecisionTree.fit(features[:600], labels[:600]).predict(features[600:])
            == labels[600:]
        )
        > 0.98
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<", ""),
        (MENU_HTML, ""),
        ("<div>" * 5000 + long_text, long_text),
        (LAYOUTS["semantic"], ARTICLE),
    ]
    rows = [(page_id, markup) for page_id in (1, 1, None) for markup, _ in cases]
    assert to_multiset(
        extract_main_text(create_pages_df(spark, rows)).select("html", "text")
    ) == to_multiset(cases * 3)
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_custom_tree_learns_from_labelled_pages(spark):
    rows = [
        (
            f"<article>{generate_text(n, 40)}</article><aside>note {n}</aside>",
            f"note {n}",
        )
        for n in range(6)
    ]
    tree = fit_block_tree(
        spark.createDataFrame([*rows[1:], (None, None)], "html string, text string")
    )
    assert (
        extract_main_text(create_pages_df(spark, [(0, rows[0][0])]), tree).first().text
        == "note 0"
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_main_texts(spark, sample_dir)) == to_multiset(
        expected
    )
