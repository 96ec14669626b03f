"""Tests for main-text extraction, per page and by host-level consensus. All pages are synthetic."""

import html
import re

import pytest

from rowgate.llm.html_page import Page
from rowgate.llm.main_text import extract_main_text, find_consensus_paths
from rowgate.llm.queries import page_main_text, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    get_sample_folder,
    with_clashing_columns,
)

ONE = generate_text(1, 40)
TWO = generate_text(2, 30)
NOISE = generate_text(3, 12)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(6))


def get_first_container_text(source):
    page = Page(source)
    return page.text(page.containers[0]) if page.containers else ""


def collect_main_text(spark, pages):
    rows = [(n, url, source) for n, (url, source) in enumerate(pages)]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "n int, url string, html string")
    )
    return [row.main for row in extract_main_text(pages_df).orderBy("n").collect()]


@pytest.mark.parametrize(
    "source",
    [
        BODY,
        f"<header><h1>Site</h1>{NOISE}</header><main>{BODY}</main><aside>{NOISE * 20}</aside>",
        f'<div id="top">{LINKS}</div><div class="x1">{BODY}</div><div class="x2">{NOISE}</div>',
        f'<div class="ad3f">{BODY}<p class="sitefooter">{NOISE * 9}</div>',
        f"<article><h1>Title</h1><div><div><div><div><p>{ONE}<p>{TWO}</article>{NOISE}",
        f"<header><h1>Site</h1></header><div><h2>Title</h2><div>{ONE}<hr>{TWO}</div></div>{NOISE}",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>{NOISE}</table>",
        f'<form><div class="cookieNotice">{NOISE}</div><div class="post">{BODY}</div></form>',
        f'<div class="page has-sidebar">{BODY}<div class="sidebar-left">{NOISE}</div></div>',
        f'<article>{BODY}<section id="comments"><article><p>{NOISE * 20}</article></section>',
        f"<article><header><h1>Title</h1>by me</header><div><p>{ONE}</div><div>{TWO}</div>",
        f'<div class="k"><h1>Title</h1><div class="j">{ONE}<br>{TWO}</div></div><div>{NOISE}</div>',
        f"<article><h1>Title</h1>{ONE}</article><div>{NOISE}</div><article>{TWO}</article>",
        f"<article>{BODY}<form>Mail <input><button>Go</button></form><p hidden>{NOISE}<ul>{LINKS}",
        f"<TITLE>a<b></TITLE><P title='>'><!-- <p>x -->{BODY}<script>s='</p><p>x'</script><a hre",
    ],
)
def test_extracts_article_from_various_layouts(source):
    assert get_first_container_text(source) == f"Title\n{ONE}\n{TWO}"


def test_handles_block_elements_entities_and_whitespace():
    source = "<p>a\n b<i>c</i> &amp;lt; &#x41;&eacute;&nbsp;1 < 2<ul><li>d<li><a href=/>e</a></ul>f"
    assert get_first_container_text(source) == "a bc &lt; Aé 1 < 2\nd\ne\nf"


@pytest.mark.parametrize("piece", ["<div>", "<b>", "</p>", "<a x='", "<", "<li><ul>"])
def test_parses_pathological_markup_in_linear_time(piece):
    assert get_first_container_text("word " + piece * 30_000).startswith("word")


def test_host_consensus_selects_article_over_longer_comments(spark):
    def build_page(item_id, article, comments):
        return f'<div class="a item-{item_id}"><p>{article}</div><div class="b"><p>{comments}</div>'

    typical_pages = [
        (f"https://Site.example:80/{n}", build_page(n, generate_text(n, 80), NOISE))
        for n in range(5)
    ]
    urls = ["http://site.example/x", "http://other.example/", None]
    outlier_pages = [(url, build_page(99, "Short note.", ONE)) for url in urls]
    other_templates = [
        (urls[0], f"<main>{TWO}</main>"),
        (urls[0], build_page(7, NOISE, BODY)),
    ]
    results = collect_main_text(spark, typical_pages + outlier_pages + other_templates)
    assert [main.text for main in results[:5]] == [
        generate_text(n, 80) for n in range(5)
    ]
    assert results[5:] == [
        ("Short note.", "body>div.a.item-#", True),
        (ONE, "body>div.b", False),
        (ONE, "body>div.b", False),
        (TWO, "body>main", False),
        (f"Title\n{ONE}\n{TWO}", "body>div.b", False),
    ]


def test_computes_consensus_per_host_template(spark):
    def build_pages(article, comments):
        body = f'<div class="a"><p>{article}</div><div class="b"><p>{comments}</div>'
        return [
            ("//site.example/", f'<div class="t{n}">{body}</div>') for n in range(50)
        ]

    typical_pages = build_pages(generate_text(4, 80), NOISE) * 3
    outlier_pages = build_pages("Short note.", ONE)
    expected = [("Short note.", f"body>div.t{n}>div.a", True) for n in range(50)]
    results = collect_main_text(spark, outlier_pages + typical_pages)
    assert results[:50] == expected and all(main.by_consensus for main in results)

    typical_df, outlier_df = (
        spark.createDataFrame(rows, ["url", "html"])
        for rows in (typical_pages, outlier_pages)
    )
    extracted_df = extract_main_text(outlier_df, find_consensus_paths(typical_df))
    assert sorted(row.main for row in extracted_df.collect()) == sorted(expected)


def test_handles_edge_case_pages_and_empty_input(spark):
    results = collect_main_text(
        spark, [("no url", text) for text in [*EDGE_CASE_TEXTS, "<nav>only this</nav>"]]
    )
    assert [main.text for main in results] == [
        " ".join((t or "").split()) for t in EDGE_CASE_TEXTS
    ] + [""]
    assert collect_main_text(spark, []) == []


def test_extracts_articles_from_sample_pages(spark):
    results_by_id = {
        row.page_id: row for row in page_main_text(spark, get_sample_folder()).collect()
    }
    for page in read_corpus(spark, get_sample_folder(), "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        assert results_by_id[page.page_id][:4] == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
