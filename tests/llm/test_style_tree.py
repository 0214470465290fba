"""Tests for main-text extraction with site style trees. All pages and hosts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from html import unescape
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hashmark.llm import jobs
from hashmark.llm.html_blocks import parse_page
from hashmark.llm.style_tree import (
    extract_main_text,
    extract_page_structures,
    build_site_style_tree,
)
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "The council met on Tuesday and agreed to mend the bridge before winter."


def collect_main_text(spark, rows: list[tuple]) -> list[tuple]:
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "layout", "nodes", "kept"], F.lit("extra"))
    )
    return [(row.page_id, row.text) for row in extract_main_text(pages_df).collect()]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n  d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<P title='x > y'>&amp;lt; &#233;&nbsp;&copy;</P>", ["&lt; é ©"]),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- <p>x --> 1 < 2',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 5000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=["blocks", "references", "unseen", "unclosed", "hostile"],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [text for _, text in parse_page(html).blocks] == blocks


def test_entropy_detects_site_templates_without_semantic_markup(spark):
    rng, rows, expected = Random(7), [], {}
    for page_id in range(24):
        paragraphs, teaser = [
            generate_text(rng, 30),
            generate_text(rng, 20),
        ], generate_text(rng, 3)
        body = (
            "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
            + "<div>Print this page</div>"
        )
        boilerplate = (
            f"<div>{'About us and our long history. ' * 20}</div><div>{teaser}</div>"
        )
        # The same DOM position holds the article on one host and boilerplate on the other.
        first, second, host = (
            (body, boilerplate, "a") if page_id % 2 else (boilerplate, body, "b")
        )
        html = f"<div><div>{first}</div><div>{second}</div></div><div>Visitor {page_id} of 2020</div>"
        rows.append((page_id, f"https://{host}.example/{page_id}", html))
        expected[page_id] = "\n".join(paragraphs)
    assert dict(collect_main_text(spark, rows)) == expected


def test_falls_back_to_markup_when_entropy_is_uninformative(spark):
    html = """<header>Site</header><nav>Home</nav><div class="has-sidebar"><article><header><h1>Title</h1></header>
        <p class="lead">First</p><div class="ad-slot">Buy</div><p>Last <span hidden><span>un</span>seen</span></p>
        <section id="readerComments"><p>A very long comment by a reader</p></section></article><div>Stray</div></div>
        <form>Search</form><aside>More</aside><footer>Legal</footer>"""
    rows = [
        (1, "http://one.example", html),
        *[(2, "http://copies.example/x", html)] * 5,
    ]
    rows += [
        (None, None, "plain text"),
        (4, "", None),
        (5, "::", ""),
        (6, None, "<nav>only a menu</nav>"),
    ]
    article = "Title\nFirst\nLast"
    expected = [
        (1, article),
        *[(2, article)] * 5,
        (None, "plain text"),
        (4, ""),
        (5, ""),
        (6, ""),
    ]
    assert Counter(collect_main_text(spark, rows)) == Counter(expected)


def test_markup_heuristics_preserve_article_on_single_page_sites(spark):
    body = f"<p>{ARTICLE_TEXT}</p>"
    links = '<a href="/">Home</a> | <a href="/about">About</a>'
    menu = f"<nav>{links}</nav>"
    footer = "<div>Copyright 2020</div>"
    comments = "<p>I disagree with this.</p>" * 300
    cases = {
        f'{menu}<article class="post comments-open">{body}</article>{footer}': ARTICLE_TEXT,
        f'<div class="content-sidebar-wrap"><article>{body}</article><aside>More</aside></div>{footer}': ARTICLE_TEXT,
        f'<form id="aspnetForm">{menu}<div><h1>Title</h1>{body}</div><footer>Legal</footer></form>': f"Title\n{ARTICLE_TEXT}",
        '<p>See the <a class="related-link">earlier report</a> for details.</p>': "See the earlier report for details.",
        f'<article><h2 id="market-share">Market share</h2>{body}</article>': f"Market share\n{ARTICLE_TEXT}",
        f"<main><header><h1>Title</h1></header>{body}</main>": f"Title\n{ARTICLE_TEXT}",
        f"<div>{links}</div><div>{ARTICLE_TEXT}</div>{footer}": ARTICLE_TEXT,
        f"<div>Home | About</div><div><h1>Title</h1></div><div>{body}</div>{footer}": f"Title\n{ARTICLE_TEXT}",
        f"<div><ul>{f'<li>{links}' * 40}</ul></div><div>{body}</div><div><p>Short.</p></div>": f"{ARTICLE_TEXT}\nShort.",
        f'<article>{body}<section id="market-share"><p>It fell.</p></section></article>': f"{ARTICLE_TEXT}\nIt fell.",
        f'<article>{body}<div class="fb-share">{links}</div><span class="ad">Buy</span></article>': ARTICLE_TEXT,
        f'<article>{body}</article><div id="comments"><article>{comments}</article></div>': ARTICLE_TEXT,
        f'<article><h1>Title</h1><div class="post-body comments-open">{body}</div></article>': f"Title\n{ARTICLE_TEXT}",
        f'<div style="display: none"><label>Never closed<article>{body}</article></div>{footer}': ARTICLE_TEXT,
        f"<nav>{links}<main>{body}</main>": ARTICLE_TEXT,
        "<p>Press <button>OK</button>to <span hidden>not </span>go on.</p>": "Press to go on.",
    }
    rows = [
        (page_id, f"https://host{page_id}.example", html)
        for page_id, html in enumerate(cases)
    ]
    assert dict(collect_main_text(spark, rows)) == dict(enumerate(cases.values()))


def test_entropy_classifies_nodes_with_ambiguous_class_names(spark):
    rng, rows, expected = Random(28), [], {}
    for page_id in range(16):
        body = generate_text(rng, 60)
        note = generate_text(rng, 9) if page_id % 2 else "Tell your friends about us"
        html = f'<article><p>{body}</p><div class="social-history"><p>{note}</p></div></article>'
        rows.append((page_id, f"https://host{page_id % 2}.example/{page_id}", html))
        expected[page_id] = f"{body}\n{note}" if page_id % 2 else body
    assert dict(collect_main_text(spark, rows)) == expected


def test_node_importances_match_reference(spark):
    rng = Random(29)
    rows = []
    styles = defaultdict(list)
    texts = defaultdict(list)

    def generate_element(path: tuple) -> str:
        children = rng.sample("abc", rng.randint(0, 2)) if len(path) < 3 else []
        styles[path].append(tuple(children))
        texts[path].append(
            text := rng.choice(["Welcome", "See you soon", generate_text(rng, 5)])
        )
        return text + "".join(
            f'<div class="{name}">{generate_element((*path, name))}</div>'
            for name in children
        )

    for page_id in range(60):
        rows.append(
            (
                page_id,
                f"https://{(host := 'xyz'[min(page_id, 2)])}.example",
                generate_element((host,)),
            )
        )
    expected = []
    for path, node_styles in styles.items():
        n_pages, n_chars = len(node_styles), sum(map(len, texts[path]))
        presentation = -sum(
            n / n_pages * math.log(n / n_pages, n_pages + 1)
            for n in Counter(node_styles).values()
        )
        text_entropy = sum(
            len(text) / n_chars * math.log(texts[path].count(text), n_pages + 1)
            for text in texts[path]
        )
        expected.append(
            (len(set(node_styles)), presentation, 1 - text_entropy, n_chars / n_pages)
        )
    tree_df = build_site_style_tree(
        extract_page_structures(spark.createDataFrame(rows, PAGES_SCHEMA))
    )
    actual = tree_df.select("styles", "presentation", "content", "chars").collect()
    actual, expected = (
        sorted([round(value, 9) for value in node] for node in nodes)
        for nodes in (actual, expected)
    )
    assert actual == expected


def test_handles_ties_and_very_long_or_deeply_nested_pages(spark):
    paragraphs = [generate_text(Random(seed), 20) for seed in range(20_000)]
    nested_html = (
        "<div>" * 3000
        + f"<nav>{'<div>' * 500}Home{'</div>' * 500}</nav><p>{ARTICLE_TEXT}"
    )
    pages = [
        "<div>First</div><div>Other</div>",
        "<nav>Home</nav><article><p>" + "<p>".join(paragraphs),
        nested_html,
    ]
    rows = [
        (page_id, f"https://host{page_id}.example", html)
        for page_id, html in enumerate(pages)
    ]
    assert dict(collect_main_text(spark, rows)) == {
        0: "First",
        1: "\n".join(paragraphs),
        2: ARTICLE_TEXT,
    }


def test_extracts_sample_articles_with_or_without_semantic_markup(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.sub("</?b>", "", html.split("<article>")[1].split("</article>")[0]),
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    def strip_semantic_markup(html: str) -> str:
        return re.sub(
            r"<(/?)(?:article|nav|footer)>",
            r"<\1div>",
            re.sub(' class="[^"]*"', "", html),
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = {page["page_id"]: extract_article(page["html"]) for page in pages}
    assert (
        dict(
            jobs.style_tree_extraction(spark, sample_dir)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )
    stripped_pages = [
        (page["page_id"], page["url"], strip_semantic_markup(page["html"]))
        for page in pages
    ]
    assert dict(collect_main_text(spark, stripped_pages)) == expected


def test_empty_table(spark):
    assert collect_main_text(spark, []) == []
