"""Tests for main-text extraction. All pages are synthetic."""

import re
from html import unescape

import pytest

from bookgauge.llm.html_outline import Outline
from bookgauge.llm.queries import template_free_text
from bookgauge.llm.site_templates import (
    extract_main_text,
    learn_templates,
    extract_page_text,
)
from bookgauge.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, add_conflicting_columns
from tests.rows import table

PAGES_SCHEMA = "page_id bigint, url string, html string"

CASES = {
    "references and white space": (
        "<p> a&nbsp;&amp;\n <b>b</b>c &lt;p&gt; &#233;",
        "a & bc <p> é",
    ),
    "missing and stray end tags": (
        "<P><b>a<br>b<p>c</i></div><ul><li>d<li>e",
        "a\nb\nc\nd\ne",
    ),
    "code and comments": (
        '<title>t</title><script>a="</p>"</script><!-- <p>c --><style>p{}</style><p title="a>b">x',
        "x",
    ),
    "an unfinished script": ("<p>1 < 2<script>never closed <p>no", "1 < 2"),
    "furniture": (
        "<header><h1>Site</h1></header><div id='cookie-notice'>c</div><main><article><header>"
        "<h1>Title</h1><p>by someone</header><p>One<span class=ad>buy</span>.<aside>more</aside>"
        "<p hidden>h<p>Two.<form>f</form><section class='comments'><article><p>first!</article>"
        "</section></article></main><div role=complementary>s</div><footer>f</footer>",
        "Title\nOne.\nTwo.",
    ),
    "wrappers": (
        "<body class=sidebar><form><nav><a>menu</a><article class='post tag-social'><h1>T</h1><p>x",
        "T\nx",
    ),
    "a paragraph that is a link": (
        "<article><p>Some text.<p><a>source</a>",
        "Some text.\nsource",
    ),
    "nameless boxes": (
        "<div><a>Home</a> <a>News</a></div><div><h1>T</h1><div>A long paragraph.</div>"
        "<div>Another.</div></div><div>Buy now</div>",
        "T\nA long paragraph.\nAnother.",
    ),
    "deep nesting": ("<div>" * 50_000 + "deep" + "<a " * 50_000, "deep"),
    "a heading named like furniture": (
        "<h2 id=related-work>Related work</h2>",
        "Related work",
    ),
    "an endless reference": ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    "nothing but furniture": ("<nav>menu</nav>", ""),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_single_page_text_from_markup(case):
    html, expected = CASES[case]
    assert extract_page_text(Outline(html)) == expected


def test_boilerplate_is_removed_only_on_the_host_where_it_repeats(at_scale):
    banner = "<div><b>Our</b> little shop</div>"
    notice = "<p>Tell a friend.</p>"
    repeated_line = "As ever."
    rows, expected = [], []
    for i in range(30):
        lines = [prose(i, 20), *[repeated_line] * (i % 2)]
        body = "".join(f"<p>{line}</p>" for line in lines)
        rows.append(
            (
                i,
                f"https://Shop.test:{i}/{i}",
                f"<article>{banner}{body}{notice}</article>",
            )
        )
        expected.append((i, "\n".join(lines)))
    rows.append((30, "http://other.test", f"<article>{banner}{notice}</article>"))
    expected.append((30, "Our little shop\nTell a friend."))
    for i in range(31, 40):
        rows.append(
            (i, "http://copies.test/", f"<nav>{i}</nav><div><p>The one article.</div>")
        )
        expected.append((i, "The one article."))

    pages = table(at_scale, PAGES_SCHEMA, rows).repartition(3)
    assert_same_rows(
        extract_main_text(pages, learn_templates(pages)).drop("url"), expected
    )


def test_templates_are_removed_per_site_section(at_scale):
    rows, expected = [], []
    for i, section in enumerate(["en", "de", "fr"] * 10):
        template = f"<div>The {section} desk</div><p>Write to us in {section}.</p><div>Daily</div>"
        html = f"<article>{template}<p>{prose(i, 20)}</article>"
        rows.append((i, f"https://news.test:8080/{section}/{i}?from=/feed", html))
        expected.append((i, prose(i, 20)))
    rows.append(
        (30, "https://news.test/de/30", "<article><div>The en desk</div><p>Quoted.")
    )
    expected.append((30, "The en desk\nQuoted."))
    for i in range(31, 37):
        html = f"<article><div>Daily</div><div>Who we are</div><p>Version {i}"
        rows.append((i, f"https://news.test/about#{i}", html))
        expected.append((i, f"Who we are\nVersion {i}"))

    pages = table(at_scale, PAGES_SCHEMA, rows).repartition(3)
    assert_same_rows(
        extract_main_text(pages, learn_templates(pages)).drop("url"), expected
    )


def test_returns_text_for_every_edge_case_page(spark):
    long_text = prose("long", 200_000)
    rows = [
        (1, None, "<p>a"),
        (None, "", None),
        (2, "no url", ""),
        (3, "//x.test", f"<p>{long_text}"),
    ]
    pages = add_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows * 2), "host template text row article"
    )
    extracted_df = extract_main_text(pages, learn_templates(pages))
    expected = [
        (1, "a", "clash"),
        (None, "", "clash"),
        (2, "", "clash"),
        (3, long_text, "clash"),
    ]
    assert_same_rows(extracted_df.select("page_id", "text", "host"), expected * 2)


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, PAGES_SCHEMA, [])
    assert extract_main_text(pages, learn_templates(pages)).collect() == []


def test_query_returns_article_text_blocks(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(template_free_text(spark, sample_dir), expected)
