"""Main-text extraction. The sites and their readers' comments are made up for the tests."""

import html
import re

import pytest

from hoptrail.llm import queries
from hoptrail.llm.page_tree import parse_page
from hoptrail.llm.site_style import StyleTreeConfig, extract_main_text
from hoptrail.llm.tables import SCHEMAS
from tests.llm.support import prose, read_stored_rows, with_conflicting_columns
from tests.support import collect_sorted_rows


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(2)


def extract_content_blocks(markup: str) -> list[str]:
    nodes, blocks = parse_page(markup, "host")
    boilerplate_nodes = {node.node for node in nodes if node.is_furniture}
    return [text for node, text, _ in blocks if node not in boilerplate_nodes]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t move<p>next<br>line", ["a bold move", "next line"]),
        ("<P TITLE='>'>&lt;p&gt; &amp;amp; &#233;&#x1F600;</P>", ["<p> &amp; é😀"]),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>x --><title>t</title>seen',
            ["seen"],
        ),
        (
            "<ul><li>one<li>two<ul><li>inner</ul></ul>after</div>1 < 2",
            ["one", "two", "inner", "after", "1 < 2"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("before<script>never closed", ["before"]),
        ("icon <svg><text>x</text></svg>and <svg>rest", ["icon and rest"]),
        (
            "<header>site</header><article><header><h1>Title</h1></header>x<footer>y</footer></article>",
            ["Title", "x"],
        ),
        (
            "<form class='has-sidebar'><main>kept</main><div id=comments><p>first!</div></form>",
            ["kept"],
        ),
        (
            "<div class='head shadow'>no advert</div><div class='top_ad'>advert</div>",
            ["no advert"],
        ),
        (
            "<p hidden>a</p><div style='display: none'>b</div><p title='well hidden gem'>c",
            ["c"],
        ),
    ],
)
def test_extracts_blocks_from_malformed_html(markup, blocks):
    assert extract_content_blocks(markup) == blocks


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_content_blocks("<div>" * 20_000 + "deep") == ["deep"]
    assert (
        len(extract_content_blocks("<p>x<svg>" * 50_000 + '<a href="' + "y" * 500_000))
        == 50_000
    )


def test_learns_template_per_host_without_markup_hints(spark):
    notice = "We use biscuits to improve this site"

    def render_page(page_id):
        boilerplate = (
            f"<div><p>{prose(-1, 30)}</p><h4>{prose(page_id + 500, 2)}</h4></div>"
        )
        article = f"<h2>{prose(page_id + 100, 4)}</h2><p>{prose(page_id)}</p>{boilerplate}<p>{notice}</p>"
        return (
            f"<div>Home Shop About</div>{article}<div>{notice}, visitor {page_id}</div>"
        )

    rows = [
        (page_id, f"https://big.example/{page_id}", render_page(page_id))
        for page_id in range(2, 22)
    ]
    rows.append((99, "https://small.example/", f"<div>{notice}</div>"))
    result_df = extract_main_text(
        create_pages_df(spark, rows), StyleTreeConfig(trust_markup=False)
    )

    expected_articles = [
        (page_id, f"{prose(page_id + 100, 4)}\n\n{prose(page_id)}\n\n{notice}")
        for page_id in range(2, 22)
    ]
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        *expected_articles,
        (99, notice),
    ]


def test_removes_links_and_comments_that_vary_across_pages(spark):
    def make_article_blocks(page_id):
        return [
            prose(page_id, 4),
            prose(page_id + 100, 12),
            prose(page_id + 200),
            prose(page_id + 300, 9),
            "one",
            "two",
        ]

    def render_page(page_id):
        title, lead, first, second, *items = make_article_blocks(page_id)
        links = "".join(
            f"<li><a href='/{n}'>{prose(page_id + n, 6)}</a>" for n in (400, 500)
        )
        comments = "".join(
            f"<div><b>user{n}</b><p>{prose(page_id + 600 + n, 40)}</div>"
            for n in range(page_id % 4)
        )
        return (
            f"<div class=a><h1>The Site</h1>{prose(page_id + 700, 5)}</div><div class=b><h1>{title}</h1><p>{lead}</p>"
            f"<div class=c><p>{first}</div><ul>{links}</ul><div class=c><p>{second}<p>{'<p>'.join(items)}</div>"
            f"<div class=d>{comments}</div></div>"
        )

    pages_df = create_pages_df(
        spark,
        [
            (page_id, "https://site.example/", render_page(page_id))
            for page_id in range(12)
        ],
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (n, "\n\n".join(make_article_blocks(n))) for n in range(12)
    ]


def test_extracts_text_node_adjacent_to_heading(spark):
    markup = f"<div class=a><div><h1>Title</h1>{prose(1)}</div></div><div class=b><div>{prose(2, 30)}</div></div>"
    assert collect_sorted_rows(
        extract_main_text(create_pages_df(spark, [(0, None, markup)])), "text"
    ) == [(f"Title\n\n{prose(1)}",)]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    duplicate_row = (
        3,
        "http://same.example/",
        "<nav>menu</nav><article><h1>Title</h1><p>Body 😀</article>",
    )
    rows = [
        (None, None, "<p>no url"),
        (1, "x", None),
        (2, "http://a/", "<nav>only a menu</nav>"),
        *[duplicate_row] * 20,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            create_pages_df(spark, rows),
            "TEXT",
            "n_chars",
            "layout",
            "row",
            "host",
            "a.b",
        )
    )
    expected = [
        (None, "no url", 6),
        (1, "", 0),
        (2, "", 0),
        *[(3, "Title\n\nBody 😀", 13)] * 20,
    ]
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars", "layout") == [
        (*row, "extra") for row in expected
    ]


def test_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    def extract_article_text(markup):
        blocks = re.split(
            "</?p>|</h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_stored_rows(sample_tables, "pages")
    ]
    assert collect_sorted_rows(
        queries.extract_page_texts(spark, sample_tables), "page_id", "text"
    ) == sorted(expected)
