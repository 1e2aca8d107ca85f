"""Tests for main text extraction on synthetic sites with known article text and on the sample pages."""

import html
import re

import pytest

from deedbook.llm import extraction, queries
from deedbook.llm.extraction.content import main_text
from deedbook.llm.extraction.matching import align_trees
from deedbook.llm.extraction.pages import Page
from deedbook.llm.tables import PAGES
from deedbook.operators import sizing
from tests.llm.corpus import (
    LONG_TEXT,
    measure_max_task_shuffle_rows,
    generate_paragraph,
)
from tests.support import create_dataframe, read_parquet, collect_rows

# These sites have no semantic tags or class names, so boilerplate can only be detected by comparing pages.
LEGAL_TEXT = generate_paragraph("legal", 300)
SITE_TEMPLATES = {
    "divs": """<div><a href=/>Home</a> <a href=/a>{other}</a></div><div><p>{legal}</p></div>
        <div><div><h1>{title}</h1>{body}<p>Read us every day!</p></div><div><p>{other}</p></div></div>
        <div>Made up</div>""",
    "tables": """<table><tr><td>Welcome to our site<tr><td><a href=/>Home</a><br><a href=/b>{other}</a>
        <td><h1>{title}</h1>{body}<tr><td>{legal}</table>""",
    "classes": """<div class=k>{legal}</div><div class=m><h1>{title}</h1>
        <div class=n>{body}<div class=o>Print this</div>
        </div><div class=p><div class=q><p>{other}</p></div><div class=q><p>{other} too</p></div></div></div>""",
}


def make_page(site, page_number):
    """Return the URL, HTML and expected article text of a synthetic page."""
    blocks = [
        generate_paragraph(f"{page_number}/{i}", 30) for i in range(2 + page_number % 4)
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    if page_number % 3 == 0:
        blocks += [quote := generate_paragraph(f"quote {page_number}", 8)]
        body += f"<blockquote>{quote}</blockquote>"
    parts = {
        "title": blocks[0],
        "body": body,
        "other": generate_paragraph(f"other {page_number}", 6),
        "legal": LEGAL_TEXT,
    }
    return (
        f"https://{site}.example.org/{page_number}",
        SITE_TEMPLATES[site].format(**parts),
        "\n".join(blocks),
    )


def run_extraction(spark, pages):
    rows = [
        {"page_id": i, "url": url, "html": markup}
        for i, (url, markup, *_) in enumerate(pages)
    ]
    pages_df = create_dataframe(spark, PAGES.schema, rows)
    result = extraction.extract_main_text(
        pages_df, extraction.induce_wrappers(pages_df)
    )
    return [text for _, text in sorted(collect_rows(result.select("page_id", "text")))]


def test_extracts_article_element_text_from_sample_pages(spark, data_dir):
    expected = []
    for row in read_parquet(PAGES.path(data_dir)):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))

    assert sorted(collect_rows(queries.main_text(spark, data_dir))) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, -1])
def test_learns_template_from_pages_on_same_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    pages = [
        make_page(site, page_number)
        for site in SITE_TEMPLATES
        for page_number in range(9)
    ]

    assert run_extraction(spark, pages) == [text for *_, text in pages]
    assert all(
        LEGAL_TEXT in main_text(make_page(site, 4)[1], None) for site in SITE_TEMPLATES
    )


def test_extracts_full_article_split_across_containers(spark):
    layouts = [
        "<div class=intro><h1>{0}</h1><p>{1}</div><div class=body><p>{2}<p>{3}</div>",
        "<main><div class=intro><h1>{0}</h1><p>{1}</div><div><p>{2}</div><div><p>{3}</div></main><div>{other}</div>",
        "<div><div class=intro><h1>{0}</h1><p>{1}</div><div class=body><p>{2}</div></div><section><p>{3}</section>",
        "<div><div class=intro><h1>{0}</h1><p>{1}<p>{2}</div><p>{3}</div>",
        "<div><div class=intro><h1>{0}</h1><p>{1}<p>{2}</div>{3}</div>",
    ]
    boilerplate = """<div class=k>{legal}</div><aside><p>{other}</aside><div class=l><p><a href=/>{other}</a></div>
        <div class=m><div class=n><p>{other}</div><div class=n><p>{other} too</div></div>"""
    pages = []
    for host, layout in enumerate(layouts):
        for page_number in range(9):
            blocks = [
                generate_paragraph(f"{page_number}/{i}", n_words)
                for i, n_words in enumerate((5, 80, 45, 45))
            ]
            markup = (layout + boilerplate).format(
                *blocks,
                other=generate_paragraph(f"other {page_number}", 20),
                legal=LEGAL_TEXT,
            )
            pages.append(
                (
                    f"https://site{host}.example.org/{page_number}",
                    markup,
                    "\n".join(blocks),
                )
            )

    assert run_extraction(spark, pages) == [text for *_, text in pages]


def test_duplicate_pages_and_frequent_lines_are_not_treated_as_boilerplate(spark):
    def make_article_page(host, *blocks):
        body = "".join(f"<p>{block}" for block in blocks[1:])
        return (
            f"http://{host}/",
            f"<article><h1>{blocks[0]}</h1>{body}</article><p>Imprint",
            "\n".join(blocks),
        )

    pages = [*[make_page("divs", 0)] * 30, *(make_page("divs", n) for n in range(1, 5))]
    pages += [
        make_article_page("near", "Title", generate_paragraph(0, 50), f"Edition {n}")
        for n in range(6)
    ]
    pages += [
        make_article_page(
            "lines",
            f"Title {n}",
            "A common line" if n % 2 else str(n),
            generate_paragraph(n, 50),
        )
        for n in range(12)
    ]
    pages += [
        (None, "<p>No address", "No address"),
        ("http://near/", None, ""),
        ("?", "", ""),
    ]

    assert run_extraction(spark, pages) == [text for *_, text in pages]


def test_hot_host_does_not_cause_shuffle_skew(spark):
    pages_df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "concat('https://', IF(id % 3 = 0, 'hot', string(id % 500)), '/', id) AS url",
        "concat('<p>', md5(string(id))) AS html",
    )

    def run():
        assert (
            len(
                set(
                    collect_rows(
                        extraction.extract_main_text(
                            pages_df, extraction.induce_wrappers(pages_df)
                        )
                    )
                )
            )
            == 9000
        )

    assert measure_max_task_shuffle_rows(spark, run) < 9000 / 6


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;&#x1F600; &lt;i&gt;\n\t c</p>", "a &amp; b 😀 <i> c"),
        ("<P>un<B>bro</B>ken<p>next<br>line", "unbroken\nnext\nline"),
        (
            "<script>x = '</p>'</script><!-- <p>no --><style>p{}</style><p title='a > b'>1 < 2",
            "1 < 2",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><p>last words",
            "one\ntwo\na\nb\nlast words",
        ),
        (
            "<header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>body</main>",
            "Title\nbody",
        ),
        (
            "<article><p>body <span class=ad>buy <span>it</span></span>text<aside>more</aside></article>",
            "body text",
        ),
        (
            "<article><p>body</article><section id=comments><article><p>a much longer opinion</section>",
            "body",
        ),
        (
            "<p>body<div class='cookieNotice'>ok?</div><form><p>name</form><p hidden>x<button>go</button>",
            "body",
        ),
        (
            "<form><div class='sidebar-layout'><h1>Title</h1><p>body</div></form>",
            "Title\nbody",
        ),
        ("<div class='post has-comments'><p>body</div>", "body"),
        (
            "<div><h1>Title</h1><p>the body</div><div>"
            + "<div class=x><p>an opinion</div>" * 4,
            "Title\nthe body",
        ),
        ("<p>cut <a href='never closed", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>again" * 20_000, "\n".join(["again"] * 20_000)),
        (LONG_TEXT, LONG_TEXT),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_without_site_template(markup, text):
    assert main_text(markup, None) == text


def test_tree_alignment_skips_inserted_nodes_and_preserves_order():
    exemplar = Page("<div><ul><li></ul></div><div><h1></h1><p></div><footer>")
    page = Page(
        "<div><ul><li></ul></div><div><p></div><div><h1></h1><pre></pre><p></div><footer>"
    )

    assert align_trees(page.shape(), exemplar.shape()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        6: 4,
        7: 5,
        9: 6,
        10: 7,
    }
