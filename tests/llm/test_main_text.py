import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapeloom.llm.main_text import main_blocks, with_main_text
from tapeloom.llm.queries import html_extraction, read_text_table
from tests.llm.corpus import by_id, generate_text, with_conflicting_columns

# The pages and their text are synthetic test data.
RNG = random.Random(1)
ARTICLE_TEXTS = [
    "The headline",
    generate_text(RNG, 60),
    "Short.",
    generate_text(RNG, 90),
    generate_text(RNG, 40),
]
HEADLINE = f"<h1>{ARTICLE_TEXTS[0]}</h1>"
PARAGRAPHS = [f"<p>{text}</p>" for text in ARTICLE_TEXTS[1:]]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(RNG, 3)}</a>' for n in range(8))
    + "</ul>"
)
BOILERPLATE_HTML = "".join(f"<p>{generate_text(RNG, 120)}</p>" for _ in range(4))
NOTICE = generate_text(RNG, 15)
FRAGMENTS = [
    *'<>/"= x&',
    "<p>",
    "</p>",
    "<a href",
    "<li>",
    "<h1>",
    "<article>",
    "</div>",
    "<!--",
]

LAYOUTS = {
    "declared": f"<header>{NOTICE}</header><nav>{LINKS}</nav><main><article><header>{HEADLINE}"
    f"</header>{BODY}<footer>{NOTICE}</footer></article></main><aside>{BOILERPLATE_HTML}</aside>",
    "plain divs": f"<div>{LINKS}</div><div>{NOTICE}</div><div><div>{HEADLINE}{BODY}</div>"
    f"<div>{LINKS}{LINKS}</div></div><div>{NOTICE}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<td>{LINKS}<tr><td>{NOTICE}</table>",
    "long comments": f'<div>{HEADLINE}{BODY}</div><div id="readerComments">{BOILERPLATE_HTML}</div>',
    "unmarked comments": f"<div>{HEADLINE}{BODY}</div><div><h3>Replies</h3>{BOILERPLATE_HTML}</div>",
    "headline with a byline": f"<div><div>{HEADLINE}<i>by me</i></div><div>{BODY}</div></div>",
    "lead outside": f"<div>{HEADLINE}{PARAGRAPHS[0]}<div>{''.join(PARAGRAPHS[1:])}</div></div>",
    "headline outside": f"<div>{LINKS}</div><div>{HEADLINE}<div>{BODY}</div></div>",
    "split in two": f'<div>{LINKS}</div><div class="x">{HEADLINE}{"".join(PARAGRAPHS[:2])}</div>'
    f'<div>{LINKS}</div><div class="x">{"".join(PARAGRAPHS[2:])}</div>',
    "furniture inside": f'<div>{HEADLINE}{PARAGRAPHS[0]}<div class="ad-slot">{NOTICE}</div>{LINKS}'
    f'<p style="display: none">{NOTICE}</p>{"".join(PARAGRAPHS[1:])}<form>{NOTICE}</form></div>',
    "wrapped in a form": f'<form><div class="has-sidebar">{LINKS}<div>{HEADLINE}{BODY}</div></div>',
    "no end tags": f"{LINKS}<DIV>{HEADLINE}{BODY.replace('</p>', '').replace('<p>', '<P><b>')}",
    "scripts": f'<title>t</title><script>x = "<p>{NOTICE}</p>"</script><!-- {BOILERPLATE_HTML} -->'
    f'<div data-x="a > b">{HEADLINE}<style>p {{}}</style>{BODY}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_blocks(LAYOUTS[layout]) == ARTICLE_TEXTS


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>un<b>bro</b>ken<br>line\n\t &amp;&nbsp;&#x41;&lt;p&gt;",
            ["unbroken line & A<p>"],
        ),
        ('<p>see <a href="/x">this</a> too', ["see this too"]),
        (
            "<div>before<p>inside</p>after<hr>last</div>",
            ["before", "inside", "after", "last"],
        ),
        ("1 < 2", ["1 < 2"]),
        ("&#" + "0" * 5000 + "65;", ["A"]),
        ("<nav>only a menu</nav>", []),
    ],
    ids=range(6),
)
def test_extracts_block_text(page, blocks):
    assert main_blocks(page) == blocks


def test_handles_deeply_nested_and_long_pages():
    assert main_blocks("<div>" * 20_000 + "deep") == ["deep"]
    assert main_blocks("<p>some words" * 30_000) == ["some words"] * 30_000


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        block == block.strip() != "" for block in main_blocks("".join(fragments))
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(None, None), (1, ""), (2, "<p>a<p>b"), (2, "<p>a<p>b")]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string"), "text"
    )
    assert [row.text for row in with_main_text(pages).collect()] == [
        "",
        "",
        "a\nb",
        "a\nb",
    ]
    assert with_main_text(pages.limit(0)).collect() == []


def test_html_extraction_on_sample_data(spark, sample_dir):
    actual = by_id(html_extraction(spark, sample_dir), "page_id")
    for page in read_text_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))
