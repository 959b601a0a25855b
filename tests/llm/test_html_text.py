import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.llm.html_text import extract_text, render_visible_text
from ledgerlift.llm.queries import page_texts, read_table
from tests.comparison import assert_same_rows, rows_of

LAYOUT_CASES = {
    "<h1>Title</h1><p>One \n <b>bo</b>ld<br>two</p><div>a</div><div>b</div>": (
        "Title\n\nOne bold\ntwo\n\na\nb"
    ),
    "<p>a &amp; b&nbsp;&nbsp;&#x17e; &copy 1 < 2": "a & b  ž © 1 < 2",
    "<pre>\n  keep   this\n\n    shape</pre>after": "  keep   this\n\n    shape\n\nafter",
    "a<span style='display:block'>b</span>c<div style='display: inline'>d</div>": "a\nb\ncd",
    "<blockquote>quoted<br>twice</blockquote>": "  quoted\n  twice",
    "<ol start=9><li>a<ul><li>b<br>c<li>d</ul><li>e<li value=3>f</ol>": (
        "9. a\n   * b\n     c\n   * d\n10. e\n3. f"
    ),
}
IMPLIED_TAG_CASES = {
    "<p>one<p>two<div>three</div>": "one\n\ntwo\n\nthree",
    "<p hidden>one<p>two": "two",
    "<ul><li hidden>one<li>two</ul>": "* two",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<head><title>no</title><meta charset=utf-8>yes": "yes",
    "<head><title>no</title><p>yes": "yes",
    "one</p>two</br>three</div></body>four": "one\n\ntwo\nthreefour",
    "<b>one<p>two</b> three</p>": "one\n\ntwo three",
    "<h1>one<h2>two</h1>three": "one\n\ntwo\n\nthree",
    "<table><td>a<td>b<tr><td>c</table>after": "a  b\nc\n\nafter",
    "<td>no <td>table": "no table",
}
VISIBILITY_CASES = {
    "<script>var a = '</p><b>x'</script><style>p{}</style><!-- no -->yes": "yes",
    "<template><p>no</template><noscript>no</noscript><dialog>no</dialog>yes": "yes",
    "<div style='color:red; DISPLAY : none'><p>no</div>yes": "yes",
    "<p style='visibility:hidden'>no<i style='visibility:visible'>yes</i>no": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details>": "yes\ntoo",
    "<p aria-hidden=true>yes<img alt=no><svg><title>no</title><g hidden/></svg>!": "yes!",
}
TABLE_CASES = {
    "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Long name<td align=right>7</table>": (
        "Stock\nItem       Count\nLong name      7"
    ),
    "<table><tr><td colspan=2>wide heading<td>c<tr><td>a<td>b<td>d</table>": (
        "wide heading  c\na  b          d"
    ),
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d</table>": (
        "tall  a\n      b\nc     d"
    ),
    "<table><tr><td>漢字<td>a<br>b<tr hidden><td>no<tr><td><td>c</table>": (
        "漢字  a\n      b\n      c"
    ),
    "<table>stray<tr><td><table><tr><td>a<td>b<tr><td>c</table><td>d</table>": "stray\na  b  d\nc",
}
TAGS = "p div b a li ul ol table tr td th tbody caption h1 h2 pre br dl dd form body span".split()


@pytest.mark.parametrize(
    ("markup", "text"),
    (LAYOUT_CASES | IMPLIED_TAG_CASES | VISIBILITY_CASES | TABLE_CASES).items(),
)
def test_renders_expected_text(markup, text):
    assert render_visible_text(markup) == text


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=30
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    markup = "".join(f"<{slash}{tag}>w{i}w" for i, (slash, tag) in enumerate(tags))
    word_indices = re.findall(r"w(\d+)w", render_visible_text(markup))
    assert sorted(map(int, word_indices)) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_renders_deeply_nested_html(opening):
    assert (
        render_visible_text(opening * 3000 + "<i hidden><u>no</u></i>deep").split()[-1]
        == "deep"
    )


def test_oversized_cell_or_colspan_does_not_inflate_other_rows():
    markup = (
        f"<table><tr><td colspan=999999999>{'x' * 9000}<td>a" + "<tr><td>b<td>c" * 500
    )
    assert len(render_visible_text(markup)) < 12_000


def test_handles_edge_case_rows(table):
    # The markup is deliberately corrupted for the test.
    malformed_html = f"<![x]>a&#{'9' * 5000};<ol start=x><li>b"
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, malformed_html),
        (3, malformed_html),
        (4, "<p>word" * 50_000),
    ]
    expected_texts = [
        "",
        "",
        "a",
        *["a\ufffd\n\n1. b"] * 2,
        "\n\n".join(["word"] * 50_000),
    ]
    pages_df = table("page_id bigint, html string", *pages).selectExpr(
        "*", "'extra' AS text"
    )
    assert_same_rows(
        extract_text(pages_df),
        zip([page[0] for page in pages], expected_texts, strict=True),
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_preserves_body_characters_of_sample_pages(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages").join(
        page_texts(spark, sample_dir), "page_id"
    )
    for markup, text in rows_of(pages_df.select("html", "text")):
        body = re.sub("<[^>]*>", "", markup.partition("<body>")[2].replace("<li>", "*"))
        assert "".join(text.split()) == "".join(html.unescape(body).split())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<ol reversed><li>x<li hidden>y<li>z</ol>", "2. x\n1. z"),
        ("<ol reversed type=a start=1><li>x<li>y<li>z</ol>", "a. x\n0. y\n-1. z"),
        ("<ol type=A start=26><li>x<li>y<li type=1>z</ol>", "Z. x\nAA. y\n28. z"),
        ("<ol type=I><li value=1994>x<li value=4000>y</ol>", "MCMXCIV. x\n4000. y"),
        (
            "<ol><li>x<ol type=i start=3><li>y<li>z</ol><li>w</ol>",
            "1. x\n   iii. y\n   iv. z\n2. w",
        ),
    ],
)
def test_ordered_lists_support_reversed_alphabetic_and_roman_numbering(html, text):
    assert render_visible_text(html) == text


@pytest.mark.parametrize(
    ("style", "text"),
    [
        ("opacity:0", "a c"),
        ("color:red; opacity: .0 !important", "a c"),
        ("opacity:0%", "a c"),
        ("content-visibility:hidden", "a c"),
        ("opacity:0.05", "a b c"),
        ("fill-opacity:0", "a b c"),
    ],
)
def test_fully_transparent_text_is_not_visible(style, text):
    assert (
        render_visible_text(f'a <span style="display:inline-block;{style}">b</span> c')
        == text
    )
