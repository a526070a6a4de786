"""Tests for HTML-to-text rendering on synthetic markup, much of it deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.llm.html_text import extract_text, render_html
from propensa.sources.tables import create_literal_df

RENDERING_CASES = {
    "<h1>Title</h1><p>one\n  two</p><div>a</div><div>b</div>": "Title\n\none two\n\na\nb",
    "<p>in<b>line</b> <i> words </i>stay": "inline words stay",
    "<p><b>one<br><p>two</p>three</p>four": "one\n\ntwo\n\nthree\n\nfour",
    "a<br><br>b</br>c<hr>d": "a\n\nb\nc\n\nd",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<head><title>t</title><style>p{}</style><meta charset=x>shown": "shown",
    '<script>var t="</p><!--";</script>a<!-- <p>b -->c<?x?><!DOCTYPE y>': "ac",
    "<template><p>a</template><noscript>b</noscript><svg><title/></svg>c": "c",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span>": "b",
    "<div style=visibility:hidden>a<b style='visibility:visible'>b</b></div>": "b",
    "a<span style=display:block>b</span><div style=display:inline>c</div>d": "a\nb\ncd",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d": "a\nc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "* a\n* b\n  9. c\n     d\n  10. e\n* f\n\ng"
    ),
    "<ol><li hidden>a<li>b<li value=7>c<li>d</ol>": "1. b\n7. c\n8. d",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<pre>\n a  b\r\n\n  c</pre>d": " a  b\n\n  c\n\nd",
    "<table><caption>c<tr><th>name<th>n<tr><td>a<td>100<tr><td><td>2</table>": (
        "c\nname  n\na     100\n      2"
    ),
    "<table><td colspan=2>very wide<td>x<tr><td rowspan=2>a<td>b<td>y<tr><td>c<td>z": (
        "very wide  x\na  b       y\n   c       z"
    ),
    "<table><tr><td>語語<td>a<br>b<tr><td>xy<td><table><td>p<td>q</table></table>": (
        "語語  a\n      b\nxy    p  q"
    ),
    "<table><tfoot><td>z<tbody><tr hidden><td>h<tr><td>a</td>stray</table>": "stray\n\na\nz",
    "<td>no table</td> <a title='>' href=\"x>y\">link</a>": "no table link",
    "<div style=display:flex><span>left</span><span>ri<b>ght</b></span></div>": "left right",
    "<p style='display:flex;flex-direction:column'><i>a</i><i>b</i>": "a\nb",
    "<p style=display:grid><i>a</i><i hidden>x</i><i>b</i>": "a\nb",
    "<button>Yes</button><button>No</button>": "Yes No",
    "<svg><text>one</text><text>t<tspan>wo</tspan></text></svg>": "one two",
    "<div style=display:table-cell>a</div><div style=display:table-cell>b</div>": "a b",
    "<style>u{display:table} b{display:table-row} i{display:table-cell}</style>"
    "<u> <b><i>name</i><i>n</i></b> <b><i>a</i><i>100</i></b></u>": "name  n\na     100",
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<ol type=a start=26><li>a<li>b</ol><ol type=I start=1994><li>c": "z. a\naa. b\n\nMCMXCIV. c",
    "Name<input value='A &amp; B'><input placeholder=Mail><input type=hidden value=x>": (
        "Name A & B Mail"
    ),
    "<body hidden>a": "",
    "<style>html.wait{visibility:hidden}</style><html class=wait><body>a": "",
    "&lt;b&gt; &amp;amp; &copy&nbsp;&#233;&#x4e2d; 1 < 2 <unclosed a='": "<b> &amp; © é中 1 < 2",
}


@pytest.mark.parametrize(("html", "text"), RENDERING_CASES.items())
def test_renders_html_as_text(html, text):
    assert render_html(html) == text


CSS_CASES = {
    ".x{display:none}": "a c",
    "/* i{display:none} */ @import 'more.css'; B, #y {color:red; DISPLAY: none}": "a",
    ".X{display:none} i.x{display:none}": "a b c",
    "b.x{display:inline} .x{display:none} i{display:none}": "a b",
    ".x{display:none} .z{display:block}": "a\nb\nc",
    "#y{visibility:hidden} i{visibility:visible}": "a b",
    "u{display:none}": "a b c",
    "u{display:none !important; display:block}": "b c",
    "@media print{.x{display:none}} #y{display:none": "a b",
    "p .x, b:hover, i::before{display:none}": "a b c",
    ".x, i{display:none} .x.z{display:inline}": "a b",
    ".x, i{display:none} p > :not(u){display:inline}": "a b c",
    ".x, i{display:none} @media (min-width: 9em){#y{display:inline}}": "a c",
}


@pytest.mark.parametrize(("sheet", "text"), CSS_CASES.items())
def test_stylesheets_remove_only_unambiguously_hidden_text(sheet, text):
    body = "<u style=display:inline>a</u> <b class='x z'>b</b> <i id=y>c</i>"
    assert render_html(f"<style>{sheet}</style>{body}") == text
    assert render_html(f"{body}<style media=screen>{sheet}") == text
    assert render_html(f"<style media=print>{sheet}</style>{body}") == "a b c"
    assert render_html(f"<template><style>{sheet}</style></template>{body}") == "a b c"


@pytest.mark.parametrize(
    "unit", ["{", "}", "/*", "a,", "a ", "(", "[", "; ", ".a{display:none}"]
)
def test_handles_long_malformed_stylesheets(unit):
    assert (
        render_html(f"<style>{unit * 50_000}{{display:block}}</style><p>kept") == "kept"
    )


TAGS = "a b br caption dd div dl h1 li ol p pre table tbody td th tr ul".split()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([f"<{end}{tag}>" for tag in TAGS for end in ("", "", "/")])
    )
)
def test_arbitrary_tag_sequences_render_each_word_once(tags):
    words = [f"w{i}" for i in range(len(tags))]
    text = render_html("".join(f"{tag} {word} " for tag, word in zip(tags, words)))
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(words)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x ",
        "<b>x ",
        "<ul><li>x ",
        "<table><td>x ",
        "<td colspan=999>x<br>",
        "<tr>x ",
    ],
)
def test_preserves_text_in_deeply_nested_and_wide_pages(unit):
    assert render_html("<table>" + unit * 3000).count("x") == 3000


@pytest.mark.parametrize("depth", [190, 250, 5000])
@pytest.mark.parametrize("unit", ["<div>", "<span>", "<table><td>", "<ul><li>"])
def test_respects_visibility_at_any_nesting_depth(unit, depth):
    hidden_html = "<i style=visibility:hidden><b>secret<u style=visibility:visible>two</u></b></i>"
    text = render_html(
        f"{unit * depth}one<div hidden><b>secret</b></div><p>{hidden_html}</p>three"
    )
    assert text.replace("*", "").split() == ["one", "two", "three"]


def test_wide_cells_stay_aligned_unless_padding_is_excessive():
    wide_table = f"<table><tr><td>{'w' * 5000}<td>end"
    lines = render_html(wide_table + "<tr><td>a<td>end" * 20).splitlines()
    assert {line.index("end") for line in lines} == {5002}
    long_text = render_html(wide_table + "<tr><td>a<td>end" * 5000)
    assert long_text.count("end") == 5001 and len(long_text) < 10**6


# Start tag -> (separator, or None if not rendered; content visibility, or None if inherited).
ELEMENTS = {
    "b": ("", None),
    "div": ("\n", None),
    "div hidden": (None, None),
    "span style=display:none": (None, None),
    "span style=display:block": ("\n", None),
    "span style=display:table-cell": (" ", None),
    "span style=visibility:hidden": ("", False),
    "span style=visibility:visible": ("", True),
}
HTML_TREES = st.recursive(
    st.sampled_from(["a", "b ", " c"]),
    lambda nodes: st.tuples(
        st.sampled_from(list(ELEMENTS)), st.lists(nodes, max_size=4)
    ),
)


@settings(deadline=None, max_examples=300)
@given(HTML_TREES, st.sampled_from([0, 196, 300]))
def test_generated_pages_match_reference_renderer(tree, depth):
    def to_html(node):
        if isinstance(node, str):
            return node
        return f"<{node[0]}>{''.join(map(to_html, node[1]))}</{node[0].split()[0]}>"

    def to_text(node, visible):
        if isinstance(node, str):
            return node * visible
        separator, override = ELEMENTS[node[0]]
        inner_text = "".join(
            to_text(child, visible if override is None else override)
            for child in node[1]
        )
        return "" if separator is None else separator + inner_text + separator

    expected = [
        " ".join(line.split())
        for line in to_text(tree, True).splitlines()
        if line.strip()
    ]
    assert render_html("<i>" * depth + to_html(tree)).splitlines() == expected


@pytest.mark.parametrize("unit", ["<", "<a ", "<!--", "<a b='", "&#1", "1"])
def test_handles_long_malformed_markup(unit):
    assert render_html("start &#1" + unit * 50_000).startswith("start")


def test_extract_text_preserves_rows_and_other_columns(spark):
    page = (None, "<p>a<p>b", "old")
    schema = "page_id long, html string, text string"
    pages_df = create_literal_df(
        spark, [page, page, (1, None, None), (2, "", None)], schema
    )
    expected = [*[(None, page[1], "a\n\nb")] * 2, (1, None, None), (2, "", "")]
    assert extract_text(pages_df).collect() == expected
    assert extract_text(pages_df.limit(0)).collect() == []
