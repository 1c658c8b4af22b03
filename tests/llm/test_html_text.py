"""Tests that HTML extraction returns the visible text and preserves its layout."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.llm.html_text import render_page, extract_text
from parcelscope.llm.queries import page_texts
from tests.llm.support import create_documents_df
from tests.support import get_physical_plan, rows

LAYOUT_CASES = {
    "inline": ("a<b>b</b> \n <i> c</i>&nbsp;&amp;&#233;<!-- d -->", "ab c &é"),
    "blocks": (
        "<h1>T</h1><div>a</div><div><div></div>b</div><p>c</p>d",
        "T\n\na\nb\n\nc\n\nd",
    ),
    "breaks": ("<br>a<br>b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "unclosed paragraphs": ("<p><b>a<p>b<div>c</div></p></b>d", "a\n\nb\n\nc\n\nd"),
    "preformatted": ("x<pre>\n a  <b>b</b>\r\n\n  c</pre>y", "x\n\n a  b\n\n  c\n\ny"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li><li>d</ul><li>e<li value=1>f</ol>",
        "9. a\n   - b\n     c\n   - d\n10. e\n1. f",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>C</caption><tfoot><td>sum<td>3<thead><th>name<th>n"
        "<tbody><tr><td>中文字<td>1<tr><td><td>2</table>",
        "C\nname    n\n中文字  1\n        2\nsum     3",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<br>d<td>e</table>",
        "a  wide one  z\n   b  c      e\n      d",
    ),
    "nested tables": (
        "<table>stray<td>a<td><table><td>1<td>2<tr><td>333<td>4</table><td>b</table>",
        "stray\na  1    2  b\n   333  4",
    ),
    "never shown": (
        "<head><script>x='</p>'</script><style>p{}</style></head>a<template><p>t</template>"
        "<noscript><div>n</div></noscript><svg><title>s</title><path/></svg><img alt=i>b",
        "ab",
    ),
    "hidden": (
        "<p hidden>x<p>a<span style='DISPLAY: none'>y<b>y</b></span><dialog>z</dialog>"
        "<div style='visibility:hidden'>v<i style='visibility:visible'>b</i></div>",
        "a\n\nb",
    ),
    "style sheet": (
        "<style>/* i{display:none} */ .ad, #top{display:none} @media print{i{display:none}}"
        "li{display:inline}</style><p class='x ad'>x</p><p id=top>y</p><i>a</i>"
        "<p class=ad style='display:block'>b</p><ul><li>c <li>d</ul>",
        "a\n\nb\n\nc d",
    ),
    "compound selectors": (
        "<style>.a .b, DIV > i, .c.d, [data-x='1'], body.e s {display: none}</style><body class=e>"
        "<div class=a><p><b class=b>x</b><i>a</i></p><i>x</i><u class='d c'>x</u><u class=c>b</u>"
        "</div><b class=b>c</b><b data-x=1>x</b><b data-x=2>d</b><s>x</s>",
        "a\n\nb\ncd",
    ),
    "cascade": (
        "<style>#i{display:inline} .a{display:none} .b{display:inline} .c{display:none!important}"
        "</style><i class='b a'>a</i><i id=i class=a>b</i><i class=c style='display:inline'>x</i>",
        "ab",
    ),
    "conditional rules": (
        "<style>i:hover, b + i {display:none} @media (max-width: 9px){i{display:none}}"
        "@media screen{u{display:none}}</style><style media=print>b{display:none}</style>"
        "<style media='print, screen'>s{display:none}</style><b>a</b><i>b</i><u>x</u><s>x</s>",
        "ab",
    ),
    "inert sheets": (
        "<!-- <style>i{display:none}</style> --><noscript><style>i{display:none}</style></noscript>"
        "<script>s='<style>i{display:none}</style>'</script><style>body{display:none}</style><i>a",
        "a",
    ),
    "inherited visibility": (
        "<p style='visibility:hidden'><b style='visibility:inherit'>x",
        "",
    ),
    "kept line breaks": (
        "<div style='white-space:pre-line'>a   b \n c</div>",
        "a b\nc",
    ),
    "numbering": (
        "<ol reversed><li>a<li>b</ol><ol type=a start=26><li>c<li>d<li value=0>e</ol>"
        "<ul style='list-style-type:upper-roman'><li value=1994>f<li style='list-style:none'>g",
        "2. a\n1. b\n\nz. c\naa. d\n0. e\n\nMCMXCIV. f\ng",
    ),
    "raw text": (
        "<xmp><b>&amp;</b></xmp><iframe><p>x</iframe><textarea><i>&amp;</i> <!-- cut",
        "<b>&amp;</b>\n<i>&</i> <!-- cut",
    ),
    "inline end tags inside blocks": (
        "<b><p>a</b>b</p><span><div hidden>x</span>x</div>c<i hidden><div>x</i>d",
        "ab\n\ncd",
    ),
    "ended with its block": (
        "<style>b i{display:none}</style><b><p>a</b></p><i>b",
        "a\n\nb",
    ),
    "mismatched end tags": (
        "<h1>a</h2>b<ul><li>c<ul></li><li>d",
        "a\n\nb\n\n- c\n  - d",
    ),
    "details": (
        "<details><summary>a</summary>x<p>y</details><details open>b</details>",
        "a\nb",
    ),
    "forms": (
        "<input value=a><input type=hidden value=x><select><option>y<option selected>b</select>",
        "a b",
    ),
    "impossible characters": (
        f"&#xD800;&#{'9' * 5_000};",
        "\N{REPLACEMENT CHARACTER}" * 2,
    ),
    "cut off": ("a < b</td><![if x]><p>c<a href='", "a < b\n\nc"),
}
TAGS = "p div b span a ul ol li table tr td caption pre h1 h2 br dl dd body".split()


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name):
    html, expected = LAYOUT_CASES[name]
    assert render_page(html)["text"] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=30
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_visible_text(tags):
    html = "".join(f"<{slash}{tag}>w{n};" for n, (slash, tag) in enumerate(tags))
    assert sorted(re.findall(r"w\d+;", render_page(html)["text"])) == sorted(
        re.findall(r"w\d+;", html)
    )


@pytest.mark.parametrize("opening", ["<b>", "<div>", "<ul><li>", "<table><td>"])
def test_deep_nesting_keeps_visible_text_and_omits_hidden_text(opening):
    text = render_page(f"{opening}w " * 5_000 + "<span hidden><b>x</b></span>")["text"]
    assert text.count("w") == 5_000 and "x" not in text


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<table><td>"])
@pytest.mark.parametrize(
    "name", ["lists", "numbering", "spans", "nested tables", "preformatted"]
)
def test_layout_is_unaffected_by_many_unclosed_ancestors(opening, name):
    html, expected = LAYOUT_CASES[name]
    assert render_page(opening * 2_000 + html)["text"] == expected


def test_deeply_nested_list_has_marker_and_indent_at_every_level():
    lines = render_page("<ul><li>w" * 1_000)["text"].split("\n")
    assert lines == [f"{'  ' * depth}- w" for depth in range(1_000)]


def test_markup_in_title_is_treated_as_text():
    assert render_page("<title>a <b> &amp; c</title>d") == {
        "title": "a <b> & c",
        "text": "d",
    }


def test_large_stylesheet_applies_to_deeply_nested_elements():
    stylesheet = "".join(f".c{n} div {{display: none}}" for n in range(5_000))
    text = render_page(
        f"<style>{stylesheet}</style>{'<div>w' * 20_000}<b class=c77><div>x"
    )["text"]
    assert text.split() == ["w"] * 20_000


def test_oversized_cell_does_not_pad_every_row():
    html = f"<table><td>{'w' * 100_000}<td>a" + "<tr><td>b<td>c" * 1_000
    assert len(render_page(html)["text"]) < 200_000


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_page = "<title> A\n title </title>" + "<p>word" * 30_000
    pages_df = create_documents_df(spark, [None, "", "plain", "plain", long_page])
    assert [tuple(page) for (page,) in rows(pages_df.select(extract_text("text")))] == [
        *(("", ""), ("", ""), ("", "plain"), ("", "plain")),
        ("A title", "\n\n".join(["word"] * 30_000)),
    ]
    assert rows(create_documents_df(spark, []).select(extract_text("text"))) == []


def test_page_texts_keeps_menu_and_footer_and_does_not_shuffle(spark, samples):
    result_df = page_texts(spark, str(samples / "sf0.001"))
    for _, title, text in rows(result_df):
        assert (
            text.startswith("- ")
            and title in text
            and "©" in text
            and "track(" not in text
        )
    assert "Exchange" not in get_physical_plan(result_df)
