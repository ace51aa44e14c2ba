"""Main text of made-up pages, and line alignment against the usual table."""

from __future__ import annotations

import random
import time

from scorebook.llm.extraction import common_lines, extract_main_text
from scorebook.llm.markup import ARTICLE, BOILERPLATE, OPEN, blocks_of

SCHEMA = "page_id bigint, url string, html string, text string, row string"


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_lines_are_a_longest_subsequence():
    draw = random.Random(4)
    for _ in range(500):
        a, b = ([draw.randrange(6) for _ in range(draw.randrange(12))] for _ in range(2))
        pairs = common_lines(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == longest(a, b)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_blocks_and_their_parts():
    html = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="no-sidebar">
    <script>var t = "<p>no</p>";</script><!-- <p>no</p> --><nav><ul><li><a href="/">Menu</a><li>More</ul></nav>
    <div class='top ad'>Buy<p>now</div><p>Open &amp; <b>bold
    text<p>Next<br>line <article><header><h1>Title</h1></header><p>Caf&eacute; 1 &lt; 2&#33;<ul><li>one<li>two</ul>
    <section id=comments><p>Nice!</section>in<i>li</i>ne</article><aside>Side</aside><footer>&copy; me"""
    assert blocks_of(html) == [
        ("Menu", BOILERPLATE), ("More", BOILERPLATE), ("Buy", BOILERPLATE), ("now", BOILERPLATE),
        ("Open & bold text", OPEN), ("Next line", OPEN), ("Title", ARTICLE), ("Café 1 < 2!", ARTICLE), ("one", ARTICLE),
        ("two", ARTICLE), ("Nice!", BOILERPLATE), ("inline", ARTICLE), ("Side", BOILERPLATE), ("© me", BOILERPLATE)]
    assert blocks_of(None) == blocks_of("") == blocks_of("<script>never closed") == []


def test_class_names_of_articles_and_of_parts_around_them():
    for name in ("post has-sidebar", "post comments-open", "hentry tag-social", "sidebar"):
        for tag in ("article", "main"):
            assert blocks_of(f'<{tag} class="{name}" id="{name}"><p>Story</{tag}>') == [("Story", ARTICLE)]
    for name in ("has-sidebar", "content-sidebar-wrap", "comments-open wide", "x-widget-container", "no_ads"):
        assert blocks_of(f'<div class="{name}"><article>Story</article></div>') == [("Story", ARTICLE)]
    for name in ("ad", "wide sidebar", "comments-area", "site-footer", "post__share", "social-links", "cookie_notice", "ad-300"):
        assert blocks_of(f'<article>Story<div class="{name}">Other</div></article>') == [
            ("Story", ARTICLE), ("Other", BOILERPLATE)]


def test_only_attributes_hide_text_and_not_words_in_their_values():
    shown = ('style="overflow:hidden"', 'title="a hidden gem"', "title='class=ad'", "data-role=banner", "data-hidden",
             "href=/a/hidden/b", "onclick=show('hidden')", 'title = "hidden" lang=en', 'alt="" title="x > hidden"')
    for attributes in shown:
        assert blocks_of(f"<article><div {attributes}>Story</div></article>") == [("Story", ARTICLE)]
    for attributes in ("hidden", "HIDDEN", 'hidden=""', 'title="x"hidden', "id=a hidden/", 'aria-hidden="true"', "ROLE=banner"):
        assert blocks_of(f"<article><div {attributes}>Other</div></article>") == [("Other", BOILERPLATE)]


def test_template_lines_go_and_articles_stay(spark):
    page = lambda *lines: "".join(f"<div>{line}</div>" for line in lines)
    rows = [(i, f"http://plain.org/post/{i}", page("Plain site", f"Story {i}", f"Body {i}", "All rights"), "old", "own")
            for i in range(60)]
    rows += [
        (100, "http://shop.org/1", "<p>Welcome</p><article><p>Same story</article>", None, None),
        (101, "http://shop.org/2", "<p>Welcome</p><article><p>Same story</article><p>x", None, None),
        (102, "http://alone.org/1", page("All", "of it"), None, None),
        (103, "http://copy.org/1", page("One", "page"), None, None), (104, "http://copy.org/2", page("One", "page"), None, None),
        (105, None, page("No", "address"), None, None), (106, "http://plain.org/z", None, None, None),
        (106, "http://plain.org/z", None, None, None)]
    result = extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert result.columns == ["page_id", "url", "html", "row", "text"]
    found = {r.page_id: r.text for r in result.collect()}
    assert found == {i: f"Story {i}\nBody {i}" for i in range(60)} | {
        100: "Same story", 101: "Same story", 102: "All\nof it", 103: "One\npage", 104: "One\npage",
        105: "No\naddress", 106: ""}


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_broken_pages_take_no_longer_than_others():
    # Made-up pages: tags and comments that never end, and very deep nesting.
    began = time.perf_counter()
    assert blocks_of("<p>kept</p>" + "<a " * 50_000) == [("kept", OPEN), (("<a " * 50_000).strip(), OPEN)]
    assert blocks_of("<div>" * 50_000 + "deep" + "</div></i>" * 50_000) == [("deep", OPEN)]
    assert blocks_of("<p>kept</p><!-- " + "<b>x</b> " * 20_000) == [("kept", OPEN)]
    assert blocks_of("kept<!-- never ended") == [("kept", OPEN)]
    assert blocks_of(f"<div title='{'x > ' * 50_000}'>kept</div>") == [("kept", OPEN)]
    assert time.perf_counter() - began < 10
