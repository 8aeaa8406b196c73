"""Asides marked on any element, and the alignment of very long pages."""

import random
import time
import tracemalloc

from strata.llm.page_text import main_text, page_lines, shared_lines


def text(html):
    return main_text(page_lines(html), [])


def test_asides_may_be_marked_on_any_element():
    html = ("<article><header class=entry-header><h1>Title</h1><nav>Home</nav></header><p class='notice'>Read this<p>One <span class=ad>buy <span>now"
            "</span></span>two<h2 id=related>More</h2><ul><li class=advert>Buy<li>Three<li>Four</ul><blockquote class=sponsor><p>Five</p></blockquote>"
            "<p class=lead>Six<a class='share'>Share</a></p><p><a class=ad>left open<p>Seven</article><header>Site</header>")
    assert text(html) == "Title\nOne two\nThree\nFour\nSix\nSeven"
    assert page_lines("<header>Site</header><p class=header>Top<hr>Body") == [("Site", "aside"), ("Top", "aside"), ("Body", "")]


def test_end_tags_may_be_missing_or_too_many():
    assert text("</p></div><article><div><p>a</div></section><p>b</p></p><dl><dt>c<dd class=ad>d<dt>e</dl>f") == "a\nb\nc\ne\nf"
    assert page_lines("<p>a<b class=ad>b") == [("b", "aside"), ("a", "")]
    assert page_lines("") == [] and page_lines("<") == [("<", "")]


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


def test_alignment_in_parts_is_as_long_as_in_one():
    draw = random.Random(1)
    for _ in range(150):
        a, b = (draw.choices("abcdefgh"[:draw.randint(1, 8)], k=draw.randint(0, 40)) for _ in "ab")
        for bits in (1, 60, 1 << 23):
            found = sorted(shared_lines(a, b, bits))
            rest = iter(b)
            assert len(found) == longest(a, b) and all(a[at] in rest for at in found)


def test_very_long_pages_take_little_memory():
    lines = [f"line {i}" for i in range(100_000)]
    own, other = lines[:], lines[:]
    own[::3], other[::5] = (["x"] * len(own[::3]), ["x"] * len(other[::5]))
    tracemalloc.start()
    start = time.time()
    found = shared_lines(own, other)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) >= 100_000 * 8 // 15 and peak < 200 << 20 and time.time() - start < 300
