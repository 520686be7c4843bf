"""Main texts of pages made up for these tests."""

from __future__ import annotations

import random
import time
from pathlib import Path

import pytest

from tillbook.llm import main_text as module
from tillbook.llm.main_text import ARTICLE, OPEN, common_lines, main_text, read_lines
from tillbook.session import checkpoint_root

SCHEMA = "page_id long, url string, html string, text string, row string, lines string"


def longest(a: list, b: list) -> int:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


@pytest.mark.parametrize("cells", [1 << 30, 10])
def test_common_lines_are_a_longest_common_subsequence(monkeypatch, cells):
    monkeypatch.setattr(module, "CELLS", cells)
    rng = random.Random(1)
    for _ in range(1500):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 10))] for _ in range(2))
        pairs = common_lines(a, b)
        assert len(pairs) == longest(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p < r and q < s for (p, q), (r, s) in zip(pairs, pairs[1:], strict=False))


def test_markup_tells_articles_from_what_surrounds_them():
    page = (
        '<body class="with-sidebar"><header><h1>Site</h1></header><nav>Home</nav><main>Path<article><header><h1>Title &amp; more</h1></header>'
        '<p>One <b>two</b>\n three<br>four<p>Next<span class="ad">Buy</span> line<div id="sideBar">Other</div><form>Name</form>'
        '<script>var t = "</p>";</script><!-- <p>Off --><ul><li>a<li>b</ul><div class="user-comments"><article>Nice</article></div></article></main><footer>End'
    )
    assert read_lines(page) == (ARTICLE, ["Title & more", "One two three four", "Next line", "a", "b"])
    assert read_lines("plain &lt;text&gt; 1 < 2<p hidden>no</p><p>a<a title='x>y'>b") == (OPEN, ["plain <text> 1 < 2", "ab"])
    assert read_lines("") == (OPEN, [])


def test_broken_markup_takes_time_in_proportion():
    start = time.process_time()
    for piece in ("<a ", "<!--", '"<a "', "<p>", "&", '<p a="', "<script>", "</p", "<b></p>", '<div class="ad">'):
        read_lines(piece * 50_000)
    assert time.process_time() - start < 20


def site(k: int, story: str) -> str:
    return f"<div>The Daily Sample</div><div>Home News {k % 2}</div><div><p>{story}</p><p>Part two of {story}</p></div><div>All rights reserved</div>"


def test_lines_that_near_pages_share_are_the_sites(spark):
    story = lambda k: f"Story {k} is about {k * 7} things that no other page tells of"
    want = lambda k: f"{story(k)}\n\nPart two of {story(k)}"
    rows = [(k, f"http://h.example/a/{k:03d}?x={k}", site(k, story(k))) for k in range(30)]
    rows += [(30, "https://H.example/a/003", rows[3][2]), rows[4]]  # a copy under another address, and a repeated row
    rows += [(40, None, site(0, "none")), (41, "http://solo.example/", site(0, "solo")), (42, "http://solo.example/e", ""), (None, None, None)]
    got = {r["page_id"]: r for r in main_text(spark.createDataFrame([(*r, "t", "r", "l") for r in rows], SCHEMA).repartition(3)).collect()}
    assert {k: got[k]["text"] for k in range(30)} == {k: want(k) for k in range(30)}
    assert got[30]["text"] == want(3)
    assert got[40]["text"].startswith("The Daily Sample\n\n") and got[41]["text"].startswith("The Daily Sample\n\n")
    assert got[42]["text"] == got[None]["text"] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_pages_are_compared_across_groups(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 2)
    # Near pages share a line of their own, told by one before or two before.
    page = lambda k, step: f"<p>Story {k} tells what no other page does</p><div>Part {k // (2 * step)} {k % step}</div>"
    for step in (1, 2):
        rows = [(k, f"http://h.example/{k:02d}", page(k, step), None, None, None) for k in range(16)]
        got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == {k: f"Story {k} tells what no other page does" for k in range(16)}


def test_texts_are_not_copied_to_disk(spark):
    rng = random.Random(3)
    pages = [(k, f"http://h.example/{k}", f"<div>Site</div><p>{rng.randbytes(10_000).hex()}</p>", None, None, None) for k in range(100)]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*.parquet"))
    before = size()
    texts = main_text(spark.createDataFrame(pages, SCHEMA))
    assert texts.where("text not like 'Site%' and n_chars = 20000").count() == 100
    assert size() - before < 200_000


def test_pages_that_mark_their_article_are_compared_too(spark):
    def marked(k: int) -> str:
        tip = "<div>Print this page</div>"
        inside, outside = (tip, "") if k % 2 else ("", tip)
        return f"<div>The Daily Sample</div><article><p>Story {k} tells what no other does</p><p>Under a free licence</p>{inside}</article>{outside}"

    plain = "<div>The Daily Sample</div><p>A page that marks nothing, with a text of its own</p>"
    rows = [(k, f"http://h.example/a/{k}", plain if k == 4 else marked(k), None, None, None) for k in range(8)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {k: f"Story {k} tells what no other does\n\nUnder a free licence" for k in range(8)}
    assert got == want | {4: "A page that marks nothing, with a text of its own"}


def test_a_line_may_end_within_an_advert():
    assert read_lines('<p>One<span class="ad"><div>Buy</div></span><p>Two') == (OPEN, ["One", "Two"])


def test_copies_of_an_article_stay_whole(spark):
    body = "<article>" + "".join(f"<p>Line {i} of an article</p>" for i in range(9)) + "</article>"
    plain = body.replace("article>", "div>")
    rows = [(i, f"http://h.example/{i}", page, None, None, None) for i, page in enumerate([body, body, plain, plain + "<p>more</p>"])]
    got = main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r["text"].count("of an article") == 9 for r in got)


def test_no_rows(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).collect() == []
