"""Main texts of made-up pages, and line alignment against the plain dynamic programme."""

import random

from ledgerlint.llm.page_text import aligned, extract_text, page_lines


def longest(one, two):
    table = [[0] * (len(two) + 1)]
    for a in one:
        row = [0]
        for k, b in enumerate(two):
            row.append(table[-1][k] + 1 if a == b else max(table[-1][k + 1], row[-1]))
        table.append(row)
    return table[-1][-1]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(400):
        one, two = ([rng.randrange(6) for _ in range(rng.randrange(14))] for _ in range(2))
        places = aligned(one, two)
        assert places == sorted(set(places)) and len(places) == longest(one, two)
        rest = iter(two)
        assert all(one[k] in rest for k in places)


def test_lines_follow_blocks():
    page = """<!doctype html><title>t</title><style>p{}</style><script>var a="</p>";</script><!-- <p>no -->
    <p>A&amp;B <b>bo</b>ld<br>next &copy <a title="x > y">li\nnk</a><p>two<td>3 &lt; 4</td> a < b<div"""
    assert [text for text, _ in page_lines(page)] == ["A&B bold next © li nk", "two", "3 < 4", "a < b"]


MENU = "<div><a href=/>Home</a></div><div>Our site</div>"


def bare(text):
    return f"<html><body>{MENU}<div><p>{text}</p><p>The end.</p></div><div>Bottom line</div></body></html>"


def test_shared_lines_go_unless_markup_says_otherwise(spark):
    article = "<nav>Menu {0}</nav><p>Sale {0}!</p><article class='post has-sidebar'><header><h1>Title</h1></header><p>Same words"
    article += "<div class='comments'>Nice.</div><p>Last &lt;one&gt;</article><aside>More {0}</aside>"
    pages = [
        (1, "https://a.org/x/1.html?p=1", bare("First story").replace("The end.", "Not the end."), "First story\nNot the end."),
        (2, "http://A.org/x/2#top", bare("Second story"), "Second story\nThe end."),
        (3, "http://a.org/y/3/", bare("Third story"), "Third story\nThe end."),
        (4, "http://a.org/y/z/deep", bare("Fourth story"), "Fourth story\nThe end."),
        (5, "http://b.org/1", article.format(1), "Title\nSame words\nLast <one>"),
        (6, "http://b.org/2", article.format(2), "Title\nSame words\nLast <one>"),
        (7, "http://c.org", "<div id=main-menu>Menu</div><p>Alone</p><div class='cookieNotice'>OK?</div>", "Alone"),
        (8, None, "<p>No address</p>", "No address"),
        (9, "http://d.org", None, ""),
        (10, None, "", ""),
        (11, "", "<main><p>In main</p></main><p>Outside</p>", "In main"),
        (12, "http://e.org/long", "<p>" + "<b>word</b> " * 60_000, ("word " * 60_000).strip()),
    ]
    pages += [(13, f"http://f.org/{i}", "<p>Copied</p><div>page</div>", "Copied\npage") for i in range(3)]
    pages += [pages[1], pages[8]]
    frame = spark.createDataFrame([(*p, "own", 0) for p in pages], "id int, url string, html string, want string, host string, row int")
    done = extract_text(frame.repartition(4))
    assert done.columns == [*frame.columns, "main"]
    rows = done.collect()
    assert len(rows) == len(pages) and {r.host for r in rows} == {"own"}
    assert {r.id: r.main.text for r in rows} == {r.id: r.want for r in rows}
    assert {r.id: r.main.shared for r in rows if r.id in (1, 2, 8)} == {1: 3, 2: 3, 8: 0}


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "url string, html string")).count() == 0
