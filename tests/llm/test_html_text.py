"""Main text of web pages, on small hosts made up here."""

from __future__ import annotations

import pytest

from ledgerspark.llm import html_text, queries

PAGES = "page_id long, url string, html string"
LONG = "One sentence follows another, as prose does, and so the paragraph grows. "


def _blog(k: int, body: str) -> str:
    return f"""<!DOCTYPE html><html><head><title>t</title><style>p>a{{x:"</p>"}}</style><script>var a = "<p>no</p>";</script></head>
    <body class="has-sidebar"><div id="site-header"><a href="/">Home of all blogs</a></div><ul class=menu><li><a href="/x">Menu</a></ul>
    <div class="wrap"><div class="post post-{k}"><h1>Title {k}</h1>{body}<div class="ad-box">Buy this now, it is cheap and good for you and all others</div></div>
    <div class="side">Some words about the author, who lives in a house</div></div>
    <div class="comments"><div class="comment"><p>{LONG * 9}</p></div></div>
    <form><label>Your mail</label><textarea>Say "hi"</textarea></form><div class="cookie-notice">We use cookies</div><footer>&copy; us</footer></body></html>"""


def test_hosts_agree_on_where_text_stands(spark):
    bodies = [f"<p>{LONG * (k + 1)}<p>Second\n\t one&nbsp;&amp; <b>bold</b>&#33;<br>same block" for k in range(6)]
    # Shorter than what stands around it.
    bodies.append("<p>Tiny.")
    rows = [(k, f"https://Blog.example.org:80/{k}", _blog(k, body)) for k, body in enumerate(bodies)]
    alone = [(10, "http://other.example.org", f"<p>{LONG}<p>a < b"), (11, None, f"<body><nav>n</nav><article>{LONG}</article>"), (12, "x", None), (13, "http://blog.example.org/e", ""), (14, None, "<script>only()")]
    pages = spark.createDataFrame(rows + alone + rows[:1], PAGES).repartition(3)
    found = sorted((r["page_id"], r["text"]) for r in html_text.extract_text(pages).collect())
    line = LONG.strip()
    expected = [(k, f"Title {k}\n{(LONG * (k + 1)).strip()}\nSecond one & bold! same block") for k in range(6)]
    expected += [(6, "Title 6\nTiny."), (10, f"{line}\na < b"), (11, line), (12, ""), (13, ""), (14, "")]
    assert found == sorted([*expected, expected[0]])
    paths = {r["_host"]: r["_paths"] for r in html_text.preferred_paths(pages).collect()}
    assert paths["blog.example.org"][0] == "div.post.post-#>div.wrap>body"


def test_hosts_too_many_to_broadcast(spark, monkeypatch):
    rows = [(k, f"http://h{k % 3}.org/{k}", _blog(k, f"<p>{LONG}")) for k in range(9)] + [(9, None, _blog(9, f"<p>{LONG}"))]
    pages = spark.createDataFrame(rows, PAGES)
    first = sorted(html_text.extract_text(pages).collect())
    monkeypatch.setattr(html_text, "BROADCAST_HOSTS", 1)
    assert sorted(html_text.extract_text(pages).collect()) == first


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<form id=all><div><p>Page in a form</div></form>", "Page in a form"),
        ("<p>kept</p><form>Name <input></form>", "kept"),
        ("<!-- <p>no</p> --><p title='a > b'>x<!-- open <p>y", "x"),
        ("<div><p>a</span></p></div></div><p>b", "a\nb"),
        ("<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>", "one\ntwo\n3\n4"),
        ("<p><a href='x'>only a link", "only a link"),
        ("<p>" + "x" * 200_000, "x" * 200_000),
        ("<div>a" * 30_000 + "b" * 200_000, "a" + "b" * 200_000),
    ],
)
def test_odd_markup(source, text):
    assert html_text.read_page(source).at(()) == text


def test_other_columns_stay_and_empty_tables_work(spark):
    pages = spark.createDataFrame([(1, "http://a.org", "<p>x", "old", 5)], f"{PAGES}, text string, n int")
    assert [tuple(r) for r in html_text.extract_text(pages).select("page_id", "text", "n").collect()] == [(1, "x", 5)]
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_page_job(spark, tmp_path):
    spark.createDataFrame([(1, "http://a.org", "<h1>Été</h1><p>x"), (2, None, None)], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, queries.extract_pages(spark, str(tmp_path)).collect())) == [(1, "http://a.org", "Été\nx", 5), (2, None, "", 0)]
