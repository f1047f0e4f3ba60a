"""Made-up web pages, held against the text that was put into them."""

import random

import pytest

from clipyard.llm.main_text import PageTree, extract_main_text

PAGES = "page_id long, url string, html string, text string, n_chars int, host string, page int, template int"


@pytest.fixture(scope="session")
def extracted(spark):
    def run(rows, **options):
        table = spark.createDataFrame([(i, url, html, "x", 1, "h", 2, 3) for i, url, html in rows], PAGES)
        return extract_main_text(table, **options)

    return run


def text_of(html):
    return "\n\n".join(text for _, text in PageTree(html).main_blocks())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</ul></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;three<br>four<p>Five</article><footer>F", "A & B\n\nOne two three four\n\nFive"),
        ("<article><p><b>Bold<br><p>Next</p>tail</article>", "Bold\n\nNext\n\ntail"),
        ("<form id=aspnet><header>Site</header><article><header><h1>Title</h1></header><p>Text</p><form>Sign up <input></form></article></form>", "Title\n\nText"),
        ("<main><p>Lead</p><div class='cookie-notice'>We use cookies</div><section id=comments><p>First!</p></section></main>", "Lead"),
        ("<body class='has-sidebar'><div class='site-header'>S</div><div id=left-sidebar>L</div><div><p>Body</p></div><div class='ad'>Buy</div></body>", "Body"),
        ("<article><p>x<script>var a='</p>'</script>y<!-- z --> w</p><table><tr><td>1<td>2<tr><td>3</table></article><article class=comment>no</article>", "xy w\n\n1 2\n\n3"),
        ("<article><h2 id=social>Social</h2><p>1 < 2 &lt;b&gt; </b> end</i></p></article>", "Social\n\n1 < 2 <b> end"),
        ("plain text only", "plain text only"),
        ("<p>cut off <a href='x", "cut off"),
        ("", ""),
    ],
)
def test_articles_of_single_pages(html, text):
    assert text_of(html) == text


def test_parts_that_most_pages_of_a_site_share_are_removed(extracted, words):
    rng = random.Random(1)
    said = lambda n: " ".join(rng.choices(words, k=n))
    template = "<div><p>Offers of the week</p><p>Page {0} of 60</p></div>"
    quote, articles, rows = said(12), {}, []
    for i in range(60):
        blocks = [said(20), quote if i % 4 == 0 else said(9), said(15)]
        articles[i] = "\n\n".join(blocks)
        body = "".join(f"<p>{b}</p>" for b in blocks)
        rows.append((i, f"https://Shop.example.com:80/{i}", f"<body>{template.format(i)}<div>{body}</div></body>"))
    # the same template on a small site, and copies of one page on another, stay
    few = [(100 + i, f"http://few.example.com/{i}", f"<div>{template.format(i)}</div><p>{said(9)}</p>") for i in range(5)]
    copies = [(200 + i, f"http://copy.example.com/{i}", f"<div><p>{quote}</p></div>") for i in range(30)]
    found = {r.page_id: r.text for r in extracted(rows + few + copies).collect()}
    assert {i: found[i] for i in articles} == articles
    assert all(found[i].startswith("Offers of the week\n\nPage") for i in range(100, 105))
    assert all(found[i] == quote for i in range(200, 230))
    assert len(found) == 95


def test_odd_pages_keep_their_rows(extracted, odd_texts):
    rows = [(i if i % 3 else None, None if i % 2 else "no address", t) for i, t in enumerate(odd_texts)]
    rows += [(7, "http://a.b/", "<p>same</p>")] * 3 + [(8, "http://a.b/", "<div>" * 5000 + "deep"), (9, "http://a.b/", "<b>x" * 20000), (10, "", "<" * 20000)]
    found = extracted(rows, least_pages=2).collect()
    assert len(found) == len(rows) and found[0].__fields__ == ["page_id", "url", "text", "n_chars"]
    assert all(r.n_chars == len(r.text) for r in found)
    assert [r.text for r in found if r.page_id == 7 and r.url] == ["same"] * 3
    assert extracted([]).count() == 0
