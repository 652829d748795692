"""Main text of made-up pages with and without declared parts."""

from frothguard.llm.page_text import Page, branches, extract_text, main_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=/x>Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title {0}</h1><p><b>One &amp; {0}.<br><p>Two&nbsp; <i>th</i>ree
four</p><div class="ad">Buy</div><form>Mail <input></form><section id="comments"><article>Nice</article></section></article>
<aside>Side</aside><!-- note --><footer>&copy; site</footer></body></html>"""


def main_text(html):
    return "\n".join(text for _, text in main_blocks(Page(html)))


def test_declared_parts():
    assert main_text(PAGE.format("a")) == "Title a\nOne & a.\nTwo three four"
    assert main_text("<p>a<p>b &lt;c&gt; <span class='share'>x</span>d<li>e") == "a\nb <c> d\ne"
    assert main_text("no markup < here") == "no markup < here"
    assert main_text("") == main_text("<nav>only menu") == ""


def test_names_on_the_layout_around_an_article():
    text = "<p>Story</p><div class='share-bar'>Share</div>"
    comments = "<ol class=comment-list><li class=comment><article class=comment-body>Nice</article></li></ol>"
    for page in (
        f"<div class='content-sidebar-wrap'><main><article>{text}</article></main><div class=sidebar>Side</div></div>",
        f"<div class='has-sidebar'><article>{text}</article>{comments}</div>",
        f"<main><div class='has-sidebar'><article>{text}</article></div></main>",
        f"<article class='post comments-open'>{text}</article>{comments}",
        f"<div class=txt>{text}</div>{comments}",
    ):
        assert main_text(page) == "Story", page


def test_deeply_nested_pages_stay_small():
    # made-up pages of elements that are never closed
    for tag in ("<div class=menu>", "<x>", "<div>"):
        page = Page(f"{tag}a" * 20000)
        assert len(page.blocks) == 20000 and max(len(chain) for (chain, *_), _ in page.blocks) == 100
        assert len(branches(page)) <= 101


def test_furniture_is_learned_from_the_site(spark):
    plain = "<body><div class=top>Our shop since 1999</div><div class=txt><p>Story {0}</p><p>More of {0}</p></div></body>"
    same = "<body><div class=txt><p>Always the same</p></div></body>"
    rows = [(i, f"http://a.com/{i}", plain.format(i), "x") for i in range(9)]
    rows += [(20 + i, f"http://b.com/{i}", same, "x") for i in range(6)]
    rows += [(40, None, None, None), (41, "http://a.com/", "", None), (None, "http://c.com", "<p>w " + "y " * 200000, None)]
    pages = spark.createDataFrame(rows + rows[-2:-1], "page_id long, url string, html string, text string")
    got = extract_text(spark, pages).collect()
    assert len(got) == len(rows) + 1
    texts = {r.page_id: r.text for r in got}
    assert all(texts[i] == f"Story {i}\nMore of {i}" for i in range(9))
    assert all(texts[20 + i] == "Always the same" for i in range(6))
    assert texts[40] == texts[41] == "" and len(texts[None]) == 400001
    assert extract_text(spark, pages.limit(0)).count() == 0


def test_copies_and_common_headings_stay_in_declared_articles(spark):
    page = "<nav>Menu {0}</nav><article><h2>Ingredients</h2><p>{1}</p></article><div class=ad>Buy {0}</div>"
    stories = ["Copied"] * 90 + [f"Story {i}" for i in range(10)]
    rows = [(i, f"http://a.com/{i}", page.format(i, story), i) for i, story in enumerate(stories)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _host int")
    got = {r.page_id: r.text for r in extract_text(spark, pages).where("_host = page_id").collect()}
    assert got == {i: f"Ingredients\n{story}" for i, story in enumerate(stories)}
