"""Verdicts by rule, by equivalent address, and for odd addresses."""

from frothguard.llm.url_filter import judge_urls, page_links


def test_rules_and_equivalent_addresses(spark):
    canonical = '<head><link href="{}" rel="canonical"></head>'
    refresh = "<META HTTP-EQUIV=refresh content='0; url={}'>"
    cases = [
        ("http://a.Example.org/es/x", "", "example.org/es/", "block"),
        ("http://example.org/en/12?q", "", "example.org/en/1", "block"),
        ("http://x.org/en/12", "", "org/", "allow"),
        ("http://x.org", "", None, "allow"),
        ("http://myorg/es/", "", None, "allow"),
        ("http://b.net/1", canonical.format("http://c.com/de/1"), None, "block"),
        ("https://b.net/2#top", refresh.format("/1/"), None, "block"),
        ("http://d.net/1", canonical.format("http://c.com/de/7"), None, "allow"),
        ("http://d.net/2", refresh.format("http://d.net/1"), None, "allow"),
        ("http://c.com/fr/5", canonical.format("1") + refresh.format("//d.net/2"), "com/fr/", "allow"),
        ("http://c.com/de/5", "", "com/de/", "block"),
        (None, None, None, "allow"),
        ("http://e.net/1", canonical.format("/login?next=http://c.com/de/1"), None, "allow"),
        ("http://f.net/a?x=1&y=2", canonical.format("http://c.com/de/8"), None, "block"),
        ("http://f.net/2", canonical.format("http://f.net/a?x=1&amp;y=2"), None, "block"),
        ("http://f.net/a", canonical.format("?x=1&#38;y=2"), None, "block"),
        ("http://f.net/b/c/d", refresh.format("../../2"), None, "block"),
        ("http://g.net/1", canonical.format("mailto:x@c.com"), None, "allow"),
        ("no address", canonical.format("/x"), None, "allow"),
    ]
    rows = [(i, url, html, "k", i) for i, (url, html, *_) in enumerate(cases)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, rule string, node int")
    got = judge_urls(spark, pages, page_links(pages)).collect()
    assert len(got) == len(cases) + 1 and all(row.node == row.page_id for row in got)
    for row in got:
        assert (row.rule, row.verdict) == cases[row.page_id][2:], cases[row.page_id]
    hosts = {r.page_id: (r.host, r.path) for r in got}
    assert hosts[0] == ("a.example.org", "/es/x") and hosts[1] == ("example.org", "/en/12") and hosts[11] == hosts[len(cases) - 1] == ("", "")
    assert judge_urls(spark, pages.limit(0), page_links(pages.limit(0))).count() == 0
