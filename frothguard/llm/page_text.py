"""Main text of web pages, cleaned with a style tree of each site.

All pages of a host are merged into one tree of element paths. A branch whose content hardly varies
from page to page, while the pages themselves do, carries site furniture and is removed from every
page, but never from a declared article. Branches whose element or name states their use (menus, adverts, comments and so on) count as
unimportant from the start, and a declared article as the place of the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from frothguard.llm.storage import Scratch, sliced
from frothguard.llm.url_filter import host_of

LEAST_PAGES = 4  # a branch on fewer pages of a host can't be judged
LEAST_IMPORTANCE = 0.3  # variety of a branch's content as a part of the variety of whole pages
MOST_DEPTH = 100  # elements nested deeper belong to the branch at this depth

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
NOISE = set("""head title nav footer aside form script style noscript template button select option textarea iframe object
svg canvas dialog menu audio video""".split())
NOISE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog menu menubar form".split())
# Words in a class or id that name a branch's use.
NOISE_WORDS = set("""ad ads advert advertisement adverts adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr notice
notices popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus replies
share sharing social related recommended newsletter subscribe signup login search widget toolbar pagination pager""".split())
# Those that, standing alone, name a branch of other texts even where it holds articles.
SIDE_WORDS = set("""ad ads advert advertisement adverts adsense sponsor sponsored promo promotion comment comments disqus replies
related recommended""".split())
WORDS = re.compile(r"[a-z]+")
IMPLIED_END = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("article main section div body ul ol table td blockquote".split())


class Element(NamedTuple):
    """An open element. ``mark`` is the number of the innermost element, of those around it and itself, that a name marks as noise."""

    tag: str
    branches: tuple[int, ...] = ()  # those that it lies in, the outermost first
    noise: bool = False
    inside: bool = False  # an article
    silent: bool = False  # inline, and named as noise
    mark: int = 0


def branch_number(around: tuple[int, ...], name: str) -> int:
    """A 64-bit number for an element of this name within the branches around it."""
    above = around[-1] if around else 0
    return int.from_bytes(blake2b(f"{above} {name}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Page(HTMLParser):
    """Blocks of text with the chain of elements they lie in.

    A name such as "has-sidebar" can also stand on the layout around an article. So names around the
    articles that have the fewest of them don't count; more names around others, such as a list of
    comments, do.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()  # of the open elements
        self.found: list[tuple[Element, str]] = []
        self.words: list[str] = []
        self.articles: list[tuple[str, int]] = []
        # for each mark the one around it, and how many there are with itself; 0 stands for none
        self.around, self.depth = [0], [0]
        self.feed(html)
        self.close()
        self.end_block()
        own = [mark for tag, mark in self.articles if tag == "article"] or [mark for _, mark in self.articles]
        fewest = min((self.depth[mark] for mark in own), default=0)
        layout = {0}
        for mark in own:
            while self.depth[mark] <= fewest and mark not in layout:
                layout.add(mark)
                mark = self.around[mark]
        self.article = bool(own)
        self.blocks = [((e.branches, e.noise or e.mark not in layout, e.inside), text) for e, text in self.found]

    def end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.found.append((self.open[-1] if self.open else Element(""), text))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.end_implied(tag)
        if tag in VOID:
            return
        named = dict(attrs)
        label = f"{named.get('class') or ''} {named.get('id') or ''}".lower()
        around = self.open[-1] if self.open else Element("")
        main = tag in ("article", "main") or named.get("role") in ("main", "article")
        side = not SIDE_WORDS.isdisjoint(label.split())
        known = side if main else not NOISE_WORDS.isdisjoint(WORDS.findall(label)) and tag not in ("html", "body")
        stated = tag in NOISE or tag == "header" and not around.inside or named.get("role") in NOISE_ROLES or "hidden" in named
        # a known use outweighs the element, so a comment marked up as an article is no main text
        noise = around.noise or stated or side and tag not in ("html", "body")
        mark = around.mark
        if known and not noise:
            self.around.append(mark)
            self.depth.append(self.depth[mark] + 1)
            mark = len(self.around) - 1
        if main and not noise:
            self.articles.append(("main" if tag == "main" or named.get("role") == "main" else "article", mark))
        branches = around.branches
        if tag not in INLINE and len(branches) < MOST_DEPTH:
            branches += (branch_number(branches, " ".join([tag, *sorted(label.split())])),)
        silent = tag in INLINE and (around.silent or stated or known)
        self.tags[tag] += 1
        self.open.append(Element(tag, branches, noise, around.inside or (main and not noise), silent, mark))

    def close_from(self, k: int) -> None:
        self.tags.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def end_implied(self, tag: str) -> None:
        """Close the paragraph or item that a new block ends without a tag."""
        closes = IMPLIED_END.get(tag, {"p"} if tag not in INLINE else set())
        if not any(self.tags[t] for t in closes):
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in closes:
                self.close_from(k)
                break
            if self.open[k].tag in HOLDERS:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.tags[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                self.close_from(k)
                break
            if tag in INLINE and self.open[k].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        # an inline element with a stated use never adds to the block around it
        if self.open and self.open[-1].silent:
            return
        self.words.append(data)


def branches(page: Page) -> dict[int, bytes]:
    """A digest of the content of each branch of a page that no element or name marks; 0 is all of them."""
    found = {0: blake2b(digest_size=12)}
    for (chain, noise, _), text in page.blocks:
        if not noise:
            block = digest(text)
            for branch in (0, *chain):
                found.setdefault(branch, blake2b(digest_size=12)).update(block)
    return {branch: content.digest() for branch, content in found.items()}


def main_blocks(page: Page) -> list[tuple[tuple[int, ...], str]]:
    """Blocks that may be main text, with the branches that may be furniture.

    Where the page declares an article, these are its blocks, and none of their branches is furniture.
    """
    return [(() if inside else chain, text) for (chain, noise, inside), text in page.blocks if not noise and (inside or not page.article)]


def digest(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "replace"), digest_size=12).digest()


BLOCKS = pa.list_(pa.struct([("paths", pa.list_(pa.int64())), ("text", pa.string())]))
BRANCHES = pa.list_(pa.struct([("path", pa.int64()), ("content", pa.binary())]))


def parse_pages(source: str) -> Callable:
    """A task that reads each page once, from the column ``source``, into its blocks and a digest of each branch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, source):
            pages = [Page(html or "") for html in batch.column(source).to_pylist()]
            blocks = [[{"paths": chain, "text": text} for chain, text in main_blocks(p)] for p in pages]
            digests = [[{"path": path, "content": c} for path, c in branches(p).items()] for p in pages]
            articles = [digest("\n".join(b["text"] for b in own)) for own in blocks]
            made = {"_blocks": pa.array(blocks, BLOCKS), "_branches": pa.array(digests, BRANCHES), "_article": pa.array(articles, pa.binary())}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != source} | made)

    return run


def site_furniture(pages: DataFrame) -> DataFrame:
    """(_site, _paths): the unimportant branches of each host; ``pages`` has _host, _branches and _article.

    A branch's importance is the entropy of its content over the distinct articles that have it, as a
    part of the most it could be, compared with the same figure for whole pages. Copies of an article
    count once, or a host full of them would make its main text look like furniture. Contents are counted before they
    are gathered by branch, so a host with very many pages is no burden.
    """
    seen = pages.select("_host", "_article", F.inline("_branches")).distinct()
    counts = seen.groupBy("_host", "path", "content").count()
    total = F.sum("count")
    entropy = F.ln(total) - F.sum(F.col("count") * F.ln("count")) / total
    variety = counts.groupBy("_host", "path").agg(total.alias("pages"), (entropy / F.ln(F.greatest(total, F.lit(2)))).alias("variety"))
    branch, whole = variety.where(f"path <> 0 AND pages >= {LEAST_PAGES}"), variety.where("path = 0")
    both = branch.join(whole.select("_host", F.col("variety").alias("most")), "_host")
    low = both.where(f"most > 0 AND variety < {LEAST_IMPORTANCE} * most")
    return low.groupBy(F.col("_host").alias("_site")).agg(F.collect_list("path").alias("_paths"))


def extract_text(spark: SparkSession, pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without the html and with ``text``: blocks of main text, one to a line.

    White space within a block is one space and character references are decoded. Null and empty
    pages, and pages without main text, give an empty text. Pages without an address count as one
    site. Repeated rows stay. A column already named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    scratch = Scratch(spark, "page-text")
    # the caller's columns travel as one, so none of their names can clash
    rows = pages.select(F.struct(*kept).alias("_row"), host_of(F.col(url)).alias("_host"), F.col(html).alias("_html"))
    schema = StructType([f for f in rows.schema if f.name != "_html"])
    for name, kind in (("_blocks", BLOCKS), ("_branches", BRANCHES), ("_article", pa.binary())):
        schema = schema.add(name, from_arrow_type(kind))
    parsed = scratch.keep(rows.mapInArrow(parse_pages("_html"), schema))
    furniture = scratch.keep(site_furniture(parsed))
    joined = parsed.drop("_branches", "_article").join(furniture, F.col("_host") == F.col("_site"), "left")
    important = F.filter("_blocks", lambda b: ~F.coalesce(F.arrays_overlap(b.paths, "_paths"), F.lit(False)))
    return joined.select("_row.*", F.array_join(F.transform(important, lambda b: b.text), "\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
