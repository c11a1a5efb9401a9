"""Main text of web pages by comparing each page with its nearest neighbours.

Pages of a host are ordered by URL path.  Each page's text blocks are aligned
with those of the neighbouring pages by their longest common subsequence.
What they share is the site's template if most pages of the host repeat it,
and otherwise the text of a page that has copies.  Markup that names its role
settles the rest: menus, forms, adverts and comments are left out even if no
other page repeats them, and so is what stands outside an article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from routewise.functions.sizing import broadcast_if_small
from routewise.llm.shared import dealt_in_order, settled, slices, stored

#: Elements that never hold page text.
SILENT = frozenset("head title script style noscript template svg math iframe object canvas select textarea".split())
#: Elements around the text of a page.
CHROME = frozenset("nav header footer aside form menu dialog button".split())
ARTICLE = frozenset("article main".split())
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; anything else ends it, closed or not.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
_LIST_STOPS = frozenset("article aside blockquote dl fieldset form main menu nav ol section table td th ul".split())
#: Start tags that end an open element whose end tag was left out: the elements they end, and those they can't reach beyond.
IMPLIED_ENDS = {
    **dict.fromkeys("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split(),
                    [(frozenset(["p"]), frozenset("button caption object table td template th".split()))]),
    "body": [(frozenset(["head"]), frozenset())],
    **dict.fromkeys(("td", "th"), [(frozenset("td th".split()), frozenset("table template tr".split()))]),
    "tr": [(frozenset("caption colgroup td th tr".split()), frozenset("table template".split()))],
    **dict.fromkeys("colgroup tbody tfoot thead".split(),
                    [(frozenset("caption colgroup tbody td tfoot th thead tr".split()), frozenset("table template".split()))]),
    **dict.fromkeys(("rp", "rt"), [(frozenset("rp rt".split()), frozenset(["ruby"]))]),
    "option": [(frozenset(["option"]), frozenset(["datalist"]))],
}
IMPLIED_ENDS["li"] = [(frozenset(["li"]), _LIST_STOPS), *IMPLIED_ENDS["li"]]
for _term in ("dd", "dt"):
    IMPLIED_ENDS[_term] = [(frozenset("dd dt".split()), _LIST_STOPS), *IMPLIED_ENDS[_term]]
#: Different pages a host needs before what they repeat counts as template even inside an article.
ARTICLE_PAGES = 4
#: Classes, ids and roles that mark what surrounds the text.
ROLES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
                  "contentinfo disqus menu modal navbar navigation newsletter notice popup promo related reply replies respond "
                  "search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
#: Words that may stand beside one of ROLES in a longer name, such as "cookie-banner" or "left-sidebar-2".
PARTS = frozenset("area bar block bottom box button buttons container content footer form global header inner item items left line links list main "
                  "media message nav outer overlay page panel post posts primary right row secondary section side site slot thread top unit widget wrap "
                  "wrapper".split())


def is_surroundings(names: str) -> bool:
    """Whether one of the class names, ids or roles says that an element isn't page text.

    All words of such a name must fit: "share-buttons" does, but "share-enabled", "ad-free" and "search-results" describe something else.
    """
    for name in names.lower().split():
        words = {word for word in re.split(r"[_-]+", name) if word and not word.isdigit()}
        if words & ROLES and words <= ROLES | PARTS:
            return True
    return False


class BlockReader(HTMLParser):
    """Collects text blocks as ``(text, in_article, in_chrome)`` in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self.open: list[tuple[str, str]] = []  # element and what it starts: "", silent, chrome or article
        self.pieces: list[str] = []
        self.depth = {"silent": 0, "chrome": 0, "article": 0}

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.depth["article"] > 0, self.depth["chrome"] > 0))
        self.pieces = []

    def kind_of(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        if tag in SILENT:
            return "silent"
        if tag in CHROME and not (tag == "header" and self.depth["article"]):
            return "chrome"
        if tag in ARTICLE:
            return "article"
        names = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attributes)
        return "chrome" if tag not in ("html", "body") and (hidden or is_surroundings(names)) else ""

    def close_from(self, at: int) -> None:
        """Close the open elements from position ``at`` on."""
        if any(kind and tag not in INLINE for tag, kind in self.open[at:]):
            self.end_block()
        for _, kind in self.open[at:]:
            if kind:
                self.depth[kind] -= 1
        del self.open[at:]

    def close_implied(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends without an end tag."""
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self.close_from(len(self.open) - 1)
        for ended, stops in IMPLIED_ENDS.get(tag, ()):
            found = None
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in stops:
                    break
                if self.open[at][0] in ended:
                    found = at
            if found is not None:
                self.close_from(found)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self.end_block()
        self.close_implied(tag)
        if tag in VOID:
            return
        kind = self.kind_of(tag, attributes)
        if kind and tag in INLINE:  # a counter or label within a sentence, which goes on after it
            kind = "silent"
        self.open.append((tag, kind))
        if kind:
            self.depth[kind] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        # An inline end tag doesn't close the blocks that it stands in.
        if at is None or tag in INLINE and any(name not in INLINE for name, _ in self.open[at:]):
            return
        self.close_from(at)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        if not self.depth["silent"]:
            self.pieces.append(data)


def read_blocks(html: str | None) -> list[tuple[str, bool, bool]]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def shared_blocks(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` on a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j in range(len(other) - 1, -1, -1):
        places[other[j]].append(j)
    ends: list[int] = []   # where the best common subsequence of each length ends in other
    chains: list[tuple] = []  # the same subsequence as a chain of positions in own
    for i, line in enumerate(own):
        for j in places.get(line, ()):
            length = bisect_left(ends, j)
            chain = (i, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[length], chains[length] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_blocks(blocks: list[tuple[str, bool, bool]]) -> list[int]:
    """Positions of the blocks that markup counts as text: an article's inside or, without one, all but menus and the like."""
    article = [i for i, (_, in_article, in_chrome) in enumerate(blocks) if in_article and not in_chrome]
    return article or [i for i, (_, _, in_chrome) in enumerate(blocks) if not in_chrome]


def block_table(pages: DataFrame) -> DataFrame:
    """``pages`` with ``hashes`` of all text blocks instead of ``html``, ``places`` and ``texts`` of the main ones, and whether these are an ``article``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            hashes, places, texts, articles = [], [], [], []
            for html in batch["html"].to_pylist():
                blocks = read_blocks(html)
                hashes.append(np.array([xxh64_intdigest(text.encode("utf-8", "replace")) for text, _, _ in blocks], np.uint64).view(np.int64))
                places.append(main_blocks(blocks))
                texts.append([blocks[i][0] for i in places[-1]])
                articles.append(any(blocks[i][1] for i in places[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"].cast(pa.int64()), batch["url"], batch["address"], batch["host"], pa.array(hashes, pa.list_(pa.int64())),
                 pa.array(places, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string())), pa.array(articles, pa.bool_())],
                ["page_id", "url", "address", "host", "hashes", "places", "texts", "article"])

    return pages.mapInArrow(run, "page_id long, url string, address string, host string, hashes array<long>, places array<int>, texts array<string>,"
                            " article boolean")


def usual_blocks(blocks: DataFrame) -> DataFrame:
    """``host``, its number of different ``pages``, and ``usual``: the blocks that more than two thirds of them hold.

    Copies of a page count once.  Hosts with a single page have no row.
    """
    different = stored(blocks.where(F.size("hashes") > 0).select("host", F.array_distinct("hashes").alias("hashes")).distinct())
    hosts = settled(different.groupBy("host").agg(F.count("*").alias("pages")).where("pages > 1"))
    counts = different.select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash").agg(F.count("*").alias("holders")).where("holders > 1")
    return (counts.join(broadcast_if_small(hosts), "host").where("holders * 3 > pages * 2")
            .groupBy("host").agg(F.first("pages").alias("pages"), F.collect_list("hash").alias("usual")))


def own_text(page: dict, neighbours: list[dict]) -> str:
    """The main blocks of ``page`` without the template.

    The template is what the page has in common with a neighbour, in the same
    order, and with most of its host (``hashes`` are null for other blocks).
    The second condition tells it from the text of a page that stands beside
    its own copy.  A page that has nothing else is kept whole.
    """
    own = [i for i, value in enumerate(page["hashes"]) if value is not None]
    template = set()
    for other in neighbours:
        shared = shared_blocks([page["hashes"][i] for i in own], [value for value in other["hashes"] if value is not None])
        template.update(own[i] for i in shared)
    return "\n".join([text for place, text in zip(page["places"], page["texts"]) if place not in template] or page["texts"])


def extract_main_text(pages: DataFrame, range_rows: int = 2048) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars``, one row per row of ``pages``.

    A page is compared with the pages before and after it on its host, in URL
    path order; a page alone on its host goes by its markup.  Null and empty
    pages give an empty text.  Pages of one path are ordered by query and then
    by ``page_id``; those without a URL count as one host.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(address, r"^[^/?]*", 0))
    # The number at the end keeps many pages of one address from meeting in one range.
    address = F.concat_ws(" ", address, F.lpad(F.coalesce("page_id", F.lit(0)).cast("string"), 20, "0"))
    pages = pages.select("page_id", "url", "html", address.alias("address"), host.alias("host"))
    blocks = stored(block_table(pages))
    blocks = blocks.join(broadcast_if_small(settled(usual_blocks(blocks))), "host", "left")
    # Only pages whose text may hold template send it to their neighbours; an article on a host with very few
    # pages doesn't, as a repeated passage says less than the markup there.
    blocks = blocks.withColumn("hashes", F.transform("hashes", lambda value: F.when(F.array_contains("usual", value), value)))
    framed = F.exists("places", lambda place: F.get("hashes", place).isNotNull()) & ~(F.col("article") & (F.col("pages") < ARTICLE_PAGES))
    blocks = blocks.withColumn("framed", F.coalesce(framed, F.lit(False)))
    text = F.array_join("texts", "\n")
    unframed = blocks.where("not framed").select("page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))
    blocks = blocks.where("usual is not null").withColumn("texts", F.when(F.col("framed"), F.col("texts")))
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None

        def finish(after: dict | None) -> list[dict]:
            if page is None or page["beside"] or not page["framed"]:
                return []
            text = own_text(page, [x for x in (before, after) if x and (x["part"], x["host"]) == (page["part"], page["host"])])
            return [{"page_id": page["page_id"], "url": page["url"], "text": text, "n_chars": len(text)}]

        for batch in slices(batches, "texts"):
            rows = []
            for after in batch.to_pylist():
                rows += finish(after)
                before, page = page, after
            yield pa.RecordBatch.from_pylist(rows, kinds)
        yield pa.RecordBatch.from_pylist(finish(None), kinds)

    compared = dealt_in_order(blocks.select("page_id", "url", "address", "host", "hashes", "places", "texts", "framed"),
                              "address", range_rows, "page_id", "url", "hashes", both_sides=True)
    return unframed.union(compared.select("page_id", "url", "host", "hashes", "places", "texts", "framed", "part", F.expr("ahead or behind").alias("beside"))
                          .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
