"""Main text of web pages, without the furniture that a host repeats on its pages.

A page's markup names its article and much of its furniture.  What lies outside both
is judged by suffix arrays over the token streams of the host's pages: runs of words
that several different pages share are boilerplate, the rest belongs to the text.
Each batch of pages has its own array; what the arrays tell about a run is added up
over the whole host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from starweave import session

RUN_TOKENS = 8  # shared words that make a run; a power of two
RUN_PAGES = 3  # different pages that must share it

# Where a block stands.  SET_ASIDE is an article within furniture: a teaser, unless the
# page has no other one.
ARTICLE, OPEN, FURNITURE, COMMENTS, SET_ASIDE = range(5)

# Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "iframe", "object", "svg",
          "canvas", "title", "head"}
# Elements that hold menus, page headers and footers, sidebars, notices and forms.
FURNITURE_TAGS = {"nav", "menu", "footer", "aside", "form", "dialog", "button", "select"}
# Words in a class, id or role that mark furniture.
FURNITURE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
                   "complementary", "contentinfo", "cookie", "cookies", "consent", "footer",
                   "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
                   "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
COMMENT_WORDS = {"comment", "comments", "disqus", "reply", "replies"}
# A name that begins so tells what a page has, not what the element is: has-sidebar, no-ads.
TRAITS = {"has", "is", "no", "not", "show", "with", "without"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Elements that a page may leave open; they never enclose others here.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody", "tfoot"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
                     r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    """A paragraph, heading, item or the like: its text, and where on the page it stands."""
    text: str
    place: int


def place_of(tag: str, attributes: str, around: int) -> int:
    """Where the content of an element stands, given where the element does."""
    if around == COMMENTS:
        return COMMENTS
    if tag in ("article", "main"):
        return SET_ASIDE if around in (FURNITURE, SET_ASIDE) else ARTICLE
    if around == FURNITURE and "=" not in attributes:
        return FURNITURE
    marked = tag in FURNITURE_TAGS or tag == "header" and around == OPEN
    if "=" in attributes and tag not in ("html", "body"):
        names = [name.split("-") for name in
                 " ".join(map("".join, _NAMES.findall(attributes))).lower().replace("_", "-").split()]
        words = {word for name in names if name[0] not in TRAITS for word in name}
        if not COMMENT_WORDS.isdisjoint(words):
            return COMMENTS
        marked = marked or not FURNITURE_WORDS.isdisjoint(words)
    return FURNITURE if marked else around


def page_blocks(page: str) -> list[Block]:
    """The page's blocks in order, without markup, scripts and styles.

    An element ends with its own end tag or that of an element around it.  An article
    within a form, a sidebar or the like is the page's text if there is no other one.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    around: list[tuple[str, int]] = []  # open elements and the place of what they hold
    still_open: Counter[str] = Counter()
    at, place = 0, OPEN

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, place))
        parts.clear()

    while found := _MARKUP.search(page, at):
        parts.append(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in HIDDEN and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            if end or tag not in ("head", "svg", "object"):
                at = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            if still_open[tag]:
                end_block()
                ended = ""
                while ended != tag:
                    ended = around.pop()[0]
                    still_open[ended] -= 1
                place = around[-1][1] if around else OPEN
        elif tag not in VOID and not attributes.endswith("/"):
            inner = place_of(tag, attributes, place)
            if inner != place or tag not in INLINE and tag not in LOOSE:
                end_block()
                around.append((tag, inner))
                still_open[tag] += 1
                place = inner
    parts.append(page[at:])
    end_block()
    aside = FURNITURE if any(b.place == ARTICLE for b in blocks) else ARTICLE
    for block in blocks:
        block.place = {SET_ASIDE: aside, COMMENTS: FURNITURE}.get(block.place, block.place)
    return blocks


def suffix_ranks(tokens: np.ndarray, width: int) -> np.ndarray:
    """Ranks of all suffixes by their first `width` tokens (a power of two); equal ones tie."""
    _, ranks = np.unique(tokens, return_inverse=True)
    step = 1
    while step < width:
        following = np.zeros(len(ranks), "i8")
        following[:-step or None] = ranks[step:] + 1 if len(ranks) > step else 0
        _, ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)
        step *= 2
    return ranks


def digest(host: str, words: list[str]) -> bytes:
    """Stands for these words on this host."""
    return blake2b(f"{host}\n{' '.join(words)}".encode("utf-8", "replace"), digest_size=16).digest()


def outside_words(blocks: list[Block]) -> list[str]:
    return [w for b in blocks if b.place != ARTICLE for w in b.text.split()]


def run_sightings(hosts: list[str], pages: list[list[str]], most: int | None = RUN_PAGES,
                  run: int = RUN_TOKENS) -> list[tuple[bytes, bytes]]:
    """Digests of runs and of different pages they stand on, at most `most` for each run.

    Pages of a host with the same words throughout are copies and count as one.
    """
    numbers: dict[str, int] = {}
    streams = [np.array([numbers.setdefault(w, len(numbers)) for w in page], "i8")
               for page in pages]
    names = [digest(host, page) for host, page in zip(hosts, pages)]
    copies: dict[bytes, int] = {}
    owner = [copies.setdefault(name, len(copies)) for name in names]
    known: dict[str, int] = {}
    host_numbers = [known.setdefault(host, len(known)) for host in hosts]
    sizes = np.array([len(s) + 1 for s in streams], "i8")
    # A token of its own ends every page, so no run goes from one page to the next.
    joined = np.concatenate([np.append(s, len(numbers) + i) for i, s in enumerate(streams)])
    page = np.repeat(np.arange(len(pages)), sizes)
    place = np.arange(len(joined)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(place + run < sizes[page])
    if not len(whole):
        return []
    ranks = suffix_ranks(joined, run)[whole] * len(known) + np.array(host_numbers)[page[whole]]
    source = np.array(owner)[page[whole]]
    order = np.lexsort((source, ranks))  # the suffix array
    new_rank = np.r_[True, np.diff(ranks[order]) != 0]
    new_page = new_rank | np.r_[True, np.diff(source[order]) != 0]
    upto = np.cumsum(new_page)
    nth = upto - upto[new_rank][np.cumsum(new_rank) - 1]
    found, name = [], b""
    for at in np.flatnonzero(new_page if most is None else new_page & (nth < most)):
        start = whole[order[at]]
        if new_rank[at]:
            words = pages[page[start]][place[start]:place[start] + run]
            name = digest(hosts[page[start]], words)
        found.append((name, names[page[start]]))
    return found


def shared_words(host: str, words: list[str], runs: set[bytes], run: int = RUN_TOKENS) -> np.ndarray:
    """Which words of a page lie in one of the runs."""
    shared = np.zeros(len(words), bool)
    for start in range(len(words) - run + 1 if runs else 0):
        if digest(host, words[start:start + run]) in runs:
            shared[start:start + run] = True
    return shared


def own_words(words: list[str], shared: np.ndarray, run: int = RUN_TOKENS) -> list[str]:
    """Words of a block without the shared runs in it.

    A shorter shared part stays, unless it is the whole block.
    """
    edges = np.flatnonzero(np.diff(np.r_[False, shared, False]))
    keep = np.ones(len(words), bool)
    for start, end in edges.reshape(-1, 2):
        if end - start >= min(run, len(words)):
            keep[start:end] = False
    return [w for w, k in zip(words, keep) if k]


def own_text(host: str, blocks: list[Block], runs: set[bytes]) -> str:
    """Main text of a page, without the runs.

    Text of an article stays whole, also where pages share it.  Furniture goes, but
    tells what is boilerplate elsewhere.  Of the rest the words stay that are the page's own.
    """
    shared, at = shared_words(host, outside_words(blocks), runs), 0
    texts = []
    for block in blocks:
        text = block.text
        if block.place != ARTICLE:
            words = text.split()
            text = " ".join(own_words(words, shared[at:at + len(words)]))
            at += len(words)
        if text and block.place != FURNITURE:
            texts.append(text)
    return "\n\n".join(texts)


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url",
               page: str = "html") -> DataFrame:
    """page_id, url and text of every page; NULL or text-free pages have an empty text.

    Every page is compared with all pages of its host by the words outside its article,
    which are stored first.  Then its blocks meet the runs that it shares.
    """
    def outside(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [outside_words(page_blocks(source or "")) for source in batch["page"]]
            yield pd.DataFrame({"host": batch["host"], "words": words})

    def sightings(batches: Iterable[pd.DataFrame], most: int | None) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = run_sightings(batch["host"].tolist(), [list(w) for w in batch["words"]], most)
            yield pd.DataFrame(found, columns=["run", "name"])

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [page_blocks(source or "") for source in batch["page"]]
            yield batch[["host", "row"]].assign(
                name=[digest(h, outside_words(b)) for h, b in zip(batch["host"], blocks)],
                blocks=[[b.text for b in x] for x in blocks], places=[[b.place for b in x] for x in blocks])

    def judged(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [own_text(host, [Block(*b) for b in zip(blocks, places)], set() if runs is None else set(runs))
                     for host, blocks, places, runs in zip(*(batch[c] for c in ("host", "blocks", "places", "runs")))]
            yield batch[["row"]].assign(text=texts)

    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[^/?#]*:)?//([^/?#]*)", 1))
    rows = pages.select(host.alias("host"), F.struct(page_id, url).alias("row"), F.col(page).alias("page"))
    path = session.scratch_path(spark, "page-words")
    rows.select("host", "page").mapInPandas(outside, "host string, words array<string>").write.parquet(path)
    seen = spark.read.schema("host string, words array<string>").parquet(path)

    pair = "run binary, name binary"
    # Repartitioned after they are grouped, so that Spark can split a frequent key of the other side.
    shared = (seen.mapInPandas(lambda b: sightings(b, RUN_PAGES), pair).distinct()
              .groupBy("run").count().where(F.col("count") >= RUN_PAGES).select("run").repartition("run"))
    runs = (seen.mapInPandas(lambda b: sightings(b, None), pair)
            .join(shared, "run").groupBy("name").agg(F.collect_set("run").alias("runs")).repartition("name"))
    parsed = (StructType([*rows.drop("page").schema.fields]).add("name", "binary")
              .add("blocks", ArrayType(StringType())).add("places", ArrayType(IntegerType())))
    return (rows.mapInPandas(parse, parsed).join(runs, "name", "left")
            .select("host", "row", "blocks", "places", "runs")
            .mapInPandas(judged, StructType([parsed["row"]]).add("text", "string")).select("row.*", "text"))
