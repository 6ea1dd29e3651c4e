"""Main text of web pages from the container that the pages of a host agree on.

Each page scores its containers by the text that their own blocks hold, leaving out links
and page furniture. Pages vote with these scores for generalised paths (tags and classes
from the root, without numbers), and the votes are added up by host. The path with most
votes wins, and so does every path that directly holds a solid share of the host's text.
Each page is then extracted from the containers on its host's winning paths, or else from
its own best one, each widened to the article around it, so that headline and lead stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.sinks import cut_lineage
from touchcredit.sources.tables import read_table

#: Most hosts whose winning paths (a few numbers each) are sent to every executor; with more, pages are joined by host.
MAX_BROADCAST_HOSTS = 1_000_000
#: Share of a host's text outside links with which a path wins besides the best one.
SOLID_SHARE = 0.2

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_CLASS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe noframes xmp".split())
_CONTAINERS = frozenset("article body div main section td".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address aside blockquote caption center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li nav ol p pre summary table tbody tfoot th thead tr ul".split())
#: Elements that are always page furniture, with everything inside.
_FURNITURE_TAGS = frozenset("aside button datalist dialog footer head menu nav object select svg template".split())
#: Words that mark likely furniture as an element's tag or in its class, id or role; forms are likely furniture too.
#: They do not count on an element with most of the page's text, such as a form or a "content has-sidebar" around it all.
_FURNITURE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus footer
    header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related reply replies
    respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
_COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: Within these elements a header belongs to the article and holds its headline.
_ARTICLES = frozenset("article main".split())
_FURNITURE_IN_ARTICLES = _FURNITURE_NAMES - {"header"}
#: Share of a page's text outside links above which an element is no furniture. Comments can outweigh a short article.
MOST, MOST_COMMENTS = 0.5, 0.9
#: An element of the left kind ends when one of the right kind begins inside it.
_CLOSED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_SCOPES = frozenset("article body div main section table td ul ol dl".split())


@dataclass
class _Element:
    tag: str
    parent: _Element | None
    path: int  # hash of the tags and names of the containers down to this one
    furniture: bool  # by its tag or one around it
    link: bool
    named: _Element | None = field(default=None, repr=False)  # the nearest element, from this one up, that is likely furniture
    most: float = MOST
    container: _Element | None = field(default=None, repr=False)
    titled: bool = False  # directly holds a main headline
    in_article: bool = False
    closable: _Element | None = field(default=None, repr=False)  # the nearest element, from this one up within its scope, that a later tag can end


def _open(tag: str, rest: str, parent: _Element | None) -> _Element:
    names = _NAME.findall(" ".join(map("".join, _CLASS.findall(rest))).lower()) if "=" in rest else []
    furniture = tag in _FURNITURE_TAGS
    if parent is None:
        element = _Element(tag, None, 0, furniture, tag == "a")
    else:
        element = _Element(tag, parent, 0, furniture or parent.furniture, tag == "a" or parent.link, parent.named, container=parent.container,
                           in_article=parent.in_article or tag in _ARTICLES, closable=None if tag in _SCOPES else parent.closable)
    if tag in _CLOSED_BY:
        element.closable = element
    words = _FURNITURE_IN_ARTICLES if element.in_article else _FURNITURE_NAMES
    if tag not in ("html", "body") and (tag == "form" or tag in words or not words.isdisjoint(names)):
        element.named = element
        element.most = MOST if _COMMENT_NAMES.isdisjoint(names) else MOST_COMMENTS
    if tag in _CONTAINERS:
        above = element.container.path if element.container else 0
        step = xxhash.xxh64_intdigest(" ".join([str(above), tag, *sorted(set(names))]).encode("utf-8", "surrogatepass"))
        element.path = step - (step >> 63 << 64)
        element.container = element
    elif tag == "h1" and element.container and not element.furniture and element.named is element.container.named:
        element.container.titled = True
    return element


def texts(page: str) -> list[tuple[_Element, str, int]]:
    """Element, decoded text and number of the block of every piece of text outside page furniture."""
    # Comments go first, so that the rest is weighed without them.
    return _without_named(_without_named(list(_texts(page)), MOST_COMMENTS), MOST)


def _without_named(pieces: list[tuple[_Element, str, int]], least: float) -> list[tuple[_Element, str, int]]:
    """``pieces`` outside elements that are likely furniture, of those that need a share of ``least`` or more to stay."""
    total, held = 0, {}
    named: list[_Element] = []  # outer ones first
    for element, text, _ in pieces:
        n = 0 if element.link else len(text.strip())
        total += n
        new, up = [], element.named
        while up and id(up) not in held:
            held[id(up)] = 0
            new.append(up)
            up = up.parent.named
        named += reversed(new)
        if element.named:
            held[id(element.named)] += n
    for e in reversed(named):
        if e.parent.named:
            held[id(e.parent.named)] += held[id(e)]
    out: set[int] = set()
    for e in named:
        if id(e.parent.named) in out or (e.most >= least and held[id(e)] <= e.most * total):
            out.add(id(e))
    return [piece for piece in pieces if id(piece[0].named) not in out]


def _texts(page: str) -> Iterator[tuple[_Element, str, int]]:
    """The same with what is only likely to be furniture."""
    here = _open("html", "", None)
    at, block = 0, 0
    unclosed: Counter[str] = Counter()  # elements from here up, by tag, so that a stray end tag need not look for its own

    def leave(element: _Element) -> _Element:
        """Close all elements from ``here`` up to ``element``."""
        up = here
        while up is not element.parent:
            unclosed[up.tag] -= 1
            up = up.parent
        return up

    while True:
        m = _TOKEN.search(page, at)
        if not here.furniture and (end := m.start() if m else len(page)) > at:
            yield here, html.unescape(page[at:end]), block
        if not m:
            return
        at = m.end()
        if not (tag := m["tag"]):
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            block += 1
        if m["end"]:
            if unclosed[tag]:
                element = here
                while element.tag != tag:
                    element = element.parent
                here = leave(element)
        elif tag == "br":
            if not here.furniture:
                yield here, " ", block
        elif tag in _RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            if end:
                at = _TOKEN.match(page, at).end()
        elif tag not in _VOID and tag != "html":
            ended, element = None, here.closable
            while element:
                if tag in _CLOSED_BY[element.tag]:
                    ended = element
                element = None if element.tag in _SCOPES else element.parent.closable
            if ended:
                here = leave(ended)
            here = _open(tag, m["rest"], here)
            unclosed[tag] += 1


def container_scores(pieces: list[tuple[_Element, str, int]]) -> dict[int, float]:
    """Score of each container: the length of its own text outside links, and half of what its inner containers own."""
    scores: dict[int, float] = defaultdict(float)
    for element, text, _ in pieces:
        own = element.container
        n = 0 if element.link or own is None else len(text.strip())
        if n:
            bonus = 1.25 if own.tag in ("article", "main") else 1.0
            scores[id(own)] += n * bonus
            if own.parent and own.parent.container:
                scores[id(own.parent.container)] += n / 2
    return scores


def _containers(pieces: list[tuple[_Element, str, int]]) -> dict[int, _Element]:
    found = {}
    for element, _, _ in pieces:
        c = element.container
        while c and id(c) not in found:
            found[id(c)] = c
            c = c.parent.container if c.parent else None
    return found


def votes(page: str | None) -> dict[int, tuple[float, float]]:
    """Share of a page's score, and of its text outside links, that each generalised path gets."""
    pieces = texts(page or "")
    scores, found = container_scores(pieces), _containers(pieces)
    held: dict[int, int] = defaultdict(int)
    for element, text, _ in pieces:
        if element.container and not element.link:
            held[id(element.container)] += len(text.strip())
    total, length = sum(scores.values()), sum(held.values())
    shares: dict[int, tuple[float, float]] = {}
    for k, score in scores.items():
        a, b = shares.get(found[k].path, (0.0, 0.0))
        shares[found[k].path] = a + score / total, b + held[k] / length
    return shares


def _whole(container: _Element) -> _Element:
    """The outermost article or titled container around ``container``; without such, the main element or itself."""
    around, up = [], container
    while up and up.tag != "body":
        around.append(up)
        up = up.parent.container if up.parent else None
    return next((c for c in reversed(around) if c.tag == "article" or c.titled), None) or next((c for c in around if c.tag == "main"), container)


def extract(page: str | None, paths: Collection[int] | None) -> str:
    """Blocks of text inside the containers on ``paths``, one a line; without such, inside the page's best container."""
    pieces = texts(page or "")
    found = _containers(pieces)
    winning = [c for c in found.values() if c.path in (paths or ())]
    if not winning and (scores := container_scores(pieces)):
        winning = [found[max(scores, key=scores.get)]]
    chosen = {id(_whole(c)) for c in winning} or set(found)
    inside: dict[int, bool] = {}
    for k, c in found.items():
        way = []
        while k not in inside and k not in chosen and c.parent and c.parent.container:
            way.append(k)
            c = c.parent.container
            k = id(c)
        inside |= dict.fromkeys([*way, k], inside.get(k, k in chosen))
    blocks: dict[int, list[str]] = defaultdict(list)
    for element, text, block in pieces:
        if inside[id(element.container)] if element.container else not found:  # pages can do without containers
            blocks[block].append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text by the consensus of each host's pages.

    Pages without a host vote together. Null and empty pages have an empty text; repeated
    rows vote as often as they come. Further columns are passed on, but text is replaced.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)", 1)
    site = F.xxhash64(host)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: dict[tuple[int, int], list[float]] = defaultdict(lambda: [0.0, 0.0])
            for s, page in zip(batch["site"], batch["html"]):
                for path, shares in votes(page).items():
                    for k, share in enumerate(shares):
                        total[s, path][k] += share
            yield pd.DataFrame([(*k, *v) for k, v in total.items()], columns=["site", "path", "votes", "held"])

    counted = pages.select(site.alias("site"), "html").mapInPandas(vote, "site long, path long, votes double, held double")
    counted = cut_lineage(counted.groupBy("site", "path").agg(F.sum("votes").alias("votes"), F.sum("held").alias("held")))
    best = counted.groupBy("site").agg(F.max_by("path", F.struct(F.round("votes", 6), "path")).alias("best"), F.sum("held").alias("all_held"))
    wins = (F.col("path") == F.col("best")) | (F.col("held") >= SOLID_SHARE * F.col("all_held"))
    winners = cut_lineage(counted.join(best, "site").where(wins).groupBy(F.col("site").alias("_site")).agg(F.collect_list("path").alias("_paths")))
    if winners.count() <= MAX_BROADCAST_HOSTS:
        winners = F.broadcast(winners)

    @F.pandas_udf("string")
    def main_text(html_pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([extract(page, None if found is None else set(found)) for page, found in zip(html_pages, paths)], dtype=object)

    names = [c for c in pages.columns if c != "text"]
    joined = pages.select(*names, site.alias("_key")).join(winners, F.col("_key") == F.col("_site"), "left")
    return joined.select(*names, main_text("html", "_paths").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
