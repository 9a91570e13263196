"""Main text of web pages, by the contiguous region that scores best.

A page is read as a row of words and tags.  A word scores 1.  A tag costs more the
more frequent it is outside articles than inside, which is counted over all pages
that mark their own article.  One scan finds the stretch with the highest sum.  Menus,
forms, adverts, comments and the like never count, also within the stretch.

A NULL or empty page has an empty text.  Broken markup is read to its end: an open tag
ends the page, an unclosed element ends with its parent.  Of stretches with equal sums
the first one wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that flow within a line; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
ASIDE = frozenset("nav header footer aside form script style noscript template iframe button select textarea dialog "
                  "menu svg canvas object audio video head title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that mark the article.
ARTICLE = frozenset(("article", "main"))
_CELL, _ROW = frozenset(("p", "td", "th")), frozenset(("p", "td", "th", "tr"))
_TERM = frozenset(("p", "dt", "dd"))
#: Elements that may lack an end tag, by the start tags that end them.
CLOSES = {"p": frozenset("p"), "li": frozenset(("p", "li")), "dt": _TERM, "dd": _TERM, "td": _CELL, "th": _CELL, "tr": _ROW,
          "thead": _ROW | {"thead", "tbody"}, "tbody": _ROW | {"thead", "tbody"}, "tfoot": _ROW | {"thead", "tbody"},
          "option": frozenset(("option",)), "optgroup": frozenset(("option", "optgroup"))}
_WORDS = (r"ads?|adsbygoogle|advert\w*|alerts?|pagination|pager|reply|replies|banner|sponsor\w*|promo\w*|"
          r"cookies?|consent|notices?|popup|modal|sidebar|menu|nav\w*|breadcrumbs?|footer|comments?|disqus|share|social|related|newsletter|subscribe|complementary|contentinfo|search")
_PARTS = (r"site|page|area|list|box|bar|block|container|wrapper|widget|section|form|posts?|articles?|links|buttons?|icons|media|"
          r"left|right|top|bottom|slot|unit|item|thread|\d+")
_HEADERS = r"header|masthead"


def _names(words: str) -> re.Pattern:
    """Names in a class, id or role that mark something else than the article, as "ad" or "comment-list" do.

    Others that only hold such a word, as "has-sidebar" or "related-work", say nothing.
    """
    return re.compile(rf"(?:(?:{_PARTS})[-_]+)*(?:{words})(?:[-_]+(?:{words}|{_PARTS}))*", re.I)


_ASIDE_NAME = _names(_WORDS)
#: An article's own header holds its title, so headers are named so only outside of articles.
_ASIDE_NAME_OUTSIDE = _names(f"{_WORDS}|{_HEADERS}")
_ASIDE_WORD = re.compile(f"{_WORDS}|{_HEADERS}", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<""", re.S)
#: Most that a tag costs, also one that was never counted.  Short paragraphs of an article that is
#: built from tags seen elsewhere must outweigh it.
MOST = 5.0
#: Cost of a tag that is as frequent in articles as elsewhere.
LEAST = 0.1
_OTHER = "other"
_KNOWN = INLINE | RAW | VOID | ASIDE | ARTICLE | frozenset(
    "html body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th figure "
    "figcaption address details summary fieldset center".split())


def named_aside(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element's class, role or id marks something else than the article.

    Within an article, an id is a link target; only that of a div counts.
    """
    if name in ARTICLE or name in ("html", "body") or not _ASIDE_WORD.search(attributes):
        return False
    kinds = ("class", "role") if inside and name != "div" else ("class", "role", "id")
    names = _ASIDE_NAME if inside or name in HEADINGS else _ASIDE_NAME_OUTSIDE
    return any(names.fullmatch(x) for m in _ATTRIBUTE.finditer(attributes) if m[1].lower() in kinds
               for x in (m[2] or m[3] or m[4] or "").split())


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(tag, text, in an article, set aside) in page order; one of tag and text is empty.

    End tags start with a slash.  A form or an element set aside by its name counts after all if it holds
    the page's main element or first article.
    """
    at, size = 0, len(page)
    found: list[tuple[str, str, bool, int]] = []
    open_: list[tuple[str, bool, int]] = []
    depth: Counter = Counter()
    # regions: 0 is the page, 1 all that is always set aside, others may turn out to hold the article
    asides, parents = [False, True], [0, 0]
    article_seen = False
    while at < size:
        m = _TOKEN.match(page, at)
        at = m.end()
        name = (m[2] or "").lower()
        inside, region = open_[-1][1:] if open_ else (False, 0)
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                found.append(("", m[0], inside, region))
        elif m[1]:
            if depth[name]:
                left = depth[name] - 1
                while depth[name] > left:
                    depth[open_.pop()[0]] -= 1
            found.append(("/" + name, "", inside, region))
        else:
            found.append((name, "", inside, region))
            if name in VOID or m[3].endswith("/"):
                continue
            if name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
                at = end.end() if end else size
                continue
            while open_ and open_[-1][0] in CLOSES.get(name, ()):
                depth[open_.pop()[0]] -= 1
            inside, region = open_[-1][1:] if open_ else (False, 0)
            depth[name] += 1
            if name in ARTICLE and region != 1 and (name == "main" or not article_seen):
                article_seen = article_seen or name == "article"
                outer = region
                while asides[outer]:
                    asides[outer] = False
                    outer = parents[outer]
            elif name in ASIDE and name != "form" and not (name == "header" and inside):
                region = 1
            elif region != 1 and (name == "form" or m[3] and named_aside(name, m[3], inside)):
                asides.append(True)
                parents.append(region)
                region = len(asides) - 1
            open_.append((name, inside or name in ARTICLE, region))
    for i in range(2, len(asides)):
        asides[i] = asides[i] or asides[parents[i]]
    for tag, text, inside, region in found:
        yield tag, text, inside, asides[region]


def _plain(tag: str) -> str:
    return tag if tag.lstrip("/") in _KNOWN else _OTHER


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """Text of the best stretch; blocks are joined by one space."""
    pieces: list[str] = []
    best = total = 0.0
    start, found = 0, (0, 0)
    for tag, text, _, aside in tokens(page or ""):
        if tag:
            total -= costs.get(_plain(tag), MOST)
            if tag.lstrip("/") not in INLINE:
                pieces.append(" ")
        elif not aside:
            text = unescape(text)
            total += len(text.split())
            pieces.append(text)
        if total <= 0:
            total, start = 0.0, len(pieces)
        elif total > best:
            best, found = total, (start, len(pieces))
    return " ".join("".join(pieces[slice(*found)]).split())


def learn_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Words that each tag costs, from all pages that mark an article.

    The tags counted are a fixed list, so the caller gets a few hundred numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                html = page.as_py()
                if "<article" in html or "<main" in html:
                    counts.update((_plain(tag), inside) for tag, _, inside, _ in tokens(html) if tag)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.bool_()),
             pa.array(list(counts.values()), pa.int64())], ["tag", "inside", "n"])

    sums = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html")).mapInArrow(
        run, "tag string, inside boolean, n bigint").groupBy("tag", "inside").agg(F.sum("n").alias("n")).collect()
    counts = {(r.tag, r.inside): r.n for r in sums}
    if not counts:
        return {x + t: LEAST for t in _KNOWN - ASIDE - {"div", "section", "body", "html"} for x in ("", "/")}
    return {t: min(MOST, max(LEAST, (counts.get((t, False), 0) + 0.1) / (counts.get((t, True), 0) + 0.1) - 1))
            for t, _ in counts}


def extract(pages: DataFrame, costs: dict[str, float], html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The same rows with the main text in place of the markup."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html_col).cast("string").alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), costs) for p in batch.columns[-1]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return source.mapInArrow(run, source.schema)


def page_text_report(pages: DataFrame) -> DataFrame:
    texts = extract(pages.select("page_id", "url", "html"), learn_costs(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
