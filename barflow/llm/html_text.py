"""The main text of web pages, found with a style tree per site.

Pages of a host share templates. Merging their element trees shows, for each branch, how its
content and its presentation (the tags below it) vary from page to page. What hardly varies, in
terms of entropy, is part of the template, such as a notice or a teaser; what differs is the
page's own. Branches of low importance are removed from every page.

Markup that states its role counts as well: navigation, footers, forms, adverts, comments and the
like are always removed, and when a page marks its article, its main text lies within. There a
branch is template only if it hardly ever varies, and headings are the author's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barflow.llm.stage import materialize, with_other_columns

#: Branches whose importance, from 0 to 1, is lower are removed, if at least so many different
#: pages of the site have them. Fewer cannot tell a template from texts that happen to agree.
LEAST_IMPORTANCE, LEAST_PAGES = 0.5, 5

#: The same for branches within a marked article. Passages that recur next to others stay.
LEAST_MAIN_IMPORTANCE = 0.1

#: Elements whose content is never text of the page.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "iframe", "svg", "object", "canvas"}
#: Elements that hold something other than the article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: Elements that never have an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line; all others part blocks of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out, and those that they do not reach beyond.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BOUNDS = {"ul", "ol", "dl", "table", "div", "section", "td", "th", "article", "main"}
#: Elements that mark the article.
MAIN = {"article", "main"}

#: Elements that hold the whole page or its main part, whatever their names say.
WHOLE = {"html", "body", "main"}

#: Names in class, id or role attributes that mark something other than the article. Only whole
#: names count: has-sidebar or search-results say something about an article's surroundings.
ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav(?:bar|igation)?|side-?bar|footer|masthead|breadcrumbs?|cookies?|consent"
    r"|notice|alert|popup|modal|newsletter|subscri\w+|share|sharing|social|comments?|disqus|repl(?:y|ies)|related|widget|login|search)"
)
ASIDE_NAMES = re.compile(rf"(?<!\S){ASIDE_WORD}(?:[_-]{ASIDE_WORD})*(?!\S)")
TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BRANCHES = "array<struct<path:string,style:int,text:string,main:boolean,heading:boolean>>"


def branches(html: str) -> list[dict]:
    """Text-bearing branches of a page in page order, without hidden parts and asides.

    ``path`` is a checksum of the elements above the text, ``style`` one of the tags inside,
    ``main`` says whether the page marks the branch as its article, and ``heading`` whether it
    stands in a heading.

    Articles inside an aside are comments or teasers, unless the page has no other article and
    they hold more than the rest of its main text: then the aside is what contains the article.
    """
    found, inside, outside = _branches(html, False)
    if inside and not outside:
        other, *_ = _branches(html, True)
        size = lambda page: sum(len(b["text"]) for b in page if b["main"])
        if size(other) > 2 * size(found):
            return other
    return found


def _branches(html: str, enter: bool) -> tuple[list[dict], bool, bool]:
    """The branches, and whether there are articles inside and outside of asides. ``enter`` says
    whether those inside are read."""
    inside = outside = False
    found: list[dict] = []
    open_: list[tuple[str, int, bool, bool]] = []  # tag, path, is it skipped, is it main
    times: Counter[str] = Counter()  # how often each tag is open
    parts: list[str] = []
    tags: list[str] = []

    def close_branch() -> None:
        text = " ".join("".join(parts).split())
        if text:
            path, main = (f"{open_[-1][1]:x}", open_[-1][3]) if open_ else ("", False)
            found.append({"path": path, "style": crc32(" ".join(tags).encode()) >> 1, "text": text, "main": main, "heading": any(times[h] for h in HEADINGS)})
        parts.clear()
        tags.clear()

    def close(name: str, bounds: Collection[str] = ()) -> None:
        """Close the innermost element ``name`` with all that it holds, unless a bound is nearer."""
        if times[name]:
            depth = len(open_) - 1
            while open_[depth][0] != name:
                if open_[depth][0] in bounds:
                    return
                depth -= 1
            times.subtract(x[0] for x in open_[depth:])
            del open_[depth:]

    at = 0
    while at < len(html):
        tag = TAG.search(html, at)
        if not (open_ and open_[-1][2]):
            parts.append(unescape(html[at : tag.start() if tag else len(html)]))
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close_branch()
        else:
            tags.append(name)
        if tag[1]:
            close(name)
        elif name not in VOID and not tag[3].endswith("/"):
            if name not in INLINE:  # no block stands within a paragraph
                close("p", BOUNDS)
            if name in UNCLOSED:
                close(name, BOUNDS - {name})
            names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3])).lower()
            above = open_[-1] if open_ else ("", 0, False, False)
            # Within an article, the name of a heading or of words in a line is no reason to drop them.
            holds = name not in WHOLE and (name != "article" or times[name]) and not (above[3] and (name in INLINE or name in HEADINGS))
            named = holds and bool(ASIDE_NAMES.search(names))
            aside = name in HIDDEN or name in ASIDE or named or (name == "header" and not above[3])
            skipped = above[2]
            if name in MAIN and not any(times[x] for x in HIDDEN):
                inside, outside = inside or skipped, outside or (name == "article" and not skipped)
                skipped = skipped and not enter
            path = above[1] if name in INLINE else xxh64_intdigest(f"{name}.{names}", above[1])
            open_.append((name, path, skipped or aside, above[3] or name in MAIN))
            times[name] += 1
            if name in ("script", "style"):  # their text is not markup
                end = re.compile(f"</{name}", re.I).search(html, at)
                at = end.start() if end else len(html)
    close_branch()
    return found, inside, outside


def _importance(pages: DataFrame) -> DataFrame:
    """(host, path, main, importance) of the branches in each host's style tree.

    Importance is the greater of the entropies of content and presentation over the host's
    different pages, relative to the largest possible one. Copies of a page, or of its marked
    article, count once, as they say nothing about the template. Left out are headings within
    marked articles, and branches on fewer than ``LEAST_PAGES`` pages.
    """
    marks = lambda some: F.transform(some, lambda b: F.struct(b["path"].alias("path"), F.xxhash64(b["text"]).alias("text"), b["style"].alias("style"), b["main"].alias("main")))
    article = F.filter("branches", lambda b: b["main"])
    page = F.xxhash64(F.when(F.size(article) > 0, article).otherwise(F.col("branches")))
    judged = F.filter("branches", lambda b: ~(b["main"] & b["heading"]))
    different = pages.select("host", page.alias("page"), marks(judged).alias("marks")).dropDuplicates(["host", "page"])
    seen = materialize(different.select("host", "page", F.inline("marks")), "site-branches")

    def entropy(what: str) -> DataFrame:
        counts = seen.groupBy("host", "path", what).count()
        total = F.sum("count")
        spread = F.log2(total) - F.sum(F.col("count") * F.log2("count")) / total
        return counts.groupBy("host", "path").agg(F.when(total > 1, spread / F.log2(total)).otherwise(1.0).alias(what))

    shared = seen.groupBy("host", "path").agg(F.count_distinct("page").alias("n_pages"), F.first("main").alias("main"))
    both = shared.where(F.col("n_pages") >= LEAST_PAGES).join(entropy("text"), ["host", "path"]).join(entropy("style"), ["host", "path"])
    return both.select("host", "path", "main", F.greatest("text", "style").alias("importance"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html, ...) with ``text``, the main text, in place of ``html``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by one space. A null or empty page has an empty text. Pages without a host in
    their url, or with a null url, form one site. Other columns are kept.
    """
    return with_other_columns(_main_texts, pages, ("page_id", "url", "html"))


def _main_texts(pages: DataFrame) -> DataFrame:
    keep = [c for c in pages.columns if c != "html"]
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("style", pa.int32()), ("text", pa.string()), ("main", pa.bool_()), ("heading", pa.bool_())]))
        for batch in batches:
            column = pa.array([branches(html or "") for html in batch.column("html").to_pylist()], kind)
            yield batch.drop_columns(["html"]).append_column("branches", column)

    source = pages.select(*keep, host.alias("host"), "html")
    schema = source.drop("html").withColumn("branches", F.lit(None).cast(BRANCHES)).schema
    parsed = materialize(source.mapInArrow(run, schema), "page-branches")

    least = F.when(F.col("main"), LEAST_MAIN_IMPORTANCE).otherwise(LEAST_IMPORTANCE)
    template = _importance(parsed).where(F.col("importance") < least)
    # Written first, so that its size is known: while it is small, no text has to be shuffled.
    template = materialize(template.groupBy("host").agg(F.collect_set("path").alias("template")), "site-templates")
    marked = F.exists("branches", lambda b: b["main"])
    own = lambda b: ~F.coalesce(F.array_contains("template", b["path"]), F.lit(False))
    kept = F.filter("branches", lambda b: own(b) & (b["main"] | ~F.col("marked")))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text")
    return parsed.withColumn("marked", marked).join(template, "host", "left").select(*keep, text)
