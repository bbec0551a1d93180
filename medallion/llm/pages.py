"""Main text of web pages, by a site style tree.

Pages of one host share a template. Their element trees are merged by style
path (tags with their classes); a node whose content repeats from page to page,
or that always looks the same, is template, a node whose content differs is
article. Branches of low importance are cut from every page of the host. What
the mark-up itself declares (article, nav, a class like "sidebar") is honoured
first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from medallion.llm.common import keep, slices

# Elements that stay inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not text of the page and runs to their end tag.
RAW = frozenset("script style template noscript textarea title iframe svg select object canvas annotation annotation-xml".split())
# Elements that never hold the article; one in them is a teaser.
ASIDE_TAGS = frozenset("nav footer aside button dialog menu head".split())
# These do at times: many servers put the whole page into one form.
FORM_TAGS = frozenset(("form", "fieldset"))
# Whole names of classes, ids and roles. Names that articles use too, like "header" or "alert", are left to the style tree.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner sponsor sponsored promo promotion menu nav navbar navigation sidebar "
    "footer masthead cookie cookies popup modal comment comments reply replies respond disqus share sharing related breadcrumb "
    "breadcrumbs newsletter subscribe signup login pagination ad-container ad-slot ad-banner cookie-notice cookie-banner cookie-bar "
    "cookie-consent site-header site-footer page-footer site-nav main-nav main-menu nav-menu nav-links post-navigation comments-area "
    "comment-list comment-respond share-buttons social-share social-links related-posts related-articles newsletter-signup".split())
# In an article these name content as well, such as the dishes of a restaurant.
ARTICLE_NAMES = frozenset("menu banner promotion login navigation".split())
COMMENTS = frozenset("comment comments commentlist".split())
# Classes of these tell pages apart (a post's number, its topics), not parts of a page.
PER_PAGE_TAGS = frozenset("html body main article".split())
NUMBERED = re.compile(r"[-_][0-9]|[0-9]{3}")  # in names made for one item, such as "postid-17"
MAIN_TAGS = frozenset(("article", "main"))
# An open element of the key ends where one of the values begins.
CLOSES = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                         "section table ul".split()),
          "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "tbody", "tfoot"]),
          "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "head": frozenset(["body"])}
SCOPES = frozenset("table ul ol dl article section div body".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def is_boilerplate(names: set[str], inside: bool) -> bool:
    """Whether classes, ids or roles declare boilerplate; ``inside`` an article fewer names do, but any for comments."""
    if not inside:
        return not names.isdisjoint(BOILERPLATE_NAMES)
    return any(n in BOILERPLATE_NAMES and n not in ARTICLE_NAMES or
               not COMMENTS.isdisjoint(parts := n.split("-")) and parts[0] not in ("no", "has", "with", "without") for n in names)


class Block(NamedTuple):
    """A piece of text, or with a ``>`` after its path the child tags of an element without text of its own."""

    path: str
    text: str
    inside: bool  # the article
    aside: bool  # certainly boilerplate
    doubtful: tuple[int, ...]  # numbers of the elements around it that may be boilerplate


def blocks(page: str | None) -> Iterator[tuple[str, str, bool, bool]]:
    """Text blocks in page order as (style path, text, inside the article, boilerplate).

    Character references are decoded and white space is one space. An element
    without text of its own yields a block with its children's tags after a
    ``>`` in the path, which tells how the node looks. A form, or an element whose
    name declares boilerplate, is none if it is or holds the page's only article. Nor is
    a form with more than half of the page's text, or the largest such element if
    there is no other text.
    """
    articles: list[tuple[int, ...]] = []
    forms: set[int] = set()
    found = list(_marked_blocks(page, articles, forms))
    kept: set[int] = set()
    if len(articles) == 1 and not any(b.inside and not b.aside and not b.doubtful for b in found):
        kept.update(articles[0])
    sizes: Counter = Counter()
    for b in found:
        if not b.aside and not b.path.endswith(">"):
            sizes.update(dict.fromkeys((0, *b.doubtful), len(b.text)))
    kept.update(n for n in forms if 2 * sizes[n] > sizes[0])
    if sizes[0] and all(b.aside or b.path.endswith(">") or not kept.issuperset(b.doubtful) for b in found):
        kept.update(max((b.doubtful for b in found if not b.aside and not b.path.endswith(">")), key=lambda d: sizes[d[0]]))
    for b in found:
        yield b.path, b.text, b.inside, b.aside or not kept.issuperset(b.doubtful)


def _marked_blocks(page: str | None, articles: list[tuple[int, ...]], forms: set[int]) -> Iterator[Block]:
    """The blocks of a page. Notes the doubtful elements around and at each article, and which of them are forms."""
    page = page or ""
    stack: list[tuple] = []  # tag, style path, in article, aside, doubtful, child tags
    text: list[str] = []
    at = doubts = 0

    def flush() -> Iterator[Block]:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            yield Block(stack[-1][1], words, *stack[-1][2:5]) if stack else Block("", words, False, False, ())

    def close(down_to: int) -> Iterator[Block]:
        while len(stack) > down_to:
            _, path, inside, aside, doubtful, children = stack.pop()
            if children:
                yield Block(f"{path}>", " ".join(children), inside, aside, doubtful)

    while found := TAG.search(page, at):
        text.append(page[at:found.start()])
        at = found.end()
        end, tag, marks = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not end and not marks.rstrip().endswith("/"):
                done = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = done.end() if done else len(page)
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        yield from flush()
        if end:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    yield from close(depth)
                    break
            continue
        for depth in range(len(stack) - 1, -1, -1):
            if tag in CLOSES.get(stack[depth][0], ()):
                yield from close(depth)
                break
            if stack[depth][0] in SCOPES:
                break
        if stack:
            stack[-1][5].append(tag)
        if tag in VOID:
            continue
        classes, names = set(), set()
        for kind, *values in MARKS.findall(marks) if marks else ():
            own = next(filter(None, values), "").lower().replace("/", "_").split()
            names.update(n.replace("_", "-") for n in own)
            if kind.lower() != "id" and tag not in PER_PAGE_TAGS:
                classes.update(c for c in own if not NUMBERED.search(c))
        style = tag + "".join(f".{c}" for c in sorted(classes))
        _, path, inside, aside, doubtful, _ = stack[-1] if stack else ("", "", False, False, (), None)
        if tag in ASIDE_TAGS or (tag == "header" and not inside):
            aside = True
        elif tag not in ("html", "body") and (tag in FORM_TAGS or names and is_boilerplate(names, inside)):
            if inside:
                aside = True
            else:
                doubts += 1
                doubtful += (doubts,)
                if tag in FORM_TAGS:
                    forms.add(doubts)
        if tag == "main" and not inside:
            aside, doubtful = False, ()
        elif tag == "article" and not inside and not aside and doubtful:
            articles.append(doubtful)
        stack.append((tag, f"{path}/{style}", inside or tag in MAIN_TAGS, aside, doubtful, []))
    text.append(page[at:])
    yield from flush()
    yield from close(0)


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every style path of every host: (host, path, importance).

    For content, each distinct text of a node has the entropy of its spread over
    the host's pages, log(pages with it) / log(pages); importance is one minus
    the mean. For looks, importance is the entropy of the different child lists
    over log(pages), 1 if its host has one page. A branch is as important as the
    most important node in it.
    A host with a single page, which shows no repetition, borrows the importance
    that the path has over all hosts.
    """
    schema = "host string, path string, feature bigint, n bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2048):
            seen: Counter = Counter()
            for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                seen.update({(host, path, xxhash.xxh64_intdigest(text) >> 1) for path, text, _, out in blocks(page) if not out})
                seen[host, "", 0] += 1
            columns = list(zip(*((*k, n) for k, n in seen.items()))) or [[], [], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                  names=["host", "path", "feature", "n"])

    features = keep(pages.select("_host", "html").mapInArrow(run, schema)
                    .groupBy("host", "path", "feature").agg(F.sum("n").alias("n")), "style-tree")

    def importance(counts: DataFrame, *by: str) -> DataFrame:
        total = counts.where("path = ''").groupBy(*by).agg(F.sum("n").alias("_pages"))
        spread = counts.where("path != ''").groupBy(*by, "path").agg(
            F.sum("n").alias("_n"), F.sum(F.col("n") * F.log("n")).alias("_nlogn"))
        joined = spread.join(total, list(by)) if by else spread.crossJoin(F.broadcast(total))  # one row
        looks = F.greatest(F.log("_n") - F.col("_nlogn") / F.col("_n"), F.lit(0.0))
        share = F.when(F.col("path").endswith(">"), looks).otherwise(F.log("_pages") - F.col("_nlogn") / F.col("_n")) / F.log("_pages")
        return joined.select(*by, F.rtrim("path", F.lit(">")).alias("path"), "_pages",
                             F.when(F.col("_pages") < 2, 1.0).otherwise(share).alias("_value")) \
            .groupBy(*by, "path", "_pages").agg(F.max("_value").alias("importance"))

    own = importance(features, "host")
    overall = importance(features.groupBy("path", "feature").agg(F.sum("n").alias("n"))) \
        .select("path", F.col("importance").alias("_overall"))
    nodes = own.join(overall, "path").select("host", F.split("path", "/").alias("_steps"), F.when(
        F.col("_pages") < 2, F.col("_overall")).otherwise(F.col("importance")).alias("importance"))
    branches = F.transform(F.sequence(F.lit(1), F.size("_steps")), lambda n: F.array_join(F.slice("_steps", 1, n), "/"))
    return nodes.select("host", F.explode(branches).alias("path"), "importance") \
        .groupBy("host", "path").agg(F.max("importance").alias("importance"))


def extract_main_text(pages: DataFrame, least_importance: float = 0.3) -> DataFrame:
    """The article of every page: its blocks in page order, joined by line feeds.

    Needs page_id, url and html; returns them without the html, with ``text``
    ("" if nothing is left, or for a null page) and ``n_chars``. Scripts, styles
    and declared boilerplate go first. Where a page marks its article, only
    blocks inside count, and its plain paragraphs and headings always stay; other
    branches below ``least_importance`` in the style tree of the page's host are
    removed. Pages without a host in their url share one tree.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    placed = pages.select("page_id", "url", "html", host.alias("_host"))
    # Written first, so that its size is known: while it is small it goes to the pages,
    # and they need not be gathered by host.
    low = keep(style_tree(placed).where(F.col("importance") < least_importance).select("host", "path"), "low-branches")
    # What lies in a low branch is low as well, so the topmost ones say it all.
    above = low.withColumnRenamed("path", "_above")
    low = keep(low.withColumn("_above", F.when(F.col("path") != "", F.regexp_replace("path", "/[^/]*$", "")))
               .join(above, ["host", "_above"], "left_anti")
               .groupBy(F.col("host").alias("_host")).agg(F.collect_set("path").alias("_cut")), "template-branches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [main_text(page, cut or ()) for page, cut in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return placed.join(low, "_host", "left").select("page_id", "url", "html", "_cut") \
        .mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def main_text(page: str | None, cut: list[str] | tuple = ()) -> str:
    """The text of one page without the branches whose style paths are in ``cut``."""
    found = [b for b in blocks(page) if not b[0].endswith(">") and not b[3]]
    marked = any(inside for _, _, inside, _ in found)
    branches = tuple(f"{path}/" for path in cut)
    found = [(path, text, inside) for path, text, inside, _ in found if inside == marked]
    kept = []
    for path, text, inside in found:
        plain = inside and "." not in path[max(path.rfind("/article"), path.rfind("/main")) + 1:]
        if plain or not f"{path}/".startswith(branches):
            kept.append(text)
    # Where every branch repeats, the pages are copies of each other, not a template.
    return "\n".join(kept or [text for _, text, _ in found])
