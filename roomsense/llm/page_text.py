"""Main text of web pages as the best-scoring contiguous region of their markup.

Words score positive and tags negative; the cost of each tag is learned from pages that mark
their article themselves, by how much more often it occurs outside than inside.  One linear
scan finds the region with the largest sum.  That keeps menus and lists of links away even
where nothing names them, since they have many tags and few words.

What an element's name or class tells about it only decides what is left out around and
inside that region: menus, forms, adverts, comments and the like.  An element that holds the
page's article is never left out, whatever its class says (``no-sidebar``, ``ad-free``).

Defined results: null or empty markup, and pages without a word, give an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import bounded_sample, read_corpus

#: Pages that tag costs are learned from at most.
MAX_LABELLED_PAGES = 1000
#: Tags with a cost of their own at most; HTML has about a hundred elements.
MAX_TAGS = 1000
#: Least and largest cost of a tag, in words.  The least one also holds for tags that no labelled
#: page has; it is small, so that short paragraphs at the edges stay.  The largest one outweighs
#: the few words of a menu's links, but not those of a list in an article.
LEAST_COST, LARGEST_COST = 0.01, 2.5

RAW_TEXT = re.compile(r"<!--.*?-->|<(script|style|noscript|template|svg|textarea|title|head)\b[^>]*>.*?</\1\s*>",
                      re.DOTALL | re.IGNORECASE)
TAG = re.compile(r"""(</?[a-zA-Z](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|</?[a-zA-Z!?][^>]*>)""")
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)")
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Elements that are never part of an article.
SIDE_ELEMENTS = {"nav", "aside", "footer", "form", "button", "select", "iframe", "dialog", "menu"}
#: Words in an element's class, id or role that tell the same.
SIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "widget",
}
#: The start of a page, marks of articles, and what stands for comments and side elements taken out.
FREE = ("", "article", "/article", "!", "!side")
#: Elements that hold an article or start one.
ARTICLE_ELEMENTS = {"article", "main", "h1"}
#: Tags that continue a block of text.
INLINE = {"a", "abbr", "b", "bdi", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "samp", "small", "span",
          "strong", "sub", "sup", "time", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def is_side(tag: str, name: str, in_article: bool) -> bool:
    """Whether an opening tag starts an element that holds no article text."""
    if name in SIDE_ELEMENTS or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") or name in VOID or "=" not in tag:
        return False
    return has_side_label(tag)


def has_side_label(tag: str) -> bool:
    words = re.split(r"[^a-z]+", " ".join(LABELS.findall(tag)).lower())
    return not SIDE_WORDS.isdisjoint(words)


def markup_parts(page: str, whole: bool = False) -> list[tuple[str, str]]:
    """Parts (tag name, text after it) of a page, without side elements unless it is ``whole``.

    A closing tag has its name with a leading slash.  A side element that is never
    closed loses only its tag.  If nothing but side elements has text, those with most of the
    page's text are no side elements after all.
    """
    pieces = TAG.split(RAW_TEXT.sub("<!>", page))
    names = ["", *((found[0].lower().lstrip("<") if (found := NAME.match(tag)) else "!") for tag in pieces[1::2])]
    closing = {}
    open_tags: dict[str, list[int]] = {}
    for at, name in enumerate(names):
        if name.startswith("/"):
            if stack := open_tags.get(name[1:]):
                closing[stack.pop()] = at
        elif name not in VOID:
            open_tags.setdefault(name, []).append(at)
    def sides(spare_largest: bool) -> dict[int, int]:
        """First and last tags of outermost side elements that hold no article."""
        found, at, articles = {}, 1, 0
        while at < len(names):
            name = names[at]
            articles += (name == "article") - (name == "/article")
            if name[:1] not in "/!" and at in closing and is_side(pieces[2 * at - 1], name, articles > 0) \
                    and not holds_article(at + 1, closing[at]) and not (spare_largest and holds_most(at, closing[at])):
                found[at] = at = closing[at]
            at += 1
        return found

    def holds_article(at: int, end: int) -> bool:
        """Whether an article starts between two tags; comments can be articles, too, but say so."""
        while at < end:
            name = names[at]
            if name in ARTICLE_ELEMENTS and not has_side_label(pieces[2 * at - 1]):
                return True
            # What is inside a menu or another article does not count.
            at = closing.get(at, at) + 1 if name in SIDE_ELEMENTS | ARTICLE_ELEMENTS else at + 1
        return False

    def holds_most(at: int, end: int) -> bool:
        return 2 * sum(map(len, pieces[2 * at:2 * end:2])) > sum(map(len, pieces[::2]))

    def without(found: dict[int, int]) -> list[tuple[str, str]]:
        parts, at = [("", pieces[0])], 1
        while at < len(names):
            name = "!side" if at in found else names[at]
            at = found.get(at, at)
            parts.append((name, pieces[2 * at]))
            at += 1
        return parts

    if whole:
        return without({})
    parts = without(sides(spare_largest=False))
    return parts if any(text.strip() for _, text in parts) else without(sides(spare_largest=True))


def best_region(parts: list[tuple[str, str]], costs: dict[str, float]) -> tuple[int, int]:
    """First and last part of the maximum-scoring subsequence; all parts if none scores above zero."""
    best, region, total, first = 0.0, (0, len(parts) - 1), 0.0, 0
    for at, (name, text) in enumerate(parts):
        if total <= 0:
            total, first = 0.0, at
        total += len(text.split()) - costs.get(name, LEAST_COST)
        if total > best:
            best, region = total, (first, at)
    return region


def main_text(page: str | None, costs: dict[str, float]) -> str:
    parts = markup_parts(page or "")
    first, last = best_region(parts, costs)
    texts = []
    for at in range(first, last + 1):
        name, text = parts[at]
        texts.append(text if name.lstrip("/") in INLINE else " " + text)
    return " ".join(html.unescape("".join(texts)).split())


def count_tags(batches):
    """For batches of marked pages: how often each tag occurs inside and outside the article."""
    counts = Counter()
    for batch in batches:
        for page in batch.column("html"):
            articles = 0
            for name, _ in markup_parts(page.as_py(), whole=True):
                articles += name == "article"
                counts[name, articles > 0] += 1
                articles -= name == "/article" and articles > 0
    rows = [(name, inside, count) for (name, inside), count in counts.items()]
    yield pa.RecordBatch.from_arrays([pa.array([row[column] for row in rows], kind) for column, kind in enumerate(
        (pa.string(), pa.bool_(), pa.int64()))], ["name", "inside", "tags"])


def tag_costs(labelled: DataFrame) -> dict[str, float]:
    """Costs of tags from pages that mark their article: log odds of being outside it."""
    tags = labelled.select("html").mapInArrow(count_tags, "name string, inside boolean, tags long").groupBy("name").agg(
        F.sum(F.when(F.col("inside"), F.col("tags")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("tags"))).alias("outside"))
    # Closing tags are free, or the words after a list would have to pay for it.
    odds = F.log((F.col("outside") + 1) / (F.col("inside") + 1))
    costs = tags.select("name", odds.alias("odds")).where((F.col("odds") > LEAST_COST) & ~F.col("name").startswith("/"))
    return {row.name: min(row.odds, LARGEST_COST) for row in costs.orderBy(F.desc("odds"), "name").limit(MAX_TAGS).collect()
            } | dict.fromkeys(FREE, LEAST_COST)


def extract_main_text(pages: DataFrame, max_labelled: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Rows (page_id, url, text, n_chars) with the main text of each page's ``html``."""
    labelled = pages.where(F.col("html").contains("</article>")).select("html")
    costs = tag_costs(bounded_sample(labelled, F.xxhash64("html"), max_labelled))
    types = {field.name: field.dataType.simpleString() for field in pages.schema}

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), costs) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
