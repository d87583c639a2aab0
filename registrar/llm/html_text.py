"""Main text of web pages by the maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score above zero and tags below, and one
linear scan finds the contiguous stretch with the largest sum: dense text with few tags.  What a tag
costs is learned from pages that label their own article with an ``article`` or ``main``
element: tags usual inside cost next to nothing, tags usual outside cost much.

Elements that are never part of an article (menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles, reader comments) are recognised by name, role, class or id and left out,
also within the stretch.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Comments, declarations and tags.  Quotes only matter after an equals sign; what isn't closed lasts to the end of the page, which is text if it began as a tag.
TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|(\Z))""", re.I | re.S)
#: Elements whose content is not markup; they end at their own closing tag only.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
LEFT_OUT = RAW | frozenset("head nav header footer aside form select button dialog svg canvas object audio video menu datalist".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu menubar toolbar".split())
#: Words in a class or id that mark an element as no part of the article, and words that take this back.
MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar
navigation breadcrumb breadcrumbs header masthead footer cookie cookies consent gdpr notice popup modal overlay comment comments disqus
respond replies share sharing social related recommended newsletter subscribe subscription signup login pagination pager toolbar widget skip""".split())
LAYOUT = frozenset("article body content main no has with without page site layout container wrapper story post entry".split())
ATTRIBUTE = re.compile(r"""(?<![a-z-])([a-z-]++)\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]++)""", re.I)
WORD_SCORE, TAG_COST, LEAST_COST = 1.0, 3.0, 0.05


def is_left_out(name: str, attributes: str) -> bool:
    if name in LEFT_OUT:
        return True
    if not attributes or name in ("html", "body", "main", "article") and "comment" not in attributes.lower():
        return False
    found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    if found.get("role") in ROLES or re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", attributes, re.I) or re.search(r"display\s*:\s*none", found.get("style", "")):
        return True
    parts = [set(re.split(r"[-_]+", token)) for key in ("class", "id") for token in found.get(key, "").split()]
    return any(p & MARKS and not p & LAYOUT for p in parts)


def parts_of(page: str) -> Iterator[tuple[str, str, bool]]:
    """Tags as (name, "", inside) and texts as ("", text, inside), without what is left out.

    ``inside`` says whether the part lies in an element that labels the article.
    """
    at, skipped, nested, marked = 0, "", 0, 0
    while True:
        tag = TOKENS.search(page, at)
        tag = tag if tag and tag[4] is None else None
        end = tag.start() if tag else len(page)
        if end > at and not skipped:
            yield "", page[at:end], marked > 0
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if skipped:
            if name == skipped:
                nested += -1 if closes else 1
                skipped = skipped if nested else ""
            continue
        if name in ("article", "main"):
            marked = max(0, marked + (-1 if closes else 1))
        if not closes and name not in VOID and not tag[3].endswith("/") and is_left_out(name, tag[3]):
            if name in RAW:
                over = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = over.end() if over else len(page)
            else:
                skipped, nested = name, 1
            name = name if name in BLOCKS else "div"
        yield name, "", marked > 0


def main_text(page: str, costs: dict[str, float]) -> str:
    """Blocks of the best stretch, joined by line breaks; white space in a block becomes one space."""
    parts = list(parts_of(page))
    labelled = any(inside for _, _, inside in parts)
    best, total, begin, found = 0.0, 0.0, 0, (0, 0)
    for i, (name, text, inside) in enumerate(parts):
        if name:
            total -= costs.get(name, TAG_COST)
        else:  # a page that labels its article has no other
            total += WORD_SCORE * len(text.split()) * (1 if inside or not labelled else -1)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, found = total, (begin, i + 1)
    blocks, block = [], []
    for name, text, _ in parts[slice(*found)]:
        if name in BLOCKS:
            blocks.append(block)
            block = []
        elif text:
            block.append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def learn_costs(pages: DataFrame, html_col: str = "html", sample: int = 2000, most_tags: int = 1000) -> dict[str, float]:
    """What each of the ``most_tags`` most frequent tags costs, from about ``sample`` of the pages that label their article.

    Others cost TAG_COST, as do tags that these pages don't hold.  The cost is the log odds that the tag stands outside the article.  Without such pages every
    tag costs the same.
    """
    labelled = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))

    def tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter((name, inside) for batch in batches for page in batch["html"] for name, _, inside in parts_of(page.as_py()) if name)
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.string()), pa.array([i for _, i in found], pa.bool_()),
                                          pa.array(list(found.values()), pa.int64())], ["tag", "inside", "n"])

    share = min(1.0, sample / max(1, labelled.count()))
    rows = (labelled.sample(share, seed=1).mapInArrow(tags, "tag string, inside boolean, n long").groupBy("tag", "inside")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "tag").limit(most_tags).collect())
    count = {(r["tag"], r["inside"]): r["n"] for r in rows}
    totals = [1 + sum(n for (_, i), n in count.items() if i == side) for side in (False, True)]
    return {tag: float(max(LEAST_COST, np.log((1 + count.get((tag, False), 0)) / totals[0]) - np.log((1 + count.get((tag, True), 0)) / totals[1])))
            for tag, _ in count}


def main_text_column(page: Column, costs: dict[str, float]) -> Column:
    """Main text of an HTML column; empty for a null page or one without text."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py() or "", costs) for p in pages], pa.string())

    return F.arrow_udf(extract, "string", F.ArrowUDFType.SCALAR_ITER)(page)
