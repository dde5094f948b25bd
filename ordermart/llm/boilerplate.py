"""Removal of lines that a site repeats on many of its pages.

A line is boilerplate for its site when one page in a hundred holds it.
Footers of one section or language fill only a few per cent of a site;
sentences that writers repeat by chance stay far below that. The share alone
decides, so a site's size does not matter. Exact copies of a page count as
one page, so a copied page does not make its own lines boilerplate. The same
line stays on other sites where it is rare.

Counting works on line hashes with partial sums, so a line that a large site
repeats on every page costs one row per task. Since each boilerplate line
fills a share of its site's pages, a site has only a limited number of them:
at most a page's number of lines for each time the share goes into one. They
are joined to the pages as one list per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.llm.text import unused_name


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line))


def _page_lines(pages: DataFrame) -> DataFrame:
    """(site, print, line) once for each distinct line of a different page
    that holds more than blanks; ``print`` is the hash of the page's text."""
    filled = F.filter(_lines(F.col("text")), lambda x: F.btrim(x) != "")
    return pages.where(F.col("site").isNotNull()).select(
        "site", F.xxhash64("text").alias("print"), F.explode(F.array_distinct(F.transform(filled, _key))).alias("line")).distinct()


def site_boilerplate(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """(site, line, n_pages, share) of lines that fill at least ``min_pages``
    pages and ``max_share`` of all pages of their site. ``pages``: site, text."""
    per_line = _page_lines(pages).groupBy("site", "line").agg(F.count("*").alias("n_pages"))
    totals = pages.where(F.col("site").isNotNull()).select("site", F.xxhash64("text").alias("print")).distinct().groupBy("site").agg(F.count("*").alias("site_pages"))
    # The count decides before the join, which leaves few rows of a large site.
    held = per_line.where(F.col("n_pages") >= min_pages).join(totals, "site")
    return held.select("site", "line", "n_pages", (F.col("n_pages") / F.col("site_pages")).alias("share")).where(F.col("share") >= max_share)


def drop_site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = 0.01, min_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all other
    columns and all rows stay. ``site`` names the column that tells sites
    apart, such as a host.

    Lines compare without spaces at
    their ends; blank lines are never boilerplate. A row without text or
    without a site is left as it is, and a text made of boilerplate alone
    becomes empty."""
    pages = docs.select(F.col(site).alias("site"), F.col(text).alias("text"))
    own, lines = unused_name(docs, "site_name"), unused_name(docs, "site_lines")
    lists = stored(site_boilerplate(pages, max_share, min_pages).groupBy(F.col("site").alias(own)).agg(F.collect_list("line").alias(lines)))
    kept = F.filter(_lines(F.col(text)), lambda x: ~F.array_contains(lines, _key(x)))
    cleaned = F.when(F.col(lines).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return docs.join(lists, F.col(site) == F.col(own), "left").select(*[cleaned.alias(c) if c == text else c for c in docs.columns])
