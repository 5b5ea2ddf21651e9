"""Remove boilerplate lines that repeat across many of a site's pages, in pure Spark SQL.

Lines are counted by hash. Regardless of its page count, a site has at most 1 / ratio times as many boilerplate lines
as its average page has lines. The full set can therefore be joined to each page, so pages never need to be exploded
and reassembled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.columns import evaluate_once
from vouchline.llm.near_copies import find_near_duplicates, shingle_hashes
from vouchline.operators.dimensions import broadcast_limit, salted_join
from vouchline.operators.relational import unique_column_name, lookup_join
from vouchline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

TRIM_CHARS = " \t\r"
SLOTS_PER_SITE = 256
BYTES_PER_ENTRY = 64
# Large sites rotate their ads and notices, so each one appears on only a small fraction of pages.
LARGE_SITE_RATIO = 0.005


def drop_boilerplate(
    pages: DataFrame,
    site: Column | str,
    ratio: float = 0.05,
    min_pages: int = 3,
    text: str = "text",
    count_copies: bool = True,
) -> DataFrame:
    """Remove from ``text`` every line found on more than ``ratio`` of its site's pages; add ``n_dropped_lines``.

    A line must also appear on at least ``min_pages`` pages, or a small site would lose all its content. Comparison
    ignores leading and trailing spaces, tabs and carriage returns, and blank lines are always kept. Retained lines
    are unmodified and stay in order.

    Every row counts as a page, including duplicates and rows with null text, which stays null. Rows with a null site
    are treated as one site. A page containing only boilerplate ends up with empty text. An existing
    ``n_dropped_lines`` column is overwritten, and empty input gives empty output.

    Set ``count_copies`` to False to avoid erasing a text just because it has many duplicates. Identical texts within
    a site then count as one page. Pages flagged by ``find_near_duplicates`` are excluded from line counts, though
    boilerplate is still removed from them.
    """
    join_key, hashes_col, kept_col = (
        unique_column_name(pages, name)
        for name in ("site_key", "boilerplate", "kept_lines")
    )
    keyed_pages = pages.withColumn(join_key, F.xxhash64(site))
    texts = keyed_pages.select(F.col(join_key).alias("site"), F.col(text).alias("text"))
    sites, metrics = materialize_with_metrics(
        _boilerplate_by_site(texts, ratio, min_pages, count_copies),
        entries=F.count("*") + F.zeroifnull(F.sum("lines")),
    )
    sites = sites.select(
        F.col("site").alias(join_key), F.col("slots").alias(hashes_col)
    )
    if metrics["entries"] * BYTES_PER_ENTRY <= broadcast_limit(pages.sparkSession):
        joined = keyed_pages.join(F.broadcast(sites), join_key)
    else:
        joined = salted_join(
            keyed_pages, sites, join_key, spread=F.xxhash64(F.to_json(F.struct("*")))
        )

    def is_content(line_hash: Column) -> Column:
        return ~F.array_contains(
            F.try_element_at(hashes_col, _slot_index(line_hash)), line_hash
        ).eqNullSafe(True)

    lines = F.split(text, "\n")
    return (
        joined.withColumn(
            kept_col,
            F.filter(lines, lambda line: evaluate_once(_line_hash(line), is_content)),
        )
        .withColumn(
            "n_dropped_lines",
            F.zeroifnull(F.array_size(lines) - F.array_size(kept_col)).cast("long"),
        )
        .withColumn(text, F.array_join(kept_col, "\n"))
        .drop(join_key, hashes_col, kept_col)
    )


def _boilerplate_by_site(
    pages: DataFrame, ratio: float, min_pages: int, count_copies: bool
) -> DataFrame:
    """Return each site's boilerplate line count (``lines``) and bucketed hashes (``slots``), both null if none."""
    if count_copies:
        lines = F.array_remove(
            F.array_distinct(F.transform(F.split("text", "\n"), _line_hash)),
            _line_hash(F.lit("")),
        )
        frequent_lines = _find_frequent_lines(
            pages.select("site", F.explode(lines).alias("line")),
            pages,
            ratio,
            min_pages,
        )
    else:
        frequent_lines = materialize_result(
            lambda: _find_frequent_lines_deduplicated(pages, ratio, min_pages)
        )
    boilerplate = (
        frequent_lines.groupBy("site", _slot_index(F.col("line")).alias("slot"))
        .agg(F.collect_list("line").alias("hashes"))
        .groupBy("site")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "hashes"))).alias(
                "slots"
            ),
            F.sum(F.size("hashes")).alias("lines"),
        )
    )
    return pages.select("site").distinct().join(boilerplate, "site", "left")


def _find_frequent_lines(
    occurrences: DataFrame, pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``(site, line)`` found on at least ``min_pages`` pages and over ``ratio`` of the site's pages."""
    page_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_counts = (
        occurrences.groupBy("site", "line").count().where(F.col("count") >= min_pages)
    )
    return (
        lookup_join(line_counts, page_counts, "site")
        .where(F.col("count") / F.col("site_pages") > ratio)
        .select("site", "line")
    )


def _find_frequent_lines_deduplicated(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Find frequent lines across distinct pages, then recount them excluding near-duplicate pages."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(TRIM_CHARS))
    )
    lines = F.transform(
        F.array_distinct(F.array_remove(trimmed, "")),
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.length(line).alias("size")
        ),
    )
    keyed_pages = pages.withColumn("page", F.xxhash64("site", "text"))
    page_summaries = keyed_pages.select(
        "site",
        "page",
        lines.alias("lines"),
        F.size(shingle_hashes("text")).alias("n_shingles"),
    )
    page_summaries = materialize(page_summaries.distinct())

    page_size = F.aggregate("lines.size", F.lit(0), lambda total, size: total + size)
    page_cols = ["site", "page", "n_shingles", "page_size"]
    page_lines = page_summaries.withColumn("page_size", page_size).select(
        *page_cols, F.inline("lines")
    )
    affected_pages = materialize(
        lookup_join(
            page_lines,
            _find_frequent_lines(page_lines, page_summaries, ratio, min_pages),
            ["site", "line"],
        )
        .groupBy(page_cols)
        .agg(
            F.expr("sum(size) / page_size AS share"),
            F.collect_list("line").alias("lines"),
        )
    )
    occurrences = affected_pages.withColumn("line", F.explode("lines"))
    return _find_frequent_lines(
        occurrences.join(
            find_near_duplicates(occurrences, keyed_pages), "page", "left_anti"
        ),
        page_summaries,
        ratio,
        min_pages,
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(TRIM_CHARS)))


def _slot_index(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(SLOTS_PER_SITE))
