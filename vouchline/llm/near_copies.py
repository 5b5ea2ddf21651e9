"""Find pages that share a line only because they are near-duplicates of one text, in pure Spark SQL.

Of all pages that contain a recurring line, the one with the largest fraction of its text in such lines is that line's
representative (the ``model`` column). Among edited copies, this is the original. Each page is compared only with the
representatives of its own lines, by exact Jaccard similarity of full-text shingles, so cost is linear in group size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.bloom import BloomFilter
from vouchline.llm.columns import WORD_PATTERN, evaluate_once, null_to_empty
from vouchline.llm.jaccard.settings import DEFAULT_SETTINGS
from vouchline.operators.relational import first_per_key, lookup_join
from vouchline.sources.scratch import materialize, materialize_with_metrics


def shingle_hashes(text: Column | str) -> Column:
    """Return the distinct hashes of all five-word shingles. A shorter or empty text produces a single shingle."""
    width = DEFAULT_SETTINGS.width

    def hash_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(F.get(words, start + i) for i in range(width))),
        )

    words = F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    return F.array_distinct(evaluate_once(words, hash_windows))


def find_near_duplicates(page_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``page`` with a Jaccard similarity of at least 0.8 to a representative other than itself.

    ``page_lines`` has one row per ``site``, recurring ``line`` and ``page``, with the page's ``n_shingles`` and the
    ``share`` of its text in recurring lines. ``texts`` has each page's ``text``, once per copy. A representative always
    ranks above its duplicates, so one page of every group is excluded from the result.
    """
    representatives = page_lines.groupBy("site", "line").agg(
        F.max(F.struct("share", "n_shingles", "page")).alias("model")
    )
    sizes = "n_shingles", "model.n_shingles"
    candidates, metrics = materialize_with_metrics(
        lookup_join(page_lines, representatives, ["site", "line"])
        .where(
            (F.col("page") != F.col("model.page"))
            & _reaches_threshold(F.least(*sizes), F.greatest(*sizes))
        )
        .selectExpr("page", "model.page AS model")
        .distinct(),
        count=F.count("*"),
    )
    bloom = BloomFilter.of(
        candidates.selectExpr("explode(array(page, model)) AS page"),
        "page",
        2 * metrics["count"],
    )
    deduplicated = first_per_key(
        bloom.possible_hits(texts.select("page", "text"), "page"), "page", ["page"]
    )
    shingles = materialize(
        deduplicated.select("page", shingle_hashes("text").alias("own"))
    )
    return (
        lookup_join(
            candidates.join(shingles, "page"),
            shingles.toDF("model", "modelled"),
            "model",
        )
        .withColumn("common", F.size(F.array_intersect("own", "modelled")))
        .where(
            _reaches_threshold(
                F.col("common"), F.size("own") - F.col("common") + F.size("modelled")
            )
        )
        .select("page")
    )


def _reaches_threshold(numerator: Column, denominator: Column) -> Column:
    threshold = DEFAULT_SETTINGS.exact_threshold
    return (
        numerator.cast("long") * threshold.denominator
        >= denominator.cast("long") * threshold.numerator
    )
