"""Allow or block pages by URL, using only Spark SQL.

A small set of rules covers whole sites and path prefixes, and a blocklist of any size covers individual pages. Most
pages are not listed, and a Bloom filter rules them out without a shuffle. Only possible matches are shuffled and
joined with the blocklist.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.bloom import BloomFilter
from vouchline.llm.web import canonical_url, url_host, url_path
from vouchline.operators.relational import unique_column_name
from vouchline.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``is_listed``, ``rule`` and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, ``rule`` is null and
    the page is blocked if and only if its canonical URL matches that of a ``url`` in ``blocklist``, which may contain
    duplicates. A URL that is null or lacks ``://`` has an empty host and path, is never listed and is allowed.
    Existing columns with the same names are replaced. Empty input yields empty output.
    """
    distinct_urls = (
        blocklist.select(canonical_url("url").alias("canonical_url"))
        .distinct()
        .dropna()
    )
    blocked_urls, metrics = materialize_with_metrics(distinct_urls, count=F.count("*"))
    bloom = BloomFilter.of(blocked_urls, "canonical_url", metrics["count"])

    parsed = pages.withColumns(
        {
            "host": url_host(url_col),
            "path": url_path(url_col),
            "canonical_url": canonical_url(url_col),
        }
    )
    entry_col = unique_column_name(parsed, "list_entry")
    # Both join inputs come directly from a shuffle, so adaptive query execution can split skewed URL partitions.
    checked = (
        bloom.possible_hits(parsed, "canonical_url")
        .join(
            blocked_urls.toDF(entry_col).hint("shuffle_hash"),
            F.col("canonical_url") == F.col(entry_col),
            "left",
        )
        .withColumn("is_listed", F.col(entry_col).isNotNull())
        .drop(entry_col)
    )
    unlisted = bloom.sure_misses(parsed, "canonical_url").withColumn(
        "is_listed", F.lit(False)
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    rule_name = F.coalesce(
        *(F.when(matches, rule.name) for matches, rule in rule_matches),
        F.lit(None).cast("string"),
    )
    blocklist_verdict = F.when(F.col("is_listed"), BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(
        *(F.when(matches, rule.verdict) for matches, rule in rule_matches),
        blocklist_verdict,
    )
    return checked.union(unlisted).withColumns({"rule": rule_name, "verdict": verdict})
