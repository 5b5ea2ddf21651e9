"""I-Match fingerprints (Chowdhury et al. 2002) with randomized lexicons (Kołcz et al. 2004), in pure Spark SQL.

Very common terms carry little information, and very rare ones are mostly typos and serial numbers. The *lexicon* holds
the terms in the IDF range between them, and a signature is the hash of a text's sorted distinct lexicon terms. Changing
one such term changes the signature, so additional signatures are computed over random subsets of the lexicon. The
smaller the subset, the more robust its signature is to edits.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.columns import evaluate_once, null_to_empty, text_key
from vouchline.llm.neighbours import lead_in_range, range_partition_with_overlap
from vouchline.operators.dimensions import broadcast_limit
from vouchline.operators.relational import unique_column_name, lookup_join, union_all
from vouchline.sources.scratch import materialize_with_metrics

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERMS_PER_SLOT = 2
BYTES_PER_TERM = 32


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of ``term`` (a 64-bit hash) and ``idf``, with its row count."""

    terms: DataFrame
    size: int


@dataclass(frozen=True)
class Subsets:
    """The full lexicon plus ``per_share`` random subsets at each sampling rate 1/2, 1/4, ..., 1/2^``halvings``."""

    halvings: int = 9
    per_share: int = 4
    seed: int = 0

    def masks(self) -> list[int]:
        """Return one bitmask per subset. A term is in a subset if its hash has none of the mask's bits set."""
        rng = random.Random(self.seed)
        bit_counts = [
            count
            for count in range(1, self.halvings + 1)
            for _ in range(self.per_share)
        ]
        return [
            0,
            *(
                sum(1 << bit for bit in rng.sample(range(63), count))
                for count in bit_counts
            ),
        ]


DEFAULT_SUBSETS = Subsets()


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 2.0,
    max_idf: float = 9.0,
    min_docs: int = 2,
    text: str = "text",
) -> Lexicon:
    """Build a lexicon of terms that occur in at least ``min_docs`` rows and have an IDF in [``min_idf``, ``max_idf``].

    Terms are lowercased runs of letters and digits, and IDF is ln(total rows / rows with the term). All rows count,
    including null, empty and duplicate ones. Regardless of corpus size, the lexicon holds at most exp(``max_idf``)
    times the average number of distinct terms per text.
    """
    doc_frequencies = (
        docs.select(F.explode(_term_hashes(text)).alias("term")).groupBy("term").count()
    )
    idf = F.ln(F.lit(docs.count()) / F.col("count"))
    selected_terms = doc_frequencies.where(
        (F.col("count") >= min_docs) & idf.between(min_idf, max_idf)
    )
    terms, metrics = materialize_with_metrics(
        selected_terms.select("term", idf.alias("idf")), size=F.count("*")
    )
    return Lexicon(terms, metrics["size"])


def fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    subsets: Subsets = DEFAULT_SUBSETS,
    text: str = "text",
    into: str = "fingerprint",
) -> DataFrame:
    """Add a struct column ``into`` with ``n_terms`` (lexicon terms found) and ``signatures`` (64 bits per subset).

    A signature is null if the text has no terms in that subset, so a null or empty text has only null signatures. Terms
    outside the lexicon never affect a signature, so texts with very few terms can match by chance. Identical texts get
    identical fingerprints. An existing ``into`` column is overwritten, and empty input returns no rows.
    """
    terms_col = unique_column_name(docs, "known_terms")
    can_broadcast = lexicon.size * BYTES_PER_TERM <= broadcast_limit(docs.sparkSession)
    docs_with_terms = (_look_up_by_broadcast if can_broadcast else _look_up_by_join)(
        docs, lexicon, text, terms_col
    )

    def build_fingerprint(terms: Column) -> Column:
        return F.struct(
            F.size(terms).alias("n_terms"),
            _compute_signatures(terms, subsets).alias("signatures"),
        )

    return docs_with_terms.withColumn(
        into, evaluate_once(F.sort_array(terms_col), build_fingerprint)
    ).drop(terms_col)


def fingerprint_similarity(left: str, right: str, same_text: Column) -> Column:
    """Return the fraction of matching signatures, over the subsets where either fingerprint has a term.

    If neither has any terms, the fingerprints are uninformative, so return 1 if ``same_text`` is true and 0 otherwise.
    """
    signatures = F.col(left).signatures, F.col(right).signatures
    by_subset = F.zip_with(
        *signatures, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    matches = F.array_compact(by_subset)
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches)),
        same_text.cast("double"),
    )


def compare_with_edits(
    docs: DataFrame,
    lexicon: Lexicon,
    edit: Callable[[Column, Column], Column],
    subsets: Subsets = DEFAULT_SUBSETS,
) -> DataFrame:
    """Measure how well fingerprints separate edited texts from unrelated ones, for tuning subsets and a threshold.

    ``edit`` receives a text and the next document's text in ``doc_id`` order, which serves as the unrelated example.
    The last document wraps around to the first. Each input row produces ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and its ``fingerprint_similarity`` to the edited text (``near_edited``)
    and the next text (``near_next``).

    Null texts are treated as empty. Null ids sort first, and ties on id are broken by a hash of the text. Extra
    columns are ignored, and empty input returns no rows. The texts are shuffled once.
    """
    texts = range_partition_with_overlap(
        docs.select("doc_id", null_to_empty("text").alias("text")), "doc_id"
    )
    texts = texts.withColumn("sha256", F.sha2("text", 256))
    order_by = ["doc_id", "sha256"]
    fingerprinted = fingerprint(
        texts.withColumn(
            "edited", edit(F.col("text"), lead_in_range("text", order_by))
        ),
        lexicon,
        subsets,
    )
    fingerprinted = fingerprint(
        fingerprinted, lexicon, subsets, "edited", "edited_fingerprint"
    )
    return (
        fingerprinted.withColumns(
            {
                "n_chars": F.length("text").cast("long"),
                "edited_sha256": F.sha2("edited", 256),
            }
        )
        .drop("text", "edited")
        .withColumns(
            {
                f"next_{name}": lead_in_range(name, order_by)
                for name in ("fingerprint", "sha256")
            }
        )
        .where("NOT is_guest")
        .select(
            *(
                "doc_id",
                "n_chars",
                "edited_sha256",
                "fingerprint",
                "edited_fingerprint",
            ),
            fingerprint_similarity(
                "fingerprint", "edited_fingerprint", F.expr("sha256 = edited_sha256")
            ).alias("near_edited"),
            fingerprint_similarity(
                "fingerprint", "next_fingerprint", F.expr("sha256 = next_sha256")
            ).alias("near_next"),
        )
    )


def signatures_to_hex(signatures: Column | str) -> Column:
    """Format the signatures as a dash-separated hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda signature: F.hex(signature)), "-", ""
        )
    )


def _term_hashes(text: str) -> Column:
    words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _compute_signatures(terms: Column, subsets: Subsets) -> Column:
    def hash_subset(mask: Column) -> Column:
        subset_terms = F.filter(terms, lambda term: term.bitwiseAND(mask) == 0)
        return evaluate_once(
            subset_terms, lambda hashes: F.when(F.size(hashes) > 0, F.xxhash64(hashes))
        )

    return F.transform(F.lit(subsets.masks()).cast("array<long>"), hash_subset)


def _look_up_by_broadcast(
    docs: DataFrame, lexicon: Lexicon, text: str, into: str
) -> DataFrame:
    """Broadcast the lexicon as a hash table to look up terms without shuffling the texts or their terms."""
    num_slots = lexicon.size // TERMS_PER_SLOT + 1
    slotted_terms = lexicon.terms.select(
        F.pmod("term", F.lit(num_slots)).alias("slot"), "term"
    )
    hash_table = (
        union_all(slotted_terms, docs.sparkSession.range(num_slots).toDF("slot"))
        .groupBy("slot")
        .agg(F.collect_list("term").alias("terms"))
        .agg(F.sort_array(F.collect_list(F.struct("slot", "terms")))["terms"])
    )
    known_terms = F.filter(
        _term_hashes(text),
        lambda term: F.array_contains(
            F.col(into)[F.pmod(term, num_slots).cast("int")], term
        ),
    )
    return docs.withColumn(into, hash_table.scalar()).withColumn(into, known_terms)


def _look_up_by_join(
    docs: DataFrame, lexicon: Lexicon, text: str, into: str
) -> DataFrame:
    key = unique_column_name(docs, "text_key")
    keyed_docs = docs.withColumn(key, text_key(text))
    terms = keyed_docs.select(key, F.explode(_term_hashes(text)).alias("term"))
    known_terms = (
        lookup_join(terms, lexicon.terms, "term", "left_semi")
        .groupBy(key)
        .agg(F.collect_set("term").alias(into))
    )
    return (
        lookup_join(keyed_docs, known_terms, key, "left")
        .withColumn(into, F.coalesce(into, F.array()))
        .drop(key)
    )
