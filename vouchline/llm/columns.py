"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace; return 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def text_key(text: Column | str) -> Column:
    """Hash text to a 16-byte join key, so joins need not carry the full text. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
