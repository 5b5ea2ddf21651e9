"""JSON canonicalization in pure Spark SQL.

Keys are sorted recursively and insignificant whitespace is removed. Numbers keep their exact value and are formatted
as in RFC 8785: decimal notation from 0.000001 to below 1e+21, and scientific notation otherwise. Spark's parser would
round numbers, so they pass through it as tagged strings. The tag is the input's own hash, which it cannot contain.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchline.llm.columns import evaluate_once

NUMBER = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?+(?:[eE]([+-]?\d++))?+"
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?'
# Matches a number (including any trailing colon that would make it a key) or everything up to the next number.
TOKEN = rf'(?s){NUMBER}(?:\s*+:)?|(?:{STRING}|[^"\d-]++)++|.'
WHOLE_ESCAPE = r"(?is)\\ud[89ab]..\\ud[c-f]..|\\[^u]"
SURROGATE_ESCAPE = r"(?i)\\ud[89a-f]"
ESCAPE_OR_OTHER = r"\\u....|\\.|[^\\]++"
PLAIN_EXPONENTS = (-6, 20)
DOUBLE_DIGITS = 17
DOUBLE_EXPONENT = 307


def canonical_json(text: Column | str) -> Column:
    """Canonicalize ``text``; null if it is not exactly one JSON value or has a duplicate key or a lone surrogate."""

    def canonicalize(tag: Column) -> Column:
        open_tag = F.concat(F.lit('"<'), tag)
        close_tag = F.concat(tag, F.lit('>"'))

        def tag_number(token: Column) -> Column:
            return F.when(
                _is_number(token), F.concat(open_tag, _format_number(token), close_tag)
            ).otherwise(token)

        sorted_json = F.to_json(
            _parse_json_strict(
                F.array_join(F.transform(_tokenize(text), tag_number), ""), tag
            )
        )
        return F.replace(F.replace(sorted_json, open_tag), close_tag)

    is_valid_unicode = ~F.regexp_replace(text, WHOLE_ESCAPE, "").rlike(SURROGATE_ESCAPE)
    return F.when(
        is_valid_unicode,
        with_lower_case_escapes(evaluate_once(F.sha2(text, 256), canonicalize)),
    )


def with_lower_case_escapes(json: Column) -> Column:
    """Lowercase the hex digits of Unicode escapes per RFC 8785. Spark escapes control characters in uppercase."""

    def lowercase_escapes(text: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(ESCAPE_OR_OTHER), 0)
        parts = F.transform(
            parts,
            lambda part: F.when(part.startswith("\\u"), F.lower(part)).otherwise(part),
        )
        return F.when(text.contains("\\u"), F.array_join(parts, "")).otherwise(text)

    return evaluate_once(json, lowercase_escapes)


def has_portable_numbers(canonical: Column | str) -> Column:
    """Return whether every number is a 64-bit integer or is within the precision and range of a double."""

    def is_portable(token: Column) -> Column:
        digits, exponent = _to_scientific_parts(token)
        is_double = (F.length(digits) <= DOUBLE_DIGITS) & (
            F.abs(exponent) <= DOUBLE_EXPONENT
        ).eqNullSafe(True)
        return ~_is_number(token) | token.try_cast("long").isNotNull() | is_double

    return F.forall(_tokenize(canonical), is_portable)


def _parse_json_strict(text: Column, tag: Column) -> Column:
    """Parse ``text`` into a variant, which stores keys in sorted order.

    Spark ignores trailing content after a value, so ``tag`` is appended as a sentinel that the parser must reach.
    """
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), tag, F.lit('"]'))
    ).try_cast("array<variant>")
    return evaluate_once(
        pair,
        lambda items: F.when(
            F.get(items, 1).try_cast("string") == tag, F.get(items, 0)
        ),
    )


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def _is_number(token: Column) -> Column:
    return token.rlike(rf"\A{NUMBER}\z")


def _to_scientific_parts(number: Column) -> tuple[Column, Column]:
    """Return the significant digits and the normalized base-10 exponent, which is null if it exceeds 30 digits."""
    integer_part, fraction, exponent = (
        F.regexp_extract(number, NUMBER, group) for group in (2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    exponent = (
        F.when(exponent == "", "0").otherwise(exponent).try_cast("decimal(30, 0)")
    )
    return F.rtrim(digits, F.lit("0")), exponent + (
        F.length(digits) - F.length(fraction) - 1
    )


def _format_number(number: Column) -> Column:
    def format_parts(parts: Column) -> Column:
        digits, exponent = parts.digits, parts.exponent
        point_pos = (exponent + 1).try_cast("int")
        padded = F.concat(
            F.repeat(F.lit("0"), 1 - point_pos),
            F.rpad(digits, F.greatest(point_pos, F.length(digits)), "0"),
        )
        plain = _insert_decimal_point(padded, F.greatest(point_pos, F.lit(1)))
        suffix = F.concat(
            F.when(exponent < 0, "e").otherwise("e+"), exponent.cast("string")
        )
        magnitude = F.when(exponent.between(*PLAIN_EXPONENTS), plain).otherwise(
            F.concat(_insert_decimal_point(digits, 1), suffix)
        )
        return F.when(digits == "", "0").otherwise(
            F.concat(F.regexp_extract(number, NUMBER, 1), magnitude)
        )

    digits, exponent = _to_scientific_parts(number)
    return F.coalesce(
        evaluate_once(
            F.struct(digits.alias("digits"), exponent.alias("exponent")), format_parts
        ),
        number,
    )


def _insert_decimal_point(digits: Column, point_pos: Column | int) -> Column:
    return F.rtrim(F.overlay(digits, F.lit("."), point_pos + 1, 0), F.lit("."))
