"""String expressions. Each returns null if any input is null."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(text: Column | str) -> Column:
    """Lowercase an email or invitation code and trim spaces. Tabs and line breaks are preserved."""
    return F.lower(F.trim(text))


def render_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with the value of that column."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if column:
            parts.append(F.col(column))
    return F.concat(*parts)


def full_name() -> Column:
    """Concatenate the first name and surname of a ``drivers`` or ``users`` row."""
    return render_template("{ds_name} {ds_surname}")


def wrap_in_quotes(text: Column, quote_char: str = "'") -> Column:
    return F.concat(F.lit(quote_char), text, F.lit(quote_char))
