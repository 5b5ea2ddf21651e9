"""Expressions for labeling rows by condition and selecting the first row of a group."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Conditions = Mapping[str, Column | str]


def _build_condition_labels(conditions: Conditions) -> list[Column]:
    return [
        F.when(F.expr(cond) if isinstance(cond, str) else cond, label)
        for label, cond in conditions.items()
    ]


def first_matching_label(
    conditions: Conditions, otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Conditions are columns or SQL expression strings."""
    return F.coalesce(*_build_condition_labels(conditions), F.lit(otherwise))


def all_matching_labels(conditions: Conditions) -> Column:
    """Return the labels of all true conditions as an array, in input order."""
    return F.array_compact(F.array(*_build_condition_labels(conditions)))


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts by ``columns`` in order, ascending with nulls last."""
    return F.expr(
        "struct({})".format(
            ", ".join(f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
        )
    )


def min_by_sort_key(*columns: str) -> list[Column]:
    """Return aggregate expressions that select ``columns`` from each group's first row in ``sort_key`` order."""
    min_key = F.min(sort_key(*columns))
    return [min_key[name].alias(name) for name in columns]
