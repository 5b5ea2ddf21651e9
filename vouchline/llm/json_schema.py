"""Compile a JSON Schema into a Spark SQL predicate on a variant value.

Supports the keywords used in tool definitions: ``type``, ``enum``, ``properties``, ``required``,
``additionalProperties``, ``items``, ``pattern`` and the bounds on numbers, string lengths and array sizes. Annotations
are ignored. Any other keyword raises an error, so no constraint is silently skipped. Numbers are compared with their
bounds as doubles.
"""

import json
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchline.llm.canonical_json import canonical_json

ANNOTATIONS = {
    "$comment",
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}
# Patterns matching the prefix of the ``schema_of_variant`` output for each JSON type.
VARIANT_TYPES = {
    "null": "^VOID",
    "boolean": "^BOOLEAN",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
    "array": "^ARRAY",
    "object": "^OBJECT",
}
BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return whether the variant ``value`` satisfies ``schema``. The value must not be SQL NULL."""
    if isinstance(schema, bool):
        return F.lit(schema)
    checks = (
        _check_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in ANNOTATIONS
    )
    return reduce(operator.and_, checks, F.lit(True))


def _check_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    spec = schema[keyword]
    if keyword == "type":
        return reduce(
            operator.or_,
            (
                _has_type(value, json_type)
                for json_type in ([spec] if isinstance(spec, str) else spec)
            ),
        )
    if keyword == "enum":
        return reduce(
            operator.or_, (_equals(value, choice) for choice in spec), F.lit(False)
        )
    json_type, predicate = _build_constraint(value, keyword, schema)
    return ~_has_type(value, json_type) | predicate


def _build_constraint(
    value: Column, keyword: str, schema: Mapping
) -> tuple[str, Column]:
    """Return the JSON type that ``keyword`` applies to and the predicate that values of that type must satisfy."""
    spec = schema[keyword]
    fields = value.try_cast("map<string, variant>")
    if keyword in BOUNDS:
        json_type, compare = BOUNDS[keyword]
        sizes = {
            "string": F.length(value.try_cast("string")),
            "array": F.size(_array_items(value)),
        }
        return json_type, compare(sizes.get(json_type, value.try_cast("double")), spec)
    if keyword == "pattern":
        return "string", value.try_cast("string").rlike(spec)
    if keyword == "items":
        return "array", F.forall(
            _array_items(value), lambda item: conforms_to_schema(item, spec)
        )
    if keyword == "required":
        return "object", reduce(
            operator.and_,
            (F.map_contains_key(fields, name) for name in spec),
            F.lit(True),
        )
    if keyword == "properties":
        checks = (
            ~F.map_contains_key(fields, name)
            | conforms_to_schema(fields[name], subschema)
            for name, subschema in spec.items()
        )
        return "object", reduce(operator.and_, checks, F.lit(True))
    if keyword == "additionalProperties":
        extra_fields = F.map_filter(
            fields, lambda name, _: ~name.isin(list(schema.get("properties", ())))
        )
        return "object", F.forall(
            F.map_values(extra_fields),
            lambda field_value: conforms_to_schema(field_value, spec),
        )
    raise ValueError(f"the schema keyword {keyword!r} is not supported")


def _equals(value: Column, expected) -> Column:
    if isinstance(expected, str):
        return _has_type(value, "string") & (value.try_cast("string") == expected)
    return canonical_json(F.to_json(value)) == canonical_json(
        F.lit(json.dumps(expected))
    )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(VARIANT_TYPES[json_type])


def _array_items(value: Column) -> Column:
    return value.try_cast("array<variant>")
