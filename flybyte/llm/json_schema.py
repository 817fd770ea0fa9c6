"""Parse JSON and validate it against a JSON Schema using built-in column expressions."""

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from flybyte.llm.json_numbers import let, normalize_numbers

# Maps each JSON type to the prefixes of the matching Spark variant type names.
_SPARK_TYPES = {
    "object": ["OBJ"],
    "array": ["ARR"],
    "string": ["STR"],
    "number": ["BIG", "DEC", "DOU"],
    "integer": ["BIG"],
    "boolean": ["BOO"],
    "null": ["VOI"],
}
# Maps each bound keyword to the measure it constrains and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("length", operator.lt),
    "maxLength": ("length", operator.gt),
    "minItems": ("size", operator.lt),
    "maxItems": ("size", operator.gt),
}
_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
    *_BOUNDS,
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse_json_strict(text: Column) -> Column:
    """Parse one JSON value as a variant. Return null for malformed input, duplicate keys or trailing text."""
    # Spark stops parsing after the first value. A sentinel the input can't contain detects trailing text.
    sentinel = sha2(text, 256)
    pair = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def extract_value(parsed: Column) -> Column:
        is_fully_parsed = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(is_fully_parsed, try_variant_get(parsed, "$[0]", "variant"))

    return let(pair, extract_value)


def find_violations(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """Return a variant's schema violations as an array of `path: keyword`. A missing value has none.

    Unsupported schema keywords raise `ValueError`, so no constraint is silently skipped.
    """
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )

    def validate(typed: Column) -> Column:
        violations = (
            when(failed, f"{path}: {keyword}")
            for keyword, failed in _check_keywords(typed, schema)
        )
        return concat(
            array(*violations).cast("array<string>"),
            *_nested_violations(typed, schema, path),
        )

    return array_distinct(array_compact(let(let(value, _cast_variant), validate)))


def _cast_variant(value: Column) -> Column:
    """Return a struct of the variant, its type and its number, string, map and array casts (null on mismatch)."""
    return let(
        substring(schema_of_variant(value), 1, 3),
        lambda type_prefix: struct(
            value.alias("value"),
            type_prefix.alias("type"),
            when(
                type_prefix.isin(_SPARK_TYPES["number"]), value.try_cast("double")
            ).alias("number"),
            when(
                type_prefix.isin(_SPARK_TYPES["string"]), value.try_cast("string")
            ).alias("string"),
            value.try_cast("map<string,variant>").alias("members"),
            value.try_cast("array<variant>").alias("elements"),
        ),
    )


def _check_keywords(
    typed: Column, schema: Mapping[str, Any]
) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        allowed = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        is_allowed = typed["type"].isin(
            [prefix for json_type in allowed for prefix in _SPARK_TYPES[json_type]]
        )
        if "integer" in allowed:
            is_allowed |= (typed["number"] % 1).eqNullSafe(0)
        yield "type", ~is_allowed
    if "enum" in schema:
        texts = (
            normalize_numbers(lit(json.dumps(option)))["text"]
            for option in schema["enum"]
        )
        options = (to_json(parse_json(text)) for text in texts)
        yield "enum", ~to_json(typed["value"]).isin(*options)
    if "pattern" in schema:
        yield "pattern", ~typed["string"].rlike(schema["pattern"])
    measures = {
        "number": typed["number"],
        "length": length(typed["string"]),
        "size": array_size(typed["elements"]),
    }
    for keyword, (measure, violates) in _BOUNDS.items():
        if keyword in schema:
            yield keyword, violates(measures[measure], schema[keyword])
    for name in schema.get("required", ()):
        yield f"required {name}", ~map_contains_key(typed["members"], name)


def _nested_violations(
    typed: Column, schema: Mapping[str, Any], path: str
) -> Iterator[Column]:
    properties = schema.get("properties", {})
    for name, property_schema in properties.items():
        yield find_violations(typed["members"][name], property_schema, f"{path}.{name}")
    if "items" in schema:
        yield _element_violations(typed["elements"], schema["items"], f"{path}[]")
    additional_values = map_values(
        map_filter(typed["members"], lambda name, _: ~name.isin(*properties))
    )
    match schema.get("additionalProperties", True):
        case False:
            yield array(
                when(array_size(additional_values) > 0, f"{path}: additionalProperties")
            )
        case Mapping() as additional_schema:
            yield _element_violations(additional_values, additional_schema, f"{path}.*")


def _element_violations(values: Column, schema: Mapping[str, Any], path: str) -> Column:
    violations = transform(values, lambda value: find_violations(value, schema, path))
    return coalesce(flatten(violations), array())
