"""Column expressions that validate JSON values against the subset of JSON Schema used by tool definitions."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from lotline.llm.expressions import let

# Regex matching Spark's variant type names for each JSON type.
_TYPE_PATTERNS = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's violations as an array of ``path: keyword``. Unsupported keywords raise ``ValueError``."""
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    violations = [
        array(
            *[
                when(is_violated, f"{path}: {keyword}")
                for keyword, is_violated in _check_value_keywords(value, schema)
            ]
        )
    ]
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        fields = _cast_if_type(value, "object", "map<string, variant>")
        violations.append(
            let(fields, lambda field_map: _field_violations(field_map, schema, path))
        )
    if "items" in schema:
        items = _cast_if_type(value, "array", "array<variant>")
        violations.append(
            flatten(
                transform(
                    items,
                    lambda item: find_violations(item, schema["items"], f"{path}[]"),
                )
            )
        )
    return _union_arrays(violations)


def _check_value_keywords(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_violated)`` per value-level keyword. The flag is null if it applies to another type."""
    if "type" in schema:
        yield "type", ~_has_type(
            value,
            *([schema["type"]] if isinstance(schema["type"], str) else schema["type"]),
        )
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        yield "enum", ~coalesce(to_json(value), lit("null")).isin(choices)
    text = _cast_if_type(value, "string", "string")
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", _cast_if_type(value, "number", "double")),
        ("minLength", "maxLength", length(text)),
        (
            "minItems",
            "maxItems",
            array_size(_cast_if_type(value, "array", "array<variant>")),
        ),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]


def _field_violations(fields: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    violations = [
        array(when(~map_contains_key(fields, name), f"{path}.{name}: required"))
        for name in schema.get("required", ())
    ]
    violations += [
        when(
            map_contains_key(fields, name),
            find_violations(fields[name], subschema, f"{path}.{name}"),
        )
        for name, subschema in properties.items()
    ]
    extra_values = map_values(
        map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    if additional_schema is False:
        violations.append(
            array(when(array_size(extra_values) > 0, f"{path}: additionalProperties"))
        )
    elif additional_schema is not True:
        violations.append(
            flatten(
                transform(
                    extra_values,
                    lambda value: find_violations(
                        value, additional_schema, f"{path}.*"
                    ),
                )
            )
        )
    return _union_arrays(violations)


def _has_type(value: Column, *types: str) -> Column:
    pattern = "|".join(_TYPE_PATTERNS[name] for name in types)
    return coalesce(schema_of_variant(value), lit("VOID")).rlike(f"^({pattern})")


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    return when(_has_type(value, json_type), try_variant_get(value, "$", spark_type))


def _union_arrays(arrays: list[Column]) -> Column:
    """Return the distinct strings across all arrays, skipping null arrays and null elements."""
    non_null_arrays = array_compact(array(*arrays).cast("array<array<string>>"))
    return array_distinct(array_compact(flatten(non_null_arrays)))
