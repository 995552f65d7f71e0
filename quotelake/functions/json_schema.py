"""Compile a JSON Schema into a column expression that validates a variant column."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    char_length,
    coalesce,
    concat,
    flatten,
    format_string,
    is_variant_null,
    lit,
    map_contains_key,
    map_entries,
    parse_json,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from quotelake.functions.json_values import (
    as_array,
    as_map,
    as_number,
    as_string,
    as_text,
    is_number,
    is_string,
)
from quotelake.functions.text_values import spells_whole_number

_TYPE_CHECKS: dict[str, Callable[[Column], Column]] = {
    "null": is_variant_null,
    "boolean": lambda value: schema_of_variant(value) == "BOOLEAN",
    "string": is_string,
    "number": is_number,
    "integer": lambda value: is_number(value) & spells_whole_number(as_text(value)),
    "array": lambda value: as_array(value).isNotNull(),
    "object": lambda value: as_map(value).isNotNull(),
}


def _has_type(value: Column, names: str | list[str]) -> Column:
    allowed_types = [names] if isinstance(names, str) else names
    return reduce(or_, (_TYPE_CHECKS[name](value) for name in allowed_types))


def _equals(value: Column, constant: object) -> Column:
    if isinstance(constant, str):
        return as_text(value).eqNullSafe(constant) & is_string(value)
    if isinstance(constant, (int, float)) and not isinstance(constant, bool):
        return as_number(value).eqNullSafe(float(constant))
    return to_json(value) == to_json(parse_json(lit(json.dumps(constant))))


# Predicates that test a value against a keyword's argument. Null means the keyword does not apply.
_KEYWORD_VALIDATORS: dict[str, Callable[..., Column]] = {
    "type": _has_type,
    "const": _equals,
    "enum": lambda value, options: reduce(
        or_, (_equals(value, option) for option in options)
    ),
    "minimum": lambda value, bound: as_number(value) >= float(bound),
    "maximum": lambda value, bound: as_number(value) <= float(bound),
    "exclusiveMinimum": lambda value, bound: as_number(value) > float(bound),
    "exclusiveMaximum": lambda value, bound: as_number(value) < float(bound),
    "minLength": lambda value, bound: char_length(as_string(value)) >= int(bound),
    "maxLength": lambda value, bound: char_length(as_string(value)) <= int(bound),
    "pattern": lambda value, pattern: as_string(value).rlike(
        re.compile(pattern).pattern
    ),
    "minItems": lambda value, bound: array_size(as_array(value)) >= int(bound),
    "maxItems": lambda value, bound: array_size(as_array(value)) <= int(bound),
}
_OBJECT_KEYWORDS = {"required", "properties", "additionalProperties"}
# Annotation-only keywords with no effect on validation, in addition to those starting with `$`.
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
    "definitions",
}


class JsonSchemaValidator:
    """Builds the validation expression for a JSON Schema document.

    Unsupported keywords and keywords with invalid arguments are recorded in `unchecked` rather
    than silently ignored.
    """

    def __init__(self, document: dict):
        self.document = document
        self.unchecked: set[str] = set()

    def violations(self, value: Column) -> Column:
        """Return a sorted array of distinct `path: keyword` errors for the rules `value` violates."""
        return sort_array(
            array_distinct(self._check(self.document, value, lit("$"), ("#",)))
        )

    def _check(
        self, schema: dict | bool, value: Column, path: Column, visited_refs: tuple
    ) -> Column:
        """Return the violations at and below `path`, or an empty array if the value is missing."""
        if isinstance(schema, bool):
            return _error_unless(lit(schema) | value.isNull(), path, "forbidden")

        def check_keywords(instance: Column) -> Column:
            error_arrays = []
            for keyword in schema:
                try:
                    error_arrays.extend(
                        self._apply(keyword, schema, instance, path, visited_refs)
                    )
                except (AttributeError, LookupError, TypeError, ValueError, re.error):
                    self.unchecked.add(keyword)
            all_errors = concat(
                _no_errors(),
                *(coalesce(errors, _no_errors()) for errors in error_arrays),
            )
            return when(instance.value.isNull(), _no_errors()).otherwise(all_errors)

        # Bind the value to a lambda argument so it is evaluated once, however many keywords use it.
        members = as_map(value if _OBJECT_KEYWORDS.intersection(schema) else lit(None))
        instance_struct = struct(value.alias("value"), members.alias("members"))
        return transform(array(instance_struct), check_keywords)[0]

    def _apply(
        self,
        keyword: str,
        schema: dict,
        instance: Column,
        path: Column,
        visited_refs: tuple,
    ) -> Iterator[Column]:
        argument = schema[keyword]
        value = instance.value
        members = instance.members

        def check(
            subschema: dict | bool, subvalue: Column = value, subpath: Column = path
        ) -> Column:
            return self._check(subschema, subvalue, subpath, visited_refs)

        def child_path(name: Column | str) -> Column:
            return concat(path, lit("."), lit(name))

        if keyword in _KEYWORD_VALIDATORS:
            yield _error_unless(
                _KEYWORD_VALIDATORS[keyword](value, argument), path, keyword
            )
        elif keyword == "required" and all(isinstance(name, str) for name in argument):
            for name in argument:
                yield _error_unless(
                    map_contains_key(members, name), child_path(name), keyword
                )
        elif keyword == "properties":
            yield from (
                check(subschema, members[name], child_path(name))
                for name, subschema in argument.items()
            )
        elif keyword == "additionalProperties" and "patternProperties" not in schema:
            declared_names = list(schema.get("properties", {}))
            extra_entries = F.filter(
                map_entries(members), lambda entry: ~entry.key.isin(declared_names)
            )
            yield flatten(
                transform(
                    extra_entries,
                    lambda entry: check(argument, entry.value, child_path(entry.key)),
                )
            )
        elif keyword == "items" and "prefixItems" not in schema:

            def check_item(item: Column, index: Column) -> Column:
                return check(argument, item, format_string("%s[%d]", path, index))

            yield flatten(transform(as_array(value), check_item))
        elif keyword == "allOf":
            yield from map(check, argument)
        elif keyword in ("anyOf", "oneOf"):
            match_count = reduce(
                add,
                ((size(check(subschema)) == 0).cast("int") for subschema in argument),
            )
            yield _error_unless(
                match_count == 1 if keyword == "oneOf" else match_count > 0,
                path,
                keyword,
            )
        elif keyword == "not":
            yield _error_unless(size(check(argument)) > 0, path, keyword)
        elif (
            keyword == "$ref"
            and argument.startswith("#/")
            and argument not in visited_refs
        ):
            ref_schema = reduce(
                lambda node, segment: node[segment],
                argument.split("/")[1:],
                self.document,
            )
            yield self._check(ref_schema, value, path, (*visited_refs, argument))
        elif keyword == "$ref" or not (
            keyword in _ANNOTATION_KEYWORDS or keyword.startswith("$")
        ):
            self.unchecked.add(keyword)


def _no_errors() -> Column:
    return array().cast("array<string>")


def _error_unless(condition: Column, path: Column, keyword: str) -> Column:
    return when(~condition, array(concat(path, lit(f": {keyword}")))).otherwise(
        _no_errors()
    )
