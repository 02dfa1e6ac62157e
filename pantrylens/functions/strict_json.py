"""Strict JSON decoding with Spark's built-in parsers.

By default, those parsers accept single quotes and bare NaN, ignore trailing content after the
first value, and read a single object as a one-element array. Such input must be rejected, so each
string is wrapped in an envelope that is only valid if it contains exactly one complete value.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.functions.sql import evaluate_once, struct_type

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
VARIANT_MAP_TYPE = "map<string, variant>"

# Variant types accepted for each record field type. None accepts any type.
VARIANT_TYPES = {
    "double": ["DECIMAL", "BIGINT", "DOUBLE"],
    "int": ["BIGINT"],
    "variant": None,
}


def parse_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map of variants. Other input returns null."""
    checksum = F.xxhash64(text)
    envelope = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )
    return evaluate_once(
        envelope,
        lambda parsed: F.when(
            (F.try_variant_get(parsed, "$[1]", "bigint") == checksum)
            & F.try_variant_get(parsed, "$[2]", "variant").isNull(),
            F.try_variant_get(parsed, "$[0]", VARIANT_MAP_TYPE),
        ),
    )


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse the given fields of a JSON object into a struct. Other input returns null.

    The types in `fields` should be `string`, which reads any value as text, or `variant`. With a
    narrower type, a single mismatched value would make the whole result null.
    """
    return _parse_strict(text, struct_type(fields))


def parse_records(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a JSON array into an array of structs. Other input returns null.

    The types in `fields` must be keys of `VARIANT_TYPES`. A field is null if it is missing, has the
    wrong JSON type, or its element is not an object. Arrays without type mismatches are parsed
    once. The rest are reparsed into one variant per element, so that an element's result does not
    depend on the array's length or on the other elements.
    """
    record_type = struct_type(fields)
    accepted_types = {
        name: VARIANT_TYPES[sql_type] for name, sql_type in fields.items()
    }
    accepted_by_name = F.from_json(
        F.lit(json.dumps(accepted_types)), "map<string, array<string>>"
    )

    def has_valid_type(name: Column, value: Column) -> Column:
        actual_type = F.substring_index(F.schema_of_variant(value), "(", 1)
        return F.coalesce(
            F.array_contains(accepted_by_name[name], actual_type), F.lit(True)
        )

    def extract_valid_fields(element: Column) -> Column:
        valid = F.map_filter(
            F.try_variant_get(element, "$", VARIANT_MAP_TYPE), has_valid_type
        )
        return F.try_variant_get(F.to_variant_object(valid), "$", record_type)

    # A variant cannot hold an object with duplicate keys, but it can hold each of its values.
    untyped = _parse_strict(
        text, f"array<{struct_type(dict.fromkeys(fields, 'variant'))}>"
    )
    elements = F.coalesce(
        _parse_strict(text, "array<variant>"), F.transform(untyped, F.to_variant_object)
    )
    fallback_records = F.transform(elements, extract_valid_fields)
    return F.coalesce(_parse_strict(text, f"array<{record_type}>"), fallback_records)


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, string, boolean, array, object or number."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return evaluate_once(
        F.lower(type_name),
        lambda name: (
            F.when(name.isNull() | (name == "void"), "null")
            .when(name.isin("string", "boolean", "array", "object"), name)
            .otherwise("number")
        ),
    )


def get_json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_strict(text: Column, sql_type: str) -> Column:
    """Parse JSON as `sql_type`, returning null on malformed input or any type mismatch.

    The envelope is a map of two arrays. Input that escapes the first array adds a key, and input
    that closes the map early would have to contain its own hash, which is the second key.
    """
    checksum = F.xxhash64(text).cast("string")
    envelope = F.from_json(
        F.concat(
            F.lit('{"sealed":{"":['), text, F.lit('],"'), checksum, F.lit('":[]}}')
        ),
        f"sealed map<string, array<{sql_type}>>, fault string",
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_intact = F.map_keys(parsed["sealed"]) == F.array(F.lit(""), checksum)
        values = parsed["sealed"][""]
        return F.when(
            is_intact & parsed["fault"].isNull() & (F.size(values) == 1), values[0]
        )

    return evaluate_once(envelope, unwrap_envelope)
