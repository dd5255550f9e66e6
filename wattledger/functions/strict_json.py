"""Strict JSON parsing.

``from_json`` is permissive: it returns partial results for malformed documents, ignores trailing
content, accepts an object where an array is declared and coerces any value to a declared string.
Billing must not use truncated downloads, so this module returns null for the whole document instead.
"""

from __future__ import annotations

import json
import re
import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wattledger.functions.columns import ColumnOrName, column, evaluate_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# The key is random so that input cannot spoof the envelope that wraps it.
_SENTINEL = f"seal_{secrets.token_hex(12)}"


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one well-formed JSON value matching the schema, or return null.

    The schema must be a struct or an array of structs. Missing fields are null and unknown fields are ignored.
    """
    data_type = DataType.fromDDL(schema)
    return F.when(
        _has_valid_string_fields(column(text), data_type),
        _parse_single_value(text, data_type),
    )


def _parse_single_value(
    text: ColumnOrName, data_type: StructType | ArrayType
) -> Column:
    """Parse ``[text, sentinel]``, rejecting trailing content by requiring the sentinel as the second element."""
    is_array = isinstance(data_type, ArrayType)
    record_type = StructType([*(data_type.elementType if is_array else data_type)]).add(
        _SENTINEL, "boolean"
    )
    sentinel_json = json.dumps([{_SENTINEL: True}] if is_array else {_SENTINEL: True})
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")
    )
    schema = (
        StructType()
        .add(_SENTINEL, ArrayType(ArrayType(record_type) if is_array else record_type))
        .add("damage", "string")
    )

    def unwrap(parsed: Column) -> Column:
        value = F.get(parsed[_SENTINEL], 0)
        next_value = F.get(parsed[_SENTINEL], 1)
        has_sentinel = (F.get(next_value, 0) if is_array else next_value)[_SENTINEL]
        payload = (
            F.transform(value, lambda item: item.dropFields(_SENTINEL))
            if is_array
            else value.dropFields(_SENTINEL)
        )
        return F.when(parsed["damage"].isNull() & has_sentinel, payload)

    return evaluate_once(F.from_json(envelope, schema, _OPTIONS), unwrap)


def _has_valid_string_fields(text: Column, data_type: DataType) -> Column:
    """Check that fields declared as strings contain only JSON strings or nulls.

    A regex pre-check passes nearly every document; the rest are reparsed as variants to preserve types.
    A key can evade the regex only through an escaped ASCII letter, so those also trigger a reparse.
    """
    names_pattern = "|".join(sorted(map(re.escape, _get_string_field_names(data_type))))
    needs_reparse = text.rlike(rf'"(?:{names_pattern})"\s*:\s*[^\s"n]') | text.contains(
        "\\u00"
    ) & text.rlike(r"\\u00[4-7]")
    reparsed = _parse_single_value(text, _to_variant_schema(data_type))
    is_valid = evaluate_once(
        reparsed,
        lambda value: value.isNotNull() & _variants_are_strings(value, data_type),
    )
    return F.when(needs_reparse, is_valid).otherwise(True)


def _get_string_field_names(data_type: DataType, name: str = "") -> set[str]:
    match data_type:
        case StringType():
            return {name}
        case StructType(fields=fields):
            return set().union(
                *(
                    _get_string_field_names(field.dataType, field.name)
                    for field in fields
                )
            )
        case ArrayType(elementType=inner_type) | MapType(valueType=inner_type):
            return _get_string_field_names(inner_type, name)
    return set()


def _to_variant_schema(data_type: DataType) -> DataType:
    match data_type:
        case StringType():
            return VariantType()
        case StructType(fields=fields):
            return StructType(
                [StructField(f.name, _to_variant_schema(f.dataType)) for f in fields]
            )
        case ArrayType(elementType=inner_type):
            return ArrayType(_to_variant_schema(inner_type))
        case MapType(keyType=key_type, valueType=inner_type):
            return MapType(key_type, _to_variant_schema(inner_type))
    return data_type


def _variants_are_strings(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
        case StructType(fields=fields):
            return reduce(
                and_, (_variants_are_strings(value[f.name], f.dataType) for f in fields)
            )
        case ArrayType(elementType=inner_type):
            return value.isNull() | F.forall(
                value, lambda item: _variants_are_strings(item, inner_type)
            )
        case MapType(valueType=inner_type):
            return _variants_are_strings(F.map_values(value), ArrayType(inner_type))
    return F.lit(True)
