"""Python fallback parser for JSON bodies that exceed the JVM parser's limits.

The JVM parser treats very long strings, keys, numbers and bodies, and very deep nesting, the same
as malformed JSON. This parser has no such limits.
"""

import json
import re
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType, VariantVal

from velocensus.session import register_module_by_value

register_module_by_value(__name__)

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
_MAX_DEPTH_PER_PARSE = 200


class _Members(list):
    """The key-value pairs of a JSON object, preserving order and duplicate keys."""


def parse_document_and_keys(body: Column, schema: str) -> Column:
    """Parse an object into a ``document`` of structs, arrays and variants, plus its ``keys``."""
    return_type = DataType.fromDDL(f"document {schema}, keys ARRAY<STRING>")

    def convert(members: _Members) -> dict:
        keys = [_replace_lone_surrogates(key) for key, _ in members]
        return {
            "document": _coerce_to_type(members, return_type["document"].dataType),
            "keys": keys,
        }

    return _parse_with_udf(body, return_type, convert)


def parse_ordered_pairs(body: Column, value_type: str) -> Column:
    """Parse an object into ordered key-value pairs.

    The result is null unless every value is null or of ``value_type`` (``bigint`` or ``double``).
    """

    def matches_type(value: Any) -> bool:
        if value_type == "double":
            return type(value) in (int, float)
        return type(value) is int and -(2**63) <= value < 2**63

    def convert(members: _Members) -> list | None:
        if not all(value is None or matches_type(value) for _, value in members):
            return None
        cast = float if value_type == "double" else int
        return [
            (_replace_lone_surrogates(k), None if v is None else cast(v))
            for k, v in members
        ]

    return_type = DataType.fromDDL(f"ARRAY<STRUCT<key: STRING, value: {value_type}>>")
    return _parse_with_udf(body, return_type, convert)


def _parse_with_udf(
    body: Column, return_type: DataType, convert: Callable[[_Members], Any]
) -> Column:
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def read_without_limits(bodies: pa.Array) -> pa.Array:
        if bodies.null_count == len(bodies):
            return pa.nulls(len(bodies), arrow_type)
        objects = (text and _parse_complete_object(text) for text in bodies.to_pylist())
        return pa.array(
            [None if obj is None else convert(obj) for obj in objects], arrow_type
        )

    return read_without_limits(body)


def _parse_complete_object(text: str) -> _Members | None:
    """Parse ``text``, returning None unless it is exactly one JSON object.

    To avoid a stack overflow, values nested deeper than any schema are validated separately and
    replaced with empty arrays.
    """
    fragment_stack, depth, offset = [[]], 0, 0
    try:
        for token in _STRING_OR_BRACKET.finditer(text):
            depth += bool(token[1])
            if token.lastindex and depth > 0 and depth % _MAX_DEPTH_PER_PARSE == 0:
                split_offset = token.start() if token[1] else token.end()
                fragment_stack[-1].append(text[offset:split_offset])
                offset = split_offset
                if token[1]:
                    fragment_stack.append([])
                else:
                    _parse("".join(fragment_stack.pop()))
                    fragment_stack[-1].append("[]")
            depth -= bool(token[2])
        value = None if depth else _parse("".join([*fragment_stack[0], text[offset:]]))
    except ValueError:
        return None
    return value if isinstance(value, _Members) else None


def _parse(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    return json.loads(
        text,
        object_pairs_hook=_Members,
        parse_int=lambda digits: int(digits) if len(digits) <= 20 else float(digits),
        parse_constant=reject_constant,
    )


def _coerce_to_type(value: Any, data_type: DataType) -> Any:
    """Coerce a value to ``data_type``, with null for mismatches. Variants preserve only scalars."""
    if isinstance(data_type, StructType):
        if not isinstance(value, _Members):
            return None
        values_by_key = dict(value)
        return {
            f.name: _coerce_to_type(values_by_key[f.name], f.dataType)
            for f in data_type
            if f.name in values_by_key
        }
    if isinstance(data_type, ArrayType):
        return (
            [_coerce_to_type(item, data_type.elementType) for item in value]
            if type(value) is list
            else None
        )
    scalar = [] if isinstance(value, list) else value
    variant = VariantVal.parseJson(
        _replace_lone_surrogates(json.dumps(scalar, ensure_ascii=False))
    )
    return {"value": variant.value, "metadata": variant.metadata}


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, matching JVM behavior."""
    return text.encode(errors="replace").decode()
