"""Strict JSON parsing for string columns."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.json_fallback import parse_json_fallback
from cardledger.schemas import to_ddl

# Randomly generated so that input data cannot contain or forge this key.
_SENTINEL = f"seal_{uuid.uuid4().hex[:16]}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

# The parser's key length limit is not configurable. No schema field has a name this long.
_LONG_KEY_MIN_LENGTH = 10_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_KEY_PATTERN = rf'"{_JSON_CHAR_PATTERN}{{{_LONG_KEY_MIN_LENGTH},}}+"(?=\s*:)'
_UP_TO_LONG_KEY_PATTERN = rf'\G((?:[^"]|(?!{_LONG_KEY_PATTERN})"{_JSON_CHAR_PATTERN}*+")*+){_LONG_KEY_PATTERN}'

_JSON_TYPE_BY_VARIANT_TYPE = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "OBJECT": "struct",
    "ARRAY": "array",
}


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    # The prefix check short-circuits the regex for nearly all lines.
    return ~text.startswith("{") & text.rlike(r"\A\s*\z")


def _with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: Column,
    sql_type: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Add a parsed JSON column; null unless the entire input is one value of ``sql_type``.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array with a sentinel as the second element. Input that adds elements or closes
    the array early displaces the sentinel, and cannot forge a replacement.
    """
    sentinel_json = f'{{"{_SENTINEL}":1}}'
    parsed_sentinel = F.get(_SENTINEL, 1)
    if sql_type.startswith("array"):
        sentinel_json = f"[{sentinel_json}]"
        parsed_sentinel = F.get(parsed_sentinel, 0)
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")
    )
    schema = f"{_SENTINEL} array<{sql_type}>, _unparsed string"
    parsed = F.from_json(envelope, schema, _STRICT_JSON_OPTIONS | options)
    # Use a generator to parse only once; Catalyst would inline a plain expression into each filter.
    parsed_df = df.select("*", F.inline_outer(F.array(parsed)))
    is_valid = parsed_sentinel[_SENTINEL].isNotNull() & F.isnull("_unparsed")
    return parsed_df.select(
        *df.columns, F.when(is_valid, F.get(_SENTINEL, 0)).alias(output_col)
    )


def with_json_record(
    df: DataFrame, output_col: str, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add a struct of ``fields``; null unless the input is one JSON object matching their types.

    Other keys are ignored regardless of their values. Duplicate keys keep the last value.
    """
    is_long = F.octet_length(text) > _LONG_KEY_MIN_LENGTH
    text = F.when(
        is_long, F.regexp_replace(text, _UP_TO_LONG_KEY_PATTERN, '$1""')
    ).otherwise(text)
    return _with_parsed_json(
        df,
        output_col,
        text,
        f"struct<{to_ddl({**fields, _SENTINEL: 'int'})}>",
        _UNLIMITED_PARSER_OPTIONS,
    )


def with_json_objects(
    df: DataFrame, output_col: str, text: Column, in_array: bool
) -> DataFrame:
    """Add an ``array<map<string, variant>>`` column with one map per JSON object.

    The column is null unless the entire input is one object or, with ``in_array``, one array of
    objects. Duplicate keys keep the last value. Only rows that the JVM parser cannot handle fall
    back to the Python parser.
    """
    map_type = "map<string, variant>"
    parsed_df = _with_parsed_json(
        df, output_col, text, f"array<{map_type}>" if in_array else map_type, {}
    )
    objects = F.col(output_col) if in_array else F.array(output_col)

    def has_distinct_keys(obj: Column) -> Column:
        return obj.isNotNull() & (
            F.size(F.array_distinct(F.map_keys(obj))) == F.size(obj)
        )

    is_parsed = F.coalesce(F.forall(objects, has_distinct_keys), F.lit(False))
    fallback_objects = parse_json_fallback(F.when(~is_parsed, text), in_array)
    resolved_objects = F.explode(
        F.array(F.when(is_parsed, objects).otherwise(fallback_objects))
    )
    return parsed_df.select(*df.columns, resolved_objects.alias(output_col))


def get_json_type(variant_type: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON value type; null for a JSON null."""
    base_type = F.regexp_extract(variant_type, r"\A[A-Z]+", 0)
    return F.coalesce(
        *(
            F.when(base_type == name, json_type)
            for name, json_type in _JSON_TYPE_BY_VARIANT_TYPE.items()
        )
    )


def get_typed_value(value: Column, sql_type: str) -> Column:
    """Extract a variant as ``bigint`` or ``string`` if it already has that type, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )
