"""Python fallback parser for the rare, possibly valid JSON strings that the JVM parser rejects.

The JVM parser limits nesting depth and key length, and fails on duplicate keys in nested objects.
This parser has no such limits and keeps the last value of a duplicate key.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Token types: string (s), other scalar value (v), punctuation, or invalid character (x).
_TOKEN_PATTERN = re.compile(
    r'(?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<v>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[][{}:,]|(?P<x>[^ \t\n\r])"
)
# Each completed object (o) or array (v) is reduced to a single token.
_CONTAINER_PATTERN = re.compile(r"\[([svo](,[svo])*)?\]|\{(s:[svo](,s:[svo])*)?\}")


def _deduplicate_keys(value: str) -> str:
    try:
        return (
            json.dumps(json.loads(value), allow_nan=False)
            if value[0] in "[{"
            else value
        )
    except (RecursionError, ValueError):
        return value


def parse_json_objects(text: str, in_array: bool) -> list[dict[str, str]] | None:
    """Parse one JSON object, or an array of objects if ``in_array`` is set.

    Return one dict per object, mapping keys to JSON-encoded values, or ``None`` unless the entire
    input is valid JSON of the expected structure.
    """
    stack, objects, signature = [[]], [], ""
    for token in _TOKEN_PATTERN.finditer(text):
        kind = token.lastgroup or token[0]
        if kind == "x":
            return None
        if kind in "[{":
            stack.append([])
        stack[-1].append((kind, slice(*token.span())))
        if kind in "]}":
            kinds, spans = zip(*stack.pop())
            if not _CONTAINER_PATTERN.fullmatch(signature := "".join(kinds)):
                return None
            if kind == "}" and len(stack) == 1 + in_array:
                keys = (
                    json.loads(text[span]).encode(errors="replace").decode()
                    for span in spans[1:-1:4]
                )
                objects.append(
                    dict(
                        zip(
                            keys,
                            (_deduplicate_keys(text[span]) for span in spans[3::4]),
                        )
                    )
                )
            stack[-1].append(
                ("o" if kind == "}" else "v", slice(spans[0].start, token.end()))
            )
    has_single_root = [[kind for kind, _ in frame] for frame in stack] == [
        ["v" if in_array else "o"]
    ]
    return (
        objects
        if has_single_root and (not in_array or re.fullmatch(r"\[[o,]*\]", signature))
        else None
    )


def _as_variant(value: Column) -> Column:
    """Parse JSON as a variant, falling back to a value of the same JSON type built from its text."""
    fallback = (
        F.when(
            value.startswith("{"),
            F.to_variant_object(F.create_map(F.lit("json_text"), value)),
        )
        .when(value.startswith("["), F.to_variant_object(F.array(value)))
        .when(value.startswith('"'), value.cast("variant"))
        .otherwise(value.try_cast("double").cast("variant"))
    )
    return F.coalesce(F.try_parse_json(value), fallback)


def parse_json_fallback(text: Column, in_array: bool) -> Column:
    """Apply ``parse_json_objects`` as an Arrow UDF and return ``array<map<string, variant>>``.

    Pass null for rows that do not need the fallback.
    """

    def parse_batch(batch: pa.Array) -> pa.Array:
        parsed = [
            text and parse_json_objects(text, in_array) for text in batch.to_pylist()
        ]
        return pa.array(parsed, pa.list_(pa.map_(pa.string(), pa.string())))

    objects = F.arrow_udf(parse_batch, "array<map<string, string>>")(
        F.nullif(text, F.lit(""))
    )
    return F.transform(
        objects, lambda obj: F.transform_values(obj, lambda _, v: _as_variant(v))
    )
