"""JSON parsing tests. All lines and pages are synthetic; malformed inputs are intentional."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.functions.json_text import with_json_objects, with_json_record
from cardledger.jobs import explore, loading
from cardledger.plans.loan_pages import parse_applications
from cardledger.plans.quality import infer_fields
from cardledger.sources.json_lines import read_records
from tests.support import collect_multiset, collect_tuples, write_bank_inputs

RECORD = {"id": "bigint", "value": "double", "text": "string"}

LONG_KEY = "k" * 60_000
DEEPLY_NESTED_JSON = "[" * 30_000 + "]" * 30_000

VALID_LINES = {
    '{"ID": 1, "VALUE": 2, "TEXT": " 007 "}': (1, 2.0, " 007 "),
    ' {"TEXT":"\\u00e9\\n","ID":2} ': (2, None, "é\n"),
    '{"ID": 3, "TEXT": 420, "OTHER": {"ID": "x"}}': (3, None, "420"),
    '{"id": 4, "ID": null, "TEXT": ""}': (None, None, ""),
    "{}": (None, None, None),
    '{"ID": 0, "ID": 5, "M": {"a": 1, "a": 2}}': (5, None, None),
    f'{{"{LONG_KEY}": {{"{LONG_KEY}" : 1}}, "ID": 6, "TEXT": "{LONG_KEY}"}}': (
        6,
        None,
        LONG_KEY,
    ),
    f'{{"DEEP": {DEEPLY_NESTED_JSON}, "DIGITS": {"9" * 5000}, "ID": 7}}': (
        7,
        None,
        None,
    ),
}

INVALID_LINES = [
    '{"ID": 1',
    '{"ID": 1}{"ID": 2}',
    '{"ID": 1},{"ID": 2}',
    '{"ID": 1} junk',
    '{"ID": 1}]}',
    '{"ID": 1,}',
    "{'ID': 1}",
    '{"ID": 1.0}',
    '{"ID": "1"}',
    '{"ID": 99999999999999999999}',
    '{"VALUE": "NaN"}',
    '{"VALUE": NaN}',
    '[{"ID": 1}]',
    "null",
    '{"ID": 1}],"x":[1',
    '{"ID": 2}],"_closed":true} junk',
    '{"ID": 1}],"_values":[{"ID": 2}',
    f'{{"{LONG_KEY}\\x": 1}}',
    f'{{"DEEP": {DEEPLY_NESTED_JSON[1:]}}}',
]


def test_non_blank_lines_are_loaded_or_quarantined(spark, store, tmp_path):
    file = tmp_path / "in" / "day" / "1.json"
    file.parent.mkdir(parents=True)
    file.write_text("\n".join([*VALID_LINES, "", " \t", *INVALID_LINES]))
    loaded = store.replace("t", read_records(spark, str(tmp_path / "in"), RECORD))
    assert collect_multiset(loaded) == Counter(VALID_LINES.values())
    quarantined = collect_tuples(
        store.quarantine("t"), "rejection.json_text", "rejection.file_name"
    )
    assert sorted(text for text, _ in quarantined) == sorted(INVALID_LINES)
    assert all(name.endswith("/in/day/1.json") for _, name in quarantined)


def test_ingestion_maps_json_keys_to_column_names(spark, location, store, tmp_path):
    file = tmp_path / "mixed.json"
    file.write_text(
        '{"DAY": 30, "MONTH": 2, "CUST_PHONE": "none"}\n{"SSN": 7, "DAY": "first"}\n'
    )
    credit_df = loading.ingest_credit_json(spark, str(file), location)
    assert collect_tuples(credit_df, "txn_day", "txn_month") == [(30, 2)]
    assert collect_tuples(
        loading.ingest_customer_json(spark, str(file), location), "ssn"
    ) == [(7,)]
    assert store.quarantine(tables.CREDIT_DELIVERY).count() == 1
    assert dict(explore.inspect_json(spark, str(file)).dtypes)["DAY"] == "string"


def test_single_mismatched_value_widens_inferred_type(spark):
    lines = [
        '{"a": 1, "b": 1, "c": 1, "d": 1, "e": null, "f": [1], "g": {}, "h": true, "A": "1"}',
        '{"a": -2, "b": 1.0, "c": 9223372036854775808, "d": true, "f": [], "g": null, "i": 1e2}',
        '{"a": "cut off',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "json_text string")
    fields = collect_tuples(
        infer_fields({"x": df}), "field_name", "inferred_type", "n_filled"
    )
    assert sorted(fields) == [
        ("A", "string", 1),
        ("a", "bigint", 2),
        ("b", "double", 2),
        ("c", "double", 2),
        ("d", "string", 2),
        ("e", "string", 0),
        ("f", "array", 2),
        ("g", "struct", 1),
        ("h", "boolean", 1),
        ("i", "double", 1),
    ]


def test_loan_ingestion_preserves_unknown_fields_and_quarantines_failed_urls(
    spark, store, location, tmp_path
):
    response_rows = [
        (
            "good",
            200,
            '[{"Application_ID": 1, "Income": "none", "Zone": {"a": 1}, "Broker": "B"}]',
        ),
        ("good", 503, '[{"Application_ID": 2}]'),
        ("spoilt", 200, '[{"Application_ID": 3}]'),
        ("spoilt", 200, '[{"Application_ID": 4}, {"Appl'),
        ("empty", 204, "[]"),
        ("down", None, None),
    ]
    responses = [
        {"response_id": response_id, "url": url, "status_code": status, "body": body}
        for response_id, (url, status, body) in enumerate(response_rows)
    ]
    loading.load_loan_applications(
        spark, write_bank_inputs(tmp_path, loan_responses=responses), location
    )
    (row,) = store.read(tables.LOAN_APPLICATION).collect()
    assert (row.application_id, row.income, row.extra_keys) == (1, None, "Broker,Zone")
    assert json.loads(row.extra_fields) == {"Zone": {"a": 1}, "Broker": "B"}
    quarantine_df = store.quarantine(tables.LOAN_APPLICATION)
    quarantined = collect_tuples(quarantine_df, "rejection.url", "rejection.reason")
    assert sorted(quarantined) == [("down", "no_success"), ("spoilt", "malformed")]


def test_page_parsing_accepts_unknown_keys_and_keeps_last_duplicate_key(spark):
    bodies = [
        '[{"Application_ID":1,"M":{"a":1,"a":2}},{"Application_ID":2}]',
        '[{"Application_ID":0,"Z":1,"Application_ID":3,"Z":2}]',
        f'[{{"Application_ID":4,"{LONG_KEY}":1}}]',
        f'[{{"Application_ID":5,"D":{DEEPLY_NESTED_JSON}}}]',
        '[{"Application_ID":6}]],"x":[1',
    ]
    responses_df = spark.createDataFrame(
        [("u", 200, body) for body in bodies], ["url", "status_code", "body"]
    )
    parsed_df = parse_applications(responses_df, "url")
    assert collect_tuples(
        parsed_df, "application_id", "extra_keys", "extra_fields", "rejection.reason"
    ) == [
        (1, "M", '{"M":{"a":2}}', None),
        (2, "", None, None),
        (3, "Z", '{"Z":2}', None),
        (4, LONG_KEY, f'{{"{LONG_KEY}":1}}', None),
        (5, "D", f'{{"D":["{DEEPLY_NESTED_JSON}"]}}', None),
        (None, None, None, "malformed"),
    ]


def test_inference_counts_lines_once_with_duplicate_keys_or_oversized_values(spark):
    lines = [
        '{"a": "text", "a": 1, "m": {"x": 1, "x": 2}}',
        f'{{"a": 2, "d": {DEEPLY_NESTED_JSON}, "n": {"9" * 5000}}}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "json_text string")
    assert sorted(
        collect_tuples(
            infer_fields({"x": df}), "field_name", "inferred_type", "n_filled"
        )
    ) == [
        ("a", "bigint", 2),
        ("d", "array", 1),
        ("m", "struct", 1),
        ("n", "double", 1),
    ]


def generate_mutations(text, count):
    rng = random.Random(3)
    fragments = [
        *'{}[]",:\\ \t-.e01x',
        "",
        "null",
        '"a":1,',
        "},{",
        '],"x":[',
        "NaN",
        "//",
    ]
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(fragments)
                + mutated[pos + rng.randrange(2) :]
            )
        yield mutated


def reference_parse_objects(text, in_array):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    objects = value if in_array else [value]
    return (
        objects
        if isinstance(objects, list) and all(isinstance(o, dict) for o in objects)
        else None
    )


@pytest.mark.parametrize("in_array", [False, True])
def test_fuzzed_json_parsing_matches_python_parser(spark, in_array):
    line = (
        '{"a": 12, "t": "x\\"\\u00e9", "m": {"a": [true, null, {}], "b": -3}, "z": []}'
    )
    texts = list(generate_mutations(f"[{line}, {{}}]" if in_array else line, 4000))
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    df = with_json_objects(df, "objects", F.col("text"), in_array)
    df = with_json_record(df, "record", F.col("text"), {"t": "string"})
    for text, objects, record in collect_tuples(
        df, "text", F.to_json("objects"), "record"
    ):
        assert (objects and json.loads(objects)) == reference_parse_objects(
            text, in_array
        ), text
        assert (record is None) == (reference_parse_objects(text, False) is None), text
