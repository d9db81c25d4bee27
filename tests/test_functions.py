import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger import parameters
from cardledger.functions import cleansing, dates, money
from cardledger.functions.formats import matches_format
from tests.support import settings, collect_tuples


def evaluate(spark, column_fn, schema, inputs):
    df = spark.createDataFrame(inputs, schema)
    return [
        value for (value,) in collect_tuples(df, column_fn(*map(F.col, df.columns)))
    ]


def test_format_phone_does_not_validate_input(spark):
    cases = {
        "5550100000": "(555)010-0000",
        "555010000099": "(555)010-0000",
        "555-010-00": "(555)-01-0-00",
        "55\n5$1\\": "(55\n)5$1-\\",
        "5551": "(555)1-",
        "": "()-",
        None: None,
    }
    formatted = evaluate(
        spark, cleansing.format_phone, "a string", [(text,) for text in cases]
    )
    assert formatted == list(cases.values())


def test_splice_phone_inserts_three_digits_from_branch_phone(spark):
    cases = {
        (7654321, "5550100000"): "7650154321",
        (5557654321, "5550100000"): "555015765432",
        (7, "5550"): "750",
        (None, "5550100000"): None,
        (7654321, None): None,
    }
    spliced = evaluate(spark, cleansing.splice_phone, "a long, b string", list(cases))
    assert spliced == list(cases.values())


def test_addresses_skip_null_parts(spark):
    parts = [("12", "Elm Row"), (None, "Elm Row"), (None, None)]
    addresses = evaluate(spark, cleansing.street_address, "a string, b string", parts)
    assert addresses == ["12,Elm Row", "Elm Row", ""]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_from_parts_returns_valid_date_or_null(spark, ansi):
    def reference_date(year, month, day):
        try:
            return dt.date(year, month, day) if year >= 1000 else None
        except (ValueError, TypeError, OverflowError):
            return None

    years = [999, 1000, 1900, 2000, 2023, 2024, 9999, 10000, 2**32 + 2024, None]
    parts = list(
        itertools.product(
            years, [*range(14), None], [-1, 0, 1, 28, 29, 30, 31, 32, None]
        )
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.createDataFrame(parts, "y long, m long, d long")
        actual = collect_tuples(df, dates.date_from_parts("y", "m", "d"))
    assert actual == [(reference_date(*part),) for part in parts]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_instant_requires_offset_and_ignores_session_time_zone(spark, zone):
    dst_gap_time = dt.datetime(2024, 3, 10, 2, 30)
    cases = {
        "2024-03-09T21:30:00.000-05:00": dst_gap_time,
        "2024-03-10T08:00+05:30": dst_gap_time,
        "2024-03-10T02:30:00Z": dst_gap_time,
        "2024-03-10T02:30:00": None,
        "2024-03-10T02:30:00Z\n": None,
        "2024-02-30T02:30:00Z": None,
        "2024": None,
        None: None,
    }

    def parse_to_utc(text):
        return dates.to_utc_timestamp_ntz(dates.parse_instant(text))

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed = evaluate(spark, parse_to_utc, "a string", [(text,) for text in cases])
    assert parsed == list(cases.values())


def test_money_sums_match_decimal_sums_regardless_of_partitioning(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randrange(-(10**9), 10**11)) / 100 for _ in range(5000)]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts], ["transaction_value"]
    )
    for num_partitions in (1, 7):
        (cents,) = (
            df.repartition(num_partitions).agg(F.sum(money.value_cents())).first()
        )
        assert cents == sum(amounts) * 100


def test_half_cents_round_away_from_zero(spark):
    def round_to_cents(value):
        return money.to_dollars(money.to_cents(value))

    values = [(1.005,), (-1.005,), (0.1 + 0.2,), (None,)]
    assert evaluate(spark, round_to_cents, "a double", values) == [
        1.01,
        -1.01,
        0.3,
        None,
    ]


def test_percentages_round_half_up(spark):
    counts = [(1, 3), (2, 3), (1, 32), (201, 20000), (0, 5), (0, 0)]
    percentages = evaluate(spark, money.percentage, "a long, b long", counts)
    assert percentages == [33.33, 66.67, 3.13, 1.01, 0.0, None]


FORMAT_CASES = [
    (
        "zip",
        parameters.zip_code,
        ["01234"],
        ["1234", "123456", "12345\n", " 1234", "١٢٣٤٥", ""],
    ),
    ("ssn", parameters.ssn, ["000000007"], ["12345678", "123-45-6789"]),
    ("card", parameters.card_number, ["0" * 16], ["0" * 15, "0" * 17]),
    ("state", parameters.state, ["ny", "Zz"], ["N1", "ÑY", "NYC"]),
    (
        "type",
        parameters.transaction_type,
        ["gAs", "BILLS"],
        ["Gaſ", "Gas ", "Travel", "GasBills"],
    ),
    (
        "date",
        parameters.date,
        ["2018-01-31", "2024-02-29", "1900-01-01"],
        [
            "2019-02-29",
            "1899-12-01",
            "2100-01-01",
            "2024-13-01",
            "2024-1-01",
            "2024-01-00",
        ],
    ),
]


@pytest.mark.parametrize(("rule", "parse", "good", "bad"), FORMAT_CASES)
def test_column_and_parameter_validation_are_consistent(spark, rule, parse, good, bad):
    texts = [*good, *bad, None]
    matches = evaluate(
        spark,
        lambda text: matches_format(rule, text),
        "a string",
        [(t,) for t in texts],
    )
    assert matches == [text in good for text in texts]
    for text in good:
        parse(text)
    for text in [*bad, None]:
        with pytest.raises(parameters.ParameterError):
            parse(text)
