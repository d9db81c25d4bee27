"""A small bank dataset with nulls, ties, duplicates and malformed values.

All data is synthetic, and the malformed text is intentional. Values are sampled from short lists
so that duplicate keys and exact ties are common.
"""

import datetime as dt
import json
import random

from cardledger.plans.loan_pages import ENDPOINT_KEYS
from cardledger.sources.json_lines import json_key
from tests.support import edit, feed

SSNS = [900000001 + offset for offset in range(24)]
CARDS = [f"99990000000000{number:02d}" for number in range(30)]
STATES = ["NY", "NY", "NY", "CA", "TX", "WY", "ny", "NY ", "", None]
TIMES = [
    dt.datetime(2024, 3, 10, 2, 30),
    dt.datetime(2024, 3, 10, 3, 30),
    dt.datetime(2024, 3, 31, 23, 59, 59, 999999),
    dt.datetime(2024, 4, 1),
    dt.datetime(2024, 11, 3, 1, 30),
]

CUSTOMER_CHOICES = {
    "ssn": [*SSNS[:20], SSNS[0], SSNS[0], 9000000010, 7],
    "first_name": ["ann", "ÉLO mARY-jo", " pad ", "", None],
    "middle_name": ["Q", "ØST", "", None],
    "last_name": ["van o'BEL-DOR", "жЕЛИ", "Zed", None],
    "credit_card_no": [*CARDS, "9999 0000", "", None],
    "apt_no": ["1", "12", "", None],
    "street_name": ["Elm Row", "2Elm Row", "elm row", 'Long "Way"\n' * 300, "", None],
    "cust_city": ["Ashby", "", None],
    "cust_state": STATES,
    "cust_country": ["USA", "usa", "United States", None],
    "cust_zip": ["00420", "00420", "10001", "00420\n", "420", "", None],
    "cust_phone": [7654321, 0, 12, 5557654321, 2**63 - 1, None],
    "cust_email": [f"{name}@example.com" for name in ("a", "A", "b", "none", "NONE")]
    + [None] * 20,
    "last_updated": [
        "2024-03-09T21:30:00.000-05:00",
        "2024-03-10T02:30:00.000+00:00",
        "2024-03-10T08:00:00.000+05:30",
        "2024-03-10T23:59:59Z",
        "2023-01-31T19:00:00.000-05:00",
        "2024-11-03T01:30:00.000-04:00",
        "2024-02-30T00:00:00.000+00:00",
        "2025-01-01T00:00:00",
        "2025-01-01",
        "unknown",
        "",
        None,
    ],
}

BRANCH_CHOICES = {
    "branch_name": ["Main", None],
    "branch_street": ["High Street", None],
    "branch_city": ["Ashby", "Brill", None],
    "branch_state": ["NY", "NY", "CA", "TX", "ny", None],
    "branch_zip": [2134, 10001, None],
    "branch_phone": ["5550100000", "5559900000", "555-010-0000", "5551", "", None],
    "last_updated": ["2024-01-01T00:00:00.000+00:00", None],
}

TRANSACTION_CHOICES = {
    "transaction_id": list(range(250)),
    "txn_day": [1, 9, 10, 10, 29, 30, 31, 0, None],
    "txn_month": [1, 2, 3, 3, 3, 3, 4, 10, 12, 123, None],
    "txn_year": [2024] * 12 + [2023, 2023, 1900, 2100, 24, 2**40, None],
    "credit_card_no": [CARDS[0]] * 4 + [*CARDS[1:4], "****0001", "", None],
    "cust_ssn": [SSNS[0]] * 10 + [*SSNS[1:14], SSNS[-1], 7, None],
    "branch_code": [1, 1, 1, *range(2, 13), 99, -3, None],
    "transaction_type": ["Gas", "Bills", "Healthcare"] * 3
    + ["Test", "bills", "Gas ", "Gaſ", "Café", "", None],
    "transaction_value": [
        0.1,
        0.2,
        0.1,
        19.99,
        -19.99,
        0.0,
        -0.0,
        1.005,
        987654321.01,
        None,
    ],
}

LOAN_CHOICES = {
    "gender": ["Male", "Male", "Female", "M", None],
    "married": ["Yes", "Yes", "No", "YES", None],
    "dependents": ["0", "2", "3+", None],
    "education": ["Degree", "No degree", "", None],
    "self_employed": ["Yes", "No", "Yes ", None],
    "income": [
        0,
        30000,
        30000,
        30000,
        45000,
        61000,
        80000,
        6100000,
        -5,
        2**63 - 1,
        None,
    ],
    "loan_amount": [90000, 120000, 250000, 0, -1, 2**63 - 1, None],
    "credit_history": [1, 1, 0, 7, None],
    "application_status": ["Y", "Y", "N", "N", "y", "Withdrawn", None],
}

DATES = [
    "2024-03-10",
    "2024-03-31",
    "2023-01-31",
    "2024-02-29",
    "1900-01-01",
    "2099-12-31",
]
BAD_DATES = ["2023-02-29", "1899-12-01", "2024-3-1", None]
REQUEST_CHOICES = {
    "report": [
        "zip_month",
        "type_total",
        "state_total",
        "customer",
        "bill",
        "date_range",
    ]
    * 3
    + ["BILL", None],
    "zip_text": ["00420", "00420", "10001", "99999", "00420\n", "٠٠٤٢٠", None],
    "year_text": ["2024"] * 5 + ["0024", "24", None],
    "month_text": ["03"] * 4 + ["02", "12", "3", "13", None],
    "type_text": ["gAs", "BILLS", "Education", "Gaſ", "Gas ", None],
    "state_text": ["ny", "CA", "zz", "N1", "ÑY", None],
    "ssn_text": [
        *map(str, SSNS[:3] * 2),
        "000000007",
        "900000099",
        "90000001",
        "9" * 30,
        None,
    ],
    "card_text": [*CARDS[:3], CARDS[0], CARDS[-1], "****0001", None],
    "start_text": DATES * 2 + BAD_DATES,
    "end_text": DATES * 2 + BAD_DATES,
}

BLANKS = ["", "  ", "\t"]
NON_OBJECT_LINES = [
    "-- cut --",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{}{}",
    "{},{}",
    "{",
]


def _generate_rows(rng, choices, count):
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _add_sequential_ids(id_column, rows):
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def _to_noisy_json(rng, row, to_json_key, numeric_key):
    """Return a record with keys dropped, shuffled or added, and sometimes a mistyped numeric field."""
    items = [
        (to_json_key(name), value) for name, value in row.items() if rng.random() > 0.05
    ]
    nested_fields = [("zone", {numeric_key: "x"}), ("TAGS", [1])]
    items += rng.choice([[], [], [("Note", 'é"\\')], nested_fields])
    rng.shuffle(items)
    type_mismatch = (
        {numeric_key: rng.choice(["word", "12", 1.5, True])}
        if rng.random() < 0.1
        else {}
    )
    return dict(items) | type_mismatch


def _generate_feed(rng, choices, numeric_key):
    lines = [
        json.dumps(
            _to_noisy_json(rng, row, json_key, numeric_key),
            ensure_ascii=rng.random() < 0.5,
        )
        for row in _generate_rows(rng, choices, 90)
    ]
    lines += [*BLANKS, *NON_OBJECT_LINES]
    lines += ["{}", lines[0], lines[1][:-1], f"{lines[2]} tail", f" {lines[3]}\t"]
    rng.shuffle(lines)
    return feed(lines[:50], file_name="day/1.json") + feed(lines[50:], 51, "day/2.json")


def _generate_responses(rng):
    rows = []
    for _ in range(60):
        applications = _generate_rows(
            rng, {"application_id": [1, 2, 3, None], **LOAN_CHOICES}, rng.randrange(5)
        )
        records = [
            _to_noisy_json(rng, application, ENDPOINT_KEYS.get, "Income")
            for application in applications
        ]
        page = json.dumps(records, indent=rng.choice([None, 2]))
        malformed_bodies = [
            page[:-1],
            f"{page}]",
            "[{}, 1]",
            "[{}, null]",
            "{}",
            "<html>",
            "",
            None,
        ]
        rows.append(
            {
                "url": f"https://loans.example/?page={rng.randrange(30)}",
                "status_code": rng.choice(
                    [200, 200, 200, 206, 299, 199, 300, 503, None]
                ),
                "body": page if rng.random() < 0.7 else rng.choice(malformed_bodies),
                "fetched_at": rng.choice(TIMES),
            }
        )
    return _add_sequential_ids("response_id", rows)


def _generate_edits(rng):
    columns = [
        "SSN",
        "SSN",
        "ssn",
        "Cust_Zip",
        "CUST_ZIP",
        "FULL_STREET_ADDRESS",
        "last_updated",
    ]
    values = [
        *map(str, SSNS[10:] + [900000101, 900000102, 900000103]),
        "000000008",
        "12",
        "",
        None,
    ]
    return [
        edit(
            edit_id,
            rng.choice(SSNS),
            rng.choice([*columns, "APT_NO", "SSN "]),
            rng.choice(values),
        )
        for edit_id in rng.sample(range(1000), 150)
    ]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    customers = _generate_rows(rng, CUSTOMER_CHOICES, 50)
    transactions = _generate_rows(
        rng, TRANSACTION_CHOICES | {"received_at": TIMES}, 600
    )
    redelivered = [
        row | {"received_at": rng.choice(TIMES)} for row in transactions[:60]
    ]
    duplicate_charges = [
        row | {"transaction_id": rng.randrange(300)} for row in transactions[40:120]
    ]
    return {
        "card_customers": customers + customers[:5],
        "bank_branches": _add_sequential_ids(
            "branch_code", _generate_rows(rng, BRANCH_CHOICES, 14)
        ),
        "card_transactions": transactions
        + redelivered
        + duplicate_charges
        + transactions[:30],
        "credit_feed": _generate_feed(
            rng,
            TRANSACTION_CHOICES | {"transaction_id": [*range(220, 330), None]},
            "DAY",
        ),
        "customer_feed": _generate_feed(
            rng,
            CUSTOMER_CHOICES | {"ssn": [*SSNS[5:], None], "cust_zip": [420, "00420"]},
            "CUST_PHONE",
        ),
        "customer_edits": _generate_edits(rng),
        "loan_applications": _add_sequential_ids(
            "application_id",
            _generate_rows(rng, LOAN_CHOICES | {"submitted_at": TIMES}, 200),
        ),
        "loan_responses": _generate_responses(rng),
        "report_requests": _add_sequential_ids(
            "request_id", _generate_rows(rng, REQUEST_CHOICES, 300)
        ),
    }
