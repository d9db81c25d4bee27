"""Test duplicate customer matching and household grouping. All customer data is synthetic."""

import random
import string

from cardledger.jobs.customers import (
    group_customer_households,
    match_duplicate_customers,
)
from tests.support import customer, collect_tuples, write_bank_inputs

HOME_ADDRESS = {"apt_no": "1", "street_name": "Elm Row", "cust_zip": "00420"}


def make_person(ssn, name, phone, **fields):
    first, middle, last = name.split("/")
    names = {"first_name": first, "middle_name": middle or None, "last_name": last}
    return customer(ssn, **names, cust_phone=phone, **HOME_ADDRESS | fields)


def collect_duplicate_people(spark, data_dir, records):
    matches_df = match_duplicate_customers(
        spark, write_bank_inputs(data_dir, card_customers=records)
    )
    return {row.ssn: row for row in matches_df.collect()}


def test_matches_records_with_typos_but_not_relatives(spark, tmp_path):
    matches = collect_duplicate_people(
        spark,
        tmp_path,
        [
            make_person(1, "Jonathan/Quill/Harrow", 2340001),
            make_person(2, " JONTAHAN/Q/van Harrow", 5552340001),
            make_person(
                3,
                "Jonthan//Harrow-Lee",
                2340001,
                street_name="Oak Way",
                cust_zip="10001",
            ),
            make_person(4, "Jonathan/Reed/Harrow", 8760002),
            make_person(
                5, "Maria/Ann/Harrow", 2340001, cust_email="harrows@example.com"
            ),
            make_person(
                6, "Mario/Luis/Harrow", 2340001, cust_email="harrows@example.com"
            ),
            make_person(7, "Dana//Tull", 0),
            make_person(8, "Dara//Tull", 0),
            make_person(9, "Edith//Marsh", 4561234),
            make_person(10, "Edith//Marsh", 4562134),
            customer(11),
            customer(12),
            make_person(13, "Oswin//Pell", None, cust_email="op@example.com"),
            make_person(14, "Oswin//Pelle", None, cust_email="OP@example.com"),
            make_person(15, "Osmin//Pell", None, cust_email="op@example.com"),
        ],
    )
    person_ids = {ssn: row.person_id for ssn, row in matches.items()}
    assert person_ids == {1: 1, 2: 1, 3: 1, 9: 9, 10: 9, 13: 13, 14: 13}
    assert (matches[3].n_ssns, matches[3].matched_on) == (3, "phone_and_surname")


def test_accuracy_on_families_with_injected_duplicates(spark, tmp_path):
    rng = random.Random(7)

    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def add_typo(name):
        pos = rng.randrange(1, len(name) - 1)
        replacement = rng.choice(["", "x", name[pos] * 2])
        return name[:pos] + replacement + name[pos + 1 :]

    records, expected = [], {}
    for family in range(200):
        last, street = generate_word(), generate_word()
        for ssn in range(family * 3, family * 3 + 3):
            first = generate_word()
            middle = generate_word()
            phone = rng.randrange(10**6, 10**7)
            records.append(
                make_person(ssn, f"{first}/{middle}/{last}", phone, street_name=street)
            )
            if rng.random() < 0.2:
                name = f"{add_typo(first)}/{middle[0]}/{last}"
                duplicate_street = rng.choice([street, generate_word()])
                records.append(
                    make_person(ssn + 1000, name, phone, street_name=duplicate_street)
                )
                expected |= {ssn: ssn, ssn + 1000: ssn}
    matches = collect_duplicate_people(spark, tmp_path, records)
    assert {ssn: row.person_id for ssn, row in matches.items()} == expected


def test_matching_handles_edge_cases_and_empty_input(spark, odd_bank, empty_bank):
    assert all(
        row.n_ssns > 1 for row in match_duplicate_customers(spark, odd_bank).collect()
    )
    assert match_duplicate_customers(spark, empty_bank).isEmpty()


def test_households_link_transitively_and_ignore_placeholders(spark, tmp_path):
    records = [
        customer(1, **HOME_ADDRESS),
        customer(2, **HOME_ADDRESS),
        customer(2, cust_email="Two@example.com"),
        customer(3, cust_email="two@EXAMPLE.com", credit_card_no="42"),
        customer(4, credit_card_no="42"),
        customer(5, cust_email="NONE@example.com"),
        customer(5, apt_no="1E", street_name="lm Row", cust_zip="00420"),
        customer(6, cust_email="none@example.com", credit_card_no=""),
        customer(7, cust_email="42", credit_card_no=""),
    ]
    actual = sorted(
        collect_tuples(
            group_customer_households(
                spark, write_bank_inputs(tmp_path, card_customers=records)
            )
        )
    )
    assert actual == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_matching_compares_full_names_including_short_ones(spark, tmp_path):
    households = [
        ("Mary Ann//Ash", "Mary Jane//Ash"),
        ("Maria//Birch", "Mario/Luis/Birch"),
        ("Daniel/James/Cole", "Daniela/Joy/Cole"),
        ("Peter/James/Dunn", "Peter/John/Dunn"),
        ("Ian//Elm", "Ina//Elm"),
        ("Mary Ann//Fox", "Mary/A./Fox"),
        ("Harriet/Grace/Gull", "Harrket/Grace/Gull"),
    ]
    records = [
        make_person(2 * household_index + member_index, name, 2340000 + household_index)
        for household_index, names in enumerate(households)
        for member_index, name in enumerate(names)
    ]
    records += [
        make_person(14, "Tom//Wu", 7770001),
        make_person(15, "Tom//Hart-Wu", 7770001, cust_zip="1"),
    ]
    matches = collect_duplicate_people(spark, tmp_path, records)
    assert {ssn: row.person_id for ssn, row in matches.items()} == {
        n: n - n % 2 for n in range(8, 16)
    }


def test_precision_and_recall_on_families_with_shared_contacts_and_similar_names(
    spark, tmp_path
):
    rng = random.Random(8)
    middle_names = [
        "Ann",
        "Alan",
        "Beth",
        "Cole",
        "Dee",
        "Eve",
        "Finn",
        "Grace",
        "Hugh",
        "Ivy",
        "",
        "",
    ]
    similar_first_names = [
        "Maria Mario Marie",
        "Daniel Daniela Danielle",
        "Dana Dara Lana",
        "Julia Julian Julie",
    ]
    records, expected_pairs = [], set()
    for family in range(200):
        shared_fields = {
            "street_name": f"Row {family}",
            "cust_email": f"family{family}@example.com",
        }
        names = zip(
            rng.choice(similar_first_names).split(), rng.sample(middle_names, 3)
        )
        for ssn, (first, middle) in enumerate(names, 3 * family):
            records.append(
                make_person(
                    ssn, f"{first}/{middle}/Reed", 2000001 + family, **shared_fields
                )
            )
            if rng.random() < 0.25:
                pos = rng.randrange(1, len(first) - 2)
                typo = rng.choice(
                    [
                        first[pos + 1],
                        first[pos + 1] + first[pos],
                        first[pos] + first[pos : pos + 2],
                    ]
                )
                middle_prefix = middle[: rng.choice([0, 1, 9])]
                name = f"{first[:pos]}{typo}{first[pos + 2 :]}/{middle_prefix}/Reed"
                records.append(
                    make_person(ssn + 1000, name, 2000001 + family, **shared_fields)
                )
                expected_pairs.add((ssn, ssn + 1000))
    matches = collect_duplicate_people(spark, tmp_path, records)
    matched_pairs = {
        (a, b)
        for a in matches
        for b in matches
        if a < b and matches[a].person_id == matches[b].person_id
    }
    assert len(matched_pairs & expected_pairs) >= 0.98 * len(matched_pairs)
    assert len(matched_pairs & expected_pairs) >= 0.98 * len(expected_pairs)
