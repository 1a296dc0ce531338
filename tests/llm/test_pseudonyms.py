"""Tests for PII pseudonymisation. All numbers, addresses and dates are synthetic."""

import random
import re
from datetime import date, datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from mealmill.llm.pseudonyms import feistel_permute, pseudonymise, restore
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    make_corpus,
    make_documents,
)
from tests.support import evaluate

SECRET_KEY = "made up for the test"
PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789", "665-01-0001", "667-99-9999", "899-10-2000"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "ip": ["192.0.2.17", "255.99.100.9"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+919000000001"],
    "email": [
        "ann.lee7@example.com",
        "Ann.Lee7@example.com",
        "zoë_99@mail.example.org",
    ],
}
PII_NEAR_MISSES = (
    "4111111111111112 DE00370400440532013000 666-45-6789 123-00-6789 2023-02-29 1850-01-01 "
    "256.1.1.1 01.2.3.4 1.2.3.4.5 v4111111111111111 12345 3.14 ann@localhost 😀"
)


def number(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    digits = enumerate(map(int, reversed(number(text))))
    return sum(sum(divmod(digit << i % 2, 10)) for i, digit in digits) % 10 == 0


def passes_mod_97(text):
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def layout(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def pseudonym_of(spark):
    kind_by_value = {
        value: kind for kind, values in PII_SAMPLES.items() for value in values
    }
    rows = collect_by_id(
        pseudonymise(
            make_corpus(spark, [f"😀 {v}." for v in kind_by_value]), SECRET_KEY
        ),
        "text",
        "pseudonyms",
    )
    for doc_id, (value, kind) in enumerate(kind_by_value.items()):
        text, spans = rows[doc_id]
        assert spans == [(kind, 2, 2 + len(value), text[2:-1])]
    return {value: rows[doc_id][0][2:-1] for doc_id, value in enumerate(kind_by_value)}


def test_pseudonyms_change_value_and_preserve_format(pseudonym_of):
    for value, pseudonym in pseudonym_of.items():
        assert pseudonym != value and layout(pseudonym) == layout(value)


def test_pseudonyms_are_valid(pseudonym_of):
    assert all(passes_luhn(pseudonym_of[value]) for value in PII_SAMPLES["card"])
    assert all(passes_mod_97(pseudonym_of[value]) for value in PII_SAMPLES["iban"])
    assert all(IPv4Address(pseudonym_of[value]) for value in PII_SAMPLES["ip"])


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    cards, phones, dates, emails = (
        [pseudonym_of[value] for value in PII_SAMPLES[kind]]
        for kind in ("card", "phone", "date", "email")
    )
    assert cards[0] == number(cards[1])
    assert number(phones[0]) == "1" + number(phones[1])
    assert emails[0] == emails[1].lower() and emails[0].endswith("@example.com")
    assert (
        len({*map(datetime.strptime, dates, ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"])}) == 1
    )


def test_long_text_round_trips_only_with_correct_key(spark):
    rng = random.Random(4)
    values = [value for values in PII_SAMPLES.values() for value in values] + [
        PII_NEAR_MISSES
    ]
    for _ in range(300):
        values += [
            str(IPv4Address(rng.getrandbits(32))),
            date.fromordinal(rng.randint(693_596, 766_000)).isoformat() + "T10:00",
            f"{rng.randint(1, 899):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}",
        ]
    text = " and\n".join(values)
    pseudonymised_df = make_corpus(
        spark,
        collect_by_id(
            pseudonymise(make_corpus(spark, [text]), SECRET_KEY), "text"
        ).values(),
    )
    assert collect_by_id(restore(pseudonymised_df, SECRET_KEY), "text") == {0: text}
    assert collect_by_id(restore(pseudonymised_df, "another key"), "text") != {0: text}


def test_feistel_network_is_bijective_with_few_fixed_points(spark):
    domain = [
        list(digits) for digits in product(range(3), range(10), range(1), range(7))
    ]

    def permute(digits):
        return feistel_permute(digits, F.lit([3, 10, 1, 7]), F.lit(SECRET_KEY))

    permuted = evaluate(spark, permute, domain, "array<int>")
    assert sorted(permuted) == domain and sum(map(list.__eq__, permuted, domain)) < 8


def test_near_misses_and_edge_case_rows_are_unchanged(spark):
    docs_df = make_documents(
        spark, [(1, PII_NEAR_MISSES), (1, PII_NEAR_MISSES), (None, None), (3, "")]
    )
    result_df = pseudonymise(docs_df.withColumn("pseudonyms", F.lit(1)), SECRET_KEY)
    assert result_df.collect() == [(*row, []) for row in docs_df.collect()]
    assert_no_python_udfs(result_df)
    assert pseudonymise(make_corpus(spark, []), SECRET_KEY).collect() == []


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        pseudonymise(make_corpus(spark, []), "")


def test_slash_separated_dates_are_consistent_with_other_formats(spark):
    # Synthetic date of birth.
    text = "1990-12-25 1990/12/25 25/12/1990"
    pseudonymised = (
        pseudonymise(make_corpus(spark, [text]), SECRET_KEY, day_first=True)
        .first()
        .text
    )
    year, month, day = pseudonymised[:10].split("-")
    assert (
        text
        != pseudonymised
        == f"{year}-{month}-{day} {year}/{month}/{day} {day}/{month}/{year}"
    )
    assert (
        restore(make_corpus(spark, [pseudonymised]), SECRET_KEY, day_first=True)
        .first()
        .text
        == text
    )
