"""Test column functions against Python's string, hash, date and decimal operations."""

import hashlib
import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from mealmill.functions import amounts, privacy, text, times
from mealmill.session import create_small_df
from tests.support import evaluate


def random_texts(alphabet, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def assert_maps(spark, function, expected, input_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, input_type))) == expected
    )


def test_title_case_starts_a_word_after_any_uncased_character(spark):
    expected = {
        "o'neil's GRILL": "O'Neil'S Grill",
        "cafe9x": "Cafe9X",
        "\t tea  house\u00a0\u3000": "Tea  House",
        "ΟΔΟΣ ΣΟΦΟΣ": "Οδος Σοφος",
        "Already Right": "Already Right",
        " ": "",
        None: None,
    }
    assert_maps(spark, text.title_case, expected)


def test_title_case_matches_python(spark):
    texts = random_texts("aAzZ  '-9\t\u00a0éÉßǆǄﬁŉİıЖж東😀\u0301ⅷª")
    assert evaluate(spark, text.title_case, texts) == [
        value.strip().title() for value in texts
    ]


def test_lower_case_matches_python(spark):
    texts = random_texts("aA \n\u2003\u0085ÉΣİ9")
    assert evaluate(spark, text.lower_case, texts) == [
        value.strip().lower() for value in texts
    ]


def test_masked_name_keeps_only_the_first_word(spark):
    expected = {
        "Ann Lee": "Ann ***",
        "solo": "solo ***",
        "\u00a0Ab\tCd": "Ab ***",
        "  ": " ***",
        "": " ***",
        None: None,
    }
    assert_maps(spark, privacy.masked_name, expected)


def test_phone_token_hashes_input_without_normalizing(spark):
    phones = ["9000000001", "09000000001", " 9000000001", "", "९०००"]
    expected = {
        phone: hashlib.sha256(phone.encode()).hexdigest()[:16] for phone in phones
    }
    assert_maps(spark, privacy.phone_token, expected | {None: None})


def test_city_is_the_text_after_the_last_comma(spark):
    expected = {
        "1, Mill Lane,\teASTON\u00a0": "eASTON",
        "No Comma Road": "No Comma Road",
        "1, Mill Lane,": "",
        None: "Unknown",
    }
    assert_maps(spark, privacy.city_of, expected)


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00\n",
        "2024-01-01",
        "0000-01-01 00:00:00",
        "",
    ]
    assert_maps(spark, times.parse_time, valid | dict.fromkeys([*invalid, None]))
    flags = dict.fromkeys([*valid, None], False) | dict.fromkeys(invalid, True)
    assert_maps(spark, times.is_unreadable_time, flags)


def test_seconds_between_rounds_down_and_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, 30)
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 0.999999, -0.000001, -1, -1.5, 7200)
    ]
    timestamps = [*(start + offset for offset in offsets), datetime.min, datetime.max]
    expected = {
        timestamp: (timestamp - start) // timedelta(seconds=1)
        for timestamp in timestamps
    }

    def seconds_since_start(timestamp):
        return times.seconds_between(times.time_literal(start), timestamp)

    assert_maps(spark, seconds_since_start, expected, "timestamp_ntz")


def test_weeks_start_on_monday_and_end_with_the_weekend(spark):
    friday, saturday, sunday, monday = (date(2024, 1, day) for day in range(5, 9))
    weekend_flags = {
        friday: False,
        saturday: True,
        sunday: True,
        monday: False,
        None: False,
    }
    assert_maps(spark, times.is_weekend, weekend_flags, "date")
    assert_maps(
        spark, times.week_start, {sunday: date(2024, 1, 1), monday: monday}, "date"
    )


def test_price_bucket_upper_bounds_are_inclusive(spark):
    expected = {
        **dict.fromkeys([None, math.nan, -1.0, 0.0]),
        **dict.fromkeys([0.01, 200.0], "budget"),
        **dict.fromkeys([200.01, 500.0], "mid"),
        **dict.fromkeys([500.01, 800.0], "premium"),
        800.01: "luxury",
    }
    assert_maps(spark, amounts.price_bucket, expected, "double")


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(2)
    groups = [["1.00", "1.01"], ["1.005"], ["-1.00", "-1.01"], ["0.1"] * 1000]
    groups += [[f"{rng.randrange(10**6) / 100}" for _ in range(2)] for _ in range(500)]
    rows = [
        (group_id, float(amount))
        for group_id, group in enumerate(groups)
        for amount in group
    ]
    cents = amounts.sum_cents(F.col("amount"))
    actual_df = (
        create_small_df(spark, rows, "number long, amount double")
        .groupBy("number")
        .agg(
            amounts.rounded_amount(cents), amounts.rounded_amount(cents / F.count("*"))
        )
    )

    def round_half_up(amount):
        return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))

    for group_id, total, mean in actual_df.collect():
        exact = sum(map(Decimal, groups[group_id]))
        assert (total, mean) == (
            round_half_up(exact),
            round_half_up(exact / len(groups[group_id])),
        )


def test_sum_cents_does_not_overflow_on_extreme_amounts(spark):
    df = create_small_df(spark, [[1e30], [1e30], [1.0]], "amount double")
    assert df.agg(amounts.sum_cents(df.amount) / 100).first()[0] > 1.9e30


def test_parse_time_uses_first_exactly_matching_custom_format(spark):
    formats = [
        "dd/MM/yyyy HH:mm",
        "MM/dd/yyyy HH:mm",
        "yyyy-MM-dd'T'HH:mm:ss",
        "yyyyMMdd",
    ]
    expected = {
        "10/03/2024 02:30": (1, datetime(2024, 3, 10, 2, 30)),
        "03/13/2024 02:30": (2, datetime(2024, 3, 13, 2, 30)),
        "2024-01-05T12:00:59": (3, datetime(2024, 1, 5, 12, 0, 59)),
        "20240229": (4, datetime(2024, 2, 29)),
        None: (None, None),
    }
    invalid = ["30/02/2024 10:00", "1/3/2024 02:30", "10/03/2024 24:00", "20240229\n"]

    def parse(column):
        return F.struct(
            times.matched_format_index(column, formats),
            times.parse_time(column, formats),
        )

    assert_maps(spark, parse, expected | dict.fromkeys(invalid, (0, None)))
    for unsupported in "yyyy-MM", "yyyy-MM-dd hh", "dd dd MM yyyy":
        with pytest.raises(ValueError):
            times.parse_time(F.lit(""), [unsupported])
