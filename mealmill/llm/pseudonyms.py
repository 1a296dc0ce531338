"""Format-preserving pseudonymisation of PII, using only Spark built-in functions.

Each valid value is encoded as mixed-radix digits, such that every digit combination decodes to a
valid value. A keyed Feistel network permutes these combinations. A pseudonym therefore keeps the
format and length of the original and passes the same validation. Equal values get equal pseudonyms
across documents without a lookup table, and the mapping is reversible with the key.
"""

import hashlib
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.llm.arrays import bind, characters, regex_matches

FEISTEL_PASSES = 10


@dataclass(frozen=True)
class PiiFormat(ABC):
    """Base class for detecting, validating, encoding and rendering one type of PII."""

    kind: str
    pattern: str

    @abstractmethod
    def is_valid(self, value: Column) -> Column:
        """Check whether a regex match is a valid value of this format."""

    @abstractmethod
    def digits(self, value: Column) -> Column:
        """Encode the part of a valid value to permute as an integer array."""

    def radices(self, value: Column) -> Column:
        """Return the radix of each digit."""
        return F.array_repeat(F.lit(10), F.size(self.digits(value)))

    @abstractmethod
    def render(self, value: Column, digits: Column) -> Column:
        """Rebuild the value from the given digits, preserving its format."""


class Card(PiiFormat):
    """A payment card number. Preserves the first digit and recomputes the Luhn check digit."""

    def is_valid(self, value):
        return self._luhn_sum(_strip_non_digits(value)) % 10 == 0

    def digits(self, value):
        return F.slice(
            _extract_digits(value), 2, F.length(_strip_non_digits(value)) - 2
        )

    def render(self, value, digits):
        payload = F.concat(
            _strip_non_digits(value).substr(1, 1), F.array_join(digits, "")
        )
        check_digit = F.pmod(-self._luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10))
        return _replace_digits(value, F.concat(payload, check_digit.cast("string")))

    @staticmethod
    def _luhn_sum(number: Column) -> Column:
        weighted = F.transform(
            F.reverse(_extract_digits(number)),
            lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
                2 * digit % 9
            ),
        )
        return F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit)


class Iban(PiiFormat):
    """An IBAN. Preserves the letters and recomputes the two check digits."""

    def is_valid(self, value):
        return value.substr(3, 2) == self._check_digits(value)

    def digits(self, value):
        return _extract_digits(value.substr(5, 64))

    def render(self, value, digits):
        account = _replace_digits(
            value, F.concat(F.lit("00"), F.array_join(digits, ""))
        )
        return bind(account, lambda iban: F.overlay(iban, self._check_digits(iban), 3))

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rotated = F.concat(value.substr(5, 64), value.substr(1, 2), F.lit("00"))
        char_values = F.transform(
            characters(F.replace(rotated, F.lit(" "))),
            lambda char: F.conv(char, 36, 10),
        )
        remainder = F.aggregate(
            _extract_digits(F.array_join(char_values, "")),
            F.lit(0),
            lambda acc, digit: (10 * acc + digit) % 97,
        )
        return F.format_string("%02d", 98 - remainder)


class SocialSecurityNumber(PiiFormat):
    """A US SSN with area 001-899 (excluding 666), group 01-99 and serial number 0001-9999."""

    def is_valid(self, value):
        return ~value.rlike("^(000|666|9)|-00-|-0000$")

    def digits(self, value):
        area, group, serial = (_extract_digit_groups(value)[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value):
        return F.lit([898, 99, 9999])

    def render(self, value, digits):
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Phone(PiiFormat):
    """A phone number.

    Only the last ten digits are permuted, so pseudonyms match with or without a country code.
    """

    def is_valid(self, value):
        return F.length(_strip_non_digits(value)).between(10, 15) & ~value.startswith(
            "+0"
        )

    def digits(self, value):
        return F.slice(_extract_digits(value), -10, 10)

    def render(self, value, digits):
        prefix = F.regexp_replace(_strip_non_digits(value), r"\d{10}$", "")
        return _replace_digits(value, F.concat(prefix, F.array_join(digits, "")))


class IpAddress(PiiFormat):
    """An IPv4 address. Preserves the number of digits in each octet."""

    def is_valid(self, value):
        return (F.array_max(_extract_digit_groups(value)) < 256) & ~value.rlike(
            r"\b0\d"
        )

    def digits(self, value):
        return F.transform(
            _extract_digit_groups(value),
            lambda octet: octet - self._least_as_long(octet),
        )

    def radices(self, value):
        return F.transform(
            _extract_digit_groups(value),
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    def render(self, value, digits):
        octets = F.zip_with(
            _extract_digit_groups(value),
            digits,
            lambda old, new: self._least_as_long(old) + new,
        )
        return F.array_join(octets, ".")

    @staticmethod
    def _least_as_long(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


@dataclass(frozen=True)
class Date(PiiFormat):
    """A date in the 270 * 271 days from 1900 to early 2100, mapped consistently across layouts."""

    layout: str

    def is_valid(self, value):
        return self._day(value).between(0, 270 * 271 - 1)

    def digits(self, value):
        return bind(
            self._day(value), lambda day: F.array((day / 271).cast("int"), day % 271)
        )

    def radices(self, value):
        return F.lit([270, 271])

    def render(self, value, digits):
        iso_date = F.date_add(F.lit("1900-01-01"), digits[0] * 271 + digits[1]).cast(
            "string"
        )
        template = (
            self.layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", template)

    def _day(self, value: Column) -> Column:
        parts = [
            value.substr(self.layout.index(p) + 1, len(p)) for p in ("yyyy", "MM", "dd")
        ]
        return F.datediff(
            F.concat_ws("-", *parts).try_cast("date"), F.lit("1900-01-01")
        )


class Email(PiiFormat):
    """An email address. Replaces ASCII letters and digits in the local part and keeps the domain."""

    def is_valid(self, value):
        return value.rlike(r"[A-Za-z0-9].*@.*\.[A-Za-z]")

    def digits(self, value):
        return self._by_sign(
            value, lambda code: code - ord("a"), lambda code: code - ord("0"), 0
        )

    def radices(self, value):
        return self._by_sign(value, lambda _: 26, lambda _: 10, 1)

    def render(self, value, digits):
        def replace_char(char: Column, digit: Column) -> Column:
            replaced = char
            for alphabet in (
                string.ascii_lowercase,
                string.ascii_uppercase,
                string.digits,
            ):
                should_replace = digit.isNotNull() & char.between(
                    alphabet[0], alphabet[-1]
                )
                replaced = F.when(
                    should_replace, F.char(ord(alphabet[0]) + digit)
                ).otherwise(replaced)
            return replaced

        return F.array_join(F.zip_with(characters(value), digits, replace_char), "")

    @staticmethod
    def _by_sign(
        value: Column, letter_fn: Callable, digit_fn: Callable, default: int
    ) -> Column:
        return F.transform(
            characters(F.substring_index(value, "@", 1)),
            lambda char: F.when(
                char.rlike("[A-Za-z]"), letter_fn(F.ascii(F.lower(char)))
            )
            .when(char.rlike("[0-9]"), digit_fn(F.ascii(char)))
            .otherwise(default),
        )


_EMAIL = Email(
    "email", r"[\p{L}\d_.%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}"
)
_MONTH_FIRST = Date("date", r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy")
_DAY_FIRST = Date("date", _MONTH_FIRST.pattern, "dd/MM/yyyy")
_NUMBERS = (
    Iban(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
    ),
    Card("card", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    SocialSecurityNumber("ssn", r"\d{3}-\d{2}-\d{4}"),
    Date("date", r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    Date("date", r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
    Date("date", r"\d{4}/\d{2}/\d{2}", "yyyy/MM/dd"),
    _MONTH_FIRST,
    IpAddress("ip", r"\d{1,3}(?:\.\d{1,3}){3}"),
    Phone(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){10,14}?",
    ),
)
PII_FORMATS = (_EMAIL, *_NUMBERS)
# A number must not be part of a word or of a longer dotted number; a time may follow a date.
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\d]){_EMAIL.pattern}"
    rf"|(?=[A-Z\d(+])(?<![A-Za-z\d]|\d\.)(?:{'|'.join(fmt.pattern for fmt in _NUMBERS)})"
    r"(?:(?=T\d)|(?![A-Za-z\d]|\.\d))"
)


def pseudonymise(documents: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Replace PII in ``text`` and add a ``pseudonyms`` array of (kind, start, end, value) structs.

    Rows are processed independently. Matches that fail validation and null or empty texts are left
    unchanged and produce no pseudonyms. A digest of the key appears in the query plan, so restrict
    access to the event logs. Dates such as 03/04/2020 are month-first unless ``day_first`` is set.
    """
    return _replace_pii(documents, key, day_first, backwards=False)


def restore(documents: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Reverse ``pseudonymise``, given the same ``key`` and ``day_first`` setting."""
    return _replace_pii(documents, key, day_first, backwards=True).drop("pseudonyms")


def feistel_permute(
    digits: Column, radices: Column, secret: Column, backwards: bool = False
) -> Column:
    """Apply a keyed permutation to a mixed-radix digit array, or its inverse if ``backwards``.

    The two Feistel halves are the digits at even and odd indices. Each round adds a pseudorandom
    function of one half to the other, element-wise.
    """
    rounds = list(range(FEISTEL_PASSES))[:: -1 if backwards else 1]

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
        hash_inputs = (
            secret,
            round_index,
            F.array_join(radices, ","),
            F.array_join(fixed_half, ","),
        )

        def apply_shifts(digest: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, i), radices[i]).cast("int")
                shifted = F.pmod(
                    digit - shift if backwards else digit + shift, radices[i]
                )
                return F.when((i + round_index) % 2 == 0, shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        return bind(F.sha2(F.concat_ws("|", *hash_inputs), 256), apply_shifts)

    return F.aggregate(F.lit(rounds), digits, apply_round)


def _replace_pii(
    documents: DataFrame, key: str, day_first: bool, backwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    text, spans = F.col("text"), F.col("pseudonyms")
    candidates = regex_matches(F.when(text.rlike(r"[\d@]"), text), _CANDIDATE_PATTERN)
    formats = [
        _DAY_FIRST if day_first and fmt is _MONTH_FIRST else fmt for fmt in PII_FORMATS
    ]
    replacements = F.transform(
        candidates, lambda match: _build_replacement(match, formats, secret, backwards)
    )
    rewritten_text = _interleave(F.split(text, _CANDIDATE_PATTERN), spans["value"])
    return documents.withColumn("pseudonyms", replacements).withColumns(
        {
            "text": F.when(F.size(spans) > 0, rewritten_text).otherwise(text),
            "pseudonyms": F.filter(spans, lambda span: span["kind"].isNotNull()),
        }
    )


def _build_replacement(
    match: Column, formats: Sequence[PiiFormat], secret: str, backwards: bool
) -> Column:
    """Build a match's replacement struct. An invalid match keeps its value and has a null kind."""
    value = match["value"]

    def build_span(kind: Column, new_value: Column) -> Column:
        offsets = match["start"].alias("start"), match["end"].alias("end")
        return F.struct(
            kind.cast("string").alias("kind"), *offsets, new_value.alias("value")
        )

    def replace_match(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *[
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                ]
            )

        kind = dispatch(lambda fmt: F.lit(fmt.kind))
        digits = dispatch(lambda fmt: fmt.digits(value))
        permuted = bind(
            dispatch(lambda fmt: fmt.radices(value)),
            lambda radices: feistel_permute(
                digits, radices, F.concat(F.lit(secret), kind), backwards
            ),
        )
        rendered = bind(
            permuted,
            lambda new_digits: dispatch(lambda fmt: fmt.render(value, new_digits)),
        )
        is_valid = dispatch(lambda fmt: fmt.is_valid(value))
        return F.when(is_valid, build_span(kind, rendered)).otherwise(
            build_span(F.lit(None), value)
        )

    format_indices = [
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), i) for i, fmt in enumerate(formats)
    ]
    return bind(F.coalesce(*format_indices), replace_match)


def _strip_non_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _extract_digit_groups(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<int>")


def _replace_digits(value: Column, new_digits: Column) -> Column:
    """Replace the digits in ``value`` with ``new_digits``, preserving all other characters."""
    return _interleave(F.split(value, r"\d"), characters(new_digits))


def _interleave(fragments: Column, values: Column) -> Column:
    """Concatenate the text fragments, inserting one value between each adjacent pair."""
    return F.array_join(
        F.zip_with(fragments, values, lambda text, value: F.concat_ws("", text, value)),
        "",
    )
