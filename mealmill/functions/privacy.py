"""Masking, tokenisation and leak detection for the PII fields of an order."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmill.functions.text import first_word, strip

# Masked value formats: the name suffix, the token length and the default city for a null address.
NAME_MASK = " ***"
TOKEN_DIGITS = 16
UNKNOWN_CITY = "Unknown"


def masked_name(name: Column) -> Column:
    """Return the first word of the name followed by ``NAME_MASK``."""
    return F.concat(first_word(name), F.lit(NAME_MASK))


def phone_token(phone: Column, key: str | None = None) -> Column:
    """Return a deterministic token for a phone string, stable across batches and runs.

    Without a key, the token is a plain hash that can be reversed by brute force. The keyed token is
    derived from that hash, so stored hashes can be keyed without the original phone numbers.
    """
    hashed = F.substring(F.sha2(phone, 256), 1, TOKEN_DIGITS)
    return hmac_token(hashed, key) if key else hashed


def hmac_token(text: Column, key: str) -> Column:
    """Return the text's HMAC-SHA-256 (RFC 2104), truncated to ``TOKEN_DIGITS`` hex digits."""
    secret = key.encode()
    padded_key = (
        hashlib.sha256(secret).digest() if len(secret) > 64 else secret
    ).ljust(64, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), message), 256
        )

    return F.substring(
        digest(0x5C, F.unhex(digest(0x36, text.cast("binary")))), 1, TOKEN_DIGITS
    )


def city_of(address: Column) -> Column:
    """Extract the city: the trimmed text after the last comma, or the whole address if none."""
    return F.coalesce(strip(F.substring_index(address, ",", -1)), F.lit(UNKNOWN_CITY))


def is_leaking_name(name: Column) -> Column:
    """Check whether a stored name is unmasked or still contains a digit or an email address."""
    return name.rlike("[0-9@]") | ~name.endswith(NAME_MASK)


def is_leaking_phone(phone: Column) -> Column:
    """Check whether a stored phone value does not match the token format."""
    return ~phone.rlike(rf"\A[0-9a-f]{{{TOKEN_DIGITS}}}\z")


def is_leaking_city(city: Column) -> Column:
    """Check whether a stored city contains a digit, which suggests a leaked full address."""
    return city.rlike("[0-9]")
