"""Expressions for parsing and normalising names, emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def email_domain(email: Column | str) -> Column:
    """Extract the text after the first ``@``, up to any second one; null if there is no ``@``, even in ANSI mode."""
    return get(split(email, "@", 3), 1)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the non-null name parts with a space, returning an empty string if both are null."""
    return concat_ws(" ", first_name, last_name)


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalise_email(email: Column | str) -> Column:
    """Trim and lowercase an email for matching, returning null for placeholders without an ``@``."""
    address = normalise_text(email)
    return when(address.contains("@"), address)


def normalise_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if too few digits remain to identify a person."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
