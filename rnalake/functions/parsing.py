"""Strict parsing of numbers held as text.

Spark's own casts are lenient: they trim spaces and accept ``12.0``.  Count
files and manifests must not be read that leniently, so each parser first
checks the text against a pattern and only then casts; whatever fails either
test becomes NULL instead of an error, which keeps ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional minus sign followed by ASCII digits, nothing else.
SIGNED_DIGITS = r"^-?[0-9]+\z"
#: ASCII digits only.
DIGITS = r"^[0-9]+\z"


def _strict(text: Column | str, pattern: str, type_name: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def parse_int(text: Column | str) -> Column:
    """Signed decimal text as a 32-bit int; NULL when malformed or out of range."""
    return _strict(text, SIGNED_DIGITS, "int")


def parse_bigint(text: Column | str) -> Column:
    """Signed decimal text as a 64-bit int; NULL when malformed or out of range."""
    return _strict(text, SIGNED_DIGITS, "bigint")


def parse_digits(text: Column | str) -> Column:
    """Unsigned decimal text (digits only) as a 64-bit int, else NULL."""
    return _strict(text, DIGITS, "bigint")
