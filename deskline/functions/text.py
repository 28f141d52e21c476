"""Text predicates and keys: search patterns, length limits, phone and device keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_letter(letter: str) -> str:
    """Match one letter in either case; the dotless and the dotted capital i are letters of their own."""
    if letter in "iI":
        return "(?-iu:[iI])"
    return f"(?-iu:{letter})" if letter in "ıİ" else re.escape(letter)


def rounded_amount(text: Column) -> Column:
    """A decimal number's text rounded to 2 places, halves away from zero; null beyond 28 digits.

    Digits after the third decimal are cut off first, so that nothing is rounded
    twice.  A number with an exponent keeps 28 decimals until it is rounded.
    """
    cut = F.regexp_replace(text, r"^([^.eE]*\.\d{3})\d+$", "$1")
    return F.coalesce(F.round(cut.try_cast("decimal(38,28)"), 2).cast("decimal(38,2)"),
                      F.round(cut.try_cast("decimal(38,10)"), 2).cast("decimal(38,2)"))


def like_pattern_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern into an anchored Java regular expression.

    ``%`` matches any run of characters and ``_`` exactly one.  A backslash
    escapes a following ``%``, ``_`` or backslash; before any other character
    it is dropped and that character stands for itself.  Matching ignores case
    with Unicode simple case mapping and lets ``.`` cross line breaks.
    """
    out = []
    i = 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\":
            if i + 1 < n:
                out.append(_one_letter(pattern[i + 1]))
                i += 2
                continue
            # A lone trailing backslash matches nothing further: drop it.
            i += 1
            continue
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(_one_letter(ch))
        i += 1
    return "(?ius)^" + "".join(out) + r"\z"


def contains_text(column: Column, q: str) -> Column:
    """``column ILIKE '%q%'``: q wrapped in ``%`` with its wildcards live; NULL never matches."""
    return F.coalesce(column.rlike(like_pattern_to_regex(f"%{q}%")), F.lit(False))


def over_limit(column: Column, limit: int) -> Column:
    """True when text exceeds a VARCHAR limit after cutting trailing spaces (in characters)."""
    return F.char_length(F.rtrim(column)) > F.lit(limit)


def match_key(text: Column) -> Column:
    """Text trimmed of surrounding white space and upper-cased; NULL when empty."""
    key = F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def device_key(serial: Column) -> Column:
    """The key by which tickets and credits of one device meet."""
    return match_key(serial)


def phone_key(phone: Column, digits: int = 9) -> Column:
    """The last ``digits`` digits of a phone number; NULL when it has fewer."""
    only_digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.char_length(only_digits) >= digits,
                  F.substring(only_digits, -digits, digits))
