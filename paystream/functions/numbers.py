"""Parsing of typed-in integers."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystream.functions.text import strip_control


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent,
    built from the Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 0x80 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def parse_int32(raw: Column) -> Column:
    """Integer typed by a person: surrounding characters at or below U+0020
    removed, an optional sign, then decimal digits of any script; null when
    it is not such a number or does not fit in 32 bits."""
    s = strip_control(raw)
    ok = s.rlike(r"^[+-]?\p{Nd}+$")
    ascii_digits = F.translate(s, _DIGITS_FROM, _DIGITS_TO)
    sign = F.when(ascii_digits.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(F.regexp_replace(ascii_digits, r"^[+-]", ""), r"^0+(?=\d)", "")
    value = F.when(F.length(digits) <= 10, digits.try_cast("long")) * sign
    return F.when(ok & value.between(-(2 ** 31), 2 ** 31 - 1), value.cast("int"))
