"""ABI word decoding as native Spark column expressions.

A log's data is ``0x`` followed by 32-byte words (64 hex digits each).
Word ``i`` is ``substr(data, 3 + 64*i, 64)``; a string or bytes parameter
holds a byte offset to a length word followed by the content.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64  # hex digits per 32-byte word


def zeros(n: int) -> str:
    return "0" * n


def data_word_at(data_hex: Column, index: Column) -> Column:
    """Head word at a per-row index."""
    return F.substr(data_hex, F.lit(3) + index * WORD, F.lit(WORD))


def word_at_byte(data_hex: Column, byte_offset: Column) -> Column:
    """The 32-byte word starting at a byte offset of the payload."""
    return F.substr(data_hex, F.lit(3) + byte_offset * 2, F.lit(WORD))


def small_uint(word: Column, max_hex: int = 12) -> Column:
    """A word's value as bigint when it fits in ``max_hex`` hex digits, else NULL."""
    head_zero = F.substr(word, F.lit(1), F.lit(WORD - max_hex)) == F.lit(zeros(WORD - max_hex))
    tail = F.substr(word, F.lit(WORD - max_hex + 1), F.lit(max_hex))
    return F.when(head_zero & (F.length(word) == WORD),
                  F.conv(tail, 16, 10).cast("bigint"))


def fits_int64(word: Column) -> Column:
    """True when an unsigned word is at most 2^63 - 1."""
    return ((F.substr(word, F.lit(1), F.lit(48)) == F.lit(zeros(48)))
            & (F.substr(word, F.lit(49), F.lit(1)) < F.lit("8")))


def number_text(word: Column, signed: Column) -> Column:
    """Exact decimal text of a 64-hex-digit word, unsigned or two's complement signed."""
    negative = signed & (F.substr(word, F.lit(1), F.lit(1)) >= F.lit("8"))
    # For a negative x, |x| is the complement of its word plus 1.
    size = F.when(negative, F.translate(word, "0123456789abcdef", "fedcba9876543210")).otherwise(word)
    plus = negative.cast("int")
    low = F.conv(F.substr(size, F.lit(49), F.lit(16)), 16, 10)
    # Nearly all words fit 64 bits.
    text = (F.when(F.substr(size, F.lit(1), F.lit(48)) != F.lit(zeros(48)), _wide_text(size, plus))
            .when(negative, (low.cast("decimal(20,0)") + plus).cast("string"))
            .otherwise(low))
    return F.when(F.length(word) == WORD, F.concat(F.when(negative, "-").otherwise(""), text))


_DIGITS = 26  # three groups of 26 digits hold any 256-bit number
_GROUP = decimal.Decimal(10 ** _DIGITS)


def _wide_text(word: Column, plus: Column) -> Column:
    """Text of any unsigned word plus ``plus``, worked out in decimal digit groups.

    The word is read 32 bits at a time.  Each step multiplies the groups by 2^32, adds the next bits and
    carries, which stays below 38 digits.
    """
    def wide(value) -> Column:
        return value.cast("decimal(38,0)")

    def shifted(group: Column, added: Column) -> Column:
        return wide(group * F.lit(decimal.Decimal(2 ** 32)) + added.cast("decimal(11,0)"))

    def step(groups: Column, i: Column) -> Column:
        bits = F.conv(F.substr(word, i * 8 + 1, F.lit(8)), 16, 10).cast("bigint")
        low = shifted(groups["low"], bits + F.when(i == 7, plus).otherwise(0))
        mid = shifted(groups["mid"], F.call_function("div", low, F.lit(_GROUP)))
        high = shifted(groups["high"], F.call_function("div", mid, F.lit(_GROUP)))
        return F.struct(wide(high).alias("high"), wide(mid % F.lit(_GROUP)).alias("mid"),
                        wide(low % F.lit(_GROUP)).alias("low"))

    def text(groups: Column) -> Column:
        digits = F.concat(groups["high"].cast("string"), F.lpad(groups["mid"].cast("string"), _DIGITS, "0"),
                          F.lpad(groups["low"].cast("string"), _DIGITS, "0"))
        return F.regexp_replace(digits, "^0+(?=.)", "")

    zero = wide(F.lit(0))
    return F.aggregate(F.sequence(F.lit(0), F.lit(7)),
                       F.struct(zero.alias("high"), zero.alias("mid"), zero.alias("low")), step, text)


def address_of(word: Column) -> Column:
    return F.concat(F.lit("0x"), F.substr(word, F.lit(25), F.lit(40)))


def address_ok(word: Column) -> Column:
    return F.substr(word, F.lit(1), F.lit(24)) == F.lit(zeros(24))


def hex32_of(word: Column) -> Column:
    return F.concat(F.lit("0x"), word)


def utf8_text(content_hex: Column) -> Column:
    """UTF-8 text of raw bytes, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(F.unhex(content_hex).cast("string"))
