"""Decoders for mainframe record field types.

Each takes the field's raw bytes. A number with an invalid digit, zone or sign decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmelt.functions.basics import matches
from lakesmelt.functions.parsing import apply_implied_decimal


def text(data: Column, code_page: str = "cp037") -> Column:
    """Decode text in a single-byte code page, trimming surrounding spaces and NUL characters.

    Spark has no EBCDIC charsets, so the bytes are read as Latin-1 and mapped one to one.
    """
    byte_values = bytes(range(1, 256))
    latin1_text = F.decode(data, "ISO-8859-1")
    decoded = F.translate(
        latin1_text, byte_values.decode("latin-1"), byte_values.decode(code_page)
    )
    return F.trim(decoded, F.lit(" \0"))


def _valid_sign_nibbles(signed: bool) -> str:
    """Return a regex for the valid sign nibbles: C and F are positive, D is negative."""
    return "[CDF]" if signed else "F"


def _number(digits: Column, sign: Column, precision: int, scale: int) -> Column:
    if scale == 0 and precision <= 18:
        data_type = "int" if precision <= 9 else "bigint"
    else:
        data_type = f"decimal({precision},{scale})"
    signed_digits = F.concat(F.when(sign == "D", "-").otherwise(""), digits)
    return apply_implied_decimal(signed_digits, scale).try_cast(data_type)


def packed(data: Column, length: int, scale: int = 0, signed: bool = True) -> Column:
    """Decode a packed decimal (COMP-3): two digits per byte, with the sign in the last nibble."""
    nibbles, precision = F.hex(data), 2 * length - 1
    value = _number(
        nibbles.substr(1, precision), nibbles.substr(-1, 1), precision, scale
    )
    return F.when(matches(nibbles, f"[0-9]+{_valid_sign_nibbles(signed)}"), value)


def zoned(data: Column, length: int, scale: int = 0, signed: bool = True) -> Column:
    """Decode a zoned decimal: one digit per byte with zone F. The last zone may hold the sign."""
    nibbles = F.hex(data)
    value = _number(
        F.translate(nibbles, "CDF", ""), nibbles.substr(-2, 1), length, scale
    )
    return F.when(
        matches(nibbles, f"(?:F[0-9])*{_valid_sign_nibbles(signed)}[0-9]"), value
    )


def binary_integer(
    data: Column, length: int, scale: int = 0, signed: bool = True
) -> Column:
    """Decode a big-endian integer of up to eight bytes, using two's complement if signed."""
    bits = 8 * length
    if signed:
        # Left-align the field in a 64-bit word, then shift right to sign-extend it.
        word = F.conv(F.rpad(F.hex(data), 16, "0"), 16, -10).cast("bigint")
        value = F.shiftright(word, 64 - bits)
        data_type = "int" if bits <= 32 else "bigint"
    else:
        value = F.conv(F.hex(data), 16, 10)
        data_type = "bigint" if bits < 64 else "decimal(20)"
    if scale:
        return apply_implied_decimal(value.cast("string"), scale).cast(
            f"decimal(20,{scale})"
        )
    return value.cast(data_type)
