"""Column expressions that turn raw CSV text cells into typed values.

Every function here returns a Catalyst expression, so parsing runs inside
whole-stage code generation on the executors; nothing is evaluated in Python
per row.  Spark 4 runs with ANSI mode on, where a plain ``cast`` of bad text
raises, so all conversions go through ``try_cast`` behind a character or regex guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation accepted for numeric cells: optional sign, digits with an
# optional point and fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integral shortcut: plain digits, optionally followed by a point and zeros.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# Hex digits left after trimming and removing one 0x prefix (binary32 = 8 digits).
HEX_DIGITS_PATTERN = r"^[0-9A-Fa-f]{0,8}$"

# ASCII white space trimmed from cells: space, tab, CR, LF, VT and FF.
_WHITE = " \t\r\n\u000b\f"
# Characters decimal notation may use, with white space around; anything else (letters, 'x', 'd', 'f') is not a
# number.  One short pattern per cell takes a fraction of the time of trimming and translating it.
_DECIMAL_CHARS = r"\A[ \t\r\n\x0B\f]*+[0-9+\-.eE]++[ \t\r\n\x0B\f]*+\z"
_NOT_WHITE = r"[^ \t\r\n\x0B\f]"
_EDGE_UNICODE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for a cell that is empty or holds only white space; else the cell unchanged."""
    c = _col(c)
    return F.when(c.rlike(_NOT_WHITE), c)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` alone keeps tabs)."""
    return F.btrim(_col(c), F.lit(_WHITE))


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as typed labels need."""
    return F.regexp_replace(_col(c), _EDGE_UNICODE_SPACE, "")


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to the nearest double; NULL for blank or non-decimal text.

    ``NaN``, ``inf``, ``-``, ``1.2.3`` and Java literals such as ``1d`` or ``0x1p3``
    are rejected by the regex before the cast, so they never become numbers.
    """
    c = _col(c)
    # Only sign, digits, point and exponent may appear; the cast then rejects
    # malformed arrangements ('1.2.3', '-', 'e5') and skips white space itself.
    return F.when(c.rlike(_DECIMAL_CHARS), c.try_cast("double"))


def parse_integral(c: Column | str) -> Column:
    """Decimal text with an integral value in the long range ('7', '07', '7.0', '7e0'); else NULL.

    Plain integers are cast exactly.  Other notations are decided from their digits and exponent,
    never from a rounded number, so '7.5', '1e-20' and 'ERR' give NULL.
    """
    c = _col(c)
    t = trim_space(c)
    return F.coalesce(
        F.when(c.rlike(_DECIMAL_CHARS), c.try_cast("bigint")),
        F.when(t.rlike(PLAIN_INTEGER_PATTERN), F.regexp_replace(t, r"\.0*$", "").try_cast("bigint")).when(
            # As a lambda over one element, the rare branch is computed once and adds little code.
            t.rlike(DECIMAL_PATTERN), F.get(F.transform(F.array(t), _shifted_integer), 0)
        ),
    )


def _shifted_integer(number: Column) -> Column:
    """The long that decimal notation with a fraction or exponent stands for, or NULL."""
    def part(group: int) -> Column:
        return F.regexp_extract(number, r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", group)

    exponent = F.when(part(4) == "", 0).otherwise(part(4).try_cast("int"))
    digits = F.regexp_replace(F.concat(part(2), part(3)), "0+$", "")
    # Digits before the point once the exponent has moved it.
    whole = F.length(part(2)) + F.greatest(F.least(exponent, F.lit(10_000)), F.lit(-10_000))
    significant = F.length(F.regexp_replace(digits, "^0+", ""))
    fits = (F.length(digits) <= whole) & (whole - F.length(digits) + significant <= 19)
    return F.when(significant == 0, F.lit(0).cast("bigint")).when(
        fits, F.concat(part(1), digits, F.repeat(F.lit("0"), whole - F.length(digits))).try_cast("bigint")
    )


def clean_func(c: Column | str) -> Column:
    """Channel group text: spaces and tabs trimmed, case kept; a missing cell becomes 'nan'.

    A missing group must survive as text so the row is not silently dropped by the
    register-read filter; blank and white-space-only cells count as missing.
    """
    c = _col(c)
    trimmed = F.when(c.rlike(r"\A[ \t]|[ \t]\z"), F.btrim(c, F.lit(" \t"))).otherwise(c)
    return F.when(blank_to_null(c).isNull(), F.lit("nan")).otherwise(trimmed)


def hex_bits(c: Column | str) -> Column:
    """The 32 bits of a binary32 hex cell as a long, or NULL when the text is not 0-8 hex digits.

    The text is trimmed, one leading ``0x``/``0X`` is dropped and the rest is
    left-padded with zeros to 8 digits.
    """
    t = trim_space(_col(c))
    digits = F.regexp_replace(t, r"^0[xX]", "")
    valid = (F.length(t) > 0) & digits.rlike(HEX_DIGITS_PATTERN)
    return F.when(valid, F.conv(F.lpad(digits, 8, "0"), 16, 10).try_cast("bigint"))


def bits_to_float(bits: Column | str) -> Column:
    """The binary32 number whose bits are ``bits``, widened exactly to double.

    Sign, exponent and mantissa are rebuilt with exact power-of-two arithmetic;
    subnormals use exponent 1 without the hidden bit.  NaN patterns give NULL and
    infinities are kept.  Pass a column (not an expression) so the bits are
    computed once.
    """
    b = _col(bits)
    exponent = F.shiftright(b, 23).bitwiseAND(F.lit(255))
    mantissa = b.bitwiseAND(F.lit(8388607))
    sign = F.lit(1.0) - F.shiftright(b, 31).bitwiseAND(F.lit(1)).cast("double") * 2.0
    significand = (mantissa + F.when(exponent > 0, F.lit(8388608)).otherwise(F.lit(0))).cast("double")
    scale = F.pow(F.lit(2.0), (F.greatest(exponent, F.lit(1)) - 150).cast("double"))
    finite = sign * significand * scale
    return F.when(exponent < 255, finite).when(mantissa == 0, sign * F.lit(float("inf")))


def decode_binary32(c: Column | str) -> Column:
    """Decode a big-endian IEEE 754 binary32 bit pattern written in hex to a double.

    Invalid text and NaN patterns give NULL; infinities are kept.  For large
    inputs prefer ``hex_bits`` into a column and ``bits_to_float`` on it.
    """
    return bits_to_float(hex_bits(c))
