"""Text and number expressions shared by the ingest and export operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim() and Double.parseDouble strip from both
# ends of a number: every code point from U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# The patterns end with \z: $ would also match before a final line end.

# A 64-bit integer as Long.parseLong reads it: optional sign, ASCII digits.
LONG_PATTERN = r"^[+-]?[0-9]+\z"

# A floating-point literal in decimal notation, or NaN / Infinity, each with an
# optional sign. Hexadecimal literals and type suffixes are not accepted.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# A 32-bit integer whose digits may come from any script's decimal digits.
UNICODE_INT_PATTERN = r"^[+-]?\p{Nd}+\z"


def _decimal_digit_tables() -> tuple[str, str]:
    """Map every non-ASCII Unicode decimal digit to its ASCII digit.

    Built from the Unicode database by rule, so it tracks whatever digits the
    running Python knows about.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_tables()


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes to text, replacing each ill-formed subsequence.

    ``make_valid_utf8`` substitutes one U+FFFD for every maximal ill-formed
    subpart. An encoded surrogate (three bytes from ED A0 80 on) also gives one, as
    Java's decoder does; it is replaced byte by byte first. Null stays null.
    """
    text = binary.cast("string")
    as_bytes = F.regexp_replace(F.decode(binary, "ISO-8859-1"), "\u00ed[\u00a0-\u00bf][\u0080-\u00bf]", "\u00ef\u00bf\u00bd")
    repaired = F.make_valid_utf8(F.encode(as_bytes, "ISO-8859-1").cast("string"))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def java_trim(text: Column) -> Column:
    """Strip code points U+0000..U+0020 from both ends, as Java's trim() does."""
    return F.trim(text, F.lit(JAVA_TRIM_CHARS))


def parse_long(text: Column) -> Column:
    """Long.parseLong: sign and ASCII digits only, null when invalid or out of range."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Double.parseDouble after Java trimming; null when the text is no number.

    The text is trimmed of code points <= U+0020, then must be a decimal literal
    or NaN / Infinity with an optional sign. Spark's cast reads every text the
    pattern admits (signed NaN and Infinity included) the way Java does.
    """
    return trimmed_double(java_trim(text))


def trimmed_double(t: Column) -> Column:
    """``parse_double`` for text that is already trimmed."""
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def parse_unicode_int(text: Column) -> Column:
    """A 32-bit integer written with optional sign and any decimal digits.

    No trimming: the whole text must match. Values outside the int range are null.
    """
    ascii_digits = F.translate(text, DIGITS_FROM, DIGITS_TO)
    return F.when(text.rlike(UNICODE_INT_PATTERN), ascii_digits.try_cast("int"))


def java_double_text(x: Column) -> Column:
    """A double as Java's Double.toString writes it (31.8, 1.0E7, NaN, -0.0).

    Spark's double-to-string cast uses the same algorithm.
    """
    return x.cast("string")


def is_positive_zero(x: Column) -> Column:
    """True for +0.0 only; used to rank +0.0 above -0.0 as Java's compare does."""
    return F.coalesce((x == 0.0) & ~x.cast("string").startswith("-"), F.lit(False))


def java_order_key(x: Column) -> Column:
    """A struct that orders doubles as Double.compare does.

    Spark already ranks NaN above every number; the second field breaks the tie
    between -0.0 and +0.0 in favour of +0.0.
    """
    return F.struct(x.alias("v"), is_positive_zero(x).alias("pz"))


def split_words(line: Column) -> Column:
    """Split a line on single U+0020 spaces the way Java's String.split does.

    An empty line gives one empty token, a line of only spaces gives none, and
    otherwise trailing spaces are dropped while leading and inner empty tokens
    are kept. Tabs, no-break spaces and other characters stay inside tokens.
    """
    stripped = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
