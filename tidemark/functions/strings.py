"""String expressions with JVM semantics, built from Spark built-ins.

Event jobs written against the JVM split strings with ``String.split`` and
measure them in UTF-16 code units. Spark's ``split`` keeps trailing empty
tokens and ``length`` counts code points, so these helpers rebuild the JVM
behaviour from built-in expressions. Everything here stays JVM-side: no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648

# Single ASCII whitespace characters, as the JVM regex \s matches them:
# space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(text, separator_regex: str) -> Column:
    """Tokens of ``text`` split at each match of ``separator_regex``.

    Follows ``String.split(regex)``: empty tokens inside or at the start are
    kept, trailing empty tokens are dropped, the empty string gives one empty
    token, and a string made only of separators gives no token.
    """
    s = _col(text)
    trimmed = F.regexp_replace(s, f"(?:{separator_regex})+\\z", "")
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator_regex, -1))
    )


def utf16_length(text) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def _to_signed32(h: Column) -> Column:
    return F.when(h >= TWO_31, h - TWO_32).otherwise(h)


def jvm_string_hash(text) -> Column:
    """The JVM ``String.hashCode`` of ``text`` as a signed 32-bit value (long).

    h starts at 0 and becomes 31*h + u for each UTF-16 code unit u, wrapping
    at 32 bits. Spark's ``reflect`` calls the static JDK method
    ``java.util.Objects.hashCode`` on the executor, which returns exactly
    that value; a null string stays null.
    """
    s = _col(text)
    h = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), s).cast("long")
    return F.when(s.isNotNull(), h)


def scaled_string_hash(text, factor: int) -> Column:
    """``jvm_string_hash(text) * factor`` with 32-bit wrap-around, as ``int``."""
    h = jvm_string_hash(text)
    return _to_signed32(F.pmod(h * F.lit(int(factor)), F.lit(TWO_32))).cast("int")


def strip_one_trailing_cr(text) -> Column:
    """Drop a single trailing carriage return, if present."""
    return F.regexp_replace(_col(text), "\\r\\z", "")


def unquote_once(field) -> Column:
    """Remove one pair of enclosing double quotes from a field."""
    f = _col(field)
    return F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        f.substr(F.lit(2), F.length(f) - 2),
    ).otherwise(f)
