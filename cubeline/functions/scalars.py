"""Scalar column functions.

Each takes and returns a ``Column`` built from ``pyspark.sql.functions`` only, so
they stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode treats as white space (the set Python's
# str.strip() removes): tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# ogham space mark, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent. Rejects NaN, inf, thousands separators
# and Java's type suffixes such as 12d.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Strip surrounding white space, turning a null text into ''."""
    return F.coalesce(strip_text(c), F.lit(""))


def pad_code(c: Column | str, width: int = 4) -> Column:
    """Left-pad with '0' to ``width`` characters; longer codes are never cut."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def parse_measure(c: Column | str) -> Column:
    """Read text as a double when it is a plain decimal number, else null."""
    t = strip_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_year(c: Column | str) -> Column:
    """Read text as a whole year within the int range, else null ('2019.0' is 2019).

    Nearly all years are written as plain integers, which need no pattern match.
    """
    c = _col(c)
    plain = c.try_cast("int")
    d = parse_measure(c)
    whole = (d == F.floor(d)) & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX))
    return F.when(plain.cast("string") == c, plain).when(whole, d.cast("int"))


def display_label(code: Column | str, label: Column | str) -> Column:
    """'<code> - <label>', untrimmed."""
    return F.concat(_col(code), F.lit(" - "), _col(label))
