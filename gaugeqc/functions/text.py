"""Text expressions: identifiers, blank cells and numeric cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
# NaN, infinities, exponents and thousands separators are not readings.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR/LF), unlike trim() which only strips spaces."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_identifier(c) -> Column:
    """Lower-case, turn each run of non-word characters into '_', drop outer '_'.

    Word characters are Unicode-aware, so accented station names keep their letters.
    """
    return F.btrim(F.regexp_replace(F.lower(_col(c)), r"(?U)[^\w]+", "_"), F.lit("_"))


def is_blank(c) -> Column:
    """A cell is blank when NULL (the file lacks the column) or the empty string.

    A cell of only spaces is not blank.
    """
    return F.coalesce(_col(c), F.lit("")) == F.lit("")


def has_text(c) -> Column:
    """Whether a cell holds anything but white space, Unicode's included; false for NULL."""
    return F.coalesce(_col(c).rlike(r"(?U)\S"), F.lit(False))


def is_number_text(c) -> Column:
    """True when the cell, with outer white space removed, is a plain decimal number."""
    return F.coalesce(strip_ws(c).rlike(DECIMAL_PATTERN), F.lit(False))


def to_number(c) -> Column:
    """Read a measurement cell as a double; blank, white space or non-numeric text gives NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
