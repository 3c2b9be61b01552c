"""Typing rules for export text, as native Spark column expressions.

Every rule turns text that does not fit into null instead of raising, so one
bad field never fails a job. All of them stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around export fields.
_BLANKS = " \t\r\n\f\u000b"

INT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
ZIP_PATTERN = r"^([0-9]+)(-[0-9]{4}|\.0)?$"
DIGIT_RUN_PATTERN = r"([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(_BLANKS))


def clean_text(c: Column | str) -> Column:
    """Trimmed text; empty text becomes null. Case is kept."""
    t = trimmed(c)
    return F.when(t != "", t)


def is_present(c: Column | str) -> Column:
    """True when a field holds a value: not null and not blank."""
    return F.coalesce(trimmed(c) != "", F.lit(False))


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits; a ``.digits`` tail is dropped (``-1.9`` -> -1).

    Anything else, or a value outside the int range, is null.
    """
    t = trimmed(c)
    return F.when(t.rlike(INT_PATTERN), F.substring_index(t, ".", 1).try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """A plain decimal number (no exponent, no NaN or infinity), else null."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_money(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A decimal number rounded to ``scale`` places, else null."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str) -> Column:
    """The date of ``YYYY-MM-DD``, optionally followed by `` HH:MM:SS``, else null.

    Impossible dates such as ``0000-00-00`` or ``2013-02-30`` are null too.
    """
    t = trimmed(c)
    return F.when(t.rlike(DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def normalize_zip(c: Column | str) -> Column:
    """Five-digit US postal code from export text, else null.

    Trim; drop a ``-dddd`` or ``.0`` suffix; left-pad 3-5 digits to 5 and
    7-9 digits to 9 (exports lost leading zeros); keep the first five.
    Canadian codes, empty text and other shapes give null.
    """
    digits = F.regexp_extract(trimmed(c), ZIP_PATTERN, 1)
    n = F.length(digits)
    return (
        F.when(n.between(3, 5), F.lpad(digits, 5, "0"))
        .when(n.between(7, 9), F.substring(F.lpad(digits, 9, "0"), 1, 5))
    )


def year_of_source(c: Column | str) -> Column:
    """The export year: the integer of the file name's first four characters."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def first_digit_run(c: Column | str) -> Column:
    """The first run of digits in free text as an int (``Maximum stay 14 nights`` -> 14)."""
    run = F.regexp_extract(_col(c), DIGIT_RUN_PATTERN, 1)
    return F.when(run != "", run.try_cast("int"))
