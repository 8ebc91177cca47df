"""Typed reading of raw text columns.

Raw rows land with every value as text. These expressions give each value its documented
type and turn anything unreadable into null instead of failing the job (Spark 4 runs in
ANSI mode, where a plain cast of bad text raises). All of them are built-in expressions,
so they stay inside whole-stage code generation.

Rules:

* int: white space trimmed; an optional sign and digits, optionally followed by ``.`` and
  only zeros (``58``, ``58.0``); anything else is null.
* timestamp: ``YYYY-MM-DD HH:MM:SS`` with an optional ``.`` and 1-6 fraction digits, a valid
  calendar time, read as ``timestamp_ntz`` (wall clock, no zone).
* double: a decimal number; ``''``, ``NaN`` and other text are null.
* date: ``YYYY-MM-DD``, a valid calendar date.
* bool: ``True``/``False`` in any case, trimmed.
* list: text like ``['KEY', 'CREDITCARD']`` gives ``array<string>``; ``[]`` an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the read rules. ``\z`` anchors at the very end, so a trailing newline never
# slips through the way it would with ``$``.
INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.0*)?\s*\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DOUBLE_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_by_pattern(c: Column) -> Column:
    digits = F.regexp_extract(c, INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def _ts_by_pattern(c: Column) -> Column:
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def _is_digit(ch: Column) -> Column:
    return (ch >= "0") & (ch <= "9")


def read_int(c: Column | str) -> Column:
    """Integer reading of text; null for anything that is not a whole number.

    Text that starts with a sign or digit and ends with a digit has nothing to trim, so
    when a plain cast succeeds it is exactly the rule's answer (the cast accepts only a
    sign and digits); all other text, such as ``58.0`` or padded values, goes through the
    full pattern.
    """
    c = _col(c)
    plain = (_is_digit(F.substring(c, 1, 1)) | F.substring(c, 1, 1).isin("+", "-")) \
        & _is_digit(F.substring(c, -1, 1))
    return F.coalesce(F.when(plain, c.try_cast("int")), _int_by_pattern(c))


def read_timestamp(c: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of ``YYYY-MM-DD HH:MM:SS[.f]`` text, else null."""
    return _ts_by_pattern(_col(c))


def read_double(c: Column | str) -> Column:
    """Double reading of decimal text; ``NaN``, empty and other text give null."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), F.trim(c).try_cast("double"))


def read_date(c: Column | str) -> Column:
    """Date of ``YYYY-MM-DD`` text, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def read_bool(c: Column | str) -> Column:
    """``True``/``False`` in any case, trimmed; anything else is null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def read_list(c: Column | str) -> Column:
    """``array<string>`` of a bracketed list text such as ``['KEY', 'CREDITCARD']``."""
    c = _col(c)
    return F.when(F.trim(c).startswith("["), F.from_json(c, "array<string>"))
