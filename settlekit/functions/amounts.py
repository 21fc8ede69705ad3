"""Money and id text from exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.text import bind, is_missing_marker, strip_ws
from settlekit.schemas import MONEY

# Arabic-Indic and extended Arabic-Indic digits, read as ASCII digits.
ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "01234567890123456789"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _ascii_digits(c: Column) -> Column:
    return F.translate(c, ARABIC_DIGITS, ASCII_DIGITS)


def clean_amounts(col: Column | str) -> Column:
    """Amount of a money cell: commas, SAR, ر.س, quotes and equals signs removed; unreadable is 0."""
    c = F.col(col) if isinstance(col, str) else col
    text = _ascii_digits(strip_ws(F.regexp_replace(c, ',|SAR|ر\\.س|"|=', "")))
    value = F.when(text.rlike(NUMBER), F.round(text.try_cast("decimal(38,8)"), 4))
    return F.coalesce(value.try_cast(MONEY), F.lit(0).cast(MONEY))


def _written_out(number: Column) -> Column:
    """The integer part of a number in exponent form, cut from its digits; null if too large for a double."""
    part = lambda i: F.regexp_extract(number, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE](.*)$", i)
    digits = F.concat(part(2), part(3))
    point = F.greatest(F.length(part(2)) + part(4).try_cast("int"), F.lit(0))
    finite = F.abs(number.try_cast("double")) < float("inf")
    return F.when(digits.rlike("^0*$"), "0").when(finite, F.concat(part(1), F.rpad(digits, point, F.lit("0"))))


def numeric_order_id(col: Column | str) -> Column:
    """Numeric-style id: a number keeps its integer part (truncated, no leading zeros); other text is kept.

    The integer part is cut from the digits themselves, so ids of any length stay exact. Numbers
    in exponent form are written out (1.5e3 gives 1500). Those too large for a double count as
    text, as ids like 60e2537864867 are names rather than numbers.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = strip_ws(c)
    num = _ascii_digits(t)
    scaled = bind(num, _written_out)
    number = F.when(num.rlike("[eE]"), scaled).otherwise(num)
    whole = F.regexp_replace(F.regexp_replace(number, r"^\+?(-?)0*([0-9]*)(\.[0-9]*)?$", "$1$2"), "^-?$", "0")
    return F.when(~is_missing_marker(t), F.coalesce(F.when(num.rlike(NUMBER), whole), t))


def _noon_keep(text: Column) -> Column:
    kept = F.regexp_replace(text, r"[^\p{L}\p{N}\-]", "")
    return F.when(kept != "", kept)


def noon_order_id(col: Column | str) -> Column:
    """Noon order id: text before the first comma, letters, digits and '-' only."""
    c = F.col(col) if isinstance(col, str) else col
    t = strip_ws(c)
    return F.when(~is_missing_marker(t), _noon_keep(F.substring_index(t, ",", 1)))


def noon_collection_id(col: Column | str) -> Column:
    """Noon statement id: text before the first whitespace, letters, digits and '-' only."""
    c = F.col(col) if isinstance(col, str) else col
    t = strip_ws(c)
    return F.when(~is_missing_marker(t), _noon_keep(F.regexp_extract(t, r"^\S*", 0)))


def amazon_order_id(col: Column | str) -> Column:
    """Amazon id: quotes and equals signs removed, trimmed; at least 5 characters with a '-'."""
    c = F.col(col) if isinstance(col, str) else col
    t = strip_ws(F.regexp_replace(c, '["=]', ""))
    return F.when((F.length(t) >= 5) & t.contains("-"), t)
