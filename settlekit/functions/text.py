"""Column expressions for cleaning names, ids and free text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it.

    Spark would otherwise repeat its expression at every reference, and functions built on
    others outgrow what can be compiled.
    """
    return F.get(F.transform(F.array(value), use), 0)


def strip_ws(col: Column | str) -> Column:
    """Trim leading and trailing whitespace, tabs included (``trim`` only removes spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(col: Column | str) -> Column:
    """True for null or whitespace-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def blank_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~is_blank(c), c)


def is_missing_marker(col: Column | str) -> Column:
    """Blank, or one of the textual missing markers exports use (nan, none; any case)."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(strip_ws(c))
    return F.coalesce(t.isin("", "nan", "none"), F.lit(True))


def assign_auto_sku(col: Column | str) -> Column:
    """Stable SKU for a product known only by name: 'AUTO-' and the first 8 hex digits of MD5, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("AUTO-"), F.upper(F.substring(F.md5(c), 1, 8)))


# Arabic diacritics removed before matching names: U+064B..U+065F and U+0670.
_ARABIC_MARKS = re.compile("[ً-ٰٟ]")


def normalise_text(value: str | None) -> str | None:
    """NFKD, Arabic diacritics removed, lower-cased, whitespace collapsed."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKD", value)
    text = _ARABIC_MARKS.sub("", text)
    return " ".join(text.strip().lower().split())


@F.pandas_udf(T.StringType())
def _normalise_udf(values: pd.Series) -> pd.Series:
    return values.map(normalise_text, na_action="ignore")


def normalise_names(col: Column | str) -> Column:
    """Matching form of a product or item name.

    Compatibility decomposition has no Spark built-in, so this is an
    Arrow-batched Python helper; apply it to distinct names only.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _normalise_udf(c)


def clean_header_loose(col: Column | str) -> Column:
    """Header as live feeds read it: double quotes and equals signs removed, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.regexp_replace(F.coalesce(c, F.lit("")), '["=]', ""))


def clean_header_strict(col: Column | str) -> Column:
    """Header as generic profiles read it: word, space and Arabic-block characters only, single spaces, lower case."""
    loose = clean_header_loose(col)
    kept = F.regexp_replace(loose, r"(?U)[^\w\s\x{0600}-\x{06FF}]", "")
    return F.lower(strip_ws(F.regexp_replace(kept, r"(?U)\s+", " ")))
