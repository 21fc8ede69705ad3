"""Date text from exports, and the calendar stamp reports group by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import bind, strip_ws

# Formats tried in order for order exports (the first that reads the whole text wins).
ORDER_FORMATS = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d H:m",
    "yyyy-M-d",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy H:m 'UTC'",
    "d.M.yyyy H:m",
    "d.M.yyyy",
)
# Tried after the ISO-8601 form.
LATER_FORMATS = ("yyyy/M/d", "d MMM yyyy", "d MMMM yyyy", "MMM d, yyyy", "MMMM d, yyyy")
# Month-first forms only payout statements use, tried last.
COLLECTION_EXTRA_FORMATS = ("M/d/yyyy h:m:s a", "M/d/yyyy")
# Formats the generic loaders try, in order (day-first before month-first).
LIBRARY_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "yyyy/M/d", "d-M-yyyy", "yyyy-M-d H:m:s", "d/M/yyyy H:m:s")
ISO_8601 = r"^(\d{4}-\d{2}-\d{2})T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def _try(text: Column, fmt: str) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))


def clean_dates(col: Column | str, profile: str = "orders") -> Column:
    """Date of an export cell by the ``orders``, ``collections`` or ``library`` format list; null when none reads.

    Day-first forms come before month-first ones, and impossible dates are
    rejected rather than rolled over.
    """
    c = F.col(col) if isinstance(col, str) else col
    if profile == "library":
        return bind(strip_ws(c), lambda text: F.when(text != "", F.coalesce(*[_try(text, f) for f in LIBRARY_FORMATS])))
    text = strip_ws(F.regexp_replace(c, '["=]', ""))
    if profile == "collections":
        text = strip_ws(F.regexp_replace(text, " UTC", ""))
    return bind(text, lambda t: _first_date(t, COLLECTION_EXTRA_FORMATS if profile == "collections" else ()))


def _first_date(text: Column, last: tuple[str, ...]) -> Column:
    iso = F.when(text.rlike(ISO_8601), F.to_date(F.try_to_timestamp(F.regexp_extract(text, ISO_8601, 1), F.lit("yyyy-MM-dd"))))
    tries = [_try(text, f) for f in ORDER_FORMATS] + [iso] + [_try(text, f) for f in (*LATER_FORMATS, *last)]
    return F.when(text != "", F.coalesce(*tries))


def add_calendar(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """ISO-8601 week of the date and its calendar (not ISO) year; null for a null date."""
    d = F.col(date_col)
    return df.withColumns({"week_number": F.weekofyear(d).cast("int"), "year": F.year(d).cast("int")})
